"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from incidentlab.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    `links` has columns `a` and `b` of one orderable type; direction, repeats and loops don't matter,
    and rows with a null are ignored. Stars are moved to ever smaller centres until nothing changes:
    first each node hands its larger neighbours to its smallest one, then the same with its smaller
    neighbours, so that the number of passes grows with the logarithm of a chain's length.
    """
    edges = cut_lineage(_distinct(links.select("a", "b")))
    state = _state(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _distinct(larger)
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(least, "a")
        edges = cut_lineage(_distinct(
            smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(least.select("a", F.col("low").alias("b")))))
        before, state = state, _state(edges)
        if state == before:
            break
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(centres)


def _distinct(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of a set of links: their number and two sums of hashes."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)")),
                           F.sum(F.xxhash64("b", "a").cast("decimal(20)"))).first())
