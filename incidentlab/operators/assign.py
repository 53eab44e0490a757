"""Nearest-centroid assignment against small, size-checked model tables.

A deployed model has at most a few hundred centroids, so they are collected
once and compiled into one JVM expression: ``least`` over (squared distance,
cluster id) structs picks the nearest centroid, ties to the smaller id, with
no join and no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlab.operators.lookup import collect_bounded

MAX_CENTROIDS = 10_000


def centroids(models: DataFrame, version: str, kind: str) -> list[tuple[int, list[float]]]:
    """(cluster_id, centroid) of one model version and kind, sorted by id.

    Rows equal in (version, kind, cluster_id) are copies, so one is kept.
    """
    rows = collect_bounded(
        models.where((F.col("model_version") == version) & (F.col("model_kind") == kind))
              .select("cluster_id", "centroid").dropDuplicates(["cluster_id"]),
        MAX_CENTROIDS, f"model {version}/{kind}")
    return sorted((int(r["cluster_id"]), [float(x) for x in r["centroid"]]) for r in rows)


def sq_dist(cols: list[Column], center: list[float]) -> Column:
    expr = None
    for c, v in zip(cols, center):
        term = (c - F.lit(v)) * (c - F.lit(v))
        expr = term if expr is None else expr + term
    return expr


def nearest(cols: list[Column], cents: list[tuple[int, list[float]]]) -> Column:
    """Struct (d2, cluster_id) of the nearest centroid; ties to the smaller id."""
    if len(cents) == 1:
        cid, c = cents[0]
        return F.struct(sq_dist(cols, c).alias("d2"), F.lit(cid).alias("cluster_id"))
    return F.least(*[F.struct(sq_dist(cols, c).alias("d2"), F.lit(cid).alias("cluster_id"))
                     for cid, c in cents])


def assign(df: DataFrame, cols: list[str], cents: list[tuple[int, list[float]]],
           label: str = "cluster_id", dist: str | None = None) -> DataFrame:
    near = nearest([F.col(c) for c in cols], cents)
    out = df.withColumn("_near", near).withColumn(label, F.col("_near.cluster_id"))
    if dist:
        out = out.withColumn(dist, F.col("_near.d2"))
    return out.drop("_near")
