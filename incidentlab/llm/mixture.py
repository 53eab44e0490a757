"""Mix sources by temperature: flatten their token shares, then lay out passes over shuffled blocks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from incidentlab.llm.quality_rules import words_of
from incidentlab.operators.lookup import small_side
from incidentlab.session import cut_lineage

#: Exponents tried at a time; each pass narrows the interval by as many parts.
TRIED, PASSES = 16, 6


def mix_sources(docs: DataFrame, max_repeats: float | None = 2.0, entropy: float | None = None, budget: int | None = None,
                tokens: Column | None = None, block_rows: int = 10_000, seed: int = 1) -> DataFrame:
    """Repeat documents so that each source has the weight share ** exponent, normalised.

    The exponent lies between 0 (all sources alike) and 1 (as they are). It is the smallest at which no
    source is read more than `max_repeats` times, or, with `entropy`, the largest whose weights have
    that entropy in nats. `budget` is the number of tokens to lay out; without one it is just large
    enough that every source is read once or more, so that no document is left out.

    Each pass over a source takes its documents in a new order: blocks in random order, and the documents
    of a block in random order. The last pass stops where the source's budget is used up. `place`, from 0
    to 1, is where a copy stands in the mixture; any stretch of places has the sources at their weights.

    `tokens` counts a document's tokens, by default its words; every document counts as one at least. A
    null source is a source of its own. An empty table gives an empty mixture. The columns `copy` and
    `place` are added, and replace any of these names.
    """
    counted = F.size(words_of(F.coalesce("text", F.lit("")))) if tokens is None else tokens
    size = F.greatest(counted, F.lit(1)).cast("double")
    rows = docs.drop("copy", "place").withColumn("_source", F.coalesce(F.col("source").cast("string"), F.lit("\0"))).withColumn("_size", size)
    shares = cut_lineage(rows.groupBy("_source").agg(F.sum("_size").alias("tokens"), F.count("*").alias("rows")))
    total, largest = shares.agg(F.sum("tokens"), F.max("tokens")).first()
    if not total:
        return docs.drop("copy", "place").withColumns({"copy": F.lit(0), "place": F.lit(0.0)})
    exponent = _solve(shares, total, largest, max_repeats, entropy, budget)
    norm = shares.agg(F.sum(F.pow(F.col("tokens") / total, F.lit(exponent)))).first()[0]
    laid_out = budget or (largest / total) ** (1 - exponent) * norm * total
    repeats = F.pow(F.col("tokens") / total, F.lit(exponent)) / norm * laid_out / F.col("tokens")
    plan = shares.select("_source", F.col("tokens").alias("_tokens"), F.ceil(F.col("rows") / block_rows).alias("_blocks"),
                         F.round(repeats, 9).alias("_repeats"))

    copies = rows.join(small_side(plan), "_source").withColumn("copy", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("_repeats") - 1, F.lit(0)).cast("int"))))
    copies = copies.withColumn("_order", F.xxhash64("doc_id", "copy", F.lit(seed))).withColumn("_block", F.pmod("_order", "_blocks"))
    blocks = copies.groupBy("_source", "copy", "_block").agg(F.sum("_size").alias("_held"))
    before = blocks.select("_source", "copy", "_block", (F.sum("_held").over(
        Window.partitionBy("_source", "copy").orderBy(F.xxhash64("_block", "copy", F.lit(seed)), "_block")) - F.col("_held")).alias("_before"))
    inside = F.sum("_size").over(Window.partitionBy("_source", "copy", "_block").orderBy("_order", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col("_size")
    placed = copies.withColumn("_inside", inside).join(before, ["_source", "copy", "_block"])
    place = (F.col("copy") * F.col("_tokens") + F.col("_before") + F.col("_inside")) / (F.col("_repeats") * F.col("_tokens"))
    return placed.withColumn("place", place).where("place < 1").select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("copy", "place")], "copy", "place")


def _solve(shares: DataFrame, total: float, largest: float, max_repeats: float | None, entropy: float | None, budget: int | None) -> float:
    """Bisect the exponent, some values at a time, over the table of sources."""
    low, high = 0.0, 1.0
    share = F.col("tokens") / total
    for _ in range(PASSES):
        tried = [low + (high - low) * k / TRIED for k in range(TRIED + 1)]
        found = shares.agg(*[x for a in tried for x in (
            F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.log(share)), F.max(F.pow(share, F.lit(a - 1))))]).first()
        fits = []
        for k, a in enumerate(tried):
            norm, logs, most = found[3 * k : 3 * k + 3]
            if entropy is not None:  # falls as the exponent grows
                fits.append(math.log(norm) - a * logs / norm < entropy)
            else:
                passes = most / norm * budget / total if budget else most / (largest / total) ** (a - 1)
                fits.append(max_repeats is None or passes <= max_repeats)
        first = fits.index(True) if True in fits else TRIED
        low, high = tried[max(first - 1, 0)], tried[first]
    return high
