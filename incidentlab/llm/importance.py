"""Draw documents that resemble a target corpus, by importance weights over hashed runs of words."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from incidentlab.llm.checksums import span_checksums
from incidentlab.llm.tokens import slices
from incidentlab.llm.words import text_buffer
from incidentlab.session import cut_lineage

#: Lower-cases A-Z, keeps digits, a-z and every byte of other letters, and makes all else a blank.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)
#: Longest run of words that is a feature, and words whose features are hashed at a time.
LONGEST, WORDS = 3, 1 << 18
#: Bytes of text handled at a time.
SLICE = 2 << 20
NEW = ("n_words", "n_features", "weight", "score")


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """The documents that `rank_documents` draws, whole rows, with their n_words, n_features, weight and score."""
    gains = bucket_gains(docs, target, buckets)
    ranked = _ranked(_weighed(docs.select("doc_id", "text"), gains, seed, keep_text=False), percent, min_words)
    last = ranked.where("rank IS NOT NULL").agg(F.max(F.struct("rank", "score", "doc_id")).alias("last")).first().last
    rows = _weighed(docs, gains, seed)
    if last is None:
        return rows.where("false")
    above = (F.col("score") > last.score) | (F.col("score") == last.score) & (_order_id() <= (-(2**63) if last.doc_id is None else last.doc_id))
    return rows.where(above & (F.col("n_words") >= min_words))


def rank_documents(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Weigh every document by how much more common its features are in `target` than in `docs`, and rank a draw.

    Features are runs of one to three words. A document's weight adds up the gains of its features'
    buckets; its score adds Gumbel noise that depends on `seed` and its id, so that taking the highest scores
    draws without replacement in proportion to exp(weight / 1000). Of the documents with `min_words` words,
    `percent` in a hundred get a rank, from 1; all others have a null rank.

    A null or wordless text has no features and weight 0. Equal scores go to the smaller id, and a null id
    comes first. Repeated rows are weighed and ranked each. An empty table gives an empty result,
    and an empty target is as good as one in which all buckets are equally rare. Other columns are ignored.
    """
    rows = _weighed(docs.select("doc_id", "text"), bucket_gains(docs, target, buckets), seed, keep_text=False)
    return _ranked(rows, percent, min_words).select("doc_id", "n_features", "weight", "score", "rank")


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """For each bucket, 1000 times the logarithm of its share in `target` over its share in `docs`, rounded down."""
    source, wanted = (_bucket_counts(x, buckets) for x in (docs, target))
    all_source, all_wanted = float(sum(source) + buckets), float(sum(wanted) + buckets)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_wanted))) for s, t in zip(source, wanted)], np.int64)


def _bucket_counts(docs: DataFrame, buckets: int) -> list[int]:
    """Features of a whole table in each bucket; every task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for part in slices(batches, most=SLICE):
            for _, found in _features(part.column("text"), buckets)[1]:
                held += np.bincount(found, minlength=buckets)
        full = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), pa.array(held[full])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = [0] * buckets
    for row in rows:
        counts[row.bucket] = row.n
    return counts


def _features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Words of each text, and the features of all texts in parts: the text of each, and its bucket."""
    nothing, blank = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    data, offsets = text_buffer(pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), nothing, blank))  # a blank ends every text
    data = FOLD[data]
    inside = data != 32
    after = np.zeros(len(data), bool)
    after[1:] = inside[:-1] & ~inside[1:]
    until = np.searchsorted(np.flatnonzero(after), offsets)
    data = data[inside | after]  # words with one blank after each
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    text = np.repeat(np.arange(len(texts)), np.diff(until))

    def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for low in range(0, len(ends), WORDS):
            for size in range(1, LONGEST + 1):
                high = min(low + WORDS, len(ends) - size + 1)
                for first in range(low, min(low + size, high)):  # every size-th word begins spans that don't overlap
                    begin, last = slice(first, high, size), slice(first + size - 1, high + size - 1, size)
                    sums = span_checksums(data, starts[begin], ends[last])
                    whole = text[begin] == text[last]
                    yield text[begin][whole], sums[whole] % np.uint32(buckets)

    return np.diff(until), found()


def _weighed(docs: DataFrame, gains: np.ndarray, seed: int, keep_text: bool = True) -> DataFrame:
    """Add n_words, n_features, weight and score to the rows; columns of these names are replaced."""
    docs = docs.drop(*NEW)
    kept = [c for c in docs.columns if keep_text or c != "text"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, most=SLICE):
            words, found = _features(part.column("text"), len(gains))
            total = np.zeros(len(words), np.int64)
            for text, bucket in found:
                sums = np.concatenate([[0], np.cumsum(gains[bucket])])
                edges = np.searchsorted(text, np.arange(len(words) + 1))
                total += np.diff(sums[edges])
            n_features = sum(np.maximum(words - size, 0) for size in range(LONGEST))
            new = [pa.array(x.astype(np.int64)) for x in (words, n_features, total)]
            yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + new, [*kept, *NEW[:3]])

    schema = StructType([docs.schema[c] for c in kept] + [StructField(c, LongType()) for c in NEW[:3]])
    return docs.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + _noise(seed))


def _noise(seed: int) -> Column:
    """1000 times a Gumbel variate that a document's id decides, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def _order_id() -> Column:
    return F.coalesce("doc_id", F.lit(-(2**63)))


def _ranked(rows: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Rank over all rows: sorted ranges, each of which begins where the ranges before it end."""
    rows = cut_lineage(rows)
    drawn = rows.where(F.col("n_words") >= min_words).count() * percent // 100
    order = [F.col("n_words") < min_words, F.col("score").desc(), _order_id()]
    place = F.monotonically_increasing_id()
    placed = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumns({
        "_range": F.shiftright(place, 33), "_place": place.bitwiseAND(F.lit((1 << 33) - 1))}))
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_rows"))
    before = sizes.select("_range", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_before"))
    rank = F.col("_before") + F.col("_place") + 1
    return placed.join(before, "_range").withColumn("rank", F.when(rank <= drawn, rank)).drop("_range", "_place", "_before")
