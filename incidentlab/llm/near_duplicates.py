"""Group documents whose word shingles overlap by a Jaccard similarity, through a token-group matrix."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from incidentlab.llm.shared_keys import into_blocks, totals
from incidentlab.llm.words import hash_words, rolling
from incidentlab.operators.components import connected_components
from incidentlab.session import cut_lineage

SET = "doc_id bigint, n_shingles bigint, digest binary, tokens binary, shared array<bigint>, common bigint"
LINK = "a bigint, b bigint"
#: Shingles whose rows hold more than this part of all tokens are spread over several tasks.
PARTS = 1000


def group_near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5, group_tokens: int = 100_000) -> DataFrame:
    """The number of shingles of each document, and the smallest doc_id it is linked with over any path.

    Words between blanks are compared with A-Z lowered. Two documents link when at least `percent` of
    the shingles that either has are in both. A text with fewer than `size` words has one shingle, all
    of it. Without words there are none, and nothing links; then `component_id` is the own doc_id.

    1. A shingle that only one document has can't be shared. Documents with too many of these are done.
    2. The rest are reduced to one row for each distinct set. Rows whose most common shingle is the same
       are likely alike and form a group, split where it has more than about `group_tokens` shingles. Each row that is
       similar to the first of its likes is linked with it, and counts as settled with all others there.
    3. The matrix holds each group's union of rare shingles. Groups that share one and aren't settled as a
       whole are opened: a row is compared with a group's members only if enough of it is in their union.

    Every pair of similar documents is linked directly or over others. Repeated rows are similar to each
    other; null doc_ids take part but name no component. Other columns are ignored.
    """
    def shingles(texts):
        words = hash_words(texts, fold_case=True)
        room, count = words.room(), np.diff(words.first)
        at = np.flatnonzero(room >= size)
        short = words.first[:-1][(count > 0) & (count < size)]
        at = np.concatenate([at, short])
        keys = rolling(words.hashes, at, at + np.minimum(room[at], size))
        owner = np.searchsorted(words.first, at, "right") - 1
        order = np.lexsort((keys, owner))
        keys, owner = keys[order], owner[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        return keys[new], np.searchsorted(owner[new], np.arange(len(count) + 1))

    def keys_of(table: pa.Table) -> np.ndarray:
        return shingles(table.column("text"))[0]

    def sets(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, first = shingles(table.column("text"))
        held = totals(keys, answers)
        rows, seen = [], set()
        for doc_id, a, b in zip(table.column("doc_id").to_pylist(), first[:-1], first[1:]):
            n, own, often = int(b - a), keys[a:b], held[a:b]
            digest = tokens = shared = common = None
            if n and 100 * int(np.count_nonzero(often > 1)) >= percent * n:
                digest = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                if digest not in seen:
                    seen.add(digest)
                    rare = np.lexsort((own, often))[: n - -(-percent * n // 100) + 1]
                    tokens, common = own.tobytes(), int(own[np.argmax(often)].astype(np.int64))
                    shared = own[rare[often[rare] > 1]].astype(np.int64)
            rows.append((doc_id, n, digest, tokens, shared, common))
        columns = zip(*rows)
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.int64())
        return pa.Table.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], ["doc_id", "n_shingles", "digest", "tokens", "shared", "common"])

    blocks = into_blocks(docs)
    found = cut_lineage(blocks.visit(sets, SET, blocks.count(keys_of, rough=True)))
    first_ids = found.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("id"))
    likes = (found.where("tokens IS NOT NULL").groupBy("digest").agg(F.first("tokens").alias("tokens"), F.first("shared").alias("shared"), F.first("common").alias("common"))
             .join(first_ids.where("id IS NOT NULL"), "digest").drop("digest"))
    likes = cut_lineage(likes.where(F.size("shared") > 0))

    heads = cut_lineage(likes.groupBy("common").agg(F.min(F.struct("id", "tokens")).alias("head"), F.sum(F.length("tokens") / 8).alias("size")))
    # Rows of a frequent shingle are dealt to parts, each with a copy of the head. At most PARTS shingles are that frequent.
    part_tokens = max(group_tokens, (heads.agg(F.sum("size")).first()[0] or 0) / PARTS)
    hot = heads.where(F.col("size") > part_tokens).select("common", F.ceil(F.col("size") / part_tokens).alias("parts"))
    dealt = likes.join(F.broadcast(hot), "common", "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64("id"), "parts"), F.lit(0)))
    copies = heads.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.ceil(F.col("size") / part_tokens), F.lit(1)) - 1)))
    settled = cut_lineage(dealt.join(copies, ["common", "part"]).select(
        "id", "tokens", "shared", F.xxhash64("common", F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / group_tokens))).alias("group"),
        F.col("head.id").alias("head"), F.when(F.col("head.id") != F.col("id"), F.col("head.tokens")).alias("other"),
    ).mapInArrow(_settle(percent), "id bigint, tokens binary, shared array<bigint>, `group` bigint, head bigint"))

    heads = settled.groupBy("group").agg(F.min("head").alias("low"), F.max("head").alias("high"))
    matrix = settled.select(F.explode("shared").alias("token"), "group").distinct().join(heads, "group")
    # Of the tokens that stand in the same groups, one tells all.
    open_tokens = matrix.groupBy("token").agg(
        F.min("low").alias("lowest"), F.max("high").alias("highest"), F.count("*").alias("groups"),
        F.sum(F.xxhash64("group").cast("decimal(20)")).alias("row"),
    ).where("lowest < highest").groupBy("groups", "row").agg(F.min("token").alias("token"))
    matrix = cut_lineage(matrix.join(open_tokens.select("token"), "token"))
    pairs = matrix.alias("x").join(matrix.alias("y"), F.expr(
        "x.token = y.token AND x.group <= y.group AND least(x.low, y.low) < greatest(x.high, y.high)")).select(
        F.col("x.group").alias("one"), F.col("y.group").alias("two")).distinct()
    members = settled.groupBy("group").agg(F.collect_list(F.struct("id", "head", "tokens")).alias("members"))
    opened = pairs.join(members.select(F.col("group").alias("one"), F.col("members").alias("ours")), "one").join(
        members.select(F.col("group").alias("two"), F.col("members").alias("theirs")), "two")
    links = settled.select(F.col("id").alias("a"), F.col("head").alias("b")).unionAll(
        opened.select("ours", "theirs").mapInArrow(_open(percent), LINK))

    groups = first_ids.join(connected_components(links), F.col("id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    return found.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _similar(both: np.ndarray, one: int, other: np.ndarray, percent: int) -> np.ndarray:
    return 100 * both >= percent * (one + other - both)


def _settle(percent: int):
    """Keep `head` where a row is similar to it; else the row is its own head."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = []
            for own, tokens, head, other in zip(*(batch.column(c).to_pylist() for c in ("id", "tokens", "head", "other"))):
                if other is not None:
                    mine, theirs = np.frombuffer(tokens, np.uint64), np.frombuffer(other, np.uint64)
                    both = len(np.intersect1d(mine, theirs, assume_unique=True))
                    head = head if _similar(both, len(mine), len(theirs), percent) else own
                heads.append(head)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "tokens", "shared", "group")), pa.array(heads, pa.int64())], ["id", "tokens", "shared", "group", "head"])

    return settle


def _open(percent: int):
    """Links between the members of two groups that aren't settled with each other."""
    def compare(ours: list[dict], theirs: list[dict]) -> Iterator[tuple[int, int]]:
        sets = [np.frombuffer(x["tokens"], np.uint64) for x in theirs]
        sizes, ids, heads = np.array([*map(len, sets)]), np.array([x["id"] for x in theirs]), np.array([x["head"] for x in theirs])
        tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        union = np.unique(tokens)
        for x in ours:
            mine = np.frombuffer(x["tokens"], np.uint64)
            if 100 * np.count_nonzero(np.isin(mine, union, assume_unique=True)) < percent * len(mine):
                continue
            both = np.bincount(owner[np.isin(tokens, mine)], minlength=len(sets))
            near = _similar(both, len(mine), sizes, percent) & (heads != x["head"])
            for head in np.unique(heads[near]):  # one link is enough for all that are settled together
                yield x["id"], int(ids[near & (heads == head)][0])

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                found = [*compare(batch.column("ours")[k].as_py(), batch.column("theirs")[k].as_py())]
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return compare_all
