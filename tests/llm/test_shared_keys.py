"""Corpus-wide key counts against a plain count, with blocks small enough to need relays."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from incidentlab.llm.shared_keys import into_blocks, totals
from incidentlab.llm.words import hash_words


@pytest.fixture(scope="module")
def docs(spark):
    """Numbered words, of which one is in every text; half of the texts have no id."""
    texts = [" ".join(["all", *(f"w{(i * j) % 977}" for j in range(150))]) for i in range(400)]
    return spark.createDataFrame([(i if i % 2 else None, t) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(4)


def keys_of(table):
    return hash_words(table.column("text")).hashes


def count_words(table, answers):
    keys = keys_of(table)
    held = totals(keys, answers, 0, np.uint32)
    return pa.table({"key": pa.array(keys.astype(np.int64)), "held": pa.array(held.astype(np.int64))})


@pytest.mark.parametrize("range_bytes, relays", [(1 << 20, False), (1 << 10, True)])
def test_every_block_learns_the_counts_of_the_corpus(docs, range_bytes, relays):
    blocks = into_blocks(docs, 1 << 14, range_bytes, highest=10_000)
    assert bool(blocks.spans) == relays
    got = {tuple(r) for r in blocks.visit(count_words, "key bigint, held bigint", blocks.count(keys_of)).distinct().collect()}
    words = Counter(w for r in docs.collect() for w in r.text.split())
    assert sorted(n for _, n in got) == sorted(words.values())


def test_blocks_keep_their_size_in_a_larger_corpus(docs):
    larger = docs.crossJoin(docs.sparkSession.range(8)).select("doc_id", F.concat("text", F.lit(" "), "id").alias("text"))
    for corpus in (docs, larger):
        rows = into_blocks(corpus, 1 << 14, 1 << 8).rows
        sizes = [r[0] for r in rows.groupBy("block").agg(F.sum(F.octet_length("text"))).collect()]
        assert max(sizes) < 3 << 14
