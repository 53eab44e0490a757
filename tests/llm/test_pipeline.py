"""The corpus pipeline over odd rows: every document that leaves must have a reason of its own. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, leak string, kept string, cleaned string, n_words string, "
          "spans string, items string, `a.b` string")


def prose(seed: int, n: int = 40) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    passage = prose(99, 12)
    texts = [
        (1, prose(1)), (2, prose(2)), (3, f"{prose(3)} {passage}"),  # the last one holds a benchmark item
        (None, prose(4)), (None, prose(5)), (None, f"{prose(6)} {passage}"),
        (7, prose(7)), (7, f"{prose(8)} {passage}"),  # one id, two texts
        (8, prose(1)), (9, prose(9)), (9, prose(9)),  # a copy of 1, and a repeated row
        (10, None), (11, ""), (12, "too short"),
    ]
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None, "s" if k % 3 else None, None, *["own"] * 7) for k, (i, t) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q", passage), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_only_documents_with_a_reason_leave(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda rows: sorted((-1 if r.doc_id is None else r.doc_id) for r in rows.collect())
    docs_in = docs
    for (name, stage), left in zip(corpus_pipeline.STAGES[:3], (
        [-1, -1, -1, 1, 2, 3, 7, 7, 8, 9, 9],
        [-1, -1, -1, 1, 2, 3, 7, 7, 9],
        [-1, -1, 1, 2, 7, 9],
    )):
        docs = stage(spark, docs, folder)
        assert docs.columns == docs_in.columns and ids(docs) == left, name
    assert {r.text for r in docs.collect()} == {prose(k) for k in (1, 2, 4, 5, 7, 9)}
    assert {r["a.b"] + r.kept + r.leak for r in docs.collect()} == {"ownownown"}


def test_whole_pipeline_writes_what_is_left(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == {None, 1, 2, 7, 9} and all(r.n_tokens > 40 for r in rows)
