"""Importance draws, fill-in-the-middle examples and chat masks against plain Python, over texts made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from incidentlab.llm import chat, fill_in_middle, importance, jobs, tokens
from incidentlab.llm.checksums import BLOCK, span_checksums

SCHEMA = "doc_id bigint, text string, weight string, form string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " \n", "<P>", "a <M b", "é", "x" * 1000, "中文" * 300 + " end", "One  TWO\tthree", "<S" * 50]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    words = ["harbour", "Boat", "stürm", "7", "x1", "--", "中", "🙂!", "<P", "S>", "\n"]
    return ODD + [" ".join(pick.choices(words, k=pick.randint(1, 90))) for _ in range(120)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20], rows[20]], SCHEMA).repartition(3)


def test_checksums_of_spans_of_any_length():
    pick = random.Random(1)
    data, starts, ends = bytearray(b"?"), [], []
    for size in (1, 2, BLOCK - 1, BLOCK, BLOCK + 1, 2 * BLOCK, 5, 77_777, 3 * BLOCK + 1, 4):
        starts.append(len(data))
        data += pick.randbytes(size)
        ends.append(len(data))
        data += b"?" * pick.randint(0, 1)
    sums = span_checksums(np.frombuffer(data, np.uint8), np.array(starts), np.array(ends))
    assert sums.tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 500 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_importance_ranks_equal_plain_python(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(importance, "WORDS", 50)  # features that cross a boundary between parts
    target = spark.createDataFrame([("boat harbour boat",), (None,), ("The boat",)], "text string")
    rows = [(r.doc_id, *features(r.text)) for r in docs.collect()]
    source, wanted = Counter(b for _, _, f in rows for b in f), Counter(b for r in target.collect() for b in features(r.text)[1])
    totals = sum(source.values()) + 500, sum(wanted.values()) + 500
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * totals[0] / ((source[b] + 1) * totals[1])))
    scored = []
    for i, n_words, found in rows:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        scored.append((n_words < 20, -weight - math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), i, len(found), weight))
    drawn = sum(not x[0] for x in scored) * 30 // 100
    want = [(i, n, weight, -score, k + 1 if k < drawn else None) for k, (_, score, i, n, weight) in enumerate(sorted(scored))]
    got = importance.rank_documents(docs, target, percent=30, buckets=500).collect()
    order = lambda r: (r[0], r[4] or 0)
    assert drawn > 10 and sorted(map(tuple, got), key=order) == sorted(want, key=order)
    sample = importance.draw_documents(docs, target, percent=30, buckets=500).collect()
    assert {r.doc_id for r in sample} == {r[0] for r in want if r[4]} and all(r.text == texts[r.doc_id] and r.form == "own" for r in sample)


def test_importance_of_empty_tables(spark, docs):
    none = docs.limit(0)
    assert importance.rank_documents(none, docs).count() == 0 and importance.draw_documents(none, docs).count() == 0
    ranks = importance.rank_documents(docs, none, percent=100, min_words=0).collect()
    assert sorted(r["rank"] for r in ranks) == [*range(1, docs.count() + 1)]
    assert importance.draw_documents(docs, none, percent=0).count() == 0


def test_middle_examples_equal_plain_python(docs):
    unit, marks = re.compile(r"[A-Za-z]+|[^A-Za-z]"), ("<P>", "<S>", "<M>")
    forms = set()
    for row in fill_in_middle.restore_texts(fill_in_middle.to_examples(docs)).collect():
        text = next(r.text for r in docs.where(f"doc_id = {row.doc_id}").take(1)) or "" if row.doc_id < len(ODD) else row.restored
        digest = hashlib.sha256(f"1:{row.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        units = unit.findall(text)
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form = "plain" if not text or any(m in text for m in marks) or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output, row.restored) == (len(units), form, *sizes, output, text)
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}


def test_restored_texts_are_the_documents(docs):
    back = fill_in_middle.restore_texts(fill_in_middle.to_examples(docs, percent=100)).select("doc_id", "restored")
    assert sorted(map(tuple, back.collect())) == sorted((r.doc_id, r.text or "") for r in docs.collect())
    assert fill_in_middle.to_examples(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokens.vocabulary_file(jobs.EXACT_VOCABULARY)


#: Made-up chat turns, with marks and broken marks inside.
TURNS = [
    (1, 0, "user", "Hello"), (1, 1, "assistant", "Hi <turn>\\<\\says></turn>"), (1, 2, "assistant", "</turn> 🙂é\n\n"), (1, 3, "user", "<\\/turn>"),
    (2, 1, "assistant", None), (2, 0, None, "no role"), (2, 2, "<says>", "<"), (2, 3, "assistant", " <|endoftext|> "),
    (3, None, "assistant", "first"), (3, 1, "assistant", "same"), (3, 1, "assistant", "same"), (None, 1, "assistant", "a"), (None, 0, "user", ""),
]


def test_masks_cover_the_assistant_exactly(spark, vocabulary):
    turns = spark.createDataFrame([(*t, "own") for t in TURNS], "conv_id bigint, turn bigint, role string, text string, tokens string").repartition(4)
    formatted = chat.format_conversations(turns, vocabulary)
    back = {r.conv_id: r for r in chat.read_conversations(formatted, vocabulary).collect()}
    for conv in (1, 2, 3, None):
        rows = [(role or "", text or "") for c, _, role, text in sorted((t for t in TURNS if t[0] == conv), key=lambda t: -1 if t[1] is None else t[1])]
        assert [tuple(x) for x in back[conv].turns] == rows
        assert back[conv].learnt == [text for role, text in rows if role == "assistant" and text]
    library = chat.encoder(vocabulary)
    for row in formatted.collect():
        assert len(row.tokens) == len(row.learn) and library.decode(row.tokens, skip_special_tokens=False) == row.formatted
    assert chat.format_conversations(turns.limit(0), vocabulary).count() == 0


def test_escaped_marks_come_back():
    pick = random.Random(2)
    parts = ["<", "\\", "turn>", "/turn>", "says>", "<turn>", "</turn>", "<says>", "a", "\n"]
    for _ in range(5000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 9)))
        assert chat.unescape(chat.escape(text)) == text and not any(mark in chat.escape(text) for mark in chat.MARKS)
