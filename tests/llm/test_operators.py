"""Corpus operators against plain Python over small texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from incidentlab.llm import (
    byte_dedup, decontaminate, line_templates, mixture, near_duplicates, quality_classifier, quality_rules, records, substring_dedup, tokens,
)

SCHEMA = "doc_id bigint, text string, source string, n_words string, block string, label string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Prose with copies, near copies, a passage that many texts share, and odd texts."""
    random.seed(5)
    words = ["".join(random.choices("abcdeéßж", k=random.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(random.choices(words, k=n))
    passage, base = prose(60), prose(120).split()
    found = [prose(random.randint(1, 150)) for _ in range(40)]
    found += [f"{prose(20)}\n{passage} {prose(9)}" for _ in range(12)] + found[:5]
    for _ in range(10):
        near = list(base)
        near[random.randrange(120)] = "Changed"
        found.append(" ".join(near))
    return [*found, None, "", " \n\t ", "a", "A", "x" * 450, "ab " * 200, "one two three", "One two  three\n", prose(6000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, one row of them twice, with other columns whose names operators use themselves."""
    rows = [(i, t, f"s{i % 3 if i % 2 else 0}", "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def all_rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def covered(items, size, counts):
    out = np.zeros(len(items), bool)
    for i in range(len(items) - size + 1):
        if counts[items[i : i + size]] > 1:
            out[i : i + size] = True
    return out


def test_covers_reach_every_distance():
    for period, cover in substring_dedup.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_repeated_word_sequences_go(docs, empty):
    rows = [(i, tuple(WORD.findall(t))) for i, t in all_rows(docs)]
    counts = Counter(w[k : k + 35] for _, w in rows for k in range(len(w) - 34))
    want = []
    for i, words in rows:
        gone = covered(words, 35, counts)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        want.append((i, len(words), int(gone.sum()), hashlib.sha256(kept.encode()).hexdigest()))
    got = substring_dedup.remove_repeats(docs).drop("removed").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_repeated_byte_strings_go(docs, empty):
    rows = [(i, t.encode()) for i, t in all_rows(docs)]
    counts = Counter(b[k : k + 200] for _, b in rows for k in range(len(b) - 199))
    want = []
    for i, data in rows:
        gone = covered(data, 200, counts)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        want.append((i, len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), hashlib.sha256(kept).hexdigest()))
    got = byte_dedup.remove_repeated_bytes(docs).drop("spans").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert byte_dedup.remove_repeated_bytes(empty).count() == 0


def test_near_duplicates_share_a_component(docs, empty):
    sets = {}
    for i, text in all_rows(docs):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    lead = {i: i for i in sets}
    for _ in range(20):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    lead[a] = lead[b] = min(lead[a], lead[b])
    got = near_duplicates.group_near_duplicates(docs, group_tokens=300).collect()
    assert len(got) == len(sets) + 1
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), lead[i]) for i, s in sets.items()}
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_benchmark_passages_are_found_in_place(spark, docs, texts, empty):
    long = next(t for t in texts if t and len(t.split()) > 100)
    items = [(1, "Zero " + " ".join(long.upper().split()[20:33])), (2, "one, TWO; three"), (3, None), (4, "--"), (2, "a")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    whole = decontaminate.find_leaks(docs, benchmark).collect()
    parts = decontaminate.find_leaks(docs, benchmark, part_bytes=30).collect()
    assert sorted(map(tuple, whole)) == sorted(map(tuple, parts))
    by_text = {texts[r.doc_id]: r for r in whole}
    assert by_text["One two  three\n"].n_hit == 3 and by_text["A"].n_items == 1 and not by_text[""].contaminated
    for row in whole:
        for span in row.spans:
            cut = texts[row.doc_id].encode()[span.first_byte : span.last_byte]
            assert len(cut.translate(decontaminate.FOLD).split()) == span.stop - span.start
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert decontaminate.find_leaks(empty, benchmark).count() == 0


def test_benchmark_items_without_an_id_are_found(spark):
    docs = spark.createDataFrame([(1, "so one two three four"), (2, "five six"), (3, "seven")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(None, "two three"), (None, "five"), (7, "five six"), (None, None)], "item_id bigint, text string")
    for part_bytes in (1 << 20, 5):
        got = {r.doc_id: (r.n_hit, r.n_items, r.contaminated) for r in decontaminate.find_leaks(docs, benchmark, part_bytes=part_bytes).collect()}
        assert got == {1: (2, 0, True), 2: (2, 1, True), 3: (0, 0, False)}


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokens.vocabulary_file("word_bpe_49k.json")


def test_tokens_equal_the_library(spark, docs, vocabulary, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    odd = spark.createDataFrame([(900, "It's<|endoftext|>é é  x y 12 'S don't\x0bgo"), (901, "👍🏽 ﬁ İ")], "doc_id bigint, text string")
    docs = docs.select("doc_id", "text").unionAll(odd)
    ids = sorted((i, library.encode(t, add_special_tokens=False).ids) for i, t in all_rows(docs))
    got = tokens.count_tokens(docs, vocabulary).select("doc_id", "n_tokens").collect()
    assert sorted(map(tuple, got)) == [(i, len(x)) for i, x in ids]
    folder = tmp_path.as_uri() + "/records"
    back = records.read_records(records.write_records(docs, folder, vocabulary), folder).collect()
    start, want = 0, []
    for i, x in ids:
        want.append((i, start, len(x) + 1, zlib.crc32(np.array([*x, 1], "<u4").tobytes())))
        start += len(x) + 1
    assert sorted(map(tuple, back)) == want


def test_token_pieces_join_like_whole_texts(vocabulary):
    """Made-up mixtures of letters, marks, accents, blanks and special strings, some of them broken."""
    parts = ["a", "Be", "'s", "'", ".", ",", "?!", ";", "é", "Ç", "İ", "\u0301", "\u0958", "ß", "1", "²", " ", "\n", "\x85", "\xa0", "\x1c",
             "<|endoftext|>", "<|", "|>", "endoftext", "中", "\u1100", "\u1161", "🙂", "'RE"]
    pick = random.Random(3)
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(20_000)] + [None]
    machine = tokens.Transducer(vocabulary)
    ids, first = machine.ids(pa.array(texts))
    want = [x.ids for x in machine.tokenizer.encode_batch([x or "" for x in texts], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == want
    assert machine.counts(pa.array(texts)).tolist() == [*map(len, want)]


def test_damaged_records_are_noticed():
    import io

    data = records.frame(b"payload") + records.frame(b"")
    assert [*records.unframe(io.BytesIO(data))] == [b"payload", b""]
    for k in range(len(data)):  # corrupted on purpose
        with pytest.raises(ValueError):
            [*records.unframe(io.BytesIO(data[:k] + bytes([data[k] ^ 1]) + data[k + 1 :]))]


def test_rules_measure_and_judge(spark, docs, empty):
    for row in quality_rules.clean_lines(docs).collect():
        words = WORD.findall(row.text or "")
        counts = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        assert int(row.n_words) == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_repeat_words == covered(tuple(words), 5, counts).sum()
    lines = ["The harbour was quiet, and the boats came back before the storm.", "Home | News | Shop | Help", "SALE!! NOW!! BUY!!", "Accept cookies to go on"]
    judged = quality_rules.clean_lines(spark.createDataFrame([(1, "\n".join([lines[0]] * 1 + [lines[0][::-1]] + lines[1:2])), (2, "\n".join(lines))], "doc_id int, text string"))
    assert [r.kept for r in judged.orderBy("doc_id").collect()] == [True, False]
    assert [r.cleaned for r in judged.where("doc_id = 2").collect()] == [lines[0]]
    assert quality_rules.clean_lines(empty).count() == 0


def test_recurring_lines_with_variable_fields_go(spark, empty):
    letters = "abcdefghijkl"
    rows = [(i, f"{x * 5} met {x * 3} and {x * 4}\nServed by host {x * 4} in {i * 37} ms today\n\nok") for i, x in enumerate(letters)]
    got = line_templates.drop_recurring_lines(spark.createDataFrame([*rows, (50, None), (51, "Served by nobody at all in years")], "doc_id bigint, text string")).collect()
    by_id = {r.doc_id: r for r in got}
    assert all("Served" not in by_id[i].kept_text and by_id[i].kept_text.endswith("\n\nok") for i in range(12))
    assert by_id[50].n_lines == 0 and by_id[51].n_removed == 0
    assert line_templates.drop_recurring_lines(empty).count() == 0


def test_lines_of_more_than_255_documents_go(spark):
    docs = spark.createDataFrame([(i, "all rights reserved here") for i in range(300)], "doc_id bigint, text string")
    removed = lambda least: {r.n_removed for r in line_templates.drop_recurring_lines(docs, min_docs=least).collect()}
    assert removed(300) == {1} and removed(301) == {0}


def test_mixture_keeps_weights_and_documents(docs, empty):
    size = F.lit(10)
    mixed = mixture.mix_sources(docs, max_repeats=1.5, tokens=size, block_rows=4)
    rows = mixed.collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
    before, after = Counter(r.source for r in docs.collect()), Counter(r.source for r in rows)
    ratios = {s: after[s] / n for s, n in before.items()}
    assert ratios["s0"] == 1 and 1.4 <= max(ratios.values()) <= 1.6 and all(0 <= r.place < 1 for r in rows)
    even = mixture.mix_sources(docs, max_repeats=None, entropy=np.log(3) - 1e-4, budget=600, tokens=size).groupBy("source").count().collect()
    assert all(abs(r["count"] - 20) <= 2 for r in even)
    assert mixture.mix_sources(empty).count() == 0


def test_pipeline_records_follow_the_mixture(spark, vocabulary, tmp_path):
    """Ids run by source, so records in order of ids would hold one source after the other."""
    docs = spark.createDataFrame([(i, f"text {i}", "large" if i < 80 else "small") for i in range(100)], "doc_id bigint, text string, source string")
    mixed = str(tmp_path / "mixed")
    corpus_pipeline.mix(spark, docs, "").write.parquet(mixed)
    expected = [r.doc_id for r in spark.read.parquet(mixed).orderBy("place", "doc_id").collect()]
    got = [r.doc_id for r in corpus_pipeline.encode(spark, spark.read.parquet(mixed), "").orderBy("start").collect()]
    assert got == expected and len(got) > 100
    assert 0 < sum(i >= 80 for i in got[: len(got) // 2]) < sum(i >= 80 for i in got)


def test_classifier_learns_quality_from_other_rows(spark, texts, empty):
    random.seed(2)
    good = [t for t in texts if t and len(t.split()) > 20 and "ab ab" not in t]
    noisy = [" ".join(f"{w}{random.choice('#$%')}" for w in t.split()) for t in good]
    rows = [(i, t, int(i % 2 == 0)) for i, t in enumerate(x for pair in zip(good, noisy) for x in pair)]
    table = spark.createDataFrame([*rows, (999, None, None)], "doc_id bigint, text string, quality int")
    got = quality_classifier.score_quality(table, table.select("doc_id", "quality"), F.col("doc_id") % 5 != 0).collect()
    held = [(r.score, rows[r.doc_id][2]) for r in got if r.doc_id % 5 == 0 and r.doc_id < 999]
    assert len(got) == len(rows) + 1 and min(s for s, q in held if q) > max(s for s, q in held if not q)
    blind = quality_classifier.score_quality(table, table.select("doc_id", "quality").limit(0), F.lit(True))
    assert {r.score for r in blind.collect()} == {0.5}
    assert quality_classifier.score_quality(empty, table.select("doc_id", "quality"), F.lit(True)).count() == 0


def test_classifier_tells_texts_apart_by_their_words(spark):
    """Made-up texts, all in plain lower case without repeated words: only the words themselves differ."""
    random.seed(3)
    kinds = [["".join(random.choices("abcdefgh", k=6)) for _ in range(60)] for _ in range(2)]
    rows = [(i, " ".join(random.sample(kinds[i % 2], 30)), i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    got = quality_classifier.score_quality(table, table.select("doc_id", "quality"), F.col("doc_id") % 5 != 0).collect()
    held = [(r.score, r.doc_id % 2) for r in got if r.doc_id % 5 == 0]
    assert min(s for s, q in held if q) > 0.5 > max(s for s, q in held if not q)


def test_word_vectors_add_up_their_neighbours(spark):
    texts = ["red fox ran", "Fox ran off", None, "alone"]
    table = quality_classifier.index_vectors()
    vectors = quality_classifier.word_vectors(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), table)
    red, fox, ran, off, alone = quality_classifier.hash_words(pa.array(["red fox ran off alone"])).hashes[:, None]
    index = lambda word: table[quality_classifier._slot(word)][0]
    expected = index(red) + 2 * index(ran) + index(off)
    assert np.allclose(vectors[quality_classifier._row(fox)][0], expected / np.linalg.norm(expected), atol=1e-6)
    assert not vectors[quality_classifier._row(alone)].any()
