"""Find passages of benchmark items in a corpus with one Aho-Corasick automaton."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from incidentlab.llm.tokens import slices
from incidentlab.session import cut_lineage

#: Lower-cases A-Z, keeps digits, a-z and every byte of other letters, and makes all else a blank.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: Benchmark text in one automaton. It takes about 0.5 GB for each MB, in every Python worker.
PART_BYTES = 3 << 19

SPAN = "struct<start:int,stop:int,first_byte:bigint,last_byte:bigint>"
FOUND = {"n_words": "bigint", "spans": f"array<{SPAN}>", "items": "array<string>"}

#: The automaton that this process built last, by the name of its passages.
_BUILT: dict[str, ahocorasick.Automaton] = {}


def item_windows(text: str | None, size: int) -> set[bytes]:
    """Windows of `size` words, or the whole item if it has fewer, each between blanks."""
    words = (text or "").encode().translate(FOLD).split()
    return {b" %b " % b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """Word spans of each document that any benchmark window covers, and the items they come from.

    Texts are folded byte by byte, so a place in the folded text is a place in the original; spans are
    given in words and in bytes of the original text. A benchmark of more than `part_bytes` is scanned
    for in several passes, each with the automaton of one part. Their results are written between passes, so that
    a worker never holds two automata.

    Null or wordless texts have no words and no hits, and such items match nothing. Items that share an
    id count once. Passages of an item without an id are hits like any other; only the list of items, and
    their number, leaves it out. Repeated documents are scanned each; other columns are ignored.
    """
    found = _scanned(docs.select("doc_id", "text"), benchmark, window, part_bytes)
    return found.select(
        "doc_id", "n_words", F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"]).alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"), F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "spans")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """The documents that no benchmark window hits, with all their columns.

    Each row is judged by its own text, so that rows without an id or with the same id don't decide about each
    other. Rows without text stay. An empty benchmark drops nothing.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")
    clean = _scanned(docs.select(others, "text"), benchmark, window, part_bytes).where(F.size("spans") == 0)
    return clean.select("others.*", "text").select(*[F.col(f"`{c}`") for c in docs.columns])


def _scanned(rows: DataFrame, benchmark: DataFrame, window: int, part_bytes: int) -> DataFrame:
    """Add the columns of FOUND to rows with a text."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // part_bytes)
    found = rows.withColumns({name: F.lit(None).cast(kind) for name, kind in FOUND.items()})
    for part in range(parts):
        found = cut_lineage(found) if part else found
        sources = defaultdict(set)
        for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toLocalIterator():
            for passage in item_windows(row.text, window):
                sources[passage].update([] if row.item_id is None else [row.item_id])
        passages = rows.sparkSession.sparkContext.broadcast({k: sorted(v) for k, v in sources.items()})
        found = found.mapInArrow(_scanner(passages, uuid.uuid4().hex), found.schema)
    return found


def _automaton(passages: Broadcast, name: str) -> ahocorasick.Automaton:
    """The automaton of these passages, built once for all tasks that a Python worker runs."""
    if name not in _BUILT:
        _BUILT.clear()
        automaton = ahocorasick.Automaton()
        for passage, ids in passages.value.items():
            automaton.add_word(passage.decode("latin-1"), (len(passage.split()), ids))
        automaton.make_automaton()
        _BUILT[name] = automaton
    return _BUILT[name]


def _scanner(passages: Broadcast, name: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(passages, name)
        for part in slices(batches):
            counts, spans, items = [], [], []
            for text, old_spans, old_items in zip(*(part.column(c).to_pylist() for c in ("text", "spans", "items"))):
                folded = (text or "").encode().translate(FOLD)
                words = folded.split()
                line = b" %b " % b" ".join(words)
                hits = list(automaton.iter(line.decode("latin-1"))) if len(automaton) else []
                counts.append(len(words))
                items.append(sorted({x for _, (_, ids) in hits for x in ids} | set(old_items or ())))
                spans.append(_spans(folded, line, hits, old_spans or ()) if hits or old_spans else [])
            kept = [c for c in part.schema.names if c not in FOUND]
            yield pa.RecordBatch.from_arrays([
                *map(part.column, kept), pa.array(counts, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("first_byte", pa.int64()), ("last_byte", pa.int64())]))),
                pa.array(items, pa.list_(pa.string())),
            ], [*kept, *FOUND])

    return scan


def _spans(folded: bytes, line: bytes, hits: list, earlier) -> list[dict]:
    """Merge hits, which end at a blank of the folded line, to runs of words of the original."""
    blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    change = np.zeros(len(blanks), np.int64)
    for at, (size, _) in hits:
        last = np.searchsorted(blanks, at)
        change[last] -= 1
        change[last - size] += 1
    for span in earlier:
        change[span["start"]] += 1
        change[span["stop"]] -= 1
    hit = np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype(np.int8)
    edges = np.flatnonzero(np.diff(hit))
    inside = np.concatenate([[0], np.frombuffer(folded, np.uint8) != 32, [0]]).astype(np.int8)
    bounds = np.flatnonzero(np.diff(inside))
    return [{"start": int(a), "stop": int(b), "first_byte": int(bounds[2 * a]), "last_byte": int(bounds[2 * b - 1])}
            for a, b in zip(edges[::2], edges[1::2])]
