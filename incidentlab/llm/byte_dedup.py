"""Remove long byte strings that a corpus holds more than once, by refining intervals of anchored suffixes."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from incidentlab.llm.shared_keys import MOST, into_blocks, totals
from incidentlab.llm.words import BYTE_VALUES, rolling, text_buffer

SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, spans array<struct<start:bigint,stop:bigint>>"
LOW = np.uint64(2**32 - 1)


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each `size` neighbours, from running minima to both ends of each stretch of that size."""
    whole = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    whole[: len(values)] = values
    parts = whole.reshape(-1, size)
    ahead = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()
    back = np.minimum.accumulate(parts, axis=1).ravel()
    count = len(values) - size + 1
    return np.minimum(ahead[:count], back[size - 1 : size - 1 + count])


def remove_repeated_bytes(docs: DataFrame, length: int = 200, anchor: int = 120) -> DataFrame:
    """Drop each UTF-8 byte covered by a string of `length` bytes that also starts anywhere else.

    Every string of that length has an anchor: the place of its `anchor` bytes with the least hash. Equal
    strings have it at the same offset, so neighbours that share an anchor form one run, and the corpus is
    a list of suffixes at anchors. Their order is refined in three steps, each for what is still undecided:

    1. by the anchor's own bytes: an interval of one suffix has no repeats;
    2. by the whole run: an interval of equal runs is repeated throughout;
    3. by each string of the run, where runs share an anchor but differ at an end.

    Matches never cross documents. A null text is empty; repeated rows repeat all of their long strings;
    columns other than doc_id and text are ignored. A document needs about a hundred times its size in memory.
    """
    def runs(texts):
        """Byte values, and for each run its first and last string and the hash of its anchor."""
        data, offsets = text_buffer(texts)
        values = BYTE_VALUES[data]
        if len(data) < length:
            none = np.zeros(0, np.int64)
            return values, offsets, none, none, none.astype(np.uint64)
        at = np.arange(len(data) - anchor + 1)
        hashes = rolling(values, at, at + anchor)
        least = sliding_least(hashes & ~LOW | at.astype(np.uint64), length - anchor + 1)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        fits = owner[: len(least)] == owner[length - 1 :]
        new = fits.copy()
        new[1:] &= (least[1:] != least[:-1]) | ~fits[:-1]
        ends = fits.copy()
        ends[:-1] &= (least[1:] != least[:-1]) | ~fits[1:]
        first, last = np.flatnonzero(new), np.flatnonzero(ends)
        return values, offsets, first, last, hashes[(least[first] & LOW).astype(np.int64)]

    def anchor_keys(table: pa.Table) -> np.ndarray:
        return runs(table.column("text"))[4]

    def shared_runs(texts, answers):
        values, offsets, first, last, keys = runs(texts)
        held = totals(keys, answers, 0)
        often = held > 1
        first, last = first[often], last[often]
        return values, offsets, first, last, held[often], rolling(values, first, last + length)

    def run_keys(table: pa.Table, answers: pa.Table) -> np.ndarray:
        return shared_runs(table.column("text"), answers)[5]

    def strings(texts, answers):
        """Strings known to be repeated, as runs, and the strings still to be counted with their hashes."""
        values, offsets, first, last, held, keys = shared_runs(texts, answers)
        same = totals(keys, answers, 1)
        mixed = (same < held) | (same == MOST)
        sizes = (last - first + 1)[mixed]
        at = np.repeat(first[mixed] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return offsets, first[same > 1], last[same > 1], at, rolling(values, at, at + length)

    def string_keys(table: pa.Table, answers: pa.Table) -> np.ndarray:
        return strings(table.column("text"), answers)[4]

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        offsets, first, last, at, keys = strings(table.column("text"), answers)
        at = at[totals(keys, answers, 2) > 1]
        change = np.zeros(offsets[-1] + 1, np.int64)
        for starts, stops in ((first, last + length), (at, at + length)):
            np.add.at(change, starts, 1)
            np.add.at(change, stops, -1)
        gone = np.cumsum(change[:-1]) > 0
        data, _ = text_buffer(table.column("text"))
        digests, removed, spans = [], [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            own = gone[a:b]
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False))
            digests.append(hashlib.sha256((data[a:b][~own] if len(edges) else data[a:b]).tobytes()).hexdigest())
            removed.append(int(np.count_nonzero(own)))
            spans.append([{"start": int(x), "stop": int(y)} for x, y in zip(edges[::2], edges[1::2])])
        return pa.table({
            "doc_id": table.column("doc_id"), "n_bytes": pa.array(np.diff(offsets), pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array([*map(len, spans)], pa.int64()), "kept_sha256": pa.array(digests, pa.string()),
            "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
        })

    blocks = into_blocks(docs)
    known = blocks.count(anchor_keys, rough=True)
    known = known.unionAll(blocks.count(run_keys, known, question=1))
    return blocks.visit(cut, SCHEMA, known.unionAll(blocks.count(string_keys, known, question=2)))
