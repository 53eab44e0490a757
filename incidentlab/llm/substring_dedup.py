"""Remove long word sequences that a corpus holds more than once, found by difference-cover anchors."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from incidentlab.llm.shared_keys import into_blocks, totals
from incidentlab.llm.words import hash_words

#: Perfect difference sets: every distance modulo the period is a difference of two members.
#: So two equal stretches of text have, less than a period in, a place that the cover picks in both.
COVERS = {7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18), 57: (0, 1, 3, 13, 32, 36, 43, 52)}

SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, removed array<struct<start:int,stop:int>>"


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of at least a third of a window."""
    fitting = [p for p in COVERS if window - p + 1 >= max(1, window // 3)]
    return (max(fitting), COVERS[max(fitting)]) if fitting else (1, (0,))


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Drop each word covered by a window of `window` words that also starts anywhere else.

    Words are what stands between blanks. First only windows at cover positions are hashed and
    counted over the corpus. Where an anchor occurs twice, the whole windows around it are hashed
    and counted, which decides exactly how far a match extends.

    A null or blank text has no words; a text shorter than the window keeps all of them. A row that
    is repeated in the input repeats its own windows. Columns other than doc_id and text are ignored.
    Returns one row per input row with the removed word ranges and a digest of the kept words.
    """
    period, cover = cover_for(window)
    anchor = window - period + 1
    picked = np.isin(np.arange(period), cover)

    def anchors(texts):
        words = hash_words(texts)
        room = words.room()
        place = np.arange(len(room)) - np.repeat(words.first[:-1], np.diff(words.first))
        long = np.repeat(np.diff(words.first) >= window, np.diff(words.first))
        at = np.flatnonzero(picked[place % period] & (room >= anchor) & long)
        return words, room, at, words.windows(anchor, at)

    def anchor_keys(table: pa.Table) -> np.ndarray:
        return anchors(table.column("text"))[3]

    def candidates(texts, answers):
        words, room, at, keys = anchors(texts)
        seen = np.zeros(len(room) + 1, np.int64)
        seen[at[totals(keys, answers, 0) > 1] + 1] = 1
        seen = np.cumsum(seen)
        starts = np.flatnonzero(room >= window)
        starts = starts[seen[starts + period] > seen[starts]]
        return words, starts, words.windows(window, starts)

    def window_keys(table: pa.Table, answers: pa.Table) -> np.ndarray:
        return candidates(table.column("text"), answers)[2]

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        words, starts, keys = candidates(table.column("text"), answers)
        starts = starts[totals(keys, answers, 1) > 1]
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + window, -1)
        gone = np.cumsum(change[:-1]) > 0
        digests, removed = [], []
        for text, a, b in zip(table.column("text"), words.first[:-1], words.first[1:]):
            kept, own = (text.as_py() or "").encode().split(), gone[a:b]
            runs = []
            if own.any():
                kept = [kept[i] for i in np.flatnonzero(~own)]
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False))
                runs = [{"start": int(x), "stop": int(y)} for x, y in zip(edges[::2], edges[1::2])]
            digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            removed.append(runs)
        sums = np.concatenate([[0], np.cumsum(gone)])
        return pa.table({
            "doc_id": table.column("doc_id"),
            "n_words": pa.array(np.diff(words.first).astype(np.int64)),
            "n_removed": pa.array((sums[words.first[1:]] - sums[words.first[:-1]]).astype(np.int64)),
            "kept_sha256": pa.array(digests, pa.string()),
            "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
        })

    blocks = into_blocks(docs)
    shared_anchors = blocks.count(anchor_keys, rough=True)
    shared_windows = blocks.count(window_keys, shared_anchors, question=1)
    return blocks.visit(cut, SCHEMA, shared_anchors.unionAll(shared_windows))
