"""Count 64-bit keys over a whole corpus while the texts stay where they are.

Documents are dealt to blocks of a few megabytes. Each block sends its distinct keys, packed
into one binary row for each range of keys; a range adds up what all blocks sent and answers
every block with one byte per key (four for high counts). A key that a third of all documents holds is therefore
sent once by each block, whatever its frequency, and no range grows with it.

The texts are shuffled once: every later question to the same blocks reuses that exchange.

Blocks and ranges keep their size however large the corpus is. Once there are so many ranges that a block
has only a few keys for each, keys travel in two steps: a block sends to wide spans of ranges, and a relay
merges what a team of blocks sent to one span before it asks the ranges. With r ranges a block or a relay
then sends about sqrt(r) rows instead of r.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

#: Counts are kept up to this value, unless a caller needs higher ones.
MOST = 255
#: Least text, in bytes, behind the keys that a block sends to one range before relays are used.
ROW_BYTES = 1 << 10

SENT = "block int, span int, keys binary, counts binary"
ANSWER = "question int, block int, span int, counts binary"


@dataclass
class Blocks:
    """Rows of a corpus with the number of their block, how many ranges of keys to use, and the type that holds a count.

    With relays, blocks send to `spans` spans of equally many ranges; without, `spans` is 0.
    """

    rows: DataFrame
    ranges: int
    width: type = np.uint8
    spans: int = 0

    def count(self, keys_of: Callable[..., np.ndarray], answers: DataFrame | None = None, question: int = 0,
              rough: bool = False) -> DataFrame:
        """Ask how often each key occurs in all blocks.

        `keys_of(table)` or, after an earlier question, `keys_of(table, answers)` gives a block's
        keys with repeats. It must give the same keys each time, in any order. With `rough`, only 32
        bits of a key's place in its range are sent: a few counts in ten thousand come out too high,
        none too low, which is enough to rule keys out.
        """
        ranges, spans, width, most = self.ranges, self.spans, self.width, np.iinfo(self.width).max
        rough = rough and not spans
        kind = np.uint32 if rough else np.uint64

        def send(block: int, keys: np.ndarray, counts: np.ndarray, edges: np.ndarray, first: int = 0) -> pa.Table:
            """Sorted keys and their counts, cut at the edges, as rows for the spans from `first` on."""
            cuts = np.append(np.searchsorted(keys, edges), len(keys))
            if rough:
                keys = (keys * np.uint64(ranges) >> np.uint64(32)).astype(np.uint32)
            full = np.flatnonzero(np.diff(cuts))
            return pa.table({
                "block": pa.array(np.full(len(full), block, np.int32)),
                "span": pa.array((full + first).astype(np.int32)),
                "keys": pa.array([keys[cuts[i] : cuts[i + 1]].tobytes() for i in full], pa.binary()),
                "counts": pa.array([counts[cuts[i] : cuts[i + 1]].tobytes() for i in full], pa.binary()),
            })

        def pack(table: pa.Table, *earlier: pa.Table) -> pa.Table:
            keys, counts = np.unique(keys_of(table, *earlier), return_counts=True)
            block = table.column("block")[0].as_py() if len(table) else 0
            return send(block, keys, np.minimum(counts, most).astype(width), _edges(spans or ranges))

        def merge(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            """Distinct keys of many rows, their counts, which of them each sent key is, and where each row ends."""
            sent = [np.frombuffer(x.as_py(), kind) for x in table.column("keys")]
            counts = np.concatenate([np.frombuffer(x.as_py(), width) for x in table.column("counts")])
            keys, group = np.unique(np.concatenate(sent), return_inverse=True)
            return keys, np.minimum(np.bincount(group, counts), most).astype(width), group, np.cumsum([0, *map(len, sent)])

        def answer(table: pa.Table, total: np.ndarray, cuts: np.ndarray) -> pa.Table:
            return pa.table({
                "question": pa.array(np.full(len(table), question, np.int32)),
                "block": table.column("block"),
                "span": table.column("span"),
                "counts": pa.array([total[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
            })

        def add_up(table: pa.Table) -> pa.Table:
            _, counts, group, cuts = merge(table)
            return answer(table, counts[group], cuts)

        def ask(table: pa.Table) -> pa.Table:
            keys, counts, _, _ = merge(table)
            first = table.column("span")[0].as_py() * (ranges // spans)
            return send(table.column("relay")[0].as_py(), keys, counts, _edges(ranges)[first : first + ranges // spans], first)

        def pass_on(table: pa.Table, said: pa.Table) -> pa.Table:
            _, _, group, cuts = merge(table)
            counts = np.frombuffer(b"".join(x.as_py() for x in said.sort_by("span").column("counts")), width)
            return answer(table, counts[group], cuts)

        sent = self.visit(pack, SENT, answers)
        if not spans:
            return sent.groupBy("span").applyInArrow(add_up, ANSWER)
        relays = sent.withColumn("relay", (F.floor(F.col("block") / spans) * spans + F.col("span")).cast("int")).groupBy("relay")
        said = relays.applyInArrow(ask, SENT).groupBy("span").applyInArrow(add_up, ANSWER)
        return relays.cogroup(said.groupBy("block")).applyInArrow(pass_on, ANSWER)

    def visit(self, function: Callable[..., pa.Table], schema: str, answers: DataFrame | None = None) -> DataFrame:
        """Apply a function to each block, with the answers it got so far."""
        blocks = self.rows.groupBy("block")
        if answers is None:
            return blocks.applyInArrow(lambda table: function(table), schema)
        return blocks.cogroup(answers.groupBy("block")).applyInArrow(lambda table, said: function(table, said), schema)


def _edges(ranges: int) -> np.ndarray:
    """The first number of each of equal ranges of the 64-bit numbers."""
    return np.array([i * 2**64 // ranges for i in range(ranges)], np.uint64)


def totals(keys: np.ndarray, answers: pa.Table, question: int = 0, width: type = np.uint8) -> np.ndarray:
    """The corpus-wide count of each of a block's keys, from the answers to the same question."""
    if not len(keys):
        return np.zeros(0, width)
    own = answers.filter(pc.equal(answers.column("question"), question)).sort_by("span")
    counts = np.frombuffer(b"".join(x.as_py() for x in own.column("counts")), width)
    _, group = np.unique(keys, return_inverse=True)
    return counts[group]


def into_blocks(docs: DataFrame, block_bytes: int = 1 << 20, range_bytes: int = 8 << 20, highest: int = MOST) -> Blocks:
    """Deal (doc_id, text) rows to blocks by a hash of both; only rows that are repeated whole must share a block.

    `block_bytes` and `range_bytes` are bytes of text; counts up to `highest` are told apart. Both sizes hold
    for every corpus; the numbers of blocks and ranges follow from it.
    """
    rows = docs.select("doc_id", "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    ranges, spans = -(-size // range_bytes), 0
    if ranges * ROW_BYTES > block_bytes:
        spans = math.isqrt(ranges - 1) + 1
        ranges = spans * -(-ranges // spans)
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(-(-size // block_bytes))).cast("int")
    return Blocks(rows.withColumn("block", block), ranges, np.uint8 if highest <= MOST else np.uint32, spans)
