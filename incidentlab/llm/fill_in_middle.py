"""Turn documents into fill-in-the-middle examples by moving byte blocks in place, and turn them back.

A text is cut into prefix, middle and suffix, and a mark goes before each. The parts then
stand in the order of the text, with the suffix last. One rotation moves it forward: reversing two neighbouring
blocks, and then both together, exchanges them without a second buffer. The same rotation with the sizes exchanged undoes it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from incidentlab.llm.tokens import slices

#: Marks before prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = MARKS = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"

EXAMPLE = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the blocks buffer[start:middle] and buffer[middle:end] by three reversals."""
    data = np.frombuffer(buffer, np.uint8)
    for a, b in ((start, middle), (middle, end), (start, end)):
        half = (b - a) // 2
        front, back = data[a : a + half], data[b - half : b][::-1]
        kept = front.copy()
        front[:] = back
        back[:] = kept


def arrange(text: bytes, cut: int, second: int, form: str) -> bytearray:
    """Mark the parts of a text that is cut at two bytes, and order them: prefix, suffix, middle or suffix, prefix, middle."""
    buffer = bytearray(text)
    for at, mark in ((second, SUFFIX), (cut, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    moved = 0 if form == SPM else len(PREFIX) + cut
    rotate(buffer, moved, len(PREFIX) + len(MIDDLE) + second, len(buffer))
    return buffer


def restore(output: bytes, form: str) -> bytes:
    """The text that `arrange` was given."""
    if form == PLAIN:
        return bytes(output)
    buffer = bytearray(output)
    suffix, middle = buffer.index(SUFFIX), buffer.index(MIDDLE)
    moved = buffer.index(PREFIX) if form == SPM else middle  # where the blocks behind the suffix begin
    size = moved - suffix
    rotate(buffer, suffix, moved, len(buffer))
    cut = buffer.index(MIDDLE)
    for at, mark in ((len(buffer) - size, SUFFIX), (cut, MIDDLE), (0, PREFIX)):
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def unit_starts(text: bytes) -> np.ndarray:
    """Where the units of a text begin, in bytes: runs of ASCII letters, and single other characters."""
    data = np.frombuffer(text, np.uint8)
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def to_examples(docs: DataFrame, percent: int = 90, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """Cut every whole text at two places between units and rearrange `percent` in a hundred of them.

    The digest of `seed` and the id decides a document's cuts and form, so that a repeated run gives the same
    examples. `n` counts units; `prefix_chars` and `middle_chars` count characters, and are null for plain texts.

    A null or empty text, and one that holds a mark itself, stays plain. Repeated rows give repeated
    examples, rows without an id draw alike. An empty table gives an empty one; other columns are ignored.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_pylist(
                [_example(*row, percent, suffix_first_percent, seed) for row in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.large_string())])
    return docs.select("doc_id", "text").mapInArrow(build, EXAMPLE)


def _example(doc_id: int | None, text: str | None, percent: int, suffix_first_percent: int, seed: int) -> dict:
    data = (text or "").encode()
    starts = unit_starts(data)
    draws = np.frombuffer(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest(), ">u4")[:4].tolist()
    first, last = sorted(draw % (len(starts) + 1) for draw in draws[:2])
    row = {"doc_id": doc_id, "n": len(starts), "form": PLAIN, "output": text or ""}
    if not data or draws[2] % 100 >= percent or any(mark in data for mark in MARKS):
        return row
    cut, second = (int(starts[k]) if k < len(starts) else len(data) for k in (first, last))
    form = SPM if draws[3] % 100 < suffix_first_percent else PSM
    return row | {"form": form, "prefix_chars": len(data[:cut].decode()), "middle_chars": len(data[cut:second].decode()),
                  "output": arrange(data, cut, second, form).decode()}


def restore_texts(examples: DataFrame) -> DataFrame:
    """Add `restored`, the original text, to examples; it needs their output and form alone."""

    def undo(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "output"):
            texts = [restore(output.encode(), form).decode() for output, form in zip(part.column("output").to_pylist(), part.column("form").to_pylist())]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.large_string())], [*part.schema.names, "restored"])

    examples = examples.drop("restored")
    return examples.mapInArrow(undo, examples.withColumn("restored", F.lit("")).schema)
