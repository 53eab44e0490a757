"""Words of many texts at once, hashed over the Arrow buffer that holds them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, so that one very long text needs no more memory than many short ones.
STEP = 1 << 20
BLANKS = b" \t\n\x0b\x0c\r"

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_POWERS: dict[int, np.ndarray] = {}


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order and top bits are random."""
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return keys ^ (keys >> np.uint64(33))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** n modulo 2 ** 64."""
    if len(_POWERS.get(base, ())) <= n:
        steps = np.full(max(n + 1, 1 << 16), base & (2**64 - 1), np.uint64)
        steps[0] = 1
        _POWERS[base] = np.multiply.accumulate(steps)
    return _POWERS[base][: n + 1]


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _WORD_BASE) -> np.ndarray:
    """A hash of values[start:end] for each pair, from prefix sums of a polynomial."""
    inverse = pow(base, -1, 2**64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values))[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(inverse, len(values))[starts])


@dataclass
class Words:
    """Hashes of all words in order, where each text's words begin (one more entry than texts), and their first bytes."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray

    def windows(self, size: int, at: np.ndarray) -> np.ndarray:
        """Hashes of the windows of `size` words that begin at the words `at`."""
        return rolling(self.hashes, at, at + size)

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hashes))


def text_buffer(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets of the texts; a null text is empty."""
    column = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.ChunkedArray | pa.Array, fold_case: bool = False, fold_digits: bool = False) -> Words:
    """Hash every run of bytes between blanks (space, tab to carriage return).

    `fold_case` takes A-Z for a-z, `fold_digits` takes every digit for the same one.
    """
    data, offsets = text_buffer(texts)
    values = BYTE_VALUES.copy()
    if fold_case:
        values[65:91] = values[97:123]
    if fold_digits:
        values[48:58] = values[48]
    blank = np.zeros(256, bool)
    blank[list(BLANKS)] = True
    apart = blank[data]
    inside = ~apart
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= apart[:-1]
    stops[:-1] &= apart[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        upto = max(k + 1, int(np.searchsorted(ends, starts[k] + STEP, "right")))
        low, high = starts[k], ends[upto - 1]
        hashes[k:upto] = rolling(values[data[low:high]], starts[k:upto] - low, ends[k:upto] - low, _BYTE_BASE)
        k = upto
    return Words(hashes, np.searchsorted(starts, offsets), starts)
