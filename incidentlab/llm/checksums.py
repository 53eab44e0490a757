"""CRC-32 of many byte spans at once.

A checksum is linear over XOR: each byte adds a value that depends only on the byte and on how many
bytes follow it, and a span's length adds a constant. Both come from tables.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np

#: Longest distance from the end that the table covers; longer spans are folded from blocks of this size.
BLOCK = 128


def _table() -> np.ndarray:
    """What each byte adds with 0, 1, ... BLOCK - 1 bytes after it; the last row, for bytes outside spans, adds nothing."""
    rows = np.zeros((BLOCK + 1, 256), np.uint32)
    rows[0] = [zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)]
    for k in range(1, BLOCK):
        rows[k] = rows[k - 1] >> np.uint32(8) ^ rows[0][rows[k - 1] & 255]
    return rows


ADDED = _table()
LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)


@lru_cache(maxsize=4096)
def _length(n: int) -> int:
    return zlib.crc32(bytes(n))


def _moved(parts: np.ndarray, step: np.ndarray) -> np.ndarray:
    """What partial sums become when more bytes follow; `step` says it for each of their four bytes."""
    return step[0][parts & 255] ^ step[1][parts >> 8 & 255] ^ step[2][parts >> 16 & 255] ^ step[3][parts >> 24]


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The unsigned CRC-32 of data[start:end] for each span.

    Spans hold a byte at least, and follow each other with one byte between them, or none.
    """
    if not len(starts):
        return np.zeros(0, np.uint32)
    sizes = ends - starts
    constants = LENGTHS[np.minimum(sizes, BLOCK)]
    if sizes.max() <= BLOCK:
        return _block_sums(data, starts, ends) ^ constants
    far = np.flatnonzero(sizes > BLOCK)
    constants[far] = [_length(n) for n in sizes[far].tolist()]

    blocks = -(-sizes // BLOCK)
    span = np.repeat(np.arange(len(starts)), blocks)
    left = np.repeat(np.cumsum(blocks), blocks) - np.arange(len(span)) - 1  # blocks of the span that follow
    until = ends[span] - left * BLOCK
    parts = _block_sums(data, np.maximum(starts[span], until - BLOCK), until)
    step = ADDED[BLOCK - 1 - np.arange(4)]
    while len(parts) > len(starts):  # join neighbours; each time, twice as many bytes follow the first of a pair
        odd = left % 2 == 1
        parts[odd] = _moved(parts[odd], step)
        left //= 2
        first = np.flatnonzero((np.diff(span, prepend=-1) != 0) | (np.diff(left, prepend=-1) != 0))
        parts, span, left = np.bitwise_xor.reduceat(parts, first), span[first], left[first]
        step = _moved(step, step)
    return parts ^ constants


def _block_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XOR of what the bytes of each span add, for spans of BLOCK bytes at most."""
    low, high = starts[0], ends[-1]
    after = np.repeat(ends - 1, np.diff(starts, append=high)) - np.arange(low, high)  # -1 between spans: the last row
    return np.bitwise_xor.reduceat(ADDED.ravel().take(after * 256 + data[low:high]), starts - low)
