"""Words of whole batches of texts as NumPy arrays: bounds, hashes and hashes of word windows.

A word is a run of bytes other than space and the five controls from tab to
carriage return.  Hashes are 64-bit and depend on the bytes alone, so every
executor computes the same ones.  Texts are taken a few megabytes at a time,
always whole, so memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PLAIN = np.ones(256, bool)  # all but ASCII letters and digits part words
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64, at least ``size`` of them."""
    return _powers(base, 1 << max(16, (size - 1).bit_length()))


BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)


@dataclass
class Words:
    """Words of consecutive texts; text i holds words first[i] to first[i + 1] - 1."""

    data: np.ndarray  # bytes of all texts
    texts: np.ndarray  # where each text starts in data, and the end
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def binary(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A text column as one array of bytes; nulls become empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of whole texts of about ``limit`` bytes, one text at least."""
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(ends):
        done = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield row, stop
        row = stop


def split_words(column: pa.Array, lower: bool = False, plain: bool = False) -> Words:
    """Split texts (an array from ``binary``) into words.

    ``lower`` folds A-Z first; ``plain`` splits at ASCII punctuation too.
    """
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    texts = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = ~(_PLAIN if plain else _SPACE)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[texts] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(BASE, len(data) + 1)[: len(data)], out=total[1:])
    hashes = mixed((total[ends] - total[starts]) * powers(INVERSE, len(data) + 1)[starts])
    return Words(data, texts, starts, ends, np.searchsorted(starts, texts), hashes)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, one per possible start."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, len(hashes) + 1)[: len(hashes)], out=total[1:])
    return mixed((total[size:] - total[:count]) * powers(INVERSE, count)[:count] + np.uint64(size))


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each start to before each end."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, len(hashes) + 1)[: len(hashes)], out=total[1:])
    return mixed((total[ends] - total[starts]) * powers(INVERSE, len(hashes) + 1)[starts] + (ends - starts).astype(np.uint64))


def first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the first smallest value of each run of ``width`` values."""
    at, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = at[:-step], at[step:]
        at = np.where(values[left] <= values[right], left, right)
        covered += step
    return at
