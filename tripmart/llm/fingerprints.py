"""Fingerprints of texts by content-defined chunking.

A gear hash over the last 8 bytes decides where chunks end, so an edit moves
only the chunks it touches.  As in FastCDC (Xia et al., 2016) the test is
strict before the usual chunk size and easy after it, which keeps sizes close
together.  A fingerprint lists the distinct chunks, each as eight digits of its
hash and two of its length.
"""

from __future__ import annotations

import zlib

import numpy as np

from tripmart.llm.words import mixed

SMALLEST, USUAL, LARGEST = 8, 20, 80
_STRICT, _EASY = np.uint32(0x1F << 27), np.uint32(0x07 << 29)
_GEAR = (mixed(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def boundaries(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    gear = _GEAR[np.frombuffer(data, np.uint8)] << np.uint32(24)
    for step in (1, 2, 4):
        gear[step:] = gear[step:] + (gear[:-step] << np.uint32(step))
    easy = np.flatnonzero((gear & _EASY) == 0)
    strict = ((gear[easy] & _STRICT) == 0).tolist()
    ends, start = [], 0
    for at, hard in zip((easy + 1).tolist(), strict):
        while at - start > LARGEST:
            start += LARGEST
            ends.append(start)
        if at - start >= (SMALLEST if hard else USUAL):
            ends.append(at)
            start = at
    while len(data) - start > LARGEST:
        start += LARGEST
        ends.append(start)
    if start < len(data):
        ends.append(len(data))
    return ends


def fingerprint(text: str | None) -> str:
    """Distinct chunks of ``text`` in their order, ten hexadecimal digits each; empty for a null or empty text."""
    data = (text or "").encode()
    chunks, start = {}, 0
    for end in boundaries(data):
        chunks[f"{zlib.crc32(data[start:end]):08x}{end - start:02x}"] = None
        start = end
    return "".join(chunks)


def containment(one: str, other: str) -> float:
    """Share of the length of ``one``'s distinct chunks that ``other`` has too; 1 if both are empty."""
    if one == other:
        return 1.0
    chunks = {one[k : k + 10] for k in range(0, len(one), 10)}
    shared = chunks & {other[k : k + 10] for k in range(0, len(other), 10)}
    return sum(int(c[8:], 16) for c in shared) / max(1, sum(int(c[8:], 16) for c in chunks))
