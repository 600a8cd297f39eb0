"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> list[np.ndarray]:
    # Powers of the base and of its inverse modulo 2**64, kept for the next texts.
    if len(_powers[0]) < n:
        n = max(n, 1 << 16)
        for i, base in enumerate((_BASE, _INVERSE)):
            row = np.full(n, base, np.uint64)
            row[0] = 1
            _powers[i] = np.multiply.accumulate(row)
    return _powers


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all ``width``-word shingles of a whole text.

    Words are separated by ASCII white space and A-Z is lower-cased. A text with fewer words is one shingle, and a
    text without words has none. Each shingle's hash comes from differences of one running polynomial sum.
    """
    data = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not data:
        return np.zeros(0, np.uint64)
    codes = np.frombuffer(data, np.uint8)
    power, inverse = _powers_up_to(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTES[codes] * power[:len(codes)], out=sums[1:])
    gaps = np.flatnonzero(codes == 32)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(codes)]
    if len(starts) > width:
        starts, ends = starts[:len(starts) - width + 1], ends[width - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    return np.unique(_mixed((sums[ends] - sums[starts]) * inverse[starts]))
