"""Hashes of words and substrings, computed for many texts at once with NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
BASE = np.uint64(0x5851F42D4C957F2D)
#: Words are hashed in stretches of about this many bytes.
STEP = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
LOWER_VALUES = VALUES.copy()
LOWER_VALUES[65:91] = VALUES[97:123]
VISIBLE = np.ones(256, bool)
VISIBLE[[32, *range(9, 14)]] = False
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, at least n of each."""
    size = 1 << max(12, n.bit_length())
    if size not in _POWERS:
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        _POWERS[size] = tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b)])) for b in (BASE, inverse))
    return _POWERS[size]


def sums(text: np.ndarray, values: np.ndarray = VALUES) -> np.ndarray:
    """Running sums from which the hash of any substring follows."""
    return np.concatenate([[np.uint64(0)], np.cumsum(values[text] * powers(len(text))[0][: len(text)])])


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and where the words of each text begin.

    Words stand between ASCII white space, and A to Z count as lower case. The second array has
    one more entry than there are texts. Null texts have no words.
    """
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]]
    offsets -= offsets[0]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    inside = np.concatenate([[False], VISIBLE[data], [False]])
    begins = np.flatnonzero(inside[1:-1] & (border[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (border[1:] | ~inside[2:])) + 1
    own, at = np.empty(len(begins), np.uint64), 0
    while at < len(begins):
        low = begins[at]
        to = max(at + 1, int(np.searchsorted(ends, low + STEP, side="right")))
        total = sums(data[low: ends[to - 1]], LOWER_VALUES)
        first = begins[at:to] - low
        own[at:to] = mixed((total[ends[at:to] - low] - total[first]) * powers(len(total))[1][first])
        at = to
    return own, np.searchsorted(begins, offsets)
