"""Sets of hashed word shingles, computed for whole Arrow columns at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed together, in arrays of about eight times that size; one
# longer text is hashed on its own.
BLOCK_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0..n-1, modulo 2^64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins; null is empty."""
    text = pc.fill_null(text, "")
    wide = pa.types.is_large_string(text.type)
    at = np.frombuffer(text.buffers()[1], np.int64 if wide else np.int32)[text.offset : text.offset + len(text) + 1]
    data = text.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, at.astype(np.int64)


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, A-Z taken as a-z, and each text's first word."""
    data = data[at[0] : at[-1]]
    at = at - at[0]
    space = (data == 32) | ((data >= 9) & (data <= 13))
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    starts = np.flatnonzero(~space & (cut[:-1] | np.r_[True, space[:-1]]))
    ends = np.flatnonzero(~space & (cut[1:] | np.r_[space[1:], True])) + 1
    lower = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lower + np.uint64(1)) * _power(_BASE, len(data)), out=total[1:])
    words = (total[ends] - total[starts]) * _power(_INVERSE, len(data) + 1)[starts]
    return _mixed(words), np.searchsorted(starts, at)


def shingle_sets(text: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, as sorted hashes.

    A text with fewer words has one shingle, its whole sequence of words; a
    text without words, or null, has none.
    """
    data, at = text_bytes(text)
    factor = _mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    i = 0
    while i < len(text):
        j = max(i + 1, int(np.searchsorted(at, at[i] + BLOCK_BYTES, "right")) - 1)
        words, first = word_hashes(data, at[i : j + 1])
        n = max(0, len(words) - width + 1)
        rows = np.zeros(n, np.uint64)
        for k in range(width):
            rows += words[k : k + n] * factor[k]
        rows = _mixed(rows)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                yield np.unique(rows[a : b - width + 1])
            elif b > a:
                yield _mixed(np.sum(words[a:b] * factor[: b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
        i = j
