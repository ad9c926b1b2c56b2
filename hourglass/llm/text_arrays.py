"""Whole columns of text as flat numpy arrays: bytes, words and rolling hashes.

Arrow hands a batch of texts over as one run of UTF-8 bytes with offsets. The
functions here find words and hash substrings over that run at once, so no
operator loops over characters in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000  # texts are taken in slices of about this size; a longer text is one slice

_GENERATOR = np.random.default_rng(20_240_229)
_BYTE_CODES = _GENERATOR.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of search terms: digits, letters and every character outside ASCII.
TERM_BYTES = np.zeros(256, dtype=bool)
TERM_BYTES[48:58] = TERM_BYTES[65:91] = TERM_BYTES[97:123] = TERM_BYTES[128:] = True


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0 to base ** (count - 1), modulo 2 ** 64."""
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = powers(_BASE, SLICE_BYTES + 1)
_INVERSES = powers(pow(_BASE, -1, 2**64), SLICE_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of rows of about `size` bytes; a null text has no bytes."""
    column = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + size, side="right")) - 1)
        yield row, end, data[ends[row] : ends[end]], ends[row : end + 1] - ends[row]
        row = end


class RollingHash:
    """Hashes of any substrings of one run of bytes, each from two lookups."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        grown = n > len(_POWERS)
        ups = powers(_BASE, n) if grown else _POWERS
        self.inverses = powers(pow(_BASE, -1, 2**64), n) if grown else _INVERSES
        self.sums = np.zeros(n, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * ups[: n - 1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash of each substring of this length, by start."""
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length : length + count] - self.sums[:count]) * self.inverses[:count])


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = ~_WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of bytes of one `kind`, by default no white space), and each text's first word.

    The third array has one more entry than there are texts: text i holds words first[i] to first[i + 1].
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = kind[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def word_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: np.ndarray) -> pa.Array:
    """The words that `words` found, as an Arrow column."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[kind[data]])])


def shingles(word_hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words, and each text's first run; a shorter text is one run."""
    counts = np.diff(first)
    runs = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    begins = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(counts)), runs)
    at = first[text] + np.arange(begins[-1]) - begins[text]
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        there = at + k < first[text + 1]
        out[there] += mix(word_hashes[at[there] + k] + np.uint64(k + 1))
    return mix(out), begins
