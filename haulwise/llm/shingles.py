"""Word shingles of whole texts as 64-bit hashes, computed column-wise with numpy.

A word is a run of characters other than space and the control characters tab to
carriage return; A to Z count as a to z.  A text's shingles are its distinct runs
of five words; a shorter text is one shingle, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
#: Texts are hashed in runs of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 20

_U = np.uint64
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_STEP = _U(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class TextHasher:
    """Hashes the words and shingles of string columns; keeps its power tables between calls."""

    def __init__(self, fold_case: bool = True) -> None:
        self._codes = _FOLDED_CODES if fold_case else _BYTE_CODES
        self._up = self._down = np.ones(0, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._up) < n:
            self._up = _powers(_BASE, n)
            self._down = _powers(pow(_BASE, -1, 2**64), n)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word and the row it stands in, for UTF-8 bytes cut at ``offsets``."""
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        inside = (data != 32) & ((data < 9) | (data > 13))
        row_start = np.zeros(len(data) + 1, dtype=bool)
        row_start[offsets] = True
        first = inside.copy()
        first[1:] &= ~inside[:-1] | row_start[1:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | row_start[1:-1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self._grow(len(data) + 1)
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self._codes[data] * self._up[: len(data)], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * self._down[starts])
        return hashes, np.searchsorted(offsets, starts, side="right") - 1

    def shingles(self, column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """The sorted distinct shingle hashes of each text, in order; none for a null text."""
        for data, offsets in byte_slices(column):
            hashes, rows = self.words(data, offsets)
            bounds = np.searchsorted(rows, np.arange(len(offsets)))
            runs = _runs(hashes, WIDTH) if len(hashes) >= WIDTH else hashes[:0]
            for a, b in zip(bounds[:-1], bounds[1:]):
                if b - a >= WIDTH:
                    yield np.unique(runs[a : b - WIDTH + 1])
                elif b > a:
                    yield _runs(hashes[a:b], int(b - a))
                else:
                    yield hashes[:0]


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    n = len(words) - width + 1
    out = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        out = out * _STEP + words[k : k + n]
    return mix(out)


def byte_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and row offsets of runs of rows with about ``limit`` bytes (a longer text comes alone)."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        if not len(chunk):
            continue
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        a = 0
        while a < len(chunk):
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + limit, side="right")) - 1)
            yield data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            a = b
