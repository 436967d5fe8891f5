"""Vectorised text primitives over Arrow string columns.

A batch of texts is one UTF-8 buffer plus offsets. Words, lines and their
64-bit hashes are found with numpy over that buffer, without a Python object
per word. Words are runs of anything but space, tab, line feed, vertical tab,
form feed and carriage return, which is also what ``bytes.split()`` returns.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at once; a longer single text is handled alone.
SLICE_BYTES = 1 << 17

_WHITE = np.zeros(256, bool)
_WHITE[[32, 9, 10, 11, 12, 13]] = True
#: Every ASCII character but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_powers_cache: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64; those for a very long text are not kept."""
    if _powers_cache and len(_powers_cache[0]) >= n:
        return _powers_cache[0], _powers_cache[1]
    steps = [np.full(max(n, SLICE_BYTES + 1), b, np.uint64) for b in (_BASE, _BASE_INVERSE)]
    for x in steps:
        x[0] = 1
        np.cumprod(x, out=x)
    if n <= 8 * SLICE_BYTES + 1:
        _powers_cache[:] = steps
    return steps[0], steps[1]


@dataclass
class Texts:
    """Consecutive texts of one batch: their bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value given for each byte."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(total[self.offsets])

    def prefix_hash(self, fold_case: bool = False) -> np.ndarray:
        """Running hash; ``span_hash`` derives the hash of any byte span."""
        powers, _ = _powers(len(self.data) + 1)
        out = np.empty(len(self.data) + 1, np.uint64)
        out[0] = 0
        np.cumsum(_byte_values(fold_case)[self.data] * powers[: len(self.data)], out=out[1:])
        return out

    def span_hash(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each byte span, equal for equal content wherever it lies."""
        _, inverse = _powers(len(self.data) + 1)
        return mix((prefix[ends] - prefix[starts]) * inverse[starts])

    def words(self, between: np.ndarray = _WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of every word; ``between`` flags the bytes that separate them."""
        solid = ~between[self.data]
        bounds = self.offsets[1:-1]
        bounds = bounds[bounds < len(self.data)]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        begins[bounds] = solid[bounds]
        starts = np.flatnonzero(begins)
        stops = solid.copy()
        stops[:-1] &= ~solid[1:]
        inner = bounds[bounds > 0] - 1
        stops[inner] = solid[inner]
        ends = np.flatnonzero(stops) + 1
        return starts, ends, self.owner(starts)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def release_unused() -> None:
    """Return freed memory to the system, since workers wait between tasks with all they hold."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def texts(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Split a string column into slices of bounded size; null counts as empty."""
    column = pc.fill_null(column, "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, where, content = column.buffers()
    offsets = np.frombuffer(where, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + slice_bytes, side="right")) - 1
        to = min(max(to, at + 1), len(column))
        part = offsets[at : to + 1]
        yield Texts(at, data[part[0] : part[-1]], part - part[0])
        at = to
    release_unused()


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which of the keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    twice = twice[np.concatenate(([True], twice[1:] != twice[:-1]))]
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def windows(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words inside one text, and where it begins."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * np.uint64(0x9FB21C651E98DF25) + hashes[k : n + k]
    at = np.flatnonzero(owner[:n] == owner[size - 1 :])
    return mix(out[at]), at
