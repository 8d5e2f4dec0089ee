"""Texts as flat byte arrays, so that words and windows of a whole batch are
found and hashed with a few numpy operations.

Hashes are 64-bit and depend only on the bytes, never on the process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
_STEP = 0x9E3779B97F4A7C15 | 5  # odd, 5 modulo 8: shifts keep 62 bits apart
_STEP_BACK = pow(_STEP, -1, 1 << 64)

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words that white space separates.
SPACED = ~np.isin(_BYTES, [32, 9, 10, 11, 12, 13])
#: Bytes of words made of ASCII letters, digits and anything beyond ASCII.
LETTERS = (_BYTES >= 128) | np.array([chr(b).isalnum() for b in _BYTES])
#: A random 64-bit value for each lower-cased byte.
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, CHUNK_BYTES + 1)
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if size <= 16 * CHUNK_BYTES:
            _powers[base] = known
    return known[:n]


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and each text's start; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, starts) of runs of whole texts
    of about ``size`` bytes, so that arrays over bytes stay small."""
    data, starts = flat(column)
    n, first = len(starts) - 1, 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + size, "right")) - 1)
        yield first, last, data[starts[first]:starts[last]], starts[first:last + 1] - starts[first]
        first = last


def words(data: np.ndarray, starts: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and each text's first word number."""
    inside = kind[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cut = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(data))]
    begins[cut] |= inside[cut]
    ends[cut - 1] |= inside[cut - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return begins, ends, np.searchsorted(begins, starts)


def hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each lower-cased byte range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(_STEP, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[begins]) * powers(_STEP_BACK, len(data) + 1)[begins])


def runs(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` values in a row."""
    n = max(0, len(values) - length + 1)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(powers(_STEP, length + 1)[1:]):
        total += values[i:i + n] * factor
    return mix(total)
