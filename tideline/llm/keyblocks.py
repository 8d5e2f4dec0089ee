"""Ask for many keys at once: sorted 64-bit keys of a block of documents are
cut into ranges, one task sees a range of all blocks, and its answers go back
to each block in the order of its keys.

A block asks for each distinct key once, so a key that a third of all
documents share arrives once per block and never piles up in a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def planes(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones, and so
    on, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``planes`` wrote."""
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def bits(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on, with their lowest bits together, then the next
    ones, up to the highest that any of them has."""
    width = int(values.max(initial=0)).bit_length()
    kind = np.uint32 if width <= 32 else np.uint64
    low = values.astype(kind)
    return len(values).to_bytes(4, "little") + b"".join(
        np.packbits((low >> kind(k) & kind(1)).astype(bool)).tobytes() for k in range(width))


def from_bits(data: bytes, kind: type = np.int64) -> np.ndarray:
    """The numbers that ``bits`` wrote."""
    n = int.from_bytes(data[:4], "little")
    values = np.zeros(n, kind)
    for k, plane in enumerate(np.frombuffer(data, np.uint8, offset=4).reshape(-1, -(-n // 8)) if n else ()):
        values |= np.unpackbits(plane, count=n).astype(kind) << kind(k)
    return values


def pack(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys, as differences."""
    return planes(np.diff(keys, prepend=np.uint64(0)))


def unpack(data: bytes) -> np.ndarray:
    """The keys that ``pack`` wrote."""
    return np.cumsum(from_planes(data, np.uint64), dtype=np.uint64)


def requests(block: int, ranges: int, keys: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """A block's sorted keys with values for each, cut into ``ranges`` equal
    parts of the key space."""
    part = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    edges = np.flatnonzero(part[1:] != part[:-1]) + 1
    some = part[np.r_[0, edges]] if len(keys) else part
    return pa.RecordBatch.from_arrays(
        [pa.array(some.astype(np.int32)), pa.array(np.full(len(some), block)),
         pa.array([pack(k) for k in np.split(keys, edges)][:len(some)], pa.binary()),
         *(pa.array([planes(x) for x in np.split(v, edges)][:len(some)], pa.binary()) for v in values.values())],
        names=["range", "block", "keys", *values])


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of some batches, one at a time, since a block can be large."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def split_like(values: np.ndarray, sizes: list[int]) -> list[bytes]:
    """Answers to all keys of a range, as one value for each block."""
    return [planes(x) for x in np.split(values, np.cumsum(sizes)[:-1])]


def collected(answers: DataFrame, name: str) -> DataFrame:
    """The answers to each block in one row; never larger than the block."""
    return answers.groupBy("block").agg(F.collect_list(F.struct("range", "answer")).alias(name))


def answers(parts: list[dict] | None, kind: type) -> np.ndarray:
    """All answers to one block, in the order of its keys."""
    found = [from_planes(x["answer"], kind) for x in sorted(parts or [], key=lambda x: x["range"])]
    return np.concatenate(found) if found else np.zeros(0, kind)
