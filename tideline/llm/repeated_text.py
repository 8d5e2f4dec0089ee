"""Remove passages that already stand earlier in the corpus, to the byte.

Wanted are all strings of 100 bytes that also start earlier. Suffixes are
put into buckets by their first 32 bytes and the buckets refined by
identifiers of later offsets, as in bucket-pointer refinement: the identifier
of 2h bytes comes from those of h bytes at the start and h further on, and
each level reuses the one below. Only few suffixes need it. Of the 69 buckets
inside a 100-byte string, the one of smallest identifier is its anchor;
neighbouring strings share anchors, and equal strings have equal ones.

1. Each anchor's bucket is refined by the whole stretch of text that its
   strings cover. A stretch seen earlier goes as a whole; one alone in its
   bucket stays.
2. Only where a bucket holds different stretches are their strings refined
   one by one, to all 100 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm import keyblocks as kb
from tideline.llm import textarrays as ta
from tideline.session import materialize, ship_package

LENGTH = 100
BUCKET = 32
BLOCK_BYTES = 4 << 20
#: Text whose anchors, and whose single strings, one task compares.
RANGE_BYTES = 16 << 20
_VALUES = np.random.default_rng(2).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Low bits that hold a place in a text; the rest order the buckets.
_PLACE = np.uint64((1 << 28) - 1)


def _refine(ids: np.ndarray, offset: int) -> np.ndarray:
    """Identifiers of longer strings from those at their start and at an
    offset."""
    if len(ids) <= offset:
        return ids[:0]
    x = ids[:-offset] * np.uint64(0x9E3779B97F4A7C15) + ids[offset:]
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - (width - step)], values[width - step:]) if width > step else values


def anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of some texts: (first string, number of strings, bucket,
    identifier of the stretch), and the identifier of each 100-byte string."""
    ids, h = _VALUES[data], 1
    while h < BUCKET:
        ids, h = _refine(ids, h), 2 * h
    bucket = ids
    while 2 * h <= LENGTH:
        ids, h = _refine(ids, h), 2 * h
    ids = _refine(ids, LENGTH - h)
    last = np.repeat(starts[1:] - LENGTH, np.diff(starts))[:len(ids)]
    inside = np.flatnonzero(np.arange(len(ids)) <= last)
    if not len(inside):
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64), ids
    placed = (bucket & ~_PLACE) | np.arange(len(bucket), dtype=np.uint64)
    anchor = (_smallest(placed, LENGTH - BUCKET + 1)[inside] & _PLACE).astype(np.int64)
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (np.diff(inside) > 1)]
    at = np.flatnonzero(new)
    size = np.diff(np.r_[at, len(inside)])
    first = inside[at]
    whole = ta.mix(ids[first] * np.uint64(3) + ids[first + size - 1] * np.uint64(7) + size.astype(np.uint64))
    return first, size, bucket[anchor[at]], whole, ids


class Stretches:
    """All stretches of a block of texts, in order."""

    def __init__(self, row: dict):
        data = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(row["sizes"]) // 8,
            [None, pa.py_buffer(np.r_[0, np.cumsum(np.frombuffer(row["sizes"], np.int64))].tobytes()),
             pa.py_buffer(row["data"])])
        self.chunks = [(data, starts) for _, _, data, starts in ta.chunks(data)]
        found = [anchors(*c) for c in self.chunks]
        self.ids = [f[4] for f in found]
        self.count = [len(f[0]) for f in found]
        self.first, self.size, bucket, whole = (np.concatenate(x) for x in zip(*(f[:4] for f in found)))
        # Each distinct stretch is asked for once, at its first place.
        _, one, self.same = np.unique(whole, return_index=True, return_inverse=True)
        # Anchors are small by choice, so they are mixed to fill all ranges.
        key = (ta.mix(bucket[one]) >> np.uint64(32) << np.uint64(32)) | (whole[one] >> np.uint64(32))
        order = np.argsort(key, kind="stable")
        self.keys, self.rest = key[order], whole[one][order].astype(np.uint32)
        self.one, self.place = one, np.empty_like(order)
        self.place[order] = np.arange(len(order))

    def judge(self, answer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(stands earlier, must be refined) for each stretch."""
        own = answer[self.place][self.same]
        first = np.zeros(len(self.same), bool)
        first[self.one] = True
        return ~first | (own & 1 > 0), first & (own == 2)

    def strings(self, refine: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Identifiers of all strings of the chosen stretches, and where they
        start in each chunk."""
        found, places = [np.zeros(0, np.uint64)], []
        for ids, own in zip(self.ids, np.split(np.arange(len(refine)), np.cumsum(self.count)[:-1])):
            own = own[refine[own]]
            n = self.size[own]
            places.append(np.repeat(self.first[own] - np.cumsum(n) + n, n) + np.arange(n.sum()))
            found.append(ids[places[-1]])
        return np.concatenate(found), places


def _gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first, last, data, starts in ta.chunks(batch.column(1), BLOCK_BYTES):
            ids = batch.column(0).slice(first, last - first)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                 pa.array([np.diff(starts).astype(np.int64).tobytes()]), pa.array([data.tobytes()], pa.binary())],
                names=["block", "ids", "sizes", "data"])
            number += 1


def _first_blocks(group: pa.Table, *more: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Of all keys of a range, sorted: (order, key, starts a new identifier,
    stands in an earlier block), and how many keys each block sent."""
    keys = [kb.unpack(k) for k in group.column("keys").to_pylist()]
    sizes = [len(k) for k in keys]
    every, block = np.concatenate(keys), np.repeat(group.column("block").to_numpy(), sizes)
    rest = [np.concatenate([kb.from_planes(x, np.uint32) for x in group.column(m).to_pylist()]) for m in more]
    order = np.lexsort((block, *rest, every))
    new = np.r_[True, every[order][1:] != every[order][:-1]]
    for x in rest:
        new[1:] |= x[order][1:] != x[order][:-1]
    return order, every[order], new, ~new, sizes


def _answer(group: pa.Table, order: np.ndarray, values: np.ndarray, sizes: list[int]) -> pa.Table:
    out = np.empty(len(order), np.uint8)
    out[order] = values
    return pa.table({"range": group.column("range"), "block": group.column("block"),
                     "answer": pa.array(kb.split_like(out, sizes), pa.binary())})


def _compare_stretches(group: pa.Table) -> pa.Table:
    order, keys, new, earlier, sizes = _first_blocks(group, "rest")
    bucket = keys >> np.uint64(32)
    begins = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    mixed = np.add.reduceat(new.astype(np.int64), begins) > 1
    mixed = np.repeat(mixed, np.diff(np.r_[begins, len(keys)]))
    return _answer(group, order, earlier.astype(np.uint8) | mixed.astype(np.uint8) << 1, sizes)


def _compare_strings(group: pa.Table) -> pa.Table:
    order, _, _, earlier, sizes = _first_blocks(group)
    return _answer(group, order, earlier.astype(np.uint8), sizes)


def remove_repeats(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``.

    Texts are UTF-8 bytes. Each byte inside a 100-byte string that also starts
    earlier goes; earlier means in a row with a smaller id, or further ahead in
    the same text, overlaps included. ``kept`` (binary) is the rest, and
    ``n_spans`` counts the removed runs. Null texts are empty, and texts under
    100 bytes lose nothing. Null ids come first; rows that share an id count
    as one after the other, in any order.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = materialize(rows.repartitionByRange(parts, "id").sortWithinPartitions("id").mapInArrow(
        _gather, f"block long, ids array<{kind}>, sizes binary, data binary"))
    ranges = int((blocks.agg(F.sum(F.length("data"))).first()[0] or 0) // RANGE_BYTES) + 1

    def ask_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in kb.rows(batches):
            found = Stretches(row)
            yield kb.requests(row["block"], ranges, found.keys, rest=found.rest)

    answer = "range int, block long, answer binary"
    texts = blocks.drop("ids")
    stretches = materialize(texts.mapInArrow(ask_stretches, "range int, block long, keys binary, rest binary")
                            .groupBy("range").applyInArrow(_compare_stretches, answer))

    def ask_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in kb.rows(batches):
            found = Stretches(row)
            refine = found.judge(kb.answers(row["stretches"], np.uint8))[1]
            yield kb.requests(row["block"], ranges, np.unique(found.strings(refine)[0]))

    strings = materialize(
        texts.join(kb.collected(stretches, "stretches"), "block")
        .mapInArrow(ask_strings, "range int, block long, keys binary")
        .groupBy("range").applyInArrow(_compare_strings, answer))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                row = one.drop_columns(["ids"]).to_pylist()[0]
                yield _cut(one.column("ids").flatten(), row)

    out = blocks.join(kb.collected(stretches, "stretches"), "block", "left") \
        .join(kb.collected(strings, "strings"), "block", "left") \
        .mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("id", id)


def _cut(ids: pa.Array, row: dict) -> pa.RecordBatch:
    found = Stretches(row)
    gone, refine = found.judge(kb.answers(row["stretches"], np.uint8))
    strings, places = found.strings(refine)
    keys, one, same = np.unique(strings, return_index=True, return_inverse=True)
    repeated = np.ones(len(strings), bool)
    repeated[one] = kb.answers(row["strings"], np.uint8) > 0
    n_removed, n_spans, kept = [], [], []
    split = zip(found.chunks, np.split(np.arange(len(gone)), np.cumsum(found.count)[:-1]),
                np.split(repeated, np.cumsum([len(p) for p in places])[:-1]), places)
    for (data, starts), own, again, at in split:
        own = own[gone[own]]
        change = np.bincount(found.first[own], minlength=len(data) + 1)
        change -= np.bincount(found.first[own] + found.size[own] + LENGTH - 1, minlength=len(data) + 1)
        change += np.bincount(at[again], minlength=len(data) + 1)
        change -= np.bincount(at[again] + LENGTH, minlength=len(data) + 1)
        removed = np.cumsum(change)[:-1] > 0
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            off = removed[a:b]
            n_removed.append(int(off.sum()))
            n_spans.append(int((off[1:] > off[:-1]).sum() + off[:1].sum()))
            kept.append(data[a:b][~off].tobytes())
    sizes = np.frombuffer(row["sizes"], np.int64)
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(sizes), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())],
        names=["id", "n_bytes", "n_removed", "n_spans", "kept"])
