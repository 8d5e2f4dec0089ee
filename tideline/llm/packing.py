"""Pack documents into sequences of a fixed length with little space left.

Documents are dealt over shards of bounded size, and each shard packs its own,
longest first. Open bins are kept in the order of the space they have left.
A document goes to the tightest bin with enough room whose bitmap shows no
conflict: a bin never holds two documents of one duplicate cluster, nor more
documents of one source than its share allows.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.session import ship_package

SHARD_DOCS = 20_000
SOURCE_BITS, CLUSTER_BITS = 128, 384


def conflict_bits(source: pd.Series, cluster: pd.Series, per_bin: float) -> list[int]:
    """A bitmap for each document; two that share a bit may not share a bin.

    A source with share p of the documents gets about 2 * p * ``per_bin``
    slots, at least one, and its documents take them in turn. Clusters of one
    document have no bit. Different sources or clusters may fall on the same
    bit, which only keeps them apart.
    """
    codes, _ = pd.factorize(source, use_na_sentinel=False)
    slots = np.maximum(1, np.ceil(2 * per_bin * np.bincount(codes) / max(1, len(codes)))).astype(int)
    turn = pd.Series(codes).groupby(codes).cumcount().to_numpy() % slots[codes]
    source_bit = (codes * 31 + turn) % SOURCE_BITS
    groups, _ = pd.factorize(cluster, use_na_sentinel=True)
    members = np.bincount(groups[groups >= 0], minlength=1)
    return [1 << int(s) | (1 << SOURCE_BITS + int(g) % CLUSTER_BITS if g >= 0 and members[g] > 1 else 0)
            for s, g in zip(source_bit, groups)]


def best_fit(lengths: list[int], bits: list[int], capacity: int) -> list[int]:
    """The bin of each document; ``lengths`` fall and none is over capacity."""
    open_bins: list[tuple[int, int]] = []  # (space left, bin), sorted
    held: list[int] = []
    out = []
    for length, own in zip(lengths, bits):
        at = bisect_left(open_bins, (length, -1))
        while at < len(open_bins) and held[open_bins[at][1]] & own:
            at += 1
        if at < len(open_bins):
            space, bin = open_bins.pop(at)
            held[bin] |= own
        else:
            space, bin = capacity, len(held)
            held.append(own)
        if space > length:
            insort(open_bins, (space - length, bin))
        out.append(bin)
    return out


def pack(docs: DataFrame, capacity: int, length: Column, cluster: Column | None = None, source: str = "source",
         id: str = "doc_id") -> DataFrame:
    """(shard, bin, ids, starts, lengths, used): one row for each sequence.

    ``length`` is a document's length and ``cluster`` its duplicate cluster
    (null: none). A document longer than ``capacity`` is cut: its full pieces
    are sequences of their own, and the rest is packed. ``starts`` says where
    in its document each piece begins. Documents of null or no length take no
    room and are left out; null sources count as one source. Each of several
    rows with the same id is packed.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id).alias("id"), F.col(source).cast("string").alias("source"),
                       length.cast("long").alias("length"),
                       (cluster if cluster is not None else F.lit(None)).cast("string").alias("cluster"))
    shards = max(1, math.ceil(docs.count() / SHARD_DOCS))
    kind = rows.schema[0].dataType.simpleString()

    def pack_shard(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        full = frame.loc[frame.index.repeat(frame["length"] // capacity)]
        full = full.assign(start=full.groupby(level=0).cumcount() * capacity, length=capacity,
                           bin=np.arange(len(full)))
        rest = frame.assign(start=frame["length"] // capacity * capacity, length=frame["length"] % capacity)
        rest = rest[rest["length"] > 0].sort_values(["length", "id", "start"], ascending=[False, True, True])
        per_bin = capacity / max(1.0, rest["length"].mean()) if len(rest) else 1.0
        bins = best_fit(rest["length"].tolist(), conflict_bits(rest["source"], rest["cluster"], per_bin), capacity)
        every = pd.concat([full, rest.assign(bin=np.array(bins, int) + len(full))])
        out = every.groupby("bin").agg(ids=("id", list), starts=("start", list), lengths=("length", list),
                                       used=("length", "sum")).reset_index()
        return out.assign(shard=key[0])[["shard", "bin", "ids", "starts", "lengths", "used"]]

    return rows.filter("length > 0").withColumn("shard", F.pmod(F.xxhash64("id", "length"), F.lit(shards)).cast("int")) \
        .groupBy("shard").applyInPandas(
            pack_shard, f"shard int, bin long, ids array<{kind}>, starts array<long>, lengths array<long>, used long")
