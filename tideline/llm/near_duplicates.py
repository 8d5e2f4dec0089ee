"""Groups of near-duplicate documents.

Documents are sets of five-word shingles. Each of a number of random
permutations yields two signature values, the smallest and the largest
shingle under it, which halves the hashing. Signature values in threes form
bands; documents that share a band and whose sketches agree well enough form
loose clusters. Most meet at the band's first or last document; where some
agree with neither, the band's members are compared with each other. Inside each loose cluster all pairs are compared on their full sets. Large
clusters are cut into blocks, and pairs of blocks go to different tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm import textarrays as ta
from tideline.llm.graph import components
from tideline.session import materialize, ship_package

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
PERMUTATIONS = 64
#: At a similarity of 0.75, 28 bands of 3 values miss 2 pairs in 10 million.
BANDS, BAND_VALUES = 28, 3
#: Of 128 sketch bits, two documents at 0.75 agree on 112 +- 4.
LEAST_BITS = 92
#: Documents compared with each other in one task.
BLOCK_DOCS = 1000
#: Members of one band whose sketches are compared in one task.
BLOCK_SKETCHES = 20_000

_RANDOM = np.random.default_rng(6)
_FACTORS = (_RANDOM.integers(1, 1 << 32, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)[:, None]
_SHIFTS = _RANDOM.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint64).astype(np.uint32)[:, None]


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words
    is one shingle, one without words has none."""
    for _, _, data, starts in ta.chunks(texts):
        begins, ends, of_doc = ta.words(data, starts, ta.SPACED)
        hashed = ta.hashes(data, begins, ends)
        every = ta.runs(hashed, SHINGLE_WORDS)
        for a, b in zip(of_doc[:-1].tolist(), of_doc[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(every[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                yield ta.runs(hashed[a:b], b - a) + np.uint64(b - a)
            else:
                yield every[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest value of a set under each permutation."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(PERMUTATIONS, 2**32 - 1, np.uint32)
    high = np.zeros(PERMUTATIONS, np.uint32)
    for i in range(0, len(values), 2048):
        mixed = values[i:i + 2048] * _FACTORS + _SHIFTS
        low, high = np.minimum(low, mixed.min(axis=1)), np.maximum(high, mixed.max(axis=1))
    return np.stack([low, high], axis=1).ravel()


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        for first in range(0, len(batch), 2000):
            part = batch.slice(first, 2000)
            n = len(part)
            sizes, sets = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
            signed = np.zeros((n, 2 * PERMUTATIONS), np.uint32)
            for i, shingles in enumerate(shingle_sets(part.column(1))):
                sizes[i] = len(shingles)
                if len(shingles):
                    sets[i] = shingles.sum(), ta.mix(shingles).sum()
                    signed[i] = signature(shingles)
            bands = ta.mix(signed[:, :BANDS * BAND_VALUES].astype(np.uint64)).reshape(n, BANDS, BAND_VALUES)
            bands = ta.mix(bands[:, :, 0] + bands[:, :, 1] * np.uint64(3) + bands[:, :, 2] * np.uint64(7) + places)
            # One bit of each value, taken after mixing.
            bits = np.packbits((ta.mix(signed.astype(np.uint64)) & np.uint64(1)).astype(bool), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes), pa.array(sets.view(np.int64)[:, 0]),
                 pa.array(sets.view(np.int64)[:, 1]), pa.array(bits[:, 0]), pa.array(bits[:, 1]),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32)),
                                          pa.array(bands.view(np.int64).ravel()))],
                names=["id", "n_shingles", "set_a", "set_b", "bits_a", "bits_b", "bands"])


def _links(frame: pa.Table) -> pa.Table:
    """Links between documents of the same cluster, fewer than documents."""
    ids = frame.column("id").to_numpy()
    cluster = frame.column("cluster").to_numpy()
    block = frame.column("block").to_numpy()
    apart = len(np.unique(frame.column("pair").to_numpy())) == 1 and len(np.unique(block)) == 2
    sets = [s ^ ta.mix(np.array([c], np.int64).view(np.uint64))
            for s, c in zip(shingle_sets(frame.column("text")), cluster.tolist())]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_shingle = owner[np.argsort(shingle, kind="stable")]
    first = np.cumsum(counts) - counts
    own = np.split(shingle, np.cumsum(sizes)[:-1])
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    left, right = [], []
    for i in range(len(sets)):
        if apart and block[i] != block[0]:
            continue
        shared = own[i][counts[own[i]] > 1]
        n = counts[shared]
        others = by_shingle[np.repeat(first[shared] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        both = np.bincount(others, minlength=len(sets))
        near = 100 * both >= SIMILARITY_PERCENT * (sizes + sizes[i] - both)
        for j in np.flatnonzero(near & (both > 0)).tolist():
            if (a := find(i)) != (b := find(j)):
                root[max(a, b)] = min(a, b)
                left.append(ids[i])
                right.append(ids[j])
    return pa.table({"u": pa.array(left, pa.int64()), "v": pa.array(right, pa.int64())})


def _meet(frame: pa.Table) -> pa.Table:
    """Links between members of the same band whose sketches agree, fewer than
    members. Those ``near`` the band's first document are linked by it."""
    band, near = frame.column("band").to_numpy(), frame.column("near").to_numpy()
    order = np.lexsort((near, band))
    band, near, ids = band[order], near[order], frame.column("id").to_numpy()[order]
    bits_a, bits_b = (frame.column(c).to_numpy()[order].view(np.uint64) for c in ("bits_a", "bits_b"))
    edges = np.flatnonzero(np.r_[True, band[1:] != band[:-1], True])
    left, right = [], []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        far = b - a - int(near[a:b].sum())
        group = np.minimum(np.arange(b - a), far)
        for i in range(far):
            differ = np.bitwise_count(bits_a[a + i + 1:b] ^ bits_a[a + i]) \
                + np.bitwise_count(bits_b[a + i + 1:b] ^ bits_b[a + i])
            met = i + 1 + np.flatnonzero((differ <= 128 - LEAST_BITS) & (group[i + 1:] != group[i]))
            if len(met):
                joined, one = np.unique(group[met], return_index=True)
                left += [ids[a + i]] * len(one)
                right += ids[a + met[one]].tolist()
                group[np.isin(group, joined)] = group[i]
    return pa.table({"u": pa.array(left, pa.int64()), "v": pa.array(right, pa.int64())})


def _loose_clusters(signed: DataFrame) -> DataFrame:
    """(node, component): documents that may be similar, directly or not."""
    bands = signed.select(F.explode("bands").alias("band"), F.struct("id", "bits_a", "bits_b").alias("doc"))
    ends = bands.groupBy("band").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.count("*").alias("n")) \
        .filter("low.id < high.id")

    def agrees(end: str) -> Column:
        return 128 - F.bit_count(F.col("doc.bits_a").bitwiseXOR(F.col(f"{end}.bits_a"))) \
            - F.bit_count(F.col("doc.bits_b").bitwiseXOR(F.col(f"{end}.bits_b"))) >= LEAST_BITS

    met = materialize(bands.join(ends, "band").select(
        "band", "doc.*", "n", F.col("low.id").alias("low"), F.col("high.id").alias("high"),
        agrees("low").alias("near"), agrees("high").alias("near_high")))
    links = met.select(F.col("id").alias("u"), F.explode(F.array(
        F.when(F.col("near"), F.col("low")), F.when(F.col("near_high"), F.col("high")))).alias("v")).filter("u <> v")
    # Each member has met both ends. Left are pairs between them, unless all
    # are linked by the first document.
    between = met.filter("n > 3 and (near or id <> high)").select("band", "id", "bits_a", "bits_b", "near")
    sizes = between.groupBy("band").agg(F.count("*").alias("n"), F.bool_and("near").alias("linked")) \
        .filter("n > 1 and not linked").select("band", "n", F.ceil(F.col("n") / BLOCK_SKETCHES).cast("int").alias("blocks"))
    tasks = max(1, (sizes.agg(F.sum("n")).first()[0] or 0) // BLOCK_DOCS)
    # Blocks of a large band meet in pairs, which covers each block itself.
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = between.join(sizes, "band").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter("blocks = 1 or block <> other").select(
        "band", "id", "bits_a", "bits_b", "near",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("band"), F.lit(tasks))).otherwise(
            F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other"))).alias("task"))
    return components(links.unionByName(pairs.groupBy("task").applyInArrow(_meet, "u long, v long")))


def group_near_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Two documents are linked if their sets of five-word shingles (words split
    at white space, A-Z lower-cased) have a similarity of 0.75 or more.
    ``component_id`` is the smallest id that links lead to, and the row with
    that id is ``kept``. Texts without words are linked with nothing. Ids are
    whole numbers; rows with a null id are kept, with a null component. Rows
    that repeat an id each take part with their own text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    signed = materialize(rows.mapInArrow(
        _sign, "id long, n_shingles long, set_a long, set_b long, bits_a long, bits_b long, bands array<long>"))
    # Equal sets are one class, which its smallest id stands for.
    same = signed.filter("n_shingles > 0 and id is not null").groupBy("set_a", "set_b").agg(F.min("id").alias("first"))
    same = materialize(same)
    leaders = signed.join(same.select("set_a", "set_b", F.col("first").alias("id")), ["set_a", "set_b", "id"]) \
        .dropDuplicates(["id", "set_a", "set_b"])
    loose = materialize(_loose_clusters(leaders))
    sizes = loose.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    # Members grow with the documents, so they are never broadcast.
    members = rows.join(loose.withColumnRenamed("node", "id").hint("merge"), "id").join(sizes, "component")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tasks = max(1, loose.count() // BLOCK_DOCS)
    pairs = members.withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "text", "block", F.col("component").alias("cluster"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(
            F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))).alias("pair"))
    links = pairs.groupBy("pair").applyInArrow(_links, "u long, v long")
    found = components(links)
    grouped = same.join(found, F.col("first") == F.col("node"), "left") \
        .select("set_a", "set_b", F.coalesce("component", "first").alias("component"))
    out = signed.join(grouped, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return out.select(F.col("id").alias(id), "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group, the one of smallest id."""
    gone = group_near_duplicates(docs, text, id).filter("not kept").select(id)
    return docs.join(gone.hint("merge"), id, "left_anti").select(*docs.columns)
