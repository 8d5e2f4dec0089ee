"""Groups of similar vectors around moving centroids, rescanning few of them.

Vectors are held in blocks. In every block, each cluster keeps a heap of its
vectors by how much closer their own centroid is than the next one (upper bound
minus lower bound). When centroids move, that gap shrinks by no more than the
distance they moved, so the heap's entries stay as they are and the movements
are added up instead. Only vectors whose gap is used up leave the heap and are
compared with all centroids again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm import keyblocks as kb
from tideline.session import materialize, ship_package

BLOCK_VECTORS = 1 << 14
#: Components beyond this stop here, so that distances fit 64 bits.
LARGEST = 1 << 27
#: Below this, doubles hold every product and sum exactly.
_EXACT = 1 << 21


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors to all centroids."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) < _EXACT:
        x, c = vectors.astype(float), centroids.astype(float)
        return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids.astype(np.int64)], axis=1)


class Block:
    """Vectors with their clusters, heaps, and the clusters' sizes and sums."""

    def __init__(self, vectors: np.ndarray, k: int):
        self.vectors, self.clusters = vectors, np.full(len(vectors), -1)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in range(k)]
        self.sums = np.zeros((k, 1 + vectors.shape[1]), np.int64)

    def assign(self, centroids: np.ndarray, moved: np.ndarray) -> int:
        """Bring every vector to its nearest centroid, the first one of equals;
        ``moved`` is how far gaps of each cluster have shrunk since the start.
        Returns how many vectors were compared."""
        if self.clusters.max(initial=-1) < 0:
            expired = np.arange(len(self.vectors))
        else:
            expired = []
            for heap, limit in zip(self.heaps, moved.tolist()):
                while heap and heap[0][0] <= limit:
                    expired.append(heappop(heap)[1])
            expired = np.array(expired, np.int64)
        if not len(expired):
            return 0
        squares = squared_distances(self.vectors[expired], centroids)
        nearest = squares.argmin(axis=1)
        roots = np.sqrt(np.partition(squares, 1, axis=1)[:, :2]) if len(centroids) > 1 \
            else np.c_[np.sqrt(squares), np.full(len(squares), np.inf)]
        # A little less than the gap, so that rounding never hides a change.
        gaps = roots[:, 1] * (1 - 1e-9) - roots[:, 0] * (1 + 1e-9) + moved[nearest] - 1e-9
        rows = np.c_[np.ones(len(expired), np.int64), self.vectors[expired]]
        old = self.clusters[expired]
        np.subtract.at(self.sums, old[old >= 0], rows[old >= 0])
        np.add.at(self.sums, nearest, rows)
        self.clusters[expired] = nearest
        entries = zip(nearest.tolist(), gaps.tolist(), expired.tolist())
        if len(expired) == len(self.vectors):
            self.heaps = [[] for _ in self.heaps]
            for cluster, gap, i in entries:
                self.heaps[cluster].append((gap, i))
            for heap in self.heaps:
                heapify(heap)
        else:
            for cluster, gap, i in entries:
                heappush(self.heaps[cluster], (gap, i))
        return len(expired)

    def to_row(self) -> dict[str, object]:
        """The block's state as binary columns, and the sums as numbers."""
        return {"vectors": kb.planes(self.vectors.ravel().astype(np.int32)),
                "clusters": kb.planes(self.clusters.astype(np.int32)),
                "sizes": list(map(len, self.heaps)),
                "gaps": np.array([g for heap in self.heaps for g, _ in heap], float).tobytes(),
                "members": kb.planes(np.array([i for heap in self.heaps for _, i in heap], np.int32)),
                "sums": self.sums.ravel().tolist()}

    @classmethod
    def from_row(cls, row: dict, k: int) -> Block:
        clusters = kb.from_planes(row["clusters"], np.int32).astype(np.int64)
        vectors = kb.from_planes(row["vectors"], np.int32).reshape(len(clusters), -1).astype(np.int64)
        block = cls(vectors, k)
        block.clusters, block.sums = clusters, np.array(row["sums"], np.int64).reshape(k, -1)
        entries = list(zip(np.frombuffer(row["gaps"]).tolist(), kb.from_planes(row["members"], np.int32).tolist()))
        edges = np.r_[0, np.cumsum(row["sizes"])].tolist()
        block.heaps = [entries[a:b] for a, b in zip(edges, edges[1:])]
        return block


def shrinkage(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """By how much a move of the centroids can shrink the gaps of each cluster:
    its own step and the longest step of another one."""
    steps = np.sqrt(((after - before).astype(float) ** 2).sum(axis=1)) * (1 + 1e-9)
    others = [np.delete(steps, i).max(initial=0) for i in range(len(steps))]
    return steps + others


_STATE = "vectors binary, clusters binary, sizes array<int>, gaps binary, members binary, sums array<long>"


def cluster_vectors(rows: DataFrame, k: int, rounds: int, width: int, scale: int, seed: int = 1,
                    vector: str = "embedding", id: str = "vec_id") -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of every usable vector, and the centroids.

    Usable are vectors of ``width`` components, none null or not finite; other
    rows are left out. Components count as floor(scale * x), at most 2**27 from
    zero. The first centroids are the ``k`` vectors whose ids have the smallest
    sha256 of ``seed:id``, fewer if there are fewer vectors; ids that repeat are
    told apart by their vectors. In each of ``rounds`` all vectors join their
    nearest centroid, the first one of equals, and centroids become the floored
    means; those without vectors stay. Vectors join once more after the last
    round. ``distance`` is squared. An empty table gives no rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    x = F.col(vector)
    rows = rows.filter((F.size(x) == width) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    scaled = F.transform(x, lambda v: F.floor(F.greatest(F.lit(-LARGEST / scale), F.least(
        F.lit(LARGEST / scale), v.cast("double"))) * scale).cast("int"))
    rows = rows.select(F.col(id).alias("id"), scaled.alias("vector"))
    kind = rows.schema[0].dataType.simpleString()
    first = rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, width)
    k = len(centroids)

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, held = [], [], 0

        def finish() -> pa.RecordBatch:
            names = pa.concat_arrays(ids)
            block = Block(np.concatenate(parts).reshape(-1, width).astype(np.int64), k)
            block.assign(centroids, np.zeros(k))
            row = pa.RecordBatch.from_pylist([block.to_row()], schema=state)
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names), *row.columns],
                names=["ids", *state.names])

        for batch in batches:
            for at in range(0, len(batch), BLOCK_VECTORS):
                some = batch.slice(at, BLOCK_VECTORS)
                ids.append(some.column(0))
                parts.append(some.column(1).flatten().to_numpy())
                held += len(some)
                if held >= BLOCK_VECTORS:
                    yield finish()
                    ids, parts, held = [], [], 0
        if held:
            yield finish()

    state = pa.schema([("vectors", pa.binary()), ("clusters", pa.binary()), ("sizes", pa.list_(pa.int32())),
                       ("gaps", pa.binary()), ("members", pa.binary()), ("sums", pa.list_(pa.int64()))])
    blocks = materialize(rows.mapInArrow(gather, f"ids array<{kind}>, {_STATE}"))
    moved = np.zeros(k)
    for after in range(1, rounds + 1):
        # One row for each centroid's size and components.
        sums = blocks.select(F.posexplode("sums").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).collect()
        table = np.zeros(k * (1 + width), np.int64)
        table[[r["at"] for r in sums]] = [r["x"] for r in sums]
        table = table.reshape(k, 1 + width)
        means = np.where(table[:, :1] > 0, table[:, 1:] // np.maximum(table[:, :1], 1), centroids)
        moved, centroids = moved + shrinkage(centroids, means), means
        blocks = blocks.mapInArrow(_reassign(centroids, moved, state), f"ids array<{kind}>, {_STATE}")
        if after < rounds:
            blocks = materialize(blocks)

    def tell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = Block.from_row(batch.slice(i, 1).drop_columns(["ids"]).to_pylist()[0], k)
                distance = ((block.vectors - centroids[block.clusters]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids").slice(i, 1).flatten(), pa.array(block.clusters.astype(np.int32)),
                     pa.array(distance)], names=["id", "cluster", "distance"])

    return blocks.mapInArrow(tell, f"id {kind}, cluster int, distance long").withColumnRenamed("id", id), centroids


def _reassign(centroids: np.ndarray, moved: np.ndarray, state: pa.Schema):
    def reassign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own = batch.slice(i, 1)
                block = Block.from_row(own.drop_columns(["ids"]).to_pylist()[0], len(centroids))
                block.assign(centroids, moved)
                row = pa.RecordBatch.from_pylist([block.to_row()], schema=state)
                yield pa.RecordBatch.from_arrays([own.column("ids"), *row.columns], names=["ids", *state.names])
    return reassign
