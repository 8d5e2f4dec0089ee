"""Idempotent micro-batch output and the result table read back from it.

Each micro-batch writes its rows into its own folder ``batch_id=<id>`` with
overwrite, so a batch that is retried after a failure replaces its own
output instead of adding to it. The current result table is the newest row
per key across batches (an upsert applied at read time), computed as a
grouped ``max_by`` that Spark combines map-side.

Tables that are updated for a long time write a snapshot of themselves every
few batches. Reading one takes its newest snapshot and the batches after it,
however many there were before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
#: Beside the batches; Spark passes over names that begin with "_".
SNAPSHOTS = "_snapshots"
SNAPSHOT_EVERY = 50


def batch_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each micro-batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/{BATCH}={batch_id}")

    return write


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """All micro-batch outputs with their ``batch_id``."""
    return spark.read.parquet(out_dir)


def table_writer(out_dir: str, keys: Sequence[str], values: Sequence[str],
                 every: int = SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """:func:`batch_writer` for a table of ``values`` by ``keys``, with a
    snapshot of the whole table after each ``every`` micro-batches. A repeated
    micro-batch replaces its snapshot too."""
    write_batch = batch_writer(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id)
        if (batch_id + 1) % every == 0:
            table = _newest(_changes(batch.sparkSession, out_dir, keys, values, batch_id), keys, values)
            table.write.mode("overwrite").parquet(f"{out_dir}/{SNAPSHOTS}/{batch_id}")

    return write


def _changes(spark: SparkSession, out_dir: str, keys: Sequence[str], values: Sequence[str],
             before: int | None = None) -> DataFrame:
    """The newest snapshot, if there is one (of a batch earlier than
    ``before``), and the batches after it."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(out_dir).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    folder = f"{out_dir}/{SNAPSHOTS}"
    taken = [int(s.getPath().getName()) for s in store.listStatus(path(folder))] if store.exists(path(folder)) else []
    whole = next((n for n in sorted(taken, reverse=True) if (before is None or n < before)
                  and store.exists(path(f"{folder}/{n}/_SUCCESS"))), None)
    columns = [*keys, *values, BATCH]
    if whole is None:
        return read_batches(spark, out_dir).select(columns)
    later, batch_id = [], whole + 1
    while store.exists(path(f"{out_dir}/{BATCH}={batch_id}")):
        later.append(f"{out_dir}/{BATCH}={batch_id}")
        batch_id += 1
    rows = spark.read.parquet(f"{folder}/{whole}").select(columns)
    return rows.unionByName(spark.read.option("basePath", out_dir).parquet(*later).select(columns)) if later else rows


def _newest(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    newest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return rows.groupBy(*keys).agg(newest, F.max(BATCH).alias(BATCH)) \
        .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values], BATCH)


def latest_per_key(spark: SparkSession, out_dir: str, keys: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """The newest value columns per key over all micro-batches."""
    return _newest(_changes(spark, out_dir, keys, values), keys, values).drop(BATCH)


def run_available(query_start: Callable[[], object]) -> None:
    """Start a query with ``availableNow`` and wait until it has consumed all
    input available at its start; raises if the query failed."""
    query = query_start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
