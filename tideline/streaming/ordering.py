"""Process a feed in order of ``seq`` although its files may be picked up out
of order.

Rows wait until rows have arrived that are ``disorder`` seconds younger, so
files may be swapped within that time. A row that comes after younger ones
were processed is kept aside as late. Every row is thus processed, waiting or
late, and none is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.streaming.changelog import BATCH


def _late() -> Column:
    return F.coalesce(F.col("seq") <= F.col("done_before"), F.lit(False))


def _due() -> Column:
    return F.coalesce(F.unix_micros("arrived") <= F.col("cut"), F.lit(False))


def _marked(rows: DataFrame, cut: int | None, done: int | None) -> DataFrame:
    return rows.withColumns({"cut": F.lit(cut).cast("long"), "done_before": F.lit(done).cast("long")})


def in_order(out_dir: str, process: Callable[[DataFrame, int], None], disorder: int) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that passes ``process`` the rows whose turn it
    is. Rows have the columns ``seq`` and ``arrived``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cut = done = None
        if batch_id:
            batch = batch.unionByName(waiting_rows(spark, out_dir, batch_id - 1))
            cut, _, done = spark.read.parquet(f"{out_dir}/marks/{BATCH}={batch_id - 1}").first()
        path = f"{out_dir}/feed/{BATCH}={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path)
        newest = rows.agg(F.max(F.unix_micros("arrived"))).first()[0]
        cut = max((x for x in (cut, None if newest is None else newest - disorder * 1_000_000) if x is not None),
                  default=None)
        due = _marked(rows, cut, done).filter(~_late() & _due()).drop("cut", "done_before")
        process(due, batch_id)
        last = due.agg(F.max("seq")).first()[0]
        spark.createDataFrame([(cut, done, done if last is None else last)], "cut long, done_before long, done long") \
            .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/marks/{BATCH}={batch_id}")

    return run


def last_batch(spark: SparkSession, out_dir: str) -> int:
    """The last micro-batch that was completed."""
    return spark.read.parquet(f"{out_dir}/marks").agg(F.max(BATCH)).first()[0]


def waiting_rows(spark: SparkSession, out_dir: str, batch_id: int | None = None) -> DataFrame:
    """Rows still waiting after a micro-batch, by default the last one."""
    batch_id = last_batch(spark, out_dir) if batch_id is None else batch_id
    cut, done, _ = spark.read.parquet(f"{out_dir}/marks/{BATCH}={batch_id}").first()
    rows = spark.read.parquet(f"{out_dir}/feed/{BATCH}={batch_id}")
    return _marked(rows, cut, done).filter(~_late() & ~_due()).drop("cut", "done_before")


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows that came after younger ones had been processed."""
    marks = spark.read.parquet(f"{out_dir}/marks").select(BATCH, "done_before")
    return spark.read.parquet(f"{out_dir}/feed").join(marks, BATCH).filter(_late()).drop(BATCH, "done_before")
