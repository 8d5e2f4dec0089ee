"""Keyed stateful streams: running values per sensor and match-once pairing.

Streams reject ``OVER`` windows, but each micro-batch is a table. It is worked
through by the operators of the batch jobs, which share busy keys between
tasks, and leaves behind a small table of what the next one needs: the last
values of each sensor, or the row that waits for each transaction id. That
table lies beside the results, so a restarted stream continues where it
stopped, and a repeated micro-batch starts from the same state.

Rows of one key must arrive in ``seq`` order across micro-batches, which
holds when files land in the folder in arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.operators.parse import parse_sensor_lines
from tideline.operators.running import RunAgg, running_by_seq
from tideline.plans.reconcile import _sides, pairs, waiting_sides, walk_sides
from tideline.session import materialize, new_work_dir
from tideline.sources.landing import read_log_stream
from tideline.streaming.changelog import BATCH, batch_writer, run_available

# Beside the results; Spark passes over names that begin with "_".
STATE, RECENT = "_state", "_recent"

# Per-reading output of the running sensor stream.
ROLLING_COLUMNS = ["seq", "id", "ts", "vc", "k", "vc_sum", "vc_max", "vc_min", "first_ts", "best_first_seq",
                   "best_last_seq", "block_sum", "window_sum"]


def _rolling() -> list[RunAgg]:
    """The running values of a sensor."""
    return [RunAgg("k", "sum", F.lit(1)), RunAgg("vc_sum", "sum", F.col("vc").cast("long")),
            RunAgg("vc_max", "max", F.col("vc")), RunAgg("vc_min", "min", F.col("vc")),
            RunAgg("first", "min", F.struct("seq", "ts")),
            RunAgg("best_first", "max", F.struct(F.col("vc"), (-F.col("seq")).alias("minus_seq"))),
            RunAgg("best_last", "max", F.struct("vc", "seq"))]


def _start(rows: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _rolling_batch(out_dir: str, block: int, window: int, slide: int) -> Callable[[DataFrame, int], None]:
    """Body for one micro-batch. One row per sensor with its running values
    and the sums at its last readings go on to the next."""
    write, keep = batch_writer(out_dir), max(block, window)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rolling = _rolling()
        names = [a.name for a in rolling]
        values = running_by_seq(materialize(batch), ["id"], rolling)
        if batch_id:
            before = spark.read.parquet(f"{out_dir}/{STATE}/{batch_id - 1}")
            combine = {"sum": lambda a, b: F.coalesce(a, F.lit(0)) + b, "max": F.greatest, "min": F.least}
            values = values.join(before.select("id", *(F.col(n).alias(f"_{n}") for n in names)), "id", "left").select(
                "seq", "id", "ts", "vc", *(combine[a.fn](F.col(f"_{a.name}"), F.col(a.name)).alias(a.name) for a in rolling))
        values = materialize(values)
        last, sums = values.select("id", *names), values.select("id", "k", "vc_sum")
        if batch_id:
            last = last.unionByName(before)
            sums = sums.unionByName(spark.read.parquet(f"{out_dir}/{RECENT}/{batch_id - 1}"))
        # The sum of the last readings is the running sum less an earlier one.
        out = values
        for name, length, every in (("block_sum", block, block), ("window_sum", window, slide)):
            ends = F.col("k") % every == 0
            earlier = sums.select("id", (F.col("k") + length).alias("k"), F.col("vc_sum").alias("_earlier")).filter(ends)
            out = out.join(earlier, ["id", "k"], "left").withColumn(
                name, F.when(ends, F.col("vc_sum") - F.coalesce("_earlier", F.lit(0)))).drop("_earlier")
        write(out.withColumns({"first_ts": F.col("first.ts"), "best_first_seq": -F.col("best_first.minus_seq"),
                               "best_last_seq": F.col("best_last.seq")}).select(ROLLING_COLUMNS), batch_id)
        last.groupBy("id").agg(F.max_by(F.struct(*names), "k").alias("_v")).select("id", "_v.*") \
            .write.mode("overwrite").parquet(f"{out_dir}/{STATE}/{batch_id}")
        reached = spark.read.parquet(f"{out_dir}/{STATE}/{batch_id}").select("id", F.col("k").alias("_k"))
        sums.join(reached, "id").filter(F.col("k") > F.col("_k") - keep).drop("_k") \
            .write.mode("overwrite").parquet(f"{out_dir}/{RECENT}/{batch_id}")

    return process


def start_sensor_rolling_stream(feed: DataFrame, out_dir: str, checkpoint: str, block: int = 5,
                                window: int = 5, slide: int = 2, available_now: bool = True) -> StreamingQuery:
    """Running values per sensor on the raw feed stream, one row per reading:
    position ``k``, running sum, maximum and minimum, first ts, the readings
    holding the highest level (earliest and latest on ties), the level sum
    of each full block of ``block`` readings (on its last reading) and, on
    every ``slide``-th reading, the sum over the last ``window`` readings."""
    readings = parse_sensor_lines(feed).select("seq", "id", "ts", "vc")
    return _start(readings, _rolling_batch(out_dir, block, window, slide), checkpoint, available_now)


PAIR_SCHEMA = "tx_id string, order_id long, order_seq long, receipt_seq long, pay_channel string"


def _match_batch(out_dir: str) -> Callable[[DataFrame, int], None]:
    """Body for one micro-batch: pairs its rows and those that waited."""
    write = batch_writer(out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            batch = batch.unionByName(batch.sparkSession.read.parquet(f"{out_dir}/{STATE}/{batch_id - 1}"))
        walked = materialize(walk_sides(materialize(batch)))
        write(pairs(walked).select("tx_id", "order_id", "order_seq", "receipt_seq", "pay_channel"), batch_id)
        waiting_sides(walked).write.mode("overwrite").parquet(f"{out_dir}/{STATE}/{batch_id}")

    return process


def start_match_once_stream(orders: DataFrame, receipts: DataFrame, out_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Match-once pairing of two log streams keyed by transaction id, with
    one waiting row per id carried from micro-batch to micro-batch."""
    return _start(_sides(orders, receipts), _match_batch(out_dir), checkpoint, available_now)


def sensor_rolling_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the running-values stream over the landed sensor feed; one row per
    reading with its running values."""
    work = new_work_dir(spark, "sensor_rolling_stream")
    feed = read_log_stream(spark, data_dir, "sensor_feed", only_named_file=True)
    run_available(lambda: start_sensor_rolling_stream(feed, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").drop(BATCH)


def order_receipt_match_once_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the match-once pairing stream over both landed logs; the pairs."""
    work = new_work_dir(spark, "match_once_stream")
    orders = read_log_stream(spark, data_dir, "order_log", only_named_file=True)
    receipts = read_log_stream(spark, data_dir, "receipt_log", only_named_file=True)
    run_available(lambda: start_match_once_stream(orders, receipts, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.schema(f"{PAIR_SCHEMA}, batch_id long").parquet(f"{work}/out").drop(BATCH)
