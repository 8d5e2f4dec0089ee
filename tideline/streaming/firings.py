"""Event-time windows that fire on the live feed.

A window fires when the watermark passes its end, and again with the new count
for each late reading, decided reading by reading and not once for each
micro-batch. Readings whose window may still fire are carried on to the next
micro-batch, which counts them together with its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.operators.lateness import TOO_LATE
from tideline.operators.parse import parse_sensor_lines
from tideline.plans.event_time import DELAY, LATENESS, WINDOW, classify_readings, lateness_firings
from tideline.session import new_work_dir
from tideline.sources.landing import read_log_stream
from tideline.streaming.changelog import BATCH, run_available
from tideline.streaming.ordering import in_order


def _fire(out_dir: str, size: int, delay: int, lateness: int):
    """Body for one micro-batch; a repeated one replaces its own outputs."""
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def path(name: str, id: int = batch_id) -> str:
            return f"{out_dir}/{name}/{BATCH}={id}"

        newest = done = None
        if batch_id:
            newest, done = spark.read.parquet(path("newest", batch_id - 1)).first()
        readings = classify_readings(batch.select("seq", "id", "ts", "vc"), size, delay, lateness, newest)
        if batch_id:
            readings = readings.unionByName(spark.read.parquet(path("open", batch_id - 1)))
        readings.write.mode("overwrite").parquet(path("readings"))
        readings = spark.read.parquet(path("readings"))
        is_new = F.lit(True) if done is None else F.col("seq") > done
        readings.filter(is_new & (F.col("class") == TOO_LATE)).select("seq", "id", "ts", "vc") \
            .write.mode("overwrite").parquet(path("too_late"))
        firings = lateness_firings(readings, delay)
        firings.filter(F.lit(True) if done is None else F.col("fired_seq") > done) \
            .write.mode("overwrite").parquet(path("firings"))
        marks = readings.agg(F.greatest(F.max("ts"), F.lit(newest).cast("long")).alias("newest"),
                             F.greatest(F.max("seq"), F.lit(done).cast("long")).alias("done"))
        marks.write.mode("overwrite").parquet(path("newest"))
        newest = spark.read.parquet(path("newest")).first()[0]
        # A reading that raised the newest time stands in a window no older
        # than those it fired, so what the next firings need is all carried.
        readings.filter(F.col("window_end") + F.lit(delay + lateness) > F.lit(newest)) \
            .write.mode("overwrite").parquet(path("open"))

    return process


def start_sensor_firings(feed: DataFrame, out_dir: str, checkpoint: str, size: int = WINDOW, delay: int = DELAY,
                         lateness: int = LATENESS, disorder: int = 0, available_now: bool = True) -> StreamingQuery:
    """Write window firings to ``firings`` and readings that are too late even
    for the allowed lateness, unchanged, to ``too_late``. Files may be picked
    up out of order within ``disorder`` seconds of arrival."""
    readings = parse_sensor_lines(feed).select("seq", "arrived", "id", "ts", "vc")
    writer = readings.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(in_order(out_dir, _fire(out_dir, size, delay, lateness), disorder))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def firing_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """All firings so far."""
    return spark.read.parquet(f"{out_dir}/firings").drop(BATCH)


def sensor_firings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the firing windows over the landed feed; all firings."""
    work = new_work_dir(spark, "sensor_firings_stream")
    feed = read_log_stream(spark, data_dir, "sensor_feed", only_named_file=True)
    run_available(lambda: start_sensor_firings(feed, f"{work}/out", f"{work}/checkpoint"))
    return firing_table(spark, f"{work}/out")
