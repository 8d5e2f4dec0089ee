"""Live sensor jobs that carry what is still open from one micro-batch to the
next: timers, sessions, and the latest readings held by outside stores.

The feed is read in order of ``seq``. Each micro-batch writes its readings
(the main output), its timers or sessions with a ``closed`` flag, and the
highest times seen so far, all with overwrite, so a repeated micro-batch
replaces its own output. The next one takes up the rows that were not closed.
All steps are Spark SQL; no task holds more than its share of a sensor.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.functions.text import json_of
from tideline.operators.parse import parse_sensor_lines
from tideline.operators.sessions import SESSION, assign_sessions
from tideline.session import new_work_dir
from tideline.sinks.writers import bulk_index, publish, set_keys
from tideline.sources.landing import read_log_stream
from tideline.streaming.changelog import BATCH, run_available

SECOND = 1_000_000


class Times(NamedTuple):
    """Highest event time (s) and arrival (µs) up to a micro-batch; null
    before the first reading."""

    ts: int | None
    arrived: int | None


def _start(feed: DataFrame, process: Callable[[DataFrame, int], None], out_dir: str, checkpoint: str,
           available_now: bool) -> StreamingQuery:
    """Write each micro-batch's readings and hand them, read back, to ``process``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/readings/{BATCH}={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        process(batch.sparkSession.read.parquet(path), batch_id)

    readings = parse_sensor_lines(feed).select("seq", "arrived", "id", "ts", "vc")
    writer = readings.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _carrying(out_dir: str, merge: Callable[[DataFrame, DataFrame | None, int, Times, Times], DataFrame]) -> Callable:
    """Micro-batch body around ``merge(readings, earlier, batch_id, before,
    now)``, which returns this micro-batch's entries with a ``closed`` flag.
    ``earlier`` holds the entries of all micro-batches before it."""
    def process(readings: DataFrame, batch_id: int) -> None:
        spark = readings.sparkSession
        before, earlier = Times(None, None), None
        if batch_id:
            before = Times(*spark.read.parquet(f"{out_dir}/times/{BATCH}={batch_id - 1}").first())
            earlier = spark.read.parquet(f"{out_dir}/entries").filter(F.col(BATCH) < batch_id)
        times = readings.agg(
            F.greatest(F.max("ts"), F.lit(before.ts).cast("long")).alias("ts"),
            F.greatest(F.max(F.unix_micros("arrived")), F.lit(before.arrived).cast("long")).alias("arrived"))
        now = Times(*times.first())
        merge(readings, earlier, batch_id, before, now).withColumn("closed", F.coalesce("closed", F.lit(False))) \
            .write.mode("overwrite").parquet(f"{out_dir}/entries/{BATCH}={batch_id}")
        spark.createDataFrame([now], "ts long, arrived long").coalesce(1) \
            .write.mode("overwrite").parquet(f"{out_dir}/times/{BATCH}={batch_id}")

    return process


def _still_open(earlier: DataFrame, batch_id: int) -> DataFrame:
    return earlier.filter((F.col(BATCH) == batch_id - 1) & ~F.col("closed")).drop(BATCH, "closed")


def _entries(spark: SparkSession, out_dir: str, with_open: bool) -> DataFrame:
    """Closed entries, and with ``with_open`` those open after the last
    micro-batch, which close as time runs on."""
    entries = spark.read.parquet(f"{out_dir}/entries")
    last = spark.read.parquet(f"{out_dir}/times").agg(F.max(BATCH)).first()[0]
    return entries.filter(F.col("closed") | (F.lit(with_open) & (F.col(BATCH) == last))).drop(BATCH, "closed")


def _run(spark: SparkSession, data_dir: str, purpose: str, start: Callable[..., StreamingQuery], **options) -> str:
    work = new_work_dir(spark, purpose)
    feed = read_log_stream(spark, data_dir, "sensor_feed", only_named_file=True)
    run_available(lambda: start(feed, f"{work}/out", f"{work}/checkpoint", **options))
    return f"{work}/out"


# --- timers ---------------------------------------------------------------------

def start_event_timers(feed: DataFrame, out_dir: str, checkpoint: str, after: int = 5, delay: int = 3,
                       available_now: bool = True) -> StreamingQuery:
    """A timer per sensor ``after`` seconds past each reading's own time. It
    fires once the largest time read is more than ``delay`` seconds past it;
    a late reading fires its timer at once, unless it fired before."""
    def merge(readings, earlier, batch_id, before, now):
        timers = readings.select("id", F.try_add("ts", F.lit(after)).alias("timer_ts"))
        if earlier is not None:
            oldest = readings.agg(F.min("ts")).first()[0]
            fired = earlier.filter(F.col("closed") & (F.col("timer_ts") >= F.lit(oldest))).select("id", "timer_ts")
            timers = timers.join(fired, ["id", "timer_ts"], "left_anti").unionByName(_still_open(earlier, batch_id))
        return timers.distinct().withColumn("closed", F.try_add("timer_ts", F.lit(delay)) < F.lit(now.ts))

    return _start(feed, _carrying(out_dir, merge), out_dir, checkpoint, available_now)


def event_timer_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return _entries(spark, out_dir, with_open=False)


def sensor_event_timers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event-time timers over the landed feed; timers fired so far."""
    return event_timer_table(spark, _run(spark, data_dir, "sensor_event_timers_stream", start_event_timers))


def start_arrival_timers(feed: DataFrame, out_dir: str, checkpoint: str, after: int = 5,
                         available_now: bool = True) -> StreamingQuery:
    """A timer per sensor ``after`` seconds past each arrival (in whole
    milliseconds), with the number of readings that set it."""
    def merge(readings, earlier, batch_id, before, now):
        fire_at = F.unix_millis("arrived") * 1000 + after * SECOND
        timers = readings.select("id", fire_at.alias("fire_us"), F.lit(1).cast("long").alias("n"))
        if earlier is not None:
            timers = timers.unionByName(_still_open(earlier, batch_id))
        return timers.groupBy("id", "fire_us").agg(F.sum("n").alias("n")) \
            .withColumn("closed", F.col("fire_us") <= F.lit(now.arrived))

    return _start(feed, _carrying(out_dir, merge), out_dir, checkpoint, available_now)


def arrival_timer_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return _entries(spark, out_dir, with_open=True).select("id", F.timestamp_micros("fire_us").alias("fire_at"), "n")


def sensor_processing_timers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the arrival-time timers over the landed feed; every timer."""
    return arrival_timer_table(spark, _run(spark, data_dir, "sensor_processing_timers_stream", start_arrival_timers))


# --- sessions -------------------------------------------------------------------

def start_dynamic_gap_sessions(feed: DataFrame, out_dir: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Arrival-time sessions per sensor in which each reading's level is the
    silence, in seconds, that it allows after it. A session closes when time
    has passed its end."""
    def merge(readings, earlier, batch_id, before, now):
        start = F.unix_micros("arrived")
        spans = readings.filter("vc > 0").select(
            "id", start.alias("start_us"), (start + F.col("vc").cast("long") * SECOND).alias("end_us"),
            F.lit(1).cast("long").alias("n"))
        if earlier is not None:
            spans = spans.unionByName(_still_open(earlier, batch_id))
        merged = assign_sessions(spans, ["id"], "start_us", "end_us", tiebreak=["end_us", "n"])
        return merged.groupBy("id", SESSION).agg(
            F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"), F.sum("n").alias("n")) \
            .drop(SESSION).withColumn("closed", F.col("end_us") < F.lit(now.arrived))

    return _start(feed, _carrying(out_dir, merge), out_dir, checkpoint, available_now)


def dynamic_gap_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return _entries(spark, out_dir, with_open=True).select(
        "id", F.timestamp_micros("start_us").alias("session_start"),
        F.timestamp_micros("end_us").alias("session_end"), "n")


def sensor_dynamic_gap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sessions over the landed feed; every session."""
    return dynamic_gap_table(spark, _run(spark, data_dir, "sensor_dynamic_gap_stream", start_dynamic_gap_sessions))


# --- delivery to outside stores -----------------------------------------------------

def start_delivery(feed: DataFrame, out_dir: str, checkpoint: str, producer: Callable[[], Any] | None = None,
                   store: Callable[[], Any] | None = None, search: Callable[[], Any] | None = None,
                   topic: str = "topic_sensor", index: str = "sensor", available_now: bool = True) -> StreamingQuery:
    """Send every reading to a message queue, and each sensor's latest one to
    a key-value store and a search index.

    The three clients are those of ``tideline.sinks.writers``; one that is
    not given is left out. What was sent is kept in ``queue`` and ``latest``
    under ``out_dir``. Only a reading newer than the one a store holds
    replaces it. A micro-batch that is repeated after a failure sends its
    messages again.
    """
    def deliver(readings: DataFrame, batch_id: int) -> None:
        spark = readings.sparkSession
        fields = ["seq", "id", "ts", "vc"]
        messages, latest = f"{out_dir}/queue/{BATCH}={batch_id}", f"{out_dir}/latest/{BATCH}={batch_id}"
        value = json_of("id", "ts", "vc").alias("value")
        rows = readings.select(*fields, F.lit(True).alias("new"))
        if batch_id:
            held = spark.read.parquet(f"{out_dir}/latest/{BATCH}={batch_id - 1}")
            rows = rows.unionByName(held.select(*fields, F.lit(False).alias("new")))
        newest = rows.groupBy("id").agg(F.max_by(F.struct("seq", "ts", "vc", "new"), "seq").alias("r")) \
            .select("id", "r.*")
        readings.select("seq", value).write.mode("overwrite").parquet(messages)
        newest.select(*fields, "new", value).write.mode("overwrite").parquet(latest)
        changed = spark.read.parquet(latest).filter("new")
        if producer:
            publish(spark.read.parquet(messages), producer, topic)
        if store:
            set_keys(changed.select(F.col("id").alias("store_key"), "value"), store)
        if search:
            bulk_index(changed.select(F.lit(index).alias("index_name"), F.col("id").alias("doc_id"),
                                      F.col("value").alias("source")), search)

    return _start(feed, deliver, out_dir, checkpoint, available_now)


def delivery_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """(target, seq, id, ts, vc): what queue, store and index hold now."""
    latest = spark.read.parquet(f"{out_dir}/latest")
    last = latest.select(BATCH).agg(F.max(BATCH)).first()[0]
    held = latest.filter(F.col(BATCH) == F.lit(last)).select(
        F.explode(F.array(F.lit("kv"), F.lit("search"))).alias("target"), "seq", "value")
    sent = spark.read.parquet(f"{out_dir}/queue").select(F.lit("queue").alias("target"), "seq", "value")
    return sent.unionByName(held).withColumn("r", F.from_json("value", "id string, ts long, vc int")) \
        .select("target", "seq", "r.*")


def sensor_delivery_stream(spark: SparkSession, data_dir: str, **clients) -> DataFrame:
    """Run the delivery over the landed feed; what each target then holds."""
    return delivery_table(spark, _run(spark, data_dir, "sensor_delivery_stream", start_delivery, **clients))
