"""Streaming forms of the jobs over logs landing as files.

Every job has a ``start_*`` function that builds and starts the streaming
query against a landing folder, an output folder and a checkpoint folder,
and a ``(spark, data_dir)`` form that runs the stream over the landed tables
until all available input is consumed and returns the current result table.

State lives in Spark's checkpointed state store (keyed counts, seen users,
unmatched join rows, per-sensor alert state). Outputs are written per
micro-batch with overwrite, so a retried batch does not double count, and a
restarted query resumes from the checkpoint without losing or repeating a
file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.operators.lateness import PREV_MAX, event_time_disorder
from tideline.operators.parse import parse_sensor_lines
from tideline.plans.event_time import walk_rises
from tideline.plans.reconcile import usable_tx_id
from tideline.plans.traffic import page_views
from tideline.plans.words import tokenize
from tideline.session import materialize, new_work_dir
from tideline.sources.landing import read_log_stream
from tideline.streaming.changelog import BATCH, batch_writer, latest_per_key, read_batches, run_available, table_writer
from tideline.streaming.ordering import in_order, last_batch, waiting_rows

# Tables kept current by the streams: their keys and values.
WORD_COUNTS = ["word"], ["n"]
WORD_WINDOWS = ["word", "window_start"], ["window_end", "n"]
AD_CLICKS = ["city", "ad_id"], ["n"]
MARKETING_COUNTS = ["channel", "behavior"], ["n"]


def _start(df: DataFrame, out_dir: str, checkpoint: str, mode: str, available_now: bool,
           name: str, table: tuple[list[str], list[str]] | None = None) -> StreamingQuery:
    """``table``: keys and values, if the output is a table that each batch updates."""
    write = table_writer(out_dir, *table) if table else batch_writer(out_dir)
    writer = (df.writeStream.outputMode(mode).foreachBatch(write)
              .option("checkpointLocation", checkpoint).queryName(f"{name}-{checkpoint.rsplit('/', 1)[-1]}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    work = new_work_dir(spark, purpose)
    return f"{work}/out", f"{work}/checkpoint"


# --- word count -----------------------------------------------------------------

def start_word_count_stream(lines: DataFrame, out_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Word counts kept current per word (update mode). ``lines`` is a line
    log (``line`` column) or a plain text stream (``value`` column)."""
    line_col = "line" if "line" in lines.columns else "value"
    counts = tokenize(lines, line_col=line_col, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, out_dir, checkpoint, "update", available_now, "word_count", WORD_COUNTS)


def word_count_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(spark, out_dir, *WORD_COUNTS)


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word-count stream over the landed text lines; current counts."""
    out, ck = _folders(spark, "word_count_stream")
    lines = read_log_stream(spark, data_dir, "text_lines", only_named_file=True)
    run_available(lambda: start_word_count_stream(lines, out, ck))
    return word_count_table(spark, out)


def start_word_window_stream(lines: DataFrame, out_dir: str, checkpoint: str, size: str = "5 seconds",
                             slide: str | None = None, session_gap: str | None = None,
                             lateness: str = "0 seconds", available_now: bool = True) -> StreamingQuery:
    """Word counts per arrival-time window on a line stream.

    Tumbling (``size``) and sliding (``size``, ``slide``) windows are kept
    current in update mode. Sessions (``session_gap``) are emitted in append
    mode once the arrival-time watermark (trailing by ``lateness``) passes
    their end; the last open sessions wait for later input.
    """
    tokens = tokenize(lines.select("seq", "arrived", "line"), keep=("seq", "arrived")) \
        .withWatermark("arrived", lateness)
    if session_gap:
        w, mode = F.session_window("arrived", session_gap), "append"
    else:
        w, mode = (F.window("arrived", size, slide) if slide else F.window("arrived", size)), "update"
    counts = (tokens.groupBy("word", w.alias("w")).agg(F.count(F.lit(1)).alias("n"))
              .select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))
    return _start(counts, out_dir, checkpoint, mode, available_now, "word_windows", WORD_WINDOWS)


def word_window_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(spark, out_dir, *WORD_WINDOWS)


def word_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word windows over the landed text lines; current counts."""
    out, ck = _folders(spark, "word_window_stream")
    lines = read_log_stream(spark, data_dir, "text_lines", only_named_file=True)
    run_available(lambda: start_word_window_stream(lines, out, ck))
    return word_window_table(spark, out)


# --- ad clicks ---------------------------------------------------------------------

def start_ad_clicks_stream(clicks: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Clicks per (city, ad_id) kept current (update mode)."""
    counts = clicks.groupBy("city", "ad_id").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, out_dir, checkpoint, "update", available_now, "ad_clicks", AD_CLICKS)


def ad_clicks_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(spark, out_dir, *AD_CLICKS)


def ad_clicks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the click-count stream over the landed click log; current counts."""
    out, ck = _folders(spark, "ad_clicks_stream")
    clicks = read_log_stream(spark, data_dir, "ad_click_log", only_named_file=True)
    run_available(lambda: start_ad_clicks_stream(clicks, out, ck))
    return ad_clicks_table(spark, out)


# --- app marketing -------------------------------------------------------------------

def start_marketing_counts_stream(actions: DataFrame, out_dir: str, checkpoint: str,
                                  available_now: bool = True) -> StreamingQuery:
    """Actions per (channel, behavior) kept current (update mode)."""
    counts = actions.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, out_dir, checkpoint, "update", available_now, "marketing_counts", MARKETING_COUNTS)


def marketing_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Both levels of the report: per channel, and over all channels."""
    by_channel = latest_per_key(spark, out_dir, *MARKETING_COUNTS)
    overall = by_channel.groupBy("behavior").agg(F.sum("n").alias("n"))
    return by_channel.select(F.lit("channel").alias("level"), "channel", "behavior", "n").unionByName(
        overall.select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("channel"), "behavior", "n"))


def marketing_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the marketing-count stream over the landed action log."""
    out, ck = _folders(spark, "marketing_counts_stream")
    actions = read_log_stream(spark, data_dir, "app_actions", only_named_file=True)
    run_available(lambda: start_marketing_counts_stream(actions, out, ck))
    return marketing_counts_table(spark, out)


# --- unique visitors -----------------------------------------------------------------

def start_unique_visitor_stream(behavior: DataFrame, out_dir: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Exact visitor count: seen users are kept in the deduplication state."""
    visitors = (page_views(behavior).filter(F.col("user_id").isNotNull())
                .select("user_id").dropDuplicates(["user_id"]))
    count = visitors.groupBy().agg(F.count(F.lit(1)).alias("n"))
    return _start(count, out_dir, checkpoint, "update", available_now, "unique_visitors")


def unique_visitor_table(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, out_dir)
    return rows.agg(F.coalesce(F.max_by("n", BATCH), F.lit(0).cast("long")).alias("n"))


def unique_visitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the unique-visitor stream over the landed behaviour log."""
    out, ck = _folders(spark, "unique_visitor_stream")
    behavior = read_log_stream(spark, data_dir, "behavior_log", only_named_file=True)
    run_available(lambda: start_unique_visitor_stream(behavior, out, ck))
    return unique_visitor_table(spark, out)


# --- order reconciliation --------------------------------------------------------------

def start_order_receipt_stream(orders: DataFrame, receipts: DataFrame, out_dir: str, checkpoint: str,
                               available_now: bool = True,
                               bound: tuple[int, int] | None = None) -> StreamingQuery:
    """Stream-stream inner join on the transaction id.

    Unmatched rows of both sides wait in the join's state store. Each match
    is written with the order row's seq; the result table keeps, per id, the
    order of its smallest seq (an upsert keyed by tx_id).

    Without ``bound`` there is no time limit and the state grows with the
    unmatched ids. ``bound = (before, after)`` opts in to a two-sided limit:
    a receipt matches a payment only from ``before`` seconds earlier to
    ``after`` seconds later, and event-time watermarks on both sides let
    Spark drop state older than that.
    """
    o = orders.filter(usable_tx_id()).select("tx_id", "order_id", F.col("seq").alias("order_seq"),
                                             F.timestamp_seconds("event_time").alias("pay_time"))
    r = receipts.filter(usable_tx_id()).select(F.col("tx_id").alias("r_tx_id"),
                                               F.timestamp_seconds("event_time").alias("receipt_time"))
    condition = F.col("tx_id") == F.col("r_tx_id")
    if bound is not None:
        before, after = bound
        o = o.withWatermark("pay_time", f"{before + after} seconds")
        r = r.withWatermark("receipt_time", f"{before + after} seconds")
        condition = condition & F.expr(
            f"receipt_time BETWEEN pay_time - INTERVAL {before} SECONDS AND pay_time + INTERVAL {after} SECONDS")
    else:
        r = r.dropDuplicates(["r_tx_id"])  # one receipt is enough to match an order
    matches = o.join(r, condition).select("tx_id", "order_id", "order_seq")
    return _start(matches, out_dir, checkpoint, "append", available_now, "order_receipt")


def order_receipt_table(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, out_dir)
    return rows.groupBy("tx_id").agg(F.min_by("order_id", "order_seq").alias("order_id"))


def order_receipt_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reconciliation stream over both landed logs; matched ids."""
    out, ck = _folders(spark, "order_receipt_stream")
    orders = read_log_stream(spark, data_dir, "order_log", only_named_file=True)
    receipts = read_log_stream(spark, data_dir, "receipt_log", only_named_file=True)
    run_available(lambda: start_order_receipt_stream(orders, receipts, out, ck))
    return order_receipt_table(spark, out)


# --- warning routing -----------------------------------------------------------------------

def start_sensor_warn_stream(feed: DataFrame, out_dir: str, checkpoint: str, above: int = 5,
                             available_now: bool = True) -> StreamingQuery:
    """Write readings above a level to ``warn`` and the others to ``main``.
    A repeated micro-batch replaces its own rows in both outputs."""
    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("seq", "id", "ts", "vc")
        for name, rows in (("warn", batch.filter(F.col("vc") > above)), ("main", batch.filter(F.col("vc") <= above))):
            rows.write.mode("overwrite").parquet(f"{out_dir}/{name}/{BATCH}={batch_id}")

    writer = parse_sensor_lines(feed).writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def sensor_warn_table(spark: SparkSession, out_dir: str) -> DataFrame:
    warn, main = (spark.read.parquet(f"{out_dir}/{name}").drop(BATCH).withColumn("route", F.lit(name))
                  for name in ("warn", "main"))
    return warn.unionByName(main)


def sensor_warn_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routing stream over the landed feed; both outputs together."""
    out, ck = _folders(spark, "sensor_warn_stream")
    feed = read_log_stream(spark, data_dir, "sensor_feed", only_named_file=True)
    run_available(lambda: start_sensor_warn_stream(feed, out, ck))
    return sensor_warn_table(spark, out)


# --- sensor windows with lateness ------------------------------------------------------------

def _tag_too_late(rows: DataFrame, prior: int | None, size: int, delay: int, lateness: int) -> DataFrame:
    """Readings with ``window_start`` and ``too_late``, decided by the largest
    event time before each; ``prior`` is that of earlier micro-batches."""
    tagged = event_time_disorder(rows.select("seq", "id", "ts", "vc"))
    if prior is not None:
        tagged = tagged.withColumn(PREV_MAX, F.greatest(F.col(PREV_MAX), F.lit(prior)))
    start = F.col("ts") - F.pmod(F.col("ts"), F.lit(size))
    return tagged.withColumn("window_start", start).withColumn(
        "too_late", F.coalesce(F.col(PREV_MAX) >= start + F.lit(size + delay + lateness), F.lit(False)))


def _window_batch(out_dir: str, size: int, delay: int, lateness: int):
    """Body classifying one micro-batch. Each carries the largest event time
    of all earlier ones forward, so a retry sees the same value."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = spark.read.parquet(f"{out_dir}/high_water/{BATCH}={batch_id - 1}").first()[0] if batch_id else None
        tagged = materialize(_tag_too_late(batch, prior, size, delay, lateness))
        (tagged.filter(~F.col("too_late")).groupBy("id", "window_start").agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(f"{out_dir}/windows/{BATCH}={batch_id}"))
        (tagged.filter(F.col("too_late")).select("seq", "id", "ts", "vc")
         .write.mode("overwrite").parquet(f"{out_dir}/too_late/{BATCH}={batch_id}"))
        (tagged.agg(F.greatest(F.max("ts"), F.lit(prior).cast("long")).alias("max_ts"))
         .write.mode("overwrite").parquet(f"{out_dir}/high_water/{BATCH}={batch_id}"))

    return process


def start_sensor_window_stream(feed: DataFrame, out_dir: str, checkpoint: str, size: int = 5, delay: int = 3,
                               lateness: int = 3, disorder: int = 0, available_now: bool = True) -> StreamingQuery:
    """Event-time windows over the raw feed with a watermark delay and an
    allowed lateness; too-late readings go to a side table. Files may be
    picked up out of order within ``disorder`` seconds of arrival.

    Each micro-batch is classified exactly as the batch job would (the
    largest earlier event time decides), window counts are written as
    per-batch partial counts and the side table receives the too-late rows.
    """
    readings = parse_sensor_lines(feed).select("seq", "arrived", "id", "ts", "vc")
    process = _window_batch(out_dir, size, delay, lateness)
    writer = (readings.writeStream.foreachBatch(in_order(out_dir, process, disorder))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def sensor_window_table(spark: SparkSession, out_dir: str, size: int = 5) -> DataFrame:
    parts = spark.read.parquet(f"{out_dir}/windows")
    return (parts.groupBy("id", "window_start").agg(F.sum("n").alias("n"))
            .select("id", "window_start", (F.col("window_start") + F.lit(size)).alias("window_end"), "n"))


def sensor_too_late_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/too_late").drop(BATCH)


def sensor_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the windowed sensor stream over the landed feed; window counts."""
    out, ck = _folders(spark, "sensor_window_stream")
    feed = read_log_stream(spark, data_dir, "sensor_feed", only_named_file=True)
    run_available(lambda: start_sensor_window_stream(feed, out, ck))
    return sensor_window_table(spark, out)


def start_sensor_event_window_stream(feed: DataFrame, out_dir: str, checkpoint: str, size: int = 5,
                                     slide: int | None = None, session_gap: int | None = None, delay: int = 3,
                                     available_now: bool = True) -> StreamingQuery:
    """Readings per sensor and event-time window with Spark's own watermark.

    The watermark trails the largest event time of earlier micro-batches by
    ``delay`` seconds; each window is emitted once, in append mode, when the
    watermark passes its end, and rows behind the watermark are dropped.
    Tumbling (``size``), sliding (``size``, ``slide``) or session
    (``session_gap``) windows; bounds are reported in epoch seconds.
    """
    readings = (parse_sensor_lines(feed).withColumn("event_time", F.timestamp_seconds("ts"))
                .withWatermark("event_time", f"{delay} seconds"))
    if session_gap:
        w = F.session_window("event_time", f"{session_gap} seconds")
    elif slide:
        w = F.window("event_time", f"{size} seconds", f"{slide} seconds")
    else:
        w = F.window("event_time", f"{size} seconds")
    counts = (readings.groupBy("id", w.alias("w")).agg(F.count(F.lit(1)).alias("n"), F.max("vc").alias("vc_max"))
              .select("id", F.unix_seconds("w.start").alias("window_start"),
                      F.unix_seconds("w.end").alias("window_end"), "n", "vc_max"))
    return _start(counts, out_dir, checkpoint, "append", available_now, "sensor_event_windows")


def sensor_event_window_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir).drop(BATCH)


# --- rising-level alerts -------------------------------------------------------------------------

def _alert_batch(out_dir: str, delay: int):
    """Body finding the alerts of one micro-batch. One row per sensor (last
    reading, armed deadline) goes on to the next."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last, carried = batch.select("id", "seq", "vc"), None
        if batch_id:
            carried = spark.read.parquet(f"{out_dir}/sensors/{BATCH}={batch_id - 1}")
            last = last.unionByName(carried.select("id", "seq", "vc"))
        now = F.lit(batch.agg(F.max(F.unix_micros("arrived"))).first()[0]).cast("long")
        found = materialize(walk_rises(batch, delay, carried=carried))
        fired = ~F.col("pending") | F.coalesce(F.col("alert_us") <= now, F.lit(False))
        found.filter(fired).drop("pending").write.mode("overwrite").parquet(f"{out_dir}/alerts/{BATCH}={batch_id}")
        armed = found.filter(~fired).select("id", F.col("alert_us").alias("deadline"), F.col("armed_seq").alias("armed"))
        (last.groupBy("id").agg(F.max(F.struct("seq", "vc")).alias("r")).select("id", "r.*").join(armed, "id", "left")
         .write.mode("overwrite").parquet(f"{out_dir}/sensors/{BATCH}={batch_id}"))

    return process


def start_sensor_alert_stream(feed: DataFrame, out_dir: str, checkpoint: str, delay: int = 5, disorder: int = 0,
                              available_now: bool = True) -> StreamingQuery:
    """Rising-level alerts with per-sensor state and timers on arrival time.

    A deadline fires when later input, of any sensor, has reached it; those
    still armed when input stops stay pending until more input arrives. Files
    may be picked up out of order within ``disorder`` seconds of arrival.
    """
    readings = parse_sensor_lines(feed).select("seq", "arrived", "id", "vc")
    writer = (readings.writeStream.foreachBatch(in_order(out_dir, _alert_batch(out_dir, delay), disorder))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def sensor_alert_table(spark: SparkSession, out_dir: str, ended: bool = False, delay: int = 5) -> DataFrame:
    """Alerts fired so far; with ``ended`` also those that follow from waiting
    readings and armed deadlines if no more input comes."""
    alerts = spark.read.parquet(f"{out_dir}/alerts").drop(BATCH)
    if ended:
        carried = spark.read.parquet(f"{out_dir}/sensors/{BATCH}={last_batch(spark, out_dir)}")
        alerts = alerts.unionByName(walk_rises(waiting_rows(spark, out_dir), delay, carried=carried).drop("pending"))
    return alerts.select("id", F.timestamp_micros("alert_us").alias("alert_at"), "armed_seq")


def sensor_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert stream over the landed feed until it ends; all alerts."""
    out, ck = _folders(spark, "sensor_alert_stream")
    feed = read_log_stream(spark, data_dir, "sensor_feed", only_named_file=True)
    run_available(lambda: start_sensor_alert_stream(feed, out, ck))
    return sensor_alert_table(spark, out, ended=True)
