"""Event-time sensor jobs: watermark audit, tumbling and sliding windows under
a watermark, sessions, count windows, lateness firings and the too-late side
output, event- and processing-time timers, and the rising-level alert.

All results are the exact batch answer for the readings in arrival order
(``seq``), as if the watermark advanced after every row. Table-wide running
maxima and per-sensor orderings go through the bucketed running operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.time import floor_to
from tideline.operators.keyed_process import process_by_key
from tideline.operators.lateness import (LATE, MAX_SO_FAR, ON_TIME, PREV_MAX, TOO_LATE, event_time_disorder,
                                         first_seq_reaching, lateness_class, watermark_ms)
from tideline.operators.rising import NONE, rising_process
from tideline.operators.running import RunAgg, running_by_seq
from tideline.operators.sessions import SESSION, assign_sessions
from tideline.plans.sensors import read_readings
from tideline.session import materialize

WINDOW = 5          # tumbling event-time window, seconds
DELAY = 3           # watermark delay (bounded out-of-orderness), seconds
LATENESS = 3        # allowed lateness, seconds
TIMER_AFTER = 5     # timers fire this many seconds after a reading
RISE_FOR = 5        # rising-level alert delay, seconds
LAST_TIME = 2**63 - 1


def sensor_watermark_audit(spark: SparkSession, data_dir: str, delay: int = DELAY) -> DataFrame:
    """Watermark after each reading and how far the reading lags the newest
    event time, all sensors together in seq order."""
    tagged = event_time_disorder(read_readings(spark, data_dir).select("seq", "id", "ts"))
    return tagged.select("seq", "id", "ts", watermark_ms(F.col(MAX_SO_FAR), delay).alias("watermark_ms"),
                         F.try_subtract(MAX_SO_FAR, "ts").alias("lag_s"))


def kept_window_counts(readings: DataFrame, size: int, slide: int, delay: int) -> DataFrame:
    """Readings per (id, window) for windows ``[s, s + size)`` with ``s`` a
    multiple of ``slide``; a reading is dropped from a window when the largest
    earlier event time has reached ``window end + delay``. Windows whose bounds
    64 bits can't hold are left out."""
    tagged = event_time_disorder(readings.select("seq", "id", "ts"))
    last = floor_to(F.col("ts"), slide)
    starts = F.sequence(F.try_subtract(last, F.lit(size - slide)), last, F.lit(slide)) if size > slide else F.array(last)
    per_window = tagged.select("id", PREV_MAX, F.explode(starts).alias("window_start"))
    end = F.try_add("window_start", F.lit(size))
    kept = per_window.filter(end.isNotNull() & (lateness_class(end, delay, 0) == ON_TIME))
    return (kept.groupBy("id", "window_start").agg(F.count(F.lit(1)).alias("n"))
            .select("id", "window_start", (F.col("window_start") + F.lit(size)).alias("window_end"), "n"))


def sensor_tumbling_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor and 5-second window under a no-slack watermark."""
    return kept_window_counts(read_readings(spark, data_dir), WINDOW, WINDOW, 0)


def sensor_tumbling_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor and 5-second window, tolerating 3 s of disorder."""
    return kept_window_counts(read_readings(spark, data_dir), WINDOW, WINDOW, DELAY)


def sensor_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 6-second windows sliding by 3 s, 3 s delay."""
    return kept_window_counts(read_readings(spark, data_dir), 6, 3, DELAY)


def sensor_event_sessions(spark: SparkSession, data_dir: str, gap: int = 3,
                          rows_per_bucket: int | None = None) -> DataFrame:
    """Event-time sessions per sensor closing after ``gap`` s without a reading."""
    readings = read_readings(spark, data_dir).select(
        "seq", "id", "ts", "vc", F.coalesce(F.try_add("ts", F.lit(gap)), F.lit(LAST_TIME)).alias("_end"))
    s = assign_sessions(readings, ["id"], "ts", "_end", tiebreak=[F.col("seq")],
                        rows_per_bucket=rows_per_bucket)
    return (s.groupBy("id", SESSION).agg(F.min("ts").alias("session_start"), F.max("_end").alias("session_end"),
                                         F.count(F.lit(1)).alias("n"), F.max("vc").alias("vc_max"))
            .drop(SESSION))


def sensor_dynamic_gap_sessions(spark: SparkSession, data_dir: str,
                                rows_per_bucket: int | None = None) -> DataFrame:
    """Arrival-time sessions per sensor where each reading's level is its own
    inactivity gap in seconds (readings with a gap of 0 or less are ignored)."""
    readings = (read_readings(spark, data_dir).filter(F.col("vc") > 0)
                .select("seq", "id", F.unix_micros("arrived").alias("_t"),
                        (F.unix_micros("arrived") + F.col("vc").cast("long") * 1_000_000).alias("_end")))
    s = assign_sessions(readings, ["id"], "_t", "_end", tiebreak=[F.col("seq")],
                        rows_per_bucket=rows_per_bucket)
    return (s.groupBy("id", SESSION).agg(F.min("_t").alias("_s"), F.max("_end").alias("_e"),
                                         F.count(F.lit(1)).alias("n"))
            .select("id", F.timestamp_micros("_s").alias("session_start"),
                    F.timestamp_micros("_e").alias("session_end"), "n"))


def _numbered(spark: SparkSession, data_dir: str, rows_per_bucket: int) -> DataFrame:
    """Readings with ``k``: their 1-based position within the sensor by seq."""
    readings = read_readings(spark, data_dir).select("seq", "id", "ts", "vc")
    return running_by_seq(readings, ["id"], [RunAgg("k", "sum", F.lit(1).cast("long"))],
                          rows_per_bucket=rows_per_bucket)


def sensor_count_tumbling(spark: SparkSession, data_dir: str, size: int = 5,
                          rows_per_bucket: int | None = None) -> DataFrame:
    """Level sum over each full block of ``size`` consecutive readings per
    sensor; an incomplete last block emits nothing."""
    numbered = _numbered(spark, data_dir, rows_per_bucket)
    block = (F.floor((F.col("k") - 1) / size) + 1).cast("long")
    blocks = numbered.groupBy("id", block.alias("block")).agg(
        F.count(F.lit(1)).alias("_n"), F.min_by(F.struct("seq", "ts"), F.col("seq")).alias("_first"),
        F.sum(F.col("vc").cast("long")).alias("vc_sum"))
    return blocks.filter(F.col("_n") == size).select(
        "id", "block", F.col("_first.seq").alias("first_seq"), F.col("_first.ts").alias("ts"), "vc_sum")


def sensor_count_sliding(spark: SparkSession, data_dir: str, size: int = 5, slide: int = 2,
                         rows_per_bucket: int | None = None) -> DataFrame:
    """Every ``slide``-th reading per sensor, the level sum over its last
    ``size`` readings at most, with ts of the oldest of them.

    Each reading is sent to the few firing positions whose range holds it and
    the ranges are then plain group-by aggregates, so no task walks a whole
    sensor's readings.
    """
    numbered = _numbered(spark, data_dir, rows_per_bucket)
    j = F.col("k")
    first_fire = ((F.floor((j + slide - 1) / slide)) * slide).cast("long")
    fires = F.sequence(first_fire, first_fire + F.lit(((size - 1) // slide) * slide), F.lit(slide))
    spread = numbered.select("id", "seq", "ts", "vc", "k", F.explode(fires).alias("fire_k")) \
        .filter(F.col("fire_k") - F.col("k") < size)
    ranges = spread.groupBy("id", "fire_k").agg(
        F.max(F.when(F.col("k") == F.col("fire_k"), 1).otherwise(0)).alias("_exists"),
        F.min_by(F.col("ts"), F.col("k")).alias("ts"), F.sum(F.col("vc").cast("long")).alias("vc_sum"))
    return ranges.filter(F.col("_exists") == 1).select("id", F.col("fire_k").alias("k"), "ts", "vc_sum")


# --- lateness ----------------------------------------------------------------

def classify_readings(readings: DataFrame, size: int = WINDOW, delay: int = DELAY,
                      lateness: int = LATENESS, before: int | None = None) -> DataFrame:
    """Readings with their window and class (on_time, late, too_late).
    ``before`` is the largest event time of readings that came earlier."""
    tagged = event_time_disorder(readings)
    if before is not None:
        tagged = tagged.withColumn(PREV_MAX, F.greatest(F.col(PREV_MAX), F.lit(before)))
    start = floor_to(F.col("ts"), size)
    return (tagged.withColumn("window_start", start)
            .withColumn("window_end", F.try_add("ts", F.lit(size) - F.pmod("ts", F.lit(size))))
            .withColumn("class", lateness_class(F.col("window_end"), delay, lateness)))


def lateness_firings(classified: DataFrame, delay: int = DELAY,
                     rows_per_bucket: int | None = None) -> DataFrame:
    """Firing log: the first firing of each window with on-time readings, at
    the first reading whose running maximum reaches ``end + delay``, and one
    re-firing per late reading with the cumulative count."""
    keys = ["id", "window_start", "window_end"]
    on_time = (classified.filter((F.col("class") == ON_TIME) & F.col("window_end").isNotNull())
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_on")))
    fired = first_seq_reaching(classified, on_time.select(F.try_add("window_end", F.lit(delay)).alias("threshold")),
                               rows_per_bucket=rows_per_bucket)
    first_firings = (on_time.join(fired, F.try_add(on_time["window_end"], F.lit(delay)) == fired["threshold"])
                     .filter(F.col("fired_seq").isNotNull())
                     .select(*keys, "fired_seq", F.lit("on_time").alias("kind"), F.col("n_on").alias("n")))
    late = classified.filter(F.col("class") == LATE).select(*keys, "seq")
    late_numbered = running_by_seq(late, keys, [RunAgg("_k", "sum", F.lit(1).cast("long"))],
                                   rows_per_bucket=rows_per_bucket)
    late_firings = (late_numbered.join(on_time, keys, "left")
                    .select(*keys, F.col("seq").alias("fired_seq"), F.lit("late").alias("kind"),
                            (F.coalesce(F.col("n_on"), F.lit(0)) + F.col("_k")).alias("n")))
    return first_firings.unionByName(late_firings)


def sensor_lateness_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every firing of 5-second windows with 3 s delay and 3 s lateness."""
    readings = read_readings(spark, data_dir).select("seq", "id", "ts")
    return lateness_firings(materialize(classify_readings(readings)))


def sensor_too_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output: readings too late even for the allowed lateness."""
    readings = read_readings(spark, data_dir).select("seq", "id", "ts", "vc")
    return classify_readings(readings).filter(F.col("class") == TOO_LATE).select("seq", "id", "ts", "vc")


def run_sensor_lateness(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the firing log and, as a separate output, the too-late readings."""
    readings = read_readings(spark, data_dir).select("seq", "id", "ts", "vc")
    classified = materialize(classify_readings(readings))
    lateness_firings(classified).write.mode("overwrite").parquet(f"{out_dir}/firings")
    classified.filter(F.col("class") == TOO_LATE).select("seq", "id", "ts", "vc") \
        .write.mode("overwrite").parquet(f"{out_dir}/too_late")


# --- timers -------------------------------------------------------------------

def sensor_event_timers(spark: SparkSession, data_dir: str, after: int = TIMER_AFTER,
                        delay: int = DELAY) -> DataFrame:
    """Event-time timers at ``ts + after`` per sensor (equal ones coalesce)
    that the watermark ``M * 1000 - delay * 1000 - 1`` ms has reached by the
    end of the input. Unreached timers stay pending and emit nothing."""
    readings = read_readings(spark, data_dir)
    final_max = readings.agg(F.max("ts")).first()[0]
    timers = readings.select("id", F.try_add("ts", F.lit(after)).alias("timer_ts")).distinct()
    if final_max is None:
        return timers.filter(F.lit(False))
    # The watermark trails the largest time by the delay and a millisecond, so
    # in whole seconds a timer fires when the largest time is past T + delay.
    return timers.filter(F.try_add("timer_ts", F.lit(delay)) < F.lit(final_max))


def sensor_processing_timers(spark: SparkSession, data_dir: str, after: int = TIMER_AFTER) -> DataFrame:
    """Processing-time timers ``after`` seconds past each arrival (ms
    precision), one firing per sensor and time with the readings that set it."""
    readings = read_readings(spark, data_dir)
    fire_at = F.date_trunc("millisecond", F.col("arrived")) + F.expr(f"INTERVAL {after} SECONDS")
    return readings.groupBy("id", fire_at.alias("fire_at")).agg(F.count(F.lit(1)).alias("n"))


def run_sensor_timers(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Pass the readings through as the main output and write both timer logs."""
    read_readings(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/readings")
    sensor_event_timers(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/event_timers")
    sensor_processing_timers(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/processing_timers")


# --- rising-level alert ----------------------------------------------------------

def walk_rises(readings: DataFrame, delay: int = RISE_FOR, rows_per_bucket: int | None = None,
               carried: DataFrame | None = None) -> DataFrame:
    """Deadlines (id, alert_us, armed_seq, pending) of levels rising for
    ``delay`` seconds of arrival time, per sensor; all but the ``pending``
    ones fired.

    A reading is a rise when it is the sensor's first or exceeds the previous
    level. ``carried`` (seq, id, vc, deadline, armed) is each sensor's last
    reading of earlier input, with the deadline then armed. A sensor with more
    than ``rows_per_bucket`` readings is shared by many tasks.
    """
    none = F.lit(NONE).cast("long")
    rows = readings.select("seq", "id", "vc", F.unix_micros("arrived").alias("t"), none.alias("deadline"),
                           none.alias("armed"))
    if carried is not None:
        rows = rows.unionByName(carried.select("seq", "id", "vc", none.alias("t"), F.coalesce("deadline", none).alias("deadline"),
                                               F.coalesce("armed", none).alias("armed")))
    return process_by_key(rows, ["id"], "seq", rising_process(delay * 1_000_000),
                          "id string, alert_us long, armed_seq long, pending boolean", rows_per_bucket)


def rising_alerts(readings: DataFrame, delay: int = RISE_FOR, rows_per_bucket: int | None = None) -> DataFrame:
    """Alerts (id, alert_at, armed_seq) for levels rising for ``delay`` seconds
    of arrival time, per sensor. Deadlines still armed at the end fire."""
    return walk_rises(readings, delay, rows_per_bucket).select(
        "id", F.timestamp_micros("alert_us").alias("alert_at"), "armed_seq")


def sensor_rising_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising-level alerts per sensor (5 s of arrival time)."""
    return rising_alerts(read_readings(spark, data_dir))


def run_sensor_rising_alert(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Readings pass through as the main output; alerts go to a side output."""
    readings = read_readings(spark, data_dir)
    readings.write.mode("overwrite").parquet(f"{out_dir}/readings")
    rising_alerts(readings).write.mode("overwrite").parquet(f"{out_dir}/alerts")
