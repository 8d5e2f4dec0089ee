"""Water-level sensor jobs: strict parsing with quarantine, record text,
level filters and routing, keyed running aggregates, final totals and the
payloads written to message queues, key-value stores, search indexes and
relational tables.

Readings are keyed by the sensor id verbatim (``WS_1`` and ``ws_1`` differ)
and ordered by ``seq`` within a key. One sensor sends a large share of all
lines, so the running aggregates use the bucketed running operator and the
"latest per sensor" payloads use ``max_by`` with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.text import json_of, reading_text
from tideline.operators.parse import parse_sensor_lines, quarantined, tag_sensor_lines
from tideline.operators.running import RunAgg, running_by_seq
from tideline.session import materialize, new_work_dir
from tideline.sinks.local import DERBY_DRIVER, CommittedJsonLines, local_derby_url
from tideline.sinks.writers import append_jdbc, write_rows, write_rows_committed
from tideline.sources.tables import read_log

WARN_LEVEL = 5


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed readings (seq, arrived, id, ts, vc) of the sensor feed."""
    return parse_sensor_lines(read_log(spark, data_dir, "sensor_feed"))


def sensor_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of every valid line, re-sent copies included."""
    return read_readings(spark, data_dir)


def run_sensor_feed_parse(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the typed readings table and the quarantine of invalid lines.

    The tagged projection is written once so the feed is parsed once for
    both outputs.
    """
    tagged = materialize(tag_sensor_lines(read_log(spark, data_dir, "sensor_feed")))
    tagged.filter(F.col("reason").isNull()).select("seq", "arrived", "id", "ts", "vc") \
        .write.mode("overwrite").parquet(f"{out_dir}/readings")
    quarantined(tagged).write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def sensor_record_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record text ``WaterSensor(id=.., ts=.., vc=..)`` of every reading."""
    return read_readings(spark, data_dir).select("seq", reading_text().alias("text"))


def even_level_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose level is even (0 and negative even values included)."""
    return (read_readings(spark, data_dir).filter(F.col("vc") % 2 == 0)
            .select("seq", "id", "ts", "vc"))


def route_readings(readings: DataFrame, level: int = WARN_LEVEL) -> DataFrame:
    """Tag each reading ``warn`` when its level exceeds ``level``, else ``main``."""
    return readings.withColumn("route", F.when(F.col("vc") > level, F.lit("warn")).otherwise(F.lit("main")))


def sensor_warn_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its route (``warn`` above level 5, else ``main``)."""
    return route_readings(read_readings(spark, data_dir)).select("seq", "id", "ts", "vc", "route")


def run_sensor_warn_routing(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Deliver each route as its own output (``route=warn`` and ``route=main``
    folders), written in one pass."""
    sensor_warn_routing(spark, data_dir).write.mode("overwrite").partitionBy("route").parquet(out_dir)


# --- running aggregates per sensor -----------------------------------------

def _rolling(spark: SparkSession, data_dir: str, aggs: list[RunAgg],
             rows_per_bucket: int | None = None) -> DataFrame:
    readings = read_readings(spark, data_dir).select("seq", "id", "ts", "vc")
    return running_by_seq(readings, ["id"], aggs, rows_per_bucket=rows_per_bucket)


def rolling_vc_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running level sum per sensor (64-bit)."""
    return _rolling(spark, data_dir, [RunAgg("vc_sum", "sum", F.col("vc").cast("long"))]) \
        .select("seq", "id", "vc", "vc_sum")


def rolling_vc_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running level maximum per sensor."""
    return _rolling(spark, data_dir, [RunAgg("vc_max", "max", F.col("vc"))]).select("seq", "id", "vc", "vc_max")


def rolling_vc_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running level minimum per sensor."""
    return _rolling(spark, data_dir, [RunAgg("vc_min", "min", F.col("vc"))]).select("seq", "id", "vc", "vc_min")


def _first_ts() -> RunAgg:
    # The key's first reading: smallest (seq, ts) pair.
    return RunAgg("_first", "min", F.struct(F.col("seq"), F.col("ts")))


def rolling_field_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running level maximum with ts kept from the sensor's first reading."""
    out = _rolling(spark, data_dir, [_first_ts(), RunAgg("_vc_max", "max", F.col("vc"))])
    return out.select("seq", "id", F.col("_first.ts").alias("ts"), F.col("_vc_max").alias("vc"))


def _best_reading(first_wins: bool) -> RunAgg:
    # Highest level; ties go to the smallest seq (negated) or the largest seq.
    tie = -F.col("seq") if first_wins else F.col("seq")
    return RunAgg("_best", "max", F.struct(F.col("vc"), tie.alias("tie"), F.col("seq"), F.col("ts")))


def rolling_max_by_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the reading with the highest level so far; earliest wins ties."""
    out = _rolling(spark, data_dir, [_best_reading(True)])
    return out.select("seq", "id", F.col("_best.seq").alias("best_seq"),
                      F.col("_best.ts").alias("ts"), F.col("_best.vc").alias("vc"))


def rolling_max_by_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the reading with the highest level so far; latest wins ties."""
    out = _rolling(spark, data_dir, [_best_reading(False)])
    return out.select("seq", "id", F.col("_best.seq").alias("best_seq"),
                      F.col("_best.ts").alias("ts"), F.col("_best.vc").alias("vc"))


def rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left fold per sensor seeded by its first reading: first ts, summed levels."""
    out = _rolling(spark, data_dir, [_first_ts(), RunAgg("vc_sum", "sum", F.col("vc").cast("long"))])
    return out.select("seq", "id", F.col("_first.ts").alias("ts"), "vc_sum")


def sensor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count, level sum, maximum and minimum per sensor."""
    return read_readings(spark, data_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("long")).alias("vc_sum"),
        F.max("vc").alias("vc_max"), F.min("vc").alias("vc_min"))


def parity_rolling_labelled(spark: SparkSession, data_dir: str,
                            rows_per_bucket: int | None = None) -> DataFrame:
    """Running sum, max and min of the level keyed by its parity, one labelled
    row per reading and statistic.

    Only two keys exist, each holding about half of all rows, which is exactly
    the case the bucketed running operator is for.
    """
    readings = read_readings(spark, data_dir).select(
        "seq", "vc", F.when(F.col("vc") % 2 == 0, F.lit("even")).otherwise(F.lit("odd")).alias("parity"))
    out = running_by_seq(readings, ["parity"], [RunAgg("_sum", "sum", F.col("vc").cast("long")),
                                                RunAgg("_max", "max", F.col("vc")),
                                                RunAgg("_min", "min", F.col("vc"))],
                         rows_per_bucket=rows_per_bucket)
    labelled = F.explode(F.array(
        F.struct(F.lit("sum").alias("label"), F.col("_sum").alias("value")),
        F.struct(F.lit("max").alias("label"), F.col("_max").cast("long").alias("value")),
        F.struct(F.lit("min").alias("label"), F.col("_min").cast("long").alias("value"))))
    return out.select("seq", "parity", labelled.alias("_l")).select(
        "seq", "parity", F.col("_l.label").alias("label"), F.col("_l.value").alias("value"))


def run_parity_rolling_labelled(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Deliver each labelled result stream to its own output folder."""
    parity_rolling_labelled(spark, data_dir).write.mode("overwrite").partitionBy("label").parquet(out_dir)


# --- connector payloads ------------------------------------------------------

def latest_readings(readings: DataFrame, key: str = "id") -> DataFrame:
    """The reading with the largest seq per key (last write wins).

    ``max_by`` is a partial aggregate: each task keeps one candidate per key
    before the shuffle, so a hot sensor costs one row per task.
    """
    best = F.max_by(F.struct(F.col("seq"), F.col("id").alias("_id"), F.col("ts"), F.col("vc")), F.col("seq"))
    out = readings.groupBy(key).agg(best.alias("_r"))
    fields = [F.col("_r.seq").alias("seq"), F.col("_r.ts").alias("ts"), F.col("_r.vc").alias("vc")]
    if key != "id":
        fields.append(F.col("_r._id").alias("id"))
    return out.select(F.col(key), *fields)


def sensor_queue_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON message per reading: ``{"id":..,"ts":..,"vc":..}``, no key."""
    return read_readings(spark, data_dir).select("seq", json_of("id", "ts", "vc").alias("value"))


def sensor_latest_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-value entries: sensor id to the JSON of its latest reading."""
    latest = latest_readings(read_readings(spark, data_dir))
    return latest.select(F.col("id").alias("store_key"), json_of("id", "ts", "vc").alias("value"))


def sensor_hash_kv(spark: SparkSession, data_dir: str, hash_name: str = "sensor") -> DataFrame:
    """Fields of one named hash: sensor id to the JSON of its latest reading."""
    latest = latest_readings(read_readings(spark, data_dir))
    return latest.select(F.lit(hash_name).alias("hash_name"), F.col("id").alias("field"),
                         json_of("id", "ts", "vc").alias("value"))


def sensor_search_documents(spark: SparkSession, data_dir: str, index_name: str = "sensor",
                            doc_id: str = "id") -> DataFrame:
    """Search documents, one per document id (latest reading kept)."""
    readings = read_readings(spark, data_dir).withColumn("_doc_id", F.col(doc_id).cast("string"))
    latest = latest_readings(readings, key="_doc_id")
    return latest.select(F.lit(index_name).alias("index_name"), F.col("_doc_id").alias("doc_id"),
                         json_of("id", "ts", "vc").alias("source"))


def sensor_jdbc_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows appended to the relational table: (id, ts, vc) per reading."""
    return read_readings(spark, data_dir).select("id", "ts", "vc")


# Reference SQL (DuckDB dialect). Valid readings of the raw feed, as a CTE
# the per-job statements below build on.
SENSOR_READINGS_CTE = """
sensor_parts AS (SELECT seq, arrived, string_split(line, ',') AS p FROM sensor_feed),
sensor_readings AS (
  SELECT seq, arrived, p[1] AS id, CAST(p[2] AS BIGINT) AS ts, CAST(p[3] AS INTEGER) AS vc
  FROM sensor_parts
  WHERE len(p) >= 3 AND p[1] <> ''
    AND regexp_full_match(p[2], '[+-]?[0-9]+') AND regexp_full_match(p[3], '[+-]?[0-9]+')
    AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL)
"""


def with_readings(body: str) -> str:
    """A statement over the ``sensor_readings`` CTE."""
    return f"WITH {SENSOR_READINGS_CTE} {body}"


SENSOR_TOTALS_SQL = with_readings("""
SELECT id, count(*) AS n, sum(vc)::BIGINT AS vc_sum, max(vc) AS vc_max, min(vc) AS vc_min
FROM sensor_readings GROUP BY id
""")
ROLLING_VC_SUM_SQL = with_readings("""
SELECT seq, id, vc, (sum(vc) OVER (PARTITION BY id ORDER BY seq))::BIGINT AS vc_sum FROM sensor_readings
""")
ROLLING_VC_MAX_SQL = with_readings("""
SELECT seq, id, vc, max(vc) OVER (PARTITION BY id ORDER BY seq) AS vc_max FROM sensor_readings
""")
ROLLING_VC_MIN_SQL = with_readings("""
SELECT seq, id, vc, min(vc) OVER (PARTITION BY id ORDER BY seq) AS vc_min FROM sensor_readings
""")
ROLLING_FIELD_MAX_SQL = with_readings("""
SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       max(vc) OVER (PARTITION BY id ORDER BY seq) AS vc FROM sensor_readings
""")
ROLLING_REDUCE_SQL = with_readings("""
SELECT seq, id, first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS ts,
       (sum(vc) OVER (PARTITION BY id ORDER BY seq))::BIGINT AS vc_sum FROM sensor_readings
""")
EVEN_LEVEL_FILTER_SQL = with_readings("SELECT seq, id, ts, vc FROM sensor_readings WHERE vc % 2 = 0")
SENSOR_WARN_ROUTING_SQL = with_readings("""
SELECT seq, id, ts, vc, CASE WHEN vc > 5 THEN 'warn' ELSE 'main' END AS route FROM sensor_readings
""")
SENSOR_RECORD_TEXT_SQL = with_readings("""
SELECT seq, 'WaterSensor(id=' || id || ', ts=' || ts || ', vc=' || vc || ')' AS text FROM sensor_readings
""")
SENSOR_FEED_PARSE_SQL = with_readings("SELECT seq, arrived, id, ts, vc FROM sensor_readings")


def sensor_jdbc_append(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "sensor",
                       batch_size: int = 1000, properties: dict[str, str] | None = None,
                       connections: int | None = None) -> DataFrame:
    """Append every reading as (id, ts, vc) to a relational table in batches
    and return the rows this run appended.

    Without ``url`` (local runs only) a fresh in-process database is used.
    """
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("pass the JDBC url of the target database")
        url, properties = local_derby_url(), {"driver": DERBY_DRIVER, **(properties or {})}
        connections = connections or spark.sparkContext.defaultParallelism
    rows = materialize(sensor_jdbc_rows(spark, data_dir))
    append_jdbc(rows, url, table, batch_size, properties, connections)
    return rows.select("id", "ts", "vc")


ROW_FIELDS = "id string, ts long, vc int"


def sensor_row_writer(spark: SparkSession, data_dir: str, writer_factory=None,
                      out_dir: str | None = None) -> DataFrame:
    """Send every reading through a row writer (one connection per task, one
    insert per row) and return the rows the writer received.

    The default writer keeps JSON lines in a fresh folder under the session's
    checkpoint folder, which count once all tasks have ended, and which are then
    read back.
    """
    rows = sensor_jdbc_rows(spark, data_dir)
    if writer_factory is not None:
        write_rows(rows, writer_factory)
        return rows if out_dir is None else spark.read.schema(ROW_FIELDS).json(f"{out_dir}/part-*.jsonl")
    out_dir = out_dir or new_work_dir(spark, "sensor_row_writer")
    write_rows_committed(rows, lambda: CommittedJsonLines(out_dir), "sensor")
    return spark.read.schema(ROW_FIELDS).json(CommittedJsonLines(out_dir).files("sensor"))
