"""Ad-click jobs: clicks per region and ad, distinct clickers per ad, and
hourly event-time windows with a watermark, allowed lateness and a side table
of too-late clicks.

Region names are grouping keys compared verbatim (case, spaces and Unicode
form matter). Counting uses partial aggregation, which absorbs the click bot
and the few ads that take a large share of clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.sketches import approx_distinct
from tideline.functions.time import exact_div, floor_to
from tideline.operators.lateness import event_time_disorder
from tideline.session import materialize
from tideline.sources.tables import read_log



def clicks_per_region(clicks: DataFrame, region: str = "city") -> DataFrame:
    """Clicks per (region, ad_id); ``region`` is ``"city"`` or ``"province"``."""
    return clicks.groupBy(region, "ad_id").agg(F.count(F.lit(1)).alias("n"))


def ad_clicks_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per city and ad."""
    return clicks_per_region(read_log(spark, data_dir, "ad_click_log"), "city")


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per province and ad."""
    return clicks_per_region(read_log(spark, data_dir, "ad_click_log"), "province")


def ad_unique_clickers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct clicking users per ad, from one HLL sketch per ad."""
    return (read_log(spark, data_dir, "ad_click_log")
            .groupBy("ad_id").agg(approx_distinct("user_id").alias("users")))


def classify_late_clicks(clicks: DataFrame, size: int = 3600, delay: int = 300,
                         lateness: int = 1800) -> DataFrame:
    """Tag each click with its event-time window and whether it is too late.

    ``P`` is the largest click time among clicks with a smaller seq (any city
    or ad). A click is too late when ``P >= window end + delay + lateness``.
    """
    tagged = event_time_disorder(clicks, ts="ts")
    start = floor_to(F.col("ts"), size)
    return (tagged.withColumn("window_start", start)
            .withColumn("too_late", F.coalesce(F.col("prev_max_ts") >= start + F.lit(size + delay + lateness),
                                               F.lit(False))))


def windowed_clicks(tagged: DataFrame, size: int = 3600) -> DataFrame:
    """Accepted clicks per (city, ad_id, window)."""
    return (tagged.filter(~F.col("too_late"))
            .groupBy("city", "ad_id", "window_start").agg(F.count(F.lit(1)).alias("n"))
            .select("city", "ad_id", F.timestamp_seconds("window_start").alias("window_start"),
                    F.timestamp_seconds(F.col("window_start") + F.lit(size)).alias("window_end"), "n"))


def too_late_clicks(tagged: DataFrame, columns: list[str]) -> DataFrame:
    """Too-late clicks, unchanged."""
    return tagged.filter(F.col("too_late")).select(*columns)


def ad_clicks_windowed_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly accepted clicks per city and ad (delay 300 s, lateness 1800 s)."""
    return windowed_clicks(classify_late_clicks(read_log(spark, data_dir, "ad_click_log")))


def run_ad_clicks_windowed_late(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the hourly window counts and the side table of too-late clicks."""
    clicks = read_log(spark, data_dir, "ad_click_log")
    tagged = materialize(classify_late_clicks(clicks))
    windowed_clicks(tagged).write.mode("overwrite").parquet(f"{out_dir}/windows")
    too_late_clicks(tagged, clicks.columns).write.mode("overwrite").parquet(f"{out_dir}/too_late")


AD_CLICKS_BY_CITY_SQL = "SELECT city, ad_id, count(*) AS n FROM ad_click_log GROUP BY city, ad_id"
AD_CLICKS_BY_PROVINCE_SQL = "SELECT province, ad_id, count(*) AS n FROM ad_click_log GROUP BY province, ad_id"
AD_CLICKS_WINDOWED_LATE_SQL = """
WITH p AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pmax,
         ts - ((ts % 3600) + 3600) % 3600 AS ws
  FROM ad_click_log)
SELECT city, ad_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 3600) AS window_end, count(*) AS n
FROM p WHERE pmax IS NULL OR pmax < ws + 3600 + 300 + 1800
GROUP BY city, ad_id, ws
"""


BLACKLIST_CLICKS = 100   # clicks on one ad by one user in one UTC day


def click_blacklist(clicks: DataFrame, limit: int = BLACKLIST_CLICKS) -> DataFrame:
    """(user, ad, UTC day) triples with more than ``limit`` clicks: the
    candidates for a click-fraud blacklist. Counting is a partial aggregate,
    so a click bot's burst is combined before the shuffle."""
    day = F.date_from_unix_date(exact_div(F.col("ts"), 86400).cast("int"))
    counts = (clicks.filter(F.col("ad_id").isNotNull())
              .groupBy("user_id", "ad_id", day.alias("day")).agg(F.count(F.lit(1)).alias("n")))
    return counts.filter(F.col("n") > limit)


def ad_click_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users clicking one ad more than 100 times in a day."""
    return click_blacklist(read_log(spark, data_dir, "ad_click_log"))


AD_CLICK_BLACKLIST_SQL = """
SELECT user_id, ad_id, CAST(to_timestamp(ts - ((ts % 86400) + 86400) % 86400) AS DATE) AS day, count(*) AS n
FROM ad_click_log WHERE ad_id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 100
"""
