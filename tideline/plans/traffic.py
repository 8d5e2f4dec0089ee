"""Shop traffic jobs over the user behaviour log: page views and unique
visitors, totals, running counters, per category and per event-time hour.

A page view is a row whose ``behavior`` is exactly ``"pv"`` (case and spaces
matter). Totals and per-group counts use partial aggregation, which absorbs
the crawler account that holds a large share of all rows; estimated distinct
counts use mergeable HLL sketches. Running counters
use the bucketed running operator instead of one table-wide window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.sketches import approx_distinct
from tideline.functions.time import hour_start_of_seconds
from tideline.operators.rebalance import rebalance
from tideline.operators.running import RunAgg, running_by_seq
from tideline.operators.sessions import SESSION, assign_sessions
from tideline.sources.tables import read_log

PAGE_VIEW = "pv"

def page_views(behavior: DataFrame) -> DataFrame:
    """Rows whose behaviour is exactly ``pv``."""
    return behavior.filter(F.col("behavior") == PAGE_VIEW)


def page_view_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total page views: one row ``("pv", n)``, ``n = 0`` when there are none."""
    pv = page_views(read_log(spark, data_dir, "behavior_log").select("behavior"))
    return pv.agg(F.count(F.lit(1)).alias("n")).select(F.lit(PAGE_VIEW).alias("behavior"), "n")


def running_page_views(pv: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """For each page view in seq order, page views so far."""
    return running_by_seq(pv, [], [RunAgg("n", "sum", F.lit(1).cast("long"))],
                          rows_per_bucket=rows_per_bucket)


def page_view_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running page-view counter, one row per page view."""
    pv = page_views(read_log(spark, data_dir, "behavior_log")).select("seq", "user_id")
    return running_page_views(pv)


def unique_visitor_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct non-null users with a page view."""
    pv = page_views(read_log(spark, data_dir, "behavior_log")).filter(F.col("user_id").isNotNull())
    return pv.agg(F.count_distinct("user_id").alias("n"))


def first_views(pv: DataFrame) -> DataFrame:
    """Each visitor's first page view (smallest seq)."""
    return (pv.filter(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.min("seq").alias("seq")))


def unique_visitor_running(spark: SparkSession, data_dir: str,
                           rows_per_bucket: int | None = None) -> DataFrame:
    """Running unique-visitor count, emitted at each user's first page view."""
    firsts = first_views(page_views(read_log(spark, data_dir, "behavior_log")))
    return running_by_seq(firsts, [], [RunAgg("n", "sum", F.lit(1).cast("long"))],
                          rows_per_bucket=rows_per_bucket).select("seq", "user_id", "n")


def category_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and distinct viewers per item category (null is a group)."""
    pv = page_views(read_log(spark, data_dir, "behavior_log"))
    return pv.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"),
                                         F.count_distinct("user_id").alias("users"))


def page_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per event-time hour (UTC); late rows count in their hour."""
    pv = page_views(read_log(spark, data_dir, "behavior_log")).filter(F.col("ts").isNotNull())
    return (pv.groupBy(hour_start_of_seconds(F.col("ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n")))


def _hourly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return (page_views(read_log(spark, data_dir, "behavior_log"))
            .filter(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
            .select(hour_start_of_seconds(F.col("ts")).alias("hour_start"), "user_id"))


def unique_visitors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct visitors per event-time hour."""
    return _hourly_visitors(spark, data_dir).groupBy("hour_start").agg(
        F.count_distinct("user_id").alias("users"))


def unique_visitors_hourly_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per event-time hour, from one HLL sketch
    per hour (a few KB each, about 0.8% relative error)."""
    return _hourly_visitors(spark, data_dir).groupBy("hour_start").agg(approx_distinct("user_id").alias("users"))


# Reference SQL (DuckDB dialect) stating what the exact jobs return.
VISIT_GAP = 1800


def shop_visits(spark: SparkSession, data_dir: str, gap: int = VISIT_GAP) -> DataFrame:
    """Each user's visits to the shop and what was done in them. A visit ends
    when nothing follows within ``gap`` seconds; re-sent rows count once."""
    events = read_log(spark, data_dir, "behavior_log").filter("user_id IS NOT NULL AND ts IS NOT NULL") \
        .select("user_id", "item_id", "category_id", "behavior", "ts").distinct()
    events = events.withColumn("_until", F.coalesce(F.try_add("ts", F.lit(gap)), F.lit(2**63 - 1)))
    counts = [F.count_if(F.col("behavior") == kind).alias(name)
              for kind, name in (("pv", "views"), ("cart", "carts"), ("fav", "favs"), ("buy", "buys"))]
    return assign_sessions(events, ["user_id"], "ts", "_until").groupBy("user_id", SESSION).agg(
        F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.count("*").alias("events"), *counts) \
        .drop(SESSION)


SHOP_VISITS_SQL = """
WITH e AS (SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM behavior_log
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
o AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= 1800 THEN 0 ELSE 1 END AS opens FROM e
      WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
v AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM o)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys
FROM v GROUP BY user_id, visit
"""
PAGE_VIEW_TOTAL_SQL = """
SELECT 'pv' AS behavior, count(*) AS n FROM behavior_log WHERE behavior = 'pv'
"""
PAGE_VIEW_RUNNING_SQL = """
SELECT seq, user_id, count(*) OVER (ORDER BY seq) AS n
FROM behavior_log WHERE behavior = 'pv'
"""
UNIQUE_VISITOR_TOTAL_SQL = """
SELECT count(DISTINCT user_id) AS n FROM behavior_log WHERE behavior = 'pv'
"""
UNIQUE_VISITOR_RUNNING_SQL = """
SELECT seq, user_id, count(*) OVER (ORDER BY seq) AS n FROM (
  SELECT user_id, min(seq) AS seq FROM behavior_log
  WHERE behavior = 'pv' AND user_id IS NOT NULL GROUP BY user_id)
"""
CATEGORY_PAGE_VIEWS_SQL = """
SELECT category_id, count(*) AS n, count(DISTINCT user_id) AS users
FROM behavior_log WHERE behavior = 'pv' GROUP BY category_id
"""
PAGE_VIEWS_HOURLY_SQL = """
SELECT to_timestamp(ts - ((ts % 3600) + 3600) % 3600) AS hour_start, count(*) AS n
FROM behavior_log WHERE behavior = 'pv' AND ts IS NOT NULL GROUP BY 1
"""
UNIQUE_VISITORS_HOURLY_SQL = """
SELECT to_timestamp(ts - ((ts % 3600) + 3600) % 3600) AS hour_start, count(DISTINCT user_id) AS users
FROM behavior_log WHERE behavior = 'pv' AND ts IS NOT NULL AND user_id IS NOT NULL GROUP BY 1
"""


def rebalance_rows(spark: SparkSession, data_dir: str, partitions: int | None = None,
                   seed: int = 42) -> DataFrame:
    """The behaviour log spread evenly over ``partitions`` partitions
    (default: the session's default parallelism), rows unchanged."""
    k = partitions or spark.sparkContext.defaultParallelism
    return rebalance(read_log(spark, data_dir, "behavior_log"), k, seed)


HOT_ITEMS = 3
_TOPK_SPREAD = 64   # item hash groups in the first top-k phase


def top_items_per_hour(pv: DataFrame, k: int = HOT_ITEMS) -> DataFrame:
    """The ``k`` most viewed items per event-time hour (ties: smaller item id).

    Exact two-phase top-k: counts per (hour, item) are combined map-side;
    each (hour, item-hash group) keeps its local top ``k``, and the final
    ranking per hour sees at most ``k * 64`` candidates, so no task ever
    ranks all items of an hour.
    """
    counts = (pv.filter(F.col("ts").isNotNull() & F.col("item_id").isNotNull())
              .groupBy(hour_start_of_seconds(F.col("ts")).alias("hour_start"), "item_id")
              .agg(F.count(F.lit(1)).alias("n")))
    rank_order = [F.col("n").desc(), F.col("item_id").asc()]
    spread = F.pmod(F.xxhash64("item_id"), F.lit(_TOPK_SPREAD))
    local = (counts.withColumn("_g", spread)
             .withColumn("_r", F.row_number().over(Window.partitionBy("hour_start", "_g").orderBy(*rank_order)))
             .filter(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("hour_start").orderBy(*rank_order)))
    return ranked.filter(F.col("rank") <= k).select("hour_start", "item_id", "n", F.col("rank").cast("int"))


def hot_items_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 items by page views in each event-time hour."""
    return top_items_per_hour(page_views(read_log(spark, data_dir, "behavior_log")))


HOT_ITEMS_HOURLY_SQL = """
SELECT hour_start, item_id, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, item_id) AS rank FROM (
    SELECT to_timestamp(ts - ((ts % 3600) + 3600) % 3600) AS hour_start, item_id, count(*) AS n
    FROM behavior_log WHERE behavior = 'pv' AND ts IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""
