"""App marketing jobs: actions per acquisition channel and behaviour.

Channel and behaviour are separate grouping columns, compared verbatim
(``"Install"`` and ``"install"`` are different), with null channel as its own
group. Counting is a partial + final aggregate, so skewed channels are
combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.time import hour_start_of_millis
from tideline.sources.tables import read_log


def marketing_channel_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per (channel, behavior)."""
    return (read_log(spark, data_dir, "app_actions")
            .groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("n")))


def marketing_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per behavior over all channels."""
    return read_log(spark, data_dir, "app_actions").groupBy("behavior").agg(F.count(F.lit(1)).alias("n"))


def marketing_channel_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per (channel, behavior, event-time hour); ``ts`` is epoch ms."""
    actions = read_log(spark, data_dir, "app_actions")
    return (actions.groupBy("channel", "behavior", hour_start_of_millis(F.col("ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n")))


MARKETING_CHANNEL_BEHAVIOR_COUNTS_SQL = """
SELECT channel, behavior, count(*) AS n FROM app_actions GROUP BY channel, behavior
"""
MARKETING_BEHAVIOR_COUNTS_SQL = """
SELECT behavior, count(*) AS n FROM app_actions GROUP BY behavior
"""
MARKETING_CHANNEL_HOURLY_SQL = """
SELECT channel, behavior,
       make_timestamp((ts - ((ts % 3600000) + 3600000) % 3600000) * 1000) AS hour_start, count(*) AS n
FROM app_actions GROUP BY 1, 2, 3
"""
