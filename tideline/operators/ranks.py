"""Exact ranks inside groups of any size, for medians and other quantiles.

Each group is first counted down to its distinct values, which tasks combine
before the shuffle. Running counts over ranges of values then say where each
value stands, so no task needs a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.running import RunAgg, running_ordered


def ranked_values(df: DataFrame, keys: Sequence[str], value: str, rows_per_task: int | None = None) -> DataFrame:
    """(keys, value, n, rank, size): each distinct value of a group, how often
    it occurs, the number of smaller ones, and the size of the group.

    ``value`` is numeric; null values are left out. Key columns must not be
    null. ``rows_per_task`` bounds the distinct values of one group in a task;
    it defaults to the bucket size of running aggregates.
    """
    keys = list(keys)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    before = RunAgg("rank", "sum", F.col("n"), inclusive=False)
    placed = running_ordered(counts, keys, F.col(value), [before], rows_per_bucket=rows_per_task)
    sizes = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("size"))
    return placed.join(sizes, keys).select(*keys, value, "n", F.coalesce("rank", F.lit(0)).alias("rank"), "size")
