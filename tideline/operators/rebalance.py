"""Even, key-blind redistribution of rows over partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, partitions: int, seed: int = 42, by: str = "seq") -> DataFrame:
    """Spread rows evenly over ``partitions`` partitions without changing them.

    Placement hashes the unique arrival number with a seed, so it ignores key
    values (a hot user is spread like any other), repeats exactly for the same
    seed, and is deterministic when a task is retried.
    """
    return df.repartition(partitions, F.xxhash64(F.col(by), F.lit(seed)))
