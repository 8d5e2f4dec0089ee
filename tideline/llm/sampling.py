"""Samples of a stated size, chosen by a hash, for models that are fitted on few rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The threshold lets through more rows than asked for, since the count that it
#: follows from is off by some 5 %.
SPARE = 1.3


def hash_sample(rows: DataFrame, order: str, most: int) -> DataFrame:
    """At most ``most`` rows, those with the smallest 64-bit hashes ``order``.

    The rows are counted first, and each task keeps only those whose hash is
    below a threshold, so that no more than the sample itself moves, however
    many rows there are. Equal rows count once. An empty table gives no rows.
    """
    n = rows.select(F.approx_count_distinct(order)).first()[0]
    if n > most * SPARE:
        rows = rows.filter(F.col(order) < int(-(1 << 63) + (1 << 64) * (most * SPARE / n)))
    return rows.distinct().orderBy(order).limit(most)
