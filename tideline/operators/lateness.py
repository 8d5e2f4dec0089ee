"""Event time, watermarks and late data, computed exactly in batch.

A stream's watermark follows the largest event time seen so far over *all*
keys. For a row in arrival order let ``P`` be the largest event time among the
rows before it and ``M`` the largest including it. With a watermark delay
``d`` and an allowed lateness ``L``, a row of the window ``[start, end)`` is

* on time when ``P`` is null or ``P < end + d``,
* late when ``end + d <= P < end + d + L`` (it fires its window again),
* too late when ``P >= end + d + L`` (it goes to the side output).

``P`` and ``M`` are table-wide running maxima, so they are computed with the
bucketed running operator, never with one unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.operators.running import RunAgg, running_by_seq, running_ordered

PREV_MAX = "prev_max_ts"
MAX_SO_FAR = "max_ts"

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"


def event_time_disorder(df: DataFrame, ts: str = "ts", seq: str = "seq",
                        rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``prev_max_ts`` (P) and ``max_ts`` (M) over all rows in seq order."""
    return running_by_seq(df, [], [RunAgg(PREV_MAX, "max", F.col(ts), inclusive=False),
                                   RunAgg(MAX_SO_FAR, "max", F.col(ts))],
                          seq=seq, rows_per_bucket=rows_per_bucket)


def watermark_ms(max_ts_seconds: Column, delay_seconds: int) -> Column:
    """Watermark after a row, in ms: ``M * 1000 - delay * 1000 - 1``; null for
    times too large to count in ms."""
    return F.try_subtract(F.try_multiply(max_ts_seconds, F.lit(1000)), F.lit(delay_seconds * 1000 + 1))


def lateness_class(window_end: Column, delay: int, lateness: int) -> Column:
    """``on_time``, ``late`` or ``too_late`` of a row for the window ending at
    ``window_end``, from the row's ``prev_max_ts``. A time that 64 bits can't
    hold is never reached."""
    p = F.col(PREV_MAX)
    closes, ends = (F.try_add(window_end, F.lit(x)) for x in (delay, delay + lateness))
    return (F.when(p.isNull() | closes.isNull() | (p < closes), F.lit(ON_TIME))
            .when(ends.isNull() | (p < ends), F.lit(LATE))
            .otherwise(F.lit(TOO_LATE)))


def first_seq_reaching(tagged: DataFrame, thresholds: DataFrame, seq: str = "seq", ts: str = "ts",
                       rows_per_bucket: int | None = None) -> DataFrame:
    """For each threshold ``T`` (column ``threshold``), the smallest seq whose
    running maximum event time reaches ``T`` (``fired_seq``, null if never).

    Only rows that raise the running maximum can be first, and their maxima
    are strictly increasing. Sorting those rows together with the thresholds
    by value, descending, the answer is a running minimum of seq, which the
    bucketed running operator computes without one global window.
    """
    records = (tagged.filter(F.col(PREV_MAX).isNull() | (F.col(ts) > F.col(PREV_MAX)))
               .select(F.col(ts).alias("_v"), F.lit(0).alias("_is_t"), F.col(seq).alias("_rseq")))
    wanted = thresholds.select(F.col("threshold").alias("_v")).distinct() \
        .select("_v", F.lit(1).alias("_is_t"), F.lit(None).cast("long").alias("_rseq"))
    both = records.unionByName(wanted)
    found = running_ordered(both, [], -F.col("_v"), [RunAgg("fired_seq", "min", F.col("_rseq"))],
                            tiebreak=[F.col("_is_t")], rows_per_bucket=rows_per_bucket)
    return found.filter(F.col("_is_t") == 1).select(F.col("_v").alias("threshold"), "fired_seq")
