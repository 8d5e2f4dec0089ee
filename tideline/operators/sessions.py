"""Gap sessions: intervals of one key that overlap or touch merge.

Each row opens an interval ``[start, end)``. Sorted by start, a row opens a
new session exactly when its start lies beyond every earlier interval's end;
a row starting at an earlier end (touching) joins that session. Both steps
are running aggregates (an exclusive running max of ``end``, then a running
count of session starts), so sessions of a hot key are computed bucket by
bucket instead of in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.session import materialize
from tideline.operators.running import RunAgg, running, seq_buckets

SESSION = "session_no"


def assign_sessions(df: DataFrame, keys: Sequence[str], start: str, end: str,
                    tiebreak: Sequence[Column | str] = (),
                    rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``session_no``: the 1-based session of each row within its key.

    ``start`` and ``end`` are numeric columns (same unit); ``end >= start``.
    Rows that are equal in ``start`` and ``tiebreak`` may come in another order
    in each pass, so the second one puts the row that opens a session first.
    """
    bucket, nb = seq_buckets(df, start, rows_per_bucket)
    order = [F.col(start), *tiebreak]
    prev = running(df, keys, order, [RunAgg("_prev_end", "max", F.col(end), inclusive=False)],
                   bucket, nb)
    flagged = materialize(prev.withColumn(
        "_opens", F.when(F.col("_prev_end").isNull() | (F.col(start) > F.col("_prev_end")), 1)
        .otherwise(0).cast("long")).drop("_prev_end"))
    numbered = running(flagged, keys, [F.col(start), F.desc("_opens"), *tiebreak], [RunAgg(SESSION, "sum", F.col("_opens"))],
                       bucket, nb)
    return numbered.drop("_opens")
