"""Running (prefix) aggregates over an explicit order, safe under key skew.

A running value such as "page views so far" or "highest level so far for this
sensor" is naturally a window function ``agg(x) OVER (PARTITION BY key ORDER BY
seq)``. Written that way, every row of one key lands in one task, and a global
counter (no key) lands in a single task: one hot key, or a table-wide running
value, then runs on one core however big the cluster is.

This module splits the order into contiguous *buckets* (ranges of an
ordering column, e.g. ``seq``, sized from approximate quantiles) and computes
each running value in two levels:

1. a partial aggregate per ``(key, bucket)``, combined map-side, so a hot key
   costs one row per bucket;
2. an exclusive prefix over the buckets of a key (a small table with at most
   one row per key and bucket), the *carry*;
3. the running value inside each ``(key, bucket)`` as an ordinary window,
   combined with the carry.

The only window over raw rows is partitioned by ``(key, bucket)``, so no task
ever holds more than one bucket of one key. Sum, max and min combine this way;
"first", "last" and "arg-max" values are max/min over structs whose leading
field is the ordering.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket when neither the caller nor the session setting below
# chooses: large enough that the carry table stays tiny, small enough that one
# bucket of one key fits a task.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
ROWS_PER_BUCKET_CONF = "tideline.running.rowsPerBucket"

_BUCKET = "_rb"

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class RunAgg:
    """One running aggregate.

    ``fn`` is ``"sum"``, ``"max"`` or ``"min"``; ``expr`` is evaluated per row;
    ``inclusive`` selects the frame: rows up to and including the current one,
    or only the rows strictly before it.
    """

    name: str
    fn: str
    expr: Column
    inclusive: bool = True


def rows_per_bucket_of(df: DataFrame, rows_per_bucket: int | None) -> int:
    """The explicit value, else the session's ``tideline.running.rowsPerBucket``,
    else the default."""
    if rows_per_bucket:
        return rows_per_bucket
    conf = df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, None)
    return int(conf) if conf else DEFAULT_ROWS_PER_BUCKET


# Tail probabilities whose approximate quantiles bound the evenly split middle
# range; the rows beyond them fill the first and last bucket.
_TAILS = (1e-4, 1e-3, 1e-2, 1e-1)


def seq_buckets(df: DataFrame, col: Column | str,
                rows_per_bucket: int | None = None) -> tuple[Column, int]:
    """Bucket expression over a numeric ordering column, and the bucket count.

    The count is sized so that buckets hold about ``rows_per_bucket`` rows.
    The first and last buckets take the rows below and above two approximate
    tail quantiles (about one bucket's share each), and the range between
    them is split into equal widths, so a few extreme values cannot squeeze
    all other rows into one bucket. The expression is non-decreasing in
    ``col``, which is all the running operator needs. One aggregate pass over
    the column (count and approximate quantiles) sizes the buckets.
    """
    col = F.col(col) if isinstance(col, str) else col
    probs = [*_TAILS, *[1 - p for p in _TAILS]]
    row = df.agg(F.count(col).alias("n"),
                 F.percentile_approx(col.cast("double"), probs, 10_000).alias("q")).first()
    if row is None or row["n"] == 0 or row["q"] is None:
        return F.lit(0).cast("long"), 1
    n = int(row["n"])
    nb = max(1, math.ceil(n / rows_per_bucket_of(df, rows_per_bucket)))
    if nb <= 2:
        return F.lit(0).cast("long"), 1
    tail = min(_TAILS, key=lambda p: abs(p - 1 / nb))
    quantiles = dict(zip(probs, row["q"]))
    lo, hi = float(quantiles[tail]), float(quantiles[1 - tail])
    if hi <= lo:
        return F.lit(0).cast("long"), 1
    width = (hi - lo) / (nb - 2)
    v = col.cast("double")
    middle = F.least(F.lit(nb - 2), F.greatest(F.lit(1), F.floor((v - F.lit(lo)) / F.lit(width)) + 1))
    expr = F.when(v < F.lit(lo), F.lit(0)).when(v > F.lit(hi), F.lit(nb - 1)).otherwise(middle)
    return expr.cast("long"), nb


def _combine(fn: str, carry: Column, within: Column) -> Column:
    if fn == "max":
        return F.greatest(carry, within)
    if fn == "min":
        return F.least(carry, within)
    return (F.when(carry.isNull() & within.isNull(), F.lit(None))
            .otherwise(F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))))


def running(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
            aggs: Sequence[RunAgg], bucket: Column, n_buckets: int | None = None) -> DataFrame:
    """Add one column per ``RunAgg`` holding its running value.

    ``keys`` are non-null grouping columns (empty for a table-wide value),
    ``order`` a total order within a key, and ``bucket`` an expression that is
    non-decreasing along ``order`` (see :func:`seq_buckets`). ``n_buckets``,
    when known, bounds the carry table of a key-less running value, which is
    then broadcast.
    """
    keys = list(keys)
    base_cols = df.columns
    if n_buckets == 1:
        # One bucket: nothing comes before it, so there is no carry to join.
        whole = Window.partitionBy(*keys).orderBy(*order)
        frames = {True: whole.rowsBetween(Window.unboundedPreceding, Window.currentRow),
                  False: whole.rowsBetween(Window.unboundedPreceding, -1)}
        return df.select(*[F.col(c) for c in base_cols],
                         *[_AGG[a.fn](a.expr).over(frames[a.inclusive]).alias(a.name) for a in aggs])
    data = df.withColumn(_BUCKET, bucket)

    partial = data.groupBy(*keys, _BUCKET).agg(
        *[_AGG[a.fn](a.expr).alias(a.name) for a in aggs])
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = partial.select(*keys, _BUCKET,
                           *[_AGG[a.fn](F.col(a.name)).over(before).alias(f"_carry_{a.name}")
                             for a in aggs])
    joined = data.join(carry, on=keys + [_BUCKET], how="inner")

    inner = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    frames = {True: inner.rowsBetween(Window.unboundedPreceding, Window.currentRow),
              False: inner.rowsBetween(Window.unboundedPreceding, -1)}
    out = [F.col(c) for c in base_cols]
    for a in aggs:
        within = _AGG[a.fn](a.expr).over(frames[a.inclusive])
        out.append(_combine(a.fn, F.col(f"_carry_{a.name}"), within).alias(a.name))
    return joined.select(*out)


def running_by_seq(df: DataFrame, keys: Sequence[str], aggs: Sequence[RunAgg],
                   seq: str = "seq", tiebreak: Sequence[Column | str] = (),
                   rows_per_bucket: int | None = None) -> DataFrame:
    """:func:`running` ordered by ``seq`` (then ``tiebreak``), bucketed by
    ranges of ``seq``."""
    return running_ordered(df, keys, F.col(seq), aggs, tiebreak, rows_per_bucket)


def running_ordered(df: DataFrame, keys: Sequence[str], lead: Column, aggs: Sequence[RunAgg],
                    tiebreak: Sequence[Column | str] = (),
                    rows_per_bucket: int | None = None) -> DataFrame:
    """:func:`running` ordered by a numeric ``lead`` expression (then
    ``tiebreak``), bucketed by ranges of ``lead``."""
    bucket, nb = seq_buckets(df, lead, rows_per_bucket)
    return running(df, keys, [lead, *tiebreak], aggs, bucket, nb)
