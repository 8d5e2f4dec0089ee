"""The bucketed running operator against pandas cumulative aggregates."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from tideline.operators.running import RunAgg, running_by_seq, seq_buckets


def frame(spark, rows):
    return spark.createDataFrame(rows, "seq long, k string, v long")


def test_running_matches_cumulative_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        k = "hot" if i % 3 == 0 else f"k{rnd.randrange(40)}"      # one key holds a third
        rows.append((rnd.randrange(10**12) * 1000 + i, k, rnd.randrange(-50, 50)))
    got = running_by_seq(frame(spark, rows), ["k"], [
        RunAgg("s", "sum", F.col("v")), RunAgg("mx", "max", F.col("v")), RunAgg("mn", "min", F.col("v")),
        RunAgg("before", "sum", F.lit(1).cast("long"), inclusive=False)], rows_per_bucket=100).toPandas()
    pdf = pd.DataFrame(rows, columns=["seq", "k", "v"]).sort_values("seq")
    g = pdf.groupby("k").v
    pdf["s"], pdf["mx"], pdf["mn"] = g.cumsum(), g.cummax(), g.cummin()
    pdf["before"] = pdf.groupby("k").cumcount()
    merged = got.merge(pdf, on="seq", suffixes=("", "_want"))
    assert len(merged) == len(rows)
    for c in ["s", "mx", "mn"]:
        assert (merged[c] == merged[f"{c}_want"]).all(), c
    assert (merged["before"].fillna(0) == merged["before_want"]).all()


def test_table_wide_running_value(spark):
    rows = [(i * 7, "x", i) for i in range(1000)]
    got = running_by_seq(frame(spark, rows), [], [RunAgg("n", "sum", F.lit(1).cast("long"))],
                         rows_per_bucket=64).orderBy("seq").toPandas()
    assert got["n"].tolist() == list(range(1, 1001))


def test_buckets_stay_balanced_with_outliers(spark):
    rows = [(i, "x", 0) for i in range(20000)] + [(10**15, "x", 0), (-(10**15), "x", 0)]
    df = frame(spark, rows)
    bucket, nb = seq_buckets(df, "seq", rows_per_bucket=1000)
    sizes = Counter(r[0] for r in df.select(bucket).collect())
    assert nb >= 20 and max(sizes.values()) <= 3000
    ordered = [r[0] for r in df.orderBy("seq").select(bucket).collect()]
    assert ordered == sorted(ordered)


def test_running_property(spark):
    """Random rows, one hot key, random bucket sizes and partition counts."""
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    rows_strategy = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(-20, 20)),
                             min_size=1, max_size=60)

    @settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
    @given(rows=rows_strategy, bucket_rows=st.integers(1, 15), partitions=st.integers(1, 5))
    def check(rows, bucket_rows, partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        data = [(i * 10 + 3, k, v) for i, (k, v) in enumerate(rows)]
        got = running_by_seq(frame(spark, data), ["k"], [
            RunAgg("s", "sum", F.col("v")), RunAgg("mx", "max", F.col("v")),
            RunAgg("prev", "max", F.struct(F.col("seq"), F.col("v")), inclusive=False)],
            rows_per_bucket=bucket_rows).toPandas().sort_values("seq")
        pdf = pd.DataFrame(data, columns=["seq", "k", "v"])
        g = pdf.groupby("k").v
        assert got["s"].tolist() == g.cumsum().tolist()
        assert got["mx"].tolist() == g.cummax().tolist()
        prev = [None if p is None else p["v"] for p in got["prev"]]
        assert prev == [None if pd.isna(x) else int(x) for x in g.shift(1).tolist()]

    partitions_before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        check()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions_before)
