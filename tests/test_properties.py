"""Property tests: random small logs, varied partitioning and bucket sizes,
checked against the sequential models."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import models
from tideline.operators.running import ROWS_PER_BUCKET_CONF
from tideline.plans import event_time, reconcile
from tideline.schemas import LOG_SCHEMAS

T0 = datetime(2026, 11, 2, tzinfo=timezone.utc)
SETTINGS = settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))


@pytest.fixture(autouse=True)
def restore_layout(spark):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.unset(ROWS_PER_BUCKET_CONF)


def write(spark, folder: str, name: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, LOG_SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def layout(spark, partitions: int, bucket_rows: int) -> None:
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set(ROWS_PER_BUCKET_CONF, str(bucket_rows))


def rows_of(df) -> set:
    from pyspark.sql import functions as F
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return {tuple(r) for r in df.select(*cols).collect()}


# Sensor readings: (sensor, seconds after the previous arrival, event time, level).
readings = st.lists(st.tuples(st.sampled_from(["a", "b", "A"]), st.integers(0, 4), st.integers(0, 40),
                              st.integers(-3, 12)), min_size=1, max_size=40)


def sensor_folder(spark, rows) -> str:
    folder = tempfile.mkdtemp(prefix="prop-")
    t, out = 0, []
    for i, (sensor, gap, ts, vc) in enumerate(rows):
        t += gap
        out.append((i * 3 + 1, T0 + timedelta(seconds=t), f"{sensor},{ts},{vc}"))
    write(spark, folder, "sensor_feed", out)
    return folder


@SETTINGS
@given(rows=readings, partitions=st.integers(1, 6), bucket_rows=st.integers(2, 12))
def test_rising_alert_lateness_and_count_windows(spark, rows, partitions, bucket_rows):
    layout(spark, partitions, bucket_rows)
    folder = sensor_folder(spark, rows)
    assert rows_of(event_time.sensor_rising_alert(spark, folder)) == models.rising_alerts(folder)
    firings, too_late = models.lateness(folder)
    assert rows_of(event_time.sensor_lateness_firings(spark, folder)) == firings
    assert rows_of(event_time.sensor_too_late_rows(spark, folder)) == too_late
    tumbling, sliding = models.count_windows(folder)
    assert rows_of(event_time.sensor_count_sliding(spark, folder)) == sliding
    assert rows_of(event_time.sensor_count_tumbling(spark, folder)) == tumbling


# Order and receipt rows of a few ids, in arrival order: (side, id).
pairings = st.lists(st.tuples(st.sampled_from(["order", "receipt"]), st.sampled_from(["t1", "t2", " ", None])),
                    min_size=1, max_size=30)


@SETTINGS
@given(rows=pairings, partitions=st.integers(1, 6), bucket_rows=st.integers(2, 12), same_seq=st.booleans())
def test_match_once_pairs_like_the_walk(spark, rows, partitions, bucket_rows, same_seq):
    layout(spark, partitions, bucket_rows)
    folder = tempfile.mkdtemp(prefix="prop-")
    orders, receipts = [], []
    for i, (side, tx) in enumerate(rows):
        seq = i if not same_seq else i // 2        # equal seq on both logs puts the order first
        if side == "order":
            orders.append((seq, T0 + timedelta(seconds=i), 100 + i, "pay", tx, 1000 + i))
        else:
            receipts.append((seq, T0 + timedelta(seconds=i), tx, "bankcard", 1000 + i))
    if same_seq:
        orders = list({r[0]: r for r in orders}.values())
        receipts = list({r[0]: r for r in receipts}.values())
    write(spark, folder, "order_log", orders)
    write(spark, folder, "receipt_log", receipts)
    pairs, pending = models.match_once(folder)
    assert rows_of(reconcile.order_receipt_match_once(spark, folder)) == {p[:5] for p in pairs}
    assert rows_of(reconcile.order_receipt_pending(spark, folder)) == pending
