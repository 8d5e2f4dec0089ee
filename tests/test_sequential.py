"""Order-dependent jobs against the sequential models in ``tests.models``.

The session's bucket size is set small so that the running values are
computed across many buckets, the path large tables take.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import models
from tideline.operators.running import ROWS_PER_BUCKET_CONF
from tideline.plans import event_time, reconcile, words

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(autouse=True)
def small_buckets(spark):
    spark.conf.set(ROWS_PER_BUCKET_CONF, "97")
    yield
    spark.conf.unset(ROWS_PER_BUCKET_CONF)


def as_set(df, *exprs):
    cols = [F.unix_micros(c).alias(c) if dict(df.dtypes)[c] == "timestamp" else F.col(c) for c in df.columns]
    got = [tuple(r) for r in df.select(*cols).collect()]
    assert len(got) == len(set(got)), "duplicate result rows"
    return set(got)


@pytest.fixture(params=FOLDERS)
def data_dir(request, tables_root):
    return f"{tables_root}/{request.param}"


def test_word_count_running(spark, data_dir):
    assert as_set(words.word_count_running(spark, data_dir)) == models.word_running(data_dir)


def test_word_window_session(spark, data_dir):
    assert as_set(words.word_window_session(spark, data_dir)) == models.word_sessions(data_dir, 5_000_000)


def test_word_window_cumulative(spark, data_dir):
    assert as_set(words.word_window_cumulative(spark, data_dir)) == models.word_cumulative(data_dir, 5_000_000)


def test_watermark_audit(spark, data_dir):
    assert as_set(event_time.sensor_watermark_audit(spark, data_dir)) == models.watermark_audit(data_dir)


@pytest.mark.parametrize("job,size,slide,delay", [
    (event_time.sensor_tumbling_monotonic, 5, 5, 0),
    (event_time.sensor_tumbling_bounded, 5, 5, 3),
    (event_time.sensor_sliding_windows, 6, 3, 3),
])
def test_kept_windows(spark, data_dir, job, size, slide, delay):
    assert as_set(job(spark, data_dir)) == models.kept_windows(data_dir, size, slide, delay)


def test_event_sessions(spark, data_dir):
    assert as_set(event_time.sensor_event_sessions(spark, data_dir)) == models.event_sessions(data_dir)


def test_dynamic_gap_sessions(spark, data_dir):
    assert as_set(event_time.sensor_dynamic_gap_sessions(spark, data_dir)) == models.dynamic_sessions(data_dir)


def test_count_windows(spark, data_dir):
    tumbling, sliding = models.count_windows(data_dir)
    assert as_set(event_time.sensor_count_tumbling(spark, data_dir)) == tumbling
    assert as_set(event_time.sensor_count_sliding(spark, data_dir)) == sliding


def test_lateness(spark, data_dir):
    firings, too_late = models.lateness(data_dir)
    assert as_set(event_time.sensor_lateness_firings(spark, data_dir)) == firings
    assert as_set(event_time.sensor_too_late_rows(spark, data_dir)) == too_late


def test_timers(spark, data_dir):
    assert as_set(event_time.sensor_event_timers(spark, data_dir)) == models.event_timers(data_dir)
    assert as_set(event_time.sensor_processing_timers(spark, data_dir)) == models.processing_timers(data_dir)


def test_rising_alert(spark, data_dir):
    assert as_set(event_time.sensor_rising_alert(spark, data_dir)) == models.rising_alerts(data_dir)


def test_match_once_pending_latency(spark, data_dir):
    pairs, pending = models.match_once(data_dir)
    assert as_set(reconcile.order_receipt_match_once(spark, data_dir)) == {p[:5] for p in pairs}
    assert as_set(reconcile.payment_latency(spark, data_dir)) == {
        (*p[:4], p[5], p[6], p[6] - p[5]) for p in pairs}
    assert as_set(reconcile.order_receipt_pending(spark, data_dir)) == pending


def test_rising_alert_runs_span_batches(spark, data_dir):
    """Batches of 3 readings cut most runs."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        readings = event_time.read_readings(spark, data_dir)
        got = as_set(event_time.rising_alerts(readings))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == models.rising_alerts(data_dir)
