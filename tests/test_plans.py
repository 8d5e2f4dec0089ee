"""Physical-plan checks: built-in jobs stay in the JVM, filters and column
pruning reach the Parquet scan, and no window over raw rows runs in a single
partition."""

from __future__ import annotations

import re

import pytest

from tideline.operators.running import ROWS_PER_BUCKET_CONF
from tideline.plans import clicks, event_time, marketing, reconcile, sensors, traffic, words

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

BUILT_IN_JOBS = [
    sensors.sensor_feed_parse, sensors.rolling_max_by_first, sensors.parity_rolling_labelled, sensors.sensor_latest_kv,
    event_time.sensor_lateness_firings, event_time.sensor_rising_alert, event_time.sensor_count_sliding,
    event_time.sensor_event_sessions, reconcile.order_receipt_match_once, reconcile.order_receipt_pending,
    traffic.unique_visitor_running, traffic.hot_items_hourly, words.word_count_running, words.word_window_session,
    words.word_window_cumulative, clicks.ad_clicks_windowed_late, marketing.marketing_channel_hourly,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def sf(tables_root):
    return f"{tables_root}/sf0.001"


@pytest.mark.parametrize("job", BUILT_IN_JOBS, ids=[j.__name__ for j in BUILT_IN_JOBS])
def test_built_in_jobs_run_no_python(spark, sf, job):
    text = plan(job(spark, sf))
    assert not [n for n in PYTHON_NODES if n in text]


def test_filter_and_pruning_reach_the_scan(spark, sf):
    df = traffic.page_view_total(spark, sf)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(behavior,pv)" in text
    assert re.search(r"ReadSchema: struct<behavior:string>", text)


@pytest.mark.parametrize("job", [traffic.page_view_running, event_time.sensor_watermark_audit,
                                 sensors.rolling_vc_sum], ids=lambda j: j.__name__)
def test_windows_over_rows_are_partitioned_by_bucket(spark, sf, job):
    spark.conf.set(ROWS_PER_BUCKET_CONF, "50")
    try:
        df = job(spark, sf)
        df.collect()
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[(.*?)\]", text)
    assert windows
    # A window over rows partitions by the bucket column; the only other
    # window runs over the per-bucket table and orders by the bucket.
    for partition, order in windows:
        assert "_rb" in partition or order.startswith("_rb"), (partition, order)
    assert any("_rb" in partition for partition, _ in windows)
