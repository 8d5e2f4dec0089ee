"""Streams give the same rows whether a log is one file or a folder of part
files, as the batch jobs do; large numbers and odd lines stay exact."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from tideline.functions.numbers import strict_long
from tideline.operators import parse
from tideline.plans import event_time, marketing, reconcile, sensors
from tideline.schemas import LOG_SCHEMAS
from tideline.streaming import firings, jobs, stateful

T0 = datetime(2026, 11, 2, tzinfo=timezone.utc)
BIG = 1844674407370955161

STREAMS = [
    (jobs.word_count_stream, ["text_lines"]), (jobs.ad_clicks_stream, ["ad_click_log"]),
    (jobs.unique_visitor_stream, ["behavior_log"]), (jobs.order_receipt_stream, ["order_log", "receipt_log"]),
    (jobs.sensor_window_stream, ["sensor_feed"]), (jobs.sensor_alert_stream, ["sensor_feed"]),
    (jobs.marketing_counts_stream, ["app_actions"]), (jobs.sensor_warn_stream, ["sensor_feed"]),
    (firings.sensor_firings_stream, ["sensor_feed"]), (stateful.sensor_rolling_stream, ["sensor_feed"]),
    (stateful.order_receipt_match_once_stream, ["order_log", "receipt_log"]),
]


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("job,logs", STREAMS, ids=lambda x: getattr(x, "__name__", ""))
def test_folder_log_equals_single_file(spark, tables_root, tmp_path, job, logs):
    source = f"{tables_root}/sf0.001"
    for log in logs:
        spark.read.parquet(f"{source}/{log}.parquet").repartition(3).write.parquet(f"{tmp_path}/{log}.parquet")
    assert rows(job(spark, str(tmp_path))) == rows(job(spark, source))


def test_new_streams_equal_batch_jobs(spark, tables_root):
    source = f"{tables_root}/sf0.001"
    counts = jobs.marketing_counts_stream(spark, source)
    assert rows(counts.filter("level = 'channel'").select("channel", "behavior", "n")) == \
        rows(marketing.marketing_channel_behavior_counts(spark, source))
    assert rows(counts.filter("level = 'all'").select("behavior", "n")) == \
        rows(marketing.marketing_behavior_counts(spark, source))
    columns = ["seq", "id", "ts", "vc", "route"]
    assert rows(jobs.sensor_warn_stream(spark, source).select(columns)) == \
        rows(sensors.sensor_warn_routing(spark, source).select(columns))


def test_large_ids_stay_exact(spark, log_dir):
    log_dir("order_log", [(1, T0, BIG, "pay", "tx1", 0), (2, T0, BIG + 1, "pay", "tx2", 0)])
    d = log_dir("receipt_log", [(3, T0, "tx1", None, 1), (4, T0, "tx2", "bankcard", 1)])
    assert rows(stateful.order_receipt_match_once_stream(spark, d).select("tx_id", "order_id")) == \
        {("tx1", BIG): 1, ("tx2", BIG + 1): 1}
    d = log_dir("sensor_feed", [(BIG, T0, "s,1,5"), (BIG + 1, T0, "s,2,9"), (BIG + 2, T0, "s,3,7")])
    got = stateful.sensor_rolling_stream(spark, d).select("seq", "best_first_seq", "vc_sum")
    assert rows(got) == {(BIG, BIG, 5): 1, (BIG + 1, BIG + 1, 14): 1, (BIG + 2, BIG + 1, 21): 1}


def test_numbers_end_where_the_text_ends(spark):
    texts = spark.createDataFrame([("12",), ("12\r",), ("12\n",), ("+7",), ("-",)], "t string")
    assert [r[0] for r in texts.select(strict_long(texts["t"])).collect()] == [12, None, None, 7, None]


@pytest.mark.parametrize("fields,good", [
    (parse.SENSOR_FIELDS, "s1,10,5"), (parse.BEHAVIOR_FIELDS, "1,2,3,pv,10"), (parse.AD_CLICK_FIELDS, "1,2,p,c,10"),
    (parse.ORDER_FIELDS, "1,pay,tx,10"), (parse.RECEIPT_FIELDS, "tx,bankcard,10"),
], ids=["sensor", "behavior", "click", "order", "receipt"])
def test_record_parsers(spark, fields, good):
    # Lines made up for the test: a valid one, one with a Windows line end, a short one.
    lines = spark.createDataFrame([(1, T0, good), (2, T0, good + "\r"), (3, T0, "x")], LOG_SCHEMAS["text_lines"])
    found = {r["seq"]: r["reason"] for r in parse.tag_delimited(lines, fields).collect()}
    assert found[1] is None and found[2] is not None and found[3] is not None


def test_only_spaces_make_an_id_blank(spark, log_dir):
    log_dir("order_log", [(1, T0, 5, "pay", " \n", 0), (2, T0, 6, "pay", "  ", 0)])
    d = log_dir("receipt_log", [(3, T0, " \n", None, 1), (4, T0, "  ", None, 1)])
    assert rows(reconcile.order_receipt_match(spark, d)) == {(" \n", 5): 1}


def test_times_of_any_size(spark, log_dir):
    nanoseconds = 1_793_577_600_000_000_000 * 5
    d = log_dir("sensor_feed", [(1, T0, "s,10,5"), (2, T0 + timedelta(seconds=1), f"s,{nanoseconds},5")])
    assert rows(event_time.sensor_event_timers(spark, d)) == {("s", 15): 1}
    assert event_time.sensor_watermark_audit(spark, d).count() == 2


def test_young_orders_may_still_be_paid(spark, log_dir):
    d = log_dir("order_log", [(1, T0, 1, "create", "", 0), (2, T0, 2, "create", "", 500), (3, T0, 3, "create", "", 1000)])
    assert rows(reconcile.order_pay_timeout(spark, d)) == {(1, 0, None): 1}
