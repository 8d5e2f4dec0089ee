"""Hand-derived edge cases, each run through the full job on a small log
written by the test. Times are seconds unless stated."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tideline.plans import event_time, reconcile, sensors, traffic, words

T0 = datetime(2026, 11, 2, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def sensor_log(log_dir, readings: list[tuple], arrivals: list[float] | None = None) -> str:
    """readings: (id, ts, vc) or raw line strings, in arrival order."""
    rows = []
    for i, r in enumerate(readings):
        line = r if isinstance(r, str) else f"{r[0]},{r[1]},{r[2]}"
        rows.append((i + 1, at(arrivals[i] if arrivals else i), line))
    return log_dir("sensor_feed", rows)


def ordered(df, *cols):
    if not cols:
        return sorted(tuple(r) for r in df.collect())
    return [tuple(r) for r in df.orderBy(*cols).collect()]


def test_tokenize_keeps_leading_and_inner_empty_tokens(spark, log_dir):
    # Lines with stray spaces and tabs made up for the test.
    d = log_dir("text_lines", [(1, at(0), " a  b  "), (2, at(1), ""), (3, at(2), "  "),
                               (4, at(3), "Be be\tBE")])
    assert ordered(words.tokenize_lines(spark, d), "seq", "pos") == [
        (1, 1, ""), (1, 2, "a"), (1, 3, ""), (1, 4, "b"), (2, 1, ""), (4, 1, "Be"), (4, 2, "be\tBE")]
    counts = dict(ordered(words.word_count_batch(spark, d), "word"))
    assert counts == {"": 3, "a": 1, "b": 1, "Be": 1, "be\tBE": 1}


def test_parse_is_strict(spark, log_dir):
    # Malformed sensor lines made up for the test.
    d = sensor_log(log_dir, ["s,1,2,x", "s,1", "s,x,2", "s, 1,2", "", "# c,1,2x", ",1,2", "S,+3,-0",
                             "s,99999999999999999999,1", "s,1,2147483648", "s,1,12.5"])
    got = ordered(sensors.sensor_feed_parse(spark, d).select("seq", "id", "ts", "vc"), "seq")
    assert got == [(1, "s", 1, 2), (8, "S", 3, 0)]


def test_rolling_by_parity_and_ties(spark, log_dir):
    d = sensor_log(log_dir, [("p", 0, v) for v in (1, 2, 3, 4, 5)])
    got = ordered(sensors.parity_rolling_labelled(spark, d), "label", "seq")
    by = {lab: [v for _, _, l2, v in got if l2 == lab] for lab in ("sum", "max", "min")}
    assert by == {"sum": [1, 2, 4, 6, 9], "max": [1, 2, 3, 4, 5], "min": [1, 2, 1, 2, 1]}
    d = sensor_log(log_dir, [("s", 1, 10), ("s", 2, 30), ("s", 3, 30), ("s", 4, 20)])
    assert ordered(sensors.rolling_field_max(spark, d).select("ts", "vc"), "seq") == [(1, 10), (1, 30), (1, 30), (1, 30)]
    assert ordered(sensors.rolling_max_by_first(spark, d).select("ts", "vc"), "seq") == [(1, 10), (2, 30), (2, 30), (2, 30)]
    assert ordered(sensors.rolling_max_by_last(spark, d).select("ts", "vc"), "seq") == [(1, 10), (2, 30), (3, 30), (3, 30)]
    assert ordered(sensors.rolling_reduce(spark, d).select("ts", "vc_sum"), "seq") == [(1, 10), (1, 40), (1, 70), (1, 90)]


def test_running_views_and_visitors(spark, log_dir):
    d = log_dir("behavior_log", [(1, at(0), 1, 1, 1, "pv", 0), (2, at(1), 1, 1, 1, "pv", 1),
                                 (3, at(2), 2, 1, 1, "buy", 2), (4, at(3), 2, 1, 1, "pv", 3),
                                 (5, at(4), None, 1, 1, "pv", 4), (6, at(5), 3, 1, 1, "PV", 5)])
    assert ordered(traffic.page_view_running(spark, d).select("n"), "seq") == [(1,), (2,), (3,), (4,)]
    assert ordered(traffic.unique_visitor_running(spark, d), "seq") == [(1, 1, 1), (4, 2, 2)]


def test_match_once_pairs_in_arrival_order(spark, log_dir):
    # One id: O1 O2 R1 R2 O3 (seq 1, 2, 3, 4, 5).
    d = log_dir("order_log", [(1, at(1), 11, "pay", "t", 100), (2, at(2), 12, "pay", "t", 101),
                              (5, at(5), 13, "pay", "t", 104), (6, at(6), 14, "create", " ", 105)])
    log_dir("receipt_log", [(3, at(3), "t", "bankcard", 102), (4, at(4), "t", "swiftpay", 103)])
    assert ordered(reconcile.order_receipt_match_once(spark, d), "order_seq") == [
        ("t", 12, 2, 3, "bankcard"), ("t", 13, 5, 4, "swiftpay")]
    assert ordered(reconcile.order_receipt_match(spark, d)) == [("t", 11)]
    assert ordered(reconcile.order_receipt_pending(spark, d)) == []


def test_dynamic_gap_sessions(spark, log_dir):
    d = sensor_log(log_dir, [("s", 0, 10), ("s", 0, 1), ("s", 0, 1), ("s", 0, 2)], arrivals=[0, 2, 8, 30])
    got = ordered(event_time.sensor_dynamic_gap_sessions(spark, d), "session_start")
    assert [(s.replace(tzinfo=timezone.utc) - T0).seconds for _, s, _, _ in got] == [0, 30]
    assert [n for *_, n in got] == [3, 1]


def test_count_windows(spark, log_dir):
    d = sensor_log(log_dir, [("s", i, i) for i in range(1, 9)])
    assert ordered(event_time.sensor_count_tumbling(spark, d).select("vc_sum")) == [(15,)]
    assert ordered(event_time.sensor_count_sliding(spark, d).select("k", "vc_sum"), "k") == [
        (2, 3), (4, 10), (6, 20), (8, 30)]


def test_event_time_windows(spark, log_dir):
    d = sensor_log(log_dir, [("s", t, 1) for t in (0, 4, 5)])
    assert ordered(event_time.sensor_tumbling_monotonic(spark, d).select("window_start", "n"), "window_start") == [
        (0, 2), (5, 1)]
    d = sensor_log(log_dir, [("s", t, 1) for t in (1, 4)])
    assert ordered(event_time.sensor_sliding_windows(spark, d).select("window_start", "n"), "window_start") == [
        (-3, 1), (0, 2), (3, 1)]
    d = sensor_log(log_dir, [("s", t, 1) for t in (0, 3, 7)])
    assert ordered(event_time.sensor_event_sessions(spark, d).select("session_start", "session_end", "n"),
                   "session_start") == [(0, 6, 2), (7, 10, 1)]


def test_watermark_lateness_and_timers(spark, log_dir):
    d = sensor_log(log_dir, [("s", t, 1) for t in (1, 7, 2)])
    assert ordered(event_time.sensor_watermark_audit(spark, d).select("watermark_ms", "lag_s"), "seq") == [
        (-2001, 0), (3999, 0), (3999, 5)]
    d = sensor_log(log_dir, [("s", t, 1) for t in (1, 7, 2, 8, 3, 10, 4, 11, 2)])
    firings = ordered(event_time.sensor_lateness_firings(spark, d).filter(F.col("window_start") == 0)
                      .select("fired_seq", "kind", "n"), "fired_seq")
    assert firings == [(4, "on_time", 2), (5, "late", 3), (7, "late", 4)]
    assert ordered(event_time.sensor_too_late_rows(spark, d).select("seq")) == [(9,)]
    d = sensor_log(log_dir, [("s", t, 1) for t in (1, 1, 20)])
    assert ordered(event_time.sensor_event_timers(spark, d)) == [("s", 6)]


@pytest.mark.parametrize("readings,alerts", [
    ([(0, 1)], [5]),
    ([(0, 1), (2, 1)], []),
    ([(0, 1), (2, 2), (6, 3), (12, 1)], [5, 11]),
])
def test_rising_alert(spark, log_dir, readings, alerts):
    d = sensor_log(log_dir, [("s", 0, vc) for _, vc in readings], arrivals=[t for t, _ in readings])
    got = ordered(event_time.sensor_rising_alert(spark, d).select("alert_at"), "alert_at")
    assert [(a.replace(tzinfo=timezone.utc) - T0).total_seconds() for (a,) in got] == alerts


def test_schema_driven_parser_for_other_records(spark, log_dir):
    from tideline.operators.parse import ORDER_FIELDS, tag_delimited
    # Order lines made up for the test, two of them malformed.
    d = log_dir("text_lines", [(1, at(0), "815,create,,1793577600"), (2, at(1), "815,pay,tx00000abc,1793577660"),
                               (3, at(2), "x,pay,a,1"), (4, at(3), "1,pay")])
    lines = spark.read.parquet(f"{d}/text_lines.parquet")
    got = ordered(tag_delimited(lines, ORDER_FIELDS).select("seq", "order_id", "tx_id", "reason"), "seq")
    assert got == [(1, 815, "", None), (2, 815, "tx00000abc", None), (3, None, "a", "bad_order_id"),
                   (4, 1, None, "too_few_fields")]
