"""Keys with very many rows are shared by tasks and give the same result as a
walk in one place; equal and huge times do no harm."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import models
from tideline.operators.rising import rising_process
from tideline.operators.running import ROWS_PER_BUCKET_CONF
from tideline.plans import custom, event_time, reconcile, traffic
from tideline.streaming import live_sensors

T0 = datetime(2026, 11, 2, tzinfo=timezone.utc)


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture()
def payments(log_dir):
    """Nine tenths of all rows carry one transaction id."""
    pick = random.Random(5)
    orders, receipts = [], []
    for seq in range(2, 2400, 2):
        tx = "hot" if pick.random() < 0.9 else f"tx{pick.randrange(40)}"
        if pick.random() < 0.5:
            orders.append((seq + pick.randrange(2), T0, 2**60 + seq, "pay", tx, seq))
        else:
            receipts.append((seq + pick.randrange(2), T0, tx, "bankcard", seq))
    log_dir("order_log", orders)
    return log_dir("receipt_log", receipts), orders, receipts


def test_one_busy_transaction(spark, payments):
    folder, orders, receipts = payments
    merged = sorted([(o[0], 0, o[4], o) for o in orders] + [(r[0], 1, r[2], r) for r in receipts], key=lambda x: x[:2])
    waiting, pairs = {}, set()
    for _, side, tx, row in merged:
        other = waiting.get(tx)
        if other and other[0] != side:
            order, receipt = (row, other[1]) if side == 0 else (other[1], row)
            pairs.add((tx, order[2], order[0], receipt[0], "bankcard"))
            del waiting[tx]
        else:
            waiting[tx] = side, row
    left = {("receipt" if side else "order", tx, row[0]) for tx, (side, row) in waiting.items()}
    for size in ("50", "1000000"):
        spark.conf.set(ROWS_PER_BUCKET_CONF, size)
        try:
            assert rows(reconcile.order_receipt_match_once(spark, folder)) == Counter(pairs)
            assert rows(reconcile.order_receipt_pending(spark, folder).select("side", "tx_id", "seq")) == Counter(left)
        finally:
            spark.conf.unset(ROWS_PER_BUCKET_CONF)


def test_busy_transaction_is_spread(spark, payments):
    logs = [spark.read.parquet(f"{payments[0]}/{name}.parquet") for name in ("order_log", "receipt_log")]
    busy = reconcile._sides(*logs).filter("tx_id = 'hot'")
    bucket, n = reconcile.seq_buckets(busy, "seq", 50)
    assert n > 15 and max(r["count"] for r in busy.groupBy(bucket.alias("b")).count().collect()) < 150


@pytest.mark.parametrize("rows_per_task", [None, 40, 700])
def test_user_function_with_state(spark, tables_root, rows_per_task):
    folder = f"{tables_root}/sf0.001"
    expected, state = Counter(), {}
    for r in models.readings(folder):
        found = state.get(r["id"])
        if found is None:
            if r["vc"] > custom.FLOOD:
                state[r["id"]] = [r["t"], r["vc"], 1]
        elif r["vc"] < custom.CALM:
            expected[r["id"], found[0], r["t"], *found[1:]] += 1
            del state[r["id"]]
        else:
            found[1:] = max(found[1], r["vc"]), found[2] + 1
    expected.update((i, s[0], None, *s[1:]) for i, s in state.items())
    found = custom.user_keyed_function(spark, folder, rows_per_task)
    assert expected and rows(found.withColumns({c: F.unix_micros(c) for c in ("since", "until")})) == expected


def test_equal_times_in_many_files(spark, log_dir, tmp_path):
    """Repeated events and readings in files of four rows keep their visits
    and sessions together."""
    seconds = [0, 0, 0, 5, 5, 4000, 4000, 4000, 4001, 9000, 9000]
    events = [(i * 20 + j, T0 + timedelta(seconds=s), i, 1, 1, "pv", s) for i in range(30) for j, s in enumerate(seconds)]
    readings = [(i * 20 + j, T0 + timedelta(seconds=s), f"s{i},{s},7") for i in range(30) for j, s in enumerate(seconds)]
    log_dir("behavior_log", events)
    folder = log_dir("sensor_feed", readings)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "4")
    spark.conf.set(ROWS_PER_BUCKET_CONF, "50")
    try:
        visits = rows(traffic.shop_visits(spark, folder).groupBy("user_id").count())
        sessions = rows(live_sensors.sensor_dynamic_gap_stream(spark, folder).select("id", "n"))
        batch = rows(event_time.sensor_dynamic_gap_sessions(spark, folder).select("id", "n"))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
    assert visits == {(i, 3): 1 for i in range(30)}
    assert sessions == batch == {(f"s{i}", n): 1 for i in range(30) for n in (5, 4, 2)}


@pytest.mark.parametrize("job", [
    event_time.sensor_too_late_rows, event_time.sensor_lateness_firings, event_time.sensor_tumbling_bounded,
    event_time.sensor_sliding_windows, event_time.sensor_event_sessions, event_time.sensor_watermark_audit,
], ids=lambda job: job.__name__)
def test_times_at_the_ends_of_the_range(spark, log_dir, job):
    folder = log_dir("sensor_feed", [(1, T0, "s,10,5"), (2, T0, f"s,{-2**63},5"), (3, T0, f"s,{2**63 - 1},5"), (4, T0, "s,11,5")])
    found = job(spark, folder).collect()
    if job is event_time.sensor_too_late_rows:
        assert {r["seq"] for r in found} == {2, 4}


@settings(max_examples=300, deadline=None, derandomize=True)
@given(steps=st.lists(st.tuples(st.integers(0, 7), st.integers(-1, 5)), min_size=1, max_size=40),
       cuts=st.lists(st.integers(1, 39), max_size=6), grouping=st.randoms(use_true_random=False))
def test_effects_of_rising_stretches(steps, cuts, grouping):
    """Effects combine in any grouping to what the walk does."""
    process = rising_process(5)
    frame = pd.DataFrame({"seq": range(len(steps)), "t": np.cumsum([s[0] for s in steps]) + 100,
                          "vc": np.cumsum([s[1] for s in steps]), "deadline": -1, "armed": -1})
    edges = [0, *sorted({c for c in cuts if c < len(steps)}), len(steps)]
    effects = [process.effect(frame.iloc[a:b]) for a, b in zip(edges, edges[1:])]
    while len(effects) > 1:
        i = grouping.randrange(len(effects) - 1)
        effects[i:i + 2] = [process.combine(*effects[i:i + 2])]
    first = frame["t"][0].item()
    for before in [process.start(), *((v, d, 77) for v in (-3, 3) for d in (-1, first - 2, first, first + 3, first + 5))]:
        after = process.walk(("",), before, frame)[0]
        found = process.apply(effects[0], before)
        assert found[:2] == after[:2] and (found[2] == after[2] or after[1] == -1)


@pytest.mark.parametrize("rows_per_task", [30, 10**6])
def test_one_endless_rise(spark, log_dir, rows_per_task):
    folder = log_dir("sensor_feed", [(i, T0 + timedelta(milliseconds=700 * i), f"s,{i},{i}") for i in range(900)])
    readings = event_time.read_readings(spark, folder)
    found = sorted(tuple(r) for r in event_time.walk_rises(readings, 5, rows_per_task).select("armed_seq", "pending").collect())
    assert found == [(i, i == 896) for i in range(0, 900, 8)]
