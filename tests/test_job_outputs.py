"""Jobs that write a result and side outputs, read back and checked by their
laws: nothing lost, nothing counted twice."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tideline.plans import clicks, event_time, purchases, sensors

T0 = datetime(2026, 11, 2, tzinfo=timezone.utc)


@pytest.fixture()
def src(tables_root):
    return f"{tables_root}/odd"


def test_parse_writes_readings_and_quarantine(spark, src, tmp_path):
    out = str(tmp_path / "parse")
    sensors.run_sensor_feed_parse(spark, src, out)
    readings, bad = spark.read.parquet(f"{out}/readings"), spark.read.parquet(f"{out}/quarantine")
    lines = spark.read.parquet(f"{src}/sensor_feed.parquet")
    assert readings.count() + bad.count() == lines.count()
    assert readings.join(bad, "seq").count() == 0
    assert bad.filter(F.col("reason").isNull()).count() == 0
    assert set(bad.columns) == {"seq", "line", "reason"}


def test_windowed_clicks_write_too_late_side_table(spark, src, tmp_path):
    out = str(tmp_path / "late")
    clicks.run_ad_clicks_windowed_late(spark, src, out)
    windows, late = spark.read.parquet(f"{out}/windows"), spark.read.parquet(f"{out}/too_late")
    total = spark.read.parquet(f"{src}/ad_click_log.parquet").count()
    assert windows.agg(F.sum("n")).first()[0] + late.count() == total
    assert late.columns == spark.read.parquet(f"{src}/ad_click_log.parquet").columns


def test_lateness_timers_and_alerts_write_their_outputs(spark, src, tmp_path):
    readings = sensors.read_readings(spark, src)
    event_time.run_sensor_lateness(spark, src, str(tmp_path / "lateness"))
    late = spark.read.parquet(str(tmp_path / "lateness" / "too_late"))
    assert late.count() == event_time.sensor_too_late_rows(spark, src).count()
    assert spark.read.parquet(str(tmp_path / "lateness" / "firings")).count() == \
        event_time.sensor_lateness_firings(spark, src).count()
    event_time.run_sensor_timers(spark, src, str(tmp_path / "timers"))
    assert spark.read.parquet(str(tmp_path / "timers" / "readings")).count() == readings.count()
    assert spark.read.parquet(str(tmp_path / "timers" / "event_timers")).count() == \
        event_time.sensor_event_timers(spark, src).count()
    event_time.run_sensor_rising_alert(spark, src, str(tmp_path / "alerts"))
    assert spark.read.parquet(str(tmp_path / "alerts" / "readings")).count() == readings.count()
    assert spark.read.parquet(str(tmp_path / "alerts" / "alerts")).count() == \
        event_time.sensor_rising_alert(spark, src).count()


def test_routing_delivers_each_reading_once(spark, src, tmp_path):
    out = str(tmp_path / "routes")
    sensors.run_sensor_warn_routing(spark, src, out)
    warn = spark.read.parquet(f"{out}/route=warn")
    main = spark.read.parquet(f"{out}/route=main")
    assert warn.count() + main.count() == sensors.read_readings(spark, src).count()
    assert warn.filter(F.col("vc") <= 5).count() == 0 and main.filter(F.col("vc") > 5).count() == 0


def test_purchases_per_ad(spark, log_dir, tmp_path):
    log_dir("behavior_log", [(1, T0, 7, 1, 1, "buy", 50), (2, T0, 7, 1, 1, "buy", 50), (3, T0, 7, 2, 1, "buy", 9),
                             (4, T0, 8, None, 1, "buy", 60), (5, T0, 8, 1, 1, "Buy", 60)])
    d = log_dir("ad_click_log", [(1, T0, 7, 5, "p", "c", 50), (2, T0, 7, 6, "p", "c", 10), (3, T0, 8, None, "p", "c", 1)])
    purchases.run_ad_purchase_attribution(spark, d, f"{tmp_path}/out")
    credited = spark.read.parquet(f"{tmp_path}/out/purchases").select("seq", "click_seq", "ad_id")
    assert {tuple(r) for r in credited.collect()} == {(1, 1, 5), (3, None, None), (4, 3, None)}
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/ads").collect()} == {(5, 1, 1), (None, 1, 1)}


def test_a_hot_buyer_is_spread_over_tasks(spark, tables_root):
    behavior, clicks = (spark.read.parquet(f"{tables_root}/sf0.001/{log}.parquet").withColumn("user_id", F.lit(1).cast("long"))
                        for log in ("behavior_log", "ad_click_log"))
    bought = purchases.purchases(behavior)
    whole, split = (purchases.credit_last_click(bought, clicks, n).collect() for n in (None, 50))
    assert sorted(map(str, whole)) == sorted(map(str, split)) and len(whole) > 50
