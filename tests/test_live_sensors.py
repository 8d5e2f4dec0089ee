"""Live sensor jobs end with the rows of the batch jobs, also when the feed
arrives in several files and the stream stops and starts between them."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.test_sinks import FileClient, calls
from tideline.plans import event_time, sensors, words
from tideline.sources.landing import read_log_stream
from tideline.streaming import firings, jobs, live_sensors, ordering


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def source(tables_root):
    return f"{tables_root}/sf0.001"


def in_three_runs(spark, source, tmp_path, start, **options) -> str:
    """Land the feed in three parts and run the stream after each."""
    feed = spark.read.parquet(f"{source}/sensor_feed.parquet")
    cuts = [-1, *feed.approxQuantile("seq", [0.3, 0.7], 0.01), 2**62]
    for low, high in zip(cuts, cuts[1:]):
        part = feed.filter((F.col("seq") > low) & (F.col("seq") <= high))
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        stream = read_log_stream(spark, f"{tmp_path}/feed", "sensor_feed")
        query = start(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint", **options)
        query.awaitTermination()
    return f"{tmp_path}/out"


@pytest.mark.parametrize("start,table,stream,batch", [
    (live_sensors.start_event_timers, live_sensors.event_timer_table, live_sensors.sensor_event_timers_stream,
     event_time.sensor_event_timers),
    (live_sensors.start_arrival_timers, live_sensors.arrival_timer_table,
     live_sensors.sensor_processing_timers_stream, event_time.sensor_processing_timers),
    (live_sensors.start_dynamic_gap_sessions, live_sensors.dynamic_gap_table, live_sensors.sensor_dynamic_gap_stream,
     event_time.sensor_dynamic_gap_sessions),
], ids=["event timers", "arrival timers", "sessions"])
def test_equal_to_batch_job(spark, source, tmp_path, start, table, stream, batch):
    want = rows(batch(spark, source))
    assert rows(stream(spark, source)) == want
    out = in_three_runs(spark, source, tmp_path, start)
    assert rows(table(spark, out)) == want
    assert rows(spark.read.parquet(f"{out}/readings").select("seq", "id", "ts", "vc")) == \
        rows(event_time.read_readings(spark, source).select("seq", "id", "ts", "vc"))


def test_word_windows(spark, source):
    columns = ["word", "window_start", "window_end", "n"]
    assert rows(jobs.word_window_stream(spark, source).select(columns)) == \
        rows(words.word_window_tumbling(spark, source).select(columns))


def test_delivery(spark, source, tmp_path):
    folders = {name: f"{tmp_path}/{name}" for name in ("producer", "store", "search")}
    clients = {name: lambda folder=folder: FileClient(folder) for name, folder in folders.items()}
    out = in_three_runs(spark, source, tmp_path, live_sensors.start_delivery, **clients)
    readings = event_time.read_readings(spark, source).select("seq", "id", "ts", "vc")
    latest = sensors.latest_readings(readings).select("seq", "id", "ts", "vc")
    held = live_sensors.delivery_table(spark, out)
    assert rows(held.filter("target = 'queue'").drop("target")) == rows(readings)
    for target in ("kv", "search"):
        assert rows(held.filter(F.col("target") == target).drop("target")) == rows(latest)
    sent = Counter(value for _, topic, value in filter(lambda c: c[0] == "send", calls(folders["producer"])))
    assert sum(sent.values()) == readings.count()
    final = {r["id"]: {"id": r["id"], "ts": r["ts"], "vc": r["vc"]} for r in latest.collect()}
    stored = [(key, json.loads(value)) for _, key, value in calls(folders["store"])]
    assert all((key, value) in stored for key, value in final.items())
    indexed = [(a["id"], json.loads(a["source"])) for _, actions in calls(folders["search"]) for a in actions]
    assert all((key, value) in indexed for key, value in final.items())
    assert rows(live_sensors.sensor_delivery_stream(spark, source)) == rows(held)


@pytest.mark.parametrize("disorder", [4 * 86_400, 60])
def test_files_out_of_order(spark, source, tmp_path, disorder):
    """Four files picked up as 1, 0, 3, 2: all rows count if they may be that
    late, else those that came too late are kept aside."""
    feed = spark.read.parquet(f"{source}/sensor_feed.parquet")
    cuts = [-1, *feed.approxQuantile("seq", [0.25, 0.5, 0.75], 0.01), 2**62]
    for i in (1, 0, 3, 2):
        part = feed.filter((F.col("seq") > cuts[i]) & (F.col("seq") <= cuts[i + 1]))
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        stream = read_log_stream(spark, f"{tmp_path}/feed", "sensor_feed")
        for name, start in (("alert", jobs.start_sensor_alert_stream), ("window", jobs.start_sensor_window_stream)):
            start(stream, f"{tmp_path}/{name}", f"{tmp_path}/{name}_ck", disorder=disorder).awaitTermination()
    alerts = rows(jobs.sensor_alert_table(spark, f"{tmp_path}/alert", ended=True))
    late = ordering.late_rows(spark, f"{tmp_path}/alert")
    readings = event_time.read_readings(spark, source)
    if disorder > 86_400:
        assert late.count() == 0
    else:
        assert late.count() > 0
        readings = readings.join(late.select("seq"), "seq", "left_anti")
    assert alerts == rows(event_time.rising_alerts(readings))
    out = f"{tmp_path}/window"
    counted = jobs.sensor_window_table(spark, out).agg(F.sum("n")).first()[0] or 0
    assert counted + jobs.sensor_too_late_table(spark, out).count() + ordering.waiting_rows(spark, out).count() \
        + ordering.late_rows(spark, out).count() == event_time.read_readings(spark, source).count()


def test_window_firings(spark, source, tmp_path):
    want = rows(event_time.sensor_lateness_firings(spark, source))
    out = in_three_runs(spark, source, tmp_path, firings.start_sensor_firings)
    assert rows(firings.firing_table(spark, out).select("id", "window_start", "window_end", "fired_seq", "kind", "n")) == want
    assert rows(spark.read.parquet(f"{out}/too_late").select("seq", "id", "ts", "vc")) == \
        rows(event_time.sensor_too_late_rows(spark, source))
