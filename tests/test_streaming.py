"""Streaming jobs: fed file by file, stopped and restarted from their
checkpoint, they must end with the batch job's result (no loss, no double
counting)."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.oracle import _normal
from tideline.plans import clicks, event_time, reconcile, traffic, words
from tideline.sources.landing import read_log_stream
from tideline.streaming import jobs

CHUNKS = 4


def land(table_dir: str, name: str, landing: str, first: int, last: int) -> None:
    """Copy chunks ``first..last-1`` of a log (split by seq) into a landing folder."""
    t = pq.read_table(f"{table_dir}/{name}.parquet").sort_by("seq")
    step = -(-t.num_rows // CHUNKS)
    for i in range(first, last):
        pq.write_table(t.slice(i * step, step), f"{landing}/part-{i:03d}.parquet")


def same(a, b) -> None:
    x, y = _normal(a.toPandas()), _normal(b.toPandas())
    assert list(x.columns) == list(y.columns)
    assert x.equals(y), (len(x), len(y))


@pytest.fixture()
def src(tables_root):
    return f"{tables_root}/odd"


def run_twice(spark, tmp_path, src, logs: list[str], start) -> str:
    """Land half of each log, run, land the rest, restart; returns out dir."""
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    landings = {}
    for name in logs:
        landings[name] = tmp_path / f"landing_{name}"
        landings[name].mkdir()
        land(src, name, str(landings[name]), 0, CHUNKS // 2)
    for half in (0, 1):
        if half:
            for name in logs:
                land(src, name, str(landings[name]), CHUNKS // 2, CHUNKS)
        streams = [read_log_stream(spark, str(landings[n]), n, max_files_per_trigger=1) for n in logs]
        q = start(*streams, out, ck)
        q.awaitTermination(600)
        assert q.exception() is None
    return out


def test_word_count_stream_restart(spark, tmp_path, src):
    out = run_twice(spark, tmp_path, src, ["text_lines"], jobs.start_word_count_stream)
    same(jobs.word_count_table(spark, out), words.word_count_batch(spark, src))


def test_ad_clicks_stream_restart(spark, tmp_path, src):
    out = run_twice(spark, tmp_path, src, ["ad_click_log"], jobs.start_ad_clicks_stream)
    same(jobs.ad_clicks_table(spark, out), clicks.ad_clicks_by_city(spark, src))


def test_unique_visitor_stream_restart(spark, tmp_path, src):
    out = run_twice(spark, tmp_path, src, ["behavior_log"], jobs.start_unique_visitor_stream)
    same(jobs.unique_visitor_table(spark, out), traffic.unique_visitor_total(spark, src))


def test_order_receipt_stream_restart(spark, tmp_path, src):
    out = run_twice(spark, tmp_path, src, ["order_log", "receipt_log"], jobs.start_order_receipt_stream)
    same(jobs.order_receipt_table(spark, out), reconcile.order_receipt_match(spark, src))


def test_sensor_window_stream_restart(spark, tmp_path, src):
    out = run_twice(spark, tmp_path, src, ["sensor_feed"], jobs.start_sensor_window_stream)
    from pyspark.sql import functions as F
    readings = event_time.read_readings(spark, src).select("seq", "id", "ts", "vc")
    classified = event_time.classify_readings(readings)
    expected = (classified.filter(F.col("class") != "too_late").groupBy("id", "window_start", "window_end")
                .agg(F.count(F.lit(1)).alias("n")))
    same(jobs.sensor_window_table(spark, out), expected)
    same(jobs.sensor_too_late_table(spark, out), event_time.sensor_too_late_rows(spark, src))


def test_sensor_alert_stream_restart(spark, tmp_path, src):
    out = run_twice(spark, tmp_path, src, ["sensor_feed"], jobs.start_sensor_alert_stream)
    got = {tuple(r) for r in jobs.sensor_alert_table(spark, out).collect()}
    want = {tuple(r) for r in event_time.sensor_rising_alert(spark, src).collect()}
    # Deadlines still armed when input stops stay pending on a stream; every
    # alert the stream did fire must be one the batch job reports.
    assert got <= want
    assert len(want) - len(got) <= len({r[0] for r in want})


def test_bounded_order_receipt_stream_is_a_subset(spark, tmp_path, src):
    def bounded(orders, receipts, out, ck):
        return jobs.start_order_receipt_stream(orders, receipts, out, ck, bound=(1200, 60))
    out = run_twice(spark, tmp_path, src, ["order_log", "receipt_log"], bounded)
    got = {tuple(r) for r in jobs.order_receipt_table(spark, out).collect()}
    full = {tuple(r) for r in reconcile.order_receipt_match(spark, src).collect()}
    assert got and {t for t, _ in got} <= {t for t, _ in full}


def land_by_seq(table_dir: str, names: list[str], landings: dict, parts: range, bounds: list[int]) -> None:
    """Land the rows of each log whose seq falls in the given parts of common
    seq boundaries, so every micro-batch covers one seq range of all logs."""
    for name in names:
        t = pq.read_table(f"{table_dir}/{name}.parquet").sort_by("seq")
        seqs = t.column("seq").to_pylist()
        for i in parts:
            rows = [j for j, s in enumerate(seqs) if bounds[i] <= s < bounds[i + 1]]
            pq.write_table(t.take(rows), f"{landings[name]}/part-{i:03d}.parquet")


def run_by_seq(spark, tmp_path, src, names, start) -> str:
    import pyarrow.compute as pc
    lo = min(pc.min(pq.read_table(f"{src}/{n}.parquet", columns=["seq"]).column("seq")).as_py() for n in names)
    hi = max(pc.max(pq.read_table(f"{src}/{n}.parquet", columns=["seq"]).column("seq")).as_py() for n in names)
    bounds = [lo + (hi + 1 - lo) * i // CHUNKS for i in range(CHUNKS)] + [hi + 1]
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    landings = {n: tmp_path / f"landing_{n}" for n in names}
    for p in landings.values():
        p.mkdir()
    for parts in (range(0, CHUNKS // 2), range(CHUNKS // 2, CHUNKS)):
        land_by_seq(src, names, landings, parts, bounds)
        streams = [read_log_stream(spark, str(landings[n]), n, max_files_per_trigger=1) for n in names]
        q = start(*streams, out, ck)
        q.awaitTermination(600)
        assert q.exception() is None
    return out


def test_sensor_rolling_stream_matches_batch(spark, tmp_path, src):
    from pyspark.sql import functions as F
    from tideline.plans import sensors
    from tideline.streaming import stateful
    out = run_by_seq(spark, tmp_path, src, ["sensor_feed"], stateful.start_sensor_rolling_stream)
    got = spark.read.parquet(out).drop("batch_id")
    same(got.select("seq", "id", "vc", "vc_sum"), sensors.rolling_vc_sum(spark, src))
    same(got.select("seq", "id", "vc", "vc_max"), sensors.rolling_vc_max(spark, src))
    same(got.select("seq", "id", "vc", "vc_min"), sensors.rolling_vc_min(spark, src))
    same(got.select("seq", "id", F.col("first_ts").alias("ts"), "vc_sum"), sensors.rolling_reduce(spark, src))
    same(got.select("seq", "id", F.col("best_first_seq").alias("best_seq")),
         sensors.rolling_max_by_first(spark, src).select("seq", "id", "best_seq"))
    same(got.select("seq", "id", F.col("best_last_seq").alias("best_seq")),
         sensors.rolling_max_by_last(spark, src).select("seq", "id", "best_seq"))
    same(got.filter("block_sum IS NOT NULL").select("id", (F.col("k") / 5).cast("long").alias("block"), "block_sum"),
         event_time.sensor_count_tumbling(spark, src).select("id", "block", F.col("vc_sum").alias("block_sum")))
    same(got.filter("window_sum IS NOT NULL").select("id", "k", F.col("window_sum").alias("vc_sum")),
         event_time.sensor_count_sliding(spark, src).select("id", "k", "vc_sum"))


def test_match_once_stream_matches_batch(spark, tmp_path, src):
    from tideline.streaming import stateful
    out = run_by_seq(spark, tmp_path, src, ["order_log", "receipt_log"], stateful.start_match_once_stream)
    same(spark.read.parquet(out).drop("batch_id"), reconcile.order_receipt_match_once(spark, src))


def test_streams_share_a_busy_key_between_tasks(spark, log_dir, tmp_path):
    from datetime import datetime, timezone
    from tideline.plans import sensors
    from tideline.streaming import stateful
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    log_dir("sensor_feed", [(i, at, f"hot,{i},{i * 7 % 31}") for i in range(300)])
    log_dir("order_log", [(i, at, i, "pay", "hot", 0) for i in range(300) if i % 5 < 3])
    d = log_dir("receipt_log", [(i, at, "hot", "card", 0) for i in range(300) if i % 5 >= 3])
    spark.conf.set("tideline.running.rowsPerBucket", "50")
    try:
        feed, orders, receipts = (read_log_stream(spark, d, n, only_named_file=True)
                                  for n in ("sensor_feed", "order_log", "receipt_log"))
        for q in (stateful.start_sensor_rolling_stream(feed, f"{tmp_path}/rolling", f"{tmp_path}/ck1"),
                  stateful.start_match_once_stream(orders, receipts, f"{tmp_path}/pairs", f"{tmp_path}/ck2")):
            q.awaitTermination(600)
            assert q.exception() is None
            # Such an operator would get all rows of a key at once.
            assert not q.lastProgress["stateOperators"]
        same(spark.read.parquet(f"{tmp_path}/rolling").select("seq", "id", "vc", "vc_sum"), sensors.rolling_vc_sum(spark, d))
        same(spark.read.parquet(f"{tmp_path}/pairs").drop("batch_id"), reconcile.order_receipt_match_once(spark, d))
    finally:
        spark.conf.unset("tideline.running.rowsPerBucket")


@pytest.mark.parametrize("kind", ["tumbling", "sliding"])
def test_word_window_stream_matches_batch(spark, tmp_path, src, kind):
    slide = "3 seconds" if kind == "sliding" else None
    size = "6 seconds" if kind == "sliding" else "5 seconds"

    def start(lines, out, ck):
        return jobs.start_word_window_stream(lines, out, ck, size=size, slide=slide, lateness="1000 days")
    out = run_twice(spark, tmp_path, src, ["text_lines"], start)
    batch = words.word_window_sliding if slide else words.word_window_tumbling
    same(jobs.word_window_table(spark, out), batch(spark, src))


def test_word_session_stream_emits_closed_sessions(spark, tmp_path, src):
    def start(lines, out, ck):
        return jobs.start_word_window_stream(lines, out, ck, session_gap="5 seconds")
    out = run_twice(spark, tmp_path, src, ["text_lines"], start)
    got = {tuple(r) for r in jobs.word_window_table(spark, out).collect()}
    want = {tuple(r) for r in words.word_window_session(spark, src).collect()}
    # Sessions still open when input stops are not emitted in append mode;
    # every emitted session is final and equals the batch one.
    assert got and got <= want


@pytest.mark.parametrize("size,slide,gap", [(5, None, None), (6, 3, None), (None, None, 3)])
def test_native_event_windows_in_one_batch(spark, tmp_path, src, size, slide, gap):
    """Fed in one micro-batch nothing is behind the watermark, so every
    window the final watermark has passed is emitted with all its rows."""
    from pyspark.sql import functions as F
    feed = read_log_stream(spark, src, "sensor_feed", only_named_file=True)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    q = jobs.start_sensor_event_window_stream(feed, out, ck, size=size or 5, slide=slide, session_gap=gap)
    q.awaitTermination(600)
    assert q.exception() is None
    got = jobs.sensor_event_window_table(spark, out)
    readings = event_time.read_readings(spark, src)
    last = readings.agg(F.max("ts")).first()[0]
    if gap:
        expected = event_time.sensor_event_sessions(spark, src, gap=gap).select(
            "id", F.col("session_start").alias("window_start"), F.col("session_end").alias("window_end"),
            "n", "vc_max")
    else:
        tagged = readings.select("id", "ts", "vc", F.explode(F.sequence(
            F.col("ts") - F.pmod("ts", F.lit(slide or size)) - F.lit(size - (slide or size)),
            F.col("ts") - F.pmod("ts", F.lit(slide or size)), F.lit(slide or size))).alias("window_start"))
        expected = (tagged.groupBy("id", "window_start").agg(F.count(F.lit(1)).alias("n"), F.max("vc").alias("vc_max"))
                    .select("id", "window_start", (F.col("window_start") + size).alias("window_end"), "n", "vc_max"))
    expected = expected.filter(F.col("window_end") <= F.lit(last - 3))
    same(got.select("id", "window_start", "window_end", "n", "vc_max"),
         expected.select("id", "window_start", "window_end", "n", "vc_max"))


def test_event_timer_stream_fires_like_batch(spark, tmp_path, src):
    from pyspark.sql import functions as F
    from tideline.streaming import timers
    out = run_by_seq(spark, tmp_path, src, ["sensor_feed"], timers.start_sensor_timer_stream)
    rows = spark.read.parquet(out)
    passed = rows.filter(F.col("kind") == "reading").select("seq", "id", "ts", "vc")
    same(passed, event_time.read_readings(spark, src).select("seq", "id", "ts", "vc"))
    fired = {tuple(r) for r in rows.filter(F.col("kind") == "timer").select("id", "timer_ts").collect()}
    batch = {tuple(r) for r in event_time.sensor_event_timers(spark, src).collect()}
    # The stream's watermark only counts earlier micro-batches, so it may
    # still hold back timers the batch job fires; none fires twice or early.
    assert fired and fired <= batch
    assert rows.filter(F.col("kind") == "timer").count() == len(fired)


def test_word_count_over_plain_text_files(spark, tmp_path, src):
    """Text files streamed line by line give the same counts as the log."""
    from tideline.sources.landing import read_text_stream
    landing = tmp_path / "text"
    landing.mkdir()
    lines = [r["line"] for r in pq.read_table(f"{src}/text_lines.parquet").to_pylist()]
    with open(landing / "part-0.txt", "w", encoding="utf-8", newline="\n") as fh:
        fh.write("\n".join(line.replace("\n", " ") for line in lines) + "\n")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    q = jobs.start_word_count_stream(read_text_stream(spark, str(landing)), out, ck)
    q.awaitTermination(600)
    assert q.exception() is None
    same(jobs.word_count_table(spark, out), words.word_count_batch(spark, src))
