"""The command-line runner lists the jobs and writes their results."""

from __future__ import annotations

import os
import sys

import pytest

from tests.test_sinks import FileClient, calls
from tideline.__main__ import jobs, main
from tideline.plans import clicks


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "ad_clicks_by_city" in listed and "sensor_rising_alert" in listed and listed == sorted(jobs())


def test_writes_a_job_and_its_side_outputs(spark, tables_root, tmp_path):
    data_dir = f"{tables_root}/sf0.001"
    main(["ad_clicks_by_city", "--data-dir", data_dir, "--out", str(tmp_path / "clicks"), "--master", "local[2]"])
    back = spark.read.parquet(str(tmp_path / "clicks"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        map(tuple, clicks.ad_clicks_by_city(spark, data_dir).collect()), key=repr)
    main(["sensor_warn_routing", "--data-dir", data_dir, "--out", str(tmp_path / "routes")])
    assert {"route=main", "route=warn"} <= set(os.listdir(tmp_path / "routes"))


@pytest.mark.parametrize("job,kind", [("sensor_queue_payloads", "send"), ("sensor_latest_kv", "set"),
                                      ("sensor_hash_kv", "hset"), ("sensor_search_documents", "bulk")])
def test_payloads_reach_the_service(spark, tables_root, tmp_path, monkeypatch, job, kind):
    source = f"{tables_root}/sf0.001"
    folder = str(tmp_path / "received")
    monkeypatch.setattr(sys.modules[__name__], "stand_in", lambda: FileClient(folder), raising=False)
    main([job, "--data-dir", source, "--client", f"{__name__}:stand_in"])
    received = calls(folder)
    assert {c[0] for c in received} == {kind}
    values = [a["source"] for c in received for a in c[1]] if kind == "bulk" else [c[-1] for c in received]
    column = "source" if kind == "bulk" else "value"
    assert sorted(values) == sorted(r[column] for r in jobs()[job](spark, source).select(column).collect())
