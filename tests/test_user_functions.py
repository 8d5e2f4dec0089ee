"""User-function jobs against plain pandas computations of the same logic."""

from __future__ import annotations

import statistics
from collections import Counter

import pandas as pd
import pytest

from tests import models
from tideline.operators import udfs
from tideline.operators.ranks import ranked_values
from tideline.plans import custom


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, tables_root):
    return f"{tables_root}/{request.param}"


def test_scalar_mapping_predicate_key(spark, data_dir):
    got = {tuple(r) for r in custom.user_scalar_function(spark, data_dir).collect()}
    want = set()
    for r in models.rows(data_dir, "app_actions"):
        b = None if r["behavior"] is None else r["behavior"].strip().lower()
        if b in custom.APP_BEHAVIORS:
            want.add((r["seq"], r["user_id"], b, r["channel"] if r["channel"] is not None else "unknown"))
    assert got == want


def test_table_function(spark, data_dir):
    got = Counter(tuple(r) for r in custom.user_table_function(spark, data_dir).collect())
    want = Counter((r["seq"], w, n) for r in models.rows(data_dir, "text_lines")
                   for w, n in Counter(r["line"].split()).items())
    assert got == want


def test_mergeable_aggregate(spark, data_dir):
    got = {r.id: (r.n, round(r.mean_vc, 9), r.range_vc) for r in custom.user_aggregate_function(spark, data_dir).collect()}
    df = pd.DataFrame(models.readings(data_dir))
    want = {i: (len(g), round(g.vc.mean(), 9), int(g.vc.max() - g.vc.min())) for i, g in df.groupby("id")}
    assert got == want


@pytest.mark.parametrize("rows_per_task", [None, 2])
def test_window_function(spark, data_dir, rows_per_task):
    got = {(r.id, int(r.window_start.timestamp()), r.n, r.median_vc, r.distinct_vc)
           for r in custom.user_window_function(spark, data_dir, rows_per_task).collect()}
    df = pd.DataFrame(models.readings(data_dir))
    df["w"] = df.ts - df.ts % 60
    want = {(i, int(w), len(g), float(statistics.median(g.vc)), g.vc.nunique()) for (i, w), g in df.groupby(["id", "w"])}
    assert got == want


def test_keyed_fold_walks_each_key_in_order(spark, data_dir):
    """A running level sum per sensor through the generic keyed fold."""
    from pyspark.sql import functions as F

    from tideline.operators.udfs import keyed_fold
    from tideline.plans import sensors

    def step(key, total, rows):
        sums = total + rows["vc"].cumsum()
        return int(sums.iloc[-1]), pd.DataFrame({"seq": rows["seq"], "id": key[0], "vc_sum": sums})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        readings = sensors.read_readings(spark, data_dir).select("seq", "id", "vc")
        got = {tuple(r) for r in keyed_fold(readings, ["id"], ["seq"], lambda k: 0, step,
                                            "seq long, id string, vc_sum long").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {tuple(r) for r in sensors.rolling_vc_sum(spark, data_dir).select("seq", "id", F.col("vc_sum")).collect()}
    assert got == want


def test_row_and_batch_accumulators_agree(spark, data_dir):
    """The same accumulator folded row by row and batch by batch."""
    from dataclasses import replace

    from tideline.operators.udfs import aggregate_with
    from tideline.plans import sensors
    readings = sensors.read_readings(spark, data_dir).select("id", "vc")
    schema = "id string, n long, mean_vc double, range_vc long"
    by_row = aggregate_with(readings, ["id"], replace(custom.LEVEL_STATS, add_batch=None), schema)
    by_batch = aggregate_with(readings, ["id"], custom.LEVEL_STATS, schema)
    assert {tuple(r) for r in by_row.collect()} == {tuple(r) for r in by_batch.collect()}


def test_ranks_of_a_large_group(spark):
    """One group holds nearly all rows; its values are ranked range by range."""
    rows = [("busy", (i * 37) % 501) for i in range(3000)] + [("calm", 4), ("calm", None)]
    found = ranked_values(spark.createDataFrame(rows, "k string, v int"), ["k"], "v", rows_per_task=50)
    busy = sorted(v for k, v in rows if k == "busy")
    want = {("busy", v, busy.count(v), busy.index(v), 3000) for v in set(busy)} | {("calm", 4, 1, 0, 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_table_function_gives_rows_in_small_pieces(spark):
    class Table:
        """Runs what a task would run, over one batch of one row."""
        sparkSession = spark

        def mapInPandas(self, run, schema):
            return run(iter([pd.DataFrame({"n": [50_000]})]))

    given = []
    pieces = udfs.flat_map(Table(), lambda rec: (given.append(i) or {"i": i} for i in range(rec["n"])), "i long")
    first = next(pieces)
    assert len(given) < 5_000
    assert [*first["i"], *(i for piece in pieces for i in piece["i"])] == list(range(50_000))
