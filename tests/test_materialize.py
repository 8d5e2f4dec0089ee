"""Intermediate tables."""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq

from tideline.session import materialize


def test_large_rows_are_stored_in_small_groups(spark):
    def blocks(batches):
        import os
        for batch in batches:
            for i in batch["id"]:
                yield pd.DataFrame({"id": [i], "data": [os.urandom(2 << 20)]})

    table = materialize(spark.range(0, 60, 1, 1).mapInPandas(blocks, "id long, data binary"))
    (file,) = table.inputFiles()
    groups = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert max(groups.row_group(i).total_byte_size for i in range(groups.num_row_groups)) < 48 << 20
    assert table.count() == 60


def test_joins_leave_rows_stored_by_key_in_place(spark):
    rows = spark.range(1000).selectExpr("if(id % 10 = 0, null, id % 300) AS k", "id AS n")
    stored = materialize(rows, key="k")
    assert sorted(stored.collect(), key=lambda r: r["n"]) == rows.collect()
    other = spark.range(0, 300, 2).withColumnRenamed("id", "k")
    joined = stored.join(other.hint("merge"), "k")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert joined.count() == rows.join(other, "k").count() > 0
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("tideline_")]
