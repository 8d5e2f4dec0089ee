"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime

import duckdb
import pandas as pd

LOGS = ["behavior_log", "ad_click_log", "app_actions", "order_log", "receipt_log", "sensor_feed", "text_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LOGS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object and any(isinstance(v, datetime.date) for v in s.dropna()):
            s = pd.to_datetime(s)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]").astype("int64")
        elif pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_bool_dtype(s):
            s = s.astype("Float64")
        else:
            s = s.astype(object).where(s.notna(), None)
        out[c] = s
    out = out.astype(object).where(out.notna(), None)
    key = out.apply(lambda r: tuple((v is None, str(v)) for v in r), axis=1)
    return out.iloc[key.argsort(kind="stable")].reset_index(drop=True)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = _normal(got), _normal(want)
    diff = [(i, tuple(g.iloc[i]), tuple(w.iloc[i])) for i in range(len(g)) if tuple(g.iloc[i]) != tuple(w.iloc[i])]
    assert not diff, diff[:5]
    return len(got)
