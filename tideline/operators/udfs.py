"""User-written functions, run as Arrow-batched pandas code.

Built-in column expressions are always preferred; these wrappers are for
user logic that has none. Each keeps the work distributed:

* scalar mappings, predicates and key functions run as ``pandas_udf`` over
  Arrow batches, never one Python call per row through pickling;
* table functions (zero or more rows per input row) run in ``mapInPandas``;
* mergeable aggregates run in two phases: each task folds its rows into one
  accumulator per key (``create`` / ``add``), the partial accumulators are
  shuffled, and ``merge`` / ``result`` finish per key. A hot key therefore
  costs one accumulator per task, not all its rows in one place;
* window functions receive a key, its window bounds and all rows of that
  window (or of one part of it, where windows may outgrow a task), walked window
  by window inside ``mapInPandas`` over rows partitioned and sorted by key and
  window;
* keyed folds (ordered stateful logic per key) walk each key's rows in order,
  chunk by chunk, carrying a state, so a hot key never has to fit in memory.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, _parse_datatype_string

from tideline.session import ship_package


def scalar(fn: Callable[..., Any], return_type: DataType | str) -> Callable[..., Column]:
    """Turn a per-value function into a vectorised column function."""

    @F.pandas_udf(return_type)
    def run(*cols: pd.Series) -> pd.Series:
        return pd.Series([fn(*vals) for vals in zip(*cols)], dtype=object) if len(cols) > 1 \
            else cols[0].map(fn)

    return run


def filter_with(df: DataFrame, predicate: Callable[..., bool], *cols: str) -> DataFrame:
    """Keep the rows for which the user predicate holds."""
    ship_package(df.sparkSession)
    return df.filter(scalar(lambda *v: bool(predicate(*v)), "boolean")(*[F.col(c) for c in cols]))


def key_with(df: DataFrame, key_fn: Callable[..., Any], return_type: DataType | str, *cols: str,
             name: str = "key") -> DataFrame:
    """Add a computed key column, ready for ``groupBy(name)``."""
    ship_package(df.sparkSession)
    return df.withColumn(name, scalar(key_fn, return_type)(*[F.col(c) for c in cols]))


#: Rows that ``flat_map`` holds as Python objects at a time.
ROWS_AT_ONCE = 1000


def flat_map(df: DataFrame, fn: Callable[[dict], Iterator[dict]], schema: str) -> DataFrame:
    """Apply a function yielding zero or more output rows (dicts) per input row.
    Output leaves in small pieces, however many rows an input row gives."""
    ship_package(df.sparkSession)
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = (batch.iloc[i:i + ROWS_AT_ONCE] for i in range(0, len(batch), ROWS_AT_ONCE))
            rows = (row for part in parts for rec in part.to_dict("records") for row in fn(rec))
            while out := list(islice(rows, ROWS_AT_ONCE)):
                yield pd.DataFrame(out, columns=names)

    return df.mapInPandas(run, schema)


@dataclass(frozen=True)
class Accumulator:
    """A mergeable user aggregate. ``add`` folds one row (a dict) into the
    accumulator; the optional ``add_batch`` folds a pandas frame of one key's
    rows at once and, when given, is used instead of ``add``."""

    create: Callable[[], Any]
    add: Callable[[Any, dict], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], dict]
    add_batch: Callable[[Any, pd.DataFrame], Any] | None = None


def aggregate_with(df: DataFrame, keys: Sequence[str], acc: Accumulator, result_schema: str) -> DataFrame:
    """Aggregate per key with a mergeable accumulator, in two phases.

    ``result_schema`` lists the key columns followed by the fields that
    ``acc.result`` returns.
    """
    ship_package(df.sparkSession)
    keys = list(keys)
    key_types = ", ".join(f"{k} {t}" for k, t in df.select(*keys).dtypes)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[tuple, Any] = {}
        for batch in batches:
            if acc.add_batch is not None:
                for k, rows in batch.groupby(keys, sort=False, dropna=False):
                    k = k if isinstance(k, tuple) else (k,)
                    states[k] = acc.add_batch(states[k] if k in states else acc.create(), rows)
                continue
            for rec in batch.to_dict("records"):
                k = tuple(rec[c] for c in keys)
                states[k] = acc.add(states[k] if k in states else acc.create(), rec)
        rows = [{**dict(zip(keys, k)), "_acc": pickle.dumps(v)} for k, v in states.items()]
        yield pd.DataFrame(rows, columns=[*keys, "_acc"])

    partials = df.mapInPandas(partial, f"{key_types}, _acc binary")
    names = [f.strip().split(" ")[0] for f in result_schema.split(",")]

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        state = acc.create()
        for blob in group["_acc"]:
            state = acc.merge(state, pickle.loads(blob))
        row = {**{c: group[c].iloc[0] for c in keys}, **acc.result(state)}
        return pd.DataFrame([row], columns=names)

    return partials.groupBy(*keys).applyInPandas(finish, result_schema)


def window_apply(df: DataFrame, keys: Sequence[str], time_col: str, size: str,
                 fn: Callable[[tuple, pd.Timestamp, pd.Timestamp, pd.DataFrame], Any],
                 schema: str, part: Column | None = None) -> DataFrame:
    """Run ``fn(key, window_start, window_end, rows)`` over every key and
    tumbling window of ``time_col``; ``fn`` returns the window's output rows
    of ``schema`` as a dict (one row), a list of dicts or a DataFrame.

    ``part`` cuts windows that may outgrow a task: ``fn`` then runs over each
    part of a window on its own, and the caller adds up what it returned.

    Rows are hash-partitioned by (key, window) and sorted within each
    partition, so every window is a contiguous run; each task walks its
    Arrow batches and calls ``fn`` once per window, carrying a window that
    spans two batches over to the next. Key columns must not be null.
    """
    ship_package(df.sparkSession)
    keys = list(keys)
    group = [*keys, "window_start", "_part"]
    windowed = df.withColumns({"_w": F.window(time_col, size), "_part": F.lit(0) if part is None else part}).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")).drop("_w")
    arranged = windowed.repartition(*group).sortWithinPartitions(*group)
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def apply(rows: pd.DataFrame) -> list[pd.DataFrame]:
        frames, records = [], []
        for _, g in rows.groupby(group, sort=False):
            key = tuple(g[c].iloc[0] for c in keys)
            result = fn(key, g["window_start"].iloc[0], g["window_end"].iloc[0],
                        g.drop(columns=["window_start", "window_end", "_part"]))
            if isinstance(result, dict):
                records.append(result)
            elif isinstance(result, list):
                records.extend(result)
            elif result is not None:
                frames.append(result)
        if records:
            frames.append(pd.DataFrame(records, columns=names))
        return frames

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            if carry is not None:
                batch = pd.concat([carry, batch], ignore_index=True)
            if batch.empty:
                continue
            last = batch[group].iloc[-1]
            tail = (batch[group] == last).all(axis=1)
            carry = batch[tail]
            done = apply(batch[~tail])
            if done:
                yield pd.concat(done, ignore_index=True)[names]
        if carry is not None and not carry.empty:
            yield pd.concat(apply(carry), ignore_index=True)[names]

    return arranged.mapInPandas(run, schema)


def keyed_fold(df: DataFrame, keys: Sequence[str], order: Sequence[str], init: Callable[[tuple], Any],
               step: Callable[[tuple, Any, pd.DataFrame], tuple[Any, pd.DataFrame]], schema: str,
               finish: Callable[[tuple, Any], pd.DataFrame | None] | None = None) -> DataFrame:
    """Ordered stateful logic per key: ``step(key, state, rows)`` receives a
    key's rows in ``order``, chunk by chunk, and returns the new state and
    the output rows (of ``schema``) for that chunk; ``init(key)`` gives the
    first state and ``finish(key, state)``, if given, the rows to emit after
    the key's last row.

    Rows are hash-partitioned by key and sorted within each partition, so a
    key's rows are contiguous; only one Arrow batch and one state are held
    at a time, so memory stays bounded even for a key with very many rows.
    Key columns must not be null.
    """
    ship_package(df.sparkSession)
    keys, order = list(keys), list(order)
    arranged = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            if batch.empty:
                continue
            change = (batch[keys] != batch[keys].shift()).any(axis=1)
            out = []
            for _, chunk in batch.groupby(change.cumsum(), sort=False):
                key = tuple(chunk[c].iloc[0] for c in keys)
                if key != current:
                    if current is not None and finish is not None:
                        out.append(finish(current, state))
                    current, state = key, init(key)
                state, rows = step(key, state, chunk)
                out.append(rows)
            out = [o for o in out if o is not None and len(o)]
            if out:
                yield pd.concat(out, ignore_index=True)[names]
        if current is not None and finish is not None:
            last = finish(current, state)
            if last is not None and len(last):
                yield last[names]

    kinds = to_arrow_schema(_parse_datatype_string(schema))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in run(batch.to_pandas() for batch in batches):
            yield pa.RecordBatch.from_pandas(out, schema=kinds, preserve_index=False)

    return arranged.mapInArrow(walk, schema)
