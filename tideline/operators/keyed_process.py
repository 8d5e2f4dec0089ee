"""User logic with a state for each key, whose busiest keys run in many tasks.

Ordinary keys are walked in order, each in one task. A key with more rows than
a task should take is cut into stretches of its order. First every stretch
says what it does to whatever state it meets (its *effect*), all at the same
time; from those few effects follows the state before each stretch; then all
stretches are walked at the same time.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.running import rows_per_bucket_of, seq_buckets
from tideline.operators.udfs import keyed_fold
from tideline.session import materialize

_STRETCH = "_stretch"


@dataclass(frozen=True)
class KeyedProcess:
    """A user function with a state.

    ``walk(key, state, rows)`` returns the state after some rows of a key, in
    order, and their output; ``start()`` is the state before a key's first row,
    and ``finish(key, state)`` may give more output after its last one.

    The other functions let a key be shared by tasks: ``effect(rows)`` is what
    rows do to any state, ``combine(earlier, later)`` the effect of both, and
    ``apply(effect, state)`` the state after it. States and effects are
    small and made of plain Python values.
    """

    start: Callable[[], Any]
    walk: Callable[[tuple, Any, pd.DataFrame], tuple[Any, pd.DataFrame | None]]
    effect: Callable[[pd.DataFrame], Any]
    combine: Callable[[Any, Any], Any]
    apply: Callable[[Any, Any], Any]
    finish: Callable[[tuple, Any], pd.DataFrame | None] = lambda key, state: None


def busy_keys(df: DataFrame, keys: Sequence[str], most: int) -> DataFrame | None:
    """Keys with more than ``most`` rows, at most one for each ``most`` rows of
    the table; None if there are none."""
    if df.count() <= most:
        return None
    busy = materialize(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > most).drop("_n"))
    return None if busy.isEmpty() else busy


def process_by_key(df: DataFrame, keys: Sequence[str], order: str, process: KeyedProcess, schema: str,
                   rows_per_task: int | None = None) -> DataFrame:
    """Run ``process`` over the rows of each key in the order of ``order``, a
    numeric column without repeats within a key. Returns its output, of
    ``schema``. Key columns must not be null; an empty table gives no rows.
    ``rows_per_task`` defaults to the bucket size of running aggregates.
    """
    keys, most = list(keys), rows_per_bucket_of(df, rows_per_task)
    busy = busy_keys(df, keys, most)
    if busy is None:
        return keyed_fold(df, keys, [order], lambda key: process.start(), process.walk, schema, process.finish)

    bucket, _ = seq_buckets(df.join(busy, keys, "left_semi"), order, most)
    data = df.join(busy.withColumn("_busy", F.lit(True)), keys, "left") \
        .withColumn(_STRETCH, F.when(F.col("_busy"), bucket).otherwise(F.lit(0).cast("long")))
    inner = [*keys, _STRETCH]
    kinds = ", ".join(f"{name} {kind}" for name, kind in data.select(inner).dtypes)

    def add(key: tuple, effect: Any, rows: pd.DataFrame) -> tuple[Any, None]:
        new = process.effect(rows)
        return (new,) if effect is None else (process.combine(effect[0], new),), None

    def tell(key: tuple, effect: Any) -> pd.DataFrame:
        return pd.DataFrame([[*key, pickle.dumps(effect[0])]], columns=[*inner, "_effect"])

    effects = keyed_fold(data.filter("_busy").drop("_busy"), inner, [order], lambda key: None, add,
                         f"{kinds}, _effect binary", tell)
    effects = effects.withColumn("_last", F.col(_STRETCH) == F.max(_STRETCH).over(Window.partitionBy(*keys)))

    def follow(key: tuple, state: Any, rows: pd.DataFrame) -> tuple[Any, pd.DataFrame]:
        before = []
        for effect, last in zip(rows["_effect"], rows["_last"]):
            before.append(pickle.dumps((state, bool(last))))
            state = process.apply(pickle.loads(effect), state)
        return state, rows[inner].assign(_state=before)

    states = materialize(keyed_fold(effects, keys, [_STRETCH], lambda key: process.start(), follow,
                                    f"{kinds}, _state binary"))

    def walk(key: tuple, state: Any, rows: pd.DataFrame) -> tuple[Any, pd.DataFrame | None]:
        if state is None:
            given = rows["_state"].iloc[0]
            state = (process.start(), True) if given is None else pickle.loads(given)
        after, out = process.walk(key[:-1], state[0], rows)
        return (after, state[1]), out

    def finish(key: tuple, state: Any) -> pd.DataFrame | None:
        return process.finish(key[:-1], state[0]) if state[1] else None

    return keyed_fold(data.drop("_busy").join(states, inner, "left"), inner, [order], lambda key: None, walk, schema,
                      finish)
