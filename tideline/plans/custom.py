"""Jobs built on user-written functions (see :mod:`tideline.operators.udfs`).

They show the kinds of user logic on the landed logs: a scalar mapping,
predicate and key over app actions, a table function over text lines, a
mergeable aggregate over sensor readings, a window function over sensor
windows and a function with a state for each sensor.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.keyed_process import KeyedProcess, process_by_key
from tideline.operators.ranks import ranked_values
from tideline.operators.running import rows_per_bucket_of
from tideline.operators.udfs import Accumulator, aggregate_with, filter_with, flat_map, key_with, scalar, window_apply
from tideline.plans.sensors import read_readings
from tideline.session import ship_package
from tideline.sources.tables import read_log

# Behaviours of the app marketing log, in their canonical spelling.
APP_BEHAVIORS = ("download", "install", "update", "uninstall")


def canonical_behavior(value: str | None) -> str | None:
    """User mapping: fold case and surrounding spaces of a behaviour value."""
    return None if value is None else value.strip().lower()


def user_scalar_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """App actions with a user mapping (canonical behaviour), a user
    predicate (known behaviours only) and a user key (channel or
    ``"unknown"``)."""
    ship_package(spark)
    actions = read_log(spark, data_dir, "app_actions")
    mapped = actions.withColumn("behavior", scalar(canonical_behavior, "string")(F.col("behavior")))
    known = filter_with(mapped, lambda b: b in APP_BEHAVIORS, "behavior")
    keyed = key_with(known, lambda c: c if c is not None else "unknown", "string", "channel", name="channel_key")
    return keyed.select("seq", "user_id", "behavior", "channel_key")


def words_in_line(rec: dict):
    """User table function: one row per distinct word of a line with its
    count in that line; blank lines give none."""
    for word, n in Counter(w for w in rec["line"].split() if w).items():
        yield {"seq": rec["seq"], "word": word, "n": n}


def user_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, its distinct whitespace-separated words and their counts."""
    lines = read_log(spark, data_dir, "text_lines").select("seq", "line")
    return flat_map(lines, words_in_line, "seq long, word string, n long")


# User aggregate: count, sum, min and max of the level, merged pairwise.
LEVEL_STATS = Accumulator(
    create=lambda: (0, 0, None, None),
    add=lambda a, r: (a[0] + 1, a[1] + int(r["vc"]),
                      r["vc"] if a[2] is None else min(a[2], r["vc"]),
                      r["vc"] if a[3] is None else max(a[3], r["vc"])),
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1],
                        b[2] if a[2] is None else (a[2] if b[2] is None else min(a[2], b[2])),
                        b[3] if a[3] is None else (a[3] if b[3] is None else max(a[3], b[3]))),
    result=lambda a: {"n": a[0], "mean_vc": a[1] / a[0] if a[0] else None,
                      "range_vc": (a[3] - a[2]) if a[0] else None},
    add_batch=lambda a, rows: (a[0] + len(rows), a[1] + int(rows["vc"].sum()),
                               int(rows["vc"].min()) if a[2] is None else min(a[2], int(rows["vc"].min())),
                               int(rows["vc"].max()) if a[3] is None else max(a[3], int(rows["vc"].max()))),
)


def user_aggregate_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings, mean level and level range, through a mergeable
    user accumulator."""
    readings = read_readings(spark, data_dir).select("id", "vc")
    return aggregate_with(readings, ["id"], LEVEL_STATS, "id string, n long, mean_vc double, range_vc long")


def level_profile(key: tuple, start, end, rows: pd.DataFrame) -> dict:
    """User window function over the levels of a window, or of one part of it:
    readings, distinct levels, and this part's share of the median, which lies
    halfway between the two readings in the middle."""
    size, first, past = rows["size"].iloc[0], rows["rank"], rows["rank"] + rows["n"]
    halves = sum(rows["vc"][(first <= middle) & (middle < past)].sum() for middle in ((size - 1) // 2, size // 2))
    return {"id": key[0], "window_start": start, "window_end": end, "n": rows["n"].sum(),
            "median_vc": halves / 2, "distinct_vc": len(rows)}


def user_window_function(spark: SparkSession, data_dir: str, rows_per_task: int | None = None) -> DataFrame:
    """Per sensor and one-minute event-time window, a user function over all
    the window's readings (count, median level, distinct levels). Readings of a
    window arrive as its levels with their ranks, and no task takes more than
    about ``rows_per_task`` readings of one window."""
    readings = read_readings(spark, data_dir).select("id", "vc", F.window(F.timestamp_seconds("ts"), "1 minute")
                                                     .getField("start").alias("minute"))
    levels = ranked_values(readings, ["id", "minute"], "vc", rows_per_task)
    part = F.floor(F.col("rank") / rows_per_bucket_of(readings, rows_per_task))
    parts = window_apply(levels, ["id"], "minute", "1 minute", level_profile,
                         "id string, window_start timestamp, window_end timestamp, n long, "
                         "median_vc double, distinct_vc long", part)
    return parts.groupBy("id", "window_start", "window_end").agg(
        *(F.sum(c).alias(c) for c in ("n", "median_vc", "distinct_vc")))


# User process: high water begins with a level above FLOOD and ends with the
# first one below CALM. The state is the open episode, (since, highest level,
# readings), or None. Time None stands for an episode that began earlier.
FLOOD, CALM = 80, 60
EPISODE = "id string, since long, until long, highest int, n long"


def watch_level(key: tuple, state: tuple | None, rows: pd.DataFrame) -> tuple[tuple | None, pd.DataFrame]:
    """Episodes that end within ``rows``, and the one that is open then."""
    ended = []
    for t, vc in zip(rows["t"].tolist(), rows["vc"].tolist()):
        if state is None:
            state = (t, vc, 1) if vc > FLOOD else None
        elif vc < CALM:
            ended.append((key[0], state[0], t, *state[1:]))
            state = None
        else:
            state = state[0], max(state[1], vc), state[2] + 1
    return state, pd.DataFrame(ended, columns=["id", "since", "until", "highest", "n"])


def level_effect(rows: pd.DataFrame) -> tuple:
    """The states after ``rows`` if the water was calm or high before."""
    return tuple(watch_level(("",), state, rows)[0] for state in (None, (None, 0, 0)))


def after_effect(effect: tuple, state: tuple | None) -> tuple | None:
    """The state after rows of that effect."""
    calm, high = effect
    if state is None:
        return calm
    if high is None or high[0] is not None:
        return high
    return state[0], max(state[1], high[1]), state[2] + high[2]


def still_high(key: tuple, state: tuple | None) -> pd.DataFrame | None:
    return None if state is None else pd.DataFrame(
        {"id": [key[0]], "since": [state[0]], "until": pd.array([None], "Int64"), "highest": [state[1]], "n": [state[2]]})


HIGH_WATER = KeyedProcess(start=lambda: None, walk=watch_level, effect=level_effect, apply=after_effect,
                          combine=lambda a, b: tuple(after_effect(b, state) for state in a), finish=still_high)


def user_keyed_function(spark: SparkSession, data_dir: str, rows_per_task: int | None = None) -> DataFrame:
    """High-water episodes of each sensor in order of arrival, by a user
    function with its own state: when each began and ended (null if it still
    lasts), its highest level and number of readings."""
    readings = read_readings(spark, data_dir).select("seq", "id", F.unix_micros("arrived").alias("t"), "vc")
    found = process_by_key(readings, ["id"], "seq", HIGH_WATER, EPISODE, rows_per_task)
    return found.select("id", F.timestamp_micros("since").alias("since"), F.timestamp_micros("until").alias("until"),
                        "highest", "n")
