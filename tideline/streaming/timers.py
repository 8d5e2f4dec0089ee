"""Timer streams: per-sensor timers on event time, kept by Spark's
``transformWithStateInPandas`` (many timers per key, checkpointed).

Each reading registers a timer for its sensor five seconds of event time
after it; equal timers of one sensor are one timer. A timer fires once the
event-time watermark (largest event time of earlier micro-batches minus the
delay and one millisecond) reaches it. Readings pass through as ``reading`` rows and each firing
is a ``timer`` row of the same output.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tideline.operators.parse import parse_sensor_lines
from tideline.session import ship_package
from tideline.streaming.changelog import batch_writer

TIMER_OUTPUT = "kind string, id string, seq long, ts long, vc int, timer_ts long"


class EventTimeTimers(StatefulProcessor):
    """Registers a timer at ``ts + after`` seconds for every reading and emits
    one row per firing."""

    def __init__(self, after: int):
        self.after = after

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for ts in set(int(t) for t in batch["ts"]):
                self.handle.registerTimer((ts + self.after) * 1000)
            yield pd.DataFrame({"kind": "reading", "id": batch["id"], "seq": batch["seq"], "ts": batch["ts"],
                                "vc": batch["vc"], "timer_ts": None})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"kind": ["timer"], "id": [key[0]], "seq": [None], "ts": [None], "vc": [None],
                            "timer_ts": [expiredTimerInfo.getExpiryTimeInMs() // 1000]})

    def close(self) -> None:
        pass


def start_sensor_timer_stream(feed: DataFrame, out_dir: str, checkpoint: str, after: int = 5, delay: int = 3,
                              available_now: bool = True) -> StreamingQuery:
    """Readings pass through; event-time timers ``after`` seconds past each
    reading fire when the ``delay``-second watermark reaches them."""
    ship_package(feed.sparkSession)
    readings = (parse_sensor_lines(feed).select("seq", "id", "ts", "vc")
                .withColumn("event_time", F.timestamp_seconds("ts"))
                .withWatermark("event_time", f"{delay * 1000 + 1} milliseconds"))
    out = readings.groupBy("id").transformWithStateInPandas(
        EventTimeTimers(after), TIMER_OUTPUT, "append", "EventTime")
    writer = (out.writeStream.outputMode("append").foreachBatch(batch_writer(out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
