"""Message-queue source: text messages from a topic, with their offsets.

:func:`read_queue` reads through any client, such as that of a queue whose Spark
connector isn't at hand; :func:`read_queue_text` through Spark's own connector
for Kafka.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tideline.functions.text import split_words
from tideline.session import ship_package

#: Messages that one task reads at most.
TASK_MESSAGES = 100_000


class QueueClient(Protocol):
    """What the source asks of a queue. A topic's partitions have names and
    number their messages from 0."""

    def ends(self, topic: str) -> dict[str, int]:
        """The offset after the last message of each partition."""

    def fetch(self, topic: str, partition: str, first: int, last: int) -> Iterable[tuple[int, str, datetime]]:
        """(offset, value, arrival) of messages ``first`` to ``last``, end exclusive."""

    def commit(self, topic: str, group: str, ends: dict[str, int]) -> None:
        """Note how far a consumer group has come."""

    def close(self) -> None: ...


@dataclass
class Range(InputPartition):
    """Some messages of one partition."""

    partition: str
    first: int
    last: int


class QueueReader(DataSourceStreamReader):
    """Plans and reads micro-batches by offsets, which Spark keeps in the
    query's checkpoint: a restarted query takes up where it stopped."""

    def __init__(self, client: Callable[[], QueueClient], topic: str, group: str, from_start: bool):
        self.client, self.topic, self.group, self.from_start = client, topic, group, from_start

    def _ask(self, question: Callable[[QueueClient], dict[str, int] | None]) -> dict[str, int] | None:
        client = self.client()
        try:
            return question(client)
        finally:
            client.close()

    def initialOffset(self) -> dict[str, int]:
        return {} if self.from_start else self.latestOffset()

    def latestOffset(self) -> dict[str, int]:
        return self._ask(lambda client: client.ends(self.topic))

    def partitions(self, start: dict[str, int], end: dict[str, int]) -> list[Range]:
        return [Range(name, first, min(first + TASK_MESSAGES, last)) for name, last in sorted(end.items())
                for first in range(start.get(name, 0), last, TASK_MESSAGES)]

    def read(self, partition: Range) -> Iterator[tuple[str, str, int, datetime]]:
        client = self.client()
        try:
            for offset, value, arrived in client.fetch(self.topic, partition.partition, partition.first, partition.last):
                yield value, partition.partition, offset, arrived
        finally:
            client.close()

    def commit(self, end: dict[str, int]) -> None:
        self._ask(lambda client: client.commit(self.topic, self.group, end))


def read_queue(spark: SparkSession, client: Callable[[], QueueClient], topic: str, group: str,
               from_start: bool = False) -> DataFrame:
    """Stream a topic's messages (value, partition, offset, arrived), starting
    with those sent after the query's first start, or with ``from_start`` with
    the oldest ones. ``client`` makes a client, in each task anew."""
    ship_package(spark)
    kind = f"text_queue_{uuid.uuid4().hex}"

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return kind

        def schema(self) -> str:
            return "value string, partition string, offset long, arrived timestamp"

        def streamReader(self, schema: object) -> QueueReader:
            return QueueReader(client, topic, group, from_start)

    spark.dataSource.register(Source)
    return spark.readStream.format(kind).load()


def read_queue_text(spark: SparkSession, bootstrap_servers: str, topic: str, group_id: str,
                    starting_offsets: str = "latest") -> DataFrame:
    """Stream a topic's messages as strings (column ``value``), starting at
    the latest offsets, under a consumer group. Needs the spark-sql-kafka
    package on the classpath; progress is kept in the query checkpoint."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .option("kafka.group.id", group_id)
           .load())
    return raw.select(F.col("value").cast("string").alias("value"), F.col("timestamp").alias("arrived"),
                      F.col("offset").alias("seq"))


def queue_word_counts(messages: DataFrame) -> DataFrame:
    """Running word counts over queue messages (update mode on a stream)."""
    return (messages.select(F.explode(split_words(F.col("value"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
