"""Streaming readers for landing folders.

A landing folder receives Parquet files of one log as they arrive. Reading it
with ``readStream`` turns each new file into input of the next micro-batch;
the query's checkpoint records which files were consumed, so a restarted
query neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.schemas import LOG_SCHEMAS


def read_log_stream(spark: SparkSession, folder: str, name: str, only_named_file: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed files of the log ``name`` from ``folder``.

    By default every Parquet file in ``folder`` belongs to the log. With
    ``only_named_file`` the folder holds several logs side by side and only
    ``<name>.parquet`` is read, a single file or a folder of part files.
    """
    reader = spark.readStream.schema(LOG_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder}/{name}.parquet*" if only_named_file else folder)


def read_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream plain text files line by line (column ``value``); the bounded
    form runs with ``trigger(availableNow=True)`` and then ends."""
    return spark.readStream.text(folder)


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket (column ``value``), for interactive trials
    only: the socket source keeps no offsets and cannot recover."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
