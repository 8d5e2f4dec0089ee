"""Batch readers for the landed log tables (one Parquet dataset per log)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.schemas import LOG_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed log with its declared schema (no inference).

    The explicit schema lets Catalyst prune columns and push filters into the
    Parquet scan; nothing is read that a query does not use.
    """
    return spark.read.schema(LOG_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, data_dir: str, name: str = "text_lines") -> DataFrame:
    """Read a raw line log (``seq``, ``arrived``, ``line``) as one string column."""
    return read_log(spark, data_dir, name)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of plain text files (column ``value``)."""
    return spark.read.text(path)
