"""Word-count jobs over free-text lines.

Lines are cut at every single space (see
:func:`tideline.functions.text.split_words`); tokens keep their line's
``seq`` and arrival time. Final counts use a partial + final aggregate, so a
very frequent word is combined map-side before the shuffle. Running counts
and sessions use the bucketed running operator, so a hot word never lands in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.text import split_words
from tideline.operators.running import RunAgg, running, running_by_seq, seq_buckets
from tideline.operators.sessions import SESSION, assign_sessions
from tideline.sources.tables import read_lines


def tokenize(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (1-based) and ``word``."""
    return (lines.select(*keep, F.posexplode(split_words(F.col(line_col))).alias("_p", "word"))
            .select(*keep, (F.col("_p") + 1).cast("int").alias("pos"), "word"))


def word_counts(tokens: DataFrame) -> DataFrame:
    """Final count per word."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def running_word_counts(tokens: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """For each token in (seq, pos) order, occurrences of its word so far."""
    return running_by_seq(tokens, ["word"], [RunAgg("n", "sum", F.lit(1).cast("long"))],
                          tiebreak=[F.col("pos")], rows_per_bucket=rows_per_bucket)


def windowed_word_counts(tokens: DataFrame, size: str, slide: str | None = None,
                         time_col: str = "arrived") -> DataFrame:
    """Tokens per word and epoch-aligned time window (tumbling or sliding)."""
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (tokens.groupBy("word", w.alias("w")).agg(F.count(F.lit(1)).alias("n"))
            .select("word", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "n"))


def word_sessions(tokens: DataFrame, gap_seconds: int,
                  rows_per_bucket: int | None = None) -> DataFrame:
    """Per word, sessions of arrival time closing after ``gap_seconds`` without
    that word. Intervals ``[t, t + gap)`` that overlap or touch merge."""
    gap_us = gap_seconds * 1_000_000
    timed = tokens.select("word", "seq", "pos", F.unix_micros("arrived").alias("_t"),
                          (F.unix_micros("arrived") + F.lit(gap_us)).alias("_end"))
    sessions = assign_sessions(timed, ["word"], "_t", "_end", tiebreak=[F.col("seq"), F.col("pos")],
                               rows_per_bucket=rows_per_bucket)
    return (sessions.groupBy("word", SESSION)
            .agg(F.min("_t").alias("_s"), F.max("_end").alias("_e"), F.count(F.lit(1)).alias("n"))
            .select("word", F.timestamp_micros("_s").alias("session_start"),
                    F.timestamp_micros("_e").alias("session_end"), "n"))


def cumulative_window_counts(counts: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``n_total``: the running sum of ``n`` over rows ordered by
    ``(window_end, word)`` across all windows and words."""
    lead = F.unix_micros("window_end")
    bucket, nb = seq_buckets(counts, lead, rows_per_bucket)
    return running(counts, [], [lead, F.col("word")],
                   [RunAgg("n_total", "sum", F.col("n"))], bucket, nb)


# --- jobs -----------------------------------------------------------------

def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every text line with their 1-based positions."""
    return tokenize(read_lines(spark, data_dir))


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of every word in the text lines."""
    return word_counts(tokenize(read_lines(spark, data_dir).select("seq", "line")))


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of each word, one row per token in (seq, pos) order."""
    return running_word_counts(tokenize(read_lines(spark, data_dir)))


def word_window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per 5-second tumbling window of arrival time."""
    return windowed_word_counts(tokenize(read_lines(spark, data_dir), keep=("seq", "arrived")), "5 seconds")


def word_window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per 6-second window of arrival time sliding every 3 seconds."""
    return windowed_word_counts(tokenize(read_lines(spark, data_dir), keep=("seq", "arrived")),
                                "6 seconds", "3 seconds")


def word_window_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per arrival-time session closing after 5 s without the word."""
    return word_sessions(tokenize(read_lines(spark, data_dir), keep=("seq", "arrived")), 5)


def word_window_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-second window counts with a running total across windows and words."""
    counts = windowed_word_counts(tokenize(read_lines(spark, data_dir), keep=("seq", "arrived")), "5 seconds")
    return cumulative_window_counts(counts)


def line_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical whole lines per 5-second tumbling window of arrival time."""
    lines = read_lines(spark, data_dir)
    return (lines.groupBy("line", F.window("arrived", "5 seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("line", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))
