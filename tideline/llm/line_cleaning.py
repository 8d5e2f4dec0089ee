"""Line-first cleaning: judge every line, drop the ones that fail, then reject
documents that lose too much of their text.

Everything here is a Spark SQL expression over one row, so nothing is
shuffled and no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD_SIGN = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
#: Phrases of legal notices, navigation and scripts; none is part of a text.
BOILERPLATE = (
    r"(?i)\b(cookie policy|privacy policy|terms of (use|service)|all rights reserved|enable javascript|"
    r"licensed under|creative commons|general public license|apache license|subscribe to our|sign up for|log ?in to|"
    r"click here|read more|share (this|on)|skip to content|lorem ipsum)\b|copyright \(c\)|©"
)
#: A line of at least this many words stands without a closing mark.
LONG_LINE_WORDS = 10
#: Documents that lose a larger share of their characters are rejected.
MOST_LOST = 0.5
WINDOW = 8


def line_fails(line: Column) -> Column:
    """True for lines that are boilerplate, navigation, or short without any
    closing mark (headings, menu entries, labels)."""
    bars = F.regexp_count(line, F.lit("[|<>»›]"))
    n_words = F.size(F.split(F.trim(line), " +"))
    closed = line.rlike(r"[.!?…。！？:;][\"'”’»)\]#*$%&|<>]*\s*$")
    return (line.rlike(BOILERPLATE)
            | ((bars >= 3) & (bars * 4 >= n_words))
            | (~closed & (n_words < LONG_LINE_WORDS)))


def _word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, ""))


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"{SPACE}+"), "")


def _repeated_words(hashes: Column) -> Column:
    """Words inside ``WINDOW``-word windows that occur twice or more."""
    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                          lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
    return F.when(F.size(hashes) > WINDOW, windows).otherwise(F.array().cast("array<bigint>"))


def measure_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the text's counts and what is left of it after line cleaning.

    Added columns: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word, equal to an earlier
    one), ``n_repeat_words`` (words in 8-word windows that occur at least
    twice in the text), ``clean_text`` and ``lost`` (share of word characters
    in failed lines). Null and empty texts count 0 everywhere, have an empty
    ``clean_text`` and lose nothing. Existing columns of these names are
    replaced. Repeated rows are measured once each.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    kept = [c for c in docs.columns if c not in
            {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "lost"}]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], body.alias("_body"))
    rows = rows.select("*", _split_words(F.col("_body")).alias("_spelled"),
                       F.filter(F.split("_body", "\n", -1), lambda x: x.rlike(WORD_SIGN)).alias("_lines"))
    rows = rows.select("*", F.transform("_spelled", lambda w: F.xxhash64(w)).alias("_words"),
                       _word_chars(F.col("_spelled")).alias("_chars")).drop("_spelled")
    rows = rows.select("*", _repeated_words(F.col("_words")).alias("_windows"),
                       F.filter("_lines", lambda x: ~line_fails(x)).alias("_good"))
    # Windows that are all different need no search for the repeated ones.
    again = F.size("_windows") > F.size(F.array_distinct("_windows"))
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("_placed", F.when(again, placed))
    repeated = F.filter("_placed", lambda x, k: (x["h"] == F.get("_placed", k - 1)["h"])
                        | (x["h"] == F.get("_placed", k + 1)["h"]).eqNullSafe(F.lit(True)))
    rows = rows.withColumn("_starts", F.array_sort(F.transform(repeated, lambda x: x["i"])))
    covered = F.aggregate(F.transform("_starts", lambda s, k: F.least(
        F.coalesce(F.get("_starts", k + 1) - s, F.lit(WINDOW)), F.lit(WINDOW))), F.lit(0), lambda a, b: a + b)
    chars = F.col("_chars")
    clean = F.array_join("_good", "\n")
    # Where no line fails there is nothing to measure.
    lost = F.when(F.size("_good") < F.size("_lines"), 1 - _word_chars(_split_words(clean)) / chars).otherwise(0.0)
    return rows.select(
        *[F.col(f"`{c}`") for c in kept],
        F.size("_words").cast("long").alias("n_words"),
        chars.cast("long").alias("word_chars"),
        F.regexp_count("_body", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        clean.alias("clean_text"),
        lost.alias("lost"),
    )


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``measure_lines`` with ``base_failed`` (fewer than 20 words, or over
    30 % of the words in repeated windows) and ``kept`` (neither that nor more
    than ``MOST_LOST`` of the text in failed lines)."""
    rows = measure_lines(docs, text)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("lost") <= MOST_LOST))
