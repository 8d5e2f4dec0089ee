"""Typed parsing of raw delimited lines, with quarantine of bad lines.

Parsing is a narrow projection (no shuffle): each line is split once, every
field is validated with built-in expressions, and each row is tagged with the
reason it is invalid, if any. One schema-driven parser serves every record
type (sensor readings, behaviour, clicks, orders, receipts). Valid rows and quarantined rows are two filters
of the same tagged projection, so together they always give back the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.numbers import strict_int, strict_long
from tideline.functions.text import split_fields

REASON = "reason"


def tag_delimited(lines: DataFrame, fields: list[tuple[str, str]], line_col: str = "line",
                  sep: str = ",", required: tuple[str, ...] = (),
                  keep: tuple[str, ...] = ("seq", "arrived")) -> DataFrame:
    """Parse delimited lines into typed fields by position, strictly.

    ``fields`` lists ``(name, type)`` pairs, type ``string``, ``bigint`` or
    ``int``. Integer fields must be plain base-10 integers that fit their
    type; string fields named in ``required`` must be non-empty; extra
    trailing fields are ignored. Output: the ``keep`` columns, the raw line,
    the typed fields and ``reason`` (null when the line is valid).
    """
    parts = split_fields(F.col(line_col), sep)
    raw = lines.select(*keep, F.col(line_col).alias("line"), F.size(parts).alias("_n"),
                       *[F.get(parts, i).alias(f"_f{i}") for i in range(len(fields))])
    typed, reason = [], F.when(F.col("_n") < len(fields), F.lit("too_few_fields"))
    for i, (name, kind) in enumerate(fields):
        text = F.col(f"_f{i}")
        if kind == "bigint":
            value = strict_long(text)
        elif kind == "int":
            value = strict_int(text)
        else:
            value = text
        typed.append(value.alias(name))
    out = raw.select(*keep, "line", "_n", *typed)
    for name, kind in fields:
        if kind == "string" and name in required:
            reason = reason.when(F.col(name) == "", F.lit(f"empty_{name}"))
        elif kind != "string":
            reason = reason.when(F.col(name).isNull(), F.lit(f"bad_{name}"))
    return out.select(*keep, "line", *[name for name, _ in fields], reason.alias(REASON))


# Positional fields of a water-level sensor line.
SENSOR_FIELDS = [("id", "string"), ("ts", "bigint"), ("vc", "int")]


def tag_sensor_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``id,ts,vc`` lines strictly and tag each with a rejection reason.

    A line is valid when it has at least three comma fields, a non-empty id,
    and ts / vc that are plain base-10 integers fitting BIGINT / INT. Fields
    after the third are ignored. The id is kept verbatim (case-sensitive).
    Output: the input's ``seq`` and ``arrived``, the raw line, ``id``, ``ts``,
    ``vc`` and ``reason`` (null for a valid line).
    """
    return tag_delimited(lines, SENSOR_FIELDS, line_col, required=("id",))


def valid_readings(tagged: DataFrame) -> DataFrame:
    """Typed readings of the valid lines: seq, arrived, id, ts, vc."""
    return tagged.filter(F.col(REASON).isNull()).select("seq", "arrived", "id", "ts", "vc")


def quarantined(tagged: DataFrame) -> DataFrame:
    """Invalid lines with their seq, raw text and reason."""
    return tagged.filter(F.col(REASON).isNotNull()).select("seq", "line", REASON)


def parse_sensor_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid typed readings of a raw sensor line table."""
    return valid_readings(tag_sensor_lines(lines, line_col))


# Positional fields of the other comma-separated record types.
BEHAVIOR_FIELDS = [("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"),
                   ("behavior", "string"), ("ts", "bigint")]
AD_CLICK_FIELDS = [("user_id", "bigint"), ("ad_id", "bigint"), ("province", "string"),
                   ("city", "string"), ("ts", "bigint")]
ORDER_FIELDS = [("order_id", "bigint"), ("event_type", "string"), ("tx_id", "string"), ("event_time", "bigint")]
RECEIPT_FIELDS = [("tx_id", "string"), ("pay_channel", "string"), ("event_time", "bigint")]
