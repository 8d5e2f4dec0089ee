"""Strict number parsing: plain base-10 integers only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by digits; no spaces or line breaks, no decimal
# point, no exponent.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"


def strict_long(text: Column) -> Column:
    """``BIGINT`` of a plain integer text, or null when it is not one or does
    not fit."""
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """``INT`` of a plain integer text, or null when it is not one or does not
    fit."""
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("int"))
