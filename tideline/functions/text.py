"""Text expressions: exact single-space tokenizing and record rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(line: Column | str) -> Column:
    """Split a line at every single space, as Java's ``String.split(" ")``.

    Leading and inner empty pieces are kept, trailing empty pieces are
    dropped, an empty line gives one empty token and a line of only spaces
    gives none. Tokens are verbatim: no case folding, no trimming of tabs.
    """
    line = F.col(line) if isinstance(line, str) else line
    # Only spaces are trimmed (Spark's rtrim leaves tabs alone), which drops
    # exactly the trailing empty pieces.
    body = F.rtrim(line)
    return (F.when(line == "", F.array(F.lit("")))
            .when(body == "", F.array().cast("array<string>"))
            .otherwise(F.split(body, " ", -1)))


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """All fields of a delimited line, empty ones included (``limit -1``)."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, sep, -1)


def concat_labels(*parts: Column | str, sep: str = "-") -> Column:
    """Composite label such as ``channel-behavior``; prefer separate columns
    as grouping keys, since joined labels can collide."""
    return F.concat_ws(sep, *parts)


def reading_text(id_col: str = "id", ts_col: str = "ts", vc_col: str = "vc") -> Column:
    """Record text of a water-level reading: ``WaterSensor(id=.., ts=.., vc=..)``."""
    return F.concat(F.lit("WaterSensor(id="), F.col(id_col),
                    F.lit(", ts="), F.col(ts_col).cast("string"),
                    F.lit(", vc="), F.col(vc_col).cast("string"), F.lit(")"))


def json_of(*cols: str) -> Column:
    """A JSON object holding the given columns, numbers unquoted."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))
