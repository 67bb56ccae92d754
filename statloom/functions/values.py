"""Value-text cleaning as native column expressions.

Published value columns mix numbers with thousands separators, trailing quality flags such as
``31.4 u``, and placeholder tokens for missing data. These expressions stay inside Spark's code
generation, so a whole column is standardised without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder texts that publishers use for "no value".
MISSING_TOKENS = [":", "(X)", "**", "N", "-", "..."]

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A number followed by optional spaces and a run of letters (the flag).
ANNOTATED_PATTERN = r"^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*([A-Za-z]+)$"
# A trailing run of whitespace then letters: a quality flag after the value.
TRAILING_FLAG_PATTERN = r"\s+[A-Za-z]+$"


def blank_to_null(col: Column) -> Column:
    """Trim a text column and turn the empty string into null."""
    t = F.trim(col)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def is_missing_token(trimmed: Column) -> Column:
    """True when an already trimmed text is null, empty or a missing-value placeholder."""
    return trimmed.isNull() | (trimmed == "") | trimmed.isin(MISSING_TOKENS)


def to_number(text: Column) -> Column:
    """Read a strict decimal number; any other text gives null."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_value_text(raw: Column) -> Column:
    """Parse a raw value text into ``struct<value double, reason string>``.

    The text is trimmed; null, empty and placeholder texts give reason ``missing``. Otherwise a
    trailing flag (spaces then letters) is dropped, thousands commas are removed and the rest must be a
    decimal number; if not, the reason is ``unparseable``. Readable values have a null reason.
    """
    trimmed = F.trim(raw)
    stripped = F.regexp_replace(F.regexp_replace(trimmed, TRAILING_FLAG_PATTERN, ""), ",", "")
    number = to_number(stripped)
    reason = (
        F.when(is_missing_token(trimmed), F.lit("missing"))
        .when(number.isNull(), F.lit("unparseable"))
        .otherwise(F.lit(None).cast("string"))
    )
    value = F.when(reason.isNull(), number)
    return F.struct(value.alias("value"), reason.alias("reason"))


def split_annotated(text: Column) -> Column:
    """Split ``31.4 u`` into ``struct<number double, flag string>``.

    A bare number gives a null flag; anything that is not a number with an optional letter flag
    gives nulls for both parts.
    """
    t = F.trim(text)
    bare = t.rlike(NUMBER_PATTERN)
    flagged = t.rlike(ANNOTATED_PATTERN)
    number = (
        F.when(bare, t.try_cast("double"))
        .when(flagged, F.regexp_extract(t, ANNOTATED_PATTERN, 1).try_cast("double"))
    )
    flag = F.when(~bare & flagged, F.regexp_extract(t, ANNOTATED_PATTERN, 2))
    return F.struct(number.alias("number"), flag.alias("flag"))
