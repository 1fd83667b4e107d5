"""Numeric coercion of landed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from macrotide.functions.text import strip_ws

# An optional sign, digits with an optional point and fraction (or a point and digits), and an
# optional exponent. Anything else (thousands separators, '%', 'NaN', type suffixes) is unreadable.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def coerce_numeric(c: Column) -> Column:
    """Text to DOUBLE, NULL when the trimmed text is not a plain decimal number."""
    t = strip_ws(c.cast("string"))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def nan_to_null(c: Column) -> Column:
    """Floating NaN becomes NULL; other values pass through."""
    return F.when(~F.isnan(c), c)


def coerce_numeric_sql(x: str) -> str:
    """DuckDB expression reading text ``x`` exactly as ``coerce_numeric`` does."""
    t = rf"regexp_replace(CAST({x} AS VARCHAR), '^\s+|\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({t}, '{NUMBER_PATTERN}') THEN CAST({t} AS DOUBLE) END"
