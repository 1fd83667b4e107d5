"""Column builders. Every function returns a native Spark ``Column`` (no Python UDFs)."""

from macrotide.functions.dates import (
    add_business_days,
    date_or_serial,
    excel_serial_date,
    format_date_or_unknown,
    iso_date_strict,
    month_end,
    parse_dates,
    quarter_end,
    utc_date,
)
from macrotide.functions.numbers import coerce_numeric, nan_to_null
from macrotide.functions.text import clean_column_name, strip_ws

__all__ = [
    "add_business_days",
    "clean_column_name",
    "coerce_numeric",
    "date_or_serial",
    "excel_serial_date",
    "format_date_or_unknown",
    "iso_date_strict",
    "month_end",
    "nan_to_null",
    "parse_dates",
    "quarter_end",
    "strip_ws",
    "utc_date",
]
