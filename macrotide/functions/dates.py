"""Date repair as native Column expressions.

All parsing is regex-guarded and validated before ``make_date`` runs, so impossible dates such
as 2023-02-30 become NULL per row instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from macrotide.functions.text import strip_ws

# Spreadsheet day zero (1900 date system, with the 1900 leap-year quirk absorbed).
EXCEL_ORIGIN = "1899-12-30"

# Closed list of accepted observation-date layouts, tried in this order: year-month-day with '-',
# year/month/day with '/', month/day/year, day/month/year, then year-month-day hour:minute:second.
_YMD_DASH = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
_YMD_SLASH = r"^(\d{4})/(\d{1,2})/(\d{1,2})$"
_XY_SLASH = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_YMD_HMS = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"
_PLAIN_DECIMAL = r"^\d+(\.\d*)?$"
# Largest serial that is still a date in year 9999.
_MAX_SERIAL = 2958465


def _grp(t: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(t, pattern, idx).try_cast("int")


def valid_ymd(y: Column, m: Column, d: Column) -> Column:
    """make_date(y, m, d) when it names a real calendar date, else NULL."""
    month_ok = y.between(1, 9999) & m.between(1, 12)
    last = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(month_ok, F.when(d.between(F.lit(1), last), F.make_date(y, m, d)))


def _from_pattern(t: Column, pattern: str, yi: int, mi: int, di: int) -> Column:
    return F.when(
        t.rlike(pattern),
        valid_ymd(_grp(t, pattern, yi), _grp(t, pattern, mi), _grp(t, pattern, di)),
    )


def parse_dates(c: Column) -> Column:
    """Text to DATE using the closed format list; NULL when no format names a real date.

    Each format is guarded by an anchored pattern (four-digit years, one- or two-digit fields)
    and parsed strictly, so impossible dates such as 2023-02-30 give NULL.
    """
    def parse(t: Column) -> Column:
        return F.coalesce(
            F.when(t.rlike(_YMD_DASH), F.try_to_date(t, "y-M-d")),
            F.when(t.rlike(_YMD_SLASH), F.try_to_date(t, "y/M/d")),
            F.when(t.rlike(_XY_SLASH), F.try_to_date(t, "M/d/y")),
            F.when(t.rlike(_XY_SLASH), F.try_to_date(t, "d/M/y")),
            F.when(t.rlike(_YMD_HMS), F.to_date(F.try_to_timestamp(t, F.lit("y-M-d H:m:s")))),
        )

    # the trimmed text is computed once and bound for every format test
    return F.try_element_at(F.transform(F.array(strip_ws(c.cast("string"))), parse), F.lit(1))


def iso_date_strict(c: Column) -> Column:
    """DATE only for text that is exactly yyyy-MM-dd naming a real date (catalog start dates)."""
    pattern = r"^(\d{4})-(\d{2})-(\d{2})$"
    return _from_pattern(c.cast("string"), pattern, 1, 2, 3)


def excel_serial_date(n: Column) -> Column:
    """Spreadsheet serial number to DATE: day offset from 1899-12-30, fraction floored."""
    days = F.floor(n.cast("double"))
    return F.when(
        days.between(0, _MAX_SERIAL),
        F.date_add(F.lit(EXCEL_ORIGIN).cast("date"), days.cast("int")),
    )


def date_or_serial(c: Column) -> Column:
    """Per value: a plain decimal number is a serial date, anything else is parsed as text."""
    t = strip_ws(c.cast("string"))
    return F.when(t.rlike(_PLAIN_DECIMAL), excel_serial_date(t)).otherwise(parse_dates(t))


def month_end(year: Column, month: Column) -> Column:
    """Last day of the given month; NULL for an invalid month."""
    return F.when(month.between(1, 12), F.last_day(F.make_date(year, month, F.lit(1))))


def year_month_end(c: Column) -> Column:
    """'yyyy-MM' text naming a real month to that month's last day."""
    pattern = r"^(\d{4})-(\d{2})$"
    t = strip_ws(c.cast("string"))
    return F.when(t.rlike(pattern), month_end(_grp(t, pattern, 1), _grp(t, pattern, 2)))


def quarter_end(year: Column, quarter: Column) -> Column:
    return F.last_day(F.make_date(year, quarter * 3, F.lit(1)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def add_business_days(d: Column, n: int) -> Column:
    """Add ``n >= 0`` weekdays (no holidays). A weekend start first rolls forward to Monday."""
    if n < 0:
        raise ValueError("n must be >= 0")
    wd = F.weekday(d)  # 0 = Monday ... 6 = Sunday
    start = F.when(wd >= 5, F.date_add(d, (F.lit(7) - wd).cast("int"))).otherwise(d)
    sw = F.weekday(start)
    shift = F.lit(n) + F.lit(2) * F.floor((sw + F.lit(n)) / F.lit(5))
    return F.date_add(start, shift.cast("int"))


def format_date_or_unknown(d: Column, fmt: str = "yyyy-MM-dd") -> Column:
    return F.coalesce(F.date_format(d, fmt), F.lit("Unknown"))


# -- the same rules as DuckDB SQL expressions, for reference queries ------------------------------

def strip_ws_sql(x: str) -> str:
    return rf"regexp_replace(CAST({x} AS VARCHAR), '^\s+|\s+$', '', 'g')"


def parse_dates_sql(x: str) -> str:
    """DuckDB expression reading text ``x`` exactly as ``parse_dates`` does."""
    t = strip_ws_sql(x)
    return (
        "coalesce("
        rf"CASE WHEN regexp_matches({t}, '^\d{{4}}-\d{{1,2}}-\d{{1,2}}$') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END, "
        rf"CASE WHEN regexp_matches({t}, '^\d{{4}}/\d{{1,2}}/\d{{1,2}}$') THEN CAST(try_strptime({t}, '%Y/%m/%d') AS DATE) END, "
        rf"CASE WHEN regexp_matches({t}, '^\d{{1,2}}/\d{{1,2}}/\d{{4}}$') THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END, "
        rf"CASE WHEN regexp_matches({t}, '^\d{{1,2}}/\d{{1,2}}/\d{{4}}$') THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END, "
        rf"CASE WHEN regexp_matches({t}, '^\d{{4}}-\d{{1,2}}-\d{{1,2}} \d{{1,2}}:\d{{1,2}}:\d{{1,2}}$') "
        rf"THEN CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS DATE) END)"
    )


def date_or_serial_sql(x: str) -> str:
    t = strip_ws_sql(x)
    return (
        rf"CASE WHEN regexp_matches({t}, '^\d+(\.\d*)?$') THEN "
        rf"CASE WHEN floor(CAST({t} AS DOUBLE)) <= {_MAX_SERIAL} "
        rf"THEN CAST(DATE '{EXCEL_ORIGIN}' + CAST(floor(CAST({t} AS DOUBLE)) AS INTEGER) AS DATE) END "
        rf"ELSE {parse_dates_sql(x)} END"
    )


def iso_date_strict_sql(x: str) -> str:
    return (rf"CASE WHEN regexp_matches({x}, '^\d{{4}}-\d{{2}}-\d{{2}}$') "
            rf"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")
