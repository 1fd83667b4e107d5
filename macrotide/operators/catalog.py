"""Operators over the series catalog: routing, default starts, validation and date spines.

The catalog is a dimension: it is small next to the landed observations, but it grows with them,
so joins against it use ``bounded_broadcast`` rather than an unconditional broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.dates import iso_date_strict, parse_dates
from macrotide.functions.dates import parse_dates_sql as _pd_sql

CATALOG_COLUMNS = [
    "symbol",
    "source",
    "description",
    "label_y",
    "float_expense_ratio",
    "date_series_start",
    "date_series_end",
]

# Publisher codes whose catalog rows describe report workbooks or pages, never per-symbol pulls.
REPORT_PUBLISHERS = ["bkr", "finra", "silverblatt", "occ", "usda"]
# Collectors that extract series symbol by symbol.
SYMBOL_COLLECTORS = ["fred", "eia", "yahoo"]
# Default first date per source (lower-cased); any other source, null included, gets the fallback.
DEFAULT_START_BY_SOURCE = {
    "yahoo": "1990-01-01",
    "finra": "2010-01-01",
    "baker": "2000-01-01",
    "sp500": "2000-01-01",
    "usda": "2000-01-01",
}
FALLBACK_START = "1900-01-01"
# First report month of the clearing-volume history.
CLEARING_HISTORY_START = "2008-01-01"


def norm_source(c: Column) -> Column:
    """Publisher code as compared by the collectors: trimmed and lower-cased."""
    return F.lower(F.trim(c))


def filter_source(cat: DataFrame, source: str) -> DataFrame:
    """Rows whose source, lower-cased (not trimmed), equals ``source`` lower-cased."""
    return cat.where(F.lower(F.col("source")) == source.lower())


def route_sources(cat: DataFrame, allowed: Iterable[str] | None = None) -> DataFrame:
    """Drop report-publisher rows (null sources survive) and name each row's collector."""
    low = F.lower(F.col("source"))
    allowed_l = [a.lower() for a in (allowed or [])]
    kept = cat.where(low.isNull() | ~low.isin(REPORT_PUBLISHERS))
    collector_ok = low.isin(SYMBOL_COLLECTORS)
    if allowed_l:
        collector_ok = collector_ok & low.isin(allowed_l)
    return kept.select(
        "symbol", "source", "date_series_start",
        F.when(collector_ok, low).alias("collector"),
    )


def default_start_for(source: Column) -> Column:
    key = norm_source(source)
    expr = F.lit(FALLBACK_START)
    for src, start in DEFAULT_START_BY_SOURCE.items():
        expr = F.when(key == src, F.lit(start)).otherwise(expr)
    return expr


def default_start_dates(cat: DataFrame) -> DataFrame:
    """Fill a null or empty ``date_series_start`` with the row's source default."""
    start = F.col("date_series_start")
    filled = F.when(start.isNull() | (start == ""), default_start_for(F.col("source"))).otherwise(start)
    return cat.select("symbol", "source", filled.alias("date_series_start"))


def prepare_catalog(cat: DataFrame, source: str, default_start: str) -> DataFrame:
    """One publisher's rows ready for extraction.

    Filter by source, fill null or empty starts with ``default_start``, drop null symbols. Then,
    only if every remaining start parses, rewrite starts as yyyy-MM-dd; otherwise keep them all
    as they are. The all-or-nothing decision is a window over the whole (small) selection.
    """
    if not {"symbol", "source", "date_series_start"}.issubset(set(cat.columns)):
        return cat.limit(0)
    start = F.col("date_series_start")
    rows = (
        filter_source(cat, source)
        .withColumn("date_series_start",
                    F.when(start.isNull() | (start == ""), F.lit(default_start)).otherwise(start))
        .where(F.col("symbol").isNotNull())
    )
    parsed = parse_dates(F.col("date_series_start"))
    # One global flag, a single bounded value fetched by a small aggregate job.
    all_ok = rows.agg(F.coalesce(F.bool_and(parsed.isNotNull()), F.lit(True))).first()[0]
    if all_ok:
        rows = rows.withColumn("date_series_start", F.date_format(parsed, "yyyy-MM-dd"))
    return rows.select(*cat.columns)


def requested_by(cat: DataFrame, sources: list[str]) -> DataFrame:
    """Distinct (source, symbol) pairs the listed collectors request, with the earliest valid
    start date of each.

    A start is valid only as exact yyyy-MM-dd text naming a real date; other rows are skipped.
    One aggregate covers every listed collector.
    """
    start = iso_date_strict(F.col("date_series_start"))
    src = norm_source(F.col("source"))
    return (
        cat.where(src.isin(sources) & F.col("symbol").isNotNull())
        .select(src.alias("source"), "symbol", start.alias("start"))
        .where(F.col("start").isNotNull())
        .groupBy("source", "symbol")
        .agg(F.min("start").alias("start"))
    )


def requested_symbols(cat: DataFrame, source: str) -> DataFrame:
    """Distinct symbols one collector requests, with their earliest valid start date."""
    return requested_by(cat, [source]).drop("source")


def validate_date_ranges(cat: DataFrame, strict: bool = False) -> DataFrame:
    """Flag rows whose parsed start falls after the parsed end (null when either is unknown)."""
    start = parse_dates(F.col("date_series_start"))
    end = parse_dates(F.col("date_series_end"))
    out = cat.select("symbol", "source", start.alias("start"), end.alias("end"))
    out = out.withColumn("valid", F.col("start") <= F.col("end"))
    if strict:
        out = out.withColumn(
            "valid",
            F.when(F.col("valid") == F.lit(False),
                   F.raise_error(F.concat(F.lit("start after end for symbol "),
                                          F.coalesce(F.col("symbol"), F.lit("<null>")))))
            .otherwise(F.col("valid")).cast("boolean"),
        )
    return out


SPINE_FREQUENCIES = ("D", "B", "W", "M", "MS", "Q", "Y")


def spine_dates(start: Column, end: Column, freq: str) -> Column:
    """Array of dates ``start <= d <= end`` at the given frequency (empty when reversed).

    D every day, B weekdays, W Sundays, M month ends, MS month starts, Q quarter ends,
    Y 31 December.
    """
    if freq not in SPINE_FREQUENCIES:
        raise ValueError(f"unknown frequency {freq!r}; use one of {SPINE_FREQUENCIES}")
    ok = start.isNotNull() & end.isNotNull() & (start <= end)
    empty = F.array().cast("array<date>")
    if freq in ("D", "B"):
        days = F.sequence(start, end, F.expr("INTERVAL 1 DAY"))
        if freq == "B":
            days = F.filter(days, lambda d: F.weekday(d) < 5)
        return F.when(ok, days).otherwise(empty)
    if freq == "W":
        first_sunday = F.date_add(start, ((F.lit(6) - F.weekday(start)) % 7).cast("int"))
        seq = F.when(first_sunday <= end,
                     F.sequence(first_sunday, end, F.expr("INTERVAL 7 DAY"))).otherwise(empty)
        return F.when(ok, seq).otherwise(empty)
    months = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))
    if freq == "MS":
        picked = F.filter(months, lambda m: (m >= start) & (m <= end))
    else:
        ends = F.transform(months, lambda m: F.last_day(m))
        if freq == "Q":
            ends = F.filter(ends, lambda d: F.month(d) % 3 == 0)
        elif freq == "Y":
            ends = F.filter(ends, lambda d: F.month(d) == 12)
        picked = F.filter(ends, lambda d: (d >= start) & (d <= end))
    return F.when(ok, picked).otherwise(empty)


def date_spine(cat: DataFrame, freq: str = "M") -> DataFrame:
    """Explode each catalog row's parsed start-to-end range into dates at ``freq``."""
    start = parse_dates(F.col("date_series_start"))
    end = parse_dates(F.col("date_series_end"))
    return cat.select(
        "symbol", "source", F.explode(spine_dates(start, end, freq)).alias("date")
    )


def month_spine(cat: DataFrame, as_of: str = "2026-12-31") -> DataFrame:
    """Every report month a clearing-volume catalog row touches, never past ``as_of``."""
    as_of_d = F.lit(as_of).cast("date")
    start = F.coalesce(parse_dates(F.col("date_series_start")), F.lit(CLEARING_HISTORY_START).cast("date"))
    end = F.coalesce(parse_dates(F.col("date_series_end")), as_of_d)
    first = F.trunc(start, "month")
    last = F.trunc(F.least(end, as_of_d), "month")
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))) \
        .otherwise(F.array().cast("array<date>"))
    return (
        cat.where(norm_source(F.col("source")) == "occ")
        .select("symbol", F.explode(months).alias("m"))
        .select("symbol", F.year("m").alias("year"), F.month("m").alias("month"))
    )


def format_dates(cat: DataFrame) -> DataFrame:
    """Display text of each row's date range: 'yyyy-MM-dd to yyyy-MM-dd', 'Unknown' when unread."""
    start = parse_dates(F.col("date_series_start"))
    end = parse_dates(F.col("date_series_end"))
    start_text = F.coalesce(F.date_format(start, "yyyy-MM-dd"), F.lit("Unknown"))
    end_text = F.coalesce(F.date_format(end, "yyyy-MM-dd"), F.lit("Unknown"))
    return cat.select(
        "symbol",
        start_text.alias("start_text"),
        end_text.alias("end_text"),
        F.concat(start_text, F.lit(" to "), end_text).alias("range_text"),
        F.date_format(start, "yyyyMMdd").alias("compact_start"),
    )


def catalog_stats(cat: DataFrame) -> DataFrame:
    """Rows per exact source value, with the grand total (null sources counted in the total)."""
    per = cat.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    # The grand total is one number; the per-source table has one row per distinct code.
    total = cat.count()
    return per.where(F.col("source").isNotNull()).select(
        "source", "rows", F.lit(total).cast("bigint").alias("total")
    )


def symbol_metadata(cat: DataFrame) -> DataFrame:
    """Warehouse symbol table: one row per catalog row with a symbol; unit from label_y."""
    return cat.where(F.col("symbol").isNotNull()).select(
        "symbol", "source", "description", F.col("label_y").alias("unit")
    )


# -- reference SQL (DuckDB, landed tables as views) stating what the catalog queries return -------

FILTER_SOURCE_SQL = "SELECT * FROM series_catalog WHERE lower(source) = 'fred'"

ROUTE_SOURCES_SQL = """
SELECT symbol, source, date_series_start,
       CASE WHEN lower(source) IN ('fred', 'eia', 'yahoo') THEN lower(source) END AS collector
FROM series_catalog
WHERE source IS NULL OR lower(source) NOT IN ('bkr', 'finra', 'silverblatt', 'occ', 'usda')
"""

DEFAULT_START_DATES_SQL = """
SELECT symbol, source,
       CASE WHEN date_series_start IS NULL OR date_series_start = '' THEN
            CASE lower(trim(source)) WHEN 'yahoo' THEN '1990-01-01' WHEN 'finra' THEN '2010-01-01'
                 WHEN 'baker' THEN '2000-01-01' WHEN 'sp500' THEN '2000-01-01'
                 WHEN 'usda' THEN '2000-01-01' ELSE '1900-01-01' END
            ELSE date_series_start END AS date_series_start
FROM series_catalog
"""

CATALOG_STATS_SQL = """
SELECT source, count(*) AS rows, (SELECT count(*) FROM series_catalog) AS total
FROM series_catalog WHERE source IS NOT NULL GROUP BY source
"""

VALIDATE_DATE_RANGES_SQL = f"""
SELECT symbol, source, s AS "start", e AS "end", s <= e AS valid
FROM (SELECT symbol, source, {_pd_sql('date_series_start')} AS s, {_pd_sql('date_series_end')} AS e
      FROM series_catalog)
"""

FORMAT_DATES_SQL = f"""
SELECT symbol, coalesce(strftime(s, '%Y-%m-%d'), 'Unknown') AS start_text,
       coalesce(strftime(e, '%Y-%m-%d'), 'Unknown') AS end_text,
       coalesce(strftime(s, '%Y-%m-%d'), 'Unknown') || ' to ' || coalesce(strftime(e, '%Y-%m-%d'), 'Unknown') AS range_text,
       strftime(s, '%Y%m%d') AS compact_start
FROM (SELECT symbol, {_pd_sql('date_series_start')} AS s, {_pd_sql('date_series_end')} AS e FROM series_catalog)
"""

SYMBOL_METADATA_SQL = """
SELECT symbol, source, description, label_y AS unit FROM series_catalog WHERE symbol IS NOT NULL
"""

MONTH_SPINE_SQL = f"""
WITH r AS (
  SELECT symbol,
         date_trunc('month', coalesce({_pd_sql('date_series_start')}, DATE '2008-01-01')) AS a,
         date_trunc('month', least(coalesce({_pd_sql('date_series_end')}, DATE '2026-12-31'), DATE '2026-12-31')) AS b
  FROM series_catalog WHERE lower(trim(source)) = 'occ')
SELECT symbol, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month
FROM (SELECT symbol, unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS m FROM r WHERE a <= b)
"""

DATE_SPINE_SQL = f"""
WITH r AS (
  SELECT symbol, source, {_pd_sql('date_series_start')} AS s, {_pd_sql('date_series_end')} AS e
  FROM series_catalog),
m AS (
  SELECT symbol, source, s, e,
         unnest(generate_series(date_trunc('month', s), date_trunc('month', e), INTERVAL 1 MONTH)) AS ms
  FROM r WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e)
SELECT symbol, source, CAST(last_day(ms) AS DATE) AS date FROM m
WHERE last_day(ms) BETWEEN s AND e
"""
