"""Canonical narrow-series observations: cleaning, newest-fetch upsert and their reports.

Every aggregation here is keyed by the series *and* the date, or is a partial (map-side combined)
aggregate, so a series holding a large share of all rows does not concentrate in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.dates import parse_dates
from macrotide.functions.dates import parse_dates_sql as _pd_sql
from macrotide.functions.numbers import coerce_numeric
from macrotide.functions.numbers import coerce_numeric_sql as _cn_sql
from macrotide.operators.catalog import norm_source
from macrotide.session import spread

KEY = ["source", "symbol", "metric", "date"]
CANONICAL_COLUMNS = ["source", "symbol", "metric", "date", "value", "run_id", "fetched_at"]


def clean_points(points: DataFrame) -> DataFrame:
    """Landed narrow-series rows with date and value read; unreadable rows dropped.

    Columns: source (trimmed, lower-cased), series_id, date, value, run_id, fetched_at.
    """
    return readable_points(spread(points))


def readable_points(points: DataFrame, *keep: str) -> DataFrame:
    """As :func:`clean_points`, for rows that are spread over the cluster already; ``keep`` names more columns to return.

    Date and value are parsed once into a one-element array that is filtered and inlined, so the
    parsing is not repeated by a filter pushed below the projection. The other columns stay plain:
    a filter on series_id, run_id or fetched_at reaches the scan.
    """
    parsed = F.struct(
        parse_dates(F.col("obs_date")).alias("date"),
        coerce_numeric(F.col("value")).alias("value"),
    )
    readable = F.filter(F.array(parsed), lambda r: r["date"].isNotNull() & r["value"].isNotNull())
    return points.select(
        norm_source(F.col("source")).alias("source"), "series_id", "run_id", "fetched_at", *keep, F.inline(readable),
    ).select("source", "series_id", "date", "value", "run_id", "fetched_at", *keep)


def newest_fetch(candidates: DataFrame) -> DataFrame:
    """One row per (source, symbol, metric, date): latest fetched_at, then larger run_id, then
    larger value. ``max(struct)`` is a partial aggregate, so duplicates collapse map-side."""
    best = F.max(F.struct("fetched_at", "run_id", "value")).alias("w")
    return candidates.groupBy(*KEY).agg(best).select(
        *KEY,
        F.col("w.value").alias("value"),
        F.col("w.run_id").alias("run_id"),
        F.col("w.fetched_at").alias("fetched_at"),
    )


def points_as_candidates(clean: DataFrame) -> DataFrame:
    return clean.select(
        "source",
        F.col("series_id").alias("symbol"),
        F.lit("value").alias("metric"),
        "date", "value", "run_id", "fetched_at",
    )


def upsert_observations(points: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge landed rows (and optionally an existing canonical table) by the newest-fetch rule.

    The rule is a max over a total order, so the merge is idempotent and independent of row
    order and batch boundaries: merging rows that are already merged changes nothing.
    """
    cands = points_as_candidates(clean_points(points))
    if existing is not None:
        cands = cands.unionByName(existing.select(*CANONICAL_COLUMNS))
    return newest_fetch(cands)


def revision_report(points: DataFrame) -> DataFrame:
    """Observations whose value changed between landings, with first and last landed value."""
    clean = clean_points(points)
    return (
        clean.groupBy("source", "series_id", "date")
        .agg(
            F.min(F.struct("fetched_at", "run_id", "value")).alias("first"),
            F.max(F.struct("fetched_at", "run_id", "value")).alias("last"),
            # sets are bounded by the landings of one observation
            F.size(F.collect_set("value")).cast("bigint").alias("values"),
            F.size(F.collect_set("run_id")).cast("bigint").alias("landings"),
        )
        .where(F.col("values") >= 2)
        .select(
            "source", "series_id", "date",
            F.col("first.value").alias("first_value"),
            F.col("last.value").alias("last_value"),
            "values", "landings",
        )
    )


def series_slice(obs: DataFrame, symbols: Iterable[str], start: str, end: str,
                 end_inclusive: bool = True) -> DataFrame:
    """Chosen symbols within a date window (pushed below the upsert aggregation by Catalyst)."""
    d = F.col("date")
    upper = d <= F.lit(end).cast("date") if end_inclusive else d < F.lit(end).cast("date")
    return obs.where(F.col("symbol").isin(list(symbols)) & (d >= F.lit(start).cast("date")) & upper) \
        .select("source", "symbol", "metric", "date", "value")


def source_stats(obs: DataFrame) -> DataFrame:
    return obs.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def source_coverage(obs: DataFrame) -> DataFrame:
    # distinct (source, symbol) first: a partial aggregate, then a tiny count per source
    per_symbol = obs.groupBy("source", "symbol").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_symbol.groupBy("source")
        .agg(F.count(F.lit(1)).alias("symbols"), F.sum("n").cast("bigint").alias("rows"))
        .orderBy("source")
    )


def symbol_coverage(obs: DataFrame, symbols: Iterable[str] | None = None) -> DataFrame:
    rows = obs if symbols is None else obs.where(F.col("symbol").isin(list(symbols)))
    return rows.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
    )


def date_bounds(obs: DataFrame) -> DataFrame:
    """Earliest and latest date; the job fails on an empty input instead of returning nulls."""
    agg = obs.agg(F.count(F.lit(1)).alias("n"), F.min("date").alias("min_date"),
                  F.max("date").alias("max_date"))
    guard = F.when(F.col("n") == 0, F.raise_error(F.lit("date_bounds: input has no rows")))
    return agg.select(
        F.coalesce(guard.cast("date"), F.col("min_date")).alias("min_date"),
        F.col("max_date"),
    )


def preview_rows(obs: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows in key order (a top-k, not a global sort)."""
    return obs.select("source", "symbol", "metric", "date", "value") \
        .orderBy("source", "symbol", "metric", "date").limit(n)


def approx_source_coverage(points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ estimates of distinct series and series-dates per source."""
    pair = F.when(F.col("obs_date").isNotNull(), F.xxhash64("series_id", "obs_date"))
    return points.groupBy(norm_source(F.col("source")).alias("source")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("series_id", rsd).cast("bigint").alias("series"),
        F.approx_count_distinct(pair, rsd).cast("bigint").alias("series_dates"),
    )


def approx_value_quantiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """5th, 50th and 95th percentile per series from a mergeable quantile sketch."""
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    return (
        obs.groupBy("source", "symbol")
        .agg(F.count("value").alias("n"), q.alias("q"))
        .select("source", "symbol", "n",
                F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))
    )


# -- reference SQL (DuckDB, landed tables as views) ------------------------------------------------

CLEAN_POINTS_SQL = f"""
SELECT lower(trim(source)) AS source, series_id, {_pd_sql('obs_date')} AS date,
       {_cn_sql('value')} AS value, run_id, fetched_at
FROM series_points
"""

UPSERT_OBSERVATIONS_SQL = f"""
SELECT source, series_id AS symbol, 'value' AS metric, date, value, run_id, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY source, series_id, date
                               ORDER BY fetched_at DESC, run_id DESC, value DESC) AS rn
  FROM ({CLEAN_POINTS_SQL}) WHERE date IS NOT NULL AND value IS NOT NULL)
WHERE rn = 1
"""

SOURCE_STATS_SQL = f"""
SELECT source, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM ({UPSERT_OBSERVATIONS_SQL}) GROUP BY source
"""

SOURCE_COVERAGE_SQL = f"""
SELECT source, count(DISTINCT symbol) AS symbols, count(*) AS rows
FROM ({UPSERT_OBSERVATIONS_SQL}) GROUP BY source ORDER BY source
"""

SYMBOL_COVERAGE_SQL = f"""
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS rows
FROM ({UPSERT_OBSERVATIONS_SQL}) GROUP BY symbol
"""

DATE_BOUNDS_SQL = f"SELECT min(date) AS min_date, max(date) AS max_date FROM ({UPSERT_OBSERVATIONS_SQL})"

PREVIEW_ROWS_SQL = f"""
SELECT source, symbol, metric, date, value FROM ({UPSERT_OBSERVATIONS_SQL})
ORDER BY source COLLATE "C", symbol COLLATE "C", metric COLLATE "C", date LIMIT 10
"""

SERIES_SLICE_SQL = f"""
SELECT source, symbol, metric, date, value FROM ({UPSERT_OBSERVATIONS_SQL})
WHERE symbol IN ('TRX10QD') AND date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
"""

REVISION_REPORT_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_POINTS_SQL}) WHERE date IS NOT NULL AND value IS NOT NULL),
f AS (SELECT source, series_id, date, value AS first_value FROM (
        SELECT *, row_number() OVER (PARTITION BY source, series_id, date
                                     ORDER BY fetched_at, run_id, value) AS rn FROM c) WHERE rn = 1),
l AS (SELECT source, series_id, date, value AS last_value FROM (
        SELECT *, row_number() OVER (PARTITION BY source, series_id, date
                                     ORDER BY fetched_at DESC, run_id DESC, value DESC) AS rn FROM c) WHERE rn = 1),
g AS (SELECT source, series_id, date, count(DISTINCT value) AS "values", count(DISTINCT run_id) AS landings
      FROM c GROUP BY ALL)
SELECT g.source, g.series_id, g.date, f.first_value, l.last_value, g."values", g.landings
FROM g JOIN f USING (source, series_id, date) JOIN l USING (source, series_id, date)
WHERE g."values" >= 2
"""

PARSE_DATES_SQL = f"""
SELECT raw, {_pd_sql('raw')} AS date
FROM (SELECT DISTINCT obs_date AS raw FROM series_points WHERE obs_date IS NOT NULL)
"""

COERCE_NUMERIC_SQL = f"""
SELECT raw, {_cn_sql('raw')} AS value
FROM (SELECT DISTINCT value AS raw FROM series_points WHERE value IS NOT NULL)
"""
