"""Per-collector extraction of requested series and the checks around it.

The catalog decides which symbols each collector requests and from which date. The requested
set is joined to the landed rows with a size-checked broadcast, and the date window is applied
*before* the newest-fetch aggregation (it only filters on grouping keys), so the shuffle carries
requested rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrotide.functions.dates import iso_date_strict_sql as _iso_sql
from macrotide.functions.dates import parse_dates, utc_date
from macrotide.functions.numbers import coerce_numeric, nan_to_null
from macrotide.operators.catalog import norm_source, requested_by, requested_symbols
from macrotide.operators.observations import (
    UPSERT_OBSERVATIONS_SQL,
    newest_fetch,
    points_as_candidates,
    readable_points,
)
from macrotide.session import bounded_broadcast, spread

DEFAULT_AS_OF = "2026-12-31"
BAR_MEASURES = ["open", "high", "low", "close", "volume"]
BAR_COLUMNS = ["date", "symbol", "open", "high", "low", "close", "volume", "adj_close"]
NARROW_COLUMNS = ["date", "series_id", "value"]


def extract_narrow(cat: DataFrame, points: DataFrame, sources: list[str],
                   as_of: str = DEFAULT_AS_OF, *keep: str) -> DataFrame:
    """Requested series of narrow collectors (fred, eia) from each start to ``as_of``.

    All listed sources share one scan. Rows are joined to the requested series first, so dates and
    values are parsed for those only. Columns: source, date, series_id, value and those of the newest
    fetch named in ``keep`` (run_id, fetched_at).
    """
    req = bounded_broadcast(requested_by(cat, sources).withColumnRenamed("source", "req_source"))
    landed = spread(points)
    on = (norm_source(landed["source"]) == req["req_source"]) & (landed["series_id"] == req["symbol"])
    window = (F.col("date") >= F.col("start")) & (F.col("date") <= F.lit(as_of).cast("date"))
    picked = readable_points(landed.join(req, on), "start").where(window)
    return newest_fetch(points_as_candidates(picked)).select(
        "source", "date", F.col("symbol").alias("series_id"), "value", *keep
    )


def economic_series(cat: DataFrame, points: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return extract_narrow(cat, points, ["fred"], as_of).drop("source")


def energy_series(cat: DataFrame, points: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return extract_narrow(cat, points, ["eia"], as_of).drop("source")


def ohlcv_bars(cat: DataFrame, bars: DataFrame, as_of: str = DEFAULT_AS_OF, *keep: str) -> DataFrame:
    """One daily bar per requested yahoo symbol and UTC date, newest fetch winning (``keep`` as above)."""
    req = bounded_broadcast(requested_symbols(cat, "yahoo")).withColumnRenamed("symbol", "req_symbol")
    measures = [nan_to_null(F.col(c)).alias(c) for c in ("open", "high", "low", "close", "adj_close")]
    rows = bars.join(req, bars["symbol"] == req["req_symbol"]).select(
        "symbol", utc_date(F.col("ts")).alias("date"), "start", *measures,
        "volume", "run_id", "fetched_at",
    )
    any_measure = F.coalesce(*[F.col(c).cast("double") for c in BAR_MEASURES]).isNotNull()
    window = (F.col("date") >= F.col("start")) & (F.col("date") <= F.lit(as_of).cast("date"))
    best = F.max(F.struct("fetched_at", "run_id", "open", "high", "low", "close", "volume",
                          "adj_close")).alias("w")
    return (
        rows.where(any_measure & window)
        .groupBy("symbol", "date")
        .agg(best)
        .select("date", "symbol", *[F.col(f"w.{c}").alias(c) for c in [*BAR_COLUMNS[2:], *keep]])
    )


def missing_series(cat: DataFrame, points: DataFrame, bars: DataFrame,
                   as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Requested (source, symbol) pairs that returned no row in their collector's output."""
    narrow = extract_narrow(cat, points, ["fred", "eia"], as_of).select(
        "source", F.col("series_id").alias("symbol"))
    bars_got = ohlcv_bars(cat, bars, as_of).select("symbol")
    lost_narrow = requested_by(cat, ["fred", "eia"]).join(narrow.distinct(), ["source", "symbol"], "left_anti")
    lost_bars = requested_symbols(cat, "yahoo").join(bars_got.distinct(), "symbol", "left_anti")
    return lost_narrow.select("source", "symbol").unionByName(
        lost_bars.select(F.lit("yahoo").alias("source"), "symbol"))


def union_series(cat: DataFrame, points: DataFrame, bars: DataFrame,
                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Narrow series and bars in one table aligned by column name (missing columns null)."""
    narrow = extract_narrow(cat, points, ["fred", "eia"], as_of)
    yahoo = ohlcv_bars(cat, bars, as_of).withColumn("source", F.lit("yahoo"))
    out = narrow.unionByName(yahoo, allowMissingColumns=True)
    return out.select("source", "date", "series_id", "value", "symbol", "open", "high", "low",
                      "close", "volume", "adj_close")


def collection_summary(spark: SparkSession, cat: DataFrame, points: DataFrame, bars: DataFrame,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per symbol collector: requested, successful and failed series, rows and date span."""
    collectors = ["fred", "eia", "yahoo"]
    outputs = (
        extract_narrow(cat, points, ["fred", "eia"], as_of)
        .select("source", F.col("series_id").alias("symbol"), "date")
        .unionByName(ohlcv_bars(cat, bars, as_of).select(F.lit("yahoo").alias("source"), "symbol", "date"))
    )
    got = (
        outputs.groupBy("source", "symbol").agg(F.count(F.lit(1)).alias("n"),
                                                F.min("date").alias("lo"), F.max("date").alias("hi"))
        .groupBy("source").agg(F.count(F.lit(1)).alias("successful"), F.sum("n").alias("rows"),
                               F.min("lo").alias("first_date"), F.max("hi").alias("last_date"))
    )
    req_counts = requested_by(cat, collectors).groupBy("source").agg(F.count(F.lit(1)).alias("requested"))
    sources = spark.createDataFrame([(s,) for s in collectors], "source string")
    # both sides hold at most one row per collector, so broadcasting them is bounded
    out = sources.join(F.broadcast(req_counts), "source", "left").join(F.broadcast(got), "source", "left")
    return out.select(
        "source",
        F.coalesce("requested", F.lit(0)).cast("bigint").alias("requested"),
        F.coalesce("successful", F.lit(0)).cast("bigint").alias("successful"),
        (F.coalesce("requested", F.lit(0)) - F.coalesce("successful", F.lit(0))).cast("bigint")
        .alias("failed"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "first_date", "last_date",
    )


# -- validation ----------------------------------------------------------------------------------

_NARROW_SPEC = {"key": ["series_id", "obs_date", "run_id"], "measures": ["value"], "date": "obs_date"}
_BAR_SPEC = {"key": ["symbol", "ts", "run_id"], "measures": BAR_MEASURES, "date": "ts"}
CHECKS = [
    ("non_empty", "error"),
    ("required_columns", "error"),
    ("parseable_dates", "error"),
    ("numeric_measures", "error"),
    ("nulls", "warning"),
    ("repeated_keys", "warning"),
]


def _missing(df: DataFrame, c: str):
    dt = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _validate_one(df: DataFrame, source: str, spec: dict) -> DataFrame:
    """Counts of failing rows for the checks of one source, as a single aggregate row."""
    needed = spec["key"] + spec["measures"]
    absent = [c for c in needed if c not in df.columns]
    if absent:
        n = df.agg(F.count(F.lit(1)).alias("rows"))
        return n.select(
            F.lit(source).alias("source"), "rows",
            F.lit(len(absent)).cast("bigint").alias("required_columns"),
            F.lit(0).cast("bigint").alias("parseable_dates"),
            F.lit(0).cast("bigint").alias("numeric_measures"),
            F.lit(0).cast("bigint").alias("nulls"),
            F.lit(0).cast("bigint").alias("repeated_keys"),
        )
    date_col = spec["date"]
    if isinstance(df.schema[date_col].dataType, T.StringType):
        bad_date = F.col(date_col).isNotNull() & parse_dates(F.col(date_col)).isNull()
    else:
        bad_date = F.lit(False)
    bad_num = F.lit(False)
    for m in spec["measures"]:
        if isinstance(df.schema[m].dataType, T.StringType):
            bad_num = bad_num | (F.col(m).isNotNull() & coerce_numeric(F.col(m)).isNull())
    any_null = F.lit(False)
    for c in needed:
        any_null = any_null | _missing(df, c)
    per_key = df.groupBy(*spec["key"]).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(bad_date.cast("int")).alias("bd"),
        F.sum(bad_num.cast("int")).alias("bn"),
        F.sum(any_null.cast("int")).alias("nu"),
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.lit(0).cast("bigint").alias("required_columns"),
        F.coalesce(F.sum("bd"), F.lit(0)).cast("bigint").alias("parseable_dates"),
        F.coalesce(F.sum("bn"), F.lit(0)).cast("bigint").alias("numeric_measures"),
        F.coalesce(F.sum("nu"), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeated_keys"),
    ).select(F.lit(source).alias("source"), "*")


def validate_source(points: DataFrame, bars: DataFrame) -> DataFrame:
    """Data-quality checks per symbol source, one row per (source, check)."""
    parts = []
    for source in ("fred", "eia"):
        rows = points.where(norm_source(F.col("source")) == source)
        parts.append(_validate_one(rows, source, _NARROW_SPEC))
    parts.append(_validate_one(bars, "yahoo", _BAR_SPEC))
    wide = parts[0].unionByName(parts[1]).unionByName(parts[2])
    stack = F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.lit(sev).alias("severity"),
                 (F.lit(0).cast("bigint") if name == "non_empty" else F.col(name)).alias("failed_rows"),
                 ((F.col("rows") > 0) if name == "non_empty" else (F.col(name) == 0)).alias("passed"))
        for name, sev in CHECKS
    ])).alias("c")
    return wide.select("source", stack).select("source", "c.*")


# -- reference SQL (DuckDB, landed tables as views) ------------------------------------------------

def _requested_sql(source: str) -> str:
    return f"""
SELECT symbol, min(st) AS start FROM (
  SELECT symbol, {_iso_sql('date_series_start')} AS st FROM series_catalog
  WHERE lower(trim(source)) = '{source}' AND symbol IS NOT NULL)
WHERE st IS NOT NULL GROUP BY symbol"""


def _narrow_sql(source: str, as_of: str = DEFAULT_AS_OF) -> str:
    return f"""
SELECT o.date, o.symbol AS series_id, o.value
FROM ({UPSERT_OBSERVATIONS_SQL}) o JOIN ({_requested_sql(source)}) r ON o.symbol = r.symbol
WHERE o.source = '{source}' AND o.date BETWEEN r.start AND DATE '{as_of}'"""


ECONOMIC_SERIES_SQL = _narrow_sql("fred")
ENERGY_SERIES_SQL = _narrow_sql("eia")

OHLCV_BARS_SQL = f"""
WITH b AS (
  SELECT b.symbol, CAST(timezone('UTC', b.ts) AS DATE) AS date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         run_id, fetched_at, r.start
  FROM bar_points b JOIN ({_requested_sql('yahoo')}) r ON b.symbol = r.symbol),
k AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, run_id DESC,
    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
    volume DESC NULLS LAST, adj_close DESC NULLS LAST) AS rn
  FROM b
  WHERE NOT (open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND volume IS NULL)
    AND date BETWEEN start AND DATE '{DEFAULT_AS_OF}')
SELECT date, symbol, open, high, low, close, volume, adj_close FROM k WHERE rn = 1
"""

MISSING_SERIES_SQL = f"""
SELECT 'fred' AS source, symbol FROM ({_requested_sql('fred')})
WHERE symbol NOT IN (SELECT series_id FROM ({ECONOMIC_SERIES_SQL}))
UNION ALL
SELECT 'eia', symbol FROM ({_requested_sql('eia')})
WHERE symbol NOT IN (SELECT series_id FROM ({ENERGY_SERIES_SQL}))
UNION ALL
SELECT 'yahoo', symbol FROM ({_requested_sql('yahoo')})
WHERE symbol NOT IN (SELECT symbol FROM ({OHLCV_BARS_SQL}))
"""

COLLECTION_SUMMARY_SQL = f"""
WITH req AS (
  SELECT 'fred' AS source, symbol FROM ({_requested_sql('fred')})
  UNION ALL SELECT 'eia', symbol FROM ({_requested_sql('eia')})
  UNION ALL SELECT 'yahoo', symbol FROM ({_requested_sql('yahoo')})),
out AS (
  SELECT 'fred' AS source, series_id AS symbol, date FROM ({ECONOMIC_SERIES_SQL})
  UNION ALL SELECT 'eia', series_id, date FROM ({ENERGY_SERIES_SQL})
  UNION ALL SELECT 'yahoo', symbol, date FROM ({OHLCV_BARS_SQL})),
s AS (SELECT * FROM (VALUES ('fred'), ('eia'), ('yahoo')) t(source))
SELECT s.source,
       (SELECT count(*) FROM req WHERE req.source = s.source) AS requested,
       (SELECT count(DISTINCT symbol) FROM out WHERE out.source = s.source) AS successful,
       (SELECT count(*) FROM req WHERE req.source = s.source)
         - (SELECT count(DISTINCT symbol) FROM out WHERE out.source = s.source) AS failed,
       (SELECT count(*) FROM out WHERE out.source = s.source) AS rows,
       (SELECT min(date) FROM out WHERE out.source = s.source) AS first_date,
       (SELECT max(date) FROM out WHERE out.source = s.source) AS last_date
FROM s
"""
