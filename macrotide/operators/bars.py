"""Operators over the landed price-bar table: reshaping and column profiles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrotide.functions.dates import utc_date
from macrotide.functions.numbers import nan_to_null

BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
DATE_NAME_HINTS = ("date", "time", "year", "month")
# Spreadsheet serial range used to flag a numeric column as a probable date.
SERIAL_RANGE = (1, 50000)


def melt_long(df: DataFrame, id_vars: list[str], value_vars: Iterable[str] | None = None,
              var_name: str = "metric", value_name: str = "value") -> DataFrame:
    """Unpivot value columns into (metric, value) rows, nulls kept, NaN read as null.

    Absent value columns are skipped; with none left the input is returned unchanged.
    """
    candidates = list(value_vars) if value_vars is not None else [c for c in df.columns if c not in id_vars]
    present = [c for c in candidates if c in df.columns]
    if not present:
        return df
    cast = df.select(*id_vars, *[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
                                 .alias(c) for c in present])
    return cast.unpivot(id_vars, present, var_name, value_name)


def landed_bars(bars: DataFrame) -> DataFrame:
    """Landed vendor bars with their UTC date; NaN is read as null and bars without any measure are dropped."""
    prices = [nan_to_null(F.col(c)).alias(c) for c in ("open", "high", "low", "close")]
    rows = bars.select("symbol", utc_date(F.col("ts")).alias("date"), *prices, "volume", nan_to_null(F.col("adj_close")).alias("adj_close"),
                       "run_id", "fetched_at")
    return rows.dropna(how="all", subset=["open", "high", "low", "close", "volume"])


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, (T.NumericType, T.BooleanType))


def numeric_columns(spark: SparkSession, df: DataFrame, exclude: Iterable[str] = ("date",)) -> DataFrame:
    """Names and positions of numeric columns (booleans count), from the schema alone."""
    excluded = set(exclude)
    rows = [(f.name, i) for i, f in enumerate(df.schema.fields)
            if _is_numeric(f.dataType) and f.name not in excluded]
    return spark.createDataFrame(rows, "column string, position int")


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows that are null (or NaN for floating columns) and their share of all rows."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        miss = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(c)
        exprs.append(F.sum(miss.cast("long")).alias(f.name))
    agg = df.agg(F.count(F.lit(1)).alias("__total"), *exprs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"),
                 F.coalesce(F.col(f"`{f.name}`"), F.lit(0)).cast("bigint").alias("nulls"))
        for f in df.schema.fields
    ])).alias("s")
    return agg.select("__total", stacked).select(
        "s.column", "s.nulls",
        F.bround(F.when(F.col("__total") > 0, F.col("s.nulls") * 100.0 / F.col("__total")), 2).alias("pct"),
    )


def detect_date_columns(df: DataFrame) -> DataFrame:
    """Advisory flag per column: a date-like name, or numeric values all within serial range."""
    numeric = [f for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    aggs = [F.lit(1).alias("__one")]
    for f in numeric:
        c = F.col(f"`{f.name}`").cast("double")
        ok = F.when(~F.isnan(c), c)
        aggs += [F.min(ok).alias(f"{f.name}__min"), F.max(ok).alias(f"{f.name}__max")]
    agg = df.agg(*aggs)
    lo, hi = SERIAL_RANGE
    items = []
    for f in df.schema.fields:
        by_name = any(h in f.name.lower() for h in DATE_NAME_HINTS)
        if by_name:
            flag = F.lit(True)
        elif isinstance(f.dataType, T.NumericType):
            mn, mx = F.col(f"`{f.name}__min`"), F.col(f"`{f.name}__max`")
            flag = F.coalesce(mn.between(lo, hi) & mx.between(lo, hi), F.lit(False))
        else:
            flag = F.lit(False)
        items.append(F.struct(F.lit(f.name).alias("column"), flag.alias("is_date")))
    return agg.select(F.explode(F.array(*items)).alias("s")).select("s.column", "s.is_date")


# -- reference SQL (DuckDB, landed tables as views) ------------------------------------------------

def _melt_part(c: str) -> str:
    v = f"CAST({c} AS DOUBLE)"
    return f"SELECT symbol, ts, '{c}' AS metric, CASE WHEN isnan({v}) THEN NULL ELSE {v} END AS value FROM bar_points"


MELT_LONG_SQL = "\nUNION ALL\n".join(_melt_part(c) for c in BAR_VALUE_COLUMNS)

_BAR_TABLE_COLUMNS = [("symbol", False), ("ts", False), ("open", True), ("high", True), ("low", True),
                      ("close", True), ("adj_close", True), ("volume", False), ("run_id", False),
                      ("fetched_at", False)]

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if fl else ''}) AS nulls, "
    f"round_even(100.0 * count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if fl else ''}) / count(*), 2) AS pct "
    f"FROM bar_points"
    for c, fl in _BAR_TABLE_COLUMNS
)

CANONICAL_BARS_SQL = """
WITH b AS (SELECT symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, CASE WHEN NOT isnan(open) THEN open END AS open,
                  CASE WHEN NOT isnan(high) THEN high END AS high, CASE WHEN NOT isnan(low) THEN low END AS low,
                  CASE WHEN NOT isnan(close) THEN close END AS close, volume,
                  CASE WHEN NOT isnan(adj_close) THEN adj_close END AS adj_close, run_id, fetched_at FROM bar_points)
SELECT symbol, date, open, high, low, close, volume, adj_close, run_id, fetched_at
FROM b WHERE coalesce(open, high, low, close, volume) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, run_id DESC, open DESC NULLS LAST, high DESC NULLS LAST,
                           low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, adj_close DESC NULLS LAST) = 1
"""
