"""Column-level reshaping of wide tables: the steps a landed sheet or vendor frame goes through
before it is unpivoted. All are projections (no shuffle) and compose with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrotide.functions.dates import parse_dates, utc_date
from macrotide.functions.numbers import coerce_numeric
from macrotide.operators.bars import melt_long


def _q(name: str) -> F.Column:
    return F.col(f"`{name}`")


def order_columns(df: DataFrame, expected: Iterable[str]) -> DataFrame:
    """Listed columns first (those present), every other column kept after them."""
    first = [c for c in expected if c in df.columns]
    return df.select(*[_q(c) for c in first + [c for c in df.columns if c not in first]])


def prefix_columns(df: DataFrame, prefix: str, exclude: Iterable[str] = ("date",),
                   idempotent: bool = False) -> DataFrame:
    """Prefix every column but the excluded ones; ``idempotent`` skips names already prefixed."""
    skip = set(exclude)
    return df.select(*[
        _q(c).alias(c if c in skip or (idempotent and c.startswith(prefix)) else prefix + c)
        for c in df.columns
    ])


def drop_percent_columns(df: DataFrame) -> DataFrame:
    """Drop columns whose name contains '%'."""
    return df.select(*[_q(c) for c in df.columns if "%" not in c])


def cleaned_name(name: str) -> str:
    """Header text to a column name (the driver-side twin of ``functions.clean_column_name``)."""
    out = name.strip().replace(" ", "_").replace("-", "_")
    for ch in "()[]":
        out = out.replace(ch, "")
    return out.replace("%", "pct")


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned name; two columns cleaning to one name is an error."""
    names = [cleaned_name(c) for c in df.columns]
    dupes = {n for n in names if names.count(n) > 1}
    if dupes:
        raise ValueError(f"column names collide after cleaning: {sorted(dupes)}")
    return df.select(*[_q(c).alias(n) for c, n in zip(df.columns, names)])


def rename_by_position(df: DataFrame, names: list[str]) -> DataFrame:
    """Bind a fixed list of names by position; any arity mismatch is an error."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}: {df.columns}")
    return df.toDF(*names)


def to_date_column(df: DataFrame, column: str = "date") -> DataFrame:
    """Timestamps truncated to their UTC date, text read by the closed format list."""
    dt = df.schema[column].dataType
    if isinstance(dt, T.DateType):
        return df
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        value = utc_date(_q(column)) if isinstance(dt, T.TimestampType) else _q(column).cast("date")
    else:
        value = parse_dates(_q(column))
    return df.withColumn(column, value)


def clean_required(df: DataFrame, required: Iterable[str], drop_na_columns: Iterable[str] | None = None) -> DataFrame:
    """Empty when a required column is missing; otherwise drop rows with a null or NaN in
    ``drop_na_columns`` (default: ``value``). Required columns are checked for presence only."""
    if any(c not in df.columns for c in required):
        return df.limit(0)
    subset = [c for c in (drop_na_columns or ["value"]) if c in df.columns]
    return df.dropna(subset=subset) if subset else df


def standardize_series(df: DataFrame, expected: list[str], identifier_column: str,
                       identifier_value: str, measures: Iterable[str] | None = None) -> DataFrame:
    """Stamp the series id, keep only the expected columns, drop rows whose measures are all null."""
    out = df.withColumn(identifier_column, F.lit(identifier_value))
    out = out.select(*[_q(c) for c in expected if c in out.columns])
    subset = [c for c in (measures or [c for c in out.columns if c not in ("date", identifier_column)])]
    return out.dropna(how="all", subset=subset) if subset else out


def infer_series_columns(df: DataFrame, series_id: str) -> DataFrame:
    """Resolve a vendor frame to (date, series_id, value) from its schema.

    Names are lower-cased. The date is ``date``, else the first name holding 'date', 'time' or
    'period'; the value is ``value``, else the first numeric column
    that isn't the series id, else the first column that isn't the date.
    """
    low = {c.lower(): c for c in reversed(df.columns)}
    names = [c.lower() for c in df.columns]
    date = "date" if "date" in low else next((n for n in names if any(k in n for k in ("date", "time", "period"))), None)
    if date is None:
        raise ValueError(f"no date column among {df.columns}")
    numeric = [f.name.lower() for f in df.schema.fields
               if isinstance(f.dataType, T.NumericType) and f.name.lower() not in (date, "series_id")]
    others = [n for n in names if n != date]
    value = "value" if "value" in low else (numeric[0] if numeric else (others[0] if others else None))
    if value is None:
        raise ValueError(f"no value column among {df.columns}")
    sid = _q(low["series_id"]) if "series_id" in low else F.lit(series_id)
    out = df.select(_q(low[date]).alias("date"), sid.alias("series_id"), _q(low[value]).alias("value"))
    out = to_date_column(out, "date")
    number = isinstance(out.schema["value"].dataType, T.NumericType)
    return out.select("date", "series_id", (F.col("value").cast("double") if number else coerce_numeric(F.col("value"))).alias("value"))


BAR_NAMES = ["date", "open", "high", "low", "close", "volume"]


def standardize_bars(df: DataFrame, symbol: str) -> DataFrame:
    """A vendor bar frame (any header case, 'Adj Close' style names) to date, symbol, bars.

    Known names are lower-cased, the date is truncated to its UTC day, ``date`` and ``symbol``
    lead, extra columns are kept, and rows with every measure null are dropped.
    """
    renamed = df.select(*[
        _q(c).alias(c.strip().lower().replace(" ", "_") if c.strip().lower().replace(" ", "_") in
                    BAR_NAMES + ["adj_close"] else c)
        for c in df.columns
    ])
    out = to_date_column(renamed, "date").withColumn("symbol", F.lit(symbol))
    measures = [c for c in ("open", "high", "low", "close", "volume") if c in out.columns]
    out = out.select(*[F.when(~F.isnan(_q(c)), _q(c)).alias(c) if c in measures and
                       isinstance(out.schema[c].dataType, (T.DoubleType, T.FloatType)) else _q(c)
                       for c in out.columns])
    out = order_columns(out, ["date", "symbol"])
    return out.dropna(how="all", subset=measures) if measures else out


def standardise_wide(df: DataFrame, id_vars: list[str], expected_order: list[str], prefix: str | None = None,
                     date_column: str = "date") -> DataFrame:
    """The standard chain for a wide frame: prefix, drop percent columns, unpivot to
    (metric, value), order columns, read dates, drop rows without a value."""
    out = df
    if prefix:
        out = prefix_columns(out, prefix, exclude=id_vars)
    out = drop_percent_columns(out)
    out = melt_long(out, id_vars)
    out = order_columns(out, expected_order)
    if date_column in out.columns:
        out = to_date_column(out, date_column)
    return clean_required(out, id_vars + ["metric", "value"], ["value"])
