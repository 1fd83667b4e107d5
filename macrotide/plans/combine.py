"""The canonical long observations table of every source, and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrotide.operators.bars import melt_long
from macrotide.operators.series import DEFAULT_AS_OF, economic_series, energy_series, extract_narrow, ohlcv_bars
from macrotide.plans.reports import annual_indicator, earnings_combined, margin_statistics, report_rows, rig_counts
from macrotide.plans.volumes import clearing_volumes

OBS_COLUMNS = ["source", "symbol", "metric", "date", "value"]
BAR_METRICS = ["open", "high", "low", "close", "volume"]


class Landed:
    """The landed tables a collection run reads, as lazy DataFrames."""

    def __init__(self, catalog, points, bars, cells, pages, files):
        self.catalog = catalog
        self.points = points
        self.bars = bars
        self.cells = cells
        self.pages = pages
        self.files = files

    @classmethod
    def read(cls, spark, root: str) -> "Landed":
        from macrotide.sources import landed as L

        return cls(L.catalog(spark, root), L.series_points(spark, root), L.bar_points(spark, root),
                   L.sheet_cells(spark, root), L.volume_pages(spark, root), L.landed_files(spark, root))


def _narrow(df: DataFrame, source: str) -> DataFrame:
    return df.select(F.lit(source).alias("source"), F.col("series_id").alias("symbol"),
                     F.lit("value").alias("metric"), "date", "value")


def _long(df: DataFrame, source: str) -> DataFrame:
    return df.select(F.lit(source).alias("source"), "symbol", "metric", "date",
                     F.col("value").cast("double").alias("value"))


def source_jobs(landed: Landed, as_of: str = DEFAULT_AS_OF) -> dict:
    """Each source's normalising job as a zero-argument builder of its output DataFrame."""
    return {
        "fred": lambda: economic_series(landed.catalog, landed.points, as_of),
        "eia": lambda: energy_series(landed.catalog, landed.points, as_of),
        "yahoo": lambda: ohlcv_bars(landed.catalog, landed.bars, as_of),
        "baker": lambda: rig_counts(landed.cells),
        "finra": lambda: margin_statistics(landed.cells, landed.files),
        "sp500": lambda: earnings_combined(landed.cells, newest_first=False),
        "usda": lambda: annual_indicator(landed.cells),
        "occ": lambda: clearing_volumes(landed.pages),
    }


def conform(source: str, df: DataFrame) -> DataFrame:
    """One source's output in the canonical (source, symbol, metric, date, value) shape."""
    if source in ("fred", "eia"):
        return _narrow(df, source)
    if source == "yahoo":
        long = melt_long(df.select("symbol", "date", *BAR_METRICS), ["symbol", "date"], BAR_METRICS)
        return _long(long, source)
    return _long(df, source)


def combine_sources(landed: Landed, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Union (duplicates kept) of every source's normalised rows in the canonical shape.

    The narrow collectors (fred, eia) are extracted together from one scan of the landed rows.
    """
    narrow = extract_narrow(landed.catalog, landed.points, ["fred", "eia"], as_of).select(
        "source", F.col("series_id").alias("symbol"), F.lit("value").alias("metric"), "date", "value")
    out = narrow
    for source, job in source_jobs(landed, as_of).items():
        if source not in ("fred", "eia"):
            out = out.unionByName(conform(source, job()))
    return out


def canonical_observations(landed: Landed, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One value per series and date over all sources: the one that landed last, with the time of its landing.

    That is the fetch of a series, bar or page, and the file time of a workbook (null, the oldest, if it isn't
    listed). Ties go to the larger file or page, then to the larger value. So a newer workbook replaces
    only the dates for which it has a number.
    """
    key = ["source", "symbol", "metric", "date"]
    none = F.lit(None).cast("bigint").alias("origin")
    narrow = extract_narrow(landed.catalog, landed.points, ["fred", "eia"], as_of, "fetched_at").select(
        "source", F.col("series_id").alias("symbol"), F.lit("value").alias("metric"), "date", "value", F.col("fetched_at").alias("landed_at"), none)
    bars = melt_long(ohlcv_bars(landed.catalog, landed.bars, as_of, "fetched_at"), ["symbol", "date", "fetched_at"], BAR_METRICS).select(
        F.lit("yahoo").alias("source"), "symbol", "metric", "date", "value", F.col("fetched_at").alias("landed_at"), none)
    pages = clearing_volumes(landed.pages, with_month=True).select(
        F.lit("occ").alias("source"), "symbol", "metric", "date", "value", F.col("fetched_at").alias("landed_at"), F.col("page_id").alias("origin"))
    times = landed.files.groupBy("file_id").agg(F.max("modified_at").alias("landed_at"))
    reports = report_rows(landed.cells, landed.files).join(times, "file_id", "left").select(*key, "value", "landed_at", F.col("file_id").alias("origin"))
    rows = narrow.unionByName(bars).unionByName(pages).unionByName(reports)
    rows = rows.where(F.col("date").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
    return rows.groupBy(*key).agg(F.max(F.struct("landed_at", "origin", "value")).alias("w")).select(*key, F.col("w.value").alias("value"), "w.landed_at")


def latest_values(obs: DataFrame) -> DataFrame:
    """Latest date and value per (source, symbol, metric); on a date tie the larger value wins."""
    return (
        obs.where(F.col("value").isNotNull())
        .groupBy("source", "symbol", "metric")
        .agg(F.max(F.struct("date", "value")).alias("l"))
        .select("source", "symbol", "metric", F.col("l.date").alias("latest_date"),
                F.col("l.value").alias("latest_value"))
        .orderBy("symbol", "source", "metric")
    )


def run_summary(obs: DataFrame) -> DataFrame:
    """Symbols and rows per source plus a 'TOTAL' row (distinct pairs, all rows, sources)."""
    pairs = obs.groupBy("source", "symbol").agg(F.count(F.lit(1)).alias("n"))
    rolled = pairs.rollup("source").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.sum("n").cast("bigint").alias("rows"),
        F.count_distinct("source").alias("sources"),
        F.grouping("source").alias("g"),
    )
    return rolled.where((F.col("g") == 1) | F.col("source").isNotNull()).select(
        F.when(F.col("g") == 1, F.lit("TOTAL")).otherwise(F.col("source")).alias("source"),
        F.col("sources").cast("bigint").alias("sources"),
        F.col("symbols").cast("bigint").alias("symbols"),
        "rows",
    )


def monthly_panel(obs: DataFrame) -> DataFrame:
    """Every series at one monthly frequency, with its change from the same month a year earlier.

    A month's value is that of the series' last date in it, the larger one of repeated rows. Months
    without a value have no row, nothing is carried forward, and ``year_ago`` is null where the month a
    year earlier is missing. A series' months are few, so the window after the aggregation stays small.
    """
    months = (
        obs.where(F.col("date").isNotNull() & F.col("value").isNotNull())
        .groupBy("source", "symbol", "metric", F.last_day("date").alias("month"))
        .agg(F.max(F.struct("date", "value")).alias("l"), F.bit_or(F.expr("shiftleft(1, dayofmonth(date) - 1)")).alias("days"))
        .select("source", "symbol", "metric", "month", F.col("l.date").alias("last_date"), F.col("l.value").alias("value"),
                F.bit_count("days").cast("bigint").alias("dates"), (F.year("month") * 12 + F.month("month")).alias("n"))
    )
    year_before = Window.partitionBy("source", "symbol", "metric").orderBy("n").rangeBetween(-12, -12)
    return months.withColumn("year_ago", F.max("value").over(year_before)).withColumn("change", F.col("value") - F.col("year_ago")).drop("n")


def seasonal_adjustment(panel: DataFrame) -> DataFrame:
    """Monthly series without their yearly pattern, from the rows of :func:`monthly_panel`.

    The trend of a month is the centred mean of a year (half of the months six away, all between them). A
    calendar month's factor is its mean distance from the trend over all years, less the mean of the twelve
    factors, so the factors of a year add up to zero. Series without a factor for every calendar month, such
    as short or quarterly ones, are left out. Windows hold the months of one series.
    """
    series = ["source", "symbol", "metric"]
    rows = panel.select(*series, "month", "value", (F.year("month") * 12 + F.month("month")).alias("n"))
    near = Window.partitionBy(*series).orderBy("n")
    inner, outer = near.rangeBetween(-5, 5), near.rangeBetween(-6, 6)
    # the thirteen months are summed twice, so that the two outer ones count half
    trend = F.when(F.count("value").over(outer) == 13, (F.sum("value").over(inner) + F.sum("value").over(outer)) / 24)
    told = rows.withColumn("trend", trend)
    raw = told.groupBy(*series, F.month("month").alias("calendar")).agg(F.avg(F.col("value") - F.col("trend")).alias("raw")).where("raw IS NOT NULL")
    whole = Window.partitionBy(*series)
    factors = raw.select(*series, "calendar", (F.col("raw") - F.avg("raw").over(whole)).alias("seasonal"), F.count("*").over(whole).alias("k")).where("k = 12")
    return told.withColumn("calendar", F.month("month")).join(factors, [*series, "calendar"]).select(
        "source", "symbol", "month", "value", "trend", "seasonal", (F.col("value") - F.col("seasonal")).alias("adjusted"))
