"""Daily cleared contract volumes from stored monthly report pages, and their reports.

A page is self-contained, so the whole extraction is a narrow (map-only) job: the two tables are
parsed, day rows selected, matched on date and unpivoted inside the task that reads the page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.dates import quarter_end, valid_ymd
from macrotide.functions.numbers import coerce_numeric
from macrotide.operators.pages import page_tables

# Table 1 and table 2 measures by position (column 0 is the day label).
TABLE1_METRICS = [
    "OCC_Options_Equity_Volume",
    "OCC_Options_Index_Volume",
    "OCC_Options_Debt_Volume",
    "OCC_Futures_Total_Volume",
    "OCC_Total_Volume",
]
TABLE2_METRICS = ["OCC_Futures_Equity_Volume", "OCC_Futures_Index_Volume"]
CLEARING_SYMBOL = "OCC"
DAY_LABEL = r"^\d{1,2}/\d{1,2}$"
VOLUME_COLUMNS = ["page_id", "date", "symbol", "metric", "value"]


def _day_rows(rows, year):
    """Array of struct(date, cells) for rows whose label is M/D, dated in ``year``."""
    days = F.filter(rows, lambda r: F.coalesce(F.try_element_at(r, F.lit(1)), F.lit("")).rlike(DAY_LABEL))

    def to_struct(r):
        label = F.try_element_at(r, F.lit(1))
        m = F.split(label, "/").getItem(0).cast("int")
        d = F.split(label, "/").getItem(1).cast("int")
        return F.struct(valid_ymd(year, m, d).alias("date"), r.alias("cells"))

    return F.filter(F.transform(days, to_struct), lambda s: s["date"].isNotNull())


def clearing_volumes(pages: DataFrame, with_month: bool = False) -> DataFrame:
    """Seven metrics per page and trading day; values missing from either table stay null."""
    t = page_tables(pages.select("page_id", "report_year", "report_month", "fetched_at", "html"))
    year = F.col("report_year")
    t1 = _day_rows(F.try_element_at("tables", F.lit(1)), year)
    t2 = _day_rows(F.try_element_at("tables", F.lit(2)), year)
    dated = t.select("page_id", "report_year", "report_month", "fetched_at",
                     t1.alias("t1"), t2.alias("t2"))
    dates = F.array_distinct(F.concat(F.transform("t1", lambda s: s["date"]),
                                      F.transform("t2", lambda s: s["date"])))
    per_day = dated.select("*", F.explode(dates).alias("date"))

    def first_cells(side):
        hit = F.filter(side, lambda s: s["date"] == F.col("date"))
        return F.try_element_at(hit, F.lit(1))["cells"]

    metrics = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.try_element_at(first_cells(F.col("t1")), F.lit(i + 2)).alias("raw"))
          for i, m in enumerate(TABLE1_METRICS)],
        *[F.struct(F.lit(m).alias("metric"), F.try_element_at(first_cells(F.col("t2")), F.lit(i + 2)).alias("raw"))
          for i, m in enumerate(TABLE2_METRICS)],
    )
    out = per_day.select("page_id", "report_year", "report_month", "fetched_at", "date",
                         F.explode(metrics).alias("m"))
    cols = [
        "page_id", "date", F.lit(CLEARING_SYMBOL).alias("symbol"), F.col("m.metric").alias("metric"),
        coerce_numeric(F.col("m.raw")).alias("value"),
    ]
    if with_month:
        cols += ["report_year", "report_month", "fetched_at"]
    return out.select(*cols)


def metric_summary(vol: DataFrame) -> DataFrame:
    """Count of non-null values, their sum (0 when none) and mean rounded half to even."""
    return vol.groupBy("metric").agg(
        F.count("value").alias("count"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("sum"),
    ).select("metric", "count", "sum",
             F.bround(F.when(F.col("count") > 0, F.col("sum") / F.col("count")), 2).alias("mean"))


def monthly_counts(vol: DataFrame) -> DataFrame:
    return vol.groupBy(F.trunc("date", "month").alias("month")).agg(F.count(F.lit(1)).alias("rows"))


def value_profile(vol: DataFrame) -> DataFrame:
    return vol.agg(
        F.count_distinct("symbol").alias("symbols"),
        F.count_distinct("metric").alias("metrics"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def quarter_ends(pages: DataFrame) -> DataFrame:
    """The four calendar quarter ends of every year that has a report page."""
    years = pages.select(F.col("report_year").alias("year")).distinct()
    return years.select("year", F.explode(F.array(*[F.lit(q) for q in range(1, 5)])).alias("quarter")) \
        .select("year", "quarter", quarter_end(F.col("year"), F.col("quarter")).alias("date"))


# -- reference SQL (DuckDB, landed tables as views) ------------------------------------------------

QUARTER_ENDS_SQL = """
SELECT year, quarter, CAST(last_day(make_date(year, quarter * 3, 1)) AS DATE) AS date
FROM (SELECT DISTINCT report_year AS year FROM volume_pages)
CROSS JOIN (VALUES (1), (2), (3), (4)) q(quarter)
"""
