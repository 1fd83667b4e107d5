"""Normalisers for report workbooks, driven from the decoded cell table.

Each function handles every landed workbook of one layout in a single Spark job and returns
long rows. Workbooks stand alone: nothing is merged across files. Per-sheet anchors are joined
with plain equi-joins that adaptive execution broadcasts when their measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.dates import date_or_serial, year_month_end
from macrotide.functions.dates import date_or_serial_sql as _dos_sql
from macrotide.functions.numbers import coerce_numeric
from macrotide.functions.numbers import coerce_numeric_sql as _cn_sql
from macrotide.functions.text import strip_ws
from macrotide.functions.urls import extension
from macrotide.operators.sheets import (
    FARM_INCOME_PATTERN,
    SHEET_KEY,
    YEAR_TOKEN_PATTERN,
    cell,
    cells_of_sheet,
    find_metric_row,
    find_year_header,
    sheet_rows,
)

LONG_COLUMNS = ["file_id", "date", "symbol", "metric", "value"]

# Rig counts: sheet name and the number of title rows above the header.
RIG_SHEET = "US Oil & Gas Split"
RIG_SKIP = 6
RIG_PREFIX = "BKR_"

# Margin statistics: header label of the month column, then three balances by position.
MARGIN_MONTH_HEADER = "Year-Month"
MARGIN_SYMBOLS = ["FINRA_Margin_Debt", "FINRA_Free_Credit_Cash", "FINRA_Free_Credit_Margin"]

# Index earnings: quarterly sheet (five title rows, then a header) and estimates sheet.
QUARTERLY_SHEET = "QUARTERLY DATA"
QUARTERLY_HEADER_ROW = 5
QUARTERLY_COLUMNS = [
    "date", "op_earnings_per_share", "ar_earnings_per_share", "cash_dividends_per_share",
    "sales_per_share", "book_value_per_share", "capex_per_share", "price", "divisor",
]
ESTIMATES_SHEET = "ESTIMATES&PEs"
ACTUALS_MARKER = "ACTUALS"
ACTUALS_COLUMNS = [
    "date", "sp500_price", "op_earnings_per_share", "ar_earnings_per_share", "op_earnings_pe",
    "ar_earnings_pe", "op_earnings_ttm", "ar_earnings_ttm",
]
# The ten published per-share series (price, divisor and sp500_price are dropped).
EARNINGS_METRICS = [
    "op_earnings_per_share", "ar_earnings_per_share", "cash_dividends_per_share",
    "sales_per_share", "book_value_per_share", "capex_per_share", "op_earnings_pe",
    "ar_earnings_pe", "op_earnings_ttm", "ar_earnings_ttm",
]
EARNINGS_PREFIX = "SILVERBLATT_"

# Farm income: sheet, label pattern and emitted symbol.
FARM_SHEET = "Sheet1"
FARM_SYMBOL = "USDA_NET_FARM_INCOME"

# Publisher folder of each report job in the landing zone.
REPORT_FOLDERS = {"baker": "bkr", "finra": "finra", "sp500": "sp500", "usda": "usda"}


def _named_measures(names: list[str], start: int = 1):
    """Array of (col_idx, name) for positional columns ``start..`` of ``names``."""
    return F.array(*[F.struct(F.lit(i).alias("col"), F.lit(n).alias("metric"))
                     for i, n in enumerate(names) if i >= start])


def rig_counts(cells: DataFrame) -> DataFrame:
    """Weekly rig-count sheets to long rows (date, 'BKR_<header>', 'rig_count', value).

    The header row names the columns: 'Date' marks the date column; other headers without '%'
    are measures. Rows with an unreadable value are dropped; rows without a date are kept.
    """
    rows = sheet_rows(cells_of_sheet(cells, RIG_SHEET))
    head = (
        rows.where(F.col("row_idx") == RIG_SKIP).select(*SHEET_KEY, F.col("cells").alias("hdr"))
    )
    body = rows.where(F.col("row_idx") > RIG_SKIP).join(head, SHEET_KEY)
    date_col = F.array_min(F.map_keys(F.map_filter("hdr", lambda k, v: v == "Date")))
    measures = F.map_filter("hdr", lambda k, v: (v != "Date") & ~v.contains("%"))
    exploded = body.select(
        "file_id", "cells", date_col.alias("date_col"),
        F.explode(measures).alias("col", "name"),
    )
    out = exploded.select(
        "file_id",
        date_or_serial(cell(F.col("cells"), F.col("date_col"))).alias("date"),
        F.concat(F.lit(RIG_PREFIX), F.col("name")).alias("symbol"),
        F.lit("rig_count").alias("metric"),
        coerce_numeric(cell(F.col("cells"), F.col("col"))).alias("value"),
    )
    return out.where(F.col("value").isNotNull())


def margin_statistics(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Monthly margin workbooks (first sheet) to month-end rows of three named balances."""
    finra = (
        files.where(F.lower(F.col("path")).startswith("landing/finra/")).select("file_id").distinct()
    )
    rows = sheet_rows(cells.where(F.col("sheet_idx") == 0).join(finra, "file_id", "left_semi"))
    head_ok = (F.size("cells") == 4) & (cell(F.col("cells"), 0) == MARGIN_MONTH_HEADER)
    valid = (
        rows.where((F.col("row_idx") == 0) & head_ok).select("file_id").distinct()
    )
    body = rows.where(F.col("row_idx") > 0).join(valid, "file_id", "left_semi") \
        .withColumn("date", year_month_end(cell(F.col("cells"), 0))) \
        .where(F.col("date").isNotNull())
    measures = F.array(*[F.struct(F.lit(i + 1).alias("col"), F.lit(s).alias("symbol"))
                         for i, s in enumerate(MARGIN_SYMBOLS)])
    out = body.select("file_id", "date", "cells", F.explode(measures).alias("m")).select(
        "file_id", "date", F.col("m.symbol").alias("symbol"), F.lit("value").alias("metric"),
        coerce_numeric(cell(F.col("cells"), F.col("m.col"))).alias("value"),
    )
    return out.where(F.col("value").isNotNull())


def earnings_quarterly(cells: DataFrame) -> DataFrame:
    """Quarterly per-share sheet: body rows with a date, eight positional measures, nulls kept."""
    rows = sheet_rows(cells_of_sheet(cells, QUARTERLY_SHEET)) \
        .where(F.col("row_idx") > QUARTERLY_HEADER_ROW) \
        .withColumn("date", date_or_serial(cell(F.col("cells"), 0))) \
        .where(F.col("date").isNotNull())
    return rows.select("file_id", "date", "cells",
                       F.explode(_named_measures(QUARTERLY_COLUMNS)).alias("m")).select(
        "file_id", "date", F.col("m.metric").alias("metric"),
        coerce_numeric(cell(F.col("cells"), F.col("m.col"))).alias("value"),
    )


def earnings_actuals(cells: DataFrame) -> DataFrame:
    """Actual rows below the 'ACTUALS' marker of the estimates sheet, named by position after
    the workbook's empty columns are removed; nulls kept."""
    rows = sheet_rows(cells_of_sheet(cells, ESTIMATES_SHEET))
    marker = (
        rows.where(cell(F.col("cells"), 0) == ACTUALS_MARKER)
        .groupBy(*SHEET_KEY).agg(F.min("row_idx").alias("marker"))
    )
    kept = (
        rows.join(marker, SHEET_KEY)
        .where(F.col("row_idx") > F.col("marker"))
        .withColumn("date", date_or_serial(cell(F.col("cells"), 0)))
        .where(F.col("date").isNotNull())
    )
    # the workbook's non-empty columns in order; bounded by the sheet width
    used = (
        kept.select(*SHEET_KEY, F.explode(F.map_keys("cells")).alias("col"))
        .groupBy(*SHEET_KEY).agg(F.array_sort(F.collect_set("col")).alias("used"))
    )
    names = F.array(*[F.lit(n) for n in ACTUALS_COLUMNS])
    named = kept.join(used, SHEET_KEY).select(
        "file_id", "date", "cells",
        F.posexplode(F.slice("used", 1, len(ACTUALS_COLUMNS))).alias("pos", "col"),
    ).where(F.col("pos") >= 1)
    return named.select(
        "file_id", "date", F.try_element_at(names, F.col("pos") + 1).alias("metric"),
        coerce_numeric(cell(F.col("cells"), F.col("col"))).alias("value"),
    )


def earnings_combined(cells: DataFrame, newest_first: bool = True) -> DataFrame:
    """Both earnings sheets as the ten published series 'SILVERBLATT_<metric>', nulls dropped.

    Quarters present in both sheets stay duplicated.
    """
    both = earnings_quarterly(cells).unionByName(earnings_actuals(cells))
    out = both.where(F.col("value").isNotNull() & F.col("metric").isin(EARNINGS_METRICS)).select(
        "file_id", "date", F.concat(F.lit(EARNINGS_PREFIX), F.col("metric")).alias("symbol"),
        "metric", "value",
    )
    return out.orderBy(F.col("date").desc()) if newest_first else out


def annual_indicator(cells: DataFrame, sheet: str = FARM_SHEET, pattern: str = FARM_INCOME_PATTERN,
                     symbol: str = FARM_SYMBOL, exclude_pattern: str | None = None) -> DataFrame:
    """One labelled row of a years-across sheet as an annual series dated 1 January."""
    sc = cells_of_sheet(cells, sheet)
    header = (find_year_header(sc).select(
        *SHEET_KEY, F.col("row_idx").alias("hrow"), "first_col"))
    text = strip_ws(F.col("text"))
    year_cols = (
        sc.join(header, SHEET_KEY)
        .where((F.col("row_idx") == F.col("hrow")) & (F.col("col_idx") >= F.col("first_col")))
        .where(~F.lower(text).contains("change") & text.rlike(YEAR_TOKEN_PATTERN))
        .select(*SHEET_KEY, "col_idx", F.regexp_extract(text, YEAR_TOKEN_PATTERN, 1).cast("int").alias("year"))
        .dropDuplicates(["file_id", "sheet_idx", "col_idx"])
    )
    metric = (find_metric_row(sc, pattern, exclude_pattern).select(
        *SHEET_KEY, F.col("row_idx").alias("mrow")))
    values = (
        sc.join(metric, SHEET_KEY).where(F.col("row_idx") == F.col("mrow"))
        .select(*SHEET_KEY, "col_idx", coerce_numeric(F.col("text")).alias("value"))
        .dropDuplicates(["file_id", "sheet_idx", "col_idx"])
    )
    return (
        year_cols.join(values, ["file_id", "sheet_idx", "col_idx"])
        .where(F.col("value").isNotNull())
        .select("file_id", F.make_date(F.col("year"), F.lit(1), F.lit(1)).alias("date"),
                F.lit(symbol).alias("symbol"), F.lit("value").alias("metric"), "value")
    )


def workbook_files(files: DataFrame) -> DataFrame:
    """Landed workbooks ('.xlsx' or '.xls', any case) with their publisher folder."""
    return files.where(extension(F.col("path")).isin(".xlsx", ".xls")).select(
        F.split(F.col("path"), "/").getItem(1).alias("publisher"), "file_id", "path", "modified_at"
    )


def latest_file(files: DataFrame) -> DataFrame:
    """Newest workbook per publisher folder; ties go to the smallest path."""
    order = F.struct((-F.unix_micros("modified_at")).alias("age"), F.col("path"))
    return (
        workbook_files(files)
        .groupBy("publisher")
        .agg(F.min_by(F.struct("file_id", "path", "modified_at"), order).alias("f"))
        .select("publisher", "f.file_id", "f.path", "f.modified_at")
    )


def latest_report_series(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Normalise only the newest workbook of each report publisher.

    The newest file of each publisher is resolved first (one row per publisher folder, a bounded
    lookup), and its id is pushed into the cell scan as a filter.
    """
    newest = {
        r["publisher"]: r["file_id"]
        for r in latest_file(files).where(F.col("publisher").isin(list(REPORT_FOLDERS.values()))).collect()
    }
    out = None
    for source, job in report_jobs(files).items():
        fid = newest.get(REPORT_FOLDERS[source])
        picked = cells.where(F.col("file_id") == F.lit(fid).cast("bigint")) if fid is not None else cells.limit(0)
        part = job(picked).select(F.lit(source).alias("source"), *LONG_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def report_jobs(files: DataFrame) -> dict:
    """The normaliser of each report publisher, as a function of workbook cells."""
    return {
        "baker": rig_counts,
        "finra": lambda cells: margin_statistics(cells, files),
        "sp500": lambda cells: earnings_combined(cells, newest_first=False),
        "usda": annual_indicator,
    }


def report_rows(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of every report layout that the workbooks fit, repeated ones included."""
    parts = [job(cells).select(F.lit(source).alias("source"), *LONG_COLUMNS) for source, job in report_jobs(files).items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


# -- reference SQL (DuckDB, landed tables as views) ------------------------------------------------

RIG_COUNTS_SQL = f"""
WITH s AS (SELECT DISTINCT file_id, sheet_idx, row_idx, col_idx, text FROM sheet_cells
           WHERE sheet = 'US Oil & Gas Split'),
h AS (SELECT file_id, sheet_idx, col_idx, text AS name FROM s WHERE row_idx = 6),
dc AS (SELECT file_id, sheet_idx, min(col_idx) AS date_col FROM h WHERE name = 'Date' GROUP BY ALL),
d AS (SELECT s.file_id, s.sheet_idx, s.row_idx, {_dos_sql('s.text')} AS date
      FROM s JOIN dc ON s.file_id = dc.file_id AND s.sheet_idx = dc.sheet_idx AND s.col_idx = dc.date_col
      WHERE s.row_idx > 6),
m AS (SELECT h.* FROM h LEFT JOIN dc USING (file_id, sheet_idx)
      WHERE h.col_idx IS DISTINCT FROM dc.date_col AND h.name <> 'Date' AND h.name NOT LIKE '%\\%%' ESCAPE '\\')
SELECT b.file_id, d.date, 'BKR_' || m.name AS symbol, 'rig_count' AS metric, {_cn_sql('b.text')} AS value
FROM s b JOIN m ON b.file_id = m.file_id AND b.sheet_idx = m.sheet_idx AND b.col_idx = m.col_idx
LEFT JOIN d ON b.file_id = d.file_id AND b.sheet_idx = d.sheet_idx AND b.row_idx = d.row_idx
WHERE b.row_idx > 6 AND {_cn_sql('b.text')} IS NOT NULL
"""

MARGIN_STATISTICS_SQL = f"""
WITH f AS (SELECT DISTINCT file_id FROM landed_files WHERE starts_with(lower(path), 'landing/finra/')),
s AS (SELECT DISTINCT c.file_id, row_idx, col_idx, text FROM sheet_cells c JOIN f USING (file_id)
      WHERE sheet_idx = 0),
ok AS (SELECT file_id FROM s WHERE row_idx = 0 GROUP BY file_id
       HAVING count(*) = 4 AND count(*) FILTER (WHERE col_idx = 0 AND text = 'Year-Month') = 1),
b AS (SELECT s.file_id, s.row_idx,
             last_day(CAST(try_strptime(regexp_replace(s.text, '^\\s+|\\s+$', '', 'g') || '-01', '%Y-%m-%d') AS DATE)) AS date
      FROM s JOIN ok USING (file_id)
      WHERE s.row_idx > 0 AND s.col_idx = 0
        AND regexp_matches(regexp_replace(s.text, '^\\s+|\\s+$', '', 'g'), '^\\d{{4}}-\\d{{2}}$')),
n AS (SELECT * FROM (VALUES (1, 'FINRA_Margin_Debt'), (2, 'FINRA_Free_Credit_Cash'),
                            (3, 'FINRA_Free_Credit_Margin')) t(col_idx, symbol))
SELECT b.file_id, b.date, n.symbol, 'value' AS metric, {_cn_sql('v.text')} AS value
FROM b JOIN s v ON v.file_id = b.file_id AND v.row_idx = b.row_idx JOIN n ON v.col_idx = n.col_idx
WHERE b.date IS NOT NULL AND {_cn_sql('v.text')} IS NOT NULL
"""

_QUARTERLY_NAMES_SQL = ", ".join(f"({i}, '{n}')" for i, n in enumerate(QUARTERLY_COLUMNS) if i > 0)

EARNINGS_QUARTERLY_SQL = f"""
WITH s AS (SELECT DISTINCT file_id, sheet_idx, row_idx, col_idx, text FROM sheet_cells
           WHERE sheet = 'QUARTERLY DATA'),
r AS (SELECT file_id, sheet_idx, row_idx, {_dos_sql('text')} AS date FROM s
      WHERE col_idx = 0 AND row_idx > 5),
n AS (SELECT * FROM (VALUES {_QUARTERLY_NAMES_SQL}) t(col_idx, metric))
SELECT r.file_id, r.date, n.metric, {_cn_sql('v.text')} AS value
FROM r CROSS JOIN n
LEFT JOIN s v ON v.file_id = r.file_id AND v.sheet_idx = r.sheet_idx AND v.row_idx = r.row_idx
             AND v.col_idx = n.col_idx
WHERE r.date IS NOT NULL
"""

_ACTUALS_NAMES_SQL = ", ".join(f"({i}, '{n}')" for i, n in enumerate(ACTUALS_COLUMNS) if i > 0)

EARNINGS_ACTUALS_SQL = f"""
WITH s AS (SELECT DISTINCT file_id, sheet_idx, row_idx, col_idx, text FROM sheet_cells
           WHERE sheet = 'ESTIMATES&PEs'),
mk AS (SELECT file_id, sheet_idx, min(row_idx) AS marker FROM s
       WHERE col_idx = 0 AND text = 'ACTUALS' GROUP BY ALL),
r AS (SELECT s.file_id, s.sheet_idx, s.row_idx, {_dos_sql('s.text')} AS date
      FROM s JOIN mk USING (file_id, sheet_idx) WHERE s.col_idx = 0 AND s.row_idx > mk.marker),
k AS (SELECT * FROM r WHERE date IS NOT NULL),
u AS (SELECT DISTINCT s.file_id, s.sheet_idx, s.col_idx FROM s JOIN k USING (file_id, sheet_idx, row_idx)),
p AS (SELECT *, dense_rank() OVER (PARTITION BY file_id, sheet_idx ORDER BY col_idx) - 1 AS pos FROM u),
n AS (SELECT * FROM (VALUES {_ACTUALS_NAMES_SQL}) t(pos, metric))
SELECT k.file_id, k.date, n.metric, {_cn_sql('v.text')} AS value
FROM k JOIN p ON p.file_id = k.file_id AND p.sheet_idx = k.sheet_idx
JOIN n ON n.pos = p.pos
LEFT JOIN s v ON v.file_id = k.file_id AND v.sheet_idx = k.sheet_idx AND v.row_idx = k.row_idx
             AND v.col_idx = p.col_idx
"""

ANNUAL_INDICATOR_SQL = f"""
WITH s AS (SELECT DISTINCT file_id, sheet_idx, row_idx, col_idx, text FROM sheet_cells WHERE sheet = 'Sheet1'),
hy AS (SELECT file_id, sheet_idx, row_idx, count(DISTINCT col_idx) AS n, min(col_idx) AS first_col FROM s
       WHERE col_idx > 0 AND regexp_matches(regexp_replace(text, '^\\s+|\\s+$', '', 'g'), '^(19|20)\\d{{2}}[A-Z]?$')
       GROUP BY ALL),
h AS (SELECT file_id, sheet_idx, row_idx AS hrow, first_col FROM (
        SELECT *, row_number() OVER (PARTITION BY file_id, sheet_idx ORDER BY row_idx) AS rn FROM hy WHERE n > 3)
      WHERE rn = 1),
yc AS (SELECT s.file_id, s.sheet_idx, s.col_idx,
              CAST(regexp_extract(regexp_replace(s.text, '^\\s+|\\s+$', '', 'g'), '\\b(19\\d{{2}}|20\\d{{2}})[A-Z]?\\b', 1) AS INTEGER) AS year
       FROM s JOIN h ON s.file_id = h.file_id AND s.sheet_idx = h.sheet_idx AND s.row_idx = h.hrow
       WHERE s.col_idx >= h.first_col AND NOT contains(lower(s.text), 'change')
         AND regexp_matches(regexp_replace(s.text, '^\\s+|\\s+$', '', 'g'), '\\b(19\\d{{2}}|20\\d{{2}})[A-Z]?\\b')),
mr AS (SELECT file_id, sheet_idx, min(row_idx) AS mrow FROM s
       WHERE col_idx = 0 AND regexp_matches(regexp_replace(text, '^\\s+|\\s+$', '', 'g'), '(?i)net\\s+farm\\s+income')
       GROUP BY ALL),
v AS (SELECT s.file_id, s.sheet_idx, s.col_idx, {_cn_sql('s.text')} AS value
      FROM s JOIN mr ON s.file_id = mr.file_id AND s.sheet_idx = mr.sheet_idx AND s.row_idx = mr.mrow)
SELECT yc.file_id, make_date(yc.year, 1, 1) AS date, 'USDA_NET_FARM_INCOME' AS symbol, 'value' AS metric, v.value
FROM yc JOIN v USING (file_id, sheet_idx, col_idx) WHERE v.value IS NOT NULL
"""

LATEST_FILE_SQL = """
SELECT publisher, file_id, path, modified_at FROM (
  SELECT split_part(path, '/', 2) AS publisher, file_id, path, modified_at,
         row_number() OVER (PARTITION BY split_part(path, '/', 2) ORDER BY modified_at DESC, path COLLATE "C") AS rn
  FROM landed_files
  WHERE lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\\.[^.]*)$', 1)) IN ('.xlsx', '.xls'))
WHERE rn = 1
"""
