"""Operators over the workbook cell table (one row per non-blank cell, zero-based positions).

Report sheets are addressed by position, never by arrival order. The one shuffle most layouts
need groups a sheet's cells into rows keyed by (file_id, sheet_idx, row_idx); a row is bounded
by the sheet's width, so no group grows with the data. Per-sheet anchors (header row, marker
row, column lists) are partial aggregates with one row per sheet. They are joined back with plain
equi-joins: adaptive execution measures them after their shuffle and turns the join into a
broadcast join when they are small, and keeps a sort-merge join when they are not, without
computing the anchors twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.functions.dates import date_or_serial
from macrotide.functions.dates import date_or_serial_sql as _dos_sql
from macrotide.functions.text import clean_column_name, strip_ws

SHEET_KEY = ["file_id", "sheet_idx"]
ROW_KEY = ["file_id", "sheet_idx", "row_idx"]
# A header cell naming a year: 19xx or 20xx plus at most one capital letter ('2025F').
YEAR_HEADER_PATTERN = r"^(19|20)\d{2}[A-Z]?$"
# A year token inside a header label; the first one gives the column's year.
YEAR_TOKEN_PATTERN = r"\b(19\d{2}|20\d{2})[A-Z]?\b"
FARM_INCOME_PATTERN = r"(?i)net\s+farm\s+income"


def cells_of_sheet(cells: DataFrame, sheet: str) -> DataFrame:
    """Cells of sheets with exactly this name (a pushed-down equality filter)."""
    return cells.where(F.col("sheet") == sheet)


def sheet_rows(cells: DataFrame) -> DataFrame:
    """One row per sheet row with its cells as a map col_idx -> text.

    Exact copies of a cell collapse in the set before the map is built.
    """
    return cells.groupBy("file_id", "sheet", "sheet_idx", "row_idx").agg(
        F.map_from_entries(F.collect_set(F.struct("col_idx", "text"))).alias("cells")
    )


def cell(row_cells: Column, col_idx) -> Column:
    return F.try_element_at(row_cells, col_idx if isinstance(col_idx, Column) else F.lit(col_idx))


def find_year_header(cells: DataFrame) -> DataFrame:
    """Per sheet: the first row with more than three year cells past column 0, and its first
    year column. Year cells are counted by distinct column so exact copies do not count twice."""
    years = cells.where((F.col("col_idx") > 0) & strip_ws(F.col("text")).rlike(YEAR_HEADER_PATTERN))
    per_row = years.groupBy("file_id", "sheet_idx", "sheet", "row_idx").agg(
        F.count_distinct("col_idx").alias("n"), F.min("col_idx").alias("first_col")
    )
    return (
        per_row.where(F.col("n") > 3)
        .groupBy("file_id", "sheet_idx", "sheet")
        .agg(F.min(F.struct("row_idx", "first_col")).alias("h"))
        .select("file_id", "sheet_idx", "sheet", "h.row_idx", "h.first_col")
    )


def find_metric_row(cells: DataFrame, pattern: str = FARM_INCOME_PATTERN,
                    exclude_pattern: str | None = None) -> DataFrame:
    """Per sheet: the first row whose trimmed column-0 label matches ``pattern``."""
    label = strip_ws(F.col("text"))
    match = label.rlike(pattern)
    if exclude_pattern:
        match = match & ~label.rlike(exclude_pattern)
    return (
        cells.where((F.col("col_idx") == 0) & match)
        .select("file_id", "sheet_idx", "row_idx", label.alias("label"))
        .groupBy(*SHEET_KEY)
        .agg(F.min(F.struct("row_idx", "label")).alias("m"))
        .select("file_id", "sheet_idx", "m.row_idx", "m.label")
    )


def sheet_table(cells: DataFrame, sheet: str, skip: int = 0, header: bool = True) -> DataFrame:
    """Body cells of one named sheet paired with their column names.

    With ``header`` the row at ``skip`` names the columns ('Unnamed: <col_idx>' where it has no
    cell) and the body starts after it; without, the body starts at ``skip`` and columns are
    named by position.
    """
    sc = cells_of_sheet(cells, sheet)
    if not header:
        return sc.where(F.col("row_idx") >= skip).select(
            "file_id", "row_idx", F.col("col_idx").cast("string").alias("column"), "text", "kind"
        )
    head = (
        sc.where(F.col("row_idx") == skip)
        .groupBy("file_id", "sheet_idx", "col_idx").agg(F.min("text").alias("column"))
    )
    body = sc.where(F.col("row_idx") > skip)
    return (
        body.join(head, ["file_id", "sheet_idx", "col_idx"], "left")
        .select(
            "file_id", "row_idx",
            F.coalesce(F.col("column"), F.concat(F.lit("Unnamed: "), F.col("col_idx").cast("string")))
            .alias("column"),
            "text", "kind",
        )
    )


def sheet_by_index(cells: DataFrame, index: int, names: list[str], skip: int = 0, header: bool = True) -> DataFrame:
    """Body cells of the sheet at position ``index`` of every workbook, under the supplied column names.

    The sheet must be exactly as wide as there are names, counted from row ``skip`` on. A workbook that
    isn't, or has no such sheet, gives one row with its ``error`` and doesn't stop the others. With
    ``header`` the row at ``skip`` is a header whose texts are ignored.
    """
    sheet = cells.where((F.col("sheet_idx") == index) & (F.col("row_idx") >= skip))
    within = (F.col("sheet_idx") == index) & (F.col("row_idx") >= skip)
    widths = cells.groupBy("file_id").agg((F.max(F.when(within, F.col("col_idx"))) + 1).alias("width"))
    fits = F.col("width") == len(names)
    column = F.get(F.array(*[F.lit(n) for n in names]), F.col("col_idx"))
    body = sheet.where(F.col("row_idx") > skip) if header else sheet
    read = body.join(widths.where(fits), "file_id").select(
        "file_id", "row_idx", column.alias("column"), "text", "kind", F.lit(None).cast("string").alias("error"))
    told = F.when(F.col("width").isNull(), F.lit(f"no cells in sheet {index} from row {skip} on")).otherwise(
        F.format_string(f"sheet {index} has %d columns instead of {len(names)}", "width"))
    none = F.lit(None)
    wrong = widths.where(~F.coalesce(fits, F.lit(False))).select(
        "file_id", none.cast("int").alias("row_idx"), none.cast("string").alias("column"), none.cast("string").alias("text"),
        none.cast("string").alias("kind"), told.alias("error"))
    return read.unionByName(wrong)


def first_column_dates(cells: DataFrame) -> DataFrame:
    """Every column-0 cell read as a date, serial number or date text, decided per cell."""
    return (
        cells.where(F.col("col_idx") == 0)
        .select("file_id", "sheet_idx", "row_idx", "text", date_or_serial(F.col("text")).alias("date"))
        .dropDuplicates(["file_id", "sheet_idx", "row_idx"])
    )


def clean_column_names(cells: DataFrame) -> DataFrame:
    """Distinct string cell texts with their cleaned column names."""
    return (
        cells.where(F.col("kind") == "string").select(F.col("text").alias("raw")).distinct()
        .select("raw", clean_column_name(F.col("raw")).alias("cleaned"))
    )


# -- reference SQL (DuckDB, landed tables as views) ------------------------------------------------

_TRIM = r"regexp_replace(text, '^\s+|\s+$', '', 'g')"

FIND_YEAR_HEADER_SQL = f"""
WITH y AS (
  SELECT file_id, sheet_idx, sheet, row_idx, count(DISTINCT col_idx) AS n, min(col_idx) AS first_col
  FROM sheet_cells WHERE col_idx > 0 AND regexp_matches({_TRIM}, '^(19|20)\\d{{2}}[A-Z]?$')
  GROUP BY ALL)
SELECT file_id, sheet_idx, sheet, row_idx, first_col FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id, sheet_idx, sheet ORDER BY row_idx) AS rn
  FROM y WHERE n > 3) WHERE rn = 1
"""

FIND_METRIC_ROW_SQL = f"""
SELECT file_id, sheet_idx, row_idx, label FROM (
  SELECT file_id, sheet_idx, row_idx, {_TRIM} AS label,
         row_number() OVER (PARTITION BY file_id, sheet_idx ORDER BY row_idx) AS rn
  FROM sheet_cells WHERE col_idx = 0 AND regexp_matches({_TRIM}, '(?i)net\\s+farm\\s+income'))
WHERE rn = 1
"""

DATE_OR_SERIAL_SQL = f"""
SELECT DISTINCT file_id, sheet_idx, row_idx, text, {_dos_sql('text')} AS date
FROM sheet_cells WHERE col_idx = 0
"""

CLEAN_COLUMN_NAMES_SQL = f"""
SELECT raw, replace(regexp_replace(regexp_replace({_TRIM.replace('text', 'raw')}, '[ \\-]', '_', 'g'),
                                   '[()\\[\\]]', '', 'g'), '%', 'pct') AS cleaned
FROM (SELECT DISTINCT text AS raw FROM sheet_cells WHERE kind = 'string')
"""

SHEET_TABLE_SQL = """
WITH s AS (SELECT * FROM sheet_cells WHERE sheet = 'US Oil & Gas Split'),
h AS (SELECT file_id, sheet_idx, col_idx, min(text) AS name FROM s WHERE row_idx = 6 GROUP BY ALL)
SELECT s.file_id, s.row_idx, coalesce(h.name, 'Unnamed: ' || CAST(s.col_idx AS VARCHAR)) AS "column",
       s.text, s.kind
FROM s LEFT JOIN h USING (file_id, sheet_idx, col_idx) WHERE s.row_idx > 6
"""

SHEET_BY_INDEX_SQL = """
WITH w AS (SELECT file_id, max(col_idx) FILTER (WHERE sheet_idx = 0) + 1 AS width FROM sheet_cells GROUP BY file_id),
n AS (SELECT * FROM (VALUES (0, 'year_month'), (1, 'FINRA_Margin_Debt'), (2, 'FINRA_Free_Credit_Cash'),
                            (3, 'FINRA_Free_Credit_Margin')) t(col_idx, name))
SELECT c.file_id, c.row_idx, n.name AS "column", c.text, c.kind, false AS failed
FROM sheet_cells c JOIN w ON w.file_id = c.file_id AND w.width = 4 JOIN n ON n.col_idx = c.col_idx
WHERE c.sheet_idx = 0 AND c.row_idx > 0
UNION ALL SELECT file_id, NULL, NULL, NULL, NULL, true FROM w WHERE width IS DISTINCT FROM 4
"""
