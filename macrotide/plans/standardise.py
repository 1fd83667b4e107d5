"""Standardise one named sheet into a wide table.

The sheet's header row names the columns. Names are cleaned ('Oil-Rigs' -> 'Oil_Rigs'), columns whose
header holds '%' are dropped first (so derived share columns never survive), date columns (a header naming
a date, time, year or month) are read per cell as a serial number or date text, and the remaining columns
are read as numbers and prefixed.

Names are given once for each layout, that is each distinct list of headers, by column position. So a
column has the same name in every row, whichever of its cells are blank. Layouts are templates, of which
there are few; they are all that is fetched to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.dates import date_or_serial
from macrotide.functions.numbers import coerce_numeric
from macrotide.functions.text import clean_column_name
from macrotide.operators.sheets import SHEET_KEY, cells_of_sheet

LAYOUTS = 10_000
DATE_NAME_HINTS = ("date", "time", "year", "month")
#: Columns that every result has; names are told apart without regard to case, as Spark does.
FIXED = ("file_id", "row_idx", "date")


def column_names(headers: list[tuple[int, str]], prefix: str) -> list[tuple[int, str, bool]]:
    """(position, name, whether it holds dates) of the columns of one layout, from their cleaned headers.

    A name that another column has already is numbered ('x', 'x_2'), past every name that a header wants for itself.
    """
    wanted = []
    for position, header in headers:
        dated = any(hint in header.lower() for hint in DATE_NAME_HINTS)
        wanted.append((position, header if dated else prefix + header, dated))
    own, used, out = {name.lower() for _, name, _ in wanted}, set(FIXED), []
    for position, name, dated in wanted:
        told, k = name, 1
        while told.lower() in used or (k > 1 and told.lower() in own):
            k += 1
            told = f"{name}_{k}"
        used.add(told.lower())
        out.append((position, told, dated))
    return out


def sheet_standardise(cells: DataFrame, sheet: str, skip: int, prefix: str) -> DataFrame:
    """Wide table: file_id, row_idx, date, then one column per further date and per prefixed measure.

    ``date`` is the row's first date from the left. If a layout has several date columns, each of them
    also has a column of its own. Rows without any readable cell are kept with nulls.
    """
    spark = cells.sparkSession
    used = cells_of_sheet(cells, sheet).where(F.col("row_idx") >= skip)
    header = F.min(F.when(F.col("row_idx") == skip, F.col("text")))
    columns = used.groupBy(*SHEET_KEY, "col_idx").agg(F.coalesce(header, F.concat(F.lit("Unnamed: "), F.col("col_idx").cast("string"))).alias("text"))
    columns = columns.where(~F.col("text").contains("%"))
    layouts = columns.groupBy(*SHEET_KEY).agg(F.sort_array(F.collect_list(F.struct("col_idx", clean_column_name(F.col("text")).alias("name")))).alias("headers")) \
        .withColumn("layout", F.md5(F.to_json("headers")))
    found = layouts.groupBy("layout").agg(F.any_value("headers").alias("headers")).limit(LAYOUTS + 1).collect()
    if len(found) > LAYOUTS:
        raise ValueError(f"the sheets have more than {LAYOUTS} different header rows")
    named = [(r["layout"], *column) for r in found for column in column_names([tuple(h) for h in r["headers"]], prefix)]
    dated = {}
    for layout, _, _, is_date in named:
        dated[layout] = dated.get(layout, 0) + is_date
    several = {layout for layout, n in dated.items() if n > 1}
    measures = sorted({name for _, _, name, is_date in named if not is_date})
    dates = sorted({name for layout, _, name, is_date in named if is_date and layout in several})

    names = spark.createDataFrame(named, "layout string, col_idx int, name string, dated boolean")
    body = used.where(F.col("row_idx") > skip).join(layouts.select(*SHEET_KEY, "layout"), SHEET_KEY).join(F.broadcast(names), ["layout", "col_idx"])
    body = body.select("file_id", "sheet_idx", "row_idx", "col_idx", "name", "dated", F.when(F.col("dated"), date_or_serial(F.col("text"))).alias("day"),
                       F.when(~F.col("dated"), coerce_numeric(F.col("text"))).alias("number"))
    one = lambda column, name: F.max(F.when(F.col("name") == name, F.col(column))).alias(name)
    first = F.min_by("day", F.when(F.col("day").isNotNull(), F.col("col_idx"))).alias("date")
    return body.groupBy(*SHEET_KEY, "row_idx").agg(first, *[one("day", n) for n in dates], *[one("number", n) for n in measures]).drop("sheet_idx")
