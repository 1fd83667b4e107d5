"""The series catalog as a hand-kept CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_SCHEMA = (
    "symbol string, source string, description string, label_y string, "
    "float_expense_ratio double, date_series_start string, date_series_end string"
)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered catalog CSV with quoted multi-line fields and doubled inner quotes.

    ``multiLine`` keeps a quoted record that spans lines as one row. A missing file raises.
    """
    return (
        spark.read.schema(CATALOG_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_catalog_csv(df: DataFrame, path: str) -> None:
    """Write catalog rows as CSV with every text field quoted and inner quotes doubled.

    White space at either end of a value is kept (the writer would trim it by default).
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
