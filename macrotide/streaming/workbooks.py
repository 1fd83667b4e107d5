"""Report workbooks turned into observations as their files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macrotide.plans.reports import LONG_COLUMNS, report_rows
from macrotide.sources.workbooks import BINARY_FILES, CELL_SCHEMA, decode_files
from macrotide.streaming.landing import BATCH_COL, _run, _write_batch, _written

ROWS_SCHEMA = "source string, file_id long, date date, symbol string, metric string, value double, batch_id long"
ERRORS_SCHEMA = "error string, batch_id long"
WORKBOOK_GLOB = "*.[xX][lL][sS][xXmM]"


def _normalise(files: DataFrame, batch_id: int, listing: DataFrame, out_root: str) -> None:
    """Decode a batch of files once, then write its cells, errors and observations, each in place of an earlier try."""
    spark = files.sparkSession
    _write_batch(decode_files(files), batch_id, f"{out_root}/cells")
    cells = _written(spark, f"{out_root}/cells/{BATCH_COL}={batch_id}", CELL_SCHEMA)
    _write_batch(cells.where("error IS NOT NULL").select("error"), batch_id, f"{out_root}/errors")
    _write_batch(report_rows(cells.where("error IS NULL"), listing), batch_id, f"{out_root}/rows")


def stream_report_workbooks(spark: SparkSession, folder: str, listing: DataFrame, out_root: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Observations of every workbook that has landed in ``folder``, each file read once.

    A file is named after its id in ``listing(file_id, path)``, the table of landed files, whose paths tell
    the publisher. It gives the rows of every report layout that it fits, or none. A file that can't be
    decoded is reported by :func:`unreadable_workbooks` and doesn't stop the rest. Partial downloads and
    hidden files don't match the pattern of workbook names. The checkpoint remembers the files, and a
    batch that runs again replaces what it wrote, so a restart neither loses nor repeats a file.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILES).option("pathGlobFilter", WORKBOOK_GLOB)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder).select("path", "content")
    _run(files.writeStream.foreachBatch(lambda df, batch: _normalise(df, batch, listing, out_root)), checkpoint)
    return _written(spark, f"{out_root}/rows", ROWS_SCHEMA).select("source", *LONG_COLUMNS)


def unreadable_workbooks(spark: SparkSession, out_root: str) -> DataFrame:
    """Path and error of every landed file that couldn't be decoded."""
    return _written(spark, f"{out_root}/errors", ERRORS_SCHEMA).select("error")
