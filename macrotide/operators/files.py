"""Landing-zone listing operators: inventory, retention report and listing differences."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.urls import extension, last_segment

SPREADSHEET_EXTENSIONS = [".xlsx", ".xlsm", ".xls"]
PARTIAL_SUFFIXES = (".crdownload", ".tmp")
_MICROS_PER_DAY = 86_400_000_000


def file_inventory(files: DataFrame, include_xlsb: bool = False) -> DataFrame:
    """Spreadsheet files with name, size in MB (two places, half away from zero) and extension."""
    exts = SPREADSHEET_EXTENSIONS + ([".xlsb"] if include_xlsb else [])
    ext = extension(F.col("path"))
    return files.where(ext.isin(exts)).select(
        "file_id", "path", last_segment(F.col("path")).alias("name"), "length",
        F.round(F.col("length") / F.lit(1048576.0), 2).alias("size_mb"),
        "modified_at", ext.alias("extension"),
    )


def utc_timestamp(text: str) -> F.Column:
    """A 'yyyy-MM-dd HH:mm:ss' UTC time as a timestamp literal (pushable into scans)."""
    moment = _dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=_dt.timezone.utc)
    return F.lit(moment)


def expired_files(files: DataFrame, as_of: str = "2025-07-01 00:00:00", max_age_days: float = 7,
                  extensions: Iterable[str] | None = None) -> DataFrame:
    """Files whose age at ``as_of`` is strictly over ``max_age_days``. Nothing is deleted.

    The age test is a cutoff on ``modified_at``, so it is pushed into the listing's scan.
    """
    moment = _dt.datetime.strptime(as_of, "%Y-%m-%d %H:%M:%S").replace(tzinfo=_dt.timezone.utc)
    cutoff = moment - _dt.timedelta(microseconds=round(max_age_days * _MICROS_PER_DAY))
    cond = F.col("modified_at") < F.lit(cutoff)
    if extensions is not None:
        cond = cond & extension(F.col("path")).isin([e.lower() for e in extensions])
    return files.where(cond).select("file_id", "path", "modified_at")


def is_partial_or_hidden(path) -> F.Column:
    name = last_segment(path)
    return name.startswith(".") | name.endswith(PARTIAL_SUFFIXES[0]) | name.endswith(PARTIAL_SUFFIXES[1])


def listing_at(files: DataFrame, t: str) -> DataFrame:
    """The landing-zone listing as it stood at time ``t``."""
    return files.where(F.col("modified_at") <= utc_timestamp(t))


def new_files(files: DataFrame, t0: str = "2025-06-30 00:00:00", t1: str = "2025-07-31 00:00:00",
              ext: str | None = None, name_contains: str | None = None) -> DataFrame:
    """Files in the listing at ``t1`` whose path was absent at ``t0``, partial/hidden ignored."""
    before = listing_at(files, t0).select("path").distinct()
    after = listing_at(files, t1).where(~is_partial_or_hidden(F.col("path")))
    if ext is not None:
        after = after.where(extension(F.col("path")) == ext)
    if name_contains is not None:
        after = after.where(last_segment(F.col("path")).contains(name_contains))
    return after.join(before, "path", "left_anti").select("file_id", "path", "length", "modified_at")


# -- reference SQL (DuckDB, landed tables as views) ------------------------------------------------

_NAME_SQL = "regexp_extract(path, '([^/]*)$', 1)"
_EXT_SQL = f"lower(regexp_extract({_NAME_SQL}, '(\\.[^.]*)$', 1))"

FILE_INVENTORY_SQL = f"""
SELECT file_id, path, {_NAME_SQL} AS name, length,
       round(length / 1048576.0, 2) AS size_mb, modified_at, {_EXT_SQL} AS extension
FROM landed_files WHERE {_EXT_SQL} IN ('.xlsx', '.xlsm', '.xls')
"""

EXPIRED_FILES_SQL = """
SELECT file_id, path, modified_at FROM landed_files
WHERE epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(modified_at) > 7 * 86400000000
"""

NEW_FILES_SQL = f"""
SELECT file_id, path, length, modified_at FROM landed_files
WHERE modified_at <= TIMESTAMPTZ '2025-07-31 00:00:00+00'
  AND NOT ({_NAME_SQL} LIKE '.%' OR {_NAME_SQL} LIKE '%.crdownload' OR {_NAME_SQL} LIKE '%.tmp')
  AND path NOT IN (SELECT path FROM landed_files WHERE modified_at <= TIMESTAMPTZ '2025-06-30 00:00:00+00')
"""
