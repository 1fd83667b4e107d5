"""Readers for the landed tables of the landing zone.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Readers return lazy DataFrames so
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "series_catalog",
    "series_points",
    "bar_points",
    "landed_files",
    "sheet_cells",
    "volume_pages",
    "download_pages",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "series_catalog")


def series_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "series_points")


def bar_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_points")


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def sheet_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_cells")


def volume_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "volume_pages")


def download_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "download_pages")
