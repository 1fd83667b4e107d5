"""Sinks: run snapshots with a published 'latest', monthly CSV files and warehouse tables.

Plain Parquet has no transactions, so publishing is explicit: every attempt to write a run goes to
a new folder, and only after that write has committed is its path appended to the store's manifest. "Latest" is resolved from the manifest, never from the folder listing, so a
write that fails midway is never read as latest.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from macrotide.session import path_exists
from macrotide.storage import remove_own

# Name under which the combined observations table is stored (it keeps its own source column).
COMBINED = "combined"
MANIFEST_SCHEMA = "source string, run_id string, rows long, published_at timestamp, path string"


class SnapshotStore:
    """Snapshots laid out as ``<root>/source=<source>/run_id=<run_id>/attempt=<id>/`` (Snappy Parquet)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"

    def run_path(self, source: str, run_id: str) -> str | None:
        """Folder of the last published attempt of a run; None if the run was never published."""
        row = (
            self.manifest().where((F.col("source") == source) & (F.col("run_id") == run_id))
            .agg(F.max_by("path", "published_at").alias("p")).first()
        )
        return row["p"] if row else None

    def write(self, df: DataFrame, source: str, run_id: str, partition_by: str | None = None) -> int:
        """Write one run of a source and publish it as latest. Returns the rows written.

        Writing a published run again puts the new rows in its place once they are complete. A
        failed write and empty input change nothing: what was published stays readable.
        """
        return self.write_observed(df, source, run_id, partition_by=partition_by)["rows"]

    def write_observed(self, df: DataFrame, source: str, run_id: str, *figures: Column, partition_by: str | None = None) -> dict:
        """As :meth:`write`, but return ``rows`` and further aggregates, all gathered while the rows are written."""
        path = f"{self.root}/source={source}/run_id={run_id}/attempt={uuid.uuid4().hex}"
        seen = Observation()
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows"), *figures).write.option("compression", "snappy")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
        found = seen.get
        if not found.get("rows"):
            remove_own(self.spark, path)
            return found | {"rows": 0}
        self._publish(source, run_id, found["rows"], path)
        return found

    def _publish(self, source: str, run_id: str, rows: int, path: str) -> None:
        entry = self.spark.createDataFrame(
            [(source, run_id, rows, _dt.datetime.now(_dt.timezone.utc), path)], MANIFEST_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)

    def manifest(self) -> DataFrame:
        if not path_exists(self.spark, self.manifest_path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)

    def latest_run(self, source: str) -> str | None:
        """The most recently published run of a source (one bounded row from the manifest)."""
        row = (
            self.manifest().where(F.col("source") == source)
            .agg(F.max_by("run_id", F.struct("published_at", "run_id")).alias("r"))
            .first()
        )
        return row["r"] if row else None

    def read(self, source: str, run_id: str | None = None, add_source: bool = True,
             add_run: bool = True) -> DataFrame:
        """Rows of a named run, or of the latest published run when ``run_id`` is None."""
        run = run_id if run_id is not None else self.latest_run(source)
        if run is None:
            raise ValueError(f"no published snapshot for source {source!r}")
        path = self.run_path(source, run)
        if path is None:
            raise ValueError(f"run {run!r} of source {source!r} was never published")
        df = self.spark.read.parquet(path)
        if add_source:
            df = df.withColumn("source", F.lit(source))
        return df.withColumn("run_id", F.lit(run)) if add_run else df


def snapshot_write(spark: SparkSession, df: DataFrame, root: str, source: str, run_id: str) -> DataFrame:
    """Write a run, publish it, and return the latest snapshot of the source read back."""
    store = SnapshotStore(spark, root)
    store.write(df, source, run_id)
    return store.read(source)


def combined_write(spark: SparkSession, obs: DataFrame, root: str, run_id: str) -> DataFrame:
    """Persist the combined table as a run plus a published latest; return latest read back."""
    store = SnapshotStore(spark, root)
    store.write(obs, COMBINED, run_id)
    return store.read(COMBINED, add_source=False)


# -- monthly CSV files ---------------------------------------------------------------------------

MONTH_CSV_SCHEMA = "date date, symbol string, metric string, value double"


def chosen_month_pages(vol: DataFrame) -> DataFrame:
    """Per report month, the page with the latest fetched_at (ties: larger page_id) among pages
    that yield rows."""
    pages = vol.groupBy("page_id", "report_year", "report_month", "fetched_at").agg(F.count(F.lit(1)).alias("n"))
    return (
        pages.groupBy("report_year", "report_month")
        .agg(F.max(F.struct("fetched_at", "page_id")).alias("p"))
        .select(F.col("p.page_id").alias("page_id"))
    )


def monthly_csv_write(spark: SparkSession, vol: DataFrame, root: str) -> DataFrame:
    """One headered CSV per (year, month); a write replaces only the months present.

    ``vol`` holds clearing rows with ``report_year``, ``report_month`` and ``fetched_at``.
    Each month is small (a page's trading days), so one task writes each month's single file.
    """
    chosen = chosen_month_pages(vol)
    rows = vol.join(chosen, "page_id", "left_semi").select(
        F.col("report_year").alias("year"), F.col("report_month").alias("month"),
        "date", "symbol", "metric", "value",
    )
    (
        rows.repartition("year", "month")
        .sortWithinPartitions("year", "month", "date", "metric")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy("year", "month")
        .csv(root)
    )
    return read_month_files(spark, root)


def read_month_files(spark: SparkSession, root: str) -> DataFrame:
    df = spark.read.schema(MONTH_CSV_SCHEMA + ", year int, month int").option("header", True).csv(root)
    return df.select("year", "month", "date", "symbol", "metric", "value")


# -- warehouse -------------------------------------------------------------------------------------

def warehouse_load(spark: SparkSession, obs: DataFrame, symbols: DataFrame, root: str) -> DataFrame:
    """Append observations and symbol metadata to path-based warehouse tables.

    The tables are created by the first append. Observations are range-clustered by
    (date, symbol, source) and symbols by (source, symbol), so files carry tight min/max
    statistics for pruning. Returns the observations table read back.
    """
    obs_path = f"{root}/observations"
    (
        obs.select("date", "symbol", "value", "source", "metric")
        .repartitionByRange("date", "symbol", "source")
        .sortWithinPartitions("date", "symbol", "source")
        .write.mode("append").parquet(obs_path)
    )
    symbol_table_load(spark, symbols, root)
    return spark.read.parquet(obs_path)


def symbol_table_load(spark: SparkSession, symbols: DataFrame, root: str) -> DataFrame:
    """Append the symbol metadata table (source, symbol, description, unit), clustered by
    (source, symbol); return it read back."""
    path = f"{root}/symbols"
    (
        symbols.select("source", "symbol", "description", "unit")
        .repartitionByRange("source", "symbol")
        .sortWithinPartitions("source", "symbol")
        .write.mode("append").parquet(path)
    )
    return spark.read.parquet(path)
