"""Runnable jobs over a folder of landed tables: each takes ``(spark, root)``.

``root`` holds the landed tables as ``<root>/<name>.parquet``. Parameters take the documented
defaults; call the underlying operators directly for other values. Jobs that write (snapshots,
month files, warehouse tables, stream sinks) write into a fresh folder under the session's
shared work folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.operators import bars as B
from macrotide.operators import catalog as C
from macrotide.operators import files as FL
from macrotide.operators import history as H
from macrotide.operators import observations as O
from macrotide.operators import pages as P
from macrotide.operators import reshape as RS
from macrotide.operators import series as S
from macrotide.operators import sheets as SH
from macrotide.plans import collect as CO
from macrotide.plans import combine as CB
from macrotide.plans import merged as M
from macrotide.plans import publish as PB
from macrotide.plans import reports as R
from macrotide.plans import sinks as K
from macrotide.plans import standardise as ST
from macrotide.plans import volumes as V
from macrotide.session import fresh_dir, is_folder
from macrotide.sources import landed as L
from macrotide.streaming import landing as STR

AS_OF = "2026-12-31"


def _utc(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _obs(spark: SparkSession, root: str) -> DataFrame:
    return O.upsert_observations(L.series_points(_utc(spark), root))


def _landed(spark: SparkSession, root: str) -> CB.Landed:
    return CB.Landed.read(_utc(spark), root)


# -- catalog ---------------------------------------------------------------------------------------

def filter_source(spark, root):
    return C.filter_source(L.catalog(spark, root), "fred")


def route_sources(spark, root):
    return C.route_sources(L.catalog(spark, root), None)


def default_start_dates(spark, root):
    return C.default_start_dates(L.catalog(spark, root))


def prepare_catalog(spark, root):
    return C.prepare_catalog(L.catalog(spark, root), "yahoo", "1990-01-01")


def validate_date_ranges(spark, root):
    return C.validate_date_ranges(L.catalog(spark, root))


def date_spine(spark, root):
    return C.date_spine(L.catalog(spark, root), "M")


def month_spine(spark, root):
    return C.month_spine(L.catalog(spark, root), AS_OF)


def format_dates(spark, root):
    return C.format_dates(L.catalog(spark, root))


def catalog_stats(spark, root):
    return C.catalog_stats(L.catalog(spark, root))


def symbol_metadata(spark, root):
    """The warehouse symbol table appended from the catalog and read back."""
    out = fresh_dir(spark, "warehouse")
    return K.symbol_table_load(spark, C.symbol_metadata(L.catalog(spark, root)), out) \
        .select("symbol", "source", "description", "unit")


# -- observations ----------------------------------------------------------------------------------

def upsert_observations(spark, root):
    """Merge every landed narrow-series row into a canonical table and read it back."""
    table = M.observations_table(spark, fresh_dir(spark, "canonical"))
    table.merge(O.points_as_candidates(O.clean_points(L.series_points(_utc(spark), root))))
    return table.read()


def observation_vintages(spark, root):
    """Every value that each observation has had, with the time span in which it was the newest known."""
    return H.observation_vintages(L.series_points(_utc(spark), root))


def quarantine_observations(spark, root):
    """Every landed row written to either the clean or the quarantined part of one snapshot; returns the latter."""
    store = K.SnapshotStore(spark, PB.snapshot_root(spark))
    points = L.series_points(_utc(spark), root)
    store.write(H.sorted_points(points), "sorted_points", "all", partition_by="quarantined")
    return store.read("sorted_points", "all", add_source=False, add_run=False).where("quarantined = 'true'") \
        .select(*points.columns, "date_fault", "value_fault")


def revision_report(spark, root):
    return O.revision_report(L.series_points(_utc(spark), root))


def series_slice(spark, root):
    return O.series_slice(_obs(spark, root), ["TRX10QD"], "2020-01-01", "2024-12-31", True)


def source_stats(spark, root):
    return O.source_stats(_obs(spark, root))


def source_coverage(spark, root):
    return O.source_coverage(_obs(spark, root))


def symbol_coverage(spark, root):
    return O.symbol_coverage(_obs(spark, root), None)


def date_bounds(spark, root):
    return O.date_bounds(_obs(spark, root))


def preview_rows(spark, root):
    return O.preview_rows(_obs(spark, root), 10)


def approx_source_coverage(spark, root):
    return O.approx_source_coverage(L.series_points(spark, root))


def approx_value_quantiles(spark, root):
    return O.approx_value_quantiles(_obs(spark, root))


def parse_dates(spark, root):
    from pyspark.sql import functions as F

    from macrotide.functions.dates import parse_dates as pd_

    raw = L.series_points(spark, root).select(F.col("obs_date").alias("raw")).where("raw IS NOT NULL").distinct()
    return raw.select("raw", pd_(F.col("raw")).alias("date"))


def coerce_numeric(spark, root):
    from pyspark.sql import functions as F

    from macrotide.functions.numbers import coerce_numeric as cn

    raw = L.series_points(spark, root).select(F.col("value").alias("raw")).where("raw IS NOT NULL").distinct()
    return raw.select("raw", cn(F.col("raw")).alias("value"))


# -- per-collector extraction ----------------------------------------------------------------------

def _narrow_published(spark, root, source):
    cat, points = L.catalog(spark, root), L.series_points(_utc(spark), root)
    rows = S.extract_narrow(cat, points, [source], AS_OF).drop("source")
    snap_root, run = PB.snapshot_root(spark), PB.run_id_now()
    out = PB.publish(spark, rows, source, run, snap_root)
    missing = S.requested_symbols(cat, source).join(
        out.select(F.col("series_id").alias("symbol")).distinct(), "symbol", "left_anti").select("symbol")
    PB.write_side_table(missing, snap_root, "missing", source, run)
    return out


def economic_series(spark, root):
    """fred series from each catalog start to as_of, written as the run's fred snapshot."""
    return _narrow_published(spark, root, "fred")


def energy_series(spark, root):
    """eia series from each catalog start to as_of, written as the run's eia snapshot."""
    return _narrow_published(spark, root, "eia")


def ohlcv_bars(spark, root):
    """Daily yahoo bars from each catalog start to as_of, written as the run's yahoo snapshot."""
    rows = S.ohlcv_bars(L.catalog(spark, root), L.bar_points(_utc(spark), root), AS_OF)
    return PB.publish(spark, rows, "yahoo")


def missing_series(spark, root):
    return S.missing_series(L.catalog(spark, root), L.series_points(_utc(spark), root),
                            L.bar_points(spark, root), AS_OF)


def union_series(spark, root):
    return S.union_series(L.catalog(spark, root), L.series_points(_utc(spark), root),
                          L.bar_points(spark, root), AS_OF)


def collection_summary(spark, root):
    return S.collection_summary(spark, L.catalog(spark, root), L.series_points(_utc(spark), root),
                                L.bar_points(spark, root), AS_OF)


def validate_source(spark, root):
    return S.validate_source(L.series_points(_utc(spark), root), L.bar_points(spark, root))


# -- price bars --------------------------------------------------------------------------------------

def melt_long(spark, root):
    return B.melt_long(L.bar_points(_utc(spark), root), ["symbol", "ts"], B.BAR_VALUE_COLUMNS)


def standardise_wide(spark, root):
    """Every measure of every landed bar as a long row with its UTC date, missing values dropped."""
    ids = ["symbol", "ts", "run_id", "fetched_at"]
    bars = RS.drop_percent_columns(RS.prefix_columns(L.bar_points(_utc(spark), root), "YAHOO_", exclude=ids))
    rows = B.melt_long(bars, ids).where("value IS NOT NULL")
    return rows.select(F.to_date("ts").alias("date"), "symbol", "metric", "value", "run_id", "fetched_at")


def null_profile(spark, root):
    return B.null_profile(L.bar_points(spark, root))


def numeric_columns(spark, root):
    return B.numeric_columns(spark, L.bar_points(spark, root), ["date"])


def detect_date_columns(spark, root):
    return B.detect_date_columns(L.bar_points(spark, root))


def add_business_days(spark, root):
    from pyspark.sql import functions as F

    from macrotide.functions.dates import add_business_days as abd, utc_date

    days = L.bar_points(spark, root).select(utc_date(F.col("ts")).alias("date")).distinct()
    return days.select("date", abd(F.col("date"), 1).alias("result"))


# -- workbook cells --------------------------------------------------------------------------------

def find_year_header(spark, root):
    return SH.find_year_header(L.sheet_cells(spark, root))


def find_metric_row(spark, root):
    return SH.find_metric_row(L.sheet_cells(spark, root), SH.FARM_INCOME_PATTERN, None)


def sheet_table(spark, root):
    return SH.sheet_table(L.sheet_cells(spark, root), R.RIG_SHEET, R.RIG_SKIP, True)


def sheet_by_index(spark, root):
    """The first sheet of every workbook under the names of the margin-statistics columns."""
    return SH.sheet_by_index(L.sheet_cells(spark, root), 0, ["year_month", *R.MARGIN_SYMBOLS])


def date_or_serial(spark, root):
    return SH.first_column_dates(L.sheet_cells(spark, root))


def clean_column_names(spark, root):
    return SH.clean_column_names(L.sheet_cells(spark, root))


def sheet_standardise(spark, root):
    return ST.sheet_standardise(L.sheet_cells(spark, root), R.RIG_SHEET, R.RIG_SKIP, "BKR_")


def rig_counts(spark, root):
    """Rig-count workbooks as long rows, written as the run's baker snapshot."""
    return PB.publish(spark, R.rig_counts(L.sheet_cells(spark, root)), "baker")


def margin_statistics(spark, root):
    """Margin-statistics workbooks as month-end rows, written as the run's finra snapshot."""
    rows = R.margin_statistics(L.sheet_cells(spark, root), L.landed_files(spark, root))
    return PB.publish(spark, rows, "finra")


def earnings_quarterly(spark, root):
    return R.earnings_quarterly(L.sheet_cells(spark, root))


def earnings_actuals(spark, root):
    return R.earnings_actuals(L.sheet_cells(spark, root))


def earnings_combined(spark, root):
    """The ten published earnings series, written as the run's sp500 snapshot, newest first."""
    rows = R.earnings_combined(L.sheet_cells(spark, root), newest_first=False)
    return PB.publish(spark, rows, "sp500").orderBy(F.col("date").desc(), *[c for c in ("file_id", "metric", "symbol") if c in rows.columns])


def annual_indicator(spark, root):
    """Farm income as an annual series, written as the run's usda snapshot."""
    return PB.publish(spark, R.annual_indicator(L.sheet_cells(spark, root)), "usda")


def latest_report_series(spark, root):
    return R.latest_report_series(L.sheet_cells(spark, root), L.landed_files(spark, root))


# -- files -----------------------------------------------------------------------------------------

def file_inventory(spark, root):
    return FL.file_inventory(L.landed_files(_utc(spark), root), False)


def expired_files(spark, root):
    return FL.expired_files(L.landed_files(_utc(spark), root), "2025-07-01 00:00:00", 7, None)


def new_files(spark, root):
    return FL.new_files(L.landed_files(_utc(spark), root), "2025-06-30 00:00:00", "2025-07-31 00:00:00")


def latest_file(spark, root):
    return R.latest_file(L.landed_files(spark, root))


# -- pages -----------------------------------------------------------------------------------------

def html_table_cells(spark, root):
    return P.html_table_cells(L.volume_pages(spark, root))


def html_links(spark, root):
    return P.html_links(L.download_pages(spark, root), "margin statistics", False)


def first_download_link(spark, root):
    return P.first_download_link(L.download_pages(spark, root), "excel_ci", "Farm Income")


def url_filenames(spark, root):
    return P.url_filenames(L.download_pages(spark, root), True, "usda_downloaded_data.xlsx")


def flag_blocked_pages(spark, root):
    return P.flag_blocked_pages(L.download_pages(spark, root), L.volume_pages(spark, root))


def clearing_volumes(spark, root):
    """Daily clearing volumes, written as the run's occ snapshot and as month CSV files."""
    vol = V.clearing_volumes(L.volume_pages(_utc(spark), root), with_month=True)
    snap_root = PB.snapshot_root(spark)
    out = PB.publish(spark, vol, "occ", PB.run_id_now(), snap_root)
    K.monthly_csv_write(spark, out, f"{snap_root}/_months/occ")
    return out.select(*V.VOLUME_COLUMNS)


def metric_summary(spark, root):
    return V.metric_summary(V.clearing_volumes(L.volume_pages(spark, root)))


def monthly_counts(spark, root):
    return V.monthly_counts(V.clearing_volumes(L.volume_pages(spark, root)))


def value_profile(spark, root):
    return V.value_profile(V.clearing_volumes(L.volume_pages(spark, root)))


def quarter_ends(spark, root):
    return V.quarter_ends(L.volume_pages(spark, root))


def monthly_csv_write(spark, root):
    vol = V.clearing_volumes(L.volume_pages(_utc(spark), root), with_month=True)
    return K.monthly_csv_write(spark, vol, fresh_dir(spark, "clearing_months"))


# -- combined table and reports ---------------------------------------------------------------------

def combine_sources(spark, root):
    return CB.combine_sources(_landed(spark, root), AS_OF)


def canonical_observations(spark, root):
    """The one table that users query, written as a snapshot and published as its latest."""
    return PB.publish(spark, CB.canonical_observations(_landed(spark, root), AS_OF), "canonical")


def latest_values(spark, root):
    return CB.latest_values(CB.combine_sources(_landed(spark, root), AS_OF))


def monthly_panel(spark, root):
    """Every series of every source at one monthly frequency, with its change from a year earlier."""
    return CB.monthly_panel(CB.combine_sources(_landed(spark, root), AS_OF))


def seasonal_adjustment(spark, root):
    """Economic and energy series by month, without their yearly pattern."""
    landed = _landed(spark, root)
    narrow = S.extract_narrow(landed.catalog, landed.points, ["fred", "eia"], AS_OF)
    return CB.seasonal_adjustment(CB.monthly_panel(narrow.select("source", F.col("series_id").alias("symbol"), F.lit("value").alias("metric"), "date", "value")))


def run_summary(spark, root):
    return CB.run_summary(CB.combine_sources(_landed(spark, root), AS_OF))


# -- sinks -----------------------------------------------------------------------------------------

def snapshot_write(spark, root):
    rows = S.economic_series(L.catalog(spark, root), L.series_points(_utc(spark), root), AS_OF)
    return K.snapshot_write(spark, rows, fresh_dir(spark, "snapshots"), "fred", "r1")


def combined_write(spark, root):
    obs = CB.combine_sources(_landed(spark, root), AS_OF)
    return K.combined_write(spark, obs, fresh_dir(spark, "combined"), "r1")


def warehouse_load(spark, root):
    landed = _landed(spark, root)
    obs = CB.combine_sources(landed, AS_OF)
    return K.warehouse_load(spark, obs, C.symbol_metadata(landed.catalog), fresh_dir(spark, "warehouse"))


def collect_all_sources(spark, root):
    status, _summary = CO.collect_all(spark, _landed(spark, root), fresh_dir(spark, "collection"),
                                      "r1", None, AS_OF)
    return status


# -- streams ---------------------------------------------------------------------------------------

def _stream_args(spark, root, table):
    """Folder, file pattern and schema of a landed table, be it one file or a folder of part files."""
    schema = L.read_table(spark, root, table).schema
    path = f"{root.rstrip('/')}/{table}.parquet"
    return (path, "*.parquet", schema) if is_folder(spark, path) else (root, f"{table}.parquet", schema)


def ingest_new_files(spark, root):
    folder, glob, schema = _stream_args(_utc(spark), root, "series_points")
    out = fresh_dir(spark, "ingest")
    return STR.ingest_new_files(spark, folder, glob, schema, f"{out}/rows", f"{out}/_checkpoint")


def stream_observations_upsert(spark, root):
    folder, glob, schema = _stream_args(_utc(spark), root, "series_points")
    out = fresh_dir(spark, "canonical")
    return STR.stream_observations_upsert(spark, folder, glob, schema, f"{out}/table", f"{out}/_checkpoint")


def stream_ingest_bars(spark, root):
    """One canonical table of daily price bars, kept current while landed bars arrive."""
    folder, glob, schema = _stream_args(_utc(spark), root, "bar_points")
    out = fresh_dir(spark, "bars")
    return STR.stream_ingest_bars(spark, folder, glob, schema, f"{out}/table", f"{out}/_checkpoint")


def stream_latest_values(spark, root):
    folder, glob, schema = _stream_args(_utc(spark), root, "series_points")
    out = fresh_dir(spark, "latest")
    return STR.stream_latest_values(spark, folder, glob, schema, out, f"{out}/_checkpoint")


def stream_clearing_volumes(spark, root):
    folder, glob, schema = _stream_args(_utc(spark), root, "volume_pages")
    out = fresh_dir(spark, "clearing")
    return STR.stream_clearing_volumes(spark, folder, glob, schema, out, f"{out}/_checkpoint")
