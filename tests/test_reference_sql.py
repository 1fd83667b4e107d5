"""Each query against reference SQL over the same tables (DuckDB), at sf0.01 and on odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from macrotide import jobs
from macrotide.operators import bars, catalog, files, history, observations, pages, series, sheets
from macrotide.plans import reports, volumes
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = {
    "filter_source": (jobs.filter_source, catalog.FILTER_SOURCE_SQL),
    "route_sources": (jobs.route_sources, catalog.ROUTE_SOURCES_SQL),
    "default_start_dates": (jobs.default_start_dates, catalog.DEFAULT_START_DATES_SQL),
    "catalog_stats": (jobs.catalog_stats, catalog.CATALOG_STATS_SQL),
    "validate_date_ranges": (jobs.validate_date_ranges, catalog.VALIDATE_DATE_RANGES_SQL),
    "format_dates": (jobs.format_dates, catalog.FORMAT_DATES_SQL),
    "symbol_metadata": (jobs.symbol_metadata, catalog.SYMBOL_METADATA_SQL),
    "month_spine": (jobs.month_spine, catalog.MONTH_SPINE_SQL),
    "date_spine": (jobs.date_spine, catalog.DATE_SPINE_SQL),
    "parse_dates": (jobs.parse_dates, observations.PARSE_DATES_SQL),
    "coerce_numeric": (jobs.coerce_numeric, observations.COERCE_NUMERIC_SQL),
    "upsert_observations": (jobs.upsert_observations, observations.UPSERT_OBSERVATIONS_SQL),
    "source_stats": (jobs.source_stats, observations.SOURCE_STATS_SQL),
    "source_coverage": (jobs.source_coverage, observations.SOURCE_COVERAGE_SQL),
    "symbol_coverage": (jobs.symbol_coverage, observations.SYMBOL_COVERAGE_SQL),
    "date_bounds": (jobs.date_bounds, observations.DATE_BOUNDS_SQL),
    "series_slice": (jobs.series_slice, observations.SERIES_SLICE_SQL),
    "revision_report": (jobs.revision_report, observations.REVISION_REPORT_SQL),
    "observation_vintages": (jobs.observation_vintages, history.OBSERVATION_VINTAGES_SQL),
    "quarantine_observations": (jobs.quarantine_observations, history.QUARANTINE_OBSERVATIONS_SQL),
    "stream_observations_upsert": (jobs.stream_observations_upsert, observations.UPSERT_OBSERVATIONS_SQL),
    "stream_ingest_bars": (jobs.stream_ingest_bars, bars.CANONICAL_BARS_SQL),
    "sheet_by_index": (lambda spark, root: jobs.sheet_by_index(spark, root).withColumn("failed", F.col("error").isNotNull()).drop("error"),
                       sheets.SHEET_BY_INDEX_SQL),
    "economic_series": (jobs.economic_series, series.ECONOMIC_SERIES_SQL),
    "energy_series": (jobs.energy_series, series.ENERGY_SERIES_SQL),
    "ohlcv_bars": (jobs.ohlcv_bars, series.OHLCV_BARS_SQL),
    "missing_series": (jobs.missing_series, series.MISSING_SERIES_SQL),
    "collection_summary": (jobs.collection_summary, series.COLLECTION_SUMMARY_SQL),
    "melt_long": (jobs.melt_long, bars.MELT_LONG_SQL),
    "null_profile": (jobs.null_profile, bars.NULL_PROFILE_SQL),
    "file_inventory": (jobs.file_inventory, files.FILE_INVENTORY_SQL),
    "expired_files": (jobs.expired_files, files.EXPIRED_FILES_SQL),
    "new_files": (jobs.new_files, files.NEW_FILES_SQL),
    "latest_file": (jobs.latest_file, reports.LATEST_FILE_SQL),
    "find_year_header": (jobs.find_year_header, sheets.FIND_YEAR_HEADER_SQL),
    "find_metric_row": (jobs.find_metric_row, sheets.FIND_METRIC_ROW_SQL),
    "date_or_serial": (jobs.date_or_serial, sheets.DATE_OR_SERIAL_SQL),
    "clean_column_names": (jobs.clean_column_names, sheets.CLEAN_COLUMN_NAMES_SQL),
    "sheet_table": (jobs.sheet_table, sheets.SHEET_TABLE_SQL),
    "rig_counts": (jobs.rig_counts, reports.RIG_COUNTS_SQL),
    "margin_statistics": (jobs.margin_statistics, reports.MARGIN_STATISTICS_SQL),
    "earnings_quarterly": (jobs.earnings_quarterly, reports.EARNINGS_QUARTERLY_SQL),
    "earnings_actuals": (jobs.earnings_actuals, reports.EARNINGS_ACTUALS_SQL),
    "annual_indicator": (jobs.annual_indicator, reports.ANNUAL_INDICATOR_SQL),
    "quarter_ends": (jobs.quarter_ends, volumes.QUARTER_ENDS_SQL),
    "flag_blocked_pages": (jobs.flag_blocked_pages, pages.FLAG_BLOCKED_PAGES_SQL),
}
ORDERED = {"source_coverage"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    root = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    assert_same(job(spark, root), duck(root), sql, ordered=name in ORDERED)


def test_preview_rows_in_key_order(spark):
    root = os.path.join(data_root(), "sf0.01")
    assert_same(jobs.preview_rows(spark, root), duck(root), observations.PREVIEW_ROWS_SQL, ordered=True)
