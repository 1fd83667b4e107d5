"""Edge cases on small made-up inputs built by each test (odd rows included)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from macrotide import jobs
from macrotide.operators import catalog as C
from macrotide.operators import observations as O
from macrotide.plans import combine as CB
from macrotide.plans import reports as R
from macrotide.plans import sinks as K
from macrotide.plans import standardise as ST
from macrotide.operators.sheets import find_year_header
from tests.conftest import data_root

TS = dt.datetime
CELLS = "file_id long, sheet string, sheet_idx int, row_idx int, col_idx int, text string, kind string"
POINTS = "series_id string, source string, obs_date string, value string, run_id long, fetched_at timestamp"


def test_upsert_tie_rules(spark):
    t1, t2 = TS(2025, 1, 1, 10), TS(2025, 1, 2, 10)
    rows = [
        ("A", " FRED", "2024-01-05", "1.0", 1, t1),
        ("A", "fred", "01/05/2024", "2.0", 2, t2),      # newer fetch wins
        ("A", "fred", "2024-01-05", "9.0", 1, t1),      # older fetch loses whatever its value
        ("B", "fred", "2024-01-05", "3.0", 5, t1),
        ("B", "fred", "2024-01-05", "4.0", 6, t1),      # same fetch time: larger run wins
        ("C", "eia", "2024-01-05", "5.0", 7, t1),
        ("C", "eia", "2024-01-05", "6.0", 7, t1),       # same fetch and run: larger value wins
        ("C", "eia", "2024-01-05", "6.0", 7, t1),       # exact duplicate counts once
        ("D", "fred", "2024-01-05", "1,234", 1, t1),    # unreadable value dropped
        ("D", "fred", "2023-02-30", "1", 1, t1),        # impossible date dropped
        ("a", "fred", "2024-01-05", " 7 ", 1, t1),      # symbols keep their case
    ]
    out = O.upsert_observations(spark.createDataFrame(rows, POINTS))
    got = {(r["source"], r["symbol"]): (r["value"], r["run_id"]) for r in out.collect()}
    assert got == {("fred", "A"): (2.0, 2), ("fred", "B"): (4.0, 6), ("eia", "C"): (6.0, 7),
                   ("fred", "a"): (7.0, 1)}
    again = O.upsert_observations(spark.createDataFrame(rows[:3], POINTS), existing=out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_revision_report_first_and_last(spark):
    t1, t2, t3 = TS(2025, 1, 1), TS(2025, 2, 1), TS(2025, 3, 1)
    rows = [("A", "fred", "2024-01-05", "1", 1, t1), ("A", "fred", "2024-01-05", "2", 2, t2),
            ("A", "fred", "2024-01-05", "3", 3, t3), ("B", "fred", "2024-01-05", "1", 1, t1),
            ("B", "fred", "2024-01-05", "1", 2, t2)]
    got = [r.asDict() for r in O.revision_report(spark.createDataFrame(rows, POINTS)).collect()]
    assert got == [{"source": "fred", "series_id": "A", "date": dt.date(2024, 1, 5), "first_value": 1.0,
                    "last_value": 3.0, "values": 3, "landings": 3}]


def _earnings_cells(spark, with_marker=True, fid=1):
    rows = []
    for r, label in enumerate(["t0", "t1", "t2", "t3", "t4", "hdr"]):
        rows.append((fid, "QUARTERLY DATA", 0, r, 0, label, "string"))
    rows += [(fid, "QUARTERLY DATA", 0, 6, 0, "2024-03-31 00:00:00", "date"),
             (fid, "QUARTERLY DATA", 0, 6, 1, "55.5", "number"),
             (fid, "QUARTERLY DATA", 0, 6, 7, "5000", "number")]
    rows += [(fid, "ESTIMATES&PEs", 1, 0, 0, "Date", "string"),
             (fid, "ESTIMATES&PEs", 1, 1, 0, "2025-12-31 00:00:00", "date"),
             (fid, "ESTIMATES&PEs", 1, 1, 2, "70", "number")]
    if with_marker:
        rows.append((fid, "ESTIMATES&PEs", 1, 2, 0, "ACTUALS", "string"))
    rows += [(fid, "ESTIMATES&PEs", 1, 3, 0, "45382", "number"),            # 2024-03-31 as a serial
             (fid, "ESTIMATES&PEs", 1, 3, 2, "5100", "number"),             # col 1 empty: spacer
             (fid, "ESTIMATES&PEs", 1, 3, 3, "55.5", "number"),
             (fid, "ESTIMATES&PEs", 1, 3, 4, "#N/A", "error"),
             (fid, "ESTIMATES&PEs", 1, 4, 0, "3/31/2025 (Prelim.)", "string"),
             (fid, "ESTIMATES&PEs", 1, 4, 3, "60", "number")]
    return rows


def test_earnings_marker_spacer_and_overlap(spark):
    cells = spark.createDataFrame(_earnings_cells(spark, True, 1) + _earnings_cells(spark, False, 2), CELLS)
    act = sorted((r["file_id"], r["metric"], r["value"]) for r in R.earnings_actuals(cells).collect())
    # spacer column 1 removed: cols 2, 3, 4 become sp500_price, op_eps, ar_eps; file 2 has no marker
    assert act == [(1, "ar_earnings_per_share", None), (1, "op_earnings_per_share", 55.5),
                   (1, "sp500_price", 5100.0)]
    both = R.earnings_combined(cells).where(F.col("file_id") == 1)
    shared = both.where(F.col("metric") == "op_earnings_per_share").collect()
    assert len(shared) == 2 and {r["date"] for r in shared} == {dt.date(2024, 3, 31)}


def test_year_header_needs_more_than_three(spark):
    rows = [(1, "Sheet1", 0, 0, c, y, "number") for c, y in enumerate(["x", "2021", "2022", "2023"])]
    rows += [(1, "Sheet1", 0, 2, c, y, "string") for c, y in enumerate(["", "2022", "2023", "2024F", "2025F",
                                                                          "Change 2024-25"])]
    rows += [(1, "Sheet1", 0, 5, 0, "NET FARM INCOME 1/", "string"), (1, "Sheet1", 0, 5, 1, "1,000", "string"),
             (1, "Sheet1", 0, 5, 2, "150.5", "number"), (1, "Sheet1", 0, 5, 4, "140", "number"),
             (1, "Sheet1", 0, 5, 5, "-6.9", "number"), (1, "Sheet1", 0, 4, 0, "Net cash farm income", "string")]
    cells = spark.createDataFrame(rows, CELLS)
    assert [(r["row_idx"], r["first_col"]) for r in find_year_header(cells).collect()] == [(2, 1)]
    got = sorted((r["date"], r["value"]) for r in R.annual_indicator(cells).collect())
    assert got == [(dt.date(2023, 1, 1), 150.5), (dt.date(2025, 1, 1), 140.0)]


def test_date_bounds_fails_on_empty(spark):
    empty = spark.createDataFrame([], "source string, symbol string, metric string, date date, value double")
    with pytest.raises(Exception):
        O.date_bounds(empty).collect()


def test_validate_date_ranges_strict(spark):
    cat = spark.createDataFrame([("A", "fred", "2024-01-01", "2023-01-01"), ("B", "fred", None, "2023-01-01")],
                                "symbol string, source string, date_series_start string, date_series_end string")
    assert [r["valid"] for r in C.validate_date_ranges(cat).collect()] == [False, None]
    with pytest.raises(Exception):
        C.validate_date_ranges(cat, strict=True).collect()


def _text(row):
    return tuple(str(x) for x in row)


def test_combined_write_round_trip(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.01")
    obs = CB.combine_sources(CB.Landed.read(spark, root)).where(F.col("source").isin("finra", "usda", "occ"))
    back = K.combined_write(spark, obs, str(tmp_path / "combined"), "r7")
    assert back.columns == ["source", "symbol", "metric", "date", "value", "run_id"]
    assert sorted(map(_text, back.drop("run_id").collect())) == sorted(map(_text, obs.collect()))


def test_sheet_standardise_matches_rig_counts(spark):
    root = os.path.join(data_root(), "sf0.01")
    cells = spark.read.parquet(os.path.join(root, "sheet_cells.parquet"))
    wide = ST.sheet_standardise(cells, R.RIG_SHEET, R.RIG_SKIP, "BKR_")
    measures = [c for c in wide.columns if c.startswith("BKR_")]
    assert measures and not any("%" in c or "pct" in c for c in measures)
    long = wide.unpivot(["file_id", "row_idx", "date"], measures, "symbol", "value").where("value IS NOT NULL")
    assert long.count() == R.rig_counts(cells).count()


def test_jobs_read_whole_tables(spark):
    root = os.path.join(data_root(), "sf0.01")
    pts = spark.read.parquet(os.path.join(root, "series_points.parquet"))
    assert jobs.approx_source_coverage(spark, root).agg(F.sum("rows")).first()[0] == pts.count()
