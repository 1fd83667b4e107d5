"""Vintages, quarantine, monthly comparison, vendor columns and sheets by position, on made-up rows and whole tables."""

from datetime import date, datetime

import pandas as pd
from pyspark.sql import functions as F

from macrotide import jobs
from macrotide.operators.history import observation_vintages, sorted_points
from macrotide.operators.observations import clean_points
from macrotide.operators.reshape import infer_series_columns
from macrotide.operators.sheets import sheet_by_index
from macrotide.plans.combine import Landed, combine_sources, monthly_panel

POINTS = "series_id string, source string, obs_date string, value string, run_id long, fetched_at timestamp"


def at(day):
    return datetime(2025, 1, day)


def test_a_restored_value_has_two_spans(spark):
    rows = [("S", "FRED ", "2024-01-01", v, run, at(day)) for v, run, day in
            [("1", 1, 1), ("1", 2, 2), ("1", 2, 2), ("2", 3, 3), ("5", 1, 4), ("1", 4, 4), (".", 5, 5), ("1.0", 6, 6)]]
    got = observation_vintages(spark.createDataFrame(rows, POINTS)).orderBy("known_from").collect()
    assert [tuple(r)[3:] for r in got] == [(1.0, at(1), at(3)), (2.0, at(3), at(4)), (1.0, at(4), None)]
    assert {tuple(r)[:3] for r in got} == {("fred", "S", date(2024, 1, 1))}


def test_newest_vintage_is_the_canonical_value(spark, sf_small):
    open_ = jobs.observation_vintages(spark, sf_small).where("known_to IS NULL").select("source", "symbol", "date", "value")
    want = jobs.upsert_observations(spark, sf_small).select("source", "symbol", "date", "value")
    assert open_.count() == want.count() and open_.exceptAll(want).count() == 0


def test_every_row_is_clean_or_quarantined(spark, sf_small):
    rows = [("S", "fred", d, v, 1, at(1)) for d, v in [("2024-01-01", "1"), (None, "1"), (" ", "NaN"), ("soon", " . "), ("2023-02-30", "5%"),
                                                       ("2024-01-01", "1,234"), ("2024-01-01", ""), ("2024-01-01", None)]]
    got = sorted_points(spark.createDataFrame(rows, POINTS)).select("date_fault", "value_fault", "quarantined").collect()
    assert [tuple(r) for r in got] == [(None, None, False), ("missing", None, True), ("missing", "missing", True), ("unreadable", "missing", True),
                                       ("unreadable", "unreadable", True), (None, "unreadable", True), (None, "missing", True), (None, "missing", True)]
    points = spark.read.parquet(f"{sf_small}/series_points.parquet")
    assert jobs.quarantine_observations(spark, sf_small).count() + clean_points(points).count() == points.count()


def test_monthly_panel_against_pandas(spark, sf_tiny):
    obs = combine_sources(Landed.read(spark, sf_tiny))
    df = obs.toPandas().dropna(subset=["date", "value"])
    df["month"] = pd.to_datetime(df["date"]) + pd.offsets.MonthEnd(0)
    keys = ["source", "symbol", "metric", "month"]
    last = df.sort_values(["date", "value"]).groupby(keys).agg(last_date=("date", "last"), value=("value", "last"), dates=("date", "nunique")).reset_index()
    ago = last[keys + ["value"]].assign(month=last["month"] + pd.offsets.MonthEnd(12)).rename(columns={"value": "year_ago"})
    want = last.merge(ago, how="left", on=keys).sort_values(keys).reset_index(drop=True)
    got = monthly_panel(obs).toPandas().assign(month=lambda d: pd.to_datetime(d["month"])).sort_values(keys).reset_index(drop=True)
    assert list(got.columns) == [*keys, "last_date", "value", "dates", "year_ago", "change"]
    assert want["year_ago"].notna().sum() > 100
    pd.testing.assert_frame_equal(got.drop(columns="change"), want, check_dtype=False)
    assert ((got["value"] - got["year_ago"]) - got["change"]).abs().max() == 0


def test_monthly_panel_fills_nothing(spark):
    rows = [("s", "a", "m", date(2023, 2, 28), 1.0), ("s", "a", "m", date(2024, 2, 1), 2.0), ("s", "a", "m", date(2024, 2, 29), 3.0),
            ("s", "a", "m", date(2024, 2, 29), 4.0), ("s", "a", "m", date(2024, 3, 1), None), ("s", "a", "m", None, 9.0), ("s", "b", "m", date(2024, 2, 1), 5.0)]
    got = monthly_panel(spark.createDataFrame(rows, "source string, symbol string, metric string, date date, value double")).orderBy("symbol", "month").collect()
    assert [tuple(r)[3:] for r in got] == [
        (date(2023, 2, 28), date(2023, 2, 28), 1.0, 1, None, None), (date(2024, 2, 29), date(2024, 2, 29), 4.0, 2, 1.0, 3.0),
        (date(2024, 2, 29), date(2024, 2, 1), 5.0, 1, None, None)]


def test_seasonal_adjustment_against_plain_sums(spark, sf_small):
    landed = Landed.read(spark, sf_small)
    panel = monthly_panel(combine_sources(landed).where("source IN ('fred', 'eia')")).toPandas()
    want = {}
    for (source, symbol), rows in panel.groupby(["source", "symbol"]):
        x = {(m.year * 12 + m.month): v for m, v in zip(rows["month"], rows["value"])}
        trend = {n: (x[n - 6] / 2 + sum(x[n + k] for k in range(-5, 6)) + x[n + 6] / 2) / 12 for n in x if all(n + k in x for k in range(-6, 7))}
        raw = {c: [x[n] - t for n, t in trend.items() if n % 12 == c] for c in range(12)}
        if all(raw.values()):
            raw = {c: sum(r) / len(r) for c, r in raw.items()}
            mean, size = sum(raw.values()) / 12, max(map(abs, x.values()))
            want |= {(source, symbol, n): (x[n], trend.get(n), raw[n % 12] - mean, x[n] - raw[n % 12] + mean, size) for n in x}
    got = {(r["source"], r["symbol"], r["month"].year * 12 + r["month"].month): tuple(r)[3:] for r in jobs.seasonal_adjustment(spark, sf_small).collect()}
    assert got.keys() == want.keys() and len(got) > 100
    for key, (*told, size) in want.items():
        assert all((a is None) == (b is None) and (a is None or abs(a - b) <= 1e-9 * size) for a, b in zip(got[key], told, strict=True))


def test_vendor_columns_are_told_by_name_and_type(spark):
    quantity = spark.createDataFrame([(7, "index", "01/31/2024", 1.5), (7, "index", "?", None)], "Series_ID int, Units string, Period string, Quantity double")
    assert [tuple(r) for r in infer_series_columns(quantity, "x").collect()] == [(date(2024, 1, 31), 7, 1.5), (None, 7, None)]
    stamped = spark.createDataFrame([("2024-01-31", "2025-02-02", "3")], "Timestamp string, Update_Date string, VALUE string")
    assert [tuple(r) for r in infer_series_columns(stamped, "x").collect()] == [(date(2024, 1, 31), "x", 3.0)]


def test_one_misfit_does_not_stop_other_workbooks(spark):
    cell = lambda file, sheet, row, col: (file, f"n{file}", sheet, row, col, f"{row}/{col}", "string")
    cells = [cell(1, 0, r, c) for r in range(3) for c in range(2)] + [cell(2, 0, 0, 2), cell(3, 1, 0, 0), cell(4, 0, 0, 0), cell(5, 0, 0, 1)]
    df = spark.createDataFrame(cells, "file_id long, sheet string, sheet_idx int, row_idx int, col_idx int, text string, kind string")
    got = sheet_by_index(df, 0, ["a", "b"]).orderBy("file_id", "row_idx", "column").collect()
    assert [tuple(r)[:4] for r in got if r["error"] is None] == [(1, 1, "a", "1/0"), (1, 1, "b", "1/1"), (1, 2, "a", "2/0"), (1, 2, "b", "2/1")]
    assert [r["file_id"] for r in got if r["error"] is not None] == [2, 3, 4]
    assert sheet_by_index(df, 0, ["a", "b"], header=False).where(F.col("error").isNull()).count() == 7
    assert sheet_by_index(df, 0, ["a", "b"], skip=2).where("error IS NOT NULL").count() == 4


def test_last_landing_wins_over_all_sources(spark, sf_tiny):
    landed = Landed.read(spark, sf_tiny)
    key = ["source", "symbol", "metric", "date"]
    got = jobs.canonical_observations(spark, sf_tiny).toPandas()
    every = combine_sources(landed).toPandas().dropna(subset=["date", "value"])
    assert list(got.columns) == [*key, "value", "landed_at"] and not got.duplicated(key).any()
    assert set(map(tuple, got[key].values)) == set(map(tuple, every[key].values))
    assert set(map(tuple, got[[*key, "value"]].values)) <= set(map(tuple, every[[*key, "value"]].values))
    times = landed.files.toPandas().set_index("file_id")["modified_at"]
    rigs = jobs.rig_counts(spark, sf_tiny).toPandas().dropna(subset=["date", "value"])
    rigs["landed_at"] = rigs["file_id"].map(times)
    want = rigs.sort_values(["landed_at", "file_id", "value"], na_position="first").groupby(["symbol", "date"]).last()
    mine = got[got["source"] == "baker"].set_index(["symbol", "date"]).sort_index()
    assert len(want) > 10 and (mine["value"] == want["value"]).all() and (mine["landed_at"] == want["landed_at"]).all()
