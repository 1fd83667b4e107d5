"""Reports over the combined and canonical tables, checked against pandas brute force."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from macrotide import jobs
from macrotide.operators import observations as O
from macrotide.plans import combine as CB
from macrotide.plans import reports as R
from macrotide.plans import volumes as V
from macrotide.sources import landed as L
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def combined(spark, root):
    return CB.combine_sources(CB.Landed.read(spark, root)).toPandas()


def test_combine_sources_is_the_sum_of_its_parts(spark, root, combined):
    landed = CB.Landed.read(spark, root)
    parts = {s: job().count() for s, job in CB.source_jobs(landed).items()}
    parts["yahoo"] *= 5
    assert len(combined) == sum(parts.values())
    assert combined.groupby("source").size().to_dict() == {k: v for k, v in parts.items() if v}


def test_latest_values_brute_force(spark, root, combined):
    got = jobs.latest_values(spark, root).toPandas()
    nn = combined.dropna(subset=["value"])
    exp = (nn.sort_values(["date", "value"]).groupby(["source", "symbol", "metric"]).tail(1)
           .rename(columns={"date": "latest_date", "value": "latest_value"}))
    merged = got.merge(exp, on=["source", "symbol", "metric"], suffixes=("", "_e"))
    assert len(got) == len(exp) == len(merged)
    assert (merged["latest_date"] == merged["latest_date_e"]).all()
    assert (merged["latest_value"] == merged["latest_value_e"]).all()
    keys = list(zip(got["symbol"], got["source"], got["metric"]))
    assert keys == sorted(keys)


def test_run_summary_brute_force(spark, root, combined):
    got = {r["source"]: (r["sources"], r["symbols"], r["rows"]) for r in jobs.run_summary(spark, root).collect()}
    exp = {s: (1, g["symbol"].nunique(), len(g)) for s, g in combined.groupby("source")}
    exp["TOTAL"] = (combined["source"].nunique(), len(combined[["source", "symbol"]].drop_duplicates()),
                    len(combined))
    assert got == exp


def test_clearing_volume_reports(spark, root):
    vol = V.clearing_volumes(L.volume_pages(spark, root)).toPandas()
    ms = {r["metric"]: r for r in jobs.metric_summary(spark, root).collect()}
    for metric, g in vol.groupby("metric"):
        v = g["value"].dropna()
        assert ms[metric]["count"] == len(v)
        assert math.isclose(ms[metric]["sum"], v.sum())
        assert ms[metric]["mean"] == (round(v.sum() / len(v), 2) if len(v) else None)
    mc = {r["month"]: r["rows"] for r in jobs.monthly_counts(spark, root).collect()}
    exp = vol.assign(m=vol["date"].map(lambda d: d.replace(day=1))).groupby("m").size().to_dict()
    assert mc == exp
    vp = jobs.value_profile(spark, root).first()
    assert (vp["symbols"], vp["metrics"]) == (vol["symbol"].nunique(), vol["metric"].nunique())
    assert vp["min_value"] == vol["value"].min() and vp["max_value"] == vol["value"].max()
    assert math.isclose(vp["mean_value"], vol["value"].mean())


def test_approx_value_quantiles_within_tolerance(spark, root):
    obs = O.upsert_observations(L.series_points(spark, root)).toPandas()
    got = jobs.approx_value_quantiles(spark, root).toPandas().set_index(["source", "symbol"])
    for (src, sym), g in obs.groupby(["source", "symbol"]):
        vals = sorted(g["value"])
        n = len(vals)
        row = got.loc[(src, sym)]
        assert row["n"] == n
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            ks = [k for k in range(1, n + 1) if vals[k - 1] == row[col]]
            assert ks and min(abs(k - q * n) for k in ks) <= 0.01 * n + 1, (src, sym, col)


def test_approx_source_coverage_within_five_percent(spark, root):
    pts = pd.read_parquet(os.path.join(root, "series_points.parquet"))
    pts["src"] = pts["source"].str.strip().str.lower()
    got = {r["source"]: r for r in jobs.approx_source_coverage(spark, root).collect()}
    for src, g in pts.groupby("src"):
        assert got[src]["rows"] == len(g)
        exact_series = g["series_id"].nunique()
        exact_pairs = len(g.dropna(subset=["obs_date"])[["series_id", "obs_date"]].drop_duplicates())
        assert abs(got[src]["series"] - exact_series) <= 0.05 * exact_series
        assert abs(got[src]["series_dates"] - exact_pairs) <= 0.05 * exact_pairs


def test_earnings_combined_rules(spark, root):
    cells = L.sheet_cells(spark, root)
    q = R.earnings_quarterly(cells).toPandas()
    a = R.earnings_actuals(cells).toPandas()
    both = pd.concat([q, a]).dropna(subset=["value"])
    both = both[both["metric"].isin(R.EARNINGS_METRICS)]
    got = jobs.earnings_combined(spark, root).toPandas()
    assert len(got) == len(both)
    assert (got["symbol"] == "SILVERBLATT_" + got["metric"]).all()
    assert list(got["date"]) == sorted(got["date"], reverse=True)


def test_latest_report_series_uses_only_the_newest_workbook(spark, root):
    got = jobs.latest_report_series(spark, root).toPandas()
    newest = {r["publisher"]: r["file_id"] for r in R.latest_file(L.landed_files(spark, root)).collect()}
    folder = {"baker": "bkr", "finra": "finra", "sp500": "sp500", "usda": "usda"}
    for src, g in got.groupby("source"):
        assert set(g["file_id"]) == {newest[folder[src]]}


def test_prepare_catalog_all_or_nothing(spark):
    cat = spark.createDataFrame(
        [("A", "yahoo", None), ("B", "Yahoo", "2024/1/5"), (None, "yahoo", "x"), ("C", "fred", "2020-01-01")],
        "symbol string, source string, date_series_start string")
    from macrotide.operators.catalog import prepare_catalog

    got = sorted(tuple(r) for r in prepare_catalog(cat, "yahoo", "1990-01-01").collect())
    assert got == [("A", "yahoo", "1990-01-01"), ("B", "Yahoo", "2024-01-05")]
    cat2 = cat.union(spark.createDataFrame([("D", "yahoo", "unknown")], cat.schema))
    got2 = sorted(tuple(r) for r in prepare_catalog(cat2, "yahoo", "1990-01-01").collect())
    assert got2 == [("A", "yahoo", "1990-01-01"), ("B", "Yahoo", "2024/1/5"), ("D", "yahoo", "unknown")]


def test_bar_profiles(spark, root):
    dd = {r["column"]: r["is_date"] for r in jobs.detect_date_columns(spark, root).collect()}
    bars = pd.read_parquet(os.path.join(root, "bar_points.parquet"))
    assert list(dd) == list(bars.columns)
    assert dd["ts"] is False and dd["fetched_at"] is False and dd["symbol"] is False
    for c in ("open", "high", "low", "close", "adj_close", "volume", "run_id"):
        v = bars[c].dropna()
        assert dd[c] == bool(len(v) and v.min() >= 1 and v.max() <= 50000), c
    nc = {r["column"]: r["position"] for r in jobs.numeric_columns(spark, root).collect()}
    assert nc == {c: i for i, c in enumerate(bars.columns)
                  if c in ("open", "high", "low", "close", "adj_close", "volume", "run_id")}


def test_union_series_counts(spark, root):
    u = jobs.union_series(spark, root)
    parts = (jobs.economic_series(spark, root).count(), jobs.energy_series(spark, root).count(),
             jobs.ohlcv_bars(spark, root).count())
    assert u.count() == sum(parts)
    assert u.where((F.col("source") == "yahoo") & F.col("series_id").isNotNull()).count() == 0


def test_validate_source_shape(spark, root):
    rows = jobs.validate_source(spark, root).collect()
    assert len(rows) == 18
    by = {(r["source"], r["check"]): r for r in rows}
    pts = pd.read_parquet(os.path.join(root, "series_points.parquet"))
    fred = pts[pts["source"].str.strip().str.lower() == "fred"]
    dup = len(fred) - len(fred.drop_duplicates(subset=["series_id", "obs_date", "run_id"]))
    assert by[("fred", "repeated_keys")]["failed_rows"] == dup
    assert by[("yahoo", "parseable_dates")]["failed_rows"] == 0
    assert by[("fred", "non_empty")]["passed"] is True
