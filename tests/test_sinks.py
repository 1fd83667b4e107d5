"""Sinks: snapshots and their published latest, month files, warehouse appends, a full run."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from macrotide.operators.catalog import symbol_metadata
from macrotide.operators.series import economic_series
from macrotide.plans import collect as CO
from macrotide.plans import combine as CB
from macrotide.plans import sinks as K
from macrotide.plans.publish import run_id_now
from macrotide.plans import volumes as V
from macrotide.sources import landed as L
from macrotide.sources.catalog_csv import read_catalog_csv, write_catalog_csv
from tests.compare import rows_of_spark
from tests.conftest import data_root

ROOT = os.path.join(data_root(), "sf0.01")


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def multiset(df, cols=None):
    return sorted(rows_of_spark(df.select(*(cols or df.columns))), key=_key)


def test_snapshots_publish_latest_after_write(spark):
    store = K.SnapshotStore(spark, tempfile.mkdtemp(prefix="snap-"))
    cat, pts = L.catalog(spark, ROOT), L.series_points(spark, ROOT)
    r1, r2 = economic_series(cat, pts, "2025-12-31"), economic_series(cat, pts, "2026-12-31")
    assert store.write(r1, "fred", "r1") == r1.count()
    assert store.latest_run("fred") == "r1"
    store.write(r2, "fred", "r2")
    assert store.latest_run("fred") == "r2"
    assert multiset(store.read("fred"), ["date", "series_id", "value"]) == multiset(r2)
    assert multiset(store.read("fred", "r1"), ["date", "series_id", "value"]) == multiset(r1)
    assert store.read("fred").select("source", "run_id").distinct().collect()[0] == ("fred", "r2")
    # empty input writes nothing and leaves latest unchanged
    assert store.write(r2.limit(0), "fred", "r3") == 0
    assert store.latest_run("fred") == "r2"
    assert store.run_path("fred", "r3") is None


def test_a_published_run_survives_empty_and_failing_rewrites(spark):
    store = K.SnapshotStore(spark, tempfile.mkdtemp(prefix="snap-"))
    rows = spark.range(5).withColumn("source", F.lit("a"))
    for source in ("fred", K.COMBINED):
        store.write(rows, source, "r1")
        assert store.write(rows.limit(0), source, "r1") == 0
        with pytest.raises(Exception, match="made up"):
            store.write(rows.withColumn("x", F.raise_error(F.lit("made up")).cast("int")), source, "r1")
        assert store.read(source, add_source=False).count() == 5
        assert store.write(rows.limit(3), source, "r1") == 3 and store.read(source, "r1").count() == 3


def test_run_ids_of_one_second_differ():
    assert len({run_id_now() for _ in range(50)}) == 50


def test_monthly_csv_rewrite_touches_only_its_months(spark):
    out = tempfile.mkdtemp(prefix="months-")
    vol = V.clearing_volumes(L.volume_pages(spark, ROOT), with_month=True)
    first = K.monthly_csv_write(spark, vol, out)
    first_rows, first_months = multiset(first), first.select("year", "month").distinct().count()
    times = lambda: {os.path.join(dp, p): os.stat(os.path.join(dp, p)).st_mtime_ns for dp, _, fs in os.walk(out) for p in fs}
    before = times()
    month = vol.select("report_year", "report_month").first()
    one = vol.where((F.col("report_year") == month[0]) & (F.col("report_month") == month[1]))
    again = K.monthly_csv_write(spark, one, out)
    assert first_rows == multiset(again)
    files = [os.path.join(dp, p) for dp, _, fs in os.walk(out) for p in fs if p.endswith(".csv")]
    assert len(files) == first_months
    with open(files[0]) as fh:
        assert fh.readline().strip() == "date,symbol,metric,value"
    after = times()
    others = [p for p in before if p.endswith(".csv") and f"year={month[0]}/month={month[1]}/" not in p]
    assert len(others) == first_months - 1 and all(after.get(p) == before[p] for p in others)


def test_warehouse_appends(spark):
    out = tempfile.mkdtemp(prefix="wh-")
    landed = CB.Landed.read(spark, ROOT)
    obs = CB.combine_sources(landed).where(F.col("source").isin("usda", "finra"))
    syms = symbol_metadata(landed.catalog)
    first = K.warehouse_load(spark, obs, syms, out)
    assert multiset(first, ["date", "symbol", "value", "source", "metric"]) == \
        multiset(obs, ["date", "symbol", "value", "source", "metric"])
    second = K.warehouse_load(spark, obs, syms, out)
    assert second.count() == 2 * obs.count()
    assert spark.read.parquet(f"{out}/symbols").count() == 2 * syms.count()


def test_collect_all_isolates_failures(spark):
    out = tempfile.mkdtemp(prefix="run-")
    landed = CB.Landed.read(spark, ROOT)
    broken = CB.Landed(landed.catalog, landed.points, landed.bars.drop("close"), landed.cells,
                       landed.pages, landed.files)
    status, summary = CO.collect_all(spark, broken, out, "r1", ["fred", "YAHOO", "occ", "usda"])
    st = {r["source"]: r for r in status.collect()}
    assert set(st) == {"fred", "yahoo", "occ", "usda"}
    assert st["yahoo"]["status"] == "failed" and st["yahoo"]["error"]
    assert st["fred"]["status"] == "ok" and st["fred"]["rows"] == economic_series(landed.catalog, landed.points).count()
    total = [r for r in summary.collect() if r["source"] == "TOTAL"][0]
    assert total["rows"] == sum(r["rows"] for r in st.values())
    store = K.SnapshotStore(spark, out)
    assert store.latest_run("yahoo") is None and store.latest_run("occ") == "r1"


def test_catalog_csv_round_trip(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="cat-"), "catalog")
    cat = L.catalog(spark, os.path.join(data_root(), "odd"))
    write_catalog_csv(cat.coalesce(1), folder)
    back = read_catalog_csv(spark, folder)
    blank = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
             for c, t in cat.dtypes]
    assert multiset(back) == multiset(cat.select(*blank))
    with pytest.raises(Exception):
        read_catalog_csv(spark, folder + "-missing").count()
