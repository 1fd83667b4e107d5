"""Physical plans: native expressions only, broadcast catalog joins, pushdown, no page shuffles."""

import os

from macrotide.operators import series as S
from macrotide.plans import combine as CB
from macrotide.plans import volumes as V
from macrotide.sources import landed as L
from tests.conftest import data_root

ROOT = os.path.join(data_root(), "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_combined_table_runs_without_python(spark):
    p = plan(CB.combine_sources(CB.Landed.read(spark, ROOT)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in p


def test_collector_extraction_broadcasts_the_catalog_side(spark):
    p = plan(S.economic_series(L.catalog(spark, ROOT), L.series_points(spark, ROOT)))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_sheet_scans_push_filters_and_prune_columns(spark):
    from macrotide.plans.reports import earnings_quarterly

    p = earnings_quarterly(L.sheet_cells(spark, ROOT))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(sheet,QUARTERLY DATA)" in p
    assert "kind" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_page_extraction_has_no_shuffle(spark):
    p = plan(V.clearing_volumes(L.volume_pages(spark, ROOT)))
    assert "Exchange" not in p
