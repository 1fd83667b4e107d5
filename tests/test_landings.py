"""Landed tables as folders, streams that start without rows, pushed filters, entities and odd sheets."""

import html
import os
from datetime import date

from pyspark.sql import functions as F

from macrotide import jobs
from macrotide.functions.html import decode_entities
from macrotide.operators.observations import clean_points
from macrotide.plans.standardise import sheet_standardise


def test_streams_read_folder_tables(spark, sf_tiny, tmp_path):
    for table in ("series_points", "volume_pages"):
        spark.read.parquet(f"{sf_tiny}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (jobs.ingest_new_files, jobs.stream_observations_upsert, jobs.stream_latest_values, jobs.stream_clearing_volumes):
        assert job(spark, str(tmp_path)).count() == job(spark, sf_tiny).count() > 0


def test_series_filter_reaches_the_scan(spark, sf_tiny):
    points = clean_points(spark.read.parquet(f"{sf_tiny}/series_points.parquet")).where("series_id = 'TRX10QD'")
    assert "EqualTo(series_id,TRX10QD)" in points._jdf.queryExecution().toString()


def test_entities_equal_those_of_the_standard_library(spark):
    texts = ["a&#160;b &copy; &eacute;&rsquo; &#x1F600; &#8364;", "&amp;lt; &lt;b&gt; &unknownname; &; & x", "plain", "", None, "&#0039;&NotEqualTilde;"]
    got = [r[0] for r in spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i").select(decode_entities(F.col("t"))).collect()]
    assert got == [None if t is None else html.unescape(t).replace("\u00a0", " ") for t in texts]


CELLS = "file_id long, sheet string, sheet_idx int, row_idx int, col_idx int, text string, kind string"


def sheet(*rows, file_id=1):
    """Cells of a made-up sheet; None is a blank cell."""
    return [(file_id, "S", 0, r, c, t, "string") for r, row in enumerate(rows) for c, t in enumerate(row) if t is not None]


def test_sheet_keeps_every_date_and_colliding_measures(spark):
    cells = sheet(["Start date", "End date", "Oil-Rigs", "Oil Rigs", "% Oil"], ["2024-01-05", "2024-01-12", "5", "7", "9"])
    row = sheet_standardise(spark.createDataFrame(cells, CELLS), "S", 0, "X_").first().asDict()
    days = date(2024, 1, 5), date(2024, 1, 12)
    assert row == {"file_id": 1, "row_idx": 1, "date": days[0], "Start_date": days[0], "End_date": days[1], "X_Oil_Rigs": 5.0, "X_Oil_Rigs_2": 7.0}


def test_sheet_columns_are_named_once_for_all_rows(spark, tmp_path):
    cells = sheet(["Date", "Oil Rigs", "Oil-Rigs", "Oil Rigs 2"], ["2024-01-05", None, "7", "8"], ["2024-01-12", "1", "2", "3"])
    cells += sheet(["Date", "Report date", "Oil Rigs"], [None, "2024-02-02", "4"], ["2024-03-01", "2024-03-02", "5"], file_id=2)
    wide = sheet_standardise(spark.createDataFrame(cells, CELLS), "S", 0, "")
    wide.write.parquet(f"{tmp_path}/wide")  # no two names differ by case only
    got = {(r["file_id"], r["row_idx"]): r for r in spark.read.parquet(f"{tmp_path}/wide").collect()}
    measures = ["Oil_Rigs", "Oil_Rigs_3", "Oil_Rigs_2"]
    assert [[got[1, i][m] for m in measures] for i in (1, 2)] == [[None, 7.0, 8.0], [1.0, 2.0, 3.0]]
    assert [got[2, i]["date"] for i in (1, 2)] == [date(2024, 2, 2), date(2024, 3, 1)]
    assert [(got[2, i]["Date_2"], got[2, i]["Report_date"]) for i in (1, 2)] == [(None, date(2024, 2, 2)), (date(2024, 3, 1), date(2024, 3, 2))]


def test_standardise_wide_has_every_value_of_every_bar(spark, sf_tiny):
    bars = spark.read.parquet(f"{sf_tiny}/bar_points.parquet").toPandas()
    measures = ["open", "high", "low", "close", "adj_close", "volume"]
    got = jobs.standardise_wide(spark, sf_tiny).toPandas()
    assert len(got) == int(bars[measures].notna().sum().sum())
    want = bars.dropna(subset=["open"])
    one = got[got["metric"] == "YAHOO_open"]
    assert sorted(zip(one["symbol"], one["date"], one["value"])) == sorted(zip(want["symbol"], want["ts"].dt.date, want["open"]))
