"""Reshaping helpers on small made-up wide frames, odd rows included."""

import datetime as dt

import pytest

from macrotide.operators import reshape as RS


@pytest.fixture()
def wide(spark):
    # made-up daily totals with awkward headers
    rows = [("2024-01-02", 1.0, 2.0, 0.5), ("01/03/2024", None, None, None), ("junk", 3.0, None, 0.1)]
    return spark.createDataFrame(rows, "`Date` string, `Oil (bn)` double, `Gas-Total` double, `% Oil` double")


def test_clean_prefix_drop_order(spark, wide):
    df = RS.clean_column_names(wide)
    assert df.columns == ["Date", "Oil_bn", "Gas_Total", "pct_Oil"]
    df = RS.prefix_columns(wide, "BKR_", exclude=["Date"])
    assert df.columns == ["Date", "BKR_Oil (bn)", "BKR_Gas-Total", "BKR_% Oil"]
    assert RS.prefix_columns(df, "BKR_", exclude=["Date"], idempotent=True).columns == df.columns
    assert RS.drop_percent_columns(wide).columns == ["Date", "Oil (bn)", "Gas-Total"]
    assert RS.order_columns(wide, ["Gas-Total", "missing"]).columns[0] == "Gas-Total"


def test_clean_column_names_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int")
    with pytest.raises(ValueError):
        RS.clean_column_names(df)


def test_rename_by_position_arity(spark, wide):
    assert RS.rename_by_position(wide, ["d", "a", "b", "c"]).columns == ["d", "a", "b", "c"]
    with pytest.raises(ValueError):
        RS.rename_by_position(wide, ["d", "a"])


def test_standardise_wide(spark, wide):
    out = RS.standardise_wide(wide.withColumnRenamed("Date", "date"), ["date"], ["date", "metric", "value"], "BKR_")
    got = {(r["date"], r["metric"], r["value"]) for r in out.collect()}
    # null dates survive (only the value is required); all-null and percent columns do not
    assert got == {(None, "BKR_Oil (bn)", 3.0), (dt.date(2024, 1, 2), "BKR_Gas-Total", 2.0),
                   (dt.date(2024, 1, 2), "BKR_Oil (bn)", 1.0)}
    assert out.columns == ["date", "metric", "value"]


def test_infer_series_columns(spark):
    df = spark.createDataFrame([("2024-01-01", "x", 1.5)], "Period string, Units string, Value double")
    out = RS.infer_series_columns(df, "ELEC.1")
    assert out.collect()[0].asDict() == {"date": dt.date(2024, 1, 1), "series_id": "ELEC.1", "value": 1.5}


def test_standardize_bars_keeps_volume_only_rows(spark):
    rows = [(dt.datetime(2024, 1, 2, 5), None, None, None, None, 10), (dt.datetime(2024, 1, 3, 5), None, None, None, None, None)]
    df = spark.createDataFrame(rows, "Date timestamp, Open double, High double, Low double, Close double, Volume long")
    out = RS.standardize_bars(df, "ABC")
    assert out.columns[:2] == ["date", "symbol"]
    assert [r["volume"] for r in out.collect()] == [10]


def test_clean_required_and_standardize_series(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 1.0), (dt.date(2024, 1, 2), float("nan")), (None, None)],
                               "date date, value double")
    assert RS.clean_required(df, ["date", "value"]).count() == 1
    assert RS.clean_required(df, ["date", "symbol"]).count() == 0
    out = RS.standardize_series(df, ["date", "series_id", "value"], "series_id", "GDP")
    # NaN counts as missing, so only the first row has a measure
    assert out.columns == ["date", "series_id", "value"] and out.count() == 1
