"""Edge cases of the column functions, checked row by row."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from macrotide.functions import add_business_days, coerce_numeric, date_or_serial, parse_dates
from macrotide.functions.dates import year_month_end
from macrotide.functions.text import clean_column_name
from macrotide.operators.catalog import spine_dates

D = dt.date


def one(spark, expr, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_dates_formats(spark):
    got = one(spark, parse_dates(F.col("s")),
              ["03/04/2024", "13/04/2024", "2023-02-30", "2024-01-05 00:00:00", " 2024/1/5 ", "TBD", "",
               None, "1990", "2024-1-5 25:00:00", "2024-01-05T00:00:00", "10000-01-01"])
    assert got == [D(2024, 3, 4), D(2024, 4, 13), None, D(2024, 1, 5), D(2024, 1, 5), None, None,
                   None, None, None, None, None]


def test_excel_serials_and_text_per_cell(spark):
    got = one(spark, date_or_serial(F.col("s")), ["45292.75", "60", "2024-02-01", "x", " 45292 "])
    assert got == [D(2024, 1, 1), D(1900, 2, 28), D(2024, 2, 1), None, D(2024, 1, 1)]


def test_month_end(spark):
    assert one(spark, year_month_end(F.col("s")), ["2024-02", "2023-13", "2024-2", " 2025-11 "]) == [
        D(2024, 2, 29), None, None, D(2025, 11, 30)]


def test_coerce_numeric(spark):
    got = one(spark, coerce_numeric(F.col("s")),
              [" 12 ", "1e3", "1,234", "5%", "1d", "NaN", ".", "", "-.5", "+3E-2", "Infinity", None])
    assert got == [12.0, 1000.0, None, None, None, None, None, None, -0.5, 0.03, None, None]


@pytest.mark.parametrize("start,n,expected", [
    (D(2024, 1, 5), 1, D(2024, 1, 8)),
    (D(2024, 1, 6), 0, D(2024, 1, 8)),
    (D(2024, 1, 6), 1, D(2024, 1, 9)),
    (D(2024, 1, 7), 5, D(2024, 1, 15)),
])
def test_add_business_days_examples(spark, start, n, expected):
    assert one(spark, add_business_days(F.col("s"), n), [start], "s date") == [expected]


def _brute_business(d: dt.date, n: int) -> dt.date:
    while d.weekday() >= 5:
        d += dt.timedelta(days=1)
    while n > 0:
        d += dt.timedelta(days=1)
        if d.weekday() < 5:
            n -= 1
    return d


@settings(max_examples=25, deadline=None)
@given(st.lists(st.dates(min_value=D(1990, 1, 1), max_value=D(2030, 12, 31)), min_size=1, max_size=20),
       st.integers(min_value=0, max_value=40))
def test_add_business_days_matches_brute_force(spark, days, n):
    assert one(spark, add_business_days(F.col("s"), n), days, "s date") == [_brute_business(d, n) for d in days]


@pytest.mark.parametrize("freq,expected", [
    ("M", [D(2024, 1, 31), D(2024, 2, 29), D(2024, 3, 31)]),
    ("MS", [D(2024, 2, 1), D(2024, 3, 1), D(2024, 4, 1)]),
    ("Q", [D(2024, 3, 31)]),
    ("Y", []),
])
def test_spine_frequencies(spark, freq, expected):
    df = spark.createDataFrame([(D(2024, 1, 15), D(2024, 4, 15))], "a date, b date")
    assert df.select(spine_dates(F.col("a"), F.col("b"), freq)).first()[0] == expected


def test_spine_weeks_and_business_days(spark):
    df = spark.createDataFrame([(D(2024, 1, 1), D(2024, 1, 15)), (D(2024, 2, 1), D(2024, 1, 1))], "a date, b date")
    weeks = [r[0] for r in df.select(spine_dates(F.col("a"), F.col("b"), "W")).collect()]
    assert weeks == [[D(2024, 1, 7), D(2024, 1, 14)], []]
    bdays = df.select(spine_dates(F.col("a"), F.col("b"), "B")).first()[0]
    assert len(bdays) == 11 and all(d.weekday() < 5 for d in bdays)


def test_clean_column_name(spark):
    got = one(spark, clean_column_name(F.col("s")), ["% Oil", "Year-Month", " Total (bn) [x]\n"])
    assert got == ["pct_Oil", "Year_Month", "Total_bn_x"]
