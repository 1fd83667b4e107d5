"""What was known when, and what couldn't be read: the landed narrow series behind the canonical table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrotide.functions.dates import parse_dates, parse_dates_sql
from macrotide.functions.numbers import coerce_numeric, coerce_numeric_sql
from macrotide.functions.text import strip_ws
from macrotide.operators.observations import CLEAN_POINTS_SQL, clean_points
from macrotide.session import spread

OBSERVATION = ["source", "symbol", "date"]
#: Values that publishers write where there is none.
MISSING_VALUES = ["", ".", "nan"]


def observation_vintages(points: DataFrame) -> DataFrame:
    """Every value that an observation has had, with the time span in which it was the newest known.

    ``known_from`` is the fetch that brought the value and ``known_to`` the one that replaced it (null:
    still valid), so ``known_from <= t AND (known_to IS NULL OR t < known_to)`` gives what was known at t.
    Of rows fetched at the same time the larger run, then the larger value counts. Fetches that bring no
    change add no row; a value that is revised and later restored has two spans.

    The rows are shuffled once, by observation; a window holds the landings of one observation.
    """
    clean = clean_points(points).withColumnRenamed("series_id", "symbol").repartition(*OBSERVATION)
    fetched = clean.groupBy(*OBSERVATION, "fetched_at").agg(F.max(F.struct("run_id", "value")).alias("w")) \
        .select(*OBSERVATION, F.col("w.value").alias("value"), F.col("fetched_at").alias("known_from"))
    order = Window.partitionBy(*OBSERVATION).orderBy("known_from")
    changed = fetched.withColumn("before", F.lag("value").over(order)).where("before IS NULL OR value <> before").drop("before")
    return changed.withColumn("known_to", F.lead("known_from").over(order))


def sorted_points(points: DataFrame) -> DataFrame:
    """Every landed row with what could be read of it, and what was wrong with the rest.

    Adds ``date``, ``number``, ``date_fault`` and ``value_fault``. A fault is null where the text could be
    read, 'missing' where the publisher gave nothing (no text, or a mark such as '.' for a value) and
    'unreadable' otherwise. ``quarantined`` is true if there is a fault. So every row is either clean or
    quarantined, by one rule.
    """
    read = spread(points).withColumns({"date": parse_dates(F.col("obs_date")), "number": coerce_numeric(F.col("value"))})
    no_date = F.coalesce(strip_ws(F.col("obs_date")), F.lit("")) == ""
    no_value = F.lower(F.coalesce(strip_ws(F.col("value")), F.lit(""))).isin(MISSING_VALUES)
    told = read.withColumns({
        "date_fault": F.when(F.col("date").isNull(), F.when(no_date, "missing").otherwise("unreadable")),
        "value_fault": F.when(F.col("number").isNull(), F.when(no_value, "missing").otherwise("unreadable")),
    })
    return told.withColumn("quarantined", F.col("date_fault").isNotNull() | F.col("value_fault").isNotNull())


# -- reference SQL (DuckDB, landed tables as views) ------------------------------------------------

OBSERVATION_VINTAGES_SQL = f"""
WITH c AS (SELECT source, series_id AS symbol, date, value, fetched_at, run_id FROM ({CLEAN_POINTS_SQL})
           WHERE date IS NOT NULL AND value IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY source, symbol, date, fetched_at ORDER BY run_id DESC, value DESC) AS rn FROM c),
b AS (SELECT *, lag(value) OVER (PARTITION BY source, symbol, date ORDER BY fetched_at) AS old FROM f WHERE rn = 1)
SELECT source, symbol, date, value, fetched_at AS known_from,
       lead(fetched_at) OVER (PARTITION BY source, symbol, date ORDER BY fetched_at) AS known_to
FROM b WHERE old IS DISTINCT FROM value
"""

QUARANTINE_OBSERVATIONS_SQL = f"""
WITH p AS (SELECT s.*, {parse_dates_sql('obs_date')} AS d, {coerce_numeric_sql('value')} AS v,
                  trim(coalesce(obs_date, ''), ' \t\n\r') AS dt, lower(trim(coalesce(value, ''), ' \t\n\r')) AS vt FROM series_points s)
SELECT series_id, source, obs_date, value, run_id, fetched_at,
       CASE WHEN d IS NULL THEN CASE WHEN dt = '' THEN 'missing' ELSE 'unreadable' END END AS date_fault,
       CASE WHEN v IS NULL THEN CASE WHEN vt IN ('', '.', 'nan') THEN 'missing' ELSE 'unreadable' END END AS value_fault
FROM p WHERE d IS NULL OR v IS NULL
"""
