"""Views of hospitals' weekly series, run from a tables folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import weekly_series
from wardline.schemas import MEASURES
from wardline.sources.tables import TableSet


def fill_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hospital's weeks without gaps, so that totals can be compared from week to week."""
    return weekly_series.fill_reporting_gaps(TableSet(spark, tables_dir).weekly)


def forecast_covid_beds(spark: SparkSession, tables_dir: str, as_of: dt.date | str = "2022-09-30") -> DataFrame:
    """Expected COVID-occupied beds per hospital for the four weeks after a date, to plan capacity ahead."""
    return weekly_series.forecast_covid_beds(TableSet(spark, tables_dir).weekly, as_of)


# The weeks without gaps in plain SQL: every value is looked up among the nearest reported ones.
FILL_REPORTING_GAPS_SQL = f"""
WITH valid AS (
  SELECT hospital_pk, collection_week - CAST((((collection_week - DATE '2022-01-07') % 7) + 10) % 7 - 3 AS INTEGER) AS week,
    {", ".join(f"CASE WHEN {m} >= 0 AND isfinite({m}) THEN {m} END AS {m}" for m in MEASURES)}
  FROM weekly
),
grid AS (
  SELECT hospital_pk, CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM valid GROUP BY hospital_pk
),
reported AS (
  SELECT hospital_pk, measure, week, avg(value) AS value
  FROM (UNPIVOT valid ON {", ".join(MEASURES)} INTO NAME measure VALUE value)
  GROUP BY hospital_pk, measure, week
),
wanted AS (SELECT hospital_pk, week, unnest([{", ".join(f"'{m}'" for m in MEASURES)}]) AS measure FROM grid),
lined AS (
  SELECT w.hospital_pk, w.week, w.measure, b.week = w.week AS own,
    CASE WHEN b.week = w.week THEN b.value
         ELSE b.value + (a.value - b.value) * (w.week - b.week) / (a.week - b.week) END AS value
  FROM wanted w
  ASOF LEFT JOIN reported b ON w.hospital_pk = b.hospital_pk AND w.measure = b.measure AND w.week >= b.week
  ASOF LEFT JOIN reported a ON w.hospital_pk = a.hospital_pk AND w.measure = a.measure AND w.week <= a.week
)
SELECT hospital_pk, week AS collection_week, {", ".join(f"max(value) FILTER (measure = '{m}') AS {m}" for m in MEASURES)},
  count(value) FILTER (NOT own) AS n_filled
FROM lined GROUP BY hospital_pk, week
"""
