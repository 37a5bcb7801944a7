"""Weekly series: filled gaps against SQL and by hand, forecasts against repeating the last value."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_columns, assert_same, duck
from wardline.operators import weekly_series
from wardline.plans import weekly_series as plans
from wardline.schemas import COVID_BEDS, MEASURES, WEEKLY

DAY = dt.date(2022, 9, 2)  # a Friday


def _weekly(spark, rows):
    """Rows of (hospital, days after DAY, COVID beds); the other measures are null."""
    at = MEASURES.index(COVID_BEDS)
    full = [(h, DAY + dt.timedelta(days), *[None] * at, v, *[None] * (len(MEASURES) - at - 1)) for h, days, v in rows]
    return spark.createDataFrame(full, WEEKLY)


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_filled_gaps_equal_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    result = plans.fill_reporting_gaps(spark, tables)
    assert_columns(result, f"hospital_pk string, collection_week date, {', '.join(f'{m} double' for m in MEASURES)}, n_filled bigint")
    assert assert_same(result, tables, plans.FILL_REPORTING_GAPS_SQL) > 0


def test_gaps_lie_on_a_line_between_reports(spark):
    rows = [("a", -7, None), ("a", 1, 4.0), ("a", -1, 8.0), ("a", 7, float("nan")), ("a", 28, 14.0), ("a", 35, -1.0), ("b", 4, float("inf"))]
    filled = weekly_series.fill_reporting_gaps(_weekly(spark, rows)).orderBy("hospital_pk", "collection_week").collect()
    assert [(r.hospital_pk, (r.collection_week - DAY).days, r[COVID_BEDS], r.n_filled) for r in filled] == [
        ("a", -7, None, 0),
        ("a", 0, 6.0, 0),
        ("a", 7, 8.0, 1),
        ("a", 14, 10.0, 1),
        ("a", 21, 12.0, 1),
        ("a", 28, 14.0, 0),
        ("a", 35, None, 0),
        ("b", 7, None, 0),
    ]


def test_forecast_beats_the_last_value(spark, sf_medium):
    result = plans.forecast_covid_beds(spark, sf_medium)
    assert_columns(result, "hospital_pk string, collection_week date, covid_beds double")
    forecast = {(r.hospital_pk, r.collection_week): r.covid_beds for r in result.collect()}
    known = duck(sf_medium).execute(
        f"SELECT hospital_pk, collection_week, avg({COVID_BEDS}) FROM weekly WHERE {COVID_BEDS} >= 0 AND isfinite({COVID_BEDS}) GROUP BY ALL ORDER BY 2"
    ).fetchall()
    last = {h: v for h, week, v in known if week <= dt.date(2022, 9, 30)}
    assert len(forecast) == 4 * len(last)
    pairs = [(abs(forecast[h, week] - v), abs(last[h] - v)) for h, week, v in known if (h, week) in forecast]
    assert pairs and sum(a for a, _ in pairs) <= 0.9 * sum(b for _, b in pairs)


def test_forecast_follows_a_new_level_and_reads_no_later_row(spark):
    rows = [("a", 7 * k, 10.0 if k < 6 else 50.0) for k in range(12)] + [("b", 0, 3.0), ("c", 90, 1.0)]
    weekly = _weekly(spark, rows)
    as_of = DAY + dt.timedelta(77)
    found = weekly_series.forecast_covid_beds(weekly, as_of).orderBy("hospital_pk", "collection_week").collect()
    assert [(r.hospital_pk, (r.collection_week - as_of).days) for r in found] == [(h, d) for h in "ab" for d in (7, 14, 21, 28)]
    assert found[0].covid_beds > 45 and found[4].covid_beds == 3.0
    earlier = weekly.where(F.col("collection_week") <= F.lit(as_of))
    assert sorted(weekly_series.forecast_covid_beds(earlier, as_of).collect()) == sorted(found)
    assert weekly_series.forecast_covid_beds(weekly.where("false"), as_of).count() == 0
