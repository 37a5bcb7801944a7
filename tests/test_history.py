"""Whole-history views: exact ones against SQL, approximate ones against exact counts."""

from __future__ import annotations

import math

import pytest

from tests.oracle import assert_columns, assert_same, duck
from wardline.plans import history as plans

CASES = [
    (
        plans.over_capacity_by_state_week,
        plans.OVER_CAPACITY_BY_STATE_WEEK_SQL,
        "state string, collection_week date, n_rows bigint, n_over bigint, over_share double",
    ),
    (
        plans.icu_occupancy_by_state_week,
        plans.ICU_OCCUPANCY_BY_STATE_WEEK_SQL,
        "state string, collection_week date, total_icu_beds double, used_icu_beds double, icu_occupancy_pct double",
    ),
    (
        plans.hospital_reporting_rate,
        plans.HOSPITAL_REPORTING_RATE_SQL,
        "collection_week date, n_reporting bigint, n_hospitals bigint, reporting_share double",
    ),
    (plans.bed_utilization_rows, plans.BED_UTILIZATION_ROWS_SQL, "hospital_pk string, collection_week date, hospital_utilization double"),
    (
        plans.state_week_totals,
        plans.STATE_WEEK_TOTALS_SQL,
        "state string, collection_week date, n_records bigint, total_beds double, beds_used double, covid_beds_used double",
    ),
    (
        plans.state_week_covid_change,
        plans.STATE_WEEK_COVID_CHANGE_SQL,
        "state string, collection_week date, covid_beds_used double, previous_week date, covid_change double",
    ),
    (
        plans.rolling_covid_share_by_state,
        plans.ROLLING_COVID_SHARE_BY_STATE_SQL,
        "end_date date, state string, total_beds double, total_covid_cases double, "
        "percent_beds_used_for_covid double, rank bigint",
    ),
    (
        plans.rolling_top_states_by_increase,
        plans.ROLLING_TOP_STATES_BY_INCREASE_SQL,
        "end_date date, rank bigint, state string, covid_cases_change double",
    ),
]


@pytest.mark.parametrize("fn,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_medium, fn, sql, columns):
    df = fn(spark, sf_medium)
    assert_columns(df, columns)
    assert assert_same(df, sf_medium, sql) > 0


@pytest.mark.parametrize("fn,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql, columns):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_distinct_hospitals_within_five_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    df = plans.approx_distinct_hospitals_per_week(spark, tables_dir)
    assert_columns(df, "collection_week date, n_hospitals bigint, n_records bigint")
    got = {r.collection_week: (r.n_hospitals, r.n_records) for r in df.collect()}
    exact = duck(tables_dir).execute(
        "SELECT collection_week, count(DISTINCT hospital_pk), count(*) FROM weekly GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for week, n_distinct, n_rows in exact:
        est, rows = got[week]
        assert rows == n_rows
        assert abs(est - n_distinct) <= 0.05 * n_distinct


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_utilization_quantiles_within_rank_tolerance(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    df = plans.approx_utilization_quantiles_by_state(spark, tables_dir)
    assert_columns(df, "state string, n_values bigint, p50_utilization double, p90_utilization double")
    got = {r.state: r for r in df.collect()}
    values = duck(tables_dir).execute(
        """
        SELECT h.state, list(100 * w.all_adult_hospital_inpatient_bed_occupied_7_day_coverage
                              / w.all_adult_hospital_beds_7_day_avg)
               FILTER (WHERE w.all_adult_hospital_beds_7_day_avg <> 0
                        AND NOT isnan(w.all_adult_hospital_beds_7_day_avg)
                        AND NOT isnan(w.all_adult_hospital_inpatient_bed_occupied_7_day_coverage))
        FROM weekly w JOIN hospital h USING (hospital_pk)
        WHERE w.collection_week BETWEEN DATE '2022-09-22' AND DATE '2022-10-21'
        GROUP BY h.state
        """
    ).fetchall()
    assert len(got) == len(values)
    for state, vals in values:
        vals = sorted(v for v in (vals or []) if v is not None)
        row = got[state]
        assert row.n_values == len(vals)
        if not vals:
            assert row.p50_utilization is None and row.p90_utilization is None
            continue
        n = len(vals)
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, row.p50_utilization), (0.9, row.p90_utilization)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack
