"""Report sections against their SQL statements, on generated and odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_columns, assert_same
from wardline.plans import report as plans

MEASURE_COLS = (
    "all_adult_hospital_beds_7_day_avg double, all_pediatric_inpatient_beds_7_day_avg double, "
    "all_adult_hospital_inpatient_bed_occupied_7_day_coverage double, "
    "all_pediatric_inpatient_bed_occupied_7_day_avg double, total_icu_beds_7_day_avg double, "
    "icu_beds_used_7_day_avg double, inpatient_beds_used_covid_7_day_avg double, "
    "staffed_icu_adult_patients_confirmed_covid_7_day_avg double"
)

CASES = [
    (plans.report_window_rows, plans.REPORT_WINDOW_ROWS_SQL, f"hospital_pk string, collection_week date, {MEASURE_COLS}"),
    (plans.report_window_has_data, plans.REPORT_WINDOW_HAS_DATA_SQL, "has_data boolean, n_rows bigint"),
    (plans.records_per_week, plans.RECORDS_PER_WEEK_SQL, "collection_week date, week_label string, n_records bigint"),
    (plans.weekly_bed_summary, plans.WEEKLY_BED_SUMMARY_SQL, f"collection_week date, {MEASURE_COLS}"),
    (plans.beds_used_per_week, plans.BEDS_USED_PER_WEEK_SQL, "collection_week date, beds_used double, covid_beds_used double"),
    (plans.beds_used_long, plans.BEDS_USED_LONG_SQL, "collection_week date, bed_type string, value double"),
    (plans.icu_beds_by_rating, plans.ICU_BEDS_BY_RATING_SQL, "rating int, avg_total_icu_beds double, avg_used_icu_beds double"),
    (plans.icu_beds_by_rating_long, plans.ICU_BEDS_BY_RATING_LONG_SQL, "rating int, bed_type string, value double"),
    (
        plans.weekly_hospital_enriched,
        plans.WEEKLY_HOSPITAL_ENRICHED_SQL,
        f"hospital_pk string, collection_week date, {MEASURE_COLS}, state string, hospital_type string",
    ),
    (
        plans.state_bed_summary,
        plans.STATE_BED_SUMMARY_SQL,
        "state string, total_beds double, avg_beds double, total_covid_cases double, avg_covid_cases double",
    ),
    (
        plans.covid_share_by_state,
        plans.COVID_SHARE_BY_STATE_SQL,
        "rank bigint, state string, total_beds double, total_covid_cases double, percent_beds_used_for_covid double",
    ),
    (
        plans.utilization_by_type,
        plans.UTILIZATION_BY_TYPE_SQL,
        "collection_week date, hospital_type string, hospital_utilization double",
    ),
    (
        plans.covid_row_change,
        plans.COVID_ROW_CHANGE_SQL,
        "state string, row_in_state bigint, hospital_pk string, collection_week date, covid_beds double, "
        "covid_cases_change double",
    ),
    (plans.state_change_totals, plans.STATE_CHANGE_TOTALS_SQL, "state string, covid_cases_change double"),
    (plans.top_states_by_increase, plans.TOP_STATES_BY_INCREASE_SQL, "rank bigint, state string, covid_cases_change double"),
]


@pytest.mark.parametrize("fn,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_section_matches_sql(spark, sf_medium, fn, sql, columns):
    df = fn(spark, sf_medium)
    assert_columns(df, columns)
    assert assert_same(df, sf_medium, sql) > 0


@pytest.mark.parametrize("fn,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_section_matches_sql_on_odd_rows(spark, odd_dir, fn, sql, columns):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_empty_window_has_no_rows(spark, sf_small):
    row = plans.report_window_has_data(spark, sf_small, "1999-01-01").collect()[0]
    assert (row.has_data, row.n_rows) == (False, 0)
    assert plans.top_states_by_increase(spark, sf_small, "1999-01-01").count() == 0
