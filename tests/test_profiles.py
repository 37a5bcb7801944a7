"""Feed profiles, store checks and rating views against their SQL statements."""

from __future__ import annotations

import pytest

from tests.oracle import assert_columns, assert_same
from wardline.plans import profiles as plans

CASES = [
    (
        plans.feed_file_summary,
        plans.FEED_FILE_SUMMARY_SQL,
        "feed_file string, file_date date, n_lines bigint, n_missing_key bigint, n_bad_week bigint, "
        "n_hospitals bigint, min_week date, max_week date, n_late_lines bigint",
    ),
    (plans.late_rows_by_file, plans.LATE_ROWS_BY_FILE_SQL, "feed_file string, days_late int, n_lines bigint, n_hospitals bigint"),
    (
        plans.measure_sentinel_counts,
        plans.MEASURE_SENTINEL_COUNTS_SQL,
        "measure string, n_missing bigint, n_negative bigint, n_zero bigint, n_positive bigint, n_unparseable bigint",
    ),
    (
        plans.weekly_feed_exact_repeats,
        plans.WEEKLY_FEED_EXACT_REPEATS_SQL,
        "feed_file string, first_line_no bigint, hospital_pk string, collection_week string, n_copies bigint",
    ),
    (
        plans.quality_feed_repeats,
        plans.QUALITY_FEED_REPEATS_SQL,
        "feed_file string, facility_id string, n_lines bigint, first_line_no bigint, n_ratings bigint",
    ),
    (
        plans.quality_file_summary,
        plans.QUALITY_FILE_SUMMARY_SQL,
        "feed_file string, snapshot_date date, n_lines bigint, n_missing_id bigint, n_repeat_lines bigint, "
        "n_not_available bigint, n_bad_rating bigint, n_bad_zip bigint, n_unknown_facilities bigint",
    ),
    (plans.geo_location_conflicts, plans.GEO_LOCATION_CONFLICTS_SQL, "hospital_pk string, n_locations bigint, first_geocode string"),
    (plans.store_integrity_check, plans.STORE_INTEGRITY_CHECK_SQL, "check_name string, violations bigint"),
    (
        plans.weekly_duplicate_keys,
        plans.WEEKLY_DUPLICATE_KEYS_SQL,
        "hospital_pk string, collection_week date, n_rows bigint, n_distinct_rows bigint",
    ),
    (
        plans.weekly_unknown_hospitals,
        plans.WEEKLY_UNKNOWN_HOSPITALS_SQL,
        "hospital_pk string, n_rows bigint, first_week date, last_week date",
    ),
    (plans.hospitals_missing_geo, plans.HOSPITALS_MISSING_GEO_SQL, "hospital_pk string, state string, hospital_type string"),
    (
        plans.hospitals_by_state_type,
        plans.HOSPITALS_BY_STATE_TYPE_SQL,
        "state string, hospital_type string, n_hospitals bigint, n_emergency bigint",
    ),
    (
        plans.rating_distribution_by_snapshot,
        plans.RATING_DISTRIBUTION_BY_SNAPSHOT_SQL,
        "date date, rating int, n_hospitals bigint, share double",
    ),
    (
        plans.rating_changes,
        plans.RATING_CHANGES_SQL,
        "hospital_pk string, date date, previous_date date, previous_rating int, rating int, change int",
    ),
    (
        plans.latest_rating_per_hospital,
        plans.LATEST_RATING_PER_HOSPITAL_SQL,
        "hospital_pk string, latest_date date, latest_rating int, rated_date date, rated_value int",
    ),
    (
        plans.icu_beds_by_current_rating,
        plans.ICU_BEDS_BY_CURRENT_RATING_SQL,
        "rating int, n_rows bigint, avg_total_icu_beds double, avg_used_icu_beds double",
    ),
]


@pytest.mark.parametrize("fn,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_medium, fn, sql, columns):
    df = fn(spark, sf_medium)
    assert_columns(df, columns)
    assert_same(df, sf_medium, sql)


@pytest.mark.parametrize("fn,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql, columns):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_sentinel_counts_add_up_to_lines(spark, sf_medium):
    n_lines = spark.read.parquet(f"{sf_medium}/weekly_feed.parquet").count()
    for r in plans.measure_sentinel_counts(spark, sf_medium).collect():
        assert r.n_missing + r.n_negative + r.n_zero + r.n_positive + r.n_unparseable == n_lines
