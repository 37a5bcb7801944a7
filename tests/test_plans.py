"""Plan checks: date filters prune partitions, and no plan runs Python per row."""

from __future__ import annotations

import pytest

from wardline.operators import corrections, incremental, profiling
from wardline.operators import report as sections
from wardline.plans import feeds, history, profiles, report
from wardline.schemas import MEASURES
from wardline.sources.store import Store
from wardline.sources.tables import TableSet

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(autouse=True)
def full_metadata(spark):
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    yield
    spark.conf.set(key, before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_window_is_a_partition_filter_on_the_store(spark, sf_small):
    store = Store.create_in_work_folder(spark, "test-plan").seed(sf_small, ("weekly",))
    plan = _plan(sections.report_window(store.table("weekly"), "2022-10-21"))
    assert "PartitionFilters: [isnotnull(collection_week" in plan
    assert "2022-09-22" in plan and "2022-10-21" in plan


def test_report_window_is_pushed_to_the_parquet_scan(spark, sf_small):
    plan = _plan(report.records_per_week(spark, sf_small))
    assert "PushedFilters: [IsNotNull(collection_week), GreaterThanOrEqual(collection_week,2022-09-22)" in plan
    assert "ReadSchema: struct<collection_week:date>" in plan


@pytest.mark.parametrize(
    "fn",
    [
        report.covid_share_by_state,
        report.top_states_by_increase,
        report.icu_beds_by_rating,
        profiles.icu_beds_by_current_rating,
        profiles.measure_sentinel_counts,
        history.rolling_covid_share_by_state,
        feeds.clean_weekly_feed,
        feeds.new_geo_rows,
    ],
)
def test_no_python_in_plans(spark, sf_small, fn):
    plan = _plan(fn(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_load_reads_only_the_batch_weeks_of_the_store(spark, sf_small):
    from wardline.operators import incremental
    from wardline.sources.tables import TableSet

    store = Store.create_in_work_folder(spark, "test-plan-load").seed(sf_small, ("weekly",))
    lines = incremental.weekly_lines(TableSet(spark, sf_small).weekly_feed)
    weeks = incremental.batch_weeks(lines)
    plan = _plan(incremental.classify_weekly_lines(lines, store.table("weekly"), weeks))
    assert "PartitionFilters: [collection_week" in plan and "INSET" in plan


def test_integrity_check_reads_weekly_and_quality_once(spark, sf_small):
    scans = [line for line in _plan(profiles.store_integrity_check(spark, sf_small)).splitlines() if "FileScan" in line]
    assert sum("/weekly.parquet" in line for line in scans) == 1
    assert sum("/quality.parquet" in line for line in scans) == 1


def test_each_number_of_a_weekly_line_is_parsed_once(spark, sf_small):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    plan = incremental.weekly_lines(TableSet(spark, sf_small).weekly_feed)._jdf.queryExecution().optimizedPlan().toString()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count("RLIKE(") == len(MEASURES) + 1


def test_repeats_are_looked_for_without_grouping_all_text(spark):
    # Made-up lines: two repeated, and one whose null stands in another column.
    rows = [("f", 1, "a", None), ("f", 2, "a", None), ("f", 3, None, "a"), ("g", 1, "a", None)]
    feed = spark.createDataFrame(rows, "feed_file string, line_no long, hospital_pk string, collection_week string")
    found = profiling.weekly_feed_exact_repeats(feed)
    assert [tuple(r) for r in found.collect()] == [("f", 1, "a", None, 2)]
    assert "xxhash64" in _plan(found)


def test_corrections_are_aggregated_by_hash(spark, sf_small):
    assert "SortAggregate" not in _plan(corrections.latest_weekly_lines(TableSet(spark, sf_small).weekly_feed))


def test_load_histories_are_aggregated_by_hash(spark, sf_small):
    lines = incremental.weekly_lines(TableSet(spark, sf_small).weekly_feed)
    assert "SortAggregate" not in _plan(incremental.files_with_good_first_lines(lines, ["hospital_pk"], lines["bad_fips"]))
