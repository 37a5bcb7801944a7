"""Jobs that change a store, against SQL statements and their own promises."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_columns, assert_same
from wardline.plans import feeds, store_jobs
from wardline.sources.store import Store

FEED_CASES = [
    (feeds.clean_weekly_feed, feeds.CLEAN_WEEKLY_FEED_SQL),
    (feeds.weekly_feed_invalid_rows, feeds.WEEKLY_FEED_INVALID_ROWS_SQL),
    (feeds.clean_quality_feed, feeds.CLEAN_QUALITY_FEED_SQL),
    (feeds.quality_feed_invalid_rows, feeds.QUALITY_FEED_INVALID_ROWS_SQL),
    (feeds.new_weekly_rows, feeds.NEW_WEEKLY_ROWS_SQL),
    (feeds.new_geo_rows, feeds.NEW_GEO_ROWS_SQL),
    (feeds.new_hospital_rows, feeds.NEW_HOSPITAL_ROWS_SQL),
    (feeds.new_quality_rows, feeds.NEW_QUALITY_ROWS_SQL),
    (feeds.hospital_attribute_drift, feeds.HOSPITAL_ATTRIBUTE_DRIFT_SQL),
    (store_jobs.clean_stored_weekly, store_jobs.CLEAN_STORED_WEEKLY_SQL),
    (store_jobs.clean_stored_geo, store_jobs.CLEAN_STORED_GEO_SQL),
    (store_jobs.clean_stored_quality, store_jobs.CLEAN_STORED_QUALITY_SQL),
    (store_jobs.merge_hospital_attributes, store_jobs.MERGE_HOSPITAL_ATTRIBUTES_SQL),
    (store_jobs.drop_store_tables, store_jobs.DROP_STORE_TABLES_SQL),
    (store_jobs.build_report, store_jobs.BUILD_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", FEED_CASES, ids=[c[0].__name__ for c in FEED_CASES])
def test_matches_sql(spark, sf_small, fn, sql):
    assert_same(fn(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("fn,sql", FEED_CASES, ids=[c[0].__name__ for c in FEED_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_column_layouts(spark, sf_small):
    assert_columns(
        feeds.clean_quality_feed(spark, sf_small),
        "feed_file string, line_no bigint, hospital_pk string, date date, hospital_name string, address string, "
        "city string, state string, zip_code int, county string, hospital_type string, emergency_services boolean, "
        "rating int, hospital_ok boolean, rating_ok boolean",
    )
    assert_columns(
        feeds.new_geo_rows(spark, sf_small),
        "hospital_pk string, feed_file string, line_no bigint, fips_code double, geocode string",
    )
    assert_columns(feeds.new_hospital_rows(spark, sf_small), "hospital_pk string, date date, line_no bigint, hospital_name string, state string")
    assert_columns(feeds.new_quality_rows(spark, sf_small), "hospital_pk string, date date, line_no bigint, rating_text string")
    assert_columns(store_jobs.build_report(spark, sf_small), "dataset string, n_rows bigint")


def test_merge_is_idempotent(spark, sf_small):
    from wardline.sources.tables import TableSet

    store = Store.create_in_work_folder(spark, "test-merge").seed(sf_small, ("hospital",))
    feed = TableSet(spark, sf_small).quality_feed
    store_jobs.merge_hospitals_in_store(store, feed)
    once = sorted(map(tuple, store.table("hospital").collect()), key=str)
    store_jobs.merge_hospitals_in_store(store, feed)
    assert sorted(map(tuple, store.table("hospital").collect()), key=str) == once


def test_report_rerun_replaces_and_empty_window_writes_nothing(spark, sf_small):
    store = Store.create_in_work_folder(spark, "test-report").seed(sf_small, ("weekly", "hospital", "quality"))
    first = {r.dataset: r.n_rows for r in store_jobs.build_report_in_store(store).collect()}
    second = {r.dataset: r.n_rows for r in store_jobs.build_report_in_store(store).collect()}
    assert first == second and len(first) == 7
    assert store_jobs.report_table(store, "records_per_week").count() == first["records_per_week"]
    assert store_jobs.build_report_in_store(store, "1999-01-01").count() == 0
    assert store_jobs.report_table(store, "records_per_week", "1999-01-01").count() == 0


def test_report_exports_one_folder_per_dataset(spark, sf_small):
    import tempfile

    store = Store.create_in_work_folder(spark, "test-export").seed(sf_small, ("weekly", "hospital", "quality"))
    counts = {r.dataset: r.n_rows for r in store_jobs.build_report_in_store(store).collect()}
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = store_jobs.export_report_files(store, "2022-10-21", f"{folder}/report")
    assert len(written) == 7
    for path in written:
        name = path.rsplit("/", 1)[-1]
        assert spark.read.option("header", True).csv(path).count() == counts[name]


def test_drop_fails_when_a_table_is_missing(spark, sf_small):
    store = Store.create_in_work_folder(spark, "test-drop").seed(sf_small, ("geo",))
    spark.sql(f"DROP TABLE {store.qualified('geo')}")
    with pytest.raises(RuntimeError):
        store.drop()
    assert store.exists("weekly")


def test_report_datasets_from_a_tables_folder_match_the_published_ones(spark, sf_small):
    from wardline.sources.tables import TableSet

    store = Store.create_in_work_folder(spark, "test-sources").seed(sf_small, ("weekly", "hospital", "quality"))
    published = {r.dataset: r.n_rows for r in store_jobs.build_report_in_store(store).collect()}
    direct = {name: df.count() for name, df in store_jobs.report_datasets(TableSet(spark, sf_small)).items()}
    assert direct == published


def test_cleaning_rewrites_only_the_weeks_with_dirty_rows(spark, odd_dir):
    from wardline.operators.cleaning import weekly_needs_cleaning

    store = Store.create_in_work_folder(spark, "test-clean-files").seed(odd_dir, ("weekly",))
    weekly = store.table("weekly")
    dirty = {r.collection_week for r in weekly.where(weekly_needs_cleaning(weekly)).select("collection_week").distinct().collect()}

    def files_by_week():
        rows = store.table("weekly").select("collection_week", F.input_file_name().alias("f")).distinct().collect()
        out = {}
        for r in rows:
            out.setdefault(r.collection_week, set()).add(r.f)
        return out

    before = files_by_week()
    assert dirty and set(before) - dirty
    store_jobs.clean_weekly_in_store(store)
    after = files_by_week()
    assert set(after) == set(before)
    for week in before:
        if week in dirty:
            assert after[week].isdisjoint(before[week])
        else:
            assert after[week] == before[week]
