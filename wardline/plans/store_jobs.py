"""Jobs that change a store: in-place cleaning, the hospital upsert, dropping the
tables and publishing the report.

Each `*_in_store` function works on a given store. The functions taking
(spark, tables_dir) run the same job on a new store seeded from a tables
folder and return what the job leaves behind.

In-place rewrites never read and overwrite a table in one step: the new rows
are first staged as a table, then swapped in by dynamic partition overwrite,
which replaces only the partitions that hold changed rows (a few weeks of
`weekly`, say, not its whole history).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.common import as_date
from wardline.operators import cleaning, hospitals
from wardline.operators import report as sections
from wardline.operators.report import DEFAULT_END_DATE
from wardline.plans import report as report_sql
from wardline.plans.sql_text import bad_integer, integer, missing, na_null, nan_null
from wardline.schemas import MEASURES
from wardline.sources.store import LOAD_ID, Store
from wardline.sources.tables import TableReader, TableSet

REPORT_DATASETS: tuple[str, ...] = (
    "weekly_bed_summary",
    "top_states_by_increase",
    "records_per_week",
    "icu_beds_by_rating",
    "beds_used_per_week",
    "covid_share_by_state",
    "utilization_by_type",
)


def _replace_from_stage(store: Store, table: str, rows: DataFrame, label: str) -> None:
    """Fix the new rows in a staging table, swap them in, and drop the staging table."""
    staged = store.stage(rows, label)
    new = store.spark.table(staged)
    if LOAD_ID in new.columns:
        store.replace_partitions(table, new)
    else:
        store.replace_table(table, new)
    store.spark.sql(f"DROP TABLE {staged}")


def clean_weekly_in_store(store: Store) -> None:
    """Set negative and NaN measures of stored weekly rows to null, rewriting only affected weeks."""
    weekly = store.table("weekly", with_load=True)
    dirty_weeks = weekly.where(cleaning.weekly_needs_cleaning(weekly)).select("collection_week").distinct()
    affected = weekly.join(F.broadcast(dirty_weeks), "collection_week", "left_semi")
    _replace_from_stage(store, "weekly", cleaning.clean_weekly_rows(affected), "clean_weekly")


def clean_geo_in_store(store: Store) -> None:
    """Set sentinel geocodes and NaN codes of stored locations to null."""
    _replace_from_stage(store, "geo", cleaning.clean_geo_rows(store.table("geo", with_load=True)), "clean_geo")


def clean_quality_in_store(store: Store) -> None:
    """Set the not-available rating -1 to null, rewriting only affected snapshot dates."""
    quality = store.table("quality", with_load=True)
    dirty_dates = quality.where(F.col("rating") == -1).select("date").distinct()
    affected = quality.join(F.broadcast(dirty_dates), "date", "left_semi")
    _replace_from_stage(store, "quality", cleaning.clean_quality_rows(affected), "clean_quality")


def merge_hospitals_in_store(store: Store, quality_feed: DataFrame) -> None:
    """Upsert the hospital table from the snapshots; rerunning with the same feed changes nothing."""
    merged = hospitals.merge_hospital_attributes(store.table("hospital"), quality_feed)
    _replace_from_stage(store, "hospital", merged, "merge_hospital")


def report_datasets(
    tables: TableReader, end_date: dt.date | str = DEFAULT_END_DATE, window: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The seven report datasets for an end date, computed from any table source: a
    store, a tables folder (`TableSet`) or a database (`sources.jdbc.JdbcTables`).

    `window` may pass in the end date's window rows already read (and kept),
    so that all seven sections share one read of the fact table.
    """
    weekly, hospital, quality = (tables.table(n) for n in ("weekly", "hospital", "quality"))
    window = window if window is not None else sections.report_window(weekly, end_date)
    changes = sections.covid_row_change(sections.enrich_with_hospital(window, hospital), numbered=False)
    return {
        "weekly_bed_summary": sections.weekly_bed_summary(window),
        "top_states_by_increase": sections.top_states_by_increase(sections.state_change_totals(changes)),
        "records_per_week": sections.records_per_week(window),
        "icu_beds_by_rating": sections.icu_beds_by_rating(window, quality),
        "beds_used_per_week": sections.beds_used_per_week(window),
        "covid_share_by_state": sections.covid_share_by_state(window, hospital),
        "utilization_by_type": sections.utilization_by_type(window, hospital),
    }


def build_report_in_store(store: Store, end_date: dt.date | str = DEFAULT_END_DATE) -> DataFrame:
    """Write the seven report datasets for `end_date` as tables `report_<dataset>`, partitioned by
    end date; a rerun for the same end date replaces that date's partition. An empty window writes
    nothing. Returns one row per written dataset with its row count."""
    spark = store.spark
    end = as_date(end_date)
    window = sections.report_window(store.table("weekly"), end).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not sections.window_has_data(window).first().has_data:
            return spark.createDataFrame([], "dataset string, n_rows bigint")
        return _publish(store, end, report_datasets(store, end, window))
    finally:
        window.unpersist()


def _publish(store: Store, end: dt.date, datasets: dict[str, DataFrame]) -> DataFrame:
    spark = store.spark
    counts = []
    for name, rows in datasets.items():
        table = f"report_{name}"
        if store.exists(table):
            store.replace_partition(table, "end_date", end, rows)
        else:
            rows.withColumn("end_date", F.lit(end)).write.format("parquet").partitionBy("end_date").saveAsTable(store.qualified(table))
        written = spark.table(store.qualified(table)).where(F.col("end_date") == F.lit(end))
        counts.append(written.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("n_rows")))
    return reduce(DataFrame.unionByName, counts)


def report_table(store: Store, dataset: str, end_date: dt.date | str = DEFAULT_END_DATE) -> DataFrame:
    """A published report dataset for one end date."""
    return store.spark.table(store.qualified(f"report_{dataset}")).where(F.col("end_date") == F.lit(as_date(end_date)))


def export_report_files(
    store: Store, end_date: dt.date | str, path: str, file_format: str = "csv"
) -> list[str]:
    """Write the published report of one end date as files, one folder per dataset
    (`<path>/<dataset>/`), headed CSV or Parquet; fails if a folder already exists.
    Returns the folders written."""
    written = []
    for name in REPORT_DATASETS:
        rows = report_table(store, name, end_date).drop("end_date")
        folder = f"{path.rstrip('/')}/{name}"
        writer = rows.coalesce(1).write.mode("errorifexists").format(file_format)
        if file_format == "csv":
            writer = writer.option("header", True)
        writer.save(folder)
        written.append(folder)
    return written


# -- jobs from a tables folder ----------------------------------------------------------


def _seeded(spark: SparkSession, tables_dir: str, purpose: str, names: tuple[str, ...]) -> Store:
    return Store.create_in_work_folder(spark, purpose).seed(tables_dir, names)


def clean_stored_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly table after cleaning it in place: no negative or NaN measure, every row kept."""
    store = _seeded(spark, tables_dir, "clean-weekly", ("weekly",))
    clean_weekly_in_store(store)
    return store.table("weekly")


def clean_stored_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geo table after cleaning it in place."""
    store = _seeded(spark, tables_dir, "clean-geo", ("geo",))
    clean_geo_in_store(store)
    return store.table("geo")


def clean_stored_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality table after cleaning it in place."""
    store = _seeded(spark, tables_dir, "clean-quality", ("quality",))
    clean_quality_in_store(store)
    return store.table("quality")


def merge_hospital_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hospital table after upserting it from every quality snapshot."""
    store = _seeded(spark, tables_dir, "merge-hospital", ("hospital",))
    merge_hospitals_in_store(store, TableSet(spark, tables_dir).quality_feed)
    return store.table("hospital")


def drop_store_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the four tables of a seeded store; their row counts just before the drop."""
    return _seeded(spark, tables_dir, "drop", ("hospital", "weekly", "quality", "geo")).drop()


def build_report(spark: SparkSession, tables_dir: str, end_date: dt.date | str = DEFAULT_END_DATE) -> DataFrame:
    """Publish the seven report datasets of a seeded store; rows written per dataset."""
    store = _seeded(spark, tables_dir, "report", ("weekly", "hospital", "quality"))
    return build_report_in_store(store, end_date)


# Plain-SQL statements of the same results.

CLEAN_STORED_WEEKLY_SQL = "SELECT hospital_pk, collection_week, " + ", ".join(
    f"CASE WHEN {nan_null(m)} >= 0 THEN {m} END AS {m}" for m in MEASURES
) + " FROM weekly"

CLEAN_STORED_GEO_SQL = f"""
SELECT hospital_pk, {nan_null('fips_code')} AS fips_code,
       CASE WHEN geocode IN ('NaN', 'NA') THEN NULL ELSE geocode END AS geocode
FROM geo
"""

CLEAN_STORED_QUALITY_SQL = "SELECT hospital_pk, date, CASE WHEN rating = -1 THEN NULL ELSE rating END AS rating FROM quality"

DROP_STORE_TABLES_SQL = """
SELECT 'hospital' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM hospital
UNION ALL SELECT 'weekly', CAST(count(*) AS BIGINT) FROM weekly
UNION ALL SELECT 'quality', CAST(count(*) AS BIGINT) FROM quality
UNION ALL SELECT 'geo', CAST(count(*) AS BIGINT) FROM geo
"""

_VALID_LATEST = f"""
  SELECT {na_null('facility_id')} AS pk, {na_null('facility_name')} AS hospital_name, {na_null('address')} AS address,
    {na_null('city')} AS city, {na_null('state')} AS state, {integer(na_null('zip_code'))} AS zip_code,
    {na_null('county_name')} AS county, {na_null('hospital_type')} AS hospital_type,
    coalesce(emergency_services = 'Yes', false) AS emergency_services,
    row_number() OVER (PARTITION BY {na_null('facility_id')} ORDER BY CAST(snapshot_date AS DATE) DESC, line_no) AS rn
  FROM quality_feed
  WHERE NOT {missing('facility_id')} AND NOT {bad_integer('zip_code')}
"""

MERGE_HOSPITAL_ATTRIBUTES_SQL = f"""
WITH l AS (SELECT * FROM ({_VALID_LATEST}) v WHERE rn = 1)
SELECT coalesce(h.hospital_pk, l.pk) AS hospital_pk,
""" + ",\n".join(
    f"  CASE WHEN l.pk IS NOT NULL THEN l.{c} ELSE h.{c} END AS {c}"
    for c in ("hospital_name", "address", "city", "state", "zip_code", "county", "hospital_type", "emergency_services")
) + """
FROM hospital h FULL JOIN l ON h.hospital_pk = l.pk
"""

BUILD_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, CAST(count(*) AS BIGINT) AS n_rows FROM ({getattr(report_sql, name.upper() + '_SQL')}) t_{i}"
    for i, name in enumerate(REPORT_DATASETS)
)
