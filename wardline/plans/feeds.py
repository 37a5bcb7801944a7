"""Feed-level jobs run from a tables folder: typing, invalid lines, new keys and drift.

Each function takes a session and a tables folder and returns a DataFrame. The
two invalid-line jobs also write the failed lines, every raw field as text with
a reason, to a new quarantine folder under the session's checkpoint folder.
The SQL constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import cleaning, hospitals, incremental
from wardline.operators.cleaning import BAD_MEASURE, BAD_RATING, BAD_WEEK, BAD_ZIP, MISSING_KEY
from wardline.plans.sql_text import (
    bad_integer,
    bad_number,
    feed_date,
    file_date,
    integer,
    missing,
    na_null,
    number,
    stored_rating,
    valid_rating,
)
from wardline.schemas import MEASURES
from wardline.session import work_folder
from wardline.sources.tables import TableSet


def write_quarantine(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write rejected lines as headed CSV text, one folder per partition value."""
    text = rows.select(*[F.col(c).cast("string").alias(c) for c in rows.columns])
    text.write.mode("errorifexists").partitionBy(*partition_by).option("header", True).csv(path)


def clean_weekly_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weekly feed line typed to stored columns, with a `valid` flag."""
    return cleaning.clean_weekly_feed(TableSet(spark, tables_dir).weekly_feed)


def clean_quality_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot line typed to stored columns, with per-table flags."""
    return cleaning.clean_quality_feed(TableSet(spark, tables_dir).quality_feed)


def weekly_feed_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly feed lines that cannot be stored; also written to a quarantine folder."""
    invalid = cleaning.weekly_feed_invalid_rows(TableSet(spark, tables_dir).weekly_feed)
    write_quarantine(invalid, f"{work_folder(spark, 'quarantine')}/weekly", ["feed_file"])
    return invalid.select("feed_file", "line_no", "hospital_pk", "collection_week", "reason")


def quality_feed_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot lines that cannot be stored, per table; also written to a quarantine folder per table."""
    invalid = cleaning.quality_feed_invalid_rows(TableSet(spark, tables_dir).quality_feed)
    write_quarantine(invalid, work_folder(spark, "quarantine"), ["table_name", "feed_file"])
    return invalid.select("feed_file", "line_no", "table_name", "facility_id", "reason")


def new_weekly_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines whose hospital and week are not stored yet."""
    t = TableSet(spark, tables_dir)
    return incremental.new_weekly_rows(t.weekly_feed, t.weekly)


def new_geo_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First feed location of each hospital without a stored location."""
    t = TableSet(spark, tables_dir)
    return incremental.new_geo_rows(t.weekly_feed, t.geo)


def new_hospital_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First snapshot line of each facility not yet stored."""
    t = TableSet(spark, tables_dir)
    return incremental.new_hospital_rows(t.quality_feed, t.hospital)


def new_quality_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First line of each facility and snapshot pair not yet stored."""
    t = TableSet(spark, tables_dir)
    return incremental.new_quality_rows(t.quality_feed, t.quality)


def hospital_attribute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hospital attributes that differ from the latest snapshot."""
    t = TableSet(spark, tables_dir)
    return hospitals.hospital_attribute_drift(t.hospital, t.quality_feed)


# Plain-SQL statements of the same results.

_BAD_MEASURE = " OR ".join(bad_number(m) for m in MEASURES)
_NON_NEGATIVE = ",\n  ".join(f"CASE WHEN {number(m)} >= 0 THEN {number(m)} END AS {m}" for m in MEASURES)

CLEAN_WEEKLY_FEED_SQL = f"""
SELECT feed_file, line_no, {na_null('hospital_pk')} AS hospital_pk, {feed_date('collection_week')} AS collection_week,
  {_NON_NEGATIVE},
  {number('fips_code')} AS fips_code,
  {na_null('geocoded_hospital_address')} AS geocode,
  NOT ({missing('hospital_pk')} OR {feed_date('collection_week')} IS NULL OR {_BAD_MEASURE}) AS valid
FROM weekly_feed
"""

WEEKLY_FEED_INVALID_ROWS_SQL = f"""
SELECT feed_file, line_no, hospital_pk, collection_week,
  CASE WHEN {missing('hospital_pk')} THEN '{MISSING_KEY}'
       WHEN {feed_date('collection_week')} IS NULL THEN '{BAD_WEEK}'
       ELSE '{BAD_MEASURE}' END AS reason
FROM weekly_feed
WHERE {missing('hospital_pk')} OR {feed_date('collection_week')} IS NULL OR {_BAD_MEASURE}
"""

CLEAN_QUALITY_FEED_SQL = f"""
SELECT feed_file, line_no, {na_null('facility_id')} AS hospital_pk, CAST(snapshot_date AS DATE) AS date,
  {na_null('facility_name')} AS hospital_name, {na_null('address')} AS address, {na_null('city')} AS city,
  {na_null('state')} AS state, {integer(na_null('zip_code'))} AS zip_code, {na_null('county_name')} AS county,
  {na_null('hospital_type')} AS hospital_type, coalesce(emergency_services = 'Yes', false) AS emergency_services,
  {stored_rating('hospital_overall_rating')} AS rating,
  NOT ({missing('facility_id')} OR {bad_integer('zip_code')}) AS hospital_ok,
  NOT ({missing('facility_id')} OR NOT {valid_rating('hospital_overall_rating')}) AS rating_ok
FROM quality_feed
"""

QUALITY_FEED_INVALID_ROWS_SQL = f"""
SELECT feed_file, line_no, 'hospital' AS table_name, facility_id,
  CASE WHEN {missing('facility_id')} THEN '{MISSING_KEY}' ELSE '{BAD_ZIP}' END AS reason
FROM quality_feed WHERE {missing('facility_id')} OR {bad_integer('zip_code')}
UNION ALL
SELECT feed_file, line_no, 'quality' AS table_name, facility_id,
  CASE WHEN {missing('facility_id')} THEN '{MISSING_KEY}' ELSE '{BAD_RATING}' END AS reason
FROM quality_feed WHERE {missing('facility_id')} OR NOT {valid_rating('hospital_overall_rating')}
"""

NEW_WEEKLY_ROWS_SQL = f"""
WITH l AS (
  SELECT feed_file, line_no, {na_null('hospital_pk')} AS hospital_pk, {feed_date('collection_week')} AS collection_week
  FROM weekly_feed
)
SELECT * FROM l
WHERE hospital_pk IS NOT NULL AND collection_week IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM weekly w WHERE w.hospital_pk = l.hospital_pk AND w.collection_week = l.collection_week)
"""

NEW_GEO_ROWS_SQL = f"""
WITH l AS (
  SELECT {na_null('hospital_pk')} AS hospital_pk, feed_file, line_no, {file_date()} AS d,
         {number('fips_code')} AS fips_code, {na_null('geocoded_hospital_address')} AS geocode
  FROM weekly_feed
),
f AS (
  SELECT *, row_number() OVER (PARTITION BY hospital_pk ORDER BY d, line_no, feed_file) AS rn
  FROM l WHERE hospital_pk IS NOT NULL
)
SELECT hospital_pk, feed_file, line_no, fips_code, geocode FROM f
WHERE rn = 1 AND hospital_pk NOT IN (SELECT hospital_pk FROM geo)
"""

NEW_HOSPITAL_ROWS_SQL = f"""
WITH f AS (
  SELECT {na_null('facility_id')} AS hospital_pk, CAST(snapshot_date AS DATE) AS date, line_no,
         facility_name AS hospital_name, {na_null('state')} AS state,
         row_number() OVER (PARTITION BY {na_null('facility_id')} ORDER BY CAST(snapshot_date AS DATE), line_no, feed_file) AS rn
  FROM quality_feed
  WHERE NOT {missing('facility_id')}
)
SELECT hospital_pk, date, line_no, hospital_name, state FROM f
WHERE rn = 1 AND hospital_pk NOT IN (SELECT hospital_pk FROM hospital)
"""

NEW_QUALITY_ROWS_SQL = f"""
WITH f AS (
  SELECT {na_null('facility_id')} AS hospital_pk, CAST(snapshot_date AS DATE) AS date, line_no,
         hospital_overall_rating AS rating_text,
         row_number() OVER (PARTITION BY {na_null('facility_id')}, snapshot_date ORDER BY line_no) AS rn
  FROM quality_feed
  WHERE NOT {missing('facility_id')}
)
SELECT hospital_pk, date, line_no, rating_text FROM f
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM quality q WHERE q.hospital_pk = f.hospital_pk AND q.date = f.date)
"""

_LATEST_LINE = f"""
  SELECT {na_null('facility_id')} AS hospital_pk, CAST(snapshot_date AS DATE) AS snapshot_date,
    {na_null('facility_name')} AS hospital_name, {na_null('address')} AS address, {na_null('city')} AS city,
    {na_null('state')} AS state, {na_null('county_name')} AS county, {na_null('hospital_type')} AS hospital_type,
    row_number() OVER (PARTITION BY {na_null('facility_id')} ORDER BY CAST(snapshot_date AS DATE) DESC, line_no) AS rn
  FROM quality_feed WHERE NOT {missing('facility_id')}
"""

HOSPITAL_ATTRIBUTE_DRIFT_SQL = f"""
WITH l AS ({_LATEST_LINE}),
p AS (
  SELECT h.hospital_pk, l.snapshot_date, a.attribute, a.stored_value, a.feed_value
  FROM hospital h JOIN l ON l.hospital_pk = h.hospital_pk AND l.rn = 1,
  LATERAL (VALUES
    ('hospital_name', h.hospital_name, l.hospital_name), ('address', h.address, l.address),
    ('city', h.city, l.city), ('state', h.state, l.state), ('county', h.county, l.county),
    ('hospital_type', h.hospital_type, l.hospital_type)) AS a(attribute, stored_value, feed_value)
)
SELECT hospital_pk, attribute, stored_value, feed_value, snapshot_date
FROM p WHERE stored_value IS DISTINCT FROM feed_value
"""
