"""Feed profiles, store checks and rating views run from a tables folder.

Each function takes a session and a folder of tables and returns a lazy
DataFrame. The SQL constants state the same results in plain SQL over tables
registered under their names; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import integrity, profiling, ratings
from wardline.plans.sql_text import bad_integer, feed_date, file_date, missing, na_null, nan_null, valid_rating
from wardline.schemas import MEASURES, WEEKLY_FEED
from wardline.sources.tables import TableSet


def feed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, missing keys, bad weeks, hospitals, week range and late lines per weekly file."""
    return profiling.feed_file_summary(TableSet(spark, tables_dir).weekly_feed)


def late_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late weekly lines per file and number of days late."""
    return profiling.late_rows_by_file(TableSet(spark, tables_dir).weekly_feed)


def measure_sentinel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, negative, zero, positive and unparseable values of each raw measure."""
    return profiling.measure_sentinel_counts(TableSet(spark, tables_dir).weekly_feed)


def weekly_feed_exact_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly feed lines repeated exactly within one file."""
    return profiling.weekly_feed_exact_repeats(TableSet(spark, tables_dir).weekly_feed)


def quality_feed_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities listed more than once in one snapshot file."""
    return profiling.quality_feed_repeats(TableSet(spark, tables_dir).quality_feed)


def quality_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, missing ids, repeats, rating and ZIP problems and new facilities per snapshot file."""
    tables = TableSet(spark, tables_dir)
    return profiling.quality_file_summary(tables.quality_feed, tables.hospital)


def geo_location_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospitals whose feed lines disagree on the location."""
    return profiling.geo_location_conflicts(TableSet(spark, tables_dir).weekly_feed)


def store_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the store's rules, one row per rule."""
    t = TableSet(spark, tables_dir)
    return integrity.store_integrity_check(t.hospital, t.weekly, t.quality, t.geo)


def weekly_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospital-week keys stored more than once."""
    return integrity.weekly_duplicate_keys(TableSet(spark, tables_dir).weekly)


def weekly_unknown_hospitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospitals with weekly rows but no hospital row."""
    t = TableSet(spark, tables_dir)
    return integrity.weekly_unknown_hospitals(t.weekly, t.hospital)


def hospitals_missing_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospitals without a stored location."""
    t = TableSet(spark, tables_dir)
    return integrity.hospitals_missing_geo(t.hospital, t.geo)


def hospitals_by_state_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospital and emergency-service counts per state and type."""
    return integrity.hospitals_by_state_type(TableSet(spark, tables_dir).hospital)


def rating_distribution_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospitals per rating in each snapshot."""
    return ratings.rating_distribution_by_snapshot(TableSet(spark, tables_dir).quality)


def rating_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating changes between consecutive snapshots of a hospital."""
    return ratings.rating_changes(TableSet(spark, tables_dir).quality)


def latest_rating_per_hospital(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest snapshot and latest available rating per hospital."""
    return ratings.latest_rating_per_hospital(TableSet(spark, tables_dir).quality)


def icu_beds_by_current_rating(spark: SparkSession, tables_dir: str, end_date: str = "2022-10-21") -> DataFrame:
    """Mean ICU beds per rating in force at each window row's week."""
    t = TableSet(spark, tables_dir)
    return ratings.icu_beds_by_current_rating(t.weekly, t.quality, end_date)


# Plain-SQL statements of the same results.

_FEED_CONTENT = ", ".join(f.name for f in WEEKLY_FEED.fields if f.name != "line_no")

FEED_FILE_SUMMARY_SQL = f"""
WITH l AS (
  SELECT feed_file, {file_date()} AS file_date, {na_null('hospital_pk')} AS pk,
         {feed_date('collection_week')} AS week
  FROM weekly_feed
)
SELECT feed_file, min(file_date) AS file_date, CAST(count(*) AS BIGINT) AS n_lines,
  CAST(count(*) FILTER (WHERE pk IS NULL) AS BIGINT) AS n_missing_key,
  CAST(count(*) FILTER (WHERE week IS NULL) AS BIGINT) AS n_bad_week,
  CAST(count(DISTINCT pk) AS BIGINT) AS n_hospitals,
  min(week) AS min_week, max(week) AS max_week,
  CAST(count(*) FILTER (WHERE week < file_date - 7) AS BIGINT) AS n_late_lines
FROM l
GROUP BY feed_file
"""

LATE_ROWS_BY_FILE_SQL = f"""
WITH l AS (
  SELECT feed_file, hospital_pk, ({file_date()} - 7) - {feed_date('collection_week')} AS days_late
  FROM weekly_feed
)
SELECT feed_file, CAST(days_late AS INTEGER) AS days_late, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT hospital_pk) AS BIGINT) AS n_hospitals
FROM l
WHERE days_late > 0
GROUP BY feed_file, days_late
"""


def _sentinel_sql(m: str) -> str:
    v = f"TRY_CAST({m} AS DOUBLE)"
    num = f"(NOT {missing(m)} AND {v} IS NOT NULL AND NOT isnan({v}))"
    return f"""SELECT '{m}' AS measure,
  CAST(count(*) FILTER (WHERE {missing(m)}) AS BIGINT) AS n_missing,
  CAST(count(*) FILTER (WHERE {num} AND {v} < 0) AS BIGINT) AS n_negative,
  CAST(count(*) FILTER (WHERE {num} AND {v} = 0) AS BIGINT) AS n_zero,
  CAST(count(*) FILTER (WHERE {num} AND {v} > 0) AS BIGINT) AS n_positive,
  CAST(count(*) FILTER (WHERE NOT {missing(m)} AND NOT {num}) AS BIGINT) AS n_unparseable
FROM weekly_feed"""


MEASURE_SENTINEL_COUNTS_SQL = "\nUNION ALL\n".join(_sentinel_sql(m) for m in MEASURES)

WEEKLY_FEED_EXACT_REPEATS_SQL = f"""
SELECT feed_file, min(line_no) AS first_line_no, hospital_pk, collection_week, CAST(count(*) AS BIGINT) AS n_copies
FROM weekly_feed
GROUP BY {_FEED_CONTENT}
HAVING count(*) >= 2
"""

QUALITY_FEED_REPEATS_SQL = """
SELECT feed_file, facility_id, CAST(count(*) AS BIGINT) AS n_lines, min(line_no) AS first_line_no,
       CAST(count(DISTINCT hospital_overall_rating) AS BIGINT) AS n_ratings
FROM quality_feed
WHERE facility_id IS NOT NULL
GROUP BY feed_file, facility_id
HAVING count(*) >= 2
"""

QUALITY_FILE_SUMMARY_SQL = f"""
WITH l AS (
  SELECT feed_file, CAST(snapshot_date AS DATE) AS sd, {na_null('facility_id')} AS pk,
         hospital_overall_rating AS r, zip_code AS z
  FROM quality_feed
),
f AS (
  SELECT feed_file, min(sd) AS snapshot_date, CAST(count(*) AS BIGINT) AS n_lines,
    CAST(count(*) FILTER (WHERE pk IS NULL) AS BIGINT) AS n_missing_id,
    CAST(count(pk) - count(DISTINCT pk) AS BIGINT) AS n_repeat_lines,
    CAST(count(*) FILTER (WHERE r = 'Not Available') AS BIGINT) AS n_not_available,
    CAST(count(*) FILTER (WHERE NOT {valid_rating('r')}) AS BIGINT) AS n_bad_rating,
    CAST(count(*) FILTER (WHERE {bad_integer('z')}) AS BIGINT) AS n_bad_zip
  FROM l GROUP BY feed_file
),
u AS (
  SELECT feed_file, count(DISTINCT pk) AS n FROM l
  WHERE pk IS NOT NULL AND pk NOT IN (SELECT hospital_pk FROM hospital)
  GROUP BY feed_file
)
SELECT f.*, CAST(coalesce(u.n, 0) AS BIGINT) AS n_unknown_facilities
FROM f LEFT JOIN u USING (feed_file)
"""

GEO_LOCATION_CONFLICTS_SQL = f"""
WITH l AS (
  SELECT {na_null('hospital_pk')} AS pk, {na_null('geocoded_hospital_address')} AS g,
         {file_date()} AS d, line_no, feed_file
  FROM weekly_feed
)
SELECT pk AS hospital_pk, CAST(count(DISTINCT g) AS BIGINT) AS n_locations,
       first(g ORDER BY d, line_no, feed_file) AS first_geocode
FROM l
WHERE pk IS NOT NULL AND g IS NOT NULL
GROUP BY pk
HAVING count(DISTINCT g) >= 2
"""

_ANY_NEGATIVE = " OR ".join(f"coalesce({m} < 0 AND NOT isnan({m}), false)" for m in MEASURES)
_ANY_NAN = " OR ".join(f"coalesce(isnan({m}), false)" for m in MEASURES)

STORE_INTEGRITY_CHECK_SQL = f"""
SELECT 'hospital_key_repeats' AS check_name,
  CAST((SELECT count(*) FROM (SELECT hospital_pk FROM hospital GROUP BY 1 HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL SELECT 'geo_key_repeats',
  CAST((SELECT count(*) FROM (SELECT hospital_pk FROM geo GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'quality_key_repeats',
  CAST((SELECT count(*) FROM (SELECT hospital_pk, date FROM quality GROUP BY 1, 2 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'rating_out_of_range',
  CAST((SELECT count(*) FROM quality WHERE rating IS NOT NULL AND rating NOT BETWEEN 0 AND 5) AS BIGINT)
UNION ALL SELECT 'weekly_negative_measure',
  CAST((SELECT count(*) FROM weekly WHERE {_ANY_NEGATIVE}) AS BIGINT)
UNION ALL SELECT 'weekly_nan_measure',
  CAST((SELECT count(*) FROM weekly WHERE {_ANY_NAN}) AS BIGINT)
UNION ALL SELECT 'weekly_key_repeats',
  CAST((SELECT count(*) FROM (SELECT hospital_pk, collection_week FROM weekly GROUP BY 1, 2 HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'weekly_unknown_hospital',
  CAST((SELECT count(*) FROM weekly w WHERE NOT EXISTS (SELECT 1 FROM hospital h WHERE h.hospital_pk = w.hospital_pk)) AS BIGINT)
"""

WEEKLY_DUPLICATE_KEYS_SQL = f"""
WITH d AS (
  SELECT hospital_pk, collection_week, count(*) AS copies
  FROM weekly
  GROUP BY hospital_pk, collection_week, {", ".join(MEASURES)}
)
SELECT hospital_pk, collection_week, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct_rows
FROM d
GROUP BY hospital_pk, collection_week
HAVING sum(copies) > 1
"""

WEEKLY_UNKNOWN_HOSPITALS_SQL = """
SELECT hospital_pk, CAST(count(*) AS BIGINT) AS n_rows, min(collection_week) AS first_week, max(collection_week) AS last_week
FROM weekly w
WHERE NOT EXISTS (SELECT 1 FROM hospital h WHERE h.hospital_pk = w.hospital_pk)
GROUP BY hospital_pk
"""

HOSPITALS_MISSING_GEO_SQL = """
SELECT hospital_pk, state, hospital_type
FROM hospital h
WHERE NOT EXISTS (SELECT 1 FROM geo g WHERE g.hospital_pk = h.hospital_pk)
"""

HOSPITALS_BY_STATE_TYPE_SQL = """
SELECT state, hospital_type, CAST(count(*) AS BIGINT) AS n_hospitals,
       CAST(count(*) FILTER (WHERE emergency_services) AS BIGINT) AS n_emergency
FROM hospital
GROUP BY state, hospital_type
"""

RATING_DISTRIBUTION_BY_SNAPSHOT_SQL = """
WITH c AS (SELECT date, rating, count(*) AS n FROM quality GROUP BY date, rating)
SELECT date, rating, CAST(n AS BIGINT) AS n_hospitals, n / sum(n) OVER (PARTITION BY date) AS share
FROM c
"""

RATING_CHANGES_SQL = """
WITH p AS (
  SELECT hospital_pk, date, rating,
    lag(date) OVER (PARTITION BY hospital_pk ORDER BY date) AS previous_date,
    lag(rating) OVER (PARTITION BY hospital_pk ORDER BY date) AS previous_rating
  FROM quality
)
SELECT hospital_pk, date, previous_date, previous_rating, rating, rating - previous_rating AS change
FROM p
WHERE previous_rating IS NOT NULL AND rating IS NOT NULL AND rating <> previous_rating
"""

LATEST_RATING_PER_HOSPITAL_SQL = """
SELECT hospital_pk, max(date) AS latest_date, arg_max_null(rating, date) AS latest_rating,
  max(date) FILTER (WHERE rating IS NOT NULL) AS rated_date,
  arg_max(rating, date) FILTER (WHERE rating IS NOT NULL) AS rated_value
FROM quality
GROUP BY hospital_pk
"""

ICU_BEDS_BY_CURRENT_RATING_SQL = f"""
WITH w AS (
  SELECT * FROM weekly WHERE collection_week BETWEEN DATE '2022-09-22' AND DATE '2022-10-21'
),
pairs AS (
  SELECT w.*, q.rating, q.date,
    row_number() OVER (PARTITION BY w.rowid ORDER BY q.date DESC) AS rn
  FROM (SELECT *, row_number() OVER () AS rowid FROM w) w
  JOIN quality q ON q.hospital_pk = w.hospital_pk AND q.date <= w.collection_week
)
SELECT rating, CAST(count(*) AS BIGINT) AS n_rows,
  avg({nan_null('total_icu_beds_7_day_avg')}) AS avg_total_icu_beds,
  avg({nan_null('icu_beds_used_7_day_avg')}) AS avg_used_icu_beds
FROM pairs
WHERE rn = 1 AND rating IS NOT NULL
GROUP BY rating
"""
