"""Whole-history views run from a tables folder: state totals, rolling report
windows, per-row utilization and approximate distributions.

The SQL constants state the exact results in plain SQL (the rolling ones by
brute force, one window per end date); the approximate views have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import history, hospitals, locations, rolling_report
from wardline.plans.sql_text import bad_integer, integer, missing, na_null, nan_null
from wardline.sources.tables import TableSet


def bed_utilization_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Utilization percentage of every stored weekly row."""
    return history.bed_utilization_rows(TableSet(spark, tables_dir).weekly)


def state_week_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and bed sums per state and week over all history."""
    t = TableSet(spark, tables_dir)
    return history.state_week_totals(t.weekly, t.hospital)


def state_week_covid_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week change of each state's COVID-bed total."""
    t = TableSet(spark, tables_dir)
    return history.state_week_covid_change(t.weekly, t.hospital)


def approx_distinct_hospitals_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting hospitals and exact rows per week."""
    return history.approx_distinct_hospitals_per_week(TableSet(spark, tables_dir).weekly)


def approx_utilization_quantiles_by_state(spark: SparkSession, tables_dir: str, end_date: str = "2022-10-21") -> DataFrame:
    """Approximate median and 90th percentile of row utilization per state."""
    t = TableSet(spark, tables_dir)
    return history.approx_utilization_quantiles_by_state(t.weekly, t.hospital, end_date)


def icu_occupancy_by_state_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ICU beds, ICU beds in use and occupancy per state and week."""
    t = TableSet(spark, tables_dir)
    return history.icu_occupancy_by_state_week(t.weekly, t.hospital)


def hospital_reporting_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of stored hospitals that reported each week."""
    t = TableSet(spark, tables_dir)
    return history.hospital_reporting_rate(t.weekly, t.hospital)


def over_capacity_by_state_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with more occupied than available adult beds, per state and week."""
    t = TableSet(spark, tables_dir)
    return history.over_capacity_by_state_week(t.weekly, t.hospital)


def rolling_covid_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """COVID share of adult beds per state for every possible report end date."""
    t = TableSet(spark, tables_dir)
    return history.rolling_covid_share_by_state(t.weekly, t.hospital)


def rolling_top_states_by_increase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten states by rounded row-to-row COVID change for every end date."""
    t = TableSet(spark, tables_dir)
    return history.rolling_top_states_by_increase(t.weekly, t.hospital)


def rolling_report_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven report sections for every possible end date, one row per value."""
    t = TableSet(spark, tables_dir)
    return rolling_report.rolling_report_sections(t.weekly, t.hospital, t.quality)


def hospital_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each facility's attributes over the quality snapshots."""
    return hospitals.hospital_history(TableSet(spark, tables_dir).quality_feed)


def nearest_free_icu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each week and hospital with a full ICU, the nearest one with free ICU beds."""
    t = TableSet(spark, tables_dir)
    return locations.nearest_free_icu(t.weekly, t.geo)


_BEDS = nan_null("w.all_adult_hospital_beds_7_day_avg")
_USED = nan_null("w.all_adult_hospital_inpatient_bed_occupied_7_day_coverage")
_COVID = nan_null("w.inpatient_beds_used_covid_7_day_avg")

BED_UTILIZATION_ROWS_SQL = f"""
SELECT w.hospital_pk, w.collection_week,
  CASE WHEN {_BEDS} <> 0 THEN {_USED} / {_BEDS} * 100 END AS hospital_utilization
FROM weekly w
"""

STATE_WEEK_TOTALS_SQL = f"""
SELECT h.state, w.collection_week, CAST(count(*) AS BIGINT) AS n_records,
  coalesce(sum({_BEDS}), 0.0) AS total_beds, coalesce(sum({_USED}), 0.0) AS beds_used,
  coalesce(sum({_COVID}), 0.0) AS covid_beds_used
FROM weekly w JOIN hospital h ON w.hospital_pk = h.hospital_pk
GROUP BY h.state, w.collection_week
"""

STATE_WEEK_COVID_CHANGE_SQL = f"""
WITH t AS ({STATE_WEEK_TOTALS_SQL})
SELECT state, collection_week, covid_beds_used,
  lag(collection_week) OVER (PARTITION BY state ORDER BY collection_week) AS previous_week,
  covid_beds_used - lag(covid_beds_used) OVER (PARTITION BY state ORDER BY collection_week) AS covid_change
FROM t
"""

ROLLING_COVID_SHARE_BY_STATE_SQL = f"""
WITH e AS (SELECT DISTINCT collection_week AS end_date FROM weekly),
r AS (
  SELECT h.state, w.collection_week, {_BEDS} AS beds, {_COVID} AS covid
  FROM weekly w JOIN hospital h ON w.hospital_pk = h.hospital_pk
  WHERE {_BEDS} IS NOT NULL AND {_BEDS} <> 0
),
s AS (
  SELECT e.end_date, r.state, coalesce(sum(r.beds), 0.0) AS total_beds, coalesce(sum(r.covid), 0.0) AS total_covid_cases
  FROM e JOIN r ON r.collection_week BETWEEN e.end_date - 29 AND e.end_date
  GROUP BY e.end_date, r.state
)
SELECT end_date, state, total_beds, total_covid_cases,
  100 * total_covid_cases / nullif(total_beds, 0) AS percent_beds_used_for_covid,
  CAST(row_number() OVER (PARTITION BY end_date
       ORDER BY 100 * total_covid_cases / nullif(total_beds, 0) DESC NULLS LAST, state ASC NULLS LAST) AS BIGINT) AS rank
FROM s
"""

ROLLING_TOP_STATES_BY_INCREASE_SQL = f"""
WITH e AS (SELECT DISTINCT collection_week AS end_date FROM weekly),
r AS (
  SELECT e.end_date, h.state, w.hospital_pk, w.collection_week, {_COVID} AS covid
  FROM e JOIN weekly w ON w.collection_week BETWEEN e.end_date - 29 AND e.end_date
  JOIN hospital h ON w.hospital_pk = h.hospital_pk
),
c AS (
  SELECT end_date, state,
    round_even(covid - lag(covid) OVER (PARTITION BY end_date, state
                                        ORDER BY collection_week, hospital_pk, covid NULLS LAST), 0) + 0.0 AS change
  FROM r
),
t AS (
  SELECT end_date, state, sum(change) AS covid_cases_change
  FROM c WHERE change IS NOT NULL GROUP BY end_date, state
)
SELECT end_date,
  CAST(row_number() OVER (PARTITION BY end_date ORDER BY covid_cases_change DESC, state ASC NULLS LAST) AS BIGINT) AS rank,
  state, covid_cases_change
FROM t
QUALIFY rank <= 10
"""

ICU_OCCUPANCY_BY_STATE_WEEK_SQL = f"""
SELECT h.state, w.collection_week,
  coalesce(sum({nan_null('w.total_icu_beds_7_day_avg')}), 0.0) AS total_icu_beds,
  coalesce(sum({nan_null('w.icu_beds_used_7_day_avg')}), 0.0) AS used_icu_beds,
  100 * coalesce(sum({nan_null('w.icu_beds_used_7_day_avg')}), 0.0)
      / nullif(coalesce(sum({nan_null('w.total_icu_beds_7_day_avg')}), 0.0), 0) AS icu_occupancy_pct
FROM weekly w JOIN hospital h ON w.hospital_pk = h.hospital_pk
GROUP BY h.state, w.collection_week
"""

HOSPITAL_REPORTING_RATE_SQL = """
WITH n AS (SELECT count(DISTINCT hospital_pk) AS n_hospitals FROM hospital)
SELECT w.collection_week, CAST(count(DISTINCT w.hospital_pk) AS BIGINT) AS n_reporting,
       CAST(n.n_hospitals AS BIGINT) AS n_hospitals,
       count(DISTINCT w.hospital_pk) / nullif(n.n_hospitals, 0) AS reporting_share
FROM weekly w, n
WHERE w.hospital_pk IN (SELECT hospital_pk FROM hospital)
GROUP BY w.collection_week, n.n_hospitals
"""

OVER_CAPACITY_BY_STATE_WEEK_SQL = f"""
WITH r AS (
  SELECT h.state, w.collection_week,
    CASE WHEN {_BEDS} <> 0 THEN 100 * {_USED} / {_BEDS} END AS u
  FROM weekly w JOIN hospital h ON w.hospital_pk = h.hospital_pk
)
SELECT state, collection_week, CAST(count(u) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE u > 100) AS BIGINT) AS n_over,
  count(*) FILTER (WHERE u > 100) / nullif(count(u), 0) AS over_share
FROM r GROUP BY state, collection_week
"""

_ATTRIBUTES = ("hospital_name", "address", "city", "state", "zip_code", "county", "hospital_type", "emergency_services")

HOSPITAL_HISTORY_SQL = f"""
WITH lines AS (
  SELECT {na_null('facility_id')} AS hospital_pk, CAST(snapshot_date AS DATE) AS d, {na_null('facility_name')} AS hospital_name,
    {na_null('address')} AS address, {na_null('city')} AS city, {na_null('state')} AS state, {integer(na_null('zip_code'))} AS zip_code,
    {na_null('county_name')} AS county, {na_null('hospital_type')} AS hospital_type,
    coalesce(emergency_services = 'Yes', false) AS emergency_services
  FROM quality_feed WHERE NOT {missing('facility_id')} AND NOT {bad_integer('zip_code')}
  QUALIFY row_number() OVER (PARTITION BY {na_null('facility_id')}, snapshot_date ORDER BY line_no, feed_file) = 1
),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY hospital_pk ORDER BY d)
    - row_number() OVER (PARTITION BY hospital_pk, {", ".join(_ATTRIBUTES)} ORDER BY d) AS run
  FROM lines
)
SELECT hospital_pk, min(d) AS valid_from, lead(min(d)) OVER (PARTITION BY hospital_pk ORDER BY min(d)) AS valid_to,
  CAST(count(*) AS BIGINT) AS n_snapshots, {", ".join(_ATTRIBUTES)}
FROM marked GROUP BY hospital_pk, run, {", ".join(_ATTRIBUTES)}
"""

_TOTAL_ICU, _USED_ICU = nan_null("total_icu_beds_7_day_avg"), nan_null("icu_beds_used_7_day_avg")

NEAREST_FREE_ICU_SQL = f"""
WITH places AS (
  SELECT hospital_pk, radians(CAST(split_part(p, ' ', 1) AS DOUBLE)) AS lon, radians(CAST(split_part(p, ' ', 2) AS DOUBLE)) AS lat
  FROM (SELECT hospital_pk, regexp_extract(geocode, 'POINT \\((.*)\\)', 1) AS p FROM geo) g WHERE p <> ''
),
icu AS (
  SELECT collection_week, hospital_pk, bool_and({_USED_ICU} >= {_TOTAL_ICU}) AS is_full, bool_and({_USED_ICU} < {_TOTAL_ICU}) AS is_free
  FROM weekly WHERE {_TOTAL_ICU} > 0 AND {_USED_ICU} IS NOT NULL GROUP BY ALL
),
placed AS (SELECT * FROM icu JOIN places USING (hospital_pk)),
pairs AS (
  SELECT a.collection_week, a.hospital_pk, b.hospital_pk AS nearest_pk,
    2 * 6371 * asin(least(1, sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM placed a LEFT JOIN placed b ON a.collection_week = b.collection_week AND b.is_free
  WHERE a.is_full
)
SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY collection_week, hospital_pk ORDER BY distance_km, nearest_pk) = 1
"""
