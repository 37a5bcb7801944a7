"""Report sections run straight from a tables folder.

Each function takes a session and a folder of stored tables, plus the report's
end date, and returns the section as a lazy DataFrame. The SQL constants below
state the same results in plain SQL over tables registered under their names;
the tests run them in DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import report as ops
from wardline.operators.report import DEFAULT_END_DATE, TOP_K
from wardline.sources.tables import TableSet


def _window(spark: SparkSession, tables_dir: str, end_date: dt.date | str) -> DataFrame:
    return ops.report_window(TableSet(spark, tables_dir).weekly, end_date)


def _enriched(spark: SparkSession, tables_dir: str, end_date: dt.date | str) -> DataFrame:
    tables = TableSet(spark, tables_dir)
    return ops.enrich_with_hospital(ops.report_window(tables.weekly, end_date), tables.hospital)


def report_window_rows(spark: SparkSession, tables_dir: str, end_date: dt.date | str = DEFAULT_END_DATE) -> DataFrame:
    """Stored weekly rows in the 30 days ending on `end_date`."""
    return _window(spark, tables_dir, end_date)


def report_window_has_data(
    spark: SparkSession, tables_dir: str, end_date: dt.date | str = DEFAULT_END_DATE
) -> DataFrame:
    """Whether the report window holds rows, so an empty report can be skipped."""
    return ops.window_has_data(_window(spark, tables_dir, end_date))


def records_per_week(spark: SparkSession, tables_dir: str, end_date: dt.date | str = DEFAULT_END_DATE) -> DataFrame:
    """Weekly row counts in the report window."""
    return ops.records_per_week(_window(spark, tables_dir, end_date))


def weekly_bed_summary(spark: SparkSession, tables_dir: str, end_date: dt.date | str = DEFAULT_END_DATE) -> DataFrame:
    """Per-week sums of the eight measures, latest five weeks of the window."""
    return ops.weekly_bed_summary(_window(spark, tables_dir, end_date))


def beds_used_per_week(spark: SparkSession, tables_dir: str, end_date: dt.date | str = DEFAULT_END_DATE) -> DataFrame:
    """Occupied and COVID-occupied beds per week of the window."""
    return ops.beds_used_per_week(_window(spark, tables_dir, end_date))


def beds_used_long(spark: SparkSession, tables_dir: str, end_date: dt.date | str = DEFAULT_END_DATE) -> DataFrame:
    """Occupied-bed series, one row per week and bed type."""
    return ops.beds_used_long(_window(spark, tables_dir, end_date))


def icu_beds_by_rating(spark: SparkSession, tables_dir: str, end_date: dt.date | str = DEFAULT_END_DATE) -> DataFrame:
    """Mean ICU beds per rating, each row paired with all its hospital's ratings."""
    tables = TableSet(spark, tables_dir)
    return ops.icu_beds_by_rating(ops.report_window(tables.weekly, end_date), tables.quality)


def icu_beds_by_rating_long(
    spark: SparkSession, tables_dir: str, end_date: dt.date | str = DEFAULT_END_DATE
) -> DataFrame:
    """ICU means as one series row per rating and measure."""
    tables = TableSet(spark, tables_dir)
    return ops.icu_beds_by_rating_long(ops.report_window(tables.weekly, end_date), tables.quality)


def weekly_hospital_enriched(
    spark: SparkSession, tables_dir: str, end_date: dt.date | str = DEFAULT_END_DATE
) -> DataFrame:
    """Window rows of known hospitals with their state and type."""
    return _enriched(spark, tables_dir, end_date)


def state_bed_summary(spark: SparkSession, tables_dir: str, end_date: dt.date | str = DEFAULT_END_DATE) -> DataFrame:
    """Adult and COVID beds per state over rows that report beds."""
    tables = TableSet(spark, tables_dir)
    return ops.state_bed_summary(ops.report_window(tables.weekly, end_date), tables.hospital)


def covid_share_by_state(spark: SparkSession, tables_dir: str, end_date: dt.date | str = DEFAULT_END_DATE) -> DataFrame:
    """States ranked by the share of adult beds used for COVID patients."""
    tables = TableSet(spark, tables_dir)
    return ops.covid_share_by_state(ops.report_window(tables.weekly, end_date), tables.hospital)


def utilization_by_type(spark: SparkSession, tables_dir: str, end_date: dt.date | str = DEFAULT_END_DATE) -> DataFrame:
    """Mean bed utilization per week and hospital type."""
    tables = TableSet(spark, tables_dir)
    return ops.utilization_by_type(ops.report_window(tables.weekly, end_date), tables.hospital)


def covid_row_change(spark: SparkSession, tables_dir: str, end_date: dt.date | str = DEFAULT_END_DATE) -> DataFrame:
    """Rounded change in COVID beds between adjacent rows of each state."""
    return ops.covid_row_change(_enriched(spark, tables_dir, end_date))


def state_change_totals(spark: SparkSession, tables_dir: str, end_date: dt.date | str = DEFAULT_END_DATE) -> DataFrame:
    """Total rounded row-to-row COVID change per state."""
    return ops.state_change_totals(ops.covid_row_change(_enriched(spark, tables_dir, end_date), numbered=False))


def top_states_by_increase(
    spark: SparkSession, tables_dir: str, end_date: dt.date | str = DEFAULT_END_DATE, k: int = TOP_K
) -> DataFrame:
    """The `k` states with the largest total rounded COVID change."""
    return ops.top_states_by_increase(state_change_totals(spark, tables_dir, end_date), k)


# Plain-SQL statements of the same sections for the default end date
# 2022-10-21 (window 2022-09-22 to 2022-10-21), over tables registered under
# their names. NaN measures are treated as missing.

REPORT_WINDOW_ROWS_SQL = """
SELECT * FROM weekly
WHERE collection_week BETWEEN DATE '2022-09-22' AND DATE '2022-10-21'
"""

REPORT_WINDOW_HAS_DATA_SQL = """
SELECT count(*) > 0 AS has_data, CAST(count(*) AS BIGINT) AS n_rows
FROM weekly
WHERE collection_week BETWEEN DATE '2022-09-22' AND DATE '2022-10-21'
"""

RECORDS_PER_WEEK_SQL = """
SELECT collection_week, strftime(collection_week, '%Y-%m-%d') AS week_label,
       CAST(count(*) AS BIGINT) AS n_records
FROM weekly
WHERE collection_week BETWEEN DATE '2022-09-22' AND DATE '2022-10-21'
GROUP BY collection_week
"""

WEEKLY_BED_SUMMARY_SQL = """
WITH w AS (
  SELECT * FROM weekly WHERE collection_week BETWEEN DATE '2022-09-22' AND DATE '2022-10-21'
)
SELECT collection_week,
  coalesce(sum(CASE WHEN isnan(all_adult_hospital_beds_7_day_avg) THEN NULL ELSE all_adult_hospital_beds_7_day_avg END), 0.0) AS all_adult_hospital_beds_7_day_avg,
  coalesce(sum(CASE WHEN isnan(all_pediatric_inpatient_beds_7_day_avg) THEN NULL ELSE all_pediatric_inpatient_beds_7_day_avg END), 0.0) AS all_pediatric_inpatient_beds_7_day_avg,
  coalesce(sum(CASE WHEN isnan(all_adult_hospital_inpatient_bed_occupied_7_day_coverage) THEN NULL ELSE all_adult_hospital_inpatient_bed_occupied_7_day_coverage END), 0.0) AS all_adult_hospital_inpatient_bed_occupied_7_day_coverage,
  coalesce(sum(CASE WHEN isnan(all_pediatric_inpatient_bed_occupied_7_day_avg) THEN NULL ELSE all_pediatric_inpatient_bed_occupied_7_day_avg END), 0.0) AS all_pediatric_inpatient_bed_occupied_7_day_avg,
  coalesce(sum(CASE WHEN isnan(total_icu_beds_7_day_avg) THEN NULL ELSE total_icu_beds_7_day_avg END), 0.0) AS total_icu_beds_7_day_avg,
  coalesce(sum(CASE WHEN isnan(icu_beds_used_7_day_avg) THEN NULL ELSE icu_beds_used_7_day_avg END), 0.0) AS icu_beds_used_7_day_avg,
  coalesce(sum(CASE WHEN isnan(inpatient_beds_used_covid_7_day_avg) THEN NULL ELSE inpatient_beds_used_covid_7_day_avg END), 0.0) AS inpatient_beds_used_covid_7_day_avg,
  coalesce(sum(CASE WHEN isnan(staffed_icu_adult_patients_confirmed_covid_7_day_avg) THEN NULL ELSE staffed_icu_adult_patients_confirmed_covid_7_day_avg END), 0.0) AS staffed_icu_adult_patients_confirmed_covid_7_day_avg
FROM w
GROUP BY collection_week
ORDER BY collection_week DESC
LIMIT 5
"""

BEDS_USED_PER_WEEK_SQL = """
SELECT collection_week,
  coalesce(sum(CASE WHEN isnan(all_adult_hospital_inpatient_bed_occupied_7_day_coverage) THEN NULL ELSE all_adult_hospital_inpatient_bed_occupied_7_day_coverage END), 0.0) AS beds_used,
  coalesce(sum(CASE WHEN isnan(inpatient_beds_used_covid_7_day_avg) THEN NULL ELSE inpatient_beds_used_covid_7_day_avg END), 0.0) AS covid_beds_used
FROM weekly
WHERE collection_week BETWEEN DATE '2022-09-22' AND DATE '2022-10-21'
GROUP BY collection_week
"""

BEDS_USED_LONG_SQL = f"""
WITH t AS ({BEDS_USED_PER_WEEK_SQL})
SELECT collection_week, 'beds_used' AS bed_type, beds_used AS value FROM t
UNION ALL
SELECT collection_week, 'covid_beds_used' AS bed_type, covid_beds_used AS value FROM t
"""

ICU_BEDS_BY_RATING_SQL = """
SELECT q.rating,
  avg(CASE WHEN isnan(w.total_icu_beds_7_day_avg) THEN NULL ELSE w.total_icu_beds_7_day_avg END) AS avg_total_icu_beds,
  avg(CASE WHEN isnan(w.icu_beds_used_7_day_avg) THEN NULL ELSE w.icu_beds_used_7_day_avg END) AS avg_used_icu_beds
FROM weekly w JOIN quality q ON w.hospital_pk = q.hospital_pk
WHERE w.collection_week BETWEEN DATE '2022-09-22' AND DATE '2022-10-21'
  AND q.rating IS NOT NULL
GROUP BY q.rating
"""

ICU_BEDS_BY_RATING_LONG_SQL = f"""
WITH t AS ({ICU_BEDS_BY_RATING_SQL})
SELECT rating, 'avg_total_icu_beds' AS bed_type, avg_total_icu_beds AS value FROM t
UNION ALL
SELECT rating, 'avg_used_icu_beds' AS bed_type, avg_used_icu_beds AS value FROM t
"""

WEEKLY_HOSPITAL_ENRICHED_SQL = """
SELECT w.*, h.state, h.hospital_type
FROM weekly w JOIN hospital h ON w.hospital_pk = h.hospital_pk
WHERE w.collection_week BETWEEN DATE '2022-09-22' AND DATE '2022-10-21'
"""

STATE_BED_SUMMARY_SQL = """
WITH e AS (
  SELECT h.state,
    CASE WHEN isnan(w.all_adult_hospital_beds_7_day_avg) THEN NULL ELSE w.all_adult_hospital_beds_7_day_avg END AS beds,
    CASE WHEN isnan(w.inpatient_beds_used_covid_7_day_avg) THEN NULL ELSE w.inpatient_beds_used_covid_7_day_avg END AS covid
  FROM weekly w JOIN hospital h ON w.hospital_pk = h.hospital_pk
  WHERE w.collection_week BETWEEN DATE '2022-09-22' AND DATE '2022-10-21'
)
SELECT state, coalesce(sum(beds), 0.0) AS total_beds, avg(beds) AS avg_beds,
       coalesce(sum(covid), 0.0) AS total_covid_cases, avg(covid) AS avg_covid_cases
FROM e
WHERE beds IS NOT NULL AND beds <> 0
GROUP BY state
"""

COVID_SHARE_BY_STATE_SQL = f"""
WITH s AS ({STATE_BED_SUMMARY_SQL}),
p AS (
  SELECT state, total_beds, total_covid_cases,
         100 * total_covid_cases / nullif(total_beds, 0) AS percent_beds_used_for_covid
  FROM s
)
SELECT CAST(row_number() OVER (ORDER BY percent_beds_used_for_covid DESC NULLS LAST, state ASC NULLS LAST) AS BIGINT) AS rank,
       state, total_beds, total_covid_cases, percent_beds_used_for_covid
FROM p
"""

UTILIZATION_BY_TYPE_SQL = """
WITH e AS (
  SELECT w.collection_week, h.hospital_type,
    CASE WHEN isnan(w.all_adult_hospital_beds_7_day_avg) THEN NULL ELSE w.all_adult_hospital_beds_7_day_avg END AS beds,
    CASE WHEN isnan(w.all_adult_hospital_inpatient_bed_occupied_7_day_coverage) THEN NULL
         ELSE w.all_adult_hospital_inpatient_bed_occupied_7_day_coverage END AS occupied
  FROM weekly w JOIN hospital h ON w.hospital_pk = h.hospital_pk
  WHERE w.collection_week BETWEEN DATE '2022-09-22' AND DATE '2022-10-21'
)
SELECT collection_week, hospital_type,
       avg(CASE WHEN beds <> 0 THEN 100 * occupied / beds END) AS hospital_utilization
FROM e
GROUP BY collection_week, hospital_type
"""

COVID_ROW_CHANGE_SQL = """
WITH e AS (
  SELECT h.state, w.hospital_pk, w.collection_week,
    CASE WHEN isnan(w.inpatient_beds_used_covid_7_day_avg) THEN NULL ELSE w.inpatient_beds_used_covid_7_day_avg END AS covid_beds
  FROM weekly w JOIN hospital h ON w.hospital_pk = h.hospital_pk
  WHERE w.collection_week BETWEEN DATE '2022-09-22' AND DATE '2022-10-21'
)
SELECT state,
  CAST(row_number() OVER (PARTITION BY state ORDER BY collection_week, hospital_pk, covid_beds NULLS LAST) AS BIGINT) AS row_in_state,
  hospital_pk, collection_week, covid_beds,
  round_even(covid_beds - lag(covid_beds) OVER (PARTITION BY state ORDER BY collection_week, hospital_pk, covid_beds NULLS LAST), 0) + 0.0
    AS covid_cases_change
FROM e
"""

STATE_CHANGE_TOTALS_SQL = f"""
SELECT state, sum(covid_cases_change) AS covid_cases_change
FROM ({COVID_ROW_CHANGE_SQL}) c
WHERE covid_cases_change IS NOT NULL
GROUP BY state
"""

TOP_STATES_BY_INCREASE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY covid_cases_change DESC, state ASC NULLS LAST) AS BIGINT) AS rank,
       state, covid_cases_change
FROM ({STATE_CHANGE_TOTALS_SQL}) t
QUALIFY rank <= 10
"""
