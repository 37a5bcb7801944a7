"""The trailing-window capacity report, one function per section.

Every section starts from `report_window`: the stored weekly rows whose week
lies in the 30 days ending on the report's end date, both ends included. The
date filter is a plain range on `collection_week`, so it reaches the Parquet
scan (as a partition filter on a store partitioned by week).

Sections that need a hospital's state or type join the hospital table and
drop rows of hospitals it does not know. Where a section only needs sums and
counts, rows are first reduced to one per hospital (and week), so the join
sees one row per hospital whatever its row count; the row-level join
`enrich_with_hospital` serves the sections that need every row. Sums skip
null and NaN and are 0 when empty; means skip null and NaN and are null when
empty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.common import as_date
from wardline.functions.measures import count_values, nan_to_null, percent, round_half_even, sum0, utilization
from wardline.operators.sequence import ordered_neighbours
from wardline.schemas import ADULT_BEDS, COVID_BEDS, MEASURES, OCCUPIED_BEDS, TOTAL_ICU_BEDS, USED_ICU_BEDS

DEFAULT_END_DATE = dt.date(2022, 10, 21)
WINDOW_DAYS = 30
SUMMARY_WEEKS = 5
TOP_K = 10


def window_start(end_date: dt.date | str, days: int = WINDOW_DAYS) -> dt.date:
    """First day of the window of `days` days that ends on `end_date`."""
    return as_date(end_date) - dt.timedelta(days=days - 1)


def report_window(weekly: DataFrame, end_date: dt.date | str = DEFAULT_END_DATE, days: int = WINDOW_DAYS) -> DataFrame:
    """Weekly rows whose week is within `days` days ending on `end_date`."""
    end = as_date(end_date)
    return weekly.where(F.col("collection_week").between(F.lit(window_start(end, days)), F.lit(end)))


def window_has_data(window: DataFrame) -> DataFrame:
    """One row: the window's row count and whether it is above zero."""
    return window.agg(F.count(F.lit(1)).alias("n_rows")).select(
        (F.col("n_rows") > 0).alias("has_data"), "n_rows"
    )


def enrich_with_hospital(weekly: DataFrame, hospital: DataFrame) -> DataFrame:
    """Weekly rows of known hospitals with the hospital's state and type."""
    return weekly.join(hospital.select("hospital_pk", "state", "hospital_type"), "hospital_pk", "inner")


def records_per_week(window: DataFrame) -> DataFrame:
    """Row count per collection week; repeats and unknown hospitals count."""
    return (
        window.groupBy("collection_week")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .select("collection_week", F.date_format("collection_week", "yyyy-MM-dd").alias("week_label"), "n_records")
        .orderBy("collection_week")
    )


def weekly_bed_summary(window: DataFrame, n_weeks: int = SUMMARY_WEEKS) -> DataFrame:
    """Sum of each measure per week, for the latest `n_weeks` weeks."""
    sums = window.groupBy("collection_week").agg(*[sum0(m).alias(m) for m in MEASURES])
    return sums.orderBy(F.col("collection_week").desc()).limit(n_weeks).orderBy("collection_week")


def beds_used_per_week(window: DataFrame) -> DataFrame:
    """Occupied and COVID-occupied beds summed per week."""
    return (
        window.groupBy("collection_week")
        .agg(sum0(OCCUPIED_BEDS).alias("beds_used"), sum0(COVID_BEDS).alias("covid_beds_used"))
        .orderBy("collection_week")
    )


def beds_used_long(window: DataFrame) -> DataFrame:
    """`beds_used_per_week` as one series row per week and bed type."""
    return (
        beds_used_per_week(window)
        .unpivot("collection_week", ["beds_used", "covid_beds_used"], "bed_type", "value")
        .orderBy("collection_week", "bed_type")
    )


def icu_beds_by_rating(window: DataFrame, quality: DataFrame) -> DataFrame:
    """Mean total and used ICU beds per rating, pairing each window row with
    every stored rating of its hospital, whatever the rating's date.

    The pairs are never built: a row pairs with every snapshot of its hospital,
    so per rating the mean over pairs is
    sum over hospitals of (snapshots with that rating x the hospital's sum)
    divided by the same weighted count. Both sides are reduced to one row per
    hospital (and rating) before the join, which removes the fan-out and the
    skew of hospitals with many rows.
    """
    per_hospital = window.groupBy("hospital_pk").agg(
        F.sum(nan_to_null(TOTAL_ICU_BEDS)).alias("s_total"),
        count_values(TOTAL_ICU_BEDS).alias("n_total"),
        F.sum(nan_to_null(USED_ICU_BEDS)).alias("s_used"),
        count_values(USED_ICU_BEDS).alias("n_used"),
    )
    ratings = (
        quality.where(F.col("rating").isNotNull())
        .groupBy("hospital_pk", "rating")
        .agg(F.count(F.lit(1)).alias("n_snapshots"))
    )
    w = F.col("n_snapshots")
    sums = (
        per_hospital.join(ratings, "hospital_pk")
        .groupBy("rating")
        .agg(
            F.sum(F.col("s_total") * w).alias("s_total"),
            F.sum(F.col("n_total") * w).alias("n_total"),
            F.sum(F.col("s_used") * w).alias("s_used"),
            F.sum(F.col("n_used") * w).alias("n_used"),
        )
    )
    return sums.select(
        "rating",
        F.when(F.col("n_total") > 0, F.col("s_total") / F.col("n_total")).alias("avg_total_icu_beds"),
        F.when(F.col("n_used") > 0, F.col("s_used") / F.col("n_used")).alias("avg_used_icu_beds"),
    ).orderBy("rating")


def icu_beds_by_rating_long(window: DataFrame, quality: DataFrame) -> DataFrame:
    """`icu_beds_by_rating` as one series row per rating and measure."""
    return (
        icu_beds_by_rating(window, quality)
        .unpivot("rating", ["avg_total_icu_beds", "avg_used_icu_beds"], "bed_type", "value")
        .orderBy("rating", "bed_type")
    )


def _reported_beds(window: DataFrame) -> DataFrame:
    beds = nan_to_null(ADULT_BEDS)
    return window.where(beds.isNotNull() & (beds != 0))


def _hospital_attribute(hospital: DataFrame, name: str) -> DataFrame:
    return hospital.select("hospital_pk", name)


def state_bed_summary(window: DataFrame, hospital: DataFrame) -> DataFrame:
    """Adult and COVID beds per state (null a group) over rows that report beds.

    Rows are first reduced to sums and counts per hospital, so the join with
    the hospital table sees one row per hospital however many rows it sent;
    the state totals and means then follow exactly from those partial sums.
    """
    per_hospital = (
        _reported_beds(window)
        .groupBy("hospital_pk")
        .agg(
            F.sum(nan_to_null(ADULT_BEDS)).alias("s_beds"),
            count_values(ADULT_BEDS).alias("n_beds"),
            F.sum(nan_to_null(COVID_BEDS)).alias("s_covid"),
            count_values(COVID_BEDS).alias("n_covid"),
        )
    )
    sums = (
        per_hospital.join(_hospital_attribute(hospital, "state"), "hospital_pk")
        .groupBy("state")
        .agg(
            F.sum("s_beds").alias("s_beds"),
            F.sum("n_beds").alias("n_beds"),
            F.sum("s_covid").alias("s_covid"),
            F.sum("n_covid").alias("n_covid"),
        )
    )
    return sums.select(
        "state",
        F.coalesce(F.col("s_beds"), F.lit(0.0)).alias("total_beds"),
        F.when(F.col("n_beds") > 0, F.col("s_beds") / F.col("n_beds")).alias("avg_beds"),
        F.coalesce(F.col("s_covid"), F.lit(0.0)).alias("total_covid_cases"),
        F.when(F.col("n_covid") > 0, F.col("s_covid") / F.col("n_covid")).alias("avg_covid_cases"),
    )


def _share_order(percent_col: str = "percent_beds_used_for_covid"):
    return [F.col(percent_col).desc_nulls_last(), F.col("state").asc_nulls_last()]


def covid_share_by_state(window: DataFrame, hospital: DataFrame) -> DataFrame:
    """States ranked by the share of adult beds in COVID use (a ratio of sums).

    The ranking window runs over the per-state aggregate, one row per state.
    """
    shares = state_bed_summary(window, hospital).select(
        "state",
        "total_beds",
        "total_covid_cases",
        percent("total_covid_cases", "total_beds").alias("percent_beds_used_for_covid"),
    )
    return shares.select(
        F.row_number().over(Window.orderBy(*_share_order())).cast("bigint").alias("rank"),
        "state",
        "total_beds",
        "total_covid_cases",
        "percent_beds_used_for_covid",
    ).orderBy("rank")


def utilization_by_type(window: DataFrame, hospital: DataFrame) -> DataFrame:
    """Unweighted mean of row utilization per week and hospital type.

    A (week, type) group whose rows have no valid utilization stays, as null.
    Rows are reduced to a sum and count per hospital and week before the join.
    """
    util = utilization(OCCUPIED_BEDS, ADULT_BEDS)
    per_hospital_week = window.groupBy("hospital_pk", "collection_week").agg(
        F.sum(util).alias("s_util"), F.count(util).alias("n_util")
    )
    sums = (
        per_hospital_week.join(_hospital_attribute(hospital, "hospital_type"), "hospital_pk")
        .groupBy("collection_week", "hospital_type")
        .agg(F.sum("s_util").alias("s_util"), F.sum("n_util").alias("n_util"))
    )
    return sums.select(
        "collection_week",
        "hospital_type",
        F.when(F.col("n_util") > 0, F.col("s_util") / F.col("n_util")).alias("hospital_utilization"),
    ).orderBy("collection_week", F.col("hospital_type").asc_nulls_last())


def covid_row_change(enriched: DataFrame, numbered: bool = True) -> DataFrame:
    """Rounded change in COVID beds from the previous row of the same state.

    Rows of a state are ordered by week, hospital and COVID beds (nulls last);
    the change compares adjacent rows, not weekly totals, and is null on a
    state's first row or when either value is missing. The ordering runs as a
    distributed sort (see `ordered_neighbours`), so a state with a large share
    of the rows does not land in a single task. Where only the changes matter,
    `numbered` may be off: `row_in_state` then counts rows of all states.
    """
    rows = enriched.select("state", "hospital_pk", "collection_week", nan_to_null(COVID_BEDS).alias("covid_beds"))
    ordered = ordered_neighbours(
        rows,
        "state",
        [F.col("collection_week").asc(), F.col("hospital_pk").asc_nulls_last(), F.col("covid_beds").asc_nulls_last()],
        "covid_beds",
        position_col="row_in_state",
        previous_col="previous_covid_beds",
        within_group=numbered,
    )
    return ordered.select(
        "state",
        F.col("row_in_state").cast("bigint").alias("row_in_state"),
        "hospital_pk",
        "collection_week",
        "covid_beds",
        round_half_even(F.col("covid_beds") - F.col("previous_covid_beds")).alias("covid_cases_change"),
    )


def state_change_totals(changes: DataFrame) -> DataFrame:
    """Sum of the non-null rounded row changes per state; states with none are absent."""
    return (
        changes.where(F.col("covid_cases_change").isNotNull())
        .groupBy("state")
        .agg(F.sum("covid_cases_change").alias("covid_cases_change"))
    )


def top_states_by_increase(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """The `k` states with the largest total change, ranked from 1.

    Ties go to the alphabetically earlier state, null last. The limit is a
    distributed top-k; the rank is numbered over at most `k` rows.
    """
    order = [F.col("covid_cases_change").desc(), F.col("state").asc_nulls_last()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "state", "covid_cases_change"
    ).orderBy("rank")
