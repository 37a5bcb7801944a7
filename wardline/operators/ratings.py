"""Quality-rating views of the stored `quality` table.

A hospital has at most one rating row per snapshot date, and snapshots are
monthly, so windows partitioned by hospital hold at most one row per snapshot
date: their size is bounded by the number of snapshots, not by data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.measures import count_values, nan_to_null
from wardline.operators.report import DEFAULT_END_DATE, report_window
from wardline.schemas import TOTAL_ICU_BEDS, USED_ICU_BEDS


def rating_distribution_by_snapshot(quality: DataFrame) -> DataFrame:
    """Hospitals per rating (null its own value) in each snapshot, with the share of the snapshot."""
    counts = quality.groupBy("date", "rating").agg(F.count(F.lit(1)).alias("n_hospitals"))
    return counts.select(
        "date",
        "rating",
        "n_hospitals",
        (F.col("n_hospitals") / F.sum("n_hospitals").over(Window.partitionBy("date"))).alias("share"),
    )


def rating_changes(quality: DataFrame) -> DataFrame:
    """Rows whose rating differs from the same hospital's previous snapshot.

    A null rating on either side means no comparison, so a null between two
    ratings breaks the chain rather than being skipped.
    """
    by_hospital = Window.partitionBy("hospital_pk").orderBy("date")
    with_prev = quality.select(
        "hospital_pk",
        "date",
        "rating",
        F.lag("date").over(by_hospital).alias("previous_date"),
        F.lag("rating").over(by_hospital).alias("previous_rating"),
    )
    return with_prev.where(
        F.col("previous_rating").isNotNull() & F.col("rating").isNotNull() & (F.col("rating") != F.col("previous_rating"))
    ).select(
        "hospital_pk",
        "date",
        "previous_date",
        "previous_rating",
        "rating",
        (F.col("rating") - F.col("previous_rating")).alias("change"),
    )


def latest_rating_per_hospital(quality: DataFrame) -> DataFrame:
    """Latest snapshot and rating per hospital, and the latest snapshot with a rating."""
    rated = F.when(F.col("rating").isNotNull(), F.col("date"))
    return quality.groupBy("hospital_pk").agg(
        F.max("date").alias("latest_date"),
        F.max_by("rating", "date").alias("latest_rating"),
        F.max(rated).alias("rated_date"),
        F.max_by("rating", rated).alias("rated_value"),
    )


def icu_beds_by_current_rating(
    weekly: DataFrame, quality: DataFrame, end_date: dt.date | str = DEFAULT_END_DATE
) -> DataFrame:
    """Mean ICU beds per rating, each window row taking the rating in force at its week.

    An as-of join without building pairs: window rows are reduced to one row
    per (hospital, week), merged with the hospital's rating rows into one
    time line, and each week takes the last rating row at or before it. The
    time line of a hospital holds one row per week and per snapshot.
    """
    window = report_window(weekly, end_date)
    weeks = window.groupBy("hospital_pk", "collection_week").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(nan_to_null(TOTAL_ICU_BEDS)).alias("s_total"),
        count_values(TOTAL_ICU_BEDS).alias("n_total"),
        F.sum(nan_to_null(USED_ICU_BEDS)).alias("s_used"),
        count_values(USED_ICU_BEDS).alias("n_used"),
    )
    rating_events = quality.select(
        "hospital_pk",
        F.col("date").alias("at"),
        F.lit(0).alias("kind"),
        F.struct(F.col("rating").alias("rating")).alias("rated"),
    )
    week_events = weeks.select(
        "hospital_pk",
        F.col("collection_week").alias("at"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("struct<rating:int>").alias("rated"),
        "n_rows",
        "s_total",
        "n_total",
        "s_used",
        "n_used",
    )
    timeline = week_events.unionByName(rating_events, allowMissingColumns=True)
    so_far = Window.partitionBy("hospital_pk").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    as_of = timeline.withColumn("in_force", F.last("rated", ignorenulls=True).over(so_far))
    kept = as_of.where((F.col("kind") == 1) & F.col("in_force.rating").isNotNull())
    sums = kept.groupBy(F.col("in_force.rating").alias("rating")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("s_total").alias("s_total"),
        F.sum("n_total").alias("n_total"),
        F.sum("s_used").alias("s_used"),
        F.sum("n_used").alias("n_used"),
    )
    return sums.select(
        "rating",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.when(F.col("n_total") > 0, F.col("s_total") / F.col("n_total")).alias("avg_total_icu_beds"),
        F.when(F.col("n_used") > 0, F.col("s_used") / F.col("n_used")).alias("avg_used_icu_beds"),
    )
