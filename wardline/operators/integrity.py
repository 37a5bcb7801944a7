"""Checks of the stored tables against the rules the loads are meant to keep."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.schemas import MEASURES


def _checks(counts: DataFrame) -> DataFrame:
    """One row for every column of a one-row table of counts; a null count is zero."""
    rows = [
        F.struct(F.lit(name).alias("check_name"), F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("violations"))
        for name in counts.columns
    ]
    return counts.select(F.inline(F.array(*rows)))


def _repeated_keys(table: DataFrame, name: str) -> DataFrame:
    per_key = table.groupBy("hospital_pk").agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.count_if(F.col("n") > 1).alias(name))


def store_integrity_check(hospital: DataFrame, weekly: DataFrame, quality: DataFrame, geo: DataFrame) -> DataFrame:
    """Eight rule checks, one row each, zero counts included.

    `weekly` and `quality` are each read once. Weekly rows are reduced to one
    row per hospital and week, then per hospital, before they meet the hospital
    keys. A weekly row without a key belongs to no known hospital.
    """
    any_negative = reduce(lambda a, b: a | b, [F.coalesce(F.col(m) < 0, F.lit(False)) & ~F.isnan(m) for m in MEASURES])
    any_nan = reduce(lambda a, b: a | b, [F.isnan(m) for m in MEASURES])
    per_hospital = (
        weekly.groupBy("hospital_pk", "collection_week")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(any_negative).alias("n_negative"),
            F.count_if(any_nan).alias("n_nan"),
        )
        .groupBy("hospital_pk")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_negative").alias("n_negative"),
            F.sum("n_nan").alias("n_nan"),
            F.count_if(F.col("n") > 1).alias("n_repeats"),
        )
    )
    known = hospital.select("hospital_pk").distinct().withColumn("known", F.lit(True))
    weekly_counts = per_hospital.join(known, "hospital_pk", "left").agg(
        F.sum("n_negative").alias("weekly_negative_measure"),
        F.sum("n_nan").alias("weekly_nan_measure"),
        F.sum("n_repeats").alias("weekly_key_repeats"),
        F.sum(F.when(F.col("known").isNull(), F.col("n"))).alias("weekly_unknown_hospital"),
    )
    out_of_range = F.col("rating").isNotNull() & ~F.col("rating").between(0, 5)
    quality_counts = (
        quality.groupBy("hospital_pk", "date")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(out_of_range).alias("n_out_of_range"))
        .agg(
            F.count_if(F.col("n") > 1).alias("quality_key_repeats"),
            F.sum("n_out_of_range").alias("rating_out_of_range"),
        )
    )
    parts = [
        _repeated_keys(hospital, "hospital_key_repeats"),
        _repeated_keys(geo, "geo_key_repeats"),
        quality_counts,
        weekly_counts,
    ]
    return reduce(DataFrame.unionByName, map(_checks, parts))


def weekly_duplicate_keys(weekly: DataFrame) -> DataFrame:
    """Hospital-week keys stored more than once, with the number of distinct rows.

    Grouping by the full row treats null as equal to null and NaN as equal to
    NaN; the second grouping counts those distinct rows per key.
    """
    return (
        weekly.groupBy(*weekly.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("hospital_pk", "collection_week")
        .agg(F.sum("copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
        .where(F.col("n_rows") > 1)
    )


def weekly_unknown_hospitals(weekly: DataFrame, hospital: DataFrame) -> DataFrame:
    """Hospitals with weekly rows but no hospital row; reduced per hospital before the anti-join."""
    return (
        weekly.groupBy("hospital_pk")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("collection_week").alias("first_week"),
            F.max("collection_week").alias("last_week"),
        )
        .join(hospital.select("hospital_pk"), "hospital_pk", "left_anti")
    )


def hospitals_missing_geo(hospital: DataFrame, geo: DataFrame) -> DataFrame:
    """Hospitals with no location row; a location row of nulls still counts."""
    return hospital.join(geo.select("hospital_pk"), "hospital_pk", "left_anti").select(
        "hospital_pk", "state", "hospital_type"
    )


def hospitals_by_state_type(hospital: DataFrame) -> DataFrame:
    """Hospitals and those with emergency services per state and type."""
    return hospital.groupBy("state", "hospital_type").agg(
        F.count(F.lit(1)).alias("n_hospitals"),
        F.count_if(F.col("emergency_services")).cast("bigint").alias("n_emergency"),
    )
