"""Profiles of the raw feeds: what each file holds before anything is loaded.

All profiles are aggregations over the feed lines; none collects lines to the
driver. Feed order is the date in the file name (weekly) or the snapshot date
(quality), then `line_no`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.parse import (
    NOT_AVAILABLE,
    file_date,
    is_bad_int,
    is_missing,
    number,
    is_valid_rating,
    na_to_null,
    parse_feed_date,
    snapshot_day,
)
from wardline.schemas import MEASURES

# Days between a file's date and the week it is expected to carry.
EXPECTED_WEEK_LAG_DAYS = 7


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("bigint")


def feed_file_summary(weekly_feed: DataFrame) -> DataFrame:
    """Per weekly file: lines, missing keys, bad weeks, hospitals, week range, late lines."""
    week = parse_feed_date("collection_week")
    fdate = file_date("feed_file")
    rows = weekly_feed.select("feed_file", fdate.alias("file_date"), na_to_null("hospital_pk").alias("pk"), week.alias("week"))
    return rows.groupBy("feed_file").agg(
        F.min("file_date").alias("file_date"),
        F.count(F.lit(1)).alias("n_lines"),
        _count_if(F.col("pk").isNull()).alias("n_missing_key"),
        _count_if(F.col("week").isNull()).alias("n_bad_week"),
        F.countDistinct("pk").alias("n_hospitals"),
        F.min("week").alias("min_week"),
        F.max("week").alias("max_week"),
        _count_if(F.col("week") < F.date_sub("file_date", EXPECTED_WEEK_LAG_DAYS)).alias("n_late_lines"),
    )


def late_rows_by_file(weekly_feed: DataFrame) -> DataFrame:
    """Late lines per file, grouped by how many days before the expected week they fall."""
    expected = F.date_sub(file_date("feed_file"), EXPECTED_WEEK_LAG_DAYS)
    rows = weekly_feed.select(
        "feed_file", "hospital_pk", F.datediff(expected, parse_feed_date("collection_week")).alias("days_late")
    ).where(F.col("days_late") > 0)
    return rows.groupBy("feed_file", "days_late").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("hospital_pk").alias("n_hospitals")
    )


def measure_sentinel_counts(weekly_feed: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Per raw measure column: missing, negative, zero, positive and unparseable counts.

    One aggregation computes all counts for all measures in a single scan; the
    one-row result is then reshaped into a row per measure.
    """
    aggs = []
    for m in measures:
        value = number(m)
        missing = is_missing(m)
        is_number = ~missing & value.isNotNull() & ~F.isnan(value)
        aggs += [
            _count_if(missing).alias(f"{m}__missing"),
            _count_if(is_number & (value < 0)).alias(f"{m}__negative"),
            _count_if(is_number & (value == 0)).alias(f"{m}__zero"),
            _count_if(is_number & (value > 0)).alias(f"{m}__positive"),
            _count_if(~missing & ~is_number).alias(f"{m}__unparseable"),
        ]
    wide = weekly_feed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"{m}__missing").alias("n_missing"),
                F.col(f"{m}__negative").alias("n_negative"),
                F.col(f"{m}__zero").alias("n_zero"),
                F.col(f"{m}__positive").alias("n_positive"),
                F.col(f"{m}__unparseable").alias("n_unparseable"),
            )
            for m in measures
        ]
    )
    return wide.select(F.inline(rows))


def weekly_feed_exact_repeats(weekly_feed: DataFrame) -> DataFrame:
    """Groups of lines in one file that are equal in every column but `line_no`.

    Lines are first counted by a hash of their text. Only those whose hash
    comes twice are then compared in full, so that tasks don't hold the text of
    all others.
    """
    content = [c for c in weekly_feed.columns if c != "line_no"]
    lines = weekly_feed.withColumn("text_hash", F.xxhash64(*content))
    repeated = lines.groupBy("text_hash").agg(F.count(F.lit(1)).alias("n")).where("n >= 2")
    return (
        lines.join(repeated, "text_hash", "left_semi")
        .groupBy(*content)
        .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
        .select("feed_file", "first_line_no", "hospital_pk", "collection_week", "n_copies")
    )


def quality_feed_repeats(quality_feed: DataFrame) -> DataFrame:
    """Facilities listed on two or more lines of the same snapshot file."""
    return (
        quality_feed.where(F.col("facility_id").isNotNull())
        .groupBy("feed_file", "facility_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("line_no").alias("first_line_no"),
            F.countDistinct("hospital_overall_rating").alias("n_ratings"),
        )
        .where(F.col("n_lines") >= 2)
    )


def quality_file_summary(quality_feed: DataFrame, hospital: DataFrame) -> DataFrame:
    """Per snapshot file: lines, missing ids, repeats, rating and ZIP problems, new facilities.

    Repeat lines follow from counts: a facility on c lines of a file has c - 1
    lines that repeat an earlier one.
    """
    pk = na_to_null("facility_id")
    rating = F.col("hospital_overall_rating")
    lines = quality_feed.select(
        "feed_file", snapshot_day("snapshot_date").alias("snapshot_date"), pk.alias("pk"),
        (rating == F.lit(NOT_AVAILABLE)).alias("not_available"),
        (~is_valid_rating(rating)).alias("bad_rating"),
        is_bad_int("zip_code").alias("bad_zip"),
    )
    per_file = lines.groupBy("feed_file").agg(
        F.min("snapshot_date").alias("snapshot_date"),
        F.count(F.lit(1)).alias("n_lines"),
        _count_if(F.col("pk").isNull()).alias("n_missing_id"),
        (F.count("pk") - F.countDistinct("pk")).alias("n_repeat_lines"),
        _count_if(F.coalesce(F.col("not_available"), F.lit(False))).alias("n_not_available"),
        _count_if(F.col("bad_rating")).alias("n_bad_rating"),
        _count_if(F.col("bad_zip")).alias("n_bad_zip"),
    )
    unknown = (
        lines.where(F.col("pk").isNotNull())
        .select("feed_file", "pk")
        .distinct()
        .join(hospital.select(F.col("hospital_pk").alias("pk")), "pk", "left_anti")
        .groupBy("feed_file")
        .agg(F.count(F.lit(1)).alias("n_unknown_facilities"))
    )
    return per_file.join(unknown, "feed_file", "left").select(
        "feed_file", "snapshot_date", "n_lines", "n_missing_id", "n_repeat_lines", "n_not_available",
        "n_bad_rating", "n_bad_zip", F.coalesce("n_unknown_facilities", F.lit(0)).cast("bigint").alias("n_unknown_facilities"),
    )


def geo_location_conflicts(weekly_feed: DataFrame) -> DataFrame:
    """Hospitals whose feed lines give two or more locations, with the first one."""
    lines = weekly_feed.select(
        na_to_null("hospital_pk").alias("hospital_pk"),
        na_to_null("geocoded_hospital_address").alias("geocode"),
        F.struct(file_date("feed_file").alias("d"), F.col("line_no").alias("l"), F.col("feed_file").alias("f")).alias("pos"),
    ).where(F.col("hospital_pk").isNotNull() & F.col("geocode").isNotNull())
    return (
        lines.groupBy("hospital_pk")
        .agg(F.countDistinct("geocode").alias("n_locations"), F.min_by("geocode", "pos").alias("first_geocode"))
        .where(F.col("n_locations") >= 2)
    )
