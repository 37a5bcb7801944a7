"""Typing and cleaning: raw feed text to stored types, and repair of stored rows.

Feed fields equal to an NA token are missing. Keys stay text. Measures become
doubles with negative and NaN values set to null (zero is kept). A line that
cannot be stored is flagged, never dropped, so every line is accounted for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.measures import nan_to_null, non_negative
from wardline.functions.parse import (
    is_bad_int,
    is_bad_number,
    is_missing,
    is_valid_rating,
    na_to_null,
    parse_double,
    parse_feed_date,
    snapshot_day,
    parse_int,
    stored_rating,
    yes_flag,
)
from wardline.schemas import MEASURES

# Reasons a line cannot be stored, in the order they are checked.
MISSING_KEY = "missing hospital key"
BAD_WEEK = "collection week is not a yyyy-MM-dd or yyyy/MM/dd date"
BAD_MEASURE = "measure is not a number"
BAD_FIPS = "fips_code is not a number"
BAD_ZIP = "zip_code is not integer text"
BAD_RATING = "rating is missing or not Not Available or an integer from -1 to 5"


def any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def with_parsed_fields(weekly_feed: DataFrame) -> DataFrame:
    """The feed's lines with their week and numbers parsed into columns `parsed_<field>`.

    A step of its own, so that each field is parsed once however many columns are built on it.
    """
    numbers = {f"parsed_{c}": parse_double(c) for c in (*MEASURES, "fips_code")}
    return weekly_feed.withColumns({"parsed_collection_week": parse_feed_date("collection_week"), **numbers})


def _is_bad(field: str) -> Column:
    return is_bad_number(field, F.col(f"parsed_{field}"))


def weekly_line_columns() -> list[Column]:
    """Typed columns of a weekly line (`with_parsed_fields`), plus flags for what cannot be stored."""
    return [
        na_to_null("hospital_pk").alias("hospital_pk"),
        F.col("parsed_collection_week").alias("collection_week"),
        *[F.when(F.col(f"parsed_{m}") >= 0, F.col(f"parsed_{m}")).alias(m) for m in MEASURES],
        F.col("parsed_fips_code").alias("fips_code"),
        na_to_null("geocoded_hospital_address").alias("geocode"),
        any_of([_is_bad(m) for m in MEASURES]).alias("bad_measure"),
        _is_bad("fips_code").alias("bad_fips"),
    ]


def weekly_line_may_fail() -> Column:
    """True where a weekly line (`with_parsed_fields`) fails a check of any table."""
    return any_of([is_missing("hospital_pk"), F.col("parsed_collection_week").isNull(), *map(_is_bad, (*MEASURES, "fips_code"))])


def weekly_line_reason(pk: Column, week: Column, bad_measure: Column) -> Column:
    """The first check a weekly line fails, or null if it can be stored."""
    return (
        F.when(pk.isNull(), F.lit(MISSING_KEY))
        .when(week.isNull(), F.lit(BAD_WEEK))
        .when(bad_measure, F.lit(BAD_MEASURE))
    )


def clean_weekly_feed(weekly_feed: DataFrame) -> DataFrame:
    """Every weekly feed line typed to stored columns, with `valid` telling whether it can be stored."""
    typed = with_parsed_fields(weekly_feed).select("feed_file", "line_no", *weekly_line_columns())
    reason = weekly_line_reason(F.col("hospital_pk"), F.col("collection_week"), F.col("bad_measure"))
    return typed.select(
        "feed_file",
        "line_no",
        "hospital_pk",
        "collection_week",
        *MEASURES,
        "fips_code",
        "geocode",
        reason.isNull().alias("valid"),
    )


def weekly_feed_invalid_rows(weekly_feed: DataFrame) -> DataFrame:
    """Weekly feed lines that cannot be stored, with all raw fields and the first failed check."""
    reason = weekly_line_reason(
        na_to_null("hospital_pk"), parse_feed_date("collection_week"), any_of([is_bad_number(m) for m in MEASURES])
    )
    return weekly_feed.withColumn("reason", reason).where(F.col("reason").isNotNull())


def hospital_line_reason() -> Column:
    """The first check a snapshot line fails for the hospital table, or null."""
    return F.when(is_missing("facility_id"), F.lit(MISSING_KEY)).when(is_bad_int("zip_code"), F.lit(BAD_ZIP))


def quality_line_reason() -> Column:
    """The first check a snapshot line fails for the quality table, or null."""
    return F.when(is_missing("facility_id"), F.lit(MISSING_KEY)).when(
        ~is_valid_rating("hospital_overall_rating"), F.lit(BAD_RATING)
    )


def hospital_columns() -> list[Column]:
    """Stored hospital columns from a snapshot line."""
    return [
        na_to_null("facility_id").alias("hospital_pk"),
        na_to_null("facility_name").alias("hospital_name"),
        na_to_null("address").alias("address"),
        na_to_null("city").alias("city"),
        na_to_null("state").alias("state"),
        parse_int("zip_code").alias("zip_code"),
        na_to_null("county_name").alias("county"),
        na_to_null("hospital_type").alias("hospital_type"),
        yes_flag("emergency_services").alias("emergency_services"),
    ]


def clean_quality_feed(quality_feed: DataFrame) -> DataFrame:
    """Every snapshot line typed to stored columns, with per-table flags for what can be stored."""
    return quality_feed.select(
        "feed_file",
        "line_no",
        na_to_null("facility_id").alias("hospital_pk"),
        snapshot_day("snapshot_date").alias("date"),
        *hospital_columns()[1:],
        stored_rating("hospital_overall_rating").alias("rating"),
        hospital_line_reason().isNull().alias("hospital_ok"),
        quality_line_reason().isNull().alias("rating_ok"),
    )


def quality_feed_invalid_rows(quality_feed: DataFrame) -> DataFrame:
    """Snapshot lines that cannot be stored, one row per line and failed table, with raw fields."""
    raw = quality_feed.columns
    per_table = F.array(
        F.struct(F.lit("hospital").alias("table_name"), hospital_line_reason().alias("reason")),
        F.struct(F.lit("quality").alias("table_name"), quality_line_reason().alias("reason")),
    )
    return (
        quality_feed.select(*raw, F.inline(per_table))
        .where(F.col("reason").isNotNull())
        .select("table_name", *raw, "reason")
    )


def clean_weekly_rows(weekly: DataFrame) -> DataFrame:
    """Stored weekly rows with negative and NaN measures set to null; every row kept."""
    return weekly.withColumns({m: non_negative(m) for m in MEASURES})


def weekly_needs_cleaning(weekly: DataFrame) -> Column:
    """True for a stored weekly row with a negative or NaN measure."""
    return any_of([F.coalesce(F.col(m) < 0, F.lit(False)) | F.isnan(m) for m in MEASURES])


def clean_geo_rows(geo: DataFrame) -> DataFrame:
    """Stored locations with `NaN` and `NA` geocodes and NaN codes set to null."""
    return geo.withColumns(
        {
            "fips_code": nan_to_null("fips_code"),
            "geocode": F.when(~F.col("geocode").isin("NaN", "NA"), F.col("geocode")),
        }
    )


def clean_quality_rows(quality: DataFrame) -> DataFrame:
    """Stored ratings with the not-available code -1 set to null."""
    return quality.withColumn("rating", F.nullif(F.col("rating"), F.lit(-1)))
