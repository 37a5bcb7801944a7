"""Table layouts: the four stored tables and the two raw feeds.

Stored tables have fixed types. Raw feeds are text as read from CSV, plus the
file name and the line position that give every feed line its load order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight weekly capacity measures, all 7-day averages, in storage order.
MEASURES: tuple[str, ...] = (
    "all_adult_hospital_beds_7_day_avg",
    "all_pediatric_inpatient_beds_7_day_avg",
    "all_adult_hospital_inpatient_bed_occupied_7_day_coverage",
    "all_pediatric_inpatient_bed_occupied_7_day_avg",
    "total_icu_beds_7_day_avg",
    "icu_beds_used_7_day_avg",
    "inpatient_beds_used_covid_7_day_avg",
    "staffed_icu_adult_patients_confirmed_covid_7_day_avg",
)

# Measures with a role in the report, by meaning.
ADULT_BEDS = "all_adult_hospital_beds_7_day_avg"
OCCUPIED_BEDS = "all_adult_hospital_inpatient_bed_occupied_7_day_coverage"
TOTAL_ICU_BEDS = "total_icu_beds_7_day_avg"
USED_ICU_BEDS = "icu_beds_used_7_day_avg"
COVID_BEDS = "inpatient_beds_used_covid_7_day_avg"

HOSPITAL = T.StructType(
    [
        T.StructField("hospital_pk", T.StringType()),
        T.StructField("hospital_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip_code", T.IntegerType()),
        T.StructField("county", T.StringType()),
        T.StructField("hospital_type", T.StringType()),
        T.StructField("emergency_services", T.BooleanType()),
    ]
)

WEEKLY = T.StructType(
    [
        T.StructField("hospital_pk", T.StringType()),
        T.StructField("collection_week", T.DateType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
    ]
)

QUALITY = T.StructType(
    [
        T.StructField("hospital_pk", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("rating", T.IntegerType()),
    ]
)

GEO = T.StructType(
    [
        T.StructField("hospital_pk", T.StringType()),
        T.StructField("fips_code", T.DoubleType()),
        T.StructField("geocode", T.StringType()),
    ]
)

# Feed columns the weekly load needs; extra columns are carried but ignored.
WEEKLY_FEED_REQUIRED: tuple[str, ...] = (
    "hospital_pk",
    "collection_week",
    *MEASURES,
    "fips_code",
    "geocoded_hospital_address",
)

WEEKLY_FEED = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("hospital_pk", T.StringType()),
        T.StructField("collection_week", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("hospital_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("hospital_subtype", T.StringType()),
        T.StructField("is_metro_micro", T.StringType()),
        *[T.StructField(m, T.StringType()) for m in MEASURES],
        T.StructField("fips_code", T.StringType()),
        T.StructField("geocoded_hospital_address", T.StringType()),
    ]
)

# Feed columns the quality load needs (stored names, after renaming CSV headers).
QUALITY_FEED_REQUIRED: tuple[str, ...] = (
    "facility_id",
    "facility_name",
    "address",
    "city",
    "state",
    "zip_code",
    "county_name",
    "hospital_type",
    "emergency_services",
    "hospital_overall_rating",
)

QUALITY_FEED = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("snapshot_date", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("facility_id", T.StringType()),
        T.StructField("facility_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("county_name", T.StringType()),
        T.StructField("hospital_type", T.StringType()),
        T.StructField("hospital_ownership", T.StringType()),
        T.StructField("emergency_services", T.StringType()),
        T.StructField("hospital_overall_rating", T.StringType()),
    ]
)

# Header of the quality CSV as published, mapped to the feed column names.
QUALITY_CSV_HEADERS: dict[str, str] = {
    "Facility ID": "facility_id",
    "Facility Name": "facility_name",
    "Address": "address",
    "City": "city",
    "State": "state",
    "ZIP Code": "zip_code",
    "County Name": "county_name",
    "Hospital Type": "hospital_type",
    "Hospital Ownership": "hospital_ownership",
    "Emergency Services": "emergency_services",
    "Hospital overall rating": "hospital_overall_rating",
}

STORED: dict[str, T.StructType] = {
    "hospital": HOSPITAL,
    "weekly": WEEKLY,
    "quality": QUALITY,
    "geo": GEO,
}

FEEDS: dict[str, T.StructType] = {
    "weekly_feed": WEEKLY_FEED,
    "quality_feed": QUALITY_FEED,
}

# Partition column of each stored table (None: unpartitioned). Facts are
# partitioned by their date so that date filters prune whole folders.
PARTITION_COLUMN: dict[str, str | None] = {
    "hospital": None,
    "weekly": "collection_week",
    "quality": "date",
    "geo": None,
}
