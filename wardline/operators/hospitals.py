"""Hospital attributes from the quality snapshots: drift from what is stored, an upsert, and their history.

The insert-only load never changes a stored hospital. These two operators
show what that leaves behind and offer the alternative: take each facility's
latest snapshot line (latest snapshot date, then smallest line number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.parse import is_bad_int, is_missing, na_to_null, snapshot_day
from wardline.operators.cleaning import hospital_columns

# Stored text attribute and the feed column it comes from.
TEXT_ATTRIBUTES: tuple[tuple[str, str], ...] = (
    ("hospital_name", "facility_name"),
    ("address", "address"),
    ("city", "city"),
    ("state", "state"),
    ("county", "county_name"),
    ("hospital_type", "hospital_type"),
)

_STORED_COLUMNS = (
    "hospital_pk", "hospital_name", "address", "city", "state", "zip_code", "county", "hospital_type",
    "emergency_services",
)


def _latest_first() -> Column:
    """Ordering key: the greatest value is the latest snapshot, then the smallest line number."""
    return F.struct(snapshot_day("snapshot_date").alias("date"), (-F.col("line_no")).alias("neg_line"))


def latest_feed_lines(quality_feed: DataFrame, valid_only: bool = False) -> DataFrame:
    """Each facility's latest snapshot line, typed to stored columns, with its snapshot date."""
    lines = quality_feed.where(~is_missing("facility_id"))
    if valid_only:
        lines = lines.where(~is_bad_int("zip_code"))
    typed = lines.select(
        na_to_null("facility_id").alias("hospital_pk"),
        _latest_first().alias("order"),
        F.struct(snapshot_day("snapshot_date").alias("snapshot_date"), *hospital_columns()[1:]).alias("line"),
    )
    return typed.groupBy("hospital_pk").agg(F.max_by("line", "order").alias("line")).select("hospital_pk", "line.*")


def hospital_attribute_drift(hospital: DataFrame, quality_feed: DataFrame) -> DataFrame:
    """Stored text attributes that differ from the facility's latest snapshot line.

    Text compares exactly; null equals null. One row per hospital and differing attribute.
    """
    latest = latest_feed_lines(quality_feed).select(
        "hospital_pk", "snapshot_date", *[F.col(a).alias(f"feed_{a}") for a, _ in TEXT_ATTRIBUTES]
    )
    pairs = F.array(
        *[
            F.struct(
                F.lit(a).alias("attribute"),
                F.col(a).alias("stored_value"),
                F.col(f"feed_{a}").alias("feed_value"),
            )
            for a, _ in TEXT_ATTRIBUTES
        ]
    )
    return (
        hospital.join(latest, "hospital_pk")
        .select("hospital_pk", "snapshot_date", F.inline(pairs))
        .where(~F.col("stored_value").eqNullSafe(F.col("feed_value")))
        .select("hospital_pk", "attribute", "stored_value", "feed_value", "snapshot_date")
    )


def merge_hospital_attributes(hospital: DataFrame, quality_feed: DataFrame) -> DataFrame:
    """The hospital table upserted from the snapshots: each facility with a valid line takes every
    column from its latest valid line; other stored rows stay as they are."""
    latest = latest_feed_lines(quality_feed, valid_only=True).select(
        "hospital_pk", *[F.col(c).alias(f"new_{c}") for c in _STORED_COLUMNS[1:]], F.lit(True).alias("from_feed")
    )
    merged = hospital.join(latest, "hospital_pk", "full")
    take_feed = F.coalesce(F.col("from_feed"), F.lit(False))
    return merged.select(
        "hospital_pk",
        *[F.when(take_feed, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in _STORED_COLUMNS[1:]],
    )


def hospital_history(quality_feed: DataFrame) -> DataFrame:
    """Every version of each facility's attributes, with the snapshot dates between which it held.

    Of a facility's valid lines in a snapshot the first counts. Neighbouring
    snapshots that agree in all attributes form one version; attributes that
    return after a change start a new one, and a snapshot without the facility
    changes nothing. The last version has no `valid_to`. A facility has one row
    per snapshot here, so the windows stay small.
    """
    attributes = F.struct(*hospital_columns()[1:])
    lines = quality_feed.where(~is_missing("facility_id") & ~is_bad_int("zip_code")).select(
        na_to_null("facility_id").alias("hospital_pk"),
        snapshot_day("snapshot_date").alias("date"),
        F.struct("line_no", "feed_file").alias("place"),
        attributes.alias("line"),
    )
    snapshots = lines.groupBy("hospital_pk", "date").agg(F.min_by("line", "place").alias("line"))
    in_time = Window.partitionBy("hospital_pk").orderBy("date")
    changes = snapshots.withColumn("changed", ~F.col("line").eqNullSafe(F.lag("line").over(in_time)))
    versions = changes.withColumn("version", F.count_if("changed").over(in_time))
    held = versions.groupBy("hospital_pk", "version").agg(
        F.min("date").alias("valid_from"), F.count("*").alias("n_snapshots"), F.min_by("line", "date").alias("line")
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("hospital_pk").orderBy("version"))
    return held.select("hospital_pk", "valid_from", valid_to.alias("valid_to"), "n_snapshots", "line.*")
