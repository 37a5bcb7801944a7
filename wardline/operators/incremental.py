"""Which feed lines are new, and what a load of many files does with each line.

Files load one after another, each against the store as earlier files left
it. That sequence does not need a loop over files: a key is already stored
for a file exactly when it was stored before the batch or when an earlier
file of the batch inserted it. So for each key the batch computes the first
file whose line for that key passes the checks (the file that inserts it),
and every line is then classified in one pass:

* rejected  - the key or date cannot be read;
* duplicate - the key was stored before the batch, or an earlier file inserted it;
* rejected  - the line fails the table's checks;
* inserted  - otherwise (for weekly rows, repeats within the file included).

Geo, hospital and quality rows only count a key's first line per file
(`first_lines`); the weekly table takes every line. All of this is grouping
and equi-joins on the key, so it partitions by key; per-key and per-file
reductions happen before any join, so a hot key costs one row per file.

A file's place in the order is `load_order`, a number given by the feed date
(from the weekly file name, or the snapshot date), then the file name. Where
files of one load arrive in several batches, the order is a text that sorts the
same way, and `taken` names the file that each key came from so far.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.parse import (
    is_missing,
    file_date,
    is_bad_int,
    is_valid_rating,
    na_to_null,
    parse_double,
    parse_feed_date,
    snapshot_day,
    stored_rating,
)
from wardline.operators.cleaning import (
    BAD_FIPS,
    BAD_MEASURE,
    BAD_RATING,
    BAD_WEEK,
    BAD_ZIP,
    MISSING_KEY,
    hospital_columns,
    weekly_line_columns,
    weekly_line_may_fail,
    with_parsed_fields,
)
from wardline.schemas import MEASURES, QUALITY_FEED_REQUIRED, WEEKLY_FEED_REQUIRED

INSERTED, DUPLICATE, REJECTED = "inserted", "duplicate", "rejected"


def require_columns(feed: DataFrame, required: Sequence[str]) -> None:
    """Fail before any work if the feed lacks a column the load reads."""
    missing = [c for c in required if c not in feed.columns]
    if missing:
        raise ValueError(f"feed lacks required columns: {missing}")


def file_load_order(feed: DataFrame, dated_by: str, day: Callable[[str], Column]) -> DataFrame:
    """Each feed file's place in the load order: by feed date (`day` of the column `dated_by`), then by name.

    One row per file, numbered by a window over that small list; it is joined
    back to the lines by broadcast, so every later comparison of "earlier file"
    is an integer comparison that hash aggregation can handle.
    """
    dated = feed.select("feed_file", F.col(dated_by).alias("dated_by")).distinct()
    files = dated.groupBy("feed_file").agg(F.min(day("dated_by")).alias("feed_date"))
    order = Window.orderBy(F.col("feed_date").asc_nulls_last(), F.col("feed_file"))
    return files.select("feed_file", F.row_number().over(order).alias("load_order"))


def with_weekly_load_order(weekly_feed: DataFrame) -> DataFrame:
    return weekly_feed.join(F.broadcast(file_load_order(weekly_feed, "feed_file", file_date)), "feed_file")


def with_quality_load_order(quality_feed: DataFrame) -> DataFrame:
    return quality_feed.join(F.broadcast(file_load_order(quality_feed, "snapshot_date", snapshot_day)), "feed_file")


def _raw_if(rejectable: Column, feed: DataFrame) -> Column:
    """The line's fields as text where it may be rejected, so that rejected lines never have to be found again."""
    return F.when(rejectable, F.struct(*[F.col(c).cast("string").alias(c) for c in feed.columns])).alias("raw")


def _status(stored: Column, inserted_by: Column, order: Column, reject_reason: Column) -> tuple[Column, Column]:
    duplicate = F.coalesce(stored, F.lit(False)) | F.coalesce(inserted_by < order, F.lit(False))
    status = F.when(duplicate, F.lit(DUPLICATE)).when(reject_reason.isNotNull(), F.lit(REJECTED)).otherwise(F.lit(INSERTED))
    reason = F.when(~duplicate, reject_reason)
    return status, reason


def _key_history(able: DataFrame, keys: Sequence[str], stored_keys: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """Per key: whether it was stored before the load, and the first of the files `able` to insert it."""
    able = able.select(*keys, "load_order")
    if taken is not None:
        able = able.unionByName(taken.select(*keys, "load_order"))
    inserted_by = able.groupBy(*keys).agg(F.min("load_order").alias("inserted_by"))
    known = stored_keys.select(*keys).distinct().withColumn("stored", F.lit(True))
    return inserted_by.join(known, list(keys), "full")


def first_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A key's first line (smallest `line_no`) in each file, with the file's line count for the key."""
    payload = [c for c in lines.columns if c not in ("feed_file", *keys)]
    return lines.groupBy("feed_file", *keys).agg(
        F.min_by(F.struct(*payload), "line_no").alias("first"), F.count(F.lit(1)).alias("n_lines")
    ).select("feed_file", *keys, "first.*", "n_lines")


def files_with_good_first_lines(lines: DataFrame, keys: Sequence[str], bad: Column) -> DataFrame:
    """feed_file, load_order and key, once for each file whose first line for the key is not `bad`."""
    # Line number and flag share one number, so that the aggregation can hash instead of sorting the lines.
    first = F.min(F.col("line_no") * 2 + bad.cast("bigint"))
    firsts = lines.groupBy("feed_file", "load_order", *keys).agg(first.alias("first"))
    return firsts.where("first % 2 = 0").drop("first")


def _classify_first_lines(
    lines: DataFrame, keys: Sequence[str], reject_reason: Column, stored_keys: DataFrame, taken: DataFrame | None
) -> DataFrame:
    """First lines per (file, key) with a status; later lines of the key in the file are counted in
    `n_lines` and are duplicates."""
    firsts = first_lines(lines.withColumn("reject_reason", reject_reason), keys)
    history = _key_history(files_with_good_first_lines(lines, keys, reject_reason.isNotNull()), keys, stored_keys, taken)
    joined = firsts.join(history, list(keys), "left")
    status, reason = _status(F.col("stored"), F.col("inserted_by"), F.col("load_order"), F.col("reject_reason"))
    return joined.withColumn("status", status).withColumn("reason", reason).drop(
        "stored", "inserted_by", "reject_reason"
    )


def _keyless(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lines.where(F.col(keys[0]).isNull()).withColumns(
        {"status": F.lit(REJECTED), "reason": F.lit(MISSING_KEY), "n_lines": F.lit(1).cast("bigint")}
    )


# -- weekly feed -> weekly and geo -------------------------------------------------


def weekly_lines(weekly_feed: DataFrame, load_order: Column | None = None) -> DataFrame:
    """Weekly feed lines parsed once for both target tables, with their file's load order (numbered here if not given)."""
    require_columns(weekly_feed, WEEKLY_FEED_REQUIRED)
    ordered = with_weekly_load_order(weekly_feed) if load_order is None else weekly_feed.withColumn("load_order", load_order)
    return with_parsed_fields(ordered).select(
        "feed_file", "line_no", "load_order", *weekly_line_columns(), _raw_if(weekly_line_may_fail(), weekly_feed)
    )


def batch_weeks(lines: DataFrame) -> list:
    """The distinct readable weeks of a batch of parsed weekly lines.

    One value per calendar date, so the list is bounded by the span of the
    dates, not by the number of lines; it is small enough for the driver.
    """
    weeks = lines.where(F.col("collection_week").isNotNull()).select("collection_week").distinct()
    return sorted(r.collection_week for r in weeks.collect())


def classify_weekly_lines(
    lines: DataFrame, stored_weekly: DataFrame, weeks: list | None = None, taken: DataFrame | None = None
) -> DataFrame:
    """Every parsed weekly line (`weekly_lines`) with its load status for the weekly table.

    Stored keys are read only for the weeks the batch carries. Given the
    batch's `weeks` (see `batch_weeks`), the filter is a partition filter on a
    store partitioned by week, so no other week's files are opened; without
    it, a semi-join with the batch's distinct weeks limits the keys read.
    """
    keys = ["hospital_pk", "collection_week"]
    keyed = lines.where(F.col("hospital_pk").isNotNull() & F.col("collection_week").isNotNull())
    if weeks is not None:
        stored_keys = stored_weekly.where(F.col("collection_week").isin(weeks)).select(*keys)
        taken = taken.where(F.col("collection_week").isin(weeks)) if taken is not None else None
    else:
        distinct_weeks = keyed.select("collection_week").distinct()
        stored_keys = stored_weekly.join(F.broadcast(distinct_weeks), "collection_week", "left_semi").select(*keys)
    history = _key_history(keyed.where(~F.col("bad_measure")), keys, stored_keys, taken)
    joined = lines.join(history, keys, "left")
    key_reason = F.when(F.col("hospital_pk").isNull(), F.lit(MISSING_KEY)).when(
        F.col("collection_week").isNull(), F.lit(BAD_WEEK)
    )
    status, reason = _status(
        F.col("stored"), F.col("inserted_by"), F.col("load_order"), F.when(F.col("bad_measure"), F.lit(BAD_MEASURE))
    )
    return joined.select(
        "feed_file",
        "line_no",
        "load_order",
        "hospital_pk",
        "collection_week",
        *MEASURES,
        F.when(key_reason.isNotNull(), F.lit(REJECTED)).otherwise(status).alias("status"),
        F.coalesce(key_reason, reason).alias("reason"),
        "raw",
    )


def classify_geo_lines(lines: DataFrame, stored_geo: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """Parsed weekly lines (`weekly_lines`) that count for the geo table, with their load status.

    Lines without a key are rejected; of the rest, only a hospital's first line
    in each file counts (its later lines are neither counted nor stored).
    """
    keys = ["hospital_pk"]
    lines = lines.select("feed_file", "line_no", "load_order", "hospital_pk", "fips_code", "geocode", "bad_fips", "raw")
    firsts = _classify_first_lines(
        lines.where(F.col("hospital_pk").isNotNull()),
        keys,
        F.when(F.col("bad_fips"), F.lit(BAD_FIPS)),
        stored_geo.select(*keys),
        taken,
    ).withColumn("n_lines", F.lit(1).cast("bigint"))
    columns = ["feed_file", "line_no", "load_order", "hospital_pk", "fips_code", "geocode", "status", "reason", "n_lines", "raw"]
    return firsts.select(*columns).unionByName(_keyless(lines, keys).select(*columns))


# -- quality feed -> hospital and quality -----------------------------------------


def quality_lines(quality_feed: DataFrame, load_order: Column | None = None) -> DataFrame:
    """Snapshot lines parsed once for both target tables, with their file's load order (numbered here if not given)."""
    require_columns(quality_feed, QUALITY_FEED_REQUIRED)
    ordered = with_quality_load_order(quality_feed) if load_order is None else quality_feed.withColumn("load_order", load_order)
    return ordered.select(
        "feed_file",
        "line_no",
        "load_order",
        snapshot_day("snapshot_date").alias("date"),
        *hospital_columns(),
        stored_rating("hospital_overall_rating").alias("rating"),
        is_bad_int("zip_code").alias("bad_zip"),
        (~is_valid_rating("hospital_overall_rating")).alias("bad_rating"),
        _raw_if(is_missing("facility_id") | is_bad_int("zip_code") | ~is_valid_rating("hospital_overall_rating"), quality_feed),
    )


_HOSPITAL_FIELDS = (
    "hospital_pk", "hospital_name", "address", "city", "state", "zip_code", "county", "hospital_type",
    "emergency_services",
)


def classify_hospital_lines(lines: DataFrame, stored_hospital: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """Parsed snapshot lines (`quality_lines`) with their load status for the hospital table.

    One row per keyless line and per facility's first line in a file; `n_lines`
    also counts the facility's later lines in that file, which are duplicates.
    """
    keys = ["hospital_pk"]
    firsts = _classify_first_lines(
        lines.where(F.col("hospital_pk").isNotNull()),
        keys,
        F.when(F.col("bad_zip"), F.lit(BAD_ZIP)),
        stored_hospital.select(*keys),
        taken,
    )
    columns = [
        "feed_file", "line_no", "load_order", "date", *_HOSPITAL_FIELDS, "status", "reason", "n_lines", "raw",
    ]
    return firsts.select(*columns).unionByName(_keyless(lines, keys).select(*columns))


def classify_quality_lines(lines: DataFrame, stored_quality: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """Parsed snapshot lines (`quality_lines`) with their load status for the quality table, keyed by
    facility and snapshot date."""
    keys = ["hospital_pk", "date"]
    firsts = _classify_first_lines(
        lines.where(F.col("hospital_pk").isNotNull()),
        keys,
        F.when(F.col("bad_rating"), F.lit(BAD_RATING)),
        stored_quality.select(*keys),
        taken,
    )
    columns = ["feed_file", "line_no", "load_order", "hospital_pk", "date", "rating", "status", "reason", "n_lines", "raw"]
    return firsts.select(*columns).unionByName(_keyless(lines, ["hospital_pk"]).select(*columns))


# -- audit -------------------------------------------------------------------------


def audit(classified: DataFrame, table_name: str) -> DataFrame:
    """Duplicates, inserted and rejected lines per file for one target table.

    Rows standing for several lines (`n_lines`) add their later lines to the
    duplicates.
    """
    n_lines = F.coalesce(F.col("n_lines"), F.lit(1)) if "n_lines" in classified.columns else F.lit(1)
    status = F.col("status")
    return classified.groupBy("feed_file").agg(
        F.lit(table_name).alias("table_name"),
        (F.sum(F.when(status == DUPLICATE, n_lines).otherwise(n_lines - 1))).cast("bigint").alias("duplicates"),
        F.count_if(status == INSERTED).cast("bigint").alias("inserted"),
        F.count_if(status == REJECTED).cast("bigint").alias("rejected"),
    )


# -- new rows against the store -----------------------------------------------------


def new_weekly_rows(weekly_feed: DataFrame, weekly: DataFrame) -> DataFrame:
    """Feed lines with a readable key whose (hospital, week) is not stored; in-feed repeats all kept."""
    lines = weekly_feed.select(
        "feed_file",
        "line_no",
        na_to_null("hospital_pk").alias("hospital_pk"),
        parse_feed_date("collection_week").alias("collection_week"),
    ).where(F.col("hospital_pk").isNotNull() & F.col("collection_week").isNotNull())
    batch_weeks = lines.select("collection_week").distinct()
    stored = weekly.join(F.broadcast(batch_weeks), "collection_week", "left_semi").select("hospital_pk", "collection_week")
    return lines.join(stored, ["hospital_pk", "collection_week"], "left_anti").select(
        "feed_file", "line_no", "hospital_pk", "collection_week"
    )


def new_geo_rows(weekly_feed: DataFrame, geo: DataFrame) -> DataFrame:
    """The first feed line of each hospital without a stored location."""
    lines = weekly_feed.select(
        na_to_null("hospital_pk").alias("hospital_pk"),
        F.struct(
            file_date("feed_file").alias("feed_date"),
            F.col("line_no").alias("line_no"),
            F.col("feed_file").alias("feed_file"),
        ).alias("pos"),
        F.struct(
            "feed_file",
            "line_no",
            parse_double("fips_code").alias("fips_code"),
            na_to_null("geocoded_hospital_address").alias("geocode"),
        ).alias("line"),
    ).where(F.col("hospital_pk").isNotNull())
    first = lines.groupBy("hospital_pk").agg(F.min_by("line", "pos").alias("line"))
    return first.join(geo.select("hospital_pk"), "hospital_pk", "left_anti").select("hospital_pk", "line.*")


def new_hospital_rows(quality_feed: DataFrame, hospital: DataFrame) -> DataFrame:
    """The first snapshot line of each facility not in the hospital table."""
    lines = quality_feed.select(
        na_to_null("facility_id").alias("hospital_pk"),
        F.struct(
            snapshot_day("snapshot_date").alias("date"), F.col("line_no").alias("line_no"), F.col("feed_file").alias("f")
        ).alias("pos"),
        F.struct(
            snapshot_day("snapshot_date").alias("date"),
            "line_no",
            F.col("facility_name").alias("hospital_name"),
            na_to_null("state").alias("state"),
        ).alias("line"),
    ).where(F.col("hospital_pk").isNotNull())
    first = lines.groupBy("hospital_pk").agg(F.min_by("line", "pos").alias("line"))
    return first.join(hospital.select("hospital_pk"), "hospital_pk", "left_anti").select("hospital_pk", "line.*")


def new_quality_rows(quality_feed: DataFrame, quality: DataFrame) -> DataFrame:
    """The first line of each (facility, snapshot date) pair not in the quality table."""
    lines = quality_feed.select(
        na_to_null("facility_id").alias("hospital_pk"),
        snapshot_day("snapshot_date").alias("date"),
        F.struct("line_no", F.col("hospital_overall_rating").alias("rating_text")).alias("line"),
    ).where(F.col("hospital_pk").isNotNull())
    first = lines.groupBy("hospital_pk", "date").agg(F.min_by("line", "line.line_no").alias("line"))
    return first.join(quality.select("hospital_pk", "date"), ["hospital_pk", "date"], "left_anti").select(
        "hospital_pk", "date", "line.*"
    )
