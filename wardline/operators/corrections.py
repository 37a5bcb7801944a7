"""Re-sent weekly rows as corrections of what is stored.

The insert-only load ignores lines whose hospital and week are stored. Here the
latest file that has valid lines for a key decides, and all its lines for the
key take the place of whatever rows are stored under it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.parse import file_date
from wardline.operators.cleaning import weekly_line_columns, weekly_line_reason, with_parsed_fields
from wardline.schemas import MEASURES, WEEKLY

KEY = ("hospital_pk", "collection_week")


def latest_weekly_lines(weekly_feed: DataFrame) -> DataFrame:
    """For each hospital and week, the valid lines of the latest file that has any, as stored rows; repeats stay."""
    # Files are numbered, so that the aggregation can hash; one row per file.
    by_age = Window.orderBy(file_date("feed_file").asc_nulls_first(), "feed_file")
    files = weekly_feed.select("feed_file").distinct().withColumn("sent", F.row_number().over(by_age))
    typed = with_parsed_fields(weekly_feed).select("feed_file", *weekly_line_columns()).join(F.broadcast(files), "feed_file")
    valid = typed.where(weekly_line_reason(F.col("hospital_pk"), F.col("collection_week"), F.col("bad_measure")).isNull())
    latest = valid.groupBy(*KEY).agg(F.max("sent").alias("sent"))
    return valid.join(latest, [*KEY, "sent"]).select(*WEEKLY.names)


def _marks(rows: DataFrame, name: str) -> DataFrame:
    """One fingerprint per key, the same for the same rows in any order."""
    total = F.sum(F.xxhash64(*(F.coalesce(F.col(m).cast("string"), F.lit("")) for m in MEASURES)).cast("decimal(38,0)"))
    return rows.groupBy(*KEY).agg(F.struct(F.count("*"), total).alias(name))


def changed_keys(corrections: DataFrame, weekly: DataFrame) -> DataFrame:
    """Keys of `corrections` under which `weekly` holds other rows, or none."""
    marks = _marks(corrections, "new").join(_marks(weekly, "old"), list(KEY), "left")
    return marks.where(~F.col("new").eqNullSafe(F.col("old"))).select(*KEY)
