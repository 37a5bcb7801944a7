"""Column expressions: feed parsing, measure cleaning and report ratios."""

from wardline.functions.measures import (
    count_values,
    mean,
    nan_to_null,
    non_negative,
    percent,
    round_half_even,
    sum0,
    utilization,
)
from wardline.functions.parse import (
    FEED_DATE_FORMATS,
    NA_TOKENS,
    NOT_AVAILABLE,
    file_date,
    is_bad_int,
    is_bad_number,
    is_missing,
    is_valid_rating,
    na_to_null,
    parse_double,
    parse_feed_date,
    parse_int,
    rating_code,
    snapshot_day,
    stored_rating,
    yes_flag,
)

__all__ = [
    "FEED_DATE_FORMATS",
    "NA_TOKENS",
    "NOT_AVAILABLE",
    "count_values",
    "file_date",
    "is_bad_int",
    "is_bad_number",
    "is_missing",
    "is_valid_rating",
    "mean",
    "na_to_null",
    "nan_to_null",
    "non_negative",
    "parse_double",
    "parse_feed_date",
    "parse_int",
    "percent",
    "rating_code",
    "round_half_even",
    "snapshot_day",
    "stored_rating",
    "sum0",
    "utilization",
    "yes_flag",
]
