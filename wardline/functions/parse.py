"""Column expressions that turn raw feed text into stored types.

Every function here returns a `Column` built from Spark's built-in functions, so
parsing runs inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.common import col

# Text that CSV readers treat as a missing value (the default NA tokens of
# pandas' CSV reader). A field equal to one of these, exactly, is missing.
NA_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Accepted spellings of a collection week.
FEED_DATE_FORMATS: tuple[str, ...] = ("yyyy-MM-dd", "yyyy/MM/dd")

# The rating text a snapshot uses for an unrated facility.
NOT_AVAILABLE = "Not Available"

# Ratings a stored row may carry; -1 is the not-available code.
RATING_MIN, RATING_MAX = -1, 5


def is_missing(c: Column | str) -> Column:
    """True where the field is null or one of the NA tokens."""
    c = col(c)
    return c.isNull() | c.isin(*NA_TOKENS)


def na_to_null(c: Column | str) -> Column:
    """The field, or null where it is missing."""
    c = col(c)
    return F.when(~is_missing(c), c)


def parse_feed_date(c: Column | str, formats: Sequence[str] = FEED_DATE_FORMATS) -> Column:
    """The field as a date under the first format that fits, else null."""
    c = na_to_null(c)
    # A failed try costs far more than a look for the format's separator.
    return F.coalesce(*[F.when(c.contains(fmt[4]), F.try_to_date(c, fmt)) for fmt in formats])


def file_date(feed_file: Column | str) -> Column:
    """The `yyyy-MM-dd` date that starts a weekly feed file name; folders before the name are ignored."""
    return F.try_to_date(F.substring(F.substring_index(col(feed_file), "/", -1), 1, 10), "yyyy-MM-dd")


def snapshot_day(c: Column | str) -> Column:
    """A `yyyy-MM-dd` snapshot date as a date; null if it is not one."""
    return F.try_to_date(col(c), "yyyy-MM-dd")


def number(c: Column | str) -> Column:
    """Decimal text as a double, else null. The cast alone would also take `5d`, `12f` and `0x1p3`."""
    return F.when(col(c).rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), col(c).try_cast("double"))


def parse_double(c: Column | str) -> Column:
    """The field as a double; null when missing or not a number (NaN included, and no NA token is a number)."""
    return number(c)


def is_bad_number(c: Column | str, value: Column | None = None) -> Column:
    """True where the field is present but not a number. `value` is its `parse_double`, if already at hand."""
    return (number(c) if value is None else value).isNull() & ~is_missing(c)


def parse_int(c: Column | str) -> Column:
    """The field as an integer; null when missing or not integer text."""
    return na_to_null(c).try_cast("int")


def is_bad_int(c: Column | str) -> Column:
    """True where the field is present but not integer text (ZIP+4 fails)."""
    return ~is_missing(c) & parse_int(c).isNull()


def yes_flag(c: Column | str) -> Column:
    """True for exactly `Yes`; anything else, missing included, is false."""
    return F.coalesce(col(c) == F.lit("Yes"), F.lit(False))


def rating_code(c: Column | str) -> Column:
    """Rating text as its integer code: -1 for not available, else the integer."""
    c = col(c)
    return F.when(c == F.lit(NOT_AVAILABLE), F.lit(-1)).otherwise(na_to_null(c).try_cast("int"))


def is_valid_rating(c: Column | str) -> Column:
    """True where the rating is `Not Available` or an integer from -1 to 5."""
    code = rating_code(c)
    return F.coalesce(~is_missing(c) & code.between(RATING_MIN, RATING_MAX), F.lit(False))


def stored_rating(c: Column | str) -> Column:
    """The rating as stored: 0 to 5, null for not available (-1) or invalid text."""
    code = rating_code(c)
    return F.when(code.between(0, RATING_MAX), code)
