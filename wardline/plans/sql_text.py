"""SQL fragments shared by the plain-SQL statements of the jobs.

They spell out, in portable SQL, the same parsing rules the Spark column
expressions of `wardline.functions.parse` apply: NA tokens, accepted date
spellings, numbers and integer text.
"""

from __future__ import annotations

from wardline.functions.parse import NA_TOKENS

NA_LIST = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS) + ")"


def missing(x: str) -> str:
    """True where the text is null or an NA token."""
    return f"({x} IS NULL OR {x} IN {NA_LIST})"


def na_null(x: str) -> str:
    """The text, or null where it is missing."""
    return f"(CASE WHEN {x} IN {NA_LIST} THEN NULL ELSE {x} END)"


def feed_date(x: str) -> str:
    """The text as a date under `yyyy-MM-dd` or `yyyy/MM/dd`, else null."""
    v = na_null(x)
    return f"CAST(coalesce(try_strptime({v}, '%Y-%m-%d'), try_strptime({v}, '%Y/%m/%d')) AS DATE)"


def file_date(x: str = "feed_file") -> str:
    """The date starting a weekly file name."""
    return f"CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS DATE)"


def number(x: str) -> str:
    """The text as a double; null when missing, unparseable or NaN."""
    v = f"TRY_CAST({na_null(x)} AS DOUBLE)"
    return f"(CASE WHEN isnan({v}) THEN NULL ELSE {v} END)"


def bad_number(x: str) -> str:
    """True where the text is present but not a number."""
    return f"(NOT {missing(x)} AND {number(x)} IS NULL)"


def integer(x: str) -> str:
    """The text as an integer when it is integer text, else null."""
    return (
        f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') "
        f"AND TRY_CAST(trim({x}) AS BIGINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(trim({x}) AS INTEGER) END)"
    )


def bad_integer(x: str) -> str:
    """True where the text is present but not integer text."""
    return f"(NOT {missing(x)} AND {integer(x)} IS NULL)"


def rating_code(x: str) -> str:
    """-1 for `Not Available`, else the integer value of the text."""
    return f"(CASE WHEN {x} = 'Not Available' THEN -1 ELSE {integer(na_null(x))} END)"


def valid_rating(x: str) -> str:
    """True where the rating is `Not Available` or an integer from -1 to 5."""
    return f"(NOT {missing(x)} AND coalesce({rating_code(x)} BETWEEN -1 AND 5, false))"


def stored_rating(x: str) -> str:
    """The rating as stored: 0 to 5, else null."""
    return f"(CASE WHEN {rating_code(x)} BETWEEN 0 AND 5 THEN {rating_code(x)} END)"


def nan_null(x: str) -> str:
    """The double, or null where it is NaN."""
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"
