"""Column functions on small made-up values, odd ones included."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from wardline.functions import (
    file_date,
    is_bad_int,
    is_bad_number,
    is_missing,
    is_valid_rating,
    mean,
    non_negative,
    parse_double,
    parse_feed_date,
    parse_int,
    percent,
    round_half_even,
    stored_rating,
    sum0,
    yes_flag,
)


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_na_tokens_and_blank_are_missing(spark):
    got = _one(spark, ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "n/a", "#N/A", "<NA>", None, " NA", "na", "0"], is_missing)
    assert got == [True] * 12 + [False, False, False]


def test_feed_dates(spark):
    got = _one(spark, ["2022-10-21", "2022/10/21", "10/21/2022", "2022-13-01", "NA", None, "not-a-date"], parse_feed_date)
    assert got == [dt.date(2022, 10, 21), dt.date(2022, 10, 21), None, None, None, None, None]


def test_file_date_comes_from_the_name(spark):
    assert _one(spark, ["2022-10-07-hhs-data.csv", "data.csv"], file_date) == [dt.date(2022, 10, 7), None]


def test_numbers(spark):
    values = ["12.5", "-999999", "0", "abc", "12,5", "7..5", "NA", "", None, "1e3", " 4 "]
    assert _one(spark, values, parse_double) == [12.5, -999999.0, 0.0, None, None, None, None, None, None, 1000.0, 4.0]
    assert _one(spark, values, is_bad_number) == [False, False, False, True, True, True, False, False, False, False, False]
    assert _one(spark, values, lambda c: non_negative(parse_double(c))) == [12.5, None, 0.0, None, None, None, None, None, None, 1000.0, 4.0]


def test_integer_text(spark):
    values = ["01001", "12345-6789", "3.5", "NA", None, "abc"]
    assert _one(spark, values, parse_int) == [1001, None, None, None, None, None]
    assert _one(spark, values, is_bad_int) == [False, True, True, False, False, True]


def test_ratings(spark):
    values = ["Not Available", "-1", "0", "5", "6", "-2", "abc", "3.5", None, ""]
    assert _one(spark, values, is_valid_rating) == [True, True, True, True, False, False, False, False, False, False]
    assert _one(spark, values, stored_rating) == [None, None, 0, 5, None, None, None, None, None, None]


def test_yes_flag_is_exact(spark):
    assert _one(spark, ["Yes", "yes", "No", None, "YES"], yes_flag) == [True, False, False, False, False]


def test_sums_and_means_skip_nan_and_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (2.0,)], "v double")
    row = df.agg(sum0("v").alias("s"), mean("v").alias("m")).first()
    assert (row.s, row.m) == (3.0, 1.5)
    empty = spark.createDataFrame([(None,), (float("nan"),)], "v double")
    row = empty.agg(sum0("v").alias("s"), mean("v").alias("m")).first()
    assert (row.s, row.m) == (0.0, None)


def test_percent_is_null_unless_finite(spark):
    df = spark.createDataFrame([(1.0, 4.0), (1.0, 0.0), (None, 2.0), (float("nan"), 2.0), (5.0, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(percent("a", "b")).collect()]
    assert got == [25.0, None, None, None, 250.0]


def test_half_to_even_rounding_without_negative_zero(spark):
    got = _one(spark, [2.5, 3.5, -0.5, -2.5, 1.4, None], round_half_even, "double")
    assert got[:5] == [2.0, 4.0, 0.0, -2.0, 1.0] and got[5] is None
    assert math.copysign(1.0, got[2]) == 1.0
