"""CSV files as published: parsing, and streams whose result does not depend on how files arrive."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from wardline.sources.csv_feeds import parse_csv, weekly_csv_lines

SCHEMAS = {"weekly": "path string, content string", "quality": "path string, snapshot_date date, content string"}


def rows(df) -> Counter:
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in row) for row in df.collect())


def test_quoting_and_header_order():
    # Made up for the test: quoted and bare NA, a comma, a line break, doubled quotes and a backslash; CRLF line ends.
    text = 'b,"a",extra\r\n"NA","x, ""y""\r\n\\n",1\r\nNA,\\,2\r\n\r\n"",z\r\n'
    assert parse_csv("f", text, ["a", "b", "c"], ["a"], {}) == [['x, "y"\r\n\\n', "\\", "z"], ["NA", "NA", None], [None] * 3]
    assert parse_csv("f", None, ["a"], ["a"], {}) == parse_csv("f", "", ["a"], ["a"], {}) == [[]]
    with pytest.raises(ValueError, match="folder/f.csv.*'c'"):
        parse_csv("folder/f.csv", "a,b\n1,2", ["a"], ["a", "c"], {})


def test_files_of_one_name_in_two_folders_stay_apart(spark, sf_medium):
    files = spark.read.parquet(f"{sf_medium}/weekly_feed_csv.parquet")
    lines = weekly_csv_lines(files)
    assert lines.select("feed_file").distinct().count() == files.count()
    assert lines.groupBy("feed_file", "line_no").count().where("count > 1").isEmpty()


class Stopped(RuntimeError):
    pass
