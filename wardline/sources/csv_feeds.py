"""Read feed files as published: headed CSV, every field as text.

A file is one row of (path, content). Its text is parsed by one task, while
files are spread over tasks. Each file's own header names its columns, so files
may order them differently and add others; a missing required column fails
the read. Fields may hold commas, line breaks and doubled quotes; quoting never
changes a value and a backslash is an ordinary character. Every field stays
text, so leading zeros survive and the loads decide what parses. Lines are
numbered from 1 within their file, and files are told apart by their path.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.schemas import QUALITY_CSV_HEADERS, QUALITY_FEED, QUALITY_FEED_REQUIRED, WEEKLY_FEED, WEEKLY_FEED_REQUIRED


def parse_csv(path: str, content: str | None, names: Sequence[str], required: Sequence[str], headers: Mapping[str, str]) -> list[list[str | None]]:
    """Columns `names` of one file's lines, in order; null where the file has none. An empty field is null.

    `headers` maps the file's column names to those asked for, where they
    differ. A file without any text has no lines.
    """
    lines = [line for line in csv.reader(io.StringIO((content or "").removeprefix("﻿"), newline="")) if line]
    if not lines:
        return [[] for _ in names]
    header = [headers.get(name, name) for name in lines[0]]
    missing = [name for name in required if name not in header]
    if missing:
        raise ValueError(f"{path} lacks required columns: {missing}")
    places = [header.index(name) if name in header else sys.maxsize for name in names]
    return [[(line[at] or None) if at < len(line) else None for line in lines[1:]] for at in places]


def _parser(feed: T.StructType, given: Sequence[str], required: Sequence[str], headers: Mapping[str, str]) -> Callable:
    """Turns rows of (path, `given` columns, content) into lines of a feed."""
    fields = [f.name for f in feed.fields if f.name not in ("feed_file", "line_no", *given)]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for row in range(len(batch)):
                values = {name: batch.column(name)[row].as_py() for name in ("path", *given, "content")}
                columns = dict(zip(fields, parse_csv(values["path"], values["content"], fields, required, headers)))
                count = len(columns[fields[0]])
                columns |= {name: [values[name]] * count for name in given}
                columns |= {"feed_file": [values["path"]] * count, "line_no": list(range(1, count + 1))}
                kinds = [pa.int64() if f.name == "line_no" else pa.string() for f in feed.fields]
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], kind) for f, kind in zip(feed.fields, kinds)], feed.names)

    return parse


def weekly_csv_lines(files: DataFrame) -> DataFrame:
    """Lines of weekly capacity files (`YYYY-MM-DD-hhs-data.csv`), given as rows of path and content."""
    parse = _parser(WEEKLY_FEED, (), WEEKLY_FEED_REQUIRED, {})
    return files.select("path", "content").repartition("path").mapInArrow(parse, WEEKLY_FEED)


def quality_csv_lines(files: DataFrame) -> DataFrame:
    """Lines of quality snapshot files, given as rows of path, snapshot_date and content."""
    parse = _parser(QUALITY_FEED, ("snapshot_date",), QUALITY_FEED_REQUIRED, QUALITY_CSV_HEADERS)
    dated = files.select("path", F.col("snapshot_date").cast("string").alias("snapshot_date"), "content")
    return dated.repartition("path").mapInArrow(parse, QUALITY_FEED)


def csv_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """CSV files, or all files of folders, as rows of path and content."""
    whole = spark.read.text(paths, wholetext=True)
    return whole.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def read_weekly_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Weekly capacity CSV files as weekly feed lines."""
    return weekly_csv_lines(csv_files(spark, paths))


def read_quality_csv(spark: SparkSession, paths: str | Sequence[str], snapshot_date: str) -> DataFrame:
    """Quality snapshot CSV files as quality feed lines, all under the given snapshot date."""
    return quality_csv_lines(csv_files(spark, paths).withColumn("snapshot_date", F.lit(snapshot_date)))
