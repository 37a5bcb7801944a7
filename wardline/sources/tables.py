"""Read the stored tables and raw feeds from a folder of Parquet files.

A tables folder holds one `<name>.parquet` per table. Reads use the fixed
schemas of `wardline.schemas`, so nothing is inferred and extra columns in a
file are ignored. Reads are lazy: filters and column choices made later reach
the Parquet scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from wardline.schemas import FEEDS, STORED


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table or feed, read with its fixed schema."""
    schema = STORED.get(name) or FEEDS.get(name)
    if schema is None:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted({**STORED, **FEEDS})}")
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


class TableReader(Protocol):
    """Anything that hands out the stored tables by name: a tables folder, a store or a database."""

    def table(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class TableSet:
    """Lazy access to the six tables of one tables folder."""

    spark: SparkSession
    tables_dir: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def table(self, name: str) -> DataFrame:
        return self.read(name)

    @property
    def weekly(self) -> DataFrame:
        return self.read("weekly")

    @property
    def hospital(self) -> DataFrame:
        return self.read("hospital")

    @property
    def quality(self) -> DataFrame:
        return self.read("quality")

    @property
    def geo(self) -> DataFrame:
        return self.read("geo")

    @property
    def weekly_feed(self) -> DataFrame:
        return self.read("weekly_feed")

    @property
    def quality_feed(self) -> DataFrame:
        return self.read("quality_feed")
