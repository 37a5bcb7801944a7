"""The stored tables in an external relational database, over JDBC.

`JdbcTables` reads the four tables with the fixed schemas, so the report
(`plans.store_jobs.report_datasets(JdbcTables(...), end_date)`) and every
other job that takes tables can run against the database instead of stored
files: filters such as the report window are pushed down into the
database's WHERE clause, and the fact table can be read in parallel slices of
its date column. `export_store` appends a store's rows to the database,
adding only keys the database does not hold yet; the key check runs in Spark
as an anti-join with the keys read back from the database.

The JDBC driver for the database must be on Spark's class path.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.schemas import STORED
from wardline.sources.store import Store

# Key columns of each stored table: an exported row is new when its key is.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "hospital": ("hospital_pk",),
    "weekly": ("hospital_pk", "collection_week"),
    "quality": ("hospital_pk", "date"),
    "geo": ("hospital_pk",),
}


@dataclass
class JdbcTables:
    """The stored tables of one database, read lazily with their fixed schemas."""

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    table_names: dict[str, str] = field(default_factory=dict)
    weekly_slices: int = 1
    weekly_range: tuple[dt.date, dt.date] | None = None

    def name(self, table: str) -> str:
        return self.table_names.get(table, table)

    def table(self, table: str) -> DataFrame:
        schema = STORED[table]
        if table == "weekly" and self.weekly_slices > 1 and self.weekly_range:
            low, high = self.weekly_range
            df = self.spark.read.jdbc(
                self.url,
                self.name(table),
                column="collection_week",
                lowerBound=str(low),
                upperBound=str(high),
                numPartitions=self.weekly_slices,
                properties=self.properties,
            )
        else:
            df = self.spark.read.jdbc(self.url, self.name(table), properties=self.properties)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def new_rows(rows: DataFrame, existing_keys: DataFrame, table: str) -> DataFrame:
    """Rows whose key is not among the existing keys (the first row per key within `rows`)."""
    keys = list(TABLE_KEYS[table])
    fresh = rows.join(existing_keys.select(*keys), keys, "left_anti")
    return fresh if table == "weekly" else fresh.dropDuplicates(keys)


def export_store(store: Store, target: JdbcTables, tables: tuple[str, ...] = tuple(TABLE_KEYS), batch_size: int = 10_000) -> DataFrame:
    """Append the store's rows with new keys to the database; one row per table with the rows written."""
    counts = []
    for table in tables:
        keys = list(TABLE_KEYS[table])
        existing = target.spark.read.jdbc(target.url, target.name(table), properties=target.properties).select(*keys)
        fresh = store.spark.table(store.stage(new_rows(store.table(table), existing, table), f"export_{table}"))
        (
            fresh.write.option("batchsize", batch_size)
            .mode("append")
            .jdbc(target.url, target.name(table), properties=target.properties)
        )
        counts.append((table, fresh.count()))
    return store.spark.createDataFrame(counts, "table_name string, rows_written bigint")
