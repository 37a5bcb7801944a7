"""The store: the four stored tables as managed Parquet tables in one namespace.

A store is a database of the session catalog with a location in shared
storage. `weekly` is partitioned by `collection_week` and `quality` by `date`,
so date filters prune whole folders and loads only add folders. Every table is
also partitioned by the load that wrote its rows, so a repeated write replaces
itself. Writes go through Spark's table API: partition overwrite for loads and
changes, and `DROP TABLE` for removal, which deletes the files of a managed table.

Besides the four tables a store keeps its own bookkeeping, also as tables:
a load journal (which steps of which load have finished) and staged
classifications of feed batches. With a persistent metastore the store
survives sessions; with the in-memory catalog it lives as long as the session.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.schemas import PARTITION_COLUMN, STORED
from wardline.session import work_folder
from wardline.sources.tables import read_table

TABLES: tuple[str, ...] = ("hospital", "weekly", "quality", "geo")

# The partition column, hidden from readers, that names the load which wrote a row.
LOAD_ID = "load_id"

JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


class Store:
    """Handle on the four stored tables of one namespace."""

    def __init__(self, spark: SparkSession, namespace: str):
        if not _NAME.match(namespace):
            raise ValueError(f"invalid namespace {namespace!r}")
        self.spark = spark
        self.namespace = namespace

    # -- creation and removal -------------------------------------------------

    @classmethod
    def create(cls, spark: SparkSession, namespace: str, location: str) -> Store:
        """Create the namespace at `location` and the four empty tables; fail if a table exists."""
        store = cls(spark, namespace)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
        existing = [t for t in TABLES if store.exists(t)]
        if existing:
            raise RuntimeError(f"tables already exist in {namespace}: {existing}")
        for name in TABLES:
            parts = ", ".join(filter(None, (PARTITION_COLUMN[name], LOAD_ID)))
            columns = f"{_ddl(STORED[name])}, {LOAD_ID} STRING"
            spark.sql(f"CREATE TABLE {store.qualified(name)} ({columns}) USING parquet PARTITIONED BY ({parts})")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {store.qualified('load_journal')} ({_ddl(JOURNAL_SCHEMA)}) USING parquet")
        return store

    @classmethod
    def create_in_work_folder(cls, spark: SparkSession, purpose: str) -> Store:
        """A new store with a unique name under the session's checkpoint folder."""
        location = work_folder(spark, purpose)
        namespace = "wardline_" + location.rsplit("-", 1)[-1]
        return cls.create(spark, namespace, location)

    def drop(self) -> DataFrame:
        """Drop the four tables with their files; fail before dropping if one is missing.

        Returns one row per dropped table with its row count just before the drop.
        """
        missing = [t for t in TABLES if not self.exists(t)]
        if missing:
            raise RuntimeError(f"cannot drop store {self.namespace}: missing tables {missing}")
        counts = [(t, self.table(t).count()) for t in TABLES]
        for t in TABLES:
            self.spark.sql(f"DROP TABLE {self.qualified(t)}")
        return self.spark.createDataFrame(counts, "table_name string, n_rows bigint")

    # -- access ---------------------------------------------------------------

    def qualified(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def table(self, name: str, with_load: bool = False) -> DataFrame:
        """A stored table with its columns in the canonical order, and on request the load that wrote each row."""
        schema = STORED.get(name)
        df = self.spark.table(self.qualified(name))
        return df.select(*[f.name for f in schema.fields], *[LOAD_ID] * with_load) if schema else df

    @property
    def location(self) -> str:
        rows = self.spark.sql(f"DESCRIBE DATABASE {self.namespace}").collect()
        info = {r[0]: r[1] for r in rows}
        return str(info.get("Location", "")).rstrip("/")

    # -- writes ---------------------------------------------------------------

    def append(self, name: str, rows: DataFrame, load_id: str | None = None) -> None:
        """Add rows to one of the four tables, matched to its columns by name.

        The rows become partitions of their load. Adding the same rows again
        under the same `load_id` replaces those partitions, so a write that
        stopped halfway, or was not recorded, can simply be repeated.
        """
        self.replace_partitions(name, rows.withColumn(LOAD_ID, F.lit(load_id or f"added_{uuid.uuid4().hex[:12]}")))

    def replace_partitions(self, name: str, rows: DataFrame) -> None:
        """Replace exactly the partitions that `rows` holds; others stay.

        `rows` must not be computed from the table itself; stage it first.
        """
        part = PARTITION_COLUMN.get(name)
        # One task per partition value, or several for a large one, keeps the number of files low.
        self._overwrite(name, rows.hint("rebalance", F.col(part)) if part else rows, "dynamic")

    def rewrite_partitions(self, name: str, touched: list[Row], rows: DataFrame) -> None:
        """Replace the partitions named by `touched` (rows of partition values) by `rows`; those left without rows go.

        `rows` must not be computed from the table itself. May be repeated after a stop.
        """
        self.replace_partitions(name, rows)
        if not touched:
            return
        parts = list(touched[0].asDict())
        filled = {tuple(r) for r in rows.select(*parts).distinct().collect()}
        for row in touched:
            if tuple(row) not in filled:
                place = ", ".join(f"{c} = '{row[c]}'" for c in parts)
                self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS PARTITION ({place})")

    def replace_table(self, name: str, rows: DataFrame) -> None:
        """Replace all rows of one of the four tables; `rows` must not be computed from the table itself."""
        self._overwrite(name, rows.withColumn(LOAD_ID, F.lit(f"replaced_{uuid.uuid4().hex[:12]}")), "static")

    def replace_partition(self, name: str, column: str, value: object, rows: DataFrame) -> None:
        """Replace one named partition by `rows` (without its column), even if there are none."""
        columns = [c for c in self.spark.table(self.qualified(name)).columns if c != column]
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.qualified(name)} PARTITION ({column} = '{value}') SELECT * FROM {{rows}}",
            rows=rows.select(*columns),
        )

    def _overwrite(self, name: str, rows: DataFrame, mode: str) -> None:
        order = self.spark.table(self.qualified(name)).columns
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = self.spark.conf.get(key, None)
        self.spark.conf.set(key, mode)
        try:
            rows.select(*order).write.insertInto(self.qualified(name), overwrite=True)
        finally:
            if previous is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, previous)

    def stage(self, rows: DataFrame, label: str, partition_by: str | None = None) -> str:
        """Write rows to a new staging table and return the table's name.

        Staging fixes a lazily computed result at one point in time (before the
        tables it reads are changed) and cuts its lineage.
        """
        name = self.qualified(f"stage_{label}_{uuid.uuid4().hex[:8]}")
        writer = rows.write.format("parquet")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.saveAsTable(name)
        return name

    def seed(self, tables_dir: str, names: Iterable[str] = TABLES) -> Store:
        """Append the tables of a tables folder (one Parquet file per table)."""
        for name in names:
            self.append(name, read_table(self.spark, tables_dir, name))
        return self

    # -- load journal ---------------------------------------------------------

    def journal_steps(self, load_id: str) -> dict[str, str]:
        """Finished steps of one load and their details (a handful of rows)."""
        rows = (
            self.spark.table(self.qualified("load_journal"))
            .where(F.col("load_id") == load_id)
            .select("step", "detail")
            .collect()
        )
        return {r.step: r.detail for r in rows}

    def record_step(self, load_id: str, step: str, detail: str = "") -> None:
        row = self.spark.createDataFrame([(load_id, step, detail)], "load_id string, step string, detail string")
        row.withColumn("recorded_at", F.current_timestamp()).write.insertInto(self.qualified("load_journal"))
