"""Ingest published CSV files as a stream, in whatever order and groups they arrive.

The tables end as if all files had been loaded one at a time, by the date of
the feed and then by path. A batch load can sort its files. A stream cannot: a
file may arrive after others that should have come later. So the store
remembers which file gave each key its rows (table `file_keys`). A line is a
duplicate only if an earlier file, in feed order, has its key. If a file
arrives late and has a key before the file that now holds it, its rows take the
place of the other's.

Every micro-batch runs in steps that the store's load journal records. A
restart skips finished steps, and each step replaces what an earlier attempt
of it left. Rejected lines are kept as text with a reason (table
`rejected_lines`); those that turn out to be duplicates of a late file are left
out when they are read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.functions.parse import file_date, snapshot_day
from wardline.operators import incremental
from wardline.schemas import PARTITION_COLUMN, STORED
from wardline.sources.csv_feeds import quality_csv_lines, weekly_csv_lines
from wardline.sources.store import LOAD_ID, Store

KEYS: dict[str, tuple[str, ...]] = {
    "weekly": ("hospital_pk", "collection_week"),
    "geo": ("hospital_pk",),
    "hospital": ("hospital_pk",),
    "quality": ("hospital_pk", "date"),
}
_FILE_KEYS = "hospital_pk STRING, feed_file STRING, load_order STRING, table_name STRING, key_date DATE, load_id STRING"
_REJECTED = "hospital_pk STRING, key_date DATE, feed_file STRING, load_order STRING, line_no BIGINT, reason STRING, line STRING, table_name STRING, load_id STRING"


@dataclass(frozen=True)
class Feed:
    """How a feed's files become lines, and how lines count for each of its tables."""

    lines: Callable[[DataFrame], DataFrame]
    classify: dict[str, Callable[[DataFrame, DataFrame, DataFrame], DataFrame]]


def _in_order(date: F.Column) -> F.Column:
    """A text that sorts files by date, those without one last, then by path."""
    return F.concat_ws(" ", F.coalesce(date.cast("string"), F.lit("none")), F.col("feed_file"))


WEEKLY_FILES = Feed(
    lambda files: incremental.weekly_lines(weekly_csv_lines(files), _in_order(file_date("feed_file"))),
    {
        "weekly": lambda lines, stored, taken: incremental.classify_weekly_lines(lines, stored, incremental.batch_weeks(lines), taken),
        "geo": incremental.classify_geo_lines,
    },
)
QUALITY_FILES = Feed(
    lambda files: incremental.quality_lines(quality_csv_lines(files), _in_order(snapshot_day("snapshot_date"))),
    {"hospital": incremental.classify_hospital_lines, "quality": incremental.classify_quality_lines},
)


def _key_date(table: str) -> F.Column:
    return (F.col(KEYS[table][1]) if len(KEYS[table]) > 1 else F.lit(None)).cast("date").alias("key_date")


def _prepare(store: Store) -> None:
    """Create the two tables that streams of files keep with the store, if it lacks them."""
    for name, columns in (("file_keys", _FILE_KEYS), ("rejected_lines", _REJECTED)):
        parts = "table_name, key_date, load_id" if name == "file_keys" else "table_name, load_id"
        store.spark.sql(f"CREATE TABLE IF NOT EXISTS {store.qualified(name)} ({columns}) USING parquet PARTITIONED BY ({parts})")


def _of_stream(name: str) -> F.Column:
    return F.col(LOAD_ID).startswith(f"{name}_b")


def key_files(store: Store, name: str, table: str) -> DataFrame:
    """The file that each key's rows come from: the table's keys, feed_file, load_order."""
    known = store.spark.table(store.qualified("file_keys")).where((F.col("table_name") == table) & _of_stream(name))
    if len(KEYS[table]) > 1:
        known = known.withColumnRenamed("key_date", KEYS[table][1])
    return known.groupBy(*KEYS[table]).agg(F.min_by("feed_file", "load_order").alias("feed_file"), F.min("load_order").alias("load_order"))


def _make_room(store: Store, name: str, load_id: str, table: str, keys: DataFrame, done: dict[str, str]) -> None:
    """Take out the rows that earlier micro-batches gave to `keys`. Only partitions that hold such rows are written anew."""
    parts = [c for c in (PARTITION_COLUMN[table], LOAD_ID) if c]
    given = store.table(table, with_load=True).where(_of_stream(name) & (F.col(LOAD_ID) != load_id))
    touched = given.join(keys, list(KEYS[table]), "left_semi").select(*parts).distinct().collect()
    kept = done.get(f"kept_{table}")
    if not touched and not kept:
        return
    if not kept:
        places = store.spark.createDataFrame(touched, given.select(*parts).schema)
        rest = given.join(F.broadcast(places), parts, "left_semi").join(keys, list(KEYS[table]), "left_anti")
        kept = store.stage(rest, load_id)
        store.record_step(load_id, f"kept_{table}", kept)
    store.rewrite_partitions(table, touched, store.spark.table(kept))


def load_files(store: Store, name: str, load_id: str, files: DataFrame, feed: Feed) -> None:
    """Load some files of a stream: rows of path and content, and for snapshots snapshot_date.

    May run again under the same `load_id` after a stop at any point.
    """
    _prepare(store)
    done = store.journal_steps(load_id)
    if "loaded" in done:
        return
    if "classified" not in done:
        lines = feed.lines(files).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            parts = []
            for table, classify in feed.classify.items():
                others = store.table(table, with_load=True).where(~_of_stream(name)).drop(LOAD_ID)
                found = classify(lines, others, key_files(store, name, table)).withColumn("line", F.to_json("raw")).drop("raw")
                parts.append(found.withColumn("table_name", F.lit(table)))
            union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
            done["classified"] = store.stage(union, load_id, partition_by="table_name")
            store.record_step(load_id, "classified", done["classified"])
        finally:
            lines.unpersist()
    staged = store.spark.table(done["classified"])
    for table in feed.classify:
        own = staged.where(F.col("table_name") == table)
        inserted = own.where(F.col("status") == incremental.INSERTED)
        if f"appended_{table}" not in done:
            _make_room(store, name, load_id, table, inserted.select(*KEYS[table]).distinct(), done)
            store.append(table, inserted.select(*STORED[table].names), load_id)
            store.record_step(load_id, f"appended_{table}")
        marked = own.withColumns({"key_date": _key_date(table), LOAD_ID: F.lit(load_id)})
        store.replace_partitions("file_keys", marked.where(F.col("status") == incremental.INSERTED).dropDuplicates(KEYS[table]))
        store.replace_partitions("rejected_lines", marked.where(F.col("status") == incremental.REJECTED))
    store.record_step(load_id, "loaded")
    store.spark.sql(f"DROP TABLE {done['classified']}")


def inserted_with_path(store: Store, name: str, table: str) -> DataFrame:
    """The rows that a stream of files has added to a table, with the path of the file that each came from."""
    added = store.table(table, with_load=True).where(_of_stream(name))
    files = key_files(store, name, table).select(*KEYS[table], F.col("feed_file").alias("path"))
    return added.join(files, list(KEYS[table])).select("path", *STORED[table].names)


def rejected_lines(store: Store, name: str, table: str) -> DataFrame:
    """Lines that a stream of files could not store: feed_file, line_no, reason and the line's fields as JSON text."""
    lines = store.spark.table(store.qualified("rejected_lines")).where((F.col("table_name") == table) & _of_stream(name))
    if len(KEYS[table]) > 1:
        lines = lines.withColumnRenamed("key_date", KEYS[table][1])
    holders = key_files(store, name, table).select(*KEYS[table], F.col("load_order").alias("held_by"))
    rejected = lines.join(holders, list(KEYS[table]), "left").where("held_by is null or held_by >= load_order")
    return rejected.select("feed_file", "line_no", "reason", "line")


def file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """CSV files as they appear in a folder, as a stream of path and content."""
    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def start_file_ingest(
    store: Store, files: DataFrame, feed: Feed, checkpoint_dir: str, name: str, available_now: bool = True
) -> StreamingQuery:
    """Load a stream of files into the store. A stream keeps its `name` and checkpoint folder over restarts."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        load_files(store, name, f"{name}_b{batch_id:08d}", batch, feed)

    writer = files.writeStream.queryName(name).foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start()


# -- jobs from a tables folder ------------------------------------------------------------


def _arrivals(spark: SparkSession, tables_dir: str, table: str, schema: str) -> DataFrame:
    """A table of CSV files, as a stream. A plain path would have to be a folder, so it is given as a pattern."""
    return spark.readStream.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{table}.parque[t]")


def _ingested(spark: SparkSession, tables_dir: str, name: str, stored: Sequence[str], files: DataFrame, feed: Feed) -> Store:
    store = Store.create_in_work_folder(spark, name).seed(tables_dir, stored)
    start_file_ingest(store, files, feed, f"{store.location}/checkpoint", name).awaitTermination()
    return store


def stream_weekly_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that the published weekly files add to `weekly`, arriving as a stream, each with its file's path."""
    files = _arrivals(spark, tables_dir, "weekly_feed_csv", "path string, content string")
    store = _ingested(spark, tables_dir, "weekly_files", ("weekly", "geo"), files, WEEKLY_FILES)
    return inserted_with_path(store, "weekly_files", "weekly")


def stream_quality_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities that the published snapshot files add to `hospital`, arriving as a stream."""
    files = _arrivals(spark, tables_dir, "quality_feed_csv", "path string, snapshot_date date, content string")
    store = _ingested(spark, tables_dir, "quality_files", ("hospital", "quality"), files, QUALITY_FILES)
    return inserted_with_path(store, "quality_files", "hospital").drop("path")
