"""Ingest feed files as they arrive, with the batch load's rules, restartably.

A file stream over a landing folder feeds `foreachBatch`, which runs the
journaled batch load (`wardline.plans.loading`) on each micro-batch. The
load id is derived from the stream's name and the micro-batch id, so when a
micro-batch is replayed after a failure (Structured Streaming replays the
last uncommitted batch from its checkpoint) the journal skips every step
that already finished: rows are neither lost nor appended twice. Files are
taken oldest first, at most `max_files_per_trigger` per micro-batch; within
a micro-batch the load still applies files one after another in feed-date
order, so the batch size changes cost, not results.

`start_weekly_totals` chains a second streaming query: a stateful
aggregation over the log of inserted weekly rows, whose running per-week
totals live in the checkpointed state store and are published after every
micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.functions.measures import sum0
from wardline.plans.loading import load_quality, load_weekly
from wardline.schemas import ADULT_BEDS, COVID_BEDS, OCCUPIED_BEDS, QUALITY_FEED, WEEKLY, WEEKLY_FEED
from wardline.sources.store import LOAD_ID, Store


def _batch_load_id(name: str, batch_id: int) -> str:
    return f"{name}_b{batch_id:08d}"


def _is_written(spark: SparkSession, folder: str) -> bool:
    try:
        spark.read.parquet(folder)
    except AnalysisException:
        return False
    return True


def _start(
    spark: SparkSession,
    landing_dir: str,
    schema,
    checkpoint_dir: str,
    name: str,
    load: Callable[[DataFrame, str], None],
    max_files_per_trigger: int | None,
    available_now: bool,
) -> StreamingQuery:
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(landing_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        load(batch, _batch_load_id(name, batch_id))

    writer = files.writeStream.queryName(name).foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_weekly_ingest(
    store: Store,
    landing_dir: str,
    checkpoint_dir: str,
    name: str = "weekly_ingest",
    inserted_log: str | None = None,
    max_files_per_trigger: int | None = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream weekly feed files from `landing_dir` into the store's `weekly` and `geo`.

    With `inserted_log`, each micro-batch's inserted weekly rows are also
    appended there (as a journaled step of the same load), for downstream
    streaming consumers such as `start_weekly_totals`.
    """

    def load(batch: DataFrame, load_id: str) -> None:
        load_weekly(store, batch, load_id)
        if inserted_log and "log_inserted" not in store.journal_steps(load_id):
            # One folder per micro-batch: a replay finds it and does not log the rows again.
            folder = f"{inserted_log}/{load_id}"
            if not _is_written(store.spark, folder):
                inserted_rows(store, "weekly", [load_id]).write.parquet(folder)
            store.record_step(load_id, "log_inserted")

    return _start(store.spark, landing_dir, WEEKLY_FEED, checkpoint_dir, name, load, max_files_per_trigger, available_now)


def start_quality_ingest(
    store: Store,
    landing_dir: str,
    checkpoint_dir: str,
    name: str = "quality_ingest",
    max_files_per_trigger: int | None = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream quality snapshot files from `landing_dir` into the store's `hospital` and `quality`."""

    def load(batch: DataFrame, load_id: str) -> None:
        load_quality(store, batch, load_id)

    return _start(store.spark, landing_dir, QUALITY_FEED, checkpoint_dir, name, load, max_files_per_trigger, available_now)


def stream_load_ids(store: Store, name: str) -> list[str]:
    """Ids of the loads a stream has classified (one per micro-batch)."""
    journal = store.spark.table(store.qualified("load_journal"))
    rows = journal.where(F.col("load_id").startswith(f"{name}_b") & (F.col("step") == "classified")).select("load_id").collect()
    return sorted(r.load_id for r in rows)


def inserted_rows(store: Store, table: str, load_ids: list[str]) -> DataFrame:
    """Rows that the given loads inserted into one table."""
    return store.table(table, with_load=True).where(F.col(LOAD_ID).isin(load_ids)).drop(LOAD_ID)


def start_weekly_totals(
    store: Store, inserted_log: str, checkpoint_dir: str, name: str = "weekly_totals", available_now: bool = True
) -> StreamingQuery:
    """Running per-week totals of inserted weekly rows, kept in checkpointed streaming state.

    After every micro-batch the complete current totals are written to the
    store table `name`, as the partition of that batch id; replaying a batch
    replaces its own partition, so the table never double counts.
    """
    rows = store.spark.readStream.schema(WEEKLY).option("recursiveFileLookup", True).parquet(inserted_log)
    totals = rows.groupBy("collection_week").agg(
        F.count(F.lit(1)).alias("n_records"),
        sum0(ADULT_BEDS).alias("total_beds"),
        sum0(OCCUPIED_BEDS).alias("beds_used"),
        sum0(COVID_BEDS).alias("covid_beds_used"),
    )
    table = store.qualified(name)

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshot = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if store.exists(name):
            store.replace_partitions(name, snapshot)
        else:
            snapshot.write.format("parquet").partitionBy("batch_id").saveAsTable(table)

    writer = (
        totals.writeStream.queryName(name)
        .outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_weekly_totals(store: Store, name: str = "weekly_totals") -> DataFrame:
    """The latest complete totals written by `start_weekly_totals`."""
    published = store.spark.table(store.qualified(name))
    latest = published.agg(F.max("batch_id").alias("batch_id"))
    return published.join(latest, "batch_id").select(
        "collection_week", "n_records", "total_beds", "beds_used", "covid_beds_used"
    )
