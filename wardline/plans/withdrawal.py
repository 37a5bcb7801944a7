"""Taking wrongly published weekly files back out of a store.

The load lets the first file with a hospital and week win, so a withdrawn file
may have kept later ones out. For each key two files are therefore looked up,
the one that inserted it and the first one left. Only keys where they differ
change, and only weeks with such keys are written.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import incremental
from wardline.plans import loading
from wardline.schemas import GEO, STORED, WEEKLY
from wardline.sources.store import LOAD_ID, Store
from wardline.sources.tables import TableSet

# Journal step that names a file no longer part of its load.
_WITHDREW = "withdrew "


def _moved_keys(able: DataFrame, keys: Sequence[str], files: Collection[str], others: DataFrame) -> DataFrame:
    """Keys that the load no longer takes from the same file once `files` are left out.

    `able` names the files that could insert each key; keys among the rows that
    `others` stored are none of the load's. Returns the load orders of the file
    that inserted the key (`old`) and of the one that takes its place (`new`).
    """
    left = F.when(~F.col("feed_file").isin(list(files)), F.col("load_order"))
    moved = able.groupBy(*keys).agg(F.min("load_order").alias("old"), F.min(left).alias("new")).where("not old <=> new")
    return moved.join(others.select(*keys), list(keys), "left_anti")


def _moved_lines(lines: DataFrame, moved: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The lines of moved keys in their old and new files, with `change`: removed or added."""
    change = F.when(F.col("load_order") == F.col("old"), "removed").when(F.col("load_order") == F.col("new"), "added")
    return lines.join(moved, list(keys)).withColumn("change", change).where("change is not null").drop("old", "new")


def _changes(store: Store, lines: DataFrame, load_id: str, files: Collection[str]) -> DataFrame:
    """The weekly and geo rows that leave or enter a load if `files` are left out of its `lines`."""
    others = {t: store.table(t, with_load=True).where(F.col(LOAD_ID) != load_id) for t in ("weekly", "geo")}
    key, place = ["hospital_pk", "collection_week"], ["hospital_pk"]
    valid = lines.where("hospital_pk is not null and collection_week is not null and not bad_measure")
    weekly = _moved_lines(valid, _moved_keys(valid, key, files, others["weekly"]), key)

    located = lines.where("hospital_pk is not null")
    able = incremental.files_with_good_first_lines(located, place, F.col("bad_fips"))
    geo = incremental.first_lines(_moved_lines(located, _moved_keys(able, place, files, others["geo"]), place), place)
    parts = [
        rows.select(F.lit(table).alias("table_name"), "change", "feed_file", *STORED[table].names)
        for table, rows in (("weekly", weekly), ("geo", geo))
    ]
    return parts[0].unionByName(parts[1], allowMissingColumns=True)


def withdraw_weekly_files_in_store(store: Store, weekly_feed: DataFrame, load_id: str, feed_files: Collection[str]) -> DataFrame:
    """Make `weekly` and `geo` what they would be had the load not contained some of its files.

    `weekly_feed` is the feed that was loaded under `load_id`. Rows of other
    loads stay. Returns one row per removed or added row. Files withdrawn
    before, and names of no file, change nothing. May be repeated after a stop.
    """
    spark = store.spark
    gone = {step.removeprefix(_WITHDREW) for step in store.journal_steps(load_id) if step.startswith(_WITHDREW)}
    lines = incremental.weekly_lines(weekly_feed.where(~F.col("feed_file").isin(list(gone)))).drop("raw")
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changes = spark.table(store.stage(_changes(store, lines, load_id, set(feed_files)), "withdrawn"))
    finally:
        lines.unpersist()

    for table, parts in (("weekly", ["collection_week", LOAD_ID]), ("geo", [LOAD_ID])):
        changed = changes.where(F.col("table_name") == table).withColumn(LOAD_ID, F.lit(load_id))
        # One value per calendar date.
        touched = changed.select(*parts).distinct().collect()
        if touched:
            key = ["hospital_pk", *parts]
            stored = store.table(table, with_load=True).where(F.col(LOAD_ID) == load_id)
            if table == "weekly":
                stored = stored.where(F.col("collection_week").isin([row.collection_week for row in touched]))
            kept = stored.join(changed.select(*key), key, "left_anti")
            rows = store.stage(kept.unionByName(changed.where("change = 'added'").select(*kept.columns)), "remaining")
            store.rewrite_partitions(table, touched, spark.table(rows))
            spark.sql(f"DROP TABLE {rows}")
    for name in sorted(set(feed_files) - gone):
        store.record_step(load_id, _WITHDREW + name)
    return changes.select("table_name", "change", "feed_file", *WEEKLY.names, *GEO.names[1:])


def withdraw_weekly_files(
    spark: SparkSession, tables_dir: str, feed_files: Collection[str] = ("2022-10-07-hhs-data.csv", "2022-11-11-hhs-data.csv")
) -> DataFrame:
    """Load all weekly files onto a copy of the stored tables, then take some out again; the rows that this changes."""
    store = Store.create_in_work_folder(spark, "withdrawal").seed(tables_dir, ("weekly", "geo"))
    feed, load_id = TableSet(spark, tables_dir).weekly_feed, loading.new_load_id()
    loading.load_weekly(store, feed, load_id)
    return withdraw_weekly_files_in_store(store, feed, load_id, feed_files)
