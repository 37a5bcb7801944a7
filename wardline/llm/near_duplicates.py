"""Exact Jaccard join of documents on word shingles, with signature trees.

Identical sets are merged first. MinHash band keys then gather sets that may
be similar into families, and inside each family signature trees find every
pair that reaches the similarity on the exact sets. Two sets at Jaccard 0.75
miss all 80 bands with a chance of about 4e-10; everything after the bands is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.components import connected_components
from wardline.llm.key_filter import may_hold
from wardline.llm.signature_tree import spanning_links
from wardline.llm.tables import write_once

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS = 80
ROWS_PER_BAND = 5
# A family is compared in parts of about this many sets and shingles, so that
# two parts fit in one task's memory whatever the family's size.
PART_SETS = 2_000
PART_SHINGLES = 1_000_000

_SLOTS = BANDS * ROWS_PER_BAND
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles; A-Z counts as a-z.

    A text with fewer words than a shingle has one hash, of all its words. An
    empty or missing text has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    width = min(SHINGLE_WORDS, len(words))
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.get(w) or known.setdefault(w, xxhash.xxh3_64_intdigest(w)) for w in words), np.uint64, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = (total ^ ids[k : k + count]) * _STEP
        total ^= total >> np.uint64(29)
    return np.unique(total)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """Min-hashes of a set that is not empty; two sets agree in each with the chance of their Jaccard similarity.

    In every round each shingle falls into one slot with one value. A slot
    keeps the lowest value of the first round that reaches it, so about
    slots * log(slots) throws fill them all, instead of one hash per shingle and slot.
    """
    throws = _SLOTS * 11
    while True:
        rounds = np.arange(1, -(-throws // len(shingles)) + 1, dtype=np.uint64)[:, None]
        mixed = (shingles ^ (rounds * np.uint64(0xD6E8FEB86659FD93))) * _STEP
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(29)
        slot = ((mixed >> np.uint64(32)) * np.uint64(_SLOTS)) >> np.uint64(32)
        # Ordered by slot, then round, then value.
        falls = np.sort((slot << np.uint64(54) | rounds << np.uint64(40) | (mixed & np.uint64(2**40 - 1))).ravel())
        slots = falls >> np.uint64(54)
        first = np.flatnonzero(np.concatenate(([True], slots[1:] != slots[:-1])))
        if len(first) == _SLOTS:
            return falls[first]
        throws *= 2


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of min-hashes of a set that is not empty."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in min_hashes(shingles).reshape(BANDS, ROWS_PER_BAND).T:
        keys = (keys ^ row) * _STEP
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def set_id(shingles: np.ndarray) -> int | None:
    """A signed 64-bit id of the whole set, or None for an empty one."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64)) if len(shingles) else None


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_id(s) for s in sets], pa.int64()),
                pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ],
            ["doc_id", "text_key", "n_shingles", "set_id", "keys"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t).tobytes() for t in batch.column("text").cast(pa.binary()).to_pylist()]
        kept = [batch.column(n) for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(sets, pa.binary())], [*(n for n in batch.schema.names if n != "text"), "shingles"]
        )


def _links(rows: pa.Table) -> pa.Table:
    """Links between the sets of one task: within part 0, or between parts 0 and 1."""
    ids = np.array(rows.column("set_id"))
    sides = np.array(rows.column("side"))
    sets = [np.frombuffer(b, np.uint64) for b in rows.column("shingles").to_pylist()]
    left, right = (np.flatnonzero(sides == k) for k in (0, 1))
    found = spanning_links([sets[i] for i in left], [sets[i] for i in right] if len(right) else None, MIN_PERCENT)
    other = right if len(right) else left
    return pa.table(
        {
            "a": pa.array([int(ids[left[i]]) for i, _ in found], pa.int64()),
            "b": pa.array([int(ids[other[j]]) for _, j in found], pa.int64()),
        }
    )


def _families(distinct: DataFrame) -> DataFrame:
    """(set_id, family) of the sets that share a band key with another set."""
    keyed = distinct.select("set_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("high")).where("a < high")
    # Shared keys grow with the input, so they are never broadcast.
    edges = keyed.join(shared.select("key", "a").hint("merge"), "key").where("a != set_id").select("a", F.col("set_id").alias("b"))
    return connected_components(write_once(edges.distinct(), "band-links")).select(
        F.col("node").alias("set_id"), F.col("component").alias("family")
    )


def _comparisons(members: DataFrame) -> DataFrame:
    """Each set once for every comparison it takes part in: columns task, side, set_id and its text's keys.

    A small family is one part. A large one is cut by set size, in steps of
    the similarity, then by a hash. Only parts of the same or neighbouring
    steps can hold similar sets, so only those meet.
    """
    totals = members.groupBy("family").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles"))
    large = f"sets > {PART_SETS} or shingles > {PART_SHINGLES}"
    step = F.floor(F.log("n_shingles") / F.log(F.lit(100 / MIN_PERCENT)) + 1e-9).cast("int")
    sized = members.join(totals, "family").withColumn("step", F.when(F.expr(large), step).otherwise(0))
    steps = sized.groupBy("family", "step").agg(
        F.ceil(F.greatest(F.count("*") / PART_SETS, F.sum("n_shingles") / PART_SHINGLES)).cast("int").alias("parts")
    )
    own = sized.drop("sets", "shingles").join(steps, ["family", "step"])
    own = own.withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
    parts = steps.select("family", "step", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    other = parts.select("family", F.col("step").alias("step2"), F.col("part").alias("part2"))
    pairs = parts.join(other, "family").where("step2 = step + 1 or (step2 = step and part2 >= part)")
    pairs = pairs.withColumn("task", F.struct("family", "step", "part", "step2", "part2"))
    ends = F.array(
        F.struct(F.col("step").alias("step"), F.col("part").alias("part"), F.lit(0).alias("side")),
        F.struct(F.col("step2").alias("step"), F.col("part2").alias("part"), F.lit(1).alias("side")),
    )
    alone = F.expr("step = step2 and part = part2")
    sides = pairs.select("family", "task", F.explode(F.when(alone, F.slice(ends, 1, 1)).otherwise(ends)).alias("end"))
    sides = sides.select("family", "task", "end.*")
    return own.join(sides, ["family", "step", "part"]).select("task", "side", "set_id", "doc_id", "text_key")


def jaccard_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least 0.75.

    Takes doc_id (long) and text; other columns are ignored. Returns one row
    per input row: doc_id, n_shingles, component_id (smallest doc_id of the
    group), set_id and group_id (null without words), text_key. Rows without
    words, or with null text, are groups of their own. Repeated rows are exact
    copies and so share a group; an empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    schema = "doc_id long, text_key long, n_shingles long, set_id long, keys array<long>"
    sketches = write_once(rows.mapInArrow(_sketches, schema), "sketches")
    distinct = write_once(sketches.where("set_id is not null").dropDuplicates(["set_id"]), "distinct-sets")
    members = write_once(distinct.drop("keys").join(_families(distinct), "set_id"), "families")

    # One text stands for each set, so hashes are made again only for members of families.
    chosen = members.select("set_id", F.col("doc_id").alias("chosen_id"), F.col("text_key").alias("chosen_key"))
    same_row = F.expr("doc_id <=> chosen_id and text_key = chosen_key")
    wanted = may_hold(chosen.select(F.xxhash64("chosen_id", "chosen_key")))
    texts = rows.where(wanted(F.xxhash64("doc_id", "text_key"))).join(chosen, same_row).select("set_id", "text").dropDuplicates(["set_id"])
    sets = texts.mapInArrow(_sets, "set_id long, shingles binary")
    compared = _comparisons(members).select("task", "side", "set_id").join(sets, "set_id")
    links = compared.groupBy("task").applyInArrow(_links, "a long, b long")
    groups = connected_components(write_once(links, "links"))

    grouped = sketches.drop("keys").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = grouped.withColumn("group_id", F.coalesce("component", "set_id")).drop("component")
    smallest = grouped.where("group_id is not null").groupBy("group_id").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "set_id", "group_id", "text_key"
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without near duplicates, all columns unchanged.

    Of each group the row with the smallest doc_id stays (null ids last, then
    by a hash of the text). Rows without words stay.
    """
    groups = write_once(jaccard_groups(docs).where("group_id is not null").select("doc_id", "text_key", "group_id"), "groups")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = groups.groupBy("group_id").agg(F.min(order).alias("first"), F.count("*").alias("size"))
    kept = first.select(F.col("first.doc_id").alias("_kept_id"), F.col("first.text_key").alias("_kept_key"))
    # Rows that are alone in their group stay without being moved.
    several = groups.join(first.where("size > 1"), "group_id", "left_semi").select(F.xxhash64("doc_id", "text_key"))
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    with_words = F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    keyed = keyed.withColumn("_in_question", with_words & may_hold(several)(F.xxhash64(F.col("doc_id").cast("long"), "_text_key")))
    same_row = F.expr("doc_id <=> _kept_id and _text_key = _kept_key")
    unique = keyed.where("_in_question").join(kept, same_row, "left_semi").dropDuplicates(["doc_id", "_text_key"])
    return unique.union(keyed.where("not _in_question")).drop("_text_key", "_in_question")
