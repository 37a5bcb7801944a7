"""A prefix trie of conversations, built by peeling turns off their ends.

Two conversations share a node for as long as their turns are equal. Training
or serving them together can reuse the tokens of shared nodes.

The trie is found from its deepest nodes upwards. Each conversation starts as
its whole sequence. In every round equal sequences are merged, with the
conversations that end there. A node that all its conversations have reached
is finished: its last turns are stripped, down to the next prefix that others
share, and it joins the others there. So one pass discovers all nodes and sums
up what lies below them, and long stretches that nothing branches off cost one
round, whatever their length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.tables import write_once

NO_ENDS = hashlib.sha256().hexdigest()
_WORD = r"[^\x20\x09-\x0D]+"
# Conversation ids joined to one text before they are hashed: at most 2 to this power.
_ID_BITS = 12


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth: a 128-bit key of the turns so far (a, b), and their words.

    The key combines hashes of every turn with its place. Only these numbers move, never a text.
    """
    said = (F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    marked = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(F.lit(1), *said).alias("a"),
        F.xxhash64(F.lit(2), *said).alias("b"),
        F.regexp_count(said[1], F.lit(_WORD)).cast("long").alias("words"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = marked.withColumn("depth", F.row_number().over(in_order))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(
        "conv_id",
        "depth",
        F.bit_xor(F.xxhash64("a", "b", "depth")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("depth", "b", "a")).over(so_far).alias("b"),
        F.sum("words").over(so_far).alias("words"),
    )


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation with its prefixes as an array: a, b, words, how many conversations share
    each one, and the depth of the next shorter prefix that more of them share."""
    prefixes = write_once(_prefixes(turns), "prefixes")
    shared = prefixes.groupBy("a", "b").agg(F.count("*").alias("sharing")).where("sharing > 1")
    counted = prefixes.join(write_once(shared, "shared-prefixes"), ["a", "b"], "left").fillna(1, ["sharing"])
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    fewer = F.lag("sharing").over(by_depth) > F.col("sharing")
    step = counted.withColumn("forks", F.when(fewer, F.col("depth") - 1))
    above = F.coalesce(F.last("forks", ignorenulls=True).over(by_depth), F.lit(0))
    paths = step.withColumn("above", above).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("depth", "a", "b", "words", "sharing", "above"))).alias("path")
    )
    everyone = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    path = F.coalesce("path", F.array().cast(paths.schema["path"].dataType))
    return write_once(everyone.join(paths, "conv_id", "left").select("conv_id", path.alias("path")), "paths")


def _peel(waiting: DataFrame, n_conversations: int) -> DataFrame:
    """One round: rows at the same prefix become one. It is finished once all that share the prefix are in it."""
    merged = waiting.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved").alias("saved"),
        F.first("path").alias("path"),
    )
    own = F.when(F.col("depth") > 0, F.get("path", F.col("depth") - 1))
    return merged.withColumns(
        {"finished": F.col("n_convs") == F.coalesce(own["sharing"], F.lit(n_conversations)), "above": own["above"]}
    )


def _words_to(depth) -> F.Column:
    """Words of the first `depth` turns of the row's path."""
    return F.coalesce(F.get("path", depth - 1)["words"], F.lit(0))


def _stripped(finished: DataFrame) -> DataFrame:
    """Finished nodes moved up to the next prefix that more conversations share."""
    up = F.get("path", F.col("above") - 1)
    saved = F.col("saved") + (F.col("n_convs") - 1) * (_words_to(F.col("depth")) - _words_to(F.col("above")))
    return finished.where("depth > 0").select(
        F.col("above").alias("depth"),
        F.coalesce(up["a"], F.lit(0)).alias("a"),
        F.coalesce(up["b"], F.lit(0)).alias("b"),
        "conv_id",
        "n_convs",
        F.lit(1).cast("long").alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        saved.alias("saved"),
        "path",
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ids of each node; the rows arrive sorted by node, then id."""
    node, digest = None, None
    for batch in batches:
        found = []
        for a, b, ids in zip(*(batch.column(k).to_pylist() for k in ("a", "b", "ids"))):
            if node == (a, b):
                digest.update(b"," + ids.encode())
                continue
            if node:
                found.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield _digest_rows(found)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(found: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], kind) for k, kind in enumerate(kinds.values())], list(kinds))


def _ends(paths: DataFrame) -> DataFrame:
    """Per node at which conversations end: a digest of their ids, ascending and comma-joined.

    Ids are joined in blocks of bounded size; a node's blocks are hashed as they stream by.
    """
    last = F.get("path", F.size("path") - 1)
    ended = paths.select(F.coalesce(last["a"], F.lit(0)).alias("a"), F.coalesce(last["b"], F.lit(0)).alias("b"), "conv_id")
    blocks = ended.groupBy("a", "b", F.shiftright("conv_id", _ID_BITS).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    return blocks.repartition("a", "b").sortWithinPartitions("a", "b", "block").mapInArrow(_digests, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of conversations, the textless root included.

    `turns` has conv_id (integer), turn, role and text; other columns are
    ignored. Turns are ordered by `turn`, null first, ties by a hash of role
    and text; repeated rows are turns of their own. A null role or text is
    empty. Rows without conv_id are left out. `conversations` may name further
    conv_ids, which then have no turns and end at the root. Without any
    conversation there are no rows. Only numbers of 40 bytes a turn are held
    per conversation, so its length hardly matters.

    Returns conv_id (the smallest member), depth, parent_conv_id (null for the
    root), n_convs (members), n_children, n_leaves, saved_tokens (words that
    members need not repeat, summed over the subtree) and ends_sha256 (digest
    of the members that end here).
    """
    paths = _paths(turns, turns if conversations is None else conversations)
    n_conversations, first = paths.agg(F.count("*"), F.min("conv_id")).first()
    last = F.get("path", F.size("path") - 1)
    none = F.lit(0).cast("long")
    waiting = paths.select(
        F.size("path").alias("depth"),
        F.coalesce(last["a"], none).alias("a"),
        F.coalesce(last["b"], none).alias("b"),
        "conv_id",
        F.lit(1).cast("long").alias("n_convs"),
        none.alias("n_children"),
        none.alias("n_leaves"),
        none.alias("saved"),
        "path",
    )
    done = None
    while done is None or not waiting.isEmpty():
        merged = write_once(_peel(waiting, n_conversations), "peeled")
        finished = merged.where("finished")
        done = finished if done is None else done.unionByName(finished)
        waiting = merged.where("not finished").drop("finished", "above").unionByName(_stripped(finished))

    # A finished row stands for all nodes from its own depth up to the one below the next fork.
    depth, top = F.col("node_depth"), F.coalesce(F.col("above") + 1, F.lit(0))
    nodes = done.withColumn("node_depth", F.explode(F.sequence(F.col("depth"), top, F.lit(-1))))
    deepest = depth == F.col("depth")
    fork = F.when((depth == top) & (depth > 1), F.get("path", depth - 2))
    nodes = nodes.select(
        "conv_id",
        depth.alias("depth"),
        F.when(depth == 1, F.lit(first)).when(depth > top, F.col("conv_id")).alias("known_parent"),
        fork["a"].alias("parent_a"),
        fork["b"].alias("parent_b"),
        F.when(deepest, F.col("a")).alias("a"),
        F.when(deepest, F.col("b")).alias("b"),
        "n_convs",
        F.when(deepest, F.col("n_children")).otherwise(1).alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved") + (F.col("n_convs") - 1) * (_words_to(F.col("depth")) - _words_to(depth - 1))).alias("saved_tokens"),
    )
    parents = done.where("n_children > 1 or n_convs > 1").select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("fork_id"))
    named = nodes.join(parents, ["parent_a", "parent_b"], "left").join(_ends(paths), ["a", "b"], "left")
    return named.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        F.coalesce("known_parent", "fork_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
