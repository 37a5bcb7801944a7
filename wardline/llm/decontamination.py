"""Benchmark passages in documents, through a stored positional index.

Every word of every document is written once as a posting: the word, the word
after it, the document and the position. Passages are then looked up in the
stored lists alone. Of each run of WINDOW_WORDS benchmark words the rarest pair
of neighbouring words is looked up first; its places, less its place in the
passage, are the only offsets at which the other lists are intersected. Words
stand as 64-bit hashes. All of it runs as built-in column functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.tables import write_once

WINDOW_WORDS = 10
_PAIR = ("token", "next")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of a text: runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. Null has none."""
    lowered = F.translate(text, _UPPER, _UPPER.lower())
    parts = F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def document_key() -> Column:
    """Tells documents apart by id and text, so that an id used twice does no harm."""
    return F.xxhash64("doc_id", "text")


def _with_tokens(rows: DataFrame, *kept: Column | str) -> DataFrame:
    """Columns `token`, the hashed words of the text, and `next`, the same from the second word on."""
    tokens = rows.select(*kept, F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("token"))
    return tokens.withColumn("next", F.slice("token", 2, F.size("token")))


def positional_index(docs: DataFrame) -> DataFrame:
    """The stored index of all words of `docs` (doc_id, text).

    Postings are written as the texts are read. Sorting them would hold all
    words of a task's texts in memory, and every search reads the whole index.
    Zstandard finds the repeated hashes that Snappy leaves.
    Columns doc_key, token, next (null after the last word) and position. One
    more row per document has no token; it holds doc_id, and as position the
    number of words.
    """
    tokens = _with_tokens(docs, "doc_id", document_key().alias("doc_key")).withColumn("n_words", F.size("token"))
    missing = F.lit(None).cast("long")
    entries = F.concat(F.array(F.struct(missing.alias("token"), missing.alias("next"))), F.arrays_zip("token", "next"))
    rows = tokens.select("doc_id", "doc_key", "n_words", F.posexplode(entries).alias("at", "entry"))
    first = F.col("at") == 0
    postings = rows.select(
        "doc_key",
        "entry.token",
        "entry.next",
        F.when(first, F.col("n_words")).otherwise(F.col("at") - 1).alias("position"),
        F.when(first, F.col("doc_id")).alias("doc_id"),
    )
    return write_once(postings, "postings", compression="zstd")


def indexed_documents(index: DataFrame) -> DataFrame:
    """doc_key, doc_id and n_words of each distinct document of an index."""
    return index.where("token is null").select("doc_key", "doc_id", F.col("position").cast("long").alias("n_words")).distinct()


def passage_terms(benchmark: DataFrame) -> DataFrame:
    """The words of each distinct passage: item_id, item_key, item_words, place, token and next."""
    items = _with_tokens(benchmark, "item_id").where("size(token) > 0").distinct()
    entry = F.posexplode(F.arrays_zip("token", "next")).alias("place", "entry")
    rows = items.select("item_id", F.xxhash64("item_id", "token").alias("item_key"), F.size("token").alias("item_words"), entry)
    return write_once(rows.select("item_id", "item_key", "item_words", "place", "entry.*"), "passages")


def _lists(index: DataFrame, terms: DataFrame, by: Sequence[str]) -> DataFrame:
    """The postings of all terms that occur in passages, stored for the steps that follow."""
    found = index.select("doc_key", "position", *by).join(terms.select(*by).distinct(), list(by))
    return write_once(found, "passage-postings")


def rarest_terms(terms: DataFrame, lists: DataFrame, by: Sequence[str], width: int) -> DataFrame:
    """For each window of each passage, its term with the shortest list; ties go to the earlier place.

    A window is `width` terms. Returns item_id, item_key, item_words, place,
    the term, and near: all terms (place and term) that share a window with
    it. Neighbouring windows mostly share their rarest term. Windows holding
    a term that occurs nowhere cannot match and are left out.
    """
    counted = terms.join(lists.groupBy(*by).agg(F.count("*").alias("n")), list(by), "left")
    places = Window.partitionBy("item_key").orderBy("place")
    near = F.collect_list(F.struct("place", *by)).over(places.rowsBetween(1 - width, width - 1))
    counted = counted.withColumns({"near": near, "n": F.coalesce("n", F.lit(0))})
    rarest = F.min(F.struct("n", "place", *by, "near")).over(places.rowsBetween(0, width - 1))
    starts = counted.withColumn("rarest", rarest).where(f"place <= greatest(item_words - {WINDOW_WORDS}, 0)")
    return starts.select("item_id", "item_key", "item_words", "rarest.*").where("n > 0").drop("n").distinct()


def phrase_matches(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Exact matches: doc_key, item_id, low and high of each range of document words that holds a whole window."""
    pairs = terms.where("next is not null")
    lists = _lists(index, pairs, _PAIR)
    starts = lists.join(rarest_terms(pairs, lists, _PAIR, WINDOW_WORDS - 1), list(_PAIR))
    shift = (F.col("position") - F.col("place")).alias("shift")
    wanted = starts.select("doc_key", "item_id", "item_key", "item_words", shift, F.explode("near").alias("term"))
    wanted = wanted.select("*", "term.*", (F.col("shift") + F.col("term.place")).alias("position")).drop("term").distinct()
    agreeing = wanted.join(lists, ["doc_key", "position", *_PAIR], "left_semi")

    # Places that follow one another without a gap keep their distance to their row number.
    passage = ["doc_key", "item_id", "item_key", "item_words", "shift"]
    run = F.col("place") - F.row_number().over(Window.partitionBy(*passage).orderBy("place"))
    runs = agreeing.withColumn("run", run).groupBy(*passage, "run").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    runs = runs.where(f"last - first + 2 >= least(item_words, {WINDOW_WORDS})")
    phrases = runs.select("doc_key", "item_id", F.expr("shift + first").alias("low"), F.expr("shift + last + 1").alias("high"))

    single = terms.where("item_words = 1").select("item_id", "token")
    lone = index.select("doc_key", "token", "position").join(single, "token")
    return phrases.union(lone.select("doc_key", "item_id", F.col("position").alias("low"), F.col("position").alias("high")))


def proximity_matches(docs: DataFrame, benchmark: DataFrame, min_words: int = 8) -> DataFrame:
    """Near matches: places where at least `min_words` distinct words of a passage stand close to a rare one of its.

    Order does not matter. Returns doc_id, item_id, position and n_close, the
    number of the passage's words within nine words of both places.
    """
    index, terms = positional_index(docs), passage_terms(benchmark)
    lists = _lists(index, terms, ["token"])
    starts = lists.join(rarest_terms(terms, lists, ["token"], WINDOW_WORDS), "token")
    wanted = starts.select("doc_key", "item_id", F.col("position").alias("at"), F.explode("near.token").alias("token")).distinct()
    close = wanted.join(lists, ["doc_key", "token"]).where(F.abs(F.col("position") - F.col("at")) < WINDOW_WORDS)
    found = close.groupBy("doc_key", "item_id", F.col("at").alias("position")).agg(F.countDistinct("token").cast("int").alias("n_close"))
    named = found.where(F.col("n_close") >= min_words).join(indexed_documents(index), "doc_key")
    return named.select("doc_id", "item_id", "position", "n_close")


def _covered(hits: Column) -> Column:
    """How many words the ranges low..high cover together."""
    start = F.struct(F.lit(0).alias("total"), F.lit(-1).alias("end"))

    def add(state: Column, hit: Column) -> Column:
        new = F.greatest(hit["high"] - F.greatest(hit["low"] - 1, state["end"]), F.lit(0))
        return F.struct((state["total"] + new).alias("total"), F.greatest(state["end"], hit["high"]).alias("end"))

    ranges = F.array_sort(F.transform(hits, lambda h: F.struct(h["low"].alias("low"), h["high"].alias("high"))))
    return F.aggregate(ranges, start, add, lambda state: state["total"].cast("long"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document occurs in the benchmark.

    Takes documents (doc_id, text) and benchmark (item_id, text); other
    columns are ignored. A window is WINDOW_WORDS consecutive words of an
    item, or the whole item if it is shorter; an item without words matches
    nothing. Returns one row per distinct (doc_id, text): doc_id, doc_key,
    n_words, n_hit (words inside any matching window) and items (sorted ids,
    as strings, of the items that match). Null texts have no words.
    """
    index = positional_index(docs)
    matches = phrase_matches(index, passage_terms(benchmark))
    hits = matches.groupBy("doc_key").agg(F.collect_set(F.struct("item_id", "low", "high")).alias("hits"))
    names = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"].cast("string"))))
    found = hits.select("doc_key", _covered(F.col("hits")).alias("n_hit"), names.alias("items"))
    return indexed_documents(index).join(found, "doc_key", "left").select(
        "doc_id",
        "doc_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, all columns unchanged."""
    bad = benchmark_hits(docs, benchmark).where("n_hit > 0").select(F.col("doc_key").alias("_bad_key"))
    # Once stored, the size of the keys is known, so that texts are not moved while the keys are few.
    return docs.join(write_once(bad, "contaminated"), document_key() == F.col("_bad_key"), "left_anti")
