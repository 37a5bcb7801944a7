"""Personal data in text: known formats first, then identifiers found through the contexts of those.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
format. The words before them form patterns. Patterns and the values seen after
them make a graph whose scores are refined in rounds: a pattern is trusted as
far as the values after it are, and a value as far as its patterns are on
average, so that a plain number that stands everywhere earns no trust. What
follows a trusted pattern is an identifier, whatever its format. All of it runs
as built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import write_once

# Java regular expressions. Possessive quantifiers and look-behinds change no
# match; they keep the search linear on long runs of one kind of character.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CONTEXT_KIND = "context"
# A blank-separated word with a digit or an @: what an identifier may look like.
_TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
ROUNDS = 3
# A pattern counts as trusted from this score and this many distinct values on.
MIN_SCORE = 0.8
MIN_VALUES = 8
# The least share of a trusted pattern's distinct values that must be of a known format.
MIN_KNOWN = 0.5
# Added to a pattern's number of values, so that few values give little trust.
SMOOTHING = 1.0

_PLACES = "array<struct<start: int, end: int, value: string, context: string>>"
_ENTRIES = "array<struct<start: int, end: int, value: string, context: string, known: boolean>>"


# Items whose results a fold gathers before it sets them aside.
_BLOCK = 128


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often it appears."""
    return F.transform(F.array(value), use)[0]


def _fold(items: Column, start: Column, add: Callable[[Column, Column], Column], kind: str) -> Column:
    """Run `add` over the items; return the last state, with all that was added to its array `out` (of type `kind`).

    Every addition copies the array. It is therefore emptied after each block
    of items, which keeps the time in line with their number.
    """
    none = F.array().cast(kind)

    def add_block(state: Column, block: Column) -> Column:
        return _let(
            F.aggregate(block, state["last"], add),
            lambda s: F.struct(s.withField("out", none).alias("last"), F.concat(state["done"], F.array(s["out"])).alias("done")),
        )

    def blocks(all_items: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(_BLOCK))
        return F.transform(firsts, lambda first: F.slice(all_items, first, F.lit(_BLOCK)))

    begin = F.struct(start.withField("out", none).alias("last"), F.array().cast(f"array<{kind}>").alias("done"))
    return F.aggregate(_let(items, blocks), begin, add_block, lambda s: s["last"].withField("out", F.flatten(s["done"])))


def _last_words(before: Column) -> Column:
    """The last two words, lower-cased and a blank apart; one or none if there are no more."""
    return F.lower(F.substring_index(F.trim(F.regexp_replace(before, r"\s+", " ")), " ", -2))


def _places(text: Column, regex: str, with_context: bool = False) -> Column:
    """All matches, left to right, with code-point offsets (end exclusive) and, on request, the words between each and the last one."""
    found = F.regexp_extract_all(text, F.lit(regex), F.lit(0))
    parts = F.arrays_zip(F.split(text, regex, -1).alias("gap"), found.alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        context = _last_words(part["gap"]) if with_context else F.lit("")
        place = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"), context.alias("context"))
        return F.when(part["value"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["out"], F.array(place)).alias("out"))
        )

    none = F.array().cast(_PLACES)
    # The text is cut at the matches only where there are any.
    return F.when(text.rlike(regex), _fold(parts, F.struct(F.lit(0).alias("at")), add, _PLACES)["out"]).otherwise(none)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _entries(tokens: Column, matches: Column) -> Column:
    """Tokens and matches in one order without overlaps: the outermost matches, and the tokens that no match touches.

    Every match starts in a token and has its context. One pass over both, in
    order of their starts, so that the time grows with their number.
    """

    def event(place: Column, is_match: int) -> Column:
        context = place["context"].alias("context")
        return F.struct(place["start"].alias("start"), F.lit(is_match).alias("is_match"), (-place["end"]).alias("before"), place["value"].alias("value"), context)

    # Of matches with the same start, the longest comes first.
    events = F.array_sort(F.concat(F.transform(tokens, lambda t: event(t, 0)), F.transform(matches, lambda m: event(m, 1))))
    none = F.array().cast(_ENTRIES)

    def add(state: Column, e: Column) -> Column:
        end = -e["before"]
        is_match = e["is_match"] == 1
        free = F.when(is_match, state["free"]).otherwise(state["reach"] <= e["start"])
        context = F.when(is_match, state["context"]).otherwise(e["context"])
        entry = F.array(F.struct(e["start"].alias("start"), end.alias("end"), e["value"].alias("value"), context.alias("context"), is_match.alias("known")))
        # A token waits until the next one shows that no match started in it.
        done = F.when(is_match, F.when(free & (end > state["reach"]), entry).otherwise(none)).otherwise(state["waiting"])
        return F.struct(
            F.when(is_match, F.greatest(state["reach"], end)).otherwise(state["reach"]).alias("reach"),
            free.alias("free"),
            context.alias("context"),
            F.when(~is_match & free, entry).otherwise(none).alias("waiting"),
            F.concat(state["out"], done).alias("out"),
        )

    start = F.struct(F.lit(0).alias("reach"), F.lit(True).alias("free"), F.lit("").alias("context"), none.alias("waiting"))
    return _let(_fold(events, start, add, _ENTRIES), lambda state: F.concat(state["out"], state["waiting"]))


def known_formats(docs: DataFrame) -> DataFrame:
    """The matches of each format, and everything that could be an identifier with its context.

    Returns doc_id, text_key, one array of spans (start, end) per format, and
    tokens: start, end, value, context, and known. A token is a whole match of
    a known format, blanks included, or else a word that no match touches.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    raw = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), *(_places(text, r).alias(k) for k, r in FORMATS.items()), _places(text, _TOKEN, True).alias("tokens")
    )

    def valid(kind: str) -> Column:
        return F.filter(kind, lambda p: _valid(kind, p["value"]))

    found = raw.select("doc_id", "text_key", *(valid(k).alias(k) for k in FORMATS), "tokens")
    tokens = F.filter(_entries(F.col("tokens"), F.concat(*FORMATS)), lambda t: t["context"] != "")
    spans = (F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(k) for k in FORMATS)
    return found.withColumn("tokens", tokens).select("doc_id", "text_key", *spans, "tokens")


def trusted_contexts(seen: DataFrame) -> DataFrame:
    """Contexts after which identifiers stand, from rows of (context, value, known).

    Returns context and score. Every round takes the mean score of a
    context's values, then gives each value that is not of a known format the
    mean score of its contexts.
    """
    graph = write_once(seen.groupBy("context", "value").agg(F.max("known").alias("known")), "context-graph")
    scored = graph.withColumn("trust", F.col("known").cast("double"))
    contexts = None
    for _ in range(ROUNDS):
        sums = scored.groupBy("context").agg(F.sum("trust").alias("trust"), F.count("*").alias("n_values"), F.count_if("known").alias("n_known"))
        contexts = write_once(sums.withColumn("score", F.expr(f"trust / (n_values + {SMOOTHING})")), "context-scores")
        unknown = graph.where("not known").join(contexts.where("score > 0").select("context", "score"), "context", "left")
        values = unknown.groupBy("value").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("trust")).where("trust > 0")
        scored = graph.join(values, "value", "left").withColumn(
            "trust", F.when(F.col("known"), 1.0).otherwise(F.coalesce("trust", F.lit(0.0)))
        )
    enough = (F.col("n_values") >= MIN_VALUES) & (F.col("n_known") >= MIN_KNOWN * F.col("n_values"))
    return contexts.where((F.col("score") >= MIN_SCORE) & enough).select("context", "score")


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document.

    Takes doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id, text_key, one array of spans (start, end: code points,
    end exclusive) per known format, and `context` with the spans found
    through contexts alone. A null text counts as empty and has no spans.
    Repeated rows get the same spans; an empty table gives no rows.
    """
    found = write_once(known_formats(docs), "personal-data")
    seen = found.select("doc_id", "text_key", F.explode("tokens").alias("token")).select("doc_id", "text_key", "token.*")
    trusted = trusted_contexts(seen)
    new = seen.where("not known").join(trusted, "context").select("doc_id", "text_key", F.struct("start", "end").alias("span")).distinct()
    new = new.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list("span")).alias(CONTEXT_KIND))
    new = new.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), CONTEXT_KIND)
    joined = found.drop("tokens").join(new, F.expr("doc_id <=> _id and text_key = _key"), "left").drop("_id", "_key")
    return joined.withColumn(CONTEXT_KIND, F.coalesce(CONTEXT_KIND, F.array().cast("array<struct<start: int, end: int>>")))


def _named(kinds: list[str]) -> Column:
    """The spans of several kinds in one array, each with its kind."""

    def of(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    return F.concat(*map(of, kinds))


def span_text(kinds: list[str]) -> Column:
    """Spans of the given kinds as kind:start:end, comma-joined in that order."""
    return F.concat_ws(",", F.transform(_named(kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by [kind], all other columns unchanged.

    Where spans overlap, the first one names the replaced stretch. Rows stay.
    """
    kinds = [*FORMATS, CONTEXT_KIND]
    spans = personal_data(docs).where(F.size(F.concat(*kinds)) > 0).dropDuplicates(["doc_id", "text_key"])
    spans = spans.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.array_sort(_named(kinds)).alias("_spans"))
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    joined = keyed.join(spans, F.expr("doc_id <=> _id and _text_key = _key"), "left")

    def add(state: Column, span: Column) -> Column:
        gap = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        mark = F.concat(F.lit("["), span["kind"], F.lit("]"))
        return F.when(span["start"] < state["at"], F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["parts"].alias("parts"))).otherwise(
            F.struct(span["end"].alias("at"), F.concat(state["parts"], F.array(gap, mark)).alias("parts"))
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(
        "_spans", start, add, lambda state: F.concat(F.array_join(state["parts"], ""), F.substring("text", state["at"] + 1, F.length("text")))
    )
    names = [F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked).alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return joined.select(*names)
