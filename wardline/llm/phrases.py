"""Phrases whose words occur together far more often than apart, found in two passes.

The first pass counts hashes of all phrases. Each hash partition keeps a
Misra-Gries summary: when it holds too many phrases, all counts are lowered by
the same amount and those that reach zero go. The amounts are added up and
never reach the least frequency asked for, so no phrase that frequent is lost.
Summaries of different tasks merge by adding their counts.

The second pass counts the surviving phrases exactly, as texts. It knows them
by a bit field of bounded size. A phrase that only shares a bit with a survivor
is counted too, and dropped afterwards.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.tables import write_once

MAX_WORDS = 4
MIN_COUNT = 30
PER_LANGUAGE = 2_000
UNKNOWN = "und"
# A phrase goes if a longer one that holds it has at least this share of its count.
COVERED_PERCENT = 80
SCORE_UNIT = 2_000_000

# Bytes of text that are split into words together.
TEXT_AT_ONCE = 1 << 20
# Phrases that a task counts before it passes them on, as hashes and as texts.
PHRASES_AT_ONCE = 3 << 20
TEXTS_AT_ONCE = 150_000
# Bytes of text per hash partition; the summary of one takes about as much memory.
TEXT_PER_PARTITION = 8 << 20
# Bits per surviving phrase, and the bit field's largest size: 128 MB.
BITS_PER_PHRASE = 32
MAX_BITS = 1 << 30

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(_BREAKS)] = 2
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * _STEP
    return values ^ (values >> np.uint64(32))


@dataclass
class _Words:
    """The words of some texts: places in the joined bytes, the language's number, and all phrases' hashes."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    language: np.ndarray
    # Per number of words: the hash of the phrase that starts at each word, and whether there is one.
    phrases: list[tuple[np.ndarray, np.ndarray]]


def _split(texts: list[bytes], languages: np.ndarray, salts: np.ndarray) -> _Words:
    """Words of texts. `languages` numbers each text's language and `salts` holds a hash of every language."""
    data = b"\n" + b"\n".join(texts).lower() + b"\n"
    letters = np.frombuffer(data, np.uint8)
    kind = _KIND[letters]
    inside = kind == 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return _Words(data, starts, ends, starts, [])
    breaks = np.cumsum(kind == 2, dtype=np.int32)[starts]
    joined = np.append(breaks[1:] == breaks[:-1], False)
    text_starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    language = languages[np.searchsorted(text_starts, starts, side="right") - 1]

    # A word's hash sums its bytes, each times an odd number for its place.
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    factors = _mixed(np.arange(1, lengths.max() + 1, dtype=np.uint64)) | np.uint64(1)
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    own = _mixed(np.add.reduceat(factors[place] * (letters[inside].astype(np.uint64) + np.uint64(1)), first))
    phrases, key, whole = [], own ^ salts[language], np.ones(len(own), bool)
    for n in range(MAX_WORDS):
        if n:
            key, whole = key[:-1], whole[:-1] & joined[n - 1 :][: len(whole) - 1]
            key = key ^ own[n:]
        key = _mixed(key * _STEP + np.uint64(n))
        phrases.append((key, whole))
    return _Words(data, starts, ends, language, phrases)


def _pieces(text: bytes) -> Iterator[bytes]:
    """A text in parts of bounded size, cut at punctuation or line ends, which no phrase crosses."""
    start = 0
    while len(text) - start > TEXT_AT_ONCE:
        end = max(text.rfind(_BREAKS[k : k + 1], start, start + TEXT_AT_ONCE) for k in range(len(_BREAKS)))
        if end < start:
            found = [at for k in range(len(_BREAKS)) if (at := text.find(_BREAKS[k : k + 1], start)) >= 0]
            if not found:
                break
            end = min(found)
        yield text[start : end + 1]
        start = end + 1
    yield text[start:]


def _word_batches(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[_Words]:
    """Words of all texts (columns text, lang), some texts at a time. Adds new languages to `names`."""
    numbers: dict[str, int] = {}
    texts, languages, held = [], [], 0

    def split() -> _Words:
        salts = np.array([xxhash.xxh3_64_intdigest(n) for n in names], np.uint64)
        return _split(texts, np.array(languages), salts)

    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            number = numbers.setdefault(lang, len(numbers))
            if number == len(names):
                names.append(lang)
            for piece in _pieces(text.as_buffer().to_pybytes()):
                texts.append(piece)
                languages.append(number)
                held += len(piece) + 1
                if held >= TEXT_AT_ONCE:
                    yield split()
                    texts, languages, held = [], [], 0
    if texts:
        yield split()


# -- first pass: summaries of phrase hashes --------------------------------------------


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their summed counts (or numbers of rows)."""
    order = np.argsort(keys) if counts is not None else None
    keys = np.sort(keys) if order is None else keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    if counts is None:
        return keys[first], np.diff(first, append=len(keys))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _count_hashes(bits: int):
    """Phrase counts of a task, as rows per hash partition: partition, keys found once, keys found more often, their counts."""

    def rows(hashes: list[np.ndarray]) -> pa.RecordBatch:
        mixed = np.concatenate(hashes)
        # The upper bits name the partition; 32 of the others tell its phrases apart.
        mixed = (mixed >> np.uint64(64 - bits) << np.uint64(32) if bits else np.uint64(0)) | (mixed & _LOW)
        keys, counts = _summed(mixed)
        bounds = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
        found = []
        for part, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            own, n = (keys[start:end] & _LOW).astype("<u4"), counts[start:end].astype("<u4")
            if len(own):
                found.append((part, own[n == 1].tobytes(), own[n > 1].tobytes(), n[n > 1].tobytes()))
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)], ["part", "once", "often", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for words in _word_batches(batches, []):
            held += [key[whole] for key, whole in words.phrases]
            if sum(map(len, held)) >= PHRASES_AT_ONCE:
                yield rows(held)
                held = []
        if held:
            yield rows(held)

    return count


class Summary:
    """A Misra-Gries summary of keys and counts that never loses a key counted `least` times or more.

    With a capacity above the summed counts divided by `least` it stays within
    its capacity. With less it grows instead of losing keys.
    """

    def __init__(self, capacity: int, least: int = MIN_COUNT):
        self.capacity, self.least = capacity, least
        self.keys, self.counts, self.lowered = np.empty(0, np.uint32), np.empty(0, np.int64), 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, self.counts = _summed(np.concatenate((self.keys, keys)), np.concatenate((self.counts, counts)))
        if len(self.keys) > self.capacity:
            next_count = int(np.partition(self.counts, len(self.counts) - self.capacity - 1)[len(self.counts) - self.capacity - 1])
            by = min(next_count, self.least - 1 - self.lowered)
            self.lowered += by
            self.counts = self.counts - by
            stays = self.counts > 0
            self.keys, self.counts = self.keys[stays], self.counts[stays]

    def merge(self, other: Summary) -> None:
        """Add another summary's counts. Together they may have lowered counts by less than `least`."""
        self.lowered += other.lowered
        self.add(other.keys, other.counts)

    def survivors(self) -> np.ndarray:
        """Keys that may have been counted `least` times."""
        return self.keys[self.counts + self.lowered >= self.least]


def _survivors(capacity: int):
    """Rows of one hash partition after the other become its surviving keys: columns part, keys."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary = None, Summary(capacity)

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([summary.survivors().tobytes()], pa.binary())], ["part", "keys"])

        held: list[tuple[np.ndarray, np.ndarray]] = []

        def settle() -> None:
            if held:
                summary.add(*(np.concatenate(columns) for columns in zip(*held)))
                held.clear()

        for batch in batches:
            for own, once, often, counts in zip(*(batch.column(k) for k in ("part", "once", "often", "counts"))):
                if own.as_py() != part:
                    settle()
                    if part is not None:
                        yield result()
                    part, summary = own.as_py(), Summary(capacity)
                single, several = (np.frombuffer(c.as_buffer(), "<u4") for c in (once, often))
                held.append((single, np.ones(len(single), np.int64)))
                held.append((several, np.frombuffer(counts.as_buffer(), "<u4").astype(np.int64)))
                if sum(len(keys) for keys, _ in held) >= PHRASES_AT_ONCE:
                    settle()
        settle()
        if part is not None:
            yield result()

    return merge


# -- second pass: exact counts of the survivors ------------------------------------------


def _places(keys: np.ndarray, size: int) -> np.ndarray:
    """The bit of each 32-bit key in a partition's field of `size` bits."""
    return (keys.astype(np.uint64) * np.uint64(size)) >> np.uint64(32)


def _bit_field(size: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = []
            for keys in batch.column("keys"):
                marked = np.zeros(size, bool)
                marked[_places(np.frombuffer(keys.as_buffer(), "<u4"), size)] = True
                fields.append(np.packbits(marked).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(fields, pa.binary())], ["part", "field"])

    return fill


def _count_survivors(shared, bits: int, size: int):
    """Counts of the phrases whose bit is set, as one row per hash partition: part, keys, counts.

    A key is the language, a line end and the phrase. Without a phrase it counts all words of the language.
    """

    def rows(found: dict[int, Counter]) -> pa.RecordBatch:
        columns = [
            pa.array(list(found), pa.int32()),
            pa.array([list(own) for own in found.values()], pa.list_(pa.binary())),
            pa.array([list(own.values()) for own in found.values()], pa.list_(pa.int64())),
        ]
        return pa.RecordBatch.from_arrays(columns, ["part", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field, names, found = np.frombuffer(shared.value, np.uint8), [], defaultdict(Counter)
        for words in _word_batches(batches, names):
            prefixes = [name.encode() + b"\n" for name in names]
            for language, n in enumerate(np.bincount(words.language).tolist()):
                found[0][prefixes[language]] += n
            for n, (keys, whole) in enumerate(words.phrases):
                part = (keys >> np.uint64(64 - bits)) if bits else np.zeros(len(keys), np.uint64)
                bit = part * np.uint64(size) + _places(keys & _LOW, size)
                kept = np.flatnonzero(whole & (field[bit >> np.uint64(3)] >> (7 - (bit & np.uint64(7))).astype(np.uint8) & 1).astype(bool))
                order = np.argsort(keys[kept], kind="stable")
                same = keys[kept][order]
                first = np.flatnonzero(np.append(True, same[1:] != same[:-1])) if len(same) else np.empty(0, np.int64)
                at = kept[order[first]]
                spans = (part[at], words.language[at], words.starts[at], words.ends[at + n], np.diff(first, append=len(same)))
                for own, language, start, end, times in zip(*(column.tolist() for column in spans)):
                    found[own][prefixes[language] + b" ".join(words.data[start:end].split())] += times
            if sum(map(len, found.values())) > TEXTS_AT_ONCE:
                yield rows(found)
                found = defaultdict(Counter)
        if found:
            yield rows(found)

    return count


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The summed counts of one hash partition: all frequent phrases, and words per language without a phrase."""
    sums = None
    for batch in batches:
        counted = pa.table({"key": batch.column("keys").flatten(), "count_sum": batch.column("counts").flatten()})
        both = counted if sums is None else pa.concat_tables([sums.select(counted.column_names), counted])
        sums = both.group_by("key").aggregate([("count_sum", "sum")]).rename_columns({"count_sum_sum": "count_sum"})
    if sums is None:
        return
    keys, counts = sums.column("key").to_pylist(), sums.column("count_sum").to_pylist()
    found = [(*key.decode().rsplit("\n", 1), n) for key, n in zip(keys, counts) if n >= MIN_COUNT or key.endswith(b"\n")]
    words = [phrase.count(" ") + 1 if phrase else 0 for _, phrase, _ in found]
    columns = [pa.array(c, kind) for c, kind in zip(list(zip(*found)) or [[]] * 3, (pa.string(), pa.string(), pa.int64()))]
    yield pa.RecordBatch.from_arrays([*columns, pa.array(words, pa.int32())], ["lang", "phrase", "count", "words"])


def phrase_counts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of 1 to MAX_WORDS words that a language holds MIN_COUNT times or more.

    Takes text and lang; a null text is empty and a null lang UNKNOWN. Returns
    (lang, phrase, count, words) and every language's number of words (lang, n).
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"),
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, (size // TEXT_PER_PARTITION).bit_length())
    # Two bytes hold a word at most, and every word starts a phrase of each length.
    capacity = (MAX_WORDS * (size // 2 + 1) // MIN_COUNT >> bits) + 1

    counted = texts.mapInArrow(_count_hashes(bits), "part int, once binary, often binary, counts binary")
    met = counted.repartitionById(1 << bits, "part").sortWithinPartitions("part")
    survivors = write_once(met.mapInArrow(_survivors(capacity), "part int, keys binary"), "phrase-survivors")
    kept = (survivors.agg(F.sum(F.octet_length("keys"))).first()[0] or 0) // 4
    wanted = min(MAX_BITS, max(1 << 16, 1 << (kept * BITS_PER_PHRASE).bit_length()))
    size = max(8, wanted >> bits)
    fields = {r.part: bytes(r.field) for r in survivors.mapInArrow(_bit_field(size), "part int, field binary").toLocalIterator()}
    field = spark.sparkContext.broadcast(b"".join(fields.get(k, bytes(size // 8)) for k in range(1 << bits)))

    exact = texts.mapInArrow(_count_survivors(field, bits, size), "part int, keys array<binary>, counts array<long>")
    sums = exact.repartitionById(1 << bits, "part").mapInArrow(_frequent, "lang string, phrase string, count long, words int")
    sums = write_once(sums, "phrase-counts")
    return sums.where("words > 0"), sums.where("words = 0").select("lang", F.col("count").alias("n"))


# -- scores ------------------------------------------------------------------------------


def _part(start, length):
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def _weakest_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Every phrase with the cut in two that scores lowest: columns a, l, r, score."""
    k = F.col("k")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"left": _part(1, k), "right": _part(k + 1, F.col("words") - k)})
    lefts = counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    rights = counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"])
    # Decimals hold the product, which can pass 64 bits.
    score = F.expr(f"cast({SCORE_UNIT} * cast(count as decimal(19, 0)) as decimal(38, 0)) div (cast(l as decimal(19, 0)) + r)")
    lowest = scored.groupBy("lang", "phrase", "words", F.col("count").alias("a")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _covered(phrases: DataFrame) -> DataFrame:
    """Phrases within longer ones, with the largest count of those."""
    shorter = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda n: F.transform(F.sequence(F.lit(1), F.col("words") - n + 1), lambda start: _part(start, n)),
        )
    )
    inner = phrases.where("words > 2").select("lang", F.explode(F.array_distinct(shorter)).alias("phrase"), "count")
    return inner.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))


def collocations(docs: DataFrame) -> DataFrame:
    """Each language's PER_LANGUAGE best phrases of 2 to MAX_WORDS words, ranked from 1.

    Takes text and lang; other columns are ignored. A-Z counts as a-z. Phrases
    end at punctuation and line ends. A null text is empty, a null lang is
    UNKNOWN, and repeated rows count as often as they occur. Texts without a
    frequent phrase, and an empty table, give no rows.

    A phrase's score compares its count with those of its two parts, at the cut
    where they belong together least. Phrases that mostly occur within one
    longer phrase are left out.
    """
    counts, totals = phrase_counts(docs)
    phrases = counts.where("words > 1")
    scored = _weakest_cuts(phrases, counts).join(_covered(phrases), ["lang", "phrase"], "left")
    whole = scored.where(
        f"longer is null or cast(100 * cast(longer as decimal(19, 0)) as decimal(38, 0)) < {COVERED_PERCENT} * cast(a as decimal(19, 0))"
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = whole.withColumn("rank", F.row_number().over(best)).where(f"rank <= {PER_LANGUAGE}")
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
