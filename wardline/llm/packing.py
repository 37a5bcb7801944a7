"""Best-fit packing of tokenised documents into training sequences.

Each partition packs its own pieces, best fit first. Bins that could still be
joined with others move up a tree of ever fewer partitions, where they are
packed again as single items. Every other bin is final where it was made.
"""

from __future__ import annotations

import re
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import write_once

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
# Partitions whose open bins meet in one partition of the next level.
FAN_IN = 8
# Distinct words whose ids a task remembers, at about 200 bytes each.
REMEMBERED_WORDS = 400_000
# Texts encoded together; each of their distinct words is looked up once.
TEXTS_AT_ONCE = 1_000

_SPECIAL = b"<|"
# Letters whose case changes and normal forms are single letters again, as UTF-8: a-z and those of Latin-1.
_LETTER = rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])"
_LETTERS = re.compile(_LETTER + rb"+")
_WORD_AND_SIGNS = re.compile(rb"(.*" + _LETTER + rb")([!-/:-@\[-`{-~]+)", re.DOTALL)
# What the last token of a word ends with, in tokenizers that mark it.
_WORD_END = "</w>"

_PIECE = pa.struct(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
)
_BIN_SCHEMA = (
    "sequence_id long, used long, open boolean, "
    "pieces array<struct<doc_id: long, piece: int, start: long, length: long, ids_crc32: long>>"
)


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str):
    """The tokenizer, kept for all tasks of a worker process."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json)


def word_encoder(tokenizer_json: str) -> Callable[[list[bytes]], list[bytes]]:
    """A function from UTF-8 texts to their ids as little-endian unsigned 32-bit bytes, END_OF_TEXT last.

    For tokenizers that ignore case and never join text across blanks or
    between a letter and a sign after it. A text's ids are then those of its
    words and of the signs that follow them, so each is encoded once. The words
    are forgotten with the function, so idle worker processes do not hold them.
    """
    tokenizer = _tokenizer(tokenizer_json)
    known: dict[bytes, bytes] = {b"": b""}
    end = struct.pack("<I", END_OF_TEXT)
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
    ends_word[[k for token, k in vocabulary.items() if token.endswith(_WORD_END)]] = True

    def learn_letters(words: list[bytes]) -> list[bytes]:
        """Encode words of letters alone as one text, cut where a token ends a word. Returns those it could not tell apart."""
        ids = np.array(tokenizer.encode(b" ".join(words).decode(), add_special_tokens=False).ids, "<u4")
        ends = 4 * (np.flatnonzero(ends_word[ids]) + 1)
        if len(ends) != len(words):
            return words
        data, start = ids.tobytes(), 0
        for word, stop in zip(words, ends.tolist()):
            known[word] = data[start:stop]
            start = stop
        return []

    def learn(words: list[bytes]) -> None:
        letters = [w for w in words if _LETTERS.fullmatch(w)]
        words = list(set(words).difference(letters))
        for start in range(0, len(letters), 4096):
            words += learn_letters(letters[start : start + 4096])
        for start in range(0, len(words), 4096):
            some = words[start : start + 4096]
            for word, found in zip(some, tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)):
                known[word] = struct.pack(f"<{len(found.ids)}I", *found.ids)

    def encode(texts: list[bytes]) -> list[bytes]:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
            known[b""] = b""
        # Special tokens are case-sensitive, so texts that may hold one stay as they are.
        plain = [(t if _SPECIAL in t else t.lower()).replace(b"\n", b" ") for t in texts]
        words = pc.split_pattern(pa.array(plain, pa.large_binary()), b" ")
        places = words.flatten().dictionary_encode()
        distinct = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in known]
        split = {w: m.groups() for w in new if (m := _WORD_AND_SIGNS.fullmatch(w)) and _SPECIAL not in w}
        learn(list(set(new).difference(split).union(*split.values()).difference(known)))
        for word, (stem, signs) in split.items():
            known[word] = known[stem] + known[signs]
        ids = pa.array([known[w] for w in distinct], pa.large_binary()).take(places.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", pa.large_binary()))
        return [found + end for found in joined.to_pylist()]

    return encode


def cut(doc_id: int | None, ids: bytes, size: int) -> list[dict]:
    """A document's ids in pieces of at most `size` tokens."""
    step = 4 * size
    return [
        {
            "doc_id": doc_id,
            "piece": k,
            "start": at // 4,
            "length": min(step, len(ids) - at) // 4,
            "ids_crc32": zlib.crc32(ids[at : at + step]),
        }
        for k, at in enumerate(range(0, len(ids), step))
    ]


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Positions of the items in each bin; largest items first, each into the fullest bin that takes it."""
    bins: list[list[int]] = []
    by_room: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        at = bisect_left(by_room, (sizes[item], -1))
        room, place = by_room.pop(at) if at < len(by_room) else (capacity, len(bins))
        if place == len(bins):
            bins.append([])
        bins[place].append(item)
        if room > sizes[item]:
            insort(by_room, (room - sizes[item], place))
    return bins


def _packed(items: list[tuple[int, list[dict]]], level: int, last: bool) -> pa.RecordBatch:
    """One partition's bins. Open ones may still be joined with bins of other partitions.

    After best fit no two bins of a partition fit together, so at most one is
    half empty. A later join always uses one such bin of the partitions that
    meet, about FAN_IN, so that many of each partition's emptiest bins suffice.
    """
    bins = best_fit([used for used, _ in items], SEQUENCE_TOKENS)
    filled = [(sum(items[k][0] for k in members), [p for k in members for p in items[k][1]]) for members in bins]
    filled.sort(key=lambda b: b[0])
    base = (level << 56) | (TaskContext.get().partitionId() << 32)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([base + k for k in range(len(filled))], pa.int64()),
            pa.array([used for used, _ in filled], pa.int64()),
            pa.array([not last and k < FAN_IN and used < SEQUENCE_TOKENS for k, (used, _) in enumerate(filled)], pa.bool_()),
            pa.array([pieces for _, pieces in filled], pa.list_(_PIECE)),
        ],
        ["sequence_id", "used", "open", "pieces"],
    )


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pack every document into sequences of at most SEQUENCE_TOKENS tokens.

    Takes doc_id (long) and text; other columns are ignored. A null or empty
    text is the end token alone. Documents longer than a sequence are cut into
    full pieces and a rest; no other document is cut. Repeated rows are packed
    once each. An empty table gives no rows. `tokenizer_path` is a tokenizers
    JSON file on the driver.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def first_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer.value)
        pieces: list[dict] = []
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                texts = [t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()]
                for doc_id, tokens in zip(part.column("doc_id").to_pylist(), encode(texts)):
                    pieces += cut(doc_id, tokens, SEQUENCE_TOKENS)
        yield _packed([(p["length"], [p]) for p in pieces], 0, last=False)

    def next_level(level: int, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = sorted(
                (row for batch in batches for row in zip(*(batch.column(k).to_pylist() for k in range(3)))),
                key=lambda row: row[0],
            )
            yield _packed([(used, pieces) for _, used, pieces in rows], level, last)

        return pack

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    bins = write_once(rows.mapInArrow(first_level, _BIN_SCHEMA), "packing-0")
    width = bins.select(F.shiftright("sequence_id", 32)).distinct().count()
    done = bins.where("not open")
    level = 0
    while width:
        level, width = level + 1, width // FAN_IN
        still_open = bins.where("open").select("sequence_id", "used", "pieces")
        met = still_open.repartition(max(width, 1), F.shiftright("sequence_id", 32) % max(width, 1))
        bins = write_once(met.mapInArrow(next_level(level, last=width <= 1), _BIN_SCHEMA), f"packing-{level}")
        done = done.union(bins.where("not open"))
        if width <= 1:
            break

    # A piece starts where the pieces before it in the sequence end.
    placed = done.select("sequence_id", "pieces", F.posexplode("pieces").alias("place", "item"))
    before = F.aggregate(F.slice("pieces", 1, F.col("place")), F.lit(0).cast("long"), lambda total, p: total + p["length"])
    return placed.select("item.*", "sequence_id", before.alias("offset"))
