"""SentencePiece encoding and decoding in vectorised rounds.

The tokenizer merges the best-ranked pair of neighbouring symbols again and
again, from the left. No piece of its vocabulary spans a word's start, so words
are independent: all new words of many texts lie in one flat array of symbols,
and each round finds the best rank of every word, merges its pairs of that rank
and closes the gaps, until no pair is left.

Merging all equal pairs of a word at once gives the same result as one by one,
unless a merge opens the way to a better pair. The vocabulary tells for which
pieces that could happen; of those, only the leftmost is merged in a round.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.batches import runs_of_text

# Bytes of text encoded together.
TEXT_AT_ONCE = 2 << 20
# Words whose ids a task remembers.
REMEMBERED_WORDS = 200_000

_BLANK = "▁"
_NO_PAIR = np.iinfo(np.int32).max


class PieceCodec:
    """Encodes and decodes texts as the model's own library does.

    For BPE models that leave the text as it is (no normalisation but a blank
    in front) and fall back to bytes. Other models are refused.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        pieces = [library.id_to_piece(k) for k in range(size)]
        is_byte = [library.is_byte(k) for k in range(size)]
        special = [library.is_control(k) or library.is_unknown(k) or is_byte[k] for k in range(size)]
        usable = {p: k for k, p in enumerate(pieces) if not special[k]}
        if sum(is_byte) != 256 or library.normalize("ﬁ  A ") != f"{_BLANK}ﬁ{_BLANK * 2}A{_BLANK}":
            raise ValueError("only models with byte fallback and without normalisation are supported")
        if any(_BLANK in p.lstrip(_BLANK) or "\n" in p for p in usable):
            raise ValueError("only models whose pieces lie within words are supported")

        scores = np.array([-library.get_score(k) for k in range(size)])
        _, rank, sharing = np.unique(scores, return_inverse=True, return_counts=True)
        self._rank = rank.astype(np.int32)
        self._bytes = np.array([k for k in range(size) if is_byte[k]], np.int32)
        self._learn_pairs(usable, sharing)
        self._learn_output(pieces, is_byte, special, library)
        blanks = max((len(p) for p in usable if not p.strip(_BLANK)), default=1)
        # Blanks merge from the left, so a long run of them falls into blocks of the longest piece of blanks.
        self._words = re.compile(rb" {%d}(?= {%d})|\n| *[^ \n]+| +" % (blanks, blanks + 1))
        self._known: dict[bytes, bytes] = {}

    def _learn_pairs(self, usable: dict[str, int], sharing: np.ndarray) -> None:
        letters = {ord(p): k for p, k in usable.items() if len(p) == 1}
        self._letters = np.array(sorted(letters), np.uint32)
        self._letter_ids = np.array([letters[c] for c in sorted(letters)], np.int32)
        rank = self._rank
        splits = [(p[:k], p[k:], i) for p, i in usable.items() for k in range(1, len(p)) if p[:k] in usable and p[k:] in usable]
        pairs = sorted((usable[left] << 32 | usable[right], i) for left, right, i in splits)
        self._pairs = np.array([key for key, _ in pairs], np.int64)
        self._merged = np.array([i for _, i in pairs], np.int32)

        def better(text: str, than: int) -> bool:
            return text in usable and rank[usable[text]] < than

        # Pieces that a merge of theirs could let a better pair follow, although none was there before.
        alone = {i for i in usable.values() if sharing[rank[i]] > 1}
        made = {}
        for left, right, i in splits:
            made.setdefault(i, []).append((left, right))
        for left, right, i in splits:
            for part, is_left in ((left, True), (right, False)):
                own = rank[usable[part]]
                if rank[i] <= own:
                    for a, b in made.get(usable[part], ()):
                        between = b + right if is_left else left + a
                        if not better(between, own):
                            alone.add(usable[part])
        self._alone = np.zeros(len(rank), bool)
        self._alone[list(alone)] = True

    def _learn_output(self, pieces: list[str], is_byte: list[bool], special: list[bool], library) -> None:
        texts = [p.replace(_BLANK, " ").encode() for p in pieces]
        for k in np.flatnonzero(special):
            texts[k] = bytes([int(pieces[k][3:5], 16)]) if is_byte[k] else b" \xe2\x81\x87 " if library.is_unknown(int(k)) else b""
        self._texts = pa.array(texts, pa.large_binary())
        self._special = np.array(special)

    # -- encoding ---------------------------------------------------------------------

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the pieces that pairs of symbols merge to, -1 where they don't."""
        keys = left.astype(np.int64) << 32 | right
        places = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where((self._pairs[places] == keys) & (left >= 0) & (right >= 0), self._merged[places], -1)

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge symbols of words until no pair is left. Returns symbols and their words, in order."""
        finished: list[tuple[np.ndarray, np.ndarray]] = []
        to = np.append(np.where(word[1:] == word[:-1], self._pair(symbols[:-1], symbols[1:]), -1), -1).astype(np.int32)
        while True:
            at = np.flatnonzero(to >= 0)
            own = word[at]
            first = np.flatnonzero(np.diff(own, prepend=-1))
            # Words without a pair are put aside once they are the larger part.
            busy = np.zeros(word[-1] + 1 if len(word) else 0, bool)
            busy[own] = True
            stays = busy[word]
            if not len(at) or np.count_nonzero(stays) < len(word) // 2:
                finished.append((symbols[~stays], word[~stays]))
                symbols, word, to = symbols[stays], word[stays], to[stays]
                if not len(at):
                    break
                continue
            ranks = self._rank[to[at]]
            length = np.diff(first, append=len(at))
            best = ranks == np.repeat(np.minimum.reduceat(ranks, first), length)
            # Of pieces that must merge one by one, the word's leftmost counts.
            chosen = np.flatnonzero(best)
            leads = np.diff(own[chosen], prepend=-1) != 0
            single = np.repeat(self._alone[to[at[chosen[leads]]]], np.diff(np.flatnonzero(leads), append=len(chosen)))
            at = at[chosen[leads | ~single]]
            # Pairs that overlap, as in a a a, merge from the left.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]

            symbols[at] = to[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            symbols, word, to = symbols[keep], word[keep], to[keep]
            changed = np.concatenate((at - (at > 0), at))
            following = np.minimum(changed + 1, len(word) - 1)
            joined = (word[changed] == word[following]) & (changed != following)
            to[changed] = np.where(joined, self._pair(symbols[changed], symbols[following]), -1)
        symbols, word = (np.concatenate(parts) for parts in zip(*finished))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _learn_words(self, words: list[bytes]) -> None:
        data = b"".join(words)
        letters = np.frombuffer(data.decode().replace(" ", _BLANK).encode("utf-32-le"), np.uint32)
        starts = np.cumsum([0, *map(len, words)])[:-1]
        # Every letter has one byte that does not continue another.
        lengths = np.add.reduceat((np.frombuffer(data, np.uint8) & 0xC0) != 0x80, starts, dtype=np.int64)
        places = np.minimum(np.searchsorted(self._letters, letters), len(self._letters) - 1)
        # A letter outside the vocabulary never merges. It is kept as a negative number and becomes bytes at the end.
        symbols = np.where(self._letters[places] == letters, self._letter_ids[places], -1 - letters.astype(np.int64)).astype(np.int32)
        symbols, word = self._merge(symbols, np.repeat(np.arange(len(words)), lengths))
        odd = np.flatnonzero(symbols < 0)
        if len(odd):
            spelled = [chr(-1 - s).encode() for s in symbols[odd].tolist()]
            sizes = np.ones(len(symbols), np.int64)
            sizes[odd] = [len(s) for s in spelled]
            starts = np.cumsum(sizes) - sizes
            symbols, word = np.repeat(symbols, sizes), np.repeat(word, sizes)
            inside = np.concatenate([np.arange(s, s + n) for s, n in zip(starts[odd].tolist(), sizes[odd].tolist())])
            symbols[inside] = self._bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        data = symbols.astype("<i4").tobytes()
        ends = np.cumsum(np.bincount(word, minlength=len(words))) * 4
        start = 0
        for w, end in zip(words, ends.tolist()):
            self._known[w] = data[start:end]
            start = end

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of UTF-8 texts, each as little-endian 32-bit integers. An empty text has none."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        blank = _BLANK.encode()
        split = [self._words.findall(b" " + (t.replace(blank, b" ") if blank in t else t)) if t else [] for t in texts]
        new = set().union(*split).difference(self._known)
        if new:
            self._learn_words(list(new))
        known = self._known
        return [b"".join([known[w] for w in words]) for words in split]

    # -- decoding ---------------------------------------------------------------------

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids, without the blank in front. Bytes that form no letter become U+FFFD."""
        found = pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), self._texts.take(ids.values))
        joined = pc.binary_join(found, pa.scalar(b"", pa.large_binary())).to_pylist()
        # Only a piece's own blank is the one that encoding put in front, not that of a byte or an unknown piece.
        starts = ids.offsets.to_numpy()[:-1]
        filled = np.flatnonzero(np.diff(ids.offsets.to_numpy()))
        for k in filled[self._special[ids.values.to_numpy()[starts[filled]]]].tolist():
            spoken = [i for i in ids[k].as_py() if self._texts[i].as_py()]
            if spoken and self._special[spoken[0]]:
                joined[k] = b" " + joined[k]
        return [_as_text(t.removeprefix(b" ")) for t in joined]


def _as_text(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate({0xDC00 + k: "�" for k in range(128, 256)})


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """One codec for all tasks of a worker process."""
    return PieceCodec(model)


def piece_functions(docs: DataFrame, model_path: str) -> tuple:
    """Column functions (encode, decode) for a SentencePiece model file on the driver.

    encode turns a text into an array of ids; a null or empty text has none.
    decode turns such an array back into text; null counts as empty.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model.value)
        for batch in batches:
            for start, length in runs_of_text(batch, TEXT_AT_ONCE):
                texts = batch.slice(start, length).cast(pa.binary()).to_pylist()
                ids = codec.encode([t or b"" for t in texts])
                offsets = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
                yield pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), "<i4")))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model.value)
        for batch in batches:
            full = pc.fill_null(batch, pa.scalar([], batch.type)) if batch.null_count else batch
            for start, length in _runs_of_ids(full, TEXT_AT_ONCE // 4):
                yield pa.array(codec.decode(_compact(full.slice(start, length))), pa.string())

    return F.arrow_udf(encode, "array<int>"), F.arrow_udf(decode, "string")


def _compact(ids: pa.ListArray) -> pa.ListArray:
    """The same lists, with offsets from 0 over values of their own."""
    offsets = ids.offsets.to_numpy()
    return pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), ids.flatten())


def _runs_of_ids(ids: pa.ListArray, limit: int) -> Iterator[tuple[int, int]]:
    """(start, length) of consecutive lists with about `limit` ids."""
    runs = np.diff(ids.offsets.to_numpy()).cumsum() // limit
    starts = np.flatnonzero(np.diff(runs, prepend=-1)) if len(ids) else np.empty(0, int)
    yield from zip(starts.tolist(), np.diff(starts, append=len(ids)).tolist())


def with_pieces(docs: DataFrame, model_path: str, text: str | Column = "text") -> DataFrame:
    """`docs` with columns `ids` (the text's pieces) and `decoded` (the text they stand for).

    A null or empty text has no ids and decodes to an empty text. Other
    columns stay; earlier ones of these two names are replaced.
    """
    encode, decode = piece_functions(docs, model_path)
    return docs.withColumn("ids", encode(text)).withColumn("decoded", decode("ids"))
