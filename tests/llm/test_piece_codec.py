"""SentencePiece ids and texts against the library's own."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from wardline.llm.piece_codec import PieceCodec, with_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made up for the test: blanks of all lengths, letters outside the vocabulary, repeats, and strings that look like special tokens.
ODD = [
    "", " ", "   ", "x", "▁", "▁▁x", "a▁b", " " * 40, " " * 41 + "x", " " * 100 + "①", "\n\n \n", "\t", "\x00", "ab\x00c",
    "a" * 3000, "ab" * 2000, "the the " * 50, "😀😀 x", "1234567890" * 20, "<s> </s> <0x0A> <unk>", "é\r\né",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def codec():
    with open(MODEL, "rb") as file:
        return PieceCodec(file.read())


def mixed_texts(count: int) -> list[str]:
    draw = random.Random(7)
    parts = ["a", "b", "the", "in", " ", "  ", "\n", "é", "▁", "😀", "tion", "er", "==", "--", ". ", "0", "00", "中", "\\", "{", "_"]
    return ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(count)]


def test_ids_equal_the_librarys(codec, library):
    texts = ODD + mixed_texts(2000)
    ids = [memoryview(i).cast("i").tolist() for i in codec.encode([t.encode() for t in texts])]
    assert ids == library.encode(texts)


def test_any_ids_decode_as_in_the_library(codec, library):
    draw = random.Random(8)
    ids = [[draw.randrange(draw.choice([262, 32000])) for _ in range(draw.randint(0, 12))] for _ in range(3000)]
    assert codec.decode(pa.array(ids, pa.list_(pa.int32()))) == [library.decode(i) for i in ids]


def test_column_with_nulls_repeats_and_clashing_names(spark, library):
    texts = [None, *ODD, *ODD]
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = sorted(with_pieces(docs, MODEL).collect(), key=lambda r: r.doc_id)
    assert [r.ids for r in rows] == [library.encode(t or "") for t in texts]
    assert [r.decoded for r in rows] == [library.decode(library.encode(t or "")) for t in texts]
    assert with_pieces(docs.where("false"), MODEL).collect() == []
