"""Collocations against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from wardline.llm import phrases

SCHEMA = "doc_id long, text string, lang string, count string"


def plain_collocations(rows: list[tuple[str | None, str | None]]) -> list[tuple]:
    counts, words_of = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            counts.update((lang, *words[k : k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    frequent = {p: n for p, n in counts.items() if len(p) > 2 and n >= 30}
    inner = {
        (lang, *words[k : k + n])
        for (lang, *words), count in frequent.items()
        for n in range(2, len(words))
        for k in range(len(words) - n + 1)
        if 100 * count >= 80 * counts[(lang, *words[k : k + n])]
    }
    by_language = defaultdict(list)
    for phrase, a in frequent.items():
        if phrase not in inner:
            lang, *words = phrase
            parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (left + right), k, left, right) for k, (left, right) in enumerate(parts))
            by_language[lang].append((-score, -a, b" ".join(words), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score)
        for lang, found in by_language.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:2000], 1)
    )


def found(spark, rows) -> list[tuple]:
    docs = spark.createDataFrame([(k, text, lang, "x") for k, (text, lang) in enumerate(rows)], SCHEMA)
    return sorted(map(tuple, phrases.collocations(docs).collect()))


def test_random_texts_in_two_languages(spark):
    draw = random.Random(2)
    words = ["New", "york", "CITY", "of", "the", "été", "a b", "x"]
    marks = [" ", " ", "  ", "\t", ", ", "\n", ". "]

    def text() -> str:
        return "".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randint(0, 60)))

    rows = [(text(), draw.choice(["en", "fr", None])) for _ in range(400)] + [("only once here", "de"), ("", "en"), (None, None), (" . ", "en")]
    expected = plain_collocations(rows)
    assert len(expected) > 100
    assert found(spark, rows) == expected


def test_long_texts_are_cut_only_between_pieces(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TEXT_AT_ONCE", 50)
    text = "red green blue. " * 200 + "no mark for a long while " * 20
    assert b"".join(phrases._pieces(text.encode())) == text.encode()
    assert all(p.endswith(b".") for p in list(phrases._pieces(text.encode()))[:-1])
    assert found(spark, [(text, "en")]) == plain_collocations([(text, "en")])


def test_no_frequent_phrase_and_empty_table(spark):
    assert found(spark, [("a b c", "en")]) == []
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_summary_keeps_every_frequent_key():
    draw = np.random.default_rng(4)
    keys = np.concatenate([np.repeat(np.arange(50, dtype=np.uint32), 30), draw.integers(100, 40_000, 30_000).astype(np.uint32)])
    draw.shuffle(keys)
    capacity = len(keys) // 30 + 1
    halves = [phrases.Summary(capacity), phrases.Summary(capacity)]
    for k, part in enumerate(np.array_split(keys, 20)):
        halves[k % 2].add(part, np.ones(len(part), np.int64))
    halves[0].merge(halves[1])
    assert len(halves[0].keys) <= capacity
    assert set(range(50)) <= set(halves[0].survivors().tolist())
