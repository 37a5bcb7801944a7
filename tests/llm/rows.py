"""Small documents made up for the tests: odd rows that every operator must take, and repeated and near-equal texts."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [None, "", "   \n\t ", "one", "Two words", "é É ß 東京", "x" * 5_000, "same text here for you", "same text here for you"]


def documents(spark: SparkSession, texts: list[str | None], first_id: int = 1) -> DataFrame:
    """Documents with columns whose names the operators use themselves."""
    rows = [(first_id + k, text, "en", "score", k) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, keys string, position long")


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Invented words in random order; the same seed gives the same text."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))
