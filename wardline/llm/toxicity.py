"""A chain of linear classifiers for categories of toxic text.

The categories have an order. Each model reads the text's words and the chances
of all earlier categories; the last one, `toxic`, so draws on all of them. While
fitting, those chances come from models that have not seen the text, as they
will when the chain is applied.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.near_duplicates import shingle_set
from wardline.llm.samples import bounded_sample

WORD = re.compile(r"[^\W\d_]+")
SLOTS = 1 << 20
FOLDS = 4
# Labelled documents per label that the chain is fitted on.
TRAINING_DOCUMENTS = 3_000
# A feature counts only if this many training texts hold it, and it is this many times as frequent in one class.
LEAST_TEXTS = 4
LEAST_RATIO = 8.0
MOST_FEATURES = 4_000
RIDGE = 1e-3
STEPS = 300
# A toxic training text is also severe if it holds at least this many distinct words typical of toxic texts.
SEVERE_WORDS = 6
CATEGORIES = ("severe", "toxic")
REMEMBERED_WORDS = 400_000


def word_slots(word: str) -> tuple[int, ...]:
    """Feature slots of a word: itself and its first four and five letters."""
    names = (word, f"^{word[:4]}", f"^{word[:5]}") if len(word) > 4 else (word,)
    return tuple(xxhash.xxh32_intdigest(n) % SLOTS for n in names)


def distinct_words(text: str | None) -> set[str]:
    return set(WORD.findall(text.lower())) if text else set()


@dataclass
class LinearModel:
    """Weights by feature slot, weights of earlier categories (whose chances count from -1 to 1), and a bias."""

    weights: dict[int, float]
    earlier: np.ndarray
    bias: float

    def chance(self, slots: set[int], earlier: Sequence[float]) -> float:
        total = self.bias + sum(self.weights.get(s, 0.0) for s in slots) + float(self.earlier @ (2 * np.asarray(earlier, float) - 1))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def _fit_linear(texts: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Ridge logistic regression on the features that one class holds much more often."""
    positive = max(int(labels.sum()), 1)
    negative = max(len(labels) - positive, 1)
    flat = np.concatenate(texts) if texts else np.empty(0, np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    yes = np.bincount(flat[labels[owner] == 1], minlength=SLOTS)
    no = np.bincount(flat[labels[owner] == 0], minlength=SLOTS)
    ratio = ((yes + 0.5) / positive) / ((no + 0.5) / negative)
    strength = np.abs(np.log(ratio)) * ((yes + no) >= LEAST_TEXTS)
    chosen = np.argsort(-strength, kind="stable")[:MOST_FEATURES]
    chosen = chosen[strength[chosen] >= np.log(LEAST_RATIO)]
    column = np.full(SLOTS, -1)
    column[chosen] = np.arange(len(chosen))
    rows = np.zeros((len(texts), len(chosen) + earlier.shape[1] + 1), np.float32)
    used = column[flat] >= 0
    rows[owner[used], column[flat[used]]] = 1
    rows[:, len(chosen) : -1] = 2 * earlier - 1
    rows[:, -1] = 1

    weights, speed = np.zeros(rows.shape[1], np.float32), np.full(rows.shape[1], 1e-8, np.float32)
    for _ in range(STEPS):
        chances = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = (labels - chances) @ rows / len(rows) - RIDGE * weights
        speed += slope**2
        weights += 0.1 * slope / np.sqrt(speed)
    return LinearModel(dict(zip(chosen.tolist(), weights.tolist())), weights[len(chosen) : -1], float(weights[-1]))


def fit_chain(texts: Sequence[str], categories: Sequence[Callable[[np.ndarray], np.ndarray]]) -> list[LinearModel]:
    """One model per category, in order; no model if there are no texts.

    A category is a function that takes row numbers of `texts` and returns
    their labels (0 or 1). Labels that are derived from texts must come from
    the given rows alone, so that a fold left out stays unseen.
    """
    if not len(texts):
        return []
    slots = [np.unique([s for w in distinct_words(t) for s in word_slots(w)]).astype(np.int64) for t in texts]
    everything = np.arange(len(texts))
    folds = everything % FOLDS
    earlier = np.empty((len(texts), 0))
    chain = []
    for labels_of in categories:
        chain.append(_fit_linear(slots, earlier, labels_of(everything)))
        unseen = np.empty(len(texts))
        for fold in range(FOLDS if len(chain) < len(categories) else 0):
            rest = np.flatnonzero(folds != fold)
            model = _fit_linear([slots[k] for k in rest], earlier[rest], labels_of(rest))
            for k in np.flatnonzero(folds == fold):
                unseen[k] = model.chance(set(slots[k].tolist()), earlier[k])
        earlier = np.column_stack([earlier, unseen])
    return chain


def severe_labels(words: Sequence[set[str]], toxic: np.ndarray) -> np.ndarray:
    """1 for toxic texts with many words that only toxic ones among the given texts hold."""
    clean = set().union(*(w for w, label in zip(words, toxic) if not label))
    counts = Counter(word for w, label in zip(words, toxic) if label for word in w - clean)
    typical = {w for w, n in counts.items() if n >= LEAST_TEXTS}
    return np.array([int(label and len(w & typical) >= SEVERE_WORDS) for w, label in zip(words, toxic)], np.int64)


def _without_copies(rows: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """Training texts that share none of their lowest shingle hashes with an earlier one; copies would vouch for chance words."""
    seen: set[int] = set()
    kept = []
    for text, label in rows:
        lowest = set(shingle_set(text.encode())[:3].tolist())
        if not lowest & seen:
            kept.append((text, label))
        seen |= lowest
    return kept


def train_toxicity(docs: DataFrame, labels: DataFrame) -> list[LinearModel]:
    """Fit the chain for CATEGORIES on about TRAINING_DOCUMENTS documents per value of labels.toxic.

    Null texts and labels other than 0 and 1 teach nothing, copies of a text
    count once, and without any training text the chain is empty.
    """
    chosen = bounded_sample(labels.select("doc_id", "toxic").where("toxic in (0, 1)"), "toxic", "doc_id", TRAINING_DOCUMENTS)
    # The sample's size is bounded, so every task may hold it.
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    pairs = _without_copies([(r.text, int(r.toxic)) for r in sorted(rows.collect(), key=lambda r: (r.doc_id, r.text))])
    texts, toxic = [text for text, _ in pairs], np.array([label for _, label in pairs])
    words = [distinct_words(t) for t in texts]
    return fit_chain(texts, [lambda rows: severe_labels([words[k] for k in rows], toxic[rows]), lambda rows: toxic[rows]])


def with_toxicity(docs: DataFrame, chain: list[LinearModel]) -> DataFrame:
    """`docs` with a struct column `toxicity`: the chance of each category of CATEGORIES.

    Null texts and texts without words have the chances that a text without
    any known word has. Without a fitted chain all chances are 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        models = shared.value
        wanted = set().union(*(m.weights for m in models)) if models else set()
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            rows = []
            for text in batch:
                slots: set[int] = set()
                for word in distinct_words(text):
                    found = known.get(word)
                    if found is None:
                        found = known[word] = tuple(s for s in word_slots(word) if s in wanted)
                    if found:
                        slots.update(found)
                chances: list[float] = []
                for model in models:
                    chances.append(model.chance(slots, chances))
                rows.append(chances or [0.0] * len(CATEGORIES))
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            yield pd.DataFrame(rows, columns=CATEGORIES, dtype="float64")

    return docs.withColumn("toxicity", F.pandas_udf(run, ", ".join(f"{c} double" for c in CATEGORIES))("text"))
