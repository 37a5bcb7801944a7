"""A regularised quadratic discriminant that scores how likely a text is of good quality."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.text_measures import TextMeasures, measure

# Weight of the covariance shared by both classes, and then of its diagonal.
POOLING = 0.3
SHRINKAGE = 0.05
# Variance that every statistic has at least, so that constant ones do no harm.
LEAST_VARIANCE = 1e-3


def statistics(m: TextMeasures) -> list[float]:
    """A text's measurements as shares and logarithms, which are closer to normal than counts."""
    words, chars, lines = max(m.n_words, 1), max(m.word_chars, 1), max(m.n_lines, 1)
    return [
        np.log1p(m.n_words),
        np.log(chars / words),
        np.log1p(100 * m.n_symbols / chars),
        np.log1p(100 * m.n_other_marks / chars),
        np.log1p(100 * m.n_upper / chars),
        np.log1p(100 * m.n_digits / chars),
        np.log1p(100 * m.n_dup_lines / lines),
        np.log1p(100 * m.n_repeat_words / words),
        np.log1p(100 * m.n_top_word / words),
        np.log1p(m.n_distinct_words) - np.log1p(m.n_words),
        np.log1p(words / lines),
    ]


N_STATISTICS = len(statistics(measure("")))


@dataclass
class QuadraticDiscriminant:
    """Per class (0, 1): mean, inverse of the covariance's Cholesky factor, and log prior less half the log determinant."""

    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of class 1, from the difference of both log densities."""
        densities = [
            offset - 0.5 * (((rows - mean) @ whitener.T) ** 2).sum(axis=1)
            for mean, whitener, offset in zip(self.means, self.whiteners, self.offsets)
        ]
        return 1 / (1 + np.exp(np.clip(densities[0] - densities[1], -500, 500)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and stats (array of the text's statistics) of every row; a null text counts as empty."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([statistics(measure(t)) for t in batch])

    return docs.select("doc_id", F.pandas_udf(run, "array<double>")("text").alias("stats"))


def fit_discriminant(labelled: DataFrame) -> QuadraticDiscriminant:
    """Fit on all rows of `labelled` (stats, quality 0 or 1); rows with another label are left out.

    Means and covariances come from sums over the rows, one small result per
    class. A class without rows gets the other's covariance and a low prior.
    """
    pairs = [(i, j) for i in range(N_STATISTICS) for j in range(i, N_STATISTICS)]
    x = [F.col("stats")[i] for i in range(N_STATISTICS)]
    sums = labelled.where("quality in (0, 1)").groupBy("quality").agg(
        F.count("*").alias("n"), F.array(*(F.sum(v) for v in x)).alias("one"), F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("two")
    )
    counts, means, scatters = np.zeros(2), np.zeros((2, N_STATISTICS)), np.zeros((2, N_STATISTICS, N_STATISTICS))
    for row in sums.collect():
        k = int(row.quality)
        counts[k], means[k] = row.n, np.array(row.one) / row.n
        for (i, j), total in zip(pairs, row.two):
            scatters[k, i, j] = scatters[k, j, i] = total - row.n * means[k, i] * means[k, j]
    pooled = scatters.sum(axis=0) / max(counts.sum(), 1)
    whiteners, offsets = [], []
    for k in (0, 1):
        own = scatters[k] / counts[k] if counts[k] else pooled
        mixed = (1 - POOLING) * own + POOLING * pooled
        mixed = (1 - SHRINKAGE) * mixed + SHRINKAGE * np.diag(np.diag(mixed)) + LEAST_VARIANCE * np.eye(N_STATISTICS)
        factor = np.linalg.cholesky(mixed)
        whiteners.append(np.linalg.inv(factor))
        offsets.append(np.log((counts[k] + 1) / (counts.sum() + 2)) - np.log(np.diag(factor)).sum())
    return QuadraticDiscriminant(means, np.array(whiteners), np.array(offsets))


def quality_scores(rows: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """`rows` with score, the chance of good quality from 0 to 1, computed from their stats."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.score(np.stack(batch.to_numpy())) if len(batch) else [], dtype="float64")

    return rows.withColumn("score", F.pandas_udf(run, "double")("stats"))
