"""Whether words belong to any learned language, judged by how usual their sequences of letters are."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# The log chance of a letter that never followed the two before it.
_LEAST = float(np.log(0.001))
# A text is foreign only if its words lie below the bar by this many standard errors.
CERTAINTY = 3.0


def _triples(word: str) -> list[str]:
    framed = f"^{word}$"
    return [framed[k : k + 3] for k in range(len(framed) - 2)]


@dataclass
class LetterModel:
    """Log chances of letter triples in each language, and the bar between words of the languages and others."""

    places: dict[str, int]
    chances: np.ndarray
    bar: float = -np.inf
    spread: float = 0.0

    def usual(self, word: str) -> float:
        """The mean log chance of a word's letters in the language that suits it best."""
        last = len(self.chances) - 1
        return float(self.chances[[self.places.get(t, last) for t in _triples(word)]].mean(axis=0).max())

    def foreign(self, total: float, n_words: int) -> bool:
        """Whether a text is in no learned language, from the sum of `usual` over its distinct words, and their number."""
        return bool(total / n_words + CERTAINTY * self.spread / np.sqrt(n_words) < self.bar)


def _learn(vocabularies: Sequence[set[str]]) -> LetterModel:
    counts = [Counter(t for w in words for t in _triples(w)) for words in vocabularies]
    places = {t: k for k, t in enumerate(sorted(set().union(*counts)))}
    chances = np.full((len(places) + 1, len(counts)), _LEAST)
    for language, count in enumerate(counts):
        before = Counter()
        for triple, n in count.items():
            before[triple[:2]] += n
        for triple, n in count.items():
            chances[places[triple], language] = max(_LEAST, np.log((n + 0.01) / (before[triple[:2]] + 10)))
    return LetterModel(places, chances)


def fit_letters(texts: Sequence[list[str]], languages: Sequence[str]) -> LetterModel:
    """Learn from texts, given as words, that are mostly in their one given language.

    The bar lies halfway between unseen words judged by all languages and the
    words of the most similar language judged by all but it. A single language has its words
    read backwards instead. The bar always stays well below the usual words.
    """
    named = sorted(set(languages))

    def vocabularies(start: int, step: int) -> list[set[str]]:
        return [set().union(*[t for t, label in zip(texts, languages) if label == name][start::step]) for name in named]

    half, model = _learn(vocabularies(0, 2)), _learn(vocabularies(0, 1))
    own, others = [], []
    for k, unseen in enumerate(vocabularies(1, 2)):
        rest = LetterModel(half.places, np.delete(half.chances, k, axis=1)) if len(named) > 1 else half
        own += [half.usual(w) for w in sorted(unseen)]
        if unseen:
            others.append(np.mean([rest.usual(w if len(named) > 1 else w[::-1]) for w in sorted(unseen)]))
    if own:
        model.spread = float(np.std(own))
        model.bar = float(min((np.mean(own) + max(others)) / 2, np.mean(own) - 2 * model.spread))
    return model
