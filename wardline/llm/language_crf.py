"""A linear-chain conditional random field that labels the words of a text with languages."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

WORD = re.compile(r"[^\W\d_]+")
FEATURE_SLOTS = 1 << 15
# Frequent training words per language that have a feature of their own.
LEXICON_WORDS = 300
TRAINING_SEQUENCES = 2_000
SEQUENCE_WORDS = 32
PASSES = 40
LEARNING_RATE = 0.15
RIDGE = 1e-4
# Words whose scores a task remembers.
REMEMBERED_WORDS = 400_000


def words(text: str | None) -> list[str]:
    """A text's words, lower-cased; empty where it has no letter."""
    found = WORD.findall(text.lower()) if text else []
    return found if any(c.isalpha() for w in found for c in w) else []


def features(word: str, lexicon: dict[str, int]) -> list[int]:
    """Slots of a word's affixes, letter pairs and triples, and lexicon entry."""
    framed = f"^{word}$"
    names = {framed[k : k + n] for n in (2, 3) for k in range(len(framed) - n + 1)}
    names.update((f"<{word[:4]}", f">{word[-4:]}"))
    slots = [xxhash.xxh32_intdigest(n) % FEATURE_SLOTS for n in names]
    if word in lexicon:
        slots.append(FEATURE_SLOTS + lexicon[word])
    return slots


@dataclass
class LanguageModel:
    """Languages in order, feature weights, transition scores between neighbouring words, and the lexicon."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, int]


def _code_switched(texts: Sequence[list[str]], labels: np.ndarray, rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """Training sequences, each made of stretches of up to three texts, with a language per word."""
    found: list[str] = []
    languages = np.empty((TRAINING_SEQUENCES, SEQUENCE_WORDS), np.int64)
    for row in languages:
        at = 0
        for end in np.sort(np.append(rng.integers(4, SEQUENCE_WORDS, rng.integers(0, 3)), SEQUENCE_WORDS)):
            # A language first, then one of its texts, so that rare languages count as much.
            choice = rng.choice(np.flatnonzero(labels == rng.choice(np.unique(labels))))
            text = texts[choice]
            start = rng.integers(0, len(text))
            found += [text[(start + k) % len(text)] for k in range(end - at)]
            row[at:end] = labels[choice]
            at = max(at, end)
    return found, languages


def fit(texts: Sequence[str], languages: Sequence[str]) -> LanguageModel:
    """Learn from texts that are mostly in their one given language."""
    named = sorted(set(languages))
    pairs = [(w, named.index(label)) for text, label in zip(texts, languages) if (w := words(text))]
    if not pairs:
        return LanguageModel([], np.zeros((0, 0), np.float32), np.zeros((0, 0)), {})
    labels = np.array([label for _, label in pairs])
    counts = [Counter() for _ in named]
    for found, label in pairs:
        counts[label].update(found)
    frequent = sorted({w for c in counts for w, _ in c.most_common(LEXICON_WORDS)})
    lexicon = {w: k for k, w in enumerate(frequent)}

    sequence_words, truth = _code_switched([w for w, _ in pairs], labels, np.random.default_rng(1))
    vocabulary = {w: k for k, w in enumerate(dict.fromkeys(sequence_words))}
    ids = np.array([vocabulary[w] for w in sequence_words]).reshape(truth.shape)
    slots = [features(w, lexicon) for w in vocabulary]
    flat = np.concatenate([np.array(s) for s in slots])
    owner = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
    starts = np.concatenate(([0], np.cumsum([len(s) for s in slots])[:-1]))

    n = len(named)
    weights, transitions = np.zeros((FEATURE_SLOTS + len(lexicon), n)), np.zeros((n, n))
    speed_w, speed_t = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    one_hot = np.eye(n)
    for _ in range(PASSES):
        scores = np.add.reduceat(weights[flat], starts)
        marginals, pairs_expected = _expectations(scores[ids], transitions)
        wrong = (one_hot[truth] - marginals).reshape(-1, n) / len(truth)
        by_word = np.stack([np.bincount(ids.ravel(), wrong[:, k], len(slots)) for k in range(n)], axis=1)
        step = np.stack([np.bincount(flat, by_word[owner, k], len(weights)) for k in range(n)], axis=1) - RIDGE * weights
        seen = np.bincount((truth[:, :-1] * n + truth[:, 1:]).ravel(), minlength=n * n).reshape(n, n)
        turn = (seen - pairs_expected) / len(truth) - RIDGE * transitions
        speed_w += step**2
        speed_t += turn**2
        weights += LEARNING_RATE * step / np.sqrt(speed_w)
        transitions += LEARNING_RATE * turn / np.sqrt(speed_t)
    return LanguageModel(named, weights.astype(np.float32), transitions, lexicon)


def _expectations(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over sequences of one length: language chances per word, and expected transitions in all."""
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    moves = np.exp(transitions)
    forward, backward = np.empty_like(local), np.ones_like(local)
    length = local.shape[1]
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        forward[:, t] = (forward[:, t - 1] @ moves) * local[:, t]
        forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
    expected = np.zeros_like(moves)
    for t in range(length - 2, -1, -1):
        after = local[:, t + 1] * backward[:, t + 1]
        joint = forward[:, t, :, None] * moves * after[:, None]
        expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        backward[:, t] = after @ moves.T
        backward[:, t] /= backward[:, t].sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), expected


class Labeller:
    """Applies a model to texts, remembering the scores of words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.scores = np.empty((0, len(self.model.languages)), np.float32)

    def _learn(self, new: list[str]) -> None:
        slots = [features(w, self.model.lexicon) for w in new]
        starts = np.concatenate(([0], np.cumsum([len(s) for s in slots])[:-1]))
        scores = np.add.reduceat(self.model.weights[np.concatenate([np.array(s) for s in slots])], starts)
        local = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32)
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.scores = np.concatenate([self.scores, np.maximum(local, 1e-12)])

    def shares(self, texts: Sequence[list[str]]) -> np.ndarray:
        """For each text, given as words and not empty, the expected share of its words in each language."""
        if len(self.places) > REMEMBERED_WORDS:
            self._forget()
        new = sorted(set().union(*texts).difference(self.places))
        if new:
            self._learn(new)
        # Texts side by side, longest first: step t handles word t of every text that has one.
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        sizes = lengths[order]
        active = len(texts) - np.searchsorted(sizes[::-1], np.arange(1, sizes[0] + 1))
        starts = np.concatenate(([0], np.cumsum(active)))
        ids = np.fromiter((self.places[w] for k in order for w in texts[k]), np.int64, sizes.sum())
        text_of = np.repeat(np.arange(len(texts)), sizes)
        step_of = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = starts[step_of] + text_of
        local = np.empty((len(ids), len(self.model.languages)), np.float32)
        local[place] = self.scores[ids]

        moves = np.exp(self.model.transitions).astype(np.float32)
        forward = local.copy()
        for t in range(1, len(active)):
            now = forward[starts[t] : starts[t + 1]]
            now *= forward[starts[t - 1] : starts[t - 1] + active[t]] @ moves
            now /= now.sum(axis=1, keepdims=True)
        totals = np.zeros((len(texts), local.shape[1]))
        after = np.ones((len(texts), local.shape[1]), np.float32)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            both = forward[starts[t] : starts[t + 1]] * after[:n]
            totals[:n] += both / both.sum(axis=1, keepdims=True)
            back = (local[starts[t] : starts[t + 1]] * after[:n]) @ moves.T
            after[:n] = back / back.sum(axis=1, keepdims=True)
        out = np.empty_like(totals)
        out[order] = totals / sizes[:, None]
        return out
