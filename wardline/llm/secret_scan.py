"""Secrets in text, found by one pass of an automaton that holds all rules."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.automaton import Automaton, compile_patterns, scan


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its expression, and the least length of a match or, for assignments, of the value.

    An expression ends in fixed text or in a repeated class, and no match may
    hold another whole one before its end; then the last byte of each run of
    ends is where the longest match stops.
    """

    kind: str
    pattern: str
    least: int
    assignment: bool = False


RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""", 6, assignment=True),
    SecretRule("access", "AKIA[A-Z0-9]+", 20),
    SecretRule("hex", "[0-9a-f]{24,}", 24),
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    SecretRule("provider_key", "(gh[pousr]_|xox[abprs]-|AIza|sk_live_)[A-Za-z0-9_-]+", 20),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)
# Bytes scanned at once; a longer text is scanned alone.
BYTES_AT_ONCE = 1 << 25

_SPAN = "struct<kind: string, start: long, end: long>"


def _value_length(match: bytes) -> int:
    """The length of an assignment's value: what follows the sign, blanks and a quote."""
    sign = min(k for k in (match.find(b":"), match.find(b"=")) if k >= 0)
    value = match[sign + 1 :].lstrip(b" ")
    return len(value) - (value[:1] in (b'"', b"'"))


class SecretScanner:
    """The compiled rules: one automaton that finds ends, and one per rule that reads back to the start."""

    def __init__(self, rules: tuple[SecretRule, ...] = RULES):
        self.rules = rules
        self.forward = compile_patterns([(r.pattern, r.assignment) for r in rules])
        self.back = [compile_patterns([(r.pattern, r.assignment)], anywhere=False, backwards=True) for r in rules]

    def _start(self, back: Automaton, text: bytes, end: int, least: int) -> int | None:
        """The leftmost start, not before `least`, of a match that ends at `end`."""
        state, found = 0, None
        dead = (back.next_state == np.arange(len(back.next_state))[:, None]).all(axis=1) & (back.ends == 0)
        table, ends = back.next_state, back.ends
        for at in range(end - 1, least - 1, -1):
            state = table[state, text[at]]
            if ends[state]:
                found = at
            elif dead[state]:
                break
        return found

    def spans(self, texts: list[bytes]) -> list[list[tuple[str, int, int]]]:
        """Per text, the leftmost non-overlapping matches of each rule by start, then rule; offsets are code points."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        numbers, offsets, bits = scan(self.forward, texts)
        for k, rule in enumerate(self.rules):
            mine = np.flatnonzero(bits >> k & 1)
            mine = mine[np.lexsort((offsets[mine], numbers[mine]))]
            text_of, end_of = numbers[mine], offsets[mine]
            last = np.ones(len(mine), bool)
            last[:-1] = (text_of[1:] != text_of[:-1]) | (end_of[1:] != end_of[:-1] + 1)
            current, free_from = -1, 0
            for number, end in zip(text_of[last].tolist(), end_of[last].tolist()):
                if number != current:
                    current, free_from = number, 0
                start = self._start(self.back[k], texts[number], end, free_from)
                if start is None:
                    continue
                free_from = end
                match = texts[number][start:end]
                if (_value_length(match) if rule.assignment else len(match)) >= rule.least:
                    found[number].append((start, k, end))
        return [self._named(text, sorted(spans)) for text, spans in zip(texts, found)]

    def _named(self, text: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[str, int, int]]:
        if not spans:
            return []
        # Bytes that continue a character do not count.
        points = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
        return [(self.rules[k].kind, int(points[start]), int(points[end])) for start, k, end in spans]


@lru_cache(maxsize=4)
def compiled(rules: tuple[SecretRule, ...]) -> SecretScanner:
    """The scanner of a set of rules; compiling takes seconds, so it is kept."""
    return SecretScanner(rules)


def with_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """doc_id and secrets (array of kind, start, end) of every row of `docs` (doc_id, text).

    Each rule's matches are leftmost and do not overlap each other; different
    rules may overlap. Offsets are code points, end exclusive. A null text
    counts as empty. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(compiled(rules))

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch]
            found, start, size = [], 0, 0
            for k, text in enumerate(texts):
                size += len(text)
                if size > BYTES_AT_ONCE:
                    found += shared.value.spans(texts[start : k + 1])
                    start, size = k + 1, 0
            found += shared.value.spans(texts[start:]) if start < len(texts) else []
            yield pd.Series([[{"kind": kind, "start": a, "end": b} for kind, a, b in spans] for spans in found])

    return docs.select("doc_id", F.pandas_udf(run, f"array<{_SPAN}>")("text").alias("secrets"))
