"""Measurements of a text that rules and classifiers share.

Words are runs of anything but ASCII blanks, lines are cut at line feeds.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np

WINDOW_WORDS = 5
_BLANKS = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = b"0123456789"


class TextMeasures(NamedTuple):
    """Counts of one text; characters are code points."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_upper: int
    n_digits: int
    n_other_marks: int
    n_distinct_words: int
    n_top_word: int


def _count(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def repeated_window_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """Words inside windows of `width` words that occur more than once in the text, first occurrences included."""
    windows = list(zip(*(words[k:] for k in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    repeated = np.array([counts[w] > 1 for w in windows])
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k : k + len(windows)] |= repeated
    return int(covered.sum())


def measure(text: str | None) -> TextMeasures:
    """All measurements of one text; a null text has none of anything."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    counts = Counter(words)
    letters, digits, symbols, blanks = (_count(raw, c) for c in (_LETTERS, _DIGITS, _SYMBOLS, _BLANKS))
    return TextMeasures(
        n_words=len(words),
        word_chars=len(text or "") - blanks,
        n_symbols=symbols,
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=repeated_window_words(words),
        n_lines=len(lines),
        n_upper=_count(raw, _UPPER),
        n_digits=digits,
        n_other_marks=len(raw) - letters - digits - symbols - blanks,
        n_distinct_words=len(counts),
        n_top_word=max(counts.values(), default=0),
    )
