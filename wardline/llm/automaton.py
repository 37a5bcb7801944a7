"""Several regular expressions compiled into one deterministic automaton over bytes.

Supported: literals, escapes, [classes] with ranges, (groups), |, ?, *, + and
{m}, {m,} or {m,n}. Expressions are ASCII and must not match the empty text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}


class _Parser:
    """Turns an expression into nested tuples: chars, cat, alt and rep."""

    def __init__(self, pattern: str, ignore_case: bool):
        self.rest = list(pattern)[::-1]
        self.ignore_case = ignore_case

    def chars(self, found: set[int]) -> tuple:
        if self.ignore_case:
            found = found | {ord(f(chr(c))) for c in found for f in (str.lower, str.upper)}
        return ("chars", frozenset(found))

    def one(self) -> int:
        c = self.rest.pop()
        if c == "\\":
            c = self.rest.pop()
            c = _ESCAPES.get(c, c)
        return ord(c)

    def alternatives(self) -> tuple:
        found = [self.sequence()]
        while self.rest and self.rest[-1] == "|":
            self.rest.pop()
            found.append(self.sequence())
        return ("alt", found)

    def sequence(self) -> tuple:
        found = []
        while self.rest and self.rest[-1] not in "|)":
            found.append(self.repeated(self.atom()))
        return ("cat", found)

    def atom(self) -> tuple:
        if self.rest[-1] == "(":
            self.rest.pop()
            inner = self.alternatives()
            self.rest.pop()
            return inner
        if self.rest[-1] != "[":
            return self.chars({self.one()})
        self.rest.pop()
        found: set[int] = set()
        while self.rest[-1] != "]":
            low = high = self.one()
            if self.rest[-1] == "-" and self.rest[-2] != "]":
                self.rest.pop()
                high = self.one()
            found.update(range(low, high + 1))
        self.rest.pop()
        return self.chars(found)

    def repeated(self, inner: tuple) -> tuple:
        if not self.rest or self.rest[-1] not in "?*+{":
            return inner
        sign = self.rest.pop()
        if sign != "{":
            return ("rep", inner, int(sign == "+"), 1 if sign == "?" else None)
        text = ""
        while (c := self.rest.pop()) != "}":
            text += c
        low, comma, high = text.partition(",")
        return ("rep", inner, int(low), (int(high) if high else None) if comma else int(low))


def _reversed(node: tuple) -> tuple:
    kind = node[0]
    if kind == "chars":
        return node
    if kind == "rep":
        return (kind, _reversed(node[1]), *node[2:])
    parts = [_reversed(p) for p in node[1]]
    return (kind, parts[::-1] if kind == "cat" else parts)


class _Graph:
    """A nondeterministic automaton: moves on characters, and free moves."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset, int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, node: tuple, start: int) -> int:
        """Adds an expression after a state; gives the state where it ends."""
        if node[0] == "chars":
            end = self.state()
            self.moves[start].append((node[1], end))
            return end
        if node[0] == "cat":
            for part in node[1]:
                start = self.add(part, start)
            return start
        if node[0] == "alt":
            end = self.state()
            for part in node[1]:
                self.free[self.add(part, start)].append(end)
            return end
        _, inner, low, high = node
        for _ in range(low):
            start = self.add(inner, start)
        if high is None:
            loop, end = self.state(), self.state()
            self.free[start].append(loop)
            self.free[self.add(inner, loop)].append(loop)
            self.free[loop].append(end)
            return end
        end = self.state()
        self.free[start].append(end)
        for _ in range(high - low):
            start = self.add(inner, start)
            self.free[start].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset:
        found, todo = set(states), list(states)
        while todo:
            for nxt in self.free[todo.pop()]:
                if nxt not in found:
                    found.add(nxt)
                    todo.append(nxt)
        return frozenset(found)


@dataclass
class Automaton:
    """next_state[state, byte], and per state a bitmask of the expressions that end there; state 0 is the start."""

    next_state: np.ndarray
    ends: np.ndarray


def compile_patterns(patterns: list[tuple[str, bool]], anywhere: bool = True, backwards: bool = False) -> Automaton:
    """One minimal automaton for all (expression, ignore case) pairs.

    With `anywhere`, matches may start at every byte; otherwise only at the
    first. With `backwards`, it reads the text from a match's end to its start.
    """
    graph = _Graph()
    start, accepting = graph.state(), {}
    for k, (pattern, ignore_case) in enumerate(patterns):
        tree = _Parser(pattern, ignore_case).alternatives()
        first = graph.state()
        graph.free[start].append(first)
        accepting[graph.add(_reversed(tree) if backwards else tree, first)] = 1 << k

    # Bytes that no expression tells apart share a column.
    sets = {chars for moves in graph.moves for chars, _ in moves}
    kinds: dict[tuple, int] = {}
    column = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)])
    samples = [int(np.flatnonzero(column == k)[0]) for k in range(len(kinds))]

    # Subset construction.
    begin = graph.closure({start})
    known, todo, rows = {begin: 0}, [begin], []
    for states in todo:
        row = []
        for byte in samples:
            reached = {end for s in states for chars, end in graph.moves[s] if byte in chars}
            target = graph.closure(reached | {start} if anywhere else reached)
            if target not in known:
                known[target] = len(known)
                todo.append(target)
            row.append(known[target])
        rows.append(row)
    table = np.array(rows)
    ends = np.array([sum(accepting.get(s, 0) for s in states) for states in todo])

    # Minimisation: split groups of states until no byte tells two of a group apart.
    _, group = np.unique(ends, return_inverse=True)
    while True:
        _, first, finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_index=True, return_inverse=True)
        if len(first) == group.max() + 1:
            break
        group = finer.ravel()
    _, first = np.unique(group, return_index=True)
    order = np.argsort(first)
    rank = np.argsort(order)
    merged = rank[group[table[first[order]]]]
    return Automaton(merged[:, column].astype(np.uint16), ends[first[order]])


def scan(automaton: Automaton, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Read every text once, side by side; returns text number, end offset and expression bits of every match end."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-lengths, kind="stable")
    begins = (np.cumsum(lengths) - lengths)[order]
    longest_first = lengths[order]
    table = automaton.next_state.ravel()
    accepts = automaton.ends > 0
    state = np.zeros(len(texts), np.int64)
    found = []
    active = len(texts)
    for at in range(int(lengths.max(initial=0))):
        while longest_first[active - 1] <= at:
            active -= 1
        now = table[state[:active] * 256 + data[begins[:active] + at]]
        state[:active] = now
        hits = np.flatnonzero(accepts[now])
        if len(hits):
            found.append((order[hits], np.full(len(hits), at + 1), automaton.ends[now[hits]]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found))
