"""The conversation trie against one built with plain dictionaries. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from wardline.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, above string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    rows = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(own), len(node), parent, len(own), len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


def found(spark, own, **kwargs) -> list[tuple]:
    rows = [(c, k, role, text, "extra") for c, turns in own.items() for k, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    return sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA), **kwargs).collect()), key=str)


def test_random_conversations_with_many_shared_openings(spark):
    draw = random.Random(3)
    turns = [("user", "a b"), ("user", ""), ("assistant", "a b"), ("", " one  two\nthree")]
    conversations = {c: [draw.choice(turns) for _ in range(draw.randint(1, 5))] for c in range(0, 900, 3)}
    # Copies of one long conversation, and a conversation that leaves it near its end.
    long = [("user", f"word {k}") for k in range(120)]
    conversations |= {c: long for c in range(5000, 15000, 250)} | {1: long[:118] + [("user", "other")], 2: long[:60]}
    assert found(spark, conversations) == plain_trie(conversations)


def test_conversations_without_turns_end_at_the_root(spark):
    some = {4: [("user", "x")], 9: [("user", "x"), ("user", "y")]}
    ids = spark.createDataFrame([(2,), (4,), (None,), (2,)], "conv_id long")
    assert found(spark, some, conversations=ids.union(spark.createDataFrame([(9,)], "conv_id long"))) == plain_trie(some | {2: []})


def test_nulls_ties_and_repeated_rows(spark):
    rows = [
        (1, None, None, None, "x"), (1, 3, "user", "b", "x"), (1, 3, "user", "b", "x"),
        (2, 0, "", "", "x"), (2, 1, "user", "b", "x"), (2, 2, "user", "b", "x"), (None, 1, "user", "lost", "x"),
    ]
    nodes = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((n.depth, n.conv_id, n.n_convs, n.saved_tokens) for n in nodes) == [(0, 1, 2, 2), (1, 1, 2, 2), (2, 1, 2, 2), (3, 1, 2, 1)]


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
