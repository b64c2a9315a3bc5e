"""The tree of shared beginnings against a plain computation on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from kindred.llm import conversation_trie
from kindred.llm.tables import Workspace

SCHEMA = "conv_id long, turn long, role string, text string, block int, path_a string, owned int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Expected rows for {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    below = {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        sums = [below[x] for x in children[path]]
        below[path] = (sum(x[0] for x in sums) or 1, own + sum(x[1] for x in sums))
    rows = []
    for path, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(path))
        rows.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children[path]), *below[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def test_matches_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "RUN", 3)
    draw = random.Random(3)
    rows, expected = [], {}
    for c in [-3, *range(5, 90)]:  # few different texts, so that long beginnings are shared
        turns = [(None if draw.random() < 0.1 else "user", draw.choice(["hé", "yes", None, "", "a" * 40])) for _ in range(draw.choice([1, 2, 3, 4, 8, 9, 16, 17]))]
        if c % 3 == 0:
            turns = [("user", "hi"), ("bot", "hello"), ("user", "yes")][: draw.randint(1, 3)] + turns[:draw.randint(0, 2)]
        numbers = [None if k == 0 and c % 2 else k for k in range(len(turns))]
        rows += [(c, n, *t, 1, "x", 2) for n, t in zip(numbers, turns)]
        expected[c] = [(r or "", t or "") for r, t in turns]
    rows += [(1000, 4, "b", "x", 1, "x", 2), (1000, 4, "a", "y", 1, "x", 2), (1000, 4, "a", "y", 1, "x", 2), (None, 1, "user", "hi", 1, "x", 2)]
    expected |= {1000: [("a", "y"), ("a", "y"), ("b", "x")], 2000: [], 2001: []}
    draw.shuffle(rows)
    turns, more = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(2000,), (2001,), (5,), (None,)], "conv_id long")
    for width in (3, 8):
        got = conversation_trie.prefix_trie(turns, Workspace(spark, "trie"), more, width).collect()
        assert sorted(map(tuple, got)) == plain_trie(expected)


def test_no_turns(spark):
    turns, more = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(4,), (3,)], "conv_id long")
    assert conversation_trie.prefix_trie(turns, Workspace(spark, "trie")).collect() == []
    got = conversation_trie.prefix_trie(turns, Workspace(spark, "trie"), more).collect()
    assert list(map(tuple, got)) == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
