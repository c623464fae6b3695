"""Nodes of the trie against a plain one built from all beginnings."""

import hashlib
import re

import numpy as np
import pytest

from smolt.llm import prefix_trie

KIND = "conv_id long, turns array<struct<role string, text string>>"


def brute(rows):
    members = {}
    for conv_id, turns in rows:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append((conv_id, len(path) == depth))
    below = {node: [x for x in members if len(x) == len(node) + 1 and x[: len(node)] == node] for node in members}

    def totals(node):
        inner = [totals(x) for x in below[node]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        return sum(x[0] for x in inner) or 1, sum(x[1] for x in inner) + (len(members[node]) - 1) * words

    found = []
    for node, inside in members.items():
        ends = ",".join(str(i) for i in sorted(i for i, end in inside if end))
        above = min(i for i, _ in members[node[:-1]]) if node else None
        found.append((min(i for i, _ in inside), len(node), above, len(inside), len(below[node]), *totals(node),
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def found(conversations):
    return sorted((tuple(r) for r in prefix_trie.trie(conversations).collect()), key=str)


@pytest.mark.parametrize("size", [250_000, 60])
def test_made_up_conversations(spark, monkeypatch, size):
    """Made-up turns with many shared beginnings and one conversation that a third of all ids have; also in many ranges."""
    monkeypatch.setattr(prefix_trie, "RANGE_SIZE", size)
    rng = np.random.default_rng(size)
    turn = lambda: (("user", "assistant")[rng.integers(2)], ("yes", "no\n no", "why is that ?", "")[rng.integers(4)])
    rows = [(int(i) - 50, [turn() for _ in range(rng.integers(0, 7))]) for i in rng.permutation(300)]
    same = [("user", "hello there"), ("assistant", "hi")]
    rows += [(1000 + i, same) for i in range(150)] + [(2000 + i, [*same, turn()]) for i in range(20)]
    assert found(spark.createDataFrame(rows, KIND).repartition(3)) == brute(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, []), (3, [(None, None)]), (4, [("", "")]), (4, [("", "")]), (5, [("a", "b")]), (6, [("", "ab")]),
            (7, [("user", "word " * 20000)] * 30), (8, [("user", "word " * 20000)] * 29)]
    wide = spark.createDataFrame([(*r, 1) for r in [*rows, (None, [("a", "b")])]], KIND + ", depth int")
    assert found(wide) == brute(rows)
    assert found(wide.limit(0)) == []
