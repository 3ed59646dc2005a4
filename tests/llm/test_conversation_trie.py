"""The trie of branched conversations against rebuilt ones."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riskloom.llm import conversation_trie
from riskloom.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, node_low string"


def _trie(table):
    """Every ten conversations branch off from the first of them."""
    conv = F.col("conv_id")
    found = prefix_trie(table, conv - conv % 10, F.crc32(conv.cast("string")) % 6).collect()
    return sorted(map(tuple, found), key=lambda r: (r[0], r[1]))


def _expected(rows):
    stored = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            stored[conv].append((turn is not None, turn or 0, role or "", text or ""))
    stored = {conv: [t[2:] for t in sorted(turns)] for conv, turns in stored.items()}
    rebuilt = {}
    for conv, turns in stored.items():
        shared = zlib.crc32(str(conv).encode()) % 6
        rebuilt[conv] = tuple(stored.get(conv - conv % 10, [])[:shared] + turns[shared:])
    members = defaultdict(list)
    for conv in sorted(rebuilt):
        for depth in range(len(rebuilt[conv]) + 1):
            members[rebuilt[conv][:depth]].append(conv)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in convs if len(rebuilt[c]) == len(node))
        found.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node],
                      sum(not children[n] for n in below),
                      sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), sha256(ends.encode()).hexdigest()))
    return sorted(found)


def _conversations(seed, count, words):
    """Made-up chats of a few words, so that many begin alike."""
    chosen = random.Random(seed)
    return [(conv, turn, chosen.choice(["user", "user", None]), chosen.choice(words))
            for conv in chosen.sample(range(60), count) for turn in range(chosen.randint(1, 9))]


@pytest.mark.parametrize("block, hot", [(1024, 10_000), (2, 10**9)])
def test_trie(spark, monkeypatch, block, hot):
    monkeypatch.setattr(conversation_trie, "_BLOCK", block)
    monkeypatch.setattr(conversation_trie, "_CHUNK", block)
    monkeypatch.setattr(conversation_trie, "_MOST_HOT", hot)
    rows = _conversations(1, 45, ["yes", "né", "", None]) + [(None, 1, "user", "lost"), (200, None, "user", "x"), (200, 0, "a", "y")]
    # One conversation is far longer than a task's share of the turns.
    rows += [(201, turn, "user", f"turn {turn % 7}") for turn in range(300)]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA).repartition(3)
    assert _trie(table) == _expected(rows)
    assert _trie(table.limit(0)) == []


def test_copies_share_every_node(spark):
    rows = [(10 * conv, turn, "user", "hello") for conv in range(30) for turn in range(4)]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA)
    assert _trie(table) == _expected(rows)
