"""Conversation beginnings against a plain count. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from autoledger.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, path int, n_convs string"


def expected(conversations):
    """One tuple for each distinct beginning, by listing all of them."""
    members, below = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, len(turns)))
            if depth:
                below[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in below[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = sum(saved[child] for child in below[node]) + (len(members[node]) - 1) * words
    found = []
    for node, ids in members.items():
        ends = ",".join(str(conv_id) for conv_id, size in sorted(ids) if size == len(node))
        parent = min(members[node[:-1]])[0] if node else None
        found.append((min(ids)[0], len(node), parent, len(ids), len(below[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def trie(spark, conversations, extra=()):
    rows = [(conv_id, n, *turn, 7, "x") for conv_id, turns in conversations.items() for n, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows + list(extra), TURNS)
    ids = spark.createDataFrame([(conv_id,) for conv_id in conversations], "conv_id long")
    return sorted(map(tuple, prefix_trie.prefix_trie(frame, ids).collect()), key=str)


@pytest.mark.parametrize("shard_turns, ids_at_once", [(500_000, 50_000), (15, 3)])
def test_nodes_are_those_of_a_plain_count(spark, monkeypatch, shard_turns, ids_at_once):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", ids_at_once)
    draw = random.Random(2)
    turns = [("user", "a b"), ("user", "a"), ("bot", "a"), ("", ""), ("bot", "c  d\ne")]
    conversations = {n: [draw.choice(turns) for _ in range(draw.randint(0, 5))] for n in range(-3, 60)}
    # A third of all conversations are the same, and one is very long.
    conversations |= {n: [turns[0], turns[2], turns[4]] for n in range(100, 130)}
    conversations[200] = [draw.choice(turns) for _ in range(400)]
    assert trie(spark, conversations) == expected(conversations)


def test_nulls_count_as_empty_and_turns_without_a_number_come_first(spark):
    extra = [(9, None, None, None, 1, None), (None, 1, "user", "lost", 1, None)]
    found = trie(spark, {9: [("user", "one")], 10: [("", ""), ("user", "one")], 11: []}, extra)
    assert found == expected({9: [("", ""), ("user", "one")], 10: [("", ""), ("user", "one")], 11: []})


def test_no_conversations_have_no_nodes(spark):
    assert trie(spark, {}) == []
