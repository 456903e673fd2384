"""The prefix trie against a plain one built from tuples of turns."""

import hashlib
import random

import pytest

from fitforge.llm import tries


def plain_trie(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(n[:-1] == node for n in members if n),
            sum(n not in parents for n in below), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_turns", [50, 1_000_000])
def test_trie_of_shared_openings(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(tries, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(tries, "PIECE", 7)
    rng = random.Random(1)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["hé", "b", "", "c d"]))  # made-up turns
    conversations = {i: [turn() for _ in range(rng.randrange(6))] for i in range(120)}
    conversations |= {1000 + i: [("user", "same")] * 3 for i in range(90)}  # copies of one conversation
    conversations |= {2000 + i: [("user", "same")] * 3 + [("user", f"{i}")] for i in range(20)}
    conversations |= {-1: [("user", "same")] * 40, 3000: [("user", "same")] * 39 + [("x", "y")], 3001: []}
    rows = [(c, t, *what, "x") for c, turns in conversations.items() for t, what in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    out = tries.prefix_nodes(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string"), ids)
    assert sorted(map(tuple, out.collect()), key=str) == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, "a"), (1, 0, "u", None), (2, 0, "u", ""), (2, None, "", "a"), (3, 5, "u", "b"), (3, 5, "u", "b"), (None, 0, "u", "a")]
    out = tries.prefix_nodes(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert sorted(map(tuple, out.collect()), key=str) == plain_trie({1: [("", "a"), ("u", "")], 2: [("", "a"), ("u", "")], 3: [("u", "b")] * 2})
    assert tries.prefix_nodes(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
