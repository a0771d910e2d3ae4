"""The tree of shared beginnings against a plain dictionary of all prefixes."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from lexlink.llm import prefix_tree


def expected_nodes(conversations):
    """All nodes of ``{conv_id: [(role, text), ...]}``, worked out one prefix at a time."""
    members, enders, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        turns = tuple(turns)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[:d - 1]].add(turns[:d])
        enders[turns].append(conv)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * words
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                   leaves[node], saved[node], hashlib.sha256(",".join(map(str, sorted(enders[node]))).encode()).hexdigest())
                  for node, convs in members.items())


def made_up_turns(seed, n):
    """Rows of (conv_id, turn, role, text) invented for the test, with repeats, nulls and one very long conversation."""
    pick = random.Random(seed)
    rows = []
    for conv in range(n):
        turns = [(pick.choice(["user", "user", "bot", None]), pick.choice(["a b", "c", "", None, "a b  c", "é"]))
                 for _ in range(pick.choice([1, 2, 3, 4, 9]))]
        if conv % 3 == 0:
            turns = [("user", "the same question"), ("bot", "the same answer")]
        if conv == 7:
            turns = turns * 60
        rows += [(conv, None if t == 0 else t, role, text) for t, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    return rows


def in_order(rows):
    found = defaultdict(list)
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        found[conv].append((role or "", text or ""))
    return found


@pytest.mark.parametrize("shard_turns,cells,listed", [(30, 5, 2), (200, 1000, 1000), (prefix_tree.SHARD_TURNS,) * 3])
def test_nodes_equal_those_of_a_plain_tree(spark, monkeypatch, shard_turns, cells, listed):
    for name, value in (("SHARD_TURNS", shard_turns), ("CELLS", cells), ("LISTED", listed)):
        monkeypatch.setattr(prefix_tree, name, value)
    rows = made_up_turns(3, 150)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = prefix_tree.shared_beginnings(prefix_tree.gather_turns(turns))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == expected_nodes(in_order(rows))


def test_conversations_without_turns_and_empty_tables(spark):
    key = "conv_id long, turns array<struct<id: binary, words: int>>, shard string"
    got = prefix_tree.shared_beginnings(spark.createDataFrame([(12, [], "x"), (9, [], "y")], key)).collect()
    assert list(map(tuple, got)) == [(9, 0, None, 2, 0, 1, 0, hashlib.sha256(b"9,12").hexdigest())]
    assert prefix_tree.shared_beginnings(spark.createDataFrame([], key)).count() == 0
