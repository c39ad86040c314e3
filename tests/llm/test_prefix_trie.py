"""The tree of shared beginnings against a plain one, on conversations made up for this test."""

import hashlib
import random
from collections import defaultdict

from profitloom.llm import prefix_trie as module
from profitloom.llm.prefix_trie import prefix_trie, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def brute_force(conversations):
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *totals[node],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, m in members.items()}


def test_equals_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(module, "IDS_IN_A_ROW", 3)
    rng = random.Random(5)
    conversations = {c: tuple((rng.choice(["user", ""]), rng.choice(["a", "bb", ""])) for _ in range(rng.choice([1, 2, 3, 9]))) for c in range(1, 60)}
    conversations |= {c: (("user", "same"),) * 2 for c in range(100, 120)} | {200: (), -7: (("user", "long " * 100_000),)}
    conversations[300] = tuple(("user", str(i)) for i in range(40))  # a chain without branches
    rows = [(c, t - 1 if t else None, r or None, x or None, "extra") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    want = brute_force(conversations)
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_no_conversation_gives_no_row(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_totals_of_several_trees(spark):
    rng = random.Random(2)
    parent = {i: None if i < 3 else rng.choice([i - 1, rng.randrange(i)]) for i in range(200)}

    def key(i):
        return None if i is None else i.to_bytes(2, "big")

    tree = spark.createDataFrame([(key(i), key(p), i) for i, p in parent.items()], "node binary, parent binary, v long")
    want = dict.fromkeys(parent, 0)
    for i in parent:
        up = i
        while up is not None:
            want[up] += i
            up = parent[up]
    assert {int.from_bytes(r.node): r.total_v for r in subtree_totals(tree, ["v"]).collect()} == want
