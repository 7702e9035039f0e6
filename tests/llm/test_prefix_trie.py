"""The conversation trie against one built in plain Python. All conversations here are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from punchcard.llm import prefix_trie as pt


def _expected(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[conversations[c][:d]].append(c)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, out = {}, {}, {}
    for path in sorted(members, key=len, reverse=True):
        words = len(path[-1][1].split()) if path else 0
        leaves[path] = sum(leaves[p] for p in children[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[p] for p in children[path])
        above = members[path[:-1]][0] if path else None
        ends = [c for c in members[path] if len(conversations[c]) == len(path)]
        out[members[path][0], len(path)] = (above, len(members[path]), len(children[path]), leaves[path], saved[path], ends)
    return out


def _compare(turns, conversations, known=None, **sizes):
    trie, ends = pt.prefix_trie(turns, known, **sizes)
    expected = _expected(conversations)
    columns = ["parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    got = {(r.conv_id, r.depth): tuple(r[c] for c in columns) for r in trie.collect()}
    assert got == {node: values[:-1] for node, values in expected.items()}
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in pt.end_digests(ends).collect()}
    assert digests == {n: hashlib.sha256(",".join(map(str, v[-1])).encode()).hexdigest() for n, v in expected.items() if v[-1]}


def test_random_conversations(spark):
    """Several shards, one opening that a third of all conversations share, and many equal conversations."""
    rng = random.Random(3)
    conversations = {}
    for c in rng.sample(range(-500, 100_000), 1_000):
        opening = [("system", "be kind to all")] if rng.random() < 0.4 else []
        conversations[c] = tuple(opening + [(rng.choice(["user", "tool"]), rng.choice("abc") * rng.randint(1, 2)) for _ in range(rng.randint(1, 6))])
    rows = [(c, i, *turn) for c, own in conversations.items() for i, turn in enumerate(own)]
    rng.shuffle(rows)
    _compare(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), conversations, shard=64)


def test_odd_conversations(spark):
    rows = [
        (1, None, None, "first"), (1, 0, "user", None), (2, 0, "", "first"), (2, 0, "", "first"), (3, 5, "", "first"), (None, 0, "user", "lost"),
        *((4, i, "user", "on and on") for i in range(3_000)),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"path": F.lit(1), "shard": F.lit(2)})
    conversations = {
        1: (("", "first"), ("user", "")), 2: (("", "first"), ("", "first")), 3: (("", "first"),), 4: (("user", "on and on"),) * 3_000, 9: (),
    }
    _compare(turns, conversations, spark.createDataFrame([(9,), (9,), (1,), (None,)], "conv_id long"))
    trie, ends = pt.prefix_trie(turns.limit(0))
    assert trie.count() == ends.count() == 0
