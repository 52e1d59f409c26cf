"""The prefix trie against a plain one. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from tempolake.llm import prefixes
from tempolake.llm.prefixes import id_digests, prefix_trie, with_parents


def plain_trie(talks):
    members, children = {}, {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, out = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        own, below = members[node], children.get(node, [])
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(own) - 1) * words
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out[min(own), len(node)] = (parent, len(own), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
    return out


def trie_of(spark, talks, **more):
    rows = [(c, i * 3, role, text, 5, "z") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, x int, block string")
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie(turns, **more).collect()}


def test_equals_a_plain_trie(spark):
    rng = random.Random(2)
    said = [("user", "hello there"), ("assistant", "hello there"), ("user", ""), ("user", "tell me\tmore, please"), ("system", "é漢 short")]
    talks = {c: [rng.choice(said[: rng.randint(1, 5)]) for _ in range(rng.choice([1, 2, 5, 7, 8, 9, 16, 17, 30]))] for c in range(3, 150)}
    talks |= {c: list(talks[3]) for c in range(200, 260)}
    # two long ones that part late, spread over several chunks
    talks[900], talks[901] = [rng.choice(said) for _ in range(1500)], []
    talks[902] = talks[900][:1200] + [("user", "bye")]
    silent = spark.createDataFrame([(901,), (901,), (5,), (None,)], "conv_id long")
    assert trie_of(spark, talks, conversations=silent) == plain_trie(talks)


def test_odd_turns(spark):
    # two turns with the same number, missing roles, texts and ids, and rows that repeat
    rows = [(1, None, None, "first"), (1, 0, "user", None), (2, None, "", "first"), (2, 7, "user", ""), (None, 1, "user", "lost"), (4, 1, "a", "b"), (4, 1, "a", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.depth): (r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in prefix_trie(turns).collect()}
    assert got == {(1, 0): (3, 2, 2, 1), (1, 1): (2, 1, 1, 1), (1, 2): (2, 0, 1, 0), (4, 1): (1, 1, 1, 0), (4, 2): (1, 0, 1, 0)}
    assert prefix_trie(turns.limit(0)).count() == 0


def test_digests_of_many_ids_in_runs(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "RUN", 7)
    ends = spark.range(5000).selectExpr("id % 3 * (id % 2) AS x", "5L AS y", "id AS conv_id")
    got = {r.x: r.digest for r in id_digests(ends).collect()}
    for x in range(3):
        ids = ",".join(str(i) for i in range(5000) if i % 3 * (i % 2) == x)
        assert got[x] == hashlib.sha256(ids.encode()).hexdigest()


def test_parents_of_crowded_and_other_nodes(spark):
    nodes = spark.createDataFrame([(i, None if i == 0 else (i - 1) // 3) for i in range(40)], "x long, px long").selectExpr("*", "px AS py")
    parents = spark.createDataFrame([(i, i, i * 10, 3 - i % 2) for i in range(13)], "px long, py long, parent_conv_id long, n_children long")
    got = {r.x: r.parent_conv_id for r in with_parents(nodes, parents, crowded=4).collect()}
    assert got == {i: None if i == 0 else (i - 1) // 3 * 10 for i in range(40)}
