"""The prefix tree and subtree sums against brute-force versions. All turns are made up."""

import random
from hashlib import sha256

import numpy as np
import pytest

from textloom.llm import conversation_trie as trie
from textloom.llm.tree_sums import subtree_sums, subtree_sums_of

TURNS = "conv_id long, turn long, role string, text string, depth int, node string"
PAIR = "struct<a:long,b:long>"


def random_tree(draw, size, reach):
    """Parent of each node; a small ``reach`` gives long paths."""
    return [-1] + [draw.randint(max(0, i - reach), i - 1) for i in range(1, size)]


def plain_sums(parent, values):
    sums = list(values)
    for i in range(len(parent) - 1, 0, -1):
        sums[parent[i]] += sums[i]
    return sums


@pytest.mark.parametrize("size,reach", [(1, 1), (700, 1), (700, 3), (700, 700)])
def test_subtree_sums_in_one_task(size, reach):
    draw = random.Random(size + reach)
    parent = random_tree(draw, size, reach)
    depth = [0] * size
    for i in range(1, size):
        depth[i] = depth[parent[i]] + 1
    order = np.argsort(depth, kind="stable")
    place = np.argsort(order)
    up = np.array([-1 if parent[i] < 0 else place[parent[i]] for i in order])
    own, values = ([draw.randint(1, 9) for _ in range(size)] for _ in range(2))
    got = subtree_sums_of(up, np.array(depth)[order], np.array(plain_sums(parent, own))[order],
                          np.array(values)[order].reshape(-1, 1))
    assert got[place, 0].tolist() == plain_sums(parent, values)


@pytest.mark.parametrize("reach", [2, 200])
def test_subtree_sums_of_trees_too_heavy_for_a_task(spark, reach):
    draw = random.Random(reach)
    parent = random_tree(draw, 200, reach)
    paths = [[i] for i in range(200)]
    for path in paths:
        while parent[path[0]] >= 0:
            path.insert(0, parent[path[0]])
    values = [draw.randint(0, 9) for _ in parent]
    weight = plain_sums(parent, [1] * 200)
    nodes = spark.createDataFrame(
        [((i, -i), None if up < 0 else (up, -up), len(paths[i]) - 1, weight[i], i, values[i])
         for i, up in enumerate(parent)],
        f"node {PAIR}, parent {PAIR}, depth long, weight long, path_id long, value long")
    steps = spark.createDataFrame(
        [(i, d, (n, -n), None if d == 0 else (path[d - 1], -path[d - 1]))
         for i, path in enumerate(paths) for d, n in enumerate(path)],
        f"path_id long, depth long, node {PAIR}, parent {PAIR}")
    got = {r.node.a: r.value for r in subtree_sums(nodes, steps, ["value"], light=30).collect()}
    assert [got[i] for i in range(200)] == plain_sums(parent, values)


def brute_force(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    found = set()
    for prefix, convs in members.items():
        depth = len(prefix)
        below = [p for p in members if p[:depth] == prefix]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == depth)
        found.add((
            min(convs), depth, min(members[prefix[:-1]]) if depth else None, len(convs),
            sum(len(p) == depth + 1 for p in below),
            sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in below) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p),
            sha256(ends.encode()).hexdigest()))
    return found


def test_tree_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(trie, "PIECE", 7)
    draw = random.Random(2)
    said = ["", "yes", "no  no", "Yes", "a b\tc", "x" * 20_000]
    conversations = {i: [(draw.choice(["user", "tool"]), draw.choice(said[:3 + i % 4]))
                         for _ in range(draw.choice([1, 2, 3, 5]))] for i in range(-20, 120)}
    conversations |= {i: [("user", "hello there")] for i in range(200, 240)}
    conversations[500] = [("user", f"turn {i}") for i in range(150)]
    rows = [(conv, None if at == 0 else at, role or None, text or None, 1, "x")
            for conv, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", 1, "x"))
    conversations |= {900: [], 901: []}
    got = trie.conversation_trie(
        spark.createDataFrame(rows, TURNS).repartition(5),
        spark.createDataFrame([(900,), (901,), (0,), (None,)], "conv_id long")).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == brute_force(conversations)


def test_repeated_turns_and_no_conversations(spark):
    turns = spark.createDataFrame([(1, 1, "user", "twice", 0, "")] * 2, TURNS)
    assert sorted(r.depth for r in trie.conversation_trie(turns).collect()) == [0, 1, 2]
    assert trie.conversation_trie(turns.limit(0)).count() == 0
