"""The tree of shared openings against plain Python, on conversations made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from cohortkit.llm.turn_trie import Few, Full, Indexed, Node, RadixTree, opening_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string, n_convs string, seam string"


def plain_tree(openings: dict[int, tuple]) -> list[tuple]:
    """The expected rows for conversations given as tuples of (role, text)."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv_id, turns in openings.items():
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        joined = ",".join(map(str, sorted(ends[node])))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(children[node]), leaves[node], saved[node], hashlib.sha256(joined.encode()).hexdigest()))
    return sorted(out, key=str)


def conversations(seed: int = 2) -> list[tuple]:
    """Invented turns: shared and very long openings, repeated rows, nulls in every column."""
    draw = random.Random(seed)
    rows = []
    for conv_id in range(400):
        turns = [("user", f"hello {draw.choice('ab')} x"), ("bot", f"yes\n{draw.randrange(90)}"), ("user", draw.choice(["", None, "é é"]))]
        turns = turns[:draw.randrange(4)] + [("bot", "same words")] * draw.randrange(3)
        rows += [(conv_id, None if draw.random() < 0.05 else i, *t, "d", "n", "s") for i, t in enumerate(turns)]
    long = [(i, "user", f"turn {i}") for i in range(300)]
    rows += [(c, i, r, t, "d", "n", "s") for c in (500, 501, 70_000_000_000) for i, r, t in long[:c % 400 or 150]]
    return rows + rows[:5] + [(None, 1, "user", "nobody", "d", "n", "s"), (600, 1, None, None, "d", "n", "s")]


@pytest.mark.parametrize("partitions, tree_strings", [(1, 100_000), (5, 100_000), (3, 2), (7, 1)])
def test_equals_plain_python(spark, partitions, tree_strings):
    rows = conversations()
    named = defaultdict(list, {i: [] for i in (*range(400), 900)})
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            # Turns in the same place follow each other by the hash that also names them.
            role, text = role or "", text or ""
            name = hashlib.sha256(f"{len(role.encode())}:{role}{text}".encode()).hexdigest()[:32]
            named[conv_id].append((turn is not None, turn or 0, name, (role, text)))
    want = plain_tree({c: tuple(t[3] for t in sorted(turns)) for c, turns in named.items()})
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    others = spark.createDataFrame([(i,) for i in (*range(400), 900)], "conv_id long")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = opening_tree(turns, others, tree_strings).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, got), key=str) == want


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert opening_tree(empty).collect() == []
    only = opening_tree(empty, spark.createDataFrame([(3,), (None,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == plain_tree({3: ()})


def test_radix_tree_grows_and_finds_every_string():
    draw = random.Random(1)
    keys = [bytes(draw.choices(range(256 if i % 3 else 2), k=draw.randrange(6))) for i in range(3000)]
    tree = RadixTree()
    for key in keys:
        tree.insert(key, key)
    for key in keys:
        way = list(tree.way(key))
        assert way[-1].value == key == b"".join(n.run for n in way)


def test_layouts_widen_with_their_children():
    children, kinds = Few(), []
    for byte in range(256):
        children = children.put(byte, Node(bytes([byte])))
        kinds.append(type(children))
        assert all(children.get(b).run[0] == b for b in range(byte + 1)) and len(children.nodes) == byte + 1
    assert [kinds.count(k) for k in (Few, Indexed, Full)] == [16, 32, 208]
