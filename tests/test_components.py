"""Components of chains, stars and random graphs."""

from __future__ import annotations

import random

from cohortkit.operators.graph import bipartite_components, connected_components


def test_long_chain_is_one_component(spark):
    # Nodes in an order that keeps the smallest id next to the largest.
    order = [i // 2 if i % 2 == 0 else 400 - i // 2 for i in range(401)]
    rows = [(f"{n:04d}", i) for i, n in enumerate(order)] + [(f"{n:04d}", i + 1) for i, n in enumerate(order)]
    found = bipartite_components(spark.createDataFrame(rows, "node string, via int"), "node", "via").collect()
    assert {(r.component_id, r.component_size) for r in found} == {("0000", 401)}
    assert len(found) == 401


def test_random_graph_matches_union_find(spark):
    draw = random.Random(5)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(7, 7), (1, 2), (2, 1), (1, 2)]
    root = list(range(300))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    linked = {x for a, b in edges if a != b for x in (a, b)}
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    # The smallest node of a star has no row of its own.
    assert {r.node: r.component_id for r in got} == {x: find(x) for x in linked if find(x) != x}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
