"""Best inner products against a full comparison, on vectors made up for these tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from cohortkit.llm.pivot_search import LIMIT, best_matches, choose_pivots, pivot_table, scaled_vectors

SCHEMA = "vec_id long, embedding array<float>, score string, rank string, slice string"


def vectors(seed: int = 5) -> list[tuple]:
    """Clusters, ties, copies, huge and short vectors, and some that can't take part."""
    draw = random.Random(seed)
    centres = [[draw.uniform(-1, 1) for _ in range(6)] for _ in range(4)]
    found = [[x + draw.gauss(0, 0.05) for x in draw.choice(centres)] for _ in range(300)]
    found += [found[7]] * 60 + [[0.5] * 6] * 5 + [[1e30, -1e30, 3e5, 0.0, 0.0, 1.0]] * 2 + [[0.25, 0.5], [], [-0.001] * 6]
    odd = [None, [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5]
    rows = [(i, v, "s", "r", "x") for i, v in enumerate(found + odd)]
    return rows + [rows[0], rows[20], (None, found[0], "s", "r", "x"), (40, [-9.0] * 6, "s", "r", "x")]


def brute(rows: list[tuple], top: int, every: int, scale: int = 64) -> list[tuple]:
    usable = {}
    for i, v, *_ in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole = [max(-LIMIT, min(LIMIT, math.floor(scale * x))) for x in v]
            usable[i] = min(usable.get(i, whole), whole)
    out = []
    for q in usable:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def table(spark):
    as_floats = spark.createDataFrame(vectors(), SCHEMA).repartition(4).cache()
    return as_floats, [tuple(r) for r in as_floats.collect()]


@pytest.mark.parametrize("slice_rows, pivots, top", [(4096, 32, 20), (50, 3, 20), (7, 1, 2)])
def test_equals_a_full_comparison(table, slice_rows, pivots, top):
    frame, rows = table
    got = best_matches(frame, F.col("vec_id") % 10 == 0, top, pivots=pivots, slice_rows=slice_rows)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute(rows, top, 10)


def test_pivot_distances_are_those_of_the_vectors(spark, table):
    found = scaled_vectors(table[0].where("vec_id < 300"))
    pivots = choose_pivots(found, 4)
    assert len({tuple(p) for p in pivots}) == 4
    for r in pivot_table(found, pivots).limit(20).collect():
        assert r.away == pytest.approx([math.dist(r.vector, p) for p in pivots], rel=1e-6)


def test_tables_with_too_few_vectors(spark):
    find = lambda rows: best_matches(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert find([]) == [] == find([(10, [1.0], "", "", "")]) == find([(10, None, "", "", "")])
    assert [tuple(r) for r in find([(10, [], "", "", ""), (3, [], "", "", "")])] == [(10, 1, 3, 0)]
    assert [tuple(r) for r in find([(10, [1.0], "", "", ""), (3, [-1.0], "", "", "")])] == [(10, 1, 3, -4096)]
