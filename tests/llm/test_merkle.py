"""Hash trees and proofs against plain Python, on documents made up for these tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortkit.llm.merkle import document_leaves, folded_root, leaf_digest, proof_digest, prove

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, tree string, hash string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def plain_tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and the siblings before and after each leaf's way up."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + arity, len(nodes))) for at in range(0, len(nodes), arity)]
        for run in runs:
            for i in run:
                for j in under[i]:
                    paths[j].append(("".join(nodes[k] for k in run if k < i), "".join(nodes[k] for k in run if k > i)))
        under = [[j for i in run for j in under[i]] for run in runs]
        nodes = [sha(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


def plain_proofs(rows: list[tuple], arity: int) -> list[tuple]:
    trees = defaultdict(list)
    for row in rows:
        trees[row[1]].append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: plain_tree([x[2] for x in sorted(trees[s])], arity) for s in names}
    root, upper = plain_tree([built[s][0] for s in names], arity)
    return sorted(((x[1] if x[0] else None, x[2], built[s][0], root, path + above) for s, above in zip(names, upper)
                   for x, path in zip(sorted(trees[s]), built[s][1])), key=str)


def documents() -> list[tuple]:
    """A hot source, single rows, sources named by nothing or by null, repeated rows and nulls in every column."""
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", "en", i, f"text\n{i} é", "l", "t", "h") for i in range(140)]
    rows += [(900, "", "en", 1, "", "l", "t", "h"), (901, None, None, None, None, "l", "t", "h"), (902, "Ünder", "", 0, "x" * 100_000, "l", "t", "h")]
    return rows + [rows[5], rows[5], (None, "hot", "en", 1, "a", "l", "t", "h"), (7, "hot", "en", 1, "other", "l", "t", "h")]


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_proofs_equal_plain_python(spark, arity):
    docs = spark.createDataFrame(documents(), SCHEMA).repartition(5)
    proved = prove(document_leaves(docs), arity)
    got = proved.select("row.doc_id", "leaf", "subroot", "root", F.transform("path", lambda s: F.struct(s["left"], s["right"])))
    found = [(*r[:4], [tuple(s) for s in r[4]]) for r in got.collect()]
    assert sorted(found, key=str) == plain_proofs(documents(), arity)


def test_a_changed_row_no_longer_folds_to_the_root(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    other = leaf_digest("doc_id", "source", "lang", "n_chars", F.concat("text", F.lit("!")))
    rows = prove(document_leaves(docs, ["doc_id", other.alias("other")])).select(
        "root", "path", folded_root("leaf", "path").alias("same"), folded_root(F.col("row.other"), "path").alias("changed"),
        (F.col("leaf") == F.col("row.other")).alias("null_text"), proof_digest("path").alias("proof")).collect()
    assert all(r.same == r.root for r in rows)
    assert all((r.changed == r.root) == r.null_text for r in rows)
    assert all(r.proof == sha(*[s.left + s.right for s in r.path]) for r in rows)


def test_small_datasets(spark):
    assert prove(document_leaves(spark.createDataFrame([], SCHEMA))).collect() == []
    row = documents()[0]
    only = prove(document_leaves(spark.createDataFrame([row], SCHEMA))).first()
    assert (only.leaf, only.subroot, only.root, only.path) == (leaf(row), leaf(row), leaf(row), [])
