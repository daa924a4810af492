"""A manifest of a dataset as a tree of hashes, and proofs that single rows belong to it.

The rows of each source form a tree: up to three neighbours are hashed into one
parent, level by level, until one node is left, the source's root. The roots of all
sources form one more tree, whose root stands for the whole dataset. A row's proof is
the list of its siblings on the way up. With it, anyone can recompute the root
from the row alone, and any change to the row gives another root.

A level joins its nodes with themselves: a node's siblings have the same index but
for the slot within the run of three. Then the nodes in slot zero, which have all
their siblings beside them, become the parents. Indices are unique, so a source with
most of the rows is spread evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.sources.storage import run_folder, write_table

ARITY = 3
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column | str) -> Column:
    """The SHA-256 of the concatenated texts, in lowercase hexadecimal digits."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*columns: Column | str) -> Column:
    """The hash of a row: each value as its length in bytes, a colon and the value, or ``-`` for a null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``index`` from 0 in the order of ``order`` within each ``tree``, and ``nodes``, the tree's size.

    Rows are dealt out by range, so each task numbers its own and adds what lies before them.
    """
    keys = ["tree", "order", "leaf"]
    ordered = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    ordered = write_table(ordered, run_folder(leaves.sparkSession, "merkle_leaves")).withColumn("part", F.shiftright("at", 33))
    sizes = ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("tree", "part", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                          F.sum("size").over(tree).alias("nodes"))
    return ordered.join(starts, ["tree", "part"]).withColumn("index", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def with_siblings(nodes: DataFrame, arity: int = ARITY) -> DataFrame:
    """``nodes`` with the hashes of their siblings before (``left``) and after them (``right``), each as one text."""
    slot = F.col("index") % arity
    out, found = nodes.withColumn("slot", slot), []
    for shift in range(1, arity):
        name = f"sibling_{shift}"
        other = nodes.select("tree", F.col("index").alias(name), F.col("hash").alias(f"hash_{shift}"))
        out = out.withColumn(name, F.col("index") - slot + (slot + shift) % arity).join(other, ["tree", name], "left").drop(name)
        found.append(((F.col("slot") + shift) % arity, F.col(f"hash_{shift}")))
    in_slot = lambda s: F.coalesce(*[F.when(at == s, h) for at, h in found], F.lit(""))
    side = lambda keep: F.concat(F.lit(""), *[F.when(keep(F.col("slot"), s), in_slot(s)).otherwise("") for s in range(arity)])
    return out.select(*nodes.columns, side(lambda own, s: own > s).alias("left"), side(lambda own, s: own < s).alias("right"))


def build_levels(leaves: DataFrame, arity: int = ARITY) -> list[DataFrame]:
    """The levels of all trees from the leaves up, each written as a table; a tree's last node is its root."""
    spark = leaves.sparkSession
    largest = leaves.agg(F.max("nodes")).first()[0] or 0
    levels, nodes = [], leaves
    while largest > 1:
        levels.append(write_table(with_siblings(nodes, arity), run_folder(spark, "merkle_level")))
        parents = levels[-1].where((F.col("index") % arity == 0) & (F.col("nodes") > 1))
        nodes = parents.select("tree", (F.col("index") / arity).cast("long").alias("index"),
                               digest("hash", "right").alias("hash"), F.ceil(F.col("nodes") / arity).alias("nodes"))
        largest = -(-largest // arity)
    return [*levels, write_table(nodes.withColumns({"left": F.lit(""), "right": F.lit("")}), run_folder(spark, "merkle_level"))]


def roots(levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``hash`` of the last node of each tree."""
    tops = [level.where("nodes = 1").select("tree", "hash") for level in levels]
    out = tops[0]
    for top in tops[1:]:
        out = out.unionByName(top)
    return out


def with_paths(levels: list[DataFrame], above: DataFrame, arity: int = ARITY) -> DataFrame:
    """The leaves with ``path``: their siblings on each level, then the path that ``above`` has for their tree.

    Paths are made from the top down, so each level joins only its own nodes with their parents. All but the
    leaves' are written as tables, which keeps the plans of deep trees short.
    """
    extra = [c for c in above.columns if c not in ("tree", "path")]
    known = None
    for level in reversed(levels):
        done = level.where("nodes = 1").join(above, "tree")
        if known is not None:
            parents = known.select("tree", F.col("index").alias("parent"), F.col("path").alias("rest"), *extra)
            below = level.where("nodes > 1").withColumn("parent", F.floor(F.col("index") / arity)).join(parents, ["tree", "parent"])
            below = below.withColumn("path", F.concat(F.array(F.struct("left", "right")), "rest")).drop("parent", "rest")
            done = done.unionByName(below)
        known = done if level is levels[0] else write_table(done, run_folder(level.sparkSession, "merkle_paths"))
    return known


def prove(leaves: DataFrame, arity: int = ARITY) -> DataFrame:
    """``leaf``, ``subroot``, ``root``, ``path`` and ``row`` of each of ``leaves``.

    ``leaves`` has the columns ``tree`` (a text; null is a tree of its own, before
    all others), ``order``, ``leaf`` and ``row``, a struct of whatever should be
    kept. Rows that tie in ``order`` follow each other by hash, and repeated
    rows are leaves of their own. A tree of one leaf has that leaf as its root. No leaves give no rows.
    """
    # A mark before the name tells a source without a name from one with an empty name.
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")))
    levels = build_levels(numbered(named).withColumnRenamed("leaf", "hash"), arity)
    sources = roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("order"), F.col("hash").alias("leaf"))
    upper = build_levels(numbered(sources).withColumnRenamed("leaf", "hash"), arity)
    top = roots(upper).select("tree", F.col("hash").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    above = with_paths(upper, top, arity).select(F.col("order").alias("tree"), F.col("hash").alias("subroot"), "root", "path")
    return with_paths(levels, above, arity).select("row", F.col("hash").alias("leaf"), "subroot", "root", "path")


def document_leaves(docs: DataFrame, row: Sequence[Column | str] = ("doc_id",)) -> DataFrame:
    """What ``prove`` needs of a table of documents: one tree for each source, ordered by doc_id."""
    return docs.select(F.col("source").alias("tree"), F.col("doc_id").alias("order"), leaf_digest(*LEAF_COLUMNS).alias("leaf"),
                       F.struct(*row).alias("row"))


def proof_digest(path: Column | str) -> Column:
    """One hash for a whole path: that of all siblings from the leaf up, each level from left to right."""
    return digest(F.array_join(F.flatten(F.transform(path, lambda s: F.array(s["left"], s["right"]))), ""))


def folded_root(leaf: Column | str, path: Column | str) -> Column:
    """The root that follows from a leaf and its path; the dataset's root if neither was changed."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda below, s: digest(s["left"], below, s["right"]))
