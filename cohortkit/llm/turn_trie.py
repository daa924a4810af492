"""The tree of shared openings of conversations, built with adaptive radix trees.

Conversations that begin with the same turns share the nodes of those turns. That
shows how much a model could save by computing shared openings only once.

Each different turn has an id of 16 bytes, and a conversation is the string of its
turns' ids. The strings are dealt out by range and put into radix trees of bounded size.
Such a tree branches at single bytes, so most of its branches lie inside an id; only
depths where an id ends are nodes of the result. Neighbouring trees share no nodes but those
on the way to their first and last strings. These seams are few, and are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.sources.storage import run_folder, write_table

ID_BYTES = 16
#: One radix tree takes strings until it has this many, or this many bytes of them.
TREE_STRINGS = 100_000
TREE_BYTES = 1 << 26
#: Conversation ids that are joined into one text at a time.
ID_BLOCK = 1 << 16

NODE_SCHEMA = ("tree long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, words long, ends_sha256 string, seam string, parent_seam string")
NO_ENDS = hashlib.sha256(b"").hexdigest()


class Few:
    """Up to 16 children in a list, found by searching their bytes."""

    def __init__(self):
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return None if at < 0 else self.nodes[at]

    def put(self, byte: int, node: Node) -> Few | Indexed:
        at = self.bytes.find(byte)
        if at >= 0:
            self.nodes[at] = node
        elif len(self.nodes) == 16:
            wider = Indexed()
            for b, n in zip(self.bytes, self.nodes):
                wider.put(b, n)
            return wider.put(byte, node)
        else:
            self.bytes.append(byte)
            self.nodes.append(node)
        return self


class Indexed:
    """Up to 48 children in a list, with a table of where each byte's child is."""

    def __init__(self):
        self.places, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        at = self.places[byte]
        return self.nodes[at - 1] if at else None

    def put(self, byte: int, node: Node) -> Indexed | Full:
        if self.places[byte]:
            self.nodes[self.places[byte] - 1] = node
        elif len(self.nodes) == 48:
            wider = Full()
            for b, at in enumerate(self.places):
                if at:
                    wider.put(b, self.nodes[at - 1])
            return wider.put(byte, node)
        else:
            self.nodes.append(node)
            self.places[byte] = len(self.nodes)
        return self


class Full:
    """A place for the child of every byte."""

    def __init__(self):
        self.slots = [None] * 256

    @property
    def nodes(self) -> list[Node]:
        return [n for n in self.slots if n]

    def get(self, byte: int) -> Node | None:
        return self.slots[byte]

    def put(self, byte: int, node: Node) -> Full:
        self.slots[byte] = node
        return self


class Node:
    """A run of bytes without branches, what ends after it, and the children that go on."""

    __slots__ = ("run", "value", "children")

    def __init__(self, run: bytes, value=None):
        self.run, self.value, self.children = run, value, None

    def add(self, child: Node) -> None:
        self.children = (self.children or Few()).put(child.run[0], child)


class RadixTree:
    """Byte strings with a value each."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value) -> None:
        node, above, at = self.root, None, 0
        while True:
            run = node.run
            if not key.startswith(run, at):
                same = next((i for i, (a, b) in enumerate(zip(run, key[at:at + len(run)])) if a != b), len(key) - at)
                upper = Node(run[:same])
                node.run = run[same:]
                upper.add(node)
                above.children = above.children.put(run[0], upper)
                node = upper
            at += len(node.run)
            if at == len(key):
                node.value = value
                return
            child = node.children and node.children.get(key[at])
            if not child:
                node.add(Node(key[at:], value))
                return
            node, above = child, node

    def way(self, key: bytes) -> Iterator[Node]:
        """The nodes that lead to ``key``, which must be in the tree."""
        node, at = self.root, 0
        yield node
        while at < len(key):
            node = node.children.get(key[at])
            at += len(node.run)
            yield node


def opening_ids(key: bytes) -> list[str]:
    """A name for each opening of a string of turns, from the empty one on."""
    so_far, names = hashlib.sha256(), []
    for at in range(0, len(key) + 1, ID_BYTES):
        names.append(so_far.hexdigest())
        so_far.update(key[at:at + ID_BYTES])
    return names


def tree_nodes(number: int, strings: list[tuple]) -> list[list]:
    """The nodes of one tree as rows of ``NODE_SCHEMA``.

    ``strings`` holds, in order, each string with its smallest conversation, how
    many there are, a hash of all their ids, and its turns' words. Nodes on the
    way to the first and the last string are seams: neighbouring trees may have more of them. Their
    sums leave out children that are seams too.
    """
    tree = RadixTree()
    for key, *value in strings:
        tree.insert(key, value)
    seams = {id(node): opening_ids(key) for key in {strings[0][0], strings[-1][0]} for node in tree.way(key)}
    order, ahead = [], [(tree.root, 0)]
    while ahead:
        node, start = ahead.pop()
        order.append((node, start))
        if node.children:
            ahead += [(child, start + len(node.run)) for child in node.children.nodes]
    out, below = [], {}
    for node, start in reversed(order):
        parts = [below.pop(id(child)) for child in node.children.nodes] if node.children else []
        if node.value:
            first, n, ends, words = node.value
            parts.append((first, n, words, []))
        else:
            ends = NO_ENDS
        first, n = min(p[0] for p in parts), sum(p[1] for p in parts)
        words, children = parts[0][2], [c for p in parts for c in p[3]]
        names = seams.get(id(node))
        end = start + len(node.run)
        whole = range(end // ID_BYTES, (start // ID_BYTES) - (node is tree.root), -1)
        for depth in whole:
            closed = [c for c in children if not c[10]]
            last = words[depth - 1] if depth else 0
            row = [number, depth, first, None, n, len(closed), sum(c[6] for c in closed), sum(c[7] for c in closed), last,
                   ends if depth * ID_BYTES == end else NO_ENDS, names and names[depth], None]
            if not names:
                row[6] = row[6] or 1
                row[7] += (n - 1) * last
            for c in children:
                c[3], c[11] = (None, row[10]) if names else (first, None)
            out.append(row)
            children = [row]
        below[id(node)] = (first, n, words, children)
    return out


def record_batch(rows: Iterable[list], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


NODE_ARROW = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in NODE_SCHEMA.split(", ")])


def radix_nodes(strings: DataFrame, tree_strings: int = TREE_STRINGS) -> DataFrame:
    """The nodes of all trees over ``strings``, which must be sorted within partitions that follow each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(row)
                size += len(row[0])
                if len(held) >= tree_strings or size >= TREE_BYTES:
                    yield record_batch(tree_nodes(number, held), NODE_ARROW)
                    number, held, size = number + 1, [], 0
        if held:
            yield record_batch(tree_nodes(number, held), NODE_ARROW)
    return strings.select("key", "first", "n", "ends", "words").mapInArrow(run, NODE_SCHEMA)


def turn_strings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``key`` (the ids of its turns, in order) and ``words`` (how many each turn has) of each conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 2 * ID_BYTES)
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn", name.alias("id"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    grouped = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return grouped.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.words").alias("words"))


def distinct_strings(strings: DataFrame) -> DataFrame:
    """Each different ``key`` once: its words, its smallest conversation (``first``), their number (``n``) and a hash of their ids (``ends``).

    Ids are joined in blocks first, and blocks are hashed as they pass by. So
    conversations that many others equal need little memory, too.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",")
    blocks = strings.groupBy(F.sha2("key", 256).alias("name"), F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.any_value("key").alias("key"), F.any_value("words").alias("words"), F.min("conv_id").alias("first"),
        F.count("*").alias("n"), ids.alias("ids"))
    schema = pa.schema([("key", pa.binary()), ("words", pa.list_(pa.int64())), ("first", pa.int64()), ("n", pa.int64()), ("ends", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, row, joined = None, None, None
        for batch in batches:
            done = []
            for this, key, words, first, n, text in zip(*(c.to_pylist() for c in batch.columns)):
                if this == name:
                    row[3] += n
                    joined.update(b"," + text.encode())
                    continue
                if row:
                    done.append([*row, joined.hexdigest()])
                name, row, joined = this, [key, words, first, n], hashlib.sha256(text.encode())
            yield record_batch(done, schema)
        if row:
            yield record_batch([[*row, joined.hexdigest()]], schema)
    ordered = blocks.repartition("name").sortWithinPartitions("name", "block").select("name", "key", "words", "first", "n", "ids")
    return ordered.mapInArrow(run, "key binary, words array<long>, first long, n long, ends string")


def closed_seams(nodes: DataFrame) -> DataFrame:
    """The nodes on seams, added up over all trees that have them and then over the seams below them."""
    merged = nodes.where("seam is not null").groupBy("seam").agg(
        F.max("parent_seam").alias("parent_seam"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("words").alias("words"),
        # All trees but the one in which conversations end here have the hash of nothing.
        F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))).alias("ends"))
    schema = "seam string, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
    arrow = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in schema.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = {r["seam"]: r for batch in batches for r in batch.to_pylist()}
        for r in sorted(rows.values(), key=lambda r: -r["depth"]):
            r["n_leaves"] = r["n_leaves"] or 1
            r["saved_tokens"] += (r["n_convs"] - 1) * r["words"]
            above = rows.get(r["parent_seam"])
            r["parent_conv_id"] = above and above["conv_id"]
            r["ends_sha256"] = r["ends"] or NO_ENDS
            if above:
                above["n_children"] += 1
                above["n_leaves"] += r["n_leaves"]
                above["saved_tokens"] += r["saved_tokens"]
        yield record_batch([[r[f.name] for f in arrow] for r in rows.values()], arrow)
    return merged.repartition(1).mapInArrow(run, schema)


def opening_tree(turns: DataFrame, conversations: DataFrame | None = None, tree_strings: int = TREE_STRINGS) -> DataFrame:
    """One row for each different opening of the conversations, from the empty one on.

    ``turns`` has ``conv_id``, ``turn`` (its place; null comes first), ``role`` and ``text``; null texts
    and roles count as empty. Turns in the same place follow each other by a hash, and repeated
    rows are turns of their own. ``conversations`` may name further ``conv_id``s that have no turns.
    Rows without a conv_id are left out. Without any conversation, there are no rows.

    A node is named by its depth in turns and its smallest conversation. ``n_convs`` conversations begin
    with it, and ``ends_sha256`` is a hash of the ids of those that end there. ``n_leaves`` counts the nodes below without
    children, or the node itself. ``saved_tokens`` are the words that need not be
    computed again at this node and below. A conversation's turn ids must fit a row.
    """
    spark = turns.sparkSession
    strings = distinct_strings(turn_strings(turns, conversations))
    ordered = strings.repartitionByRange("key").sortWithinPartitions("key")
    nodes = write_table(radix_nodes(ordered, tree_strings), run_folder(spark, "radix_nodes"))
    seams = write_table(closed_seams(nodes), run_folder(spark, "radix_seams"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where("seam is null")
    # Each tree looks up its own seams, so that the root's many children stay spread over all tasks.
    above = nodes.where("seam is not null").select("tree", "seam").join(seams.select("seam", F.col("conv_id").alias("above")), "seam")
    attached = inner.where("parent_seam is not null").drop("seam").join(above.withColumnRenamed("seam", "parent_seam"), ["tree", "parent_seam"])
    return (inner.where("parent_seam is null").select(columns)
            .unionByName(attached.withColumn("parent_conv_id", F.col("above")).select(columns)).unionByName(seams.select(columns)))
