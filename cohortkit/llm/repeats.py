"""Finding passages that documents share, so that only these are compared in full.

A text is a sequence of units, words or bytes. A window is a run of a fixed
number of units, and its anchor is the smallest hash among the short runs inside
it. Equal windows have equal anchors, so a window can only repeat where its
anchor does. Anchors that several documents have are found by grouping, and
the windows with such an anchor go, as text, to the group of the first document
that has it. All occurrences of a window meet there, and neighbouring windows
mostly go to the same group and stay in one piece.

A group above a size limit would be too much for one task, so it is split into one
group for each anchor. Where a single anchor is above the limit, its windows are
compared by their 128-bit hashes instead, again by grouping.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.sources.storage import run_folder, write_table

#: Bits of the filter that spares most unshared anchors the second shuffle. It may fill up; results don't depend on it.
FILTER_BITS = 1 << 28
#: Text that is compared at a time, about, unless one group has more.
MATCH_BYTES = 1 << 20
#: Documents that are looked at together, about, in bytes.
BATCH_BYTES = 1 << 22
PIECES = "route long, doc_id long, text_hash long, start int, piece binary"
SPANS = "doc_id long, text_hash long, start int, end int"
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Units:
    """How a text is cut into units: ``split`` to units, ``runs`` (a hash of each ``anchor`` units in a row), ``join`` back to bytes."""

    split: Callable
    runs: Callable
    join: Callable
    window: int
    #: Units in an anchor, a power of two.
    anchor: int
    #: Units that one group, and one task, may hold.
    group_units: int


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information in 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` units in a row, a power of two, from hashes of the units."""
    size = 1
    while size < length:
        hashes = mixed(hashes[:-size] * _ODD + hashes[size:])
        size *= 2
    return hashes


def window_anchors(parts, units: Units) -> tuple[np.ndarray, np.ndarray]:
    """The windows of a text whose anchor differs from that of the window before, and these anchors."""
    if len(parts) < units.window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    runs = units.runs(parts)
    # The smallest of ``width`` neighbours, from two overlapping halves.
    width, size = units.window - units.anchor + 1, 1
    while size * 2 <= width:
        runs = np.minimum(runs[:-size], runs[size:])
        size *= 2
    anchors = np.minimum(runs[:len(runs) - (width - size)], runs[width - size:])
    firsts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    # The smallest hashes are all small numbers; a product with an odd one spreads them evenly.
    return firsts, anchors[firsts] * _ODD


def _compressed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and the text as compressed UTF-8 in ``packed``, null for null."""
    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else zstandard.compress(t.encode("utf-8", "surrogatepass"), 1))
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), pack("text").alias("packed"))


def unpack(packed: bytes | None) -> bytes:
    return b"" if packed is None else zstandard.decompress(packed)


def _smaller(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of about ``BATCH_BYTES``, since what is found in a batch takes many times its size in memory."""
    for batch in batches:
        rows = max(1, batch.num_rows * BATCH_BYTES // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _batch_anchors(batch: pa.RecordBatch, units: Units) -> list[np.ndarray]:
    """The different anchors of each text in ``batch``."""
    return [np.unique(window_anchors(units.split((text.as_py() or "").encode("utf-8", "surrogatepass")), units)[1])
            for text in batch.column("text")]


def shared_anchors(docs: DataFrame, units: Units) -> DataFrame:
    """Anchors of documents with different ids: ``anchor``, ``first_id`` (the smallest id) and ``n`` (how many rows have it).

    Anchors are dealt into ranges. A batch of documents sends one packed row to each, in
    which an anchor stands once, however many of these documents have it.
    """
    ranges = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kinds = {"anchor": np.uint64, "first_id": np.int64, "more": np.int64, "n": np.int64}

    def grouped(anchor: np.ndarray, first: np.ndarray, last: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(anchor)
        anchor = anchor[order]
        at = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        return [anchor[at], np.minimum.reduceat(first[order], at), np.maximum.reduceat(last[order], at), np.add.reduceat(n[order], at)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _smaller(batches):
            found = _batch_anchors(batch, units)
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(f) for f in found])
            if not len(ids):
                continue
            anchor, first, last, n = grouped(np.concatenate(found), ids, ids, np.ones(len(ids), np.int64))
            place = ((anchor >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
            edges = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
            # As most anchors have one document, the differences of ids are mostly zeros, which compress well.
            packed = [[c[a:b].tobytes() for a, b in zip(edges, edges[1:])] for c in (anchor, first, last - first, n)]
            yield pa.RecordBatch.from_arrays([pa.array(place[edges[:-1]]), *[pa.array(c, pa.binary()) for c in packed]],
                                             names=["range", *kinds])

    def merge(table: pa.Table) -> pa.Table:
        anchor, first, more, n = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in kinds.items())
        anchor, first, last, n = grouped(anchor, first, first + more, n)
        shared = first < last
        return pa.table({"anchor": anchor[shared].view(np.int64), "first_id": first[shared], "n": n[shared]})
    packed = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "range int, anchor binary, first_id binary, more binary, n binary")
    return packed.groupBy("range").applyInArrow(merge, "anchor long, first_id long, n long")


def anchor_rows(docs: DataFrame, units: Units, bits: np.ndarray) -> DataFrame:
    """One row for each different anchor of each document that the filter ``bits`` lets through."""
    held = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _smaller(batches):
            found = _batch_anchors(batch, units)
            ids, keys = (np.repeat(batch.column(c).to_numpy(), [len(f) for f in found]) for c in ("doc_id", "text_hash"))
            found = np.concatenate([np.empty(0, np.uint64), *found])
            at = (found % np.uint64(FILTER_BITS)).astype(np.int64)
            through = held.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1
            found, ids, keys = found[through].view(np.int64), ids[through], keys[through]
            for at in range(0, len(found), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(found[part]), pa.array(ids[part]), pa.array(keys[part])],
                                                 names=["anchor", "doc_id", "text_hash"])
    source = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return source.mapInArrow(run, "anchor long, doc_id long, text_hash long")


def anchor_filter(shared: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit for each anchor in ``shared``, some of which share a bit."""
    bit = F.pmod("anchor", F.lit(FILTER_BITS)) + 1
    # pmod of the signed value equals the unsigned remainder, as the size is a power of two.
    # Dealt out by part of the bitmap first, so that no part is built in several tasks.
    placed = shared.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("bit"))
    rows = placed.repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    bits = np.zeros(FILTER_BITS >> 3, np.uint8)
    for r in rows:
        at = (r.bucket - 1) << 12
        bits[at:at + len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return bits


def shared_pieces(docs: DataFrame, packed: DataFrame, units: Units) -> DataFrame:
    """The parts of documents whose windows may repeat elsewhere, each with the group in which to compare it.

    ``route`` is null for parts whose anchor alone is above the size limit.
    """
    spark = docs.sparkSession
    shared = write_table(shared_anchors(docs, units), run_folder(spark, "anchors"))
    # On average, half as many windows as fit beside an anchor share it.
    limit = 2 * units.group_units // (units.window - units.anchor + 2)
    large = shared.groupBy("first_id").agg(F.sum("n").alias("n")).where(F.col("n") > limit).select(
        "first_id", F.lit(True).alias("large"))
    routed = shared.join(large, "first_id", "left").select("anchor", F.when(F.col("large").isNull(), F.col("first_id")).when(
        F.col("n") <= limit, F.col("anchor")).alias("route"))
    mine = (anchor_rows(docs, units, anchor_filter(shared)).join(routed, "anchor").groupBy("doc_id", "text_hash")
            .agg(F.collect_list(F.struct("anchor", "route")).alias("shared")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _smaller(batches):
            lists = batch.column("shared")
            ends = np.cumsum(pc.list_value_length(lists).to_numpy()).tolist()
            anchors, routes = lists.flatten().flatten()
            anchors, alone = anchors.to_numpy().view(np.uint64), routes.is_null().to_numpy(zero_copy_only=False)
            routes = routes.fill_null(0).to_numpy()
            to, apart, starts, pieces = [], [], [], []
            for text, a, b in zip(batch.column("packed").to_pylist(), [0, *ends], ends):
                parts = units.split(unpack(text))
                # Neighbouring windows mostly have the same anchor, which is looked up once for all of them.
                firsts, own = window_anchors(parts, units)
                order = a + np.argsort(anchors[a:b])
                at = order[np.minimum(np.searchsorted(anchors[order], own), b - a - 1)]
                known = anchors[at] == own
                # Whether a window may repeat, and whether its anchor is above the size limit.
                route, kind = routes[at] * known, known * (1 + alone[at])
                edges = np.concatenate([[0], np.flatnonzero((route[1:] != route[:-1]) | (kind[1:] != kind[:-1])) + 1])
                last = np.append(firsts[edges[1:]], len(parts) - units.window + 1)
                edges, last = edges[known[edges]], last[known[edges]]
                to.append(route[edges])
                apart.append(kind[edges] == 2)
                starts.append(firsts[edges])
                pieces += [units.join(parts[i:j + units.window - 1]) for i, j in zip(starts[-1].tolist(), last.tolist())]
            if pieces:
                ids, keys = (np.repeat(batch.column(c).to_numpy(), [len(s) for s in starts]) for c in ("doc_id", "text_hash"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(to), mask=np.concatenate(apart)), pa.array(ids), pa.array(keys),
                     pa.array(np.concatenate(starts).astype(np.int32)), pa.array(pieces, pa.binary())],
                    names=["route", "doc_id", "text_hash", "start", "piece"])
    found = packed.join(mine, ["doc_id", "text_hash"]).select("doc_id", "text_hash", "packed", "shared")
    return write_table(found.mapInArrow(run, PIECES), run_folder(spark, "pieces"))


def _hashed_repeats(pieces: DataFrame, units: Units) -> DataFrame:
    """Windows of ``pieces`` that an earlier document has, found by grouping their hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, doc_id, key, start, piece in zip(*(c.to_pylist() for c in batch.columns)):
                parts = units.split(piece)
                n = len(parts) - units.window + 1
                digests = np.frombuffer(b"".join(
                    [xxhash.xxh3_128_digest(units.join(parts[i:i + units.window])) for i in range(n)]), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests[0::2]), pa.array(digests[1::2]), pa.array(np.full(n, doc_id)),
                     pa.array(np.full(n, key)), pa.array(np.arange(start, start + n, dtype=np.int32))],
                    names=["high", "low", "doc_id", "text_hash", "start"])
    windows = pieces.mapInArrow(run, "high long, low long, doc_id long, text_hash long, start int")
    firsts = windows.groupBy("high", "low").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    return (windows.join(firsts.where("first_id < last_id"), ["high", "low"]).where("doc_id > first_id")
            .select("doc_id", "text_hash", "start", (F.col("start") + units.window).alias("end")))


def whole_groups(pieces: pa.Table, size: int) -> Iterator[pa.Table]:
    """Cuts ``pieces``, sorted by ``route``, into parts of about ``size`` bytes that keep each group whole."""
    routes = pieces.column("route").to_numpy()
    ends = np.append(np.flatnonzero(np.diff(routes)) + 1, len(routes))
    filled = np.cumsum(pc.binary_length(pieces.column("piece")).to_numpy().astype(np.int64))[ends - 1] // size
    start = 0
    for end in ends[np.append(np.flatnonzero(np.diff(filled)), len(ends) - 1)].tolist():
        yield pieces.slice(start, end - start)
        start = end


def repeated_spans(docs: DataFrame, packed: DataFrame, units: Units, match: Callable) -> DataFrame:
    """Spans of units, for each document, that windows of documents with a smaller id cover.

    ``match`` takes the pieces of whole groups, in the order of ``route`` and
    ``doc_id``, and returns their spans. It gets few groups at a time, since it may
    need many times their size in memory. Rows without an id have no spans.
    """
    pieces = shared_pieces(docs, packed, units)
    small = pieces.where("route is not null")
    size = small.agg(F.sum(F.octet_length("piece"))).first()[0] or 0
    buckets = 1 + size // (units.group_units * (1 if units.anchor > 8 else 6))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("route", "ascending"), ("doc_id", "ascending")])
        rows = [span for part in whole_groups(table, MATCH_BYTES) for span in match(part)]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        columns = list(zip(*rows)) or [()] * 4
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                    names=["doc_id", "text_hash", "start", "end"])
    exact = small.withColumn("bucket", F.pmod(F.xxhash64("route"), F.lit(buckets))).groupBy("bucket").applyInArrow(run, SPANS)
    found = exact.unionByName(_hashed_repeats(pieces.where("route is null"), units))
    return found.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def merged(spans) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    out: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def cut_repeats(docs: DataFrame, units: Units, match: Callable) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_units``, ``spans`` (what repeats, merged) and ``kept`` (the other units) of each row."""
    packed = _compressed(docs)
    spans = repeated_spans(docs, packed, units, match)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
                 pa.binary()]
        for batch in batches:
            rows = []
            for doc_id, key, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                parts, gone = units.split(unpack(text)), merged(found or [])
                kept = [parts[a:b] for a, b in zip([0, *[g[1] for g in gone]], [*[g[0] for g in gone], len(parts)])]
                rows.append((doc_id, key, len(parts), [{"start": a, "end": b} for a, b in gone],
                             units.join(functools.reduce(lambda a, b: a + b, kept))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 names=["doc_id", "text_hash", "n_units", "spans", "kept"])
    return packed.join(spans, ["doc_id", "text_hash"], "left").select("doc_id", "text_hash", "packed", "spans").mapInArrow(
        run, "doc_id long, text_hash long, n_units long, spans array<struct<start:int,end:int>>, kept binary")
