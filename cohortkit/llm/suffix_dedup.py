"""Removing repeated byte strings with suffix arrays that are built block by block.

Shared text comes in blocks of bounded size. In each, the suffixes that start at
the positions of a difference cover (1 and 2 modulo 3) are ranked first. The ranks show
which strings stand nowhere else, and these are left out. Then the other
suffixes are sorted, one bucket of equal first bytes at a time. Suffixes that are
still tied after eight bytes are told apart by cover ranks: any two of them reach
ranked positions after the same step of at most two bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.repeats import Units, cut_repeats, mixed
from cohortkit.llm.substring_dedup import removed_units
from cohortkit.llm.tables import read_table

WINDOW_BYTES = 50
#: Windows in a chunk, about.
CHUNK_WINDOWS = 256
#: The step after which two suffixes, by their positions modulo 3, both stand on the cover.
STEPS = ((1, 1, 2), (1, 0, 0), (2, 0, 0))


def _offsets(size: int) -> list[int]:
    """Where to read eight bytes at a time to see exactly ``size`` bytes."""
    return [*range(0, size - 8, 8), size - 8]


def cover_ranks(eight: np.ndarray, n: int, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Ranks of at least the first ``size`` bytes at the cover positions below ``n``; ``eight`` has eight bytes at each.

    Ranks of longer strings come from two ranks at a distance that is a multiple
    of 3, so no other positions are needed. A position with a rank of its own keeps it and is not sorted again.
    Also returns where no other cover position had the same rank before the last step, and
    for how many bytes that rank stands.
    """
    ranks = np.zeros(n + size + 3, np.int64)
    tied = np.flatnonzero(np.arange(n) % 3)
    keys, length, known = eight[tied], 8, 8
    alone = np.zeros(n + size + 3, bool)
    while True:
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        at = np.arange(len(tied))
        new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(tied)]
        first = np.maximum.accumulate(np.where(new, at, 0))
        if length == 8:
            ranks[tied] = first + 1
        else:
            before = keys >> 32
            group = np.concatenate([[True], before[1:] != before[:-1]])[:len(tied)]
            ranks[tied] = before + first - np.maximum.accumulate(np.where(group, at, 0))
        if length >= size:
            return ranks, alone, known
        single = new & np.concatenate([new[1:], [True]])[:len(tied)]
        alone[tied[single]] = True
        tied, known = tied[~single], length
        step = min(length // 3, -(-(size - length) // 3)) * 3
        keys = ranks[tied] << 32 | ranks[tied + step]
        length += step


def may_repeat(starts: np.ndarray, alone: np.ndarray, known: int, size: int) -> np.ndarray:
    """Those of ``starts`` whose next ``size`` bytes could stand elsewhere, too.

    Of three neighbours, two are on the cover, and at least one of them meets a cover position in
    any copy. So where both are alone, there is no copy, and no string around them has one.
    """
    both = np.cumsum(np.concatenate([[0], alone[:-2].astype(np.int8) + alone[1:-1] + alone[2:] == 2]))
    return starts[both[starts + size - known - 1] == both[starts]]


def sort_bucket(starts: np.ndarray, eight: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """``starts`` in the order of their suffixes."""
    starts = starts[np.argsort(eight[starts])]
    first = eight[starts]
    new = np.concatenate([[True], first[1:] != first[:-1]])
    tie = np.cumsum(new) << 32
    kinds = [np.flatnonzero(starts % 3 == r) for r in range(3)]
    place = np.zeros(len(starts), np.int64)
    for s in range(3):
        ordered = {step: np.sort(tie[kinds[s]] + ranks[starts[kinds[s]] + step]) for step in set(STEPS[s])}
        for r in range(3):
            step = STEPS[r][s]
            place[kinds[r]] += np.searchsorted(ordered[step], tie[kinds[r]] + ranks[starts[kinds[r]] + step])
    return starts[np.argsort(place)]


def repeats_earlier(text: np.ndarray, starts: np.ndarray, docs: np.ndarray, size: int = WINDOW_BYTES) -> np.ndarray:
    """Those of ``starts`` whose next ``size`` bytes also start at one of a smaller document. ``docs`` is by position."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(size + 16, np.uint8)])
    eight = np.ndarray(n + size + 8, ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)
    ranks, alone, known = cover_ranks(eight, n, size)
    starts = may_repeat(starts, alone, known, size)
    found = []
    order = starts[np.argsort(text[starts], kind="stable")]
    for bucket in np.split(order, np.flatnonzero(np.diff(text[order])) + 1):
        if len(bucket) < 2:
            continue
        bucket = sort_bucket(bucket, eight, ranks)
        new = np.zeros(len(bucket), bool)
        new[0] = True
        for at in _offsets(size):
            values = eight[bucket + at]
            new[1:] |= values[1:] != values[:-1]
        first = np.flatnonzero(new)
        lowest = np.repeat(np.minimum.reduceat(docs[bucket], first), np.diff([*first, len(bucket)]))
        found.append(bucket[docs[bucket] > lowest])
    return np.sort(np.concatenate(found)) if found else np.empty(0, np.int64)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def chunk_starts(text: bytes, first: np.ndarray, last: np.ndarray, size: int = WINDOW_BYTES) -> np.ndarray:
    """Where to cut the windows of pieces into chunks: at each piece's first window, and where the next eight bytes say so.

    ``first`` and ``last`` are the places of each piece's first window and of what follows its last one. Equal passages are cut alike.
    """
    eight = np.ndarray(len(text), ">u8", text + bytes(8), strides=(1,)).astype(np.uint64)
    cuts = np.flatnonzero(mixed(eight) % np.uint64(CHUNK_WINDOWS) == 0)
    piece = np.searchsorted(first, cuts, "right") - 1
    return np.unique(np.concatenate([first, cuts[cuts < last[piece]]]))


def match_block(pieces: pa.Table) -> list[tuple[int, int, int, int]]:
    """Spans that repeat earlier documents, for the pieces of one block.

    Pieces are cut into chunks first. Of equal chunks, only those of the smallest document are
    sorted: all windows of the others repeat it, and nothing else can depend on them.
    """
    size = WINDOW_BYTES
    columns = [pieces.column(c).to_numpy() for c in ("doc_id", "text_hash", "start")]
    texts = pieces.column("piece").to_pylist()
    lengths = np.array([len(t) for t in texts])
    at, text = np.cumsum(lengths) - lengths, b"".join(texts)
    last = at + lengths - size + 1
    begin = chunk_starts(text, at, last)
    piece = np.searchsorted(at, begin, "right") - 1
    end, docs = np.minimum(np.append(begin[1:], len(text)), last[piece]), columns[0][piece]
    chunks = [text[a:b] for a, b in zip(begin.tolist(), (end + size - 1).tolist())]
    smallest: dict[bytes, int] = {}
    for chunk, doc in zip(chunks, docs.tolist()):
        if smallest.get(chunk, doc) >= doc:
            smallest[chunk] = doc
    kept = docs == np.array([smallest[chunk] for chunk in chunks])

    sizes = (end - begin + size - 1)[kept]
    to = np.cumsum(sizes) - sizes
    starts = _ranges(to, sizes - size + 1)
    own = repeats_earlier(np.frombuffer(b"".join([c for c, k in zip(chunks, kept) if k]), np.uint8), starts, np.repeat(docs[kept], sizes))
    found = np.sort(np.concatenate([_ranges(begin[~kept], (end - begin)[~kept]),
                                    own + (begin[kept] - to)[np.searchsorted(to, own, "right") - 1]]))
    if not len(found):
        return []
    piece = np.searchsorted(at, found, "right") - 1
    edges = np.flatnonzero((np.diff(found) != 1) | (np.diff(piece) != 0)) + 1
    first, last = np.concatenate([[0], edges]), np.concatenate([edges, [len(found)]]) - 1
    piece = piece[first]
    shift = columns[2][piece] - at[piece]
    return list(zip(columns[0][piece].tolist(), columns[1][piece].tolist(), (found[first] + shift).tolist(),
                    (found[last] + shift + size).tolist()))


def sixteen_hashes(text: bytes) -> np.ndarray:
    """A hash of each 16 bytes in a row, from two numbers of eight bytes."""
    eight = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)).copy()
    hashes = eight[:-8] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    hashes += eight[8:]
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


BYTES = Units(split=bytes, runs=sixteen_hashes, join=bytes, window=WINDOW_BYTES, anchor=16, group_units=1 << 22)


def dedup_bytes(docs: DataFrame) -> DataFrame:
    """Each row of ``docs``, as UTF-8, without the bytes that repeat a document with a smaller id.

    Returns ``doc_id``, ``text_hash``, ``n_units`` (bytes), ``spans`` (removed
    runs of bytes) and ``kept`` (the other bytes). Null texts count as empty.
    Rows without an id, and texts shorter than a window, never change. Rows that
    share an id do not take from each other.
    """
    return cut_repeats(docs, BYTES, match_block)


def suffix_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of each document repeat earlier ones, and a checksum of the rest."""
    return dedup_bytes(read_table(spark, root, "documents")).select(
        "doc_id", F.col("n_units").alias("n_bytes"), removed_units().alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
