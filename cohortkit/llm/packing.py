"""Packing documents into training sequences of equal cost.

The cost of a sequence is estimated as linear in its tokens plus quadratic in
the length of each document in it, since attention stays within a document.
Documents go in descending order to the cheapest sequence with room. A task
packs its own documents in groups of bounded size, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table
from cohortkit.llm.tokens import token_ids, tokenizer_folder

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Quadratic against linear cost: a token's attention costs as much as its other work at this length.
BALANCED_LENGTH = 12288
#: Tokens that a task gathers before it packs them.
GROUP_TOKENS = 1 << 22

SCHEMA = "doc_id long, start long, token_ids binary, doc_tokens long, sequence_id long, offset long"


def capacities(total: int, size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Lengths of the sequences that ``total`` tokens fill without padding: whole ones, then powers of two."""
    rest = [1 << b for b in reversed(range(size.bit_length())) if total % size >> b & 1]
    return np.array([size] * (total // size) + rest, np.int64)


def cost(length) -> float:
    return length + length * length / BALANCED_LENGTH


def pack_lengths(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of the given lengths; returns (document, start, length, sequence, offset) for each piece.

    A document that is longer than a sequence fills whole ones first. What is
    left goes, longest first, to the cheapest sequence that takes it whole. If
    there is none, it is cut: the cheapest sequence with any room takes what it can.
    """
    room = capacities(sum(lengths), size)
    used = np.zeros(len(room), np.int64)
    load = np.zeros(len(room))
    pieces, rest, whole = [], [], 0
    for doc, length in enumerate(lengths):
        for start in range(0, length - size + 1, size):
            pieces.append((doc, start, size, whole, 0))
            room[whole] = 0
            whole += 1
        if length % size:
            rest.append((length % size, doc, length - length % size))
    for length, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while length:
            fits = np.flatnonzero(room >= length)
            if not len(fits):
                fits = np.flatnonzero(room)
            best = fits[np.argmin(load[fits])]
            take = min(length, int(room[best]))
            pieces.append((doc, start, take, int(best), int(used[best])))
            room[best] -= take
            used[best] += take
            load[best] += cost(take)
            start, length = start + take, length - take
    return pieces


def pack_documents(docs: DataFrame, folder: str | None = None, size: int = SEQUENCE_TOKENS,
                   group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """One row for each piece of a document: where it starts, its token ids, its sequence and its offset there.

    Each text is followed by the token ``END_ID``, which is all that a null or
    empty text has. ``token_ids`` holds little-endian unsigned 32-bit integers.
    Sequences are full, or shorter with a power of two as length. Repeated rows
    are packed as often as they occur. ``sequence_id`` is unique, but not gapless.
    """
    folder = tokenizer_folder(folder)

    def packed_group(group: list, first: int) -> tuple[pa.RecordBatch, int]:
        pieces = pack_lengths([len(ids) for _, ids in group], size)
        rows = [(group[d][0], start, group[d][1][start:start + n].tobytes(), len(group[d][1]), first + seq, offset)
                for d, start, n, seq, offset in pieces]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "token_ids", "doc_tokens", "sequence_id", "offset"]
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        return batch, first + 1 + max(p[3] for p in pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 36
        group, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(token_ids(text.as_py(), folder), np.uint32(END_ID)).astype("<u4", copy=False)
                group.append((doc_id.as_py(), ids))
                held += len(ids)
                if held >= group_tokens:
                    out, next_id = packed_group(group, next_id)
                    group, held = [], 0
                    yield out
        if group:
            yield packed_group(group, next_id)[0]
    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def packed_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents, with a checksum in place of the token ids."""
    return with_checksums(pack_documents(read_table(spark, root, "documents")))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the length and the CRC-32 of the token ids instead of the ids."""
    return pieces.select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("length"),
                         F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
