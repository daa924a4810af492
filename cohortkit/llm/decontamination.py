"""Finding benchmark passages in training documents with a distributed positional index.

The index is cut by documents: each of its rows is a segment with the postings
of every word of some documents, as positions in those documents' words laid
end to end. A segment answers a phrase on its own: it takes the postings of the
phrase's words, shifts each list back by the word's place in the phrase, and
intersects them, starting from the rarest. With some tolerance in the shifts,
the same intersection finds words that stand near their places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table, without
from cohortkit.sources.storage import append_table, run_folder, write_table

WINDOW_WORDS = 10
#: How far a word may stand from its place in a proximity match.
TOLERANCE = 2
#: Words in a segment of the index; a longer document has a segment to itself.
SEGMENT_WORDS = 1 << 20
#: Bytes of benchmark text that are searched for at a time.
BLOCK_BYTES = 32 << 20

#: A-Z as a-z, and all other ASCII characters but digits and letters as space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                 for b in range(256))

SEGMENT = ("segment long, doc_ids array<long>, text_hashes array<long>, n_words array<long>, words binary, "
           "counts binary, places binary")
MATCHES = ("segment long, number int, doc_id long, text_hash long, n_words long, "
           "hits array<struct<start:int,end:int>>, item_ids array<string>, near_item_ids array<string>")


def index_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters a-z and non-ASCII characters, after A-Z became a-z."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def _segment(docs: list[tuple]) -> tuple:
    """One row of the index from (doc_id, text_hash, words) rows. A free place follows each document."""
    number: dict[bytes, int] = {}
    ids, at, first = [], [], 0
    for _, _, words in docs:
        ids.append(np.fromiter((number.setdefault(w, len(number)) for w in words), np.int32, len(words)))
        at.append(np.arange(first, first + len(words), dtype=np.int32))
        first += len(words) + 1
    ids, at = np.concatenate(ids), np.concatenate(at)
    order = np.argsort(ids, kind="stable")
    counts = np.bincount(ids, minlength=len(number)).astype("<i4")
    return ([d[0] for d in docs], [d[1] for d in docs], [len(d[2]) for d in docs],
            b" ".join(number), counts.tobytes(), at[order].astype("<i4").tobytes())


def build_index(docs: DataFrame, segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """The positional index of ``docs``, one row for each segment. Null and empty texts are in it without postings."""
    schema = pa.schema([("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("text_hashes", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int64())),
                        ("words", pa.binary()), ("counts", pa.binary()), ("places", pa.binary())])

    def row(held: list[tuple], segment: int) -> pa.RecordBatch:
        values = (segment, *_segment(held))
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, segment = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, key, text in zip(*batch.columns):
                words = index_words(text.as_py())
                if held and size + len(words) > segment_words:
                    yield row(held, segment)
                    held, size, segment = [], 0, segment + 1
                held.append((doc_id.as_py(), key.as_py(), words))
                size += len(words) + 1
        if held:
            yield row(held, segment)
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, SEGMENT)


def intersect(postings: list[np.ndarray], tolerance: int = 0) -> np.ndarray:
    """Places at which a phrase starts, from the sorted places of each of its words.

    The rarest word proposes the starts, and each other word must stand at most
    ``tolerance`` from its place after such a start.
    """
    by_size = sorted(range(len(postings)), key=lambda k: len(postings[k]))
    starts = postings[by_size[0]] - by_size[0]
    for k in by_size[1:]:
        if not len(starts):
            break
        there = np.searchsorted(postings[k], starts + (k - tolerance))
        found = postings[k][np.minimum(there, len(postings[k]) - 1)]
        starts = starts[(there < len(postings[k])) & (found <= starts + (k + tolerance))]
    return starts


def _search(segment: dict, items: list[tuple[str | None, list[bytes]]], size: int, tolerance: int) -> list[tuple]:
    """Matches of all items in one segment, as rows of ``MATCHES``."""
    counts = np.frombuffer(segment["counts"], "<i4")
    ends = np.cumsum(counts)
    number = {w: i for i, w in enumerate(segment["words"].split())}
    places = np.frombuffer(segment["places"], "<i4")
    lengths = np.array(segment["n_words"], np.int64)
    firsts = np.cumsum(lengths + 1) - lengths - 1
    hit = np.zeros(int(lengths.sum()) + len(lengths) + 1, np.int64)
    exact: list[set] = [set() for _ in lengths]
    near: list[set] = [set() for _ in lengths]
    for item_id, words in items:
        known = [number.get(w, -1) for w in words]
        n = min(size, len(words))
        missing = -1
        for i, k in enumerate(known):
            missing = i if k < 0 else missing
            if i + 1 < n or missing > i - n:
                continue
            lists = [places[ends[j] - counts[j]:ends[j]] for j in known[i + 1 - n:i + 1]]
            about = intersect(lists, tolerance)
            if not len(about):
                continue
            for doc in np.unique(np.searchsorted(firsts, about + n // 2, "right") - 1):
                near[doc].add(item_id)
            starts = intersect(lists)
            np.add.at(hit, starts, 1)
            np.add.at(hit, starts + n, -1)
            for doc in np.unique(np.searchsorted(firsts, starts, "right") - 1):
                exact[doc].add(item_id)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(hit) > 0, [0]])))
    hits: list[list] = [[] for _ in lengths]
    for start, end in edges.reshape(-1, 2):
        doc = int(np.searchsorted(firsts, start, "right")) - 1
        hits[doc].append({"start": int(start - firsts[doc]), "end": int(end - firsts[doc])})
    ids = [[sorted(x for x in found if x is not None) for found in sets] for sets in (exact, near)]
    n = len(lengths)
    return list(zip([segment["segment"]] * n, range(n), segment["doc_ids"], segment["text_hashes"], segment["n_words"],
                    hits, *ids))


def search_index(index: DataFrame, items: list[tuple[str | None, list[bytes]]], size: int = WINDOW_WORDS,
                 tolerance: int = TOLERANCE) -> DataFrame:
    """Search every segment for the windows of ``items``, (id, words) pairs of bounded total size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3,
                 pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), *[pa.list_(pa.string())] * 2]
        names = ["segment", "number", "doc_id", "text_hash", "n_words", "hits", "item_ids", "near_item_ids"]
        for batch in batches:
            for i in range(batch.num_rows):
                rows = _search(batch.slice(i, 1).to_pylist()[0], items, size, tolerance)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
    return index.mapInArrow(run, MATCHES)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                   tolerance: int = TOLERANCE) -> DataFrame:
    """The benchmark windows in each row of ``docs``.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``hits`` (runs of words
    inside windows, as start and end), ``n_hit`` (words in them), ``item_ids``
    (items found exactly) and ``near_item_ids`` (found exactly or nearly). A
    window is ``size`` consecutive words of an item; a shorter item is one
    window. Items without words match nothing, and items without an id mark
    words but are not listed. The index is written once and searched for blocks
    of the benchmark, each of at most ``BLOCK_BYTES`` characters or one item.
    """
    spark = docs.sparkSession
    index = write_table(build_index(docs), run_folder(spark, "index"))
    folder, block, held, blocks = run_folder(spark, "matches"), [], 0, 0
    for item in benchmark.select(F.col("item_id").cast("string"), "text").distinct().toLocalIterator():
        if block and held + len(item.text or "") > BLOCK_BYTES:
            append_table(search_index(index, block, size, tolerance), folder)
            block, held, blocks = [], 0, blocks + 1
        block.append((item.item_id, index_words(item.text)))
        held += len(item.text or "")
    found = search_index(index, block, size, tolerance)
    if blocks:
        append_table(found, folder)
        joined = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
                  for c in ("hits", "item_ids", "near_item_ids")]
        found = spark.read.schema(found.schema).parquet(folder).groupBy(
            "segment", "number", "doc_id", "text_hash", "n_words").agg(*joined)
    # Runs from different blocks may overlap; each word counts once.
    n_hit = F.aggregate("hits", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, h: F.struct(
        (a["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(a["end"], h["start"]))).alias("n"),
        F.greatest(a["end"], h["end"]).alias("end")), lambda a: a["n"].cast("long"))
    return found.select("doc_id", "text_hash", "n_words", "hits", n_hit.alias("n_hit"), "item_ids", "near_item_ids")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs."""
    return without(docs, find_benchmark(docs, benchmark).where("n_hit > 0"))


def benchmark_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and in which of its items."""
    found = find_benchmark(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "near_item_ids")
