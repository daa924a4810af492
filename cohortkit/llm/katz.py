"""A word bigram model with Katz backoff, trained on and applied to whole corpora.

Every word and every pair of words has a count of its own. Seen bigrams get
their Good-Turing discounted share. What that leaves goes to the unseen ones, in
proportion to the level below: the word's own smoothed frequency, which also
covers words that training never saw.

Texts are tokenized once, into a table with one row for each shard of
documents. The shards' different words and bigrams are dealt out by their
hashes and summed there, and each shard gets back the sums of its own. So no
task holds the model, and a common context is spread over all tasks. What
travels is packed by shard and range of hashes, which takes a fraction of the
space of one row for each bigram.
"""

from __future__ import annotations

import binascii
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table
from cohortkit.sources.storage import run_folder, write_table

#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Tokens in a shard; a longer document has a shard to itself.
SHARD_TOKENS = 1 << 22
#: Tokens of the corpus for each range of hashes that is summed at a time.
RANGE_TOKENS = 1 << 21
FOLDS, HELD_OUT_FOLD = 5, 1
#: The end of a document counts as this word, which no text has.
END = b""

SHARD = "shard long, doc_ids array<long>, lengths array<int>, words binary, ids binary"
PACKED = "part long, shard long, hashes binary, numbers binary"
SUMS = "part long, shard long, numbers binary"
COUNTS = f"{SUMS}, n_tokens long, n_words long, times array<long>"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def is_held_out(doc_id: int | None) -> bool:
    """Whether a document is kept from training, by the CRC-32 of its id as text (a missing id is no text)."""
    return binascii.crc32(b"" if doc_id is None else str(doc_id).encode()) % FOLDS == HELD_OUT_FOLD


def tokenize(docs: DataFrame, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """``docs`` as shards: hashes of the different words, and every token as an index into them.

    Words are separated by space and the ASCII controls 9 to 13, and A-Z count
    as a-z. Null and empty texts have only the end token.
    """
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
    names = ["shard", "doc_ids", "lengths", "words", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        number, doc_ids, ids = {}, [], []

        def row() -> pa.RecordBatch:
            words = np.fromiter((xxhash.xxh64_intdigest(w) for w in number), np.uint64, len(number))
            packed = zstandard.compress(np.concatenate(ids).tobytes(), 1)
            values = (shard, doc_ids, [len(x) for x in ids], words.tobytes(), packed)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], names=names)
        size = 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                tokens = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
                if doc_ids and size + len(tokens) >= shard_tokens:
                    yield row()
                    number, doc_ids, ids, size, shard = {}, [], [], 0, shard + 1
                tokens.append(END)
                doc_ids.append(doc_id.as_py())
                ids.append(np.fromiter((number.setdefault(w, len(number)) for w in tokens), np.int32, len(tokens)))
                size += len(tokens)
        if doc_ids:
            yield row()
    return docs.select("doc_id", "text").mapInArrow(run, SHARD)


def _tokens(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a shard: every token's word index, the documents' lengths, and whether each is held out."""
    ids = np.frombuffer(zstandard.decompress(row["ids"]), np.int32)
    return ids, np.array(row["lengths"], np.int64), np.array([is_held_out(d) for d in row["doc_ids"]])


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _pairs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different bigrams of a shard as context << 32 | word, and the place of each token's bigram among them.

    A text begins after an end, and the last token of a shard is one.
    """
    before = np.concatenate([ids[-1:], ids[:-1]]).astype(np.int64)
    return np.unique(before << 32 | ids, return_inverse=True)


def _ngram_hashes(words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Hashes of a shard's words and then of its bigrams; those of words are even, those of bigrams odd."""
    x = words[pairs >> 32] * np.uint64(0x9E3779B97F4A7C15) + words[pairs & 0xFFFFFFFF]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.concatenate([words & ~np.uint64(1), (x ^ (x >> np.uint64(31))) | np.uint64(1)])


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers compressed by the position of their bytes, as many share some of them."""
    return zstandard.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def _deal(shard: int, hashes: np.ndarray, numbers: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """A row of ``PACKED`` for each range of ``hashes``, with the columns of ``numbers`` that belong to them."""
    order = np.argsort(hashes)
    hashes, numbers = hashes[order], numbers[:, order]
    part = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    ends = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    for i, (k, upto) in enumerate(zip(ends[:-1], ends[1:])):
        if k < upto:
            steps = np.diff(hashes[k:upto], prepend=np.uint64(0))
            yield pa.RecordBatch.from_pydict({
                "part": [i], "shard": [shard], "hashes": [_pack(steps)], "numbers": [_pack(numbers[:, k:upto])]})


def _sum(group: pa.Table) -> tuple[list[dict], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of one range: its rows by shard, where each ends, all hashes, their numbers, and the sums of these."""
    rows = sorted(group.to_pylist(), key=lambda r: r["shard"])
    hashes = [np.cumsum(_unpack(r["hashes"], np.uint64), dtype=np.uint64) for r in rows]
    numbers = np.concatenate([_unpack(r["numbers"], np.float64).reshape(-1, len(h)) for r, h in zip(rows, hashes)], 1)
    ends = np.cumsum([len(h) for h in hashes])
    _, at = np.unique(np.concatenate(hashes), return_inverse=True)
    return rows, ends, np.concatenate(hashes), numbers, np.array([np.bincount(at, x)[at] for x in numbers])


def _returned(sums: list[dict], hashes: np.ndarray) -> np.ndarray:
    """The sums that a shard got back for ``hashes``, in their order."""
    found = [_unpack(r["numbers"], np.float64).reshape(2, -1) for r in sorted(sums, key=lambda r: r["part"])]
    out = np.empty((2, len(hashes)))
    out[:, np.argsort(hashes)] = np.concatenate(found, 1)
    return out


def ngram_counts(shards: DataFrame, parts: int) -> DataFrame:
    """For each shard, the corpus-wide training counts of its words and bigrams, and which of them it has first.

    Each n-gram is counted once in ``n_tokens``, ``n_words``, and ``times``: how
    many bigrams occur once, twice, and so on. Those of held-out documents alone
    count 0.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            ids, lengths, held = _tokens(row)
            words = np.frombuffer(row["words"], np.uint64)
            pairs, at = _pairs(ids)
            train = ~np.repeat(held, lengths)
            n = np.concatenate([np.bincount(ids[train], minlength=len(words)),
                                np.bincount(at[train], minlength=len(pairs))])
            yield from _deal(row["shard"], _ngram_hashes(words, pairs), n[None].astype(np.float64), parts)

    def add(group: pa.Table) -> pa.Table:
        rows, ends, hashes, (n,), (total,) = _sum(group)
        trained = np.flatnonzero(n)
        first = np.zeros(len(n), np.bool_)
        first[trained[np.unique(hashes[trained], return_index=True)[1]]] = True
        word = hashes % 2 == 0
        out = []
        for row, k, upto in zip(rows, [0, *ends], ends):
            here = slice(k, upto)
            new, bigrams = total[here][first[here] & word[here]], total[here][first[here] & ~word[here]]
            times = np.bincount(np.minimum(bigrams, DISCOUNTED + 2).astype(np.int64), minlength=DISCOUNTED + 2)
            out.append({"part": row["part"], "shard": row["shard"],
                        "numbers": _pack(np.array([total[here], first[here]])), "n_tokens": int(new.sum()),
                        "n_words": len(new), "times": times[1:DISCOUNTED + 2].tolist()})
        return pa.Table.from_pylist(out)
    return shards.mapInArrow(deal, PACKED).groupBy("part").applyInArrow(add, COUNTS)


def discounts(times: list[int]) -> list[float]:
    """Good-Turing discount factors for counts 1 to ``DISCOUNTED``, from how many bigrams have each count.

    Where the counts of counts of a small corpus give no factor between 0 and
    1, half an occurrence is taken off instead.
    """
    k, n = DISCOUNTED, [0, *times]
    above = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
    good = [((r + 1) * n[r + 1] / (r * n[r]) - above) / (1 - above) if n[r] and above != 1 else 0.0
            for r in range(1, k + 1)]
    return [d if 0 < d < 1 else (r - 0.5) / r for r, d in enumerate(good, 1)]


def kept(n: np.ndarray, factors: list[float]) -> np.ndarray:
    """What discounting leaves of the counts ``n``."""
    return n * np.array([1.0, *factors, 1.0])[np.minimum(n, len(factors) + 1)]


def backoff(n: np.ndarray, taken: np.ndarray, seen: np.ndarray, mass: float) -> tuple[np.ndarray, np.ndarray]:
    """For each context, what its discounted counts are divided by, and the weight of its unseen successors.

    ``n`` is the context's count, ``taken`` what discounting took off, and
    ``seen`` the part of ``mass``, the smoothed counts of all words, that its
    successors have. Seen probabilities and weighted frequencies of the unseen
    words sum to 1. A context whose successors are all too frequent to be
    discounted gives up one occurrence. One that training never saw leaves the
    frequencies as they are.
    """
    total = np.where(taken > 0, n, n + 1)
    return total, np.where(n > 0, np.where(taken > 0, taken, 1) / total * mass / (mass - seen), 1.0)


def _model(row: dict, counts: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a shard: its bigrams, each token's place among them, counts of words and of bigrams, and which are first."""
    words = np.frombuffer(row["words"], np.uint64)
    pairs, at = _pairs(_tokens(row)[0])
    totals, first = _returned(counts, _ngram_hashes(words, pairs))
    totals = totals.astype(np.int64)
    return pairs, at, totals[:len(words)], totals[len(words):], first[len(words):] > 0


def context_sums(shards: DataFrame, counts: DataFrame, factors: list[float], parts: int) -> DataFrame:
    """For each shard, ``taken`` and ``seen`` (see ``backoff``) of its words as contexts."""
    def deal(shard: pa.Table, counts: pa.Table) -> pa.Table:
        row = shard.to_pylist()[0]
        pairs, _, words, bigrams, first = _model(row, counts.to_pylist())
        context, word, n = pairs[first] >> 32, pairs[first] & 0xFFFFFFFF, bigrams[first]
        sums = [np.bincount(context, x, len(words)) for x in (n - kept(n, factors), words[word] + 0.5)]
        return pa.Table.from_batches(_deal(row["shard"], np.frombuffer(row["words"], np.uint64), np.array(sums), parts))

    def add(group: pa.Table) -> pa.Table:
        rows, ends, _, _, sums = _sum(group)
        return pa.Table.from_pylist([{"part": r["part"], "shard": r["shard"], "numbers": _pack(sums[:, k:upto])}
                                     for r, k, upto in zip(rows, [0, *ends], ends)])
    dealt = shards.groupBy("shard").cogroup(counts.groupBy("shard")).applyInArrow(deal, PACKED)
    return dealt.groupBy("part").applyInArrow(add, SUMS)


def score_shards(shards: DataFrame, counts: DataFrame, contexts: DataFrame, mass: float,
                 factors: list[float]) -> DataFrame:
    """Log10 probabilities of every document, by the model and by word frequencies alone."""
    kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    names = [c.split()[0] for c in SCORES.split(", ")]

    def run(shard: pa.Table, sums: pa.Table) -> pa.Table:
        row, sums = shard.to_pylist()[0], sums.to_pylist()
        ids, lengths, held = _tokens(row)
        pairs, at, words, bigrams, _ = _model(row, [r for r in sums if not r["of_contexts"]])
        taken, seen = _returned([r for r in sums if r["of_contexts"]], np.frombuffer(row["words"], np.uint64))
        total, weight = backoff(words, taken, seen, mass)
        context, word = pairs >> 32, pairs & 0xFFFFFFFF
        frequency = (words + 0.5) / mass
        p = np.where(bigrams > 0, kept(bigrams, factors) / total[context], weight[context] * frequency[word])
        starts = np.cumsum(lengths) - lengths
        scores = [np.add.reduceat(x, starts) for x in (
            (words > 0)[ids].astype(np.int64), np.log10(frequency)[ids], np.log10(p)[at])]
        return pa.Table.from_arrays(
            [pa.array(c, t) for c, t in zip((row["doc_ids"], held, lengths, *scores), kinds)], names=names)
    sums = counts.withColumn("of_contexts", F.lit(False)).unionByName(contexts.withColumn("of_contexts", F.lit(True)))
    return shards.groupBy("shard").cogroup(sums.groupBy("shard")).applyInArrow(run, SCORES)


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on the documents that are not held out and score all of them.

    Returns the columns of ``SCORES`` and ``train_tokens``. Each row of ``docs``
    gives one row, so repeated rows count and are scored as often as they occur.
    """
    spark = docs.sparkSession
    shards = write_table(tokenize(docs), run_folder(spark, "tokens"))
    size = shards.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    parts = size // RANGE_TOKENS + 1
    counts = write_table(ngram_counts(shards, parts), run_folder(spark, "ngrams"))
    tokens, words, *times = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in (
        "n_tokens", "n_words", *(F.col("times")[r] for r in range(DISCOUNTED + 1)))]).first()
    factors = discounts(times)
    counts = counts.select("part", "shard", "numbers")
    # Half an occurrence is added to each word, and to one that stands for all unknown ones.
    mass = tokens + 0.5 * (words + 1)
    scores = score_shards(shards, counts, context_sums(shards, counts, factors, parts), mass, factors)
    return scores.withColumn("train_tokens", F.lit(tokens).cast("long"))


def backoff_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document under a model of the same table."""
    return score_documents(read_table(spark, root, "documents")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
