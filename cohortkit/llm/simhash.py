"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits differ in at
most ``max_bits // SEGMENTS`` bits in one of their segments. Every fingerprint is
therefore stored in a table under each of its segments, and looked up there
under all values of a small Hamming ball around its own segment. Only what the
tables return is compared in full.

Both sides of each join here grow with the documents. Fingerprints take little room
in files but much as a table in memory, so joins sort and merge instead of broadcasting.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import packed, read_table, unpacked
from cohortkit.operators.graph import connected_components
from cohortkit.sources.storage import run_folder, write_table

BITS = 64
SEGMENTS = 2
SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Shingles whose bits are counted at a time, which bounds the memory of a very long text.
CHUNK = 1 << 17


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer.

    Words are separated by space and the ASCII controls 9 to 13, A-Z count as
    a-z. A bit is set if it is set in more than half of the shingles' hashes. A
    text shorter than a shingle is one shingle; a text without words gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, CHUNK):
        upto = min(n, at + CHUNK)
        runs = [words[at + k:upto + k] for k in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(s), HASH_SEED) for s in zip(*runs)])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` of each row of ``docs``."""
    @F.pandas_udf("long")
    def simhash(texts):
        return texts.map(lambda t: fingerprint(t, shingle_words)).astype("int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash("text").alias("fingerprint"))


def _ball(width: int, radius: int) -> list[int]:
    """All masks of ``width`` bits with at most ``radius`` bits set."""
    return [sum(1 << b for b in c) for r in range(radius + 1) for c in combinations(range(width), r)]


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct values of ``prints`` that differ in 1 to ``max_bits`` bits."""
    width = BITS // SEGMENTS
    low = (1 << width) - 1
    parts = F.array(*[F.struct(F.lit(s).alias("segment"), F.shiftrightunsigned("fingerprint", s * width)
                               .bitwiseAND(F.lit(low)).alias("value")) for s in range(SEGMENTS)])
    table = prints.select(F.col("fingerprint").alias("b"), F.inline(parts))
    ball = F.array(*[F.lit(m).cast("long") for m in _ball(width, max_bits // SEGMENTS)])
    probes = (prints.select(F.col("fingerprint").alias("a"), F.inline(parts)).withColumn("mask", F.explode(ball))
              .select("a", "segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value")))
    return (probes.join(table.hint("merge"), ["segment", "value"])
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` of each row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
    and a group is everything reachable over links. Its id is its smallest
    doc_id. Equal fingerprints are compared once for all their documents.
    Texts without words share the fingerprint zero and one group. Rows without
    an id belong to groups as others do; a group of such rows alone has no id.
    """
    return _groups(docs, shingle_words, max_bits).drop("part")


def _groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``near_duplicate_groups`` with ``part``, which tells groups without an id apart."""
    spark = docs.sparkSession
    found = write_table(fingerprints(docs, shingle_words), run_folder(spark, "simhash"))
    prints = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(close_pairs(prints.select("fingerprint"), max_bits), "a", "b")
    placed = prints.join(parts.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component_id", "fingerprint").alias("part"))
    names = placed.groupBy("part").agg(F.min("first_id").alias("component_id"))
    named = placed.join(names.hint("merge"), "part").select("fingerprint", "component_id", "part")
    return found.join(named.hint("merge"), "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "part")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of ``docs``, unchanged.

    Kept is the row with the smallest doc_id, and among those with that id, the
    smallest hash of the text. Rows without an id come last. Of rows that share
    both the id and the text, one is kept.
    """
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    first = _groups(docs, shingle_words, max_bits).groupBy("part").agg(F.min(order).alias("first"))
    keys = first.select(F.struct("first.doc_id", "first.text_hash").alias("key"))
    return unpacked(packed(docs).join(keys.hint("merge"), "key", "left_semi").dropDuplicates(["key"]), docs.columns)


def simhash_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint, as hexadecimal digits, and the near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
