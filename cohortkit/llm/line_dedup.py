"""Removing repeated runs of lines.

Three consecutive lines form a window, and windows overlap. A window that
occurs more than once anywhere is kept where it comes first, in the document
with the smallest doc_id, and all lines that its later occurrences cover go.
Single common lines therefore stay where their surroundings differ. A text with
fewer lines is one window, which only texts of the same lines repeat. Shorter
runs that longer texts share stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import packed, read_table, unpacked

WINDOW_LINES = 3


def line_windows(text: str | None, size: int = WINDOW_LINES) -> tuple[list[str], list[int], list[tuple[str, ...]]]:
    """The lines of a text, the positions of those with a word, and the windows over the latter.

    If there are fewer than ``size`` of them, they are one window.
    """
    lines = (text or "").split("\n")
    at = [i for i, line in enumerate(lines) if line.strip(" \t\n\x0b\f\r")]
    full = [lines[i] for i in at]
    return lines, at, [tuple(full)] if 0 < len(full) < size else list(zip(*[full[k:] for k in range(size)]))


def window_rows(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """One row for each different window of each document: its key, a 128-bit hash and the first position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, high, low, starts = [], [], [], [], []
            for doc_id, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                seen = {}
                for i, window in enumerate(line_windows(text, size)[2]):
                    seen.setdefault(window, i)
                for window, i in seen.items():
                    digest = xxhash.xxh3_128_digest("\n".join(window).encode("utf-8", "surrogatepass"))
                    ids.append(doc_id)
                    keys.append(key)
                    high.append(int.from_bytes(digest[:8], "big", signed=True))
                    low.append(int.from_bytes(digest[8:], "big", signed=True))
                    starts.append(i)
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip((ids, keys, high, low, starts), [pa.int64()] * 4 + [pa.int32()])],
                names=["doc_id", "text_hash", "high", "low", "start"])
    source = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return source.mapInArrow(run, "doc_id long, text_hash long, high long, low long, start int")


def remove_lines(text: str | None, later: list[int], size: int = WINDOW_LINES) -> tuple[str | None, int, int]:
    """The text without repeated lines, its lines with a word, and how many of them went.

    ``later`` holds positions of windows that an earlier document has. Windows
    that repeat an earlier one of the same text go as well.
    """
    lines, at, windows = line_windows(text, size)
    seen = {windows[i] for i in later}
    gone = set()
    for i, window in enumerate(windows):
        if window in seen:
            gone.update(at[i:i + size])
        seen.add(window)
    if gone:
        text = "\n".join([line for i, line in enumerate(lines) if i not in gone])
    return text, len(at), len(gone)


def dedup_lines(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """``docs`` packed (see ``packed``), with repeated lines cut from ``text``, and ``n_lines`` and ``n_removed``.

    Lines without a word do not count and stay. Texts with fewer than ``size``
    lines stay or go as a whole. Rows without a doc_id neither lose lines to others nor
    take them. Rows that share a doc_id do not take lines from each other.
    """
    windows = window_rows(docs, size)
    repeated = (windows.groupBy("high", "low").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                .where("first_id < last_id").select("high", "low", "first_id"))
    later = (windows.join(repeated, ["high", "low"]).where("doc_id > first_id")
             .groupBy("doc_id", "text_hash").agg(F.collect_set("start").alias("later"))
             .select(F.struct("doc_id", "text_hash").alias("key"), "later"))

    @F.pandas_udf("text string, n_lines long, n_removed long")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([remove_lines(t, [] if s is None else s, size) for t, s in zip(texts, starts)],
                            columns=["text", "n_lines", "n_removed"])

    done = packed(docs).join(later, "key", "left").select("key", "row", cut("text", "later").alias("cut"))
    return done.select("key", "row", "cut.*")


def drop_repeated_lines(docs: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """``docs`` without repeated lines, and without the documents of which nothing else was left.

    The columns stay the same. A column ``n_chars`` follows the new text.
    """
    kept = dedup_lines(docs, size).where("n_removed = 0 or n_removed < n_lines")
    out = unpacked(kept, docs.columns)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text"))
                             .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its lines counted and its repeated lines removed."""
    done = dedup_lines(read_table(spark, root, "documents"))
    return done.select("key.doc_id", "n_lines", "n_removed", "text")
