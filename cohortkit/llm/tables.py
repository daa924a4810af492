"""How the text operators read their tables and carry unrelated columns along."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def document_key() -> Column:
    """Identifies a document row: its id and a hash of its text.

    As a struct it also equals itself where the id or the text is null. Exact
    repeats of a row share a key; rows that share only the id do not.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def packed(docs: DataFrame) -> DataFrame:
    """``key``, ``text``, and all other columns as the struct ``row``, so that no column name can clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(document_key().alias("key"), "text", F.struct(*others).alias("row"))


def unpacked(frame: DataFrame, columns: list[str]) -> DataFrame:
    """The inverse of ``packed``: the given columns, in that order, from ``text`` and ``row``."""
    return frame.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in columns])


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose (``doc_id``, ``text_hash``) is not in ``keys``."""
    gone = keys.select(F.struct("doc_id", "text_hash").alias("key")).distinct()
    return unpacked(packed(docs).join(gone, "key", "left_anti"), docs.columns)
