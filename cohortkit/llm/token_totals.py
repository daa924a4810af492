"""Token totals by source, language and tokenizer, kept current by signed changes.

A change adds a document's tokens or takes them away; a revised count does
both. Each batch of changes is summed before it is stored, so the totals are a
sum over few rows. A batch counts once its commit is written. If it is
delivered again, or two writers race, readers still take one attempt only.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import read_table
from cohortkit.llm.tokens import VOCABULARY, token_ids, tokenizer_folder
from cohortkit.sources.storage import append_table, read_if_exists, run_folder

KEYS = ("source", "lang", "tokenizer")
COMMITS = "batch string, attempt string"
DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, attempt string"


def count_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id``, the keys of the totals, and ``tokens`` of each whole text; null and empty texts have none."""
    folder = tokenizer_folder(folder)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: len(token_ids(t, folder))).astype("int64")
    return docs.select("doc_id", "source", "lang", F.lit(VOCABULARY).alias("tokenizer"), count("text").alias("tokens"))


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Changes from the counts ``before`` to those ``after``, as rows of ``count_tokens`` with a ``sign``.

    Inserts have only ``after``, deletes only ``before``. Revisions have both.
    """
    sides = [df.withColumn("sign", F.lit(sign)) for df, sign in ((before, -1), (after, 1)) if df is not None]
    return sides[0] if len(sides) == 1 else sides[0].unionByName(sides[1])


def committed(spark: SparkSession, store: str) -> DataFrame:
    """The one attempt that counts for each batch in ``store``."""
    return read_if_exists(spark, f"{store}/commits", COMMITS).groupBy("batch").agg(F.min("attempt").alias("attempt"))


def commit_batch(store: str, batch: str, changes: DataFrame) -> bool:
    """Add a batch of signed changes to the totals in ``store``; False if the batch was there already."""
    spark = changes.sparkSession
    if committed(spark, store).where(F.col("batch") == batch).limit(1).count():
        return False
    attempt = uuid.uuid4().hex
    deltas = changes.groupBy(*KEYS).agg(
        F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    append_table(deltas.withColumn("attempt", F.lit(attempt)), f"{store}/deltas")
    append_table(spark.createDataFrame([(batch, attempt)], COMMITS).coalesce(1), f"{store}/commits")
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens for each source, language and tokenizer; a null key is a group of its own.

    Keys whose documents have all been deleted are left out.
    """
    deltas = read_if_exists(spark, f"{store}/deltas", DELTAS)
    return (deltas.join(committed(spark, store), "attempt").groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 or tokens != 0"))


def token_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Totals of a new store into which the table of documents is loaded as one batch."""
    store = run_folder(spark, "token_totals")
    commit_batch(store, "documents", signed_changes(None, count_tokens(read_table(spark, root, "documents"))))
    return token_totals(spark, store)
