"""Cohort cells kept current while contracts or whole sheets change.

Whatever changes as a whole arrives as a new version with all its cells. The cells of
the version before are taken back, past months included, so a cancelled or deleted
contract leaves none behind.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortkit.functions.months import month_age, month_label
from cohortkit.plans.cohorts import joined_since_entry
from cohortkit.plans.restatements import CELL, export_cells
from cohortkit.plans.sheets import EXPORT_KEYS, SheetLoad
from cohortkit.sources.sheets import read_sheet_grids
from cohortkit.sources.storage import complete_folders, lasting_folder, run_folder, write_table
from cohortkit.streaming.jobs import run_query

VERSION_SCHEMA = "entity string, version string, cells string"
CHANGE_SCHEMA = "cohort_d string, month_d string, row_count long, value long"


def versions(cells: DataFrame, entity: str, version: str) -> DataFrame:
    """One row per version of each entity, with all its cells as text; an entity without cells needs a row with null dates."""
    cell = F.when(F.col("cohort_d").isNotNull(), F.array(F.col("cohort_d").cast("string"), F.col("month_d").cast("string"),
                                                         F.col("row_count").cast("string"), F.col("value").cast("string")))
    return cells.groupBy(F.col(entity).cast("string").alias("entity"), F.col(version).cast("string").alias("version")).agg(
        F.to_json(F.collect_list(cell)).alias("cells"))


def contract_versions(contracts: DataFrame, months: DataFrame, version: str) -> DataFrame:
    """``versions`` of contracts as they stand in the given tables; cancelled ones have no cells."""
    cells = joined_since_entry(contracts, months).groupBy("contract_id", *CELL).agg(
        F.count("*").alias("row_count"), F.sum(F.col("quantity").cast("long")).alias("value"))
    every = contracts.select("contract_id").distinct().join(cells, "contract_id", "left")
    return versions(every.withColumn("version", F.lit(version)), "contract_id", "version")


def signed_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What an entity's newest version changes. The state holds the version that counts now; older ones that come later are passed over."""
    before = state.get if state.exists else ("", "[]")
    newest = max([before, *((v, c) for batch in batches for v, c in zip(batch["version"], batch["cells"]))], key=lambda v: v[0])
    changed = Counter()
    for sign, (_, cells) in ((-1, before), (1, newest)):
        for cohort, month, row_count, value in json.loads(cells):
            changed[cohort, month, "row_count"] += sign * int(row_count)
            changed[cohort, month, "value"] += sign * int(value)
    state.update(newest)
    touched = sorted({k[:2] for k, n in changed.items() if n})
    yield pd.DataFrame([(*k, changed[*k, "row_count"], changed[*k, "value"]) for k in touched],
                       columns=["cohort_d", "month_d", "row_count", "value"])


def run_stream_changes(stream: DataFrame, folder: str, once: bool = True) -> None:
    """Keep cells current from a stream of ``versions`` in any order.

    Each micro-batch writes its summed changes to a folder of its own, which a repeated
    batch writes anew. So restarts neither lose nor repeat a change.
    """
    changes = stream.groupBy("entity").applyInPandasWithState(
        signed_changes, CHANGE_SCHEMA, "version string, cells string", "append", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*CELL).agg(F.sum("row_count").alias("row_count"), F.sum("value").alias("value")).write.mode(
            "overwrite").parquet(f"{folder}/changes/batch={batch_id}")
    run_query(changes.writeStream.outputMode("append").foreachBatch(write), f"{folder}/checkpoint", once)


def read_stream_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The cells after all changes so far, as ``cohort_cells`` has them."""
    done = [f"{folder}/changes/{name}" for name in complete_folders(spark, f"{folder}/changes")]
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(*done) if done else spark.createDataFrame([], CHANGE_SCHEMA)
    cells = changes.groupBy(*[F.col(c).cast("date").alias(c) for c in CELL]).agg(
        F.sum("row_count").alias("row_count"), F.sum("value").alias("value")).where("row_count != 0")
    return cells.select(month_label("cohort_d").alias("cohort"), month_label("month_d").alias("month"),
                        month_age("cohort_d", "month_d").alias("age"), "row_count", "value")


def stream_restated_cells_job(spark: SparkSession, root: str) -> DataFrame:
    """Cohort cells of the newest revised sheets, kept current while exports arrive month by month."""
    folder = lasting_folder(spark, "stream_restated_cells")
    load = SheetLoad(read_sheet_grids(spark, root, "revised_sheets"))
    valid = write_table(load.valid(), run_folder(spark, "valid_exports"))
    cells = valid.select(*EXPORT_KEYS).join(export_cells(load, valid), EXPORT_KEYS, "left")
    arrivals = f"{run_folder(spark, 'sheet_versions')}/versions"
    by_month = versions(cells, "sheet_id", "exported_at").withColumn("month", F.substring("version", 1, 7))
    by_month.repartition("month").write.partitionBy("month").parquet(arrivals)
    run_stream_changes(spark.readStream.schema(VERSION_SCHEMA).option("maxFilesPerTrigger", 8).parquet(arrivals), folder)
    return read_stream_changes(spark, folder)
