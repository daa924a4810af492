"""Incremental jobs on Structured Streaming.

Each job keeps its progress (source offsets and aggregation state) in a
checkpoint folder, so a stopped job restarted on the same folder continues
where it left off: no input row is counted twice and none is lost.

Aggregating jobs run in update mode: each micro-batch appends only the keys
whose totals changed, tagged with the batch id, to a change log. Readers take
the row of the highest batch id per key. Writing costs what changed, not the
whole result, and a batch replayed after a failure appends the same rows
again, which the latest-per-key view absorbs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans.cohorts import joined_since_entry
from cohortkit.plans.sheets import CONTRACT_COLUMNS, EXPORT_KEYS, ContractStore, SheetLoad, numbered_load
from cohortkit.functions.months import month_age, month_label
from cohortkit.sources.storage import lasting_folder, read_if_exists, run_folder, write_table
from cohortkit.sources.tables import Tables
from cohortkit.streaming.sources import stream_table


def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(path))
    return write


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(f"{path}_snapshots")
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    done = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}_snapshots/{name}/_SUCCESS")
        if name.startswith("upto=") and fs.exists(marker):
            done.append(int(name[5:]))
    return max(done) if done else None


def read_latest(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest value of every key: the newest snapshot plus the change log after it.

    The log is partitioned by batch id, so only batches after the snapshot are
    read. Empty when nothing was written yet.
    """
    full = f"{schema}, batch_id bigint"
    log = read_if_exists(spark, path, full)
    upto = _latest_snapshot(spark, path)
    if upto is not None:
        snap = spark.read.schema(full).parquet(f"{path}_snapshots/upto={upto}")
        log = snap.unionByName(log.where(F.col("batch_id") > upto))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact_change_log(spark: SparkSession, path: str, schema: str, keys: list[str]) -> int | None:
    """Write the newest value per key as a snapshot covering every batch so far; return its batch id.

    Nothing is deleted: readers simply start from the newest snapshot. Run
    it between micro-batches or from a separate job.
    """
    full = f"{schema}, batch_id bigint"
    log = read_if_exists(spark, path, full)
    upto = log.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    log = log.where(F.col("batch_id") <= upto)
    prior = _latest_snapshot(spark, path)
    if prior is not None:
        log = spark.read.schema(full).parquet(f"{path}_snapshots/upto={prior}").unionByName(
            log.where(F.col("batch_id") > prior))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("_v"))
    latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values], F.col("_v.batch_id").alias("batch_id")) \
        .write.mode("overwrite").parquet(f"{path}_snapshots/upto={upto}")
    return int(upto)


def run_query(query_writer, checkpoint: str, once: bool) -> None:
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if once:
        q.awaitTermination()


CELL_SCHEMA = "cohort_d date, month_d date, row_count bigint, value bigint"


def run_stream_cohort_cells(months: DataFrame, contracts: DataFrame, folder: str, once: bool = True) -> None:
    """Maintain cohort cells from a stream of month rows joined to the static contracts.

    The aggregation state holds one total per (cohort, month) cell and no
    watermark is set, so rows of months long past still update their cell.
    """
    joined = joined_since_entry(contracts, months)
    cells = joined.groupBy("cohort_d", "month_d").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.col("quantity").cast("long")).alias("value"))
    writer = cells.writeStream.outputMode("update").foreachBatch(_append_changes(f"{folder}/cells"))
    run_query(writer, f"{folder}/checkpoint", once)


def read_stream_cohort_cells(spark: SparkSession, folder: str) -> DataFrame:
    cells = read_latest(spark, f"{folder}/cells", CELL_SCHEMA, ["cohort_d", "month_d"])
    return cells.select(month_label("cohort_d").alias("cohort"), month_label("month_d").alias("month"),
                        month_age("cohort_d", "month_d").alias("age"), "row_count", "value")


PAIR_SCHEMA = "accountant_id string, organization_id string, live_links bigint"


def run_stream_link_counts(links: DataFrame, folder: str, once: bool = True) -> None:
    """Maintain live link counts per (accountant, organization) from a stream of link rows.

    State is kept per pair, never per accountant, so a firm with a huge
    portfolio spreads over many small state entries.
    """
    pairs = links.groupBy("accountant_id", "organization_id").agg(
        F.count_if(F.col("deleted_at").isNull()).alias("live_links"))
    writer = pairs.writeStream.outputMode("update").foreachBatch(_append_changes(f"{folder}/pairs"))
    run_query(writer, f"{folder}/checkpoint", once)


def read_stream_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per accountant: live links and distinct organizations among them."""
    pairs = read_latest(spark, f"{folder}/pairs", PAIR_SCHEMA, ["accountant_id", "organization_id"])
    return pairs.groupBy("accountant_id").agg(
        F.sum("live_links").cast("long").alias("live_links"),
        F.count_if(F.col("live_links") > 0).alias("organizations"))


#: Ids that a micro-batch of exports may give out.
BATCH_IDS = 1 << 40


def run_stream_sheet_ingest(grids: DataFrame, store: ContractStore, once: bool = True) -> None:
    """Load exports as they arrive: each micro-batch is validated and appended like a batch load.

    The stream's own state remembers which exports it has seen, so no batch reads a
    list of earlier ones. Each batch is one load of the store, named by its number, and numbers its
    rows in a range of its own, above 2^40. A batch that is repeated after a crash is
    skipped if its load is complete, and otherwise written anew. A store belongs to one stream, whose
    progress lies beside its tables.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id}"
        if name in store.loads():
            # The state still has to take in what the batch brought.
            batch.write.format("noop").mode("overwrite").save()
            return
        batch.persist()
        try:
            exports = SheetLoad(batch)
            new = write_table(exports.layout, run_folder(batch.sparkSession, "streamed_exports"))
            first = (batch_id + 1) * BATCH_IDS
            store.add(*numbered_load(exports, new, first, first), name)
        finally:
            batch.unpersist()

    run_query(grids.dropDuplicates(EXPORT_KEYS).writeStream.foreachBatch(load), f"{store.path}/progress", once)


# Jobs ----------------------------------------------------------------------


def stream_cohort_cells_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the month rows of ``root`` through the cohort cells and return the cells."""
    folder = lasting_folder(spark, "stream_cohort_cells")
    run_stream_cohort_cells(stream_table(spark, root, "contract_months"), Tables(spark, root).contracts, folder)
    return read_stream_cohort_cells(spark, folder)


def stream_portfolio_link_counts_job(spark: SparkSession, root: str) -> DataFrame:
    folder = lasting_folder(spark, "stream_portfolio_link_counts")
    run_stream_link_counts(stream_table(spark, root, "accountant_organizations"), folder)
    return read_stream_link_counts(spark, folder)


def stream_sheet_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    store = ContractStore(spark, lasting_folder(spark, "stream_sheet_ingest"))
    run_stream_sheet_ingest(stream_table(spark, root, "sheet_grids"), store)
    return store.contracts().select(*CONTRACT_COLUMNS)
