"""A contract store that holds each sheet's newest valid export only.

Sheets are dealt into buckets by a hash of their id. A load writes new files for the
buckets in which a sheet changed, and then a short list that says which load each
bucket's files are from. Readers follow the newest complete list. So one new export
rewrites one bucket, and a load that stops on the way changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators.keys import dense_offsets, next_key
from cohortkit.plans.cohorts import cohort_cells
from cohortkit.plans.sheets import (CONTRACT_COLUMNS, CONTRACT_SCHEMA, EXPORT_KEYS, MONTH_SCHEMA, SheetLoad, load_rows,
                                    newest_valid_exports)
from cohortkit.sources.sheets import read_sheet_grids
from cohortkit.sources.storage import complete_folders, lasting_folder, run_folder, write_table
from cohortkit.sources.tables import Tables

#: Buckets of a new store. More of them make a load of few sheets cheaper, and files smaller.
BUCKETS = 16
VERSION_SCHEMA = "bucket int, load string, buckets int, next_contract_id long, next_month_id long"
TABLES = {
    "exports": T.StructType(CONTRACT_SCHEMA.fields[:2]),
    "contracts": CONTRACT_SCHEMA,
    "contract_months": MONTH_SCHEMA,
}


class LatestSheets:
    """The store in the folder ``path``. One load may write at a time."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        versions = [int(name[2:]) for name in complete_folders(spark, f"{self.path}/versions")]
        self.version = max(versions, default=-1)
        rows = [] if self.version < 0 else spark.read.schema(VERSION_SCHEMA).parquet(
            f"{self.path}/versions/v={self.version}").collect()
        #: Which load has each bucket's files; at most one entry per bucket.
        self.loads = {r.bucket: r.load for r in rows if r.load}
        self.buckets, self.next_contract_id, self.next_month_id = rows[0][2:] if rows else (buckets, 1, 1)

    def read(self, table: str, buckets: set[int] | None = None) -> DataFrame:
        """A table of the store; with ``buckets``, only their files are read."""
        schema = TABLES[table]
        wanted = {b: load for b, load in self.loads.items() if buckets is None or b in buckets}
        if not wanted:
            return self.spark.createDataFrame([], schema)
        folder = f"{self.path}/{table}"
        found = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("load", T.StringType()), T.StructField("bucket", T.IntegerType())])) \
            .option("basePath", folder).parquet(*[f"{folder}/load={load}" for load in sorted(set(wanted.values()))])
        current = F.concat_ws("/", "bucket", "load").isin([f"{b}/{load}" for b, load in wanted.items()])
        return found.where(current).select(*schema.names)

    def contracts(self) -> DataFrame:
        return self.read("contracts")

    def months(self) -> DataFrame:
        return self.read("contract_months")

    def upsert(self, grids: DataFrame, existing_contracts: DataFrame, existing_months: DataFrame) -> set[int]:
        """Replace the rows of every sheet of which ``grids`` has a newer valid export; returns the buckets written.

        Sheets without one keep their rows and ids, so ``grids`` may hold all exports
        or just the latest deliveries. Ids are new to the store and to the existing tables.
        """
        spark = self.spark
        load = SheetLoad(grids)
        held = self.read("exports").withColumnRenamed("exported_at", "held_at")
        newer = newest_valid_exports(load.layout).join(held, "sheet_id", "left").where("held_at is null or exported_at > held_at")
        bucket = F.pmod(F.xxhash64("sheet_id"), F.lit(self.buckets)).cast("int").alias("bucket")
        new = write_table(newer.select("*", bucket), run_folder(spark, "newer_exports"))
        touched = {r.bucket for r in new.select("bucket").distinct().collect()}
        if not touched:
            return touched
        load.deal_out(new)
        base = max(self.next_contract_id, next_key((existing_contracts, "contract_id")))
        month_base = max(self.next_month_id, next_key((existing_months, "contract_month_id")))
        offsets = write_table(dense_offsets(new, EXPORT_KEYS, ["n_records", "n_month_cells"]), run_folder(spark, "newer_offsets"))
        rows = dict(zip(("contracts", "contract_months"), load_rows(load, new, base, month_base, offsets)))
        rows["exports"] = new.select(*EXPORT_KEYS)
        name = uuid.uuid4().hex
        for table in TABLES:
            kept = self.read(table, touched).join(new.select("sheet_id"), "sheet_id", "left_anti")
            (kept.unionByName(rows[table]).withColumn("bucket", bucket).hint("rebalance", "bucket")
             .write.partitionBy("bucket").parquet(f"{self.path}/{table}/load={name}"))
        records, cells = new.agg(F.sum("n_records"), F.sum("n_month_cells")).first()
        self.loads |= dict.fromkeys(touched, name)
        self.next_contract_id, self.next_month_id, self.version = base + records, month_base + cells, self.version + 1
        state = (self.buckets, self.next_contract_id, self.next_month_id)
        spark.createDataFrame([(b, load, *state) for b, load in self.loads.items()], VERSION_SCHEMA).coalesce(1).write.parquet(
            f"{self.path}/versions/v={self.version}")
        return touched


def latest_sheets(spark: SparkSession, root: str, path: str, exports: str = "sheet_grids") -> LatestSheets:
    """The store at ``path`` after a load of all exports in a table under ``root``."""
    tables, store = Tables(spark, root), LatestSheets(spark, path)
    store.upsert(read_sheet_grids(spark, root, exports), tables.contracts, tables.contract_months)
    return store


def latest_sheet_contracts_job(spark: SparkSession, root: str) -> DataFrame:
    """The contracts of each sheet's newest valid export, from the store that earlier runs filled."""
    return latest_sheets(spark, root, lasting_folder(spark, "latest_sheets")).contracts().select(*CONTRACT_COLUMNS)


def sheet_cohort_cells_job(spark: SparkSession, root: str) -> DataFrame:
    """Cohort cells of the newest valid export of each sheet."""
    store = latest_sheets(spark, root, lasting_folder(spark, "latest_sheets"))
    return cohort_cells(store.contracts(), store.months())
