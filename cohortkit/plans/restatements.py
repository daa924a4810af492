"""How newer exports of a sheet rewrite cohort cells that were reported before.

An export adds its own cells while it is the sheet's newest. When another one takes its
place, these cells are taken back, past months included. Summed up to any time, such
signed changes are the cells of that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.months import month_label, month_start
from cohortkit.functions.parsing import ACTIVE, header_period, parse_quantity
from cohortkit.plans.sheets import EXPORT_KEYS, SheetLoad, typed_records
from cohortkit.sources.sheets import read_sheet_grids
from cohortkit.sources.storage import run_folder, write_table

CELL = ["cohort_d", "month_d"]


def export_cells(load: SheetLoad, exports: DataFrame) -> DataFrame:
    """The cohort cells of each of ``exports`` (part of the load's layout) on its own."""
    records = typed_records(load.records(exports)).where((F.col("status") == ACTIVE) & F.col("entry_at").isNotNull())
    months = load.month_cells(exports).select(*EXPORT_KEYS, "row_idx", header_period("header").alias("month_d"),
                                              parse_quantity("value").cast("long").alias("quantity"))
    joined = records.select(*EXPORT_KEYS, "row_idx", month_start("entry_at").alias("cohort_d")).join(
        months, [*EXPORT_KEYS, "row_idx"]).where("month_d >= cohort_d")
    return joined.groupBy(*EXPORT_KEYS, *CELL).agg(F.count("*").alias("row_count"), F.sum("quantity").alias("value"))


def sheet_cohort_restatements(grids: DataFrame) -> DataFrame:
    """How the cohort cells changed in each month in which sheets were exported.

    At the end of a month, each sheet counts with its newest valid export up to then.
    There is one row per month and cell whose row count or value changed in it, with both
    before and after. Each export's cells are computed once.
    """
    load = SheetLoad(grids)
    valid = load.valid().withColumn("since", month_start("exported_at"))
    last = Window.partitionBy("sheet_id", "since").orderBy(F.desc("exported_at"))
    counted = valid.withColumn("place", F.row_number().over(last)).where("place = 1").drop("place")
    counted = write_table(counted.withColumn("until", F.lead("since").over(Window.partitionBy("sheet_id").orderBy("since"))),
                          run_folder(grids.sparkSession, "counted_exports"))
    cells = export_cells(load, counted).join(counted.select(*EXPORT_KEYS, "since", "until"), EXPORT_KEYS)
    signed = cells.select(*CELL, F.explode(F.array(
        F.struct(F.col("since").alias("report_d"), "row_count", "value"),
        F.struct(F.col("until").alias("report_d"), (-F.col("row_count")).alias("row_count"), (-F.col("value")).alias("value")))).alias("c"))
    changes = signed.select(*CELL, "c.*").where("report_d is not null").groupBy("report_d", *CELL).agg(
        F.sum("row_count").alias("row_count"), F.sum("value").alias("value")).where("row_count != 0 or value != 0")
    so_far = Window.partitionBy(*CELL).orderBy("report_d")
    after = {c: F.sum(c).over(so_far) for c in ("row_count", "value")}
    return changes.select(month_label("report_d").alias("report_month"), month_label("cohort_d").alias("cohort"),
                          month_label("month_d").alias("month"),
                          *[x for c, new in after.items() for x in ((new - F.col(c)).alias(f"old_{c}"), new.alias(f"new_{c}"))])


def sheet_cohort_restatements_job(spark: SparkSession, root: str) -> DataFrame:
    return sheet_cohort_restatements(read_sheet_grids(spark, root, "revised_sheets"))
