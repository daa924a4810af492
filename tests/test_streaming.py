"""Streaming jobs: results equal the batch jobs, across stops and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cohortkit.plans import cohorts, sheets
from cohortkit.sources.tables import Tables
from cohortkit.streaming import jobs as J
from cohortkit.streaming.sources import stream_table


def _split_into_files(df, folder, name, parts=4):
    """Write ``df`` as ``parts`` waves of files under folder/name.parquet; return a function adding wave i."""
    path = f"{folder}/{name}.parquet"
    bucket = F.pmod(F.xxhash64(*df.columns[:2]), F.lit(parts))
    staged = df.withColumn("_wave", bucket)

    def add(i):
        staged.where(F.col("_wave") == i).drop("_wave").coalesce(1).write.mode("append").parquet(path)
    return add


def test_stream_cohort_cells_survives_restarts(spark, sf0001):
    t = Tables(spark, sf0001)
    src = tempfile.mkdtemp(prefix="src-")
    add = _split_into_files(t.contract_months, src, "contract_months")
    out = tempfile.mkdtemp(prefix="out-")
    add(0)
    add(1)
    J.run_stream_cohort_cells(stream_table(spark, src, "contract_months"), t.contracts, out)
    add(2)
    add(3)
    J.run_stream_cohort_cells(stream_table(spark, src, "contract_months"), t.contracts, out)
    J.run_stream_cohort_cells(stream_table(spark, src, "contract_months"), t.contracts, out)
    got = sorted(map(tuple, J.read_stream_cohort_cells(spark, out).collect()))
    want = sorted(map(tuple, cohorts.cohort_cells(t.contracts, t.contract_months).collect()))
    assert got == want


def test_stream_link_counts_survive_restarts(spark, sf0001):
    t = Tables(spark, sf0001)
    src = tempfile.mkdtemp(prefix="src-")
    add = _split_into_files(t.accountant_organizations, src, "accountant_organizations", parts=3)
    out = tempfile.mkdtemp(prefix="out-")
    add(0)
    J.run_stream_link_counts(stream_table(spark, src, "accountant_organizations"), out)
    add(1)
    add(2)
    J.run_stream_link_counts(stream_table(spark, src, "accountant_organizations"), out)
    J.run_stream_link_counts(stream_table(spark, src, "accountant_organizations"), out)
    got = sorted(map(tuple, J.read_stream_link_counts(spark, out).collect()))
    links = t.accountant_organizations
    live = F.col("deleted_at").isNull()
    want = links.groupBy("accountant_id").agg(
        F.count_if(live).alias("live_links"),
        F.count_distinct(F.when(live, F.col("organization_id"))).alias("organizations"))
    assert got == sorted(map(tuple, want.collect()))


def test_stream_sheet_ingest_loads_each_export_once(spark, sf0001):
    grids = Tables(spark, sf0001).sheet_grids
    src = tempfile.mkdtemp(prefix="src-")
    add = _split_into_files(grids.unionByName(grids), src, "sheet_grids", parts=2)
    store = sheets.ContractStore(spark, tempfile.mkdtemp(prefix="ingest-"))
    for wave in (0, 1, 0):   # the last wave delivers again what was loaded before
        add(wave)
        J.run_stream_sheet_ingest(stream_table(spark, src, "sheet_grids"), store)
    cols = ["sheet_id", "exported_at", "row_idx", "short_name", "status", "entry_at", "office"]
    got = sorted(map(tuple, store.contracts().select(*cols).collect()))
    want = sorted(map(tuple, sheets.ingest_sheets_job(spark, sf0001).select(*cols).collect()))
    assert got == want
    months = store.months()
    assert months.count() == sheets.ingest_sheet_months_job(spark, sf0001).count()
    assert months.join(store.contracts(), ["contract_id", *cols[:3]], "left_anti").count() == 0
    assert store.contracts().select("contract_id").distinct().count() == len(got)
    assert store.quarantine().count() == sheets.sheet_problems(grids).select("sheet_id", "exported_at").distinct().count()


def test_a_batch_repeated_after_a_crash_is_neither_lost_nor_loaded_twice(spark, sf0001):
    """Progress is lost after the write, and the load's last table before it, as if the job had died at either point."""
    src, path = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="ingest-")
    Tables(spark, sf0001).sheet_grids.write.parquet(f"{src}/sheet_grids.parquet")
    store = sheets.ContractStore(spark, path)
    J.run_stream_sheet_ingest(stream_table(spark, src, "sheet_grids"), store)
    want = sorted(map(tuple, store.contracts().collect()))
    for lost in ("progress/commits/0", "exports/batch-0/_SUCCESS"):
        for file in ("0", ".0.crc"):
            os.remove(f"{path}/progress/commits/{file}")
        if lost.startswith("exports"):
            os.remove(f"{path}/{lost}")
            assert store.contracts().count() == 0
        J.run_stream_sheet_ingest(stream_table(spark, src, "sheet_grids"), store)
        assert sorted(map(tuple, store.contracts().collect())) == want


def test_compacted_change_log_reads_the_same(spark, sf0001):
    t = Tables(spark, sf0001)
    src = tempfile.mkdtemp(prefix="src-")
    add = _split_into_files(t.contract_months, src, "contract_months", parts=3)
    out = tempfile.mkdtemp(prefix="out-")
    add(0)
    J.run_stream_cohort_cells(stream_table(spark, src, "contract_months"), t.contracts, out)
    assert J.compact_change_log(spark, f"{out}/cells", J.CELL_SCHEMA, ["cohort_d", "month_d"]) is not None
    add(1)
    add(2)
    J.run_stream_cohort_cells(stream_table(spark, src, "contract_months"), t.contracts, out)
    got = sorted(map(tuple, J.read_stream_cohort_cells(spark, out).collect()))
    want = sorted(map(tuple, cohorts.cohort_cells(t.contracts, t.contract_months).collect()))
    assert got == want
    J.compact_change_log(spark, f"{out}/cells", J.CELL_SCHEMA, ["cohort_d", "month_d"])
    assert sorted(map(tuple, J.read_stream_cohort_cells(spark, out).collect())) == want
