"""The store of newest exports: what it holds, and which of its files a load writes."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortkit.plans.latest_sheets import TABLES, LatestSheets
from cohortkit.sources.sheets import read_sheet_grids
from cohortkit.sources.tables import SCHEMAS
from tests import sheet_rules as R

RECORD = ["sheet_id", "exported_at", "row_idx", "short_name", "status", "entry_at", "office"]
CELL = ["sheet_id", "exported_at", "row_idx", "col_idx", "period", "quantity"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def existing(spark):
    return [spark.createDataFrame([], SCHEMAS[t]) for t in ("contracts", "contract_months")]


def folder():
    return tempfile.mkdtemp(prefix="latest-") + "/store"


def rows(frame, columns=None):
    return sorted(map(tuple, (frame.select(*columns) if columns else frame).collect()), key=str)


def expected(root):
    newest = {}
    for (sheet, time), grid in R.exports(f"{root}/sheet_grids.parquet").items():
        if not R.problems(grid) and (sheet not in newest or time > newest[sheet][0]):
            newest[sheet] = (time, grid)
    records, cells = [], []
    for sheet, (time, grid) in newest.items():
        found, months = R.load(grid)
        records += [(sheet, time, *[r[c] for c in RECORD[2:]]) for r in found]
        cells += [(sheet, time, *[m[c] for c in CELL[2:]]) for m in months]
    return sorted(records, key=str), sorted(cells, key=str)


def test_holds_the_newest_valid_export_however_exports_arrive(spark, root, existing):
    grids = read_sheet_grids(spark, root)
    want = expected(root)
    part = F.pmod(F.xxhash64("exported_at"), F.lit(3))
    for loads in ([grids], [grids.where(part == i) for i in (2, 0, 1)]):
        path = folder()
        for load in loads:
            LatestSheets(spark, path).upsert(load, *existing)
        store = LatestSheets(spark, path)
        assert (rows(store.contracts(), RECORD), rows(store.months(), CELL)) == want
        contracts, months = store.contracts(), store.months()
        assert contracts.select("contract_id").distinct().count() == contracts.count()
        assert months.select("contract_month_id").distinct().count() == months.count()
        assert months.join(contracts, ["contract_id", *RECORD[:3]], "left_anti").count() == 0
    before = rows(contracts)
    assert store.upsert(grids.unionByName(grids), *existing) == set()
    assert rows(LatestSheets(spark, path).contracts()) == before


def test_one_new_export_leaves_other_buckets_alone(spark, sf001, existing):
    grids = read_sheet_grids(spark, sf001)
    path = folder()
    store = LatestSheets(spark, path, buckets=8)
    store.upsert(grids, *existing)
    files = lambda: set(glob.glob(f"{path}/*/load=*/bucket=*/*.parquet"))
    before, kept, loads = files(), rows(store.contracts()), dict(store.loads)
    sheet = store.contracts().select(*RECORD[:2]).first()
    newer = grids.where((F.col("sheet_id") == sheet[0]) & (F.col("exported_at") == sheet[1])).withColumn(
        "exported_at", F.col("exported_at") + F.expr("interval 1 day"))
    written = store.upsert(newer, *existing)
    assert len(written) == 1 and before < files()
    assert {f.split("bucket=")[1].split("/")[0] for f in files() - before} == {str(*written)}
    assert {b for b in store.loads if store.loads[b] != loads[b]} == written
    again = LatestSheets(spark, path)
    assert again.buckets == 8 and [r for r in kept if r[0] != sheet[0]] == [r for r in rows(again.contracts()) if r[0] != sheet[0]]
    assert {r[1] for r in rows(again.contracts()) if r[0] == sheet[0]} == {sheet[1] + dt.timedelta(days=1)}


def test_a_load_that_stopped_changes_nothing_and_can_be_repeated(spark, sf0001, existing):
    grids = read_sheet_grids(spark, sf0001)
    path = folder()
    LatestSheets(spark, path).upsert(grids.where("month(exported_at) % 2 = 0"), *existing)
    before = rows(LatestSheets(spark, path).contracts())
    for table in list(TABLES)[:2]:   # as if the load had ended before its last tables and its list
        spark.createDataFrame([], TABLES[table]).write.parquet(f"{path}/{table}/load=stopped/bucket=0")
    assert rows(LatestSheets(spark, path).contracts()) == before
    LatestSheets(spark, path).upsert(grids, *existing)
    assert rows(LatestSheets(spark, path).contracts(), RECORD) == expected(sf0001)[0]


def test_ids_stay_above_tables_that_grow_between_loads(spark, sf001, existing):
    grids = read_sheet_grids(spark, sf001)
    store = LatestSheets(spark, folder())
    store.upsert(grids.where("xxhash64(sheet_id) % 2 = 0"), *existing)
    grown = spark.createDataFrame([(10 ** 9, "x", 1, None, None)], SCHEMAS["contracts"])
    held = {r.contract_id for r in store.contracts().collect()}
    assert store.upsert(grids, grown, existing[1])
    assert all(r.contract_id > 10 ** 9 for r in store.contracts().collect() if r.contract_id not in held)
