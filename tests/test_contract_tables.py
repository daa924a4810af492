"""Contract tables in buckets: joins without shuffles, and deletes that write ids only."""

from __future__ import annotations

import glob
import tempfile

import pytest

from cohortkit.plans.cohorts import cohort_cells
from cohortkit.plans.contract_tables import ContractTables
from cohortkit.sources.tables import Tables
from tests.conftest import shuffled_columns


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.fixture
def stored(spark, sf0001):
    given, path = Tables(spark, sf0001), tempfile.mkdtemp(prefix="tables-")
    assert ContractTables(spark, path).months().count() == 0
    ContractTables(spark, path, buckets=16).write(given.contracts, given.contract_months)
    return given, path


def test_contracts_and_months_join_without_a_shuffle(spark, stored):
    given, path = stored
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = ContractTables(spark, path)
        cells = cohort_cells(tables.contracts(), tables.months())
        assert {"period", "quantity"} <= shuffled_columns(cohort_cells(given.contracts, given.contract_months))
        assert "cohort_d" in shuffled_columns(cells) and not {"contract_id", "period", "quantity"} & shuffled_columns(cells)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows(cells) == rows(cohort_cells(given.contracts, given.contract_months))


def test_a_delete_writes_ids_only_and_a_merge_applies_it(spark, stored):
    given, path = stored
    files = lambda table: set(glob.glob(f"{path}/{table}/**/*.parquet", recursive=True))
    before = files("contracts") | files("contract_months")
    tables = ContractTables(spark, path)
    tables.delete(given.contracts.where("status = 3"))
    tables.delete(given.contracts.where("contract_id % 7 = 0").selectExpr("contract_id", "office"))
    assert files("contracts") | files("contract_months") == before and files("deleted")
    kept = rows(given.contracts.where("status != 3 and contract_id % 7 != 0"))
    months = rows(given.contract_months.join(given.contracts.where("status = 3 or contract_id % 7 = 0"), "contract_id", "left_anti")
                  .select(given.contract_months.columns))
    for reader in (tables, ContractTables(spark, path)):
        assert (rows(reader.contracts()), rows(reader.months())) == (kept, months)
    tables.merge()
    merged = ContractTables(spark, path)
    assert merged.version == 2 and merged.deleted().count() == 0
    assert (rows(merged.contracts()), rows(merged.months())) == (kept, months)
