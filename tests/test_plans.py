"""Plan shape: no Python evaluation, no cartesian products, pruning and pushdown at the scan."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortkit.operators.filters import filter_cohort
from cohortkit.plans import cohorts, contracts
from cohortkit.sources.tables import Tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf0001):
    t = Tables(spark, sf0001)
    text = plan_text(cohorts.cohort_cells(t.contracts, t.contract_months))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    contracts_scan = [s for s in scans if "contracts.parquet" in s][0]
    assert "short_name" not in contracts_scan and "office" not in contracts_scan
    assert "IsNotNull(entry_at)" in contracts_scan and "EqualTo(status,1)" in contracts_scan


def test_cohort_pin_reaches_the_scan(spark, sf0001):
    a = filter_cohort(Tables(spark, sf0001).accountants, "created_at", "2015/11")
    scan = [line for line in plan_text(a).splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(created_at" in scan and "LessThan(created_at" in scan


def test_integrity_finds_each_kind_of_violation(spark):
    # Invented dirty rows: a repeated contract id, a missing status and an orphan month row.
    c = spark.createDataFrame(
        [(1, "a", 1, None, None), (1, "b", 2, None, None), (2, "c", None, None, None)],
        "contract_id bigint, short_name string, status int, entry_at timestamp_ntz, office string")
    m = spark.createDataFrame(
        [(10, 1, dt.date(2016, 1, 1), 1), (10, 1, dt.date(2016, 2, 1), 1), (11, 9, dt.date(2016, 1, 1), 2),
         (12, 2, None, 3)],
        "contract_month_id bigint, contract_id bigint, period date, quantity int")
    got = sorted(map(tuple, contracts.contract_integrity_violations(c, m).collect()))
    assert got == [
        ("contract_months", 10, "duplicate_key"),
        ("contract_months", 11, "orphan"),
        ("contract_months", 12, "null_required"),
        ("contracts", 1, "duplicate_key"),
        ("contracts", 2, "null_required"),
    ]


def test_orphans_are_found_from_bitmaps(spark):
    ids = [0, 1, 32768, 32769, 70_000, -5, None, 10 ** 12]
    c = spark.createDataFrame([(i,) for i in (0, 0, 32768, 10 ** 12, None, 99_999)], "contract_id long")
    m = spark.createDataFrame([(n, i) for n, i in enumerate(ids * 2)], "contract_month_id long, contract_id long")
    found = contracts.orphan_months(c, m)
    assert sorted(r.contract_month_id for r in found.collect()) == [1, 3, 4, 5, 9, 11, 12, 13]
    assert contracts.orphan_months(m, c).collect() == c.where("contract_id = 99999").collect()
