"""Hand-worked cases: the golden sheet through the cohort matrix, and a small billing book.

All rows here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from cohortkit.plans import cohorts as C
from cohortkit.plans import sheets as S
from cohortkit.sources.tables import SCHEMAS
from tests.test_sheets import GOLDEN, grid_frame


def _golden_tables(spark):
    grids = grid_frame(spark, GOLDEN)
    load = S.SheetLoad(grids)
    contracts, months = S.load_rows(load, load.valid(), 1, 1)
    return contracts, months


def test_golden_cohort_cells(spark):
    contracts, months = _golden_tables(spark)
    got = sorted(tuple(r) for r in C.cohort_cells(contracts, months).collect())
    assert got == [
        ("2017/11", "2017/11", 0, 3, 17),
        ("2017/11", "2017/12", 1, 3, 13),
        ("2017/11", "2018/01", 2, 2, 14),
        ("2017/12", "2017/12", 0, 1, 4),
        ("2017/12", "2018/01", 1, 1, -1),
    ]


def test_golden_matrix_splits_a_cohort_by_row_count(spark):
    contracts, months = _golden_tables(spark)
    m = C.cohort_matrix(contracts, months)
    assert m.columns == ["cohort", "row_count", "0", "1", "2"]
    assert [tuple(r) for r in m.collect()] == [
        ("2017/11", 2, None, None, 14),
        ("2017/11", 3, 17, 13, None),
        ("2017/12", 1, 4, -1, None),
    ]
    ages = C.cohort_age_list(contracts, months).first()[0]
    assert ages == "[0],[1],[2]"


def test_age_list_orders_numerically_and_is_null_when_empty(spark):
    # One made-up contract with rows at ages 0, 2 and 10.
    contracts = spark.createDataFrame(
        [(1, "a", 1, dt.datetime(2016, 1, 5), "x")], SCHEMAS["contracts"])
    months = spark.createDataFrame(
        [(1, 1, dt.date(2016, 1, 1), 1), (2, 1, dt.date(2016, 3, 1), 1), (3, 1, dt.date(2016, 11, 1), 1)],
        SCHEMAS["contract_months"])
    assert C.cohort_age_list(contracts, months).first()[0] == "[0],[2],[10]"
    assert C.cohort_age_list(contracts, months.where("false")).first()[0] is None


def test_month_age_counts_boundaries(spark):
    # A made-up contract entering late on 31 January.
    contracts = spark.createDataFrame([(1, "a", 1, dt.datetime(2017, 1, 31, 23, 0), "x")], SCHEMAS["contracts"])
    months = spark.createDataFrame([(1, 1, dt.date(2017, 2, 1), 5), (2, 1, dt.date(2016, 12, 1), 7)],
                                   SCHEMAS["contract_months"])
    rows = C.cohort_cells(contracts, months).collect()
    assert [(r.month, r.age, r.value) for r in rows] == [("2017/02", 1, 5)]


# The billing book: accountants A, B, C created 2015-11-10; A owns organizations 1-9.
TS = dt.datetime


def test_grace_cutoff_keeps_time_and_clamps(spark):
    from cohortkit.functions.months import grace_cutoff
    got = spark.range(1).select(grace_cutoff(TS(2018, 5, 30, 12)).alias("c")).first()[0]
    assert got == TS(2018, 3, 1, 12)
