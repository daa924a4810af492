"""Laws that hold for any input: sums, spine sizes, partitioning invariance."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit.operators.spine import spine_dates
from cohortkit.plans import cohorts, contracts
from cohortkit.sources.tables import SCHEMAS, Tables

month_rows = st.lists(
    st.tuples(st.integers(1, 6), st.integers(0, 30), st.integers(-5, 50)), min_size=0, max_size=40)
contract_rows = st.lists(
    st.tuples(st.sampled_from([1, 1, 2, 3]), st.one_of(st.none(), st.integers(0, 30))), min_size=6, max_size=6)


def _frames(spark, cons, mons):
    """Made-up contract tables from generated tuples."""
    base = dt.date(2015, 1, 1)

    def month(k):
        return dt.date(base.year + (base.month - 1 + k) // 12, (base.month - 1 + k) % 12 + 1, 1)

    c = spark.createDataFrame(
        [(i + 1, f"c{i}", s, None if e is None else dt.datetime.combine(month(e), dt.time(0)) +
          dt.timedelta(days=i), "o") for i, (s, e) in enumerate(cons)], SCHEMAS["contracts"])
    m = spark.createDataFrame([(j, cid, month(k), q) for j, (cid, k, q) in enumerate(mons)],
                              SCHEMAS["contract_months"])
    return c, m


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cons=contract_rows, mons=month_rows)
def test_matrix_and_cells_keep_the_joined_sum(spark, cons, mons):
    c, m = _frames(spark, cons, mons)
    cells = cohorts.cohort_cells(c, m)
    joined = cohorts.joined_since_entry(c, m)
    total = joined.agg(F.sum("quantity")).first()[0]
    assert cells.agg(F.sum("value")).first()[0] == total
    assert (cells.agg(F.sum("row_count")).first()[0] or 0) == joined.count()
    matrix = cohorts.cohort_matrix(c, m)
    age_cols = [x for x in matrix.columns if x not in ("cohort", "row_count")]
    msum = sum((v or 0) for r in matrix.collect() for v in (r[a] for a in age_cols))
    assert msum == (total or 0)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(1, 30))
def test_spine_has_triangle_size(spark, n):
    start = dt.datetime(2016, 1, 15)
    end_month = (start.month - 1 + n - 1)
    end = dt.datetime(start.year + end_month // 12, end_month % 12 + 1, 3)
    b = spark.createDataFrame([(start, end)], "start timestamp_ntz, end timestamp_ntz")
    s = spine_dates(b)
    assert s.count() == n * (n + 1) // 2
    assert s.where(F.col("age") < 0).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    a = cohorts.cohort_cells(t.contracts, t.contract_months)
    b = cohorts.cohort_cells(t.contracts.repartition(7), t.contract_months.repartition(13, "period"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    g1 = contracts.contract_quantity_movements(t.contract_months)
    g2 = contracts.contract_quantity_movements(t.contract_months.repartition(5))
    assert sorted(map(tuple, g1.collect())) == sorted(map(tuple, g2.collect()))


def test_movements_net_to_zero(spark, sf001):
    moves = contracts.contract_quantity_movements(Tables(spark, sf001).contract_months)
    r = moves.agg(F.sum("gained").alias("g"), F.sum("lost").alias("l")).first()
    assert r.g == r.l


def test_history_holds_every_month_row_once(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    h = contracts.contract_history(t.contracts, t.contract_months)
    assert h.count() == t.contracts.count()
    n = h.agg(F.sum(F.size("months"))).first()[0]
    assert n == t.contract_months.join(t.contracts.select("contract_id"), "contract_id", "left_semi").count()
    assert h.where(F.col("months").isNull()).count() == 0
    empty = h.where(F.size("months") == 0).count()
    assert empty == t.contracts.join(t.contract_months.select("contract_id"), "contract_id", "left_anti").count()
