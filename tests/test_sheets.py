"""Sheet loads against a plain-Python restatement of the rules, plus restarts and upserts."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import sheets as S
from cohortkit.sources.sheets import read_sheet_grids
from cohortkit.sources.tables import SCHEMAS
from tests import sheet_rules as R
from tests.conftest import shuffled_columns


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_problems_headers_and_loads_match_rules(spark, root):
    ex = R.exports(f"{root}/sheet_grids.parquet")
    grids = read_sheet_grids(spark, root)
    want_p = sorted((k[0], k[1], p) for k, g in ex.items() for p in R.problems(g))
    got_p = sorted((r.sheet_id, r.exported_at, r.problem) for r in S.sheet_problems(grids).collect())
    assert got_p == want_p
    want_h = sorted((k[0], k[1], i, h) for k, g in ex.items() for i, h in enumerate(R.headers(g)))
    got_h = sorted((r.sheet_id, r.exported_at, r.col_idx, r.header) for r in S.sheet_headers(grids).collect())
    assert got_h == want_h

    valid = {k: g for k, g in ex.items() if not R.problems(g)}
    want_c, want_m = [], []
    for k, g in valid.items():
        recs, cells = R.load(g)
        want_c += [(k[0], k[1], r["row_idx"], r["short_name"], r["status"], r["entry_at"], r["office"]) for r in recs]
        want_m += [(k[0], k[1], c["row_idx"], c["col_idx"], c["period"], c["quantity"]) for c in cells]
    c = S.ingest_sheets_job(spark, root).collect()
    m = S.ingest_sheet_months_job(spark, root).collect()
    assert sorted((r.sheet_id, r.exported_at, r.row_idx, r.short_name, r.status, r.entry_at, r.office)
                  for r in c) == sorted(want_c)
    assert sorted((r.sheet_id, r.exported_at, r.row_idx, r.col_idx, r.period, r.quantity)
                  for r in m) == sorted(want_m)


def test_ids_are_unique_linked_and_above_existing(spark, root):
    c = S.ingest_sheets_job(spark, root).collect()
    m = S.ingest_sheet_months_job(spark, root).collect()
    ids = [r.contract_id for r in c]
    assert len(ids) == len(set(ids))
    existing = spark.read.parquet(f"{root}/contracts.parquet").agg(F.max("contract_id")).first()[0]
    assert min(ids) > existing
    link = {(r.sheet_id, r.exported_at, r.row_idx): r.contract_id for r in c}
    assert all(link[(r.sheet_id, r.exported_at, r.row_idx)] == r.contract_id for r in m)
    mids = [r.contract_month_id for r in m]
    assert len(mids) == len(set(mids))


def test_sheet_cells_count_every_cell_once(spark, root):
    ex = R.exports(f"{root}/sheet_grids.parquet")
    cells = S.sheet_cells(read_sheet_grids(spark, root))
    real = cells.where(F.col("row_idx").isNotNull()).count()
    assert real == sum(len(col) for g in ex.values() for col in g)
    markers = cells.where(F.col("row_idx").isNull()).count()
    assert markers == sum(1 for g in ex.values() for col in g if len(col) == 0) + sum(
        1 for g in ex.values() if len(g) == 0)


def test_status_profile_and_parse_failures_add_up(spark, root):
    grids = read_sheet_grids(spark, root)
    prof = S.status_text_profile(grids)
    assert prof.agg(F.sum("records")).first()[0] == S.ingest_sheets_job(spark, root).count()
    fails = S.quantity_parse_failures(grids).collect()
    months = S.ingest_sheet_months_job(spark, root)
    assert sum(r.month_cells for r in fails) == months.count()
    assert sum(r.zero_cells for r in fails) == months.where("quantity = 0").count()
    assert all(r.blank_cells + r.invalid_cells <= r.zero_cells for r in fails)


def test_rerun_loads_nothing_twice(spark, root):
    store = S.ContractStore(spark, tempfile.mkdtemp(prefix="store-", dir=tempfile.gettempdir()) + "/s")
    grids = read_sheet_grids(spark, root)
    cons = spark.read.parquet(f"{root}/contracts.parquet")
    mons = spark.read.parquet(f"{root}/contract_months.parquet")
    c1, m1 = S.append_sheet_loads(grids, cons, mons, store)
    first = (sorted(map(tuple, c1.collect())), sorted(map(tuple, m1.collect())))
    q1 = store.quarantine().count()
    c2, m2 = S.append_sheet_loads(grids.unionByName(grids), cons, mons, store)
    assert (sorted(map(tuple, c2.collect())), sorted(map(tuple, m2.collect()))) == first
    assert store.quarantine().count() == q1
    assert q1 == S.sheet_problems(grids).select("sheet_id", "exported_at").distinct().count()


def test_a_load_that_stopped_is_done_again(spark, root):
    """Contracts and months count only once the load's exports are written."""
    store = S.ContractStore(spark, tempfile.mkdtemp(prefix="store-") + "/s")
    grids = read_sheet_grids(spark, root)
    cons = spark.read.parquet(f"{root}/contracts.parquet")
    mons = spark.read.parquet(f"{root}/contract_months.parquet")
    load = S.SheetLoad(grids)
    S.load_rows(load, load.valid(), 1, 1)[0].write.parquet(f"{store.path}/contracts/stopped")
    assert store.contracts().count() == 0
    c, m = S.append_sheet_loads(grids, cons, mons, store)
    assert c.count() == S.ingest_sheets_job(spark, root).count()
    assert m.count() == S.ingest_sheet_months_job(spark, root).count()
    assert m.join(c, ["contract_id", "sheet_id", "exported_at", "row_idx"], "left_anti").count() == 0


def test_yearly_loads_equal_one_load_and_repeat_without_change(spark, root):
    grids = read_sheet_grids(spark, root)
    store = S.ContractStore(spark, tempfile.mkdtemp(prefix="years-"))
    got = sorted(map(tuple, S.load_by_year(grids, store).collect()))
    assert got == sorted(map(tuple, S.load_by_year(grids, store).collect()))
    want = {}
    for key, grid in R.exports(f"{root}/sheet_grids.parquet").items():
        if not R.problems(grid):
            contracts, months = R.load(grid)
            want[key] = (len(contracts), len(months), sum(m["quantity"] for m in months))
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == want
    for rows, key in ((store.contracts(), "contract_id"), (store.months(), "contract_month_id")):
        assert rows.count() == rows.select(key).distinct().count()


# The golden sheet: an invented tab with every trap of the load.
GOLDEN = [
    ["Resumido", "", "", "", "Alfa", "Beta", "Gama", "Delta", "Eco", "Fox", "Golf"],
    ["Status", "", "", "", "Ativo", "cancelado ", "Desistência", "CANCELADO", "", "Ativo", "Ativo"],
    ["Data", "", "", "", "30/11/2017", "5/11/2017", "01/11/2017", "01/12/2017", "", "31/12/2017", "15/11/2017"],
    ["Escritório", "", "", "", "Norte", "Sul", "Sul", "Norte", "Leste", "Leste", "Oeste"],
    ["2017", "nov", "", "x", "10", "5", "9", "8", "7", "3", "2"],
    ["", "DEZ", "", "x", "12", "", "9", "8", "7", " 4 ", "1"],
    ["2018", "Jan", "", "x", "14", "1,5", "9", "8", "7", "-1"],
]


def grid_frame(spark, *grids):
    rows = [("sheet-golden", dt.datetime(2018, 2, 1, 9, i), "golden", "COLUMNS", g) for i, g in enumerate(grids)]
    return spark.createDataFrame(rows, SCHEMAS["sheet_grids"])


def test_golden_sheet_loads(spark):
    grids = grid_frame(spark, GOLDEN)
    load = S.SheetLoad(grids)
    recs = S.typed_records(load.records()).orderBy("row_idx").collect()
    assert [r.status for r in recs] == [1, 1, 3, 2, 1, 1, 1]
    assert recs[4].entry_at is None
    cells = load.month_cells().count()
    assert cells == 20
    assert S.sheet_problems(grids).count() == 0


def _edit(fn):
    g = [list(c) for c in GOLDEN]
    fn(g)
    return g


def _set(g, c, r, v):
    g[c][r] = v


# Each edit corrupts the invented golden sheet in one way, made up for the test.
@pytest.mark.parametrize("edit,problem", [
    (lambda g: g.clear(), "missing_column"),
    (lambda g: _set(g, 1, 0, "Situação"), "missing_column"),
    (lambda g: g.append([]), "missing_header"),
    (lambda g: g.append(["2018"]), "missing_header"),
    (lambda g: _set(g, 5, 1, "nov"), "duplicate_header"),
    (lambda g: g[1].pop(), "short_column"),
    (lambda g: _set(g, 4, 0, ""), "bad_year"),
    (lambda g: _set(g, 4, 0, "Ano 2017"), "bad_year"),
    (lambda g: _set(g, 4, 0, "12018"), "bad_year"),
    (lambda g: _set(g, 5, 1, "DEC"), "bad_month"),
    (lambda g: _set(g, 5, 1, "dezembro"), "bad_month"),
    (lambda g: _set(g, 2, 4, "31/02/2018"), "bad_date"),
    (lambda g: _set(g, 2, 4, "30/11/2017 9:05"), "bad_date"),
    (lambda g: _set(g, 2, 4, "30/11/2017\n"), "bad_date"),
])
def test_each_failure_is_reported_and_blocks_the_load(spark, edit, problem):
    grids = grid_frame(spark, _edit(edit))
    found = {r.problem for r in S.sheet_problems(grids).collect()}
    assert problem in found
    assert S.SheetLoad(grids).records().count() == 0


def test_later_loads_into_a_store_bring_their_months(spark, sf001):
    grids = read_sheet_grids(spark, sf001)
    empty = [spark.createDataFrame([], SCHEMAS[t]) for t in ("contracts", "contract_months")]
    part = F.pmod(F.xxhash64("sheet_id", "exported_at"), F.lit(3))
    whole = S.ContractStore(spark, tempfile.mkdtemp(prefix="whole-"))
    parts = S.ContractStore(spark, tempfile.mkdtemp(prefix="parts-"))
    S.append_sheet_loads(grids, *empty, whole)
    before = 0
    for i in range(3):
        S.append_sheet_loads(grids.where(part == i), *empty, parts)
        assert parts.months().count() > before
        before = parts.months().count()
    columns = ["sheet_id", "exported_at", "row_idx", "col_idx", "period", "quantity"]
    assert sorted(map(tuple, parts.months().select(*columns).collect())) == sorted(
        map(tuple, whole.months().select(*columns).collect()))
    assert parts.months().join(parts.contracts(), "contract_id", "left_anti").count() == 0


def test_headers_and_problems_move_no_grids(spark, sf0001):
    grids = read_sheet_grids(spark, sf0001)
    for frame in (S.sheet_headers(grids), S.sheet_problems(grids)):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        above = plan[:plan.rindex("RepartitionByExpression")]
        assert not re.search(r"\b(grid|cells)#", above)


def test_loads_shuffle_no_grids(spark, sf0001):
    load = S.SheetLoad(read_sheet_grids(spark, sf0001))
    broadcasts = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for frame, column in zip(S.load_rows(load, load.valid(), 1, 1), ("r", "value")):
            moved = shuffled_columns(frame)
            assert column in moved and not moved & {"grid", "cells", "names"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcasts)


def test_cells_are_dealt_out_before_copies_are_told_apart(spark, sf0001):
    load = S.SheetLoad(read_sheet_grids(spark, sf0001))
    for frame, column in ((load.records(), "r"), (load.month_cells(), "value")):
        plan = frame._jdf.queryExecution().optimizedPlan().toString().split("\n")
        dealt = [at for at, line in enumerate(plan) if "RepartitionByExpression" in line and f" {column}#" in plan[at + 1]]
        assert dealt and not any("Aggregate" in line for line in plan[dealt[0]:dealt[0] + 3])


def test_a_row_inserted_at_the_top_is_the_only_change(spark):
    # An invented record, put before those of the golden sheet.
    later = [[*c[:4], new, *c[4:]] for c, new in zip(GOLDEN, ["Novo", "Ativo", "02/12/2017", "Norte", "6", "7", "8"])]
    found = S.sheet_export_changes(grid_frame(spark, GOLDEN, later)).collect()
    assert {(r.short_name, r.change, r.row_idx) for r in found} == {("Novo", "added", 4)}
    assert sorted(r.new_value for r in found) == ["6", "7", "8", "Novo"]
