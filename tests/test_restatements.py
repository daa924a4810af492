"""Cells that follow changes: restated sheets and changing contracts, against full rebuilds."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter

import pytest

from cohortkit.plans.cohorts import cohort_cells
from cohortkit.plans.restatements import sheet_cohort_restatements
from cohortkit.sources.sheets import read_sheet_grids
from cohortkit.sources.tables import SCHEMAS
from cohortkit.streaming.cell_changes import (VERSION_SCHEMA, contract_versions, read_stream_changes, run_stream_changes,
                                              stream_restated_cells_job)
from tests import sheet_rules as R


def plain_cells(grid) -> Counter:
    """Row counts and values of one export's cells."""
    records, cells = R.load(grid)
    entry = {r["row_idx"]: r["entry_at"] for r in records if r["status"] == 1 and r["entry_at"]}
    out = Counter()
    for c in cells:
        start = entry.get(c["row_idx"])
        if start and (start.year, start.month) <= (c["period"].year, c["period"].month):
            key = (start.strftime("%Y/%m"), c["period"].strftime("%Y/%m"))
            out[*key, "rows"] += 1
            out[*key, "value"] += c["quantity"]
    return out


def cells_at(exports: dict, time: dt.datetime) -> Counter:
    newest = {}
    for (sheet, at), cells in exports.items():
        if at < time and (sheet not in newest or at > newest[sheet][0]):
            newest[sheet] = (at, cells)
    out = Counter()
    for _, cells in newest.values():
        out.update(cells)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restatements_equal_the_differences_of_rebuilt_cells(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exports = {k: plain_cells(g) for k, g in R.exports(f"{root}/revised_sheets.parquet").items() if not R.problems(g)}
    times = sorted({(at.year, at.month) for _, at in exports})
    want, before = [], Counter()
    for year, month in times:
        after = cells_at(exports, dt.datetime(year + month // 12, month % 12 + 1, 1))
        for cohort, when in sorted({k[:2] for k in before | after}):
            old, new = ((c[cohort, when, "rows"], c[cohort, when, "value"]) for c in (before, after))
            if old != new:
                want.append((f"{year}/{month:02}", cohort, when, old[0], new[0], old[1], new[1]))
        before = after
    grids = read_sheet_grids(spark, root, "revised_sheets")
    got = sorted(map(tuple, sheet_cohort_restatements(grids.unionByName(grids.limit(5))).collect()))
    assert got == sorted(want) and any(r[3] > r[4] for r in got)

    streamed = {(r.cohort, r.month): (r.row_count, r.value) for r in stream_restated_cells_job(spark, root).collect()}
    assert streamed == {k[:2]: (before[*k[:2], "rows"], before[*k[:2], "value"]) for k in before if before[*k[:2], "rows"]}


def test_cells_follow_any_series_of_contract_changes(spark):
    """Invented contracts that are added, cancelled, corrected and deleted, with versions that come late or twice."""
    draw = random.Random(4)
    contract = lambda i: (i, "x", draw.choice([1, 1, 1, 2, 3]), draw.choice([None, dt.datetime(2017, draw.randrange(1, 5), 9)]), "o")
    months = lambda i: [(0, i, dt.date(2017, draw.randrange(1, 9), 1), draw.randrange(50)) for _ in range(draw.randrange(5))]
    state = {i: (contract(i), months(i)) for i in range(30)}
    source, folder = tempfile.mkdtemp(prefix="changes-"), tempfile.mkdtemp(prefix="cells-")
    frames = lambda held: (spark.createDataFrame([c for c, _ in held.values()], SCHEMAS["contracts"]),
                           spark.createDataFrame([m for _, rows in held.values() for m in rows], SCHEMAS["contract_months"]))
    late = None
    for step in range(4):
        changed = dict(state) if step == 0 else {i: (contract(i), months(i)) for i in draw.sample(range(35), 9)}
        if step == 2:   # deleted: the contract stays known, but without an entry date and months
            changed = {i: ((i, "x", 1, None, "o"), []) for i in changed}
        state |= changed
        rows = contract_versions(*frames(changed), f"v{step}")
        if late is not None:
            late.write.mode("append").parquet(source)
        rows.write.mode("append").parquet(source)
        late = rows
        stream = spark.readStream.schema(VERSION_SCHEMA).option("maxFilesPerTrigger", 3).parquet(source)
        run_stream_changes(stream, folder)
        got = sorted(map(tuple, read_stream_changes(spark, folder).collect()))
        assert got == sorted(map(tuple, cohort_cells(*frames(state)).collect()))
