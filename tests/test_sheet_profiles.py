"""Profiles and derived views of sheet loads, against the plain-Python rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from cohortkit.plans import sheets as S
from cohortkit.sources.sheets import read_sheet_grids
from tests import sheet_rules as R


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def rules(root):
    ex = R.exports(f"{root}/sheet_grids.parquet")
    valid = {k: g for k, g in ex.items() if not R.problems(g)}
    return ex, valid


def test_status_text_profile(spark, root, rules):
    _, valid = rules
    recs, exports = Counter(), defaultdict(set)
    for k, g in valid.items():
        for r in R.load(g)[0]:
            recs[r["status_text"]] += 1
            exports[r["status_text"]].add(k)
    got = {r.status_text: (r.status, r.records, r.exports)
           for r in S.status_text_profile(read_sheet_grids(spark, root)).collect()}
    assert got == {t: (R.status_of(t), n, len(exports[t])) for t, n in recs.items()}


def test_quantity_parse_failures(spark, root, rules):
    _, valid = rules
    want = {}
    for k, g in valid.items():
        cells = R.load(g)[1]
        blank = sum(1 for c in cells if R.blank(c["value"]))
        invalid = sum(1 for c in cells if not R.blank(c["value"]) and R.to_int(c["value"]) is None)
        zero = sum(1 for c in cells if c["quantity"] == 0)
        want[k] = (len(cells), blank, invalid, zero)
    got = {(r.sheet_id, r.exported_at): (r.month_cells, r.blank_cells, r.invalid_cells, r.zero_cells)
           for r in S.quantity_parse_failures(read_sheet_grids(spark, root)).collect()}
    assert got == want


def test_sheet_export_versions(spark, root, rules):
    ex, valid = rules
    import pyarrow.parquet as pq
    raw = pq.read_table(f"{root}/sheet_grids.parquet", columns=["sheet_id", "exported_at"]).to_pylist()
    per = defaultdict(list)
    for r in raw:
        per[r["sheet_id"]].append(r["exported_at"])
    want = {}
    for sid, times in per.items():
        v = [ts for (s, ts) in valid if s == sid]
        want[sid] = (len(times), len(set(times)), len(v), min(times), max(times), max(v) if v else None)
    got = {r.sheet_id: (r.deliveries, r.exports, r.valid_exports, r.first_exported_at, r.last_exported_at,
                        r.latest_valid_at) for r in S.sheet_export_versions(read_sheet_grids(spark, root)).collect()}
    assert got == want


def test_export_changes_replay_to_the_next_export(spark, root, rules):
    """Applying each reported change to an export's quantities gives the next export's quantities."""
    _, valid = rules
    changes = S.sheet_export_changes(read_sheet_grids(spark, root)).collect()
    by_sheet = defaultdict(list)
    for (sid, ts) in valid:
        by_sheet[sid].append(ts)
    qty = {}
    for k, g in valid.items():
        q = defaultdict(int)
        for c in R.load(g)[1]:
            q[(c["row_idx"], c["period"])] += c["quantity"]
        qty[k] = dict(q)
    for sid, times in by_sheet.items():
        times.sort()
        for prev, cur in zip(times, times[1:]):
            state = dict(qty[(sid, prev)])
            for ch in changes:
                if ch.sheet_id == sid and ch.exported_at == cur and ch.period is not None:
                    key = (ch.previous_row_idx if ch.row_idx is None else ch.row_idx, ch.period)
                    if ch.change == "removed":
                        del state[key]
                    else:
                        state[key] = int(ch.new_value)
            assert state == qty[(sid, cur)]
