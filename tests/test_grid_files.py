"""Loading raw grid files, whole and broken ones, all made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cohortkit.plans.sheets import ContractStore, load_grid_files
from cohortkit.sources.sheets import scan_grid_files
from tests import sheet_rules as R
from tests.test_sheets import GOLDEN

WHOLE = json.dumps({"range": "tab", "majorDimension": "COLUMNS", "values": GOLDEN}, ensure_ascii=False)
FILES = {
    "whole": WHOLE.encode(),
    "pretty": json.dumps({"values": GOLDEN}, indent=2).encode() + b"\n",
    "half": WHOLE.encode()[:len(WHOLE) // 2],
    "letter": WHOLE.encode()[:WHOLE.encode().index("ó".encode()) + 1],
    "two": (WHOLE + WHOLE).encode(),
    "listed": f"{WHOLE},{WHOLE}".encode(),
    "array": f"[{WHOLE}]".encode(),
    "null": b"null",
    "tail": WHOLE.encode() + b"x",
    "nothing": b"{}",
    "ragged": json.dumps({"values": [["Resumido", None, ""], [], ["Status"]]}).encode(),
    "12": b'{"values": "text"}',
}


@pytest.fixture
def folder(tmp_path):
    for name, content in FILES.items():
        path = tmp_path / f"sheet_id={name}" / "exported_at=2018-02-01 09%3A30%3A00"
        path.mkdir(parents=True)
        (path / "grid.json").write_bytes(content)
    return str(tmp_path)


def test_files_are_read_as_exports(spark, folder):
    rows = {r.sheet_id: r for r in scan_grid_files(spark, folder).collect()}
    assert set(rows) == set(FILES) and {r.exported_at for r in rows.values()} == {dt.datetime(2018, 2, 1, 9, 30)}
    assert {n for n, r in rows.items() if r.grid is None} == {"half", "letter", "two", "listed", "array", "null", "tail"}
    assert all((r.grid is None) == (r.unreadable is not None) for r in rows.values())
    assert rows["whole"].grid == rows["pretty"].grid == GOLDEN and rows["whole"].sheet_range == "tab"
    assert rows["ragged"].grid == [["Resumido", None, ""], [], ["Status"]] and rows["nothing"].grid == []


def test_broken_files_are_set_aside_and_stop_no_other(spark, folder, tmp_path_factory):
    store = ContractStore(spark, str(tmp_path_factory.mktemp("store")))
    first = sorted(map(tuple, load_grid_files(scan_grid_files(spark, folder), store).collect()))
    outcome = {r[0]: r[2:] for r in first}
    assert outcome["whole"] == outcome["pretty"] == ("loaded", 7, 20, sum(c["quantity"] for c in R.load(GOLDEN)[1]))
    assert {n for n, r in outcome.items() if r == ("rejected", 0, 0, 0)} == {"nothing", "ragged", "12"}
    assert {n for n, r in outcome.items() if r == ("unreadable", 0, 0, 0)} == {"half", "letter", "two", "listed", "array", "null", "tail"}
    aside = store.unreadable_files().collect()
    assert len(aside) == 7 and {r.content for r in aside} >= {"null", WHOLE + WHOLE}
    assert {r.sheet_id for r in store.quarantine().collect()} == {"nothing", "ragged", "12"}
    again = load_grid_files(scan_grid_files(spark, folder), store).collect()
    assert sorted(map(tuple, again)) == first and store.unreadable_files().count() == 7
