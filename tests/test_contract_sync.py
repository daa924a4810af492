"""Taking sheets over into the contract tables, against the same steps in plain Python."""

from __future__ import annotations

import tempfile
from collections import defaultdict

import pytest

from cohortkit.plans.contract_tables import ContractTables
from cohortkit.plans.latest_sheets import latest_sheets
from cohortkit.plans.matching import match_contracts, sync_contracts
from cohortkit.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sync_and_a_second_run(spark, data_dir, folder):
    root, path = f"{data_dir}/{folder}", tempfile.mkdtemp(prefix="sync-")
    given = Tables(spark, root)
    store = latest_sheets(spark, root, f"{path}/sheets", "revised_sheets")
    tables = ContractTables(spark, f"{path}/tables")
    got = {r.contract_id: tuple(r[1:]) for r in sync_contracts(
        store.contracts(), store.months(), given.contracts, given.contract_months, tables).collect()}

    months = defaultdict(lambda: defaultdict(list))
    for source in (given.contract_months, store.months()):
        for r in source.collect():
            months[r.contract_id][r.period].append(r.quantity)
    want = {r.contract_id: [*r[1:], "kept", months[r.contract_id]] for r in given.contracts.collect()}
    for r in match_contracts(store.contracts(), given.contracts).collect():
        if r.matched_contract_id is not None:
            held = want[r.matched_contract_id]
            held[1], held[3], held[4] = r.status, r.office, "updated"
            held[5] = held[5] | months[r.contract_id]
        elif r.short_name and r.short_name.strip():
            want[r.contract_id] = [r.short_name, r.status, r.entry_at, r.office, "added", months[r.contract_id]]
    quantities = lambda held: [q for rows in held.values() for q in rows]
    assert got == {i: (*w[:5], len(quantities(w[5])), sum(quantities(w[5]))) for i, w in want.items()}
    assert {w[4] for w in want.values()} == {"kept", "updated", "added"}
    ids = [r.contract_month_id for r in tables.months().collect()]
    assert len(ids) == len(set(ids)) == sum(w[5] for w in got.values())

    again = sync_contracts(store.contracts(), store.months(), tables.contracts(), tables.months(), ContractTables(spark, f"{path}/again"))
    assert again.where("origin = 'added'").count() == 0 and again.count() == len(got)
