"""Billing views without reference SQL: laws against the report, brute-force settings values, matching."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from cohortkit.plans import matching as M
from cohortkit.sources.tables import SCHEMAS


def test_matching_pairs_one_to_one_by_strictest_level(spark):
    # Invented contracts: two clients named alike, one with a repeated name.
    schema = SCHEMAS["contracts"]
    d = dt.datetime
    existing = spark.createDataFrame([
        (1, "Café Ápice", 1, d(2016, 1, 5), "Sul"),
        (2, "cafe apice", 1, d(2016, 1, 5), "Norte"),
        (3, "Beta", 1, d(2016, 2, 1), "Sul"),
        (4, "Beta", 1, d(2016, 2, 1), "Sul"),
        (5, "", 1, d(2016, 2, 1), "Sul"),
        (6, "Undated", 1, None, "Sul"),
    ], schema)
    sheet = spark.createDataFrame([
        ("s", d(2018, 1, 1), 4, 101, "CAFE  APICE", 1, d(2016, 1, 5), "Norte", "x"),
        ("s", d(2018, 1, 1), 5, 102, "Beta", 1, d(2016, 2, 1), "Sul", "x"),
        ("s", d(2018, 1, 1), 6, 103, "Beta", 1, d(2016, 2, 20), "Leste", "x"),
        ("s", d(2018, 1, 1), 7, 104, "Beta", 1, d(2016, 5, 1), "Sul", "x"),
        ("s", d(2018, 1, 1), 8, 105, " ", 1, d(2016, 2, 1), "Sul", "x"),
        ("s", d(2018, 1, 1), 9, 106, "undated", 2, None, "Norte", "x"),
    ], "sheet_id string, exported_at timestamp_ntz, row_idx int, contract_id bigint, short_name string, "
       "status int, entry_at timestamp_ntz, office string, status_text string")
    got = {r.contract_id: (r.matched_contract_id, r.match_level) for r in M.match_contracts(sheet, existing).collect()}
    assert got[101] == (2, 1)
    assert got[102] == (3, 1)
    assert got[103] == (4, 3)
    assert got[104] == (None, None)
    assert got[105] == (None, None)
    assert got[106] == (6, 2)


def test_rank_within_groups_is_dense_and_splits_hot_groups(spark):
    from cohortkit.operators.keys import rank_within_groups
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, id long")
    ranked = rank_within_groups(df, ["k"], "id", buckets=8).collect()
    by_key = defaultdict(list)
    for r in ranked:
        by_key[r.k].append(r._rank)
    assert sorted(by_key["hot"]) == list(range(1, 501))
    assert sorted(by_key["cold"]) == [1, 2, 3]
    again = {(r.k, r.id): r._rank for r in rank_within_groups(df.repartition(5), ["k"], "id", buckets=8).collect()}
    assert again == {(r.k, r.id): r._rank for r in ranked}
