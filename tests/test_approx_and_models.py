"""Sketches within their error bounds, models above their quality bars, components versus union-find."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortkit.operators.models import roc_auc
from cohortkit.plans import billing_audit, cohorts, contracts, models, networks
from cohortkit.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_heavy_hitters_find_every_reference_above_one_percent(spark, root):
    s = Tables(spark, root).settings
    n = s.count()
    exact = {r.reference_id: r["count"] for r in s.groupBy("reference_id").count().collect()}
    got = {r.reference_id: r.rows_estimate for r in billing_audit.settings_heavy_hitters(s).collect()}
    for ref, c in exact.items():
        if c / n >= 0.01:
            assert ref in got
        if c / n < 0.009:
            assert ref not in got
    for ref, est in got.items():
        assert abs(est - exact[ref]) <= 0.001 * n


def test_quantiles_within_rank_tolerance(spark, root):
    t = Tables(spark, root)
    j = cohorts.joined_since_entry(t.contracts, t.contract_months)
    values = defaultdict(list)
    for r in j.select("cohort_d", "quantity").collect():
        values[r.cohort_d.strftime("%Y/%m")].append(r.quantity)
    for r in cohorts.approx_quantity_quantiles(t.contracts, t.contract_months).collect():
        xs = sorted(values[r.cohort])
        n = len(xs)
        assert r.row_count == n
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_churn_scores_rank_held_out_contracts(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    s = models.contract_churn_scores(t.contracts, t.contract_months)
    lab = t.contracts.select("contract_id", (F.col("status") != 1).cast("int").alias("y"))
    held = s.join(lab, "contract_id").where(F.col("contract_id") % 5 == 0)
    assert roc_auc(held, "churn_score", "y") >= 0.7
    again = models.contract_churn_scores(t.contracts, t.contract_months)
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, again.collect()))
    assert s.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0


def test_paying_scores_rank_held_out_accountants(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.1")
    s = models.paying_propensity_scores(t)
    lab = t.accountant_billing.where("billing_status = 1").select("accountant_id").distinct().withColumn(
        "y", F.lit(1))
    held = s.join(lab, "accountant_id", "left").fillna(0, subset=["y"]).where(
        F.substring("accountant_id", -1, 1).isin("0", "1", "2"))
    assert roc_auc(held, "paying_score", "y") >= 0.6
    assert s.count() == t.accountants.where("deleted_at is null").count()


def test_components_match_union_find(spark, root):
    links = Tables(spark, root).accountant_organizations
    got = {r.accountant_id: (r.component_id, r.component_size)
           for r in networks.accountant_org_components(links).collect()}
    live = [(r.accountant_id, r.organization_id) for r in links.where("deleted_at is null").collect()]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, _ in live:
        parent.setdefault(a, a)
    by_org = defaultdict(list)
    for a, o in live:
        by_org[o].append(a)
    for members in by_org.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for a in parent:
        groups[find(a)].append(a)
    want = {a: (min(g), len(g)) for g in groups.values() for a in g}
    assert got == want


def test_forecast_starts_after_latest_month(spark, root):
    t = Tables(spark, root)
    f = models.cohort_quantity_forecast(t.contracts, t.contract_months)
    cells = cohorts.cohort_cells(t.contracts, t.contract_months)
    latest = cells.agg(F.max("month")).first()[0]
    assert f.where(F.col("month") <= latest).count() == 0
    per = Counter(r.cohort for r in f.collect())
    assert set(per.values()) == {6}
    assert set(per) == {r.cohort for r in cells.select("cohort").distinct().collect()}


def test_held_out_labels_never_reach_training(spark, data_dir):
    """Flipping the labels of held-out rows leaves every score unchanged."""
    t = Tables(spark, f"{data_dir}/sf0.01")
    flipped = t.contracts.withColumn(
        "status", F.when(F.col("contract_id") % 5 == 0, F.when(F.col("status") == 1, 2).otherwise(1))
        .otherwise(F.col("status")))
    a = models.contract_churn_scores(t.contracts, t.contract_months)
    b = models.contract_churn_scores(flipped, t.contract_months)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))

    held = F.substring(F.col("accountant_id"), -1, 1).isin("0", "1", "2")
    billing_flipped = t.accountant_billing.withColumn(
        "billing_status", F.when(held, F.when(F.col("billing_status") == 1, 0).otherwise(1))
        .otherwise(F.col("billing_status")))

    class Swapped:
        def __getattr__(self, name):
            return billing_flipped if name == "accountant_billing" else getattr(t, name)

    p1 = models.paying_propensity_scores(t)
    p2 = models.paying_propensity_scores(Swapped())
    assert sorted(map(tuple, p1.collect())) == sorted(map(tuple, p2.collect()))


def test_forecast_equals_chain_ladder_by_hand(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    cells = {(r.cohort, r.age): (r.month, r.value) for r in cohorts.cohort_cells(t.contracts, t.contract_months)
             .collect()}
    latest = max(m for m, _ in cells.values())

    def months_between(a, b):
        return (int(b[:4]) - int(a[:4])) * 12 + int(b[5:]) - int(a[5:])

    num, den = defaultdict(int), defaultdict(int)
    for (c, a), (m, v) in cells.items():
        if m < latest and (c, a + 1) in cells:
            num[a] += cells[(c, a + 1)][1]
            den[a] += v
    factor = {a: num[a] / den[a] for a in num if den[a] != 0}
    want = {}
    for c in {c for c, _ in cells}:
        last = months_between(c, latest)
        base = cells.get((c, last), (None, 0))[1]
        g = 1.0
        for h in range(1, 7):
            g *= factor.get(last + h - 1, 1.0)
            want[(c, last + h)] = base * g
    got = {(r.cohort, r.age): r.forecast_value
           for r in models.cohort_quantity_forecast(t.contracts, t.contract_months).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-6)
