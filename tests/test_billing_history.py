"""Reports at earlier times and what changed between them, against plain Python and on small made-up books."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from cohortkit.plans.billing_history import (CATEGORY_LABELS, REPORT_TIMES, billing_report_history,
                                             billing_report_movements)
from cohortkit.sources.tables import SCHEMAS, Tables
from tests.billing_rules import Billing, load, tables_at

TS = dt.datetime


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _movements(now, times):
    """Entered and left pairs, from the categories at each of ``times`` alone."""
    before, out = None, Counter()
    for time in times:
        counted = Billing(tables_at(now, time), time).counted()
        names = {"billable_pairs": "billable"}
        here = {(*k[:2], label) for m, label in CATEGORY_LABELS.items() for k in counted[names.get(m, m)]}
        if before is not None:
            out.update([(time.date(), *k, "entered") for k in here - before] + [(time.date(), *k, "left") for k in before - here])
        before = here
    return out


def test_report_times_are_month_ends():
    assert [str(t) for t in (REPORT_TIMES[0], REPORT_TIMES[8], REPORT_TIMES[-1])] == [
        "2017-06-30 12:00:00", "2018-02-28 12:00:00", "2018-05-31 12:00:00"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_reports_match_plain_python(spark, data_dir, folder):
    now = load(f"{data_dir}/{folder}")
    want = Counter((t.date(), *r) for t in REPORT_TIMES for r in Billing(tables_at(now, t), t).report())
    assert _rows(billing_report_history(Tables(spark, f"{data_dir}/{folder}"))) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_movements_match_plain_python(spark, data_dir, folder):
    got = _rows(billing_report_movements(Tables(spark, f"{data_dir}/{folder}")))
    assert got and got == _movements(load(f"{data_dir}/{folder}"), REPORT_TIMES)


def test_each_table_is_read_once_for_all_report_times(spark, sf0001):
    def scans(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")
    tables = Tables(spark, sf0001)
    assert scans(billing_report_history(tables)) == scans(billing_report_history(tables, REPORT_TIMES[:1]))


def made_up_book(spark):
    """One invented accountant with three organizations that change between the end of January and of April."""
    rows = lambda name, data: spark.createDataFrame(data, SCHEMAS[name])
    on, at = "AccountAndStatementEnabled", TS(2018, 1, 1)
    return SimpleNamespace(
        accountants=rows("accountants", [("A", "Invented", TS(2017, 12, 5), None)]),
        accountant_billing=rows("accountant_billing", [("A", 1)]),
        accountant_organizations=rows("accountant_organizations", [
            ("A", "versions", 0, None, None), ("A", "deleted", 0, None, None), ("A", "late", 0, None, None)]),
        organizations=rows("organizations", [
            ("versions", TS(2017, 12, 9), None, at, TS(2019, 1, 1), None, True, TS(2018, 3, 2)),
            ("deleted", TS(2017, 12, 9), None, at, TS(2019, 1, 1), TS(2018, 3, 31, 12), None, None),
            ("late", TS(2018, 3, 1), None, at, TS(2019, 1, 1), None, None, None)]),
        organization_history=rows("organization_history", [
            ("versions", TS(2018, 2, 1), at, TS(2017, 1, 1), None, None),
            ("versions", TS(2018, 3, 2), at, TS(2019, 1, 1), None, None)]),
        subscriptions=rows("subscriptions", [
            ("s1", "versions", None), ("s2", "deleted", None), ("s3", "late", TS(2018, 4, 2))]),
        setting_changes=rows("setting_changes", [
            (1, "versions", on, "true", False, TS(2018, 1, 31, 12)), (2, "versions", on, None, True, TS(2018, 2, 1))]))


def test_versions_deletions_and_cancellations_take_effect_when_they_happened(spark):
    book = made_up_book(spark)
    times = [TS(2018, 1, 31, 12), TS(2018, 2, 28, 12), TS(2018, 3, 31, 12), TS(2018, 4, 30, 12)]
    report = billing_report_history(book, times).where("cohort = '2017/12' and total != 0")
    assert _rows(report.select("report_date", "month", "subscribed", "statement", "docs")) == Counter([
        (dt.date(2018, 1, 31), "2017/12", 1, 1, 0),   # the old subscription of 'versions' had ended in 2017
        (dt.date(2018, 2, 28), "2017/12", 2, 1, 0),   # renewed
        (dt.date(2018, 3, 31), "2017/12", 1, 0, 0),   # 'deleted' went at that very moment, documents came on
        (dt.date(2018, 3, 31), "2018/03", 1, 0, 1),   # 'late' was created
        (dt.date(2018, 4, 30), "2017/12", 1, 0, 0),
        (dt.date(2018, 4, 30), "2018/03", 0, 0, 1)])  # its subscription was cancelled
    moves = _rows(billing_report_movements(book, times).where("category = 'Empresas assinadas'")
                  .select("report_date", "organization_id", "change"))
    assert moves == Counter([(dt.date(2018, 2, 28), "versions", "entered"), (dt.date(2018, 3, 31), "deleted", "left"),
                             (dt.date(2018, 3, 31), "late", "entered"), (dt.date(2018, 4, 30), "late", "left")])


def test_later_changes_do_not_alter_a_report(spark, sf0001):
    time = REPORT_TIMES[5]
    tables = Tables(spark, sf0001)
    whole = _rows(billing_report_history(tables, [time]))
    known = Tables(spark, sf0001)
    known.setting_changes = tables.setting_changes.where(F.col("changed_at") <= F.lit(str(time)).cast("timestamp_ntz"))
    known.accountants = tables.accountants.where(F.col("created_at") <= F.lit(str(time)).cast("timestamp_ntz"))
    assert whole and whole == _rows(billing_report_history(known, [time]))
