"""The billing report as it would have read at earlier times, and what changed between them.

Report times are numbered from 0. A row of the billing tables holds from one
report time until another, so it carries these two numbers instead of a copy for
each time. Tables are read once and joined once. Only the joined portfolio rows
are dealt out to the report times they hold at, just before they are counted.

What held at a report time follows from the current tables and two logs:
``organization_history`` has replaced values of organizations, and
``setting_changes`` every settings row written. A deletion or cancellation that
came later had not happened yet.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.months import as_of_literal
from cohortkit.functions.text import (BILLING_CENTRAL_EXPIRY_KEY, BILLING_CENTRAL_KEY, BILLING_TYPE_KEYS,
                                      STATEMENT_KEY, import_enabled, invoice_download, norm_text)
from cohortkit.operators.filters import filter_status
from cohortkit.operators.spine import spine_dates
from cohortkit.plans.billing import (PAYING, billing_report_job, measure_rows, monthly_measures, report_rows,
                                     with_report_labels)
from cohortkit.sources.storage import run_folder, write_table
from cohortkit.sources.tables import Tables

#: Noon on the last day of each month from June 2017 to May 2018.
REPORT_TIMES = [dt.datetime(2017 + m // 12, m % 12 + 1, 1, 12) - dt.timedelta(days=1) for m in range(6, 18)]

#: Values of an organization that its history records.
VERSIONED = ("subscription_start_at", "subscription_end_at", "docs_enabled", "docs_enabled_at")

#: Categories of the report by their measure, with the labels that readers of the report know them by.
CATEGORY_LABELS = {
    "billable_pairs": "Empresas para cobrar o contador",
    "subscribed": "Empresas assinadas",
    "billing_central": "Empresas na central de cobranças",
    "statement": "Empresas com extratos",
    "docs": "Empresas com documentos",
}


REPORT_LABELS = {
    "cohort": "Coorte", "month": "Mês", "age": "Idade", "billable": CATEGORY_LABELS["billable_pairs"],
    **{m: CATEGORY_LABELS[m] for m in ("subscribed", "billing_central", "statement", "docs")}, "total": "Total de empresas",
}


class ReportClock:
    """Report times in ascending order, and where other times lie among them."""

    def __init__(self, times: Sequence[dt.datetime]):
        self.times = sorted(set(times))

    def passed(self, c: str) -> Column:
        """How many report times lie before the time in ``c``; all of them where it is null.

        What starts at ``c`` holds from the report time of this number on, and
        what ends at ``c`` holds at those with smaller numbers.
        """
        count = sum((F.when(as_of_literal(t) < F.col(c), 1).otherwise(0) for t in self.times), F.lit(0))
        return F.when(F.col(c).isNull(), len(self.times)).otherwise(count)

    def at(self, number: str) -> Column:
        """The report time of the given number."""
        return F.get(F.array(*[as_of_literal(t) for t in self.times]), F.col(number))

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Each row once for every report time from ``since`` to before ``until``, with its number as ``report``."""
        held = rows.where("since < until")
        return held.withColumn("report", F.explode(F.sequence(F.col("since"), F.col("until") - 1))).drop("since", "until")


def paying_history(tables: Tables, clock: ReportClock) -> DataFrame:
    """Paying accountants, once per paying billing row, with the report times at which they were there."""
    accountants = tables.accountants.select("accountant_id", F.col("created_at").alias("accountant_created_at"),
                                            clock.passed("created_at").alias("since"),
                                            clock.passed("deleted_at").alias("until")).where("since < until")
    paying = filter_status(tables.accountant_billing, "billing_status", PAYING).select("accountant_id")
    return accountants.join(paying, "accountant_id")


def organization_versions(tables: Tables, clock: ReportClock) -> DataFrame:
    """Organizations with ``versions``: their earlier values and the report time each ended before, in order.

    Of the values that were replaced between two report times, only the first
    ones held at a report time, so there is at most one version per report time.
    """
    old = tables.organization_history.groupBy("organization_id", clock.passed("replaced_at").alias("ended")).agg(
        F.min_by(F.struct(*VERSIONED), "replaced_at").alias("values")).where("ended > 0")
    old = old.groupBy("organization_id").agg(F.array_sort(F.collect_list(F.struct("ended", "values"))).alias("versions"))
    now = tables.organizations.select(
        F.col("organization_id").alias("_org_id"), F.col("created_at").alias("org_created_at"), "trial_end_at",
        F.struct(*VERSIONED).alias("current"), clock.passed("created_at").alias("org_since"),
        clock.passed("deleted_at").alias("org_until"))
    return now.join(old, F.col("_org_id") == F.col("organization_id"), "left").drop("organization_id")


def settings_history(tables: Tables, clock: ReportClock) -> DataFrame:
    """One row per reference with ``settings``: its counts of settings rows after each report time that changed them.

    The counts are those that the measures match. ``unexpired_until`` is the
    number of the first report time by which all expiry texts had passed.
    """
    key, value = norm_text("setting_key"), norm_text("setting_value")
    # Report days ascend as text, so an expiry text is not before a number of them and before the rest.
    lasts = sum((F.when(F.col("setting_value") >= t.strftime("%Y-%m-%d"), 1).otherwise(0) for t in clock.times), F.lit(0))
    counts = {
        "settings_rows": F.count("*"),
        "statement_rows": F.count_if((key == STATEMENT_KEY) & (value == "true")),
        "billing_central_rows": F.count_if(key == BILLING_CENTRAL_KEY),
        "billing_type_rows": F.count_if(key.isin(STATEMENT_KEY, *BILLING_TYPE_KEYS)),
    }
    written = tables.setting_changes.where("not removed").groupBy(
        F.col("reference_id").alias("organization_id"), clock.passed("changed_at").alias("since")).agg(
        *[n.alias(c) for c, n in counts.items()],
        F.max(F.when(key == BILLING_CENTRAL_EXPIRY_KEY, lasts).otherwise(0)).alias("unexpired_until"))
    so_far = Window.partitionBy("organization_id").orderBy("since")
    totals = written.where(F.col("since") < len(clock.times)).select(
        "organization_id", "since", *[F.sum(c).over(so_far).alias(c) for c in counts],
        F.max("unexpired_until").over(so_far).alias("unexpired_until"))
    state = F.struct("since", *counts, "unexpired_until")
    return totals.groupBy("organization_id").agg(F.array_sort(F.collect_list(state)).alias("settings"))


def measured_history(tables: Tables, times: Sequence[dt.datetime]) -> DataFrame:
    """``measure_rows`` of the portfolio at each report time, with the time's number as ``report`` and itself as ``report_at``."""
    clock = ReportClock(times)
    n = len(clock.times)
    links = tables.accountant_organizations.select(
        "accountant_id", "organization_id", "subscription_type", import_enabled("configuration").alias("import_enabled"),
        invoice_download("configuration").alias("invoice_download"), clock.passed("deleted_at").alias("link_until"))
    rows = paying_history(tables, clock).join(links, "accountant_id").join(
        organization_versions(tables, clock), F.col("organization_id") == F.col("_org_id"), "left")

    # Before its creation, an organization is missing: its links count, but its values and subscriptions don't.
    def spell(exists: bool, since: Column, until: Column) -> Column:
        return F.struct(F.lit(exists).alias("org_exists"), F.greatest("since", since).alias("since"),
                        F.least("until", "link_until", until).alias("until"))
    spells = F.array(spell(True, F.coalesce("org_since", F.lit(n)), F.coalesce("org_until", F.lit(n))),
                     spell(False, F.lit(0), F.coalesce("org_since", F.lit(n))))
    rows = rows.withColumn("spell", F.explode(spells)).drop("since", "until").select("*", "spell.*").where("since < until")
    subscriptions = tables.subscriptions.select(F.col("organization_id").alias("_sub_org"), "subscription_id",
                                                clock.passed("cancelled_at").alias("sub_until"))
    rows = rows.join(subscriptions, (F.col("organization_id") == F.col("_sub_org")) & F.col("org_exists"), "left")
    rows = rows.withColumn("until", F.least("until", F.coalesce("sub_until", F.lit(n))))
    rows = clock.dealt(rows.join(settings_history(tables, clock), "organization_id", "left"))

    report = F.col("report")
    then = F.coalesce(F.get(F.filter("versions", lambda v: v["ended"] > report), F.lit(0))["values"], F.col("current"))
    settings = F.try_element_at(F.filter("settings", lambda s: s["since"] <= report), F.lit(-1))
    rows = rows.withColumns({"then": F.when(F.col("org_exists"), then), "state": settings,
                             "report_at": clock.at("report"),
                             "created_at": F.when(F.col("org_exists"), F.col("org_created_at")),
                             "trial_end_at": F.when(F.col("org_exists"), F.col("trial_end_at"))})
    wide = rows.select("*", "then.*", "state.settings_rows", "state.statement_rows", "state.billing_central_rows",
                       "state.billing_type_rows", (F.col("state.unexpired_until") > report).alias("unexpired"))
    return measure_rows(wide, None, F.col("report_at"), ["report", "report_at"])


def billing_report_history(tables: Tables, times: Sequence[dt.datetime] = REPORT_TIMES) -> DataFrame:
    """The report of all cohorts at each of ``times``, with its ``report_date``.

    The rows of a time are those that ``billing_report_all_cohorts`` gave then.
    """
    clock = ReportClock(times)
    first = clock.dealt(paying_history(tables, clock)).groupBy("report").agg(F.min("accountant_created_at").alias("start"))
    spine = spine_dates(first.select(clock.at("report").alias("report_at"), "start", clock.at("report").alias("end")))
    measures = monthly_measures(measured_history(tables, times), ["report_at"])
    return report_rows(spine, measures, ["report_at", "cohort_d", "month_d"],
                       [F.to_date("report_at").alias("report_date")])


def billing_report_movements(tables: Tables, times: Sequence[dt.datetime] = REPORT_TIMES,
                             labels: dict[str, str] = CATEGORY_LABELS) -> DataFrame:
    """Which organizations entered or left a category of the report from one report time to the next.

    An accountant's organization is in a category when it adds a row to its
    measure, whatever the month; 'billable' means before other measures are
    taken off. There is one row per accountant, organization, category and change,
    dated by the later report. Presence is kept as one bit per report time, so
    there can be at most 63 of them. ``labels`` names the categories.
    """
    clock = ReportClock(times)
    if len(clock.times) > 63:
        raise ValueError("at most 63 report times fit one comparison")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("report"))
    present = measured_history(tables, times).groupBy("accountant_id", "organization_id").agg(
        *[F.bit_or(F.when(F.col(m) > 0, bit).otherwise(0)).alias(m) for m in labels])
    masks = present.select("accountant_id", "organization_id", F.explode(F.array(
        *[F.struct(F.lit(label).alias("category"), F.col(m).alias("mask")) for m, label in labels.items()])).alias("c"))
    later = F.array(*[F.lit(i) for i in range(1, len(clock.times))]).cast("array<int>")
    held = lambda i: F.getbit("c.mask", i)
    changed = masks.where("c.mask != 0").withColumn("report", F.explode(F.filter(later, lambda i: held(i) != held(i - 1))))
    return changed.select(
        F.to_date(clock.at("report")).alias("report_date"), "accountant_id", "organization_id", "c.category",
        F.when(held(F.col("report")) == 1, "entered").otherwise("left").alias("change"))


def billing_report_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The reports of twelve month ends, written as one table and read back."""
    return write_table(billing_report_history(Tables(spark, root)), f"{run_folder(spark, 'billing_report_history')}/report")


def labelled_billing_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The report of one cohort as its readers get it, with readable column names."""
    return with_report_labels(billing_report_job(spark, root), REPORT_LABELS)


def billing_report_movements_job(spark: SparkSession, root: str) -> DataFrame:
    return billing_report_movements(Tables(spark, root))
