"""Audits of the billing tables: cohorts, links, settings quality and orphan links."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.months import REPORT_AS_OF, as_of_literal, month_age, month_label, month_start
from cohortkit.functions.text import (BILLING_CENTRAL_EXPIRY_KEY, BILLING_CENTRAL_KEY, BILLING_TYPE_KEYS,
                                      STATEMENT_KEY, import_enabled, invoice_download, norm_text)
from cohortkit.operators.sketches import heavy_hitters
from cohortkit.plans.billing import PAYING
from cohortkit.sources.tables import Tables


def accountant_cohort_sizes(accountants: DataFrame, billing: DataFrame) -> DataFrame:
    """Accountants, deleted ones and distinct live paying ones per creation-month cohort."""
    paying_ids = billing.where(F.col("billing_status") == PAYING).select("accountant_id").distinct() \
        .withColumn("_paying", F.lit(True))
    j = accountants.select("accountant_id", "created_at", "deleted_at").join(paying_ids, "accountant_id", "left")
    return j.groupBy(month_label("created_at").alias("cohort")).agg(
        F.count(F.lit(1)).alias("accountants"),
        F.count("deleted_at").alias("deleted"),
        F.count_if(F.col("deleted_at").isNull() & F.coalesce(F.col("_paying"), F.lit(False))).alias("paying"),
    )


def trial_conversion_by_month(orgs: DataFrame) -> DataFrame:
    """Share of live organizations created each month that ever started a subscription."""
    live = orgs.where(F.col("deleted_at").isNull())
    g = live.groupBy(month_label("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("organizations"), F.count("subscription_start_at").alias("subscribed"))
    return g.withColumn("share", (F.col("subscribed") / F.col("organizations")).cast("double"))


def docs_adoption_lag(orgs: DataFrame) -> DataFrame:
    """Organizations per (creation cohort, months from creation to enabling documents)."""
    on = orgs.where((F.col("docs_enabled") == F.lit(True)) & F.col("docs_enabled_at").isNotNull())
    return on.groupBy(month_label("created_at").alias("cohort"),
                      month_age("created_at", "docs_enabled_at").alias("lag_months")).agg(
        F.count(F.lit(1)).alias("organizations"))


def configuration_flags(links: DataFrame) -> DataFrame:
    """Live links and distinct organizations per (payer, import flag, invoice-download flag)."""
    live = links.where(F.col("deleted_at").isNull()).select(
        "subscription_type", "organization_id",
        import_enabled("configuration").alias("import_enabled"),
        invoice_download("configuration").alias("invoice_download"))
    per = live.groupBy("subscription_type", "import_enabled", "invoice_download", "organization_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per.groupBy("subscription_type", "import_enabled", "invoice_download").agg(
        F.sum("n").cast("long").alias("links"), F.count(F.lit(1)).alias("organizations"))


def settings_key_profile(settings: DataFrame) -> DataFrame:
    """Rows, references, NULL values and distinct values per exact key text."""
    return settings.groupBy("setting_key").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("reference_id").alias("reference_count"),
        F.count_if(F.col("setting_value").isNull()).alias("null_values"),
        F.count_distinct("setting_value").alias("distinct_values"),
    )


def conflicting_settings(settings: DataFrame) -> DataFrame:
    """(reference, normalized key) pairs holding more than one distinct normalized value.

    Values are first counted per (reference, key, value), so a reference with
    a huge number of repeated rows reaches the second shuffle as one row per
    distinct value.
    """
    norm = settings.select("reference_id", norm_text("setting_key").alias("setting_key"),
                           norm_text("setting_value").alias("v"))
    per_value = norm.groupBy("reference_id", "setting_key", "v").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_value.groupBy("reference_id", "setting_key").agg(
        F.sum("n").cast("long").alias("row_count"), F.count("v").alias("distinct_values"))
    return per_key.where(F.col("distinct_values") > 1)


def orphan_references(t: Tables) -> DataFrame:
    """Rows of the billing tables pointing to accountants or organizations that do not exist.

    Each table is counted per referenced id before the anti join, so the join
    sees one row per distinct id however skewed the references are.
    """
    acc = t.accountants.select("accountant_id").distinct()
    org = t.organizations.select("organization_id").distinct()

    def missing(df: DataFrame, col: str, *known: tuple[DataFrame, str]) -> DataFrame:
        per = df.groupBy(F.col(col).alias("_id")).agg(F.count(F.lit(1)).alias("n"))
        for k, kcol in known:
            per = per.join(k.select(F.col(kcol).alias("_id")), "_id", "left_anti")
        return per.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"))

    checks = [
        ("billing_without_accountant", missing(t.accountant_billing, "accountant_id", (acc, "accountant_id"))),
        ("plan_without_accountant", missing(t.accountant_subscriptions, "accountant_id", (acc, "accountant_id"))),
        ("link_without_accountant", missing(t.accountant_organizations, "accountant_id", (acc, "accountant_id"))),
        ("link_without_organization", missing(t.accountant_organizations, "organization_id",
                                              (org, "organization_id"))),
        ("subscription_without_organization", missing(t.subscriptions, "organization_id",
                                                      (org, "organization_id"))),
        ("setting_without_reference", missing(t.settings, "reference_id", (org, "organization_id"),
                                              (acc, "accountant_id"))),
    ]
    out = None
    for name, df in checks:
        part = df.select(F.lit(name).alias("check_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def multi_subscription_organizations(orgs: DataFrame, subs: DataFrame) -> DataFrame:
    """Organizations with more than one live subscription, and their subscriptions of any state."""
    per = subs.groupBy("organization_id").agg(
        F.count_if(F.col("cancelled_at").isNull()).alias("live_subscriptions"),
        F.count(F.lit(1)).alias("all_subscriptions"))
    many = per.where(F.col("live_subscriptions") > 1)
    return many.join(orgs.select("organization_id").distinct(), "organization_id", "left_semi")


def organization_billing_flags(orgs: DataFrame, settings: DataFrame) -> DataFrame:
    """One row of billing-relevant settings per organization that has settings rows."""
    k = norm_text("setting_key")
    per = settings.groupBy(F.col("reference_id").alias("organization_id")).agg(
        F.coalesce(F.max((k == STATEMENT_KEY) & (norm_text("setting_value") == "true")), F.lit(False))
        .alias("statement_enabled"),
        (F.count_if(k == BILLING_CENTRAL_KEY) > 0).alias("billing_central"),
        F.max(F.when(k == BILLING_CENTRAL_EXPIRY_KEY, F.col("setting_value"))).alias("latest_expiry"),
        F.count_if(k.isin(*BILLING_TYPE_KEYS)).alias("billing_type_rows"),
        F.count(F.lit(1)).alias("settings_rows"),
    )
    return per.join(orgs.select("organization_id").distinct(), "organization_id", "left_semi")


def accountant_billing_conflicts(billing: DataFrame) -> DataFrame:
    """Accountants with several billing rows, and whether those rows disagree."""
    g = billing.groupBy("accountant_id").agg(
        F.count(F.lit(1)).alias("billing_rows"),
        F.count_if(F.col("billing_status") == PAYING).alias("paying_rows"),
        F.count_distinct("billing_status").alias("statuses"),
        (F.count_if(F.col("billing_status").isNull()) > 0).alias("has_null"),
    )
    return g.where(F.col("billing_rows") > 1)


def settings_heavy_hitters(settings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """References holding at least ``min_share`` of all settings rows (see ``heavy_hitters``)."""
    return heavy_hitters(settings.select("reference_id"), "reference_id", min_share)


def current_setting_values(t: Tables) -> DataFrame:
    """The value that each organization or accountant now has for each setting key.

    The newest entry of the write log counts; a key whose newest entry is a removal has no value and no row.
    Keys compare without regard to case and trailing spaces, and values stay as they
    were written. Of entries with the same time, the one that the log received last counts, and
    ``conflicting`` tells that others differ from it. Ids that are neither an organization nor an
    accountant are left out.
    """
    entry = F.struct("removed", norm_text("setting_value"))
    moments = t.setting_changes.groupBy("reference_id", norm_text("setting_key").alias("setting_key"), "changed_at").agg(
        F.max_by(F.struct("setting_value", "removed"), "change_id").alias("last"), (F.min(entry) != F.max(entry)).alias("conflicting"))
    newest = moments.groupBy("reference_id", "setting_key").agg(F.max_by(F.struct("last", "changed_at", "conflicting"), "changed_at").alias("newest"))
    kinds = (t.organizations.select(F.col("organization_id").alias("reference_id"), F.lit("organization").alias("reference_kind"))
             .unionByName(t.accountants.select(F.col("accountant_id").alias("reference_id"), F.lit("accountant").alias("reference_kind"))))
    kinds = kinds.groupBy("reference_id").agg(F.min("reference_kind").alias("reference_kind"))
    return newest.where("not newest.last.removed").join(kinds, "reference_id").select(
        "reference_id", "reference_kind", "setting_key", "newest.last.setting_value", "newest.changed_at",
        F.coalesce("newest.conflicting", F.lit(False)).alias("conflicting"))


def subscription_retention(orgs: DataFrame, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """How many organizations of each subscription-start month still subscribe in each month up to ``as_of``.

    A subscription ends when it runs out or when the organization is deleted; the month of the end
    still counts. One that ended before its start month counts in no month.
    """
    started = orgs.where(F.col("subscription_start_at") <= as_of_literal(as_of)).select(
        month_start("subscription_start_at").alias("cohort_d"), F.least("subscription_end_at", "deleted_at").alias("end_at"))
    last_age = month_age("cohort_d", as_of_literal(as_of))
    # The age from which an organization is gone; those that stay are gone after the last age.
    gone = F.least(F.greatest(F.coalesce(month_age("cohort_d", "end_at") + 1, last_age + 1), F.lit(0)), last_age + 1)
    ends = started.groupBy("cohort_d", gone.alias("age")).agg(F.count("*").alias("ended"))
    cohorts = ends.groupBy("cohort_d").agg(F.sum("ended").alias("organizations"))
    ages = cohorts.select("*", F.explode(F.sequence(F.lit(0), last_age)).alias("age"))
    so_far = Window.partitionBy("cohort_d").orderBy("age")
    left = F.col("organizations") - F.sum(F.coalesce("ended", F.lit(0))).over(so_far)
    return ages.join(ends, ["cohort_d", "age"], "left").withColumn("subscribed", left).select(
        month_label("cohort_d").alias("cohort"), F.col("age").cast("int").alias("age"), "organizations", "subscribed",
        (F.col("subscribed") / F.col("organizations")).alias("share"))


# Jobs ----------------------------------------------------------------------


def accountant_cohort_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return accountant_cohort_sizes(t.accountants, t.accountant_billing)


def trial_conversion_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return trial_conversion_by_month(Tables(spark, root).organizations)


def docs_adoption_lag_job(spark: SparkSession, root: str) -> DataFrame:
    return docs_adoption_lag(Tables(spark, root).organizations)


def configuration_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return configuration_flags(Tables(spark, root).accountant_organizations)


def settings_key_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return settings_key_profile(Tables(spark, root).settings)


def conflicting_settings_job(spark: SparkSession, root: str) -> DataFrame:
    return conflicting_settings(Tables(spark, root).settings)


def orphan_references_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_references(Tables(spark, root))


def multi_subscription_organizations_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return multi_subscription_organizations(t.organizations, t.subscriptions)


def organization_billing_flags_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return organization_billing_flags(t.organizations, t.settings)


def accountant_billing_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return accountant_billing_conflicts(Tables(spark, root).accountant_billing)


def settings_heavy_hitters_job(spark: SparkSession, root: str) -> DataFrame:
    return settings_heavy_hitters(Tables(spark, root).settings)


def subscription_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return subscription_retention(Tables(spark, root).organizations)


def current_setting_values_job(spark: SparkSession, root: str) -> DataFrame:
    return current_setting_values(Tables(spark, root))


# Reference SQL (DuckDB) --------------------------------------------------------

ACCOUNTANT_COHORT_SIZES_SQL = """
SELECT strftime(a.created_at, '%Y/%m') AS cohort, CAST(count(*) AS BIGINT) AS accountants,
       CAST(count(a.deleted_at) AS BIGINT) AS deleted,
       CAST(count(*) FILTER (WHERE a.deleted_at IS NULL AND EXISTS (
            SELECT 1 FROM accountant_billing b WHERE b.accountant_id = a.accountant_id AND b.billing_status = 1))
            AS BIGINT) AS paying
FROM accountants a GROUP BY 1
"""

TRIAL_CONVERSION_BY_MONTH_SQL = """
SELECT strftime(created_at, '%Y/%m') AS month, CAST(count(*) AS BIGINT) AS organizations,
       CAST(count(subscription_start_at) AS BIGINT) AS subscribed,
       CAST(count(subscription_start_at) AS DOUBLE) / count(*) AS share
FROM organizations WHERE deleted_at IS NULL GROUP BY 1
"""

DOCS_ADOPTION_LAG_SQL = """
SELECT strftime(created_at, '%Y/%m') AS cohort,
       CAST((year(docs_enabled_at) - year(created_at)) * 12 + month(docs_enabled_at) - month(created_at) AS INTEGER)
           AS lag_months,
       CAST(count(*) AS BIGINT) AS organizations
FROM organizations WHERE docs_enabled = true AND docs_enabled_at IS NOT NULL GROUP BY 1, 2
"""

CONFIGURATION_FLAGS_SQL = """
WITH l AS (
    SELECT subscription_type, organization_id,
           coalesce(contains(lower(configuration), 'importtype=1')
                    OR contains(lower(configuration), 'importtype=2'), false) AS import_enabled,
           coalesce(contains(lower(configuration), 'isinvoicedownload=true'), false) AS invoice_download
    FROM accountant_organizations WHERE deleted_at IS NULL)
SELECT subscription_type, import_enabled, invoice_download, CAST(count(*) AS BIGINT) AS links,
       CAST(count(DISTINCT organization_id) AS BIGINT) AS organizations
FROM l GROUP BY 1, 2, 3
"""

SETTINGS_KEY_PROFILE_SQL = """
SELECT setting_key, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT reference_id) AS BIGINT) AS reference_count,
       CAST(count(*) FILTER (WHERE setting_value IS NULL) AS BIGINT) AS null_values,
       CAST(count(DISTINCT setting_value) AS BIGINT) AS distinct_values
FROM settings GROUP BY setting_key
"""

CONFLICTING_SETTINGS_SQL = """
SELECT reference_id, lower(rtrim(setting_key)) AS setting_key, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT lower(rtrim(setting_value))) AS BIGINT) AS distinct_values
FROM settings GROUP BY 1, 2 HAVING count(DISTINCT lower(rtrim(setting_value))) > 1
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'billing_without_accountant' AS check_name, CAST(count(*) AS BIGINT) AS row_count FROM accountant_billing x
 WHERE NOT EXISTS (SELECT 1 FROM accountants a WHERE a.accountant_id = x.accountant_id)
UNION ALL SELECT 'plan_without_accountant', count(*) FROM accountant_subscriptions x
 WHERE NOT EXISTS (SELECT 1 FROM accountants a WHERE a.accountant_id = x.accountant_id)
UNION ALL SELECT 'link_without_accountant', count(*) FROM accountant_organizations x
 WHERE NOT EXISTS (SELECT 1 FROM accountants a WHERE a.accountant_id = x.accountant_id)
UNION ALL SELECT 'link_without_organization', count(*) FROM accountant_organizations x
 WHERE NOT EXISTS (SELECT 1 FROM organizations o WHERE o.organization_id = x.organization_id)
UNION ALL SELECT 'subscription_without_organization', count(*) FROM subscriptions x
 WHERE NOT EXISTS (SELECT 1 FROM organizations o WHERE o.organization_id = x.organization_id)
UNION ALL SELECT 'setting_without_reference', count(*) FROM settings x
 WHERE NOT EXISTS (SELECT 1 FROM organizations o WHERE o.organization_id = x.reference_id)
   AND NOT EXISTS (SELECT 1 FROM accountants a WHERE a.accountant_id = x.reference_id)
"""

MULTI_SUBSCRIPTION_ORGANIZATIONS_SQL = """
SELECT s.organization_id, CAST(count(*) FILTER (WHERE s.cancelled_at IS NULL) AS BIGINT) AS live_subscriptions,
       CAST(count(*) AS BIGINT) AS all_subscriptions
FROM subscriptions s WHERE s.organization_id IN (SELECT organization_id FROM organizations)
GROUP BY 1 HAVING count(*) FILTER (WHERE s.cancelled_at IS NULL) > 1
"""

ORGANIZATION_BILLING_FLAGS_SQL = """
SELECT reference_id AS organization_id,
       coalesce(bool_or(lower(rtrim(setting_key)) = 'accountandstatementenabled'
                        AND lower(rtrim(setting_value)) = 'true'), false) AS statement_enabled,
       bool_or(lower(rtrim(setting_key)) = 'billingcentralenabled') AS billing_central,
       max(CASE WHEN lower(rtrim(setting_key)) = 'billingcentralenabledexpdt' THEN setting_value END) AS latest_expiry,
       CAST(count(*) FILTER (WHERE lower(rtrim(setting_key)) IN ('iubillingtype', 'iubillingtypevalue')) AS BIGINT)
           AS billing_type_rows,
       CAST(count(*) AS BIGINT) AS settings_rows
FROM settings WHERE reference_id IN (SELECT organization_id FROM organizations)
GROUP BY reference_id
"""

ACCOUNTANT_BILLING_CONFLICTS_SQL = """
SELECT accountant_id, CAST(count(*) AS BIGINT) AS billing_rows,
       CAST(count(*) FILTER (WHERE billing_status = 1) AS BIGINT) AS paying_rows,
       CAST(count(DISTINCT billing_status) AS BIGINT) AS statuses, bool_or(billing_status IS NULL) AS has_null
FROM accountant_billing GROUP BY accountant_id HAVING count(*) > 1
"""

LIVE_LINK_COUNTS_SQL = """
SELECT accountant_id, CAST(count(*) FILTER (WHERE deleted_at IS NULL) AS BIGINT) AS live_links,
       CAST(count(DISTINCT CASE WHEN deleted_at IS NULL THEN organization_id END) AS BIGINT) AS organizations
FROM accountant_organizations GROUP BY accountant_id
"""

CURRENT_SETTING_VALUES_SQL = """
WITH kinds AS (SELECT reference_id, min(kind) AS reference_kind FROM (
                   SELECT organization_id AS reference_id, 'organization' AS kind FROM organizations
                   UNION ALL SELECT accountant_id, 'accountant' FROM accountants) GROUP BY reference_id),
log AS (SELECT *, lower(rtrim(setting_key, ' ')) AS name,
               removed || coalesce('=' || lower(rtrim(setting_value, ' ')), '') AS entry FROM setting_changes),
ranked AS (SELECT *, rank() OVER (PARTITION BY reference_id, name ORDER BY changed_at DESC) AS moment,
                  row_number() OVER (PARTITION BY reference_id, name ORDER BY changed_at DESC, change_id DESC) AS place FROM log),
differ AS (SELECT reference_id, name, count(DISTINCT entry) > 1 AS conflicting FROM ranked WHERE moment = 1 GROUP BY ALL)
SELECT reference_id, reference_kind, name AS setting_key, setting_value, changed_at, conflicting
FROM ranked JOIN differ USING (reference_id, name) JOIN kinds USING (reference_id) WHERE place = 1 AND NOT removed
"""

SUBSCRIPTION_RETENTION_SQL = """
WITH o AS (SELECT date_trunc('month', subscription_start_at) AS start,
                  date_trunc('month', least(subscription_end_at, deleted_at)) AS last
           FROM organizations WHERE subscription_start_at <= TIMESTAMP '2018-05-30 12:00:00'),
ages AS (SELECT DISTINCT start, unnest(range(0, date_diff('month', start, DATE '2018-05-01') + 1)) AS age FROM o)
SELECT strftime(start, '%Y/%m') AS cohort, CAST(age AS INTEGER) AS age, count(*) AS organizations,
       count(*) FILTER (WHERE last IS NULL OR date_diff('month', start, last) >= age) AS subscribed,
       count(*) FILTER (WHERE last IS NULL OR date_diff('month', start, last) >= age) / count(*) AS share
FROM ages JOIN o USING (start) GROUP BY start, age
"""
