"""Learned scores and forecasts: contract churn, paying propensity, cohort quantity forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.months import REPORT_AS_OF, as_of_literal, month_age, month_label, month_start, ntz_literal
from cohortkit.functions.parsing import ACTIVE
from cohortkit.functions.text import import_enabled, invoice_download
from cohortkit.operators.models import fit_and_score
from cohortkit.plans.billing import PAYING
from cohortkit.plans.cohorts import cohort_cells
from cohortkit.sources.tables import Tables

CHURN_FEATURES = (
    "months_since_last", "span_months", "months_present", "row_count", "last_q", "max_q", "mean_q",
    "last_to_max", "trend", "entry_gap", "has_entry", "zero_share",
)


def contract_features(contracts: DataFrame, months: DataFrame) -> DataFrame:
    """Per contract with month rows: activity, size and trend of its monthly quantities.

    Uses entry dates and month rows only, never the status. ``months_since_last``
    counts months from the contract's last month row to the latest month in the
    whole table, a single global maximum brought to the driver.
    """
    latest = months.agg(F.max("period")).first()[0]
    q = months.groupBy("contract_id", "period").agg(F.sum(F.col("quantity").cast("double")).alias("q"))
    w_last = Window.partitionBy("contract_id").orderBy(F.col("period").desc())
    q = q.withColumn("_desc", F.row_number().over(w_last))
    base = q.groupBy("contract_id").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("months_present"),
        F.max(F.when(F.col("_desc") == 1, F.col("q"))).alias("last_q"),
        F.max("q").alias("max_q"), F.avg("q").alias("mean_q"),
        F.avg(F.when(F.col("q") == 0, 1.0).otherwise(0.0)).alias("zero_share"),
        F.covar_pop(F.col("q"), F.datediff("period", F.lit(dt.date(2000, 1, 1))).cast("double")).alias("_cov"),
        F.var_pop(F.datediff("period", F.lit(dt.date(2000, 1, 1))).cast("double")).alias("_var"))
    rows = months.groupBy("contract_id").agg(F.count(F.lit(1)).alias("row_count"))
    f = base.join(rows, "contract_id").join(contracts.select("contract_id", "entry_at", "status"), "contract_id")
    return f.select(
        "contract_id", "status",
        month_age("last_period", F.lit(latest)).alias("months_since_last"),
        (month_age("first_period", "last_period") + 1).alias("span_months"),
        "months_present", "row_count", "last_q", "max_q", "mean_q", "zero_share",
        F.when(F.col("max_q") > 0, F.col("last_q") / F.col("max_q")).otherwise(0.0).alias("last_to_max"),
        F.when(F.col("_var") > 0, F.col("_cov") / F.col("_var")).otherwise(0.0).alias("trend"),
        F.coalesce(month_age(month_start("entry_at"), "first_period"), F.lit(0)).alias("entry_gap"),
        F.col("entry_at").isNotNull().cast("int").alias("has_entry"))


def contract_churn_scores(contracts: DataFrame, months: DataFrame) -> DataFrame:
    """Churn score per contract with month rows, trained on the recorded status.

    Churned means cancelled or withdrawn. Contracts whose id is a multiple of 5
    are held out of training and scored like the rest.
    """
    f = contract_features(contracts, months).withColumn("churned", (F.col("status") != ACTIVE).cast("int"))
    train = (F.col("contract_id") % 5) != 0
    return fit_and_score(f, "contract_id", CHURN_FEATURES, "churned", train, score="churn_score")


PROPENSITY_FEATURES = (
    "tenure_months", "links", "live_links", "organizations", "accountant_paid_share", "import_share",
    "invoice_share", "live_subscriptions", "org_settings_rows", "own_settings_rows", "docs_share",
    "subscribed_share", "recent_orgs",
)


def accountant_features(t: Tables, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Per live accountant: portfolio size and mix, from links, organizations, subscriptions and settings.

    Billing rows are never read. Per-organization and per-reference counts are
    aggregated before they meet the links, so skewed ids collapse map-side.
    """
    acc = t.accountants.where(F.col("deleted_at").isNull()).select("accountant_id", "created_at")
    subs = t.subscriptions.groupBy("organization_id").agg(
        F.count_if(F.col("cancelled_at").isNull()).alias("_live_subs"))
    sets = t.settings.groupBy(F.col("reference_id").alias("_ref")).agg(F.count(F.lit(1)).alias("_rows"))
    orgs = t.organizations.select("organization_id", F.col("created_at").alias("_org_created"),
                                  "docs_enabled", "subscription_start_at")
    links = t.accountant_organizations.select(
        "accountant_id", "organization_id", "subscription_type", "deleted_at",
        import_enabled("configuration").alias("_import"), invoice_download("configuration").alias("_invoice"))
    x = (links.join(orgs, "organization_id", "left").join(subs, "organization_id", "left")
         .join(sets.withColumnRenamed("_ref", "organization_id"), "organization_id", "left"))
    live = F.col("deleted_at").isNull()
    recent = F.coalesce(F.col("_org_created") >= ntz_literal(as_of - dt.timedelta(days=365)), F.lit(False))
    per = x.groupBy("accountant_id").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if(live).alias("live_links"),
        F.count_distinct("organization_id").alias("organizations"),
        F.avg((F.col("subscription_type") == 1).cast("double")).alias("accountant_paid_share"),
        F.avg(F.col("_import").cast("double")).alias("import_share"),
        F.avg(F.col("_invoice").cast("double")).alias("invoice_share"),
        F.sum(F.coalesce(F.col("_live_subs"), F.lit(0))).alias("live_subscriptions"),
        F.sum(F.coalesce(F.col("_rows"), F.lit(0))).alias("org_settings_rows"),
        F.avg(F.coalesce(F.col("docs_enabled"), F.lit(False)).cast("double")).alias("docs_share"),
        F.avg(F.col("subscription_start_at").isNotNull().cast("double")).alias("subscribed_share"),
        F.count_if(recent).alias("recent_orgs"))
    own = sets.withColumnRenamed("_ref", "accountant_id").withColumnRenamed("_rows", "own_settings_rows")
    f = acc.join(per, "accountant_id", "left").join(own, "accountant_id", "left")
    return f.withColumn("tenure_months", month_age("created_at", as_of_literal(as_of)))


def paying_propensity_scores(t: Tables, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Likelihood that each live accountant is paying, trained on recorded billing status.

    Accountants whose id ends in 0, 1 or 2 are held out of training and scored
    like the rest.
    """
    paying = t.accountant_billing.where(F.col("billing_status") == PAYING).select("accountant_id").distinct() \
        .withColumn("paying", F.lit(1))
    f = accountant_features(t, as_of).join(paying, "accountant_id", "left").fillna(0, subset=["paying"])
    train = ~F.substring(F.col("accountant_id"), -1, 1).isin("0", "1", "2")
    return fit_and_score(f, "accountant_id", PROPENSITY_FEATURES, "paying", train, score="paying_score")


def cohort_quantity_forecast(contracts: DataFrame, months: DataFrame, horizon: int = 6) -> DataFrame:
    """Chain-ladder forecast of each cohort's summed quantity for the months after the latest one.

    Development factors f(a) = sum of value at age a+1 over sum at age a, over
    the cohorts observed at both ages. A cohort's value at the latest month is
    carried forward by the product of the factors of the ages it moves through
    (a factor no cohort can estimate counts as 1). Returns cohort, month, age,
    base_month, base_value and forecast_value for ``horizon`` months ahead.
    """
    cells = cohort_cells(contracts, months).select(
        "cohort", "age", "value", F.to_date(F.concat("month", F.lit("/01")), "yyyy/MM/dd").alias("month_d"))
    latest = cells.agg(F.max("month_d")).first()[0]
    if latest is None:
        return cells.sparkSession.createDataFrame(
            [], "cohort string, month string, age int, base_month string, base_value bigint, forecast_value double")
    nxt = cells.select("cohort", (F.col("age") - 1).alias("age"), F.col("value").alias("v"))
    cur = cells.select("cohort", "age", "value", "month_d").where(F.col("month_d") < F.lit(latest))
    pairs = cur.join(nxt, ["cohort", "age"], "inner")
    factors = pairs.groupBy("age").agg((F.sum("v") / F.sum("value")).alias("factor")).where(
        F.col("factor").isNotNull())
    cohorts = cells.groupBy("cohort").agg(F.min("month_d").alias("cohort_d"))
    cohorts = cohorts.withColumn("last_age", month_age(F.to_date(F.concat("cohort", F.lit("/01")), "yyyy/MM/dd"),
                                                       F.lit(latest)))
    base = cohorts.join(cells.where(F.col("month_d") == F.lit(latest)).select("cohort", "value"), "cohort", "left")
    steps = base.select("cohort", "last_age", F.coalesce("value", F.lit(0)).alias("base_value"),
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    path = steps.select("*", F.explode(F.sequence(F.lit(0), F.col("h") - 1)).alias("k"))
    path = path.join(factors, path.last_age + path.k == factors.age, "left")
    growth = path.groupBy("cohort", "last_age", "base_value", "h").agg(
        F.product(F.coalesce(F.col("factor"), F.lit(1.0))).alias("g"))
    return growth.select(
        "cohort",
        month_label(F.add_months(F.lit(latest), F.col("h"))).alias("month"),
        (F.col("last_age") + F.col("h")).cast("int").alias("age"),
        F.lit(latest.strftime("%Y/%m")).alias("base_month"),
        F.col("base_value").cast("long").alias("base_value"),
        (F.col("base_value") * F.col("g")).cast("double").alias("forecast_value"))


# Jobs ----------------------------------------------------------------------


def contract_churn_scores_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return contract_churn_scores(t.contracts, t.contract_months)


def paying_propensity_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return paying_propensity_scores(Tables(spark, root))


def cohort_quantity_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cohort_quantity_forecast(t.contracts, t.contract_months)
