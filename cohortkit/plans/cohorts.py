"""Cohort cells and everything built on them: matrix, age list, retention, survival.

A contract's cohort is the month of its entry date; a cell is one (cohort,
calendar month) pair of active contracts' month rows from the entry month on.
All grouping happens on first-of-month dates; labels are formatted afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.months import month_age, month_label, month_start
from cohortkit.functions.parsing import ACTIVE
from cohortkit.operators.aggregates import list_ages, pivot_by_age
from cohortkit.operators.filters import filter_live, filter_status
from cohortkit.operators.joins import join_since_entry
from cohortkit.sources.storage import run_folder, write_table
from cohortkit.sources.tables import Tables


def joined_since_entry(contracts: DataFrame, months: DataFrame, active_only: bool = True,
                       extra: Sequence[str] = ()) -> DataFrame:
    """Month rows of contracts from their entry month on, keyed by cohort and month dates.

    ``active_only`` keeps status 1 only; current status decides, so a cancelled
    contract disappears from all of its months. Returns ``cohort_d``,
    ``month_d``, ``age``, ``quantity``, ``contract_id`` and the ``extra``
    contract columns.
    """
    c = contracts.select("contract_id", "status", "entry_at", *extra)
    if active_only:
        c = filter_status(c, "status", ACTIVE)
    c = filter_live(c, required_cols=["entry_at"])
    m = months.select("contract_id", "period", "quantity")
    j = join_since_entry(c, m)
    return j.select(
        F.col("c.contract_id").alias("contract_id"),
        *[F.col(f"c.{x}").alias(x) for x in extra],
        month_start(F.col("c.entry_at")).alias("cohort_d"),
        month_start(F.col("m.period")).alias("month_d"),
        F.col("m.quantity").alias("quantity"),
    ).withColumn("age", month_age("cohort_d", "month_d"))


def _cells(joined: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    agg = joined.groupBy(*keys, "cohort_d", "month_d").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.col("quantity").cast("long")).alias("value"),
    )
    return agg.select(
        *keys,
        month_label("cohort_d").alias("cohort"),
        month_label("month_d").alias("month"),
        month_age("cohort_d", "month_d").alias("age"),
        "row_count",
        "value",
    )


def cohort_cells(contracts: DataFrame, months: DataFrame) -> DataFrame:
    """Row count and 64-bit summed quantity of active contracts per (cohort, month)."""
    return _cells(joined_since_entry(contracts, months))


def office_cohort_cells(contracts: DataFrame, months: DataFrame) -> DataFrame:
    """Cohort cells split by the contract's office text exactly as stored."""
    return _cells(joined_since_entry(contracts, months, extra=["office"]), keys=["office"])


def cohort_age_list(contracts: DataFrame, months: DataFrame) -> DataFrame:
    """The ages present in the cells as '[0],[1],[2],[10]'; NULL when there are no cells."""
    return list_ages(joined_since_entry(contracts, months).select("age"))


def cohort_matrix(contracts: DataFrame, months: DataFrame, ages: Sequence[int] | None = None) -> DataFrame:
    """The cohort-by-age matrix: summed quantity per (cohort, row_count) and age column.

    The pivot groups by every column left over, so a cohort whose row count
    changes between months spreads over several rows, one per row count. Ages
    that never occur get no column unless ``ages`` lists them. Sorted by cohort,
    then row count.
    """
    cells = cohort_cells(contracts, months).select("cohort", "row_count", "age", "value")
    if ages is None:
        # The ages are found first, so the cells are read twice. They are few: one row per (cohort, month).
        cells = write_table(cells, run_folder(contracts.sparkSession, "matrix_cells"))
    out = pivot_by_age(cells, ["cohort", "row_count"], ages)
    return out.orderBy("cohort", "row_count")


def cohort_value_retention(contracts: DataFrame, months: DataFrame) -> DataFrame:
    """Each cell's value relative to the same cohort's entry-month value."""
    cells = cohort_cells(contracts, months)
    w = Window.partitionBy("cohort")
    base = F.max(F.when(F.col("age") == 0, F.col("value"))).over(w)
    out = cells.withColumn("base_value", base)
    ratio = F.when(F.col("base_value") != 0, F.col("value").cast("double") / F.col("base_value"))
    return out.select("cohort", "month", "age", "value", "base_value", ratio.alias("retention"))


def cohort_contract_survival(contracts: DataFrame, months: DataFrame) -> DataFrame:
    """Contracts of each cohort (any status) still holding month rows at each age.

    A contract's lifetime is the age of its latest month row on or after entry.
    Survivors at age a are contracts with lifetime >= a, for every a from 0 to
    the cohort's longest lifetime.
    """
    j = joined_since_entry(contracts, months, active_only=False)
    life = j.groupBy("contract_id", "cohort_d").agg(F.max("age").alias("lifetime"))
    hist = life.groupBy("cohort_d", "lifetime").agg(F.count(F.lit(1)).alias("n"))
    per_cohort = hist.groupBy("cohort_d").agg(
        F.sum("n").alias("contracts"), F.max("lifetime").alias("max_life")
    )
    ages = per_cohort.select(
        "cohort_d", "contracts", F.explode(F.sequence(F.lit(0), F.col("max_life"))).alias("age")
    )
    dense = ages.join(
        hist.withColumnRenamed("lifetime", "age"), ["cohort_d", "age"], "left"
    ).fillna(0, subset=["n"])
    w = Window.partitionBy("cohort_d").orderBy(F.col("age").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = dense.withColumn("surviving", F.sum("n").over(w))
    return out.select(
        month_label("cohort_d").alias("cohort"),
        F.col("age").cast("int").alias("age"),
        F.col("contracts").cast("long").alias("contracts"),
        F.col("surviving").cast("long").alias("surviving"),
        (F.col("surviving") / F.col("contracts")).cast("double").alias("share"),
    )


def contract_cohort_sizes(contracts: DataFrame, months: DataFrame) -> DataFrame:
    """Contracts per (entry cohort, status), with how many have months and their quantity."""
    per_contract = months.groupBy("contract_id").agg(F.sum(F.col("quantity").cast("long")).alias("q"))
    j = contracts.select("contract_id", "status", "entry_at").join(per_contract, "contract_id", "left")
    return j.groupBy(month_label("entry_at").alias("cohort"), "status").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count("q").alias("with_months"),
        F.coalesce(F.sum("q"), F.lit(0)).cast("long").alias("quantity"),
    )


def approx_quantity_quantiles(contracts: DataFrame, months: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the quantities each cohort's cells sum.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    shuffle carries summaries, not rows; its rank error is at most n / accuracy.
    """
    j = joined_since_entry(contracts, months)
    agg = j.groupBy("cohort_d").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.percentile_approx("quantity", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        month_label("cohort_d").alias("cohort"),
        "row_count",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
    )


# Jobs over a folder of tables ------------------------------------------------


def cohort_cells_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cohort_cells(t.contracts, t.contract_months)


def office_cohort_cells_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return office_cohort_cells(t.contracts, t.contract_months)


def cohort_age_list_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cohort_age_list(t.contracts, t.contract_months)


def cohort_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cohort_matrix(t.contracts, t.contract_months)


def cohort_value_retention_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cohort_value_retention(t.contracts, t.contract_months)


def cohort_contract_survival_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cohort_contract_survival(t.contracts, t.contract_months)


def contract_cohort_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return contract_cohort_sizes(t.contracts, t.contract_months)


def approx_quantity_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx_quantity_quantiles(t.contracts, t.contract_months)


# Reference SQL (DuckDB) over views named after the tables ---------------------

_JOINED_SQL = """
    SELECT c.contract_id, c.office,
           CAST(date_trunc('month', c.entry_at) AS DATE) AS cohort_d,
           CAST(date_trunc('month', m.period) AS DATE) AS month_d,
           m.quantity
    FROM contracts c JOIN contract_months m
      ON c.contract_id = m.contract_id AND date_trunc('month', m.period) >= date_trunc('month', c.entry_at)
    WHERE c.status = 1 AND c.entry_at IS NOT NULL
"""

COHORT_CELLS_SQL = f"""
WITH j AS ({_JOINED_SQL})
SELECT strftime(cohort_d, '%Y/%m') AS cohort, strftime(month_d, '%Y/%m') AS month,
       CAST((year(month_d) - year(cohort_d)) * 12 + month(month_d) - month(cohort_d) AS INTEGER) AS age,
       CAST(count(*) AS BIGINT) AS row_count, CAST(sum(quantity) AS BIGINT) AS value
FROM j GROUP BY cohort_d, month_d
"""

OFFICE_COHORT_CELLS_SQL = f"""
WITH j AS ({_JOINED_SQL})
SELECT office, strftime(cohort_d, '%Y/%m') AS cohort, strftime(month_d, '%Y/%m') AS month,
       CAST((year(month_d) - year(cohort_d)) * 12 + month(month_d) - month(cohort_d) AS INTEGER) AS age,
       CAST(count(*) AS BIGINT) AS row_count, CAST(sum(quantity) AS BIGINT) AS value
FROM j GROUP BY office, cohort_d, month_d
"""

COHORT_AGE_LIST_SQL = f"""
WITH cells AS ({COHORT_CELLS_SQL}), a AS (SELECT DISTINCT age FROM cells)
SELECT string_agg('[' || CAST(age AS VARCHAR) || ']', ',' ORDER BY age) AS ages FROM a
"""

COHORT_VALUE_RETENTION_SQL = f"""
WITH cells AS ({COHORT_CELLS_SQL}),
     b AS (SELECT cohort, value AS base_value FROM cells WHERE age = 0)
SELECT c.cohort, c.month, c.age, c.value, b.base_value,
       CASE WHEN b.base_value <> 0 THEN CAST(c.value AS DOUBLE) / b.base_value END AS retention
FROM cells c LEFT JOIN b USING (cohort)
"""

COHORT_CONTRACT_SURVIVAL_SQL = """
WITH j AS (
    SELECT c.contract_id, CAST(date_trunc('month', c.entry_at) AS DATE) AS cohort_d,
           (year(m.period) - year(c.entry_at)) * 12 + month(m.period) - month(c.entry_at) AS age
    FROM contracts c JOIN contract_months m
      ON c.contract_id = m.contract_id AND date_trunc('month', m.period) >= date_trunc('month', c.entry_at)
    WHERE c.entry_at IS NOT NULL),
life AS (SELECT contract_id, cohort_d, max(age) AS lifetime FROM j GROUP BY contract_id, cohort_d),
coh AS (SELECT cohort_d, count(*) AS contracts, max(lifetime) AS max_life FROM life GROUP BY cohort_d),
ages AS (SELECT cohort_d, contracts, unnest(range(0, max_life + 1)) AS age FROM coh)
SELECT strftime(a.cohort_d, '%Y/%m') AS cohort, CAST(a.age AS INTEGER) AS age,
       CAST(a.contracts AS BIGINT) AS contracts,
       CAST((SELECT count(*) FROM life l WHERE l.cohort_d = a.cohort_d AND l.lifetime >= a.age) AS BIGINT) AS surviving,
       CAST((SELECT count(*) FROM life l WHERE l.cohort_d = a.cohort_d AND l.lifetime >= a.age) AS DOUBLE) / a.contracts AS share
FROM ages a
"""

CONTRACT_COHORT_SIZES_SQL = """
WITH q AS (SELECT contract_id, sum(quantity) AS q FROM contract_months GROUP BY contract_id)
SELECT strftime(c.entry_at, '%Y/%m') AS cohort, c.status,
       CAST(count(*) AS BIGINT) AS contracts, CAST(count(q.q) AS BIGINT) AS with_months,
       CAST(coalesce(sum(q.q), 0) AS BIGINT) AS quantity
FROM contracts c LEFT JOIN q USING (contract_id)
GROUP BY strftime(c.entry_at, '%Y/%m'), c.status
"""

COHORT_MATRIX_SQL = f"""
WITH cells AS ({COHORT_CELLS_SQL})
PIVOT (SELECT cohort, row_count, age, value FROM cells) ON age USING CAST(sum(value) AS BIGINT)
GROUP BY cohort, row_count
"""
