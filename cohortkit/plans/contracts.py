"""Jobs over the contract tables: history, integrity, deletes and monthly profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.months import month_age, month_label, month_start
from cohortkit.functions.parsing import ACTIVE
from cohortkit.operators.joins import nest_history
from cohortkit.plans.cohorts import joined_since_entry
from cohortkit.sources.storage import run_folder, write_table
from cohortkit.sources.tables import Tables



def _one_month():
    return F.expr("INTERVAL 1 MONTH")


def contract_history(contracts: DataFrame, months: DataFrame) -> DataFrame:
    """Each contract with its month rows nested, sorted by period then row id."""
    return nest_history(contracts, months)


def orphan_months(contracts: DataFrame, months: DataFrame) -> DataFrame:
    """Month rows whose contract isn't in ``contracts``; rows without a contract id are none.

    Both tables first turn their ids into bitmaps, one bit per id in blocks of 32,768 ids, and only these are shuffled.
    A block in which the months have an id more holds orphans, and only rows of such
    blocks are joined. This suits ids that lie close together, as loads give them out.
    """
    def blocks(rows: DataFrame) -> DataFrame:
        ids = rows.where("contract_id is not null").groupBy(F.bitmap_bucket_number("contract_id").alias("block"))
        return ids.agg(F.bitmap_construct_agg(F.bitmap_bit_position("contract_id")).alias("bits"))

    known = blocks(contracts).withColumn("known", F.bitmap_count("bits"))
    both = known.unionByName(blocks(months), allowMissingColumns=True).groupBy("block").agg(
        F.bitmap_count(F.bitmap_or_agg("bits")).alias("all"), F.coalesce(F.max("known"), F.lit(0)).alias("known"))
    suspect = both.where(F.col("all") > F.col("known")).select("block")

    def within(rows: DataFrame) -> DataFrame:
        return rows.withColumn("block", F.bitmap_bucket_number("contract_id")).join(suspect, "block", "left_semi").drop("block")
    return within(months).join(within(contracts.select("contract_id")), "contract_id", "left_anti")


def contract_integrity_violations(contracts: DataFrame, months: DataFrame) -> DataFrame:
    """Duplicate primary keys, NULLs in required columns and orphan month rows.

    One row per (table_name, row_key, problem); empty for clean tables.
    """
    def dup(df: DataFrame, table: str, key: str) -> DataFrame:
        return (df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
                .select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"),
                        F.lit("duplicate_key").alias("problem")))

    def nulls(df: DataFrame, table: str, key: str, required: list[str]) -> DataFrame:
        cond = F.lit(False)
        for c in required:
            cond = cond | F.col(c).isNull()
        return df.where(cond).select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"),
                                     F.lit("null_required").alias("problem"))

    orphans = orphan_months(contracts, months).select(
        F.lit("contract_months").alias("table_name"), F.col("contract_month_id").alias("row_key"), F.lit("orphan").alias("problem"))
    parts = [
        dup(contracts, "contracts", "contract_id"),
        nulls(contracts, "contracts", "contract_id", ["contract_id", "status"]),
        dup(months, "contract_months", "contract_month_id"),
        nulls(months, "contract_months", "contract_month_id",
              ["contract_month_id", "contract_id", "period", "quantity"]),
        orphans,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def suspect_quantities(contracts: DataFrame, months: DataFrame, factor: int = 100) -> DataFrame:
    """Month rows with more than ``factor`` times the median quantity of the contract's other rows.

    Medians below 1 count as 1. A row so far above the median lies behind the middle of its
    contract's sorted quantities, whether it is counted there or not. So one median per contract, of all places but
    the last, is right for every such row. Quantities are counted before they are sorted, which keeps contracts with very
    many rows small. ``cohort``, ``month`` and ``cell_share`` tell which cohort cell sums the row, and how much of it it is.
    """
    counts = months.groupBy("contract_id", "quantity").agg(F.count("*").alias("n"))
    contract = Window.partitionBy("contract_id")
    placed = counts.select("contract_id", "quantity", F.sum("n").over(contract).alias("rows"),
                           F.sum("n").over(contract.orderBy("quantity")).alias("upto"))
    at = lambda place: F.min(F.when(F.col("upto") > place, F.col("quantity")))
    middle = (at(F.floor((F.col("rows") - 2) / 2)) + at(F.floor((F.col("rows") - 1) / 2)).cast("long")) / 2
    typical = placed.where("rows > 1").groupBy("contract_id").agg(F.greatest(middle, F.lit(1.0)).alias("typical"))
    found = months.where(F.col("quantity") > factor).join(typical, "contract_id").where(F.col("quantity") > factor * F.col("typical"))
    summed = joined_since_entry(contracts, months).groupBy("cohort_d", "month_d").agg(F.sum(F.col("quantity").cast("long")).alias("cell_value"))
    cohorts = contracts.where((F.col("status") == ACTIVE) & F.col("entry_at").isNotNull()).select("contract_id", month_start("entry_at").alias("cohort_d"))
    month = month_start("period")
    placed = found.join(cohorts, "contract_id", "left").withColumn("cohort_d", F.when(month >= F.col("cohort_d"), F.col("cohort_d")))
    out = placed.withColumn("month_d", F.when(F.col("cohort_d").isNotNull(), month)).join(summed, ["cohort_d", "month_d"], "left")
    return out.select("contract_month_id", "contract_id", "period", "quantity", "typical", month_label("cohort_d").alias("cohort"),
                      month_label("month_d").alias("month"),
                      F.when(F.col("cell_value") != 0, F.col("quantity") / F.col("cell_value")).alias("cell_share"))


def monthly_quantity_totals(contracts: DataFrame, months: DataFrame) -> DataFrame:
    """Month rows, distinct contracts and 64-bit quantity per (period, contract status).

    Rows are first summed per (period, status, contract), which also yields the
    distinct contract count at the second level without a separate distinct pass.
    """
    j = months.select("contract_id", "period", "quantity").join(
        contracts.select("contract_id", "status"), "contract_id", "inner")
    per = j.groupBy("period", "status", "contract_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("quantity").cast("long")).alias("q"))
    return per.groupBy("period", "status").agg(
        F.sum("n").cast("long").alias("month_rows"),
        F.count(F.lit(1)).alias("contracts"),
        F.sum("q").cast("long").alias("quantity"),
    )


def duplicate_contract_months(months: DataFrame) -> DataFrame:
    """(contract, period) pairs recorded more than once, with their quantity spread."""
    g = months.groupBy("contract_id", "period").agg(
        F.count(F.lit(1)).alias("month_rows"),
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
    )
    return g.where(F.col("month_rows") > 1)


def contract_month_gaps(months: DataFrame) -> DataFrame:
    """First and last month of each contract and how many months in between have no row."""
    per = months.select("contract_id", "period").distinct()
    g = per.groupBy("contract_id").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).cast("int").alias("months_present"),
    )
    span = month_age("first_period", "last_period") + 1
    return g.withColumn("missing_months", (span - F.col("months_present")).cast("int"))


def contract_quantity_movements(months: DataFrame) -> DataFrame:
    """Quantity gained and lost from each month to the next, and how many contracts moved.

    Each month row adds its quantity to its own month and, as the previous value,
    to the following month; summing both per (contract, month) gives the change
    without building a dense month grid per contract. Months where no contract
    changed still appear, from the covered range of each contract.
    """
    q = months.groupBy("contract_id", "period").agg(F.sum(F.col("quantity").cast("long")).alias("q"))
    events = q.select(
        "contract_id",
        F.explode(F.array(
            F.struct(F.col("period").alias("m"), F.col("q").alias("cur"), F.lit(0).cast("long").alias("prev")),
            F.struct(F.add_months("period", 1).alias("m"), F.lit(0).cast("long").alias("cur"), F.col("q").alias("prev")),
        )).alias("e"),
    ).select("contract_id", "e.*")
    delta = events.groupBy("contract_id", "m").agg((F.sum("cur") - F.sum("prev")).alias("d"))
    moves = delta.where(F.col("d") != 0).groupBy(F.col("m").alias("period")).agg(
        F.count(F.when(F.col("d") > 0, 1)).alias("contracts_up"),
        F.count(F.when(F.col("d") < 0, 1)).alias("contracts_down"),
        F.coalesce(F.sum(F.when(F.col("d") > 0, F.col("d"))), F.lit(0)).cast("long").alias("gained"),
        F.coalesce(F.sum(F.when(F.col("d") < 0, -F.col("d"))), F.lit(0)).cast("long").alias("lost"),
    )
    ranges = months.groupBy("contract_id").agg(F.min("period").alias("s"), F.max("period").alias("e"))
    covered = ranges.select(
        F.explode(F.sequence(F.trunc("s", "month"), F.add_months(F.trunc("e", "month"), 1), _one_month()))
        .alias("period")).distinct()
    out = covered.join(moves, "period", "left")
    return out.select(
        "period",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
          ("contracts_up", "contracts_down", "gained", "lost")],
    )


def top_contracts_by_quantity(contracts: DataFrame, months: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` contracts with the largest total quantity, ties to the smaller id.

    Each task keeps its own top ``k`` before the final merge, so only ``k`` rows
    per task reach the last stage.
    """
    tot = months.groupBy("contract_id").agg(F.sum(F.col("quantity").cast("long")).alias("total_quantity"))
    j = tot.join(contracts.select("contract_id", "short_name"), "contract_id", "inner")
    top = j.orderBy(F.col("total_quantity").desc(), F.col("contract_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_quantity").desc(), F.col("contract_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "contract_id", "short_name",
                      "total_quantity")


def approx_active_contracts_by_month(contracts: DataFrame, months: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Month rows (exact) and approximate distinct active contracts per period.

    ``approx_count_distinct`` merges HyperLogLog++ sketches across tasks, so the
    distinct ids never travel through a shuffle.
    """
    active = contracts.where(F.col("status") == ACTIVE).select("contract_id")
    j = months.select("contract_id", "period").join(active, "contract_id", "left_semi")
    return j.groupBy("period").agg(
        F.count(F.lit(1)).alias("month_rows"),
        F.approx_count_distinct("contract_id", rsd).cast("double").alias("contracts_estimate"),
    )


# Jobs ----------------------------------------------------------------------


def contract_history_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return contract_history(t.contracts, t.contract_months)


def contract_integrity_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Check the tables under ``root`` and write the violation list to a new folder."""
    t = Tables(spark, root)
    out = contract_integrity_violations(t.contracts, t.contract_months)
    return write_table(out, f"{run_folder(spark, 'contract_integrity_violations')}/violations")


def monthly_quantity_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return monthly_quantity_totals(t.contracts, t.contract_months)


def suspect_quantities_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return suspect_quantities(t.contracts, t.contract_months)


def duplicate_contract_months_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_contract_months(Tables(spark, root).contract_months)


def contract_month_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_month_gaps(Tables(spark, root).contract_months)


def contract_quantity_movements_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_quantity_movements(Tables(spark, root).contract_months)


def top_contracts_by_quantity_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_contracts_by_quantity(t.contracts, t.contract_months)


def approx_active_contracts_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx_active_contracts_by_month(t.contracts, t.contract_months)


# Reference SQL (DuckDB) --------------------------------------------------------

SUSPECT_QUANTITIES_SQL = """
WITH others AS (
    SELECT m.contract_month_id, greatest(median(o.quantity), 1) AS typical
    FROM contract_months m JOIN contract_months o
      ON o.contract_id = m.contract_id AND o.contract_month_id <> m.contract_month_id
    GROUP BY m.contract_month_id),
joined AS (
    SELECT m.contract_month_id, m.quantity, date_trunc('month', c.entry_at) AS cohort, date_trunc('month', m.period) AS month
    FROM contract_months m JOIN contracts c USING (contract_id)
    WHERE c.status = 1 AND date_trunc('month', m.period) >= date_trunc('month', c.entry_at)),
cells AS (SELECT *, sum(quantity) OVER (PARTITION BY cohort, month) AS value FROM joined)
SELECT m.contract_month_id, m.contract_id, m.period, m.quantity, typical, strftime(cohort, '%Y/%m') AS cohort,
       strftime(month, '%Y/%m') AS month, m.quantity / nullif(value, 0) AS cell_share
FROM contract_months m JOIN others USING (contract_month_id) LEFT JOIN cells USING (contract_month_id)
WHERE m.quantity > 100 * typical
"""

MONTHLY_QUANTITY_TOTALS_SQL = """
SELECT m.period, c.status, CAST(count(*) AS BIGINT) AS month_rows,
       CAST(count(DISTINCT m.contract_id) AS BIGINT) AS contracts, CAST(sum(m.quantity) AS BIGINT) AS quantity
FROM contract_months m JOIN contracts c USING (contract_id)
GROUP BY m.period, c.status
"""

DUPLICATE_CONTRACT_MONTHS_SQL = """
SELECT contract_id, period, CAST(count(*) AS BIGINT) AS month_rows, min(quantity) AS min_quantity,
       max(quantity) AS max_quantity, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM contract_months GROUP BY contract_id, period HAVING count(*) > 1
"""

CONTRACT_MONTH_GAPS_SQL = """
SELECT contract_id, min(period) AS first_period, max(period) AS last_period,
       CAST(count(DISTINCT period) AS INTEGER) AS months_present,
       CAST((year(max(period)) - year(min(period))) * 12 + month(max(period)) - month(min(period)) + 1
            - count(DISTINCT period) AS INTEGER) AS missing_months
FROM contract_months GROUP BY contract_id
"""

CONTRACT_QUANTITY_MOVEMENTS_SQL = """
WITH q AS (SELECT contract_id, period, sum(quantity) AS q FROM contract_months GROUP BY contract_id, period),
r AS (SELECT contract_id, min(period) AS s, max(period) AS e FROM contract_months GROUP BY contract_id),
grid AS (SELECT contract_id, CAST(unnest(generate_series(s, e + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS m FROM r),
d AS (SELECT g.contract_id, g.m, coalesce(cur.q, 0) - coalesce(prev.q, 0) AS d
      FROM grid g LEFT JOIN q cur ON cur.contract_id = g.contract_id AND cur.period = g.m
                  LEFT JOIN q prev ON prev.contract_id = g.contract_id AND prev.period = CAST(g.m - INTERVAL 1 MONTH AS DATE))
SELECT m AS period, CAST(count(*) FILTER (WHERE d > 0) AS BIGINT) AS contracts_up,
       CAST(count(*) FILTER (WHERE d < 0) AS BIGINT) AS contracts_down,
       CAST(coalesce(sum(d) FILTER (WHERE d > 0), 0) AS BIGINT) AS gained,
       CAST(coalesce(-sum(d) FILTER (WHERE d < 0), 0) AS BIGINT) AS lost
FROM d GROUP BY m
"""

TOP_CONTRACTS_BY_QUANTITY_SQL = """
WITH t AS (SELECT contract_id, sum(quantity) AS total_quantity FROM contract_months GROUP BY contract_id)
SELECT CAST(row_number() OVER (ORDER BY t.total_quantity DESC, t.contract_id) AS INTEGER) AS rank,
       t.contract_id, c.short_name, CAST(t.total_quantity AS BIGINT) AS total_quantity
FROM t JOIN contracts c USING (contract_id)
ORDER BY rank LIMIT 10
"""

CASCADE_DELETE_CONTRACTS_SQL = """
SELECT * FROM contract_months
WHERE contract_id NOT IN (SELECT contract_id FROM contracts WHERE status = 3)
"""

CONTRACT_INTEGRITY_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'contracts' AS table_name, contract_id AS row_key, 'duplicate_key' AS problem
  FROM contracts WHERE contract_id IS NOT NULL GROUP BY contract_id HAVING count(*) > 1
  UNION ALL
  SELECT 'contracts', contract_id, 'null_required' FROM contracts WHERE contract_id IS NULL OR status IS NULL
  UNION ALL
  SELECT 'contract_months', contract_month_id, 'duplicate_key'
  FROM contract_months WHERE contract_month_id IS NOT NULL GROUP BY contract_month_id HAVING count(*) > 1
  UNION ALL
  SELECT 'contract_months', contract_month_id, 'null_required' FROM contract_months
  WHERE contract_month_id IS NULL OR contract_id IS NULL OR period IS NULL OR quantity IS NULL
  UNION ALL
  SELECT 'contract_months', m.contract_month_id, 'orphan' FROM contract_months m
  WHERE m.contract_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM contracts c WHERE c.contract_id = m.contract_id)
)
"""

CONTRACT_HISTORY_SQL = """
SELECT c.*, coalesce(h.months, []) AS months
FROM contracts c LEFT JOIN (
    SELECT contract_id,
           list({'contract_month_id': contract_month_id, 'period': period, 'quantity': quantity}
                ORDER BY period, contract_month_id) AS months
    FROM contract_months GROUP BY contract_id) h USING (contract_id)
"""
