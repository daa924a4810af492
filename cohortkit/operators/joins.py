"""Join operators: entry-month joins, filled measures and nesting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.months import month_start


def join_since_entry(contracts: DataFrame, months: DataFrame) -> DataFrame:
    """Each contract with its month rows from its entry month on.

    An inner equi-join on ``contract_id`` with an extra condition on months: the
    entry month itself is kept, and a NULL entry date drops the contract.
    """
    c = contracts.alias("c")
    m = months.alias("m")
    cond = (F.col("c.contract_id") == F.col("m.contract_id")) & (
        F.col("m.period") >= month_start(F.col("c.entry_at"))
    )
    return c.join(m, cond, "inner")


def fill_and_total(df: DataFrame, measures: Sequence[str], total: str = "total") -> DataFrame:
    """Replace NULL measures by 0 and add their row sum."""
    out = df
    for m in measures:
        out = out.withColumn(m, F.coalesce(F.col(m), F.lit(0)).cast("long"))
    tot = F.lit(0).cast("long")
    for m in measures:
        tot = tot + F.col(m)
    return out.withColumn(total, tot)


def nest_history(contracts: DataFrame, months: DataFrame) -> DataFrame:
    """Each contract with its month rows nested as a sorted list of structs.

    Months are grouped per contract first and then joined, so a contract with no
    months gets an empty list rather than a list holding one all-NULL struct.
    """
    nested = months.groupBy("contract_id").agg(
        F.sort_array(F.collect_list(F.struct("period", "contract_month_id", "quantity"))).alias("_m")
    )
    items = F.transform(
        F.col("_m"),
        lambda x: F.struct(
            x["contract_month_id"].alias("contract_month_id"),
            x["period"].alias("period"),
            x["quantity"].alias("quantity"),
        ),
    )
    empty = F.array().cast("array<struct<contract_month_id:bigint,period:date,quantity:int>>")
    return contracts.join(nested, "contract_id", "left").select(
        *[F.col(c) for c in contracts.columns], F.coalesce(items, empty).alias("months")
    )
