"""The cohort spine: every (cohort month, calendar month) pair with its age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.months import month_label, month_sequence, month_start


def _one_month():
    return F.expr("INTERVAL 1 MONTH")


def spine_dates(bounds: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """Dense monthly triangle between the bounds of each row of ``bounds``.

    Returns ``cohort_d``, ``month_d`` (first-of-month dates) and ``age`` with
    start <= cohort <= month <= end; n months give n(n+1)/2 rows. Rows whose
    start is NULL or after the end give nothing. Other columns of ``bounds`` are
    carried along, so a per-accountant spine is the same call.
    """
    carry = [c for c in bounds.columns if c not in (start, end)]
    b = bounds.where(
        F.col(start).isNotNull() & F.col(end).isNotNull() & (month_start(start) <= month_start(end))
    )
    cohorts = b.select(*carry, F.explode(month_sequence(start, end)).alias("cohort_d"),
                       month_start(end).alias("_end"))
    return cohorts.select(
        *carry,
        "cohort_d",
        F.posexplode(F.sequence(F.col("cohort_d"), F.col("_end"), _one_month())).alias("age", "month_d"),
    ).select(*carry, "cohort_d", "month_d", F.col("age").cast("int").alias("age"))


def months_from(bounds: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """One row per month from each row's start month to its end month (the spine's rows for one cohort).

    Returns the other columns of ``bounds`` plus ``month_d`` and ``age``.
    """
    carry = [c for c in bounds.columns if c not in (start, end)]
    b = bounds.where(
        F.col(start).isNotNull() & F.col(end).isNotNull() & (month_start(start) <= month_start(end))
    )
    return b.select(
        *carry, F.posexplode(month_sequence(start, end)).alias("age", "month_d")
    ).withColumn("age", F.col("age").cast("int"))


def label_spine(spine: DataFrame) -> DataFrame:
    """The spine with 'yyyy/MM' labels instead of dates."""
    return spine.select(
        month_label("cohort_d").alias("cohort"), month_label("month_d").alias("month"), "age"
    )
