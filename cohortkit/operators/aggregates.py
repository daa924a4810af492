"""Earliest values, age discovery and the dynamic age pivot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_ages(cells: DataFrame, col: str = "age") -> DataFrame:
    """The distinct ages present in the cells."""
    return cells.select(col).distinct()


def list_ages(cells: DataFrame, col: str = "age") -> DataFrame:
    """One row, one column ``ages``: '[0],[1],[2],[10]' in numeric order, NULL if no cells.

    Ages are deduplicated before the one-row aggregate, so that aggregate sees at
    most one row per distinct age.
    """
    ages = distinct_ages(cells, col)
    return ages.agg(
        F.expr(f"listagg(concat('[', CAST({col} AS STRING), ']'), ',') WITHIN GROUP (ORDER BY {col})")
        .alias("ages")
    )


def observed_ages(cells: DataFrame, col: str = "age") -> list[int]:
    """Sorted distinct ages, brought to the driver to name the pivot columns.

    There is at most one age per calendar month between the first and last
    month of data, so this list stays small whatever the table size.
    """
    return sorted(r[0] for r in distinct_ages(cells, col).collect() if r[0] is not None)


def pivot_by_age(cells: DataFrame, keys: Sequence[str], ages: Sequence[int] | None = None,
                 age_col: str = "age", value_col: str = "value") -> DataFrame:
    """Sum ``value_col`` into one column per age, named by the age ('0', '1', ...).

    ``ages`` fixes the columns; without it the observed ages are collected first.
    A missing (keys, age) cell is NULL. Columns come in numeric age order.
    """
    if ages is None:
        ages = observed_ages(cells, age_col)
    ages = sorted(ages)
    if not ages:
        return cells.select(*keys).where(F.lit(False))
    return cells.groupBy(*keys).pivot(age_col, list(ages)).agg(F.sum(value_col))


def earliest(df: DataFrame, col: str, name: str = "start") -> DataFrame:
    """One-row frame holding the smallest value of ``col`` (NULL when empty)."""
    return df.agg(F.min(col).alias(name))
