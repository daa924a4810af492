"""Row filters: status codes, soft deletes and cohort pins."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.months import ntz_literal


def filter_status(df: DataFrame, col: str, code: int) -> DataFrame:
    """Rows whose status column equals ``code`` (NULL never matches)."""
    return df.where(F.col(col) == F.lit(code))


def filter_live(df: DataFrame, null_cols: Iterable[str] = (), required_cols: Iterable[str] = ()) -> DataFrame:
    """Rows not soft-deleted: every ``null_cols`` is NULL and every ``required_cols`` is set."""
    cond = F.lit(True)
    for c in null_cols:
        cond = cond & F.col(c).isNull()
    for c in required_cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def cohort_bounds(cohort: str) -> tuple[dt.datetime, dt.datetime]:
    """Half-open timestamp range of the month written 'yyyy/MM'."""
    year, month = (int(x) for x in cohort.split("/"))
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def filter_cohort(df: DataFrame, col: str, cohort: str | None, ids: Iterable[str] | None = None,
                  id_col: str = "accountant_id") -> DataFrame:
    """Rows whose timestamp ``col`` falls in month ``cohort`` ('yyyy/MM'), optionally of some ids.

    The month is turned into a timestamp range on the raw column, so the filter
    reaches the Parquet scan as a pushed-down range predicate.
    """
    if cohort is not None:
        start, end = cohort_bounds(cohort)
        c = F.col(col)
        df = df.where((c >= ntz_literal(start)) & (c < ntz_literal(end)))
    if ids is not None:
        df = df.where(F.col(id_col).isin(list(ids)))
    return df
