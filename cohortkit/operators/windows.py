"""Window operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(df: DataFrame, value: Column | str, partition: Sequence[str], order: Sequence[str],
                 name: str) -> DataFrame:
    """Add ``name`` = the last non-NULL ``value`` in this or an earlier row of the partition."""
    v = F.col(value) if isinstance(value, str) else value
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.last(v, ignorenulls=True).over(w))
