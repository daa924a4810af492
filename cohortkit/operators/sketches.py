"""Approximate frequent items, confirmed by an exact recount of the few candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, min_share: float, slack: float = 0.1) -> DataFrame:
    """Values of ``col`` holding at least ``min_share`` of all rows, with their row counts.

    First pass: Spark's frequent-items sketch (``DataFrame.stat.freqItems``, the
    Karp-Schenker-Papadimitriou counter algorithm), merged across tasks, keeps
    every value above the support threshold, possibly with false positives,
    and returns at most 1/support candidates. Second pass: one scan counts
    every candidate exactly and all other rows together; the bounded
    candidate list is broadcast, so no row of the table is shuffled. Values
    whose exact share is below ``min_share * (1 - slack)`` are dropped.
    """
    support = min_share * (1 - slack)
    sketch = df.select(col).stat.freqItems([col], support)
    candidates = sketch.select(F.explode(F.col(f"{col}_freqItems")).alias(col)).distinct() \
        .withColumn("_candidate", F.lit(True))
    tagged = df.select(col).join(F.broadcast(candidates), col, "left")
    counts = tagged.groupBy(F.when(F.col("_candidate"), F.col(col)).alias(col)).agg(F.count(F.lit(1)).alias("n"))
    # At most 1/support + 1 groups, so the total over them fits one task.
    counts = counts.withColumn("_total", F.sum("n").over(Window.partitionBy()))
    kept = counts.where(F.col(col).isNotNull() & (F.col("n") >= F.lit(support) * F.col("_total")))
    return kept.select(col, F.col("n").cast("double").alias("rows_estimate"))
