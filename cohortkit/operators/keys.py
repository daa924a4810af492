"""Deterministic 64-bit keys for new rows, assigned without a single-task global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Fewest hash buckets used to spread the numbering; the bucket totals are
#: broadcast, so the bucket count also bounds the size of that broadcast side.
DEFAULT_BUCKETS = 1024


def _bucket_count(df: DataFrame) -> int:
    """At least ``DEFAULT_BUCKETS``, and no fewer buckets than the session has shuffle partitions."""
    try:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        parts = 0
    return max(DEFAULT_BUCKETS, parts)


def dense_offsets(df: DataFrame, keys: Sequence[str], sizes: Sequence[str],
                  buckets: int | None = None) -> DataFrame:
    """Give each row of ``df`` (one per distinct ``keys``) a start offset per size column.

    Rows are spread over ``buckets`` hash buckets of their keys. Within a bucket
    (one task) a running sum in key order gives each row its offset inside the
    bucket; the per-bucket totals (at most ``buckets`` rows) are summed in
    bucket order and broadcast. Offsets are deterministic for the same set of
    keys and never overlap: row r's range is [offset, offset + size).
    Returns ``keys`` plus ``<size>_offset`` for every size column. ``buckets``
    defaults to the larger of 1024 and the session's shuffle partitions.
    """
    buckets = buckets or _bucket_count(df)
    x = df.select(*keys, *sizes).withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    before = Window.partitionBy("_bucket").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    for s in sizes:
        x = x.withColumn(f"_in_{s}", F.coalesce(F.sum(s).over(before), F.lit(0)).cast("long"))
    totals = x.groupBy("_bucket").agg(*[F.sum(s).cast("long").alias(s) for s in sizes])
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_bucket", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).cast("long")
                                        .alias(f"_start_{s}") for s in sizes])
    x = x.join(F.broadcast(starts), "_bucket")
    return x.select(*keys, *[(F.col(f"_start_{s}") + F.col(f"_in_{s}")).alias(f"{s}_offset") for s in sizes])


def next_key(*frames_and_cols: tuple[DataFrame, str]) -> int:
    """One more than the largest key in any of the given (frame, column) pairs, at least 1.

    All columns are reduced in one aggregation, a single global maximum brought
    to the driver as a key offset.
    """
    parts = [df.select(F.col(col).cast("long").alias("_k")) for df, col in frames_and_cols]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    v = union.agg(F.max("_k")).first()[0]
    return (int(v) if v is not None else 0) + 1


def rank_within_groups(df: DataFrame, keys: Sequence[str], order: str, buckets: int = 64,
                       name: str = "_rank") -> DataFrame:
    """Number the rows of each ``keys`` group 1, 2, ... without putting a whole group in one task.

    Rows of a group are spread over ``buckets`` hash buckets of ``order``;
    each (group, bucket) is numbered on its own, and the sizes of the group's
    earlier buckets (at most ``buckets`` rows per group) are added. A group
    holding a large share of all rows is therefore split over many tasks.
    The numbering is deterministic: by bucket, then by ``order``.
    """
    x = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(order)), F.lit(buckets)))
    local = Window.partitionBy(*keys, "_bucket").orderBy(order)
    x = x.withColumn("_local", F.row_number().over(local))
    sizes = x.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    out = x.join(starts, [*keys, "_bucket"], "inner")
    return out.withColumn(name, F.col("_start") + F.col("_local")).drop("_bucket", "_local", "_start")
