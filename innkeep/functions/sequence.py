"""Distributed dense numbering in the order of a unique integer column.

``row_number()`` over a window without a partition moves every row into one task. Here rows
are cut into buckets of consecutive order values; because the values are unique, a bucket
holds at most ``bucket_width`` rows. Rows are numbered inside their bucket by a partitioned
window, and each bucket's offset is the running total of the bucket counts before it, taken
over the small per-bucket count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 1 << 20


def number_rows(df: DataFrame, order: str, out: str = "n", bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Adds ``out`` = 1-based position of each row in ascending ``order`` (a unique, non-NULL
    integer column)."""
    # Integral division keeps buckets exact for any 64-bit value and is monotone in ``order``.
    bucketed = df.withColumn("_bucket", F.expr(f"`{order}` div {int(bucket_width)}"))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(order))
    return (
        bucketed.withColumn("_local", local)
        .join(offsets, "_bucket")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_bucket", "_local", "_offset")
    )


def next_in_key(df: DataFrame, key: str, order: str, out: str, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Adds ``out`` = the ``order`` value of the next row of the same ``key`` in ascending
    ``order`` (NULL sorts first; NULL for the last row).

    A window over ``key`` alone would put every row of a key into one task. Rows are ordered
    within (key, bucket of ``order``) instead, and the last row of a bucket takes the first
    value of the key's next non-empty bucket from a per-key table with one row per bucket."""
    bucket = F.coalesce(F.expr(f"`{order}` div {int(bucket_width)}"), F.lit(-(2**62)).cast("long"))
    rows = df.withColumn("_order_bucket", bucket)
    inside = Window.partitionBy(key, "_order_bucket").orderBy(F.col(order).asc_nulls_first())
    local = rows.withColumn("_local_next", F.lead(order).over(inside))
    firsts = rows.groupBy(key, "_order_bucket").agg(F.min(order).alias("_bucket_first"))
    following = Window.partitionBy(key).orderBy("_order_bucket")
    carry = firsts.select(key, "_order_bucket", F.lead("_bucket_first").over(following).alias("_next_bucket_first"))
    return (
        local.join(carry, [key, "_order_bucket"])
        .withColumn(out, F.coalesce("_local_next", "_next_bucket_first"))
        .drop("_order_bucket", "_local_next", "_next_bucket_first")
    )
