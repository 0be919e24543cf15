"""Dense row numbers in a global order, computed in parallel.

A global ``row_number()`` over an unpartitioned window runs in one task. Here
the rows are cut into buckets that are consecutive in the wanted order and
hold a bounded number of rows each; rows are numbered inside their bucket
(one window per bucket, spread over the cluster) and shifted by the number
of rows in all earlier buckets. Only the per-bucket counts, one row per
bucket, are combined in a single ordered pass. The numbers equal those of a
global ``row_number()`` and do not depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import stored

# Rows per bucket when buckets are cut from a unique integer key.
DEFAULT_BUCKET_WIDTH = 1 << 16


def integer_buckets(key: str, width: int = DEFAULT_BUCKET_WIDTH) -> dict[str, Column]:
    """Buckets of ``width`` consecutive values of a unique integer key."""
    return {"_bucket": F.floor(F.col(key) / F.lit(width))}


def fitted_width(df: DataFrame, key: str, rows_per_bucket: int = DEFAULT_BUCKET_WIDTH) -> int:
    """A bucket width giving about ``rows_per_bucket`` rows per bucket on average.

    For dense keys this is ``rows_per_bucket`` itself; for sparse keys it
    widens the buckets, so that the number of buckets (the rows of the one
    ordered pass over bucket counts) stays near rows / ``rows_per_bucket``.
    One small aggregate (min, max, count) is read on the driver.
    """
    low, high, rows = df.agg(F.min(key), F.max(key), F.count(key)).first()
    if not rows:
        return rows_per_bucket
    buckets = max(1, -(-rows // rows_per_bucket))
    return max(rows_per_bucket, -(-(int(high) - int(low) + 1) // buckets))


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    buckets: dict[str, Column],
    name: str,
    start: int = 1,
) -> DataFrame:
    """Add column ``name`` = start, start + 1, ... in ``order_by`` order.

    ``buckets`` maps new column names to expressions whose values, sorted in
    ascending order, visit the rows in ``order_by`` order; in other words they
    coarsen the ordering. They should bound the rows per bucket (for example
    ``integer_buckets`` over a unique key) so that no window grows with the data.
    """
    bucket_names = list(buckets)
    tagged = df.select("*", *[expr.alias(n) for n, expr in buckets.items()])
    counts = tagged.groupBy(*bucket_names).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(*bucket_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *bucket_names, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy(*bucket_names).orderBy(*order_by)
    # The window needs the rows dealt by bucket anyway, so neither side is broadcast.
    numbered = tagged.join(offsets.hint("merge"), bucket_names, "inner").withColumn(
        name,
        (F.col("_offset") + F.row_number().over(inside) - F.lit(1) + F.lit(start)).cast("bigint"),
    )
    return numbered.drop(*bucket_names, "_offset")


def sum_before(df: DataFrame, group: str, order_by: Sequence[str], amount: Column) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the earlier rows of the same group.

    ``order_by`` must be unique within a group, and ``group`` never NULL. Rows
    are spread by ranges of group and order, so a group may be of any size. Only
    groups cut by the end of a range, at most two per range, need the sums of
    their earlier ranges, which are broadcast.
    """
    ranged = df.withColumn("_amount", amount).repartitionByRange(group, *order_by)
    ranged = stored(ranged.withColumn("_range", F.spark_partition_id()), "ranges")
    ends = ranged.groupBy("_range").agg(F.array(F.min(group), F.max(group)).alias("_ends"))
    cut = ranged.join(F.broadcast(ends.select(F.explode("_ends").alias(group)).distinct()), group, "left_semi")
    sums = cut.groupBy(group, "_range").agg(F.sum("_amount").alias("_sum"))
    so_far = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(group, "_range", F.sum("_sum").over(so_far.partitionBy(group).orderBy("_range")).alias("_offset"))
    inside = F.sum("_amount").over(so_far.partitionBy(group, "_range").orderBy(*order_by))
    placed = ranged.withColumn("_inside", inside).join(F.broadcast(offsets), [group, "_range"], "left")
    before = F.coalesce("_inside", F.lit(0)) + F.coalesce("_offset", F.lit(0))
    return placed.select(*df.columns, before.alias("before"))
