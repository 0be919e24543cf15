"""Exact quantiles of large groups without holding a group in one task.

Quantiles interpolate linearly between order statistics (R's type 7): with
the m values of a group sorted, h = (m - 1)·p + 1, and the quantile is
x[floor(h)] + (h - floor(h))·(x[floor(h) + 1] - x[floor(h)]).

Spark's exact ``percentile`` keeps every distinct value of a group in one
task. Here the two order statistics each quantile needs are found by
narrowing. Every (group, probability) pair starts with the whole value range.
While a range holds more than ``max_range_values`` distinct values, a grid of
``percentile_approx`` values over the rows in the range brackets the wanted
ranks, and a counting pass checks the new range: a side beyond which a wanted
rank lies stays where it was. The distinct values in the final ranges, with
their counts, are then ranked by a window per range.

The ranges are a table like any other, so any number of groups will do; the
driver only learns whether some range is still too wide. When every group
holds few distinct values, Spark's exact ``percentile`` is used directly, its
memory then being bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import stored

# Distinct values (as estimated) a range may hold before it is ranked.
MAX_RANGE_VALUES = 100_000
# percentile_approx accuracy used to bracket the wanted ranks.
BRACKET_ACCURACY = 10_000
# Probabilities at which a range is sampled when it is narrowed.
GRID_STEPS = 1000

# A range: its probability's number, the wanted ranks and the share of the second, its ends (NULL: open),
# the rows below it and in it, and its distinct values.
_RANGE = ("_i", "_lo_rank", "_hi_rank", "_frac", "_low", "_high", "_below", "_inside", "_distinct")


def _whole_ranges(sizes: DataFrame, keys: list[str], probs: Sequence[float]) -> DataFrame:
    """The open range of each group and probability; ``sizes`` has ``_m`` values and ``_d`` distinct ones per group."""
    wanted = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(float(p)).alias("_p")) for i, p in enumerate(probs)])
    h = (F.col("_m") - 1) * F.col("_p") + 1
    rank = F.floor(h)
    open_end = F.lit(None).cast("double")
    return sizes.select("*", F.inline(wanted)).select(
        *keys,
        "_i",
        rank.alias("_lo_rank"),
        F.least(rank + 1, F.col("_m")).alias("_hi_rank"),
        (h - rank).alias("_frac"),
        open_end.alias("_low"),
        open_end.alias("_high"),
        F.lit(0).cast("bigint").alias("_below"),
        F.col("_m").alias("_inside"),
        F.col("_d").alias("_distinct"),
    )


def _rows_in(present: DataFrame, keys: list[str], ranges: DataFrame) -> DataFrame:
    """Rows of ``present`` with each range of their group that they lie in."""
    renamed = ranges.select(*[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)], *[c for c in ranges.columns if c not in keys])
    match = F.lit(True)
    for i, k in enumerate(keys):
        match = match & present[k].eqNullSafe(renamed[f"_k_{i}"])
    above = F.col("_low").isNull() | (F.col("_v") >= F.col("_low"))
    below = F.col("_high").isNull() | (F.col("_v") <= F.col("_high"))
    return present.join(renamed, match & above & below).drop(*[f"_k_{i}" for i in range(len(keys))])


def _narrowed(present: DataFrame, keys: list[str], ranges: DataFrame, max_range_values: int) -> DataFrame:
    """The ranges with their ends moved towards the wanted ranks, counted anew.

    ``_wide`` says whether to go on. A range that no longer shrinks lies within
    a few steps of the grid, so it holds about a thousand distinct values at most.
    """
    grid = [k / GRID_STEPS for k in range(GRID_STEPS + 1)]
    margin = 3.0 / BRACKET_ACCURACY
    sampled = _rows_in(present, keys, ranges).groupBy(*keys, *_RANGE).agg(F.percentile_approx("_v", grid, BRACKET_ACCURACY).alias("_grid"))
    from_share = F.greatest((F.col("_lo_rank") - F.col("_below") - 1) / F.col("_inside") - margin, F.lit(0.0))
    upto_share = F.least((F.col("_hi_rank") - F.col("_below")) / F.col("_inside") + margin, F.lit(1.0))
    start, end = F.get("_grid", F.floor(from_share * GRID_STEPS).cast("int")), F.get("_grid", F.ceil(upto_share * GRID_STEPS).cast("int"))
    brackets = stored(sampled.withColumn("_from", start).withColumn("_upto", end).drop("_grid"), "brackets")

    before, after = F.col("_v") < F.col("_from"), F.col("_v") > F.col("_upto")
    parts = {"before": before, "after": after, "within": ~before & ~after}
    counts = [F.count_if(part).alias(f"_n_{name}") for name, part in parts.items()]
    counts += [F.approx_count_distinct(F.when(part, F.col("_v"))).alias(f"_d_{name}") for name, part in parts.items()]
    counted = _rows_in(present, keys, brackets).groupBy(*keys, *_RANGE, "_from", "_upto").agg(*counts)
    # A side that a wanted rank lies beyond is not moved.
    keep_low = F.col("_below") + F.col("_n_before") >= F.col("_lo_rank")
    keep_high = F.col("_below") + F.col("_n_before") + F.col("_n_within") < F.col("_hi_rank")

    def joined(kind: str) -> Column:
        return F.col(f"_{kind}_within") + F.when(keep_low, F.col(f"_{kind}_before")).otherwise(0) + F.when(keep_high, F.col(f"_{kind}_after")).otherwise(0)

    wide = (joined("d") > max_range_values) & (joined("d") < F.col("_distinct"))
    return counted.select(
        *keys,
        *_RANGE[:4],
        F.when(keep_low, F.col("_low")).otherwise(F.col("_from")).alias("_low"),
        F.when(keep_high, F.col("_high")).otherwise(F.col("_upto")).alias("_high"),
        (F.col("_below") + F.when(keep_low, 0).otherwise(F.col("_n_before"))).alias("_below"),
        joined("n").alias("_inside"),
        joined("d").alias("_distinct"),
        wide.alias("_wide"),
    )


def _covers(rank: str) -> Column:
    return (F.col("_from") <= F.col(rank)) & (F.col("_upto") >= F.col(rank))


def _rank_inside(present: DataFrame, keys: list[str], probs: Sequence[float], ranges: DataFrame) -> DataFrame:
    """The two order statistics of each range, from its distinct values and their counts."""
    per_value = _rows_in(present, keys, ranges).groupBy(*keys, "_i", "_v", "_below", "_lo_rank", "_hi_rank", "_frac").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*keys, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_value.withColumn("_upto", F.col("_below") + F.sum("_n").over(upto)).withColumn(
        "_from", F.col("_upto") - F.col("_n") + 1
    )
    picked = ranked.groupBy(*keys, "_i").agg(
        F.max(F.when(_covers("_lo_rank"), F.col("_v"))).alias("_x"),
        F.max(F.when(_covers("_hi_rank"), F.col("_v"))).alias("_y"),
        F.first("_frac").alias("_frac"),
    )
    # (1 - f)·x + f·y equals x + f·(y - x) for finite values and, like Spark's
    # percentile, keeps an infinite end point instead of turning it into NaN.
    q = F.when((F.col("_x") == F.col("_y")) | (F.col("_frac") == 0), F.col("_x")).otherwise(
        (F.lit(1.0) - F.col("_frac")) * F.col("_x") + F.col("_frac") * F.col("_y")
    )
    return picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_i") == i, q)).alias(f"q{i}") for i in range(len(probs))]
    )


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float],
    value: str = "value",
    max_range_values: int = MAX_RANGE_VALUES,
) -> DataFrame:
    """Per group of ``keys`` (at least one): columns q0, q1, ... with exact quantiles.

    ``value`` must be a double column; NULLs are ignored. Groups with no
    non-NULL value are absent from the result.
    """
    keys = list(keys)
    present = values.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    sizes = present.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_m"), F.approx_count_distinct("_v").alias("_d")
    )
    if (sizes.agg(F.max("_d")).first()[0] or 0) <= max_range_values:
        # Every group is small: Spark's exact percentile holds at most
        # max_range_values distinct values per group, so use it directly.
        exact = F.percentile(F.col("_v"), F.array(*[F.lit(p) for p in probs]))
        return present.groupBy(*keys).agg(exact.alias("_q")).select(
            *keys, *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))]
        )
    ranges = stored(_whole_ranges(sizes, keys, probs).withColumn("_wide", F.col("_distinct") > max_range_values), "ranges")
    while not (wide := ranges.where("_wide")).isEmpty():
        narrowed = _narrowed(present, keys, wide.drop("_wide"), max_range_values)
        ranges = stored(ranges.where("not _wide").unionByName(narrowed), "ranges")
    return _rank_inside(present, keys, probs, ranges)
