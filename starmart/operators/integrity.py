"""Checks of facts against the keys they declare and the staged sales they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.calendar import in_calendar
from starmart.operators.load import PROFIT_MARGIN

CHECKS = ("customer_id", "product_id", "date_key", "staging_id", "loaded_twice", "total_amount", "profit")


def violations(facts: DataFrame, customers: DataFrame, products: DataFrame, staging: DataFrame) -> DataFrame:
    """One row per check: ``check_name``, ``facts`` (all of them) and ``violations`` (those that break it).

    The facts are read once. They meet their staged rows and each other by
    staging id; what they break is then counted per customer and product, and
    only these counts are joined with the dimensions, so no customer or
    product is a hot key. Two NULLs don't differ, NULL and a value do.
    """
    staged = staging.select(F.col("id").alias("staging_id"), F.struct("total_amount").alias("_staged"))
    amount = F.col("total_amount")
    broken = {
        "date_key": ~F.coalesce(in_calendar(F.col("date_key")), F.lit(False)),
        "staging_id": F.col("_staged").isNull(),
        "loaded_twice": F.count("*").over(Window.partitionBy("staging_id")) > 1,
        "total_amount": F.col("_staged").isNotNull() & ~amount.eqNullSafe(F.col("_staged.total_amount")),
        "profit": ~F.col("profit").eqNullSafe((amount * F.lit(PROFIT_MARGIN).cast("decimal(1,1)")).cast("decimal(18,3)")),
    }
    rows = facts.select("customer_id", "product_id", "date_key", "staging_id", "total_amount", "profit").join(staged, "staging_id", "left")
    rows = rows.select("customer_id", "product_id", *[c.alias(f"_{name}") for name, c in broken.items()])
    counts = rows.groupBy("customer_id", "product_id").agg(F.count("*").alias("_facts"), *[F.count_if(f"_{name}").alias(f"_{name}") for name in broken])
    for key, members in (("customer_id", customers), ("product_id", products)):
        known = members.select(key).distinct().withColumn(f"_known_{key}", F.lit(True))
        counts = counts.join(known, key, "left").withColumn(f"_{key}", F.when(F.col(f"_known_{key}").isNull(), F.col("_facts")).otherwise(0))
    total = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_facts", *(f"_{name}" for name in CHECKS))])
    checks = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col("_facts").alias("facts"), F.col(f"_{name}").alias("violations")) for name in CHECKS])
    return total.select(F.inline(checks))
