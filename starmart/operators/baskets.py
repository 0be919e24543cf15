"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of one customer that meet all of the customer's others in one place.
BLOCK_PRODUCTS = 500


def bought_pairs(bought: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """For every two products of one customer, a row ``product_a``, ``product_b`` with the lower id first.

    ``bought`` has distinct ``customer_id`` and ``product_id``. A customer's products
    are dealt into blocks of about ``block``. Each block meets all of them under a
    key of its own, so a customer with very many products is spread over many tasks.
    """
    blocks = bought.groupBy("customer_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = bought.join(blocks, "customer_id")
    left = dealt.select("customer_id", F.pmod(F.xxhash64("product_id"), "blocks").cast("int").alias("block"), F.col("product_id").alias("product_a"))
    right = dealt.select("customer_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("product_id").alias("product_b"))
    return left.join(right, ["customer_id", "block"]).where("product_a < product_b").select("product_a", "product_b")


def bought_together(facts: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every pair of products that at least one customer bought both of.

    Returns ``product_a``, ``product_b``, ``customers_both``, ``customers_a``,
    ``customers_b`` and ``lift``: how many times as many customers bought both
    as would if the two had nothing to do with each other. Facts without a
    customer or product are ignored; buying a product again changes nothing.
    """
    bought = facts.where("customer_id is not null and product_id is not null").select("customer_id", "product_id").distinct()
    each = bought.groupBy("product_id").agg(F.count("*").alias("customers"))
    everyone = bought.agg(F.count_distinct("customer_id")).first()[0]
    both = bought_pairs(bought, block).groupBy("product_a", "product_b").agg(F.count("*").alias("customers_both"))
    both = both.join(each.toDF("product_a", "customers_a"), "product_a").join(each.toDF("product_b", "customers_b"), "product_b")
    lift = F.col("customers_both") * F.lit(float(everyone)) / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return both.select("product_a", "product_b", "customers_both", "customers_a", "customers_b", lift.alias("lift"))
