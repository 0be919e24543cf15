"""Scores from 1 to 5 that compare each customer with all others.

A score only depends on where a value lies between four limits. They are found
from the distinct values and how many customers have each, so no task orders
all customers, and scoring them takes no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import sum_before
from starmart.operators.reports import MONEY
from starmart.session import stored

HIGHEST = 5
#: Each score and the column it compares.
MEASURES = {"recency": "last_date_key", "frequency": "orders", "monetary": "total_spent"}


def score_limits(customers: DataFrame) -> dict[str, dict[int, object]]:
    """For each measure, the lowest value that earns each score that is given."""
    measures = [F.struct(F.lit(name).alias("measure"), F.col(column).cast(MONEY).alias("value")) for name, column in MEASURES.items()]
    values = customers.select(F.inline(F.array(*measures))).groupBy("measure", "value").agg(F.count("*").alias("n"))
    lower = sum_before(values, "measure", ["value"], F.col("n"))
    score = F.floor(F.lit(HIGHEST) * F.col("before") / F.lit(max(customers.count(), 1))).cast("int") + 1
    limits: dict[str, dict[int, object]] = {name: {} for name in MEASURES}
    for measure, given, value in lower.groupBy("measure", score.alias("score")).agg(F.min("value")).collect():
        limits[measure][given] = value
    return limits


def scored(value: Column, limits: dict[int, object]) -> Column:
    """The highest score whose limit ``value`` reaches."""
    reached = [F.when(value >= F.lit(limits[score]), score) for score in sorted(limits, reverse=True)]
    return F.coalesce(*reached, F.lit(1))


def customer_scores(facts: DataFrame) -> DataFrame:
    """Each customer's last sale, orders and spend, with a score for each: 1 + ⌊5 · share of customers with less⌋.

    Equal values have equal scores. Amounts that are NULL count as nothing.
    """
    spent = F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY)
    totals = [F.max("date_key").alias("last_date_key"), F.count("*").alias("orders"), spent.alias("total_spent")]
    customers = stored(facts.groupBy("customer_id").agg(*totals), "customers")
    limits = score_limits(customers)
    return customers.select("*", *[scored(F.col(column), limits[name]).alias(name) for name, column in MEASURES.items()])
