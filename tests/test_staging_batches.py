"""Loads read only what is new and what earlier ones left, and still miss nothing."""

import datetime as dt
import random

import pytest

from starmart.operators import load
from starmart.plans.mart import Mart
from tests.support import data_dir, spark_rows

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def plain_pending(mart):
    return spark_rows(load.pending(mart.table("staging_sales"), mart.mart("fact_sales")))


def sales(spark, source, first):
    """Sales made up for the test; some can't load, some are marked as processed."""
    rows = []
    for i in range(first, first + 12):
        name, email = source.choice([("Ann", "a@example.com"), (None, "a@example.com"), (None, "later@example.com"), ("Bob", None)])
        day, created = source.choice(["2024-01-05", "2024-01-06", "soon"]), START + dt.timedelta(days=source.randrange(100))
        rows.append((i, name, email, source.choice(["cup", None]), day, 1, source.random() < 0.2, source.choice([created, created, None])))
    return spark.createDataFrame(rows, "id long, customer_name string, customer_email string, product_name string, sale_date string, quantity long, processed boolean, created_at timestamp").selectExpr(
        "*", "CAST(NULL AS string) AS category", "CAST(1 AS decimal(18,2)) AS unit_price", "CAST(1 AS decimal(18,2)) AS total_amount"
    )


def test_copied_facts_count_for_pending_rows(spark, tmp_path):
    mart = Mart(spark, str(tmp_path))
    mart.create()
    mart.load()
    mart.copy_from(data_dir("sf0.001"))
    assert spark_rows(mart.pending()) == plain_pending(mart) != []
