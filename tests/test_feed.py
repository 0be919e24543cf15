"""Staging feed lines: number rules, quarantine, ids and never staging a line twice."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import parse_sale_date
from starmart.plans.mart import Mart

T0 = dt.datetime(2024, 10, 1, 8, 0, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2024, 10, 2, 8, 0, tzinfo=dt.timezone.utc)


def line(file_name, line_no, at, qty="1", price="10.00", amount="10.00", email="a@example.com"):
    return (file_name, line_no, at, "Ana", email, "Pen", "Office", "2024-10-01", qty, price, amount)


@pytest.mark.parametrize(
    "text,want",
    [
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2024-02-29 23:59:59", dt.date(2024, 2, 29)),
        ("2/9/2024", dt.date(2024, 2, 9)),
        ("02/09/2024", dt.date(2024, 2, 9)),
        ("20240209", dt.date(2024, 2, 9)),
        ("2025-03-01", dt.date(2025, 3, 1)),
        ("2024-02-30", None), ("2024-13-45", None), ("0000-00-00", None), ("31/12/2024", None),
        ("", None), ("  ", None), ("yesterday", None), (None, None), ("2024-1-5", None),
        (" 2024-01-05", None), ("2024-01-05 25:00:00", None),
    ],
)
def test_sale_date_rule(spark, text, want):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_sale_date(F.col("v"))).first()[0] == want
