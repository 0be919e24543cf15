"""Correlations of many columns, regression on several, and products bought together."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from starmart.operators import baskets, stats
from starmart.plans import profile
from tests.support import data_dir


def test_300_columns_correlate_as_in_numpy(spark):
    made = np.random.default_rng(1)
    base = made.normal(size=(400, 5))
    data = base @ made.normal(size=(5, 300)) + made.normal(size=(400, 300)) * 1e-3 + 1e6
    names = [f"c{i}.x" for i in range(300)]
    df = spark.createDataFrame([tuple(map(float, r)) for r in data], ", ".join(f"`{n}` double" for n in names))
    got = {(r.col_x, r.col_y): r.corr for r in stats.correlation_matrix(df).collect()}
    expected = np.corrcoef(data, rowvar=False)
    assert len(got) == 300 * 300
    assert max(abs(got[names[i], names[j]] - expected[i, j]) for i in range(300) for j in range(300)) < 1e-6


def test_constant_columns_come_before_infinite_ones(spark):
    df = spark.createDataFrame([(1.0, math.inf, 1.0, 1e-9), (1.0, 2.0, 5.0, 3e-9), (1.0, 3.0, 2.0, 2e-9)], "fixed double, endless double, a double, small double")
    got = {(r.col_x, r.col_y): r.corr for r in stats.correlation_matrix(df).collect()}
    assert got["fixed", "endless"] is None and got["fixed", "a"] is None
    assert math.isnan(got["endless", "a"]) and got["endless", "endless"] == 1
    assert got["a", "small"] == pytest.approx(np.corrcoef([1, 5, 2], [1, 3, 2])[0, 1])


def fitted(df, terms=("a", "b")):
    return {r.term: (r.coefficient, r.std_error, r.n, r.r_squared) for r in stats.least_squares(df, "y", terms).collect()}


def test_regression_equals_numpy(spark):
    made = np.random.default_rng(2)
    x = np.column_stack([np.ones(200), made.normal(1e5, 3, 200), made.integers(0, 2, 200)])
    y = x @ [3, -2, 40] + made.normal(size=200)
    rows = [(float(a), bool(b), float(v)) for (_, a, b), v in zip(x, y)]
    rows += [(None, True, 1.0), (math.nan, True, 1.0), (1.0, None, 1.0), (1.0, True, math.inf)]
    got = fitted(spark.createDataFrame(rows, "a double, b boolean, y double"))
    inverse = np.linalg.inv(x.T @ x)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    rest = ((y - x @ beta) ** 2).sum()
    for i, term in enumerate(["intercept", "a", "b"]):
        coefficient, error, n, r_squared = got[term]
        assert coefficient == pytest.approx(beta[i], rel=1e-5) and n == 200
        assert error == pytest.approx(math.sqrt(rest / 197 * inverse[i, i]), rel=1e-4)
        assert r_squared == pytest.approx(1 - rest / ((y - y.mean()) ** 2).sum())


@pytest.mark.parametrize(
    "rows",
    [
        [(float(i), 3.0 * i + 1, float(i % 4)) for i in range(50)],
        [(float(i), 7.1, float(i % 4)) for i in range(50)],
        [(1.0, 2.0, 3.0), (2.0, 5.0, 1.0)],
        [],
    ],
    ids=["dependent", "constant", "too few rows", "no rows"],
)
def test_rows_that_determine_no_fit_give_null(spark, rows):
    got = fitted(spark.createDataFrame(rows, "a double, b double, y double"))
    assert set(got.values()) == {(None, None, len(rows), None)}


def test_exact_and_constant_fits(spark):
    exact = fitted(spark.createDataFrame([(0.0, 0.0, 1.0), (1.0, 0.0, 3.0), (0.0, 1.0, 5.0)], "a double, b double, y double"))
    assert [round(exact[t][0], 9) for t in ("intercept", "a", "b")] == [1, 2, 4] and exact["a"][1] is None
    flat = fitted(spark.createDataFrame([(float(i), float(i * i), 0.3) for i in range(9)], "a double, b double, y double"))
    assert flat["intercept"][0] == pytest.approx(0.3) and flat["a"][3] is None


def test_revenue_drivers_of_the_store_figures(spark):
    got = profile.revenue_drivers(spark, data_dir("sf0.001")).collect()
    assert [r.term for r in got] == ["intercept", "footfall", "orders", "staff_hours", "promo"]
    assert all(r.std_error > 0 and 0 < r.r_squared < 1 for r in got)


@pytest.mark.parametrize("block", [3, 500])
def test_pairs_of_products_equal_brute_force(spark, block):
    source = random.Random(3)
    rows = [(source.randrange(8), source.randrange(12)) for _ in range(60)] + [(99, p) for p in range(40)] + [(None, 1), (1, None)]
    bought = defaultdict(set)
    for customer, product in rows[:-2]:
        bought[customer].add(product)
    held = {p: {c for c, ps in bought.items() if p in ps} for p in range(40)}
    expected = {}
    for a, b in itertools.combinations(range(40), 2):
        if both := len(held[a] & held[b]):
            expected[a, b] = (both, len(held[a]), len(held[b]), both * len(bought) / (len(held[a]) * len(held[b])))
    got = baskets.bought_together(spark.createDataFrame(rows, "customer_id long, product_id long"), block).collect()
    assert len(got) == len(expected)
    for r in got:
        assert tuple(r)[2:] == pytest.approx(expected[r.product_a, r.product_b])


def test_a_customer_with_very_many_products_is_spread(spark):
    bought = spark.range(3_000).selectExpr("7L AS customer_id", "id AS product_id")
    assert baskets.bought_pairs(bought, 500).count() == 3_000 * 2_999 // 2
