"""The statistical profile on a small CSV with missing values and a constant column."""

import math
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.operators import stats
from starmart.operators.quantiles import exact_quantiles
from starmart.session import new_work_dir
from starmart.sources.csv_files import read_csv

CSV = """x,y,z,k,tag,flag
1,2,10,7,a,TRUE
2,4,NA,7,b,FALSE
3,5,6,7,c,TRUE
4,4,4,7,NA,NA
5,5,2,7,e,TRUE
6,NA,0,7,f,FALSE
"""


@pytest.fixture(scope="module")
def data(spark):
    folder = new_work_dir(spark, "csv").removeprefix("file:")
    os.makedirs(folder)
    with open(os.path.join(folder, "data.csv"), "w") as fh:
        fh.write(CSV)
    return read_csv(spark, folder)


def test_shape_and_types(data):
    row = stats.shape(data, "data").first()
    assert (row.row_count, row.column_count) == (6, 6)
    assert stats.numeric_columns(data) == ["x", "y", "z", "k"]


def test_numeric_summary(data):
    got = {r.column_name: tuple(r)[1:] for r in stats.numeric_summary(data).collect()}
    assert got["x"] == pytest.approx((1, 2.25, 3.5, 3.5, 4.75, 6, 0))
    assert got["y"] == pytest.approx((2, 4, 4, 4, 5, 5, 1))
    assert got["z"] == pytest.approx((0, 2, 4, 4.4, 6, 10, 1))


def test_other_summary(data):
    got = {r.column_name: r for r in stats.other_summary(data).collect()}
    assert (got["tag"].kind, got["tag"].row_count, got["tag"].missing) == ("text", 6, 1)
    flag = got["flag"]
    assert (flag.kind, flag.false_count, flag.true_count, flag.missing) == ("boolean", 2, 3, 1)


def test_correlation_is_listwise(data):
    got = {(r.col_x, r.col_y): r for r in stats.correlation_matrix(data).collect()}
    assert got[("x", "y")].n == 4
    assert got[("x", "y")].corr == pytest.approx(0.828079, abs=1e-6)
    assert got[("y", "x")].corr == got[("x", "y")].corr
    assert got[("x", "z")].corr == pytest.approx(-1.0)
    assert got[("x", "k")].corr is None
    assert got[("k", "k")].corr == 1.0


def test_linear_fit_and_band(data):
    fit = stats.linear_fit(data, "x", "y").first()
    assert (fit.n, fit.slope, fit.intercept) == (5, pytest.approx(0.6), pytest.approx(2.2))
    band = {r.point: r for r in stats.trend_band(data, "x", "y").collect()}
    assert len(band) == 80
    first = band[0]
    assert (first.x, first.fit) == (pytest.approx(1.0), pytest.approx(2.8))
    assert first.lower == pytest.approx(0.595137, abs=1e-6)
    assert first.upper == pytest.approx(5.004863, abs=1e-6)


def test_band_is_null_below_three_points(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0)], "x double, y double")
    rows = stats.trend_band(df, "x", "y", points=5).collect()
    assert len(rows) == 5 and all(r.lower is None and r.upper is None for r in rows)


def test_t_quantiles():
    from starmart.functions.student_t import t_quantile

    for df, want in [(1, 12.706205), (3, 3.182446), (10, 2.228139), (5998, 1.960360), (1e6, 1.959966), (1e13, 1.959964)]:
        assert t_quantile(0.975, df) == pytest.approx(want, abs=1e-6)


@settings(max_examples=8, deadline=None)
@given(
    groups=st.lists(
        st.lists(
            st.one_of(
                st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
                st.sampled_from([0.0, 1.5, float("inf"), float("-inf")]),
            ),
            min_size=1,
            max_size=300,
        ),
        min_size=1,
        max_size=3,
    ),
    limit=st.sampled_from([2, 10, 100_000]),
)
def test_exact_quantiles_match_numpy(spark, groups, limit):
    rows = [(f"g{i}", v) for i, vals in enumerate(groups) for v in vals]
    df = spark.createDataFrame(rows, "g string, value double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r.g: [r[f"q{i}"] for i in range(5)] for r in exact_quantiles(df, ["g"], probs, max_range_values=limit).collect()}
    for i, vals in enumerate(groups):
        ordered = sorted(vals)
        for p, q in zip(probs, got[f"g{i}"]):
            h = (len(ordered) - 1) * p
            lo = math.floor(h)
            x, y = ordered[lo], ordered[min(lo + 1, len(ordered) - 1)]
            f = h - lo
            want = x if x == y or f == 0 else (1 - f) * x + f * y
            if math.isnan(want):
                assert math.isnan(q)
            else:
                assert q == pytest.approx(want, rel=1e-12, abs=1e-9)


def test_exact_quantiles_of_ten_thousand_groups(spark):
    df = spark.range(200_000).selectExpr("id % 10000 AS g", "CAST(CASE WHEN id % 10000 = 7 THEN id ELSE id DIV 10000 END AS DOUBLE) AS value")
    df = df.unionByName(spark.range(50_000).selectExpr("7L AS g", "CAST(-id AS DOUBLE) AS value"))
    got = {r.g: r.q0 for r in exact_quantiles(df, ["g"], [0.5], max_range_values=5_000).collect()}
    hot = sorted([float(i) for i in range(7, 200_000, 10_000)] + [-float(i) for i in range(50_000)])
    assert len(got) == 10_000 and got.pop(7) == (hot[len(hot) // 2 - 1] + hot[len(hot) // 2]) / 2
    assert set(got.values()) == {9.5}


def test_approx_quartiles_are_close_in_rank(spark):
    values = [float(v % 1000) for v in range(20_000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = stats.numeric_summary(df, approx=True).first()
    ordered = sorted(values)
    m = len(ordered)
    for p, q in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
        ranks = [r + 1 for r, v in enumerate(ordered) if v == q]
        assert ranks and min(abs(r - p * m) for r in ranks) <= 0.01 * m


def test_analyze_bundle(data):
    parts = stats.analyze(data)
    assert set(parts) == {"shape", "numeric_summary", "other_summary", "correlation", "scatter", "fit", "trend"}
    assert parts["scatter"].count() == 5
    text_only = data.select("tag", "flag")
    assert set(stats.analyze(text_only)) == {"shape", "numeric_summary", "other_summary"}


def test_data_profile_holds_every_section(spark):
    from starmart.plans import profile
    from tests.support import data_dir

    folder = data_dir("sf0.001")
    lines = {r.section: r["count"] for r in profile.data_profile(spark, folder).groupBy("section").count().collect()}
    assert lines["shape"] == 1 and lines["fit"] == 1 and lines["trend"] > 0
    assert lines["numeric_summary"] == profile.numeric_summary(spark, folder).count()
    assert lines["other_summary"] == profile.other_summary(spark, folder).count()
    assert lines["correlation"] == profile.correlation_matrix(spark, folder).count()
