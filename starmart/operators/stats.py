"""Statistical profile of any DataFrame: summaries, correlations and a linear trend.

Numeric columns are those of integer, decimal or floating-point type. NaN is
treated as missing, like NULL. Per-column statistics are computed in long
form (one row per column and value) so that the final aggregation of each
column runs in its own task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, TimestampType

from starmart.functions.student_t import t_quantile
from starmart.operators.quantiles import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)
# percentile_approx accuracy: rank error at most m / accuracy.
APPROX_ACCURACY = 10_000


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in stored order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def numeric_column_info(spark: SparkSession, df: DataFrame) -> DataFrame:
    """position (1-based among all columns), column_name, data_type of numeric columns."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString())
        for i, f in enumerate(df.schema.fields)
        if isinstance(f.dataType, NumericType)
    ]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def _present(c: Column) -> Column:
    """True when a value is neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def complete_cases(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with a value (not NULL, not NaN) in every numeric column."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    cond = F.lit(True)
    for c in cols:
        cond = cond & _present(F.col(c).cast("double"))
    return df.where(cond)


def long_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, column_name and value (double, NaN made NULL), one row per cell."""
    if not cols:
        none = [F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("double").alias("value")]
        return df.select(*keep, *none).where(F.lit(False))
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("double").alias("_raw"),
            )
            for c in cols
        ]
    )
    return df.select(*keep, F.inline(cells)).select(
        *keep,
        "column_name",
        F.when(~F.isnan("_raw"), F.col("_raw")).alias("value"),
    )


def _summary_aggs() -> list[Column]:
    return [
        F.min("value").alias("min"),
        F.avg("value").alias("mean"),
        F.max("value").alias("max"),
        F.count_if(F.col("value").isNull()).alias("missing"),
    ]


def _join_quantiles(base: DataFrame, quantiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per-group statistics beside their quantiles; groups without values get NULLs."""
    renamed = quantiles.select(*[F.col(k).alias(f"_qk_{k}") for k in keys], *[c for c in quantiles.columns if c not in keys])
    match = F.lit(True)
    for k in keys:
        match = match & base[k].eqNullSafe(renamed[f"_qk_{k}"])
    return base.join(renamed, match, "left").drop(*[f"_qk_{k}" for k in keys])


def numeric_summary(
    df: DataFrame, cols: Sequence[str] | None = None, approx: bool = False
) -> DataFrame:
    """Per numeric column: min, q1, median, mean, q3, max and missing count.

    Quartiles interpolate linearly between order statistics. They are exact
    (``operators.quantiles``, which never ranks a whole large column in one
    task) or, with ``approx=True``, from ``percentile_approx``.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    values = long_values(df, cols)
    if approx:
        q = F.percentile_approx("value", list(QUARTILES), APPROX_ACCURACY)
        summary = values.groupBy("column_name").agg(*_summary_aggs(), q.alias("_q")).select(
            "*", *[F.col("_q")[i].cast("double").alias(f"q{i}") for i in range(3)]
        )
    else:
        base = values.groupBy("column_name").agg(*_summary_aggs())
        summary = _join_quantiles(base, exact_quantiles(values, ["column_name"], QUARTILES), ["column_name"])
    return summary.select(
        "column_name",
        "min",
        F.col("q0").alias("q1"),
        F.col("q1").alias("median"),
        "mean",
        F.col("q2").alias("q3"),
        "max",
        "missing",
    )


def grouped_summary(df: DataFrame, group: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Per group and numeric column: min, median, mean, max and missing count."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    values = long_values(df, cols, keep=[group])
    keys = [group, "column_name"]
    base = values.groupBy(*keys).agg(*_summary_aggs())
    summary = _join_quantiles(base, exact_quantiles(values, keys, [0.5]), keys)
    return summary.select(group, "column_name", "min", F.col("q0").alias("median"), "mean", "max", "missing")


def _kind(data_type) -> str | None:
    if isinstance(data_type, StringType):
        return "text"
    if isinstance(data_type, BooleanType):
        return "boolean"
    if isinstance(data_type, (DateType, TimestampType)):
        return "date"
    return None


def other_summary(df: DataFrame) -> DataFrame:
    """Per non-numeric column: kind, row_count, missing, boolean counts, date range."""
    fields = [f for f in df.schema.fields if not isinstance(f.dataType, NumericType)]
    if not fields:
        return df.sparkSession.createDataFrame(
            [],
            "column_name string, kind string, row_count bigint, missing bigint, false_count bigint, "
            "true_count bigint, min_date date, max_date date",
        )
    aggs = [F.count(F.lit(1)).alias("_rows")]
    entries = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        kind = _kind(f.dataType) or f.dataType.simpleString()
        aggs.append(F.count_if(c.isNull()).alias(f"_m{i}"))
        if kind == "boolean":
            aggs += [F.count_if(~c).alias(f"_f{i}"), F.count_if(c).alias(f"_t{i}")]
        if kind == "date":
            aggs += [F.min(c).cast("date").alias(f"_lo{i}"), F.max(c).cast("date").alias(f"_hi{i}")]
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(kind).alias("kind"),
                F.col("_rows").alias("row_count"),
                F.col(f"_m{i}").alias("missing"),
                (F.col(f"_f{i}") if kind == "boolean" else F.lit(None).cast("bigint")).alias("false_count"),
                (F.col(f"_t{i}") if kind == "boolean" else F.lit(None).cast("bigint")).alias("true_count"),
                (F.col(f"_lo{i}") if kind == "date" else F.lit(None).cast("date")).alias("min_date"),
                (F.col(f"_hi{i}") if kind == "date" else F.lit(None).cast("date")).alias("max_date"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, listwise.

    Rows with a NULL or NaN in any numeric column are dropped first. The
    diagonal is 1. Off it, corr is NULL when n < 2 or either column has the same
    finite value in all rows, else NaN when either holds an infinite value.
    No rows below two columns.

    A first pass gives each column's range, mean and deviation. A second one sums
    the products of the scaled columns as one matrix per task, so several
    hundred columns need no more than that. The matrix is put together on the
    driver; its size depends on the columns alone.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    spark = df.sparkSession
    schema = "col_x string, col_y string, n bigint, corr double"
    if len(cols) < 2:
        return spark.createDataFrame([], schema)
    values = df.select(*[F.col(f"`{c.replace('`', '``')}`").cast("double").alias(f"_{i}") for i, c in enumerate(cols)])
    names = values.columns
    rows = values.where(" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in names))
    n, *found = rows.selectExpr("count(1)", *[f"array(min({c}), max({c}), avg({c}), stddev_pop({c}))" for c in names]).first()
    fixed = [n < 2 or (low == high or spread == 0) and math.isfinite(low) for low, high, _, spread in found]
    endless = [n > 0 and not (math.isfinite(low) and math.isfinite(high)) for low, high, *_ in found]
    varied = [i for i in range(len(cols)) if not fixed[i] and not endless[i]]
    place, matrix = {i: k for k, i in enumerate(varied)}, None
    if len(varied) > 1:
        scaled = rows.selectExpr(*[f"({names[i]} - {found[i][2]!r}D) / {found[i][3]!r}D AS {names[i]}" for i in varied])
        vectors = VectorAssembler(inputCols=scaled.columns, outputCol="_all").transform(scaled).select("_all")
        matrix = Correlation.corr(vectors, "_all").first()[0].toArray()

    def corr(i: int, j: int) -> float | None:
        if i == j:
            return 1.0
        if fixed[i] or fixed[j]:
            return None
        return float("nan") if endless[i] or endless[j] else float(matrix[place[i], place[j]])

    pairs = [(x, y, n, corr(i, j)) for i, x in enumerate(cols) for j, y in enumerate(cols)]
    return spark.createDataFrame(pairs, schema)


def least_squares(df: DataFrame, y: str, terms: Sequence[str]) -> DataFrame:
    """Ordinary least squares of ``y`` on an intercept and several columns.

    Rows in which any of the columns is NULL, NaN or infinite are dropped;
    booleans count as 0 and 1. One row per term, the intercept first: ``term``,
    ``coefficient``, ``std_error``, ``n`` and ``r_squared``. All but ``n`` are NULL
    when the rows don't determine one fit. ``std_error`` is NULL when no more
    rows than terms are left, ``r_squared`` when ``y`` is constant.

    One pass gives the means and centred products, which tasks merge without
    loss of precision; the equations are solved on the driver.
    """
    cols = [*terms, y]
    values = df.select(*[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(cols)])
    for c in values.columns:
        values = values.where(_finite(F.col(c)))
    size = len(cols)
    products = [F.covar_pop(f"_{i}", f"_{j}") for i in range(size) for j in range(size)]
    n, means, covariance = values.agg(F.count("*"), F.array(*map(F.avg, values.columns)), F.array(*products)).first()
    fit = _solved(n, np.array(means, float), n * np.array(covariance, float).reshape(size, size)) if n > len(terms) else None
    none = [None] * size
    coefficients, errors, r_squared = fit or (none, none, None)
    rows = [(term, coefficients[i], errors[i], n, r_squared) for i, term in enumerate(["intercept", *terms])]
    return df.sparkSession.createDataFrame(rows, "term string, coefficient double, std_error double, n bigint, r_squared double")


#: Columns count as dependent when this little of some mix of them, each scaled to 1, varies.
DEPENDENT = 1e-10


def _solved(n: int, means: np.ndarray, products: np.ndarray) -> tuple[list, list, float | None] | None:
    """Coefficients, standard errors and R squared from means and centred products, the fitted column last."""
    spread = np.sqrt(np.diag(products))
    scale, y_scale = spread[:-1], spread[-1]
    # A constant column varies by rounding alone.
    if (scale <= 1e-12 * np.sqrt(n) * np.abs(means[:-1])).any():
        return None
    related = products[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(related)[0] < DEPENDENT:
        return None
    inverse = np.linalg.inv(related) / np.outer(scale, scale)
    slopes = inverse @ products[:-1, -1]
    constant = y_scale <= 1e-12 * np.sqrt(n) * abs(means[-1])
    explained = slopes @ products[:-1, -1]
    rest = max(products[-1, -1] - explained, 0.0)
    coefficients = [float(means[-1] - slopes @ means[:-1]), *map(float, slopes)]
    free = n - len(means)
    if free > 0:
        variance = rest / free * np.array([1 / n + means[:-1] @ inverse @ means[:-1], *np.diag(inverse)])
        errors = [float(e) for e in np.sqrt(variance)]
    else:
        errors = [None] * len(means)
    return coefficients, errors, None if constant else float(explained / products[-1, -1])


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def fit_rows(df: DataFrame, x: str, y: str) -> DataFrame:
    """x and y as doubles, for rows where both are finite."""
    pts = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    return pts.where(_finite(F.col("x")) & _finite(F.col("y")))


def scatter_points(df: DataFrame, x: str, y: str) -> DataFrame:
    """x and y as doubles for rows where both are present (infinite values kept)."""
    pts = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    return pts.where(_present(F.col("x")) & _present(F.col("y")))


def _fit_sums(df: DataFrame, x: str, y: str) -> DataFrame:
    return fit_rows(df, x, y).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("x_mean"),
        F.avg("y").alias("y_mean"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
    )


def _slope() -> Column:
    return F.when((F.col("n") >= 2) & (F.col("sxx") != 0), F.col("sxy") / F.col("sxx"))


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x``: n, x_mean, y_mean, slope, intercept."""
    return _fit_sums(df, x, y).select(
        "n",
        "x_mean",
        "y_mean",
        _slope().alias("slope"),
        (F.col("y_mean") - _slope() * F.col("x_mean")).alias("intercept"),
    )


def trend_band(
    df: DataFrame, x: str, y: str, points: int = 80, level: float = 0.95
) -> DataFrame:
    """The fitted line at ``points`` x values with its confidence band for the mean.

    Needs one scalar on the driver, the t quantile for n - 2 degrees of
    freedom, so it first counts the rows used.
    """
    sums = _fit_sums(df, x, y)
    n = sums.select("n").first()[0] or 0
    t = t_quantile((1 + level) / 2, n - 2) if n >= 3 else None
    step = (F.col("x_max") - F.col("x_min")) / F.lit(max(points - 1, 1))
    xs = F.col("x_min") + F.col("point") * step
    fit = F.col("intercept") + F.col("slope") * xs
    s = F.sqrt((F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")) / (F.col("n") - 2))
    half = F.lit(t) * s * F.sqrt(1 / F.col("n") + (xs - F.col("x_mean")) ** 2 / F.col("sxx"))
    with_fit = sums.select(
        "*", _slope().alias("slope"), (F.col("y_mean") - _slope() * F.col("x_mean")).alias("intercept")
    ).where(F.col("slope").isNotNull())
    band_ok = F.col("n") >= 3
    return with_fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")).select(
        F.col("point").cast("int").alias("point"),
        xs.alias("x"),
        fit.alias("fit"),
        F.when(band_ok, fit - half).cast("double").alias("lower"),
        F.when(band_ok, fit + half).cast("double").alias("upper"),
    )


def shape(df: DataFrame, name: str) -> DataFrame:
    """table_name, row_count and column_count of a data set."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
    )


def analyze(df: DataFrame, x: str | None = None, y: str | None = None) -> dict[str, DataFrame]:
    """The profile of a data set as a dict of DataFrames.

    Always ``shape``, ``numeric_summary`` and ``other_summary``;
    ``correlation`` when there are at least two numeric columns; and, when
    the data set has two columns, ``scatter`` for ``x`` and ``y`` (by default
    its first two columns), plus ``fit`` and ``trend`` when both are numeric.
    """
    out = {
        "shape": shape(df, "data"),
        "numeric_summary": numeric_summary(df),
        "other_summary": other_summary(df),
    }
    numeric = numeric_columns(df)
    if len(numeric) >= 2:
        out["correlation"] = correlation_matrix(df, numeric)
    if len(df.columns) >= 2:
        x = x or df.columns[0]
        y = y or df.columns[1]
        if x in numeric and y in numeric:
            out["scatter"] = scatter_points(df, x, y)
            out["fit"] = linear_fit(df, x, y)
            out["trend"] = trend_band(df, x, y)
    return out
