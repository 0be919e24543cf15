"""Profile jobs: the statistical profile of the store figures and of CSV exports.

The profiled data set is ``store_kpis`` (daily figures per store); the trend
is revenue against footfall. ``csv_*`` jobs parse the CSV exports first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import stats
from starmart.schemas import fields_of
from starmart.sources.csv_lines import parse_kpi_lines
from starmart.sources.tables import read_table, table_path

PROFILED = "store_kpis"
TREND_X = "footfall"
TREND_Y = "revenue"


def _kpis(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PROFILED)


def dataset_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of the profiled data set."""
    return stats.shape(_kpis(spark, root), PROFILED)


DATASET_SHAPE_SQL = "SELECT 'store_kpis' AS table_name, count(*) AS row_count, 11 AS column_count FROM store_kpis"


def numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """The numeric columns of the data set, by the types its files hold."""
    return stats.numeric_column_info(spark, spark.read.parquet(table_path(root, PROFILED)))


def complete_cases(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a value in every numeric column."""
    return stats.complete_cases(_kpis(spark, root))


_NUMERIC = [c for c, t in fields_of(PROFILED) if t in ("bigint", "double")]

COMPLETE_CASES_SQL = "SELECT * FROM store_kpis WHERE " + " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in _NUMERIC
)


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Min, quartiles, mean, max and missing count of each numeric column."""
    return stats.numeric_summary(_kpis(spark, root))


def numeric_summary_sql(table: str, cols) -> str:
    """DuckDB SQL of the exact numeric summary of ``cols`` of ``table``."""
    parts = []
    for c in cols:
        v = f"CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"
        parts.append(
            f"SELECT '{c}' AS column_name, min(v) AS min, quantile_cont(v, 0.25) AS q1, "
            f"quantile_cont(v, 0.5) AS median, avg(v) AS mean, quantile_cont(v, 0.75) AS q3, "
            f"max(v) AS max, count(*) FILTER (WHERE v IS NULL) AS missing "
            f"FROM (SELECT {v} AS v FROM {table})"
        )
    return " UNION ALL ".join(parts)


NUMERIC_SUMMARY_SQL = numeric_summary_sql(PROFILED, _NUMERIC)


def numeric_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    """The numeric summary with approximate quartiles, for very large columns."""
    return stats.numeric_summary(_kpis(spark, root), approx=True)


def other_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each non-numeric column: text, boolean and date columns."""
    return stats.other_summary(_kpis(spark, root))


OTHER_SUMMARY_SQL = """SELECT 'store_code' AS column_name, 'text' AS kind, count(*) AS row_count,
  count(*) FILTER (WHERE store_code IS NULL) AS missing, NULL::BIGINT AS false_count, NULL::BIGINT AS true_count,
  NULL::DATE AS min_date, NULL::DATE AS max_date FROM store_kpis
UNION ALL SELECT 'kpi_date', 'date', count(*), count(*) FILTER (WHERE kpi_date IS NULL), NULL, NULL,
  min(kpi_date), max(kpi_date) FROM store_kpis
UNION ALL SELECT 'promo', 'boolean', count(*), count(*) FILTER (WHERE promo IS NULL),
  count(*) FILTER (WHERE NOT promo), count(*) FILTER (WHERE promo), NULL, NULL FROM store_kpis
UNION ALL SELECT 'region', 'text', count(*), count(*) FILTER (WHERE region IS NULL), NULL, NULL, NULL, NULL
  FROM store_kpis"""


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations of all numeric columns over complete rows."""
    return stats.correlation_matrix(_kpis(spark, root))


def _correlation_sql() -> str:
    cols = _NUMERIC
    complete = COMPLETE_CASES_SQL
    parts = []
    for x in cols:
        for y in cols:
            if x == y:
                corr = "1.0"
            else:
                u, v = f"CAST({x} AS DOUBLE)", f"CAST({y} AS DOUBLE)"
                fixed = " OR ".join(f"(min({c}) = max({c}) AND isfinite(min({c})))" for c in (u, v))
                corr = (
                    f"CASE WHEN count(*) < 2 OR {fixed} THEN NULL "
                    f"WHEN NOT (isfinite(min({u})) AND isfinite(max({u})) AND isfinite(min({v})) AND isfinite(max({v}))) THEN 'nan'::DOUBLE "
                    f"ELSE regr_sxy({v}, {u}) / sqrt(regr_sxx({v}, {u}) * regr_syy({v}, {u})) END"
                )
            parts.append(
                f"SELECT '{x}' AS col_x, '{y}' AS col_y, count(*) AS n, CAST({corr} AS DOUBLE) AS corr FROM ({complete})"
            )
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql()


def scatter_points(spark: SparkSession, root: str) -> DataFrame:
    """Points of revenue against footfall."""
    return stats.scatter_points(_kpis(spark, root), TREND_X, TREND_Y)


SCATTER_POINTS_SQL = """SELECT CAST(footfall AS DOUBLE) AS x, revenue AS y FROM store_kpis
WHERE footfall IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)"""


def linear_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of revenue on footfall."""
    return stats.linear_fit(_kpis(spark, root), TREND_X, TREND_Y)


_FIT_ROWS = """(SELECT CAST(footfall AS DOUBLE) AS x, revenue AS y FROM store_kpis
  WHERE footfall IS NOT NULL AND revenue IS NOT NULL AND isfinite(revenue))"""

LINEAR_FIT_SQL = f"""SELECT count(*) AS n, avg(x) AS x_mean, avg(y) AS y_mean,
  CASE WHEN count(*) >= 2 AND regr_sxx(y, x) <> 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
  avg(y) - avg(x) * CASE WHEN count(*) >= 2 AND regr_sxx(y, x) <> 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS intercept
FROM {_FIT_ROWS}"""


def trend_band(spark: SparkSession, root: str) -> DataFrame:
    """The fitted line with its 95% band for the mean, at 80 points."""
    return stats.trend_band(_kpis(spark, root), TREND_X, TREND_Y)


# The t quantile for thousands of degrees of freedom by its series expansion in 1/df.
TREND_BAND_SQL = f"""WITH s AS (
  SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
         regr_sxy(y, x) AS sxy, min(x) AS lo, max(x) AS hi FROM {_FIT_ROWS}),
f AS (SELECT *, sxy / sxx AS slope, my - sxy / sxx * mx AS intercept,
             CAST(1.959963984540054 AS DOUBLE) AS z, CAST(n - 2 AS DOUBLE) AS df FROM s WHERE n >= 2 AND sxx <> 0),
g AS (SELECT *, z + (z*z*z + z) / (4 * df) + (5*z*z*z*z*z + 16*z*z*z + 3*z) / (96 * df * df) AS t,
             sqrt((syy - sxy * sxy / sxx) / (n - 2)) AS sd FROM f),
p AS (SELECT *, CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 79 AS px
      FROM g, range(80) AS r(i))
SELECT point, px AS x, intercept + slope * px AS fit,
       intercept + slope * px - t * sd * sqrt(CAST(1 AS DOUBLE) / n + (px - mx) * (px - mx) / sxx) AS lower,
       intercept + slope * px + t * sd * sqrt(CAST(1 AS DOUBLE) / n + (px - mx) * (px - mx) / sxx) AS upper
FROM p"""


def kpi_profile_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Min, median, mean, max and missing count of each numeric column per region."""
    return stats.grouped_summary(_kpis(spark, root), "region")


def _kpi_profile_by_region_sql() -> str:
    parts = []
    for c in _NUMERIC:
        v = f"CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END"
        parts.append(
            f"SELECT region, '{c}' AS column_name, min(v) AS min, quantile_cont(v, 0.5) AS median, "
            f"avg(v) AS mean, max(v) AS max, count(*) FILTER (WHERE v IS NULL) AS missing "
            f"FROM (SELECT region, {v} AS v FROM store_kpis) GROUP BY region"
        )
    return " UNION ALL ".join(parts)


KPI_PROFILE_BY_REGION_SQL = _kpi_profile_by_region_sql()


def data_profile(spark: SparkSession, root: str) -> DataFrame:
    """The profile in one call, one row per result line.

    Columns: section (shape, numeric_summary, other_summary, correlation,
    fit, trend) and record (the line as JSON); the scatter points are left
    out, being one line per row. The
    correlation needs two numeric columns; the fit and trend of revenue on
    footfall need both numeric.
    """
    sections = stats.analyze(_kpis(spark, root), TREND_X, TREND_Y)
    out = None
    for name, part in sections.items():
        if name == "scatter":
            continue
        line = part.select(
            F.lit(name).alias("section"),
            F.to_json(F.struct(*part.columns), {"ignoreNullFields": "false"}).alias("record"),
        )
        out = line if out is None else out.unionByName(line)
    return out


def csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the CSV exports of store figures; malformed lines left out."""
    rows, _ = parse_kpi_lines(read_table(spark, root, "kpi_csv"))
    return rows


def csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed lines of the CSV exports, with a reason."""
    _, quarantine = parse_kpi_lines(read_table(spark, root, "kpi_csv"))
    return quarantine


def csv_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Numeric summary of footfall, orders and revenue of the parsed CSV exports."""
    rows = csv_ingest(spark, root)
    return stats.numeric_summary(rows, ["footfall", "orders", "revenue"])


# CSV parsing in SQL: split on commas outside quotes, unquote, NA and '' to NULL, then type.
_CSV_FIELDS = """WITH b AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS l
           FROM kpi_csv WHERE line_no > 1),
s AS (SELECT file_name, line_no,
             regexp_full_match(l, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*') AS ok,
             list_transform(regexp_extract_all(l, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1),
               lambda f: CASE WHEN f = 'NA' OR f = '' THEN NULL
                         WHEN starts_with(f, '"') THEN replace(f[2:length(f) - 1], '""', '"')
                         ELSE f END) AS fs
      FROM b),
t AS (SELECT file_name, line_no, ok, len(fs) AS n, fs[1] AS f1, fs[2] AS f2, fs[3] AS f3, fs[4] AS f4,
             fs[5] AS f5, fs[6] AS f6, fs[7] AS f7,
             CASE WHEN regexp_full_match(fs[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(fs[2], '%Y-%m-%d') AS DATE) END AS kpi_date,
             CASE WHEN regexp_full_match(fs[3], '-?[0-9]+') THEN try_cast(fs[3] AS BIGINT) END AS footfall,
             CASE WHEN regexp_full_match(fs[4], '-?[0-9]+') THEN try_cast(fs[4] AS BIGINT) END AS orders,
             CASE WHEN regexp_full_match(fs[5], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN try_cast(fs[5] AS DOUBLE) END AS revenue,
             CASE fs[6] WHEN 'TRUE' THEN TRUE WHEN 'FALSE' THEN FALSE END AS promo
      FROM s)"""

CSV_INGEST_SQL = f"""{_CSV_FIELDS}
SELECT file_name, line_no, f1 AS store_code, kpi_date, footfall, orders, revenue, promo, f7 AS remark
FROM t WHERE ok AND n = 7 AND (f2 IS NULL OR kpi_date IS NOT NULL) AND (f3 IS NULL OR footfall IS NOT NULL)
  AND (f4 IS NULL OR orders IS NOT NULL) AND (f5 IS NULL OR revenue IS NOT NULL)
  AND (f6 IS NULL OR promo IS NOT NULL)"""

CSV_NUMERIC_SUMMARY_SQL = numeric_summary_sql(f"({CSV_INGEST_SQL})", ["footfall", "orders", "revenue"])


NUMERIC_COLUMNS_SQL = """SELECT CAST(ordinal_position AS INTEGER) AS position, column_name, lower(data_type) AS data_type
FROM information_schema.columns
WHERE table_name = 'store_kpis'
  AND data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
   OR (table_name = 'store_kpis' AND data_type LIKE 'DECIMAL%')"""

CSV_QUARANTINE_SQL = f"""{_CSV_FIELDS}
SELECT t.file_name, t.line_no,
       CASE WHEN NOT ok THEN 'bad quoting'
            WHEN n <> 7 THEN n || ' fields'
            WHEN f2 IS NOT NULL AND kpi_date IS NULL THEN 'bad kpi_date'
            WHEN f3 IS NOT NULL AND footfall IS NULL THEN 'bad footfall'
            WHEN f4 IS NOT NULL AND orders IS NULL THEN 'bad orders'
            WHEN f5 IS NOT NULL AND revenue IS NULL THEN 'bad revenue'
            WHEN f6 IS NOT NULL AND promo IS NULL THEN 'bad promo' END AS reason,
       k.line
FROM t JOIN kpi_csv k ON k.file_name = t.file_name AND k.line_no = t.line_no
WHERE NOT ok OR n <> 7 OR (f2 IS NOT NULL AND kpi_date IS NULL) OR (f3 IS NOT NULL AND footfall IS NULL)
   OR (f4 IS NOT NULL AND orders IS NULL) OR (f5 IS NOT NULL AND revenue IS NULL)
   OR (f6 IS NOT NULL AND promo IS NULL)"""


DRIVERS = ("footfall", "orders", "staff_hours", "promo")


def revenue_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What footfall, orders, staff hours and promotions each contribute to a store's revenue."""
    return stats.least_squares(_kpis(spark, root), TREND_Y, DRIVERS)
