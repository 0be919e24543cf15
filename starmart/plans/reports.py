"""Sales report jobs over a mart folder.

Each job reads the mart facts (rows of completed loads) and, where needed,
the mart members, and returns one report. The ``*_SQL`` constants state the
same reports in SQL over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators import baskets, reports, scores
from starmart.operators.calendar import DEFAULT_END, DEFAULT_START, build_calendar, calendar_days
from starmart.plans.mart import Mart

_MART = """WITH done AS (SELECT DISTINCT job_id FROM etl_jobs WHERE status = 'COMPLETED'),
mart_facts AS (SELECT * FROM fact_sales WHERE job_id IN (SELECT job_id FROM done)),
mart_customers AS (SELECT * FROM dim_customers WHERE job_id IN (SELECT job_id FROM done)),
mart_products AS (SELECT * FROM dim_products WHERE job_id IN (SELECT job_id FROM done))"""

_YEAR = "CAST(date_key // 10000 AS INTEGER)"
_MONTH = "CAST((date_key // 100) % 100 AS INTEGER)"
_DAY = "CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)"


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return Mart(spark, root).mart("fact_sales")


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Overall sales, revenue, average order value and items sold."""
    return reports.sales_summary(_facts(spark, root))


SALES_SUMMARY_SQL = f"""{_MART}
SELECT count(*) AS total_sales, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_order_value,
       CAST(sum(quantity) AS BIGINT) AS total_items_sold
FROM mart_facts"""


def top_products(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The products with the highest revenue, five by default."""
    mart = Mart(spark, root)
    return reports.top_products(mart.mart("fact_sales"), mart.mart("dim_products"), n)


TOP_PRODUCTS_SQL = f"""{_MART},
per AS (SELECT product_id, count(*) AS sales_count, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
        FROM mart_facts GROUP BY product_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank,
                  per.product_id, p.product_name, p.category, sales_count, revenue
           FROM per JOIN mart_products p USING (product_id))
SELECT * FROM ranked WHERE rank <= 5"""


def monthly_sales(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Sales count and revenue per calendar month of the calendar's range."""
    calendar = build_calendar(spark, start, end)
    return reports.monthly_sales(_facts(spark, root), calendar, calendar_days(start, end))


MONTHLY_SALES_SQL = f"""{_MART},
cal AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(year(d) AS INTEGER) AS year,
               CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name
        FROM (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS d))
SELECT year, month, month_name, count(*) AS sales_count, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM mart_facts JOIN cal USING (date_key) GROUP BY year, month, month_name ORDER BY year, month"""


def top_customers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The customers who spent most, ten by default."""
    mart = Mart(spark, root)
    return reports.top_customers(mart.mart("fact_sales"), mart.mart("dim_customers"), n)


TOP_CUSTOMERS_SQL = f"""{_MART},
per AS (SELECT customer_id, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_spent,
               CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_order_value
        FROM mart_facts GROUP BY customer_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
                  per.customer_id, c.customer_name, c.email, order_count, total_spent, avg_order_value
           FROM per JOIN mart_customers c USING (customer_id))
SELECT * FROM ranked WHERE rank <= 10"""


def sales_report(spark: SparkSession, root: str) -> DataFrame:
    """The four fixed reports together, one row per report line.

    Columns: section (sales_summary, top_products, monthly_sales,
    top_customers), position (1-based within the section) and record (the
    line as JSON).
    """
    mart = Mart(spark, root)
    facts = mart.mart("fact_sales")
    # One row per month of the default calendar, so a window over all of them is small.
    month = F.row_number().over(Window.orderBy("year", "month"))
    parts = {
        "sales_summary": reports.sales_summary(facts).withColumn("_pos", F.lit(1)),
        "top_products": reports.top_products(facts, mart.mart("dim_products")).withColumn(
            "_pos", F.col("rank")
        ),
        "monthly_sales": reports.monthly_sales(
            facts, build_calendar(spark), calendar_days(DEFAULT_START, DEFAULT_END)
        ).withColumn("_pos", month),
        "top_customers": reports.top_customers(facts, mart.mart("dim_customers")).withColumn(
            "_pos", F.col("rank")
        ),
    }
    out = None
    for section, df in parts.items():
        cols = [c for c in df.columns if c != "_pos"]
        line = df.select(
            F.lit(section).alias("section"),
            F.col("_pos").cast("int").alias("position"),
            F.to_json(F.struct(*cols)).alias("record"),
        )
        out = line if out is None else out.unionByName(line)
    return out


def revenue_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Sales, revenue and items per product category and month of sale."""
    mart = Mart(spark, root)
    return reports.revenue_by_category_month(mart.mart("fact_sales"), mart.mart("dim_products"))


REVENUE_BY_CATEGORY_MONTH_SQL = f"""{_MART}
SELECT p.category, {_YEAR} AS year, {_MONTH} AS month, count(*) AS sales_count,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS items
FROM mart_facts f JOIN mart_products p USING (product_id) GROUP BY 1, 2, 3"""


def quarterly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales, revenue, items and distinct customers per quarter of sale."""
    return reports.quarterly_sales(_facts(spark, root))


QUARTERLY_SALES_SQL = f"""{_MART}
SELECT {_YEAR} AS year, CAST(({_MONTH} - 1) // 3 + 1 AS INTEGER) AS quarter, count(*) AS sales_count,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS items,
       count(DISTINCT customer_id) AS customers
FROM mart_facts GROUP BY 1, 2"""


def weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales and revenue per ISO week of the sale date."""
    return reports.weekly_sales(_facts(spark, root))


WEEKLY_SALES_SQL = f"""{_MART}
SELECT CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(weekofyear(d) AS INTEGER) AS iso_week,
       min(CAST(date_trunc('week', d) AS DATE)) AS week_start, count(*) AS sales_count,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM (SELECT *, {_DAY} AS d FROM mart_facts) GROUP BY 1, 2"""


def weekday_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per day of the week, weekends marked."""
    return reports.weekday_sales(_facts(spark, root))


WEEKDAY_SALES_SQL = f"""{_MART}
SELECT CAST(isodow(d) AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name, isodow(d) >= 6 AS is_weekend,
       count(*) AS sales_count, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_amount
FROM (SELECT *, {_DAY} AS d FROM mart_facts) GROUP BY 1, 2, 3"""


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per sale day and the running total up to that day."""
    return reports.daily_revenue(_facts(spark, root))


DAILY_REVENUE_SQL = f"""{_MART},
per AS (SELECT date_key, count(*) AS sales_count, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
        FROM mart_facts GROUP BY date_key)
SELECT date_key, {_DAY} AS sale_date, sales_count, revenue,
       CAST(sum(revenue) OVER (ORDER BY date_key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS cumulative_revenue
FROM per"""


def profit_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, profit and margin per month of sale."""
    return reports.profit_by_month(_facts(spark, root))


PROFIT_BY_MONTH_SQL = f"""{_MART}
SELECT year, month, revenue, profit,
       CASE WHEN revenue <> 0 THEN CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin
FROM (SELECT {_YEAR} AS year, {_MONTH} AS month, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(profit) AS DECIMAL(38,3)) AS profit FROM mart_facts GROUP BY 1, 2)"""


def facts_outside_calendar(
    spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Mart facts whose date key is not a day of the calendar."""
    return reports.facts_outside_calendar(_facts(spark, root), start, end)


FACTS_OUTSIDE_CALENDAR_SQL = f"""{_MART}
SELECT sale_id, staging_id, date_key, total_amount FROM mart_facts
WHERE coalesce(NOT (CAST(try_strptime(lpad(CAST(date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)
                    BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'), TRUE)"""


def customer_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's purchase history in one row."""
    return reports.customer_lifetime(_facts(spark, root))


CUSTOMER_LIFETIME_SQL = f"""{_MART}
SELECT customer_id, min(date_key) AS first_date_key, max(date_key) AS last_date_key, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_spent, count(DISTINCT product_id) AS products,
       count(DISTINCT date_key) AS active_days
FROM mart_facts GROUP BY customer_id"""


def customer_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every customer scored from 1 to 5 on how recently, how often and for how much they bought."""
    return scores.customer_scores(_facts(spark, root))


CUSTOMER_SCORES_SQL = f"""{_MART},
c AS (SELECT customer_id, max(date_key) AS last_date_key, count(*) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS total_spent
      FROM mart_facts GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_date_key) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM c"""


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each first-purchase month who buy in each later month."""
    return reports.cohort_retention(_facts(spark, root))


COHORT_RETENTION_SQL = f"""{_MART},
cm AS (SELECT DISTINCT customer_id, {_YEAR} * 12 + {_MONTH} - 1 AS ym FROM mart_facts),
first AS (SELECT customer_id, min(ym) AS cohort FROM cm GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort)
SELECT CAST(cohort // 12 AS INTEGER) AS cohort_year, CAST(cohort % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(ym - cohort AS INTEGER) AS month_offset, count(*) AS customers, any_value(cohort_size) AS cohort_size
FROM cm JOIN first USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, ym - cohort"""


def new_vs_returning(spark: SparkSession, root: str) -> DataFrame:
    """Each month's first-time and returning customers and their revenue."""
    return reports.new_vs_returning(_facts(spark, root))


NEW_VS_RETURNING_SQL = f"""{_MART},
cm AS (SELECT customer_id, {_YEAR} * 12 + {_MONTH} - 1 AS ym, sum(total_amount) AS rev
       FROM mart_facts GROUP BY 1, 2),
first AS (SELECT customer_id, min(ym) AS cohort FROM cm GROUP BY customer_id)
SELECT CAST(ym // 12 AS INTEGER) AS year, CAST(ym % 12 + 1 AS INTEGER) AS month,
       count(*) FILTER (WHERE ym = cohort) AS new_customers,
       count(*) FILTER (WHERE ym > cohort) AS returning_customers,
       CAST(coalesce(sum(rev) FILTER (WHERE ym = cohort), 0) AS DECIMAL(38,2)) AS new_revenue,
       CAST(coalesce(sum(rev) FILTER (WHERE ym > cohort), 0) AS DECIMAL(38,2)) AS returning_revenue
FROM cm JOIN first USING (customer_id) GROUP BY ym"""


def top_products_by_category(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The best-selling products within each category, three by default."""
    mart = Mart(spark, root)
    return reports.top_products_by_category(mart.mart("fact_sales"), mart.mart("dim_products"), k)


TOP_PRODUCTS_BY_CATEGORY_SQL = f"""{_MART},
per AS (SELECT product_id, count(*) AS sales_count, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
        FROM mart_facts GROUP BY product_id),
ranked AS (SELECT p.category, CAST(row_number() OVER (PARTITION BY p.category
                   ORDER BY revenue DESC NULLS LAST, per.product_id) AS INTEGER) AS rank,
                  per.product_id, p.product_name, sales_count, revenue
           FROM per JOIN mart_products p USING (product_id))
SELECT * FROM ranked WHERE rank <= 3"""


def customer_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Revenue share of the largest 1, 10, 100 and 1000 customers."""
    return reports.customer_concentration(_facts(spark, root))


CUSTOMER_CONCENTRATION_SQL = f"""{_MART},
per AS (SELECT customer_id, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS rev
        FROM mart_facts GROUP BY customer_id),
ranked AS (SELECT rev, row_number() OVER (ORDER BY rev DESC, customer_id) AS r FROM per),
levels AS (SELECT unnest([1, 10, 100, 1000]) AS top_n),
total AS (SELECT sum(rev) AS t FROM per)
SELECT CAST(top_n AS INTEGER) AS top_n,
       CAST(coalesce((SELECT sum(rev) FROM ranked WHERE r <= top_n), 0) AS DECIMAL(38,2)) AS top_revenue,
       CASE WHEN (SELECT t FROM total) <> 0
            THEN CAST((SELECT sum(rev) FROM ranked WHERE r <= top_n) AS DOUBLE) / CAST((SELECT t FROM total) AS DOUBLE)
       END AS share
FROM levels"""


def revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """A straight-line trend through the mart's monthly revenue."""
    return reports.revenue_trend(_facts(spark, root))


REVENUE_TREND_SQL = f"""{_MART},
m AS (SELECT CAST({_YEAR} * 12 + {_MONTH} - 1 AS DOUBLE) AS x, CAST(sum(total_amount) AS DOUBLE) AS y
      FROM mart_facts WHERE total_amount IS NOT NULL GROUP BY 1),
s AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
             regr_sxy(y, x) AS sxy FROM m)
SELECT n AS months, CASE WHEN n >= 2 AND sxx <> 0 THEN sxy / sxx END AS slope,
       my - (CASE WHEN n >= 2 AND sxx <> 0 THEN sxy / sxx END) * mx AS intercept,
       CASE WHEN n >= 2 AND sxx <> 0 AND syy <> 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM s"""


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of products that the same customers bought, and whether more often than chance."""
    return baskets.bought_together(_facts(spark, root))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""{_MART},
bought AS (SELECT DISTINCT customer_id, product_id FROM mart_facts),
each AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers_both
          FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, customers_both, a.n AS customers_a, b.n AS customers_b,
       customers_both * (SELECT count(DISTINCT customer_id) FROM mart_facts)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN each a ON a.product_id = product_a JOIN each b ON b.product_id = product_b"""


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Each sale month's revenue by the month of the load that brought it, with the total so far."""
    return reports.restatements(_facts(spark, root))


REVENUE_RESTATEMENTS_SQL = f"""{_MART},
m AS (SELECT {_YEAR} AS sale_year, {_MONTH} AS sale_month, CAST(year(timezone('UTC', created_date)) AS INTEGER) AS load_year,
             CAST(month(timezone('UTC', created_date)) AS INTEGER) AS load_month, count(*) AS sales_count, sum(total_amount) AS revenue
      FROM mart_facts GROUP BY 1, 2, 3, 4)
SELECT *, sum(revenue) OVER (PARTITION BY sale_year, sale_month ORDER BY load_year, load_month) AS revenue_so_far FROM m"""
