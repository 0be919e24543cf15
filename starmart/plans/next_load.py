"""What the next load would do, computed without writing anything.

These jobs let an operator inspect a load before running it: which staged
rows are pending, which would be refused and why, which members and facts
would be added, and how keys and dates resolve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, parse_sale_date
from starmart.operators import load
from starmart.operators.keys import fitted_width, integer_buckets, number_rows
from starmart.plans.mart import Mart
from starmart.plans.sql import MART_CTES, date_key_sql, parse_date_sql


def pending_sales(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows the next load must handle, all staging columns unchanged."""
    return Mart(spark, root).pending()


PENDING_SALES_SQL = f"WITH {MART_CTES} SELECT * FROM pending"


def rejected_sales(spark: SparkSession, root: str) -> DataFrame:
    """Pending rows the next load would refuse, with their first failing reason."""
    return Mart(spark, root).plan_load().rejects


_KNOWN_EMAILS = """known AS (
  SELECT email FROM mart_customers WHERE email IS NOT NULL
  UNION SELECT customer_email FROM pending
  WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
)"""

REJECTED_SALES_SQL = f"""WITH {MART_CTES}, {_KNOWN_EMAILS},
reasons AS (
  SELECT id, CASE
      WHEN customer_email IS NULL OR customer_email NOT IN (SELECT email FROM known) THEN 'customer'
      WHEN product_name IS NULL THEN 'product'
      WHEN {parse_date_sql('sale_date')} IS NULL THEN 'date'
    END AS reject_reason, customer_email, product_name, sale_date
  FROM pending
)
SELECT * FROM reasons WHERE reject_reason IS NOT NULL"""


def fact_build(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows the next load would write, with keys, measures and profit."""
    return Mart(spark, root).plan_load().facts


def processed_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every staged row's processed flag after the next load."""
    mart = Mart(spark, root)
    return load.processed_flags(mart.table("staging_sales"), mart.plan_load().facts)


def new_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer members the next load adds, with their surrogate keys."""
    mart = Mart(spark, root)
    return mart.new_members(load.CUSTOMER_DIM, mart.pending())


NEW_CUSTOMERS_SQL = f"""WITH {MART_CTES},
pairs AS (
  SELECT customer_name, customer_email AS email, min(id) AS first_staging_id
  FROM pending WHERE customer_name IS NOT NULL GROUP BY 1, 2
),
unseen AS (
  SELECT * FROM pairs p WHERE NOT EXISTS (
    SELECT 1 FROM mart_customers c
    WHERE c.customer_name = p.customer_name AND c.email IS NOT DISTINCT FROM p.email)
)
SELECT CAST((SELECT coalesce(max(customer_id), 0) FROM mart_customers)
            + row_number() OVER (ORDER BY first_staging_id) AS BIGINT) AS customer_id,
       customer_name, email, first_staging_id
FROM unseen"""


def new_products(spark: SparkSession, root: str) -> DataFrame:
    """Product members the next load adds, with their surrogate keys."""
    mart = Mart(spark, root)
    return mart.new_members(load.PRODUCT_DIM, mart.pending())


NEW_PRODUCTS_SQL = f"""WITH {MART_CTES},
pairs AS (
  SELECT product_name, category, min(id) AS first_staging_id
  FROM pending WHERE product_name IS NOT NULL GROUP BY 1, 2
),
unseen AS (
  SELECT * FROM pairs p WHERE NOT EXISTS (
    SELECT 1 FROM mart_products m
    WHERE m.product_name = p.product_name AND m.category IS NOT DISTINCT FROM p.category)
)
SELECT CAST((SELECT coalesce(max(product_id), 0) FROM mart_products)
            + row_number() OVER (ORDER BY first_staging_id) AS BIGINT) AS product_id,
       product_name, category, first_staging_id
FROM unseen"""


# The next load in SQL: new members, first-match keys and parsed dates of the
# pending rows, and each row's first reject reason.
RESOLVED_CTES = f"""{MART_CTES},
cust_pairs AS (
  SELECT customer_name, customer_email AS email, min(id) AS first_staging_id
  FROM pending WHERE customer_name IS NOT NULL GROUP BY 1, 2),
new_cust AS (
  SELECT (SELECT coalesce(max(customer_id), 0) FROM mart_customers)
         + row_number() OVER (ORDER BY first_staging_id) AS customer_id, email
  FROM cust_pairs p WHERE NOT EXISTS (SELECT 1 FROM mart_customers c
    WHERE c.customer_name = p.customer_name AND c.email IS NOT DISTINCT FROM p.email)),
prod_pairs AS (
  SELECT product_name, category, min(id) AS first_staging_id
  FROM pending WHERE product_name IS NOT NULL GROUP BY 1, 2),
new_prod AS (
  SELECT (SELECT coalesce(max(product_id), 0) FROM mart_products)
         + row_number() OVER (ORDER BY first_staging_id) AS product_id, product_name
  FROM prod_pairs p WHERE NOT EXISTS (SELECT 1 FROM mart_products m
    WHERE m.product_name = p.product_name AND m.category IS NOT DISTINCT FROM p.category)),
ckeys AS (
  SELECT email, min(customer_id) AS customer_id FROM (
    SELECT email, customer_id FROM mart_customers UNION ALL SELECT email, customer_id FROM new_cust)
  WHERE email IS NOT NULL GROUP BY email),
pkeys AS (
  SELECT product_name, min(product_id) AS product_id FROM (
    SELECT product_name, product_id FROM mart_products
    UNION ALL SELECT product_name, product_id FROM new_prod)
  GROUP BY product_name),
resolved AS (
  SELECT *, CASE WHEN customer_id IS NULL THEN 'customer' WHEN product_id IS NULL THEN 'product'
                 WHEN parsed_date IS NULL THEN 'date' END AS reject_reason
  FROM (SELECT p.*, CAST(c.customer_id AS BIGINT) AS customer_id, CAST(k.product_id AS BIGINT) AS product_id,
               {parse_date_sql('p.sale_date')} AS parsed_date
        FROM pending p
        LEFT JOIN ckeys c ON p.customer_email = c.email
        LEFT JOIN pkeys k ON p.product_name = k.product_name))"""

# Facts of the next load, without sale_id and created_date (run-specific).
FACT_BUILD_SQL = f"""WITH {RESOLVED_CTES}
SELECT id AS staging_id, customer_id, product_id, {date_key_sql('parsed_date')} AS date_key,
       quantity, unit_price, total_amount, CAST(0 AS DECIMAL(18,2)) AS discount,
       CAST(total_amount * 0.2 AS DECIMAL(18,3)) AS profit
FROM resolved WHERE reject_reason IS NULL"""

PROCESSED_FLAGS_SQL = f"""WITH {RESOLVED_CTES}
SELECT id, processed OR id IN (SELECT id FROM resolved WHERE reject_reason IS NULL) AS processed
FROM staging_sales"""


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every staged row numbered densely in id order over the whole table."""
    staging = Mart(spark, root).table("staging_sales").select("id")
    width = fitted_width(staging, "id")
    return number_rows(staging, ["id"], integer_buckets("id", width), "row_no")


SURROGATE_KEYS_SQL = """SELECT id, CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS row_no
FROM staging_sales"""


def _staged_keys(mart: Mart, dim: dict) -> DataFrame:
    column = dim["match"][0]
    rows = mart.table("staging_sales").select("id", column)
    hot = load.hot_values(rows, [column])[column]
    return load.lookup_key(rows, mart.mart(dim["table"]), dim, hot).select("id", dim["key"])


def customer_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each staged row's customer key: the lowest mart member with its email."""
    return _staged_keys(Mart(spark, root), load.CUSTOMER_DIM)


CUSTOMER_KEY_LOOKUP_SQL = f"""WITH {MART_CTES},
keys AS (SELECT email, min(customer_id) AS customer_id FROM mart_customers
         WHERE email IS NOT NULL GROUP BY email)
SELECT s.id, k.customer_id FROM staging_sales s LEFT JOIN keys k ON s.customer_email = k.email"""


def product_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each staged row's product key: the lowest mart member with its name."""
    return _staged_keys(Mart(spark, root), load.PRODUCT_DIM)


PRODUCT_KEY_LOOKUP_SQL = f"""WITH {MART_CTES},
keys AS (SELECT product_name, min(product_id) AS product_id FROM mart_products
         GROUP BY product_name)
SELECT s.id, k.product_id FROM staging_sales s LEFT JOIN keys k ON s.product_name = k.product_name"""


def parse_sale_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each staged sale-date text as a date and a yyyyMMdd key, NULL if invalid."""
    staging = Mart(spark, root).table("staging_sales")
    parsed = parse_sale_date(F.col("sale_date"))
    return staging.select(
        "id", "sale_date", parsed.alias("parsed_date"), date_key(parsed).alias("date_key")
    )


PARSE_SALE_DATES_SQL = f"""SELECT id, sale_date, parsed_date, {date_key_sql('parsed_date')} AS date_key
FROM (SELECT id, sale_date, {parse_date_sql('sale_date')} AS parsed_date FROM staging_sales)"""
