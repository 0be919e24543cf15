"""Upkeep of a mart: leftovers removed, customers merged, keys checked, the flat export.

Jobs that change stored tables go through ``Mart.rewrite``, so a stop part way
leaves the mart as it was. Each job named after what it computes runs on an
overlay of the mart at ``root``, which is never changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import integrity, load
from starmart.operators.calendar import DEFAULT_END, DEFAULT_START, build_calendar
from starmart.plans.loads import working_copy
from starmart.plans.mart import Mart
from starmart.plans.sql import MART_CTES
from starmart.schemas import schema_of

# Tables whose rows belong to the load that wrote them.
LOADED_TABLES = ("dim_customers", "dim_products", "fact_sales")


def clean_up(mart: Mart) -> DataFrame:
    """Delete what loads without a COMPLETED event left in the dimensions and facts.

    Returns each table's rows before and after. Only tables that hold leftovers
    are rewritten. No load may run meanwhile.
    """
    before = {name: mart.table(name).count() for name in LOADED_TABLES}
    after = {name: mart.mart(name).count() for name in LOADED_TABLES}
    mart.rewrite({name: mart.mart(name) for name in LOADED_TABLES if after[name] < before[name]})
    rows = [(name, before[name], after[name], before[name] - after[name]) for name in LOADED_TABLES]
    return mart.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, removed bigint")


def mart_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the loaded tables before and after the leftovers of failed and stopped loads are deleted."""
    return clean_up(working_copy(spark, root))


MART_CLEANUP_SQL = f"WITH {MART_CTES} " + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before, (SELECT count(*) FROM {rows}) AS rows_after, "
    f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM {rows}) AS removed"
    for table, rows in (("dim_customers", "mart_customers"), ("dim_products", "mart_products"), ("fact_sales", "mart_facts"))
)


def email_key(email: Column) -> Column:
    """What makes two emails one person's: no surrounding white space, lower case; NULL where nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(email, r"^\s+|\s+$", "")), F.lit(""))


def merge_map(customers: DataFrame) -> DataFrame:
    """``merged_id`` and ``customer_id``: the lowest id among the members with the same email, for all other members."""
    members = customers.select(F.col("customer_id").alias("merged_id"), email_key(F.col("email")).alias("_email")).where("_email is not null")
    stays = members.groupBy("_email").agg(F.min("merged_id").alias("customer_id"))
    return members.join(stays, "_email").where("merged_id != customer_id").select("merged_id", "customer_id")


def merge_customers(mart: Mart) -> DataFrame:
    """Merge the customers that are one person by email, and give their facts to the member that stays.

    Writes the dimension without the merged members, the facts with their new
    keys and the map ``customer_merges``, and switches to all three at once.
    Leftovers of failed loads are not carried over. Returns a row per staying
    member: ``customer_id``, ``merged_ids``, ``orders`` and ``total_spent``.
    """
    earlier = mart.table("customer_merges") if mart.exists("customer_merges") else mart.spark.createDataFrame([], schema_of("customer_merges"))
    customers, facts, merges = mart.mart("dim_customers"), mart.mart("fact_sales"), merge_map(mart.mart("dim_customers"))
    known = {"match": ("customer_id", "merged_id"), "key": "_stays"}
    hot = load.hot_values(facts, ["customer_id"])["customer_id"]
    moved = load.lookup_key(facts.withColumn("id", F.col("sale_id")), merges.withColumnRenamed("customer_id", "_stays"), known, hot)
    kept = customers.join(merges.select(F.col("merged_id").alias("customer_id")), "customer_id", "left_anti")
    # A customer merged earlier follows the one that took it over.
    onward = earlier.join(merges.toDF("customer_id", "_onward"), "customer_id", "left")
    onward = onward.select("merged_id", F.coalesce("_onward", "customer_id").alias("customer_id"))
    mart.rewrite({
        "dim_customers": kept,
        "fact_sales": moved.withColumn("customer_id", F.coalesce("_stays", "customer_id")),
        "customer_merges": onward.unionByName(merges),
    })
    return merged_customers(mart)


def merged_customers(mart: Mart) -> DataFrame:
    """Each customer with the ids merged into it and its orders."""
    ids = mart.table("customer_merges").groupBy("customer_id").agg(F.sort_array(F.collect_list("merged_id")).alias("merged_ids"))
    spent = mart.mart("fact_sales").groupBy("customer_id").agg(F.count("*").alias("orders"), F.sum("total_amount").cast("decimal(38,2)").alias("total_spent"))
    rows = mart.mart("dim_customers").select("customer_id").join(ids, "customer_id", "left").join(spent, "customer_id", "left")
    none = F.array().cast("array<bigint>")
    return rows.select("customer_id", F.coalesce("merged_ids", none).alias("merged_ids"), F.coalesce("orders", F.lit(0)).alias("orders"), "total_spent")


def customer_merge(spark: SparkSession, root: str) -> DataFrame:
    """Every customer left once those with the same email are merged, with the merged ids and its sales."""
    return merge_customers(working_copy(spark, root))


CUSTOMER_MERGE_SQL = f"""WITH {MART_CTES},
keyed AS (SELECT customer_id, nullif(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS e FROM mart_customers),
mapped AS (SELECT customer_id AS old, CASE WHEN e IS NULL THEN customer_id ELSE min(customer_id) OVER (PARTITION BY e) END AS stays FROM keyed),
spent AS (SELECT stays, count(*) AS orders, sum(total_amount) AS total_spent
          FROM mart_facts f JOIN mapped m ON f.customer_id = m.old GROUP BY stays)
SELECT m.stays AS customer_id, coalesce(list(old ORDER BY old) FILTER (WHERE old <> m.stays), []) AS merged_ids,
       coalesce(any_value(orders), 0) AS orders, any_value(total_spent) AS total_spent
FROM mapped m LEFT JOIN spent s ON s.stays = m.stays GROUP BY m.stays"""


def flat_sales(mart: Mart) -> DataFrame:
    """Every mart fact with the columns of its customer, product and day; NULL where there is none."""
    facts = mart.mart("fact_sales").withColumn("id", F.col("sale_id"))
    hot = load.hot_values(facts, ["customer_id", "product_id"])
    for key, name, columns in (("customer_id", "dim_customers", ("customer_name", "email")), ("product_id", "dim_products", ("product_name", "category"))):
        members = mart.mart(name).select(key, F.struct(*columns).alias(f"_{key}"))
        facts = load.lookup_key(facts, members, {"match": (key, key), "key": f"_{key}"}, hot[key])
    days = build_calendar(mart.spark, DEFAULT_START, DEFAULT_END).select("date_key", "year", "quarter", "month", "month_name", "is_weekend")
    # The default calendar has 731 days.
    flat = facts.join(F.broadcast(days), "date_key", "left").select("*", "_customer_id.*", "_product_id.*")
    return flat.select(*schema_of("sales_export").fieldNames())


def export_sales(mart: Mart) -> DataFrame:
    """Write the mart as one flat table split by year and month, in place of the last export; returns it.

    ``mart.folders()["sales_export"]`` names the folder of the current export.
    """
    mart.rewrite({"sales_export": flat_sales(mart)})
    return mart.table("sales_export")


def sales_export(spark: SparkSession, root: str) -> DataFrame:
    """Every sale of the mart with its customer, product and calendar columns, as exported."""
    return export_sales(working_copy(spark, root))


SALES_EXPORT_SQL = f"""WITH {MART_CTES},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d))
SELECT sale_id, date_key, CAST(year(day) AS INTEGER) AS year, CAST(quarter(day) AS INTEGER) AS quarter,
       CAST(month(day) AS INTEGER) AS month, monthname(day) AS month_name, isodow(day) >= 6 AS is_weekend,
       customer_name, email, product_name, category, quantity, unit_price, total_amount, profit
FROM mart_facts f LEFT JOIN mart_customers USING (customer_id) LEFT JOIN mart_products USING (product_id)
LEFT JOIN days ON f.date_key = year(day) * 10000 + month(day) * 100 + day(day)"""


def mart_integrity(spark: SparkSession, root: str) -> DataFrame:
    """How many mart facts break each declared key, or differ from their staged sale."""
    mart = Mart(spark, root)
    return integrity.violations(mart.mart("fact_sales"), mart.mart("dim_customers"), mart.mart("dim_products"), mart.table("staging_sales"))


_CHECKS = {
    "customer_id": "customer_id NOT IN (SELECT customer_id FROM mart_customers)",
    "product_id": "product_id NOT IN (SELECT product_id FROM mart_products)",
    "date_key": "try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NULL OR date_key NOT BETWEEN 20230101 AND 20241231",
    "staging_id": "s.id IS NULL",
    "loaded_twice": "staging_id IN (SELECT staging_id FROM mart_facts GROUP BY 1 HAVING count(*) > 1)",
    "total_amount": "s.id IS NOT NULL AND f.total_amount IS DISTINCT FROM s.total_amount",
    "profit": "profit IS DISTINCT FROM CAST(f.total_amount * 0.2 AS DECIMAL(18,3))",
}
MART_INTEGRITY_SQL = f"WITH {MART_CTES} " + " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS facts, count(*) FILTER (WHERE {broken}) AS violations "
    "FROM mart_facts f LEFT JOIN staging_sales s ON s.id = f.staging_id"
    for name, broken in _CHECKS.items()
)
