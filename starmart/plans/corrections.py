"""Corrections of a mart after the fact: customers erased, faulty loads undone, an old warehouse taken over.

Jobs that change stored tables go through ``Mart.rewrite``, so a stop part way
leaves the mart as it was. The jobs named after what they compute run on an
overlay of the mart at ``root``, or write a new mart; ``root`` is never changed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key
from starmart.operators import audit, load
from starmart.operators.keys import sum_before
from starmart.operators.mart_view import completed_jobs
from starmart.plans.loads import working_copy
from starmart.plans.mart import LoadResult, Mart, utc_now
from starmart.plans.next_load import FACT_BUILD_SQL
from starmart.plans.sequences import completed, new_mart
from starmart.plans.sql import MART_CTES, date_key_sql, parse_date_sql
from starmart.plans.upkeep import LOADED_TABLES, email_key
from starmart.session import stored

SINCE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
_SINCE_SQL = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"

#: Every table that holds names and emails: the email's column, a column to spread rows by, and what a name becomes.
PERSONAL = {
    "dim_customers": ("email", "customer_id", "erased"),
    "staging_sales": ("customer_email", "id", None),
    "feed_ledger": ("customer_email", "id", None),
    "carried_sales": ("customer_email", "id", None),
    "sales_export": ("email", "sale_id", "erased"),
}


def marked_inactive(rows: DataFrame, active: DataFrame, email: str, spread_by: str) -> DataFrame:
    """``rows`` with ``_erase``: whether they have an email, and its person isn't among ``active``."""
    has_id = "id" in rows.columns
    keyed = rows.withColumn("_person", email_key(F.col(email)))
    keyed = keyed if has_id else keyed.withColumn("id", F.col(spread_by))
    hot = load.hot_values(keyed, ["_person"])["_person"]
    found = load.lookup_key(keyed, active, {"match": ("_person", "_person"), "key": "_active"}, hot)
    marked = found.withColumn("_erase", F.col("_person").isNotNull() & F.col("_active").isNull())
    return marked.drop("_person", "_active", *([] if has_id else ["id"]))


def erase_customers(mart: Mart, inactive_since: dt.datetime) -> DataFrame:
    """Erase the names and emails of everybody without a staged sale since ``inactive_since``.

    People are told apart by email, whatever its case and surrounding spaces;
    rows without one stay. Facts and reports keep every figure. All tables of
    the mart that hold names are rewritten and switched together. The folders
    with their former contents are in ``mart.retired_folders()``: the erasure is
    complete when their owner has removed them. Returns every stored customer
    with ``erased``, true where this run erased it.
    """
    recent = mart.table("staging_sales").where(F.col("created_at") >= F.lit(inactive_since))
    active = stored(recent.select(email_key(F.col("customer_email")).alias("_person")).where("_person is not null").distinct(), "active")
    active = active.withColumn("_active", F.lit(True))
    customers = marked_inactive(mart.table("dim_customers"), active, "email", "customer_id")
    erased = stored(customers.where("_erase").select("customer_id").distinct().withColumn("erased", F.lit(True)), "erased")

    changed = {}
    for table, (email, spread_by, name) in PERSONAL.items():
        for part in mart.parts_of(table):
            rows = marked_inactive(mart.part(part), active, email, spread_by)
            rows = rows.withColumn("customer_name", F.when(F.col("_erase"), F.lit(name)).otherwise(F.col("customer_name")))
            changed[part] = rows.withColumn(email, F.when(~F.col("_erase"), F.col(email)))
    mart.rewrite(changed)
    after = mart.table("dim_customers").select("customer_id", "customer_name", "email")
    return after.join(erased, "customer_id", "left").withColumn("erased", F.coalesce("erased", F.lit(False)))


def customer_erasure(spark: SparkSession, root: str, inactive_since: dt.datetime = SINCE) -> DataFrame:
    """Every stored customer after those who haven't bought since a date were erased."""
    return erase_customers(working_copy(spark, root), inactive_since)


CUSTOMER_ERASURE_SQL = f"""WITH keyed AS (SELECT *, nullif(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS e FROM dim_customers),
active AS (SELECT DISTINCT lower(regexp_replace(customer_email, '^\\s+|\\s+$', '', 'g')) AS e FROM staging_sales
           WHERE created_at >= {_SINCE_SQL} AND customer_email IS NOT NULL),
judged AS (SELECT k.*, k.e IS NOT NULL AND a.e IS NULL AS erased FROM keyed k LEFT JOIN active a ON k.e = a.e)
SELECT customer_id, CASE WHEN erased THEN 'erased' ELSE customer_name END AS customer_name,
       CASE WHEN NOT erased THEN email END AS email, erased
FROM judged"""


def undo_loads(mart: Mart, since: dt.datetime) -> DataFrame:
    """Take the members and facts of all completed loads started at or after ``since`` out of the mart.

    Their sales become pending again, also those stored as processed. The
    audited runs stay on record. Returns the ``staging_id`` of every fact undone.
    """
    jobs = mart.table("etl_jobs")
    undone = stored(completed_jobs(jobs.where(F.col("start_time") >= F.lit(since))), "undone-jobs")
    facts = mart.table("fact_sales")
    again = stored(facts.join(undone, "job_id", "left_semi").select("staging_id").distinct(), "undone-sales")
    if undone.isEmpty():
        return again
    kept = {name: mart.table(name).join(undone, "job_id", "left_anti") for name in LOADED_TABLES}
    held = kept["fact_sales"].join(completed_jobs(jobs), "job_id", "left_semi").select("staging_id")
    pending = again.join(held, "staging_id", "left_anti").select(F.col("staging_id").alias("id"), F.lit(True).alias("_again"))
    staged = {}
    for part in mart.parts_of("staging_sales"):
        rows = mart.part(part).join(pending, "id", "left")
        staged[part] = rows.withColumn("processed", F.col("processed") & F.col("_again").isNull())
    # Before the switch: a stop between the two must not hide the sales from the next load.
    mart.forget_covered()
    mart.rewrite(kept | staged)
    return again


def reload(mart: Mart, since: dt.datetime) -> tuple[LoadResult, DataFrame]:
    """Undo every load since a date and load all pending sales in one run.

    Returns the result of the load, with its refused rows, and the
    ``staging_id`` of every sale whose earlier fact was undone. After a stop
    between the two steps, the next load takes the sales.
    """
    again = undo_loads(mart, since)
    return completed(mart.load()), again


def reload_since(spark: SparkSession, root: str, since: dt.datetime = SINCE) -> DataFrame:
    """Every sale loaded after the loads since a date were undone, and whether it had been loaded before."""
    result, again = reload(working_copy(spark, root), since)
    facts = result.facts.join(again.withColumn("reloaded", F.lit(True)), "staging_id", "left")
    return facts.select("staging_id", F.coalesce("reloaded", F.lit(False)).alias("reloaded"), "customer_id", "product_id", "date_key", "total_amount")


# One load into the mart as the kept runs left it.
RELOAD_SINCE_SQL = f"""WITH undone AS (SELECT DISTINCT job_id FROM main.etl_jobs WHERE status = 'COMPLETED' AND start_time >= {_SINCE_SQL}),
again AS (SELECT DISTINCT staging_id FROM main.fact_sales WHERE job_id IN (SELECT job_id FROM undone)),
staging_sales AS (SELECT * REPLACE (processed AND id NOT IN (SELECT staging_id FROM again) AS processed) FROM main.staging_sales),
{", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE job_id NOT IN (SELECT job_id FROM undone))" for t in LOADED_TABLES)}
SELECT staging_id, staging_id IN (SELECT staging_id FROM again) AS reloaded, customer_id, product_id, date_key, total_amount
FROM ({FACT_BUILD_SQL})"""

#: What a sale in an old warehouse and its staged row have in common.
SAME_SALE = ("customer_id", "product_id", "date_key", "quantity", "unit_price", "total_amount")


def staged_rows_of(facts: DataFrame, staging: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """``facts`` with the ``staging_id`` of the processed row that each came from, NULL where none is left.

    A fact and a row fit if they agree in ``SAME_SALE``, keys being looked up as
    a load does. Where several fit, the oldest facts take the lowest ids, so
    both sides are numbered within equal sales and joined by number.
    """
    processed = staging.where("processed")
    hot = load.hot_values(processed, ["customer_email", "product_name"])
    found = load.resolve(processed, customers, products, hot).where("reject_reason is null")
    found = found.withColumn("date_key", date_key(F.col("parsed_date")))
    sale = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in SAME_SALE])
    rows = sum_before(found.select(F.col("id").alias("staging_id"), sale.alias("_sale")), "_sale", ["staging_id"], F.lit(1))
    sold = sum_before(facts.drop("staging_id").withColumn("_sale", sale), "_sale", ["created_date", "sale_id"], F.lit(1))
    return sold.join(rows, ["_sale", "before"], "left").drop("_sale", "before")


def migrate(old: Mart, new: Mart) -> DataFrame:
    """Move a warehouse whose facts don't name their staged rows into the empty mart ``new``.

    Members and facts of completed loads are written as one audited run, and
    staging as it is, so what was unprocessed is what is pending. Returns the
    facts; those without a staged row have a NULL ``staging_id``.
    """
    job, start = str(uuid.uuid4()), utc_now()
    new.record_status(job, audit.RUNNING, start)
    customers, products = old.mart("dim_customers"), old.mart("dim_products")
    facts = staged_rows_of(old.mart("fact_sales"), old.table("staging_sales"), customers, products)
    new.append("staging_sales", old.table("staging_sales"))
    for name, rows in zip(LOADED_TABLES, (customers, products, facts)):
        new.append(name, rows.withColumn("job_id", F.lit(job)))
    moved = new.table("fact_sales").count()
    new.record_status(job, audit.COMPLETED, start, utc_now(), moved, 0)
    return new.mart("fact_sales")


def warehouse_migrate(spark: SparkSession, root: str) -> DataFrame:
    """Every sale of an old warehouse in its new mart, with the staged row it came from."""
    return migrate(Mart(spark, root), new_mart(spark)).select("sale_id", "staging_id", "customer_id", "product_id", "date_key", "total_amount")


_SAME = ", ".join(SAME_SALE)
WAREHOUSE_MIGRATE_SQL = f"""WITH {MART_CTES},
dated AS (SELECT *, {parse_date_sql('sale_date')} AS day FROM staging_sales WHERE processed),
keyed AS (SELECT id, c.customer_id, p.product_id, {date_key_sql('day')} AS date_key, quantity, unit_price, total_amount
          FROM dated JOIN (SELECT email, min(customer_id) AS customer_id FROM mart_customers GROUP BY email) c ON c.email = customer_email
          JOIN (SELECT product_name AS name, min(product_id) AS product_id FROM mart_products GROUP BY 1) p ON p.name = product_name
          WHERE day IS NOT NULL),
rows_no AS (SELECT *, row_number() OVER (PARTITION BY {_SAME} ORDER BY id) AS n FROM keyed),
facts_no AS (SELECT *, row_number() OVER (PARTITION BY {_SAME} ORDER BY created_date, sale_id) AS n FROM mart_facts)
SELECT f.sale_id, r.id AS staging_id, f.customer_id, f.product_id, f.date_key, f.total_amount
FROM facts_no f LEFT JOIN rows_no r ON f.n = r.n AND {" AND ".join(f"f.{c} IS NOT DISTINCT FROM r.{c}" for c in SAME_SALE)}"""
