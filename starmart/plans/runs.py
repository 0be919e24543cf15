"""Load-run jobs over a mart folder: run states, leftovers of failed or stopped
runs, reconciliation of recorded counts, run statistics, freshness, and what
earlier loads refused."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import utc_year_month
from starmart.operators import audit
from starmart.operators.combine import side_by_side
from starmart.operators.mart_view import completed_jobs
from starmart.plans.mart import Mart
from starmart.plans.next_load import RESOLVED_CTES
from starmart.plans.sql import MART_CTES


def job_audit(spark: SparkSession, root: str) -> DataFrame:
    """The current state of every load run, from its appended status events."""
    return Mart(spark, root).jobs()


_STATES_SQL = """states AS (
  SELECT job_id, any_value(job_name) AS job_name, min(start_time) AS start_time,
         coalesce(max(status) FILTER (WHERE status IN ('COMPLETED', 'FAILED')), 'RUNNING') AS status
  FROM etl_jobs GROUP BY job_id),
final AS (SELECT DISTINCT s.job_id, s.job_name, s.status, s.start_time, e.end_time, e.records_processed,
                 e.errors_count, CASE WHEN s.status = 'FAILED' THEN e.error_details END AS error_details
          FROM states s JOIN etl_jobs e ON e.job_id = s.job_id AND e.status = s.status)"""

JOB_AUDIT_SQL = f"WITH {_STATES_SQL} SELECT * FROM final"


def rolled_back_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of jobs that never completed, and how many were loaded again."""
    mart = Mart(spark, root)
    facts = mart.table("fact_sales")
    jobs = mart.table("etl_jobs")
    done = completed_jobs(jobs)
    leftovers = facts.join(done, "job_id", "left_anti")
    reloaded = (
        facts.join(done, "job_id", "left_semi")
        .select(F.col("staging_id").alias("_sid"))
        .distinct()
        .withColumn("_reloaded", F.lit(1))
    )
    per_job = (
        leftovers.join(reloaded, leftovers["staging_id"] == reloaded["_sid"], "left")
        .groupBy("job_id")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count("_reloaded").alias("reloaded"),
        )
    )
    status = jobs.groupBy("job_id").agg(
        F.when(F.max(F.col("status") == audit.FAILED), F.lit(audit.FAILED))
        .when(F.min(F.col("status") == audit.RUNNING), F.lit(audit.RUNNING))
        .alias("status")
    )
    return per_job.join(status, "job_id", "left").select("job_id", "status", "fact_rows", "reloaded")


ROLLED_BACK_ROWS_SQL = f"""WITH {MART_CTES},
left_over AS (SELECT * FROM fact_sales WHERE job_id NOT IN (SELECT job_id FROM done)),
st AS (SELECT job_id, CASE WHEN bool_or(status = 'FAILED') THEN 'FAILED'
                           WHEN bool_and(status = 'RUNNING') THEN 'RUNNING' END AS status
       FROM etl_jobs GROUP BY job_id)
SELECT l.job_id, st.status, count(*) AS fact_rows,
       count(*) FILTER (WHERE l.staging_id IN (SELECT staging_id FROM mart_facts)) AS reloaded
FROM left_over l LEFT JOIN st USING (job_id) GROUP BY l.job_id, st.status"""


def _fact_rows_per_job(facts: DataFrame) -> DataFrame:
    return facts.groupBy("job_id").agg(F.count(F.lit(1)).alias("fact_rows"))


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each completed load's recorded count against the facts it left."""
    mart = Mart(spark, root)
    completed = (
        mart.table("etl_jobs")
        .where(F.col("status") == audit.COMPLETED)
        .groupBy("job_id")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("records_processed").alias("records_processed"),
            F.max("errors_count").alias("errors_count"),
        )
    )
    counted = completed.join(_fact_rows_per_job(mart.table("fact_sales")), "job_id", "left")
    fact_rows = F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint")
    return counted.select(
        "job_id",
        "start_time",
        "records_processed",
        "errors_count",
        fact_rows.alias("fact_rows"),
        (fact_rows - F.col("records_processed")).alias("difference"),
    )


LOAD_RECONCILIATION_SQL = """WITH c AS (SELECT DISTINCT job_id, start_time, records_processed, errors_count
           FROM etl_jobs WHERE status = 'COMPLETED'),
f AS (SELECT job_id, count(*) AS n FROM fact_sales GROUP BY job_id)
SELECT c.job_id, start_time, records_processed, errors_count, coalesce(n, 0) AS fact_rows,
       coalesce(n, 0) - records_processed AS difference
FROM c LEFT JOIN f USING (job_id)"""


def stuck_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that started but never finished, with the rows they left behind."""
    mart = Mart(spark, root)
    stuck = mart.jobs().where(F.col("status") == audit.RUNNING).select("job_id", "start_time")
    members = (
        mart.table("dim_customers")
        .select("job_id")
        .unionByName(mart.table("dim_products").select("job_id"))
        .groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("_members"))
    )
    return (
        stuck.join(_fact_rows_per_job(mart.table("fact_sales")), "job_id", "left")
        .join(members, "job_id", "left")
        .select(
            "job_id",
            "start_time",
            F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("leftover_facts"),
            F.coalesce(F.col("_members"), F.lit(0)).cast("bigint").alias("leftover_members"),
        )
    )


STUCK_JOBS_SQL = """WITH s AS (SELECT job_id, min(start_time) AS start_time FROM etl_jobs GROUP BY job_id
           HAVING NOT bool_or(status IN ('COMPLETED', 'FAILED')))
SELECT job_id, start_time,
       (SELECT count(*) FROM fact_sales f WHERE f.job_id = s.job_id) AS leftover_facts,
       (SELECT count(*) FROM dim_customers c WHERE c.job_id = s.job_id)
       + (SELECT count(*) FROM dim_products p WHERE p.job_id = s.job_id) AS leftover_members
FROM s"""


def job_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Load runs per UTC month of start: outcomes, rows loaded, errors, run time."""
    states = Mart(spark, root).jobs()
    year, month = utc_year_month(F.col("start_time"))
    done = F.col("status") == audit.COMPLETED
    seconds = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1e6)
    return (
        states.groupBy(year.alias("year"), month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(done).alias("completed"),
            F.count_if(F.col("status") == audit.FAILED).alias("failed"),
            F.count_if(F.col("status") == audit.RUNNING).alias("stopped"),
            F.coalesce(F.sum(F.when(done, F.col("records_processed"))), F.lit(0))
            .cast("bigint")
            .alias("records_processed"),
            F.coalesce(F.sum(F.when(done, F.col("errors_count"))), F.lit(0))
            .cast("bigint")
            .alias("errors_count"),
            F.avg(F.when(done, seconds)).alias("avg_seconds"),
        )
    )


JOB_RUN_STATS_SQL = f"""WITH {_STATES_SQL}
SELECT CAST(year(timezone('UTC', start_time)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', start_time)) AS INTEGER) AS month, count(*) AS runs,
       count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS stopped,
       CAST(coalesce(sum(records_processed) FILTER (WHERE status = 'COMPLETED'), 0) AS BIGINT) AS records_processed,
       CAST(coalesce(sum(errors_count) FILTER (WHERE status = 'COMPLETED'), 0) AS BIGINT) AS errors_count,
       avg((epoch_us(end_time) - epoch_us(start_time)) / 1e6) FILTER (WHERE status = 'COMPLETED') AS avg_seconds
FROM final GROUP BY 1, 2"""


def load_freshness(spark: SparkSession, root: str) -> DataFrame:
    """How far the mart lags behind staging, in one row."""
    mart = Mart(spark, root)
    staging = mart.table("staging_sales")
    last = (
        mart.table("etl_jobs")
        .where(F.col("status") == audit.COMPLETED)
        .agg(
            F.max_by(F.struct("start_time", "end_time"), F.col("start_time")).alias("_last")
        )
        .select(
            F.col("_last.start_time").alias("last_load_start"),
            F.col("_last.end_time").alias("last_load_end"),
        )
    )
    newest = staging.agg(F.max("created_at").alias("newest_staged"))
    backlog = mart.pending().agg(
        F.count(F.lit(1)).alias("pending_rows"), F.min("created_at").alias("oldest_pending")
    )
    row = side_by_side([last, newest, backlog])
    hours = (F.unix_micros("newest_staged") - F.unix_micros("last_load_start")) / F.lit(3.6e9)
    return row.select(
        "last_load_start",
        "last_load_end",
        "newest_staged",
        "pending_rows",
        "oldest_pending",
        hours.alias("backlog_hours"),
    )


LOAD_FRESHNESS_SQL = f"""WITH {MART_CTES},
l AS (SELECT arg_max(start_time, start_time) AS s, arg_max(end_time, start_time) AS e
      FROM etl_jobs WHERE status = 'COMPLETED')
SELECT (SELECT s FROM l) AS last_load_start, (SELECT e FROM l) AS last_load_end,
       (SELECT max(created_at) FROM staging_sales) AS newest_staged,
       (SELECT count(*) FROM pending) AS pending_rows,
       (SELECT min(created_at) FROM pending) AS oldest_pending,
       (epoch_us((SELECT max(created_at) FROM staging_sales)) - epoch_us((SELECT s FROM l))) / 3.6e9 AS backlog_hours"""


def latest_completed_start(mart: Mart):
    """Start time of the latest completed load, or None; one scalar."""
    return (
        mart.table("etl_jobs")
        .where(F.col("status") == audit.COMPLETED)
        .agg(F.max("start_time"))
        .first()[0]
    )


def reject_reasons_summary(spark: SparkSession, root: str) -> DataFrame:
    """The next load's rejects by reason, and how many an earlier load refused."""
    mart = Mart(spark, root)
    last = latest_completed_start(mart)
    refused = F.col("created_at") < F.lit(last) if last is not None else F.lit(False)
    return (
        mart.plan_load()
        .resolved.where(F.col("reject_reason").isNotNull())
        .groupBy("reject_reason")
        .agg(
            F.count(F.lit(1)).alias("rejects"),
            F.min("created_at").alias("oldest_created_at"),
            F.count_if(refused).alias("already_refused"),
        )
    )


def reject_recoveries(spark: SparkSession, root: str) -> DataFrame:
    """Rows earlier loads refused that the next load will load."""
    mart = Mart(spark, root)
    last = latest_completed_start(mart)
    if last is None:
        seen = F.lit(False)
    else:
        seen = F.col("created_at") < F.lit(last)
    return (
        mart.plan_load()
        .resolved.where(F.col("reject_reason").isNull() & seen)
        .select("id", "customer_name", "customer_email", "customer_id")
    )


_LAST_COMPLETED = "(SELECT max(start_time) FROM etl_jobs WHERE status = 'COMPLETED')"

REJECT_REASONS_SUMMARY_SQL = f"""WITH {RESOLVED_CTES}
SELECT reject_reason, count(*) AS rejects, min(created_at) AS oldest_created_at,
       count(*) FILTER (WHERE created_at < {_LAST_COMPLETED}) AS already_refused
FROM resolved WHERE reject_reason IS NOT NULL GROUP BY reject_reason"""

REJECT_RECOVERIES_SQL = f"""WITH {RESOLVED_CTES}
SELECT id, customer_name, customer_email, customer_id FROM resolved
WHERE reject_reason IS NULL AND created_at < {_LAST_COMPLETED}"""
