"""Shared pieces of the reference SQL that tests run on DuckDB.

The SQL states, in plain set terms, what several jobs return; tests run it
over the same Parquet tables (registered as views under their table names)
and compare it with the Spark jobs. These fragments are reused by the
per-job SQL constants.
"""

# Mart rows: dimension and fact rows of jobs with a COMPLETED status event;
# pending rows: unprocessed staged sales without a mart fact.
MART_CTES = """
done AS (SELECT DISTINCT job_id FROM etl_jobs WHERE status = 'COMPLETED'),
mart_facts AS (SELECT * FROM fact_sales WHERE job_id IN (SELECT job_id FROM done)),
mart_customers AS (SELECT * FROM dim_customers WHERE job_id IN (SELECT job_id FROM done)),
mart_products AS (SELECT * FROM dim_products WHERE job_id IN (SELECT job_id FROM done)),
pending AS (
  SELECT * FROM staging_sales
  WHERE NOT processed AND id NOT IN (SELECT staging_id FROM mart_facts)
)"""


def parse_date_sql(col: str) -> str:
    """DuckDB expression for the sale-date rules: a DATE or NULL."""
    return f"""(CASE
  WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    THEN CAST(try_strptime({col}, '%Y-%m-%d %H:%M:%S') AS DATE)
  WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
    THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE)
  WHEN regexp_full_match({col}, '[0-9]{{8}}')
    THEN CAST(try_strptime({col}, '%Y%m%d') AS DATE)
END)"""


def date_key_sql(day: str) -> str:
    """DuckDB expression: yyyyMMdd integer of a DATE."""
    return f"CAST(year({day}) * 10000 + month({day}) * 100 + day({day}) AS INTEGER)"
