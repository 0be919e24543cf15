"""Table schemas of the mart and of its inputs, as Spark DDL strings.

Dimension and fact tables carry the ``job_id`` of the load that wrote them as
their last column; on disk it is the partition column, so a load's rows can
be told apart (and ignored until the load has completed).
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STAGING_SALES = (
    "id bigint, customer_name string, customer_email string, product_name string, "
    "category string, sale_date string, quantity bigint, unit_price decimal(18,2), "
    "total_amount decimal(18,2), processed boolean, created_at timestamp"
)
DIM_CUSTOMERS = (
    "customer_id bigint, customer_name string, email string, city string, state string, "
    "country string, created_date date, updated_date date, job_id string"
)
DIM_PRODUCTS = (
    "product_id bigint, product_name string, category string, subcategory string, "
    "price decimal(18,2), cost decimal(18,2), created_date date, updated_date date, job_id string"
)
DIM_TIME = (
    "date_key int, full_date date, year int, quarter int, month int, week int, "
    "day_of_week int, day_name string, month_name string, is_weekend boolean"
)
FACT_SALES = (
    "sale_id string, customer_id bigint, product_id bigint, date_key int, quantity bigint, "
    "unit_price decimal(18,2), total_amount decimal(18,2), discount decimal(18,2), "
    "profit decimal(18,3), created_date timestamp, staging_id bigint, job_id string"
)
ETL_JOBS = (
    "job_id string, job_name string, status string, start_time timestamp, end_time timestamp, "
    "records_processed bigint, errors_count bigint, error_details string"
)

# Inputs that arrive beside the mart.
SALE_FEED = (
    "file_name string, line_no int, received_at timestamp, customer_name string, "
    "customer_email string, product_name string, category string, sale_date string, "
    "quantity string, unit_price string, total_amount string"
)
STORE_KPIS = (
    "store_code string, kpi_date date, footfall bigint, orders bigint, revenue double, "
    "avg_basket double, return_rate double, staff_hours double, fx_rate double, "
    "promo boolean, region string"
)
KPI_CSV = "file_name string, line_no int, line string"

# Bookkeeping tables written by the jobs.
# Every staged feed line with its staging id: the record that keeps a line from
# being staged twice, and the source for repairing an interrupted staging write.
FEED_LEDGER = (
    "file_name string, line_no int, id bigint, customer_name string, customer_email string, "
    "product_name string, category string, sale_date string, quantity bigint, "
    "unit_price decimal(18,2), total_amount decimal(18,2), processed boolean, created_at timestamp, "
    "file_bucket int"
)
FEED_QUARANTINE = "file_name string, line_no int, failed_column string, value string, file_bucket int"
# Staged rows as appended, by the number of loads started before: those of an earlier batch than
# the last completed load were covered by it.
STAGING_BATCHES = STAGING_SALES + ", batch int"
# The number of each load, given when it starts; a row without a load makes the next one look at every row.
LOAD_NUMBERS = "load_no int, job_id string"
# Rows that a load left pending, in full: refused, or staged after its cut-off.
CARRIED_SALES = STAGING_SALES + ", job_id string"
LOAD_REJECTS = "id bigint, reject_reason string, job_id string"
QUALITY_HISTORY = (
    "checked_at timestamp, table_name string, issue_count int, position int, issue string"
)
# Where a table that was rewritten lives now; the latest row of a table holds.
TABLE_VERSIONS = "table_name string, folder string, switched_at timestamp"
# The customer that took over each merged one.
CUSTOMER_MERGES = "merged_id bigint, customer_id bigint"
# The mart as one flat table, for tools that can't join.
SALES_EXPORT = (
    "sale_id string, date_key int, year int, quarter int, month int, month_name string, "
    "is_weekend boolean, customer_name string, email string, product_name string, category string, "
    "quantity bigint, unit_price decimal(18,2), total_amount decimal(18,2), profit decimal(18,3)"
)

# The six tables of the star schema, in creation order.
MART_TABLES = {
    "staging_sales": STAGING_SALES,
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "dim_time": DIM_TIME,
    "fact_sales": FACT_SALES,
    "etl_jobs": ETL_JOBS,
}

# Tables written partitioned by the load that produced them.
JOB_PARTITIONED = ("dim_customers", "dim_products", "fact_sales", "load_rejects", "carried_sales")
# Feed bookkeeping, partitioned by a hash bucket of the file name, so a batch
# of feed files only reads the partitions of its own files.
FILE_PARTITIONED = ("feed_ledger", "feed_quarantine")
# Columns that tables are partitioned by.
PARTITIONED = {"sales_export": ("year", "month"), "staging_batches": ("batch",)} | dict.fromkeys(JOB_PARTITIONED, ("job_id",)) | dict.fromkeys(FILE_PARTITIONED, ("file_bucket",))
FILE_BUCKETS = 256

ALL_TABLES = {
    **MART_TABLES,
    "sale_feed": SALE_FEED,
    "store_kpis": STORE_KPIS,
    "kpi_csv": KPI_CSV,
    "feed_ledger": FEED_LEDGER,
    "feed_quarantine": FEED_QUARANTINE,
    "quality_history": QUALITY_HISTORY,
    "load_rejects": LOAD_REJECTS,
    "staging_batches": STAGING_BATCHES,
    "load_numbers": LOAD_NUMBERS,
    "carried_sales": CARRIED_SALES,
    "table_versions": TABLE_VERSIONS,
    "customer_merges": CUSTOMER_MERGES,
    "sales_export": SALES_EXPORT,
}


_SIMPLE_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "double": DoubleType(),
}


def _type(name: str) -> DataType:
    decimal = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if decimal:
        return DecimalType(int(decimal.group(1)), int(decimal.group(2)))
    return _SIMPLE_TYPES[name]


def fields_of(name: str) -> list[tuple[str, str]]:
    """(column, type name) pairs of a known table, in stored order."""
    out = []
    for item in re.split(r",(?![^()]*\))", ALL_TABLES[name]):
        column, type_name = item.strip().split(" ", 1)
        out.append((column, type_name.strip()))
    return out


def columns_of(name: str) -> list[str]:
    """Column names of a known table, in stored order."""
    return [column for column, _ in fields_of(name)]


def schema_of(name: str) -> StructType:
    """The StructType of a known table (built without a Spark session)."""
    return StructType([StructField(c, _type(t), True) for c, t in fields_of(name)])
