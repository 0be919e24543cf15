"""The steps of an incremental star load, as DataFrame operators.

The order of a load is: pick the pending staged sales, add the customer and
product pairs the mart has not seen as new dimension members, resolve every
pending sale's keys, set aside the sales that cannot load with their first
failing reason, and build fact rows for the rest.

Semantics:

* Dimensions deduplicate on the whole pair, exact text, NULL equal to NULL;
  pairs with a NULL name are skipped. Members are added even when all their
  sales are rejected.
* Lookups use half of the pair (the email, or the product name) and take the
  lowest surrogate key, so a name under two categories keys all its sales to
  its first member and a plain join never multiplies facts.
* A sale fails, in this order, for its customer (NULL or unknown email), its
  product (NULL name) or its date (not a valid sale date). Failed sales stay
  pending and are retried by every later load.
* Profit is 20% of the amount, exact at three decimals; discount is 0.

Joins with all members of a dimension or all facts are merge joins. A broadcast
would send the whole table through the driver in every load, and Spark chooses it
by the size of the compressed files, which is far below that of their rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, parse_sale_date
from starmart.operators.keys import integer_buckets, number_rows

# Share of the sale amount booked as profit.
PROFIT_MARGIN = "0.2"

# Reject reasons, in the order they are tested.
REJECT_CUSTOMER = "customer"
REJECT_PRODUCT = "product"
REJECT_DATE = "date"

# Each dimension: its table, the staging columns of its pair, the dimension's own column names
# for them, its surrogate key, and the staging column the lookup matches on.
CUSTOMER_DIM = {
    "table": "dim_customers",
    "pair": ("customer_name", "customer_email"),
    "columns": ("customer_name", "email"),
    "key": "customer_id",
    "match": ("customer_email", "email"),
}
PRODUCT_DIM = {
    "table": "dim_products",
    "pair": ("product_name", "category"),
    "columns": ("product_name", "category"),
    "key": "product_id",
    "match": ("product_name", "product_name"),
}


def pending(staging: DataFrame, mart_facts: DataFrame) -> DataFrame:
    """Staged rows not processed and without a fact in the mart."""
    loaded = mart_facts.select(F.col("staging_id").alias("_loaded_id"))
    return staging.where(~F.col("processed")).join(
        loaded.hint("merge"), F.col("id") == F.col("_loaded_id"), "left_anti"
    )


def new_members(
    pending_rows: DataFrame, mart_members: DataFrame, dim: dict, next_key: int
) -> DataFrame:
    """Pairs of pending rows that no mart member has, with new surrogate keys.

    Returns ``key, name, attribute, first_staging_id`` using the dimension's
    column names; keys count on from ``next_key`` in order of the lowest
    staging id in which each pair occurs.
    """
    name, attr = dim["pair"]
    dim_name, dim_attr = dim["columns"]
    candidates = (
        pending_rows.where(F.col(name).isNotNull())
        .groupBy(F.col(name).alias(dim_name), F.col(attr).alias(dim_attr))
        .agg(F.min("id").alias("first_staging_id"))
    )
    known = mart_members.select(
        F.col(dim_name).alias("_known_name"), F.col(dim_attr).alias("_known_attr")
    )
    unseen = candidates.join(
        known.hint("merge"),
        (F.col(dim_name) == F.col("_known_name"))
        & F.col(dim_attr).eqNullSafe(F.col("_known_attr")),
        "left_anti",
    )
    numbered = number_rows(
        unseen,
        ["first_staging_id"],
        integer_buckets("first_staging_id"),
        dim["key"],
        start=next_key,
    )
    return numbered.select(dim["key"], dim_name, dim_attr, "first_staging_id")


def first_keys(members: DataFrame, dim: dict) -> DataFrame:
    """One row per lookup value: the lowest surrogate key holding it."""
    _, dim_match = dim["match"]
    return (
        members.where(F.col(dim_match).isNotNull())
        .groupBy(F.col(dim_match).alias("_match"))
        .agg(F.min(dim["key"]).alias(dim["key"]))
    )


# A lookup value held by more than this share of the rows is looked up apart.
HOT_SHARE = 0.001
# Loads leave values with fewer rows than this where they are: they fill no task.
HOT_ROWS = 10_000
# Parts over which the rows of such a value are dealt.
SPREAD = 200


def hot_values(rows: DataFrame, columns: Sequence[str], share: float = HOT_SHARE, least: int = 1) -> dict[str, list]:
    """Per column, the values held by more than about ``share`` of the rows, and more than ``least`` rows.

    One aggregate with a fixed-size sketch per column; at most ``1 / share``
    values each reach the driver. Which values are found changes how a lookup
    runs, never its result.
    """
    most = int(1 / share)
    tops = [F.expr(f"approx_top_k({c}, {most}, {max(10 * most, 10_000)})").alias(c) for c in columns]
    found = rows.agg(F.count(F.lit(1)).alias("_rows"), *tops).first()
    floor = max(found["_rows"] * share, least)
    return {c: [top["item"] for top in found[c] or [] if top["item"] is not None and top["count"] > floor] for c in columns}


def lookup_key(rows: DataFrame, members: DataFrame, dim: dict, hot: list | None = None) -> DataFrame:
    """Add the dimension's key to each row by its first match; NULL never matches.

    ``rows`` needs a unique ``id``. The key may also be a struct of columns. The lookup side holds one row per value, so
    no join repeats a row. Rows with a value in ``hot`` (a short list, see ``hot_values``)
    or with a NULL are dealt over ``SPREAD`` parts by their id, and the keys of hot values
    are repeated for each part. So a value on a large share of the rows (a guest
    checkout email) never fills one partition.
    """
    match_col, _ = dim["match"]
    value, match = F.col(match_col), F.col("_match")
    apart, parts = value.isNull(), F.array(F.lit(0))
    if hot:
        apart = apart | value.isin(hot)
        parts = F.when(match.isin(hot), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(parts)
    keys = first_keys(members, dim).withColumn("_of", F.explode(parts))
    rows = rows.withColumn("_part", F.when(apart, F.pmod(F.hash("id"), F.lit(SPREAD))).otherwise(0))
    joined = rows.join(keys.hint("merge"), (value == match) & (F.col("_part") == F.col("_of")), "left")
    return joined.drop("_part", "_of", "_match")


def resolve(
    pending_rows: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    hot: dict[str, list] | None = None,
) -> DataFrame:
    """Pending rows with their keys, parsed date and first reject reason (or NULL).

    ``customers`` and ``products`` are all members a lookup may use: those of
    the mart and those the load adds. ``hot`` maps a lookup column to its hot
    values (see ``hot_values``).
    """
    hot = hot or {}
    with_customer = lookup_key(pending_rows, customers, CUSTOMER_DIM, hot.get("customer_email"))
    with_keys = lookup_key(with_customer, products, PRODUCT_DIM, hot.get("product_name"))
    parsed = with_keys.withColumn("parsed_date", parse_sale_date(F.col("sale_date")))
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit(REJECT_CUSTOMER))
        .when(F.col("product_name").isNull() | F.col("product_id").isNull(), F.lit(REJECT_PRODUCT))
        .when(F.col("parsed_date").isNull(), F.lit(REJECT_DATE))
    )
    return parsed.withColumn("reject_reason", reason)


def rejects(resolved: DataFrame) -> DataFrame:
    """Rows that cannot load: id, reason and the three tested values."""
    return resolved.where(F.col("reject_reason").isNotNull()).select(
        "id", "reject_reason", "customer_email", "product_name", "sale_date"
    )


def sale_id(run_id: Column, staging_id: Column) -> Column:
    """A UUID-shaped id derived from the run and the staged row.

    Derived rather than random, so a task that is retried after an executor
    loss writes the same ids again; unique across runs because the run id is
    part of it.
    """
    h = F.md5(F.concat_ws(":", run_id, staging_id.cast("string")))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def build_facts(resolved: DataFrame, run_id: str, as_of: dt.datetime) -> DataFrame:
    """Fact rows for the resolved rows that load."""
    amount = F.col("total_amount")
    return resolved.where(F.col("reject_reason").isNull()).select(
        F.col("id").alias("staging_id"),
        sale_id(F.lit(run_id), F.col("id")).alias("sale_id"),
        "customer_id",
        "product_id",
        date_key(F.col("parsed_date")).alias("date_key"),
        "quantity",
        "unit_price",
        "total_amount",
        F.lit(0).cast("decimal(18,2)").alias("discount"),
        (amount * F.lit(PROFIT_MARGIN).cast("decimal(1,1)")).cast("decimal(18,3)").alias("profit"),
        F.lit(as_of).cast("timestamp").alias("created_date"),
    )


def processed_flags(staging: DataFrame, loaded_ids: DataFrame) -> DataFrame:
    """Each staged row's flag once the rows in ``loaded_ids.staging_id`` load."""
    loaded = loaded_ids.select(F.col("staging_id").alias("_loaded_id"), F.lit(True).alias("_loaded"))
    return staging.join(loaded, F.col("id") == F.col("_loaded_id"), "left").select(
        "id", (F.col("processed") | F.coalesce(F.col("_loaded"), F.lit(False))).alias("processed")
    )
