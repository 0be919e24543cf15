"""Sales reports over the mart's facts.

Every report takes the mart facts (rows of completed loads) and, where it
needs names, the mart dimension members. Money is summed as decimal and only
averages and ratios are doubles. Reports aggregate the facts first and join
the (far smaller) aggregates to the dimensions afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import dates
from starmart.operators.calendar import BROADCAST_DAYS, in_calendar

MONEY = "decimal(38,2)"


def revenue(amount: str = "total_amount") -> Column:
    """Sum of an amount as decimal(38,2), NULL when nothing is summed."""
    return F.sum(amount).cast(MONEY)


def mean_of(total: Column, count: Column) -> Column:
    """A decimal total over a count as a double, NULL for a zero count."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def sales_summary(facts: DataFrame) -> DataFrame:
    """One row: total_sales, total_revenue, avg_order_value, total_items_sold."""
    return facts.agg(
        F.count(F.lit(1)).alias("total_sales"),
        revenue().alias("total_revenue"),
        F.count("total_amount").alias("_amounts"),
        F.sum("quantity").cast("bigint").alias("total_items_sold"),
    ).select(
        "total_sales",
        "total_revenue",
        mean_of(F.col("total_revenue"), F.col("_amounts")).alias("avg_order_value"),
        "total_items_sold",
    )


def _by_key(facts: DataFrame, key: str) -> DataFrame:
    return facts.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        revenue().alias("_revenue"),
        F.count("total_amount").alias("_amounts"),
    )


def _ranked_top(df: DataFrame, measure: str, key: str, n: int) -> DataFrame:
    """The first ``n`` rows by ``measure`` descending (NULL last), ties on ``key``.

    ``limit`` after ``orderBy`` is planned as a distributed top-k; the rank
    window then runs over at most ``n`` rows.
    """
    top = df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc()).limit(n)
    order = Window.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


def top_products(facts: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the highest revenue, ranked 1..n."""
    per_product = _by_key(facts, "product_id").join(
        products.select("product_id", "product_name", "category"), "product_id"
    )
    return _ranked_top(per_product, "_revenue", "product_id", n).select(
        "rank",
        "product_id",
        "product_name",
        "category",
        F.col("_rows").alias("sales_count"),
        F.col("_revenue").alias("revenue"),
    )


def top_customers(facts: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers who spent most, ranked 1..n."""
    per_customer = _by_key(facts, "customer_id").join(
        customers.select("customer_id", "customer_name", "email"), "customer_id"
    )
    return _ranked_top(per_customer, "_revenue", "customer_id", n).select(
        "rank",
        "customer_id",
        "customer_name",
        "email",
        F.col("_rows").alias("order_count"),
        F.col("_revenue").alias("total_spent"),
        mean_of(F.col("_revenue"), F.col("_amounts")).alias("avg_order_value"),
    )


def _daily(facts: DataFrame) -> DataFrame:
    """Facts pre-aggregated per date_key: rows, revenue, non-NULL amounts, items."""
    return facts.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("_rows"),
        revenue().alias("_revenue"),
        F.count("total_amount").alias("_amounts"),
        F.sum("quantity").alias("_items"),
    )


def monthly_sales(facts: DataFrame, calendar: DataFrame, days: int | None = None) -> DataFrame:
    """Sales count and revenue per calendar month; keys outside the calendar drop.

    Facts are reduced to one row per day before the join. The calendar is
    broadcast when its size (``days``) is known to be small.
    """
    cal = calendar.select("date_key", "year", "month", "month_name")
    if days is not None and days <= BROADCAST_DAYS:
        cal = F.broadcast(cal)
    return (
        _daily(facts)
        .join(cal, "date_key")
        .groupBy("year", "month", "month_name")
        .agg(F.sum("_rows").cast("bigint").alias("sales_count"), F.sum("_revenue").cast(MONEY).alias("revenue"))
        .orderBy("year", "month")
    )


def _with_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn("year", dates.key_year(F.col("date_key"))).withColumn(
        "month", dates.key_month(F.col("date_key"))
    )


def revenue_by_category_month(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, revenue and items per product category and month of sale."""
    per_product_month = (
        _with_month(facts)
        .groupBy("product_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            revenue().alias("_revenue"),
            F.sum("quantity").alias("_items"),
        )
    )
    return (
        per_product_month.join(products.select("product_id", "category"), "product_id")
        .groupBy("category", "year", "month")
        .agg(
            F.sum("_rows").cast("bigint").alias("sales_count"),
            F.sum("_revenue").cast(MONEY).alias("revenue"),
            F.sum("_items").cast("bigint").alias("items"),
        )
    )


def quarterly_sales(facts: DataFrame) -> DataFrame:
    """Sales, revenue, items and distinct customers per calendar quarter."""
    month = dates.key_month(F.col("date_key"))
    return (
        facts.withColumn("year", dates.key_year(F.col("date_key")))
        .withColumn("quarter", (F.floor((month - 1) / 3) + 1).cast("int"))
        .groupBy("year", "quarter")
        .agg(
            F.count(F.lit(1)).alias("sales_count"),
            revenue().alias("revenue"),
            F.sum("quantity").cast("bigint").alias("items"),
            F.countDistinct("customer_id").alias("customers"),
        )
    )


def weekly_sales(facts: DataFrame) -> DataFrame:
    """Sales and revenue per ISO week of the sale date."""
    day = dates.key_to_date(F.col("date_key"))
    return (
        _daily(facts)
        .withColumn("_day", day)
        .groupBy(
            F.extract(F.lit("YEAROFWEEK"), F.col("_day")).cast("int").alias("iso_year"),
            F.weekofyear("_day").cast("int").alias("iso_week"),
        )
        .agg(
            F.min(F.date_sub(F.col("_day"), F.weekday(F.col("_day")))).alias("week_start"),
            F.sum("_rows").cast("bigint").alias("sales_count"),
            F.sum("_revenue").cast(MONEY).alias("revenue"),
        )
    )


def weekday_sales(facts: DataFrame) -> DataFrame:
    """Sales per day of the week (Monday = 1), weekends marked."""
    day = dates.key_to_date(F.col("date_key"))
    return (
        _daily(facts)
        .withColumn("_day", day)
        .groupBy(
            dates.day_of_week(F.col("_day")).alias("day_of_week"),
            dates.day_name(F.col("_day")).alias("day_name"),
            dates.is_weekend(F.col("_day")).alias("is_weekend"),
        )
        .agg(
            F.sum("_rows").cast("bigint").alias("sales_count"),
            F.sum("_revenue").cast(MONEY).alias("revenue"),
            F.sum("_amounts").alias("_amounts"),
        )
        .select(
            "day_of_week",
            "day_name",
            "is_weekend",
            "sales_count",
            "revenue",
            mean_of(F.col("revenue"), F.col("_amounts")).alias("avg_amount"),
        )
    )


def daily_revenue(facts: DataFrame) -> DataFrame:
    """Revenue per sale day and the running total up to that day.

    The running total is a window over the per-day aggregate, one row per
    distinct day, never over the facts themselves.
    """
    upto = Window.orderBy("date_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _daily(facts).select(
        "date_key",
        dates.key_to_date(F.col("date_key")).alias("sale_date"),
        F.col("_rows").alias("sales_count"),
        F.col("_revenue").alias("revenue"),
        F.sum("_revenue").over(upto).cast(MONEY).alias("cumulative_revenue"),
    )


def profit_by_month(facts: DataFrame) -> DataFrame:
    """Revenue, profit and margin per month of sale."""
    return (
        _with_month(facts)
        .groupBy("year", "month")
        .agg(revenue().alias("revenue"), F.sum("profit").cast("decimal(38,3)").alias("profit"))
        .withColumn(
            "margin",
            F.when(
                F.col("revenue") != 0, F.col("profit").cast("double") / F.col("revenue").cast("double")
            ),
        )
    )


def facts_outside_calendar(facts: DataFrame, start, end) -> DataFrame:
    """Facts whose date_key names no day of the calendar from ``start`` to ``end``."""
    return facts.where(~in_calendar(F.col("date_key"), start, end)).select(
        "sale_id", "staging_id", "date_key", "total_amount"
    )


def customer_lifetime(facts: DataFrame) -> DataFrame:
    """Per customer: first and last sale day, orders, spend and breadth."""
    return facts.groupBy("customer_id").agg(
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
        F.count(F.lit(1)).alias("orders"),
        revenue().alias("total_spent"),
        F.countDistinct("product_id").alias("products"),
        F.countDistinct("date_key").alias("active_days"),
    )


def _month_index(key: Column) -> Column:
    return dates.key_year(key) * 12 + dates.key_month(key) - 1


def _customer_months(facts: DataFrame) -> DataFrame:
    """Per customer and month of sale: revenue; plus the customer's first month."""
    per_month = facts.groupBy("customer_id", _month_index(F.col("date_key")).alias("_ym")).agg(
        F.sum("total_amount").alias("_revenue")
    )
    first = per_month.groupBy("customer_id").agg(F.min("_ym").alias("_cohort"))
    return per_month.join(first, "customer_id")


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Customers of each first-purchase month active in each later month."""
    months = _customer_months(facts)
    active = months.groupBy("_cohort", (F.col("_ym") - F.col("_cohort")).alias("month_offset")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    sizes = months.where(F.col("_ym") == F.col("_cohort")).groupBy("_cohort").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    return active.join(sizes, "_cohort").select(
        F.floor(F.col("_cohort") / 12).cast("int").alias("cohort_year"),
        (F.pmod(F.col("_cohort"), F.lit(12)) + 1).cast("int").alias("cohort_month"),
        F.col("month_offset").cast("int").alias("month_offset"),
        "customers",
        "cohort_size",
    )


def new_vs_returning(facts: DataFrame) -> DataFrame:
    """Each month's customers and revenue split into first-time and returning."""
    months = _customer_months(facts).withColumn("_new", F.col("_ym") == F.col("_cohort"))
    zero = F.lit(0).cast(MONEY)
    return months.groupBy("_ym").agg(
        F.count_if(F.col("_new")).alias("new_customers"),
        F.count_if(~F.col("_new")).alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("_revenue"))).cast(MONEY), zero).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("_new"), F.col("_revenue"))).cast(MONEY), zero).alias(
            "returning_revenue"
        ),
    ).select(
        F.floor(F.col("_ym") / 12).cast("int").alias("year"),
        (F.pmod(F.col("_ym"), F.lit(12)) + 1).cast("int").alias("month"),
        "new_customers",
        "returning_customers",
        "new_revenue",
        "returning_revenue",
    )


def top_products_by_category(facts: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products of each category, ranked 1..k."""
    per_product = _by_key(facts, "product_id").join(
        products.select("product_id", "product_name", "category"), "product_id"
    )
    order = Window.partitionBy("category").orderBy(
        F.col("_revenue").desc_nulls_last(), F.col("product_id").asc()
    )
    return (
        per_product.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select(
            "category",
            "rank",
            "product_id",
            "product_name",
            F.col("_rows").alias("sales_count"),
            F.col("_revenue").alias("revenue"),
        )
    )


CONCENTRATION_LEVELS = (1, 10, 100, 1000)


def customer_concentration(facts: DataFrame, levels=CONCENTRATION_LEVELS) -> DataFrame:
    """Revenue held by the largest 1, 10, 100 and 1000 customers, and its share.

    Only the largest ``max(levels)`` customers are ranked (a distributed
    top-k); the total comes from a separate aggregate.
    """
    per_customer = facts.groupBy("customer_id").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("_revenue")
    )
    top = per_customer.orderBy(F.col("_revenue").desc(), "customer_id").limit(max(levels))
    ranked = top.withColumn(
        "_rank", F.row_number().over(Window.orderBy(F.col("_revenue").desc(), "customer_id"))
    )
    # One pass over the top rows and the per-customer totals together, so no
    # join is needed to put the total beside the top-n sums.
    rows = ranked.select(F.lit(True).alias("_top"), "_rank", "_revenue").unionByName(
        per_customer.select(F.lit(False).alias("_top"), F.lit(None).cast("int").alias("_rank"), "_revenue")
    )
    sums = rows.agg(
        F.sum(F.when(~F.col("_top"), F.col("_revenue"))).alias("_total"),
        *[
            F.sum(F.when(F.col("_top") & (F.col("_rank") <= n), F.col("_revenue"))).alias(f"_top{n}")
            for n in levels
        ],
    )
    stacked = sums.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("top_n"), F.col(f"_top{n}").alias("top_revenue"))
                    for n in levels
                ]
            )
        ).alias("_s"),
        "_total",
    )
    return stacked.select(
        F.col("_s.top_n").cast("int").alias("top_n"),
        F.coalesce(F.col("_s.top_revenue"), F.lit(0)).cast(MONEY).alias("top_revenue"),
        F.when(
            F.col("_total") != 0,
            F.col("_s.top_revenue").cast("double") / F.col("_total").cast("double"),
        ).alias("share"),
    )


def revenue_trend(facts: DataFrame) -> DataFrame:
    """Least-squares line through monthly revenue (x = months since year 0)."""
    monthly = (
        facts.where(F.col("total_amount").isNotNull())
        .groupBy(_month_index(F.col("date_key")).alias("x"))
        .agg(F.sum("total_amount").cast("double").alias("y"))
        .withColumn("x", F.col("x").cast("double"))
    )
    fit = monthly.agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
        F.regr_sxx("y", "x").alias("_sxx"),
        F.regr_syy("y", "x").alias("_syy"),
        F.regr_sxy("y", "x").alias("_sxy"),
    )
    slope = F.when((F.col("months") >= 2) & (F.col("_sxx") != 0), F.col("_sxy") / F.col("_sxx"))
    return fit.select(
        "months",
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(
            (F.col("months") >= 2) & (F.col("_sxx") != 0) & (F.col("_syy") != 0),
            F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy")),
        ).alias("r2"),
    )


def restatements(facts: DataFrame) -> DataFrame:
    """Sales and revenue per month of sale and (UTC) month of loading, and each sale month's revenue so far.

    The running total is over one row per load month, not over facts.
    """
    load_year, load_month = dates.utc_year_month(F.col("created_date"))
    per_load = (
        _with_month(facts)
        .groupBy(F.col("year").alias("sale_year"), F.col("month").alias("sale_month"), load_year.alias("load_year"), load_month.alias("load_month"))
        .agg(F.count(F.lit(1)).alias("sales_count"), revenue().alias("revenue"))
    )
    so_far = Window.partitionBy("sale_year", "sale_month").orderBy("load_year", "load_month")
    return per_load.withColumn("revenue_so_far", F.sum("revenue").over(so_far).cast(MONEY))
