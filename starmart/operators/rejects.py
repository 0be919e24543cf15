"""How many staged rows each load run refused, worked out from what the tables hold today.

A row is refused by every run from its staging until a run loads it, as long as
something about it fails. Instead of joining rows with runs, each row gives
events: +1 where runs begin to refuse it and -1 where they stop. Summed in time
order, the events before a run are the rows it refused.

Times are positions on one integer axis: an event that holds for runs starting
at or after a time t is at 2t, one that holds only for later runs at 2t + 1, and a run
that starts at t is at 2t (in microseconds).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_sale_date
from starmart.operators.audit import COMPLETED
from starmart.operators.load import REJECT_CUSTOMER, REJECT_DATE, REJECT_PRODUCT, hot_values, lookup_key

_DAY = 2 * 86_400_000_000


def from_time(time: Column) -> Column:
    """Position from which runs that start at ``time`` or later are."""
    return F.unix_micros(time) * 2


def after_time(time: Column) -> Column:
    """Position from which only runs that start later than ``time`` are."""
    return F.unix_micros(time) * 2 + 1


def refusals(staging: DataFrame, customers: DataFrame, facts: DataFrame, runs: DataFrame) -> DataFrame:
    """When each staged row was refused, and why: ``reject_reason``, ``first`` and ``until`` (positions; NULL: still is).

    ``runs`` has ``job_id`` and ``start_time`` of completed runs. Rows marked
    processed without a fact of any of them are left out.
    """
    loads = facts.join(runs, "job_id").groupBy(F.col("staging_id").alias("id")).agg(F.min(from_time(F.col("start_time"))).alias("_loaded"))
    members = customers.join(runs, "job_id").select("email", from_time(F.col("start_time")).alias("_known"))
    named = staging.where("customer_name is not null").select(F.col("customer_email").alias("email"), after_time(F.col("created_at")).alias("_known"))
    # The email is known from the first load of a member, or from the first named sale staged.
    emails = {"match": ("customer_email", "email"), "key": "_known"}
    rows = lookup_key(staging, members.unionByName(named), emails, hot_values(staging, ["customer_email"])["customer_email"])
    rows = rows.join(loads, "id", "left").where("not processed or _loaded is not null")
    later = F.when(F.col("product_name").isNull(), REJECT_PRODUCT).when(parse_sale_date(F.col("sale_date")).isNull(), REJECT_DATE)
    staged = after_time(F.col("created_at"))
    spans = F.array(
        F.struct(F.lit(REJECT_CUSTOMER).alias("reject_reason"), staged.alias("first"), F.least("_known", "_loaded").alias("until")),
        F.struct(later.alias("reject_reason"), F.when(F.col("_known").isNotNull(), F.greatest("_known", staged)).alias("first"), F.col("_loaded").alias("until")),
    )
    return rows.select(F.inline(spans)).where("reject_reason is not null and first is not null and (until is null or first < until)")


def refused_per_run(spans: DataFrame, runs: DataFrame) -> DataFrame:
    """``job_id``, ``start_time``, ``reject_reason`` and ``refused`` (rows) of each run that refused any.

    Events move to the first run that follows on the same day, or to the end
    of the day. Each day is one window, and what is left is a row for each run,
    day and reason, which are summed in order.
    """
    began, ended = spans.select("reject_reason", F.col("first").alias("at"), F.lit(1).alias("n")), spans.where("until is not null").select("reject_reason", "until", F.lit(-1))
    events = began.union(ended).groupBy("reject_reason", "at").agg(F.sum("n").alias("n"))
    starts = runs.select(from_time(F.col("start_time")).alias("at")).distinct()
    marks = events.withColumn("run", F.lit(None).cast("bigint")).unionByName(starts.withColumn("run", F.col("at")), allowMissingColumns=True)
    marks = marks.withColumn("day", F.floor(F.col("at") / _DAY))
    following = Window.partitionBy("day").orderBy("at", F.col("run").isNotNull()).rowsBetween(0, Window.unboundedFollowing)
    moved = marks.withColumn("to", F.coalesce(F.min("run").over(following), (F.col("day") + 1) * _DAY)).where("run is null")
    steps = moved.groupBy("reject_reason", F.col("to").alias("at")).agg(F.sum("n").alias("n")).withColumn("is_run", F.lit(False))
    reasons = F.explode(F.array(*map(F.lit, (REJECT_CUSTOMER, REJECT_PRODUCT, REJECT_DATE)))).alias("reject_reason")
    asked = starts.select(reasons, "at", F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("is_run"))
    so_far = F.sum("n").over(Window.partitionBy("reject_reason").orderBy("at", "is_run"))
    counts = steps.unionByName(asked).withColumn("refused", so_far).where("is_run and refused > 0")
    return runs.withColumn("at", from_time(F.col("start_time"))).join(counts, "at").select("job_id", "start_time", "reject_reason", "refused")


def completed_runs(jobs: DataFrame) -> DataFrame:
    """``job_id`` and ``start_time`` of each completed run, once."""
    return jobs.where(F.col("status") == COMPLETED).groupBy("job_id").agg(F.min("start_time").alias("start_time"))
