"""Judge page captures by the URL lists that held when each page was fetched.

Lists change: entries are added and removed on dated days. These changes
become intervals in which an entry is active, and every capture is matched
with the intervals of its host and parent domains that contain its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without port, user or final dot; null where there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]+)", 1)
    return F.nullif(F.regexp_replace(F.lower(host), r"\.$", ""), F.lit(""))


def domains_of(host: Column) -> Column:
    """The host and its parent domains down to two labels; the host alone where it has fewer or is an IP address."""
    labels = F.split(host, r"\.")
    address = host.rlike(r"^[0-9.]+$|^\[")
    longest = F.when(address, 1).otherwise(F.greatest(F.size(labels) - 1, F.lit(1)))
    return F.transform(F.sequence(F.lit(1), longest), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def active_intervals(changes: DataFrame) -> DataFrame:
    """Intervals in which each list holds each domain, from dated changes.

    ``changes`` has ``list_name``, ``domain``, ``changed_on`` and ``added``
    (false: removed). Of several changes on one day, an addition wins, so a
    domain and list have one change a day at most. Rows with a null domain or
    day are ignored. ``active_to`` is null while the entry still stands.
    """
    known = changes.where("domain is not null and changed_on is not null")
    days = known.groupBy("list_name", F.regexp_replace(F.lower("domain"), r"\.$", "").alias("domain"), F.to_date("changed_on").alias("active_from")).agg(F.max("added").alias("added"))
    later = F.lead("active_from").over(Window.partitionBy("list_name", "domain").orderBy("active_from"))
    return days.withColumn("active_to", later).where("added").drop("added")


def judged_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Every capture with the lists that were active for it when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``; more columns are
    ignored. Returns ``page_id``, ``host``, ``fetched_at``, ``lists`` (sorted
    names) and ``blocked``. Captures without a host or fetch time match no list.
    Captures are matched once per host and day, so a host with many captures
    costs no more than its days.
    """
    seen = captures.select("page_id", host_of(F.col("url")).alias("host"), "fetched_at", F.to_date("fetched_at").alias("day"))
    asked = seen.select("host", "day").where("host is not null and day is not null").distinct()
    asked = asked.withColumn("domain", F.explode(domains_of(F.col("host"))))
    active = (F.col("day") >= F.col("active_from")) & (F.col("active_to").isNull() | (F.col("day") < F.col("active_to")))
    found = asked.join(active_intervals(changes), "domain").where(active)
    found = found.groupBy("host", "day").agg(F.sort_array(F.collect_set("list_name")).alias("lists"))
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return seen.join(found, ["host", "day"], "left").select("page_id", "host", "fetched_at", lists.alias("lists"), (F.size(lists) > 0).alias("blocked"))
