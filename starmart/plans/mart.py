"""The mart: six tables under one folder, and the writes that change them.

Storage is append-only Parquet. Dimensions and facts are partitioned by the
``job_id`` of the load that wrote them, and a load appends its COMPLETED
status event only after all its rows are written; readers keep only rows of
completed jobs, so a load is all or nothing without a table format. This
assumes one writer at a time.

Work that changes stored rows writes whole new tables beside the old ones and
then appends their places to ``table_versions``, all in one write. Until that
write is complete every reader sees the old tables.

Loads don't reread history. Staged rows are appended to ``staging_batches``,
partitioned by the number of loads started before, and a load keeps the rows it
leaves pending in ``carried_sales``. So the next one reads what the last
completed load carried over and the batches since.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import audit, load, reports
from starmart.operators.calendar import DEFAULT_END, DEFAULT_START, build_calendar
from starmart.operators.keys import fitted_width, integer_buckets, number_rows
from starmart.operators.mart_view import completed_jobs, mart_rows
from starmart.schemas import FILE_PARTITIONED, MART_TABLES, PARTITIONED, schema_of
from starmart.session import new_work_dir, together, work_dir
from starmart.sources.tables import read_partitions, read_table, table_exists, table_path


#: Stored tables whose rows make up a table together, where that isn't the one of its name.
PARTS = {"staging_sales": ("staging_sales", "staging_batches")}
#: Tables written whole, which hide the table of the same name below an overlay.
REPLACED_TABLES = ("dim_time",)


def utc_now() -> dt.datetime:
    """The current time in UTC, without microseconds beyond Spark's precision."""
    return dt.datetime.now(dt.timezone.utc)


@dataclass
class LoadPlan:
    """Lazy frames of one load, computed from the mart as it stands."""

    new_customers: DataFrame
    new_products: DataFrame
    resolved: DataFrame
    facts: DataFrame
    rejects: DataFrame


@dataclass
class LoadResult:
    """Outcome of a load: its job id and status, and its facts and rejects."""

    job_id: str
    status: str
    records_processed: int
    errors_count: int
    facts: DataFrame | None
    rejects: DataFrame | None
    error: str | None = None


@dataclass
class LoadSeries:
    """What loads in a row pass on, while nothing else but staging writes to the mart.

    Each then finds the pending rows and known members without searching the whole mart.
    """

    members: str  # folder for the key and pair of every member
    last: tuple[int, str] | None = None  # number and id of the last load


class Mart:
    """A star-schema sales mart stored under ``root``.

    With ``base``, the mart is an overlay: it reads the tables stored under
    ``base`` (which may be read-only) together with the rows it writes under
    ``root``, so loads can be tried on top of an existing mart without
    copying or changing it.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None
        self._below = Mart(spark, base) if base else None
        self._folders: dict[str, str] | None = None

    # -- reading ---------------------------------------------------------------

    def folders(self) -> dict[str, str]:
        """Where the tables that were rewritten live now: a folder name for each; read once."""
        if self._folders is None:
            self._folders = {}
            if table_exists(self.spark, self.root, "table_versions"):
                latest = read_table(self.spark, self.root, "table_versions").groupBy("table_name").agg(F.max_by("folder", "switched_at"))
                self._folders = {name: folder for name, folder in latest.collect()}
        return self._folders

    def table(self, name: str) -> DataFrame:
        """A stored table, every row as stored (base rows first for an overlay).

        An overlay's own calendar hides the one below it, as it replaces it;
        so does every table that the overlay has rewritten.
        """
        parts = self.parts_of(name) or [name]
        columns = schema_of(name).fieldNames() if name in PARTS else ["*"]
        return reduce(DataFrame.unionByName, [self.part(part).select(*columns) for part in parts])

    def part(self, name: str) -> DataFrame:
        """One stored table, without the others that make up a table with it (see ``PARTS``)."""
        if name in self.folders():
            return read_table(self.spark, self.root, name, self.folders()[name])
        own = table_exists(self.spark, self.root, name)
        if self._below is None or own and name in REPLACED_TABLES or not self._below._has(name):
            return read_table(self.spark, self.root, name)
        below = self._below.part(name)
        return below.unionByName(read_table(self.spark, self.root, name)) if own else below

    def partitions(self, name: str, column: str, values: Sequence) -> DataFrame:
        """Stored rows with some values of the column that a table is partitioned by; empty if there are none."""
        own = self._own_partitions(name, column, values)
        if name in self.folders() or self._below is None or not self._below._has(name):
            return own
        return self._below.part(name).where(F.col(column).isin(list(values))).unionByName(own)

    def _own_partitions(self, name: str, column: str, values: Sequence) -> DataFrame:
        """The same, without rows below an overlay."""
        return read_partitions(self.spark, self.root, name, column, values, self.folders().get(name))

    def _has(self, part: str) -> bool:
        return part in self.folders() or self._below is not None and self._below._has(part) or table_exists(self.spark, self.root, part)

    def exists(self, name: str) -> bool:
        return bool(self.parts_of(name))

    def parts_of(self, name: str) -> list[str]:
        """The stored tables that make up a table."""
        return [part for part in PARTS.get(name, (name,)) if self._has(part)]

    def retired_folders(self) -> list[str]:
        """Folders under ``root`` with former contents of rewritten tables, which nothing reads any more.

        Their owner may remove them; after an erasure they must go, as they hold what was erased.
        """
        if not self.folders():
            return []
        written = {r.folder for r in read_table(self.spark, self.root, "table_versions").select("folder").distinct().collect()}
        plain = {name for name in self.folders() if table_exists(self.spark, self.root, name)}
        return [table_path(self.root, folder) for folder in sorted((written | plain) - set(self.folders().values()))]

    def mart(self, name: str) -> DataFrame:
        """Rows of a dimension or fact table that belong to completed loads."""
        return mart_rows(self.table(name), self.table("etl_jobs"))

    def processed_flags(self) -> DataFrame:
        """Each staged row's id and processed flag: stored as processed, or loaded.

        The stored flag is never rewritten; a row counts as processed once a
        completed load has written its fact.
        """
        return load.processed_flags(self.table("staging_sales"), self.mart("fact_sales"))

    def report(self, products: int = 5, customers: int = 10) -> dict[str, DataFrame]:
        """The four sales reports over the mart, as lazy DataFrames.

        Keys: sales_summary, top_products, monthly_sales (by the stored
        calendar when it has days, else the default calendar) and top_customers.
        """
        facts = self.mart("fact_sales")
        calendar = self.table("dim_time") if self.exists("dim_time") else None
        if calendar is None or calendar.isEmpty():
            calendar = build_calendar(self.spark, DEFAULT_START, DEFAULT_END)
        return {
            "sales_summary": reports.sales_summary(facts),
            "top_products": reports.top_products(facts, self.mart("dim_products"), products),
            "monthly_sales": reports.monthly_sales(facts, calendar),
            "top_customers": reports.top_customers(facts, self.mart("dim_customers"), customers),
        }

    def jobs(self) -> DataFrame:
        """Current state of every load run."""
        return audit.job_states(self.table("etl_jobs"))

    # -- writing ---------------------------------------------------------------

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, in the table's column order; staged rows go to the current batch."""
        if name == "staging_sales":
            name, df = "staging_batches", df.withColumn("batch", F.lit(self.last_load_number()))
        self._write(name, df)

    def _write(self, name: str, df: DataFrame) -> None:
        ordered = df.select(*schema_of(name).fieldNames())
        if name in FILE_PARTITIONED:
            # Rows of a bucket come together in few files; a large bucket is split.
            writer = ordered.hint("rebalance", "file_bucket").write.mode("append")
        else:
            writer = ordered.write.mode("append")
        if name in PARTITIONED:
            writer = writer.partitionBy(*PARTITIONED[name])
        writer.parquet(table_path(self.root, self.folders().get(name, name)))

    def rewrite(self, tables: dict[str, DataFrame]) -> None:
        """Give each of some tables new contents, all at the same moment.

        The new contents are written to new folders and may read the old ones.
        The switch is one small write at the end: stopped before it, the mart is
        as it was, and the unfinished folders are never read. The former
        folders stay until their owner removes them.
        """
        folders = {name: f"{name}-{uuid.uuid4().hex}" for name in tables}
        for name, df in tables.items():
            writer, columns = df.select(*schema_of(name).fieldNames()), PARTITIONED.get(name, ())
            if columns:
                # Rows of a partition come together in few files; a large partition is split.
                writer = writer.hint("rebalance", *columns)
            writer.write.partitionBy(*columns).parquet(table_path(self.root, folders[name]))
        self._switch(folders)

    def _switch(self, folders: dict[str, str]) -> None:
        now = utc_now()
        rows = [(name, folder, now) for name, folder in folders.items()]
        self.append("table_versions", self.spark.createDataFrame(rows, schema_of("table_versions")).coalesce(1))
        self._folders = self.folders() | folders

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the contents of the calendar; other tables only grow."""
        if name not in REPLACED_TABLES:
            raise ValueError(f"{name} is append-only")
        ordered = df.select(*schema_of(name).fieldNames())
        ordered.write.mode("overwrite").parquet(table_path(self.root, name))

    def create(self) -> DataFrame:
        """Create each missing table empty; existing tables are left untouched.

        Returns one row per table: name, stored column names and row count.
        """
        for name in MART_TABLES:
            if not self.exists(name):
                empty = self.spark.createDataFrame([], schema_of(name))
                self._write(name, empty)
        return table_summary(self, list(MART_TABLES))

    def populate_calendar(self, start=None, end=None) -> DataFrame:
        """Replace the calendar with the days from ``start`` to ``end`` (default 2023-2024)."""
        calendar = build_calendar(self.spark, start or DEFAULT_START, end or DEFAULT_END)
        self.replace("dim_time", calendar)
        return self.table("dim_time")

    def stage(self, sales: DataFrame, order_by: str = "id", as_of: dt.datetime | None = None) -> DataFrame:
        """Append sales to staging: the eight business columns plus id, processed, created_at.

        When ``sales`` has no ``id``, ids continue from the largest one in use,
        in order of ``order_by`` if that is a unique integer column of
        ``sales``, else in any order. Given ids must be new and unique.
        ``created_at`` defaults to ``as_of`` (the time of the call). Rows are
        not deduplicated. Returns the rows as staged.
        """
        if "id" not in sales.columns:
            if order_by not in sales.columns:
                # Written first, so that every later read sees the same row numbers.
                order_by, path = "_row", f"{new_work_dir(self.spark, 'stage')}/sales.parquet"
                sales.withColumn(order_by, F.monotonically_increasing_id()).write.parquet(path)
                sales = self.spark.read.parquet(path)
            width = fitted_width(sales, order_by)
            sales = number_rows(sales, [order_by], integer_buckets(order_by, width), "id", start=self.next_staging_id())
        else:
            given = sales.select(F.col("id").cast("bigint").alias("id"))
            if not given.groupBy("id").count().where("count > 1 or id is null").isEmpty():
                raise ValueError("staging ids must be unique and not null")
            if not given.join(self.staging_ids(), "id", "left_semi").isEmpty():
                raise ValueError("some staging ids are already in use")
        if "processed" not in sales.columns:
            sales = sales.withColumn("processed", F.lit(False))
        if "created_at" not in sales.columns:
            sales = sales.withColumn("created_at", F.lit(as_of or utc_now()).cast("timestamp"))
        typed = sales.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of("staging_sales").fields]
        )
        self.append("staging_sales", typed)
        return typed

    def staging_ids(self) -> DataFrame:
        """Every staging id given out: staged, or kept in the feed ledger for staging."""
        ids = self.table("staging_sales").select("id")
        return ids.union(self.table("feed_ledger").select("id")) if self.exists("feed_ledger") else ids

    def next_staging_id(self) -> int:
        """The largest staging id given out + 1."""
        return next_key(self.staging_ids(), "id")

    def copy_from(self, source_root: str, names: list[str] | None = None) -> None:
        """Append the tables stored under ``source_root`` into this mart.

        Used to start a mart from an exported snapshot, or to try loads on a
        copy without touching the original. Missing source tables are skipped.
        """
        for name in names or list(MART_TABLES):
            if table_exists(self.spark, source_root, name):
                self.append(name, read_table(self.spark, source_root, name))
        # Copied facts may be those of rows that this mart holds as pending.
        self.forget_covered()

    def record_status(self, *event) -> None:
        """Append one status event (see ``audit.status_event``) to etl_jobs."""
        row = audit.status_event(*event)
        self.append("etl_jobs", self.spark.createDataFrame([row], schema_of("etl_jobs")).coalesce(1))

    # -- loading ---------------------------------------------------------------

    def new_members(self, dim: dict, pending_rows: DataFrame) -> DataFrame:
        """The members of a dimension that loading ``pending_rows`` adds, with their keys."""
        members = self.mart(dim["table"])
        return load.new_members(pending_rows, members, dim, next_key(members, dim["key"]))

    def _write_members(self, dims: list[dict], path: str) -> None:
        """Write key and pair of the members of some dimensions to ``path``.

        So a load looks up which jobs completed once, not for every use of a member.
        """
        stored = [member_pairs(self.table(dim["table"]), dim, "job_id") for dim in dims]
        rows = mart_rows(reduce(DataFrame.unionByName, stored), self.table("etl_jobs"), "_key").drop("job_id")
        rows.write.partitionBy("_dim").parquet(path)

    def _members(self, dims: list[dict], path: str) -> list[DataFrame]:
        """Key and pair of the members of some dimensions, as written to ``path``."""
        kept = self.spark.read.schema("_key bigint, _0 string, _1 string, _dim string").parquet(path)
        return [
            kept.where(F.col("_dim") == dim["table"]).select(F.col("_key").alias(dim["key"]), *[F.col(f"_{i}").alias(c) for i, c in enumerate(dim["columns"])])
            for dim in dims
        ]

    def plan_load(self, job_id: str | None = None, as_of: dt.datetime | None = None) -> LoadPlan:
        """The frames of the next load, without writing anything."""
        job_id = job_id or str(uuid.uuid4())
        as_of = as_of or utc_now()
        pending_rows = self.pending()
        new_customers = self.new_members(load.CUSTOMER_DIM, pending_rows)
        new_products = self.new_members(load.PRODUCT_DIM, pending_rows)
        customers = self.mart("dim_customers").select("customer_id", "email").unionByName(
            new_customers.select("customer_id", "email")
        )
        products = self.mart("dim_products").select("product_id", "product_name").unionByName(
            new_products.select("product_id", "product_name")
        )
        resolved = load.resolve(pending_rows, customers, products, hot_lookups(pending_rows))
        return LoadPlan(
            new_customers=new_customers,
            new_products=new_products,
            resolved=resolved,
            facts=load.build_facts(resolved, job_id, as_of),
            rejects=load.rejects(resolved),
        )

    def last_load_number(self) -> int:
        """The number of the last load started, 0 before the first."""
        return (self.table("load_numbers").agg(F.max("load_no")).first()[0] or 0) if self.exists("load_numbers") else 0

    def forget_covered(self) -> None:
        """Make the next load compare all staged rows with all facts, whatever earlier loads covered."""
        self._number_load(None)

    def _number_load(self, job_id: str | None, last: int | None = None) -> int:
        """Give a load the number after ``last``, by default the last in use, which also begins a new batch of staging."""
        number = (self.last_load_number() if last is None else last) + 1
        self.append("load_numbers", self.spark.createDataFrame([(number, job_id)], schema_of("load_numbers")).coalesce(1))
        return number

    def _last_cover(self) -> tuple[int, str] | None:
        """Number and id of the last completed load, if what it carried over can be relied on."""
        if not self.exists("load_numbers"):
            return None
        done = completed_jobs(self.table("etl_jobs")).withColumn("_done", F.lit(True))
        known = self.table("load_numbers").unionByName(done, allowMissingColumns=True)
        loads = known.groupBy("job_id").agg(F.max("load_no").alias("load_no"), F.max("_done").alias("_done"))
        usable = loads.where("load_no is not null and (_done or job_id is null)")
        last = usable.agg(F.max(F.struct("load_no", "job_id"))).first()[0]
        return (last.load_no, last.job_id) if last and last.job_id else None

    def pending(self, created_before: dt.datetime | None = None) -> DataFrame:
        """Staged rows not processed and without a fact in the mart.

        Whatever their ids or staging times: backfills and rows left by a load
        with a cut-off date are never missed. Before the first load of its own,
        a mart compares all staged rows with all facts. After it, only the rows the
        last completed load carried over and those staged since are read.
        """
        cover = self._last_cover()
        if cover is None:
            rows = load.pending(self.table("staging_sales"), self.mart("fact_sales"))
        else:
            columns = schema_of("staging_sales").fieldNames()
            since = self.table("staging_batches").where(F.col("batch") >= cover[0]).where("not processed") if self.exists("staging_batches") else None
            rows = self.table("carried_sales").where(F.col("job_id") == cover[1]).select(*columns)
            rows = rows if since is None else rows.unionByName(since.select(*columns))
        return rows if created_before is None else rows.where(F.col("created_at") < F.lit(created_before))

    def _pending_after(self, last: tuple[int, str]) -> DataFrame:
        """The rows that the last load carried over and those staged since, if no other load has started since."""
        columns = schema_of("staging_sales").fieldNames()
        since = self._own_partitions("staging_batches", "batch", [last[0]]).where("not processed")
        return self._own_partitions("carried_sales", "job_id", [last[1]]).select(*columns).unionByName(since.select(*columns))

    def load(
        self,
        as_of: dt.datetime | None = None,
        created_before: dt.datetime | None = None,
        series: LoadSeries | None = None,
    ) -> LoadResult:
        """Load every pending staged sale; all or nothing apart from rejects.

        Appends RUNNING, then the new members and the facts under a new
        job_id, then COMPLETED with its counts. On an error it appends FAILED
        with the message, and nothing it wrote becomes part of the mart.
        Loads in a row can share a ``series``, which ends with the first that fails.
        """
        job_id = str(uuid.uuid4())
        as_of = as_of or utc_now()
        start = utc_now()
        self.record_status(job_id, audit.RUNNING, start)
        try:
            number, result = self._load(job_id, as_of, created_before, series)
        except Exception as exc:  # the run is recorded as FAILED, then reported
            self.record_status(job_id, audit.FAILED, start, utc_now(), 0, 0, str(exc))
            return LoadResult(job_id, audit.FAILED, 0, 0, None, None, str(exc))
        self.record_status(
            job_id, audit.COMPLETED, start, utc_now(), result.records_processed, result.errors_count
        )
        if series:
            series.last = (number, job_id)
        return result

    def _load(
        self, job_id: str, as_of: dt.datetime, created_before: dt.datetime | None, series: LoadSeries | None
    ) -> tuple[int, LoadResult]:
        """Write the members, facts and refusals of a load; also returns its number.

        The pending rows and then the resolved rows are written once to a
        working folder, so no later step, nor the loss of an executor, repeats
        the joins behind them. The folder is gone when the load ends.
        """
        dims, columns = [load.CUSTOMER_DIM, load.PRODUCT_DIM], schema_of("staging_sales").fieldNames()
        with work_dir(self.spark, "load") as work:
            members = series.members if series else f"{work}/members.parquet"
            # What is staged from here on belongs to the next load.
            number = self._number_load(job_id, series.last[0] if series and series.last else None)
            if series and series.last:
                all_pending = self._pending_after(series.last)
            else:
                together(
                    self.spark,
                    lambda: self._write_members(dims, members),
                    lambda: self.pending().write.parquet(f"{work}/pending.parquet"),
                )
                all_pending = self.spark.read.schema(schema_of("staging_sales")).parquet(f"{work}/pending.parquet")
            in_time = F.lit(True) if created_before is None else F.coalesce(F.col("created_at") < F.lit(created_before), F.lit(False))
            pending_rows = all_pending.where(in_time)
            known = self._members(dims, members)

            def add_members(dim: dict, known: DataFrame, rows_of: Callable[..., DataFrame]) -> DataFrame:
                new = load.new_members(pending_rows, known, dim, next_key(known, dim["key"]))
                self.append(dim["table"], rows_of(new, job_id, as_of))
                return self._own_partitions(dim["table"], "job_id", [job_id])

            hot, *added = together(
                self.spark,
                lambda: hot_lookups(pending_rows),
                lambda: add_members(dims[0], known[0], customer_rows),
                lambda: add_members(dims[1], known[1], product_rows),
            )
            # Lookups use the members just written, read back from the job's partition.
            customers, products = (old.unionByName(new.select(*old.columns)) for old, new in zip(known, added))
            resolved = load.resolve(pending_rows, customers, products, hot)
            resolved.write.parquet(f"{work}/resolved.parquet")
            resolved = self.spark.read.schema(resolved.schema).parquet(f"{work}/resolved.parquet")
            facts = load.build_facts(resolved, job_id, as_of).withColumn("job_id", F.lit(job_id))
            refused = resolved.where(F.col("reject_reason").isNotNull())
            carried = refused.select(*columns).unionByName(all_pending.where(~in_time).select(*columns))
            refusals = F.count("reject_reason")
            steps = [
                lambda: resolved.agg(F.count(F.lit(1)) - refusals, refusals).first(),
                lambda: self.append("fact_sales", facts),
                lambda: self.append("load_rejects", refused.select("id", "reject_reason", F.lit(job_id).alias("job_id"))),
                lambda: self.append("carried_sales", carried.withColumn("job_id", F.lit(job_id))),
            ]
            if series:
                new = reduce(DataFrame.unionByName, [member_pairs(rows, dim) for rows, dim in zip(added, dims)])
                steps.append(lambda: new.write.mode("append").partitionBy("_dim").parquet(members))
            (loaded, rejected), *_ = together(self.spark, *steps)
        written = {name: self._own_partitions(name, "job_id", [job_id]) for name in ("fact_sales", "load_rejects", "carried_sales")}
        refused = written["load_rejects"].select("id", "reject_reason")
        rejects = load.rejects(written["carried_sales"].join(refused, "id"))
        return number, LoadResult(job_id, audit.COMPLETED, loaded, rejected, written["fact_sales"], rejects)


def member_pairs(members: DataFrame, dim: dict, *others: str) -> DataFrame:
    """Key and pair of a dimension's members under names that all dimensions share."""
    pair = [F.col(c).alias(f"_{i}") for i, c in enumerate(dim["columns"])]
    return members.select(*others, F.col(dim["key"]).alias("_key"), *pair, F.lit(dim["table"]).alias("_dim"))


def hot_lookups(pending_rows: DataFrame) -> dict[str, list]:
    """Hot values of the two lookup columns of a pending batch."""
    return load.hot_values(pending_rows, ["customer_email", "product_name"], least=load.HOT_ROWS)


def customer_rows(new_customers: DataFrame, job_id: str, as_of: dt.datetime) -> DataFrame:
    """dim_customers rows for new members, dated and tagged with the load."""
    day = F.lit(as_of.date()).cast("date")
    return new_customers.select(
        "customer_id",
        "customer_name",
        "email",
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("string").alias("country"),
        day.alias("created_date"),
        day.alias("updated_date"),
        F.lit(job_id).alias("job_id"),
    )


def product_rows(new_products: DataFrame, job_id: str, as_of: dt.datetime) -> DataFrame:
    """dim_products rows for new members, dated and tagged with the load."""
    day = F.lit(as_of.date()).cast("date")
    return new_products.select(
        "product_id",
        "product_name",
        "category",
        F.lit(None).cast("string").alias("subcategory"),
        F.lit(None).cast("decimal(18,2)").alias("price"),
        F.lit(None).cast("decimal(18,2)").alias("cost"),
        day.alias("created_date"),
        day.alias("updated_date"),
        F.lit(job_id).alias("job_id"),
    )


def next_key(members: DataFrame, key: str) -> int:
    """The largest surrogate key + 1 (1 for an empty dimension); one scalar."""
    top = members.agg(F.max(key)).first()[0]
    return int(top or 0) + 1


def table_summary(mart: Mart, names: list[str]) -> DataFrame:
    """One row per table: table_name, columns (stored order) and row_count."""
    parts = []
    for name in names:
        df = mart.table(name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.array(*[F.lit(c) for c in df.columns]).alias("columns"),
                "row_count",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
