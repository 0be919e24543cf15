"""Streaming jobs over the landing feed.

* ``stream_staging`` stages each micro-batch of feed lines into staging.
* ``stream_load`` stages each micro-batch and then loads the mart, which
  also retries every earlier reject.
* ``running_revenue`` and ``file_quality_counts`` keep running totals over
  the distinct feed lines. Each micro-batch appends what it adds to each key
  to a results table; ``latest_results`` reads the current total of each key.

Both writers go through ``foreachBatch``, which is at-least-once: a
micro-batch replayed after a restart stages nothing new, because staging
skips lines its ledger already holds, and loading is idempotent because it
only takes pending rows, and its additions to the totals count once per
batch id. The totals deduplicate lines on ``(file_name, line_no)`` in Spark's
state store; that state holds every line key seen, so on a large feed use the
RocksDB state store provider. Nothing else is kept there, as every store
writes files in every micro-batch, however few lines it brings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import parse_sale_date
from starmart.functions.numbers import FEED_NUMBER_COLUMNS, parse_number
from starmart.plans.mart import LoadSeries, Mart
from starmart.plans.staging import first_free_id, stage_batch
from starmart.schemas import schema_of
from starmart.session import new_work_dir
from starmart.sources.feed import first_failure

# The intended cadence of the continuous load.
DEFAULT_TRIGGER = "1 hour"
# Pass as ``trigger`` to process every file available now, then stop.
AVAILABLE_NOW = "available_now"

# How streams write checkpoints on a local disk: as plain files, renamed once they are whole, and
# without checksum files beside them, as Hadoop's local file system has its own for every file.
LOCAL_FILES = {
    "spark.sql.streaming.checkpointFileManagerClass": "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def read_feed(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of feed lines, oldest files first."""
    reader = spark.readStream.schema(schema_of("sale_feed")).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing)


@contextmanager
def _checkpoint_files(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Streams started inside write their progress and state in the way that suits the checkpoint's disk.

    On a local or mounted disk Spark by default runs several shell commands for each
    small file, which takes longer than the work of a micro-batch. There the streams
    use ``LOCAL_FILES``; settings that the session has of its own are kept.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint)
    scheme = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getUri().getScheme()
    chosen = spark.conf.getAll
    added = {k: v for k, v in LOCAL_FILES.items() if k not in chosen} if scheme == "file" else {}
    for name, value in added.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in added:
            spark.conf.unset(name)


def _start(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str, trigger: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    # A stream keeps the settings that its session has when it starts.
    with _checkpoint_files(stream.sparkSession, checkpoint):
        return writer.start()


def _stager(mart: Mart, trigger: str) -> Callable[[DataFrame], None]:
    """Stages the micro-batches of one stream.

    A run over the files available now has no pauses in which others may stage,
    so only its first micro-batch looks through all ids given out before.
    """
    free_id: int | None = None

    def stage(batch: DataFrame) -> None:
        nonlocal free_id
        if free_id is None or trigger != AVAILABLE_NOW:
            free_id = first_free_id(mart)
        free_id = stage_batch(mart, batch, free_id)

    return stage


def stream_staging(
    mart: Mart,
    landing: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stage feed files into staging as they arrive, without loading them."""
    stage = _stager(mart, trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        stage(batch)

    stream = read_feed(mart.spark, landing, files_per_trigger)
    return _start(stream, each, checkpoint, trigger)


def stream_load(
    mart: Mart,
    landing: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stage feed files as they arrive and load them, with earlier rejects, into the mart.

    Every micro-batch appends its staging rows, then runs one audited load. In
    a run over the files available now, only the first load searches the mart
    for pending rows and members; the others go on from the one before.
    """
    stage = _stager(mart, trigger)
    series = LoadSeries(new_work_dir(mart.spark, "members")) if trigger == AVAILABLE_NOW else None

    def each(batch: DataFrame, batch_id: int) -> None:
        stage(batch)
        result = mart.load(series=series)
        if result.facts is None:
            raise RuntimeError(f"load {result.job_id} of micro-batch {batch_id} failed: {result.error}")

    stream = read_feed(mart.spark, landing, files_per_trigger)
    return _start(stream, each, checkpoint, trigger)


def distinct_stream_lines(stream: DataFrame) -> DataFrame:
    """Each feed line once, however often it is delivered or replayed."""
    return stream.dropDuplicates(["file_name", "line_no"])


@dataclass
class RunningTotals:
    """Counts and sums to keep per key over a stream of distinct lines."""

    lines: DataFrame
    keys: Sequence[str]
    totals: Sequence[Column]


def running_revenue(stream: DataFrame) -> RunningTotals:
    """Lines and revenue per year and month of the sale date (NULL for invalid dates)."""
    _, pattern, type_name = FEED_NUMBER_COLUMNS[2]
    day = parse_sale_date(F.col("sale_date"))
    lines = distinct_stream_lines(stream).select(
        F.year(day).cast("int").alias("year"),
        F.month(day).cast("int").alias("month"),
        parse_number(F.col("total_amount"), pattern, type_name).alias("_amount"),
    )
    totals = [F.count(F.lit(1)).alias("lines"), F.sum("_amount").cast("decimal(38,2)").alias("revenue")]
    return RunningTotals(lines, ["year", "month"], totals)


def file_quality_counts(stream: DataFrame) -> RunningTotals:
    """Per landing file: lines, NULL emails, NULL products, bad dates, bad numbers."""
    totals = [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("customer_email").isNull()).alias("null_email"),
        F.count_if(F.col("product_name").isNull()).alias("null_product"),
        F.count_if(parse_sale_date(F.col("sale_date")).isNull()).alias("bad_date"),
        F.count_if(first_failure().isNotNull()).alias("bad_number"),
    ]
    return RunningTotals(distinct_stream_lines(stream), ["file_name"], totals)


def write_updates(
    running: RunningTotals, results: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Append what each micro-batch adds to the totals of its keys, tagged with the batch id."""

    def each(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy(*running.keys).agg(*running.totals)
        added.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(results)

    return _start(running.lines, each, checkpoint, trigger)


def latest_results(spark: SparkSession, results: str, keys: Sequence[str]) -> DataFrame:
    """The current totals of each key of a results table written by ``write_updates``."""
    table = spark.read.parquet(results)
    values = [f for f in table.schema.fields if f.name not in (*keys, "_batch")]
    # A micro-batch replayed after a restart has written the same rows again.
    once = table.dropDuplicates([*keys, "_batch"])
    return once.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in values])


def staged_feed_facts(mart: Mart, facts_before: DataFrame) -> DataFrame:
    """Mart facts added since ``facts_before``, with the feed line each came from."""
    ledger = mart.table("feed_ledger").select(
        F.col("id").alias("_lid"), "file_name", "line_no"
    )
    added = mart.mart("fact_sales").join(
        facts_before.select(F.col("staging_id").alias("_before")),
        F.col("staging_id") == F.col("_before"),
        "left_anti",
    )
    return added.join(ledger, added["staging_id"] == ledger["_lid"], "left").select(
        "staging_id", "file_name", "line_no", "customer_id", "product_id", "date_key", "total_amount"
    )
