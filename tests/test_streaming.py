"""Streaming over landing files: staging once, loading, replay after a restart."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from starmart.plans import mart as mart_plans
from starmart.plans.mart import Mart
from starmart.schemas import schema_of
from starmart.session import new_work_dir
from starmart.streaming import feed_stream

T0 = dt.datetime(2024, 10, 1, 8, 0, tzinfo=dt.timezone.utc)


def feed_line(file_name, line_no, hours, email, amount="10.00", sale_date="2024-10-01"):
    at = T0 + dt.timedelta(hours=hours)
    return (file_name, line_no, at, "Ana", email, "Pen", "Office", sale_date, "1", "10.00", amount)


def land(spark, landing, name, rows, stamp):
    """Write one landing file holding ``rows``, modified at ``stamp`` (seconds)."""
    out = new_work_dir(spark, "part")
    spark.createDataFrame(rows, schema_of("sale_feed")).coalesce(1).write.parquet(out)
    part = glob.glob(os.path.join(out.removeprefix("file:"), "*.parquet"))[0]
    target = os.path.join(landing, f"{name}.parquet")
    os.rename(part, target)
    os.utime(target, (stamp, stamp))


def fresh(spark):
    mart = Mart(spark, new_work_dir(spark, "stream-mart"))
    mart.create()
    landing = new_work_dir(spark, "landing").removeprefix("file:")
    os.makedirs(landing)
    return mart, landing


FILE_A = [feed_line("a.csv", 1, 0, "a@example.com"), feed_line("a.csv", 2, 0, None)]
FILE_B = [feed_line("b.csv", 1, 5, "b@example.com", amount="x"), feed_line("b.csv", 2, 5, "b@example.com")]


def test_stream_staging_stages_each_line_once(spark):
    mart, landing = fresh(spark)
    checkpoint = new_work_dir(spark, "ckpt")
    land(spark, landing, "a-1", FILE_A, 1_000_000)
    land(spark, landing, "a-2", FILE_A, 1_000_010)  # the same file delivered again
    land(spark, landing, "b-1", FILE_B, 1_000_020)
    feed_stream.stream_staging(mart, landing, checkpoint, feed_stream.AVAILABLE_NOW, 1).awaitTermination()
    staged = [(r.file_name, r.line_no, r.id) for r in mart.table("feed_ledger").orderBy("id").collect()]
    assert staged == [("a.csv", 1, 1), ("a.csv", 2, 2), ("b.csv", 2, 3)]
    assert [(r.file_name, r.failed_column) for r in mart.table("feed_quarantine").collect()] == [
        ("b.csv", "total_amount")
    ]
    # A restart from the same checkpoint with nothing new changes nothing.
    feed_stream.stream_staging(mart, landing, checkpoint, feed_stream.AVAILABLE_NOW, 1).awaitTermination()
    assert mart.table("staging_sales").count() == 3


def test_stream_load_equals_batch_loads(spark):
    mart, landing = fresh(spark)
    land(spark, landing, "a-1", FILE_A, 1_000_000)
    land(spark, landing, "b-1", FILE_B, 1_000_020)
    checkpoint = new_work_dir(spark, "ckpt")
    feed_stream.stream_load(mart, landing, checkpoint, feed_stream.AVAILABLE_NOW, 1).awaitTermination()
    facts = sorted((r.staging_id, r.customer_id) for r in mart.mart("fact_sales").collect())
    # ("Ana", NULL) becomes member 2 although its sale is refused, so b@ is member 3.
    assert facts == [(1, 1), (3, 3)]
    jobs = mart.jobs()
    assert jobs.where(F.col("status") == "COMPLETED").count() == 2
    # The line with a NULL email stays pending and is retried by every later load.
    rejects = mart.plan_load().rejects.collect()
    assert [(r.id, r.reject_reason) for r in rejects] == [(2, "customer")]


def test_later_loads_of_a_run_do_not_search_the_mart_again(spark, monkeypatch):
    mart, landing = fresh(spark)
    # Made up for the test: a@ buys in every file, and a refused line waits from the first one on.
    for i in range(3):
        rows = [feed_line(f"{i}.csv", 1, i, "a@example.com"), feed_line(f"{i}.csv", 2, i, f"new-{i}@example.com")]
        land(spark, landing, str(i), rows + [feed_line(f"{i}.csv", 3, i, None)] * (i == 0), 1_000_000 + i)
    searches = []
    for name in ("pending", "completed_jobs", "mart_rows"):
        owner = mart_plans.Mart if name == "pending" else mart_plans
        found = getattr(owner, name)
        monkeypatch.setattr(owner, name, lambda *a, _name=name, _found=found, **k: searches.append(_name) or _found(*a, **k))
    checkpoint = new_work_dir(spark, "ckpt")
    feed_stream.stream_load(mart, landing, checkpoint, feed_stream.AVAILABLE_NOW, 1).awaitTermination()
    assert searches.count("pending") == 1 and len(searches) <= 4
    monkeypatch.undo()
    facts = sorted((r.staging_id, r.customer_id) for r in mart.mart("fact_sales").collect())
    # Each pair of a name and an email, or none, is one member: a@ 1, new-0@ 2, NULL 3, new-1@ 4, new-2@ 5.
    assert facts == [(1, 1), (2, 2), (4, 1), (5, 4), (6, 1), (7, 5)]
    assert sorted(r.customer_id for r in mart.mart("dim_customers").collect()) == [1, 2, 3, 4, 5]
    states = [(r.records_processed, r.errors_count) for r in mart.jobs().orderBy("start_time").collect()]
    assert states == [(2, 1), (2, 1), (2, 1)]
    # A load of its own goes on from there.
    assert [r.id for r in mart.pending().collect()] == [3]


def test_running_aggregates_count_lines_once(spark):
    mart, landing = fresh(spark)
    land(spark, landing, "a-1", FILE_A, 1_000_000)
    land(spark, landing, "a-2", FILE_A, 1_000_010)
    land(spark, landing, "b-1", FILE_B + [feed_line("b.csv", 3, 5, "c@example.com", sale_date="N/A")], 1_000_020)
    results = new_work_dir(spark, "results")
    stream = feed_stream.read_feed(spark, landing, 1)
    feed_stream.write_updates(
        feed_stream.running_revenue(stream), results, new_work_dir(spark, "ckpt"), feed_stream.AVAILABLE_NOW
    ).awaitTermination()
    got = {(r.year, r.month): (r.lines, r.revenue) for r in feed_stream.latest_results(spark, results, ["year", "month"]).collect()}
    assert {k: (n, str(v)) for k, (n, v) in got.items()} == {(2024, 10): (4, "30.00"), (None, None): (1, "10.00")}
    quality = new_work_dir(spark, "quality")
    stream = feed_stream.read_feed(spark, landing, 1)
    feed_stream.write_updates(
        feed_stream.file_quality_counts(stream), quality, new_work_dir(spark, "ckpt"), feed_stream.AVAILABLE_NOW
    ).awaitTermination()
    counts = {r.file_name: tuple(r)[1:] for r in feed_stream.latest_results(spark, quality, ["file_name"]).collect()}
    assert counts == {"a.csv": (2, 1, 0, 0, 0), "b.csv": (3, 0, 0, 1, 1)}


def test_only_unbroken_runs_skip_the_search_for_ids(spark, monkeypatch):
    searches = []
    search = feed_stream.first_free_id
    monkeypatch.setattr(feed_stream, "first_free_id", lambda mart: searches.append(mart) or search(mart))
    mart, landing = fresh(spark)
    land(spark, landing, "a-1", FILE_A, 1_000_000)
    land(spark, landing, "b-1", FILE_B, 1_000_010)
    feed_stream.stream_staging(mart, landing, new_work_dir(spark, "ckpt"), feed_stream.AVAILABLE_NOW, 1).awaitTermination()
    assert len(searches) == 1
    # Between the micro-batches of an hourly stream, others may stage.
    stage = feed_stream._stager(mart, feed_stream.DEFAULT_TRIGGER)
    stage(spark.createDataFrame([feed_line("c.csv", 1, 6, "c@example.com")], schema_of("sale_feed")))
    mart.stage(mart.table("staging_sales").where("id = 1").drop("id"))
    stage(spark.createDataFrame([feed_line("d.csv", 1, 7, "d@example.com")], schema_of("sale_feed")))
    assert sorted(r.id for r in mart.table("staging_sales").select("id").collect()) == [1, 2, 3, 4, 5, 6]


def test_running_totals_keep_one_state_store(spark):
    mart, landing = fresh(spark)
    land(spark, landing, "a-1", FILE_A, 1_000_000)
    land(spark, landing, "b-1", FILE_B, 1_000_010)
    for totals, keys in ((feed_stream.running_revenue, ["year", "month"]), (feed_stream.file_quality_counts, ["file_name"])):
        results = new_work_dir(spark, "totals")
        stream = feed_stream.read_feed(spark, landing, 1)
        query = feed_stream.write_updates(totals(stream), results, new_work_dir(spark, "ckpt"), feed_stream.AVAILABLE_NOW)
        query.awaitTermination()
        # Every store writes files in every micro-batch; only the lines seen need one.
        assert [s.operatorName for s in query.lastProgress.stateOperators] == ["dedupe"]
        once = sorted(map(str, feed_stream.latest_results(spark, results, keys).collect()))
        # A micro-batch replayed after a restart writes its rows again.
        again = new_work_dir(spark, "again")
        spark.read.parquet(results).where("_batch = 1").write.parquet(again)
        spark.read.parquet(again).write.mode("append").parquet(results)
        assert sorted(map(str, feed_stream.latest_results(spark, results, keys).collect())) == once


def test_checkpoints_on_a_local_disk_are_plain_files(spark):
    _, landing = fresh(spark)
    land(spark, landing, "a-1", FILE_A, 1_000_000)
    used = []

    def run():
        def each(batch, _):
            used.append({name: batch.sparkSession.conf.get(name) for name in feed_stream.LOCAL_FILES})

        feed_stream._start(
            feed_stream.read_feed(spark, landing), each, new_work_dir(spark, "ckpt"), feed_stream.AVAILABLE_NOW
        ).awaitTermination()

    run()
    assert used == [feed_stream.LOCAL_FILES]
    # The session itself is as before, and what it has chosen holds for its streams.
    assert not feed_stream.LOCAL_FILES.keys() & spark.conf.getAll.keys()
    checksums = "spark.sql.streaming.checkpoint.fileChecksum.enabled"
    spark.conf.set(checksums, "true")
    try:
        run()
        assert used[1] == feed_stream.LOCAL_FILES | {checksums: "true"}
        assert spark.conf.get(checksums) == "true"
    finally:
        spark.conf.unset(checksums)
