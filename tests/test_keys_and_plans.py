"""Dense keys, partition independence and the shape of the physical plans."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators.keys import integer_buckets, number_rows
from starmart.plans import next_load, reports
from tests.support import data_dir


@settings(max_examples=15, deadline=None)
@given(
    ids=st.sets(st.integers(min_value=0, max_value=10**12), min_size=0, max_size=60),
    width=st.sampled_from([1, 3, 1 << 16]),
    parts=st.integers(min_value=1, max_value=7),
    start=st.integers(min_value=-5, max_value=100),
)
def test_number_rows_equals_global_row_number(spark, ids, width, parts, start):
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(parts)
    got = number_rows(df, ["id"], integer_buckets("id", width), "row_no", start=start)
    want = sorted(ids)
    assert sorted((r.id, r.row_no) for r in got.collect()) == [
        (v, start + k) for k, v in enumerate(want)
    ]


def test_surrogate_keys_ignore_partitioning(spark):
    folder = data_dir("sf0.001")
    a = {tuple(r) for r in next_load.surrogate_keys(spark, folder).collect()}
    staging = spark.read.parquet(f"{folder}/staging_sales.parquet").select("id").repartition(5)
    b = number_rows(staging, ["id"], integer_buckets("id", 97), "row_no")
    assert a == {tuple(r) for r in b.collect()}
    assert max(r for _, r in a) == len(a)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_no_python_udfs(spark):
    folder = data_dir("sf0.001")
    for job in (next_load.fact_build, next_load.rejected_sales, reports.top_products, reports.monthly_sales):
        text = _plan(job(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_pending_scan_pushes_the_flag_filter(spark):
    plan = _plan(next_load.pending_sales(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(processed), Not(EqualTo(processed,true))]" in plan


def test_report_reads_only_needed_columns(spark):
    df = reports.sales_summary(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<quantity:bigint,total_amount:decimal(18,2),job_id:string>" in plan


def test_fitted_width_keeps_buckets_few_for_sparse_keys(spark):
    from starmart.operators.keys import fitted_width

    sparse = spark.createDataFrame([(i * 10**12,) for i in range(1000)], "id long")
    width = fitted_width(sparse, "id", rows_per_bucket=100)
    buckets = sparse.select(F.floor(F.col("id") / width).alias("b")).distinct().count()
    assert buckets <= 20
    dense = spark.createDataFrame([(i,) for i in range(1000)], "id long")
    assert fitted_width(dense, "id", rows_per_bucket=100) == 100
    got = number_rows(sparse, ["id"], integer_buckets("id", width), "n")
    assert sorted((r.id, r.n) for r in got.collect()) == [(i * 10**12, i + 1) for i in range(1000)]


def test_hot_lookup_equals_plain_join(spark):
    from starmart.operators.load import CUSTOMER_DIM, hot_values, lookup_key

    # Made-up rows: one guest email on two thirds of the sales, a NULL email and an unknown one.
    rows = spark.createDataFrame(
        [(i, "guest@checkout.example" if i % 3 else f"u{i}@example.com") for i in range(300)]
        + [(1000, None), (1001, "nobody@example.com")],
        "id long, customer_email string",
    )
    members = spark.createDataFrame(
        [(7, "guest@checkout.example"), (3, "guest@checkout.example")]
        + [(100 + i, f"u{i}@example.com") for i in range(0, 300, 3)],
        "customer_id long, email string",
    )
    hot = hot_values(rows, ["customer_email"], share=0.1)["customer_email"]
    assert hot == ["guest@checkout.example"]
    split = {tuple(r) for r in lookup_key(rows, members, CUSTOMER_DIM, hot).select("id", "customer_id").collect()}
    plain = {tuple(r) for r in lookup_key(rows, members, CUSTOMER_DIM).select("id", "customer_id").collect()}
    assert split == plain and len(split) == 302
    assert (1, 3) in split and (1000, None) in split and (1001, None) in split


def test_loads_broadcast_no_whole_table(spark):
    from starmart.operators import load

    rows = spark.range(50).selectExpr(
        "id", "concat('Name ', id) AS customer_name", "concat('u', id, '@example.com') AS customer_email", "false AS processed"
    )
    members = spark.range(30).selectExpr(
        "id + 1 AS customer_id", "concat('Name ', id) AS customer_name", "concat('u', id, '@example.com') AS email"
    )
    facts = spark.range(10).selectExpr("id AS staging_id")
    pending = load.pending(rows, facts)
    new = load.new_members(rows, members, load.CUSTOMER_DIM, 31)
    keyed = load.lookup_key(rows, members, load.CUSTOMER_DIM)
    assert (pending.count(), new.count(), keyed.where("customer_id IS NOT NULL").count()) == (40, 20, 30)
    for frame in (pending, new, keyed):
        frame.collect()
        assert "Broadcast" not in _plan(frame)


def test_steps_of_every_load_broadcast_nothing(spark):
    from starmart.operators import load
    from starmart.operators.mart_view import mart_rows

    # Made-up members of three jobs, one of which failed and one of which is unknown.
    members = spark.range(90).selectExpr(
        "id + 1 AS customer_id", "concat('u', id, '@example.com') AS email", "concat('job ', id % 3) AS job_id"
    )
    jobs = spark.createDataFrame([("job 0", "COMPLETED"), ("job 0", "COMPLETED"), ("job 1", "FAILED")], "job_id string, status string")
    mine = mart_rows(members, jobs, "customer_id")
    assert sorted(mine.collect()) == sorted(mart_rows(members, jobs).collect()) and mine.count() == 30

    rows = spark.range(60).selectExpr("id", "concat('u', id % 6, '@example.com') AS customer_email")
    keyed = load.lookup_key(rows, members, load.CUSTOMER_DIM, ["u0@example.com", "u1@example.com"])
    assert {(r.id, r.customer_id) for r in keyed.collect()} == {(i, i % 6 + 1) for i in range(60)}
    for frame in (mine, keyed):
        frame.collect()
        assert "Broadcast" not in _plan(frame)
