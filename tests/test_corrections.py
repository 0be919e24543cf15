"""Erasing customers, undoing loads, taking over a warehouse and scoring customers, on small marts made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators.keys import sum_before
from starmart.operators.scores import customer_scores
from starmart.plans import corrections, upkeep
from starmart.plans.mart import Mart
from tests.support import spark_rows
from tests.test_upkeep import DAY, build, customer, fact, jobs, staged, stop_before_switch

OLD = DAY - dt.timedelta(days=400)
CUT = DAY - dt.timedelta(days=30)
CUP = (1, "cup", None, None, None, None, DAY.date(), DAY.date(), "first")


@pytest.fixture
def mart(spark, tmp_path):
    """One old and one recent load; sale 5 waits, and so does sale 6, whose date is wrong."""
    return build(
        spark,
        tmp_path,
        etl_jobs=jobs(("first", "COMPLETED", OLD, OLD), ("second", "COMPLETED", DAY, DAY), ("failed", "FAILED", DAY, DAY)),
        dim_customers=[customer(1, "first", "ann@example.com"), customer(2, "second", "Bob@example.com", "Bob"), customer(3, "failed", "bob@example.com ", "Bob"), customer(4, "first", " ")],
        dim_products=[CUP],
        fact_sales=[fact(1, "first"), fact(2, "second"), fact(3, "second", customer=2), fact(4, "failed")],
        staging_sales=[
            staged(1, processed=True, created=OLD),
            staged(2, processed=True),
            staged(3, email="Bob@example.com", name="Bob", created=OLD),
            staged(4, email="BOB@example.com", name="Bob", processed=True, created=OLD),
            staged(5, email=None, name="Cid"),
            staged(6, date="soon"),
        ],
    )


def test_erased_people_are_in_no_table_and_reports_stay(spark, mart):
    mart.load()
    upkeep.export_sales(mart)
    before = spark_rows(mart.report()["sales_summary"])
    got = {r.customer_id: (r.customer_name, r.email, r.erased) for r in corrections.erase_customers(mart, CUT).collect()}
    assert got[1] == ("Ann", "ann@example.com", False) and got[4] == ("Ann", " ", False)
    assert got[2] == got[3] == ("erased", None, True)
    again = Mart(spark, mart.root)
    for table in ("dim_customers", "staging_sales", "carried_sales", "sales_export"):
        assert not again.table(table).where("customer_name = 'Bob'").count(), table
    assert again.table("staging_sales").where("id = 5").first().customer_name == "Cid"
    assert spark_rows(again.report()["sales_summary"]) == before
    assert any("/dim_customers.parquet" in path for path in again.retired_folders())
    assert not corrections.erase_customers(again, CUT).where("erased").count()


def test_staging_goes_on_after_an_erasure(spark, mart):
    mart.load()
    corrections.erase_customers(mart, CUT)
    rows = spark.createDataFrame([staged(7)], mart.table("staging_sales").schema)
    mart.stage(rows)
    again = Mart(spark, mart.root)
    assert again.table("staging_sales").count() == 7
    assert {r.id for r in again.pending().collect()} == {5, 6, 7}


@pytest.mark.parametrize("run", [lambda m: corrections.erase_customers(m, CUT), lambda m: corrections.undo_loads(m, CUT)])
def test_a_stop_before_the_switch_changes_nothing(spark, mart, monkeypatch, run):
    tables = ("dim_customers", "fact_sales", "staging_sales")
    before = {t: spark_rows(mart.table(t)) for t in tables}
    with monkeypatch.context() as stopped:
        stop_before_switch(stopped)
        with pytest.raises(KeyboardInterrupt):
            run(mart)
    assert {t: spark_rows(Mart(spark, mart.root).table(t)) for t in tables} == before


def test_undone_sales_are_loaded_again_with_the_same_keys(spark, mart):
    kept = spark_rows(mart.mart("fact_sales").where("job_id = 'first'"))
    columns = ("staging_id", "customer_id", "product_id", "date_key", "total_amount")
    result, again = corrections.reload(mart, CUT)
    assert {r.staging_id for r in again.collect()} == {2, 3}
    loaded = spark_rows(result.facts, columns)
    # Bob's member is made anew, counting on from the largest key kept.
    assert loaded == [(2.0, 1.0, 1.0, 20240301.0, 10.0), (3.0, 5.0, 1.0, 20240301.0, 10.0)]
    assert {(r.id, r.reject_reason) for r in result.rejects.collect()} == {(5, "customer"), (6, "date")}
    second, again = corrections.reload(Mart(spark, mart.root), CUT)
    assert spark_rows(second.facts, columns) == loaded and again.count() == 2
    assert spark_rows(mart.mart("fact_sales").where("job_id = 'first'")) == kept


def test_a_stop_after_undoing_loses_no_sale(spark, mart):
    mart.load()
    corrections.undo_loads(mart, CUT)
    again = Mart(spark, mart.root)
    assert {r.id for r in again.pending().collect()} == {2, 3, 5, 6}
    assert again.load().records_processed == 2


def test_nothing_to_undo_is_a_plain_load(spark, mart):
    result, again = corrections.reload(mart, DAY + dt.timedelta(days=1))
    assert again.isEmpty() and {r.staging_id for r in result.facts.collect()} == set()
    assert not mart.folders()


def test_scores_of_equal_customers_are_equal(spark):
    days, amounts = [1, 1, 1, 1, 2, 3, 3], ["5", "1", None, "2", "3", "-4", "9"]
    rows = [(i, day, amount and Decimal(amount)) for i, (day, amount) in enumerate(zip(days, amounts))]
    got = customer_scores(spark.createDataFrame(rows, "customer_id long, date_key int, total_amount decimal(18,2)"))
    assert {r.customer_id: (r.recency, r.frequency, r.monetary) for r in got.collect()} == {
        0: (1, 1, 4), 1: (1, 1, 2), 2: (1, 1, 1), 3: (1, 1, 3), 4: (3, 1, 3), 5: (4, 1, 1), 6: (4, 1, 5)
    }
    assert customer_scores(got.limit(0).select("customer_id", F.lit(1).alias("date_key"), F.lit(1).cast("decimal(18,2)").alias("total_amount"))).isEmpty()


def test_sums_in_a_group_that_fills_most_ranges(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).otherwise("hot").alias("g"), "id")
    got = sum_before(rows, "g", ["id"], F.col("id")).collect()
    total, want = {}, {}
    for i in range(3000):
        g = str(i) if i % 10 == 0 else "hot"
        want[i], total[g] = total.get(g, 0), total.get(g, 0) + i
    assert {r.id: r.before for r in got} == want
