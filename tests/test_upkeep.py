"""Cleaning, merging, exporting and checking a small mart made up for the tests, also when a run stops part way."""

import datetime as dt
from decimal import Decimal

import pytest

from starmart.operators import audit, rejects
from starmart.plans import upkeep
from starmart.plans.mart import Mart
from tests.support import spark_rows

DAY = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def fact(n, job, customer=1, product=1, day=20240301, amount="10.00", profit="2.000", staging=None):
    return (f"s{n}", customer, product, day, 1, Decimal(amount), Decimal(amount), Decimal(0), Decimal(profit), DAY, n if staging is None else staging, job)


def staged(n, amount="10.00", **changed):
    row = {"name": "Ann", "email": "ann@example.com", "product": "cup", "date": "2024-03-01", "processed": False, "created": DAY} | changed
    return (n, row["name"], row["email"], row["product"], None, row["date"], 1, Decimal(amount), Decimal(amount), row["processed"], row["created"])


def customer(n, job, email, name="Ann"):
    return (n, name, email, None, None, None, DAY.date(), DAY.date(), job)


def build(spark, folder, **tables):
    mart = Mart(spark, str(folder))
    mart.create()
    for name, rows in tables.items():
        mart.append(name, spark.createDataFrame(rows, mart.table(name).schema))
    return mart


def jobs(*events):
    return [audit.status_event(job, status, start, end) for job, status, start, end in events]


@pytest.fixture
def mart(spark, tmp_path):
    emails = ["ann@example.com", " ANN@example.com\n", None, None, "bob@example.com", " "]
    return build(
        spark,
        tmp_path,
        etl_jobs=jobs(("done", "RUNNING", DAY, None), ("done", "COMPLETED", DAY, DAY), ("failed", "FAILED", DAY, DAY), ("stopped", "RUNNING", DAY, None)),
        dim_customers=[*(customer(i, "done", e) for i, e in enumerate(emails, 1)), customer(7, "failed", "ann@example.com")],
        dim_products=[(1, "cup", None, None, None, None, DAY.date(), DAY.date(), "done")],
        fact_sales=[fact(1, "done"), fact(2, "done", customer=2), fact(3, "done", customer=5, day=20240401), fact(4, "stopped"), fact(5, "unheard of")],
        staging_sales=[staged(i) for i in range(1, 7)],
    )


def state(mart):
    return {name: spark_rows(mart.mart(name)) for name in upkeep.LOADED_TABLES} | {"pending": spark_rows(mart.pending())}


def stop_before_switch(monkeypatch):
    def stop(self, folders):
        raise KeyboardInterrupt

    monkeypatch.setattr(Mart, "_switch", stop)


def test_cleanup_removes_leftovers_once(spark, mart):
    before = state(mart)
    assert spark_rows(upkeep.clean_up(mart)) == [("dim_customers", 7, 6, 1), ("dim_products", 1, 1, 0), ("fact_sales", 5, 3, 2)]
    again = Mart(spark, mart.root)
    assert state(again) == before and again.table("fact_sales").count() == 3
    assert [r.removed for r in upkeep.clean_up(again).collect()] == [0, 0, 0]
    assert again.load().records_processed == 3 and Mart(spark, mart.root).mart("fact_sales").count() == 6


@pytest.mark.parametrize("run", [upkeep.clean_up, upkeep.merge_customers, upkeep.export_sales])
def test_a_stopped_run_changes_nothing_and_can_be_repeated(spark, mart, monkeypatch, run):
    before, stored = state(mart), mart.table("fact_sales").count()
    with monkeypatch.context() as stopped:
        stop_before_switch(stopped)
        with pytest.raises(KeyboardInterrupt):
            run(mart)
    again = Mart(spark, mart.root)
    assert state(again) == before and again.table("fact_sales").count() == stored and not again.exists("sales_export")
    assert run(again).count() > 0


def test_merged_customers_keep_every_sale(spark, mart):
    got = {r.customer_id: (r.merged_ids, r.orders, r.total_spent) for r in upkeep.merge_customers(mart).collect()}
    assert got == {1: ([2], 2, 20), 3: ([], 0, None), 4: ([], 0, None), 5: ([], 1, 10), 6: ([], 0, None)}
    again = Mart(spark, mart.root)
    assert sorted(r.customer_id for r in again.mart("fact_sales").collect()) == [1, 1, 5]
    # A later merge passes earlier ones on: customer 0 takes over 1, and with it 2.
    again.append("dim_customers", spark.createDataFrame([customer(0, "done", "ANN@EXAMPLE.COM")], again.table("dim_customers").schema))
    merged = {r.customer_id: r.merged_ids for r in upkeep.merge_customers(again).collect()}
    assert merged[0] == [1, 2] and 1 not in merged


def test_an_export_replaces_the_last_one_whole(spark, mart):
    assert {(r.year, r.month) for r in upkeep.export_sales(mart).collect()} == {(2024, 3), (2024, 4)}
    mart.rewrite({"fact_sales": mart.table("fact_sales").where("date_key < 20240401")})
    upkeep.export_sales(mart)
    again = Mart(spark, mart.root).table("sales_export")
    assert [(r.sale_id, r.month, r.email) for r in again.orderBy("sale_id").collect()] == [("s1", 3, "ann@example.com"), ("s2", 3, " ANN@example.com\n")]


def test_each_broken_key_is_counted(spark, tmp_path):
    facts = [
        fact(1, "done"),
        fact(2, "done", customer=9),
        fact(3, "done", product=9, day=20250101),
        fact(4, "done", staging=99, profit="1.999"),
        fact(5, "done", staging=50),
        fact(6, "done", staging=50, amount="11.00", profit="2.200"),
        fact(7, "done", customer=9, day=20240230, amount="3.00"),
        fact(8, "failed", customer=9),
    ]
    build(
        spark,
        tmp_path,
        etl_jobs=jobs(("done", "COMPLETED", DAY, DAY)),
        dim_customers=[customer(1, "done", None), customer(9, "failed", None)],
        dim_products=[(1, "cup", None, None, None, None, DAY.date(), DAY.date(), "done")],
        fact_sales=facts,
        staging_sales=[staged(i) for i in (1, 2, 3, 7, 50)],
    )
    got = {r.check_name: (r.facts, r.violations) for r in upkeep.mart_integrity(spark, str(tmp_path)).collect()}
    broken = {"customer_id": 2, "product_id": 1, "date_key": 2, "staging_id": 1, "loaded_twice": 2, "total_amount": 2, "profit": 2}
    assert got == {name: (7, n) for name, n in broken.items()}
