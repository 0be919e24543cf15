"""Golden tests on small hand-made marts: seed sales, dirty sales and the calendar."""

import datetime as dt
import decimal
import json
import os

import pytest
from pyspark.sql import functions as F

from starmart.operators import reports
from starmart.operators.calendar import build_calendar
from starmart.plans.mart import Mart
from starmart.session import new_work_dir

D = decimal.Decimal
AS_OF = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)

SALE_COLUMNS = (
    "id long, customer_name string, customer_email string, product_name string, category string, "
    "sale_date string, quantity long, unit_price decimal(18,2), total_amount decimal(18,2)"
)

# Five sales made up for this test.
SEED = [
    (1, "Mira Okafor", "mira@example.com", "Trail Tent", "Outdoor", "2024-01-08", 2, D("89.50"), D("179.00")),
    (2, "Tomas Lindqvist", "tomas@example.com", "Camp Stove", "Outdoor", "2024-01-11", 1, D("54.25"), D("54.25")),
    (3, "Priya Nair", "priya@example.com", "Oak Shelf", "Home", "2024-01-20", 3, D("42.00"), D("126.00")),
    (4, "Hana Kimura", "hana@example.com", "Rain Jacket", "Outdoor", "2024-01-23", 1, D("118.40"), D("118.40")),
    (5, "Luis Ferrer", "luis@example.com", "Wool Rug", "Home", "2024-01-30", 4, D("31.10"), D("124.40")),
]

# Made-up dirty sales: NULLs, a duplicate, an unknown email, a bad date, a date outside
# the calendar and a NULL amount. Rows 1-10 are the first batch, row 11 the second.
DIRTY = [
    (1, "Ana", "a@example.com", "Pen", "Office", "2024-01-15", 1, D("10.00"), D("10.00")),
    (2, "Ana", "a@example.com", "Pen", "Office", "2024-01-15", 1, D("10.00"), D("10.00")),
    (3, "Ana B", "a@example.com", "Pen", "Gifts", "2024-02-01", 2, D("10.00"), D("20.00")),
    (4, "Bo", None, "Cup", "Home", "2024-02-02", 1, D("5.00"), D("5.00")),
    (5, None, "a@example.com", "Cup", "Home", "2024-02-03", 1, D("5.00"), D("5.00")),
    (6, None, "z@example.com", "Cup", "Home", "2024-02-04", 1, D("5.00"), D("5.00")),
    (7, "Cy", "c@example.com", None, "Home", "2024-02-05", 1, D("7.00"), D("7.00")),
    (8, "Cy", "c@example.com", "Mug", None, "not-a-date", 1, D("8.00"), D("8.00")),
    (9, "Cy", "c@example.com", "Mug", None, "2025-03-01", 3, D("8.00"), D("24.00")),
    (10, "Cy", "c@example.com", "Cup", "Home", "2024-02-06", 1, D("5.00"), None),
    (11, "Zed", "z@example.com", "Pen", "Office", "2024-03-01", 1, D("10.00"), D("10.00")),
]


def new_mart(spark):
    mart = Mart(spark, new_work_dir(spark, "test-mart"))
    mart.create()
    mart.populate_calendar()
    return mart


def stage(spark, mart, rows):
    mart.stage(spark.createDataFrame(rows, SALE_COLUMNS), as_of=AS_OF)


def report(mart):
    facts = mart.mart("fact_sales")
    return {
        "summary": reports.sales_summary(facts).first(),
        "top_products": [
            (r.product_name, r.category, r.sales_count, r.revenue)
            for r in reports.top_products(facts, mart.mart("dim_products")).orderBy("rank").collect()
        ],
        "monthly": [
            tuple(r)
            for r in reports.monthly_sales(facts, mart.table("dim_time"), 731).collect()
        ],
        "top_customers": [
            (r.customer_name, r.email, r.order_count, r.total_spent, r.avg_order_value)
            for r in reports.top_customers(facts, mart.mart("dim_customers")).orderBy("rank").collect()
        ],
    }


def test_empty_mart_reports(spark):
    mart = new_mart(spark)
    got = report(mart)
    assert tuple(got["summary"]) == (0, None, None, None)
    assert got["top_products"] == [] and got["monthly"] == [] and got["top_customers"] == []
    result = mart.load(as_of=AS_OF)
    assert (result.status, result.records_processed, result.errors_count) == ("COMPLETED", 0, 0)


def test_calendar(spark):
    cal = build_calendar(spark)
    assert cal.count() == 731
    assert cal.where("is_weekend").count() == 209
    rows = {r.date_key: r for r in cal.where(F.col("date_key").isin(20230101, 20240229, 20241230)).collect()}
    assert tuple(rows[20230101])[2:] == (2023, 1, 1, 52, 7, "Sunday", "January", True)
    assert tuple(rows[20240229])[2:] == (2024, 1, 2, 9, 4, "Thursday", "February", False)
    assert tuple(rows[20241230])[2:] == (2024, 4, 12, 1, 1, "Monday", "December", False)
    assert build_calendar(spark, "2024-01-02", "2024-01-01").count() == 0


def test_failed_load_leaves_nothing_visible(spark, monkeypatch):
    mart = new_mart(spark)
    stage(spark, mart, DIRTY[:10])
    original = Mart.append

    def failing(self, name, df):
        if name == "fact_sales":
            original(self, name, df.limit(2))
            raise OSError("disk full while writing facts")
        original(self, name, df)

    monkeypatch.setattr(Mart, "append", failing)
    failed = mart.load(as_of=AS_OF)
    monkeypatch.setattr(Mart, "append", original)
    assert failed.status == "FAILED"
    assert mart.mart("fact_sales").count() == 0
    assert mart.mart("dim_customers").count() == 0
    state = mart.jobs().where(F.col("job_id") == failed.job_id).first()
    assert state.status == "FAILED" and "disk full" in state.error_details
    retry = mart.load(as_of=AS_OF)
    assert (retry.status, retry.records_processed, retry.errors_count) == ("COMPLETED", 6, 4)
    assert mart.mart("fact_sales").count() == 6
    assert [r.customer_id for r in mart.mart("dim_customers").orderBy("customer_id").collect()] == [1, 2, 3, 4]


def test_incremental_pending_equals_full_check(spark):
    from starmart.operators.load import pending as full_pending

    mart = new_mart(spark)
    batches = [DIRTY[:4], DIRTY[4:8], DIRTY[8:]]
    for rows in batches:
        stage(spark, mart, rows)
        want = sorted(r.id for r in full_pending(mart.table("staging_sales"), mart.mart("fact_sales")).collect())
        assert sorted(r.id for r in mart.pending().collect()) == want
        mart.load(as_of=AS_OF)
        want = sorted(r.id for r in full_pending(mart.table("staging_sales"), mart.mart("fact_sales")).collect())
        assert sorted(r.id for r in mart.pending().collect()) == want


def pending_ids(mart):
    return sorted(r.id for r in mart.pending().collect())


def test_late_and_backfilled_rows_stay_pending(spark):
    mart = new_mart(spark)
    december = dt.datetime(2023, 12, 5, tzinfo=dt.timezone.utc)
    november = dt.datetime(2023, 11, 5, tzinfo=dt.timezone.utc)
    sales = [(r[0] + 10, *r[1:]) for r in SEED]
    mart.stage(spark.createDataFrame(sales[:1], SALE_COLUMNS), as_of=december)
    mart.stage(spark.createDataFrame(sales[1:2], SALE_COLUMNS), as_of=november)
    mart.load(as_of=AS_OF, created_before=december)
    assert pending_ids(mart) == [11]
    mart.stage(spark.createDataFrame([(3, *SEED[2][1:])], SALE_COLUMNS), as_of=december)
    assert pending_ids(mart) == [3, 11]
    assert mart.load(as_of=AS_OF).records_processed == 2 and pending_ids(mart) == []


def test_sales_report_lists_every_report_in_order(spark):
    from starmart.plans.reports import sales_report

    mart = new_mart(spark)
    stage(spark, mart, SEED)
    mart.load(as_of=AS_OF)
    lines = {}
    for r in sales_report(spark, mart.root).orderBy("section", "position").collect():
        lines.setdefault(r.section, []).append((r.position, json.loads(r.record)))
    assert {name: [p for p, _ in found] for name, found in lines.items()} == {
        "sales_summary": [1], "monthly_sales": [1], "top_products": [1, 2, 3, 4, 5], "top_customers": [1, 2, 3, 4, 5],
    }
    products = [record["product_name"] for _, record in lines["top_products"]]
    assert products == ["Trail Tent", "Oak Shelf", "Wool Rug", "Rain Jacket", "Camp Stove"]
    assert 602.05 in lines["sales_summary"][0][1].values()


def test_load_leaves_no_intermediate_tables(spark):
    mart = new_mart(spark)
    stage(spark, mart, SEED)
    folder = os.path.dirname(mart.root).removeprefix("file:")
    before = set(os.listdir(folder))
    result = mart.load(as_of=AS_OF)
    assert result.records_processed == len(SEED) and set(os.listdir(folder)) == before
    assert result.facts.count() == len(SEED) and result.rejects.count() == 0


def test_staging_business_columns_and_id_checks(spark):
    mart = new_mart(spark)
    plain = spark.createDataFrame(SEED, SALE_COLUMNS).drop("id")
    assert sorted(r.id for r in mart.stage(plain).collect()) == [1, 2, 3, 4, 5]
    with pytest.raises(ValueError, match="in use"):
        stage(spark, mart, SEED[:1])
    with pytest.raises(ValueError, match="unique"):
        stage(spark, mart, [(9, *SEED[0][1:]), (9, *SEED[1][1:])])


def test_replaced_calendar_hides_the_base(spark):
    base = new_mart(spark)
    overlay = Mart(spark, new_work_dir(spark, "test-mart"), base=base.root)
    assert overlay.populate_calendar().count() == 731
    with pytest.raises(ValueError):
        overlay.replace("fact_sales", base.table("fact_sales"))


def test_csv_lines_with_empty_quoted_and_very_long_fields(spark):
    from starmart.sources.csv_lines import parse_kpi_lines

    lines = [
        ",2024-01-02,1,2,3.5,TRUE,ok",
        'S1,2024-01-02,,"",3.5,TRUE,',
        'S2,2024-01-02,1,2,3.5,TRUE,"say ""hi"", ' + "x" * 100_000 + '"\r',
        "S3,2024-01-02,1,2",
        'S4,2024-01-02,1,2,3.5,TRUE,"open',
    ]
    df = spark.createDataFrame([("f", i + 2, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    rows, quarantine = parse_kpi_lines(df)
    got = {r.line_no: r for r in rows.collect()}
    assert sorted(got) == [2, 3, 4]
    assert got[2].store_code is None and got[2].footfall == 1 and got[2].remark == "ok"
    assert got[3].footfall is None and got[3].orders is None and got[3].remark is None
    assert got[4].remark == 'say "hi", ' + "x" * 100_000
    assert {r.line_no: r.reason for r in quarantine.collect()} == {5: "4 fields", 6: "bad quoting"}
