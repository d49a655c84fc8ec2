"""Sales and loyalty queries: a worked example, odd tables, and reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from brute_force import points
from pyspark.sql import functions as F

from shopfloor import schemas
from shopfloor.operators import sales
from shopfloor.plans import sales as jobs
from shopfloor.session import new_work_dir
from shopfloor.sources.tables import read_tables


def d(month_day: str) -> dt.date:
    m, day = month_day.split("-")
    return dt.date(2021, int(m), int(day))


# Made-up sales of three customers over a three-dish menu.
SALES = {
    "A": ["01-01:1", "01-01:2", "01-07:2", "01-10:3", "01-11:3", "01-11:3"],
    "B": ["01-01:2", "01-02:2", "01-04:1", "01-11:1", "01-16:3", "02-01:3"],
    "C": ["01-01:3", "01-01:3", "01-07:3"],
}


@pytest.fixture(scope="module")
def tables(spark):
    purchases = [(c, d(x.split(":")[0]), int(x.split(":")[1])) for c, xs in SALES.items() for x in xs]
    menu = [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)]
    members = [("A", d("01-07")), ("B", d("01-09"))]
    return (spark.createDataFrame(purchases, schemas.PURCHASES),
            spark.createDataFrame(menu, schemas.MENU),
            spark.createDataFrame(members, schemas.MEMBERS))


def as_dict(df, key="customer_id"):
    return {r[key]: tuple(v for k, v in r.asDict().items() if k != key) for r in df.collect()}


def test_customer_spend(tables):
    assert as_dict(sales.customer_spend(*tables[:2])) == {"A": (76,), "B": (74,), "C": (36,)}


def test_visit_days(tables):
    assert as_dict(sales.visit_days(tables[0])) == {"A": (4,), "B": (6,), "C": (2,)}


def test_first_purchase_breaks_ties_on_lowest_product(tables):
    got = as_dict(sales.first_purchase(*tables[:2]))
    assert got == {"A": ("sushi", d("01-01")), "B": ("curry", d("01-01")), "C": ("ramen", d("01-01"))}


def test_top_products(tables):
    assert [tuple(r) for r in sales.top_products(*tables[:2]).collect()] == [("ramen", 8)]


def test_favourite_products_keeps_ties(tables):
    got = sorted(tuple(r) for r in sales.favourite_products(*tables[:2]).collect())
    assert got == [("A", 3, "ramen", 3), ("B", 1, "sushi", 2), ("B", 2, "curry", 2),
                   ("B", 3, "ramen", 2), ("C", 3, "ramen", 3)]


def test_member_firsts_and_lasts(tables):
    assert as_dict(sales.first_purchase_as_member(*tables)) == {
        "A": ("curry", d("01-07")), "B": ("sushi", d("01-11"))}
    assert as_dict(sales.last_purchase_before_joining(*tables)) == {
        "A": ("sushi", d("01-01")), "B": ("sushi", d("01-04"))}


def test_spend_before_joining(tables):
    assert as_dict(sales.spend_before_joining(*tables)) == {"A": (2, 25), "B": (3, 40)}


def test_points(tables):
    assert as_dict(sales.loyalty_points(*tables)) == {"A": (350,), "B": (500,)}
    assert as_dict(sales.loyalty_points_all(*tables[:2])) == {"A": (860,), "B": (940,), "C": (360,)}
    assert as_dict(sales.promo_points(*tables)) == {"A": (1370,), "B": (940,)}
    assert as_dict(sales.promo_points(*tables, days_after_join=6)) == {"A": (1370,), "B": (820,)}


def test_member_conversion_covers_every_member(tables):
    got = as_dict(sales.member_conversion(*tables))
    assert got == {"A": (d("01-07"), 2, 25, 4, 51), "B": (d("01-09"), 3, 40, 3, 34)}


def test_loyalty_report_row_per_customer(tables):
    got = {r.customer_id: r for r in sales.loyalty_report(*tables).collect()}
    assert set(got) == {"A", "B", "C"}
    assert got["C"].is_member is False and got["C"].points is None
    assert got["A"].total_amount == 76 and got["A"].promo_points == 1370


def test_exact_customer_matching(spark):
    # Made-up rows: the same customer id in two cases and with a trailing space.
    purchases = spark.createDataFrame(
        [("C1", d("01-01"), 1), ("c1", d("01-01"), 1), ("C1 ", d("01-02"), 1), (None, d("01-03"), 1)],
        schemas.PURCHASES)
    menu = spark.createDataFrame([(1, "sushi", None), (2, "sushi ", 3)], schemas.MENU)
    got = as_dict(sales.customer_spend(purchases, menu))
    assert got == {"C1": (None,), "c1": (None,), "C1 ": (None,)}


def test_points_match_a_plain_calculation(spark, odd):
    purchases, menu, members = ([r.asDict() for r in df.collect()] for df in read_tables(spark, odd, "purchases", "menu", "members"))
    expected = points(purchases, menu, members)
    for name, job in (("joined", jobs.loyalty_points), ("all", jobs.loyalty_points_all), ("promo", jobs.promo_points)):
        assert {r.customer_id: r.total_points for r in job(spark, odd).collect()} == expected[name], name


def test_loyalty_report_agrees_with_the_single_questions(spark, odd):
    jobs.load_sales_tables(spark, odd, "report_db", new_work_dir(spark, "report_db"))
    report = {r.customer_id: r for r in jobs.loyalty_report(spark, "report_db").collect()}
    columns = {
        "total_amount": (jobs.customer_spend, "total_amount"), "visit_days": (jobs.visit_days, "visit_days"),
        "first_product": (jobs.first_purchase, "product_name"),
        "first_member_product": (jobs.first_purchase_as_member, "product_name"),
        "last_product_before_joining": (jobs.last_purchase_before_joining, "product_name"),
        "items_before_joining": (jobs.spend_before_joining, "total_items"),
        "amount_before_joining": (jobs.spend_before_joining, "total_amount_spent"),
        "points": (jobs.loyalty_points, "total_points"), "promo_points": (jobs.promo_points, "total_points"),
    }
    for column, (job, answer) in columns.items():
        single = {r.customer_id: r[answer] for r in job(spark, odd).collect()}
        assert {c: r[column] for c, r in report.items()} == {c: single.get(c) for c in report}, column
        assert set(single) <= set(report)


def test_load_sales_tables_appends_each_run(spark, sf_small):
    from shopfloor.sources.catalog import read_database_tables
    from shopfloor.sources.tables import read_table

    location = new_work_dir(spark, "test_sales_db")
    first = dict(jobs.load_sales_tables(spark, sf_small, "test_sales_db", location).collect())
    second = dict(jobs.load_sales_tables(spark, sf_small, "test_sales_db", location).collect())
    for name in jobs.SALES_TABLES:
        n = read_table(spark, sf_small, name).count()
        assert first[name] == n and second[name] == 2 * n
    purchases = read_database_tables(spark, "test_sales_db", ["purchases"])[0]
    assert purchases.schema == schemas.PURCHASES
    source = read_table(spark, sf_small, "purchases")
    assert purchases.exceptAll(source.unionAll(source)).count() == 0


def _largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def busy_sales(spark, monkeypatch):
    """4,000 purchases, half of them by one customer, where a task should take about 100."""
    monkeypatch.setattr(sales, "ROWS_PER_TASK", 100)
    return spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, "busy").otherwise(F.concat(F.lit("c"), (F.col("id") % 97).cast("string"))).alias("customer_id"),
        F.date_add(F.lit("2021-01-01").cast("date"), (F.col("id") % 1000).cast("int")).alias("order_date"),
        (F.col("id") % 7).alias("product_id")).localCheckpoint()


def test_days_of_a_large_table_spread_over_tasks(busy_sales):
    days = sales.customer_days(busy_sales)
    assert _largest_task(days) < 300
    assert {r.customer_id: r.visit_days for r in sales.visit_days(busy_sales).collect()}["busy"] == 500


def test_facts_of_a_busy_customer_spread_over_tasks(spark, busy_sales):
    menu = spark.createDataFrame([(i, f"dish {i}", i) for i in range(6)], schemas.MENU)
    members = spark.createDataFrame([("busy", dt.date(2022, 1, 1)), ("c5", dt.date(2021, 6, 1))], schemas.MEMBERS)
    facts = sales.sales_facts(busy_sales, menu, members)
    assert _largest_task(facts) < 400
    joined = busy_sales.where("product_id < 6").join(members, "customer_id", "left")
    expected = joined.selectExpr("customer_id", "order_date", "product_id", "coalesce(order_date >= join_date, false)")
    assert sorted(map(tuple, facts.drop("product_name", "price").collect())) == sorted(map(tuple, expected.collect()))


def test_report_on_a_large_table_spreads_and_keeps_its_answers(spark, busy_sales, monkeypatch):
    menu = spark.createDataFrame([(i, f"dish {i}", i) for i in range(6)], schemas.MENU)
    members = spark.createDataFrame([("busy", dt.date(2021, 1, 5)), ("c5", dt.date(2021, 6, 1))], schemas.MEMBERS)
    assert _largest_task(sales.daily_purchase_counts(busy_sales)) < 300
    report = as_dict(sales.loyalty_report(busy_sales, menu, members))
    monkeypatch.setattr(sales, "ROWS_PER_TASK", 1_000_000)
    assert report == as_dict(sales.loyalty_report(busy_sales, menu, members))
    assert report["busy"][:2] == (True, sum(i % 7 for i in range(0, 4000, 2) if i % 7 < 6))
