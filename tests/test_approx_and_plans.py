"""Approximate queries within their error bounds, and physical plans that scale:
filters and columns pushed to the scan, no Python outside the ordered folds,
no Cartesian products."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopfloor.operators import sales
from shopfloor.plans import catalogue as catalogue_jobs
from shopfloor.plans import sales as sales_jobs
from shopfloor.plans import sensors as sensor_jobs
from shopfloor.plans import shop as shop_jobs
from shopfloor.plans import forms as form_jobs
from shopfloor.sources.tables import read_table


def test_approx_visit_days_within_bounds(spark, sf_mid):
    purchases = read_table(spark, sf_mid, "purchases")
    exact = {r.customer_id: r.visit_days for r in sales.visit_days(purchases).collect()}
    est = {r.customer_id: r.est_visit_days for r in sales.approx_visit_days(purchases).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[c] - x) <= max(1, 0.05 * x) for c, x in exact.items())
    assert close >= 0.99 * len(exact)
    assert all(abs(est[c] - x) <= 0.15 * x + 1 for c, x in exact.items())


def test_approx_customers_per_month_within_bounds(spark, sf_mid):
    purchases = read_table(spark, sf_mid, "purchases")
    exact = {r.month: r.n for r in purchases.where("order_date is not null").groupBy(
        F.trunc("order_date", "month").alias("month")).agg(F.count_distinct("customer_id").alias("n")).collect()}
    est = {r.month: r.est_customers for r in sales.approx_customers_per_month(purchases).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - x) <= max(2, 0.03 * x) for m, x in exact.items())


def test_approx_top_products_meets_heavy_hitter_rules(spark, odd):
    purchases, menu = read_table(spark, odd, "purchases"), read_table(spark, odd, "menu")
    exact = {r.product_name: r.purchase_count
             for r in sales.top_products(purchases, menu, k=10**6).collect()}
    total = sum(exact.values())
    est = {r.product_name: r.est_count for r in sales.approx_top_products(purchases, menu, 0.01).collect()}
    assert all(name in est for name, n in exact.items() if n >= 0.01 * total)
    assert all(exact[name] >= 0.005 * total for name in est)
    assert all(abs(est[name] - exact[name]) <= 0.001 * total for name in est)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")
PLAIN_JOBS = [
    sales_jobs.customer_spend, sales_jobs.visit_days, sales_jobs.first_purchase, sales_jobs.top_products,
    sales_jobs.favourite_products, sales_jobs.first_purchase_as_member, sales_jobs.last_purchase_before_joining,
    sales_jobs.spend_before_joining, sales_jobs.loyalty_points, sales_jobs.loyalty_points_all,
    sales_jobs.promo_points, sales_jobs.member_conversion, sales_jobs.monthly_sales, sales_jobs.approx_visit_days,
    sales_jobs.approx_customers_per_month, sales_jobs.approx_top_products,
    catalogue_jobs.dimension_outliers, catalogue_jobs.split_product_number, catalogue_jobs.extract_year,
    catalogue_jobs.size_buckets, catalogue_jobs.nth_longest, catalogue_jobs.size_pivot,
    sensor_jobs.max_temperature, sensor_jobs.max_temperature_by_sensor, sensor_jobs.hot_reading_counts,
    sensor_jobs.approx_sensor_quantiles, shop_jobs.screen_requests, shop_jobs.add_items_if_absent,
    shop_jobs.append_items, shop_jobs.set_stock, shop_jobs.restock, shop_jobs.deplete_stock,
    shop_jobs.bill_lines, shop_jobs.delivery_charges, shop_jobs.bill_totals, shop_jobs.receipts,
    shop_jobs.delivery_band_summary, shop_jobs.ledger_item_totals, form_jobs.validate_fields,
]


@pytest.mark.parametrize("job", PLAIN_JOBS, ids=lambda j: j.__name__)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf_small, job):
    plan = plan_of(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns_with_pushed_filters(spark, sf_small):
    df = sales_jobs.customer_spend(spark, sf_small)
    plan = plan_of(df)
    assert "ReadSchema: struct<customer_id:string,product_id:bigint>" in df._jdf.queryExecution().toString() \
        or "struct<customer_id:string,product_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(product_id)]" in plan
    assert "partial_sum" in plan


def test_first_purchase_aggregates_by_hash(spark, sf_small):
    assert "SortAggregate" not in plan_of(sales_jobs.first_purchase(spark, sf_small))


def test_raw_log_lines_are_not_shuffled(spark, scratch):
    from shopfloor.sources.text_logs import read_log_lines

    spark.range(9).selectExpr("cast(id as string)").write.text(f"{scratch}/logs")
    plan = plan_of(read_log_lines(spark, f"{scratch}/logs"))
    assert not any("Exchange" in line and "line#" in line for line in plan.split("\n"))


def test_active_customers_from_stored_months(spark, odd):
    purchases = read_table(spark, odd, "purchases")
    sketches = sales.monthly_customer_sketches(purchases).cache()
    rows = purchases.where("customer_id is not null and order_date is not null").selectExpr(
        "customer_id", "year(order_date) * 12 + month(order_date) AS month").distinct().collect()
    months = {r.month for r in rows}
    for span in (1, 12):
        got = {r.month.year * 12 + r.month.month: r.est_customers for r in sales.active_customers(sketches, span).collect()}
        want = {m: len({r.customer_id for r in rows if m - span < r.month <= m}) for m in months}
        assert set(got) == months
        assert all(abs(got[m] - n) <= max(2, 0.03 * n) for m, n in want.items())
