"""Stock upkeep, checkout and billing: worked examples, laws, brute-force checks
on random inputs, and reference SQL on the odd tables."""

from __future__ import annotations

import decimal

import pandas as pd
from pyspark.sql import functions as F
import pytest
from brute_force import apply_changes, serve_requests
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from oracle import assert_same, rows

from shopfloor import schemas
from shopfloor.operators import billing, inventory, shop_sql
from shopfloor.operators.stock_manager import stock_manager_apply
from shopfloor.plans import shop

D = decimal.Decimal
# Made-up stock, requests and carts (names and addresses are invented for the test).
ITEMS = [(1, "Biscuits", 5, D("20.50")), (2, "Cereals", 10, D("90.00")), (3, "Chicken", 20, D("100.00"))]
REQUESTS = [(1, 1, 1, 2), (2, 1, 1, 4), (3, 1, 1, 2), (4, 1, 2, 10), (5, 1, 3, 9),
            (6, 2, 9, 0), (7, 2, 3, 0), (8, 3, 3, 1)]
CARTS = [(1, "Ann", "1 High St", 15), (2, "Bo", "2 Low Rd", 30), (3, "Cy", "3 Far Ln", 31)]


@pytest.fixture(scope="module")
def shop_tables(spark):
    items = spark.createDataFrame(ITEMS, schemas.STOCK_ITEMS)
    requests = spark.createDataFrame([r + (None,) for r in REQUESTS], schemas.CART_REQUESTS)
    carts = spark.createDataFrame(CARTS, schemas.DELIVERY_CARTS)
    return items, requests, carts


request_rows = st.lists(
    st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(-1, 6))), min_size=1, max_size=60)


def test_checkout_matches_brute_force_on_odd_tables(spark, odd):
    got = shop.checkout(spark, odd).toPandas()
    want = serve_requests(pd.read_parquet(f"{odd}/stock_items.parquet"), pd.read_parquet(f"{odd}/cart_requests.parquet"))
    assert rows(got) == rows(want)


CHANGES = {
    "add": ([(4, "add", 4, "Biscuits", 1, D("1.00")), (5, "add", 5, "Tea", 2, D("2.00")),
             (6, "add", 6, "Tea", 3, D("3.00"))], inventory.add_items_if_absent,
            {1: 5, 2: 10, 3: 20, 5: 2}),
    "insert": ([(1, "insert", None, "Biscuits", 1, D("1.00")), (2, "insert", None, "Tea", 2, D("1.00"))],
               inventory.append_items, {1: 5, 2: 10, 3: 20, 4: 1, 5: 2}),
    "set": ([(1, "set", 1, None, 7, None), (2, "set", 1, None, -2, None), (3, "set", 9, None, 3, None)],
            inventory.set_stock, {1: -2, 2: 10, 3: 20}),
    "restock": ([(1, "restock", None, "Cereals", 3, None), (2, "restock", None, "Cereals", 4, None)],
                inventory.restock, {1: 5, 2: 17, 3: 20}),
    "deplete": ([(1, "deplete", None, "Biscuits", 3, None), (2, "deplete", None, "Biscuits", 4, None)],
                inventory.deplete_stock, {1: 0, 2: 10, 3: 20}),
    "remove": ([(1, "remove", 2, None, None, None), (2, "remove", 9, None, None, None),
                (3, "remove", 2, None, None, None)], inventory.remove_items, {1: 5, 3: 20}),
}


@pytest.mark.parametrize("case", sorted(CHANGES))
def test_single_op_changes(spark, case):
    feed, op, expected = CHANGES[case]
    items = spark.createDataFrame(ITEMS, schemas.STOCK_ITEMS)
    changes = spark.createDataFrame([r + (None,) for r in feed], schemas.STOCK_CHANGES)
    assert {r.item_id: r.total_quantity for r in op(items, changes).collect()} == expected


def test_deplete_floor_applies_at_each_step(spark):
    items = spark.createDataFrame([(1, "x", -5, None), (2, "x", 4, None), (3, "y", 2, None)], schemas.STOCK_ITEMS)
    feed = [(1, "deplete", None, "x", -2, None), (2, "deplete", None, "x", 9, None),
            (3, "deplete", None, "x", -3, None), (3, "deplete", None, "x", -3, None)]
    changes = spark.createDataFrame([r + (None,) for r in feed], schemas.STOCK_CHANGES)
    got = {r.item_id: r.total_quantity for r in inventory.deplete_stock(items, changes, width=2).collect()}
    assert got == {1: 3, 2: 3, 3: 2}


OPS = ["set", "add", "insert", "restock", "deplete", "remove", "view", "bogus"]
feed_rows = st.lists(st.tuples(st.sampled_from(OPS), st.one_of(st.none(), st.integers(1, 9)),
                               st.one_of(st.none(), st.sampled_from(["a", "b", "c", "A"])),
                               st.one_of(st.none(), st.integers(-3, 8))), max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=feed_rows)
def test_stock_manager_equals_step_by_step(spark, feed):
    items = pd.DataFrame({"item_id": [1, 2, 3, 4], "item_name": ["a", "b", "a", None],
                          "total_quantity": [3, -1, 0, 5], "per_item_cost": [D("1.00")] * 4})
    feed_rows = [(i + 1, op, iid, name, q, D("2.50"), None) for i, (op, iid, name, q) in enumerate(feed)]
    changes = pd.DataFrame(feed_rows, columns=[f.name for f in schemas.STOCK_CHANGES.fields], dtype=object)
    items_df = spark.createDataFrame(list(items.itertuples(index=False)), schemas.STOCK_ITEMS)
    changes_df = spark.createDataFrame(feed_rows, schemas.STOCK_CHANGES)
    got = stock_manager_apply(items_df, changes_df, width=4).toPandas()
    want = apply_changes(items, changes)
    assert rows(got) == rows(want)


def test_stock_manager_matches_brute_force_on_odd_tables(spark, odd):
    got = shop.stock_manager_apply(spark, odd).toPandas()
    want = apply_changes(pd.read_parquet(f"{odd}/stock_items.parquet"), pd.read_parquet(f"{odd}/stock_changes.parquet"))
    assert rows(got) == rows(want)


CASES = ["screen_requests", "checkout", "remaining_stock", "append_ledger", "refusal_rates_by_item",
         "cart_fill_rates",
         "stock_reconciliation", "sold_out_items", "undeliverable_carts", "checkout_run",
         "add_items_if_absent", "append_items", "set_stock", "restock", "deplete_stock", "remove_items",
         "bill_lines", "delivery_charges", "bill_totals", "delivery_band_summary", "ledger_item_totals",
         "ledger_repair"]


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    assert_same(getattr(shop, name)(spark, odd), getattr(shop_sql, f"{name.upper()}_SQL"), odd)


def test_remove_by_name(spark):
    items = spark.createDataFrame(ITEMS, schemas.STOCK_ITEMS)
    changes = spark.createDataFrame([(1, "remove", None, "Cereals", None, None, None)], schemas.STOCK_CHANGES)
    got = sorted(r.item_id for r in inventory.remove_items(items, changes, on="item_name").collect())
    assert got == [1, 3]


@pytest.mark.parametrize("feed", [
    # The highest item is removed, so the next insert reuses its id.
    [(1, "insert", None, "c", 1), (2, "remove", 3, None, None), (3, "insert", None, "d", 2),
     (4, "add", 9, "c", 4), (5, "insert", None, "e", 5), (6, "restock", None, "d", 3)],
    # Removing an inserted item frees its name for a later add.
    [(1, "insert", None, "z", 1), (2, "add", 7, "z", 2), (3, "remove", 3, None, None),
     (4, "add", 8, "z", 3), (5, "insert", None, "y", 1), (6, "deplete", None, "z", 1)],
])
def test_stock_manager_structure_cases(spark, feed):
    from shopfloor.operators.stock_manager import item_structure

    items = pd.DataFrame({"item_id": [1, 2], "item_name": ["a", "b"], "total_quantity": [1, 1],
                          "per_item_cost": [D("1.00")] * 2})
    rows_in = [(seq, op, iid, name, q, D("1.00"), None) for seq, op, iid, name, q in feed]
    changes = pd.DataFrame(rows_in, columns=[f.name for f in schemas.STOCK_CHANGES.fields], dtype=object)
    items_df = spark.createDataFrame(list(items.itertuples(index=False)), schemas.STOCK_ITEMS)
    changes_df = spark.createDataFrame(rows_in, schemas.STOCK_CHANGES)
    got = stock_manager_apply(items_df, changes_df).toPandas()
    assert rows(got) == rows(apply_changes(items, changes))
    assert item_structure(items_df, changes_df).count() == len(got)


def test_many_removals_of_the_highest_id(spark):
    import random

    rng = random.Random(4)
    # Made-up feed: items are inserted or added by mistake and removed again at once.
    items = pd.DataFrame({"item_id": [1, 2, 9, 10], "item_name": ["a", "b", "c", "d"], "total_quantity": [1] * 4,
                          "per_item_cost": [D("1.00")] * 4})
    feed, stock = [], items
    columns = [f.name for f in schemas.STOCK_CHANGES.fields]
    for seq in range(0, 240, 2):
        name = rng.choice("abcdefgh")
        new = (seq, "insert", None, name, 1, D("1.00"), None) if rng.random() < 0.7 else (
            seq, "add", rng.randint(5, 40), name, 2, D("1.00"), None)
        stock = apply_changes(stock, pd.DataFrame([new], columns=columns, dtype=object))
        gone = (seq + 1, "remove", int(stock["item_id"].max()) - rng.choice([0, 0, 0, 1]), None, None, None, None)
        if rng.random() < 0.7:
            stock = apply_changes(stock, pd.DataFrame([gone], columns=columns, dtype=object))
            feed += [new, gone]
        else:
            feed.append(new)
    got = stock_manager_apply(spark.createDataFrame(list(items.itertuples(index=False)), schemas.STOCK_ITEMS),
                              spark.createDataFrame(feed, schemas.STOCK_CHANGES), width=16).toPandas()
    assert rows(got) == rows(apply_changes(items, pd.DataFrame(feed, columns=columns, dtype=object)))


def test_shop_cycle_equals_step_by_step(spark, odd):
    got = {r.item_id: r for r in shop.shop_cycle(spark, odd).collect()}
    before, changes, requests = (pd.read_parquet(f"{odd}/{t}.parquet")
                                 for t in ("stock_items", "stock_changes", "cart_requests"))
    changed = apply_changes(before, changes)
    served = serve_requests(changed, requests)
    sold = served[served.status == "accepted"].groupby("item_id").quantity.sum().to_dict()
    opening = dict(zip(before.item_id, before.total_quantity))
    assert len(got) == len(changed)
    for item_id, quantity in zip(changed.item_id, changed.total_quantity):
        r, units = got[item_id], sold.get(item_id, 0)
        assert (r.opening, r.before_sales, r.units_sold, r.closing) == (
            opening.get(item_id), quantity, units, quantity - units)


def test_feed_filters_reach_the_scan(spark, sf_small):
    from shopfloor.sources.tables import read_tables

    items, changes = read_tables(spark, sf_small, "stock_items", "stock_changes")
    plan = inventory.set_stock(items, changes)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(op,set)" in plan and "IsNotNull(item_id)" in plan


def test_bill_lines_number_a_huge_cart_across_ranges(spark):
    # Made-up ledger: one cart holds every line, with repeated seqs broken by name.
    ledger = spark.createDataFrame(
        [(s // 2, 7, f"n{s % 2}", 1, D("1.00")) for s in range(2000)] + [(5, None, "x", 1, D("2.00"))],
        schemas.LEDGER)
    got = billing.bill_lines(ledger, width=64).collect()
    cart = sorted((r.line_no, r.item_name) for r in got if r.cart_id == 7)
    assert [n for n, _ in cart] == list(range(1, 2001))
    assert cart[:4] == [(1, "n0"), (2, "n1"), (3, "n0"), (4, "n1")]
    assert [(r.line_no, r.item_name) for r in got if r.cart_id is None] == [(1, "x")]


def test_receipts_cover_every_deliverable_cart(spark, odd):
    from shopfloor.sources.tables import read_tables

    ledger, carts = read_tables(spark, odd, "ledger_history", "delivery_carts")
    docs = billing.receipts(ledger, carts)
    deliverable = billing.delivery_charges(carts).where("deliverable")
    assert docs.count() == deliverable.count()
    assert docs.join(deliverable, "cart_id", "left_anti").count() == 0
    one_line = deliverable.where(~F.col("address").contains("\n") & ~F.col("customer_name").contains("\n")
                                 & ~F.coalesce(F.col("address"), F.lit("")).contains("\r"))
    lines = billing.bill_lines(ledger).where(~F.coalesce(F.col("item_name"), F.lit("")).contains("\n"))
    lines = lines.join(one_line.select("cart_id"), "cart_id").groupBy("cart_id").count()
    printed = docs.select("cart_id", (F.size(F.split("receipt", "\n")) - 6).alias("n"))
    checked = lines.join(printed, "cart_id")
    assert checked.count() > 0 and checked.where("count <> n").count() == 0
