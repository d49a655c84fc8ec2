"""Items that share carts, and the stock after every change and at each day's close."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pandas as pd
import pytest
from brute_force import apply_changes
from oracle import assert_same
from pyspark.sql import functions as F

from shopfloor import schemas
from shopfloor.operators import shop_sql
from shopfloor.operators import stock_history as stock_history_module
from shopfloor.operators.baskets import _pairs, bought_together
from shopfloor.operators.stock_history import daily_stock_levels, stock_history
from shopfloor.operators.stock_manager import stock_manager_apply
from shopfloor.plans import shop


@pytest.mark.parametrize("name,sql", [("bought_together", shop_sql.BOUGHT_TOGETHER_SQL),
                                      ("restock_plan", shop_sql.RESTOCK_PLAN_SQL)])
def test_matches_reference_sql(spark, odd, name, sql):
    assert_same(getattr(shop, name)(spark, odd), sql, odd)


def test_pairs_of_a_huge_cart_spread_over_cells(spark):
    rng = random.Random(3)
    # Made-up carts: one holds every item, some twice.
    carts = {1: [f"item {i}" for i in range(90)] + ["item 5"], 2: ["item 1", "item 2", None], 3: ["Item 1"], 4: [None]}
    carts |= {c: [f"item {rng.randrange(90)}" for _ in range(6)] for c in range(5, 40)}
    ledger = spark.createDataFrame([(c, i) for c, held in carts.items() for i in held], "cart_id long, item_name string")
    sets = [{i for i in held if i} for held in carts.values()]
    sets = [s for s in sets if s]
    want = {}
    for held in sets:
        for a in held:
            for b in held:
                if a < b:
                    want[a, b] = want.get((a, b), 0) + 1
    holders = {i: sum(i in s for s in sets) for i in carts[1] + ["Item 1"]}
    for block_items in (7, 256):
        got = {(r.item_a, r.item_b): (r.carts, r.lift) for r in bought_together(ledger, block_items).collect()}
        assert got == {(a, b): (n, n * len(sets) / (holders[a] * holders[b])) for (a, b), n in want.items()}
    # as for a large table: neither one small partition nor a broadcast
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        sizes = _pairs(ledger.where("cart_id = 1").distinct(), 7).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 90 * 89 / 2 and max(sizes) < sum(sizes) / 2


def _feed(rng: random.Random, n: int):
    """A made-up change feed with late entries, replays and missing fields."""
    rows = []
    for seq in range(1, n + 1):
        op = rng.choice(["set", "add", "insert", "restock", "restock", "deplete", "deplete", "remove", "view"])
        day = dt.datetime(2024, 2, 1 + seq * 6 // n + (3 if rng.random() < 0.1 else 0), 12)
        rows.append((seq, op, rng.choice([None, *range(1, 9)]), rng.choice([None, "a", "b", "c"]),
                     rng.choice([None, *range(-3, 9)]), D("2.50"), day))
        if rng.random() < 0.05:
            rows.append(rows[-1])
    return rows


@pytest.mark.parametrize("seed,n", [(1, 12), (2, 60), (3, 60)])
def test_levels_equal_a_replay(spark, seed, n):
    items = pd.DataFrame({"item_id": [1, 2, 3, 4], "item_name": ["a", "b", "a", None],
                          "total_quantity": [3, -1, 0, 5], "per_item_cost": [D("1.00")] * 4})
    feed = _feed(random.Random(seed), n)
    changes = pd.DataFrame(feed, columns=schemas.STOCK_CHANGES.names, dtype=object)
    items_df = spark.createDataFrame(list(items.itertuples(index=False)), schemas.STOCK_ITEMS)
    changes_df = spark.createDataFrame(feed, schemas.STOCK_CHANGES)

    def stock_after(seq):
        left = apply_changes(items, changes[changes["seq"] <= seq])
        return sorted(zip(left["item_id"], left["total_quantity"]))  # two items may share an id

    steps = [r for r in stock_history(items_df, changes_df, width=8).collect()]
    for seq in range(1, n + 1):
        level = {}
        for r in sorted(steps, key=lambda r: r.seq):
            if r.seq <= seq and (r.removed_at is None or r.removed_at > seq):
                level[r.item_id, r.born] = r.quantity
        assert sorted((i, q) for (i, _), q in level.items()) == stock_after(seq), seq

    close, want = 0, []
    for day in sorted({r[6].date() for r in feed}):
        close = max(close, *(r[0] for r in feed if r[6].date() == day))
        want += [(day, i, q) for i, q in stock_after(close)]
    assert sorted(tuple(r) for r in daily_stock_levels(items_df, changes_df, width=8).collect()) == want


def test_levels_never_list_every_change_of_every_item(spark, monkeypatch):
    # Made-up feed: all items share a name, so each of the changes reaches all of them.
    items = spark.createDataFrame([(i, "tea", i, None) for i in range(1, 101)], schemas.STOCK_ITEMS)
    feed = [(s, "deplete" if s % 3 else "restock", None, "tea", 7, None, dt.datetime(2024, 2, 1 + s // 50)) for s in range(100)]
    real, sizes = stock_history_module.running_aggregate, []

    def counted(rows, *args):
        sizes.append(rows.count())
        return real(rows, *args)

    monkeypatch.setattr(stock_history_module, "running_aggregate", counted)
    levels = daily_stock_levels(items, spark.createDataFrame(feed, schemas.STOCK_CHANGES))
    want, stock = [], {i: i for i in range(1, 101)}
    for seq, op, *_ in feed:
        stock = {i: q + 7 if op == "restock" else max(q - 7, 0) for i, q in stock.items()}
        if seq % 50 == 49:
            want += [(dt.date(2024, 2, 1 + seq // 50), i, q) for i, q in stock.items()]
    assert sorted(map(tuple, levels.collect())) == want
    assert max(sizes) <= 200


def test_last_day_equals_the_final_stock(spark, odd):
    levels = shop.daily_stock_levels(spark, odd).cache()
    assert levels.groupBy("day", "item_id").count().where("count > 1").isEmpty()
    last = levels.where(F.col("day") == levels.agg(F.max("day")).first()[0]).select("item_id", F.col("quantity").alias("total_quantity"))
    final = shop.stock_manager_apply(spark, odd).select("item_id", "total_quantity")
    assert last.exceptAll(final).isEmpty() and final.exceptAll(last).isEmpty()


def test_levels_without_changes_or_items(spark, odd):
    none = spark.createDataFrame([], schemas.STOCK_CHANGES)
    items = spark.read.parquet(f"{odd}/stock_items.parquet")
    assert daily_stock_levels(items, none).isEmpty()
    assert stock_history(items, none).count() == items.count()
    assert stock_manager_apply(items, none).count() == items.count()
