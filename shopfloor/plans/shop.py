"""Shop jobs: stock upkeep, checkout and billing over a folder's shop tables.

Tables: ``stock_items``, ``cart_requests``, ``delivery_carts``,
``ledger_history`` and ``stock_changes``. Jobs that change a table write the
new version to a fresh folder under the checkpoint root, never over what they
read. Checkout outcomes feed several reports, so jobs write them once and read
them back rather than recomputing the fold for each use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import baskets, billing, checkout as co, inventory, stock_history
from shopfloor.operators.stock_manager import stock_manager_apply as apply_stock_changes
from shopfloor.session import new_work_dir
from shopfloor.sources.tables import read_table, read_tables, write_table


def _outcomes(spark: SparkSession, folder: str, job: str,
              written: bool = True) -> tuple[DataFrame, DataFrame, str]:
    """Run checkout over the folder's requests and return the outcomes.

    With ``written`` the outcomes table is written and read back, for jobs that
    record it or read it more than once; a job reading it once consumes it
    directly (checkout already checkpoints its own intermediate).
    """
    work = new_work_dir(spark, job)
    items, requests = read_tables(spark, folder, "stock_items", "cart_requests")
    outcomes = co.checkout(items, requests)
    if written:
        outcomes = write_table(outcomes, f"{work}/outcomes")
    return items, outcomes, work


def screen_requests(spark: SparkSession, folder: str) -> DataFrame:
    return co.screen_requests(*read_tables(spark, folder, "stock_items", "cart_requests"))


def checkout(spark: SparkSession, folder: str) -> DataFrame:
    return _outcomes(spark, folder, "checkout")[1]


def remaining_stock(spark: SparkSession, folder: str) -> DataFrame:
    items, outcomes, work = _outcomes(spark, folder, "remaining_stock", written=False)
    return write_table(co.remaining_stock(items, outcomes), f"{work}/stock")


def _appended_ledger(spark: SparkSession, folder: str, outcomes: DataFrame, items: DataFrame,
                     work: str) -> DataFrame:
    """Write this checkout's accepted lines beside the ledger; the earlier and the new lines together."""
    lines = write_table(co.ledger_lines(outcomes, items), f"{work}/ledger_lines")
    return read_table(spark, folder, "ledger_history").unionByName(lines)


def append_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with this checkout's accepted lines, which are written to a new folder."""
    items, outcomes, work = _outcomes(spark, folder, "append_ledger", written=False)
    return _appended_ledger(spark, folder, outcomes, items, work)


def refusal_rates_by_item(spark: SparkSession, folder: str) -> DataFrame:
    return co.refusal_rates_by_item(_outcomes(spark, folder, "refusal_rates", written=False)[1])


def cart_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    return co.cart_fill_rates(_outcomes(spark, folder, "cart_fill_rates", written=False)[1])


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    items, outcomes, _ = _outcomes(spark, folder, "stock_reconciliation")
    return co.stock_reconciliation(items, outcomes)


def sold_out_items(spark: SparkSession, folder: str) -> DataFrame:
    items, outcomes, _ = _outcomes(spark, folder, "sold_out_items")
    return co.sold_out_items(outcomes, items)


def undeliverable_carts(spark: SparkSession, folder: str) -> DataFrame:
    _, outcomes, _ = _outcomes(spark, folder, "undeliverable_carts", written=False)
    carts = read_table(spark, folder, "delivery_carts")
    return billing.undeliverable_carts(carts, co.accepted_per_cart(outcomes))


def checkout_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole checkout job: serve requests, append the ledger, write the new
    stock beside the old and bill every listed cart that shopped.

    Returns one row per cart with requests that is listed in the cart table:
    accepted requests and the bill over the whole appended ledger.
    """
    items, outcomes, work = _outcomes(spark, folder, "checkout_run")
    ledger = _appended_ledger(spark, folder, outcomes, items, work)
    co.remaining_stock(items, outcomes).write.parquet(f"{work}/stock")
    carts = read_table(spark, folder, "delivery_carts")
    totals = write_table(billing.bill_totals(ledger, carts), f"{work}/bill_totals")
    shopped = outcomes.groupBy("cart_id").agg(
        F.count(F.when(F.col("status") == co.ACCEPTED, 1)).alias("accepted_requests"))
    return shopped.join(totals, "cart_id").select(
        "cart_id", "accepted_requests", "items_total", "delivery_charge", "bill_total")


def add_items_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.add_items_if_absent(*read_tables(spark, folder, "stock_items", "stock_changes"))


def append_items(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.append_items(*read_tables(spark, folder, "stock_items", "stock_changes"))


def set_stock(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.set_stock(*read_tables(spark, folder, "stock_items", "stock_changes"))


def restock(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.restock(*read_tables(spark, folder, "stock_items", "stock_changes"))


def deplete_stock(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.deplete_stock(*read_tables(spark, folder, "stock_items", "stock_changes"))


def remove_items(spark: SparkSession, folder: str) -> DataFrame:
    stock = inventory.remove_items(*read_tables(spark, folder, "stock_items", "stock_changes"))
    return write_table(stock, f"{new_work_dir(spark, 'remove_items')}/stock")


def bill_lines(spark: SparkSession, folder: str) -> DataFrame:
    return billing.bill_lines(read_table(spark, folder, "ledger_history"))


def delivery_charges(spark: SparkSession, folder: str) -> DataFrame:
    return billing.delivery_charges(read_table(spark, folder, "delivery_carts"))


def bill_totals(spark: SparkSession, folder: str) -> DataFrame:
    return billing.bill_totals(*read_tables(spark, folder, "ledger_history", "delivery_carts"))


def receipts(spark: SparkSession, folder: str) -> DataFrame:
    return billing.receipts(*read_tables(spark, folder, "ledger_history", "delivery_carts"))


def delivery_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    return billing.delivery_band_summary(read_table(spark, folder, "delivery_carts"))


def ledger_item_totals(spark: SparkSession, folder: str) -> DataFrame:
    return billing.ledger_item_totals(read_table(spark, folder, "ledger_history"))


def stock_manager_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the whole change feed to the stock table and write the new stock to a new folder."""
    stock = apply_stock_changes(*read_tables(spark, folder, "stock_items", "stock_changes"))
    return write_table(stock, f"{new_work_dir(spark, 'stock_manager_apply')}/stock")


def ledger_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger without double inserts and report the carts they overcharged."""
    out = new_work_dir(spark, "ledger_repair")
    merged = write_table(billing.merge_copies(read_table(spark, folder, "ledger_history")), f"{out}/ledger")
    return billing.overcharged_carts(merged)


def shop_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stock changes, serve all requests from the changed stock, and close it."""
    out = new_work_dir(spark, "shop_cycle")
    before, changes, requests = read_tables(spark, folder, "stock_items", "stock_changes", "cart_requests")
    changed = write_table(apply_stock_changes(before, changes), f"{out}/changed_stock")
    outcomes = write_table(co.checkout(changed, requests), f"{out}/outcomes")
    write_table(co.remaining_stock(changed, outcomes), f"{out}/closing_stock")
    sold = F.coalesce(F.col("_sold"), F.lit(0).cast("long"))
    return (
        changed.join(before.select("item_id", F.col("total_quantity").alias("opening")), "item_id", "left")
        .join(co.accepted_per_item(outcomes), "item_id", "left")
        .select("item_id", "item_name", "opening", F.col("total_quantity").alias("before_sales"),
                sold.alias("units_sold"), (F.col("total_quantity") - sold).cast("int").alias("closing"))
    )


def restock_plan(spark: SparkSession, folder: str) -> DataFrame:
    """What to buy in, and at what cost, so that every valid request can be served."""
    return co.restock_plan(*read_tables(spark, folder, "stock_items", "cart_requests"))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of items that past carts held together."""
    return baskets.bought_together(read_table(spark, folder, "ledger_history"))


def daily_stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The stock list as it was at the close of every day of the change feed."""
    return stock_history.daily_stock_levels(*read_tables(spark, folder, "stock_items", "stock_changes"))
