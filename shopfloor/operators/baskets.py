"""Which items share carts, counted over the whole ledger.

A cart of n items has n * (n - 1) / 2 pairs, so one very full cart could keep a
single task busy for good. Its items are therefore split into blocks by name, and
every pair of blocks is a cell of its own: no task ever pairs more than one block
with another, whatever the cart holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ITEMS = 256


def _pairs(held: DataFrame, block_items: int) -> DataFrame:
    """Each cart's pairs of items, item_a before item_b, from distinct (cart_id, item_name)."""
    sizes = held.groupBy("cart_id").agg(F.ceil(F.count("*") / block_items).cast("int").alias("_blocks"))
    dealt = held.join(sizes, "cart_id").withColumn("_block", F.expr("pmod(xxhash64(item_name), _blocks)").cast("int"))
    # the cell (x, y) with x <= y pairs the items of block x with those of block y
    one = dealt.select("cart_id", F.col("_block").alias("_x"), F.explode(F.sequence("_block", F.col("_blocks") - 1)).alias("_y"),
                       F.col("item_name").alias("_one"))
    other = dealt.select("cart_id", F.explode(F.sequence(F.lit(0), "_block")).alias("_x"), F.col("_block").alias("_y"),
                         F.col("item_name").alias("_other"))
    met = one.join(other, ["cart_id", "_x", "_y"]).where((F.col("_x") < F.col("_y")) | (F.col("_one") < F.col("_other")))
    return met.select(F.least("_one", "_other").alias("item_a"), F.greatest("_one", "_other").alias("item_b"))


def bought_together(ledger: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Pairs of items found in one cart: item_a, item_b, carts, lift.

    ``ledger`` needs cart_id and item_name; lines without a name are left out, and
    names are told apart as exact text, item_a first in byte order. ``carts`` counts the
    carts that hold both; repeated lines and quantities play no part. ``lift`` is how
    many times more often that happens than if items fell into carts by chance:
    carts * n / (a * b), with n carts in all, a of them with item_a and b with item_b.
    """
    held = ledger.where("item_name is not null and cart_id is not null").select("cart_id", "item_name").distinct()
    pairs = _pairs(held, block_items).groupBy("item_a", "item_b").agg(F.count("*").alias("carts"))
    holders = held.groupBy("item_name").agg(F.count("*").alias("_carts"))
    total = held.agg(F.countDistinct("cart_id").alias("_total"))
    first, second = (holders.select(F.col("item_name").alias(f"item_{x}"), F.col("_carts").alias(f"_{x}")) for x in "ab")
    # the total is a single row
    return pairs.join(first, "item_a").join(second, "item_b").join(F.broadcast(total), F.lit(True)).select(
        "item_a", "item_b", "carts", (F.col("carts") * F.col("_total") / (F.col("_a") * F.col("_b"))).alias("lift"))
