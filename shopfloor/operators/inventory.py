"""Stock upkeep from the stock manager's change feed.

The stock table is ``items`` (item_id, item_name, total_quantity,
per_item_cost) with unique ids. The change feed ``changes`` holds (seq, op,
item_id, item_name, quantity, per_item_cost, ...) rows; an exact replay of a
row counts once, and ops are matched exactly. Names are matched exactly too,
case and spaces included, and a name may belong to several items.

Each operator returns a new stock table instead of updating in place: the
caller writes it to a new location, never over the table being read.

Scale notes. Every operator is a join of the stock table with an aggregate of
the feed, so the feed is reduced per id or name before it meets the stock.
Ordered rules are restated as aggregates: "latest set wins" is ``max_by``;
sequential depletion with a floor at zero has a closed form (see
``deplete_stock``); new ids come from ``running_total``, not a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.ordered import DEFAULT_RANGE_WIDTH, running_total

ITEM_COLUMNS = ("item_id", "item_name", "total_quantity", "per_item_cost")


def changes_of(changes: DataFrame, op: str, *required: str) -> DataFrame:
    """Distinct feed rows of one op with every ``required`` field present."""
    rows = changes.where(F.col("op") == op).distinct()
    for column in required:
        rows = rows.where(F.col(column).isNotNull())
    return rows


def _items(df: DataFrame) -> DataFrame:
    return df.select(*ITEM_COLUMNS)


def add_items_if_absent(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each ``add`` row as a new item unless its name is null or already taken.

    A name is taken by an existing item or by an earlier (lower ``seq``) add of
    the same name; the new item keeps the row's id, name, quantity and cost.
    """
    adds = changes_of(changes, "add", "item_name")
    first_per_name = adds.groupBy("item_name").agg(
        F.min_by(F.struct("item_id", "quantity", "per_item_cost"), "seq").alias("row"))
    new = (
        first_per_name.join(items.select("item_name").where(F.col("item_name").isNotNull()).distinct(),
                            "item_name", "left_anti")
        .select(F.col("row.item_id").alias("item_id"), "item_name",
                F.col("row.quantity").alias("total_quantity"),
                F.col("row.per_item_cost").alias("per_item_cost"))
    )
    return _items(items).unionByName(_items(new))


def append_items(items: DataFrame, changes: DataFrame, width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Append each ``insert`` row as a new item with the next id, in ``seq`` order.

    Ids continue from the highest existing id; names are not checked.
    """
    inserts = changes_of(changes, "insert").select("seq", "item_name", "quantity", "per_item_cost")
    numbered = running_total(inserts, [], "seq", F.lit(1).cast("long"), "_position", width)
    top = F.coalesce(items.select(F.max("item_id")).scalar(), F.lit(0).cast("long"))
    new = numbered.select(
        (top + F.col("_position")).alias("item_id"), "item_name",
        F.col("quantity").alias("total_quantity"), "per_item_cost")
    return _items(items).unionByName(new)


def set_stock(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite quantities by id with each id's latest ``set``; unknown ids do nothing."""
    latest = changes_of(changes, "set", "item_id", "quantity").groupBy("item_id").agg(
        F.max_by("quantity", "seq").alias("_set"))
    return items.join(latest, "item_id", "left").select(
        "item_id", "item_name", F.coalesce(F.col("_set"), F.col("total_quantity")).alias("total_quantity"),
        "per_item_cost")


def restock(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each name's ``restock`` quantities to every item of that exact name."""
    added = changes_of(changes, "restock", "item_name", "quantity").groupBy("item_name").agg(
        F.sum(F.col("quantity").cast("long")).alias("_added"))
    return items.join(added, "item_name", "left").select(
        "item_id", "item_name",
        (F.col("total_quantity") + F.coalesce(F.col("_added"), F.lit(0))).cast("int").alias("total_quantity"),
        "per_item_cost")


def deplete_stock(items: DataFrame, changes: DataFrame, width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Apply each name's ``deplete`` rows in ``seq`` order: stock becomes
    max(stock - amount, 0) at every step.

    Closed form: with amounts b1..bm and prefix sums P1..Pm, the steps give
    max(x, P1, ..., Pm) - Pm. Both numbers are aggregates per name, so a name
    with many rows needs no ordered fold.
    """
    rows = changes_of(changes, "deplete", "item_name", "quantity").select(
        "seq", "item_name", F.col("quantity").cast("long").alias("amount"))
    prefix = running_total(rows, ["item_name"], "seq", F.col("amount"), "_prefix", width)
    per_name = prefix.groupBy("item_name").agg(
        F.max("_prefix").alias("_peak"), F.sum("amount").alias("_total"))
    return items.join(per_name, "item_name", "left").select(
        "item_id", "item_name",
        F.when(F.col("_total").isNull(), F.col("total_quantity"))
        .otherwise(F.greatest(F.col("total_quantity").cast("long"), F.col("_peak")) - F.col("_total"))
        .cast("int").alias("total_quantity"),
        "per_item_cost")


def remove_items(items: DataFrame, changes: DataFrame, on: str = "item_id") -> DataFrame:
    """Drop items named by ``remove`` rows, by id or (``on="item_name"``) by exact
    name; unknown keys do nothing and repeats act once."""
    if on not in ("item_id", "item_name"):
        raise ValueError("on must be item_id or item_name")
    gone = changes_of(changes, "remove", on).select(on)
    return _items(items.join(gone, on, "left_anti"))
