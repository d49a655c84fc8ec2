"""Bills: numbered lines, delivery charges, totals and printable receipts.

Money is decimal throughout, so totals do not depend on the order in which
partitions are summed. Delivery is priced by distance tiers: up to 15 km costs
50.00, up to 30 km costs 100.00, and farther carts (or carts with no known
distance) cannot be delivered: their charge, label and bill total are null.
An empty cart still pays delivery.

Scale notes. Lines are numbered by a running count over ranges of ``seq``
within each cart, so no task holds a whole cart. Totals are aggregates joined to the
cart table; receipts gather each cart's formatted lines with ``collect_list``,
bounded by the cart's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.ordered import DEFAULT_RANGE_WIDTH, running_aggregate
from shopfloor.schemas import MONEY_TOTAL

# A printed bill line: units and article on the left, the line's amount on the right.
RECEIPT_LINE_FORMAT = "%4s. %6s x %-30s %14s"
RECEIPT_COLUMNS = ("Line", "Units", "Article", "Line total")
RECEIPT_SUM_FORMAT = "%45s %14.2f"

# (upper distance in km, inclusive; charge; label), nearest tier first.
DELIVERY_TIERS: tuple[tuple[int, str, str], ...] = (
    (15, "50.00", "up to 15 km"),
    (30, "100.00", "between 15 and 30 km"),
)


def distinct_lines(ledger: DataFrame) -> DataFrame:
    """The ledger with repeated (cart, item, quantity, unit price) lines kept once, at their first ``seq``."""
    return ledger.groupBy("cart_id", "item_name", "quantity", "per_item_cost").agg(F.min("seq").alias("seq"))


def bill_lines(ledger: DataFrame, distinct: bool = False, width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """One numbered line per ledger row: quantity times unit price.

    Lines are numbered within a cart by ``seq``, then item name, quantity and
    unit price, nulls first. Rows with a null cart form one cart. With
    ``distinct`` a line repeated within a cart is billed once. Numbering is a
    running count over ranges of ``seq``, so even a cart with a large share of
    the ledger is numbered by many tasks.
    """
    if distinct:
        ledger = distinct_lines(ledger)
    ties = [F.col("item_name").asc_nulls_first(), F.col("quantity").asc_nulls_first(),
            F.col("per_item_cost").asc_nulls_first()]
    numbered = running_aggregate(ledger, ["cart_id"], "seq", F.lit(1).cast("long"), "_line",
                                 "sum", False, width, ties, null_keys=True)
    return numbered.select(
        "cart_id",
        F.col("_line").cast("int").alias("line_no"),
        "item_name",
        "quantity",
        (F.col("quantity") * F.col("per_item_cost")).cast(MONEY_TOTAL).alias("line_total"),
    )


def _tiered(distance, tiers):
    charge = label = None
    for limit, price, name in tiers:
        test = distance <= limit
        charge = (F.when(test, F.lit(price).cast(MONEY_TOTAL)) if charge is None
                  else charge.when(test, F.lit(price).cast(MONEY_TOTAL)))
        label = F.when(test, F.lit(name)) if label is None else label.when(test, F.lit(name))
    return charge, label


def delivery_charges(carts: DataFrame, tiers: Sequence[tuple[int, str, str]] = DELIVERY_TIERS) -> DataFrame:
    """Add ``delivery_charge``, ``distance_range`` and ``deliverable`` to each cart."""
    charge, label = _tiered(F.col("distance_km"), tiers)
    return carts.select(
        "cart_id", "customer_name", "address", "distance_km",
        charge.alias("delivery_charge"),
        label.alias("distance_range"),
        charge.isNotNull().alias("deliverable"),
    )


def items_totals(ledger: DataFrame, distinct: bool = False) -> DataFrame:
    """Sum of line totals per cart, null line totals skipped.

    With ``distinct`` repeated lines count once and equal line totals are
    summed once, as a bill kept as a set of amounts would be.
    """
    line_total = (F.col("quantity") * F.col("per_item_cost")).cast(MONEY_TOTAL)
    if distinct:
        return distinct_lines(ledger).groupBy("cart_id").agg(
            F.sum_distinct(line_total).cast(MONEY_TOTAL).alias("_items_total"))
    return ledger.groupBy("cart_id").agg(F.sum(line_total).cast(MONEY_TOTAL).alias("_items_total"))


def bill_totals(ledger: DataFrame, carts: DataFrame, distinct: bool = False) -> DataFrame:
    """Each cart's bill: items total (0.00 for an empty cart) plus delivery charge."""
    zero = F.lit(0).cast(MONEY_TOTAL)
    return (
        delivery_charges(carts)
        .join(items_totals(ledger, distinct), "cart_id", "left")
        .select(
            "cart_id", "customer_name", "address",
            F.coalesce(F.col("_items_total"), zero).alias("items_total"),
            "delivery_charge",
            (F.coalesce(F.col("_items_total"), zero) + F.col("delivery_charge"))
            .cast(MONEY_TOTAL).alias("bill_total"),
        )
    )


def delivery_band_summary(carts: DataFrame) -> DataFrame:
    """Carts and delivery money per distance band; null is the undeliverable band."""
    return (
        delivery_charges(carts)
        .groupBy("distance_range")
        .agg(F.count(F.lit(1)).alias("carts"),
             F.sum("delivery_charge").cast(MONEY_TOTAL).alias("total_charge"))
    )


def ledger_item_totals(ledger: DataFrame) -> DataFrame:
    """Units, revenue and distinct carts per item name across the ledger."""
    revenue = F.sum((F.col("quantity") * F.col("per_item_cost")).cast(MONEY_TOTAL))
    return ledger.groupBy("item_name").agg(
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.coalesce(revenue, F.lit(0).cast(MONEY_TOTAL)).cast(MONEY_TOTAL).alias("revenue"),
        F.count_distinct("cart_id").alias("carts"),
    )


def undeliverable_carts(carts: DataFrame, per_cart: DataFrame) -> DataFrame:
    """Carts too far to deliver (or of unknown distance) that still had stock taken.

    ``per_cart`` holds accepted requests and units taken per cart.
    """
    far = carts.where(F.col("distance_km").isNull() | (F.col("distance_km") > DELIVERY_TIERS[-1][0]))
    return far.select("cart_id", "distance_km").join(per_cart, "cart_id").select(
        "cart_id", "distance_km", "accepted_requests", "units_taken")


def receipts(ledger: DataFrame, carts: DataFrame) -> DataFrame:
    """One printable bill per deliverable cart.

    It opens with the cart and who gets it where. Each line's number, units, article
    and total follow in fixed columns, blank where unknown, and below them, in the
    column of the totals, their sum, the delivery by distance and what is to be paid.
    """
    lines = bill_lines(ledger).select(
        "cart_id", "line_no",
        F.format_string(RECEIPT_LINE_FORMAT, *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                                               for c in ("line_no", "quantity", "item_name", "line_total")]).alias("text"))
    body = lines.groupBy("cart_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "text"))),
                                 lambda s: s["text"]), "\n").alias("_body"))
    header = F.format_string(RECEIPT_LINE_FORMAT.replace(". ", "  ").replace(" x ", "   "), *[F.lit(label) for label in RECEIPT_COLUMNS])
    totals = bill_totals(ledger, carts).where(F.col("delivery_charge").isNotNull())
    doc = F.concat_ws(
        "\n",
        F.concat_ws(" for ", F.concat(F.lit("Cart "), F.col("cart_id")), F.col("customer_name")),
        F.concat(F.lit("-> "), F.coalesce(F.col("address"), F.lit(""))),
        header,
        F.col("_body"),
        *[F.format_string(RECEIPT_SUM_FORMAT, F.lit(label), F.col(amount).cast("double"))
          for label, amount in (("Goods", "items_total"), ("Delivery", "delivery_charge"), ("To pay", "bill_total"))],
    )
    return totals.join(body, "cart_id", "left").select("cart_id", doc.alias("receipt"))


def merge_copies(ledger: DataFrame) -> DataFrame:
    """One line per ``seq``, with how many times it had been inserted (``copies``)."""
    return ledger.groupBy("seq", "cart_id", "item_name", "quantity", "per_item_cost").agg(
        F.count(F.lit(1)).alias("copies"))


def overcharged_carts(merged: DataFrame) -> DataFrame:
    """Carts billed for copies of a line: how many copies, what they cost and the right item total."""
    amount = F.coalesce(F.col("quantity") * F.col("per_item_cost"), F.lit(0))
    extra = F.col("copies") - 1
    return (
        merged.groupBy("cart_id")
        .agg(F.sum(extra).alias("surplus_lines"),
             F.sum(amount * extra).cast("decimal(18,2)").alias("overcharge"),
             F.sum(amount).cast("decimal(18,2)").alias("items_total"))
        .where(F.col("surplus_lines") > 0)
    )
