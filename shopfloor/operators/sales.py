"""Spend, visits, favourites, membership and loyalty points over restaurant sales.

Inputs are three tables: ``purchases`` (customer_id, order_date, product_id), one
row per unit sold, so identical rows are real repeat sales; ``menu``
(product_id, product_name, price); and ``members`` (customer_id, join_date).
Customer ids and product names are compared exactly, case and spaces included.

Scale notes. ``purchases`` is the big table and one customer may hold a large
share of it. Most queries are aggregations, so Spark's partial (map-side)
aggregation collapses a hot customer's rows before the shuffle. Grouping by
customer and day hardly collapses anything, so there a large table is dealt out
by both, into as many tasks as its rows need (``ROWS_PER_TASK``). Picks such as
"earliest date, then lowest product" are ``min`` over a struct, an ordinary
aggregate, not a window over the customer's rows. Member queries first collapse
purchases to one row per (customer, date, product) with a count, which bounds a
hot customer by days x products before it meets ``members``. The menu is joined
without hints: the planner and adaptive execution broadcast it from measured
sizes, and fall back to a shuffle join if it ever grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopfloor.functions.ordered import running_total

# Loyalty rules: bonus dishes, points per currency unit, the bonus multiplier,
# the welcome window in days after joining, and the promotion's last date.
BONUS_PRODUCTS = ("sushi",)
POINTS_RATE = 10
BONUS_MULTIPLIER = 2
WELCOME_DAYS = 7
PROMO_CUTOFF = "2021-01-31"

# About how many purchases one task groups or joins; larger tables take more tasks.
ROWS_PER_TASK = 500_000

# How many 64-bit ids there are, and what makes each of them non-negative.
_ID_SPAN = Decimal(1 << 64)
_ID_SHIFT = Decimal(1 << 63)


def _on_menu(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchase rows whose product is on the menu, with its name and price."""
    return purchases.join(menu.select("product_id", "product_name", "price"), "product_id")


def _tasks(purchases: DataFrame) -> int:
    """How many tasks the rows of ``purchases`` need, or 0 where the session's usual number will do."""
    tasks = -(-purchases.count() // ROWS_PER_TASK)
    return tasks if tasks > purchases.sparkSession.sparkContext.defaultParallelism else 0


def _by_customer_day(purchases: DataFrame) -> DataFrame:
    """Purchases of known customers, those of one customer and day in one task."""
    known, tasks = purchases.where(F.col("customer_id").isNotNull()), _tasks(purchases)
    return known.repartition(tasks, "customer_id", "order_date") if tasks else known


def customer_days(purchases: DataFrame) -> DataFrame:
    """Each known customer's distinct order dates, null included."""
    return _by_customer_day(purchases.select("customer_id", "order_date")).distinct()


def join_dates(members: DataFrame) -> DataFrame:
    """One row per member: the earliest non-null join date of their sign-ups."""
    return (
        members.where(F.col("customer_id").isNotNull() & F.col("join_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("join_date").alias("join_date"))
    )


def daily_purchase_counts(purchases: DataFrame) -> DataFrame:
    """Rows per (customer_id, order_date, product_id) for known customers.

    Collapsing repeats before any join bounds a hot customer by days x products.
    """
    return (
        _by_customer_day(purchases)
        .groupBy("customer_id", "order_date", "product_id")
        .agg(F.count(F.lit(1)).alias("units"))
    )


def _member_purchases(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Members' collapsed purchases with their join date."""
    return daily_purchase_counts(purchases).join(join_dates(members), "customer_id")


def _points(price: Column, name: Column, bonus_products: Sequence[str], rate: int,
            multiplier: int, doubled: Column | None = None) -> Column:
    bonus = name.isin(list(bonus_products)) if bonus_products else F.lit(False)
    if doubled is not None:
        bonus = bonus | doubled
    factor = F.when(F.coalesce(bonus, F.lit(False)), F.lit(rate * multiplier)).otherwise(F.lit(rate))
    return price.cast("bigint") * factor


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Money each customer spent: menu price summed over their purchase rows."""
    return (
        _on_menu(purchases.where(F.col("customer_id").isNotNull()), menu)
        .groupBy("customer_id")
        .agg(F.sum(F.col("price").cast("bigint")).alias("total_amount"))
    )


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct non-null order dates per customer."""
    return customer_days(purchases).groupBy("customer_id").agg(F.count("order_date").alias("visit_days"))


def _dated_product(date: Column, product: Column) -> Column:
    """One number that orders by date, then product id, and is null if either is.

    Spark aggregates numbers by hash but sorts all rows first to find the least struct.
    """
    return (F.unix_date(date).cast("decimal(20,0)") * _ID_SPAN
            + product.cast("decimal(20,0)") + _ID_SHIFT).cast("decimal(38,0)")


def _picked_product(packed: Column) -> Column:
    """The product id in a number made by ``_dated_product``."""
    return (F.pmod(packed, F.lit(_ID_SPAN)) - _ID_SHIFT).cast("bigint")


def first_purchase(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's earliest menu purchase; ties on the date go to the lowest product id."""
    packed = _dated_product(F.col("order_date"), F.col("product_id"))
    first = (
        _on_menu(
            purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()),
            menu,
        )
        .groupBy("customer_id")
        .agg(F.min(packed).alias("_first"))
    )
    product = F.pmod("_first", F.lit(_ID_SPAN))
    return (
        first.select(
            "customer_id",
            _picked_product(F.col("_first")).alias("product_id"),
            F.date_from_unix_date(((F.col("_first") - product) / _ID_SPAN).cast("int")).alias("order_date"))
        .join(menu.select("product_id", "product_name"), "product_id")
        .select("customer_id", "product_name", "order_date")
    )


def top_products(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` menu names with most purchase rows; ties go to the smaller name."""
    return (
        _on_menu(purchases, menu.where(F.col("product_name").isNotNull()))
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("purchase_count"))
        .orderBy(F.desc("purchase_count"), F.asc("product_name"))
        .limit(k)
    )


def favourite_products(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought menu product ids, every tie kept.

    The window runs over per-customer product counts, so a partition holds at
    most one row per menu product, whatever the customer's volume.
    """
    counts = (
        _on_menu(purchases.where(F.col("customer_id").isNotNull()), menu)
        .groupBy("customer_id", "product_id", "product_name")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    top = F.max("order_count").over(W.partitionBy("customer_id"))
    return (
        counts.withColumn("_top", top)
        .where(F.col("order_count") == F.col("_top"))
        .select("customer_id", "product_id", "product_name", "order_count")
    )


def first_purchase_as_member(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """First purchase on or after joining; the menu is consulted only for the pick."""
    first = F.min(F.struct("order_date", "product_id")).alias("first")
    picked = (
        _member_purchases(
            purchases.where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull()),
            members,
        )
        .where(F.col("order_date") >= F.col("join_date"))
        .groupBy("customer_id")
        .agg(first)
        .select("customer_id", "first.product_id", "first.order_date")
    )
    return picked.join(menu.select("product_id", "product_name"), "product_id").select(
        "customer_id", "product_name", "order_date"
    )


def last_purchase_before_joining(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Latest menu purchase strictly before joining; ties on the date go to the lowest product id."""
    last = F.max(
        F.struct("order_date", (-F.col("product_id")).alias("neg_product"), "product_name")
    ).alias("last")
    return (
        _on_menu(_member_purchases(purchases, members), menu)
        .where(F.col("order_date") < F.col("join_date"))
        .groupBy("customer_id")
        .agg(last)
        .select("customer_id", "last.product_name", "last.order_date")
    )


def spend_before_joining(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items bought and money spent by each member before their join date."""
    return (
        _on_menu(_member_purchases(purchases, members), menu)
        .where(F.col("order_date") < F.col("join_date"))
        .groupBy("customer_id")
        .agg(
            F.sum("units").alias("total_items"),
            F.sum(F.col("price").cast("bigint") * F.col("units")).alias("total_amount_spent"),
        )
    )


def loyalty_points(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                   bonus_products: Sequence[str] = BONUS_PRODUCTS, rate: int = POINTS_RATE,
                   multiplier: int = BONUS_MULTIPLIER, scope: str = "before_joining") -> DataFrame:
    """Points per member for menu purchases made before joining, bonus products multiplied.

    ``scope="all"`` counts every customer's menu purchases instead
    (``loyalty_points_all``).
    """
    if scope == "all":
        return loyalty_points_all(purchases, menu, bonus_products, rate, multiplier)
    if scope != "before_joining":
        raise ValueError("scope must be before_joining or all")
    pts = _points(F.col("price"), F.col("product_name"), bonus_products, rate, multiplier)
    return (
        _on_menu(_member_purchases(purchases, members), menu)
        .where(F.col("order_date") < F.col("join_date"))
        .groupBy("customer_id")
        .agg(F.sum(pts * F.col("units")).alias("total_points"))
    )


def loyalty_points_all(purchases: DataFrame, menu: DataFrame,
                       bonus_products: Sequence[str] = BONUS_PRODUCTS, rate: int = POINTS_RATE,
                       multiplier: int = BONUS_MULTIPLIER) -> DataFrame:
    """Points for every customer over all their menu purchases, bonus products multiplied."""
    pts = _points(F.col("price"), F.col("product_name"), bonus_products, rate, multiplier)
    return (
        _on_menu(purchases.where(F.col("customer_id").isNotNull()), menu)
        .groupBy("customer_id")
        .agg(F.sum(pts).alias("total_points"))
    )


def promo_points(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                 bonus_products: Sequence[str] = BONUS_PRODUCTS, rate: int = POINTS_RATE,
                 multiplier: int = BONUS_MULTIPLIER, days_after_join: int = WELCOME_DAYS,
                 cutoff: str = PROMO_CUTOFF) -> DataFrame:
    """Members' points up to ``cutoff``; everything is multiplied in the welcome window.

    The window runs from the join date to ``days_after_join`` days later, both
    inclusive. Purchases before joining count too, and multipliers never stack.
    """
    welcome = F.col("order_date").between(
        F.col("join_date"), F.date_add(F.col("join_date"), days_after_join)
    )
    pts = _points(F.col("price"), F.col("product_name"), bonus_products, rate, multiplier, welcome)
    return (
        _on_menu(_member_purchases(purchases, members), menu)
        .where(F.col("order_date") <= F.lit(cutoff).cast("date"))
        .groupBy("customer_id")
        .agg(F.sum(pts * F.col("units")).alias("total_points"))
    )


def member_conversion(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's menu purchases and spend before and after joining, zeros when none."""
    before = F.col("order_date") < F.col("join_date")
    after = F.col("order_date") >= F.col("join_date")
    amount = F.col("price").cast("bigint") * F.col("units")
    per_member = (
        _on_menu(
            daily_purchase_counts(purchases.where(F.col("order_date").isNotNull()))
            .join(join_dates(members), "customer_id"),
            menu,
        )
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(before, F.col("units"))).alias("items_before"),
            F.sum(F.when(before, amount)).alias("amount_before"),
            F.sum(F.when(after, F.col("units"))).alias("items_after"),
            F.sum(F.when(after, amount)).alias("amount_after"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return join_dates(members).join(per_member, "customer_id", "left").select(
        "customer_id",
        "join_date",
        *[F.coalesce(F.col(c), zero).alias(c)
          for c in ("items_before", "amount_before", "items_after", "amount_after")],
    )


def _on_days(days: DataFrame, dates: DataFrame, tasks: int) -> DataFrame:
    """Each customer's days with their join date, null where there is none."""
    return (days.repartition(tasks, "customer_id") if tasks else days).join(dates, "customer_id", "left")


def loyalty_report(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                   bonus_products: Sequence[str] = BONUS_PRODUCTS, rate: int = POINTS_RATE,
                   multiplier: int = BONUS_MULTIPLIER, days_after_join: int = WELCOME_DAYS,
                   cutoff: str = PROMO_CUTOFF) -> DataFrame:
    """All per-customer loyalty answers in one table, one row per known customer.

    Customers come from purchases and members; each answer equals its own
    query's value and is null where that query has no row for the customer.
    The big table is read once: purchases collapse to one row per (customer,
    day, product) with a count, then to one per (customer, day). Only those meet
    the join date, so a hot customer is bounded by days.
    """
    price = F.col("price").cast("bigint")
    units = F.col("units")
    date, joined = F.col("order_date"), F.col("join_date")
    on_menu = F.col("_on_menu")
    points = _points(F.col("price"), F.col("product_name"), bonus_products, rate, multiplier) * units
    welcome_points = price * F.lit(rate * multiplier) * units
    menu_side = menu.select("product_id", "product_name", "price", F.lit(True).alias("_on_menu"))
    days = (
        daily_purchase_counts(purchases)
        .join(menu_side, "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(
            F.sum(F.when(on_menu, units)).alias("_items"),
            F.sum(F.when(on_menu, price * units)).alias("_amount"),
            F.sum(F.when(on_menu, points)).alias("_points"),
            F.sum(F.when(on_menu, welcome_points)).alias("_welcome_points"),
            F.min(F.when(on_menu, F.col("product_id"))).alias("_menu_product"),
            F.min("product_id").alias("_product"),
        )
    )
    before = date < joined
    welcome = date.between(joined, F.date_add(joined, days_after_join))
    menu_pick = _dated_product(date, F.col("_menu_product"))
    per_customer = _on_days(days, join_dates(members), _tasks(purchases)).groupBy("customer_id").agg(
        F.sum("_amount").alias("total_amount"),
        F.count("order_date").alias("visit_days"),
        F.min(menu_pick).alias("_first"),
        F.min(F.when(date >= joined, _dated_product(date, F.col("_product")))).alias("_member_first"),
        # Of the latest day, the lowest product.
        F.max(F.when(before, _dated_product(date, -F.col("_menu_product")))).alias("_last"),
        F.sum(F.when(before, F.col("_items"))).alias("items_before_joining"),
        F.sum(F.when(before, F.col("_amount"))).alias("amount_before_joining"),
        F.sum(F.when(before, F.col("_points"))).alias("points"),
        F.sum(F.when(joined.isNotNull() & (date <= F.lit(cutoff).cast("date")),
                     F.when(welcome, F.col("_welcome_points")).otherwise(F.col("_points")))).alias("promo_points"),
    )
    for pick, name, sign, choose in (("_first", "first_product", 1, F.min), ("_member_first", "first_member_product", 1, F.min),
                                     ("_last", "last_product_before_joining", -1, F.max)):
        names = menu.groupBy(F.col("product_id").alias("_id")).agg(choose(F.struct("product_name"))["product_name"].alias(name))
        per_customer = per_customer.join(names, _picked_product(F.col(pick)) * sign == F.col("_id"), "left").drop("_id", pick)
    listed = (
        members.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max(F.col("join_date").isNotNull()).alias("_member"))
    )
    return per_customer.join(listed, "customer_id", "full").select(
        "customer_id",
        F.coalesce(F.col("_member"), F.lit(False)).alias("is_member"),
        "total_amount",
        "visit_days",
        "first_product", "first_member_product", "last_product_before_joining",
        "items_before_joining", "amount_before_joining", "points", "promo_points",
    )


def approx_visit_days(purchases: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct visit days per customer, from a HyperLogLog sketch.

    Each task builds one compact binary sketch per customer (Apache DataSketches,
    ``2**lg_config_k`` buckets) and only sketches cross the shuffle, so a
    customer with millions of rows costs one sketch. Small counts are kept
    almost exactly; repeated rows never raise the estimate.
    """
    days = F.unix_date("order_date")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(days, lg_config_k))
    return (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.coalesce(estimate, F.lit(0).cast("bigint")).alias("est_visit_days"))
    )


def approx_customers_per_month(purchases: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct customers per calendar month (first day of the month).

    There are few months, so each gets a large sketch (65,536 buckets at the
    default, a relative error near 0.4%).
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
    return (
        purchases.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.coalesce(estimate, F.lit(0).cast("bigint")).alias("est_customers"))
    )


def monthly_customer_sketches(purchases: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One summary of its distinct customers per calendar month: month, customers (a sketch).

    Store the result: ``active_customers`` answers for any number of months from it."""
    return (
        purchases.where("customer_id is not null and order_date is not null")
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("customers"))
    )


def active_customers(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimated distinct customers over the ``months`` months up to each month.

    ``sketches`` comes from ``monthly_customer_sketches``. Every month's sketch counts
    towards its own month and the following ones; merged sketches count a customer
    once. Months without purchases have no row, but still count as months. The error
    is about 0.8 % at the default sketch size.
    """
    if months < 1:
        raise ValueError("months must be positive")
    ahead = F.sequence("month", F.add_months("month", months - 1), F.expr("interval 1 month"))
    return (
        sketches.select(F.explode(ahead).alias("month"), "customers").join(sketches.select("month"), "month", "left_semi")
        .groupBy("month").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("est_customers"))
    )


def approx_top_products(purchases: DataFrame, menu: DataFrame, share: float = 0.01) -> DataFrame:
    """Menu names holding at least ``share`` of all purchase rows joined to the menu.

    Names are bounded by the menu, so per-name counts after partial aggregation
    are smaller than any frequency sketch would be; the counts are therefore
    exact, which meets every error bound of a heavy-hitters estimate. The total
    is a window over those few aggregated rows.
    """
    counts = (
        _on_menu(purchases, menu.where(F.col("product_name").isNotNull()))
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("est_count"))
    )
    total = F.sum("est_count").over(W.partitionBy())
    return (
        counts.withColumn("_total", total)
        .where(F.col("est_count") >= F.col("_total") * F.lit(share))
        .select("product_name", "est_count")
    )


def monthly_sales(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Per calendar month (first day) of dated menu purchases: rows sold, distinct
    known customers and revenue (menu price summed, null prices adding nothing)."""
    return (
        _on_menu(purchases.where(F.col("order_date").isNotNull()), menu)
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum(F.col("price").cast("bigint")).alias("revenue"),
        )
    )


def _with_join_dates(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase with the buyer's join date, null where there is none.

    In a large table the purchases of a busy customer are cut into pieces of about
    ``ROWS_PER_TASK`` rows, and each piece meets a copy of that customer's join date.
    There are at most as many busy customers as tasks.
    """
    dates, tasks = join_dates(members), _tasks(purchases)
    if not tasks:
        return purchases.join(dates, "customer_id", "left")
    busy = F.broadcast(
        purchases.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_TASK).alias("_pieces"))
        .where(F.col("customer_id").isNotNull() & (F.col("_pieces") > 1)))
    # Unknown customers match nobody, so their rows may go anywhere.
    pieces = F.coalesce("_pieces", F.when(F.col("customer_id").isNull(), tasks), F.lit(1))
    piece = F.pmod(F.xxhash64("order_date", "product_id"), pieces)
    copies = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("_pieces", F.lit(1)) - 1))
    return (
        purchases.join(busy, "customer_id", "left").withColumn("_piece", piece).drop("_pieces")
        .repartition(tasks, "customer_id", "_piece")
        .join(dates.join(busy, "customer_id", "left").withColumn("_piece", copies).drop("_pieces"),
              ["customer_id", "_piece"], "left")
        .drop("_piece")
    )


def sales_facts(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every menu purchase with its item, price and whether the buyer was a member that day."""
    return (
        _on_menu(_with_join_dates(purchases, members), menu)
        .select("customer_id", "order_date", "product_id", "product_name", "price",
                F.coalesce(F.col("order_date") >= F.col("join_date"), F.lit(False)).alias("is_member"))
    )


def off_menu_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchase rows without a product on the menu, unchanged."""
    return purchases.join(menu.select("product_id"), "product_id", "left_anti").select(*purchases.columns)


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """How many of the customers who first bought in a month bought again in each later month.

    A customer collapses to the set of months with a purchase, which the
    calendar bounds, so a hot customer's rows never meet in one place.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    active = (
        purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id").agg(F.collect_set(month).alias("_months"))
        .select(F.array_min("_months").alias("_first"), F.explode("_months").alias("_month"))
        .groupBy("_first", "_month").agg(F.count(F.lit(1)).alias("customers"))
    )
    # Everyone in a cohort bought in its first month, so that month has the largest count.
    size = F.max("customers").over(W.partitionBy("_first"))
    return active.select(
        F.make_date(F.floor(F.col("_first") / 12).cast("int"), F.col("_first") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("_month") - F.col("_first")).alias("months_after"), "customers", size.alias("cohort_size"),
        (F.col("customers") / size).alias("retention"))


def customer_rfm(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Recency, visits and spend of every customer, each scored from 1 to 5.

    A score is 1 + floor(5 x the share of customers who do strictly worse), so
    equal values score alike. Customers are first counted per value; a running
    total over those counts ranks them without sorting all customers in one task.
    """
    dated = _on_menu(purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()), menu)
    customers = dated.groupBy("customer_id").agg(
        F.max("order_date").alias("_latest"), F.count_distinct("order_date").alias("visits"),
        F.coalesce(F.sum(F.col("price").cast("bigint")), F.lit(0)).alias("spend")).checkpoint(eager=True)
    n, latest = customers.agg(F.count(F.lit(1)), F.max("_latest")).first()
    scored = customers.withColumn("recency_days", F.datediff(F.lit(latest).cast("date"), F.col("_latest")))
    for value, better, score in (("recency_days", -F.col("recency_days"), "r_score"),
                                 ("visits", F.col("visits"), "f_score"), ("spend", F.col("spend"), "m_score")):
        counts = scored.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_better", better.cast("bigint"))
        worse = F.col("_upto") - F.col("_n")
        ranks = running_total(counts, [], "_better", F.col("_n"), "_upto").select(
            value, (1 + F.floor(5 * worse / F.lit(max(n, 1)))).cast("int").alias(score))
        scored = scored.join(ranks, value)
    return scored.select("customer_id", "recency_days", "visits", "spend", "r_score", "f_score", "m_score")
