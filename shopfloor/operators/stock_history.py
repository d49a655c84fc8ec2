"""What every item's stock was after each change, and at the close of each day.

An item's changes are steps of two kinds: a quantity is set, or units are added, in
depletes never below zero. Since the last set, let T be the running sum of that
quantity and the units added after it. Each deplete that would have gone below zero
lifts all later levels by what it could not take, so the level is T less the lowest
T at any deplete so far, or less nothing if that was not below zero. Running
aggregates give both for all changes at once, in ranges of the feed, so an item with
a large share of the changes spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.ordered import DEFAULT_RANGE_WIDTH, running_aggregate
from shopfloor.operators.inventory import changes_of
from shopfloor.operators.stock_manager import item_lifetimes, quantity_steps
from shopfloor.session import checkpoint_root


def stock_history(items: DataFrame, changes: DataFrame, width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Each item's quantity after every change of it: item_id, seq, quantity, born, removed_at.

    Changes apply as in ``stock_manager_apply``. The first row of an item has its
    quantity when it was created, with ``seq`` = ``born``; items of the opening stock are born
    before all changes. ``removed_at`` is the ``seq`` that removes the item, or null. An
    id that is given to a new item after a removal has rows for both, apart by ``born``.
    """
    lives = item_lifetimes(items, changes, width).checkpoint(eager=True)
    sets = changes_of(changes, "set", "item_id", "quantity").select("item_id", "seq", F.col("quantity").cast("long").alias("_c"))
    during = (F.col("seq") > F.col("born")) & (F.col("_death").isNull() | (F.col("seq") < F.col("_death")))
    own = ["_item", "item_id", "born", "_death"]
    steps = (
        lives.select(*own, F.col("born").alias("seq"), F.col("base_quantity").cast("long").alias("_c"),
                     F.lit(False).alias("_floor"), F.lit(1).alias("_set"))
        .unionByName(lives.join(sets, "item_id").where(during).select(
            *own, "seq", "_c", F.lit(False).alias("_floor"), F.lit(1).alias("_set")))
        .unionByName(lives.join(quantity_steps(changes), "item_name").where(during).select(
            *own, "seq", "_c", "_floor", F.lit(0).alias("_set")))
    )
    since = running_aggregate(steps, ["_item"], "seq", F.col("_set"), "_since", "sum", False, width)
    summed = running_aggregate(since, ["_item", "_since"], "seq", F.col("_c"), "_sum", "sum", False, width)
    lowest = running_aggregate(summed, ["_item", "_since"], "seq", F.when(F.col("_floor"), F.col("_sum")), "_lowest", "min", False, width)
    quantity = F.col("_sum") - F.least(F.coalesce("_lowest", F.lit(0)), F.lit(0))
    return lowest.select("item_id", "seq", quantity.cast("int").alias("quantity"), "born", F.col("_death").alias("removed_at"))


def _day_closes(changes: DataFrame) -> DataFrame:
    """day, its number from 0, and close: the highest ``seq`` of that or any earlier day.

    One row per calendar day, so a single task can put them in order."""
    days = changes.groupBy(F.to_date("changed_at").alias("day")).agg(F.max("seq").alias("_last"))
    return days.select("day", (F.row_number().over(Window.orderBy("day")) - 1).alias("number"),
                       F.max("_last").over(Window.orderBy("day")).alias("close"))


def daily_stock_levels(items: DataFrame, changes: DataFrame, width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """The stock list at the close of every day with changes: day, item_id, quantity.

    A day closes after the change with the highest ``seq`` among those of that day or
    earlier ones, so late entries count for the day on which the feed had them.

    Restocks and depletes reach every item of a name, so items times changes grows much
    faster than either. Here they are first put together per name and day: whatever a
    day's changes are, they add a number to a quantity and then lift it to a least value.
    """
    checkpoint_root(items.sparkSession)
    closes = _day_closes(changes).checkpoint(eager=True)
    ending = closes.groupBy(F.col("close").alias("seq")).agg(F.count("*").alias("_closing"))
    # the number of the first day that closes at or after each change
    day_of = running_aggregate(
        changes.select("seq").distinct().join(F.broadcast(ending), "seq", "left").withColumn("_closing", F.coalesce("_closing", F.lit(0))),
        [], "seq", F.col("_closing"), "_upto", "sum", False, width,
    ).select("seq", (F.col("_upto") - F.col("_closing")).cast("int").alias("_day")).checkpoint(eager=True)
    removals = day_of.select(F.col("seq").alias("_death"), F.col("_day").alias("_gone"))
    lives = item_lifetimes(items, changes, width).join(removals, "_death", "left").select(
        "_item", "item_id", "item_name", "born", "base_quantity", "_death", "_gone").checkpoint(eager=True)

    # an item's last known quantity of each day on which it was created or set
    own = ["_item", "item_id", "item_name", "_gone"]
    sets = changes_of(changes, "set", "item_id", "quantity").select("item_id", "seq", "quantity")
    during = (F.col("seq") > F.col("born")) & (F.col("_death").isNull() | (F.col("seq") < F.col("_death")))
    known = (
        lives.select(*own, F.col("born").alias("seq"), F.col("base_quantity").alias("quantity"))
        .unionByName(lives.join(sets, "item_id").where(during).select(*own, "seq", "quantity"))
        .join(day_of, "seq", "left")
        .groupBy(*own, F.coalesce("_day", F.lit(0)).alias("_day"))
        .agg(F.max("seq").alias("seq"), F.max_by("quantity", "seq").cast("long").alias("_start"))
    )
    # it holds until the next such day, or until the item is gone
    following = F.lead("_day").over(Window.partitionBy("_item").orderBy("_day"))
    lasting = known.join(F.broadcast(closes.agg(F.count("*").cast("int").alias("_days"))), F.lit(True)).withColumn(
        "_until", F.coalesce(following, "_gone", "_days")).where("_until > _day").drop("_days", "_gone").checkpoint(eager=True)

    # what each name's restocks and depletes do in a whole day, and in the rest of a day after a known quantity
    moves = quantity_steps(changes).join(day_of, "seq").withColumn("_item", F.lit(None).cast("string")).unionByName(
        lasting.where("item_name is not null").select(
            "item_name", "seq", F.lit(0).cast("long").alias("_c"), F.lit(False).alias("_floor"), "_day", "_item"))
    within = ["item_name", "_day"]
    summed = running_aggregate(moves, within, "seq", F.col("_c"), "_sum", "sum", False, width)
    lowest = running_aggregate(summed, within, "seq", F.when(F.col("_floor"), F.col("_sum")), "_lowest", "min", True, width).checkpoint(eager=True)
    whole = lowest.where("_item is null").groupBy(*within).agg(
        F.sum("_c").alias("_shift"), F.min("_lowest").alias("_least"))
    rest = lowest.where("_item is not null").join(whole.select(*within, "_shift"), within).select(
        "_item", "_day", (F.col("_shift") - F.col("_sum")).alias("_moved"), (F.col("_shift") - F.col("_lowest")).alias("_at_least"))
    first = F.greatest(F.col("_start") + F.coalesce("_moved", F.lit(0)), "_at_least")
    opening = lasting.join(rest, ["_item", "_day"], "left").select(
        "_item", "item_id", "item_name", "_day", "_until", first.alias("_start"))

    # a name's days, put together, meet its items once; then each item goes through its own days
    days = whole.groupBy("item_name").agg(F.map_from_entries(F.collect_list(F.struct(
        "_day", F.struct("_shift", (F.col("_shift") - F.col("_least")).alias("_at_least"))))).alias("_moves"))
    move = F.when(F.col("number") > F.col("_day"), F.col("_moves")[F.col("number")])
    daily = (
        opening.join(days, "item_name", "left")
        .select("item_name", "_item", "item_id", "_day", "_start", "_moves", F.explode(F.sequence("_day", F.col("_until") - 1)).alias("number"))
        .select("item_name", "_item", "item_id", "_day", "_start", "number", move.alias("_move"))
    )
    so_far = Window.partitionBy("item_name", "_item", "_day").orderBy("number")
    levels = daily.withColumn("_sum", F.sum(F.coalesce("_move._shift", F.lit(0))).over(so_far)).withColumn(
        "_lift", F.max(F.col("_move._at_least") - F.col("_sum")).over(so_far))
    return levels.join(F.broadcast(closes.select("day", "number")), "number").select(
        "day", "item_id", (F.col("_sum") + F.greatest("_start", "_lift")).cast("int").alias("quantity"))
