"""Apply the stock manager's whole change feed, in ``seq`` order, to the stock table.

Ops, matched exactly: ``set`` overwrites an existing id's quantity; ``add``
creates an item with the given id unless an item of that exact name exists at
that moment; ``insert`` creates an item with id one above the highest current
id; ``restock`` adds to every current item of that name; ``deplete`` takes from
every current item of that name, never below zero; ``remove`` deletes an id.
Rows missing a field their op needs, ``view`` and unknown ops do nothing;
exact replays count once.

The work splits in two. *Which items exist* (adds, inserts, removes) looks
like a global ordered fold, since an insert's id depends on every earlier
structural change. ``item_structure`` resolves it in parallel: deaths are a
running minimum per id, add acceptance is a fold per name, and insert ids are a
running count on top of the highest live id, which only few rows can change.

*What each item holds* is computed in parallel and exactly. Every quantity op
is a function x -> max(x + c, d): restock is (a, -inf), deplete is (-b, 0), set
is a constant. Such functions compose associatively, so an item's final
quantity is its last ``set`` after its creation (or its starting quantity),
followed by the composition of its name's restocks and depletes after that
point. With running sums S of c over a name's ops in ``seq`` order, the ops
after position p compose to x -> max(x + S_end - S_p, S_end - min S_j), the
minimum taken over depletes after p; both come from ``running_aggregate``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.folds import fold_name_presence, track_highest
from shopfloor.functions.ordered import DEFAULT_RANGE_WIDTH, running_aggregate
from shopfloor.operators.inventory import ITEM_COLUMNS, changes_of
from shopfloor.session import checkpoint_root

# Creation position of the items present before the feed starts.
BEFORE_FEED = -(1 << 62)


def _first_removal(identities: DataFrame, removes: DataFrame, width: int) -> DataFrame:
    """Add ``_death``: the first remove of the identity's id after it was created."""
    marked = identities.withColumn("_removed_at", F.lit(None).cast("long")).unionByName(
        removes.withColumn("born", F.col("_removed_at")), allowMissingColumns=True)
    return (
        running_aggregate(marked, ["item_id"], "born", F.col("_removed_at"), "_death", "min", True, width)
        .where(F.col("_removed_at").isNull())
        .select(*identities.columns, "_death")
    )


def item_lifetimes(items: DataFrame, changes: DataFrame, width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """All items that exist at some point of the feed, with a key ``_item``, the positions
    they were created and removed at (``born``, ``_death``) and their starting quantity.

    Three facts decide the structure. An item dies at the first ``remove`` of
    its id after its creation. An ``add`` is accepted when no item of its name
    is alive: a running count per name finds the adds that no starting or
    inserted item blocks, and only those go through a fold per name, which
    lets an accepted add block later ones until it is removed. An ``insert``
    gets the highest live id plus one, so between two other changes of the
    highest id the ids simply count up. The highest id never falls below the
    highest starting id that no row removes. Only adds and removes of ids above
    that floor can change it, and only those rows go through one ordered pass
    (``track_highest``); the inserts between them are passed on as a count.

    Acceptance and insert ids depend on each other through removes of inserted
    ids, so they are computed in turns until acceptance no longer changes. A
    decision depends on earlier rows only, so each turn settles at least one
    more of them; usually the first turn settles all.
    """
    checkpoint_root(items.sparkSession)
    removes = changes_of(changes, "remove", "item_id").select(
        "item_id", F.col("seq").alias("_removed_at"))
    starts = _first_removal(items.select(
        F.concat(F.lit("s"), F.col("item_id").cast("string")).alias("_item"), "item_id", "item_name",
        F.lit(BEFORE_FEED).alias("born"), F.col("total_quantity").alias("base_quantity"), "per_item_cost"),
        removes, width).checkpoint(eager=True)
    adds = _first_removal(changes_of(changes, "add", "item_id", "item_name", "quantity").select(
        F.concat(F.lit("a"), F.col("seq").cast("string")).alias("_item"), "item_id", "item_name",
        F.col("seq").alias("born"), F.col("quantity").alias("base_quantity"), "per_item_cost"),
        removes, width).checkpoint(eager=True)
    inserts = changes_of(changes, "insert", "item_name", "quantity").select(
        F.concat(F.lit("i"), F.col("seq").cast("string")).alias("_item"), "item_name",
        F.col("seq").alias("born"), F.col("quantity").alias("base_quantity"), "per_item_cost")
    highest_start, floor = starts.agg(
        F.coalesce(F.max("item_id"), F.lit(0)), F.max(F.when(F.col("_death").isNull(), F.col("item_id")))).first()
    above_floor = F.lit(True) if floor is None else F.col("item_id") > floor

    def moments(rows: DataFrame, kind: str, at: str) -> DataFrame:
        return rows.select(F.col(at).alias("seq"), F.lit(kind).alias("_kind"),
                           (F.lit(None).cast("long") if kind == "insert" else F.col("item_id")).alias("item_id"))

    # Inserts so far (``_count``, inclusive) at every add, insert and remove.
    timeline = running_aggregate(
        moments(adds, "add", "born").unionByName(moments(inserts, "insert", "born"))
        .unionByName(moments(removes, "remove", "_removed_at")),
        [], "seq", (F.col("_kind") == "insert").cast("long"), "_count", "sum", False, width,
    ).checkpoint(eager=True)
    high_starts = starts.where(above_floor).select(
        F.col("born").alias("seq"), F.lit("add").alias("_kind"), "item_id", F.lit(0).cast("long").alias("_count"))

    def place_inserts(accepted: DataFrame) -> DataFrame:
        """Inserted items with their ids and deaths, given the accepted adds."""
        high = timeline.where((F.col("_kind") != "insert") & above_floor)
        tops = (
            high_starts.unionByName(high.where(F.col("_kind") == "remove"))
            .unionByName(high.where(F.col("_kind") == "add").join(accepted, "seq", "left_semi"))
            .repartition(1).sortWithinPartitions("seq")
            .mapInPandas(track_highest(floor), "seq long, _kind string, _top long")
        )
        ids = running_aggregate(timeline.join(tops, ["seq", "_kind"], "left"), [], "seq", F.col("_top"),
                                "_base", "last", False, width).where(F.col("_kind") == "insert").select(
            F.col("seq").alias("born"),
            (F.coalesce(F.col("_base"), F.lit(highest_start)) + F.col("_count")).alias("item_id"))
        return _first_removal(inserts.join(ids, "born"), removes, width).select(*starts.columns).checkpoint(eager=True)

    def accepted_adds(births: DataFrame) -> DataFrame:
        """Adds accepted given the items that are not adds (with their deaths)."""
        named = births.where(F.col("item_name").isNotNull())
        presence = (
            named.select("item_name", F.col("born").alias("seq"), F.lit(1).cast("long").alias("_step"),
                         F.lit(None).cast("long").alias("_death"))
            .unionByName(named.where(F.col("_death").isNotNull()).select(
                "item_name", F.col("_death").alias("seq"), F.lit(-1).cast("long").alias("_step"),
                F.lit(None).cast("long").alias("_death")))
            .withColumn("_kind", F.lit("birth"))
            .unionByName(adds.select("item_name", F.col("born").alias("seq"), F.lit(0).cast("long").alias("_step"),
                                     "_death", F.lit("add").alias("_kind")))
        )
        # Adds that no starting or inserted item blocks; only these need the fold.
        open_adds = running_aggregate(presence, ["item_name"], "seq", F.col("_step"), "_present",
                                      "sum", False, width).where((F.col("_kind") == "add") & (F.col("_present") == 0))
        return (
            open_adds.select("item_name", "seq", "_kind", "_death")
            .repartition("item_name")
            .sortWithinPartitions("item_name", "seq")
            .mapInPandas(fold_name_presence, "seq long")
            .checkpoint(eager=True)
        )

    # First guess: inserted items are never removed, so their ids do not matter.
    accepted = accepted_adds(starts.unionByName(
        inserts.select("_item", F.lit(None).cast("long").alias("item_id"), "item_name", "born",
                       "base_quantity", "per_item_cost", F.lit(None).cast("long").alias("_death"))))
    while True:
        placed = place_inserts(accepted)
        before, accepted = accepted, accepted_adds(starts.unionByName(placed))
        if accepted.exceptAll(before).isEmpty() and before.exceptAll(accepted).isEmpty():
            break

    gained = adds.join(accepted.select(F.col("seq").alias("born")), "born", "left_semi")
    return starts.unionByName(placed).unionByName(gained.select(*starts.columns))


def item_structure(items: DataFrame, changes: DataFrame, width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Items alive after the feed's adds, inserts and removes, as ``item_lifetimes`` has them."""
    return item_lifetimes(items, changes, width).where(F.col("_death").isNull()).drop("_death").checkpoint(eager=True)


def quantity_steps(changes: DataFrame) -> DataFrame:
    """Restocks and depletes as steps x -> x + ``_c``, never below zero where ``_floor``."""
    restocks, depletes = (changes_of(changes, op, "item_name", "quantity").withColumn("_units", F.col("quantity").cast("long"))
                          for op in ("restock", "deplete"))
    return restocks.select("item_name", "seq", F.col("_units").alias("_c"), F.lit(False).alias("_floor")).unionByName(
        depletes.select("item_name", "seq", (-F.col("_units")).alias("_c"), F.lit(True).alias("_floor")))


def stock_manager_apply(items: DataFrame, changes: DataFrame, width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """The stock table after every change in the feed, applied in ``seq`` order."""
    alive = item_structure(items, changes, width)
    sets = changes_of(changes, "set", "item_id", "quantity").select(
        "item_id", F.col("seq").alias("_set_seq"), F.col("quantity").alias("_set_to"))
    last_set = (
        alive.select("_item", "item_id", "born").join(sets, "item_id")
        .where(F.col("_set_seq") > F.col("born"))
        .groupBy("_item")
        .agg(F.max_by(F.struct("_set_seq", "_set_to"), "_set_seq").alias("_last"))
    )
    based = alive.join(last_set, "_item", "left").select(
        "_item", "item_id", "item_name", "per_item_cost",
        F.coalesce(F.col("_last._set_seq"), F.col("born")).alias("_from"),
        F.coalesce(F.col("_last._set_to"), F.col("base_quantity")).cast("long").alias("_base"))

    name_ops = quantity_steps(changes)
    markers = based.where(F.col("item_name").isNotNull()).select(
        "item_name", F.col("_from").alias("seq"), F.lit(0).cast("long").alias("_c"),
        F.lit(False).alias("_floor"), "_item")
    stream = name_ops.withColumn("_item", F.lit(None).cast("string")).unionByName(markers)
    summed = running_aggregate(stream, ["item_name"], "seq", F.col("_c"), "_s", "sum", False, width)
    lowest = running_aggregate(summed, ["item_name"], "seq", F.when(F.col("_floor"), F.col("_s")),
                               "_s_min", "min", True, width)
    ends = name_ops.groupBy("item_name").agg(F.sum("_c").alias("_s_end"))
    after = (
        lowest.where(F.col("_item").isNotNull())
        .join(ends, "item_name", "left")
        .select("_item", (F.coalesce(F.col("_s_end"), F.lit(0)) - F.col("_s")).alias("_shift"),
                (F.col("_s_end") - F.col("_s_min")).alias("_floor_at"))
    )
    moved = F.col("_base") + F.coalesce(F.col("_shift"), F.lit(0))
    final = F.when(F.col("_floor_at").isNull(), moved).otherwise(F.greatest(moved, F.col("_floor_at")))
    return based.join(after, "_item", "left").select(
        "item_id", "item_name", final.cast("int").alias("total_quantity"), "per_item_cost"
    ).select(*ITEM_COLUMNS)
