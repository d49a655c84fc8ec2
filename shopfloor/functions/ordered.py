"""Running totals in a sequence order, computed without sending a key to one task.

A running total over ``PARTITION BY key ORDER BY seq`` is the natural way to
write many ordered rules, but a window puts every row of a key in one task, and
one hot key can hold a third of a table. ``running_total`` computes the same
numbers as a two-level scan: rows are cut into fixed-width ranges of the order
column, each (key, range) is summed by an ordinary aggregation, a window over
those few sums gives each range its starting offset, and a window within each
(key, range) adds the local running total. No window partition holds more than
one range of one key, so a hot key spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Width of an order-column range; a window partition never holds more rows.
DEFAULT_RANGE_WIDTH = 1 << 16


def order_range(order_col: str, width: int) -> Column:
    """The fixed-width range holding each row's ``order_col`` value (monotone in it)."""
    value = F.col(order_col)
    return ((value - F.pmod(value, F.lit(int(width)))) / F.lit(int(width))).cast("long")


_COMBINE = {"sum": F.sum, "min": F.min, "max": F.max, "last": lambda c: F.last(c, ignorenulls=True)}


def running_aggregate(df: DataFrame, keys: Sequence[str], order_col: str, value: Column,
                      out_col: str, how: str = "sum", descending: bool = False,
                      width: int = DEFAULT_RANGE_WIDTH, tie_order: Sequence[Column] = (),
                      null_keys: bool = False) -> DataFrame:
    """Add ``out_col``: ``how`` ("sum", "min", "max" or "last") of ``value`` over rows
    with equal ``keys`` whose ``order_col`` comes at or before this row's, in ascending
    order, or at or after it when ``descending``. "last" is the latest non-null value.

    ``order_col`` must be an integer column without nulls. Keys must not be
    null unless ``null_keys`` is set, which makes null a group of its own at
    the price of a null-safe join. Rows tied on ``order_col`` within a key are
    taken in the order of ``tie_order``, else arbitrarily, so untied ties
    should carry values that do not change the result.

    The input is shuffled once, by (keys, range). Both the local running value
    and each range's total come from windows over that one shuffle; the range
    totals, one row per (key, range), are reduced to offsets and joined back.
    """
    keys = list(keys)
    combine = _COMBINE[how]
    direction = (lambda c: F.col(c).desc()) if descending else (lambda c: F.col(c).asc())
    per_range = W.partitionBy(*keys, "_range")
    in_order = per_range.orderBy(direction(order_col), *tie_order)
    whole = in_order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing) if how == "last" else per_range
    local = (
        df.withColumns({"_range": order_range(order_col, width), "_value": value})
        .withColumn("_local", combine("_value").over(
            in_order.rowsBetween(W.unboundedPreceding, W.currentRow)))
        .withColumn("_range_part", combine("_value").over(whole))
    )
    parts = local.groupBy(*keys, "_range").agg(F.first("_range_part").alias("_range_part"))
    earlier = (W.partitionBy(*keys) if keys else W).orderBy(direction("_range")).rowsBetween(
        W.unboundedPreceding, -1)
    offset = combine("_range_part").over(earlier).alias("_offset")
    if how == "sum":
        total = F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")
    elif how == "last":
        total = F.coalesce(F.col("_local"), F.col("_offset"))
    else:
        pick = F.least if how == "min" else F.greatest
        total = pick(F.col("_offset"), F.col("_local"))
    if null_keys:
        offsets = parts.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)],
                               F.col("_range").alias("_offset_range"), offset)
        same = [local[k].eqNullSafe(offsets[f"_key_{i}"]) for i, k in enumerate(keys)]
        joined = local.join(offsets, same + [local["_range"] == offsets["_offset_range"]]).drop(
            "_offset_range", *[f"_key_{i}" for i in range(len(keys))])
    else:
        joined = local.join(parts.select(*keys, "_range", offset), [*keys, "_range"])
    return (
        joined.withColumn(out_col, total)
        .drop("_range", "_value", "_local", "_range_part", "_offset")
    )


def running_total(df: DataFrame, keys: Sequence[str], order_col: str, value: Column,
                  out_col: str, width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over rows with equal ``keys`` and
    ``order_col`` at most this row's, including it.

    ``order_col`` must be an integer column, unique within each key and not
    null, and the keys must not be null.
    """
    return running_aggregate(df, keys, order_col, value, out_col, "sum", False, width)
