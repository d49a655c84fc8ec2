"""Product catalogue cleaning: outliers, key split, year, size buckets, pivot and n-th longest.

Input is ``products`` (product_number, product_name, product_category, length,
width), a bag of rows with no key; repeated rows stay separate rows throughout.

Scale notes. The row-wise steps are projections that fuse into one code-
generated stage with the scan. The n-th longest per category does not rank the
rows in a window, because a category may hold a large share of the catalogue:
it counts rows per (category, length), ranks those few aggregated rows, and
joins the chosen lengths back, so no task ever holds a whole category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Allowed length and width, both ends included.
LENGTH_BOUNDS = (0, 10000)
WIDTH_BOUNDS = (0, 500)
# Upper edges of the Small, Medium and Large buckets; longer is Extra Large.
SIZE_EDGES = (1000, 2000, 3000)
SIZE_LABELS = ("Small", "Medium", "Large", "Extra Large")

PRODUCT_COLUMNS = ("product_number", "product_name", "product_category", "length", "width")


def dimension_outliers(products: DataFrame, length_bounds=LENGTH_BOUNDS,
                       width_bounds=WIDTH_BOUNDS) -> DataFrame:
    """Rows with length or width outside its inclusive bounds; a null alone is not an outlier."""
    length, width = F.col("length"), F.col("width")
    outside = ((length < length_bounds[0]) | (length > length_bounds[1])
               | (width < width_bounds[0]) | (width > width_bounds[1]))
    return products.where(outside)


def split_product_number(products: DataFrame) -> DataFrame:
    """Add ``storeid`` and ``productid``: the first two ``_``-separated pieces."""
    pieces = F.split(F.col("product_number"), "_", -1)
    return products.withColumns({"storeid": F.get(pieces, 0), "productid": F.get(pieces, 1)})


def extract_year(products: DataFrame) -> DataFrame:
    """Add ``year``: the four ASCII digits opening the name, or '' when it does not open with them."""
    return products.withColumn("year", F.regexp_extract(F.col("product_name"), r"^([0-9]{4})", 1))


def size_buckets(products: DataFrame, edges=SIZE_EDGES, labels=SIZE_LABELS) -> DataFrame:
    """Add ``product_size``: below the first edge, then up to each next edge inclusive.

    With the default edges 2000 is Medium, negatives are Small and a null length
    falls through to Extra Large.
    """
    length = F.col("length")
    label = F.when(length < edges[0], labels[0])
    for lo, hi, name in zip(edges, edges[1:], labels[1:]):
        label = label.when(length.between(lo, hi), name)
    return products.withColumn("product_size", label.otherwise(labels[-1]))


def size_pivot(sized: DataFrame, labels=SIZE_LABELS) -> DataFrame:
    """Products per category and size, one column per label in size order; empty cells are null."""
    return sized.groupBy("product_category").pivot("product_size", list(labels)).count()


def nth_longest(products: DataFrame, n: int = 2) -> DataFrame:
    """Rows ranked exactly ``n`` by length within their category, ranks with gaps.

    A row's rank is one plus the number of rows of its category with a greater
    length; null lengths rank after all others. Null categories form one group.
    """
    by_length = products.groupBy("product_category", "length").agg(F.count(F.lit(1)).alias("_rows"))
    order = W.partitionBy("product_category").orderBy(F.col("length").desc_nulls_last())
    ahead = F.sum("_rows").over(order.rowsBetween(W.unboundedPreceding, -1))
    chosen = (
        by_length.withColumn("rank", (F.coalesce(ahead, F.lit(0)) + 1).cast("int"))
        .where(F.col("rank") == n)
        .select(F.col("product_category").alias("_category"), F.col("length").alias("_length"), "rank")
    )
    matched = products.join(
        chosen,
        products["product_category"].eqNullSafe(chosen["_category"])
        & products["length"].eqNullSafe(chosen["_length"]),
    )
    return matched.select(*PRODUCT_COLUMNS, "rank")


def clean_catalogue(products: DataFrame) -> DataFrame:
    """Every row with store, product, year and size derived; outliers are kept."""
    return products.transform(split_product_number).transform(extract_year).transform(size_buckets)
