"""Catalogue jobs over the ``products`` table, and the whole cleaning job over a CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor import schemas
from shopfloor.operators import catalogue as ops
from shopfloor.session import new_work_dir
from shopfloor.sources.csv_files import read_csv
from shopfloor.sources.tables import read_table, write_table


def dimension_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return ops.dimension_outliers(read_table(spark, folder, "products"))


def split_product_number(spark: SparkSession, folder: str) -> DataFrame:
    return ops.split_product_number(read_table(spark, folder, "products"))


def extract_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.extract_year(read_table(spark, folder, "products"))


def size_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return ops.size_buckets(read_table(spark, folder, "products"))


def size_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return ops.size_pivot(ops.size_buckets(read_table(spark, folder, "products")))


def nth_longest(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    return ops.nth_longest(read_table(spark, folder, "products"), n)


def clean_catalogue_file(spark: SparkSession, csv_path: str, out_dir: str | None = None,
                         schema=schemas.PRODUCTS, line_breaks: bool = True) -> DataFrame:
    """The whole catalogue job on a product CSV file with a header line.

    Reads the file with the declared schema, writes the outlier report, the
    size pivot, the second longest products per category and the cleaned
    table under ``out_dir``, and returns the cleaned table as written. A large file is
    only read by many tasks with ``line_breaks=False``, where no field holds any.
    """
    out_dir = out_dir or new_work_dir(spark, "catalogue_cleaning")
    products = read_csv(spark, csv_path, schema, line_breaks)
    cleaned = write_table(ops.clean_catalogue(products), f"{out_dir}/cleaned")
    ops.dimension_outliers(cleaned.select(*ops.PRODUCT_COLUMNS)).write.parquet(f"{out_dir}/outliers")
    ops.size_pivot(cleaned).write.parquet(f"{out_dir}/size_pivot")
    ops.nth_longest(cleaned.select(*ops.PRODUCT_COLUMNS), 2).write.parquet(f"{out_dir}/second_longest")
    return cleaned
