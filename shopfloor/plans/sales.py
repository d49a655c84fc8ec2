"""Sales and loyalty jobs over the ``purchases``, ``menu`` and ``members`` tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import sales as ops
from shopfloor.session import checkpoint_root, new_work_dir
from shopfloor.sources.catalog import load_tables, read_database_tables
from shopfloor.sources.tables import read_table, read_tables, write_table


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    return ops.customer_spend(*read_tables(spark, folder, "purchases", "menu"))


def visit_days(spark: SparkSession, folder: str) -> DataFrame:
    return ops.visit_days(read_table(spark, folder, "purchases"))


def first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return ops.first_purchase(*read_tables(spark, folder, "purchases", "menu"))


def top_products(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    return ops.top_products(*read_tables(spark, folder, "purchases", "menu"), k=k)


def favourite_products(spark: SparkSession, folder: str) -> DataFrame:
    return ops.favourite_products(*read_tables(spark, folder, "purchases", "menu"))


def first_purchase_as_member(spark: SparkSession, folder: str) -> DataFrame:
    return ops.first_purchase_as_member(*read_tables(spark, folder, "purchases", "menu", "members"))


def last_purchase_before_joining(spark: SparkSession, folder: str) -> DataFrame:
    return ops.last_purchase_before_joining(*read_tables(spark, folder, "purchases", "menu", "members"))


def spend_before_joining(spark: SparkSession, folder: str) -> DataFrame:
    return ops.spend_before_joining(*read_tables(spark, folder, "purchases", "menu", "members"))


def loyalty_points(spark: SparkSession, folder: str) -> DataFrame:
    return ops.loyalty_points(*read_tables(spark, folder, "purchases", "menu", "members"))


def loyalty_points_all(spark: SparkSession, folder: str) -> DataFrame:
    return ops.loyalty_points_all(*read_tables(spark, folder, "purchases", "menu"))


def promo_points(spark: SparkSession, folder: str) -> DataFrame:
    return ops.promo_points(*read_tables(spark, folder, "purchases", "menu", "members"))


def member_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return ops.member_conversion(*read_tables(spark, folder, "purchases", "menu", "members"))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return ops.monthly_sales(*read_tables(spark, folder, "purchases", "menu"))


def approx_visit_days(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_visit_days(read_table(spark, folder, "purchases"))


def approx_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_customers_per_month(read_table(spark, folder, "purchases"))


def approx_top_products(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    return ops.approx_top_products(*read_tables(spark, folder, "purchases", "menu"), share=share)


SALES_TABLES = ("purchases", "menu", "members")


def load_sales_tables(spark: SparkSession, folder: str, database: str | None = None,
                      location: str | None = None) -> DataFrame:
    """Create the sales database if absent and append the three tables to it.

    Without a ``database`` name a new one is created under the checkpoint
    folder, so each call starts from an empty database.
    """
    if database is None:
        location = new_work_dir(spark, "sales_db")
        database = "sales_" + location.rsplit("/", 1)[-1][:12]
    sources = dict(zip(SALES_TABLES, read_tables(spark, folder, *SALES_TABLES)))
    return load_tables(spark, database, sources, location=location)


def loyalty_report(spark: SparkSession, database: str) -> DataFrame:
    """Answer every loyalty question per customer from the sales database and write the report.

    ``database`` holds the three sales tables, as ``load_sales_tables`` makes them.
    """
    purchases, menu, members = read_database_tables(spark, database, SALES_TABLES)
    return write_table(ops.loyalty_report(purchases, menu, members), f"{new_work_dir(spark, 'loyalty_report')}/report")


def sales_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales fact table, and beside it the purchases without a menu item."""
    purchases, menu, members = read_tables(spark, folder, "purchases", "menu", "members")
    out = new_work_dir(spark, "sales_fact_table")
    ops.off_menu_purchases(purchases, menu).write.parquet(f"{out}/set_aside")
    return write_table(ops.sales_facts(purchases, menu, members), f"{out}/facts")


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cohort_retention(read_table(spark, folder, "purchases"))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return ops.customer_rfm(*read_tables(spark, folder, "purchases", "menu"))


def active_customers(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    """Store a summary of each month's customers, then estimate who was active over the last ``months``."""
    sketches = ops.monthly_customer_sketches(read_table(spark, folder, "purchases"))
    return ops.active_customers(write_table(sketches, f"{new_work_dir(spark, 'active_customers')}/months"), months)
