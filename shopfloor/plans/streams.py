"""Streaming jobs over a folder's tables read as streams, run until the
available input is consumed, returning their current results.

Each run gets fresh sink and checkpoint folders under the checkpoint root;
``shopfloor.streaming`` takes explicit folders for long-running use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopfloor.session import new_work_dir
from shopfloor.sources.tables import read_table
from shopfloor.streaming import checkout as checkout_stream_ops
from shopfloor.streaming import sales as sales_streams
from shopfloor.streaming import sensors as sensor_streams
from shopfloor.streaming import stock as stock_streams
from shopfloor.streaming.sinks import latest_rows, stream_table

# Bytes of request files served at a time.
REQUEST_BATCH = 8 << 30

SPEND = T.StructType([T.StructField("customer_id", T.StringType()), T.StructField("total_amount", T.LongType())])
SENSOR_MAX = T.StructType([T.StructField("sensor_id", T.StringType()), T.StructField("max_temp", T.DoubleType())])
HOT_COUNTS = T.StructType([T.StructField("sensor_id", T.StringType()),
                           T.StructField("reading_count", T.LongType())])


def spend_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "spend_stream")
    sales_streams.start_spend_stream(
        stream_table(spark, folder, "purchases"), read_table(spark, folder, "menu"),
        f"{work}/totals", f"{work}/checkpoint").awaitTermination()
    return latest_rows(spark, f"{work}/totals", SPEND, ["customer_id"])


def sensor_max_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "sensor_max_stream")
    lines = stream_table(spark, folder, "sensor_lines")
    sensor_streams.start_quarantine(lines, f"{work}/quarantine", f"{work}/checkpoint_quarantine").awaitTermination()
    sensor_streams.start_sensor_max(lines, f"{work}/maxima", f"{work}/checkpoint").awaitTermination()
    return latest_rows(spark, f"{work}/maxima", SENSOR_MAX, ["sensor_id"])


def hot_readings_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "hot_readings_stream")
    lines = stream_table(spark, folder, "sensor_lines")
    sensor_streams.start_quarantine(lines, f"{work}/quarantine", f"{work}/checkpoint_quarantine").awaitTermination()
    sensor_streams.start_hot_readings(lines, f"{work}/counts", f"{work}/checkpoint").awaitTermination()
    return latest_rows(spark, f"{work}/counts", HOT_COUNTS, ["sensor_id"])


def hot_spells_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of consecutive hot days per sensor, over log lines arriving as a stream."""
    work = new_work_dir(spark, "hot_spells_stream")
    sensor_streams.start_hot_days(
        stream_table(spark, folder, "sensor_lines"), f"{work}/days", f"{work}/checkpoint").awaitTermination()
    return sensor_streams.hot_spells_so_far(spark, f"{work}/days")


def checkout_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "checkout_stream")
    checkout_stream_ops.start_checkout_stream(
        stream_table(spark, folder, "cart_requests", max_bytes_per_trigger=REQUEST_BATCH), read_table(spark, folder, "stock_items"),
        f"{work}/served", f"{work}/checkpoint").awaitTermination()
    return checkout_stream_ops.served_requests(spark, f"{work}/served")


def stock_changes_stream(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "stock_changes_stream")
    stock_streams.start_stock_changes_stream(
        stream_table(spark, folder, "stock_changes"), read_table(spark, folder, "stock_items"),
        f"{work}/stock", f"{work}/checkpoint").awaitTermination()
    return stock_streams.current_stock(spark, f"{work}/stock")
