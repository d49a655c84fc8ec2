"""Sensor jobs over the ``sensor_lines`` table of a folder.

Jobs that parse logs write the quarantine of bad lines, and a one-row count
of them, under the checkpoint folder before returning their result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import sensors as ops
from shopfloor.session import new_work_dir
from shopfloor.sources.tables import read_table, write_table
from shopfloor.sources.text_logs import read_log_lines


def _readings(lines: DataFrame, out: str) -> DataFrame:
    """The good readings; the bad lines and their count are written under ``out``."""
    bad = write_table(ops.bad_lines(lines), f"{out}/quarantine")
    bad.agg(F.count(F.lit(1)).alias("bad_lines")).write.parquet(f"{out}/bad_line_count")
    return ops.read_sensor_log(lines)


def _report(lines: DataFrame, out: str) -> DataFrame:
    """Set bad lines aside, then write the report per sensor and the overall maximum."""
    report = write_table(ops.sensor_report(_readings(lines, out)), f"{out}/report")
    report.agg(F.max("max_temp").alias("max_temp")).write.parquet(f"{out}/overall_max")
    return report


def read_sensor_log(spark: SparkSession, folder: str) -> DataFrame:
    return _readings(read_table(spark, folder, "sensor_lines"), new_work_dir(spark, "read_sensor_log"))


def max_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return ops.max_temperature(ops.read_sensor_log(read_table(spark, folder, "sensor_lines")))


def max_temperature_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    return ops.max_temperature_by_sensor(ops.read_sensor_log(read_table(spark, folder, "sensor_lines")))


def hot_reading_counts(spark: SparkSession, folder: str, threshold: float = ops.HOT_THRESHOLD) -> DataFrame:
    return ops.hot_reading_counts(ops.read_sensor_log(read_table(spark, folder, "sensor_lines")), threshold)


def approx_sensor_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_sensor_quantiles(ops.read_sensor_log(read_table(spark, folder, "sensor_lines")))


def sensor_log_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole sensor job: parse, quarantine, and report per sensor and overall."""
    return _report(read_table(spark, folder, "sensor_lines"), new_work_dir(spark, "sensor_log_report"))


def hot_spells(spark: SparkSession, folder: str) -> DataFrame:
    return ops.hot_spells(ops.read_sensor_log(read_table(spark, folder, "sensor_lines")))


def read_sensor_files(spark: SparkSession, path: str, skip_lines: int = ops.PREAMBLE_LINES) -> DataFrame:
    """Typed readings from raw log files: each file's first ``skip_lines`` lines are skipped."""
    return ops.read_sensor_log(read_log_lines(spark, path), skip_lines)


def sensor_files_report(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """The whole sensor job over a folder of raw log files: set bad lines aside and report per sensor."""
    return _report(read_log_lines(spark, path), out_dir or new_work_dir(spark, "sensor_files_report"))
