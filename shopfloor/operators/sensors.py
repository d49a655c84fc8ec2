"""Sensor log parsing and per-sensor temperature summaries.

Logs arrive as lines (source_file, line_no, line). Lines 1 and 2 of each file
are a title and a header and are skipped whatever they hold. Every other line
is ``sensor,date,temp``, split on commas with no quoting. A line whose third
field is missing or not a finite number is bad: it goes to a quarantine with
its file, number and text, and never fails the job.

Scale notes. Parsing is a projection on each line, so it needs no ordering and
no shuffle: line numbers come with the data. Summaries are aggregates with
partial aggregation, so a sensor writing a large share of the lines collapses
to one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopfloor.functions.parsing import parse_double

# Lines opening each log file (a title and a header), and the temperature a
# reading must exceed to count as hot.
PREAMBLE_LINES = 2
HOT_THRESHOLD = 50.0


def _fields() -> Column:
    return F.split(F.col("line"), ",", -1)


def parse_lines(lines: DataFrame, preamble: int = PREAMBLE_LINES) -> DataFrame:
    """Every line after each file's preamble with its parsed fields; ``temp`` is null on a bad line."""
    fields = _fields()
    return lines.where(F.col("line_no") > preamble).select(
        "source_file",
        "line_no",
        "line",
        F.get(fields, 0).alias("sensor_id"),
        F.get(fields, 1).alias("reading_date"),
        F.when(F.size(fields) >= 3, parse_double(F.get(fields, 2))).alias("temp"),
    )


def read_sensor_log(lines: DataFrame, preamble: int = PREAMBLE_LINES) -> DataFrame:
    """Typed readings from the good lines."""
    return (
        parse_lines(lines, preamble)
        .where(F.col("temp").isNotNull())
        .select("source_file", "line_no", "sensor_id", "reading_date", "temp")
    )


def bad_lines(lines: DataFrame, preamble: int = PREAMBLE_LINES) -> DataFrame:
    """The quarantine: lines after the preamble that do not parse, with file, number and text."""
    return (
        parse_lines(lines, preamble)
        .where(F.col("temp").isNull())
        .select("source_file", "line_no", "line")
    )


def max_temperature(readings: DataFrame) -> DataFrame:
    """One row: the highest temperature of all readings, null when there are none."""
    return readings.agg(F.max("temp").alias("max_temp"))


def max_temperature_by_sensor(readings: DataFrame) -> DataFrame:
    """Highest temperature per sensor."""
    return readings.groupBy("sensor_id").agg(F.max("temp").alias("max_temp"))


def hot_reading_counts(readings: DataFrame, threshold: float = HOT_THRESHOLD) -> DataFrame:
    """Readings strictly above ``threshold`` per sensor; sensors with none have no row."""
    return (
        readings.where(F.col("temp") > threshold)
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("reading_count"))
    )


def sensor_report(readings: DataFrame, threshold: float = HOT_THRESHOLD) -> DataFrame:
    """Per sensor: highest temperature and the count of readings above ``threshold`` (0 if none)."""
    return readings.groupBy("sensor_id").agg(
        F.max("temp").alias("max_temp"),
        F.count(F.when(F.col("temp") > threshold, F.lit(1))).alias("hot_readings"),
    )


def approx_sensor_quantiles(readings: DataFrame, accuracy: int = 500) -> DataFrame:
    """Approximate median and 95th percentile of temperature per sensor.

    Each value is a recorded temperature whose rank is within about
    ``n / accuracy`` of the asked rank (0.2% of a sensor's readings at the
    default). The per-sensor summaries stay a few kilobytes however many
    readings a sensor has, and merge across tasks like any partial aggregate.
    """
    q = F.percentile_approx("temp", [0.5, 0.95], accuracy)
    return (
        readings.groupBy("sensor_id")
        .agg(q.alias("_q"))
        .select("sensor_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def reading_day() -> Column:
    """The date of a reading written YYYY-MM-DD or YYYY/MM/DD; null for other texts."""
    text = F.col("reading_date")
    written = text.rlike(r"\A[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}\z")
    return F.when(written, F.translate(text, "/", "-")).try_cast("date")


def hot_spells(readings: DataFrame, threshold: float = HOT_THRESHOLD) -> DataFrame:
    """Longest runs of consecutive days on which a sensor read above ``threshold``.

    Readings without a known day (``reading_day``) are left out. They collapse to
    one row per sensor and day before the days are ordered.
    """
    return join_hot_days(
        readings.where(F.col("temp") > threshold)
        .groupBy("sensor_id", reading_day().alias("day"))
        .agg(F.count(F.lit(1)).alias("hot_readings"), F.max("temp").alias("max_temp"))
        .where(F.col("day").isNotNull())
    )


def join_hot_days(days: DataFrame) -> DataFrame:
    """Spells from one row per sensor and hot day: sensor_id, day, hot_readings, max_temp."""
    # Within a run, the day's number less its rank stays the same.
    rank = F.row_number().over(W.partitionBy("sensor_id").orderBy("day"))
    return (
        days.withColumn("_run", F.unix_date("day") - rank)
        .groupBy("sensor_id", "_run")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
             F.count(F.lit(1)).cast("int").alias("days"), F.sum("hot_readings").alias("hot_readings"),
             F.max("max_temp").alias("max_temp"))
        .drop("_run")
    )
