"""Per-sensor maximum, hot-reading counts and hot spells over a stream of log lines.

Line numbers travel with the lines, so each line is parsed on its own
wherever it arrives: no ordering or buffering is needed. Bad lines go to an
append-only quarantine written by a second query on the same source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopfloor.operators import sensors as ops
from shopfloor.streaming.sinks import keyed_batch_writer, latest_rows


HOT_DAYS = (StructType().add("sensor_id", "string").add("day", "date")
            .add("hot_readings", "long").add("max_temp", "double"))


def _start(frame: DataFrame, sink: str, checkpoint: str, available_now: bool, keys: Sequence[str] = ("sensor_id",)) -> StreamingQuery:
    writer = (frame.writeStream.outputMode("update").foreachBatch(keyed_batch_writer(sink, keys))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_quarantine(lines: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append bad lines, with file, number and text, to a Parquet folder as they arrive."""
    writer = (ops.bad_lines(lines).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", folder))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_sensor_max(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running maximum temperature per sensor."""
    return _start(ops.max_temperature_by_sensor(ops.read_sensor_log(lines)), sink, checkpoint, available_now)


def start_hot_readings(lines: DataFrame, sink: str, checkpoint: str, threshold: float = ops.HOT_THRESHOLD,
                       available_now: bool = True) -> StreamingQuery:
    """Running count of readings above ``threshold`` per sensor."""
    readings = ops.read_sensor_log(lines).where(F.col("temp") > threshold)
    counts = readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("reading_count"))
    return _start(counts, sink, checkpoint, available_now)


def start_hot_days(lines: DataFrame, sink: str, checkpoint: str, threshold: float = ops.HOT_THRESHOLD,
                   lateness: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Readings above ``threshold`` per sensor and day, brought up to date as lines arrive.

    Without ``lateness`` every reading counts however late it comes, and the state
    keeps a row per sensor and hot day for good. With it (say ``"60 days"``), days
    that far behind the newest reading leave the state, and readings of them that
    come later still are not counted.
    """
    hot = ops.read_sensor_log(lines).where(F.col("temp") > threshold).select(
        "sensor_id", "temp", ops.reading_day().cast("timestamp").alias("day")).where("day is not null")
    if lateness is not None:
        hot = hot.withWatermark("day", lateness)
    days = hot.groupBy("sensor_id", "day").agg(F.count(F.lit(1)).alias("hot_readings"), F.max("temp").alias("max_temp"))
    return _start(days.withColumn("day", F.col("day").cast("date")), sink, checkpoint, available_now, ("sensor_id", "day"))


def hot_spells_so_far(spark: SparkSession, sink: str) -> DataFrame:
    """The hot spells in all readings that ``start_hot_days`` has taken in, as ``hot_spells`` has them."""
    return ops.join_hot_days(latest_rows(spark, sink, HOT_DAYS, ["sensor_id", "day"]))
