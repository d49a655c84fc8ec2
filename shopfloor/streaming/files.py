"""Ingest CSV part files into a table as they land in a folder.

The file source remembers in its checkpoint which files it has read, so each
file is read exactly once across restarts, and the Parquet sink's log makes
each batch's rows appear once. Files are read with their header and the
declared schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopfloor.sources.csv_files import READ_OPTIONS


def start_csv_ingest(spark: SparkSession, folder: str, schema: StructType, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start appending rows of new CSV files in ``folder`` to the Parquet table at ``table``."""
    reader = spark.readStream.schema(schema).options(**READ_OPTIONS, recursiveFileLookup="true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.csv(folder).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
