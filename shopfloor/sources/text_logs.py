"""Read text log files into numbered lines: (source_file, line_no, line).

Line numbers start at 1 in each file. Spark reads a large file as several
blocks (splits), and each line belongs to the block it starts in. A first pass
finds where each block's lines begin in their task and how many there are; a
window over a file's few blocks turns that into an offset, and a line's number
is its position in the task plus that offset. So only one small row per block is
shuffled, never the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path`` with its file and 1-based line number."""
    raw = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("source_file", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = W.partitionBy("source_file").orderBy("_block").rowsBetween(W.unboundedPreceding, -1)
    offsets = blocks.select("source_file", "_block", (
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return raw.join(offsets, ["source_file", "_block"]).select(
        "source_file", (F.col("_pos") + F.col("_offset")).alias("line_no"), "line")
