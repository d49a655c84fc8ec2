"""Sources and sinks shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopfloor import schemas


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream of new Parquet files.

    The table is either a folder of part files or a single ``<name>.parquet``
    file inside ``folder``. A micro-batch takes at most the given number of
    files or bytes of files, but always one file.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def attempt_path(root: str, batch_id: int) -> str:
    """A new folder for one attempt at writing micro-batch ``batch_id`` under ``root``.

    A batch replayed after a restart writes a second, identical attempt beside
    the first; readers take one completed attempt per batch, so nothing is
    ever overwritten or deleted.
    """
    return f"{root}/batch={batch_id}/attempt={uuid.uuid4().hex}"


def keyed_batch_writer(sink: str, keys: Sequence[str], merge_every: int = 50) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's updated rows to a new attempt folder.

    After every ``merge_every`` batches the latest row of each key goes to a
    snapshot, so readers open one snapshot and the few batches after it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(attempt_path(sink, batch_id))
        if (batch_id + 1) % merge_every == 0:
            merge_batches(batch.sparkSession, sink, batch.schema, keys, batch_id)
    return write


def merge_batches(spark: SparkSession, sink: str, schema: StructType, keys: Sequence[str], batch_id: int) -> None:
    """Write the latest row per key up to ``batch_id`` to ``<sink>/snapshot=<batch_id>/attempt=<uuid>``.

    The batches stay: one that is replayed after a restart still starts from what was before it.
    """
    rows = latest_rows(spark, sink, schema, keys, before=batch_id + 1)
    rows.write.parquet(f"{sink}/snapshot={batch_id}/attempt={uuid.uuid4().hex}")


def finished_attempts(spark: SparkSession, root: str, marker: str = "_SUCCESS", kind: str = "batch",
                      after: int | None = None, before: int | None = None) -> dict[int, str]:
    """One finished attempt per batch: batch id -> folder. An attempt counts once it holds ``marker``.

    Only batches between ``after`` and ``before``, both exclusive, are looked at.
    """
    top, fs = _fs(spark, root)
    done: dict[int, str] = {}
    for batch in fs.listStatus(top) if fs.exists(top) else []:
        name = batch.getPath().getName()
        if not name.startswith(f"{kind}="):
            continue
        key = int(name.split("=", 1)[1])
        if (after is not None and key <= after) or (before is not None and key >= before):
            continue
        for attempt in fs.listStatus(batch.getPath()):
            path = attempt.getPath().toString()
            if "/attempt=" in path and fs.exists(_fs(spark, f"{path}/{marker}")[0]):
                done[key] = max(done.get(key, path), path)
    return done


def latest_rows(spark: SparkSession, sink: str, schema: StructType, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The latest written row per key of a keyed sink, across all batches or those before ``before``."""
    values = [f.name for f in schema.fields if f.name not in keys]
    snapshots = finished_attempts(spark, sink, kind="snapshot", before=before)
    merged = max(snapshots, default=None)
    finished = finished_attempts(spark, sink, after=merged, before=before)
    parts = []
    if merged is not None:
        parts.append(spark.read.schema(schema).parquet(snapshots[merged]).withColumn("batch", F.lit(merged).cast("long")))
    if finished:
        full = StructType([*schema.fields, StructField("batch", LongType()), StructField("attempt", StringType())])
        parts.append(spark.read.schema(full).option("basePath", sink).parquet(*finished.values()).drop("attempt"))
    if not parts:
        return spark.createDataFrame([], schema)
    return (
        reduce(DataFrame.unionByName, parts).groupBy(*keys)
        .agg(F.max_by(F.struct(*values), "batch").alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])
    )
