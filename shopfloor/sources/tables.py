"""Read the jobs' input tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table. Each table is read with its
declared schema, so a file with an unexpected type fails at once instead of
flowing through, and Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``folder``, in the order given."""
    return [read_table(spark, folder, n) for n in names]


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table read back.

    Reading back cuts the lineage: later steps start from the stored files, so a
    lost executor costs a re-read, not a recomputation of everything before.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
