"""Form jobs over the ``form_entries`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import validation as ops
from shopfloor.session import new_work_dir
from shopfloor.sources.tables import read_table


def validate_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Type every form entry and flag its invalid fields; rows with errors are
    written, with their original text and error list, to a quarantine folder."""
    entries = read_table(spark, folder, "form_entries")
    ops.split_valid(entries)[1].write.parquet(f"{new_work_dir(spark, 'validate_fields')}/quarantine")
    return ops.validate_fields(entries)


def load_validated(entries: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Append valid entries, typed, to the table at ``table_path`` (created if
    absent) and invalid ones, with their text and errors, to the quarantine.

    Returns the loaded table as stored.
    """
    good, bad = ops.split_valid(entries)
    good.write.mode("append").parquet(table_path)
    bad.write.mode("append").parquet(quarantine_path)
    return entries.sparkSession.read.parquet(table_path)


def validated_load(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "validated_load")
    return load_validated(read_table(spark, folder, "form_entries"), f"{work}/entries", f"{work}/quarantine")
