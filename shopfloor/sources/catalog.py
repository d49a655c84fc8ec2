"""Create a database of typed tables in the session catalog and append rows to it.

Tables are created once with their declared column types; every later run
appends. Values are cast explicitly, because Spark refuses an implicit
string-to-number insert, and the declared schema is what the table promises.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor import schemas


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` unless it exists, at ``location`` when one is given."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def ensure_table(spark: SparkSession, database: str, table: str, schema) -> None:
    """Create ``database.table`` with ``schema``'s column types unless it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({_ddl(schema)}) USING parquet")


def append_rows(df: DataFrame, database: str, table: str, schema) -> None:
    """Append ``df``, cast to ``schema``, to an existing table (columns matched by position)."""
    schemas.conform(df, schema).write.insertInto(f"`{database}`.`{table}`")


def table_counts(spark: SparkSession, database: str, tables: Sequence[str]) -> DataFrame:
    """One row per listed table of ``database`` that exists: table_name and row_count."""
    present = {r.tableName for r in spark.sql(f"SHOW TABLES IN `{database}`").collect()}
    parts = [
        spark.table(f"`{database}`.`{t}`").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count")
        for t in tables if t in present
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_tables(spark: SparkSession, database: str, sources: Mapping[str, DataFrame],
                location: str | None = None) -> DataFrame:
    """Create ``database`` and its typed tables if absent, append every source's
    rows, and return each table's row count after the load."""
    ensure_database(spark, database, location)
    for name, df in sources.items():
        schema = schemas.TABLES[name]
        ensure_table(spark, database, name, schema)
        append_rows(df, database, name, schema)
    return table_counts(spark, database, list(sources))


def read_database_tables(spark: SparkSession, database: str, tables: Sequence[str]) -> list[DataFrame]:
    """Read tables from ``database``, cast to their declared schemas."""
    return [schemas.conform(spark.table(f"`{database}`.`{t}`"), schemas.TABLES[t]) for t in tables]


def load_table(df: DataFrame, schema, table: str, database: str | None = None, url: str | None = None,
               properties: Mapping[str, str] | None = None) -> None:
    """Cast raw columns to the declared ``schema`` and append them to a table,
    creating it when absent: a catalog table ``database.table``, or a database
    table over JDBC when ``url`` is given."""
    typed = schemas.conform(df, schema)
    if url is not None:
        from shopfloor.sources.jdbc import write_jdbc_table

        write_jdbc_table(typed, url, table, properties)
        return
    spark = df.sparkSession
    if database is None:
        raise ValueError("give a catalog database or a JDBC url")
    ensure_database(spark, database)
    ensure_table(spark, database, table, schema)
    append_rows(typed, database, table, schema)
