"""Reading the log tables and registering catalog tables.

A table folder holds one Parquet dataset per table (``<dir>/<name>.parquet``).
Log tables are read with their declared schema; catalog tables keep the
schema stored in their files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sqlharbor.sources.schemas import CATALOG_TABLES, LOG_TABLES


def table_path(table_dir: str, name: str) -> str:
    return os.path.join(table_dir, f"{name}.parquet")


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one table; log tables use their declared schema."""
    reader = spark.read
    schema = LOG_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(table_dir, name))


def register_views(spark: SparkSession, table_dir: str,
                   names: tuple[str, ...] = CATALOG_TABLES) -> list[str]:
    """Register each table as a temporary view under its own name."""
    for name in names:
        read_table(spark, table_dir, name).createOrReplaceTempView(name)
    return list(names)


def register_catalog_table(spark: SparkSession, table_dir: str, name: str,
                           schema_name: str, catalog: str = "spark_catalog",
                           table_name: str | None = None) -> str:
    """Register a Parquet folder as an external catalog table.

    Returns the three-part name ``catalog.schema.table`` it can be read by.
    The table only points at the files (``CREATE TABLE ... USING parquet
    LOCATION``), so nothing is copied; re-registering points it at the
    current folder.
    """
    table_name = table_name or name
    location = os.path.abspath(table_path(table_dir, name))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{catalog}`.`{schema_name}`")
    full = f"`{catalog}`.`{schema_name}`.`{table_name}`"
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{location}'")
    return f"{catalog}.{schema_name}.{table_name}"
