"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from sqlharbor.session import scratch_root

DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the stored table.

    Cuts the lineage: a lost executor costs the running stage only, and a
    table read several times is computed once. The shuffle files behind it go
    as soon as it is written.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_root(spark, purpose)
    before = spark.conf.get(DROP_SHUFFLE_FILES, "false")
    spark.conf.set(DROP_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLE_FILES, before)
    stored = spark.read.schema(df.schema).parquet(path)
    _folders[stored] = path
    return stored


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``staged`` wrote, once nothing reads them any more."""
    for df in tables:
        session = df.sparkSession
        path = session._jvm.org.apache.hadoop.fs.Path(_folders.pop(df))
        path.getFileSystem(session._jsc.hadoopConfiguration()).delete(path, True)
