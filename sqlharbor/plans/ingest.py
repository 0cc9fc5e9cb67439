"""Resumable ingest of paged text results into the typed cell table.

Statements are split into a few groups by a hash of ``statement_id``. Each
group is decoded and written as one atomic job (Spark's commit protocol
publishes a job's files only when it completes), into its own folder. A
rerun skips the groups whose folder holds a completed write, so a stop
costs at most the group in flight and no statement is written twice.

Inside a group the cell table is partitioned by a hash bucket of
``statement_id`` and sorted by statement and row, so the rows of one
statement sit together in few files without making one folder per
statement (which would be millions of folders at scale). Chunks are sorted
before they are decoded, as sorting their many cells would take far more room.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlharbor.operators import decode
from sqlharbor.session import scratch_root

CELL_COLUMNS = ["statement_id", "row_number", "position", "name", "type_name", "long_value",
                "double_value", "boolean_value", "text_value"]
DEFAULT_GROUPS = 4
DEFAULT_BUCKETS = 64


def statement_bucket(buckets: int) -> F.Column:
    """A stable hash bucket of ``statement_id``."""
    return F.pmod(F.xxhash64("statement_id"), F.lit(buckets)).cast("int")


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a completed Spark write sits at ``path`` (its ``_SUCCESS`` marker)."""
    jvm = spark._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = marker.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


@contextmanager
def written_as_ordered(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let partitioned writes keep up to ``folders`` files open instead of sorting the rows by folder."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(folders))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def ingest_results(spark: SparkSession, chunks: DataFrame, manifests: DataFrame, out_path: str,
                   groups: int = DEFAULT_GROUPS, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Decode every result into ``out_path/cells``; quarantine into ``out_path/quarantine``.

    Returns the cell table as read back from the files.
    """
    bucket = statement_bucket(buckets)
    for g in range(groups):
        cells_dir = os.path.join(out_path, "cells", f"group={g}")
        held_dir = os.path.join(out_path, "quarantine", f"group={g}")
        if committed(spark, cells_dir) and committed(spark, held_dir):
            continue
        mine = (bucket % F.lit(groups)) == F.lit(g)
        good, quarantine = decode.decoded_chunks(chunks.where(mine), manifests.where(mine),
                                                 scratch_root(spark, "decoded-chunks"))
        rows = decode.chunk_table_rows(good.sortWithinPartitions(bucket, "statement_id", "chunk_index"))
        cells = decode.result_cells(rows).withColumn("bucket", bucket)
        with written_as_ordered(spark, buckets):
            cells.write.mode("overwrite").partitionBy("bucket").parquet(cells_dir)
        quarantine.write.mode("overwrite").parquet(held_dir)
    return spark.read.parquet(os.path.join(out_path, "cells")).select(*CELL_COLUMNS)


def quarantined(spark: SparkSession, out_path: str) -> DataFrame:
    """The statements held back by ``ingest_results`` with their reasons."""
    return spark.read.parquet(os.path.join(out_path, "quarantine")).select("statement_id",
                                                                          "reason")
