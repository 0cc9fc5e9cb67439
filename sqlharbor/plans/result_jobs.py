"""Jobs over stored statement results: chunk chains, manifests and cells.

Each job takes a session and the table folder. Jobs whose output is a table
of record (deduplicated chunks, the cell table, quarantine, exports) write it
under the session's shared checkpoint folder and return the table read back,
so later work reads the written files instead of recomputing the lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlharbor.functions.jsontext import json_cell_info
from sqlharbor.operators import chunks as chunk_ops
from sqlharbor.operators import decode, render, reruns
from sqlharbor.session import scratch_root
from sqlharbor.sources.folders import write_folders
from sqlharbor.sources.tables import read_table

JSON_TYPES = ("ARRAY", "MAP", "STRUCT", "JSON")


def _chunks(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "result_chunks")


def _manifests(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "result_manifests")


def chunk_refetch_dedup(spark, table_dir, out_path: str | None = None):
    """The chunk table with one copy per chunk, the latest fetched; written out."""
    out_path = out_path or os.path.join(scratch_root(spark, "chunks-dedup"), "chunks")
    latest = chunk_ops.latest_chunks(_chunks(spark, table_dir))
    latest.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def chunk_chain_validation(spark, table_dir):
    """Gaps, refetches, bad pointers and wrong counts of each chunk chain."""
    return chunk_ops.chunk_chain_validation(_chunks(spark, table_dir))


def chunk_chain_walk(spark, table_dir):
    """How far each result's next-chunk links reach from chunk 0."""
    return chunk_ops.chunk_chain_walk(spark, _chunks(spark, table_dir))


def truncated_paging_audit(spark, table_dir):
    """Rows an old paging rule returned per result, against all stored rows."""
    return chunk_ops.truncated_paging_audit(spark, _chunks(spark, table_dir))


def preview_overflow_by_statement(spark, table_dir):
    """Rows per result and how many a preview of 100 hides."""
    return chunk_ops.preview_overflow_by_statement(_chunks(spark, table_dir))


def result_size_summary(spark, table_dir):
    """Chunks, rows, columns, cells and text bytes per stored result."""
    return chunk_ops.result_size_summary(_chunks(spark, table_dir), _manifests(spark, table_dir),
                                         read_table(spark, table_dir, "statements"))


def result_chunk_upsert(spark, table_dir, store_path: str | None = None):
    """The stored chunk table built from early fetches, merged with later ones."""
    store_path = store_path or os.path.join(scratch_root(spark, "chunk-store"), "store")
    return chunk_ops.chunk_upsert_job(spark, _chunks(spark, table_dir), store_path)


def manifest_validation(spark, table_dir):
    """Duplicate names, position problems and unknown types per manifest."""
    return decode.manifest_validation(_manifests(spark, table_dir))


def row_shape_report(spark, table_dir):
    """Result rows with more or fewer cells than the manifest has positions."""
    return decode.row_shape_report(_chunks(spark, table_dir), _manifests(spark, table_dir))


def decode_quarantine(spark, table_dir, out_path: str | None = None):
    """Every cell its column type cannot decode; written as the quarantine table."""
    out_path = out_path or os.path.join(scratch_root(spark, "quarantine"), "cells")
    bad = decode.decode_quarantine(_chunks(spark, table_dir), _manifests(spark, table_dir))
    bad.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def result_column_profile(spark, table_dir):
    """NULL, empty and filled cells and length range per result column."""
    return decode.result_column_profile(_chunks(spark, table_dir), _manifests(spark, table_dir))


def approx_column_cardinality(spark, table_dir):
    """Estimated distinct filled values per result column."""
    return decode.approx_column_cardinality(_chunks(spark, table_dir),
                                            _manifests(spark, table_dir))


def decimal_exact_decode(spark, table_dir):
    """DECIMAL cells decoded exactly at their declared precision and scale."""
    declared = _manifests(spark, table_dir).where(
        (F.col("type_name") == F.lit("DECIMAL")) & F.col("type_precision").isNotNull()
        & F.col("type_scale").isNotNull())
    cells = decode.positioned_cells(_chunks(spark, table_dir), decode.one_per_position(declared))
    return render.decimal_exact_decode(cells)


def _json_cells(spark: SparkSession, table_dir: str) -> DataFrame:
    columns = _manifests(spark, table_dir).where(F.col("type_name").isin(*JSON_TYPES))
    cells = decode.positioned_cells(_chunks(spark, table_dir), decode.one_per_position(columns))
    nested = cells.where(F.col("cell").isNotNull() & (F.col("cell") != F.lit("")))
    return nested.withColumn("info", json_cell_info(F.col("cell")))


def json_cell_decode(spark, table_dir):
    """Validity, kind and size of every nested or JSON cell; bad text kept as is."""
    cells = _json_cells(spark, table_dir)
    return cells.select("statement_id", "chunk_index", F.col("row_index").cast("int"),
                        F.col("position").cast("int"), F.col("info.parsed").alias("parsed"),
                        F.col("info.kind").alias("kind"),
                        F.col("info.n_members").alias("n_members"),
                        F.when(~F.col("info.parsed"), F.col("cell")).alias("raw"))


def json_key_profile(spark, table_dir):
    """Top-level keys of JSON object cells per result column, with NULL counts."""
    cells = _json_cells(spark, table_dir).where(F.col("info.kind") == F.lit("object"))
    keys = cells.select("statement_id", F.col("position").cast("int").alias("position"),
                        F.inline("info.keys"))
    return keys.groupBy("statement_id", "position", "key").agg(
        F.count(F.lit(1)).cast("long").alias("cells"),
        F.count(F.when(F.col("is_null"), 1)).cast("long").alias("with_null"))


def _decoded_chunks(spark: SparkSession, table_dir: str):
    chunks = _chunks(spark, table_dir)
    manifests = _manifests(spark, table_dir)
    good, quarantine = decode.decoded_chunks(chunks, manifests,
                                             scratch_root(spark, "decoded-chunks"))
    ordered = decode.ordered_manifests(manifests)
    decoded_manifests = ordered.join(quarantine.select("statement_id"), "statement_id",
                                     "left_anti")
    return good, decoded_manifests, quarantine


def _decoded(spark: SparkSession, table_dir: str):
    good, decoded_manifests, quarantine = _decoded_chunks(spark, table_dir)
    return decode.chunk_table_rows(good), decoded_manifests, quarantine


def _duplicate_free(decoded_manifests: DataFrame) -> DataFrame:
    names = F.transform("cols", lambda c: c["name"])
    return decoded_manifests.where(F.size(F.array_distinct(names)) == F.size(names)) \
        .select("statement_id")


def statement_result_ingest(spark, table_dir, out_path: str | None = None):
    """All results as one typed long table of cells, written partitioned by statement.

    The write is resumable: statements already present in ``out_path`` are
    skipped, so a rerun after a stop adds only what is missing. Quarantined
    statements are written beside the cell table with their reason.
    """
    from sqlharbor.plans.ingest import ingest_results
    return ingest_results(spark, _chunks(spark, table_dir), _manifests(spark, table_dir),
                          out_path or os.path.join(scratch_root(spark, "cells"), "table"))


def statement_column_widths(spark, table_dir):
    """Display width of every output column of every decoded result."""
    rows, decoded_manifests, _ = _decoded(spark, table_dir)
    widths = render.statement_column_widths(rows, decoded_manifests)
    return widths.select("statement_id", "position", "name", "width")


def statement_preview_render(spark, table_dir, out_path: str | None = None):
    """The aligned 100-row preview of each decoded result, one row per line.

    The lines are written once as one table (``out_path/lines``), which is
    returned; from it each statement's preview is written as one text file
    of lines under ``out_path/text/statement_id=<id>/``. Writing the table
    first keeps the decoding out of the many-file write.
    """
    rows, decoded_manifests, _ = _decoded(spark, table_dir)
    widths = render.statement_column_widths(rows, decoded_manifests)
    counts = render.row_counts(rows)
    lines = render.statement_preview_render(rows, widths, counts)
    out_path = out_path or scratch_root(spark, "previews")
    table = os.path.join(out_path, "lines")
    lines.write.mode("overwrite").parquet(table)
    stored = spark.read.parquet(table).select("statement_id", "line_no", "line")
    write_folders(stored, os.path.join(out_path, "text"), "statement_id", ["line"], ["line_no"],
                  deal=["statement_id"])
    return stored


def statement_records_json(spark, table_dir):
    """Every decoded result row as one JSON object keyed by column name."""
    rows, decoded_manifests, _ = _decoded(spark, table_dir)
    return render.statement_records_json(rows, _duplicate_free(decoded_manifests))


def result_union_by_header(spark, table_dir, out_path: str | None = None):
    """Results grouped by exact header, each group written as one stacked table."""
    rows, decoded_manifests, _ = _decoded(spark, table_dir)
    stacked = render.stacked_by_header(rows, decoded_manifests)
    out_path = out_path or os.path.join(scratch_root(spark, "stacked"), "by_header")
    order = ["statement_id", "row_number"]
    write_folders(stacked, out_path, "header_id", [*order, "values"], order, deal=["header_id", *order],
                  kind="parquet")
    return render.result_union_by_header(rows, decoded_manifests, render.row_counts(rows))


def result_csv_export(spark, table_dir, out_path: str | None = None):
    """Every decoded result written as CSV with a header; one folder per statement."""
    from sqlharbor.plans.exports import export_results_csv
    rows, decoded_manifests, _ = _decoded(spark, table_dir)
    fetched = _chunks(spark, table_dir).select("statement_id").distinct()
    decoded_manifests = decoded_manifests.join(fetched, "statement_id", "left_semi")
    out_path = out_path or scratch_root(spark, "csv-export")
    return export_results_csv(spark, rows, decoded_manifests, _duplicate_free(decoded_manifests),
                              out_path)


def result_json_export(spark, table_dir, out_path: str | None = None):
    """Every decoded result written as one indented JSON array; one folder per statement."""
    from sqlharbor.plans.exports import export_results_json
    rows, decoded_manifests, _ = _decoded(spark, table_dir)
    return export_results_json(spark, rows, decoded_manifests, _duplicate_free(decoded_manifests),
                               out_path or scratch_root(spark, "json-export"))


def export_from_history(spark, table_dir, out_path: str | None = None):
    """Export requests served from stored results of the same SQL text, none of which is run again.

    ``status`` is ``missing`` if no result was stored by the time of the request, ``error`` if its
    limit is negative, else ``ok``; only then is a file written, in the format asked for.
    """
    from sqlharbor.plans.exports import export_stored_results
    good, decoded_manifests, _ = _decoded_chunks(spark, table_dir)
    return export_stored_results(
        spark, read_table(spark, table_dir, "export_requests"), read_table(spark, table_dir, "statements"),
        good, decoded_manifests, _duplicate_free(decoded_manifests),
        out_path or scratch_root(spark, "history-exports"))


def rerun_result_changes(spark, table_dir):
    """Rows added to and gone from each rerun's result since the previous run of the same text."""
    return reruns.rerun_result_changes(read_table(spark, table_dir, "statements"),
                                       _chunks(spark, table_dir), _manifests(spark, table_dir))


def typed_result_tables(spark, table_dir, out_path: str | None = None):
    """Each decoded result written as its own Parquet table with a typed schema.

    Tables land in ``out_path/tables/statement_id=<id>/``; each folder reads
    back alone as that result with its manifest's column names and types.
    Returns one row per statement: its folder, rows and files written, or
    why it was held back (quarantined by decoding).
    """
    from sqlharbor.operators import typed_tables
    good, decoded_manifests, quarantine = _decoded_chunks(spark, table_dir)
    out_path = out_path or scratch_root(spark, "typed-tables")
    written = typed_tables.write_typed_tables(good, decoded_manifests, out_path,
                                              scratch_root(spark, "typed-columns"))
    listing = os.path.join(out_path, "written")
    written.write.mode("overwrite").parquet(listing)
    folder = F.regexp_extract("file", r"^(.*)/[^/]*$", 1)
    per_statement = (spark.read.parquet(listing).groupBy("statement_id")
                     .agg(F.first(folder).alias("path"),
                          F.sum("rows").cast("long").alias("rows"),
                          F.count(F.lit(1)).cast("long").alias("files")))
    done = per_statement.select("statement_id", "path", "rows", "files",
                                F.lit(None).cast("string").alias("held_reason"))
    not_written = (quarantine
                   .select("statement_id", F.lit(None).cast("string").alias("path"),
                           F.lit(None).cast("long").alias("rows"),
                           F.lit(None).cast("long").alias("files"),
                           F.col("reason").alias("held_reason")))
    return done.unionByName(not_written)
