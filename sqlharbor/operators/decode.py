"""Decoding paged text results into typed rows and cells.

A result is a manifest (one row per column: position, name, type) plus
chunks of text rows. The plan here is:

1. fold each statement's manifest into one ordered array of columns
   (position order, NULL positions last by name);
2. deal chunks out by statement and span of ``CHUNK_SPAN`` chunk indexes, so that a
   statement with very many chunks is spread over many tasks. This is the only
   shuffle of the texts: the latest copy of each chunk is picked, its rows are
   counted and its columns are joined where it lies then;
3. number rows by the rows before them in their span, plus those of earlier spans
   (``row_number = row_base + index in data_array``);
4. decode cells with higher-order functions over the column array, inside
   whole-stage generated code.

A statement is quarantined whole when any of its cells cannot be decoded or
it has no manifest. The check runs per chunk with ``exists`` and only the
statement ids of failing chunks are aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlharbor.functions import cells as C
from sqlharbor.operators.chunks import CHUNK_KEY, chunk_rows

# Chunks of a statement that one task handles together.
CHUNK_SPAN = 64
SPAN_KEY = ["statement_id", "span"]
COLUMN_FIELDS = ["position", "name", "type_name", "type_text", "type_precision", "type_scale"]


def ordered_manifests(manifests: DataFrame) -> DataFrame:
    """One row per statement: ``cols``, its manifest columns in output order.

    Output order is by position; columns without a position come last,
    ordered by name. Each element carries ``col_index``, its 0-based place.
    """
    entry = F.struct(F.col("position").isNull().alias("_nopos"),
                     *[F.col(c) for c in COLUMN_FIELDS])
    grouped = manifests.groupBy("statement_id").agg(F.array_sort(F.collect_list(entry))
                                                    .alias("_sorted"))
    cols = F.transform(F.col("_sorted"), lambda c, i: F.struct(
        i.alias("col_index"), *[c[f].alias(f) for f in COLUMN_FIELDS]))
    return grouped.select("statement_id", cols.alias("cols"))


def positioned_manifest(manifests: DataFrame) -> DataFrame:
    """Manifest rows that have a position, keyed for cell lookups."""
    return manifests.where(F.col("position").isNotNull())


def one_per_position(manifests: DataFrame) -> DataFrame:
    """One manifest row per column position; repeated or competing rows name the same cells."""
    return positioned_manifest(manifests).dropDuplicates(["statement_id", "position"])


def chunk_has_bad_cell(data: Column, cols: Column) -> Column:
    """True when some cell of the chunk cannot be decoded by its column type."""
    return F.coalesce(F.exists(F.coalesce(data, F.array().cast("array<array<string>>")),
                               lambda r: F.exists(cols, lambda c: C.cell_fails(
                                   F.get(r, c["position"]), c["type_name"]))),
                      F.lit(False))


def chunks_joined(chunks: DataFrame, per_statement: DataFrame) -> DataFrame:
    """The texts of every chunk's latest copy, joined to its statement's row in ``per_statement``.

    Columns: statement_id, span, chunk_index, data_array and those of ``per_statement``. Rows stay
    dealt out by statement and span.
    """
    span = F.coalesce(F.floor(F.col("chunk_index") / F.lit(CHUNK_SPAN)), F.lit(0)).cast("long").alias("span")
    dealt = chunks.select(*CHUNK_KEY, span, "fetched_at", "data_array").repartition(*SPAN_KEY)
    latest = dealt.groupBy(*SPAN_KEY, "chunk_index").agg(
        F.max_by(F.struct("data_array"), "fetched_at").alias("_latest")).select(
        *SPAN_KEY, "chunk_index", F.col("_latest.data_array").alias("data_array"))
    spans = chunks.select("statement_id", span).distinct()
    return latest.join(per_statement.join(spans, "statement_id"), SPAN_KEY)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def decoded_chunks(chunks: DataFrame, manifests: DataFrame,
                   folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Chunks joined to their statement's column array, and the quarantine.

    Returns ``(good, quarantine)``: ``good`` holds chunk rows with ``cols``
    for statements that decode cleanly; ``quarantine`` is
    ``(statement_id, reason)`` for statements held back. Given a new shared
    ``folder``, the joined chunks are stored there once, and whatever reads the
    two tables starts from the files instead of repeating the join.
    """
    ordered = ordered_manifests(manifests)
    in_span = Window.partitionBy(*SPAN_KEY)
    before = in_span.orderBy("chunk_index").rowsBetween(Window.unboundedPreceding, -1)
    flagged = chunks_joined(chunks.where(F.col("chunk_index").isNotNull()), ordered).select(
        "*", chunk_rows().alias("_rows"), chunk_has_bad_cell(F.col("data_array"), F.col("cols")).alias("_bad")
    ).select("*", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"),
             F.max("_bad").over(in_span).alias("_held"))
    if folder is not None:
        flagged = _stored(flagged, f"{folder}/chunks")
    # Only statements of several spans have rows or bad cells elsewhere, so this table is small.
    whole = Window.partitionBy("statement_id")
    earlier = whole.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    elsewhere = flagged.groupBy(*SPAN_KEY).agg(F.sum("_rows").alias("_n"), F.max("_held").alias("_own")).select(
        *SPAN_KEY, "_own", F.sum("_n").over(earlier).alias("_earlier"), F.max("_own").over(whole).alias("_any")
    ).where((F.col("_earlier") > 0) | (F.col("_any") & ~F.col("_own"))).drop("_own")
    bad = flagged.where("_bad").select("statement_id").distinct()
    if folder is not None:
        elsewhere = _stored(elsewhere, f"{folder}/elsewhere")
        bad = _stored(bad, f"{folder}/held")
    good = flagged.where(~F.col("_held")).join(elsewhere, SPAN_KEY, "left").where(
        F.coalesce(~F.col("_any"), F.lit(True))).select(
        *CHUNK_KEY, "data_array", "cols",
        (F.col("_base") + F.coalesce("_earlier", F.lit(0))).cast("long").alias("row_base"))
    no_manifest = (chunks.where(F.col("chunk_index").isNotNull()).select("statement_id")
                   .where(F.col("statement_id").isNotNull()).distinct()
                   .join(ordered.select("statement_id"), "statement_id", "left_anti"))
    quarantine = (bad.withColumn("reason", F.lit("unparsable cell"))
                  .unionByName(no_manifest.withColumn("reason", F.lit("no manifest"))))
    return good, quarantine


def chunk_table_rows(good: DataFrame, *kept: str) -> DataFrame:
    """The rows of decodable chunks, numbered within their statement, in the order of the chunks.

    Each row also has the columns ``kept`` of its chunk.
    """
    return (good.select("statement_id", "chunk_index", "row_base", "cols", *kept,
                        F.posexplode("data_array").alias("row_index", "row"))
            .withColumn("row_number", (F.col("row_base") + F.col("row_index")).cast("long"))
            .drop("row_base"))


def result_rows(chunks: DataFrame, manifests: DataFrame) -> DataFrame:
    """Decodable result rows: one per row of every stored chunk.

    Columns: statement_id, chunk_index, row_index, row_number, row (the text
    cells) and cols (the ordered column array).
    """
    good, _ = decoded_chunks(chunks, manifests)
    return chunk_table_rows(good)


def row_values(row: Column, cols: Column) -> Column:
    """The decoded values of a row, one struct per output column."""
    return F.transform(cols, lambda c: F.struct(
        c["col_index"].alias("col_index"), c["position"].alias("position"),
        c["name"].alias("name"), c["type_name"].alias("type_name"),
        C.decoded_struct(F.get(row, c["position"]), c["type_name"]).alias("value")))


def result_cells(rows: DataFrame) -> DataFrame:
    """The long cell table: one row per output column of every result row."""
    cells = rows.select("statement_id", "row_number",
                        F.inline(row_values(F.col("row"), F.col("cols"))))
    return cells.select("statement_id", "row_number", F.col("position").cast("int"), "name",
                        "type_name", "value.long_value", "value.double_value",
                        "value.boolean_value", "value.text_value")


def statement_result_ingest(chunks: DataFrame, manifests: DataFrame) -> DataFrame:
    """Every decodable result as one typed long table of cells."""
    return result_cells(result_rows(chunks, manifests))


def quarantined_statements(chunks: DataFrame, manifests: DataFrame) -> DataFrame:
    """Statements held back from decoding, with the reason."""
    _, quarantine = decoded_chunks(chunks, manifests)
    return quarantine


def positioned_cells(chunks: DataFrame, manifests: DataFrame) -> DataFrame:
    """Raw cells of positioned manifest columns, one row per (row, column).

    Columns: statement_id, chunk_index, row_index, position, name, type_name,
    type_precision, type_scale, cell, n_cells (cells in the row). A cell
    beyond the end of its row is NULL. No quarantine applies.
    """
    joined = chunks_joined(chunks, ordered_manifests(positioned_manifest(manifests)))
    rows = joined.select("statement_id", "chunk_index", "cols",
                         F.posexplode("data_array").alias("row_index", "row"))
    return rows.select(
        "statement_id", "chunk_index", "row_index",
        F.coalesce(F.size("row"), F.lit(0)).alias("n_cells"),
        F.inline(F.transform("cols", lambda c: F.struct(
            c["position"].alias("position"), c["name"].alias("name"),
            c["type_name"].alias("type_name"), c["type_precision"].alias("type_precision"),
            c["type_scale"].alias("type_scale"),
            F.get(F.col("row"), c["position"]).alias("cell")))))


def decode_quarantine(chunks: DataFrame, manifests: DataFrame) -> DataFrame:
    """Every cell its column type cannot decode, once per failing manifest row."""
    cells = positioned_cells(chunks, manifests)
    return (cells.where(C.cell_fails(F.col("cell"), F.col("type_name")))
            .select("statement_id", "chunk_index", F.col("row_index").cast("int"),
                    F.col("position").cast("int"), "type_name", "cell"))


def row_shape_report(chunks: DataFrame, manifests: DataFrame) -> DataFrame:
    """Result rows whose cell count differs from the positioned manifest columns."""
    expected = (positioned_manifest(manifests).groupBy("statement_id")
                .agg(F.count(F.lit(1)).alias("expected")))
    has_manifest = manifests.select("statement_id").distinct()
    expected = (has_manifest.join(expected, "statement_id", "left")
                .select("statement_id", F.coalesce("expected", F.lit(0)).cast("int")
                        .alias("expected")))
    joined = chunks_joined(chunks, expected)
    rows = joined.select("statement_id", "chunk_index", "expected",
                         F.posexplode("data_array").alias("row_index", "row"))
    rows = rows.withColumn("cells", F.coalesce(F.size("row"), F.lit(0)).cast("int"))
    return (rows.where(F.col("cells") != F.col("expected"))
            .select("statement_id", "chunk_index", F.col("row_index").cast("int"), "cells",
                    "expected", F.when(F.col("cells") < F.col("expected"), F.lit("short"))
                    .otherwise(F.lit("long")).alias("kind")))


def result_column_profile(chunks: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per positioned manifest row: missing, NULL, empty and filled cells, lengths, distincts."""
    cells = positioned_cells(chunks, one_per_position(manifests))
    missing = F.col("position") >= F.col("n_cells")
    filled = ~missing & F.col("cell").isNotNull() & (F.col("cell") != F.lit(""))
    length = F.when(filled, F.char_length("cell"))
    key = ["statement_id", "position"]
    agg = cells.groupBy(*key).agg(
        F.sum(F.when(missing, 1).otherwise(0)).cast("long").alias("missing"),
        F.sum(F.when(~missing & F.col("cell").isNull(), 1).otherwise(0)).cast("long")
        .alias("null_cells"),
        F.sum(F.when(~missing & (F.col("cell") == F.lit("")), 1).otherwise(0)).cast("long")
        .alias("empty_cells"),
        F.sum(F.when(filled, 1).otherwise(0)).cast("long").alias("filled"),
        F.min(length).cast("int").alias("min_len"),
        F.max(length).cast("int").alias("max_len"))
    # Exact distinct filled texts: deduplicate (column, text) pairs first, then
    # count; the pair shuffle is keyed by the text, so a hot column spreads out.
    distinct_texts = (cells.where(filled).select(*key, "cell")
                      .dropDuplicates([*key, "cell"])
                      .groupBy(*key).agg(F.count(F.lit(1)).cast("long").alias("distinct_filled")))
    # Columns with no rows at all still get a profile row.
    columns = positioned_manifest(manifests).select(*key, "name", "type_name")
    out = (columns.join(agg, key, "left").join(distinct_texts, key, "left"))
    zero = F.lit(0).cast("long")
    return out.select("statement_id", F.col("position").cast("int"), "name", "type_name",
                      F.coalesce("missing", zero).alias("missing"),
                      F.coalesce("null_cells", zero).alias("null_cells"),
                      F.coalesce("empty_cells", zero).alias("empty_cells"),
                      F.coalesce("filled", zero).alias("filled"), "min_len", "max_len",
                      F.coalesce("distinct_filled", zero).alias("distinct_filled"))


def approx_column_cardinality(chunks: DataFrame, manifests: DataFrame,
                              rsd: float = 0.01) -> DataFrame:
    """Estimated distinct filled texts per positioned manifest row (HyperLogLog++)."""
    cells = positioned_cells(chunks, one_per_position(manifests))
    filled = F.col("cell").isNotNull() & (F.col("cell") != F.lit(""))
    key = ["statement_id", "position"]
    est = cells.groupBy(*key).agg(
        F.approx_count_distinct(F.when(filled, F.col("cell")), rsd).cast("long")
        .alias("approx_distinct"))
    columns = positioned_manifest(manifests).select(*key, "name")
    return (columns.join(est, key, "left")
            .select("statement_id", F.col("position").cast("int"), "name",
                    F.coalesce("approx_distinct", F.lit(0)).cast("long")
                    .alias("approx_distinct")))


def manifest_validation(manifests: DataFrame) -> DataFrame:
    """Per manifest: duplicate names, missing or repeated positions, unknown types."""
    per_name = manifests.groupBy("statement_id", "name").agg(F.count(F.lit(1)).alias("n"))
    dup_names = (per_name.where(F.col("n") > 1).groupBy("statement_id")
                 .agg(F.count(F.lit(1)).alias("dup_names")))
    per_pos = (manifests.where(F.col("position").isNotNull())
               .groupBy("statement_id", "position").agg(F.count(F.lit(1)).alias("n")))
    pos_stats = per_pos.groupBy("statement_id").agg(
        F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).alias("dup_positions"),
        F.count(F.lit(1)).alias("distinct_positions"),
        F.max("position").alias("max_position"))
    base = manifests.groupBy("statement_id").agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.sum(F.when(F.col("position").isNull(), 1).otherwise(0)).alias("null_positions"),
        F.sum(F.when(F.col("type_name").isNull(), 1).otherwise(0)).alias("untyped"),
        F.sum(F.when(F.col("type_name").isNotNull() & ~F.col("type_name").isin(*C.KNOWN_TYPES),
                     1).otherwise(0)).alias("unknown_types"))
    # Negative positions are not in 0..max, so only count held positions in range.
    in_range = (manifests.where(F.col("position") >= 0).groupBy("statement_id")
                .agg(F.countDistinct("position").alias("held")))
    out = (base.join(dup_names, "statement_id", "left").join(pos_stats, "statement_id", "left")
           .join(in_range, "statement_id", "left"))
    gaps = F.when(F.col("max_position").isNull() | (F.col("max_position") < 0), F.lit(0)) \
        .otherwise(F.col("max_position") + F.lit(1) - F.coalesce("held", F.lit(0)))
    out = out.select("statement_id", F.col("n_columns").cast("long"),
                     F.coalesce("dup_names", F.lit(0)).cast("long").alias("dup_names"),
                     F.col("null_positions").cast("long"),
                     F.coalesce("dup_positions", F.lit(0)).cast("long").alias("dup_positions"),
                     gaps.cast("long").alias("position_gaps"),
                     F.col("untyped").cast("long"), F.col("unknown_types").cast("long"))
    valid = ((F.col("dup_names") == 0) & (F.col("null_positions") == 0)
             & (F.col("dup_positions") == 0) & (F.col("position_gaps") == 0))
    return out.withColumn("valid", valid)
