"""Operators over the stored result-chunk table.

Result pages arrive as chunks ``(statement_id, chunk_index, data_array, ...)``
and may be fetched more than once. Everything here starts from one copy per
``(statement_id, chunk_index)`` (the latest fetch) and stays at chunk level:
rows are counted with ``size(data_array)`` instead of being exploded.

Chain-following operators (walk, old paging rule) need "the next chunk" of
each chunk. They are written as bounded iterations of equi-joins on
``(statement_id, chunk_index)`` so that a statement with a very long chain is
spread over many tasks instead of being collected into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlharbor.operators.ordering import exclusive_running_sum

CHUNK_COLUMNS = ["statement_id", "chunk_index", "row_offset", "row_count",
                 "next_chunk_index", "data_array", "fetched_at"]
CHUNK_KEY = ["statement_id", "chunk_index"]
# Width of the ordering buckets over chunk indexes.
CHUNK_BUCKET = 1024


def latest_chunks(chunks: DataFrame) -> DataFrame:
    """One row per (statement_id, chunk_index): the copy fetched last.

    Copies sharing the greatest ``fetched_at`` are identical, so any one is
    kept. Empty and NULL ``data_array`` chunks stay.
    """
    latest = chunks.groupBy(*CHUNK_KEY).agg(
        F.max_by(F.struct(*[c for c in CHUNK_COLUMNS if c not in CHUNK_KEY]),
                 "fetched_at").alias("_latest"))
    return latest.select(*CHUNK_KEY, *[F.col(f"_latest.{c}").alias(c)
                                       for c in CHUNK_COLUMNS if c not in CHUNK_KEY])


def chunk_rows(col: str = "data_array") -> F.Column:
    """Rows in a chunk; a NULL data_array holds none."""
    return F.when(F.col(col).isNull(), F.lit(0)).otherwise(F.size(F.col(col))).cast("long")


def chunk_meta(chunks: DataFrame) -> DataFrame:
    """Latest chunks without their payload: keys, pointers and row counts.

    Rows are counted before the shuffle, so payloads never take part in it.
    """
    kept = ("row_offset", "row_count", "next_chunk_index", "rows")
    latest = chunks.withColumn("rows", chunk_rows()).groupBy(*CHUNK_KEY).agg(
        F.max_by(F.struct(*kept), "fetched_at").alias("_latest"))
    return latest.select(*CHUNK_KEY, *[F.col(f"_latest.{c}").alias(c) for c in kept])


def with_row_base(meta: DataFrame) -> DataFrame:
    """Add ``row_base``: the actual rows of all lower chunks of the statement."""
    staged = meta.withColumn("_bucket", F.floor(F.col("chunk_index") / F.lit(CHUNK_BUCKET)))
    return exclusive_running_sum(staged, ["statement_id"], ["chunk_index"], "rows",
                                 "_bucket", "row_base").drop("_bucket")


def preview_overflow_by_statement(chunks: DataFrame, preview: int = 100) -> DataFrame:
    """Rows per statement and how many a preview of ``preview`` rows hides."""
    meta = chunk_meta(chunks)
    return (meta.groupBy("statement_id").agg(F.sum("rows").cast("long").alias("rows"))
            .withColumn("more_rows", F.greatest(F.col("rows") - F.lit(preview), F.lit(0))
                        .cast("long")))


def chunk_chain_validation(chunks: DataFrame) -> DataFrame:
    """Per statement: gaps, refetches, bad pointers and wrong counts in its chain."""
    stored = chunks.groupBy("statement_id").agg(F.count(F.lit(1)).alias("stored"))
    meta = with_row_base(chunk_meta(chunks))
    present = meta.select(F.col("statement_id").alias("_sid"),
                          F.col("chunk_index").alias("_target"), F.lit(True).alias("_present"))
    pointed = (meta.join(present, (F.col("statement_id") == F.col("_sid"))
                         & (F.col("next_chunk_index") == F.col("_target")), "left")
               .drop("_sid", "_target"))
    bad_next = (F.col("next_chunk_index").isNotNull()
                & ((F.col("next_chunk_index") != F.col("chunk_index") + F.lit(1))
                   | F.col("_present").isNull()))
    per = pointed.groupBy("statement_id").agg(
        F.count(F.lit(1)).alias("n_chunks"),
        F.min("chunk_index").alias("min_index"),
        F.max("chunk_index").alias("max_index"),
        F.sum(F.when(bad_next, 1).otherwise(0)).alias("bad_next"),
        F.sum(F.when(F.col("row_count") != F.col("rows"), 1).otherwise(0)).alias("count_mismatch"),
        F.sum(F.when(F.col("row_offset") != F.col("row_base"), 1).otherwise(0))
        .alias("offset_mismatch"))
    out = (per.join(stored, "statement_id")
           .withColumn("gaps", (F.col("max_index") - F.col("min_index") + F.lit(1)
                                - F.col("n_chunks")).cast("long"))
           .withColumn("refetched", (F.col("stored") - F.col("n_chunks")).cast("long")))
    valid = ((F.col("gaps") == 0) & (F.col("bad_next") == 0) & (F.col("count_mismatch") == 0)
             & (F.col("offset_mismatch") == 0) & (F.col("min_index") == 0))
    return out.select("statement_id", F.col("n_chunks").cast("long"), "min_index", "max_index",
                      "gaps", "refetched", F.col("bad_next").cast("long"),
                      F.col("count_mismatch").cast("long"),
                      F.col("offset_mismatch").cast("long"), valid.alias("valid"))



def _with_target_present(meta: DataFrame, pointer: str, stored: DataFrame) -> DataFrame:
    """Add ``target_present``: whether ``pointer`` names a chunk in ``stored``."""
    present = stored.select(F.col("statement_id").alias("_sid"),
                          F.col("chunk_index").alias("_target"), F.lit(True).alias("_tp"))
    return (meta.join(present, (F.col("statement_id") == F.col("_sid"))
                      & (F.col(pointer) == F.col("_target")), "left")
            .withColumn("target_present", F.coalesce(F.col("_tp"), F.lit(False)))
            .drop("_sid", "_target", "_tp"))


def walk_segments(meta: DataFrame, starts: DataFrame, adds: Column, moves: Column) -> DataFrame:
    """Follow chunk pointers from a start chunk per statement, without revisits.

    ``meta``: latest chunk metadata with ``rows`` and ``row_base``.
    ``starts``: (statement_id, start) with ``start`` a stored chunk index.
    ``adds``: whether a visited chunk contributes its rows.
    ``moves``: the chunk index the walk moves to from a chunk, NULL to stop.

    A chunk whose move is to ``chunk_index + 1`` (stored) and which adds is
    *regular*; runs of regular chunks are contiguous, so a walk crosses a
    whole run in one step: from a start ``s`` it reaches the first irregular
    chunk ``e >= s``, or stops before the first chunk it has seen already.
    Only irregular hops cost an iteration, and each iteration looks up one
    stored run per statement still walking.

    Returns (statement_id, reached, reached_rows, end_reason) with end_reason
    ``last`` (no move), ``missing`` (move to an absent chunk) or ``cycle``.
    """
    moved = _with_target_present(meta.withColumn("_move", moves).withColumn("_adds", adds),
                                 "_move", meta)
    regular = F.coalesce(F.col("_adds") & F.col("target_present")
                         & (F.col("_move") == F.col("chunk_index") + F.lit(1)), F.lit(False))
    marked = (moved.withColumn("_ends", F.when(regular, 0).otherwise(1).cast("long"))
              .withColumn("_bucket", F.floor(F.col("chunk_index") / F.lit(CHUNK_BUCKET))))
    # A chunk and the end of its run have as many run ends before them.
    numbered = exclusive_running_sum(marked, ["statement_id"], ["chunk_index"], "_ends",
                                     "_bucket", "run").checkpoint(eager=True)
    ends = numbered.where(F.col("_ends") == 1).select(
        "statement_id", "run", F.col("chunk_index").alias("e"),
        (F.col("row_base") + F.when(F.col("_adds"), F.col("rows")).otherwise(0)).alias("e_top"),
        F.col("_move").alias("target"), "target_present")
    runs = (numbered.select("statement_id", "run", F.col("chunk_index").alias("s"),
                            F.col("row_base").alias("s_base"))
            .join(ends, ["statement_id", "run"]).drop("run").checkpoint(eager=True))
    active = starts.select("statement_id", F.col("start").cast("int").alias("s"),
                           F.lit(0).cast("long").alias("reached"),
                           F.lit(0).cast("long").alias("reached_rows"),
                           F.array().cast("array<struct<s:int,base:bigint,e:int>>").alias("visited"))
    result = None
    while True:
        step = active.join(runs, ["statement_id", "s"])
        seen = F.array_min(F.filter("visited", lambda v: (v["s"] > F.col("s"))
                                    & (v["s"] <= F.col("e"))))
        step = step.withColumn("seen", seen)
        revisit = F.exists("visited", lambda v: F.col("target").between(v["s"], v["e"]))
        reason = (F.when(F.col("seen").isNotNull(), F.lit("cycle"))
                  .when(F.col("target").isNull(), F.lit("last"))
                  .when(~F.col("target_present"), F.lit("missing"))
                  .when(revisit, F.lit("cycle")))
        step = step.withColumn("visited", F.array_append("visited", F.struct(
            F.col("s"), F.col("s_base").alias("base"), F.col("e"))))
        step = step.select(
            "statement_id", "target", "visited", reason.alias("end_reason"),
            (F.col("reached") + F.coalesce(F.col("seen.s"), F.col("e") + 1) - F.col("s"))
            .alias("reached"),
            (F.col("reached_rows") + F.coalesce(F.col("seen.base"), F.col("e_top"))
             - F.col("s_base")).alias("reached_rows")).checkpoint(eager=True)
        done = step.where(F.col("end_reason").isNotNull()).select(
            "statement_id", "reached", "reached_rows", "end_reason")
        result = done if result is None else result.unionByName(done)
        active = step.where(F.col("end_reason").isNull()).select(
            "statement_id", F.col("target").alias("s"), "reached", "reached_rows", "visited")
        if active.isEmpty():
            return result


def chunk_chain_walk(spark: SparkSession, chunks: DataFrame) -> DataFrame:
    """Follow next-chunk links from chunk 0 of each statement; report the reach."""
    meta = with_row_base(chunk_meta(chunks)).checkpoint(eager=True)
    starts = meta.where(F.col("chunk_index") == 0).select("statement_id", F.lit(0).alias("start"))
    walked = walk_segments(meta, starts, F.lit(True), F.col("next_chunk_index"))
    stored = meta.groupBy("statement_id").agg(F.count(F.lit(1)).alias("n_chunks"))
    return (walked.join(stored, "statement_id")
            .select("statement_id", F.col("reached").cast("long"),
                    F.col("reached_rows").cast("long"), "end_reason",
                    (F.col("n_chunks") - F.col("reached")).cast("long").alias("unreached")))


def truncated_paging_audit(spark: SparkSession, chunks: DataFrame) -> DataFrame:
    """Rows an old paging rule returned per result, against all stored rows.

    The old rule keeps chunk 0, then follows pointers from the chunk chunk 0
    names, adding a chunk only while it is stored, has a successor and holds
    rows; a chunk without a successor is never added. A revisited chunk ends
    the read.
    """
    meta = with_row_base(chunk_meta(chunks)).checkpoint(eager=True)
    first = meta.where(F.col("chunk_index") == 0)
    full = meta.groupBy("statement_id").agg(F.sum("rows").cast("long").alias("full_rows"))
    keeps = F.col("next_chunk_index").isNotNull() & (F.col("rows") > F.lit(0))
    first_t = _with_target_present(first, "next_chunk_index", meta)
    starts = (first_t.where(F.col("target_present"))
              .select("statement_id", F.col("next_chunk_index").alias("start")))
    walked = walk_segments(meta, starts, keeps,
                           F.when(keeps, F.col("next_chunk_index")))
    return (first.select("statement_id", F.col("rows").alias("first_rows"))
            .join(walked.select("statement_id", "reached_rows"), "statement_id", "left")
            .join(full, "statement_id")
            .select("statement_id",
                    (F.col("first_rows") + F.coalesce(F.col("reached_rows"), F.lit(0)))
                    .cast("long").alias("old_rows"),
                    "full_rows")
            .withColumn("lost_rows", (F.col("full_rows") - F.col("old_rows")).cast("long")))


def result_size_summary(chunks: DataFrame, manifests: DataFrame,
                        statements: DataFrame) -> DataFrame:
    """Chunks, rows, columns, cells and text bytes of every stored result.

    Cells and bytes are folded inside each chunk with ``aggregate`` so no row
    is exploded; only per-chunk numbers reach the per-statement aggregate.
    """
    latest = latest_chunks(chunks)
    data = F.coalesce(F.col("data_array"), F.array().cast("array<array<string>>"))
    cells = F.aggregate(data, F.lit(0).cast("long"),
                        lambda acc, r: acc + F.coalesce(F.size(r), F.lit(0)).cast("long"))
    text_bytes = F.aggregate(data, F.lit(0).cast("long"), lambda acc, r: acc + F.aggregate(
        F.coalesce(r, F.array().cast("array<string>")), F.lit(0).cast("long"),
        lambda a2, c: a2 + F.coalesce(F.octet_length(c), F.lit(0)).cast("long")))
    chunk_side = (latest.select("statement_id", chunk_rows().alias("rows"), cells.alias("cells"),
                                text_bytes.alias("text_bytes"))
                  .groupBy("statement_id").agg(
                      F.count(F.lit(1)).alias("chunks"), F.sum("rows").alias("rows"),
                      F.sum("cells").alias("cells"), F.sum("text_bytes").alias("text_bytes")))
    manifest_side = manifests.groupBy("statement_id").agg(F.count(F.lit(1)).alias("columns"))
    logged = statements.groupBy("statement_id").agg(F.first("warehouse_id").alias("warehouse_id"))
    out = (chunk_side.withColumn("has_chunks", F.lit(True))
           .join(manifest_side.withColumn("has_manifest", F.lit(True)), "statement_id", "full")
           .join(logged, "statement_id", "left"))
    return out.select("statement_id", "warehouse_id",
                      F.coalesce(F.col("chunks"), F.lit(0)).cast("long").alias("chunks"),
                      F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                      F.coalesce(F.col("columns"), F.lit(0)).cast("long").alias("columns"),
                      F.coalesce(F.col("cells"), F.lit(0)).cast("long").alias("cells"),
                      F.coalesce(F.col("text_bytes"), F.lit(0)).cast("long").alias("text_bytes"),
                      F.coalesce(F.col("has_manifest"), F.lit(False)).alias("has_manifest"),
                      F.coalesce(F.col("has_chunks"), F.lit(False)).alias("has_chunks"))


# Number of hash buckets the stored chunk table is partitioned into; a merge
# rewrites only the buckets its batch touches.
STORE_BUCKETS = 64


def _store_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("statement_id"), F.lit(buckets)).cast("int")


def upsert_chunks(spark: SparkSession, store_path: str, batch: DataFrame,
                  buckets: int = STORE_BUCKETS) -> DataFrame:
    """Merge a batch of fetched chunks into the stored chunk table in place.

    The store is Parquet partitioned by a hash bucket of ``statement_id``.
    Only the buckets the batch touches are read, merged (latest copy per
    ``(statement_id, chunk_index)`` wins) and rewritten with dynamic partition
    overwrite, so untouched buckets are never rewritten. The merged buckets
    are checkpointed first, which cuts the plan's read of the store before
    the same folders are overwritten. A large bucket is written by several
    tasks, each adding a file. Applying a batch twice gives the same table.
    """
    staged = batch.select(*CHUNK_COLUMNS).withColumn("bucket", _store_bucket(buckets))
    touched = [r.bucket for r in staged.select("bucket").distinct().collect()]
    if not touched:
        return spark.read.parquet(store_path)
    try:
        current = (spark.read.parquet(store_path)
                   .where(F.col("bucket").isin(touched))
                   .select(*CHUNK_COLUMNS, "bucket"))
        merged_input = current.unionByName(staged)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        merged_input = staged
    merged = (latest_chunks(merged_input.drop("bucket"))
              .withColumn("bucket", _store_bucket(buckets))
              .checkpoint(eager=True))
    (merged.hint("rebalance", "bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(store_path))
    return spark.read.parquet(store_path)


def chunk_upsert_job(spark: SparkSession, chunks: DataFrame, store_path: str,
                     split_at: str = "2026-05-01 00:00:00") -> DataFrame:
    """Build the stored table from chunks fetched before ``split_at``, then merge
    the later fetches into it as one batch. Returns the merged table."""
    cut = F.lit(split_at).cast("timestamp_ntz")
    upsert_chunks(spark, store_path, chunks.where(F.col("fetched_at") < cut))
    upsert_chunks(spark, store_path, chunks.where(F.col("fetched_at") >= cut))
    return spark.read.parquet(store_path).select(*CHUNK_COLUMNS)
