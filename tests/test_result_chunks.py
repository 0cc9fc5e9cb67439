"""Chunk walks and column profiles against plain loops over the same rows."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sqlharbor.operators import chunks as ops
from sqlharbor.plans import result_jobs
from sqlharbor.sources.schemas import RESULT_CHUNKS
from sqlharbor.sources.tables import read_table


def stored_chunks(chunks):
    """Statement -> chunk index -> the copy fetched last."""
    out = defaultdict(dict)
    for r in sorted(chunks.collect(), key=lambda r: r["fetched_at"]):
        out[r["statement_id"]][r["chunk_index"]] = r
    return out


def n_rows(chunk):
    return len(chunk["data_array"] or [])


def walk(parts):
    at, seen, rows = 0, set(), 0
    while True:
        seen.add(at)
        rows += n_rows(parts[at])
        at = parts[at]["next_chunk_index"]
        if at is None or at not in parts or at in seen:
            reason = "last" if at is None else "cycle" if at in seen else "missing"
            return len(seen), rows, reason, len(parts) - len(seen)


def old_read(parts):
    rows, at, seen = n_rows(parts[0]), parts[0]["next_chunk_index"], set()
    while at in parts and at not in seen and parts[at]["next_chunk_index"] is not None \
            and n_rows(parts[at]):
        seen.add(at)
        rows += n_rows(parts[at])
        at = parts[at]["next_chunk_index"]
    return rows, sum(map(n_rows, parts.values()))


def looping_chunks(spark):
    """Made-up pointers that jump, run backwards into visited chunks and lead nowhere."""
    pointers = {"back": {0: 5, 5: 3, 3: 4, 4: 5}, "straight": {0: 1, 1: 2, 2: None},
                "self": {0: 0}, "gone": {0: 1, 1: 9}, "skip": {0: 2, 1: 2, 2: 3, 3: 1}}
    rows = [(s, i, n) for s, links in pointers.items() for i, n in links.items()]
    made = spark.createDataFrame(rows, "statement_id string, chunk_index int, next_chunk_index int")
    made = made.withColumn("data_array", F.transform(
        F.sequence(F.lit(0), "chunk_index"), lambda i: F.array(i.cast("string"))))
    return made.select(*[(F.col(f.name) if f.name in made.columns
                          else F.lit("2024-01-01" if f.name == "fetched_at" else None)
                          ).cast(f.dataType).alias(f.name) for f in RESULT_CHUNKS.fields])


@pytest.mark.parametrize("source", ["made", "odd", "table"])
def test_walks_match_a_plain_loop(spark, odd_dir, small_dir, source):
    chunks = looping_chunks(spark) if source == "made" else read_table(
        spark, odd_dir if source == "odd" else small_dir, "result_chunks")
    parts = {s: p for s, p in stored_chunks(chunks).items() if 0 in p}
    got = {r[0]: tuple(r)[1:] for r in ops.chunk_chain_walk(spark, chunks).collect()}
    assert got == {s: walk(p) for s, p in parts.items()}
    if source != "made":
        audit = {r[0]: tuple(r)[1:3] for r in ops.truncated_paging_audit(spark, chunks).collect()}
        assert audit == {s: old_read(p) for s, p in parts.items()}


def test_column_profiles_match_a_plain_loop(spark, odd_dir):
    parts = stored_chunks(read_table(spark, odd_dir, "result_chunks"))
    want = []
    for m in read_table(spark, odd_dir, "result_manifests").collect():
        if m["position"] is None:
            continue
        rows = [r for c in parts[m["statement_id"]].values() for r in c["data_array"] or []]
        cells = [r[m["position"]] for r in rows if r is not None and len(r) > m["position"]]
        filled = [c for c in cells if c]
        want.append((m["statement_id"], m["position"], m["name"], m["type_name"],
                     len(rows) - len(cells), cells.count(None), cells.count(""), len(filled),
                     min(map(len, filled), default=None), max(map(len, filled), default=None),
                     len(set(filled))))
    got = [tuple(r) for r in result_jobs.result_column_profile(spark, odd_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert result_jobs.approx_column_cardinality(spark, odd_dir).count() == len(want)


def test_cells_come_once_however_often_their_column_is_listed(spark, odd_dir):
    for job in (result_jobs.json_cell_decode, result_jobs.decimal_exact_decode):
        cells = job(spark, odd_dir).select("statement_id", "chunk_index", "row_index", "position")
        assert cells.count() == cells.distinct().count() > 0


def test_large_bucket_is_written_by_several_tasks(spark, scratch):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    fetched = F.lit("2026-04-01").cast("timestamp_ntz")
    cells = F.array(F.array(*(F.sha2(F.concat_ws("-", "id", F.lit(i)), 512) for i in range(20))))
    batch = spark.range(2_000).select(
        F.lit("s1").alias("statement_id"), F.col("id").cast("int").alias("chunk_index"),
        F.col("id").alias("row_offset"), F.lit(1).cast("long").alias("row_count"),
        F.lit(None).cast("int").alias("next_chunk_index"), cells.alias("data_array"),
        fetched.alias("fetched_at"))
    spark.conf.set(key, "512k")
    try:
        for _ in range(2):
            stored = ops.upsert_chunks(spark, f"{scratch}/store", batch)
    finally:
        spark.conf.set(key, before)
    assert stored.count() == stored.select("chunk_index").distinct().count() == 2_000
    assert len(stored.inputFiles()) > 2
