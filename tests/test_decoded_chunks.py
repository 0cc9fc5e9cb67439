"""Stored results joined to their columns: with and without a folder for the joined chunks."""

from __future__ import annotations

from datetime import datetime

from sqlharbor.operators.decode import decoded_chunks
from sqlharbor.sources.schemas import RESULT_CHUNKS, RESULT_MANIFESTS


def test_joined_chunks_are_stored_once_and_read_by_both_outputs(spark, scratch):
    # Made-up results: "a" has a refetched and an empty chunk, "b" a bad number, "c" no manifest.
    early, late = datetime(2024, 1, 1), datetime(2024, 1, 2)
    found = [("a", 0, [["1"], ["2"]], early), ("a", 0, [["1"], ["2"], ["3"]], late),
             ("a", 1, None, early), ("a", 2, [["4"]], early), ("b", 0, [["x"]], early),
             ("c", 0, [["5"]], early)]
    chunks = spark.createDataFrame(
        [{"statement_id": s, "chunk_index": i, "data_array": d, "fetched_at": t} for s, i, d, t in found],
        RESULT_CHUNKS)
    manifests = spark.createDataFrame(
        [{"statement_id": s, "position": 0, "name": "n", "type_name": "INT"} for s in "ab"],
        RESULT_MANIFESTS)
    good, held = decoded_chunks(chunks, manifests, f"{scratch}/joined")
    assert good.inputFiles() and all(f"{scratch}/joined/" in f for f in good.inputFiles())
    plain, plain_held = decoded_chunks(chunks, manifests)
    places = {(r["statement_id"], r["chunk_index"], r["row_base"]) for r in good.collect()}
    assert places == {("a", 0, 0), ("a", 1, 3), ("a", 2, 3)}
    assert sorted(map(str, good.collect())) == sorted(map(str, plain.collect()))
    assert sorted(map(tuple, held.collect())) == sorted(map(tuple, plain_held.collect())) == [
        ("b", "unparsable cell"), ("c", "no manifest")]
