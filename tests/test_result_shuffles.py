"""Result texts cross the network once at most; long results keep their row order."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO

import pyarrow.parquet as pq

from sqlharbor.operators.decode import decoded_chunks, ordered_manifests, positioned_cells
from sqlharbor.operators.reruns import rerun_result_changes
from sqlharbor.operators.typed_tables import write_typed_tables
from sqlharbor.sources.schemas import RESULT_CHUNKS, RESULT_MANIFESTS, STATEMENTS


def shuffles(df, columns: str) -> int:
    """Shuffles in the plan of ``df`` that carry a column whose name matches ``columns``."""
    text = StringIO()
    with redirect_stdout(text):
        df.explain("formatted")
    return len(re.findall(rf"\) Exchange\nInput \[\d+\]: \[[^\n]*\b(?:{columns})#", text.getvalue()))


TEXTS = "data_array|_latest|max_by|valueWithMax\\w*|row"


def _results(spark, chunks: int = 200):
    """Made-up results: "long" has very many chunks of two rows, "none" has no rows."""
    day = datetime(2024, 1, 1)
    found = [("long", i, [[str(2 * i)], [str(2 * i + 1)]]) for i in range(chunks)] + [("none", 0, None)]
    return (spark.createDataFrame([{"statement_id": s, "chunk_index": i, "data_array": d, "fetched_at": day}
                                   for s, i, d in found], RESULT_CHUNKS),
            spark.createDataFrame([{"statement_id": s, "position": 0, "name": "n", "type_name": "INT"}
                                   for s in ("long", "none")], RESULT_MANIFESTS))


def test_cells_shuffle_texts_once(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert shuffles(positioned_cells(*_results(spark)), TEXTS) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_rerun_changes_shuffle_texts_once(spark):
    assert shuffles(rerun_result_changes(spark.createDataFrame([], STATEMENTS), *_results(spark)), TEXTS) == 1


def test_typed_tables_shuffle_no_texts_and_keep_row_order(spark, scratch):
    chunks, manifests = _results(spark)
    good, _ = decoded_chunks(chunks, manifests, f"{scratch}/joined")
    files = write_typed_tables(good, ordered_manifests(manifests), scratch, f"{scratch}/columns")
    assert shuffles(files, f"{TEXTS}|long|text|schema_json") == 0
    assert sum(r["rows"] for r in files.collect()) == 400
    assert pq.read_table(f"{scratch}/tables/statement_id=long").column("n").to_pylist() == list(range(400))
    assert pq.read_table(f"{scratch}/tables/statement_id=none").num_rows == 0
