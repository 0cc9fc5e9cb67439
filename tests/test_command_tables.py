"""Table outputs of remote commands, read into rows of text cells."""

from __future__ import annotations

import json
from sqlharbor.plans import log_jobs


def test_every_table_output_is_read_or_held_back(spark, odd_dir, scratch):
    rows = log_jobs.command_table_rows(spark, odd_dir, scratch).collect()
    held = {r["command_id"]: r["data"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    want, unread = [], {}
    for run in spark.read.parquet(f"{odd_dir}/command_runs.parquet").collect():
        if (run["result_type"] or "").lower() != "table" or not run["is_json_schema"] or not run["data"]:
            continue
        try:
            table = json.loads(run["data"])
            want += [(run["command_id"], i, len(row)) for i, row in enumerate(table)]
        except (ValueError, TypeError):
            unread[run["command_id"]] = run["data"]
    assert want
    assert sorted((r["command_id"], r["row_number"], len(r["cells"])) for r in rows) == sorted(want)
    assert held == unread
