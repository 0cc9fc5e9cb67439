"""Requests served from stored results, against a plain search through the log."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
import random
import tempfile

import pytest

from sqlharbor.operators.asof import latest_before
from sqlharbor.plans import result_jobs
from sqlharbor.sources.tables import read_table


def lines_of(folder):
    out = []
    for name in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
        with open(os.path.join(folder, name), encoding="utf-8", newline="") as f:
            out.append(f.read())
    return "".join(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_requests_get_the_latest_stored_result(spark, data_root, folder):
    table_dir, out = f"{data_root}/{folder}", tempfile.mkdtemp(prefix="history-exports-")
    found = {r.request_id: r for r in result_jobs.export_from_history(spark, table_dir, out).collect()}
    requests = read_table(spark, table_dir, "export_requests").collect()
    rows, manifests, _ = result_jobs._decoded(spark, table_dir)
    columns = {r.statement_id: [c["name"] for c in r.cols] for r in manifests.collect()}
    sizes = dict(rows.groupBy("statement_id").count().collect())
    usable = [s for s in read_table(spark, table_dir, "statements").collect()
              if (s.state or "").upper() in ("SUCCEEDED", "CLOSED") and s.statement_id in columns
              and len(set(columns[s.statement_id])) == len(columns[s.statement_id])]
    assert len(found) == len(requests)
    last = {r.output_file: r.request_id for r in sorted(requests, key=lambda r: r.request_id)
            if found[r.request_id].status == "ok"}
    files = 0
    for q in requests:
        _, source = max(((s.submitted_at, s.statement_id) for s in usable
                         if s.sql_text == q.sql_text and s.submitted_at <= q.requested_at),
                        default=(None, None))
        fmt = q.output_format if q.output_format in ("csv", "json") else "display"
        limit = q.limit_output
        status = "missing" if source is None else "error" if (limit or 0) < 0 else "ok"
        n = None
        if status == "ok":
            n = min(sizes.get(source, 0), sizes.get(source, 0) if limit is None else limit)
        assert tuple(found[q.request_id]) == (q.request_id, source, status, fmt, n)
        place = os.path.join(out, "files", f"destination=request-{q.request_id}")
        if q.output_file is not None:
            assert not os.path.exists(place)
            continue
        assert os.path.exists(place) == (status == "ok" and (fmt != "json" or n > 0))
        if os.path.exists(place):
            text, files = lines_of(place), files + 1
            if fmt == "csv":
                parsed = list(csv.reader(text.splitlines(keepends=True)))
                assert parsed[0] == columns[source] and len(parsed) == n + 1
            elif fmt == "json":
                records = [json.loads(line) for line in text.split("\n")[:-1]]
                assert len(records) == n and all(list(r) == columns[source] for r in records)
            else:
                assert text.replace("\u0332", "").startswith(columns[source][0])
    assert files or not last


def test_latest_before_matches_a_plain_search(spark):
    rng, start = random.Random(1), dt.datetime(2026, 3, 1)
    def when():
        return start + dt.timedelta(hours=6 * rng.randrange(60))
    history = [(rng.choice("abc"), when(), rng.randrange(50)) for _ in range(80)] + [("d", None, 1)]
    asked = [(i, rng.choice(["a", "b", "c", "d", None]), when()) for i in range(100)] + [(100, "a", None)]
    found = latest_before(spark.createDataFrame(asked, "id int, k string, at timestamp_ntz"),
                          spark.createDataFrame(history, "k string, at timestamp_ntz, v int"), ["k"], "at", "v")
    want = {(i, k, at, max(((t, v) for h, t, v in history if h == k and t and at and t <= at),
                           default=(None, None))[1]) for i, k, at in asked}
    assert {tuple(r) for r in found.collect()} == want
