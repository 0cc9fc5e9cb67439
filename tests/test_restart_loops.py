"""Restart loops on made-up cluster events."""

from __future__ import annotations

from datetime import datetime, timedelta

from sqlharbor.operators.clusters import cluster_restart_loops


def test_loops_across_hours(spark):
    start = datetime(2024, 1, 1, 9, 40)
    minutes = {"a": [0, 25, 60, 61], "b": [0, 30, 61], "c": [0, 59]}
    events = []
    for cluster, errors in minutes.items():
        for m in errors:
            at = start + timedelta(minutes=m)
            events += [(cluster, at, "error", at), (cluster, at + timedelta(seconds=20), "PENDING", at)]
    table = spark.createDataFrame(events + events[:2], "cluster_id string, event_ts timestamp_ntz, "
                                  "state string, ingested_at timestamp_ntz")
    got = sorted(tuple(r) for r in cluster_restart_loops(table).collect())
    assert got == [("a", start, 3, start + timedelta(minutes=60)),
                   ("a", start + timedelta(minutes=25), 3, start + timedelta(minutes=61))]
