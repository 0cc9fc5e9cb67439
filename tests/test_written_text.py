"""Small cases of written files, SQL text and histories that are easy to get wrong."""

from __future__ import annotations

import time
from sqlharbor.functions.sqltext import normalized_sql
from sqlharbor.operators.statements import stuck_statements


def test_comment_marks_inside_literals_are_text(spark):
    made = spark.createDataFrame([("SELECT 1 WHERE a = 'x--y' AND b = 2 -- it's",)], "t string")
    assert made.select(normalized_sql("t")).first()[0] == "select ? where a = ? and b = ?"


def test_literal_of_very_many_doubled_quotes(spark):
    made = spark.createDataFrame([("SELECT '" + "''" * 100_000 + "' AS x",)], "t string")
    assert made.select(normalized_sql("t")).first()[0] == "select ? as x"


def test_idle_time_does_not_depend_on_the_local_time_zone(spark, monkeypatch):
    polls = spark.sql("""SELECT * FROM VALUES
        ('a', TIMESTAMP_NTZ'2026-03-01 00:00:00', 'RUNNING', TIMESTAMP_NTZ'2026-03-01 00:00:00'),
        ('b', TIMESTAMP_NTZ'2026-03-01 02:00:00', 'RUNNING', TIMESTAMP_NTZ'2026-03-01 02:00:00')
        AS t(statement_id, polled_at, state, ingested_at)""")
    log = spark.createDataFrame([("a", 1, "w", "u")],
                                "statement_id string, seq long, warehouse_id string, submitted_by string")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        found = [tuple(r)[:1] + (r.idle_seconds,) for r in stuck_statements(polls, log).collect()]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert found == [("a", 7200.0)]
