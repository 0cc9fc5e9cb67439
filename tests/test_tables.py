"""Whole-table operators: previews, unions, packing and records."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from sqlharbor.operators import tables


@pytest.fixture()
def people(spark):
    # Invented sample rows.
    return spark.createDataFrame([(1, "a@example.com"), (2, "b@example.com"), (3, None)],
                                 "id long, user string")


def test_filter_project(people):
    out = tables.sql_filter_project(people, "user", "a@example.com", "example_column", "x")
    assert [tuple(r) for r in out.collect()] == [(1, "a@example.com", "x")]


def test_union_requires_identical_headers(people):
    assert tables.union_same_header(people, people).count() == 6
    with pytest.raises(tables.HeaderMismatch):
        tables.union_same_header(people, people.select("user", "id"))
    with pytest.raises(tables.HeaderMismatch):
        tables.union_same_header(people, people.withColumnRenamed("user", "User"))


def test_union_keeps_left_rows_first(spark):
    a = spark.createDataFrame([(1,)], "x int").coalesce(1)
    b = spark.createDataFrame([(2,)], "x int").coalesce(1)
    assert [r.x for r in tables.union_same_header(a, b).collect()] == [1, 2]


def test_preview_limit_and_overflow(spark):
    df = spark.range(250).withColumnRenamed("id", "k")
    top = tables.preview_limit(df, 100, order_by=[F.col("k").desc()])
    assert [r.k for r in top.collect()][:3] == [249, 248, 247]
    assert top.count() == 100
    assert tables.preview_limit(df, None).count() == 250
    assert tables.preview_limit(df, 0).count() == 0
    with pytest.raises(ValueError):
        tables.preview_limit(df, -1)
    assert tables.preview_overflow(df, 100).first().more_rows == 150
    assert tables.preview_overflow(df.limit(10), 100).first().more_rows == 0


def test_preview_limit_is_top_k(spark):
    df = spark.range(1000).withColumnRenamed("id", "k").repartition(8)
    plan = tables.preview_limit(df, 10, order_by=["k"])._jdf.queryExecution().executedPlan()
    assert "TakeOrderedAndProject" in plan.toString()


def test_pack_rows_and_manifest(spark):
    df = spark.createDataFrame([(1, 1.5, True, "x", [1, 2]), (None, None, None, None, None)],
                               "a long, b double, c boolean, d string, e array<int>")
    assert tables.manifest_of(df) == [(0, "a", "LONG"), (1, "b", "DOUBLE"),
                                      (2, "c", "BOOLEAN"), (3, "d", "STRING"), (4, "e", "ARRAY")]
    rows = [r.cells for r in tables.pack_rows(df).collect()]
    assert ["1", "1.5", "true", "x", "[1,2]"] in rows
    assert [None] * 5 in rows


def test_row_records_keep_nulls(people):
    recs = [json.loads(r.record) for r in tables.row_records(people).collect()]
    assert {"id": 3, "user": None} in recs


def test_row_records_reject_repeated_names(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS a")
    with pytest.raises(tables.HeaderMismatch):
        tables.row_records(df)


def test_sql_sequence_shares_views(spark):
    out = tables.sql_sequence(spark, ["CREATE OR REPLACE TEMP VIEW seq_v AS SELECT 1 AS x",
                                      "SELECT x + 1 AS y FROM seq_v"])
    assert out.first().y == 2
    with pytest.raises(ValueError):
        tables.sql_sequence(spark, [])
