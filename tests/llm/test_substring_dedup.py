"""Passage removal against a plain search for every string."""

from __future__ import annotations

import random

import pytest
from documents import PASSAGE, odd_documents, table_documents
from pyspark.sql import functions as F

from sqlharbor.llm import substring_dedup
from sqlharbor.llm.substring_dedup import dealt_stretches, drop_repeated_passages


def expected(rows, length=50):
    first = {}
    for doc, text in sorted(rows):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if first.setdefault(text[i:i + length], doc) < doc:
                gone[i:i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(text, gone) if not g)
        yield doc, (len(text), sum(gone), (b"\0" + gone).count(b"\0\1"), kept)


@pytest.mark.parametrize("source", ["made", "table"])
def test_matches_plain_search(spark, small_dir, source):
    docs = odd_documents(spark) if source == "made" else table_documents(spark, small_dir)
    rows = {(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect() if r["doc_id"] is not None}
    got = drop_repeated_passages(docs).collect()
    assert len(got) == docs.count()
    want = dict(expected(rows))
    for doc, n_bytes, n_removed, n_spans, kept in got:
        if doc is None:
            assert n_removed == 0
        else:
            assert (n_bytes, n_removed, n_spans, bytes(kept)) == want[doc]


def test_no_rows(spark):
    assert drop_repeated_passages(odd_documents(spark).limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [1, 5_000])
def test_passage_in_many_contexts(spark, monkeypatch, crowded):
    """Landmarks with few and with many different stretches take different ways to one result."""
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)
    letters = random.Random(3)
    rows = [(i, "".join(letters.choices("abcd ", k=i % 40)) + PASSAGE[i % 7:80 - i % 11]
             + "".join(letters.choices("abcd ", k=i % 30))) for i in range(200)]
    want = dict(expected([(i, t.encode()) for i, t in rows]))
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in got} == want


def test_stretches_are_dealt_evenly(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "STRETCHES_PER_PART", 2_000)
    source = spark.range(2_000).select(F.col("id").alias("doc"), F.concat(
        *(F.sha2(F.concat_ws("-", "id", F.lit(i)), 256) for i in range(10))).cast("binary").alias("data"))
    held = [r["held"] for r in dealt_stretches(source, 50).groupBy(F.spark_partition_id()).agg(
        F.sum(F.octet_length("starts") / 4).alias("held")).collect()]
    assert len(held) > 20
    assert max(held) < 1.2 * sum(held) / len(held)
