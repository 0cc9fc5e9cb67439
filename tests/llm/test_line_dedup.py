"""Shared-line removal against a plain loop, and the perfect hash on its own."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from documents import odd_documents, table_documents

from sqlharbor.llm.line_dedup import PerfectHash, drop_shared_lines

WHITE = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows):
    holders = defaultdict(set)

    def key(line):
        found = line.strip(WHITE).translate(LOWER)
        return found if len(found) >= 40 else None

    for doc, text in rows:
        for line in (text or "").split("\n"):
            if key(line) and doc is not None:
                holders[key(line)].add(doc)
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or not key(x) or len(holders[key(x)]) < 5
                or max(holders[key(x)]) == doc]
        yield doc, len(lines), len(lines) - len(kept), "\n".join(kept)


@pytest.mark.parametrize("source", ["made", "odd"])
def test_matches_plain_loop(spark, odd_dir, source):
    docs = odd_documents(spark) if source == "made" else table_documents(spark, odd_dir)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    got = drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", "text").collect()
    assert Counter(map(tuple, got)) == Counter(expected(rows))


def test_no_rows_and_other_columns(spark):
    docs = odd_documents(spark)
    kept = drop_shared_lines(docs)
    assert kept.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_documents_of_very_many_shared_lines(spark):
    """Time must grow with the number of lines only; other columns keep any name."""
    text = "\n".join(f"line number {i} of a log that several documents hold" for i in range(100_000))
    docs = spark.createDataFrame([(i, text + f"\n{i}", "x") for i in range(5)],
                                 "doc_id long, text string, _line_drops string")
    got = drop_shared_lines(docs).orderBy("doc_id").collect()
    assert [(r["n_dropped"], r["_line_drops"]) for r in got] == [(100_000, "x")] * 4 + [(0, "x")]
    assert [r["text"] for r in got] == ["0", "1", "2", "3", text + "\n4"]


def test_perfect_hash_fills_every_slot_once():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 63, 50_000, dtype=np.uint64))
    found = PerfectHash.load(*PerfectHash.build(keys).dump())
    assert sorted(found.slots(keys)) == list(range(len(keys)))
