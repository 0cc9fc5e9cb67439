"""Frequent statement sequences against a plain loop over each user's log."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import groupby

import pytest

from sqlharbor.operators import sequences
from sqlharbor.operators.statements import sql_fingerprint
from sqlharbor.sources.tables import read_table


def expected(statements):
    prints = {r["statement_id"]: r["fingerprint"] for r in sql_fingerprint(statements).collect()}
    log = sorted({(r["submitted_by"], r["submitted_at"], r["seq"], r["statement_id"])
                  for r in statements.collect()})
    places = defaultdict(list)
    for user, rows in groupby(log, key=lambda r: r[0]):
        sessions, last = [], None
        for _, at, _, statement in rows:
            if last is None or at - last > dt.timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(prints[statement])
            last = at
        for n, session in enumerate(sessions):
            for size in range(2, 6):
                for i in range(len(session) - size + 1):
                    places[" ".join(session[i:i + size])].append((user, n))
    return {(run, run.count(" ") + 1, len(set(held)), len({user for user, _ in held}), len(held))
            for run, held in places.items() if len(set(held)) > 1}


def made_log(spark, like):
    """A made-up log: three users run six query shapes with short and long pauses, one far more often."""
    rng = random.Random(3)
    at, rows = dict.fromkeys("abc", dt.datetime(2024, 1, 1)), []
    for i in range(600):
        user = rng.choice("aaaabc")
        at[user] += dt.timedelta(minutes=rng.choice([0, 1, 5, 30, 31, 300]))
        rows.append((f"s{rng.random()}", i % 50, user, at[user],
                     f"SELECT c{rng.randrange(6)} FROM t WHERE x = {i}", "SUCCEEDED"))
    rows += rows[::7]  # delivered twice
    made = spark.createDataFrame(rows, "statement_id string, seq long, submitted_by string, "
                                       "submitted_at timestamp_ntz, sql_text string, state string")
    return like.limit(0).unionByName(made, allowMissingColumns=True)


@pytest.mark.parametrize("source, block", [("made", 10_000), ("made", 4), ("made", 7), ("odd", 5)])
def test_matches_plain_loop(spark, odd_dir, monkeypatch, source, block):
    monkeypatch.setattr(sequences, "BLOCK", block)
    statements = read_table(spark, odd_dir, "statements")
    if source == "made":
        statements = made_log(spark, statements)
    got = sequences.frequent_statement_sequences(statements)
    assert got.columns == ["sequence", "length", "sessions", "users", "occurrences"]
    want = expected(statements)
    assert source == "odd" or len({run[1] for run in want}) > 2
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_no_statements(spark, odd_dir):
    assert sequences.frequent_statement_sequences(
        read_table(spark, odd_dir, "statements").limit(0)).count() == 0
