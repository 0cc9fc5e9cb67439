"""The tree of conversation beginnings against listing every beginning."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from sqlharbor.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(rows, extra=()):
    talks = {c: [] for c in extra}
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0,
                                                                  r[2] or "", r[3] or "")):
        if conv is not None:
            talks.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, said in talks.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(conv)
    below = {node: [m for m in members if m[:len(node)] == node] for node in members}
    out = Counter()
    for node, convs in members.items():
        ends = sorted(c for c in convs if len(talks[c]) == len(node))
        out[min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(m) == len(node) + 1 for m in below[node]),
            sum(len(below[m]) == 1 for m in below[node]),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in below[node] if m),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()] += 1
    return out


def made_up_turns():
    """Invented chat turns: few different ones, so that many conversations begin alike."""
    rng = random.Random(2)
    rows = []
    for conv in range(90):
        for turn in range(rng.choice([1, 2, 2, 4, 7])):
            rows.append((conv, turn, rng.choice(["user", None]), rng.choice(["hé", "b" * 40, "", None]), "x"))
    rows += [(200 + i, t, "user", "same", "x") for i in range(40) for t in range(3)]
    rows += [(300, t, "user", "long", "x") for t in range(1500)]
    rows += [(400, None, "user", "second", "x"), (400, None, "user", "first", "x"), rows[0], rows[0],
             (None, 1, "user", "nobody", "x")]
    return rows


@pytest.mark.parametrize("shard_turns", [7, 60, 50_000])
def test_matches_listing_every_beginning(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    rows, silent = [r for r in made_up_turns() if r[0] != 300 or r[1] < 40], [500, 501, 3]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = trie.conversation_trie(turns, spark.createDataFrame([(c,) for c in silent], "conv_id long"))
    assert Counter(map(tuple, found.collect())) == expected(rows, silent)


def test_long_and_odd_conversations(spark, odd_dir):
    turns = spark.createDataFrame(made_up_turns(), SCHEMA)
    assert trie.conversation_trie(turns).where("depth > 40").count() == 1460
    odd = spark.read.parquet(f"{odd_dir}/conversations.parquet").select("conv_id", "turn", "role", "text")
    assert Counter(map(tuple, trie.conversation_trie(odd).collect())) == expected(map(tuple, odd.collect()))


def test_no_rows(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
