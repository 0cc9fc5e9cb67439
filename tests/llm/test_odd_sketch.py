"""Near-duplicate sets against comparing every pair of sets."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from documents import odd_documents, table_documents

from sqlharbor.llm.odd_sketch import near_duplicate_sets

SHINGLE = 4


def shingles(text):
    words = (text or "").encode().lower().split()
    size = min(SHINGLE, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def expected(rows):
    sets = {d: shingles(t) for d, t in rows if d is not None}
    group = {d: d for d in sets}
    holders = {}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)
    pairs = {(a, b) for ds in holders.values() for a in ds for b in ds if a < b}
    for a, b in pairs:
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    return Counter((d, len(shingles(t)), group.get(d), d is not None and group[d] == d) for d, t in rows)


def near_copies():
    """Made-up texts in families with a few words changed, around the limit of similarity."""
    rng = random.Random(5)
    texts = []
    for family in range(12):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([6, 30, 90, 400]))]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 20 + 1)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9)}"
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("source", ["made", "odd", "near"])
def test_matches_all_pairs(spark, odd_dir, source):
    if source == "near":
        docs = spark.createDataFrame(list(enumerate(near_copies())), "doc_id long, text string")
    else:
        docs = odd_documents(spark) if source == "made" else table_documents(spark, odd_dir)
    found = near_duplicate_sets(docs, shingle=SHINGLE)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert Counter(map(tuple, found.collect())) == expected([(r["doc_id"], r["text"])
                                                            for r in docs.collect()])


def test_no_rows(spark):
    assert near_duplicate_sets(odd_documents(spark).limit(0)).count() == 0
