"""Spelling variants against trying every edit of every word."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from documents import odd_documents, table_documents

from sqlharbor.llm.spelling import Acceptor, spelling_variants, windows


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(texts, length=6, least=5, ratio=5):
    words = Counter()
    for text in texts:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        words.update(re.sub("[A-Z]", lambda m: m[0].lower(), r) for r in runs)
    n = {w: c for w, c in words.items() if len(w) >= length and c >= least}
    near = {w: set() for w in n}
    holes = {}
    for w in n:
        for i in range(len(w)):
            holes.setdefault((w[:i], w[i + 1:]), set()).add(w)
            if (shorter := w[:i] + w[i + 1:]) in n:
                near[w].add(shorter)
                near[shorter].add(w)
    for alike in holes.values():
        for w in alike:
            near[w] |= alike - {w}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return Counter((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def made_up_words(count):
    """Texts of made-up words over few letters, so that many are close, with uneven counts."""
    rng = random.Random(7)
    words = {"".join(rng.choices("abé", k=rng.choice([5, 6, 7, 8]))) for _ in range(count)}
    words |= {"a" * 3000, "a" * 3001, "a" * 2999 + "b", "aaaaaaa", "aaaaaa", "aaaaaaaa"}
    return [f"{w.upper() if i % 2 else w}, " * rng.choice([1, 5, 6, 25, 30, 130, 700][:7 - i % 4])
            for i, w in enumerate(sorted(words))]


@pytest.mark.parametrize("source", ["made", "odd", "close"])
def test_matches_trying_every_edit(spark, odd_dir, source):
    if source == "close":
        docs = spark.createDataFrame([(t, "extra") for t in made_up_words(250)], "text string, word string")
    else:
        docs = odd_documents(spark) if source == "made" else table_documents(spark, odd_dir)
    found = Counter(map(tuple, spelling_variants(docs).collect()))
    assert found == expected([r["text"] for r in docs.collect()])
    assert found


def test_crowded_windows_are_halved_without_losing_pairs(spark):
    rng = random.Random(3)
    words = sorted({"".join(rng.choices("ab", k=rng.choice([7, 8]))) for _ in range(300)})
    table = spark.createDataFrame([(w, 5) for w in words], "word string, n long")
    rows = windows(table, crowded=4).collect()
    groups = {}
    for r in rows:
        groups.setdefault(tuple(r[2:]), []).append(r["word"])
    assert all(len(g) <= 4 or size - left - right == 1 for (size, left, right, _), g in groups.items())
    together = {p for g in groups.values() for p in ((a, b) for a in g for b in g)}
    assert {(a, b) for a in words for b in words if one_edit(a, b)} <= together


def test_composition_gives_each_pair_once():
    strings = sorted(["", "a", "aa", "aaa", "ab", "aba", "b", "bb", "abb"])
    pairs = Counter(frozenset(p) for p in Acceptor(strings).one_edit_apart())
    assert pairs == Counter({frozenset((a, b)) for a in strings for b in strings if one_edit(a, b)})


def test_no_rows(spark):
    assert spelling_variants(odd_documents(spark).limit(0)).count() == 0
