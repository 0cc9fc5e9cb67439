"""Test items planted in made-up documents."""

from __future__ import annotations

import random

from sqlharbor.llm import decontamination
from sqlharbor.llm.decontamination import find_leaks


def test_finds_planted_items_only(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdeilnorstu", k=rng.randint(3, 8))) for _ in range(3000)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    items = [(i, prose(rng.randint(6, 40)), prose(rng.randint(1, 20))) for i in range(60)]
    texts = {doc: prose(rng.randint(0, 900)) for doc in range(300)}
    planted = set()
    for doc in range(0, 300, 10):
        i, question, answer = items[doc // 10]
        planted.add((doc, i))
        texts[doc] = f"{prose(rng.randint(0, 700))} {question.upper()}?\n{answer}! {prose(40)}"
    texts[5] = f"{items[40][1]} {prose(30)}"  # a question without its answer is no leak
    docs = spark.createDataFrame([*texts.items(), (10, texts[10]), (900, None), (None, texts[0])],
                                 "doc_id long, text string").repartition(4)
    table = spark.createDataFrame([*items, (70, None, None), (None, "x", "y"), items[0]],
                                  "item_id long, question string, answer string")
    got = find_leaks(docs, table).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == sorted(planted)
    assert find_leaks(docs, table.limit(0)).count() == 0
    assert find_leaks(docs.limit(0), table).count() == 0


def test_single_texts_are_found_with_one_word_changed(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeilnorstu", k=rng.randint(3, 8))) for _ in range(3000)]
    items, texts, expected = [], [], set()
    for i in range(40):
        words = rng.choices(vocabulary, k=9 + i)
        half = (len(words) + 1) // 2
        items.append((i, " ".join(words[:half]), " ".join(words[half:])))
        around = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(2)]
        for at in range(len(words)):
            # The changed word stands in up to five of the item's shingles.
            lost = sum(start <= at < start + 5 for start in range(len(words) - 4))
            if lost <= 0.2 * (len(words) - 4):
                expected.add((len(texts), i))
            changed = " ".join([*words[:at], "changed", *words[at + 1:]])
            texts.append(f"{around[0]} {changed} {around[1]}")
        texts += [f"{around[0]} {part} {around[1]}" for part in items[-1][1:]]  # a half is no leak
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, question string, answer string")
    got = {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, table, halved=True).collect()}
    assert got == expected


def test_scores_do_not_depend_on_the_number_of_passes(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeilnorstu", k=rng.randint(3, 8))) for _ in range(400)]
    items = [(i, " ".join(rng.choices(vocabulary[:20 + 9 * i], k=rng.randint(6, 60))),
              " ".join(rng.choices(vocabulary, k=rng.randint(1, 20)))) for i in range(40)]
    # Some words are left out, so that scores lie below 1.
    texts = [(i, f"{' '.join(q.split()[1:])} {a} {' '.join(rng.choices(vocabulary, k=50))}")
             for i, q, a in items]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(2)
    table = spark.createDataFrame(items, "item_id long, question string, answer string")

    def found():
        rows = find_leaks(docs, table, overlap=0.5).collect()
        return sorted((r["doc_id"], r["item_id"], round(r["score"], 9)) for r in rows)

    whole = found()
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 3000)
    assert len(whole) >= 30 and found() == whole


def test_short_documents_beside_a_copy_hold_nothing(spark):
    items = spark.createDataFrame([(1, "alpha beta gamma", "delta epsilon")],
                                  "item_id long, question string, answer string")
    texts = ["alpha beta gamma", "alpha beta gamma delta epsilon", "alpha", "gamma delta epsilon", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for halved in (True, False):
        assert [r["doc_id"] for r in find_leaks(docs, items, halved=halved).collect()] == [1]
