"""Quality counts against plain loops, and the compression bands on made-up noise."""

from __future__ import annotations

import base64
import random
import re

import pytest
from documents import odd_documents, table_documents

from sqlharbor.llm.quality import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = {}
    for w in windows:
        count[w] = count.get(w, 0) + 1
    inside = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside), failed)


@pytest.mark.parametrize("source", ["made", "odd"])
def test_counts_match_plain_loops(spark, odd_dir, source):
    docs = odd_documents(spark) if source == "made" else table_documents(spark, odd_dir)
    got = judge_quality(docs).select("text", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                     "n_repeat_words", "base_failed", "kept").collect()
    assert len(got) == docs.count()
    for text, *figures, kept in got:
        assert tuple(figures) == expected(text), text
        assert not (kept and figures[-1])
    assert judge_quality(docs.limit(0)).count() == 0


def test_bands_reject_noise_and_repetition(spark):
    # Made-up texts: random words pass, encoded random bytes and near-repeats don't.
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(900)]
    prose = " ".join(rng.choices(vocabulary, k=900))
    noise = base64.b85encode(rng.randbytes(6000)).decode()
    noise = " ".join(noise[i:i + 60] for i in range(0, len(noise), 60))
    repeats = " ".join(f"temperature measured {i} degrees" for i in range(900))
    docs = spark.createDataFrame([(1, prose), (2, noise), (3, repeats)], "doc_id long, text string")
    got = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in judge_quality(docs).collect()}
    assert got == {1: (False, True), 2: (False, False), 3: (False, False)}


def test_a_last_chunk_of_any_length_passes(spark):
    # Made-up prose, cut so that one to three bytes are left for the last chunk.
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(900)]
    prose = " ".join(rng.choices(vocabulary, k=3000))
    texts = [(prose[:size],) for whole in (4096, 8192) for size in range(whole, whole + 4)]
    got = judge_quality(spark.createDataFrame(texts, "text string")).collect()
    assert [(len(r["text"]), r["n_bad_chunks"], r["kept"]) for r in got] == [
        (len(t), 0, True) for t, in texts]
