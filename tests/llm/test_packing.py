"""Packed sequences against the tokenizer's own ids."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from documents import ODD_TEXTS, odd_documents
from tokenizers import Tokenizer

from sqlharbor.llm.packing import pack_documents


def test_pieces_rebuild_every_document(spark):
    folder, length = os.environ["TOKENIZER_DIR"], 64
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    docs = odd_documents(spark).where("doc_id is not null").dropDuplicates()
    rows = pack_documents(docs, folder, length).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
        assert zlib.crc32(np.array(r["ids"], "<u4")) == r["ids_crc32"]
    for i, text in enumerate(ODD_TEXTS):
        own = sorted(pieces[i * 3 + 1], key=lambda r: r["start"])
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [x for r in own for x in r["ids"]] == ids
        assert [r["start"] for r in own] == list(np.cumsum([0, *(r["length"] for r in own)])[:-1])
        assert {r["doc_tokens"] for r in own} == {len(ids)}
    assert sorted(sequences) == list(range(len(sequences)))
    for number, own in sequences.items():
        own.sort(key=lambda r: r["offset"])
        filled = sum(r["length"] for r in own)
        assert [r["offset"] for r in own] == list(np.cumsum([0, *(r["length"] for r in own)])[:-1])
        assert filled == length or number == len(sequences) - 1


def test_repeated_rows_null_ids_and_no_rows(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = odd_documents(spark)
    starts = pack_documents(docs, folder, with_ids=False).where("start = 0")
    assert starts.count() == docs.count()
    assert pack_documents(docs.limit(0), folder).count() == 0


def test_added_tokens_in_a_text_get_their_own_id(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["<|endoftext|>", "one  <|endoftext|>  two\n<|endoftext|><|endoftext|>", "<|endoftext |>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["ids"] for r in pack_documents(docs.coalesce(1), folder).collect()}
    assert got == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0]
                   for i, t in enumerate(texts)}
    assert got[0] == [50256, 0]


def test_very_long_white_space(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b", "a" + " " * 1999 + "b <|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n"], r["doc_tokens"]) for r in pack_documents(docs, folder, with_ids=False)
           .groupBy("doc_id", "doc_tokens").agg({"length": "sum"}).toDF("doc_id", "doc_tokens", "n").collect()}
    assert got == {i: (n, n) for i, t in enumerate(texts)
                   for n in [len(tokenizer.encode(t, add_special_tokens=False).ids) + 1]}
