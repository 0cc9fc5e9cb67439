"""Packing tokenized documents into fixed-length training sequences.

Documents are laid end to end, each closed by an end token, and the stream is
cut every ``length`` tokens. Where a document starts in that stream is a prefix
sum taken in two passes: while tokenizing, every stored part of the corpus
counts the tokens before each of its documents; a running sum over the totals
of the parts then gives each part its first offset. Only the last sequence can
be short, so next to nothing is padded.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sqlharbor.llm.staging import staged

# How the byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"  # names the added tokens, which the rank file lacks
LONG_GAP = re.compile(r"\s{2000}")
FLUSH_TOKENS = 1 << 20


class Encoder:
    """The byte-level BPE encoder whose files lie in ``tokenizer_dir``, with its added tokens.

    The fast implementation fails on very long runs of white space, so texts with one go through
    the other, which gives the same ids.
    """

    def __init__(self, tokenizer_dir: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        path = os.path.join(tokenizer_dir, TOKENIZER_FILE)
        with open(path, encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self._fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                       special_tokens=added)
        self._robust = functools.cache(lambda: Tokenizer.from_file(path))

    def encode(self, text: str) -> list[int]:
        if LONG_GAP.search(text):
            return self._robust().encode(text, add_special_tokens=False).ids
        return self._fast.encode(text, allowed_special="all")


def tokenize(docs: DataFrame, tokenizer_dir: str, doc_id: str = "doc_id", text: str = "text",
             end_id: int = 0) -> DataFrame:
    """Token ids of each whole text, and the tokens before it in its partition.

    An added token such as ``<|endoftext|>`` that stands in a text gets its single id.
    Ids are stored as 16-bit integers, which the vocabulary of about 50,000 fits.
    """
    source = docs.select(F.col(doc_id).cast("long"), F.coalesce(F.col(text), F.lit("")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = Encoder(tokenizer_dir), TaskContext.get().partitionId(), 0
        rows: list[tuple] = []
        held = 0

        def flush() -> pa.RecordBatch:
            keys, starts, sizes, ids = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * len(rows), pa.int32()), pa.array(keys, pa.int64()),
                 pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(ids, pa.binary())], ["part", "doc_id", "before", "tokens", "ids"])

        for b in batches:
            for key, value in zip(b.column(0).to_pylist(), b.column(1)):
                ids = encoder.encode(value.as_py())
                ids.append(end_id)
                rows.append((key, before, len(ids), np.array(ids, dtype="<u2").tobytes()))
                before += len(ids)
                held += len(ids)
                if held >= FLUSH_TOKENS:
                    yield flush()
                    rows, held = [], 0
        if rows:
            yield flush()

    return source.mapInArrow(encode,
                             "part int, doc_id long, before long, tokens long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_dir: str, length: int = 1024,
                   doc_id: str = "doc_id", text: str = "text", end_id: int = 0,
                   with_ids: bool = True) -> DataFrame:
    """Cut the token stream of all documents into sequences; one row per piece.

    A piece is the part of a document that lies in one sequence: ``start``
    tokens of the document come before it, and it begins at ``offset`` of
    sequence ``sequence_id``. ``padded_length`` is the length the sequence is
    stored at: ``length``, except that a short last sequence whose size is a
    power of two stays as it is. ``ids`` holds the piece's tokens on request.

    NULL and empty texts are a lone end token. Rows with a NULL or repeated
    id are packed like any other. An empty table gives no rows.
    """
    tokens = staged(tokenize(docs, tokenizer_dir, doc_id, text, end_id), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("tokens").alias("part_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding,
                                                    Window.unboundedFollowing)
    # One row per stored part, so its size is the number of write tasks.
    bases = totals.select("part", F.coalesce(F.sum("part_tokens").over(earlier),
                                             F.lit(0)).alias("base"),
                          F.sum("part_tokens").over(everything).alias("stream"))
    placed = tokens.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("before")).alias("at"), "tokens", "stream", "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for low in range(0, b.num_rows, 1000):
                yield pieces(b.slice(low, 1000), length, with_ids)

    return placed.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, "
                             "doc_tokens long, sequence_id long, offset long, padded_length long"
                             + ", ids array<int>" * with_ids)


def pieces(rows: pa.RecordBatch, length: int, with_ids: bool) -> pa.RecordBatch:
    """Cut each document of a batch where the stream crosses a multiple of ``length``."""
    at, tokens, stream = (rows.column(i).to_numpy() for i in (1, 2, 3))
    first = at // length
    counts = (at + tokens - 1) // length - first + 1
    doc = np.repeat(np.arange(len(at)), counts)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    sequence = first[doc] + nth
    begin = np.maximum(sequence * length, at[doc])
    end = np.minimum((sequence + 1) * length, (at + tokens)[doc])
    filled = np.minimum(length, stream[doc] - sequence * length)
    padded = np.where(filled & (filled - 1), length, filled)
    ids = np.frombuffer(b"".join(rows.column(4).to_pylist()), dtype="<u2").astype("<u4")
    shift = (np.cumsum(tokens) - tokens - at)[doc]
    sums = [zlib.crc32(ids[a:b]) for a, b in zip((begin + shift).tolist(), (end + shift).tolist())]
    columns = [rows.column(0).take(pa.array(doc)), pa.array(begin - at[doc]),
               pa.array(end - begin), pa.array(sums, pa.int64()), pa.array(tokens[doc]),
               pa.array(sequence), pa.array(begin - sequence * length), pa.array(padded)]
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
             "padded_length"]
    if with_ids:
        bounds = np.append(begin + shift, len(ids)).astype(np.int32)
        columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.astype(np.int32))))
        names.append("ids")
    return pa.RecordBatch.from_arrays(columns, names)
