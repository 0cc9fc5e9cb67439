"""Pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, table_dir)``, works on all documents its
predecessor kept, and returns the columns of ``documents``; the last returns
packed sequences. ``run`` writes every stage's result to the shared checkpoint
folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlharbor.llm.decontamination import find_leaks
from sqlharbor.llm.jobs import SEQUENCE_TOKENS, SIMHASH_SHINGLE, benchmark_items, table
from sqlharbor.llm.language_id import UNDETERMINED, fit_language_model, identify_languages
from sqlharbor.llm.line_dedup import drop_shared_lines
from sqlharbor.llm.packing import pack_documents
from sqlharbor.llm.simhash import near_duplicate_groups
from sqlharbor.llm.staging import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents without any language: those with no letter in their text.

    If no document has a ``lang`` to learn from, nothing can be told and all stay.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs
    found = identify_languages(docs, model)
    return found.where(F.col("lang_pred") != UNDETERMINED).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one of them."""
    return drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(
        docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_duplicate_groups(docs, shingle=SIMHASH_SHINGLE)
    others = groups.where("doc_id != component_id").select("doc_id")
    # A shuffled join: in a corpus full of copies the driver would gather most ids to broadcast them.
    return docs.join(others.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that contain a test item."""
    leaks = find_leaks(docs, benchmark_items(spark, table_dir), halved=True)
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Tokenize the remaining documents and lay them out in training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"], SEQUENCE_TOKENS)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``table_dir``; returns packed pieces with their tokens."""
    docs = table(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, table_dir), name.replace(" ", "-"))
    return docs
