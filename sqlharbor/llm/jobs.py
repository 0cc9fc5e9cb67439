"""Corpus preparation jobs: each takes ``(spark, table_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlharbor.llm.chat_format import format_conversations, read_back
from sqlharbor.llm.decontamination import find_leaks
from sqlharbor.llm.html_extract import extract_main_text, sample_words, train_labeller
from sqlharbor.llm.language_id import fit_language_model, identify_languages
from sqlharbor.llm.line_dedup import drop_shared_lines
from sqlharbor.llm.odd_sketch import near_duplicate_sets
from sqlharbor.llm.packing import pack_documents
from sqlharbor.llm.quality import judge_quality
from sqlharbor.llm.secret_scan import find_secrets, spans_text
from sqlharbor.llm.simhash import near_duplicate_groups
from sqlharbor.llm.substring_dedup import drop_repeated_passages

HELD_OUT_FOLDS = 5
SIMHASH_SHINGLE = 3
SET_SHINGLE = 4
SEQUENCE_TOKENS = 1024


def table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of them."""
    docs = table(spark, table_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")),
                                 F.lit(HELD_OUT_FOLDS)) == 0, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"),
                              model).drop("text")


def benchmark_items(spark: SparkSession, table_dir: str) -> DataFrame:
    """Test items as question and answer: the first and the second half of an item's words."""
    words = F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")
    half = F.ceil(F.size(words) / 2).cast("int")
    return table(spark, table_dir, "benchmark").select(
        "item_id", F.array_join(F.slice(words, F.lit(1), half), " ").alias("question"),
        F.array_join(F.slice(words, half + 1, F.size(words)), " ").alias("answer"))


def benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents that contain a test item, with the item and how much of it they hold."""
    return find_leaks(table(spark, table_dir, "documents"), benchmark_items(spark, table_dir),
                      halved=True)


def shared_line_removal(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document its lines, those dropped as shared, and a digest of the text that stays."""
    kept = drop_shared_lines(table(spark, table_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def repeated_passage_removal(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document the bytes removed as repeated, and a digest of those that stay."""
    kept = drop_repeated_passages(table(spark, table_dir, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, table_dir, "documents"), shingle=SIMHASH_SHINGLE)


def near_duplicate_shingle_sets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Group of every document by the words it shares with others, and whether it stands for the group."""
    return near_duplicate_sets(table(spark, table_dir, "documents"), shingle=SET_SHINGLE)


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    docs = table(spark, table_dir, "documents").select("doc_id", "text")
    return judge_quality(docs).drop("text")


def document_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of those known by form, and all places."""
    found = find_secrets(table(spark, table_dir, "documents").select("doc_id", "text"))
    by_form = F.filter("secrets", lambda s: s["kind"] < 3)

    def count(kind: int):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"),
                        count(2).alias("n_hex"),
                        F.sha2(spans_text(by_form).cast("binary"), 256).alias("base_sha256"),
                        spans_text(F.col("secrets")).alias("spans"))


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_documents(table(spark, table_dir, "documents"), os.environ["TOKENIZER_DIR"],
                          SEQUENCE_TOKENS, with_ids=False)


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, table_dir, "pages")
    model = train_labeller(sample_words(pages, "html"))
    return extract_main_text(pages.select("page_id", "url", "html"), model).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations into training windows and report what reads back from them."""
    return read_back(format_conversations(turns, os.environ["TOKENIZER_DIR"]))
