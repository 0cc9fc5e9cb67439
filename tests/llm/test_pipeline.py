"""Every pipeline stage on documents with oddities, and what its decision does."""

from __future__ import annotations

import corpus_pipeline
from documents import odd_documents
from pyspark.sql import functions as F


def test_stages_keep_columns_and_clean_documents(spark, small_dir):
    docs = odd_documents(spark).withColumns(
        {"lang": F.lit("en"), "source": F.lit(None).cast("string"), "n_chars": F.lit(0).cast("long")})
    given = {r["doc_id"]: r["text"] for r in docs.collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small_dir)
        assert out.columns == docs.columns
        kept[name] = {r["doc_id"]: r["text"] for r in out.collect()}
        assert stage(spark, docs.limit(0), small_dir).count() == 0
    letters = {i for i, t in given.items() if t and any(map(str.isalpha, t))}
    assert set(kept["language ID"]) == letters
    assert set(kept["line dedup"]) == set(given)
    assert kept["decontamination"] == given
    copies = sorted(i for i, t in given.items() if t and t.startswith("Start "))
    assert copies[0] in kept["near duplicates"] and copies[1] not in kept["near duplicates"]


def test_packing_lays_out_every_document(spark, small_dir):
    docs = odd_documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    packed = corpus_pipeline.pack(spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 1024


def test_unlabelled_documents_stay(spark, small_dir):
    docs = odd_documents(spark).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, docs, small_dir).count() == docs.count()


def test_driver_gathers_no_ids_of_copies(spark, monkeypatch):
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "doc_id long, component_id long")
    monkeypatch.setattr(corpus_pipeline, "near_duplicate_groups", lambda docs, shingle: groups)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, groups.select("doc_id"), "")
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
    assert {r["doc_id"] for r in kept.collect()} == {1, 3}
