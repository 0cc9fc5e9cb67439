"""Language identification judged on documents it did not learn from."""

from __future__ import annotations

from documents import odd_documents

from sqlharbor.llm.language_id import fit_language_model, identify_languages


def test_held_out_accuracy(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = "crc32(cast(doc_id as string)) % 5 = 0"
    model = fit_language_model(docs.where(f"not {held_out}"))
    rows = identify_languages(docs.where(held_out), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.97 * len(rows)
    found = {r["text"]: r for r in identify_languages(odd_documents(spark), model).collect()}
    for text in (None, "", "\n\n", "123 456", "¿!? ..."):
        assert (found[text]["lang_pred"], found[text]["score"]) == ("und", 0.0)
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert identify_languages(docs.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    docs = odd_documents(spark).selectExpr("*", "cast(null as string) lang")
    assert fit_language_model(docs) is None
    assert {r["lang_pred"] for r in identify_languages(docs, None).collect()} == {"und"}
