"""Made-up documents with the oddities that corpora hold."""

from __future__ import annotations

SHARED = "This made-up license line stands in very many documents."
PASSAGE = "a passage of quite ordinary words that several of these documents repeat in full length"
ODD_TEXTS = [
    None, "", " ", "\n\n", "x", "123 456", "¿!? ...", SHARED, f"\t{SHARED.upper()} \r\n{SHARED}",
    f"{SHARED}\nown line one", f"one\n{SHARED}\n\n{SHARED}\ntwo", f"{SHARED}\n", f"été {PASSAGE} ß",
    f"{PASSAGE}.", f"Start {PASSAGE} end", f"Start {PASSAGE} end", "word " * 3000, "y" * 5000,
    "two words", "\x0b vertical\x0cfeeds \x1f and others here", "😀 " * 30,
    " ".join(f"w{i}" for i in range(20_000)),
]


def odd_documents(spark):
    """Rows with clashing extra columns, a NULL id and a row given twice."""
    rows = [(i * 3 + 1, t, "kept", "a note") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[9], (None, SHARED, "kept", "a note")]
    return spark.createDataFrame(
        rows, "doc_id long, text string, score string, bits string").repartition(3)


def table_documents(spark, table_dir):
    return spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
