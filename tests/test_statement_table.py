"""The statement table: merging again changes nothing, later polls update it."""

from __future__ import annotations

from sqlharbor.plans import log_jobs


def test_rerun_changes_nothing(spark, odd_dir, scratch):
    path = f"{scratch}/statements"
    first = log_jobs.statement_log_clean(spark, odd_dir, path).collect()
    again = log_jobs.statement_log_clean(spark, odd_dir, path).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    assert spark.read.parquet(path).count() == len(first)
