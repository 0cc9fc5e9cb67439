"""The failure model is judged on later statements it never saw in training."""

from __future__ import annotations

from sqlharbor.operators import failure_model as FM
from sqlharbor.operators import statements as S
from sqlharbor.plans import log_jobs
from sqlharbor.sources.tables import read_table


def _labelled(spark, table_dir):
    clean = S.statement_log_clean(read_table(spark, table_dir, "statements"),
                                  read_table(spark, table_dir, "statement_polls"))
    return FM.labelled_statements(clean)


def test_time_split_is_disjoint_and_ordered(spark, sf_dir):
    train, test = FM.time_split(_labelled(spark, sf_dir))
    latest_train = train.agg({"submitted_at": "max"}).first()[0]
    earliest_test = test.agg({"submitted_at": "min"}).first()[0]
    assert latest_train < earliest_test
    assert train.join(test, "statement_id").count() == 0


def test_held_out_auc_and_accuracy_beat_baseline(spark, sf_dir):
    train, test = FM.time_split(_labelled(spark, sf_dir))
    model = FM.fit_failure_model(train)
    assert FM.held_out_auc(model, test) > 0.9
    scored = FM.predicted_failures(model, test)
    n = scored.count()
    accuracy = scored.where("failed = predicted_failure").count() / n
    majority = max(scored.where("failed").count(), scored.where("NOT failed").count()) / n
    assert accuracy > majority


def test_tokens_carry_words_pairs_and_tags(spark):
    df = spark.createDataFrame([("SELECT a FROM t", "w1", None)],
                               "sql_text string, warehouse_id string, submitted_by string")
    [row] = df.select(FM.statement_tokens(df.sql_text, df.warehouse_id, df.submitted_by)
                      .alias("t")).collect()
    assert row.t == ["select", "a", "from", "t", "select a", "a from", "from t",
                     "warehouse=w1", "user=?"]


def test_job_scores_only_statements_with_an_outcome(spark, odd_dir, scratch):
    scored = log_jobs.statement_failure_model(spark, odd_dir, scratch + "/model")
    assert scored.columns == ["statement_id", "submitted_at", "warehouse_id", "submitted_by",
                              "failed", "failure_probability", "predicted_failure"]
    assert scored.where("failure_probability < 0 OR failure_probability > 1").count() == 0
    assert scored.select("statement_id").distinct().count() == scored.count()
