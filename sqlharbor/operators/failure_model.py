"""Predicting whether a statement will fail from its text, warehouse and user.

Features are built with column expressions: the lower-cased SQL text split
into word tokens, adjacent word pairs, and one token each for the warehouse
and the submitting user. They are hashed into a fixed-width sparse vector
(``HashingTF``), so there is no vocabulary to collect and unseen users or
warehouses need no refit. A logistic regression (Spark ML, trained by
distributed gradient descent over the executors' partitions) learns the
failure probability.

Only statements with a final outcome are learnt from: SUCCEEDED is a
success, FAILED a failure; pending, running, cancelled and closed
statements carry no outcome. The split is by time: the model learns from
statements submitted before the ``train_share`` quantile of submission time
and is judged on the later ones, as it would be used on new statements.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTCOMES = ("SUCCEEDED", "FAILED")
HASH_FEATURES = 1 << 18


def statement_tokens(text: Column, warehouse: Column, user: Column) -> Column:
    """Word tokens, adjacent word pairs and the warehouse and user tokens."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^a-z0-9_]+"),
                     lambda w: w != F.lit(""))
    pairs = F.filter(F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                                lambda a, b: F.concat_ws(" ", a, b)),
                     lambda p: p.contains(" "))
    tags = F.array(F.concat(F.lit("warehouse="), F.coalesce(warehouse, F.lit("?"))),
                   F.concat(F.lit("user="), F.coalesce(user, F.lit("?"))))
    return F.concat(words, pairs, tags)


def labelled_statements(clean_log: DataFrame) -> DataFrame:
    """Statements with a final outcome, their tokens and ``label`` (1.0 = failed)."""
    done = clean_log.where(F.col("final_state").isin(*OUTCOMES))
    return done.select(
        "statement_id", "submitted_at", "warehouse_id", "submitted_by",
        statement_tokens(F.col("sql_text"), F.col("warehouse_id"), F.col("submitted_by"))
        .alias("tokens"),
        (F.col("final_state") == F.lit("FAILED")).cast("double").alias("label"))


def time_split(labelled: DataFrame, train_share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """(earlier, later) statements split at a quantile of submission time.

    The quantile is estimated with ``approxQuantile`` (a mergeable sketch),
    so only one number reaches the driver.
    """
    seconds = F.unix_timestamp(F.col("submitted_at").cast("timestamp"))
    [cut] = labelled.select(seconds.alias("s")).approxQuantile("s", [train_share], 0.001)
    earlier = seconds <= F.lit(cut)
    return labelled.where(earlier), labelled.where(~earlier)


def failure_pipeline(reg_param: float = 0.001, max_iter: int = 100) -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_FEATURES,
                  binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=max_iter),
    ])


def fit_failure_model(train: DataFrame, **params) -> PipelineModel:
    return failure_pipeline(**params).fit(train)


def predicted_failures(model: PipelineModel, statements: DataFrame,
                       threshold: float = 0.5) -> DataFrame:
    """Per statement: the failure probability and whether it is predicted to fail."""
    scored = model.transform(statements)
    p = vector_to_array("probability")[1]
    return scored.select("statement_id", "submitted_at", "warehouse_id", "submitted_by",
                         (F.col("label") == F.lit(1.0)).alias("failed"),
                         p.alias("failure_probability"),
                         (p >= F.lit(threshold)).alias("predicted_failure"))


def held_out_auc(model: PipelineModel, test: DataFrame) -> float:
    """Area under the ROC curve of the model on held-out statements."""
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
