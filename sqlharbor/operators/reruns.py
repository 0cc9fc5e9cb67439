"""Comparing the stored results of SQL texts that were run more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlharbor.operators.decode import chunks_joined, ordered_manifests
from sqlharbor.operators.ordering import previous_row, time_bucket

DAY_SECONDS = 86_400


def rerun_result_changes(statements: DataFrame, chunks: DataFrame, manifests: DataFrame) -> DataFrame:
    """What changed in the result of each rerun since the run of the same text before it.

    Every row of a result counts for its own run and against the next one, so a run is compared
    by sums, whatever the order of its rows. Columns: statement_id, previous_id, same_header,
    rows_added, rows_removed.
    """
    columns = ordered_manifests(manifests)
    runs = statements.select("statement_id", "submitted_at", F.sha2("sql_text", 256).alias("text_key")
                             ).dropDuplicates(["statement_id"]).join(
        columns.select("statement_id"), "statement_id", "left_semi").withColumn(
        "day", time_bucket("submitted_at", DAY_SECONDS))
    pairs = previous_row(runs, ["text_key"], ["submitted_at", "statement_id"], "day", ["statement_id"],
                         "previous").where("previous is not null").select(
        "statement_id", F.col("previous.statement_id").alias("previous_id"))
    part = F.explode(F.array(F.struct(F.col("statement_id").alias("source"), F.lit(1).alias("sign")),
                             F.struct(F.col("previous_id").alias("source"), F.lit(-1).alias("sign"))))
    uses = pairs.select("statement_id", part.alias("p")).groupBy(F.col("p.source").alias("source")).agg(
        F.collect_list(F.struct(F.col("statement_id").alias("run"), "p.sign")).alias("uses"))
    used = columns.join(uses.withColumnRenamed("source", "statement_id"), "statement_id")
    # A row's digest covers its cells as text in output order, NULL like empty text.
    cells = F.transform("cols", lambda c: F.coalesce(F.get("row", c["position"]), F.lit("")))
    rows = chunks_joined(chunks, used).select("cols", "uses", F.explode("data_array").alias("row")).select(
        "uses", F.unhex(F.sha2(F.to_json(cells), 256)).alias("row_key"))
    balance = rows.select("row_key", F.inline("uses")).groupBy("run", "row_key").agg(
        F.sum("sign").alias("more"))
    changes = balance.groupBy(F.col("run").alias("statement_id")).agg(
        F.sum(F.greatest("more", F.lit(0))).alias("added"),
        F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("removed"))
    names = columns.select("statement_id", F.col("cols.name").alias("names"))
    earlier = names.select(F.col("statement_id").alias("previous_id"), F.col("names").alias("old_names"))
    return (pairs.join(names, "statement_id").join(earlier, "previous_id")
            .join(changes, "statement_id", "left").select(
        "statement_id", "previous_id", F.col("names").eqNullSafe(F.col("old_names")).alias("same_header"),
        F.coalesce("added", F.lit(0)).cast("long").alias("rows_added"),
        F.coalesce("removed", F.lit(0)).cast("long").alias("rows_removed")))
