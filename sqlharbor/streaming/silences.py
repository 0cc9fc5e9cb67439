"""Alerts for statements that fall silent while they should still be running.

Polls of one clock hour are never more than an hour apart. So a silence can only
start at the last poll of such an hour and end at the first poll of a later one,
and these two are all that the stream has to remember of an hour. They are a
minimum and a maximum: polls may arrive late, repeated and in any order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sqlharbor.operators.ordering import seconds_between
from sqlharbor.sources.schemas import STATEMENT_POLLS
from sqlharbor.streaming import upsert_log
from sqlharbor.streaming.streams import run_to_end, stream_source, use_rocksdb_state

OPEN_STATES = ("PENDING", "RUNNING")
SILENT_SECONDS = 3600  # as long as the hours polls are grouped by
HOUR_COLUMNS = ["statement_id", "hour", "first_poll", "last_poll", "last_state"]
ALERTS = T.StructType([
    T.StructField("statement_id", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("silent_since", T.TimestampNTZType()),
    T.StructField("resumed_at", T.TimestampNTZType())])


def polled_hours(polls: DataFrame) -> DataFrame:
    """First and last poll of each statement and hour."""
    per_hour = polls.groupBy("statement_id", F.date_trunc("hour", "polled_at").alias("hour")).agg(
        F.min("polled_at").alias("first_poll"),
        F.max(F.struct("polled_at", F.upper("state").alias("state"))).alias("last"))
    return per_hour.select("statement_id", "hour", "first_poll",
                           F.col("last.polled_at").alias("last_poll"),
                           F.col("last.state").alias("last_state"))


def earliest_silences(hours: DataFrame) -> DataFrame:
    """The first silence of each statement that has one, as of the latest poll of all."""
    latest = hours.agg(F.max("last_poll").alias("latest"))  # a single row
    ordered = Window.partitionBy("statement_id").orderBy("hour")
    ends = hours.withColumn("resumed_at", F.lead("first_poll").over(ordered)).where(
        F.col("last_state").isin(*OPEN_STATES)).crossJoin(F.broadcast(latest))
    silent = ends.where(seconds_between("last_poll", F.coalesce("resumed_at", "latest")) > SILENT_SECONDS)
    first = F.min_by(F.struct(F.col("last_state").alias("state"),
                              F.col("last_poll").alias("silent_since"), "resumed_at"), "last_poll")
    return silent.groupBy("statement_id").agg(first.alias("first")).select("statement_id", "first.*")


def raised_alerts(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame:
    """The alerts that hold now, or held before a batch, from the log of their changes."""
    schema = T.StructType([*ALERTS.fields, T.StructField(upsert_log.BATCH_COLUMN, T.LongType())])
    log = spark.read.schema(schema).parquet(path)
    if before_batch is not None:
        log = log.where(F.col(upsert_log.BATCH_COLUMN) < before_batch)
    latest = log.groupBy("statement_id").agg(F.max_by(
        F.struct("state", "silent_since", "resumed_at"), upsert_log.BATCH_COLUMN).alias("now"))
    return latest.select("statement_id", "now.*").where("silent_since IS NOT NULL")


def alert_writer(out_path: str):
    """The ``foreachBatch`` function that logs which alerts a batch raises, changes or withdraws.

    A withdrawn alert is logged without a time. A batch that runs again after a
    stop compares with the alerts before it, so it logs the same changes again in
    the same place.
    """
    hours_log, alerts_log = os.path.join(out_path, "hours"), os.path.join(out_path, "alerts")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        upsert_log.write_batch(batch, hours_log, batch_id)
        now = earliest_silences(upsert_log.current_rows(spark, hours_log, ["statement_id", "hour"],
                                                        HOUR_COLUMNS))
        if batch_id == 0:
            changes = now
        else:
            was = raised_alerts(spark, alerts_log, batch_id)
            gone = was.join(now, "statement_id", "left_anti").select(
                "statement_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in ALERTS.fields[1:]])
            changes = now.subtract(was).unionByName(gone)
        upsert_log.write_batch(changes, alerts_log, batch_id)
    return write


def run_silence_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the polls in ``source`` to their end; returns the alerts that hold then."""
    use_rocksdb_state(spark)
    polls = stream_source(spark, source, STATEMENT_POLLS, max_files_per_trigger)
    run_to_end(polled_hours(polls), alert_writer(out_path), checkpoint)
    return raised_alerts(spark, os.path.join(out_path, "alerts"))
