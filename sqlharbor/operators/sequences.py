"""Sequences of queries that users run again and again, one after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sqlharbor.operators.ordering import (exclusive_running_sum, number_rows, previous_row,
                                          seconds_between, time_bucket)
from sqlharbor.operators.statements import SESSION_GAP_SECONDS, fingerprinted_statements

LONGEST = 5
BLOCK = 10_000  # statements of a user looked at together
PRINT_BYTES = 32


def numbered_statements(statements: DataFrame, gap_seconds: int) -> DataFrame:
    """Each user's statements in order: ``place``, ``session`` and the fingerprint in bytes."""
    log = fingerprinted_statements(statements).select(
        "submitted_by", "submitted_at", "seq", "statement_id",
        F.unhex("fingerprint").alias("print"), time_bucket("submitted_at", 3600).alias("hour"))
    user, order = ["submitted_by"], ["submitted_at", "seq", "statement_id"]
    log = previous_row(log, user, order, "hour", ["submitted_at"], "before")
    pause = seconds_between("before.submitted_at", "submitted_at")
    log = log.withColumn("starts", F.coalesce(pause > gap_seconds, F.lit(True)).cast("int"))
    log = exclusive_running_sum(log, user, order, "starts", "hour", "session")
    return number_rows(log, user, order, "hour", "place").select(
        "submitted_by", "place", (F.col("session") + F.col("starts")).alias("session"), "print")


def frequent_statement_sequences(statements: DataFrame, min_sessions: int = 2,
                                 gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Runs of 2 to 5 neighbouring query shapes that at least ``min_sessions`` sessions hold.

    A user's log is cut into blocks. The first statements of a block are also given
    to the one before, which needs them to complete its last sequences, so that a
    user with most of the log spreads over many tasks.
    """
    log = numbered_statements(statements, gap_seconds)
    own = F.floor(F.col("place") / BLOCK)
    also = F.floor((F.col("place") - (LONGEST - 1)) / BLOCK)
    placed = log.withColumn("own", own).withColumn(
        "block", F.explode(F.array_distinct(F.array(own, also)))).where("block >= 0")
    ahead = Window.partitionBy("submitted_by", "block").orderBy("place").rowsBetween(0, LONGEST - 1)
    near = placed.withColumn("near", F.collect_list(F.struct("session", "print")).over(ahead)).where(
        "own = block")
    prints = F.filter("near", lambda x: x["session"] == F.col("session"))["print"]
    runs = F.transform(F.sequence(F.lit(2), F.size("prints")), lambda n: F.aggregate(
        F.slice("prints", 1, n), F.lit(b""), lambda done, x: F.concat(done, x)))
    found = near.select("submitted_by", "session", prints.alias("prints")).where(
        F.size("prints") > 1).select("submitted_by", "session", F.explode(runs).alias("run"))
    # A session has one user, so counting in steps needs no distinct sets.
    total = (found.groupBy("run", "submitted_by", "session").agg(F.count("*").alias("occurrences"))
             .groupBy("run", "submitted_by").agg(F.count("*").alias("sessions"),
                                                 F.sum("occurrences").alias("occurrences"))
             .groupBy("run").agg(F.sum("sessions").alias("sessions"), F.count("*").alias("users"),
                                 F.sum("occurrences").alias("occurrences"))
             .where(F.col("sessions") >= min_sessions))
    spaced = F.regexp_replace(F.lower(F.hex("run")), f"(.{{{2 * PRINT_BYTES}}})(?=.)", "$1 ")
    length = (F.octet_length("run") / PRINT_BYTES).cast("int")
    return total.select(spaced.alias("sequence"), length.alias("length"), "sessions", "users",
                        "occurrences")
