"""How many statements or commands were in progress, by day.

Spans of time are cut at midnight and turned into marks: one up where a piece
starts, one down where it ends. The running sum of the marks is the number in
progress. It is taken per key, day and minute, and a day has few minutes, so a
busy warehouse or cluster spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlharbor.operators.ordering import exclusive_running_sum, time_bucket
from sqlharbor.operators.statements import statement_wait_times, unique_statements

COMMAND_TIMEOUT_MINUTES = 20
UP_STATES = ("RUNNING", "RESIZING")
UP = 1 << 40  # weight of an up span; commands count in the bits below


def daily_marks(spans: DataFrame, keys: list[str], weight: int = 1) -> DataFrame:
    """Marks of the spans ``[start_ts, end_ts)``: keys, ``day``, ``ts`` and ``change``."""
    last_day = F.to_date(F.col("end_ts") - F.expr("INTERVAL 1 MICROSECOND"))
    pieces = spans.where("end_ts > start_ts").withColumn(
        "day", F.explode(F.sequence(F.to_date("start_ts"), last_day)))
    start = F.greatest("start_ts", F.col("day").cast("timestamp_ntz"))
    end = F.least("end_ts", F.date_add("day", 1).cast("timestamp_ntz"))
    marks = F.array(F.struct(start.alias("ts"), F.lit(weight).cast("long").alias("change")),
                    F.struct(end.alias("ts"), F.lit(-weight).cast("long").alias("change")))
    return pieces.select(*keys, "day", F.inline(marks))


def running_counts(marks: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, day and marked instant: the sum ``before`` it and its own ``change``."""
    instants = marks.groupBy(*keys, "day", "ts").agg(F.sum("change").alias("change"))
    # At most 1441 minutes a day, so one level of sums over buckets is enough.
    return exclusive_running_sum(instants.withColumn("minute", time_bucket("ts", 60)),
                                 [*keys, "day"], ["ts"], "change", "minute", "before", levels=1)


def warehouse_peak_concurrency(statements: DataFrame, polls: DataFrame,
                               warehouses: DataFrame) -> DataFrame:
    """Per warehouse and day: the most statements in progress at once, and when first.

    A statement runs from its submission to its finish, or to its last poll if
    none shows it finished. Statements without a warehouse form a group.
    """
    finished = statement_wait_times(polls).select("statement_id", "finished")
    last_poll = polls.groupBy("statement_id").agg(F.max("polled_at").alias("last_poll"))
    # The key is never NULL, so the joins on it keep statements without a warehouse.
    key = F.coalesce(F.concat(F.lit("="), "warehouse_id"), F.lit(""))
    spans = (unique_statements(statements).join(finished, "statement_id")
             .join(last_poll, "statement_id")
             .select(key.alias("key"), F.col("submitted_at").alias("start_ts"),
                     F.coalesce("finished", "last_poll").alias("end_ts")))
    count = F.col("before") + F.col("change")
    peaks = running_counts(daily_marks(spans, ["key"]), ["key"]).groupBy("key", "day").agg(
        F.max(count).alias("peak"), F.min_by("ts", F.struct(-count, "ts")).alias("peak_at"))
    named = peaks.withColumn("warehouse_id", F.when(F.col("key") != "", F.substr("key", F.lit(2))))
    return named.join(warehouses.select("warehouse_id", "max_clusters"), "warehouse_id",
                      "left").select("warehouse_id", "day", "peak", "peak_at", "max_clusters")


def seconds_while(holds_before: Column, holds_after: Column) -> Column:
    """Total seconds for which a condition holds, from its state before and after each instant."""
    time = F.unix_micros(F.col("ts").cast("timestamp")) - F.unix_micros(
        F.col("day").cast("timestamp_ntz").cast("timestamp"))
    return F.sum(time * (holds_before.cast("long") - holds_after.cast("long"))) / F.lit(1e6)


def cluster_idle_time(intervals: DataFrame, runs: DataFrame, specs: DataFrame) -> DataFrame:
    """Seconds per cluster and day that it was up, and up without a command in progress.

    ``intervals`` are the clusters' state intervals. A command without a finish
    counts until the client would have given up on it.
    """
    up = intervals.where(F.col("state").isin(*UP_STATES) & F.col("end_ts").isNotNull())
    timeout = F.col("submitted_at") + F.expr(f"INTERVAL {COMMAND_TIMEOUT_MINUTES} MINUTES")
    busy = runs.select("cluster_id", F.col("submitted_at").alias("start_ts"),
                       F.coalesce("finished_at", timeout).alias("end_ts"))
    marks = daily_marks(up, ["cluster_id"], UP).unionByName(daily_marks(busy, ["cluster_id"]))
    before, after = F.col("before"), F.col("before") + F.col("change")
    per_day = running_counts(marks, ["cluster_id"]).groupBy("cluster_id", "day").agg(
        seconds_while(before >= UP, after >= UP).alias("up_seconds"),
        seconds_while((before >= UP) & (before % UP == 0),
                      (after >= UP) & (after % UP == 0)).alias("idle_seconds"))
    return per_day.where("up_seconds > 0").join(
        specs.select("cluster_id", "cluster_name"), "cluster_id", "left").select(
        "cluster_id", "day", "cluster_name", "up_seconds", "idle_seconds")
