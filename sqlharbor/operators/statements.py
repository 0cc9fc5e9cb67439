"""Jobs over the statement log and its status polls.

The statement log is redelivered: copies of a statement share its
``statement_id`` and are identical, so every job starts from one row per id.
Status polls are also redelivered; a copy shares ``(statement_id,
polled_at)`` with its original. Aggregates that are insensitive to copies
(least, greatest, first by time) are computed on the raw polls, which saves a
deduplicating shuffle; counts are taken over distinct keys.

One warehouse receives a large share of the statements. Grouping by
warehouse therefore always aggregates partially on the map side first, and
distinct counts are planned by Catalyst as an expand over the distinct
column, which spreads the hot warehouse over many reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlharbor.functions.sqltext import fingerprint, normalized_sql
from sqlharbor.operators.ordering import (exclusive_running_sum, previous_row, seconds_between,
                                          time_bucket)

TERMINAL_STATES = ("SUCCEEDED", "FAILED", "CANCELED", "CLOSED")
SESSION_GAP_SECONDS = 30 * 60


def unique_statements(statements: DataFrame) -> DataFrame:
    """One row per statement_id; copies are identical, so any one is kept."""
    return statements.dropDuplicates(["statement_id"])


def latest_poll_states(polls: DataFrame) -> DataFrame:
    """Per statement: the upper-cased state and time of its latest poll.

    Latest means the greatest polled_at; ties go to the greatest ingested_at,
    then the greatest upper-cased state. ``polls`` counts distinct polled_at.
    """
    upper = F.upper("state")
    return polls.groupBy("statement_id").agg(
        F.max_by(F.struct(upper.alias("state"), F.col("polled_at")),
                 F.struct("polled_at", "ingested_at", upper)).alias("_last"),
        F.count_distinct("polled_at").alias("polls")
    ).select("statement_id", F.col("_last.state").alias("state"),
             F.col("_last.polled_at").alias("polled_at"), F.col("polls").cast("long"))


def statement_log_clean(statements: DataFrame, polls: DataFrame) -> DataFrame:
    """One row per logged statement with the final state from its polls."""
    latest = latest_poll_states(polls).select(
        "statement_id", F.col("state").alias("poll_state"), F.col("polled_at").alias("final_at"))
    log = unique_statements(statements)
    return (log.join(latest, "statement_id", "left")
            .select(*log.columns,
                    F.coalesce(F.col("poll_state"), F.upper("state")).alias("final_state"),
                    "final_at"))


def statement_wait_times(polls: DataFrame) -> DataFrame:
    """Per statement: first poll, start, finish, final state and phase lengths."""
    upper = F.upper("state")
    terminal = upper.isin(*TERMINAL_STATES)
    per = polls.groupBy("statement_id").agg(
        F.min("polled_at").alias("first_poll"),
        F.min(F.when(upper == F.lit("RUNNING"), F.col("polled_at"))).alias("started"),
        F.min_by(F.when(terminal, F.struct(F.col("polled_at").alias("at"), upper.alias("s"))),
                 F.when(terminal, F.struct(F.col("polled_at"), upper))).alias("_fin"))
    # min_by skips NULL orderings, so _fin is the earliest terminal poll.
    finished = F.col("_fin.at")
    pending_end = F.coalesce(F.col("started"), finished)
    return per.select(
        "statement_id", "first_poll", "started", finished.alias("finished"),
        F.col("_fin.s").alias("final_state"),
        seconds_between(F.col("first_poll"), pending_end).alias("pending_seconds"),
        seconds_between(F.col("started"), finished).alias("running_seconds"))


def top_slowest_statements(polls: DataFrame, statements: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` statements with the longest time from first poll to finish."""
    waits = statement_wait_times(polls).where(F.col("finished").isNotNull()).select(
        "statement_id", "final_state",
        seconds_between("first_poll", "finished").alias("total_seconds"))
    # Top-k before the join: only n rows meet the log.
    top = waits.orderBy(F.desc("total_seconds"), F.asc("statement_id")).limit(n)
    log = unique_statements(statements).select("statement_id", "warehouse_id", "sql_text")
    ranked = top.join(log, "statement_id", "left")
    # At most n rows remain, so ranking them in one group is bounded.
    ordered = ranked.select(F.struct(F.lit(0) - F.col("total_seconds"), "statement_id",
                                     "warehouse_id", "total_seconds", "final_state",
                                     "sql_text").alias("r"))
    listed = ordered.agg(F.sort_array(F.collect_list("r")).alias("rs"))
    return listed.select(F.posexplode("rs").alias("i", "r")).select(
        (F.col("i") + F.lit(1)).cast("int").alias("rank"), "r.statement_id", "r.warehouse_id",
        "r.total_seconds", "r.final_state", "r.sql_text")


def stuck_statements(polls: DataFrame, statements: DataFrame, idle_seconds: int = 3600) -> DataFrame:
    """Statements last seen pending or running and idle for over ``idle_seconds``."""
    as_of = polls.select(F.max("polled_at")).scalar()  # stays in Spark: Python would shift its time zone
    idle = seconds_between(F.col("polled_at"), as_of)
    latest = latest_poll_states(polls)
    stuck = (latest.where(F.col("state").isin("PENDING", "RUNNING"))
             .withColumn("idle_seconds", idle)
             .where(F.col("idle_seconds") > F.lit(float(idle_seconds))))
    log = unique_statements(statements).select("statement_id", "warehouse_id", "submitted_by")
    return stuck.join(log, "statement_id", "left").select(
        "statement_id", "state", F.col("polled_at").alias("last_poll"), "idle_seconds",
        "warehouse_id", "submitted_by")


def warehouse_daily_usage(statements: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Statements, outcomes and distinct users per warehouse and day."""
    log = unique_statements(statements)
    s = F.upper("state")
    per = log.groupBy("warehouse_id", F.to_date("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("statements"),
        F.count(F.when(s.isin("SUCCEEDED", "CLOSED"), 1)).alias("succeeded"),
        F.count(F.when(s == F.lit("FAILED"), 1)).alias("failed"),
        F.count(F.when(s == F.lit("CANCELED"), 1)).alias("canceled"),
        F.count(F.when(s.isNull() | ~s.isin("SUCCEEDED", "CLOSED", "FAILED", "CANCELED"), 1))
        .alias("other"),
        F.count_distinct("submitted_by").alias("users"))
    names = warehouses.select("warehouse_id", "name")
    return per.join(names, "warehouse_id", "left").select(
        "warehouse_id", "day", "name",
        *[F.col(c).cast("long") for c in ("statements", "succeeded", "failed", "canceled",
                                          "other", "users")])


def error_code_summary(statements: DataFrame) -> DataFrame:
    """Failed statements per error code: counts, reach and the commonest message."""
    failed = (unique_statements(statements).where(F.upper("state") == F.lit("FAILED"))
              .withColumn("error_code", F.coalesce("error_code", F.lit("UNKNOWN"))))
    per = failed.groupBy("error_code").agg(
        F.count(F.lit(1)).cast("long").alias("failures"),
        F.count_distinct("submitted_by").cast("long").alias("users"),
        F.count_distinct("warehouse_id").cast("long").alias("warehouses"))
    # Message counts per code, then the most frequent (ties: smallest text).
    messages = (failed.where(F.col("error_message").isNotNull())
                .groupBy("error_code", "error_message").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("error_code").agg(F.min(F.struct(F.lit(0) - F.col("n"),
                                                          F.col("error_message"))).alias("m"))
                .select("error_code", F.col("m.error_message").alias("top_message")))
    return per.join(messages, "error_code", "left")


def user_query_sessions(statements: DataFrame,
                        gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's statements split into sessions at gaps over ``gap_seconds``.

    The previous statement and the session number are computed with the
    bucketed ordering helpers, so one very active user never lands in a
    single task.
    """
    log = (unique_statements(statements)
           .select("submitted_by", "submitted_at", "statement_id", "state", "warehouse_id")
           .withColumn("_hour", time_bucket("submitted_at", 3600)))
    order = ["submitted_at", "statement_id"]
    with_prev = previous_row(log, ["submitted_by"], order, "_hour", ["submitted_at"], "_prev")
    starts = (F.col("_prev").isNull()
              | (seconds_between(F.col("_prev.submitted_at"), F.col("submitted_at"))
                 > F.lit(float(gap_seconds))))
    flagged = with_prev.withColumn("_start", F.when(starts, 1).otherwise(0))
    numbered = exclusive_running_sum(flagged, ["submitted_by"], order, "_start", "_hour",
                                     "_before")
    numbered = numbered.withColumn("_session", F.col("_before") + F.col("_start"))
    return numbered.groupBy("submitted_by", "_session").agg(
        F.min("submitted_at").alias("session_start"),
        F.max("submitted_at").alias("session_end"),
        F.count(F.lit(1)).cast("long").alias("statements"),
        F.count(F.when(F.upper("state") == F.lit("FAILED"), 1)).cast("long").alias("failed"),
        F.count_distinct("warehouse_id").cast("long").alias("warehouses"),
    ).drop("_session")


def sql_fingerprint(statements: DataFrame) -> DataFrame:
    """Every logged statement with its normalised text and fingerprint."""
    log = unique_statements(statements).select("statement_id", "sql_text")
    normalized = log.select("statement_id", normalized_sql("sql_text").alias("normalized"))
    return normalized.withColumn("fingerprint", fingerprint("normalized"))


def fingerprinted_statements(statements: DataFrame) -> DataFrame:
    """Unique statements with ``normalized`` and ``fingerprint`` added."""
    log = unique_statements(statements).withColumn("normalized", normalized_sql("sql_text"))
    return log.withColumn("fingerprint", fingerprint("normalized"))


def fingerprint_usage(statements: DataFrame) -> DataFrame:
    """Query shapes ranked by use: runs, users, warehouses, failures and span."""
    log = fingerprinted_statements(statements)
    return log.groupBy("fingerprint").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.count_distinct("submitted_by").cast("long").alias("users"),
        F.count_distinct("warehouse_id").cast("long").alias("warehouses"),
        F.count(F.when(F.upper("state") == F.lit("FAILED"), 1)).cast("long").alias("failed"),
        F.min("submitted_at").alias("first_seen"),
        F.max("submitted_at").alias("last_seen"),
        F.any_value("normalized").alias("sample"))


def approx_distinct_fingerprints(statements: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct query shapes and users per warehouse and day (HyperLogLog++)."""
    log = fingerprinted_statements(statements)
    return log.groupBy("warehouse_id", F.to_date("submitted_at").alias("day")).agg(
        F.approx_count_distinct("fingerprint", rsd).cast("long").alias("shapes"),
        F.approx_count_distinct("submitted_by", rsd).cast("long").alias("users"))


def approx_top_submitters(statements: DataFrame, share: float = 0.01, k: int = 20) -> DataFrame:
    """Heaviest users per warehouse: every user above ``share`` of its statements.

    Per-user counts are exact: a grouped count combines on the map side, so
    its cost is one shuffle of (warehouse, user, partial count) rows. At most
    ``1/share`` users per warehouse can pass the filter, and the top ``k`` of
    those are kept by count.
    """
    log = unique_statements(statements)
    per_user = log.groupBy("warehouse_id", "submitted_by").agg(F.count(F.lit(1)).alias("n"))
    totals = per_user.groupBy(F.col("warehouse_id").alias("total_warehouse")).agg(
        F.sum("n").alias("total"))
    heavy = (per_user.join(totals, per_user["warehouse_id"].eqNullSafe(totals["total_warehouse"]))
             .drop("total_warehouse")
             .where(F.col("n") > F.col("total") * F.lit(share)))
    ranked = heavy.groupBy("warehouse_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct(F.lit(0) - F.col("n"), "submitted_by"))),
                1, k).alias("top"))
    return ranked.select("warehouse_id", F.inline("top")).select(
        "warehouse_id", "submitted_by",
        (F.lit(0) - F.col("col1")).cast("long").alias("approx_statements"))


def wait_time_quantiles(polls: DataFrame, statements: DataFrame,
                        accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of run time per warehouse.

    ``percentile_approx`` keeps a mergeable quantile summary per warehouse;
    with ``accuracy`` 10 000 the rank error is at most n / 10 000.
    """
    runs = statement_wait_times(polls).where(F.col("running_seconds").isNotNull())
    log = unique_statements(statements).select("statement_id", "warehouse_id")
    joined = runs.join(log, "statement_id", "inner")
    q = F.percentile_approx("running_seconds", [0.5, 0.9, 0.99], accuracy)
    return joined.groupBy("warehouse_id").agg(F.count(F.lit(1)).cast("long").alias("n"),
                                              q.alias("q")).select(
        "warehouse_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def late_arrival_report(polls: DataFrame, cluster_events: DataFrame) -> DataFrame:
    """Per source and day: rows, rows late by over 1 h and 24 h, and the largest delay."""
    observed = (polls.select(F.lit("polls").alias("source"), F.col("polled_at").alias("seen"),
                             "ingested_at")
                .unionByName(cluster_events.select(F.lit("cluster_events").alias("source"),
                                                   F.col("event_ts").alias("seen"),
                                                   "ingested_at")))
    delay = seconds_between("seen", "ingested_at")
    return observed.withColumn("delay", delay).groupBy(
        "source", F.to_date("seen").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(F.when(F.col("delay") > F.lit(3600.0), 1)).cast("long").alias("late_1h"),
        F.count(F.when(F.col("delay") > F.lit(86400.0), 1)).cast("long").alias("late_24h"),
        F.max("delay").alias("max_delay_seconds"))
