"""Jobs over observed cluster states.

Cluster events arrive out of order (late by hours) and some twice, and one
cluster owns a large share of them. Order-dependent steps (the previous and
next event, run numbers) use the bucketed helpers in ``ordering``: windows
are partitioned by ``(cluster, hour)``, never by cluster alone, so the hot
cluster is spread over as many tasks as it has hours of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sqlharbor.operators.ordering import (exclusive_running_sum, next_row, previous_row,
                                          seconds_between, time_bucket)

STATE_GROUPS = {
    "running_seconds": ("RUNNING", "RESIZING"),
    "starting_seconds": ("PENDING", "RESTARTING"),
    "error_seconds": ("ERROR", "UNKNOWN"),
    "stopped_seconds": ("TERMINATING", "TERMINATED"),
}
START_ACTIONS = {"TERMINATED": "start", "TERMINATING": "start", "ERROR": "restart",
                 "UNKNOWN": "restart", "RUNNING": "none"}
LOOP_WINDOW_SECONDS = 3600
LOOP_MIN_ERRORS = 3

_ORDER = ["event_ts", "state"]


def distinct_events(events: DataFrame) -> DataFrame:
    """Events with upper-cased states, once per (cluster, time, state)."""
    return (events.select("cluster_id", "event_ts", F.upper("state").alias("state"))
            .dropDuplicates(["cluster_id", "event_ts", "state"])
            .withColumn("_hour", time_bucket("event_ts", 3600)))


def cluster_state_intervals(events: DataFrame) -> DataFrame:
    """Consecutive runs of one state per cluster, with start, end and length.

    A run ends at the next event whose state differs; the last run has no end.
    """
    ev = distinct_events(events)
    ev = previous_row(ev, ["cluster_id"], _ORDER, "_hour", ["state"], "_prev")
    ev = next_row(ev, ["cluster_id"], _ORDER, "_hour", ["event_ts"], "_next")
    change = F.when(F.col("_prev").isNull() | (F.col("_prev.state") != F.col("state")), 1) \
        .otherwise(0)
    ev = ev.withColumn("_change", change)
    ev = exclusive_running_sum(ev, ["cluster_id"], _ORDER, "_change", "_hour", "_before")
    ev = ev.withColumn("_run", F.col("_before") + F.col("_change"))
    runs = ev.groupBy("cluster_id", "_run").agg(
        F.any_value("state").alias("state"),
        F.min("event_ts").alias("start_ts"),
        # The run's last event names the next event, which starts the next run.
        F.max_by(F.col("_next.event_ts"), F.struct(*_ORDER)).alias("end_ts"),
        F.count(F.lit(1)).cast("long").alias("events"))
    return runs.select("cluster_id", "state", "start_ts", "end_ts",
                       seconds_between("start_ts", "end_ts").alias("seconds"), "events")


def cluster_daily_uptime(events: DataFrame, specs: DataFrame) -> DataFrame:
    """Seconds per cluster and day spent running, starting, in error or stopped.

    Closed intervals are cut at midnight; an interval spans few days, so the
    explode per interval is bounded by its length in days.
    """
    iv = cluster_state_intervals(events).where(F.col("end_ts").isNotNull())
    days = F.sequence(F.to_date("start_ts"), F.to_date("end_ts"))
    parts = iv.select("cluster_id", "state", "start_ts", "end_ts", F.explode(days).alias("day"))
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.date_add("day", 1).cast("timestamp_ntz")
    lo = F.greatest("start_ts", day_start)
    hi = F.least("end_ts", day_end)
    parts = (parts.withColumn("secs", seconds_between(lo, hi))
             .where((F.col("secs") > F.lit(0.0)) | (F.col("start_ts") == F.col("end_ts"))))
    sums = [F.sum(F.when(F.col("state").isin(*states), F.col("secs")).otherwise(F.lit(0.0)))
            .cast("double").alias(name) for name, states in STATE_GROUPS.items()]
    per = parts.groupBy("cluster_id", "day").agg(*sums)
    names = specs.select("cluster_id", "cluster_name")
    return per.join(names, "cluster_id", "left").select(
        "cluster_id", "day", "cluster_name", *STATE_GROUPS.keys())


def cluster_restart_loops(events: DataFrame, window_seconds: int = LOOP_WINDOW_SECONDS,
                          min_errors: int = LOOP_MIN_ERRORS) -> DataFrame:
    """Error starts followed by at least ``min_errors`` error starts within the window.

    Time is cut into stretches as long as the window, so the errors after a
    start lie in its own stretch or the next. Each start is placed in its own
    and the one before, and counted within one stretch of one cluster.
    """
    errors = cluster_state_intervals(events).where(F.col("state") == F.lit("ERROR"))
    own = time_bucket("start_ts", window_seconds)
    placed = errors.select("cluster_id", F.col("start_ts").alias("loop_start"), own.alias("own"),
                           F.explode(F.array(own, own - 1)).alias("stretch"))
    micros = F.unix_micros(F.col("loop_start").cast("timestamp"))
    ahead = Window.partitionBy("cluster_id", "stretch").orderBy(micros).rangeBetween(
        0, window_seconds * 1_000_000)
    counted = placed.withColumns({"errors": F.count(F.lit(1)).over(ahead),
                                  "last_error": F.max("loop_start").over(ahead)})
    return counted.where((F.col("own") == F.col("stretch")) & (F.col("errors") >= min_errors)).select(
        "cluster_id", "loop_start", "errors", "last_error")


def cluster_start_decision(events: DataFrame, specs: DataFrame) -> DataFrame:
    """Per known cluster: its latest state and whether to start, restart or wait."""
    upper = F.upper("state")
    latest = events.groupBy("cluster_id").agg(
        F.max_by(F.struct(upper.alias("state"), F.col("event_ts")),
                 F.struct("event_ts", "ingested_at", upper)).alias("_l"))
    latest = latest.select("cluster_id", F.col("_l.state").alias("latest_state"),
                           F.col("_l.event_ts").alias("latest_ts"))
    out = specs.select("cluster_id").join(latest, "cluster_id", "left")
    s = F.col("latest_state")
    action = F.when(s.isNull(), F.lit("restart"))
    for state, act in START_ACTIONS.items():
        action = action.when(s == F.lit(state), F.lit(act))
    action = action.otherwise(F.lit("wait"))
    return out.select("cluster_id", "latest_state", "latest_ts", action.alias("action"),
                      F.coalesce(s == F.lit("RUNNING"), F.lit(False)).alias("ready"))
