"""How long each remote command ran in every state of its cluster.

Commands and states are matched in short stretches of time. A command visits all
stretches it runs through, but a state is placed only where it starts, and carried
on to the later stretches that commands visit. So a state that lasts for months
costs no more than a short one, and a busy cluster spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlharbor.operators.concurrency import COMMAND_TIMEOUT_MINUTES

STRETCH = COMMAND_TIMEOUT_MINUTES * 60 * 1_000_000
FOREVER = (1 << 63) - 1


def clock_micros(ts: str | Column) -> Column:
    """Microseconds since 1970 on the timestamp's own clock, whatever the session's time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), col)


def stretch_of(micros: str | Column) -> Column:
    return F.floor((F.col(micros) if isinstance(micros, str) else micros) / F.lit(STRETCH))


def command_cluster_states(intervals: DataFrame, runs: DataFrame) -> DataFrame:
    """Seconds that each command spent in each state of its cluster.

    ``intervals`` are the clusters' state intervals. A command without a finish
    counts until the client would have given up on it; one that finishes no later
    than it was submitted gives no rows. The state is NULL before a cluster's first
    event.
    """
    timeout = F.col("submitted_at") + F.expr(f"INTERVAL {COMMAND_TIMEOUT_MINUTES} MINUTES")
    commands = runs.select(
        "command_id", "cluster_id", clock_micros("submitted_at").alias("a"),
        clock_micros(F.coalesce("finished_at", timeout)).alias("z")).where("z > a")
    visits = commands.withColumn("stretch", F.explode(F.sequence(
        stretch_of("a"), stretch_of(F.col("z") - 1)))).select(
        "command_id", "cluster_id", "stretch", F.greatest("a", F.col("stretch") * STRETCH).alias("a"),
        F.least("z", (F.col("stretch") + 1) * STRETCH).alias("z"))

    states = intervals.select(
        "cluster_id", "state", clock_micros("start_ts").alias("since"),
        F.coalesce(clock_micros("end_ts"), F.lit(FOREVER)).alias("until")).where("until > since")
    states = states.withColumn("stretch", stretch_of("since"))
    state = F.struct("since", "until", "state")
    # One row per cluster and stretch with anything in it, however many events or commands that is.
    marked = (states.groupBy("cluster_id", "stretch").agg(F.max(state).alias("last"))
              .withColumn("visited", F.lit(False))
              .unionByName(visits.select("cluster_id", "stretch", F.lit(True).alias("visited"))
                           .distinct(), allowMissingColumns=True)
              .groupBy("cluster_id", "stretch").agg(F.max("last").alias("last"),
                                                    F.max("visited").alias("visited")))
    before = Window.partitionBy("cluster_id").orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = marked.withColumn("carried", F.last("last", ignorenulls=True).over(before)).where(
        "visited AND carried IS NOT NULL").select("cluster_id", "stretch", "carried.*")

    shared = visits.join(states.unionByName(carried), ["cluster_id", "stretch"]).select(
        "command_id", "cluster_id", "state",
        (F.least("z", "until") - F.greatest("a", "since")).alias("micros")).where("micros > 0")
    # What no state accounts for lies before the first event.
    unknown = F.lit(None).cast("string").alias("state")
    parts = shared.select("command_id", "cluster_id", F.inline(F.array(
        F.struct("state", "micros"), F.struct(unknown, (-F.col("micros")).alias("micros")))))
    whole = commands.select("command_id", "cluster_id", unknown, (F.col("z") - F.col("a")).alias("micros"))
    return (parts.unionByName(whole).groupBy("command_id", "cluster_id", "state")
            .agg(F.sum("micros").alias("micros")).where("micros > 0")
            .select("command_id", "cluster_id", "state", (F.col("micros") / F.lit(1e6)).alias("seconds")))
