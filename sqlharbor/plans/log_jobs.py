"""Jobs over the client's logs: statements, polls, clusters, commands, exports.

Each job takes a session and the table folder and returns a lazy DataFrame.
The ``*_SQL`` constants restate results in plain SQL (DuckDB dialect) over
the same tables, so tests can check the Spark plans against them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlharbor.operators import (clusters, command_states, commands, concurrency, sequences,
                                 statements)
from sqlharbor.session import scratch_root
from sqlharbor.sources.tables import read_table
from sqlharbor.streaming import upsert_log


def _t(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_dir, name)


def statement_log_clean(spark, table_dir, out_path: str | None = None):
    """One row per statement with the final state from its polls, upserted into a table."""
    clean = statements.statement_log_clean(_t(spark, table_dir, "statements"),
                                           _t(spark, table_dir, "statement_polls"))
    return upsert_log.merge_rows(clean, out_path or scratch_root(spark, "statement-log"),
                                 ["statement_id"])


def statement_wait_times(spark, table_dir):
    """Waiting and running time of each statement from its polls."""
    return statements.statement_wait_times(_t(spark, table_dir, "statement_polls"))


def top_slowest_statements(spark, table_dir):
    """The 100 statements that took longest from first poll to completion."""
    return statements.top_slowest_statements(_t(spark, table_dir, "statement_polls"),
                                             _t(spark, table_dir, "statements"))


def stuck_statements(spark, table_dir):
    """Statements pending or running at their last poll, idle for over an hour."""
    return statements.stuck_statements(_t(spark, table_dir, "statement_polls"),
                                       _t(spark, table_dir, "statements"))


def warehouse_daily_usage(spark, table_dir):
    """Statements, outcomes and users per warehouse and day."""
    return statements.warehouse_daily_usage(_t(spark, table_dir, "statements"),
                                            _t(spark, table_dir, "warehouses"))


def error_code_summary(spark, table_dir):
    """Failed statements per error code."""
    return statements.error_code_summary(_t(spark, table_dir, "statements"))


def user_query_sessions(spark, table_dir):
    """Each user's statements grouped into working sessions."""
    return statements.user_query_sessions(_t(spark, table_dir, "statements"))


def sql_fingerprint(spark, table_dir):
    """Normalised text and fingerprint of every logged statement."""
    return statements.sql_fingerprint(_t(spark, table_dir, "statements"))


def fingerprint_usage(spark, table_dir):
    """Query shapes with their runs, users, warehouses and failures."""
    return statements.fingerprint_usage(_t(spark, table_dir, "statements"))


def approx_distinct_fingerprints(spark, table_dir):
    """Estimated distinct shapes and users per warehouse and day."""
    return statements.approx_distinct_fingerprints(_t(spark, table_dir, "statements"))


def approx_top_submitters(spark, table_dir):
    """Heaviest submitters per warehouse."""
    return statements.approx_top_submitters(_t(spark, table_dir, "statements"))


def wait_time_quantiles(spark, table_dir):
    """Median, 90th and 99th percentile run time per warehouse."""
    return statements.wait_time_quantiles(_t(spark, table_dir, "statement_polls"),
                                          _t(spark, table_dir, "statements"))


def late_arrival_report(spark, table_dir):
    """How late polls and cluster events arrive, per day."""
    return statements.late_arrival_report(_t(spark, table_dir, "statement_polls"),
                                          _t(spark, table_dir, "cluster_events"))


def cluster_state_intervals(spark, table_dir):
    """Each cluster's consecutive state intervals."""
    return clusters.cluster_state_intervals(_t(spark, table_dir, "cluster_events"))


def cluster_daily_uptime(spark, table_dir):
    """Seconds per cluster and day in each group of states."""
    return clusters.cluster_daily_uptime(_t(spark, table_dir, "cluster_events"),
                                         _t(spark, table_dir, "cluster_specs"))


def cluster_restart_loops(spark, table_dir):
    """Clusters with three or more errors within an hour."""
    return clusters.cluster_restart_loops(_t(spark, table_dir, "cluster_events"))


def cluster_idle_time(spark, table_dir):
    """Time per cluster and day spent up, and up without any command in progress."""
    return concurrency.cluster_idle_time(cluster_state_intervals(spark, table_dir),
                                         _t(spark, table_dir, "command_runs"),
                                         _t(spark, table_dir, "cluster_specs"))


def command_cluster_states(spark, table_dir):
    """Run time of each remote command by the state its cluster was in."""
    return command_states.command_cluster_states(cluster_state_intervals(spark, table_dir),
                                                 _t(spark, table_dir, "command_runs"))


def frequent_statement_sequences(spark, table_dir):
    """Sequences of query shapes that at least two working sessions hold."""
    return sequences.frequent_statement_sequences(_t(spark, table_dir, "statements"))


def warehouse_peak_concurrency(spark, table_dir):
    """The most statements in progress at once per warehouse and day."""
    return concurrency.warehouse_peak_concurrency(_t(spark, table_dir, "statements"),
                                                  _t(spark, table_dir, "statement_polls"),
                                                  _t(spark, table_dir, "warehouses"))


def cluster_start_decision(spark, table_dir):
    """Per cluster: start, restart, wait or nothing before sending commands."""
    return clusters.cluster_start_decision(_t(spark, table_dir, "cluster_events"),
                                           _t(spark, table_dir, "cluster_specs"))


def remote_command_messages(spark, table_dir):
    """The client message and resolved language of each remote command."""
    return commands.remote_command_messages(_t(spark, table_dir, "command_runs"))


def command_table_rows(spark, table_dir, out_path: str | None = None):
    """One row per row of the tables that remote commands returned, with its cells as text.

    Outputs that aren't JSON arrays of rows are held back whole, with their
    data, in the table ``quarantine`` under ``out_path``.
    """
    out_path = out_path or scratch_root(spark, "command-tables")
    commands.read_table_outputs(_t(spark, table_dir, "command_runs")).write.mode(
        "overwrite").parquet(os.path.join(out_path, "outputs"))
    outputs = spark.read.parquet(os.path.join(out_path, "outputs"))
    outputs.where("rows IS NULL").select("command_id", "data").write.mode("overwrite").parquet(
        os.path.join(out_path, "quarantine"))
    return outputs.select("command_id", F.posexplode("rows").alias("row_number", "cells")).select(
        "command_id", F.col("row_number").cast("long"), "cells")


def command_outcome_summary(spark, table_dir):
    """Remote commands per cluster and language."""
    return commands.command_outcome_summary(_t(spark, table_dir, "command_runs"),
                                            _t(spark, table_dir, "cluster_specs"))


def command_error_causes(spark, table_dir):
    """Failed commands grouped by the first line of their error summary."""
    return commands.command_error_causes(_t(spark, table_dir, "command_runs"))


def context_activity(spark, table_dir):
    """Commands, span and last status of each execution context."""
    return commands.context_activity(_t(spark, table_dir, "command_runs"))


def export_request_plan(spark, table_dir):
    """Format, limit and destination each export request resolves to."""
    return commands.export_request_plan(_t(spark, table_dir, "export_requests"),
                                        _t(spark, table_dir, "warehouses"))


STATEMENT_WAIT_TIMES_SQL = """
WITH p AS (SELECT DISTINCT statement_id, polled_at, upper(state) AS s FROM statement_polls),
agg AS (
  SELECT statement_id, min(polled_at) AS first_poll,
         min(polled_at) FILTER (WHERE s = 'RUNNING') AS started,
         min(polled_at) FILTER (WHERE s IN ('SUCCEEDED','FAILED','CANCELED','CLOSED')) AS finished
  FROM p GROUP BY statement_id)
SELECT a.statement_id, first_poll, started, finished,
       (SELECT min(s) FROM p WHERE p.statement_id = a.statement_id AND p.polled_at = a.finished
          AND s IN ('SUCCEEDED','FAILED','CANCELED','CLOSED')) AS final_state,
       (epoch_us(coalesce(started, finished)) - epoch_us(first_poll)) / 1e6 AS pending_seconds,
       (epoch_us(finished) - epoch_us(started)) / 1e6 AS running_seconds
FROM agg a
"""

STATEMENT_LOG_CLEAN_SQL = """
WITH s AS (SELECT DISTINCT * FROM statements),
p AS (SELECT statement_id, upper(state) AS us, polled_at,
             row_number() OVER (PARTITION BY statement_id
                                ORDER BY polled_at DESC, ingested_at DESC, upper(state) DESC) AS rn
      FROM statement_polls)
SELECT s.*, coalesce(p.us, upper(s.state)) AS final_state, p.polled_at AS final_at
FROM s LEFT JOIN p ON s.statement_id = p.statement_id AND p.rn = 1
"""

WAREHOUSE_DAILY_USAGE_SQL = """
WITH s AS (SELECT DISTINCT * FROM statements)
SELECT s.warehouse_id, CAST(submitted_at AS DATE) AS day, any_value(w.name) AS name,
       count(*) AS statements,
       count(*) FILTER (WHERE upper(state) IN ('SUCCEEDED','CLOSED')) AS succeeded,
       count(*) FILTER (WHERE upper(state) = 'FAILED') AS failed,
       count(*) FILTER (WHERE upper(state) = 'CANCELED') AS canceled,
       count(*) FILTER (WHERE state IS NULL OR upper(state) NOT IN
                        ('SUCCEEDED','CLOSED','FAILED','CANCELED')) AS other,
       count(DISTINCT submitted_by) AS users
FROM s LEFT JOIN warehouses w ON s.warehouse_id = w.warehouse_id
GROUP BY 1, 2
"""

ERROR_CODE_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT * FROM statements WHERE upper(state) = 'FAILED'),
g AS (SELECT coalesce(error_code, 'UNKNOWN') AS error_code, submitted_by, warehouse_id,
             error_message FROM f),
m AS (SELECT error_code, error_message, count(*) AS n FROM g
      WHERE error_message IS NOT NULL GROUP BY 1, 2),
top AS (SELECT error_code, error_message AS top_message,
               row_number() OVER (PARTITION BY error_code ORDER BY n DESC, error_message) AS rn
        FROM m)
SELECT g.error_code, count(*) AS failures, count(DISTINCT submitted_by) AS users,
       count(DISTINCT warehouse_id) AS warehouses, any_value(top.top_message) AS top_message
FROM g LEFT JOIN top ON g.error_code = top.error_code AND top.rn = 1
GROUP BY g.error_code
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH o AS (
  SELECT 'polls' AS source, polled_at AS seen, ingested_at FROM statement_polls
  UNION ALL
  SELECT 'cluster_events', event_ts, ingested_at FROM cluster_events),
d AS (SELECT source, CAST(seen AS DATE) AS day,
             (epoch_us(ingested_at) - epoch_us(seen)) / 1e6 AS delay FROM o)
SELECT source, day, count(*) AS rows, count(*) FILTER (WHERE delay > 3600) AS late_1h,
       count(*) FILTER (WHERE delay > 86400) AS late_24h, max(delay) AS max_delay_seconds
FROM d GROUP BY 1, 2
"""

CLUSTER_STATE_INTERVALS_SQL = """
WITH e AS (SELECT DISTINCT cluster_id, event_ts, upper(state) AS state FROM cluster_events),
o AS (SELECT *, lag(state) OVER w AS prev, lead(event_ts) OVER w AS next_ts
      FROM e WINDOW w AS (PARTITION BY cluster_id ORDER BY event_ts, state)),
r AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> state THEN 1 ELSE 0 END)
               OVER (PARTITION BY cluster_id ORDER BY event_ts, state
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM o)
SELECT cluster_id, any_value(state) AS state, min(event_ts) AS start_ts,
       arg_max_null(next_ts, event_ts) AS end_ts,
       (epoch_us(arg_max_null(next_ts, event_ts)) - epoch_us(min(event_ts))) / 1e6 AS seconds,
       count(*) AS events
FROM r GROUP BY cluster_id, run
"""

CLUSTER_START_DECISION_SQL = """
WITH l AS (SELECT cluster_id, upper(state) AS s, event_ts,
                  row_number() OVER (PARTITION BY cluster_id
                                     ORDER BY event_ts DESC, ingested_at DESC, upper(state) DESC) AS rn
           FROM cluster_events)
SELECT c.cluster_id, l.s AS latest_state, l.event_ts AS latest_ts,
       CASE WHEN l.s IS NULL THEN 'restart'
            WHEN l.s IN ('TERMINATED','TERMINATING') THEN 'start'
            WHEN l.s IN ('ERROR','UNKNOWN') THEN 'restart'
            WHEN l.s = 'RUNNING' THEN 'none' ELSE 'wait' END AS action,
       coalesce(l.s = 'RUNNING', false) AS ready
FROM cluster_specs c LEFT JOIN l ON c.cluster_id = l.cluster_id AND l.rn = 1
"""

COMMAND_OUTCOME_SUMMARY_SQL = """
WITH r AS (SELECT *, CASE WHEN lower(language) = 'scala' THEN 'SCALA'
                          WHEN lower(language) = 'sql' THEN 'SQL' ELSE 'PYTHON' END AS lang,
                  (epoch_us(finished_at) - epoch_us(submitted_at)) / 1e6 AS secs
           FROM command_runs)
SELECT r.cluster_id, lang AS language_used, any_value(c.cluster_name) AS cluster_name,
       count(*) AS runs, count(*) FILTER (WHERE lower(status) = 'error') AS errors,
       count(*) FILTER (WHERE lower(status) = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE finished_at IS NULL) AS unfinished,
       avg(secs) AS avg_seconds, max(secs) AS max_seconds
FROM r LEFT JOIN cluster_specs c ON r.cluster_id = c.cluster_id
GROUP BY 1, 2
"""

CONTEXT_ACTIVITY_SQL = """
SELECT cluster_id, context_id, count(*) AS commands,
       count(DISTINCT CASE WHEN lower(language) = 'scala' THEN 'SCALA'
                           WHEN lower(language) = 'sql' THEN 'SQL' ELSE 'PYTHON' END) AS languages,
       min(submitted_at) AS first_submit, max(submitted_at) AS last_submit,
       arg_max_null(status, (submitted_at, command_id)) AS last_status,
       count(*) FILTER (WHERE lower(status) = 'error') AS errors
FROM command_runs GROUP BY 1, 2
"""

EXPORT_REQUEST_PLAN_SQL = """
SELECT request_id,
       CASE WHEN output_format IN ('csv', 'json') THEN output_format ELSE 'display' END
         AS format_used,
       limit_output AS limit_rows,
       CASE WHEN output_file IS NULL THEN 'stdout' ELSE 'file' END AS destination,
       (r.warehouse_id IS NULL OR w.warehouse_id IS NOT NULL) AS warehouse_known,
       (coalesce(limit_output >= 0, true)
        AND (r.warehouse_id IS NULL OR w.warehouse_id IS NOT NULL)) AS runnable
FROM export_requests r LEFT JOIN warehouses w ON r.warehouse_id = w.warehouse_id
"""

TOP_SLOWEST_STATEMENTS_SQL = """
WITH p AS (SELECT DISTINCT statement_id, polled_at, upper(state) AS s FROM statement_polls),
agg AS (SELECT statement_id, min(polled_at) AS first_poll,
               min(polled_at) FILTER (WHERE s IN ('SUCCEEDED','FAILED','CANCELED','CLOSED'))
                 AS finished,
               arg_min(s, polled_at) FILTER (WHERE s IN ('SUCCEEDED','FAILED','CANCELED','CLOSED'))
                 AS final_state
        FROM p GROUP BY statement_id),
t AS (SELECT statement_id, final_state,
             (epoch_us(finished) - epoch_us(first_poll)) / 1e6 AS total_seconds
      FROM agg WHERE finished IS NOT NULL
      ORDER BY total_seconds DESC, statement_id LIMIT 100),
s AS (SELECT DISTINCT statement_id, warehouse_id, sql_text FROM statements)
SELECT CAST(row_number() OVER (ORDER BY total_seconds DESC, t.statement_id) AS INT) AS rank,
       t.statement_id, s.warehouse_id, total_seconds, final_state, s.sql_text
FROM t LEFT JOIN s ON t.statement_id = s.statement_id
"""

COMMAND_ERROR_CAUSES_SQL = """
WITH f AS (SELECT *, trim(split_part(regexp_replace(summary, '<[^>]*>', '', 'g'), chr(10), 1),
                          ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS cause_head
           FROM command_runs WHERE lower(status) = 'error')
SELECT cause_head, count(*) AS failures, count(DISTINCT cluster_id) AS clusters,
       count(DISTINCT context_id) AS contexts, min(submitted_at) AS first_seen,
       max(submitted_at) AS last_seen
FROM f GROUP BY 1
"""

USER_QUERY_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM statements),
g AS (SELECT *, CASE WHEN lag(submitted_at) OVER w IS NULL
                       OR epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS start
      FROM s WINDOW w AS (PARTITION BY submitted_by ORDER BY submitted_at, statement_id)),
n AS (SELECT *, sum(start) OVER (PARTITION BY submitted_by ORDER BY submitted_at, statement_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
      FROM g)
SELECT submitted_by, min(submitted_at) AS session_start, max(submitted_at) AS session_end,
       count(*) AS statements, count(*) FILTER (WHERE upper(state) = 'FAILED') AS failed,
       count(DISTINCT warehouse_id) AS warehouses
FROM n GROUP BY submitted_by, session
"""

STUCK_STATEMENTS_SQL = """
WITH l AS (SELECT statement_id, upper(state) AS state, polled_at,
                  row_number() OVER (PARTITION BY statement_id
                                     ORDER BY polled_at DESC, ingested_at DESC, upper(state) DESC) AS rn
           FROM statement_polls),
a AS (SELECT max(polled_at) AS as_of FROM statement_polls),
s AS (SELECT DISTINCT statement_id, warehouse_id, submitted_by FROM statements)
SELECT l.statement_id, l.state, l.polled_at AS last_poll,
       (epoch_us(a.as_of) - epoch_us(l.polled_at)) / 1e6 AS idle_seconds,
       s.warehouse_id, s.submitted_by
FROM l CROSS JOIN a LEFT JOIN s ON l.statement_id = s.statement_id
WHERE l.rn = 1 AND l.state IN ('PENDING', 'RUNNING')
  AND (epoch_us(a.as_of) - epoch_us(l.polled_at)) / 1e6 > 3600
"""

CLUSTER_DAILY_UPTIME_SQL = """
WITH e AS (SELECT DISTINCT cluster_id, event_ts, upper(state) AS state FROM cluster_events),
o AS (SELECT *, lag(state) OVER w AS prev, lead(event_ts) OVER w AS next_ts
      FROM e WINDOW w AS (PARTITION BY cluster_id ORDER BY event_ts, state)),
r AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> state THEN 1 ELSE 0 END)
               OVER (PARTITION BY cluster_id ORDER BY event_ts, state
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM o),
i AS (SELECT cluster_id, any_value(state) AS state, min(event_ts) AS start_ts,
             arg_max_null(next_ts, event_ts) AS end_ts FROM r GROUP BY cluster_id, run),
p AS (SELECT cluster_id, state, start_ts, end_ts, CAST(d AS DATE) AS day
      FROM i, LATERAL generate_series(CAST(CAST(start_ts AS DATE) AS TIMESTAMP),
                                      CAST(CAST(end_ts AS DATE) AS TIMESTAMP),
                                      INTERVAL 1 DAY) t(d)
      WHERE end_ts IS NOT NULL),
q AS (SELECT *, (epoch_us(least(end_ts, CAST(day + 1 AS TIMESTAMP)))
                 - epoch_us(greatest(start_ts, CAST(day AS TIMESTAMP)))) / 1e6 AS secs FROM p)
SELECT q.cluster_id, day, any_value(c.cluster_name) AS cluster_name,
       coalesce(sum(secs) FILTER (WHERE state IN ('RUNNING','RESIZING')), 0) AS running_seconds,
       coalesce(sum(secs) FILTER (WHERE state IN ('PENDING','RESTARTING')), 0) AS starting_seconds,
       coalesce(sum(secs) FILTER (WHERE state IN ('ERROR','UNKNOWN')), 0) AS error_seconds,
       coalesce(sum(secs) FILTER (WHERE state IN ('TERMINATING','TERMINATED')), 0)
         AS stopped_seconds
FROM q LEFT JOIN cluster_specs c ON q.cluster_id = c.cluster_id
WHERE secs > 0 OR start_ts = end_ts
GROUP BY 1, 2
"""


def statement_failure_model(spark, table_dir, model_path: str | None = None):
    """Learn failure from earlier statements; score the later, held-out ones.

    The fitted pipeline is saved under ``model_path`` (by default a new folder
    under the session's checkpoint folder) so new statements can be scored
    with ``PipelineModel.load`` without refitting.
    """
    from sqlharbor.operators import failure_model
    clean = statements.statement_log_clean(_t(spark, table_dir, "statements"),
                                           _t(spark, table_dir, "statement_polls"))
    labelled = failure_model.labelled_statements(clean)
    train, test = failure_model.time_split(labelled)
    model = failure_model.fit_failure_model(train)
    model.write().overwrite().save(model_path or os.path.join(
        scratch_root(spark, "failure-model"), "model"))
    return failure_model.predicted_failures(model, test)


def command_latency_quantiles(spark, table_dir):
    """Approximate run-time percentiles of finished remote commands per cluster and language."""
    return commands.command_latency_quantiles(_t(spark, table_dir, "command_runs"))

CLUSTER_RESTART_LOOPS_SQL = f"""
WITH i AS ({CLUSTER_STATE_INTERVALS_SQL}), e AS (SELECT * FROM i WHERE state = 'ERROR')
SELECT a.cluster_id, a.start_ts AS loop_start, count(*) AS errors, max(b.start_ts) AS last_error
FROM e a JOIN e b ON a.cluster_id = b.cluster_id AND b.start_ts >= a.start_ts
                 AND b.start_ts <= a.start_ts + INTERVAL 1 HOUR
GROUP BY a.cluster_id, a.start_ts HAVING count(*) >= 3
"""

# Busy time is measured between neighbouring instants at which anything starts or ends.
CLUSTER_IDLE_TIME_SQL = f"""
WITH i AS ({CLUSTER_STATE_INTERVALS_SQL}),
up AS (SELECT cluster_id, start_ts AS a, end_ts AS z FROM i
       WHERE state IN ('RUNNING', 'RESIZING') AND end_ts > start_ts),
busy AS (SELECT cluster_id, submitted_at AS a,
                coalesce(finished_at, submitted_at + INTERVAL 20 MINUTE) AS z
         FROM command_runs WHERE finished_at IS NULL OR finished_at > submitted_at),
days AS (SELECT cluster_id, unnest(generate_series(date_trunc('day', a), z, INTERVAL 1 DAY)) AS t
         FROM up),
cuts AS (SELECT cluster_id, a AS t FROM up UNION SELECT cluster_id, z FROM up
         UNION SELECT cluster_id, a FROM busy UNION SELECT cluster_id, z FROM busy
         UNION SELECT * FROM days),
p AS (SELECT cluster_id, t, lead(t) OVER (PARTITION BY cluster_id ORDER BY t) AS n FROM cuts),
s AS (SELECT p.cluster_id, t, epoch_us(n) - epoch_us(t) AS us,
             EXISTS (SELECT 1 FROM busy b WHERE b.cluster_id = p.cluster_id AND b.a <= t AND b.z > t)
             AS busy
      FROM p JOIN up ON up.cluster_id = p.cluster_id AND up.a <= t AND up.z > t)
SELECT cluster_id, CAST(t AS DATE) AS day, any_value(cluster_name) AS cluster_name,
       sum(us) / 1e6 AS up_seconds, coalesce(sum(us) FILTER (WHERE NOT busy), 0) / 1e6 AS idle_seconds
FROM s LEFT JOIN cluster_specs USING (cluster_id)
GROUP BY cluster_id, CAST(t AS DATE)
"""

# Time before a cluster's first event is an interval without a state.
COMMAND_CLUSTER_STATES_SQL = f"""
WITH i AS ({CLUSTER_STATE_INTERVALS_SQL}),
s AS (SELECT cluster_id, state, start_ts AS a, coalesce(end_ts, TIMESTAMP '9999-01-01') AS z FROM i
      UNION ALL
      SELECT c.cluster_id, NULL, TIMESTAMP '0001-01-01', coalesce(min(start_ts), TIMESTAMP '9999-01-01')
      FROM (SELECT DISTINCT cluster_id FROM command_runs) c LEFT JOIN i ON c.cluster_id = i.cluster_id
      GROUP BY c.cluster_id),
r AS (SELECT command_id, cluster_id, submitted_at AS a,
             coalesce(finished_at, submitted_at + INTERVAL 20 MINUTE) AS z FROM command_runs)
SELECT command_id, r.cluster_id, state,
       sum(epoch_us(least(r.z, s.z)) - epoch_us(greatest(r.a, s.a))) / 1e6 AS seconds
FROM r JOIN s ON r.cluster_id = s.cluster_id AND least(r.z, s.z) > greatest(r.a, s.a)
GROUP BY command_id, r.cluster_id, state
"""

# The number in progress can only peak where a statement or a day starts.
WAREHOUSE_PEAK_CONCURRENCY_SQL = f"""
WITH w AS ({STATEMENT_WAIT_TIMES_SQL}),
l AS (SELECT statement_id, max(polled_at) AS last_poll FROM statement_polls GROUP BY statement_id),
s AS (SELECT DISTINCT statement_id, warehouse_id, submitted_at AS a,
             coalesce(finished, last_poll) AS z
      FROM statements JOIN w USING (statement_id) JOIN l USING (statement_id)
      WHERE coalesce(finished, last_poll) > submitted_at),
t AS (SELECT DISTINCT warehouse_id, a AS t FROM s
      UNION SELECT warehouse_id, unnest(generate_series(
        date_trunc('day', a) + INTERVAL 1 DAY, z - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) FROM s),
c AS (SELECT t.warehouse_id, t, count(*) AS n
      FROM t JOIN s ON t.warehouse_id IS NOT DISTINCT FROM s.warehouse_id AND s.a <= t AND s.z > t
      GROUP BY t.warehouse_id, t)
SELECT c.warehouse_id, CAST(t AS DATE) AS day, max(n) AS peak, arg_min(t, (-n, t)) AS peak_at,
       any_value(max_clusters) AS max_clusters
FROM c LEFT JOIN warehouses h ON c.warehouse_id = h.warehouse_id
GROUP BY c.warehouse_id, CAST(t AS DATE)
"""
