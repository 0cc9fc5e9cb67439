"""Each job that can be stated as plain SQL returns what that SQL returns.

The SQL runs in DuckDB over the same Parquet tables; the job runs on Spark.
Rows are compared as multisets, floating-point values with a small tolerance.
"""

from __future__ import annotations

import pytest

from sqlharbor.plans import catalog_jobs, log_jobs

from compare import assert_same_rows, duck_connect

CASES = [
    (catalog_jobs.segment_orders_flagship, catalog_jobs.SEGMENT_ORDERS_SQL),
    (catalog_jobs.catalog_scan, catalog_jobs.CATALOG_SCAN_SQL),
    (catalog_jobs.sql_filter_project, catalog_jobs.SQL_FILTER_PROJECT_SQL),
    (catalog_jobs.pack_rows, catalog_jobs.PACK_ROWS_SQL),
    (catalog_jobs.preview_limit, catalog_jobs.PREVIEW_LIMIT_SQL),
    (catalog_jobs.union_same_header, catalog_jobs.UNION_SAME_HEADER_SQL),
    (catalog_jobs.sql_sequence, catalog_jobs.SQL_SEQUENCE_SQL),
    (log_jobs.statement_log_clean, log_jobs.STATEMENT_LOG_CLEAN_SQL),
    (log_jobs.statement_wait_times, log_jobs.STATEMENT_WAIT_TIMES_SQL),
    (log_jobs.top_slowest_statements, log_jobs.TOP_SLOWEST_STATEMENTS_SQL),
    (log_jobs.stuck_statements, log_jobs.STUCK_STATEMENTS_SQL),
    (log_jobs.warehouse_daily_usage, log_jobs.WAREHOUSE_DAILY_USAGE_SQL),
    (log_jobs.error_code_summary, log_jobs.ERROR_CODE_SUMMARY_SQL),
    (log_jobs.user_query_sessions, log_jobs.USER_QUERY_SESSIONS_SQL),
    (log_jobs.late_arrival_report, log_jobs.LATE_ARRIVAL_REPORT_SQL),
    (log_jobs.cluster_state_intervals, log_jobs.CLUSTER_STATE_INTERVALS_SQL),
    (log_jobs.cluster_daily_uptime, log_jobs.CLUSTER_DAILY_UPTIME_SQL),
    (log_jobs.cluster_restart_loops, log_jobs.CLUSTER_RESTART_LOOPS_SQL),
    (log_jobs.cluster_idle_time, log_jobs.CLUSTER_IDLE_TIME_SQL),
    (log_jobs.command_cluster_states, log_jobs.COMMAND_CLUSTER_STATES_SQL),
    (log_jobs.warehouse_peak_concurrency, log_jobs.WAREHOUSE_PEAK_CONCURRENCY_SQL),
    (log_jobs.cluster_start_decision, log_jobs.CLUSTER_START_DECISION_SQL),
    (log_jobs.command_outcome_summary, log_jobs.COMMAND_OUTCOME_SUMMARY_SQL),
    (log_jobs.command_error_causes, log_jobs.COMMAND_ERROR_CAUSES_SQL),
    (log_jobs.context_activity, log_jobs.CONTEXT_ACTIVITY_SQL),
    (log_jobs.export_request_plan, log_jobs.EXPORT_REQUEST_PLAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, folder):
    table_dir = f"{data_root}/{folder}"
    con = duck_connect(table_dir)
    assert_same_rows(job(spark, table_dir), con, sql)
