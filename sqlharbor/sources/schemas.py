"""Declared schemas of the client log tables.

Jobs read with these schemas instead of inferring them, so an empty or
partly-null input still yields the same columns and types.
"""

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()

WAREHOUSES = T.StructType([
    T.StructField("warehouse_id", _S), T.StructField("name", _S),
    T.StructField("cluster_size", _S), T.StructField("max_clusters", T.IntegerType()),
    T.StructField("created_at", _TS),
])

CLUSTER_SPECS = T.StructType([
    T.StructField("cluster_id", _S), T.StructField("cluster_name", _S),
    T.StructField("runtime_version", _S), T.StructField("node_type", _S),
    T.StructField("num_workers", T.IntegerType()),
    T.StructField("autotermination_minutes", T.IntegerType()),
])

STATEMENTS = T.StructType([
    T.StructField("statement_id", _S), T.StructField("seq", T.LongType()),
    T.StructField("warehouse_id", _S), T.StructField("submitted_by", _S),
    T.StructField("submitted_at", _TS), T.StructField("sql_text", _S),
    T.StructField("state", _S), T.StructField("error_code", _S),
    T.StructField("error_message", _S),
])

STATEMENT_POLLS = T.StructType([
    T.StructField("statement_id", _S), T.StructField("polled_at", _TS),
    T.StructField("state", _S), T.StructField("ingested_at", _TS),
])

RESULT_MANIFESTS = T.StructType([
    T.StructField("statement_id", _S), T.StructField("position", T.IntegerType()),
    T.StructField("name", _S), T.StructField("type_name", _S),
    T.StructField("type_text", _S), T.StructField("type_precision", T.IntegerType()),
    T.StructField("type_scale", T.IntegerType()),
])

RESULT_CHUNKS = T.StructType([
    T.StructField("statement_id", _S), T.StructField("chunk_index", T.IntegerType()),
    T.StructField("row_offset", T.LongType()), T.StructField("row_count", T.LongType()),
    T.StructField("next_chunk_index", T.IntegerType()),
    T.StructField("data_array", T.ArrayType(T.ArrayType(_S))),
    T.StructField("fetched_at", _TS),
])

COMMAND_RUNS = T.StructType([
    T.StructField("command_id", _S), T.StructField("cluster_id", _S),
    T.StructField("context_id", _S), T.StructField("language", _S),
    T.StructField("command", _S), T.StructField("submitted_at", _TS),
    T.StructField("finished_at", _TS), T.StructField("status", _S),
    T.StructField("result_type", _S), T.StructField("data", _S),
    T.StructField("is_json_schema", T.BooleanType()), T.StructField("summary", _S),
    T.StructField("cause", _S),
])

CLUSTER_EVENTS = T.StructType([
    T.StructField("cluster_id", _S), T.StructField("event_ts", _TS),
    T.StructField("state", _S), T.StructField("state_message", _S),
    T.StructField("ingested_at", _TS),
])

EXPORT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("requested_at", _TS),
    T.StructField("profile", _S), T.StructField("warehouse_id", _S),
    T.StructField("sql_text", _S), T.StructField("output_format", _S),
    T.StructField("output_file", _S), T.StructField("limit_output", T.IntegerType()),
])

LOG_TABLES = {
    "warehouses": WAREHOUSES,
    "cluster_specs": CLUSTER_SPECS,
    "statements": STATEMENTS,
    "statement_polls": STATEMENT_POLLS,
    "result_manifests": RESULT_MANIFESTS,
    "result_chunks": RESULT_CHUNKS,
    "command_runs": COMMAND_RUNS,
    "cluster_events": CLUSTER_EVENTS,
    "export_requests": EXPORT_REQUESTS,
}

# Shared catalog tables that logged SQL statements query.
CATALOG_TABLES = ("region", "nation", "customer", "supplier", "part", "orders",
                  "lineitem", "events")
