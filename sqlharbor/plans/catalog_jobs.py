"""Jobs that run SQL over the shared catalog tables and shape whole results.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame. The ``*_SQL`` constants state each result in plain SQL over
the same tables; the flagship text is the query itself and runs unchanged on
Spark and on other SQL engines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlharbor.operators import tables as ops
from sqlharbor.sources.tables import read_table, register_catalog_table, register_views

# Finished orders per market segment, their count and value in whole cents.
SEGMENT_ORDERS_SQL = """
SELECT c_mktsegment, count(*) AS n_orders,
       CAST(sum(CAST(round(o_totalprice * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM orders JOIN customer ON o_custkey = c_custkey
WHERE o_orderstatus = 'F'
GROUP BY c_mktsegment
"""

CATALOG_SCAN_SQL = "SELECT * FROM nation"

SQL_FILTER_PROJECT_SQL = """
SELECT *, 'example' AS example_column FROM customer WHERE c_mktsegment = 'BUILDING'
"""

PREVIEW_LIMIT_SQL = "SELECT * FROM customer ORDER BY c_custkey LIMIT 100"

UNION_SAME_HEADER_SQL = """
SELECT * FROM customer WHERE c_nationkey < 10
UNION ALL
SELECT * FROM customer WHERE c_nationkey >= 5
"""

# The two statements of the sequence job: a view, then an aggregate over it.
SEQUENCE_STATEMENTS = (
    "CREATE OR REPLACE TEMPORARY VIEW finished_orders AS "
    "SELECT * FROM orders WHERE o_orderstatus = 'F'",
    "SELECT o_orderpriority, count(*) AS n FROM finished_orders GROUP BY o_orderpriority",
)

SQL_SEQUENCE_SQL = """
SELECT o_orderpriority, count(*) AS n FROM orders WHERE o_orderstatus = 'F' GROUP BY 1
"""

PACK_ROWS_SQL = """
SELECT n_nationkey, 0 AS pos, 'n_nationkey' AS name, 'INT' AS type_name,
       CAST(n_nationkey AS VARCHAR) AS cell FROM nation
UNION ALL
SELECT n_nationkey, 1, 'n_name', 'STRING', n_name FROM nation
UNION ALL
SELECT n_nationkey, 2, 'n_regionkey', 'INT', CAST(n_regionkey AS VARCHAR) FROM nation
"""

# Schema under which the nation table is registered for the catalog scan.
CATALOG_SCHEMA = "harbor"


def segment_orders_flagship(spark: SparkSession, table_dir: str) -> DataFrame:
    """Finished orders per market segment, through ``sql_query``."""
    register_views(spark, table_dir, ("orders", "customer"))
    return ops.sql_query(spark, SEGMENT_ORDERS_SQL)


def catalog_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """The nation table, registered as a catalog table and read by three-part name."""
    name = register_catalog_table(spark, table_dir, "nation", CATALOG_SCHEMA)
    return ops.catalog_scan(spark, name)


def sql_filter_project(spark: SparkSession, table_dir: str) -> DataFrame:
    """Customers of one segment plus a literal column: the sample query form."""
    customer = read_table(spark, table_dir, "customer")
    return ops.sql_filter_project(customer, "c_mktsegment", "BUILDING", "example_column",
                                  "example")


def pack_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Nation packed into positional text cells with their manifest entries."""
    nation = read_table(spark, table_dir, "nation")
    return ops.packed_cells(nation, keep=("n_nationkey",)).select(
        "n_nationkey", F.col("pos").cast("int"), "name", "type_name", "cell")


def preview_limit(spark: SparkSession, table_dir: str) -> DataFrame:
    """The first 100 customers by key."""
    customer = read_table(spark, table_dir, "customer")
    return ops.preview_limit(customer, 100, order_by=["c_custkey"])


def union_same_header(spark: SparkSession, table_dir: str) -> DataFrame:
    """Two overlapping customer slices stacked after a strict header check."""
    customer = read_table(spark, table_dir, "customer")
    left = customer.where(F.col("c_nationkey") < 10)
    right = customer.where(F.col("c_nationkey") >= 5)
    return ops.union_same_header(left, right)


def sql_sequence(spark: SparkSession, table_dir: str) -> DataFrame:
    """A view over finished orders, then an aggregate over that view."""
    register_views(spark, table_dir, ("orders",))
    return ops.sql_sequence(spark, SEQUENCE_STATEMENTS)
