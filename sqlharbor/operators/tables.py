"""Running SQL and working with whole result tables.

A result table is a lazy DataFrame. These operators keep it that way: a
preview is a limit (a top-k when ordered), a union checks headers before it
stacks, packing turns typed columns into text cells plus a manifest, and
records are JSON objects built on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREVIEW_ROWS = 100


class HeaderMismatch(ValueError):
    """Two results whose headers differ cannot be stacked."""


def sql_query(spark: SparkSession, text: str) -> DataFrame:
    """Run one SQL statement and return its result table."""
    return spark.sql(text)


def catalog_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole catalog table by its (up to three-part) name."""
    return spark.table(name)


def sql_sequence(spark: SparkSession, statements: Sequence[str]) -> DataFrame:
    """Run statements in order in one session; return the last one's result.

    Temporary views made by earlier statements are visible to later ones. A
    statement that fails raises at once and the rest do not run. Statements
    other than the last are run to completion, so a run-time error in them
    also stops the sequence.
    """
    if not statements:
        raise ValueError("a sequence needs at least one statement")
    result = None
    for i, text in enumerate(statements):
        result = spark.sql(text)
        if i < len(statements) - 1 and result.columns:
            result.write.format("noop").mode("overwrite").save()
    return result


def sql_filter_project(df: DataFrame, column: str, value: str, name: str,
                       literal: str) -> DataFrame:
    """Rows where ``column`` equals ``value`` exactly, plus a literal column."""
    return df.where(F.col(column) == F.lit(value)).select("*", F.lit(literal).alias(name))


def preview_limit(df: DataFrame, n: int | None = PREVIEW_ROWS,
                  order_by: Sequence[str | Column] = ()) -> DataFrame:
    """The first ``n`` rows in the given order; all rows for ``None``.

    With an order this is planned as a top-k (``TakeOrderedAndProject``): each
    task keeps its best ``n`` rows and only those are merged.
    """
    if n is None:
        return df.orderBy(*order_by) if order_by else df
    if n < 0:
        raise ValueError(f"a preview limit cannot be negative: {n}")
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n)


def preview_overflow(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """How many rows a preview of ``n`` rows hides."""
    return df.agg(F.greatest(F.count(F.lit(1)) - F.lit(n), F.lit(0)).cast("long")
                  .alias("more_rows"))


def union_same_header(*dfs: DataFrame) -> DataFrame:
    """UNION ALL of results whose headers match exactly in names, case and order."""
    if not dfs:
        raise ValueError("nothing to stack")
    first = dfs[0]
    for other in dfs[1:]:
        if other.columns != first.columns:
            raise HeaderMismatch(f"headers differ: {first.columns} vs {other.columns}")
    out = first
    for other in dfs[1:]:
        out = out.union(other)
    return out


def type_tag(dt: T.DataType) -> str:
    """The manifest type tag of a Spark type."""
    if isinstance(dt, T.LongType):
        return "LONG"
    if isinstance(dt, T.IntegerType):
        return "INT"
    if isinstance(dt, (T.ShortType, T.ByteType)):
        return "SHORT"
    if isinstance(dt, T.DoubleType):
        return "DOUBLE"
    if isinstance(dt, T.FloatType):
        return "FLOAT"
    if isinstance(dt, T.DecimalType):
        return "DECIMAL"
    if isinstance(dt, T.BooleanType):
        return "BOOLEAN"
    if isinstance(dt, T.DateType):
        return "DATE"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    if isinstance(dt, T.ArrayType):
        return "ARRAY"
    if isinstance(dt, T.MapType):
        return "MAP"
    if isinstance(dt, T.StructType):
        return "STRUCT"
    if isinstance(dt, T.BinaryType):
        return "BINARY"
    if isinstance(dt, T.NullType):
        return "NULL"
    return "STRING"


def cell_text(c: Column, dt: T.DataType) -> Column:
    """A typed value as cell text: nested values as JSON, NULL stays NULL."""
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    if isinstance(dt, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(dt, T.BinaryType):
        return F.base64(c)
    return c.cast("string")


def manifest_of(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position, name, type tag) of each column; read from the schema only."""
    return [(i, f.name, type_tag(f.dataType)) for i, f in enumerate(df.schema.fields)]


def pack_rows(df: DataFrame) -> DataFrame:
    """Each row as ``cells``, an array of cell texts in column order."""
    cells = [cell_text(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    return df.select(F.array(*cells).alias("cells"))


def packed_cells(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (row, column): ``pos``, ``name``, ``type_name``, ``cell``.

    ``keep`` columns are carried along unchanged to identify the row.
    """
    manifest = manifest_of(df)
    entries = [F.struct(F.lit(pos).alias("pos"), F.lit(name).alias("name"),
                        F.lit(tag).alias("type_name"),
                        cell_text(F.col(f"`{name}`"), df.schema[name].dataType).alias("cell"))
               for pos, name, tag in manifest]
    return df.select(*[F.col(f"`{k}`") for k in keep], F.inline(F.array(*entries)))


def row_records(df: DataFrame) -> DataFrame:
    """Each row as a JSON object keyed by column name, NULL members kept."""
    names = df.columns
    if len(set(names)) != len(names):
        raise HeaderMismatch(f"repeated column names cannot key a record: {names}")
    return df.select(F.to_json(F.struct(*[F.col(f"`{n}`") for n in names]),
                               {"ignoreNullFields": "false"}).alias("record"))
