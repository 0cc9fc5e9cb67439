"""Writing each decoded result as its own table with a typed schema.

Almost every result has a header of its own, so one Spark write per schema
would mean one job per statement. Instead one job writes them all:

1. Chunks are sorted by statement where they are stored, so small results
   share a task, and a result with very many chunks is read by many tasks.
   Neither the texts nor the decoded values are shuffled.
2. Cells are decoded on the JVM into one array per value kind (integer,
   floating, boolean, text, date, timestamp, exact decimal text), each as
   long as the statement's column list, and the statement's Arrow schema is
   attached as a JSON string.
3. ``mapInArrow`` turns each statement's slice of a task's Arrow batch into
   a typed Arrow table (strided ``take`` over the flattened arrays, no per-row
   Python) and writes it as a Parquet file under
   ``<out>/statement_id=<id>/``. Files are named by their first row, so a
   retried task overwrites its own files, and name order is row order.

A statement without rows gets one marker row instead, and so a (zero-row)
file carrying its schema. Type tags map as follows:
LONG, INT and SHORT to 64-bit integers (the decoding accepts any 64-bit
value), DOUBLE and FLOAT to double (cells decode as doubles, and a FLOAT
column may hold values beyond 32-bit range), DECIMAL with a declared precision
and scale to that exact decimal (without them, to double), BOOLEAN to
boolean, DATE to date, TIMESTAMP to a UTC timestamp and every other tag to
text. When a column's cells do not all fit its declared type, the column
falls back instead of losing values: a DECIMAL column widens to the digits
its values need (up to 38), else becomes double, as the cell decoding reads
it; a DATE or TIMESTAMP column with text that does not parse stays text.
A column name that repeats an earlier one, also ignoring case, gets
the suffix ``_2``, ``_3`` and so on, so every table reads back in Spark.
"""

from __future__ import annotations

import json
import os
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlharbor.functions import cells as C

INTEGER_TAGS = ("LONG", "INT", "SHORT")
KINDS = ("long", "double", "boolean", "text", "date", "timestamp", "decimal")
WRITTEN_SCHEMA = "statement_id string, file string, rows long"


def column_kind(type_name: Column, precision: Column, scale: Column) -> Column:
    """Which value array carries the column's values."""
    t = C.effective_type(type_name)
    exact = (t == F.lit("DECIMAL")) & precision.between(1, 38) & scale.between(0, 38) \
        & (scale <= precision)
    return (F.when(t.isin(*INTEGER_TAGS), F.lit("long"))
            .when(exact, F.lit("decimal"))
            .when(t.isin("DOUBLE", "FLOAT", "DECIMAL"), F.lit("double"))
            .when(t == F.lit("BOOLEAN"), F.lit("boolean"))
            .when(t == F.lit("DATE"), F.lit("date"))
            .when(t == F.lit("TIMESTAMP"), F.lit("timestamp"))
            .otherwise(F.lit("text")))


def _typed_cols() -> Column:
    """The column list ``cols`` with each column's value kind."""
    return F.transform("cols", lambda c: F.struct(
        c["position"].alias("position"),
        column_kind(c["type_name"], c["type_precision"], c["type_scale"]).alias("kind"),
        C.effective_type(c["type_name"]).alias("tag"),
        c["type_precision"].alias("precision"), c["type_scale"].alias("scale"),
        c["name"].alias("name")))


def _checked_kinds() -> tuple[str, ...]:
    return ("date", "timestamp", "decimal")


def column_fixes(chunks: DataFrame) -> DataFrame:
    """Per statement, the columns whose declared type cannot hold every cell.

    Returns (statement_id, fixes), ``fixes`` a map from position to the
    replacement (kind, precision). A DECIMAL column widens to the digits its
    values need when that is at most 38, else becomes double; a DATE or
    TIMESTAMP column with text that does not parse becomes text. Only cells
    of those three kinds are looked at, and only one row per fixed column
    leaves the aggregation.
    """
    columns = F.filter(_typed_cols(), lambda c: c["kind"].isin(*_checked_kinds()))
    rows = chunks.select("statement_id", "data_array", columns.alias("tcols")).where(
        F.size("tcols") > 0).select("statement_id", "tcols", F.explode("data_array").alias("row"))
    checked = rows.select("statement_id", F.inline(F.transform("tcols", lambda c: F.struct(
        c["position"].alias("position"), c["kind"].alias("kind"), c["precision"].alias("precision"),
        _fits(_cell(F.col("row"), c), c).alias("fits"),
        _digits(_cell(F.col("row"), c), c).alias("digits"))))).where(F.col("fits").isNotNull())
    per_column = checked.groupBy("statement_id", "position").agg(
        F.first("kind").alias("kind"), F.first("precision").alias("precision"),
        F.bool_and("fits").alias("fits"), F.max("digits").alias("digits"))
    bad = per_column.where(~F.col("fits") | (F.col("digits") > F.col("precision")))
    fixed_kind = (F.when(F.col("kind") != F.lit("decimal"), F.lit("text"))
                  .when(F.col("fits") & (F.col("digits") <= F.lit(38)), F.lit("decimal"))
                  .otherwise(F.lit("double")))
    fix = F.struct(fixed_kind.alias("kind"),
                   F.greatest("digits", "precision").cast("int").alias("precision"))
    entries = F.collect_list(F.struct("position", fix))
    return bad.groupBy("statement_id").agg(F.map_from_entries(entries).alias("fixes"))


def _fits(cell: Column, c: Column) -> Column:
    """NULL for a blank cell; else whether it converts (decimals at 38 digits)."""
    x = C.strip_ws(cell)
    return F.when(C.is_blank(cell), F.lit(None).cast("boolean")).otherwise(
        F.when(c["kind"] == F.lit("date"), x.try_cast("date").isNotNull())
        .when(c["kind"] == F.lit("timestamp"), x.try_cast("timestamp").isNotNull())
        .when(c["kind"] == F.lit("decimal"),
              C.exact_decimal(cell, F.lit(38), c["scale"])["ok"]))


def _digits(cell: Column, c: Column) -> Column:
    """Digits a decimal cell needs at the column's scale (integer digits + scale)."""
    text = C.exact_decimal(cell, F.lit(38), c["scale"])["text"]
    integer = F.ltrim(F.regexp_extract(text, r"^-?([0-9]*)\.", 1), F.lit("0"))
    return F.when(c["kind"] == F.lit("decimal"),
                  F.greatest(F.char_length(integer) + c["scale"], F.lit(1)))


def typed_columns(described: DataFrame, fixes: DataFrame) -> DataFrame:
    """``cols`` replaced by ``tcols`` with the fixes applied, and by the schema as JSON for the writer."""
    kept = [c for c in described.columns if c != "cols"]
    joined = described.select(*kept, _typed_cols().alias("tcols")).join(fixes, "statement_id", "left")
    tcols = F.transform("tcols", lambda c: F.struct(
        c["position"].alias("position"),
        F.coalesce(F.col("fixes")[c["position"]]["kind"], c["kind"]).alias("kind"),
        c["tag"].alias("tag"),
        F.coalesce(F.col("fixes")[c["position"]]["precision"],
                   c["precision"]).alias("precision"),
        c["scale"].alias("scale"), c["name"].alias("name")))
    with_t = joined.select(*kept, tcols.alias("tcols"))
    schema = F.to_json(F.transform("tcols", lambda c: F.struct(
        c["name"].alias("name"), c["kind"].alias("kind"), c["tag"].alias("tag"),
        c["precision"].alias("precision"), c["scale"].alias("scale"))))
    return with_t.select(*kept, "tcols", schema.alias("schema_json"))


def _cell(row: Column, c: Column) -> Column:
    return F.get(row, c["position"])


def _value_arrays(row: Column, tcols: Column) -> list[Column]:
    """One array per kind, as long as the column list; other kinds are NULL."""
    def pick(kind: str, value):
        return F.transform(tcols, lambda c: F.when(
            (c["kind"] == F.lit(kind)) & ~C.is_blank(_cell(row, c)), value(_cell(row, c), c)))
    return [
        pick("long", lambda x, c: C.long_or_null(x)).alias("long"),
        pick("double", lambda x, c: C.double_or_null(x)).alias("double"),
        pick("boolean", lambda x, c: C.boolean_of(x)).alias("boolean"),
        pick("text", lambda x, c: F.when(c["tag"] != F.lit("NULL"), x)).alias("text"),
        pick("date", lambda x, c: C.strip_ws(x).try_cast("date")).alias("date"),
        pick("timestamp", lambda x, c: C.strip_ws(x).try_cast("timestamp")).alias("timestamp"),
        pick("decimal", lambda x, c: F.when(
            C.exact_decimal(x, c["precision"], c["scale"])["ok"],
            C.exact_decimal(x, c["precision"], c["scale"])["text"])).alias("decimal"),
    ]


def typed_rows(chunks: DataFrame, ordered: DataFrame, fixes: DataFrame) -> DataFrame:
    """Value arrays per result row, plus a marker row (row_number -1) per statement without rows."""
    typed = typed_columns(chunks.select("statement_id", "chunk_index", "row_base", "data_array", "cols"), fixes)
    rows = typed.sortWithinPartitions("statement_id", "chunk_index").select(
        "statement_id", "row_base", "tcols", "schema_json", F.posexplode("data_array").alias("row_index", "row"))
    values = rows.select("statement_id", (F.col("row_base") + F.col("row_index")).alias("row_number"),
                         "schema_json", *_value_arrays(F.col("row"), F.col("tcols")))
    filled = chunks.where(F.size("data_array") > 0).select("statement_id").distinct()
    empty = typed_columns(ordered.join(filled, "statement_id", "left_anti"), fixes)
    markers = empty.select("statement_id", F.lit(-1).cast("long").alias("row_number"),
                           "schema_json",
                           *[F.lit(None).cast(_array_type(k)).alias(k) for k in KINDS])
    return values.unionByName(markers)


def _array_type(kind: str) -> str:
    inner = {"long": "bigint", "double": "double", "boolean": "boolean", "text": "string",
             "date": "date", "timestamp": "timestamp", "decimal": "string"}[kind]
    return f"array<{inner}>"


def arrow_writer(out_path: str):
    """The ``mapInArrow`` function writing each statement's slice as Parquet."""
    def write(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        fs, root = pafs.FileSystem.from_uri(out_path)

        def arrow_type(col):
            kind = col["kind"]
            if kind == "long":
                return pa.int64()
            if kind == "double":
                return pa.float64()
            if kind == "decimal":
                return pa.decimal128(col["precision"], col["scale"])
            return {"boolean": pa.bool_(), "text": pa.string(), "date": pa.date32(),
                    "timestamp": pa.timestamp("us", tz="UTC")}[kind]

        def unique_names(cols):
            seen, names = set(), []
            for col in cols:
                name, k = col["name"], 1
                while name.lower() in seen:
                    k += 1
                    name = f"{col['name']}_{k}"
                seen.add(name.lower())
                names.append(name)
            return names

        for batch in batches:
            ids = batch.column("statement_id")
            out_ids, out_files, out_rows = [], [], []
            if batch.num_rows:
                total = batch.num_rows
                # A task may hold distant parts of a long result: each gets a file of its own.
                at = batch.column("row_number")
                change = pc.or_(pc.not_equal(ids.slice(1), ids.slice(0, total - 1)),
                                pc.not_equal(at.slice(1), pc.add(at.slice(0, total - 1), 1)))
                starts = [0] + (pc.indices_nonzero(change).to_numpy() + 1).tolist()
                for k, start in enumerate(starts):
                    end = starts[k + 1] if k + 1 < len(starts) else total
                    piece = batch.slice(start, end - start)
                    sid = ids[start].as_py()
                    cols = json.loads(piece.column("schema_json")[0].as_py())
                    first = max(0, piece.column("row_number")[0].as_py())
                    real = pc.greater_equal(piece.column("row_number"), 0)
                    piece = piece.filter(real)
                    n, width = piece.num_rows, len(cols)
                    arrays, fields = [], []
                    names = unique_names(cols)
                    for j, col in enumerate(cols):
                        typ = arrow_type(col)
                        if n:
                            flat = pc.list_flatten(piece.column(col["kind"]))
                            taken = flat.take(pa.array(np.arange(j, n * width, width)))
                            arr = taken.cast(typ) if col["kind"] in ("decimal", "timestamp") \
                                else taken
                        else:
                            arr = pa.array([], typ)
                        arrays.append(arr)
                        fields.append(pa.field(names[j], typ))
                    table = pa.Table.from_arrays(arrays, schema=pa.schema(fields))
                    folder = f"{root}/statement_id={quote(sid, safe='')}"
                    fs.create_dir(folder, recursive=True)
                    name = f"{folder}/part-{first:012d}.parquet"
                    pq.write_table(table, name, filesystem=fs, store_schema=False)
                    out_ids.append(sid)
                    out_files.append(name)
                    out_rows.append(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_ids, pa.string()), pa.array(out_files, pa.string()),
                 pa.array(out_rows, pa.int64())], names=["statement_id", "file", "rows"])
    return write


def write_typed_tables(chunks: DataFrame, ordered: DataFrame, out_path: str, scratch: str) -> DataFrame:
    """Write one typed table per statement under ``out_path/tables``.

    ``chunks`` are decodable chunks (``decode.decoded_chunks``); ``ordered``
    the statements to write with their ordered column arrays. Columns whose type
    is changed are listed under ``scratch``, a new shared folder. Returns the
    files written, one row per (statement, file) with its row count; the
    write happens when that frame is computed.
    """
    fixes = column_fixes(chunks)
    fixes.write.parquet(f"{scratch}/fixes")
    fixes = chunks.sparkSession.read.schema(fixes.schema).parquet(f"{scratch}/fixes")
    return typed_rows(chunks, ordered, fixes).mapInArrow(
        arrow_writer(os.path.join(out_path, "tables")), WRITTEN_SCHEMA)
