"""Ordered numbering and running sums inside groups that may be huge.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task. When one statement owns a tenth of all chunks, or one cluster a
third of all events, that task holds the whole hot group. The functions here
compute the same exclusive running sum in a distributed way:

1. Each row carries a ``bucket``: an integer that never decreases along the
   order inside a key (for example ``chunk_index div 1024`` or the hour of a
   timestamp).
2. Per ``(key, bucket)`` totals are aggregated (with map-side combine).
3. The running sum over those totals is computed recursively the same way,
   with coarser buckets, until few rows per key remain; only then is a
   per-key window used, over at most a few thousand rows.
4. Inside each ``(key, bucket)`` a window adds the running sum of the rows
   before, and the bucket's base offset is joined back on ``(key, bucket)``.

Windows are therefore only ever partitioned by ``(key, bucket)``, whose size
is bounded by the bucket width, never by the size of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_FANOUT = 1024


def exclusive_running_sum(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str | Column],
                          value: str | Column, bucket: str, out: str,
                          fanout: int = DEFAULT_FANOUT, levels: int = 3) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows of the same keys.

    ``order_cols`` must order rows uniquely within ``keys``; ``bucket`` must be
    a column of ``df`` that is non-decreasing along that order.
    """
    keys = list(keys)
    val = F.col(value) if isinstance(value, str) else value
    # Internal column names carry the recursion level so levels never clash.
    v, tot, nb, base, inner_c = (f"_rs{levels}_value", f"_rs{levels}_total",
                                 f"_rs{levels}_bucket", f"_rs{levels}_base",
                                 f"_rs{levels}_inner")
    staged = df.withColumn(v, val)
    totals = staged.groupBy(*keys, bucket).agg(F.sum(v).alias(tot))
    if levels > 1:
        coarse = totals.withColumn(nb, F.floor(F.col(bucket) / F.lit(fanout)))
        bases = exclusive_running_sum(coarse, keys, [bucket], tot, nb, base,
                                      fanout=fanout, levels=levels - 1)
        bases = bases.select(*keys, bucket, base)
    else:
        top = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(
            Window.unboundedPreceding, -1)
        bases = totals.select(*keys, bucket,
                              F.coalesce(F.sum(tot).over(top), F.lit(0)).alias(base))
    inner = Window.partitionBy(*keys, bucket).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    staged = staged.withColumn(inner_c, F.coalesce(F.sum(v).over(inner), F.lit(0)))
    joined = staged.join(bases, on=[*keys, bucket], how="inner")
    return (joined.withColumn(out, (F.col(base) + F.col(inner_c)).cast("long"))
            .drop(v, inner_c, base))


def number_rows(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str | Column],
                bucket: str, out: str, fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """Add ``out``: a 0-based position of each row within its keys, in order."""
    return exclusive_running_sum(df, keys, order_cols, F.lit(1), bucket, out, fanout=fanout)


def time_bucket(ts: str | Column, seconds: int) -> Column:
    """An integer bucket of a timestamp, ``seconds`` wide, usable as ``bucket``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col.cast("timestamp")) / F.lit(seconds * 1_000_000)).cast("long")


def _neighbour(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], bucket: str,
               cols: Sequence[str], out: str, previous: bool) -> DataFrame:
    keys = list(keys)
    order = F.struct(*order_cols)
    payload = F.struct(*cols)
    inner = Window.partitionBy(*keys, bucket).orderBy(*order_cols)
    shift = F.lag if previous else F.lead
    staged = df.withColumn(f"_{out}_in", shift(payload).over(inner))
    # The edge row of each (key, bucket): last row for "previous", first for "next".
    pick = F.max_by if previous else F.min_by
    edges = staged.groupBy(*keys, bucket).agg(pick(payload, order).alias("_edge"))
    # One row per non-empty bucket of a key: bounded by the key's time span
    # divided by the bucket width, not by the key's row count.
    across = Window.partitionBy(*keys).orderBy(bucket)
    edges = edges.select(*keys, bucket, shift("_edge").over(across).alias(f"_{out}_across"))
    joined = staged.join(edges, [*keys, bucket], "inner")
    return (joined.withColumn(out, F.coalesce(F.col(f"_{out}_in"), F.col(f"_{out}_across")))
            .drop(f"_{out}_in", f"_{out}_across"))


def previous_row(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], bucket: str,
                 cols: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: a struct of ``cols`` from the previous row of the same keys.

    ``order_cols`` must order rows uniquely within ``keys`` and ``bucket`` must
    not decrease along that order. Windows are partitioned by ``(keys,
    bucket)``; the hand-over between buckets runs on one row per bucket.
    """
    return _neighbour(df, keys, order_cols, bucket, cols, out, previous=True)


def next_row(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], bucket: str,
             cols: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: a struct of ``cols`` from the next row of the same keys."""
    return _neighbour(df, keys, order_cols, bucket, cols, out, previous=False)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Exact seconds from ``start`` to ``end``, with microsecond fractions."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.timestamp_diff("MICROSECOND", s, e) / F.lit(1_000_000.0)).cast("double")
