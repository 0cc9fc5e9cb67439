"""Joins that stay balanced when one key holds a large share of the rows.

``hot_keys`` finds the keys that own more than ``min_share`` of a table. There
can be at most ``1 / min_share`` of them, so that set has a proven size bound
and is safe to broadcast. ``salted_join`` spreads the rows of those keys over
``salts`` sub-keys on the large side and repeats the matching rows of the
small side once per sub-key; all other keys join as usual with sub-key 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_SHARE = 0.001
DEFAULT_SALTS = 32


def hot_keys(df: DataFrame, keys: Sequence[str], min_share: float = DEFAULT_MIN_SHARE) -> DataFrame:
    """Keys owning more than ``min_share`` of the rows: at most ``1/min_share`` rows."""
    keys = list(keys)
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_hk_rows"))
    return counts.where(F.col("_hk_rows") > total * F.lit(min_share)).select(*keys)


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], salt_source: str | Column,
                how: str = "inner", hot: DataFrame | None = None, salts: int = DEFAULT_SALTS,
                min_share: float = DEFAULT_MIN_SHARE) -> DataFrame:
    """Join ``big`` to ``small`` on ``keys``, splitting hot keys of ``big``.

    ``salt_source`` is a column of ``big`` that varies within a hot key (for
    chunks, ``chunk_index``). ``hot`` may be given when a cheaper source for
    the hot keys exists; otherwise it is computed from ``big``. Supported
    ``how``: inner, left, left_anti, left_semi (rows of ``big`` are kept).
    """
    keys = list(keys)
    if hot is None:
        hot = hot_keys(big, keys, min_share)
    flags = F.broadcast(hot.select(*keys).distinct().withColumn("_sj_hot", F.lit(True)))
    source = F.col(salt_source) if isinstance(salt_source, str) else salt_source
    big_salted = (big.join(flags, keys, "left")
                  .withColumn("_sj_salt", F.when(F.col("_sj_hot"), F.pmod(F.xxhash64(source),
                                                                          F.lit(salts)))
                              .otherwise(F.lit(0)).cast("int"))
                  .drop("_sj_hot"))
    small_salted = (small.join(flags, keys, "left")
                    .withColumn("_sj_salt", F.explode(
                        F.when(F.col("_sj_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                        .otherwise(F.array(F.lit(0)))))
                    .drop("_sj_hot"))
    return big_salted.join(small_salted, [*keys, "_sj_salt"], how).drop("_sj_salt")
