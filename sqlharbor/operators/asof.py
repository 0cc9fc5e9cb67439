"""Looking up the latest earlier row of the same key, for keys of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sqlharbor.operators.ordering import time_bucket

DAY_SECONDS = 86_400


def latest_before(rows: DataFrame, history: DataFrame, keys: Sequence[str], at: str, value: str,
                  bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``value``: that of the latest ``history`` row with the same keys, no later than ``at``.

    Both tables have the columns ``keys`` and ``at``. Of equally late rows the greatest ``value``
    wins; it is NULL where nothing came before, and for a NULL key or time. Rows are only ordered
    within a key and a span of ``bucket_seconds``; one row per span then hands over to later ones.
    """
    keys = list(keys)
    place = [*keys, "_span"]
    columns = [c for c in rows.columns if c != value]
    asked = rows.select(*keys, time_bucket(at, bucket_seconds).alias("_span"), F.col(at).alias("_at"),
                        F.lit(True).alias("_asks"), F.struct(*columns).alias("_row"))
    seen = history.where(F.col(at).isNotNull()).select(
        *keys, time_bucket(at, bucket_seconds).alias("_span"), F.col(at).alias("_at"),
        F.lit(False).alias("_asks"), F.struct(F.col(at).alias("at"), F.col(value).alias("value"))
        .alias("_seen"))
    events = asked.unionByName(seen, allowMissingColumns=True)
    so_far = Window.partitionBy(*place).orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = events.groupBy(*place).agg(F.max("_seen").alias("_last")).select(
        *place, F.max("_last").over(earlier).alias("_before"))
    known = events.withColumn("_now", F.max("_seen").over(so_far)).where("_asks")
    same = [known[c].eqNullSafe(spans[c]) for c in place]
    found = F.coalesce("_now", "_before")["value"]
    usable = F.col("_at").isNotNull()
    for key in keys:
        usable = usable & known[key].isNotNull()
    return known.join(spans, same, "left").select("_row.*", F.when(usable, found).alias(value))
