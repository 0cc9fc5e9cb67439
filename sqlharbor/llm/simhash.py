"""Near-duplicate groups by SimHash fingerprints, found by hashing small balls.

Two fingerprints at most three bits apart meet in the middle: flipping one bit
of the first and up to two bits of the second gives a common value. So every
fingerprint emits the values within that reach, and equal values come together
in a shuffle. A value next to one fingerprint links it to all others that emitted
the value, so a crowded value yields a star of links, never all pairs.

Flipping two bits gives 2,016 values. Two rules leave out most of them without
losing a link. Fingerprints three bits apart differ in parity, so only those with
an odd number of set bits flip two. Of three differing bits, two lie in the same
half of the fingerprint, so only pairs within a half are flipped. Before that,
the same idea on halves weeds out fingerprints without any neighbour: of three
differing bits, one half holds at most one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlharbor.llm.components import connected_components, local_forest
from sqlharbor.llm.staging import staged

HASH_SEED = 42
COUNTED = 1 << 14  # shingle hashes whose bits are counted at a time
MAX_DISTANCE = 3


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


SINGLE = [signed(1 << i) for i in range(64)]
DOUBLE = [signed(1 << i | 1 << j) for half in (0, 32) for i in range(half, half + 32)
          for j in range(i)[half:]]


def simhash(text: bytes, shingle: int) -> int:
    """Majority vote over the bits of all shingle hashes, as a signed 64-bit number."""
    words = text.lower().split()  # on bytes both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = list(zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()))
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), COUNTED):
        hashes = np.array([digest(joined[a:z], HASH_SEED) for a, z in spans[at:at + COUNTED]],
                          dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(
            axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(spans)).tobytes(), "big", signed=True)


def add_fingerprints(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint of the whole text."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [simhash((t.as_py() or "").encode(), shingle) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, pa.int64())],
                                             ["doc_id", "bits"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text)).mapInArrow(
        apply, "doc_id long, bits long")


def odd(bits: Column) -> Column:
    return F.bit_count(bits) % 2 == 1


def flipped(bits: Column, masks: list[int]) -> Column:
    return F.transform(F.lit(masks).cast("array<bigint>"), lambda m: bits.bitwiseXOR(m))


def with_neighbours(distinct: DataFrame) -> DataFrame:
    """Fingerprints that may have another one within three bits: all that do, and few more."""
    def half(shift: int) -> Column:
        part = F.shiftrightunsigned("bits", shift).bitwiseAND(0xFFFFFFFF)
        near = F.when(odd(part), flipped(part, [0] + [1 << i for i in range(32)])).otherwise(
            F.array(part))
        return F.transform(near, lambda v: v * 2 + (1 if shift else 0))

    keys = distinct.select("doc", F.explode(F.concat(half(0), half(32))).alias("key"))
    crowded = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    # Merge joins: the driver would have to gather the keys and fingerprints to broadcast them.
    found = keys.join(crowded.hint("merge"), "key").select("doc").distinct()
    return distinct.join(found.hint("merge"), "doc")


def links(distinct: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) that connect all fingerprints within three bits of each other."""
    close = with_neighbours(distinct)
    near = close.select("doc", F.lit(True).alias("near"),
                        F.explode(flipped(F.col("bits"), [0, *SINGLE])).alias("value"))
    far = close.where(odd(F.col("bits"))).select(
        "doc", F.lit(False).alias("near"),
        F.explode(flipped(F.col("bits"), DOUBLE)).alias("value"))
    # At most 2,081 distinct fingerprints lie within two bits of a value.
    hub = F.min(F.when(F.col("near"), F.col("doc"))).over(Window.partitionBy("value"))
    return (near.union(far).select("doc", hub.alias("hub")).where("hub != doc")
            .select(F.col("doc").alias("a"), F.col("hub").alias("b")))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = 3) -> DataFrame:
    """Fingerprint and group of each document: ``doc_id``, ``fingerprint``, ``component_id``.

    Documents whose fingerprints differ in three bits or fewer are linked, and
    ``component_id`` is the smallest id that links lead to. Texts without a
    word, NULL ones too, have fingerprint zero and link like others. Rows with a
    NULL id get no group; repeated rows come back as often as they are given.
    """
    prints = staged(add_fingerprints(docs, doc_id, text, shingle), "fingerprints")
    distinct = staged(prints.where("doc_id is not null").groupBy("bits").agg(
        F.min("doc_id").alias("doc")), "distinct-fingerprints")
    found = connected_components(local_forest(links(distinct)))
    groups = distinct.join(found.hint("merge"), F.col("doc") == F.col("node"), "left").select(
        "bits", F.coalesce("component", "doc").alias("component_id"))
    # One row per fingerprint meets a fingerprint's many documents: a join that splits when skewed.
    return prints.join(groups.hint("merge"), "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
