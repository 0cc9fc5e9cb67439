"""Removing lines that many documents share, by probing a sharded line index.

Distinct lines are known by a 64-bit hash. The hashes are dealt into shards, and
each shard gets a minimal perfect hash: a function that sends its ``n`` hashes to
the slots ``0 .. n-1`` without a gap, at a few bits per line. Plain arrays at
those slots hold a short fingerprint, which tells lines outside the index apart,
the number of documents with the line, and the largest id among them. Documents
send the hashes of their lines past the shards and hear which to drop, so no line
text is ever shuffled or joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sqlharbor.llm.staging import staged

STRIPPED = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LINES_PER_SHARD = 250_000
HOT_SHARE = 0.001  # so at most 1,000 shards count as hot
BIT_SLACK = 2
GOLDEN = 0x9E3779B97F4A7C15


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit keys, another set for each level."""
    x = keys + np.uint64(GOLDEN * (level + 1) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash over distinct 64-bit keys.

    Every level is a bit array. A key whose position no other key shares sets
    its bit there; the rest go on to the next level. A key's slot is the number
    of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        sizes = [int(bits.sum()) for bits in levels]
        self.bases = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.ranks = [np.cumsum(bits, dtype=np.int64) - bits for bits in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, left = [], keys
        while len(left):
            size = BIT_SLACK * len(left) + 1
            at = (mixed(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key outside the set gets any slot, or -1."""
        out = np.full(len(keys), -1, dtype=np.int64)
        todo = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            at = (mixed(keys[todo], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[at]
            out[todo[hit]] = self.bases[level] + self.ranks[level][at[hit]]
            todo = todo[~hit]
        return out

    def dump(self) -> tuple[bytes, list[int]]:
        return (b"".join(np.packbits(bits).tobytes() for bits in self.levels),
                [len(bits) for bits in self.levels])

    @classmethod
    def load(cls, data: bytes, sizes: list[int]) -> PerfectHash:
        levels, at = [], 0
        for size in sizes:
            raw = np.frombuffer(data, np.uint8, count=-(-size // 8), offset=at)
            levels.append(np.unpackbits(raw, count=size).astype(bool))
            at += len(raw)
        return cls(levels)


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 99) >> np.uint64(32)).astype(np.uint32)


def line_hash(line: Column) -> Column:
    """Hash of a line without outer white space and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(STRIPPED))
    # Without other letters, lower() changes A-Z alone, and is many times as fast as translate().
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.xxhash64(F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, UPPER, UPPER.lower())))


def long_line(line: Column, min_chars: int) -> Column:
    return F.char_length(F.btrim(line, F.lit(STRIPPED))) >= min_chars


def build_index(lines: DataFrame, shards: int) -> DataFrame:
    """One row per shard of the distinct lines (``line``, ``n_docs``, ``last_doc``)."""
    def build(table):
        keys = table.column("line").to_numpy().view(np.uint64)
        found = PerfectHash.build(keys)
        slots = found.slots(keys)
        prints = np.zeros(len(keys), np.uint32)
        counts, last = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        prints[slots] = fingerprint(keys)
        counts[slots] = table.column("n_docs").to_numpy()
        last[slots] = table.column("last_doc").to_numpy()
        bits, sizes = found.dump()
        return pa.table({"shard": table.column("shard")[:1],
                         "bits": pa.array([bits], pa.binary()),
                         "sizes": pa.array([sizes], pa.list_(pa.int64())),
                         "prints": pa.array([prints.tobytes()], pa.binary()),
                         "counts": pa.array([counts.tobytes()], pa.binary()),
                         "last": pa.array([last.tobytes()], pa.binary())})

    return (lines.withColumn("shard", F.pmod("line", F.lit(shards)).cast("int"))
            .groupBy("shard").applyInArrow(build, "shard int, bits binary, sizes array<long>, "
                                           "prints binary, counts binary, last binary"))


def probe_blocks(keyed: DataFrame, shards: int, copies: dict[int, int]) -> DataFrame:
    """Line hashes of a run of documents, one row per shard they have to visit."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for b in batches:
            turn += 1
            lists = b.column(1)
            keys = lists.flatten().to_numpy()
            docs = np.repeat(b.column(0).to_numpy(), lists.value_lengths().to_numpy())
            shard = keys % shards
            order = np.argsort(shard, kind="stable")
            keys, docs, shard = keys[order], docs[order], shard[order]
            starts = np.flatnonzero(np.diff(shard, prepend=-1))
            ends = np.append(starts[1:], len(shard))
            names = shard[starts].tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int32()),
                 pa.array([turn % copies.get(s, 1) for s in names], pa.int32()),
                 pa.array([docs[a:z].tobytes() for a, z in zip(starts, ends)], pa.binary()),
                 pa.array([keys[a:z].tobytes() for a, z in zip(starts, ends)], pa.binary())],
                ["shard", "copy", "docs", "keys"])

    return keyed.mapInArrow(pack, "shard int, copy int, docs binary, keys binary")


def shared_lines(docs: DataFrame, doc_id: str, text: str, min_chars: int,
                 min_docs: int) -> DataFrame:
    """Per document the hashes of the lines it must lose (``doc_id``, ``dropped``)."""
    lines = F.filter(F.split(F.col(text), "\n"), lambda line: long_line(line, min_chars))
    keyed = staged(
        docs.where(F.col(doc_id).isNotNull() & (F.char_length(text) >= min_chars))
        .select(F.col(doc_id).cast("long").alias("doc_id"),
                F.array_distinct(F.transform(lines, line_hash)).alias("lines"))
        .where(F.size("lines") > 0), "line-hashes")
    counted = staged(
        keyed.select("doc_id", F.explode("lines").alias("line")).groupBy("line")
        .agg(F.countDistinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc")),
        "line-counts")
    sizes = counted.agg(F.count("*"), F.sum("n_docs")).first()
    shards = max(1, math.ceil(sizes[0] / LINES_PER_SHARD))
    # Shards that a large share of all probes must visit are held several times.
    load = counted.groupBy(F.pmod("line", F.lit(shards)).cast("int").alias("shard")).agg(
        F.sum("n_docs").alias("probes"))
    even = max(HOT_SHARE, 2 / shards) * (sizes[1] or 0)
    copies = {r["shard"]: math.ceil(r["probes"] / even)
              for r in load.where(F.col("probes") > even).collect()}
    index = build_index(counted, shards)
    spread = F.lit(1)
    for shard, n in copies.items():
        spread = F.when(F.col("shard") == shard, n).otherwise(spread)
    held = index.withColumn("copy", F.explode(F.sequence(F.lit(0), spread - 1)))
    visits = (held.withColumns({"docs": F.lit(None).cast("binary"),
                                "keys": F.lit(None).cast("binary")})
              .unionByName(probe_blocks(keyed, shards, copies), allowMissingColumns=True)
              .repartition("shard", "copy")
              .sortWithinPartitions("shard", "copy", F.col("keys").isNotNull()))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["bits", "sizes", "prints", "counts", "last", "docs", "keys"]
        for b in batches:
            for i in range(b.num_rows):
                row = {n: b.column(b.schema.get_field_index(n))[i].as_py() for n in names}
                if row["keys"] is None:  # the shard itself comes before its visitors
                    found = PerfectHash.load(row["bits"], row["sizes"])
                    prints = np.frombuffer(row["prints"], np.uint32)
                    counts, last = (np.frombuffer(row[n], np.int64) for n in ("counts", "last"))
                    continue
                keys, owners = (np.frombuffer(row[n], np.int64) for n in ("keys", "docs"))
                slots = found.slots(keys.view(np.uint64))
                drop = ((slots >= 0) & (prints[slots] == fingerprint(keys.view(np.uint64)))
                        & (counts[slots] >= min_docs) & (last[slots] > owners))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owners[drop]), pa.array(keys[drop])], ["doc_id", "line"])

    return (visits.mapInArrow(probe, "doc_id long, line long").groupBy("doc_id")
            .agg(F.collect_set("line").alias("dropped")))


@F.pandas_udf(T.ArrayType(T.BooleanType()))
def are_members(values: pd.Series, members: pd.Series) -> pd.Series:
    """For each value of a list, whether another list holds it; by sorting, as both can be long."""
    return pd.Series([None if m is None else np.isin(v, m) for v, m in zip(values, members)],
                     dtype=object)


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Remove lines found in ``min_docs`` or more documents from all but the last of them.

    Lines are compared without outer white space and with A-Z in lower case, and
    only those of at least ``min_chars`` characters count. The document with the
    largest id keeps its copies. Adds ``n_lines``, ``n_dropped`` and replaces the
    text; all other columns stay.

    A NULL text becomes an empty one, with one empty line. Rows with a NULL id
    keep all lines and don't count as documents; rows that repeat an id count once.
    """
    whole = docs.drop("n_lines", "n_dropped").withColumn(text, F.coalesce(text, F.lit("")))
    # The names of the new columns serve for the join, as no other column can have them.
    drops = shared_lines(docs, doc_id, text, min_chars, min_docs).select(
        F.col("doc_id").alias("n_lines"), F.col("dropped").alias("n_dropped"))
    joined = whole.join(drops, F.col(doc_id) == F.col("n_lines"), "left")
    lines, touched = F.split(F.col(text), "\n"), F.col("n_dropped").isNotNull()
    shared = are_members(F.when(touched, F.transform(lines, line_hash)), F.col("n_dropped"))
    kept = F.filter(F.arrays_zip(lines.alias("line"), shared.alias("shared")),
                    lambda x: ~(long_line(x["line"], min_chars) & x["shared"]))
    return (joined.withColumns({"n_lines": F.size(lines).cast("long"),
                                "n_dropped": F.when(touched, kept["line"])})
            .withColumns({text: F.when(touched, F.array_join("n_dropped", "\n"))
                          .otherwise(F.col(text)),
                          "n_dropped": F.when(touched, F.col("n_lines") - F.size("n_dropped"))
                          .otherwise(0).cast("long")}))
