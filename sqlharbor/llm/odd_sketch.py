"""Near-duplicate groups by MinHash, with odd sketches to judge candidates.

Each document's set of word shingles gives two kinds of MinHash samples: the least hash
under each of many hash functions, and the thousand least hashes under one. Bands of the
first kind that two documents have in common make them candidates. The second kind is
folded into an odd sketch, a bitmap in which each sample flips one bit. Samples that two
documents share cancel out when their bitmaps are XORed, so the number of bits left
tells how similar they are, most precisely when they are very similar. What passes
that test is compared on the full sets.

Groups of very many near copies never form all their pairs. First every document is
compared with a few others, one picked at random from each band it shares. That links
most of a large group. Only candidates that are still in different groups are then
compared one by one, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sqlharbor.llm.components import connected_components, local_forest
from sqlharbor.llm.staging import staged
from sqlharbor.llm.words import BASE, WHITE_SPACE, find_words, groups, scramble
from sqlharbor.operators.skew import DEFAULT_MIN_SHARE, salted_join

BANDS = 40
BAND_SAMPLES = 5  # 40 bands of 5 miss one in ten million pairs that are 0.8 similar
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_SAMPLES = 1000
SKETCH_BITS = 1024
GROUP_BYTES = 1 << 18  # of text whose hashes are worked on together, small enough for a core's cache
DEVIATIONS = 5  # by how much a sketch may understate the similarity, in standard deviations
PARTNERS = 2
BLOCK = 500

_random = np.random.default_rng(13)
FACTORS = _random.integers(1, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 1 << 63, SAMPLES, dtype=np.uint64)


def distinct_shingles(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different word shingles of each text, and the number of that text.

    A text of fewer words has them all as its only shingle, and one without words has none.
    """
    words = find_words([t.lower() for t in texts], WHITE_SPACE)
    first, counts = words.first[:-1], np.diff(words.first)
    starts = np.arange(max(0, len(words.hashes) - size + 1))
    inside = starts + size <= words.first[words.owner[starts] + 1]
    hashes, owner = [words.shingles(size)[inside]], [words.owner[starts[inside]]]
    for fewer in range(1, size):
        short = np.flatnonzero(counts == fewer)
        hashes.append(scramble(words.shingles(fewer)[first[short]] + np.uint64(fewer)))
        owner.append(short)
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[:len(hashes)]
    return hashes[new], owner[new]


def odd_sketches(hashes: np.ndarray, owner: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of 64-bit words per text, from what ``distinct_shingles`` gives."""
    # Hashes are sorted within a text, so the least ones come first.
    least = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts) < SKETCH_SAMPLES
    bits = (scramble(hashes[least]) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flips = np.bincount(bits + owner[least] * SKETCH_BITS, minlength=len(counts) * SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.uint64).reshape(-1, SKETCH_BITS // 64)


def describe(size: int):
    """A batch function over (doc, text): size, digest, MinHash bands and odd sketch of the set."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in groups(pc.binary_length(b.column(1)).to_pylist(), GROUP_BYTES):
                rows = b.slice(part.start, part.stop - part.start)
                yield sketches(rows.column(0), rows.column(1).to_pylist())

    def sketches(docs: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        hashes, owner = distinct_shingles(texts, size)
        counts = np.bincount(owner, minlength=len(texts))
        filled = np.flatnonzero(counts)
        starts = (np.cumsum(counts) - counts)[filled]
        samples = np.zeros((len(texts), SAMPLES), np.uint64)
        digest = np.zeros((len(texts), 2), np.uint64)
        if len(filled):
            for i in range(SAMPLES):
                samples[filled, i] = np.minimum.reduceat(hashes * FACTORS[i] + SHIFTS[i], starts)
            digest[filled, 0] = np.add.reduceat(scramble(hashes), starts)
            digest[filled, 1] = np.bitwise_xor.reduceat(scramble(hashes + np.uint64(1)), starts)
        bands = np.zeros((len(texts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for i in range(BAND_SAMPLES):
            bands = bands * np.uint64(BASE) + samples[:, i::BAND_SAMPLES]
        sketch = odd_sketches(hashes, owner, counts)

        def lists(values: np.ndarray, width: int) -> pa.Array:
            return pa.ListArray.from_arrays(np.arange(0, len(texts) * width + 1, width, dtype=np.int32),
                                            pa.array(values.ravel().view(np.int64)))

        return pa.RecordBatch.from_arrays(
            [docs, pa.array(counts), lists(digest, 2), lists(scramble(bands), BANDS),
             lists(sketch, SKETCH_BITS // 64)], ["doc", "n", "digest", "bands", "sketch"])

    return apply


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)


def looks_similar(bits: np.ndarray, a_n: np.ndarray, b_n: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes whose sketches differ in ``bits`` may be ``percent`` % alike.

    The sizes tell how many elements two sets that similar share at least, and so how many
    samples they don't. Chance enters twice: in which elements are samples, if not all are,
    and in flips of one bit that cancel out.
    """
    larger, smaller = np.maximum(a_n, b_n), np.minimum(a_n, b_n)
    most = np.minimum(larger, SKETCH_SAMPLES)
    common = (larger + smaller) * (percent / (100 + percent)) * most / larger
    spread = np.sqrt(np.maximum(common * (1 - common / most), 0)) * (larger > SKETCH_SAMPLES)
    flips = most + np.minimum(smaller, SKETCH_SAMPLES) - 2 * common + 2 * DEVIATIONS * spread
    left = np.exp(flips * (-2 / SKETCH_BITS))
    cancelled = np.maximum(SKETCH_BITS / 4 * (1 - left * left) - flips * left * left, 1)
    limit = SKETCH_BITS / 2 * (1 - left) + DEVIATIONS * np.sqrt(cancelled)
    return (smaller * 100 >= larger * percent) & (bits <= limit)


def matrix(sketch: pa.Array) -> np.ndarray:
    return sketch.flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_BITS // 64)


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes = pc.add(pc.binary_length(b.column(2)), pc.binary_length(b.column(3))).to_pylist()
            for part in groups(sizes, GROUP_BYTES):
                rows = b.slice(part.start, part.stop - part.start)
                both = [t for pair in zip(rows.column(2).to_pylist(), rows.column(3).to_pylist())
                        for t in pair]
                hashes, owner = distinct_shingles(both, size)
                order = np.lexsort((hashes, owner // 2))
                hashes, pair = hashes[order], (owner // 2)[order]
                twice = (hashes[1:] == hashes[:-1]) & (pair[1:] == pair[:-1])
                shared = np.bincount(pair[1:][twice], minlength=len(rows))
                union = np.bincount(pair, minlength=len(rows)) - shared
                alike = pa.array(100 * shared >= percent * union)
                yield pa.RecordBatch.from_arrays([rows.column(0).filter(alike),
                                                  rows.column(1).filter(alike)], ["a", "b"])

    first, second = (texts.select(F.col("doc").alias(c), F.col("data").alias(f"{c}_data")) for c in "ab")
    return pairs.join(first, "a").join(second, "b").select("a", "b", "a_data", "b_data").mapInArrow(
        compare, "a long, b long")


def near_duplicate_sets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5,
                        percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are at least ``percent`` % alike.

    Words are separated by white space and lower-cased within ASCII; likeness is the size of
    the intersection over that of the union. Returns ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id that links lead to) and ``kept`` (whether that is the document
    itself).

    A text of fewer words than a shingle has them all as its only shingle. NULL and empty texts
    have an empty set and are linked with nothing. Rows with a NULL id have no group and aren't
    kept. Rows that repeat an id are taken to repeat its text too, and each comes back.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc"),
                         F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))
    every = staged(source.mapInArrow(describe(shingle), "doc long, n long, digest array<long>, "
                                     "bands array<long>, sketch array<long>"), "sketches")
    # Equal sets are one document from here on, the one with the smallest id.
    filled = every.where("n > 0 and doc is not null")
    folded = staged(filled.groupBy("digest").agg(F.min("doc").alias("doc")), "different-sets")
    distinct = staged(filled.drop("digest").join(folded.select("doc"), "doc").dropDuplicates(["doc"]),
                      "distinct-sketches")
    texts = source.join(folded.select("doc"), "doc").dropDuplicates(["doc"])

    links = confirmed(likely_pairs(distinct, percent), texts, shingle, percent)
    linked = staged(connected_components(local_forest(links)), "linked")
    members = distinct.join(linked, F.col("doc") == F.col("node"), "left").select(
        "doc", "bands", F.coalesce("component", "doc").alias("part"))
    joined = connected_components(local_forest(remaining_links(members, texts, shingle, percent)))
    component = members.join(joined, F.col("part") == F.col("node"), "left").select(
        "doc", F.coalesce("component", "part").alias("component_id"))
    by_set = folded.join(component, "doc").select("digest", "component_id")
    found = every.join(by_set, "digest", "left")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc"))
    group = F.when(F.col("doc").isNotNull(), own)
    return found.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"),
                        group.alias("component_id"),
                        F.coalesce(F.col("doc") == group, F.lit(False)).alias("kept"))


def in_buckets(sketches: DataFrame, *columns: str) -> DataFrame:
    return sketches.select(F.explode("bands").alias("bucket"), "doc", *columns)


def crowded(buckets: DataFrame) -> DataFrame:
    """Buckets with a large share of all memberships, of which there can be few."""
    members = buckets.agg(F.sum("size")).first()[0] or 0
    return buckets.where(F.col("size") > members * DEFAULT_MIN_SHARE).select("bucket")


def likely_pairs(sketches: DataFrame, percent: int) -> DataFrame:
    """Each document with the most similar of the documents picked from its buckets."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = differing_bits(matrix(b.column(4)), matrix(b.column(5)))
            alike = looks_similar(bits, b.column(2).to_numpy(), b.column(3).to_numpy(), percent)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(bits)],
                                             ["a", "b", "bits"]).filter(pa.array(alike))

    mask = F.xxhash64("bucket")  # makes the smallest id of a bucket any of its ids
    buckets = staged(in_buckets(sketches).groupBy("bucket").agg(
        F.count("*").alias("size"), F.min(F.col("doc").bitwiseXOR(mask)).alias("least")
    ).where("size > 1").select("bucket", "size", F.col("least").bitwiseXOR(mask).alias("b")), "buckets")
    pairs = salted_join(in_buckets(sketches), buckets.select("bucket", "b"), ["bucket"], "doc",
                        hot=crowded(buckets)).where("doc != b").select(F.col("doc").alias("a"), "b")
    first, second = (sketches.select(F.col("doc").alias(c), F.col("n").alias(f"{c}_n"),
                                     F.col("sketch").alias(f"{c}_sketch")) for c in "ab")
    judged = pairs.distinct().join(first, "a").join(second, "b").select(
        "a", "b", "a_n", "b_n", "a_sketch", "b_sketch").mapInArrow(judge, "a long, b long, bits long")
    # A document has one partner per band at most.
    rank = F.row_number().over(Window.partitionBy("a").orderBy("bits", "b"))
    return judged.withColumn("rank", rank).where(F.col("rank") <= PARTNERS).select("a", "b")


def remaining_links(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between groups (``part``) whose members share a bucket, as few as connect them.

    The members of a bucket are dealt into blocks, and any two blocks meet in one place.
    """
    buckets = staged(in_buckets(members, "part").groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("part").alias("low"), F.max("part").alias("high")
    ).where("low < high").select("bucket", "size"), "mixed-buckets")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    inside = salted_join(in_buckets(members, "part"), buckets, ["bucket"], "doc",
                         hot=crowded(buckets)).join(texts, "doc").withColumn(
        "own", F.pmod(F.xxhash64("doc"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))

    def compare(rows: pa.RecordBatch) -> pa.RecordBatch:
        low, high, own, part = (rows.column(i).to_numpy() for i in (1, 2, 3, 4))
        hashes, owner = distinct_shingles(rows.column(5).to_pylist(), size)
        n = np.bincount(owner, minlength=len(rows))
        sketch, sets = odd_sketches(hashes, owner, n), np.split(hashes, np.cumsum(n)[:-1])
        group, links = part.copy(), []
        second = np.flatnonzero(own == high[0])
        for i in np.flatnonzero(own == low[0]):
            apart = second[(group[second] != group[i]) & ((second > i) | (low[0] != high[0]))]
            bits = differing_bits(sketch[i], sketch[apart])
            for j in apart[looks_similar(bits, n[i], n[apart], percent)]:
                if group[i] != group[j]:
                    shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * shared >= percent * (n[i] + n[j] - shared):
                        links.append((part[i], part[j]))
                        group[group == group[j]] = group[i]
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)],
                                          ["a", "b"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for b in batches:
            rows = b if held is None else pa.concat_batches([held, b])
            keys = np.stack([rows.column(i).to_numpy() for i in range(3)])
            edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *edges], edges):
                yield compare(rows.slice(start, end - start))
            held = rows.slice(edges[-1]) if len(edges) else rows
        if held is not None and len(held):
            yield compare(held)

    # Comparing is the work here, not reading, so tasks must not be merged for holding few rows.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = ["bucket", "low", "high"]
    return inside.select("bucket", F.least("own", "other").alias("low"),
                         F.greatest("own", "other").alias("high"), "own", "part", "data"
                         ).repartition(tasks, *place).sortWithinPartitions(*place).mapInArrow(
        meet, "a long, b long")
