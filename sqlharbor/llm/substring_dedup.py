"""Removing passages that an earlier document already holds, byte for byte.

Whether a string of ``length`` bytes occurs elsewhere is settled by prefix
doubling, as in building a suffix array: positions are ranked by a hash of their
first bytes, then by sorting pairs of ranks at growing offsets, until the ranks
cover ``length`` bytes.

Only positions that can matter enter that process. Each string elects a landmark,
the smallest hash among its 24-byte pieces, so equal strings elect equal
landmarks. Neighbouring strings mostly share theirs and form a stretch. A stretch
whose landmark occurs nowhere else is unique. Stretches equal as a whole are
folded into the one in the first document, which settles the others. What remains
are the edges of repeated passages. Their text is dealt out by landmark, and each
task sorts the positions it got. Where a landmark has too many different stretches
for one task, Spark sorts their positions over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlharbor.llm.staging import discard, staged
from sqlharbor.llm.words import BASE, groups, powers, prefix_hash, scramble, span_hash

PIECE = 24
FIRST_RANK = 13  # bytes hashed to begin with; the first pair covers twice as many
STRETCHES_PER_PART = 750_000
EDGE_BYTES_PER_PART = 2 << 20
CROWDED = 5_000  # different stretches of one landmark, beyond which all tasks sort them
SENT_BYTES = 16 << 20
RANKS_PER_BATCH = 200_000
SPOT = np.dtype([("mark", "u8"), ("doc", "i8"), ("start", "i4"), ("count", "i4"), ("told", "?")])


def sliding_min(a: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        a = np.minimum(a[:-step], a[step:])
        done += step
    return a


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one landmark: landmark, text number, start and number of strings."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    prefix, (_, down) = prefix_hash(data), powers(len(data) + 1)
    pieces = (prefix[PIECE:] - prefix[:-PIECE]) * down[:len(data) - PIECE + 1]
    marks = sliding_min(pieces, length - PIECE + 1)
    starts = np.cumsum(sizes) - sizes
    last = starts + sizes - length  # where a text's last string starts
    breaks = np.append(True, marks[1:] != marks[:-1])
    for at in (starts, last + 1):
        breaks[at[(at >= 0) & (at < len(breaks))]] = True
    runs = np.flatnonzero(breaks)
    text = np.searchsorted(starts, runs, side="right") - 1
    counts = np.diff(np.append(runs, len(breaks)))
    inside = runs <= last[text]
    runs, text, counts = runs[inside], text[inside], counts[inside]
    return marks[runs], text, runs - starts[text], counts


def send_stretches(length: int, parts: int):
    """A batch function that packs the stretches of documents by the partition of their landmark."""
    def pack(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        marks, docs, starts, counts = (np.concatenate(c) for c in zip(*found))
        part = (scramble(marks) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(parts + 1))
        # 48 bits tell the landmarks of a partition apart.
        columns = (marks[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6], docs[order],
                   starts[order].astype(np.int32), counts[order].astype(np.int32))
        filled = np.flatnonzero(np.diff(edges))
        spans = [(edges[i], edges[i + 1]) for i in filled]
        packed = [pa.array([columns[0][a:z].tobytes() for a, z in spans], pa.binary())]
        for c in columns[1:]:  # differences are small numbers, which the shuffle compresses
            packed.append(pa.array([np.diff(c[a:z], prepend=c.dtype.type(0)).tobytes()
                                    for a, z in spans], pa.binary()))
        return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), *packed],
                                          ["part", "marks", "docs", "starts", "counts"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for b in batches:
            ids = b.column(0).to_numpy()
            sizes = pc.binary_length(b.column(1)).to_pylist()
            for part in groups(sizes):
                texts = b.column(1).slice(part.start, part.stop - part.start).to_pylist()
                marks, text, starts, counts = stretches(texts, length)
                if len(marks):
                    found.append((marks, ids[part][text], starts, counts))
                held += sum(sizes[part])
                if held > SENT_BYTES and found:
                    yield pack(found)
                    found, held = [], 0
        if found:
            yield pack(found)

    return send


def keep_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on stretches whose landmark occurs more than once.

    One stretch per landmark is remembered until a second one shows up; later
    ones pass straight through. So memory follows the number of different
    landmarks, however often one is repeated.
    """
    known, fresh, waiting = np.zeros(0, SPOT), [], 0

    def settle() -> tuple[np.ndarray, pa.RecordBatch]:
        spots = np.concatenate([known, *fresh])
        spots = spots[np.argsort(spots["mark"], kind="stable")]
        first = np.flatnonzero(np.append(True, spots["mark"][1:] != spots["mark"][:-1]))
        sizes = np.diff(np.append(first, len(spots)))
        out = spots[np.repeat(sizes > 1, sizes) & ~spots["told"]]
        left = spots[first]
        left["told"] |= sizes > 1
        return left, pa.RecordBatch.from_arrays(
            [pa.array(out["doc"]), pa.array(out["start"]), pa.array(out["count"]),
             pa.array(out["mark"].astype(np.int64))], ["doc", "start", "n", "mark"])

    for b in batches:
        for marks, docs, starts, counts in zip(*(c.to_pylist() for c in b.columns)):
            raw = np.frombuffer(marks, np.uint8).reshape(-1, 6)
            spots = np.zeros(len(raw), SPOT)
            wide = np.zeros((len(raw), 8), np.uint8)
            wide[:, :6] = raw
            spots["mark"] = wide.view("<u8")[:, 0]
            spots["doc"] = np.cumsum(np.frombuffer(docs, np.int64))
            spots["start"] = np.cumsum(np.frombuffer(starts, np.int32), dtype=np.int32)
            spots["count"] = np.cumsum(np.frombuffer(counts, np.int32), dtype=np.int32)
            fresh.append(spots)
            waiting += len(spots)
            if waiting > max(len(known), 200_000):
                known, out = settle()
                fresh, waiting = [], 0
                yield out
    if fresh:
        yield settle()[1]


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite spans that overlap or touch."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > ends[:-1])
    return starts[new], ends[np.append(new[1:], True)]


def describe(length: int):
    """A batch function over (doc, text, stretches): content hashes and the text they cover."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc, text, spots in zip(b.column(0).to_pylist(), b.column(1), b.column(2)):
                data, spots = np.frombuffer(text.as_py(), np.uint8), spots.values.flatten()
                start, n, mark = (s.to_numpy() for s in spots)
                inside = start + n + length - 1 <= len(data)
                start, n, mark = start[inside], n[inside], mark[inside]
                if not len(start):
                    continue
                end = start + n + length - 1
                hashes = span_hash(prefix_hash(data), start, end) ^ n.astype(np.uint64)
                a, z = merged(start, end)
                rows.append((doc, start, n, mark, hashes.view(np.int64), a,
                             [data[i:j].tobytes() for i, j in zip(a, z)]))
                if len(rows) == 500:
                    yield batch(rows)
                    rows = []
            if rows:
                yield batch(rows)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), *(pa.list_(t) for t in (pa.int32(), pa.int32(), pa.int64(),
                                                     pa.int64(), pa.int32(), pa.binary()))]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), types)],
            ["doc", "start", "n", "mark", "hash", "at", "bytes"])

    return apply


def offsets(length: int) -> list[int]:
    """How far apart the two ranks of a pair lie in each round after the first."""
    covered, steps = 2 * FIRST_RANK, []
    while covered < length:
        steps.append(min(covered, length - covered))
        covered += steps[-1]
    return steps


def positions(length: int):
    """A batch function: the first pair of ranks of every position that a later round looks up.

    These are the starts of the open strings and what lies at the rounds' offsets from them.
    """
    steps = offsets(length)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            held = np.append(0, np.cumsum(pc.binary_length(b.column(3).flatten()).to_numpy()))
            last = np.cumsum(pc.list_value_length(b.column(3)).to_numpy())
            for part in groups(np.diff(held[last], prepend=0).tolist()):
                rows = b.slice(part.start, part.stop - part.start)
                spots, at, pieces = (rows.column(i).flatten() for i in (1, 2, 3))
                start, n = (s.to_numpy().astype(np.int64) for s in spots.flatten())
                at = at.to_numpy().astype(np.int64)
                spot_row, piece_row = (np.repeat(np.arange(len(rows)), pc.list_value_length(
                    rows.column(i)).to_numpy()) for i in (1, 2))
                piece = np.searchsorted(piece_row << 32 | at, spot_row << 32 | start, side="right") - 1
                sizes = pc.binary_length(pieces).to_numpy().astype(np.int64)
                before = np.cumsum(sizes) - sizes
                first = before[piece] + start - at[piece]
                depth = np.zeros(sizes.sum() + 1, np.int64)
                np.add.at(depth, first, 1)
                np.add.at(depth, first + n, -1)
                wanted = np.cumsum(depth) > 0
                for step in reversed(steps):
                    wanted[step:] |= wanted[:-step].copy()
                where = np.flatnonzero(wanted)
                prefix = prefix_hash(np.frombuffer(b"".join(pieces.to_pylist()), np.uint8))
                piece = np.searchsorted(before, where, side="right") - 1
                ranks = [span_hash(prefix, where + i, where + i + FIRST_RANK).view(np.int64)
                         for i in (0, FIRST_RANK)]
                out = pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(piece_row[piece])),
                     pa.array(where - before[piece] + at[piece]), *map(pa.array, ranks)],
                    ["doc", "pos", "rank", "next"])
                for i in range(0, len(where), RANKS_PER_BATCH):
                    yield out.slice(i, RANKS_PER_BATCH)

    return apply


def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give equal pairs of ranks one new rank and drop pairs that stand alone.

    Rows come sorted by pair. Those at either end of a batch stay, since their
    equals may be in a neighbouring one; a lone position does no harm later.
    """
    for b in batches:
        if len(b):
            rank, following = (b.column(i).to_numpy().view(np.uint64) for i in (2, 3))
            same = (rank[1:] == rank[:-1]) & (following[1:] == following[:-1])
            kept = np.flatnonzero(np.append(same, True) | np.append(True, same))
            new = scramble(rank[kept] * np.uint64(BASE) + following[kept])
            doc, pos = (b.column(i).take(pa.array(kept)) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([doc, pos, pa.array(new.view(np.int64))],
                                             ["doc", "pos", "rank"])


def edge_texts(length: int):
    """A batch function over (doc, stretches, text): one row per stretch with the text it covers."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            docs, starts, marks, texts = [], [], [], []
            for doc, spots, at, pieces in zip(b.column(0).to_pylist(), *(b.column(i) for i in (1, 2, 3))):
                start, n, mark = (s.to_numpy() for s in spots.values.flatten())
                at, pieces = at.values.to_numpy(), pieces.as_py()
                piece = np.searchsorted(at, start, side="right") - 1
                first = start - at[piece]
                texts += [pieces[i][a:z] for i, a, z in zip(
                    piece.tolist(), first.tolist(), (first + n + length - 1).tolist())]
                docs.append(np.full(len(start), doc))
                starts.append(start)
                marks.append(mark)
            if texts:
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.concatenate(c)) for c in (docs, starts, marks)),
                     pa.array(texts, pa.binary())], ["doc", "start", "mark", "text"])

    return apply


def sort_edges(length: int):
    """A batch function over all stretches of some landmarks: runs of strings that an earlier document holds.

    Prefix doubling over the texts of the partition, which the caller keeps small.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema(
            [("doc", pa.int64()), ("start", pa.int32()), ("text", pa.binary())]))
        if not len(rows):
            return
        sizes = pc.binary_length(rows["text"]).to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(rows["text"].to_pylist()), np.uint8)
        counts = sizes - length + 1
        before = np.cumsum(counts) - counts
        row = np.repeat(np.arange(len(rows)), counts)
        inside = np.arange(len(row)) - before[row]
        where = (np.cumsum(sizes) - sizes)[row] + inside
        at = np.arange(len(data) - FIRST_RANK + 1)
        ranks = span_hash(prefix_hash(data), at, at + FIRST_RANK)
        ranks = scramble(ranks[:-FIRST_RANK] * np.uint64(BASE) + ranks[FIRST_RANK:])
        *steps, last = offsets(length)
        for step in steps:
            ranks = np.unique(ranks, return_inverse=True)[1]
            ranks = ranks[:-step] * len(data) + ranks[step:]
        ranks = np.unique(ranks, return_inverse=True)[1]
        ranks = ranks[where] * len(data) + ranks[where + last]
        order = np.argsort(ranks)
        new = np.append(True, np.diff(ranks[order]) != 0)
        docs = rows["doc"].to_numpy()
        first_doc = np.minimum.reduceat(docs[row[order]], np.flatnonzero(new))
        repeated = np.zeros(len(row) + 1, bool)
        repeated[order] = docs[row[order]] > first_doc[np.cumsum(new) - 1]
        edge = np.append(True, repeated[1:] != repeated[:-1])
        edge[before] = True
        runs = np.flatnonzero(edge)
        ends = np.append(runs[1:], len(row))
        runs, ends = runs[repeated[runs]], ends[repeated[runs]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs[row[runs]]),
             pa.array((rows["start"].to_numpy()[row[runs]] + inside[runs]).astype(np.int32)),
             pa.array((ends - runs).astype(np.int32))], ["doc", "start", "n"])

    return apply


def double_ranks(pairs: DataFrame, length: int) -> DataFrame:
    """Ranks over ``length`` bytes of all positions that share theirs, and of few others.

    ``pairs`` has ``doc``, ``pos`` and two ranks, of the bytes from there on and of those
    that follow. The sort includes the position, so a pair that very many positions
    share is split over tasks. A round's table goes once the next round's is written.
    """
    ranks = None
    for step in [*offsets(length), None]:
        earlier, ranks = ranks, staged(pairs.orderBy("rank", "next", "doc", "pos").mapInArrow(
            rerank, "doc long, pos long, rank long"), "ranks")
        if earlier:
            discard(earlier)
        if step:
            later = ranks.select("doc", (F.col("pos") - step).alias("pos"),
                                 F.col("rank").alias("next"))
            pairs = ranks.join(later, ["doc", "pos"]).select("doc", "pos", "rank", "next")
    return ranks


def dealt_stretches(source: DataFrame, length: int) -> DataFrame:
    """All stretches, packed, with those of one landmark in one partition and partitions of like size."""
    size = source.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    parts = max(1, math.ceil(2 * size / (length - PIECE + 2) / STRETCHES_PER_PART))
    return source.mapInArrow(send_stretches(length, parts), "part int, marks binary, docs binary, "
                             "starts binary, counts binary").repartitionById(parts, "part").drop("part")


def repeated_spans(source: DataFrame, length: int) -> DataFrame:
    """Per document (``doc``) the spans to remove, from ``doc`` and binary ``data``."""
    spots = staged(dealt_stretches(source, length).mapInArrow(
        keep_repeated, "doc long, start int, n int, mark long"), "stretches")
    by_doc = spots.groupBy("doc").agg(F.collect_list(F.struct("start", "n", "mark")).alias("spots"))
    found = staged(source.join(by_doc, "doc").select("doc", "data", "spots").mapInArrow(
        describe(length), "doc long, start array<int>, n array<int>, mark array<long>, "
        "hash array<long>, at array<int>, bytes array<binary>"), "repeated-text")
    discard(spots)
    each = found.select("doc", F.explode(F.arrays_zip("start", "n", "mark", "hash")).alias("s")
                        ).select("doc", "s.*")
    contents = staged(each.groupBy("hash", "mark").agg(F.min("doc").alias("first_doc")), "contents")
    # A landmark's strings can only differ in where they occur if its stretches began in several documents.
    variety = contents.groupBy("mark").agg(
        F.count("*").alias("variants"), F.min("first_doc").alias("a"), F.max("first_doc").alias("z")
    ).where("a < z").select("mark", "variants")
    firsts = contents.join(variety, "mark", "left").select("hash", "first_doc", "variants")
    judged = staged(each.join(firsts, "hash").where("doc > first_doc or variants > 1").select(
        "doc", "start", "n", "mark", (F.col("doc") > F.col("first_doc")).alias("repeated"),
        (F.col("variants") > CROWDED).alias("crowded")), "judged")
    discard(contents)
    spans = judged.where("repeated").select("doc", "start", "n")
    texts = found.select("doc", "at", "bytes")
    sizes = {r["crowded"]: r["size"] for r in judged.where("not repeated").groupBy("crowded").agg(
        F.sum(F.col("n") + length - 1).alias("size")).collect()}
    if False in sizes:
        edges = judged.where("not repeated and not crowded").groupBy("doc").agg(
            F.collect_list(F.struct("start", "n", "mark")).alias("spots"))
        spans = spans.union(staged(
            edges.join(texts, "doc").mapInArrow(edge_texts(length), "doc long, start int, mark long, text binary")
            .repartition(math.ceil(sizes[False] / EDGE_BYTES_PER_PART), "mark").drop("mark")
            .mapInArrow(sort_edges(length), "doc long, start int, n int"), "repeated-edges"))
    if True in sizes:
        edges = judged.where("not repeated and crowded").groupBy("doc").agg(
            F.collect_list(F.struct("start", "n")).alias("spots"))
        ranks = double_ranks(edges.join(texts, "doc").mapInArrow(
            positions(length), "doc long, pos long, rank long, next long"), length)
        first = ranks.groupBy("rank").agg(F.min("doc").alias("first_doc"))
        spans = spans.union(staged(ranks.join(first, "rank").where("doc > first_doc").select(
            "doc", F.col("pos").cast("int").alias("start"), F.lit(1).alias("n")), "repeated-strings"))
        discard(ranks)
    discard(found)
    return spans.groupBy("doc").agg(
        F.collect_list(F.struct("start", (F.col("n") + length - 1 + F.col("start")).alias("end")))
        .alias("spans"))


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           length: int = 50) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that a smaller id's text also holds.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the remaining bytes. Texts are compared as given, so a
    removal never hides another. ``kept`` is binary since a cut may fall inside
    a character. ``length`` must be at least 32.

    A NULL text counts as empty. Rows with a NULL id stay whole and don't
    affect others. Rows that repeat an id are taken to repeat its text too.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc"),
                         F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))
    spans = repeated_spans(source.where(F.col("doc").isNotNull()
                                        & (F.octet_length("data") >= length)), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in groups(pc.binary_length(b.column(1)).to_pylist(), 4 << 20):
                rows, out = b.slice(part.start, part.stop - part.start), []
                for data, spots in zip(rows.column(1).to_pylist(), rows.column(2)):
                    if not spots.is_valid:
                        out.append((len(data), 0, 0, data))
                        continue
                    a, z = merged(*(s.to_numpy() for s in spots.values.flatten()))
                    kept = b"".join(data[i:j] for i, j in zip([0, *z.tolist()],
                                                              [*a.tolist(), len(data)]))
                    out.append((len(data), len(data) - len(kept), len(a), kept))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (
                    pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return source.join(spans, "doc", "left").select("doc", "data", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
