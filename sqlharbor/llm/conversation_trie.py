"""Merging conversations that begin alike into a tree of their common beginnings.

Every different turn gets a number, so a conversation is a row of numbers, and Spark
sorts these rows into shards of bounded size. Each shard keeps its conversations in a
ternary search tree. Inserting the middle one first, then the middle of each half,
keeps the choices at every turn balanced.

A beginning may go on in the next shard, but only if it lies on the first or the last
path of its own. Those boundary nodes are merged. All figures are sums over shards,
once what two neighbouring shards both counted is taken off.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sqlharbor.llm.staging import staged
from sqlharbor.operators.skew import salted_join

SHARD_TURNS = 50_000
FLUSH_ROWS = 50_000
FIGURES = ["n_convs", "n_children", "n_leaves", "all_chars", "own_chars"]
NODE = pa.schema([("shard", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary()),
                  ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
                  *((name, pa.int64()) for name in FIGURES), ("ends", pa.binary()),
                  ("first_codes", pa.list_(pa.int64())), ("last_codes", pa.list_(pa.int64())),
                  ("last_chars", pa.list_(pa.int64()))])
NODE_DDL = ("shard long, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, "
            + "".join(f"{name} long, " for name in FIGURES)
            + "ends binary, first_codes array<long>, last_codes array<long>, last_chars array<long>")


class TurnTree:
    """Ternary search tree over numbered turns; node 0 is the beginning without a turn.

    ``less`` and ``more`` lead to other turns at the same place, ``next`` to the turns after it.
    A node is always newer than the one before it in a conversation.
    """

    def __init__(self) -> None:
        self.code, self.less, self.more, self.next = [-1], [0], [0], [0]
        self.parent, self.depth, self.chars = [0], [0], [0]
        self.ends: list[list[int]] = [[]]

    def insert(self, codes: list[int], chars: list[int], convs: list[int]) -> None:
        node = 0
        for code, size in zip(codes, chars):
            node = self.child(node, code, size)
        self.ends[node] = convs

    def child(self, parent: int, code: int, size: int = 0) -> int:
        """The node of turn ``code`` after ``parent``, made if there is none."""
        links, at = self.next, parent
        while node := links[at]:
            if self.code[node] == code:
                return node
            links, at = self.less if code < self.code[node] else self.more, node
        links[at] = node = len(self.code)
        for values, value in ((self.code, code), (self.less, 0), (self.more, 0), (self.next, 0),
                              (self.parent, parent), (self.depth, self.depth[parent] + 1),
                              (self.chars, size), (self.ends, [])):
            values.append(value)
        return node

    def totals(self) -> tuple[list[int | None], list[list[int]]]:
        """Smallest member and ``FIGURES`` of every node, gathered from the newest node to the oldest."""
        lowest = [min(e, default=None) for e in self.ends]
        figures = [[len(e), 0, 0, 0, 0] for e in self.ends]
        for node in range(len(self.code) - 1, -1, -1):
            own = figures[node]
            own[2] += own[1] == 0
            own[3] += own[0] * self.chars[node]
            own[4] += self.chars[node]
            if node:
                up = self.parent[node]
                above = figures[up]
                above[0] += own[0]
                above[1] += 1
                for i in (2, 3, 4):
                    above[i] += own[i]
                if lowest[up] is None or lowest[node] < lowest[up]:
                    lowest[up] = lowest[node]
        return lowest, figures


def median_order(n: int) -> Iterator[int]:
    """All numbers below ``n``: the middle one, then the middle ones of both halves, and so on."""
    todo = [(0, n)]
    while todo:
        low, high = todo.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            todo += [(low, middle), (middle + 1, high)]


def path_keys(codes: list[int]) -> Iterator[bytes]:
    """A digest of each beginning of a path, the empty one first."""
    digest = hashlib.blake2b(digest_size=16)
    yield digest.digest()
    for code in codes:
        digest.update(code.to_bytes(8, "little"))
        yield digest.digest()


def listed(convs: list[int]) -> bytes:
    return ",".join(map(str, convs)).encode()


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard. Those on its first and last path come with a key and wait to be merged."""
    shard, paths = TaskContext.get().partitionId(), []
    for b in batches:
        for conv, codes, chars in zip(*(c.to_pylist() for c in b.columns)):
            if paths and paths[-1][0] == codes:
                paths[-1][2].append(conv)
            else:
                paths.append((codes, chars, [conv]))
    if not paths:
        return
    tree, (first, last) = TurnTree(), (paths[0][0], paths[-1][:2])
    for i in median_order(len(paths)):
        tree.insert(*paths[i])
    lowest, figures = tree.totals()
    keys: dict[int, bytes] = {}
    for codes in (first, last[0]):
        for node, key in zip(accumulate(codes, tree.child, initial=0), path_keys(codes)):
            keys[node] = key
    rows = [dict(shard=shard, first_codes=first, last_codes=last[0], last_chars=last[1])]
    for node, conv in enumerate(lowest):
        up = tree.parent[node] if node else None
        ends = listed(tree.ends[node])
        rows.append(dict(zip(FIGURES, figures[node]), shard=shard, key=keys.get(node),
                         parent_key=keys.get(up), conv_id=conv, depth=tree.depth[node],
                         parent_conv_id=None if up is None else lowest[up],
                         ends=ends if node in keys else hashlib.sha256(ends).hexdigest().encode()))
        if len(rows) == FLUSH_ROWS:
            yield pa.RecordBatch.from_pylist(rows, NODE)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, NODE)


def counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a shard and the one before it both count, as negative figures of the nodes they share."""
    for b in batches:
        for shard, before, sizes, codes in zip(*(c.to_pylist() for c in b.columns)):
            shared = next((i for i, (x, y) in enumerate(zip(before, codes)) if x != y),
                          min(len(before), len(codes)))
            chars, rows = sum(sizes[:shared]), []
            for depth, key in zip(range(shared + 1), path_keys(codes)):
                chars -= sizes[depth - 2] if depth > 1 else 0
                rows.append(dict(shard=shard, key=key, depth=depth, n_convs=0, all_chars=0,
                                 n_children=-(depth < shared), n_leaves=-(shared == len(before)),
                                 own_chars=-chars))
            for at in range(0, len(rows), FLUSH_ROWS):
                yield pa.RecordBatch.from_pylist(rows[at:at + FLUSH_ROWS], NODE)


def merge_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each boundary node; rows come sorted by key and shard."""
    node, digest = None, None

    def finished() -> list[dict]:
        return [] if node is None else [node | {"ends": digest.hexdigest().encode()}]

    for b in batches:
        done = []
        for row in b.to_pylist():
            if node is None or row["key"] != node["key"]:
                done += finished()
                node, digest, separator = row, hashlib.sha256(), b""
            else:
                for name in FIGURES:
                    node[name] += row[name]
                node["conv_id"] = min((c for c in (node["conv_id"], row["conv_id"]) if c is not None),
                                      default=None)
                node["parent_key"] = node["parent_key"] or row["parent_key"]
            if row["ends"]:
                digest.update(separator + row["ends"])
                separator = b","
        yield pa.RecordBatch.from_pylist(done, NODE)
    yield pa.RecordBatch.from_pylist(finished(), NODE)


def coded_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation as the numbers of its turns (``codes``) and the lengths of their texts."""
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    # Numbered in order of role and text, so that turns with equal numbers have a fixed order.
    dictionary = staged(said.select("role", "text").distinct().orderBy("role", "text").withColumn(
        "code", F.monotonically_increasing_id()), "turn-dictionary")
    listed_turns = F.sort_array(F.collect_list(F.struct(
        "turn", "code", F.char_length("text").cast("long").alias("chars"))))
    coded = salted_join(said, dictionary, ["role", "text"], "conv_id").groupBy("conv_id").agg(
        listed_turns.alias("t")).select("conv_id", F.col("t.code").alias("codes"),
                                        F.col("t.chars").alias("chars"))
    if conversations is None:
        return coded
    none = F.array().cast("array<long>")
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long")).distinct().join(coded, "conv_id", "full").select(
        "conv_id", F.coalesce("codes", none).alias("codes"), F.coalesce("chars", none).alias("chars"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all beginnings of conversations, from ``conv_id``, ``turn``, ``role``, ``text``.

    Each different sequence of first turns is a node, from the empty one (``depth`` 0) on; the
    conversations that start with it are its members. Per node:

    - ``conv_id``: the smallest member, which together with ``depth`` identifies the node
    - ``parent_conv_id``: the same of the node one turn before; NULL for the root
    - ``n_convs``, ``n_children``: members; different turns that follow
    - ``n_leaves``: nodes from here on that nothing follows
    - ``saved_chars``: characters of text, from this node on, that needn't be stored or processed
      again if each node is handled once instead of once per member
    - ``ends_sha256``: digest of the members that end here, ascending and joined by commas

    Turns go by ``turn``, NULL first, then role and text; repeated rows are turns of their own.
    NULL roles and texts count as empty. Rows with a NULL ``conv_id`` are left out. Conversations
    without any turn are members of the root only, and known only if ``conversations`` lists
    their ``conv_id``. Without conversations there are no nodes. The numbers of one
    conversation's turns, 16 bytes each, are held in memory at once.
    """
    coded = staged(coded_conversations(turns, conversations), "coded-conversations")
    held = coded.agg(F.sum(F.size("codes") + 1)).first()[0] or 0
    order = ["codes", "conv_id"]
    nodes = staged(coded.repartitionByRange(max(1, math.ceil(held / SHARD_TURNS)), *order)
                   .sortWithinPartitions(*order).select("conv_id", "codes", "chars")
                   .mapInArrow(shard_nodes, NODE_DDL), "shard-nodes")
    borders = nodes.where("last_codes is not null")
    neighbour = borders.select("shard", F.lag("shard").over(Window.orderBy("shard")).alias("before"))
    seams = neighbour.join(borders.select(F.col("shard").alias("before"), "last_codes", "last_chars"),
                           "before").join(borders.select("shard", "first_codes"), "shard").select(
        "shard", "last_codes", "last_chars", "first_codes").mapInArrow(counted_twice, NODE_DDL)
    merged = staged(nodes.where("key is not null").union(seams).repartition("key")
                    .sortWithinPartitions("key", "shard").mapInArrow(merge_nodes, NODE_DDL), "merged-nodes")
    inner = nodes.where("key is null and last_codes is null")
    known = inner.where("parent_key is null")
    below = inner.where("parent_key is not null").union(merged).drop("parent_conv_id")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    found = known.unionByName(salted_join(below, parents, ["parent_key"], "conv_id", how="left"))
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        (F.col("all_chars") - F.col("own_chars")).alias("saved_chars"),
                        F.col("ends").cast("string").alias("ends_sha256"))
