"""Connected components of a graph that doesn't fit on one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlharbor.llm.staging import staged

EDGE = "a long, b long"


def local_forest(edges: DataFrame) -> DataFrame:
    """Replace the edges of each partition by as few that connect the same nodes.

    Every remaining edge leads from a node to the smallest one it can reach
    within the partition.
    """
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            top = x
            while (up := parent.get(top, top)) != top:
                top = up
            while x != top:
                parent[x], x = top, parent.get(x, x)
            return top

        for b in batches:
            for x, y in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                x, y = root(x), root(y)
                if x != y:
                    parent[max(x, y)] = min(x, y)
        nodes = list(parent)
        for at in range(0, len(nodes), 100_000):
            part = [(x, root(x)) for x in nodes[at:at + 100_000]]
            part = [(x, top) for x, top in part if x != top]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[i] for p in part], pa.int64()) for i in (0, 1)], ["a", "b"])

    return edges.select("a", "b").mapInArrow(reduce, EDGE)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node each node of ``edges`` (``a``, ``b``) is connected to.

    Returns ``node`` and ``component`` for every node that isn't itself the
    smallest of its component. Nodes are relinked to their smallest neighbour,
    first among larger ones and then among smaller ones, until nothing changes;
    the number of rounds grows with the logarithm of the longest path. All joins
    are merge joins, so that no table of nodes is gathered on the driver.
    """
    current, before = staged(local_forest(edges), "edges"), None
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"),
                                                              F.col("low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest.hint("merge"), "a").where("b != low").select(F.col("b").alias("a"),
                                                                     F.col("low").alias("b")))
        current = staged(smaller.union(lowest).distinct(), "edges")
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
