"""Connected components of a large graph, without bringing links or nodes together in one place."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

MOST_ROUNDS = 60


def _spanning_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of one task: each node linked to its smallest node there."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent.get(x, top)
        return top

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            x, y = root(a), root(b)
            parent[max(x, y)] = parent.setdefault(min(x, y), min(x, y))
    nodes = [x for x in parent if root(x) != x]
    yield pa.RecordBatch.from_pydict({"a": pa.array(nodes, pa.int64()), "b": pa.array([root(x) for x in nodes], pa.int64())})


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for each node that is not a root itself.

    ``links`` has two whole-number columns ``a`` and ``b``. Tasks first reduce their own links
    by union-find. Then each round hangs the larger neighbours of every node, and after them the
    smaller ones, below its smallest neighbour, until only stars around the roots remain.
    """
    stars = stored(links.select("a", "b").mapInArrow(_spanning_stars, "a long, b long").distinct(), "links")
    for _ in range(MOST_ROUNDS):
        if _are_stars(stars):
            break
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(least, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stored(moved.union(least).distinct(), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _are_stars(links: DataFrame) -> bool:
    """Whether every node hangs below one other at most, and no node with one below it hangs itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.filter("up > 1 or up = 1 and down = 1").isEmpty()
