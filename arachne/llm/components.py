"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arachne.llm.tables import stored

#: Nodes a task remembers while it thins out links; beyond it, it starts
#: anew, which lets more links through but loses none.
_REMEMBERED = 1_000_000


def _thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pass on only links that join nodes not yet joined in this task."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        if len(parent) > _REMEMBERED:
            parent.clear()
        needed = []
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = root(a), root(b)
            needed.append(a != b)
            parent[max(a, b)] = min(a, b)
        yield batch[needed]


def thinned(links: DataFrame) -> DataFrame:
    """``links`` (a, b) without those that only close a circle within a task:
    the components stay the same, and a dense cluster of n nodes leaves a task
    as fewer than n links rather than as all its pairs."""
    return links.select("a", "b").mapInPandas(_thin, "a long, b long")


def _stars(links: DataFrame) -> DataFrame:
    """One round: hang every node's larger neighbours on its smallest one,
    then every node and its smaller neighbours on the smallest of those.

    Smallest neighbours are stored before they are joined to all links, because
    Spark spreads the links of one node over tasks only between plain tables."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
    large = stored(both.join(lowest, "a").where("b > a").select(
        F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "large-stars")
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return small.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, as (node, component): the smallest
    node it can reach.

    ``links`` has two long columns a and b, in either order, repeats allowed;
    a link from a node to itself adds nothing. Each round contracts trees
    towards their smallest nodes (large and small stars), so the number of
    rounds grows with the logarithm of the longest path. Rounds are stored;
    the driver sees only a count and a checksum.
    """
    now = stored(thinned(links).where("a <> b"), "links")
    before, after = None, _mark(now)
    while after[0] and after != before:
        now = stored(_stars(now), "stars")
        before, after = after, _mark(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
