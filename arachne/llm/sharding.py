"""Balanced shards of groups that must stay together."""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from arachne.llm.tables import stored, without

#: Rows numbered together when places within a shard are given out.
CHUNK_ROWS = 20_000


def longest_first(sizes: Iterable[tuple[int, int]], shards: int) -> Iterator[list[int]]:
    """How many items of each size every shard gets, if each item goes to the
    shard with the least load so far (the lowest-numbered of equals).

    ``sizes`` are pairs of a size above 0 and its number of items, largest
    size first. Of many equal items, those that start below the highest level
    that all of them reach are dealt at once; the heap deals the rest."""
    loads = [(0, shard) for shard in range(shards)]
    for size, count in sizes:
        dealt = [0] * shards
        if count > shards:
            least = loads[0][0]

            def below(level: int) -> list[int]:
                return [max(0, -((load - least - level) // size)) for load, _ in loads]

            level = bisect_right(range(size * count + 1), count, key=lambda up: sum(below(up))) - 1
            for (_, shard), items in zip(loads, below(level)):
                dealt[shard] = items
            loads = [(load + size * dealt[shard], shard) for load, shard in loads]
            heapq.heapify(loads)
        for _ in range(count - sum(dealt)):
            load, shard = loads[0]
            heapq.heapreplace(loads, (load + size, shard))
            dealt[shard] += 1
        yield dealt


def balanced_shards(rows: DataFrame, group: str, size: str, shards: int) -> DataFrame:
    """``rows`` with a ``shard`` column, such that rows of equal ``group``
    share a shard and the shards' sums of ``size`` are nearly equal.

    Every group is placed by longest processing time first. Groups of one size
    are interchangeable, so the scheduler sees only how many groups each size
    has, and a group finds its shard by its rank among those of its size.
    Different sizes add up to no more than the total, so there are fewer of
    them than the square root of twice the total, however many groups there
    are.

    Null groups are one group. Null or negative sizes count as zero, and a
    group without any size is placed as if it had size 1. No shard can be
    smaller than its largest group allows.
    """
    rows = without(rows, "shard")
    weight = F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0))
    groups = stored(rows.groupBy(F.col(group).alias("__group")).agg(
        F.greatest(F.sum(weight), F.lit(1)).cast("long").alias("__size")), "group-sizes")
    counts = [tuple(r) for r in groups.groupBy("__size").count().orderBy(F.desc("__size")).collect()]
    ends = [(size, list(accumulate(dealt))) for (size, _), dealt in zip(counts, longest_first(counts, shards))]
    dealt = rows.sparkSession.createDataFrame(ends, "__size long, __ends array<long>")
    placed = stored(numbered(groups, "__size", "__rank").join(dealt, "__size").select(
        "__group", F.size(F.filter("__ends", lambda end: end <= F.col("__rank"))).alias("shard")), "group-shards")
    return rows.join(placed, F.col(group).eqNullSafe(F.col("__group"))).drop("__group")


def numbered(rows: DataFrame, within: str, name: str = "slot") -> DataFrame:
    """``rows`` with ``name``: places from 0 without gaps within each value of
    ``within``. Rows are numbered in chunks chosen by hash, and each chunk
    starts where the one before it ends, so no task holds a whole value."""
    rows = without(rows, name)
    chunks = rows.count() // CHUNK_ROWS + 1
    rows = rows.withColumn("__chunk", F.pmod(F.xxhash64(*[f"`{c}`" for c in rows.columns]), F.lit(chunks)))
    before = Window.partitionBy(within).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(within, "__chunk").agg(F.count(F.lit(1)).alias("__n")).select(
        F.col(within).alias("__within"), F.col("__chunk").alias("__of"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    inside = Window.partitionBy(within, "__chunk").orderBy(*[f"`{c}`" for c in rows.columns if c not in (within, "__chunk")])
    return (rows.withColumn(name, F.row_number().over(inside))
            .join(starts, F.col(within).eqNullSafe(F.col("__within")) & (F.col("__chunk") == F.col("__of")))
            .withColumn(name, F.col("__start") + F.col(name) - 1)
            .drop("__chunk", "__within", "__of", "__start"))
