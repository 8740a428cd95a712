"""Which pages can reach each other by links: strongly connected components,
and how all other pages are connected to the largest of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arachne.plans import storage


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back. Unlike a
    checkpoint, files tell Spark their true size, also after many rounds."""
    path = storage.write_attempt(df, storage.new_work_dir(df.sparkSession, "web-core"))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _strongest(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """(node, before, after): for every node the highest rank among the nodes
    that can reach it, and among those that it can reach, itself included.
    ``ranks`` has (node, best); ``best`` is a struct, distinct for each node,
    that ends with the ``node``.

    In each round a node learns what its neighbours know, and also what the
    strongest node it knows of has learned, which reaches it too. So a rank
    travels in leaps, and a long chain of pages takes few rounds. Both ways
    share their rounds."""
    ways = links.select("a", "b", F.lit(0).alias("way")).union(links.select("b", "a", F.lit(1)))
    now = _stored(ranks.select("node", "best", F.explode(F.array(F.lit(0), F.lit(1))).alias("way")))
    while True:
        known = now.withColumnRenamed("node", "a")
        passed = ways.join(known, ["way", "a"]).select("way", F.col("b").alias("node"), "best")
        leaps = now.select("way", "node", F.col("best.node").alias("a")).where("a <> node").join(known, ["way", "a"]).select(
            "way", "node", "best")
        own = now.select("way", "node", "best", F.col("best").alias("own"))
        grown = _stored(own.unionByName(passed.union(leaps), allowMissingColumns=True).groupBy("way", "node").agg(
            F.max("best").alias("best"), F.max("own").alias("own")))
        if grown.where("best <> own").isEmpty():
            return now.groupBy("node").agg(F.max(F.when(F.col("way") == 0, F.col("best"))).alias("before"),
                                           F.max(F.when(F.col("way") == 1, F.col("best"))).alias("after"))
        now = grown.drop("own")


def _rank(weight: Column, draw: int) -> Column:
    return F.struct(weight.cast("long").alias("weight"), F.xxhash64("node", F.lit(draw)).alias("draw"), "node").alias("best")


def strong_components(links: DataFrame) -> DataFrame:
    """(node, component) of nodes that can reach each other: they share one
    node of theirs as ``component``. ``links`` has distinct (a, b) of two
    different longs. Nodes that aren't returned are alone.

    Each turn ranks the nodes and finds the strongest node before and after
    each. Where both are the same, it is in the node's component. Otherwise
    only links between nodes that agree on both can lie within a component,
    and the next turn ranks those anew. The first turn prefers nodes with many
    links each way, which finds the largest component at once; later ones draw
    lots, which halves what is left on average."""
    found, turn = [], 0
    while True:
        links = _stored(links.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi").join(
            links.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a", "b"))
        if links.isEmpty():
            break
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("out")).union(links.select("b", F.lit(0)))
        weight = F.least(F.sum("out"), F.sum(1 - F.col("out"))) if turn == 0 else F.lit(0)
        ranks = ends.groupBy("node").agg(weight.alias("weight")).select("node", _rank(F.col("weight"), turn))
        both = _stored(_strongest(links, ranks).select("node", F.col("before.node").alias("before"), F.col("after.node").alias("after")))
        found.append(both.where("before = after").select("node", F.col("before").alias("component")))
        undecided = both.where("before <> after").select("node", F.struct("before", "after").alias("agreed"))
        links = links.join(undecided.withColumnRenamed("node", "a"), "a").join(
            undecided.withColumnRenamed("node", "b"), ["b", "agreed"]).select("a", "b")
        turn += 1
    return reduce(DataFrame.union, found) if found else links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def web_core(urls: DataFrame, edges: DataFrame) -> DataFrame:
    """The component of every URL and how it is connected to the core, the
    component with the most URLs: ``url, component, component_size, region``.

    ``urls`` has a ``url`` column, ``edges`` (src_url, dst_url); repeats and links
    to the same URL add nothing. A component is named after its smallest URL,
    and of equally large ones the first by name is the core. ``region`` is
    ``core``, ``in`` (leads to it), ``out`` (reached from it) or ``other``."""
    pairs = edges.where("src_url <> dst_url").select("src_url", "dst_url").distinct()
    nodes = _stored(urls.select("url").union(edges.select("src_url")).union(edges.select("dst_url")).distinct()
                    .withColumn("node", F.monotonically_increasing_id()))
    links = _stored(pairs.join(nodes.select(F.col("url").alias("src_url"), F.col("node").alias("a")), "src_url").join(
        nodes.select(F.col("url").alias("dst_url"), F.col("node").alias("b")), "dst_url").select("a", "b"))
    placed = _stored(nodes.join(strong_components(links), "node", "left").withColumn(
        "component", F.coalesce("component", "node")))
    named = _stored(placed.groupBy("component").agg(F.min("url").alias("name"), F.count(F.lit(1)).alias("component_size")))
    core = named.orderBy(F.desc("component_size"), "name").limit(1).select("component", F.lit(1).alias("core"))
    known = _stored(placed.join(named, "component").join(core, "component", "left").select(
        "node", "url", F.col("name").alias("component"), "component_size", F.coalesce("core", F.lit(0)).alias("core")))
    region = F.when(F.col("core") == 1, "core").when(F.col("after.weight") == 1, "in").when(
        F.col("before.weight") == 1, "out").otherwise("other")
    return known.join(_strongest(links, known.select("node", _rank(F.col("core"), 0))), "node").select("url", "component", "component_size", region.alias("region"))
