"""Turns trees of replies into formatted training conversations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from arachne.llm.tables import stored

#: A turn is ``<|turn|>role``, a line break, the text and ``<|end|>``.
OPEN, CLOSE = "<|turn|>", "<|end|>"

#: Strings that steer a model: this template's own and those of common chat
#: templates. Texts must not bring them in, so a mark ``~`` goes before the
#: string's name.
CONTROL = r"(<\||</?|\[/?|<</?)(~*)(?=[a-z_]+\|>|s>|INST\]|SYS\]|SYS>>)"


def escaped(text: Column) -> Column:
    """``text`` with a ``~`` put into every control string, one more than it
    has, so that ``unescaped`` gives back any text exactly."""
    return F.regexp_replace(text, CONTROL, "$1~$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL.replace("(~*)", "~(~*)"), "$1$2")


def _ancestors(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Pointers to ancestors at doubling distances, and for every message the
    sums over its path from the root: depth, score and length.

    Each round joins the pointers to themselves, which doubles their reach, so
    a conversation of a thousand turns takes ten rounds. Messages that still
    have a pointer when it reaches further than there are messages stand in a
    circle and are left out."""
    total = messages.count()
    reach = messages.select("tree", "node", F.col("parent").alias("up"), F.lit(1).alias("depth"), "score", "length")
    levels = []
    while True:
        reach = stored(reach, "reach")
        levels.append(reach.where("up is not null").select("tree", "node", "up"))
        if levels[-1].isEmpty() or 1 << len(levels) > 2 * total:
            return levels, reach.where("up is null").drop("up")
        above = reach.select("tree", F.col("node").alias("up"), F.col("up").alias("further"),
                             *[F.col(c).alias(f"{c}_above") for c in ("depth", "score", "length")])
        joined = reach.where("up is not null").join(above, ["tree", "up"])
        reach = reach.where("up is null").union(joined.select(
            "tree", "node", F.col("further").alias("up"),
            *[(F.col(c) + F.col(f"{c}_above")).alias(c) for c in ("depth", "score", "length")]))


def conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best paths from root to leaf of every tree, each formatted as one
    conversation: (tree, leaf, rank, n_turns, score, formatted, loss).

    ``messages`` has tree, node, parent (null for a root), role, text and
    score; nodes are longs, distinct within their tree. Paths are ranked by
    the sum of their scores, ties by the smaller leaf, and the first
    ``branches`` of each tree are kept. ``loss`` lists (start, length), in
    characters of ``formatted``, of each assistant text.

    Null roles and texts count as empty, null scores as zero; a line break in
    a role becomes a space. A message whose parent is missing, or that is its
    own ancestor, hangs on no root and is in no path. A message delivered
    several times counts once; of different ones with the same node, the first
    in order of parent, score and text does. Messages without a tree or node
    can't be placed and are left out; other columns are ignored."""
    role = F.regexp_replace(escaped(F.coalesce("role", F.lit(""))), "\n", " ")
    head = F.concat(F.lit(OPEN), role, F.lit("\n"))
    text = escaped(F.coalesce("text", F.lit("")))
    turns = stored(messages.where("tree is not null and node is not null").groupBy("tree", "node").agg(F.min(F.struct(
        "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
        F.concat(head, text, F.lit(CLOSE)).alias("turn"), (F.col("role") == "assistant").alias("speaks"),
        F.char_length(head).alias("head"), F.char_length(text).cast("long").alias("said"))).alias("m")).select(
        "tree", "node", "m.*"), "turns")
    turns = turns.withColumn("length", F.col("head") + F.col("said") + len(CLOSE))
    levels, paths = _ancestors(turns)

    leaves = paths.join(turns.select("tree", F.col("parent").alias("node")).where("node is not null").distinct(),
                        ["tree", "node"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "node")
    chosen = stored(leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
                    .select("tree", F.col("node").alias("leaf"), "rank", F.col("score").alias("path_score"), "node"), "leaves")
    members = reduce(lambda found, level: stored(found.union(
        found.join(level, ["tree", "node"]).select(
            "tree", "leaf", "rank", "path_score", F.col("up").alias("node"))), "members"), reversed(levels), chosen)

    start = F.col("length") - F.col("said") - len(CLOSE)
    rows = members.join(paths.select("tree", "node", "depth", "length"), ["tree", "node"]).join(
        turns.select("tree", "node", "turn", "speaks", "said"), ["tree", "node"])
    whole = rows.groupBy("tree", "leaf").agg(
        F.first("rank").alias("rank"), F.first("path_score").alias("score"),
        F.array_sort(F.collect_list(F.struct("depth", "turn", "speaks", start.alias("start"), F.col("said").alias("length")))).alias("turns"))
    return whole.select(
        "tree", "leaf", "rank", F.size("turns").cast("long").alias("n_turns"), "score",
        F.array_join("turns.turn", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["speaks"]), lambda t: F.struct(t["start"], t["length"])).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn of a formatted conversation."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")

    def turn(t: Column) -> Column:
        said = F.substr(t, F.lit(len(OPEN) + 1), F.length(t))
        role = F.substring_index(said, "\n", 1)
        return F.struct(unescaped(role).alias("role"),
                        unescaped(F.substr(said, F.length(role) + 2, F.length(said))).alias("text"))

    return F.transform(turns, turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, joined in order."""
    return F.array_join(F.transform(loss, lambda s: unescaped(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
