"""Exact duplicates by distributed radix partitioning of texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arachne.llm.tables import SPACE, set_aside, stored, without

#: Bytes read in the first round, which separates most texts, and how much
#: wider each further round reads.
FIRST_BYTES, WIDER = 64, 16

#: Marks of starts that several texts share. As a bitmap they take 4 MB,
#: whatever the corpus.
MARKS = 1 << 25

_KEYS = ["__digit", "__more"]
_START = ["__size", *_KEYS]


def normalised(text: Column) -> Column:
    """``text`` with every run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE + "+", " ")


def _digit(start: int, width: int) -> list[Column]:
    """The next ``width`` bytes of the text, and whether any follow them."""
    data = normalised(F.col("text")).cast("binary")
    return [F.substring(data, start + 1, width).alias("__digit"),
            (F.octet_length(data) > start + width).alias("__more")]


def _with_hint(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """``rows`` with __maybe: false only if no row of ``shared`` has the same
    start. The shared starts are marked in a bitmap of bounded size that goes
    to every task, so that most unique texts need no shuffle."""
    mark = F.pmod(F.xxhash64(*_START), F.lit(MARKS))
    bits = shared.groupBy(F.bitmap_bucket_number(mark).alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("__bits"))
    at = F.bitmap_bit_position(mark).cast("int")
    byte = F.conv(F.hex(F.substr("__bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return rows.withColumn("__bucket", F.bitmap_bucket_number(mark)).join(F.broadcast(bits), "__bucket", "left").withColumn(
        "__maybe", F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))).drop("__bucket", "__bits")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with keep_id, group_size and kept: for each row, the smallest
    doc_id among rows of equal text, their number, and whether this row is
    the one that stays.

    Texts are equal when they match byte for byte after each run of white
    space is replaced by one space. Rounds split the texts by their length and
    first bytes, then by their next bytes, most significant first. A text alone in its group is unique; a
    group whose text has ended holds copies. Only groups that are still open
    are read further, with digits that grow, so that even texts of many
    megabytes need a handful of rounds. No digest stands in for a text.

    Groups are only counted and joined, never gathered, so any number of
    copies is spread over tasks.

    A null text counts as empty. Of rows that repeat a doc_id and its text,
    one stays. Null doc_ids rank last. Columns of ``docs`` named like the
    three results are replaced; all others are kept.
    """
    docs = without(docs, "keep_id", "group_size", "kept")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    size = F.octet_length(normalised(F.col("text"))).alias("__size")
    first = docs.select("*", size, *_digit(0, FIRST_BYTES))
    shared = stored(first.groupBy(*_START).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
                    .select(*_START, F.monotonically_increasing_id().alias("__group")), "shared-starts")
    hinted = _with_hint(first, shared)
    found = stored(hinted.where("__maybe").join(shared, _START, "left").select(
        *columns, "__group", F.monotonically_increasing_id().alias("__row")), "open-texts")
    alone = hinted.where("not __maybe").select(*columns).union(found.where("__group is null").select(*columns)).select(
        *columns, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    rows = found.where("__group is not null")

    settled, start, width = [alone], FIRST_BYTES, FIRST_BYTES * WIDER
    while not rows.isEmpty():
        split = rows.select("*", *_digit(start, width))
        last = F.coalesce("doc_id", F.lit((1 << 63) - 1))
        # Stored, because Spark splits a large group's join only between plain tables.
        groups = stored(split.groupBy("__group", *_KEYS).agg(
            F.count(F.lit(1)).alias("group_size"), F.min("doc_id").alias("keep_id"),
            F.min_by("__row", last).alias("__first"), F.min("__row").alias("__next")), "groups")
        found = stored(split.join(groups, ["__group", *_KEYS]).select(
            *columns, "keep_id", "group_size", (F.col("__row") == F.col("__first")).alias("kept"), "__row",
            F.col("__next").alias("__group"), (F.col("__more") & (F.col("group_size") > 1)).alias("__open")), "split-texts")
        settled.append(found.where("not __open").select(*columns, "keep_id", "group_size", "kept"))
        rows = found.where("__open").select(*columns, "__group", "__row")
        start, width = start + width, width * WIDER
    return reduce(DataFrame.union, settled)


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they
    were."""
    texts, columns = set_aside(docs, "doc_id", "text")
    return exact_duplicates(texts).where("kept").select(*columns)
