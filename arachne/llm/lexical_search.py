"""Ranked lexical search that reads postings in order of their impact and stops
following documents that can no longer be among the best."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arachne.llm.tables import stored

#: Marks of wanted terms that go to every task: 1 MB, however many terms.
MARKS = 1 << 20

#: Each round reads down to this part of the impact that the last one reached.
DEEPER = 4


def _letter(byte: int) -> int:
    """Lower-case A-Z; what is neither an ASCII letter, a digit nor part of
    another character becomes a space."""
    char = chr(byte)
    return ord(char.lower()) if byte < 128 and char.isalnum() else byte if byte >= 128 else 32


_LETTERS = bytes(map(_letter, range(256)))


def terms_of(text: str | None) -> list[bytes]:
    """A text's terms in order: runs of ASCII letters, digits and characters
    beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(_LETTERS).split() if text else []


def _counted(rows: DataFrame, marks: bytes | None = None) -> DataFrame:
    """``rows`` (id, text) as (id, length, terms, counts): the number of terms
    and how often each stands in the text. With ``marks``, only terms whose
    mark is set are listed; ``length`` counts all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts, ends = [], [], [], [0]
            for text in batch.column(1):
                found = Counter(terms_of(text.as_py()))
                lengths.append(found.total())
                kept = found if marks is None else [t for t in found if marks[crc32(t) % MARKS]]
                terms.extend(kept)
                counts.extend(map(found.__getitem__, kept))
                ends.append(len(terms))
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(terms, pa.binary())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], ["id", "length", "terms", "counts"])

    schema = f"id {rows.schema[0].dataType.simpleString()}, length long, terms array<binary>, counts array<long>"
    return rows.mapInArrow(count, schema)


def _each_term(counted: DataFrame) -> DataFrame:
    return counted.withColumn("t", F.explode(F.arrays_zip("terms", "counts"))).withColumns(
        {"term": F.col("t.terms"), "times": F.col("t.counts")}).drop("t", "terms", "counts")


def _postings(docs: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where each asked term stands and with what impact, (term, row, impact),
    and the doc_id of each row. Every part of the index holds all postings of
    its documents, highest impact first, so that a document's gains are summed
    up where they are read."""
    marks = bytearray(MARKS)
    for r in asked.select(F.crc32("term") % MARKS).distinct().collect():
        marks[r[0]] = 1
    counted = _counted(docs.select(F.col("doc_id").alias("id"), "text"), bytes(marks)).where("length > 0")
    texts = stored(counted.withColumn("row", F.monotonically_increasing_id()), "term-counts")
    documents, words = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    found = _each_term(texts.drop("id")).join(asked.select("term").distinct(), "term")
    known = found.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1)))
    size = F.expr(f"25 + (75 * length * {documents}L) div {max(words, 1)}L")
    impact = F.col("weight") * F.expr("(1000000000 * times) div (1000 * times + 8 * size)")
    index = found.join(known.select("term", weight.alias("weight")), "term").withColumn("size", size).select(
        "term", "row", impact.alias("impact")).where("impact > 0").repartition("row").sortWithinPartitions(F.desc("impact"))
    return stored(index, "postings"), texts.select("row", F.col("id").alias("doc_id"))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that fit each item best: (item_id, rank, doc_id,
    score), ranks from 1, equal scores by ascending doc_id.

    A document's score sums, over the terms of the item's text with repeats,
    the term's impact there: its weight, which falls with the number of
    documents that hold it, times a share that grows with its occurrences and
    falls with the document's length. All but the weight's logarithm is
    integer arithmetic, so scores do not depend on the order of reading.

    Postings are stored by falling impact and read from the top, every round
    down to a lower impact. What a document has gained so far is the least it
    can score; each of the item's terms not yet met there can still add its own
    highest impact, but less than the impact reached. Once an item's k-th best
    document is sure of more than an unseen one could gain, only documents seen
    so far are followed, and those that can't reach it any more are dropped.
    Rounds go on until all postings are read, so the remaining scores are whole.

    Items that share an item_id are searched as one text; a repeated item
    counts once, and one without terms or without item_id finds nothing. A null
    text has no terms. Documents that repeat a doc_id are ranked each by themselves; a
    null doc_id ranks last among equals. Other columns are ignored.
    """
    named = items.where("item_id is not null").select(F.col("item_id").alias("id"), "text").distinct()
    asked = stored(_each_term(_counted(named)).groupBy(
        F.col("id").alias("item"), "term").agg(F.sum("times").alias("times")), "asked-terms")
    index, documents = _postings(docs, asked)
    tops = index.groupBy("term").agg(F.max("impact").alias("top"))
    asked = stored(asked.join(tops, "term"), "found-terms")
    above = (asked.agg(F.max("top")).first()[0] or 0) + 1
    state, limits = None, asked.select("item").distinct().withColumn("open", F.lit(True))
    while above > 1:
        least = above // DEEPER if limits.where("open").take(1) else 1
        read = index.where((F.col("impact") >= least) & (F.col("impact") < above))
        gain = [(F.col("times") * F.col("impact")).alias("score"), F.col("times").alias("met")]
        new = read.join(asked.join(limits.where("open"), "item"), "term").select("item", "row", *gain)
        if state is not None:
            followed = state.join(limits.where("not open"), "item").select("item", "row")
            new = new.union(state).union(read.join(followed, "row").join(asked, ["item", "term"]).select(
                "item", "row", *gain))
        sums = stored(new.groupBy("item", "row").agg(F.sum("score").alias("score"), F.sum("met").alias("met")), "scores")
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score")))
        sure = sums.select("item", "score", place.alias("place")).where(F.col("place") <= k).groupBy("item").agg(
            F.when(F.count(F.lit(1)) == k, F.min("score")).otherwise(0).alias("sure"))
        rest = asked.groupBy("item").agg(F.sum(F.col("times") * F.least("top", F.lit(least - 1))).alias("rest"))
        limits = stored(rest.join(sure, "item").withColumn("open", F.col("rest") >= F.col("sure")).union(
            rest.join(sure, "item", "left_anti").select("item", "rest", F.lit(0), F.lit(True))), "limits")
        state = sums.join(limits, "item").where(
            F.col("score") + F.col("rest") - F.col("met") * (least - 1) >= F.col("sure")).select(sums.columns)
        limits, above = limits.select("item", "open"), least
    if state is None:
        return docs.sparkSession.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, "
                                                     f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row")
    return state.join(documents, "row").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("item").alias("item_id"), "rank", "doc_id", "score")
