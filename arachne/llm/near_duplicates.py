"""Near-duplicate search over SimHash fingerprints by multi-index hashing."""

from __future__ import annotations

from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arachne.llm.components import connected_components
from arachne.llm.fingerprints import simhash
from arachne.llm.tables import stored

BITS = 64


def _segments(count: int, max_bits: int) -> list[tuple[int, int, int]]:
    """(shift, width, radius) of each segment of a fingerprint.

    If two fingerprints differ in at most ``max_bits`` bits, they cannot
    differ in more than ``radius`` bits in every segment: those excesses
    would add up to more than ``max_bits``. A negative radius means that the
    other segments already find every pair."""
    base, extra = divmod(max_bits, count)
    edges = [BITS * i // count for i in range(count + 1)]
    return [(edges[i], edges[i + 1] - edges[i], base if i <= extra else base - 1) for i in range(count)]


def _value(fingerprint: Column, shift: int, width: int) -> Column:
    return F.shiftrightunsigned(fingerprint, shift).bitwiseAND(F.lit((1 << width) - 1))


def _probes(value: Column, width: int, radius: int) -> Column:
    """The values up to ``value`` that differ from it in at most ``radius``
    of ``width`` bits."""
    flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    ball = F.transform(F.array(*[F.lit(m).cast("long") for m in flips]), lambda m: value.bitwiseXOR(m))
    return F.filter(ball, lambda near: near <= value)


def _bucket(segment: int, value: Column) -> Column:
    return F.struct(F.lit(segment).alias("segment"), value.alias("value"))


def linked_fingerprints(prints: DataFrame, max_bits: int, segments: int = 3) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in at most ``max_bits``
    bits. ``prints`` has the columns id and fingerprint, each value once.

    Every fingerprint stands in one table per segment, under that segment's
    value. It looks up the values within the segment's radius of its own and
    compares whole fingerprints with what it finds. Only values up to its own
    are looked up, since the larger of two segments always finds the smaller.
    The search is exact for any number of segments from 2; fewer segments mean more
    look-ups with fewer chance matches, which pays off for larger corpora
    (3 suits up to some hundred million fingerprints, 2 beyond)."""
    entries, probes = [], []
    for i, (shift, width, radius) in enumerate(_segments(segments, max_bits)):
        if radius < 0:
            continue
        value = _value(F.col("fingerprint"), shift, width)
        entries.append(_bucket(i, value))
        probes.append(F.transform(_probes(value, width, radius), partial(_bucket, i)))
    table = prints.select(F.col("id").alias("b"), F.col("fingerprint").alias("other"),
                          F.inline(F.array(*entries)))
    asked = prints.select(F.col("id").alias("a"), "fingerprint", F.inline(F.concat(*probes)))
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits
    return asked.join(table, ["segment", "value"]).where((F.col("a") != F.col("b")) & close).select("a", "b")


def _grouped(texts: DataFrame, words: int, max_bits: int, segments: int) -> DataFrame:
    """``texts`` (doc_id, text and others) with fingerprint and component_id
    in place of the text. Fingerprints are the nodes of the graph, since
    different ones can share a doc_id or have none."""
    prints = stored(texts.withColumn("fingerprint", simhash(F.col("text"), words)).drop("text"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    links = linked_fingerprints(distinct.select("fingerprint", F.col("fingerprint").alias("id")), max_bits, segments)
    members = stored(distinct.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("component")), "members")
    # Stored, because Spark splits a large component's join only between plain tables.
    names = stored(members.groupBy("component").agg(F.min("lowest").alias("component_id")), "components")
    return prints.join(members.join(names, "component").select("fingerprint", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through
    others: (doc_id, fingerprint, component_id), one row per document.

    Fingerprints cover whole texts in shingles of ``words`` words; two are
    linked when they differ in at most ``max_bits`` bits. component_id is the
    smallest doc_id in the group, the document's own if it has no partner.
    Equal fingerprints are searched as one, so thousands of copies cost no
    more than one text.

    A null text counts as empty; texts without words have fingerprint zero
    and are linked like any other. A repeated row comes back as often as it
    was given. A null doc_id stays null in its row and is never a component's
    id unless the group has no other document; such a group has a null
    component_id. Other columns of ``docs`` are ignored.
    """
    return _grouped(docs.select("doc_id", "text"), words, max_bits, segments).select(
        "doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with
    the smallest doc_id. A row without doc_id cannot be named and stays. Where
    different texts share a doc_id, each is judged by its own group."""
    digest = F.xxhash64("text").alias("__text")
    dropped = _grouped(docs.select("doc_id", "text", digest), words, max_bits, segments).where(
        "doc_id <> component_id").select("doc_id", "__text")
    return docs.select("*", digest).join(dropped, ["doc_id", "__text"], "left_anti").select(docs.columns)
