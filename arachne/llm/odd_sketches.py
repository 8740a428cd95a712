"""Near-duplicate search by word shingles: MinHash bands propose pairs, odd
sketches estimate their similarity, and whole sets of shingles decide."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import exp, sqrt
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arachne.llm.components import connected_components
from arachne.llm.fingerprints import shingle_hashes
from arachne.llm.tables import stored

#: MinHash samples are compared in bands: two sets meet if all samples of a
#: band agree. At a similarity of 0.8, one pair in 20 million never meets.
BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS

#: Bits of an odd sketch. Each sample flips one, so that the bits in which
#: two sketches differ tell how many samples do. A second sketch takes in the
#: whole set: two sets differ in at least as many shingles as it has differing
#: bits, which rules out pairs of short texts for certain.
SKETCH_BITS = 512
_SKETCH, _WHOLE = ([f"{of}{i}" for i in range(SKETCH_BITS // 64)] for of in "sw")

#: Standard deviations by which an estimate may fall short of the wanted
#: similarity before a pair is given up: one similar pair in three million is.
MARGIN = 5

_random = np.random.default_rng(11)
_FACTORS, _MIX, _BITS = (_random.integers(1 << 63, size=SAMPLES, dtype=np.uint64) * 2 + 1 for _ in range(3))
_BAND = _random.integers(1 << 63, size=BANDS, dtype=np.uint64)
_BLOCK = 1024

#: Before whole buckets are searched, sets are compared in a few turns with
#: the closest of their neighbours there.
TURNS, CLOSEST = 2, 3

#: Values by which texts that no pair asks for are left out before a join. They
#: bound what every task is sent, however many pairs there are.
_SLOTS = 1 << 22


def samples(hashes: np.ndarray) -> np.ndarray:
    """The MinHash samples of a set of shingle hashes: its smallest member
    in each of several orders."""
    lowest = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(hashes), _BLOCK):
        np.minimum(lowest, (hashes[i:i + _BLOCK, None] * _FACTORS).min(axis=0), out=lowest)
    return lowest


def bands(lowest: np.ndarray) -> np.ndarray:
    return ((lowest * _MIX).reshape(BANDS, ROWS).sum(axis=1) ^ _BAND).view(np.int64)


def odd_bits(hashes: np.ndarray) -> np.ndarray:
    """Which bits an odd number of ``hashes`` falls on."""
    at = hashes >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)
    odd = np.bincount(at.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def odd_sketch(lowest: np.ndarray) -> np.ndarray:
    """Which bits an odd number of samples falls on."""
    return odd_bits((lowest + _MIX) * _BITS)


def most_odd_bits(similarity: float) -> int:
    """In how many bits the sketches of two sets of at least this similarity
    may differ."""
    least = similarity - MARGIN * sqrt(similarity * (1 - similarity) / SAMPLES)
    return int(SKETCH_BITS / 2 * (1 - exp(-4 * SAMPLES * (1 - least) / SKETCH_BITS)))


def _signature(text: Column, words: int) -> Column:
    """The size, digest, bands and both sketches of a text's set of shingles;
    an empty set has neither bands nor sketches."""

    @F.pandas_udf("size long, digest binary, bands array<long>, sketch array<long>")
    def signature(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                hashes = np.unique(shingle_hashes(text or "", words))
                lowest = samples(hashes)
                sketches = np.concatenate([odd_sketch(lowest), odd_bits(hashes)])
                rows.append((len(hashes), xxhash.xxh128_digest(hashes.tobytes()), bands(lowest), sketches)
                            if len(hashes) else (0, None, None, None))
            yield pd.DataFrame(rows, columns=["size", "digest", "bands", "sketch"])

    return signature(text)


def _shingles(text: str, words: int) -> set[bytes]:
    tokens = text.encode().lower().split()
    return {b" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))} if tokens else set()


def _similar(a: Column, b: Column, words: int, percent: int) -> Column:
    """Whether the shingles that two texts share are at least ``percent`` in a
    hundred of all that they have."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        verdicts = []
        for x, y in zip(left, right):
            x, y = _shingles(x, words), _shingles(y, words)
            shared = len(x & y)
            verdicts.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pd.Series(verdicts, dtype=bool)

    return similar(a, b)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets that follow each other in a bucket, of different groups."""
    last = [np.empty(0, np.int64)] * 3
    for batch in batches:
        last = [np.concatenate([old[-1:], column.to_numpy()]) for old, column in zip(last, batch.columns)]
        bucket, at, group = last
        pair = (bucket[1:] == bucket[:-1]) & (group[1:] != group[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(at[:-1][pair]), pa.array(at[1:][pair])], ["a", "b"])


def _wanted(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``texts`` (set, text) without nearly all that are in none of ``pairs``.

    Few texts are in a pair, so most need not be moved to be joined."""
    def slot(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(_SLOTS))

    slots = pairs.select(F.explode(F.array("a", "b")).alias("of")).select(slot(F.col("of")).alias("slot")).distinct()
    return texts.join(F.broadcast(slots), slot(F.col("set")) == F.col("slot"), "left_semi")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``pairs`` (a, b) whose whole texts are similar."""
    pairs = stored(pairs, "candidates")
    text = _wanted(texts, pairs)
    return pairs.join(text.toDF("a", "left"), "a").join(text.toDF("b", "right"), "b").where(
        _similar(F.col("left"), F.col("right"), words, percent)).select("a", "b")


def _mixed(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """``entries`` (bucket, set) of buckets that hold several groups, with
    each set's group and its bucket's largest one."""
    grouped = stored(entries.join(groups, F.col("set") == F.col("node"), "left").select(
        "bucket", "set", F.coalesce("component", "set").alias("group")), "bucket-groups")
    largest = grouped.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket").agg(
        F.max_by("group", F.struct("n", "group")).alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    return stored(grouped.join(largest, "bucket").select("bucket", "set", "group", "largest"), "mixed-buckets")


def _links(sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join the same sets as all similar pairs would.
    ``texts`` has the text (set, text) of every set, and maybe others.

    Each turn puts the sets of every bucket in another order and compares sets
    with their closest neighbours, which joins nearly all of a large group at
    a cost in proportion to its size. Buckets that still hold several groups
    are searched in full at last: what lies outside a bucket's largest group
    meets everything there that is not yet joined to it. So no link between
    groups is missed, and a group's own pairs are never listed."""
    narrow = sets.select("set", "size", *_SKETCH, *_WHOLE)
    left, right = narrow.alias("left"), narrow.alias("right")
    odd, differing = (reduce(add, [F.bit_count(F.col(f"left.{s}").bitwiseXOR(F.col(f"right.{s}"))) for s in sketch])
                      for sketch in (_SKETCH, _WHOLE))
    sizes = F.least("left.size", "right.size") * 100 >= F.greatest("left.size", "right.size") * percent
    possible = differing * (100 + percent) <= (F.col("left.size") + F.col("right.size")) * (100 - percent)
    close = sizes & possible & (odd <= most_odd_bits(percent / 100))

    entries = sets.select(F.explode("bands").alias("bucket"), "set")
    mixed, links = entries.withColumn("group", F.col("set")), None
    for turn in range(TURNS):
        order = ["bucket", F.xxhash64("set", F.lit(turn))]
        pairs = mixed.select("bucket", "set", "group").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            _neighbours, "a long, b long").distinct()
        near = pairs.join(left, F.col("a") == F.col("left.set")).join(right, (F.col("b") == F.col("right.set")) & close)
        closest = near.groupBy("b").agg(F.sort_array(F.collect_list(F.struct(odd.alias("odd"), "a"))).alias("near")).select(
            F.explode(F.slice("near", 1, CLOSEST)["a"]).alias("a"), "b")
        new = stored(_confirmed(closest, texts, words, percent), "neighbour-links")
        links = new if links is None else links.union(new)
        mixed = _mixed(entries if turn == 0 else mixed.select("bucket", "set"), connected_components(links))
        if new.isEmpty():
            break
    apart = F.expr("left.group <> right.group and (right.group = right.largest or left.set < right.set)")
    whole = stored(mixed.join(narrow, "set"), "searched-buckets")
    rest = whole.where("group <> largest").alias("left").join(
        whole.alias("right"), F.expr("left.bucket = right.bucket") & apart & close).select(
        F.col("left.set").alias("a"), F.col("right.set").alias("b")).distinct()
    return links.union(stored(_confirmed(rest, texts, words, percent), "group-links"))


def shingle_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that share most of their shingles: one row per
    document with doc_id, n_shingles, component_id and kept.

    A document's set holds its distinct runs of ``words`` words, or all its
    words as one if it has fewer. Two documents are linked when at least
    ``percent`` in a hundred of the shingles found in either are in both.
    component_id is the smallest doc_id among the documents linked with this
    one, directly or through others, and itself; kept marks that document.

    Equal sets count as one while searching. Candidates come from MinHash
    bands; those whose odd sketches differ in too many bits are dropped, and
    whole texts decide about the others.

    A text that is null or without words has an empty set and no links. A
    repeated row comes back as often as it was given, linked with its copies.
    A null doc_id ranks last: it is a component's id only if no other is there.
    Other columns of ``docs`` are ignored.
    """
    found = _signature(F.col("text"), words)
    signed = stored(docs.select("doc_id", "text", found.alias("found")).select(
        "doc_id", "text", "found.*", F.monotonically_increasing_id().alias("set")), "signatures")
    distinct = stored(signed.where("size > 0").groupBy("digest").agg(
        F.min("set").alias("set"), F.min("doc_id").alias("lowest")), "distinct-sets")
    sets = stored(signed.join(distinct.select("set"), "set", "left_semi").select(
        "set", "size", "bands", *[F.col("sketch")[i].alias(s) for i, s in enumerate(_SKETCH + _WHOLE)]), "sets")
    groups = connected_components(_links(sets, signed.select("set", "text"), words, percent))
    members = stored(distinct.join(groups, F.col("set") == F.col("node"), "left").select(
        "digest", "lowest", F.coalesce("component", "set").alias("component")), "members")
    # Stored, because Spark splits a large group's join only between plain tables.
    names = stored(members.groupBy("component").agg(F.min("lowest").alias("component_id")), "components")
    named = members.join(names, "component").select("digest", "component_id")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.join(named, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))
