"""Language identification with n-gram filters that hold many languages."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arachne.llm.tables import without

UNKNOWN = "und"

#: Lengths of the n-grams, in UTF-8 bytes of the lower-cased text.
SIZES = (3, 5)

#: Slots of the filter, each a bitmask of languages, and slots per n-gram.
#: The filter takes 2 MB for every 64 languages, whatever the corpus.
SLOT_BITS, PROBES = 18, 3

#: Bytes looked up at once, which bounds memory for very long texts.
_BLOCK = 1 << 16

#: Tasks that share the sampled texts, whose number is bounded.
_SAMPLE_TASKS = 24

#: Letters and what else counts as part of a word, such as fractions.
_WORDS = re.compile(r"[^\W\d_]+")


def ngram_hashes(data: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of every n-gram of ``data`` (bytes)."""
    wide, found = data.astype(np.uint64), []
    for size in SIZES:
        count = len(wide) - size + 1
        if count > 0:
            gram = np.full(count, size, np.uint64)
            for i in range(size):
                gram = (gram << np.uint64(8)) | wide[i:i + count]
            gram *= np.uint64(0x9E3779B97F4A7C15)
            gram ^= gram >> np.uint64(29)
            gram *= np.uint64(0xBF58476D1CE4E5B9)
            found.append(gram ^ (gram >> np.uint64(32)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _blocks(text: str) -> Iterator[np.ndarray]:
    """The hashes of the text's n-grams, block by block. Blocks overlap, so
    that no n-gram is missed; a few short ones at the seams count twice."""
    data = np.frombuffer(b" " + " ".join(text.lower().split()).encode() + b" ", np.uint8)
    for start in range(0, len(data), _BLOCK):
        yield ngram_hashes(data[start:start + _BLOCK + max(SIZES) - 1])


@dataclass(frozen=True)
class LanguageFilter:
    """Bloom filters of all languages, sliced by bit: slot ``i`` has bit
    ``l`` set if filter ``l`` has its bit ``i`` set. One look-up of an
    n-gram's slots answers for 64 languages at once; ``slots`` has a row for
    each 64."""

    languages: tuple[str, ...]
    slots: np.ndarray

    def containing(self, hashes: np.ndarray) -> np.ndarray:
        """For each n-gram, the bitmasks of languages that contain it."""
        masks = np.full((len(self.slots), len(hashes)), ~np.uint64(0))
        for i in range(PROBES):
            masks &= self.slots[:, (hashes >> np.uint64(i * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)]
        return masks

    def counts(self, masks: np.ndarray) -> np.ndarray:
        """How many of ``masks`` have each language's bit set."""
        one = np.uint64(1)
        return np.array([np.count_nonzero(masks[i // 64] & (one << np.uint64(i % 64))) for i in range(len(self.languages))])

    def false_rates(self) -> np.ndarray:
        """How often each language's filter claims an n-gram it never saw."""
        return np.minimum((self.counts(self.slots) / self.slots.shape[1]) ** PROBES, 0.99)

    def predict(self, text: str | None, rates: np.ndarray) -> tuple[str, float]:
        """The language that contains most of the text's n-grams, and the
        share it contains, both after taking off expected false claims. Of equal
        languages, or if no n-gram is known, the first in the alphabet wins."""
        if not text or not self.languages or not any(c.isalpha() for m in _WORDS.finditer(text) for c in m[0]):
            return UNKNOWN, 0.0
        total, hits = 0, np.zeros(len(self.languages))
        for hashes in _blocks(text):
            total += len(hashes)
            hits += self.counts(self.containing(hashes))
        true = np.clip((hits - rates * total) / (1 - rates), 0, total)
        best = int(np.argmax(true))
        return self.languages[best], float(true[best] / max(total, 1))


def learn(labelled: DataFrame, texts_per_language: int = 2000, least_share: float = 0.01) -> LanguageFilter:
    """Fit a filter to rows with text and lang; rows where either is null
    teach nothing.

    Texts are chosen by their hash, about ``texts_per_language`` of each
    language: a bounded sample, which is plenty for n-grams. Copies of a text
    count once, so that no text outweighs the rest of its language. An n-gram
    belongs to a language if at least ``least_share`` of its sampled texts
    have it. N-grams are counted and merged into slots by Spark; the driver
    receives no more than one number per slot and 64 languages."""
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("hash"))

    def distinct_texts(rows: DataFrame) -> dict[str, int]:
        return {r["lang"]: r["count"] for r in rows.select("lang", "hash").distinct().groupBy("lang").count().collect()}

    totals = distinct_texts(labelled)
    languages = tuple(sorted(totals))
    slots = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.int64)
    if not languages:
        return LanguageFilter((), slots.view(np.uint64))
    rates = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, texts_per_language / n))])
    chosen = labelled.where(F.pmod("hash", F.lit(1_000_000)) < F.element_at(rates, F.col("lang")) * 1_000_000)
    texts = chosen.dropDuplicates(["lang", "hash"]).select("text", "lang").repartition(_SAMPLE_TASKS)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                found = np.unique(np.concatenate(list(_blocks(text)))).view(np.int64)
                yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found)], ["lang", "gram"])

    sampled = distinct_texts(chosen)
    least = F.create_map(*[F.lit(x) for lang in languages for x in (lang, max(1.0, least_share * sampled.get(lang, 0)))])
    numbers = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
    common = texts.mapInArrow(grams, "lang string, gram long").groupBy("lang", "gram").count().where(
        F.col("count") >= F.element_at(least, F.col("lang")))
    places = F.array(*[F.shiftrightunsigned("gram", i * SLOT_BITS).bitwiseAND(F.lit((1 << SLOT_BITS) - 1))
                       for i in range(PROBES)])
    number = F.element_at(numbers, F.col("lang"))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), number % 64)
    filled = common.select(F.explode(places).alias("slot"), F.shiftright(number, 6).alias("row"), mask.alias("mask")) \
        .groupBy("row", "slot").agg(F.bit_or("mask").alias("mask")).toPandas()
    slots[filled["row"].to_numpy(), filled["slot"].to_numpy()] = filled["mask"].to_numpy()
    return LanguageFilter(languages, slots.view(np.uint64))


def identified(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``docs`` with lang_pred and score: the language of each whole text and
    the share of its n-grams that the language contains (0 to 1).

    Texts that are null or have no letter are ``und`` with score 0; so is
    everything if the model has learned no language. Only the text decides.
    Repeated rows are judged alike; other columns are kept, apart from
    earlier results."""
    docs = without(docs, "lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rates = shared.value.false_rates()
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t, rates) for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn("__found", predict("text")).select("*", "__found.*").drop("__found")
