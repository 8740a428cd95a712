"""Quality rules for texts, compiled into one projection."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arachne.llm.tables import SPACE, let, set_aside, without

#: Frequent function words by language (ISO 639-1).
STOP_WORDS = {
    "en": "a an and are as at be by for from in is it not of on or that the this to was were which with you",
    "de": "als auf das dem den der des die ein eine er es für ich im in ist mit nicht sich sie und von zu",
    "fr": "au avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une",
    "es": "al como con de del el en es la las lo los no para pero por que se su un una y",
}

#: Words of a window that counts as repeated when found twice.
WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A text passes if ``least <= 100 * part / whole <= most``. Parts and
    wholes name measures (see ``judged``), ``one``, or ``n_listed_words``: the
    words of a text whose language has stop words. A whole of zero passes."""

    name: str
    part: str
    whole: str
    least: float = 0
    most: float = float("inf")


#: Every text has to pass these.
BASE = (
    Rule("few_words", "n_words", "one", least=5000),
    Rule("repeats_itself", "n_repeat_words", "n_words", most=50),
)

#: What makes prose, in per cent.
PROSE = (
    Rule("word_length", "word_chars", "n_words", least=200, most=1500),
    Rule("symbols", "n_symbols", "n_words", most=10),
    Rule("stop_words", "n_stop_words", "n_listed_words", least=3),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=60),
)


def _repeated_words(words: Column) -> Column:
    """How many words stand in a window of three words that the text holds
    at least twice. Windows are hashed and sorted with their positions, so
    equal ones are neighbours; then each repeated window covers the words
    that the one before it left uncovered."""
    count = F.size(words)
    windows = F.transform(
        F.slice(words, 1, F.greatest(count - (WINDOW - 1), F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))

    def covered(ranked: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ranked, i)["h"] == x["h"], F.lit(False))
        twice = F.filter(ranked, lambda x, i: same(x, i - 1) | same(x, i + 1))
        places = F.array_sort(F.transform(twice, lambda x: x["i"]))
        return let(places, lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    return let(F.sort_array(windows), covered)


def _measures(text: Column) -> tuple[Column, dict]:
    """A struct that measures ``text``, and where each measure stands in it."""
    stop_words = sorted({w for line in STOP_WORDS.values() for w in line.split()})
    words = F.filter(F.split(text, SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    parts = {
        "words": let(words, lambda w: F.struct(
            F.size(w).alias("n_words"), F.char_length(F.array_join(w, "")).alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(stop_words))).alias("n_stop_words"))),
        "lines": let(lines, lambda kept: F.struct(
            F.size(kept).alias("n_lines"), (F.size(kept) - F.size(F.array_distinct(kept))).alias("n_dup_lines"))),
        "marks": F.struct(F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols")),
    }
    places = {"words": ["n_words", "word_chars", "n_repeat_words", "n_stop_words"],
              "lines": ["n_lines", "n_dup_lines"], "marks": ["n_symbols"]}
    return F.struct(*[c.alias(n) for n, c in parts.items()]), places


def _has_stop_words(docs: DataFrame) -> Column:
    """Whether a text's language has stop words; true where it isn't given."""
    if "lang" not in {c.lower() for c in docs.columns}:
        return F.lit(True)
    return F.coalesce(F.lower(F.regexp_extract("lang", "^[^-_]*", 0)).isin(*STOP_WORDS), F.lit(True))


def _broken(rules: Iterable[Rule], measure: dict[str, Column]) -> Column:
    """The names of the rules that a text breaks, in their order."""

    def passes(rule: Rule) -> Column:
        whole, share = measure[rule.whole], 100 * measure[rule.part]
        return (whole == 0) | ((share >= rule.least * whole) & (share <= rule.most * whole))

    return F.filter(F.array(*[F.when(~passes(r), r.name) for r in rules]), lambda name: name.isNotNull())


def judged(docs: DataFrame, base: Iterable[Rule] = BASE, rules: Iterable[Rule] = PROSE) -> DataFrame:
    """``docs`` with base_failed, broken_rules, kept and the measures that
    rules refer to: n_words, word_chars, n_repeat_words (words in windows of
    three that occur twice), n_stop_words, n_lines (with a word), n_dup_lines
    (equal to an earlier one) and n_symbols, all of the whole text.

    Words are separated by ASCII white space, lines by line feeds; symbols
    are ``# * $ % & | < >``. The tables of rules compile into one projection:
    a document is judged where it is read, without a shuffle, and no user
    function runs. Measures and verdict are one expression, so that a filter on
    ``kept`` measures each text once. ``kept`` is false if a base rule or any other is broken.

    The share of stop words is judged in languages that have a list in
    STOP_WORDS, by the column lang (``en`` or ``en-GB``). Texts in any other
    language skip that rule and have to pass the rest. Where lang is null or
    missing, the rule applies, so give lang for texts in other languages.

    Null and empty texts have no words and fail the base rules. Columns of
    ``docs`` named like a result are replaced; repeated rows are judged
    alike."""
    measures, places = _measures(F.coalesce("text", F.lit("")))
    base, rules, listed = list(base), list(rules), _has_stop_words(docs)

    def verdict(found: Column) -> Column:
        measure = {n: found[part][n].cast("long") for part, names in places.items() for n in names}
        wholes = measure | {"one": F.lit(1), "n_listed_words": F.when(listed, measure["n_words"]).otherwise(0)}
        broken = _broken([*base, *rules], wholes)
        return F.struct(*[c.alias(n) for n, c in measure.items()],
                        (F.size(_broken(base, wholes)) > 0).alias("base_failed"),
                        broken.alias("broken_rules"), (F.size(broken) == 0).alias("kept"))

    results = [n for names in places.values() for n in names] + ["base_failed", "broken_rules", "kept"]
    docs = without(docs, *results)
    return docs.withColumn("__judged", let(measures, verdict)).select(
        *[f"`{c}`" for c in docs.columns], *[F.col(f"__judged.{n}").alias(n) for n in results])


def without_rejected(docs: DataFrame) -> DataFrame:
    """The documents that break no rule, all columns as they were."""
    texts, columns = set_aside(docs, "text", "lang")
    return judged(texts).where("kept").select(*columns)
