"""Replaces personal data and secrets in texts with consistent surrogates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arachne.llm.tables import let, stored, without

#: Titles that mark the name after them, by script and gender.
TITLES = {
    ("latin", "f"): r"Mrs\.?|Ms\.?|Miss|Frau|Madame|Mme\.?|Señora|Sra\.",
    ("latin", "m"): r"Mr\.?|Herr|Monsieur|Señor|Sr\.",
    ("cyrillic", "f"): r"госпожа|г-жа",
    ("cyrillic", "m"): r"господин|г-н",
}

#: Given names of surrogates, sixteen for each script and gender.
GIVEN_NAMES = {
    ("latin", "f"): "Alba Carla Dora Elin Flora Greta Hanna Irma Jana Klara Lena Mira Nora Olga Paula Rosa",
    ("latin", "m"): "Anton Bruno Carl Dario Emil Felix Georg Hugo Ivan Jonas Karl Leo Marco Nils Oscar Paul",
    ("cyrillic", "f"): "Алла Вера Галина Дарья Елена Жанна Зоя Инна Клара Лидия Майя Нина Ольга Раиса Софья Юлия",
    ("cyrillic", "m"): "Антон Борис Вадим Глеб Денис Егор Захар Иван Кирилл Лев Макар Никита Олег Павел Роман Юрий",
}

#: Sixteen syllables of each script, for surnames and mail names.
SYLLABLES = {
    "latin": "ba da fe ga hi ko la me no pa ri so ta ve wi zu",
    "cyrillic": "ба да фе га ли ко ла ме но па ри со та ве ни зу",
}

#: Offices and degrees that may stand between a title and a name. They are
#: no names themselves: "Mr. President".
OFFICES = (r"President|Chairman|Chancellor|Speaker|Secretary|Minister(?:in)?|Ambassador|Senator|Mayor|Judge|Justice|Director"
           r"|Professor(?:in)?|Doctor|Doktor|Dr\.|Präsident(?:in)?|Kanzler(?:in)?|Bundeskanzler(?:in)?|Direktor(?:in)?"
           r"|Président|Présidente|Ministre|Presidente|Presidenta|Ministro|Ministra|Президент|Министр|Профессор")

#: Country codes of phone numbers: one or two digits as listed, else three.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

_NAME = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"

#: Each kind of entity and how it looks, in order of preference.
PATTERNS = {
    "email": r"[\p{L}\p{N}_%+-][\p{L}\p{N}._%+-]{0,63}@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9A-Fa-f]{64}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{32}|AKIA[0-9A-Z]{16}"
              r"|gh[pousr]_[0-9A-Za-z]{36}|sk-[0-9A-Za-z_-]{20,80})(?![0-9A-Za-z])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<![\d-])\d{4}(?<gap>[ -]?)\d{4}\k<gap>\d{4}\k<gap>\d{4}(?![\d-])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\p{L}\d])(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
             r"|(?<![\p{L}\d])\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\d)|(?<![\d.-])\d{3}(?<dash>[.-])\d{3}\k<dash>\d{4}(?![\d-])",
    "name": rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{'|'.join(TITLES.values())}) (?:(?:{OFFICES}) )?)"
            rf"(?!(?:{OFFICES})(?!\p{{L}})){_NAME}(?: {_NAME})?",
}

ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: What every entity has in it or before it. Texts without any of this, which
#: are most, are told apart by this quick search.
HINT = (r"[@0-9]|[MFHSг](?:rs?|s|iss|me|adame|onsieur|rau|err|eñora?|ra|оспожа|осподин|-жа|-н)\.? "
        r"|AKIA|gh[pousr]_|sk-|[A-Fa-f]{32}")

#: Digits at the end of a number that identify its owner. What stands before
#: them is kept. Phone numbers with another country code than 1 count whole.
DIGITS = {"phone": 10, "card": 16, "ssn": 9}


def _when(pairs) -> Column:
    """The value of the first true condition."""
    return reduce(lambda chain, p: chain.when(*p), pairs, F)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _number(digest: Column, below: int) -> Column:
    """A whole number from 0 to ``below`` - 1 drawn from a hex digest."""
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % below


def _chosen(digest: Column, start: Column, words: str) -> Column:
    """One of sixteen words, by the hex digit at ``start``."""
    return F.element_at(F.split(F.lit(words), " "), F.conv(F.substr(digest, start, F.lit(1)), 16, 10).cast("int") + 1)


def _invented(digest: Column, count: Column, script: str) -> Column:
    return F.array_join(F.transform(F.sequence(F.lit(20), count + 19),
                                    lambda i: _chosen(digest, i, SYLLABLES[script])), "")


def _with_check_digit(digits: Column) -> Column:
    """A card number of 15 digits with its check digit (Luhn)."""
    def worth(i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.lit(15)), F.lit(0), lambda s, i: s + worth(i))
    return F.concat(digits, ((10 - total % 10) % 10).cast("string"))


def _surrogate(key: str, attempt: int) -> Column:
    """A candidate for the entity in the columns kind and identity. Each
    attempt draws anew; invented names also grow longer, so that there are
    always enough."""
    kind, identity = F.col("kind"), F.col("identity")
    text = F.concat_ws("|", F.lit(key), kind, identity, F.lit(str(attempt)))

    def drawn(digest: Column) -> Column:
        padded = lambda below, width: F.lpad(_number(digest, below).cast("string"), width, "0")
        octet = lambda at: F.conv(F.substring(digest, at, 2), 16, 10)
        grown, code = F.lit(attempt), F.regexp_extract(identity, COUNTRY_CODE, 0)
        longer = F.concat(digest, F.sha2(digest, 256))
        secret = F.when(identity.rlike("^[0-9a-f]+$"), F.substr(longer, F.lit(1), F.length(identity))).otherwise(
            F.concat(F.substring(identity, 1, 4), F.substr(
                F.when(identity.rlike("^AKIA"), F.upper(longer)).otherwise(longer), F.lit(1), F.length(identity) - 4)))
        names = [(kind == f"given-{script}-{gender}",
                  F.concat(_chosen(digest, F.lit(1), words), F.when(F.lit(attempt > 0), _invented(digest, grown, script)).otherwise("")))
                 for (script, gender), words in GIVEN_NAMES.items()]
        return _when([
            (kind == "email", F.concat(_invented(digest, grown + 5, "latin"), F.lit("."), padded(100, 2), F.lit("@example.org"))),
            (kind == "secret", secret),
            (kind == "ip", F.concat_ws(".", 240 + _number(digest, 16), octet(17), octet(19), octet(21))),
            (kind == "card", _with_check_digit(F.concat(F.substring(identity, 1, 1), padded(10**14, 14)))),
            (kind == "ssn", F.concat(F.lit("9"), padded(10**8, 8))),
            (kind == "phone", F.when(identity.startswith("+"), F.concat(code, F.substr(
                F.translate(digest, "abcdef", "234567"), F.lit(1), F.length(identity) - F.length(code)))).otherwise((_number(digest, 8 * 10**9) + 2 * 10**9).cast("string"))),
            *names,
            *[(kind == f"surname-{script}", F.initcap(_invented(digest, grown + 4, script))) for script in SYLLABLES]])

    return let(F.sha2(text, 256), drawn)


def _elements(found: Column, between: Column) -> Column:
    """The entities of a text in order, each with the text that leads to it.
    The words of a name are entities of their own, so that a surname alone
    still refers to the same person. A number that looks like a card's but has
    no valid check digit is of no kind, and stays."""
    women = "|".join(t for (_, gender), t in TITLES.items() if gender == "f")

    def parts(value: Column, i: Column) -> Column:
        lead = F.get(between, i)
        script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
        gender = F.when(lead.rlike(f"(?:{women}) (?:(?:{OFFICES}) )?$"), "f").otherwise("m")
        part = lambda lead, value, kind, identity: F.struct(
            lead.alias("lead"), value.alias("value"), kind.alias("kind"), identity.alias("identity"))
        surname = F.substring_index(value, " ", -1)
        given = F.substring_index(value, " ", 1)
        of_surname = lambda lead: part(lead, surname, F.concat(F.lit("surname-"), script), surname)
        simple = [(value.rlike(f"^(?:{PATTERNS[k]})$"), F.array(part(
            lead, value, F.when(let(_digits(value), lambda d: _with_check_digit(F.left(d, F.lit(15))) == d), k) if k == "card" else F.lit(k),
            F.when(value.rlike(r"^\+(?!1)"), F.concat(F.lit("+"), _digits(value))).otherwise(
                F.right(_digits(value), F.lit(DIGITS[k]))) if k in DIGITS else
            F.lower(value) if k == "email" else
            F.when(value.rlike("^[0-9A-Fa-f]+$"), F.lower(value)).otherwise(value) if k == "secret" else value)))
            for k in PATTERNS if k != "name"]
        return _when([*simple, (value.contains(" "), F.array(
            part(lead, given, F.concat_ws("-", F.lit("given"), script, gender), given), of_surname(F.lit(" "))))]
        ).otherwise(F.array(of_surname(lead)))

    return F.flatten(F.transform(found, parts))


def _with_further_mentions(pieces: Column) -> Column:
    """``pieces`` (elements, tail) of a text, with an element for each further
    mention of a name in it. Where a name was found after a title once, its
    words are replaced wherever else they stand."""
    def element(lead: Column, of: Column) -> Column:
        return F.struct(lead.alias("lead"), *[of[n].alias(n) for n in ("value", "kind", "identity")])

    def searched(names: Column) -> Column:
        # In descending order, a longer name comes before one that it starts with.
        words = F.sort_array(F.array_distinct(F.transform(names, lambda e: e["value"])), False)
        pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))

        def cut(text: Column, pattern: Column) -> Column:
            return let(F.split(text, pattern, -1), lambda between: F.struct(
                F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda word, i: element(
                    F.get(between, i), F.get(F.filter(names, lambda e: e["value"] == word), F.lit(0)))).alias("elements"),
                F.element_at(between, -1).alias("tail")))

        def joined(pattern: Column) -> Column:
            before = F.transform(pieces["elements"], lambda e: let(cut(e["lead"], pattern), lambda c: F.concat(
                c["elements"], F.array(element(c["tail"], e)))))
            return let(cut(pieces["tail"], pattern), lambda c: F.struct(
                F.concat(F.flatten(before), c["elements"]).alias("elements"), c["tail"].alias("tail")))

        return F.when(F.size(names) > 0, let(pattern, joined)).otherwise(pieces)

    return let(F.filter(pieces["elements"], lambda e: e["kind"].rlike("^(?:given|surname)-")), searched)


def _rendered(value: Column, kind: Column, surrogate: Column) -> Column:
    """``surrogate`` in the format of ``value``: a number's digits take the
    places of the digits they replace, and a hex secret in capitals gets
    capitals; anything else stands as it is."""
    number = _digits(surrogate)

    def character(c: Column, i: Column) -> Column:
        after = F.length(_digits(F.substr(value, i + 2, F.length(value))))
        own = c.rlike(r"\d") & (after < F.length(number))
        return F.when(own, F.substr(number, F.length(number) - after, F.lit(1))).otherwise(c)

    digits = F.array_join(F.transform(F.split(value, ""), character), "")
    capitals = (kind == "secret") & value.rlike("^[0-9]*[A-F][0-9A-F]*$")
    return F.when(kind.isin(*DIGITS), digits).when(capitals, F.upper(surrogate)).otherwise(surrogate)


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """(kind, identity, surrogate) for each distinct row of ``entities``
    (kind, identity): no two of a kind share a surrogate, and none is the
    identity of another entity.

    All entities draw a surrogate from a keyed hash. Of those that draw the
    same one, the first keeps it; the others, and any that drew a value that
    is in use, draw again."""
    entities = stored(entities.distinct(), "entities")
    left, given, attempt = entities, [], 0
    while not left.isEmpty():
        drawn = stored(left.withColumn("surrogate", _surrogate(key, attempt)), "drawn")
        won = drawn.groupBy("kind", "surrogate").agg(F.min("identity").alias("identity"))
        for used in [entities.select("kind", F.col("identity").alias("surrogate")), *given]:
            won = won.join(used.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        won = stored(won.select("kind", "identity", "surrogate"), "surrogates")
        left = drawn.join(won, ["kind", "identity"], "left_anti").select("kind", "identity")
        given.append(won)
        attempt += 1
    return reduce(DataFrame.union, given) if given else entities.withColumn("surrogate", F.lit(""))


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and n_replaced, the
    number of replacements.

    Found are mail and IP addresses, phone, card and social security numbers,
    access keys and hex secrets, and names after a title (see PATTERNS), with
    every further mention of those names in the same text, spelled alike. A
    surrogate has the type, script, gender and format of what it replaces. It
    depends on ``key`` and the entity alone: the same entity has the same
    surrogate in all texts, however it is written, and different entities have
    different ones. Without the key, surrogates don't lead back.

    Texts without such data, null and empty ones included, are returned as
    they are and take part in no shuffle. Repeated rows are treated alike; all
    other columns are kept, apart from an earlier n_replaced."""
    docs = without(docs, "n_replaced")
    has_any = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(ENTITY), F.lit(False))
    columns = [f"`{c}`" for c in docs.columns]
    pieces = let(F.split("text", ENTITY, -1), lambda between: F.struct(
        _elements(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)), between).alias("elements"),
        F.element_at(between, -1).alias("tail")))
    pieces = let(pieces, _with_further_mentions)
    rows = stored(docs.where(has_any).select(*columns, pieces.alias("__pieces"), F.monotonically_increasing_id().alias("__row")),
                  "texts-with-entities")
    mentions = rows.select("__row", F.posexplode("__pieces.elements")).select("__row", "pos", "col.*")
    known = mentions.where("kind is not null")
    part = lambda text, new: F.struct("pos", F.concat("lead", text).alias("text"), F.lit(new).alias("new")).alias("part")
    replaced = known.join(surrogate_table(known.select("kind", "identity"), key), ["kind", "identity"]).select(
        "__row", part(_rendered(F.col("value"), F.col("kind"), F.col("surrogate")), True)).union(
        mentions.where("kind is null").select("__row", part("value", False)))
    texts = replaced.groupBy("__row").agg(F.array_sort(F.collect_list("part")).alias("__parts"))
    changed = rows.join(texts, "__row").withColumn(
        "text", F.concat(F.array_join("__parts.text", ""), "__pieces.tail")).select(
        *columns, F.size(F.filter("__parts", lambda p: p["new"])).cast("long").alias("n_replaced"))
    return docs.where(~has_any).select(*columns, F.lit(0).cast("long").alias("n_replaced")).union(changed)
