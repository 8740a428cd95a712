"""Operators over documents, against plain-Python versions of what they do.
All texts and personal data are made up for the tests."""

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from arachne.llm import queries
from arachne.llm.exact_duplicates import exact_duplicates, without_exact_duplicates
from arachne.llm.fingerprints import majority_bits, shingle_hashes
from arachne.llm.language_id import identified, learn
from arachne.llm.near_duplicates import linked_fingerprints, near_duplicates, without_near_duplicates
from arachne.llm.packing import Limits, pack
from arachne.llm.piece_encoding import with_pieces
from arachne.llm.quality_rules import judged
from arachne.llm.sharding import balanced_shards, longest_first, numbered
from arachne.llm.surrogates import pseudonymised, surrogate_table

SCHEMA = "doc_id long, text string, kept string, `KEEP_ID` int"
LONG = " ".join(f"word{i % 977} of{i}" for i in range(30_000))
ODD = [
    (1, None), (2, ""), (3, " \t\n"), (4, "a b"), (5, "a \n b"), (6, "a b"), (7, LONG), (8, LONG + " "), (9, LONG + "x"),
    (10, "x" * 64), (11, "x" * 65), (12, "x" * 64), (13, "é" * 40), (14, "é" * 40), (14, "é" * 40), (None, "a b"), (None, None),
    (15, "<|endoftext|> it's  3 spaces   here\t ▁ 日本語"), (16, "the the the the the the"), (17, "one\none\n\n\ntwo # $"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "old", 0) for i, t in ODD], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def table(spark, data_dir, name):
    return spark.read.parquet(os.path.join(data_dir, "odd", f"{name}.parquet"))


def normal(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


def test_exact_duplicates_of_odd_rows(odd, none):
    rows = exact_duplicates(odd)
    assert rows.columns == ["doc_id", "text", "keep_id", "group_size", "kept"]
    groups = defaultdict(list)
    for i, t in ODD:
        groups[normal(t)].append(i)
    found = defaultdict(list)
    for r in rows.collect():
        found[normal(r.text)].append(r)
    assert {t: len(g) for t, g in found.items()} == {t: len(g) for t, g in groups.items()}
    for text, copies in found.items():
        named = [i for i in groups[text] if i is not None]
        assert {r.group_size for r in copies} == {len(copies)}
        assert {r.keep_id for r in copies} == {min(named, default=None)}
        assert [r.doc_id for r in copies if r.kept] == [min(named, default=None)]
    assert without_exact_duplicates(odd).count() == len(groups)
    assert exact_duplicates(none).count() == 0


def test_fingerprint_follows_its_definition():
    for text in [t or "" for _, t in ODD[:6]] + ["A b C d E", "one two three four", LONG[:5000]]:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert majority_bits(shingle_hashes(text, 4)) == want


@pytest.mark.parametrize("max_bits, segments", [(0, 2), (3, 4), (4, 3), (4, 4), (5, 3)])
def test_linked_fingerprints_miss_nothing(spark, max_bits, segments):
    draw = random.Random(max_bits)
    centres = [draw.getrandbits(64) for _ in range(20)]
    prints = list({c ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(5))) for c in centres for _ in range(12)})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = linked_fingerprints(spark.createDataFrame(list(enumerate(signed)), "id long, fingerprint long"), max_bits, segments)
    found = {frozenset(r) for r in links.collect()}
    assert found == {frozenset((i, j)) for i in range(len(prints)) for j in range(i)
                     if (prints[i] ^ prints[j]).bit_count() <= max_bits}


def test_near_duplicates_of_stored_documents(spark, data_dir, none):
    docs = table(spark, data_dir, "documents")
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = {i: majority_bits(shingle_hashes(t or "", 4)) for i, t in texts.items()}
    group = {i: i for i in texts}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for i in texts:
        for j in texts:
            if j < i and (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = root(i), root(j)
                group[max(a, b)] = min(a, b)
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (prints[i], root(i)) for i in texts}
    stay = without_near_duplicates(docs)
    assert stay.columns == docs.columns
    assert {r.doc_id for r in stay.select("doc_id").collect()} == {i for i in texts if root(i) == i}
    assert near_duplicates(none).count() == 0


def test_near_duplicates_judge_texts_that_share_an_id_apart(spark):
    other = " ".join(f"else{i}" for i in range(300))
    rows = [(3, LONG), (5, LONG + " more"), (5, other), (None, LONG)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(3, LONG), (5, other), (None, LONG)}


def test_near_duplicates_link_texts_and_not_the_ids_they_share(spark):
    near, other = LONG + "".join(f" more{i}" for i in range(200)), " ".join(f"else{i}" for i in range(300))
    bits = [majority_bits(shingle_hashes(t, 4)) for t in (LONG, near, other)]
    assert 1 <= (bits[0] ^ bits[1]).bit_count() <= 4 < (bits[0] ^ bits[2]).bit_count()
    docs = spark.createDataFrame([(3, LONG), (5, near), (5, other), (None, near)], "doc_id long, text string")
    found = {(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {(3, bits[0], 3), (5, bits[1], 3), (5, bits[2], 5), (None, bits[1], 3)}
    assert {(r.doc_id, r.text) for r in without_near_duplicates(docs).collect()} == {(3, LONG), (5, other), (None, near)}


def test_near_duplicates_of_odd_rows(odd):
    assert near_duplicates(odd).count() == len(ODD)


def measures(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if normal(line).strip(" ")]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated), failed)


def test_quality_rules_measure_whole_texts(spark, data_dir, odd, none):
    for docs in (odd, table(spark, data_dir, "documents")):
        for r in judged(docs).collect():
            found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
            assert found == measures(r.text)
            assert r.kept == (not r.broken_rules)
    assert judged(none).count() == 0


def test_quality_rules_tell_prose_from_junk(spark, data_dir):
    labels = table(spark, data_dir, "labels").where("quality is not null")
    rows = judged(table(spark, data_dir, "documents")).where("not base_failed").join(labels, "doc_id").collect()
    assert all(r.kept for r in rows if r.quality == 1)
    assert sum(r.kept for r in rows if r.quality == 0) == 0


def test_quality_rules_need_stop_words_only_where_listed(spark):
    text = " ".join(f"слово{i}" for i in range(80))
    rows = [(1, text, "ru"), (2, text, "en"), (3, text, "EN-gb"), (4, text, None), (5, "слово", "ru")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id: r.broken_rules for r in judged(docs).collect()} == {
        1: [], 2: ["stop_words"], 3: ["stop_words"], 4: ["stop_words"], 5: ["few_words"]}
    assert {tuple(r.broken_rules) for r in judged(docs.drop("lang")).where("doc_id < 5").collect()} == {("stop_words",)}


@pytest.mark.parametrize("limits", [Limits(), Limits(tokens=64, segments=3, loss_tokens=40)])
def test_packing_places_every_id_once(odd, limits):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack(odd.withColumn("prompt", F.when(F.col("doc_id") % 2 == 0, "Say: ")), limits=limits).collect()
    ids = defaultdict(list)
    for i, t in ODD:
        prompt = "Say: " if i is not None and i % 2 == 0 else ""
        ids[i].append([x for part in (prompt, t or "") for x in tokenizer.encode(part, add_special_tokens=False).ids] + [0])
    found = Counter()
    for r in rows:
        piece = np.frombuffer(r.ids, "<u4").tolist()
        assert any(piece == whole[r.start:r.start + len(piece)] and len(whole) == r.doc_tokens for whole in ids[r.doc_id])
        found[r.doc_id] += len(piece)
    assert found == {i: sum(map(len, wholes)) for i, wholes in ids.items()}
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += len(r.ids) // 4
        assert at <= limits.tokens and len(pieces) <= limits.segments
        assert sum(r.loss_tokens for r in pieces) <= limits.loss_tokens


def test_packing_of_very_long_white_space(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a" + " " * 10**6 + "b", "\n" * 10**6, "  " + "ab" * 10**5, "é" + "\u3000 " * 10**5 + "<|endoftext|>" + "\t" * 10**5 + "x"]
    rows = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in rows if r.doc_id == i), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [0]


def test_packing_pads_little(spark, data_dir, none):
    rows = queries.packed_documents(spark, os.path.join(data_dir, "sf0.01"))
    used = [r.n for r in rows.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    assert sum(1024 - n for n in used) < 0.01 * sum(used)
    assert pack(none).count() == 0


def test_languages_of_held_out_documents(spark, data_dir):
    rows = queries.document_languages(spark, os.path.join(data_dir, "sf0.01")).drop("lang")
    rows = rows.join(spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")), "doc_id").collect()
    held_out = [r for r in rows if r.held_out]
    assert {r.doc_id for r in held_out} == {r.doc_id for r in rows if zlib.crc32(str(r.doc_id).encode()) % 4 == 2}
    assert sum(r.lang == r.lang_pred for r in held_out) > 0.98 * len(held_out)
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_rows(spark, odd, none):
    unlearned = learn(odd.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in identified(odd, unlearned).collect()} == {"und"}
    model = learn(spark.createDataFrame([("the cat sat", "en"), ("die Katze saß", "de"), (None, "fr")], "text string, lang string"))
    asked = spark.createDataFrame([("the cat",), ("KATZE",), ("12 !",), ("½ + ² = ③",), (None,), ("",)], "text string")
    assert [r.lang_pred for r in identified(asked, model).collect()] == ["en", "de", "und", "und", "und", "und"]
    assert identified(none, model).count() == 0


def test_languages_count_copies_of_a_text_once(spark):
    rows = [("the same again", "en")] * 1000 + [(f"xylophone {i}", "en") for i in range(5)] + [("Katze", "de")]
    model = learn(spark.createDataFrame(rows, "text string, lang string"))
    found = identified(spark.createDataFrame([("xylophone",)], "text string"), model).first()
    assert found.lang_pred == "en" and found.score > 0.9


def test_languages_beyond_one_mask(spark):
    draw = random.Random(5)
    rows = [("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=60)), f"l{i:03}") for i in range(130)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert identified(docs, learn(docs)).where("lang = lang_pred").count() == 130


def test_pieces_equal_those_of_the_models_library(spark, data_dir, odd, none):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    draw = random.Random(1)
    mixed = [(i, "".join(draw.choice("a e th ing \n ▁ é 日 the  ".split(" ") + [" "]) for _ in range(40))) for i in range(500)]
    for docs in (odd, spark.createDataFrame(mixed, "doc_id long, text string"), table(spark, data_dir, "documents").limit(100)):
        texts = Counter((r.doc_id, r.text or "") for r in docs.collect())
        want = Counter((i, tuple(library.encode(t)), t.replace("▁", " ")) for i, t in texts.elements())
        assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in with_pieces(docs).collect()) == want
    assert with_pieces(none).count() == 0


def test_pieces_of_very_long_white_space_and_words(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [" " * 1_000_000, "\n" * 1_000_000, "  " + "function(a,b){return};" * 45_000, "a" + " " * 99_999 + "b"]
    rows = with_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: list(r.ids) for r in rows} == {i: library.encode(t) for i, t in enumerate(texts)}


def unigram_model(scores):
    """The model file of a unigram model with these pieces and byte fallback,
    which takes texts as they are."""
    def varint(n):
        return bytes([n & 127 | 128]) + varint(n >> 7) if n > 127 else bytes([n])

    def field(number, value):
        if isinstance(value, float):
            return varint(number << 3 | 5) + struct.pack("<f", value)
        if isinstance(value, int):
            return varint(number << 3) + varint(value)
        return varint(number << 3 | 2) + varint(len(value)) + value

    normal, unknown, control, byte = 1, 2, 3, 6
    pieces = [("<unk>", 0.0, unknown), ("<s>", 0.0, control), ("</s>", 0.0, control),
              *((f"<0x{b:02X}>", 0.0, byte) for b in range(256)), *((p, s, normal) for p, s in scores.items())]
    made = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, kind)) for p, s, kind in pieces)
    return made + field(2, field(3, 1) + field(35, 1)) + field(3, field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1))


def test_pieces_of_unigram_models(spark, tmp_path):
    import sentencepiece

    draw = random.Random(5)
    names = {"".join(draw.choice("▁▁ab日") for _ in range(draw.randint(1, 6))) for _ in range(300)}
    names = {n for n in names if not re.search("[^▁]▁", n)} | {"▁", "a", "b"}
    # Scores in quarters make equal sums frequent, and leave them exact.
    path = tmp_path / "unigram.model"
    path.write_bytes(unigram_model({n: -draw.randint(1, 60) / 4 for n in sorted(names)}))
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = ["", " ", "a" * 5000, " " * 5000, *("".join(draw.choice("  aabb日é") for _ in range(draw.randint(1, 60))) for _ in range(2000))]
    rows = with_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(path)).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: library.encode(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.decoded for r in rows} == dict(enumerate(texts))


def test_surrogates_keep_country_codes_offices_and_other_numbers(spark):
    rows = [(1, "+47 22 33 44 55, +49 30 901820 or +4722334455"), (2, "Order 1234567812345678 of card 4785 3805 9239 1139"),
            (3, "Mr. President spoke. The President left."), (4, "Frau Professor Schmidt; Mr. President Adams. Adams, President"),
            (5, "1234567812345678")]
    found = {r.doc_id: r for r in pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    phones = re.fullmatch(r"(\+47 \d\d \d\d \d\d \d\d), \+49 \d\d \d{6} or (\+47\d{8})", found[1].text)
    assert phones and phones[1].replace(" ", "") == phones[2] and "22 33" not in found[1].text and "901820" not in found[1].text
    assert re.fullmatch(r"Order 1234567812345678 of card \d{4} \d{4} \d{4} \d{4}", found[2].text) and "4785" not in found[2].text
    assert found[3].text == rows[2][1] and found[5].text == rows[4][1]
    assert re.fullmatch(r"Frau Professor (\w+); Mr\. President (\w+)\. \2, President", found[4].text) and "Adams" not in found[4].text
    assert [found[i].n_replaced for i in range(1, 6)] == [3, 1, 0, 3, 0]


def test_surrogates_are_consistent_and_leave_the_rest(spark, none):
    rows = [
        (1, "Mr. John Smith met Mrs. Ann Smith. Write to J.S@mail.test or j.s@mail.test."), (2, "Mr. Smith, +1 (743) 555-3824"),
        (3, "743-555-3824; 4785 3805 9239 1139, 4785380592391139 at 10.1.2.3"), (4, None), (5, ""),
        (6, "Version 1.2.3 of 2024-01-02, 12345 words, a@b, 1.2.3.4.5"), (6, "token = \"24be64439e3e49cf46b2d7c90f3602a3d0b907ff\""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.n_replaced): r.text for r in pseudonymised(docs, "key").collect()}
    assert found[4, 0] is None and found[5, 0] == "" and found[6, 0] == rows[5][1]
    person = re.fullmatch(r"Mr\. (\w+) (\w+) met Mrs\. (\w+) \2\. Write to (\S+@\S+) or \4\.", found[1, 6])
    assert person and found[2, 2].startswith(f"Mr. {person[2]}, +1 (")
    phone = re.sub(r"\D", "", found[2, 2].split("+1")[1])
    changed = re.fullmatch(r"(\d{3}-\d{3}-\d{4}); (\d{4} \d{4} \d{4} \d{4}), (\d{16}) at (\d+\.\d+\.\d+\.\d+)", found[3, 4])
    assert changed and changed[1].replace("-", "") == phone and changed[2].replace(" ", "") == changed[3]
    digits = [int(d) for d in changed[3]]
    assert sum(digits[1::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[::2]) % 10
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', found[6, 1])
    everything = " ".join(t for t in found.values() if t)
    assert not any(s in everything for s in ("Smith", "John", "mail.test", "3824", "4785", "10.1.2.3", "24be"))
    assert pseudonymised(docs, "other").where("doc_id = 2").first().text != found[2, 2]
    assert pseudonymised(none, "key").count() == 0


def test_surrogates_of_hex_secrets_in_any_case(spark):
    secret = "9b36e8ec0a5d41f7c2b8e6d3a90f1c4e7d5b2a68"  # made up for the test
    letters = "abcdef" * 5 + "ab"
    rows = [(1, secret), (2, secret.upper()), (3, secret[:20] + secret[20:].upper()), (4, letters.upper())]
    found = {r.doc_id: r.text for r in pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert re.fullmatch("[0-9a-f]{40}", found[1]) and found[1] != secret
    assert found[2] == found[1].upper() and found[3] == found[1]
    assert re.fullmatch("[0-9A-F]{32}", found[4]) and found[4] != letters.upper()


def test_surrogates_of_names_without_their_title(spark):
    rows = [(1, "Smith knew. Mr. John Smith came, a@b.test. John Smith-Lee and Smith's Smithy left. Smith"), (2, "Smith, 10.1.2.3")]
    found = {r.doc_id: r for r in pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert re.fullmatch(r"(\w+) knew\. Mr\. (\w+) \1 came, \S+@\S+\. \2 \1-Lee and \1's Smithy left\. \1", found[1].text)
    assert found[1].n_replaced == 8 and "John" not in found[1].text and not found[1].text.startswith("Smith")
    assert found[2].text.startswith("Smith, ") and found[2].n_replaced == 1


def test_surrogates_stay_distinct(spark):
    names = spark.range(3000).select(F.lit("given-latin-f").alias("kind"), F.concat(F.lit("N"), "id").alias("identity"))
    rows = surrogate_table(names.union(names), "key").collect()
    assert len(rows) == len({r.identity for r in rows}) == len({r.surrogate for r in rows}) == 3000


def dealt_one_by_one(sizes, shards):
    """The items of each size in every shard, and the loads."""
    loads, dealt = [0] * shards, defaultdict(lambda: [0] * shards)
    for size in sorted(sizes, reverse=True):
        shard = loads.index(min(loads))
        loads[shard] += size
        dealt[size][shard] += 1
    return list(dealt.values()), loads


def test_longest_groups_go_first():
    draw = random.Random(3)
    for _ in range(300):
        sizes = [draw.choice((1, 2, 3, 7, 40, draw.randint(1, 900))) for _ in range(draw.randint(0, 200))]
        shards = draw.randint(1, 9)
        assert list(longest_first(sorted(Counter(sizes).items(), reverse=True), shards)) == dealt_one_by_one(sizes, shards)[0]
    assert list(longest_first([(10 ** 12, 1), (500, 10 ** 10)], 3)) == [[1, 0, 0], [2 * 10 ** 9, 4 * 10 ** 9, 4 * 10 ** 9]]


def test_shards_keep_groups_together(spark, none):
    rows = [(i, f"g{i % 700}" if i % 3 else "hot", i % 50) for i in range(6000)] + [(1, None, None), (2, None, -5)]
    placed = numbered(balanced_shards(spark.createDataFrame(rows, "id long, g string, n long"), "g", "n", 5), "shard").collect()
    assert sorted((r.id, r.g or "") for r in placed) == sorted((i, g or "") for i, g, _ in rows)
    assert len({(r.g, r.shard) for r in placed}) == len({g for _, g, _ in rows})
    loads, slots = Counter(), defaultdict(list)
    for r in placed:
        loads[r.shard] += max(r.n or 0, 0)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = Counter()
    for _, g, n in rows:
        groups[g] += max(n or 0, 0)
    assert sorted(loads.values()) == sorted(dealt_one_by_one([n for n in groups.values() if n], 5)[1])
    assert numbered(balanced_shards(none, "text", "doc_id", 4), "shard").count() == 0
