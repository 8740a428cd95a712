"""Ready-to-run corpus jobs over a folder that holds the tables as
``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arachne.llm.exact_duplicates import exact_duplicates, normalised
from arachne.llm.language_id import identified, learn
from arachne.llm.lexical_search import best_documents
from arachne.llm.near_duplicates import near_duplicates
from arachne.llm.odd_sketches import shingle_duplicates
from arachne.llm.packing import pack
from arachne.llm.piece_encoding import with_pieces
from arachne.llm.quality_rules import judged
from arachne.llm.sharding import balanced_shards, numbered
from arachne.llm.surrogates import pseudonymised
from arachne.llm.tables import stored
from arachne.llm.whitening import fit_whitening, identity_error, is_whole, whitened
from arachne.sources.tables import read_table

#: Keys the surrogates of these jobs, so that runs agree. Pass a secret one to
#: ``pseudonymised`` where surrogates must not be recomputed by others.
SURROGATE_KEY = "corpus"


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the copy that stays, the number of copies, and the
    SHA-256 of the text with white space normalised."""
    docs = read_table(spark, folder, "documents")
    texts = docs.select("doc_id", "text", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    return exact_duplicates(texts).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint (16 hex digits) and the smallest
    doc_id among the documents it is linked with."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens: one row
    per piece, with a checksum of its ids."""
    pieces = pack(read_table(spark, folder, "documents"))
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to eight shards of nearly equal bytes, copies of a
    text together: each document's size, shard and place there."""
    text = F.coalesce("text", F.lit(""))
    docs = stored(read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.sha2(text, 256).alias("digest")), "sizes")
    placed = balanced_shards(docs, "digest", "size", 8).drop("digest")
    return numbered(placed, "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures and whether the quality rules keep it."""
    return judged(read_table(spark, folder, "documents").select("doc_id", "text", "lang")).drop("text", "lang")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model fitted to the labels of
    three quarters of them; held_out marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    model = learn(docs.where("not held_out"))
    return identified(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document and the text decoded from them."""
    return with_pieces(read_table(spark, folder, "documents"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data and secrets replaced."""
    return pseudonymised(read_table(spark, folder, "documents").select("doc_id", "text"), SURROGATE_KEY)


def shingle_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share at least 80 % of their distinct four-word
    shingles, directly or through others, and which of them stays."""
    return shingle_duplicates(read_table(spark, folder, "documents"), words=4, percent=80)


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 16) -> DataFrame:
    """Every embedding along the first principal components of all distinct
    ones, with unit variance. Entries are rounded down to 64ths first, so that
    sums over the corpus are exact; deviation is a row's squared distance from
    the mean, times the squared number of fitted rows. There are no rows where
    the embeddings don't differ."""
    steps = F.transform("embedding", lambda c: (F.floor(c.cast("double") * 64) + 1_000_000).cast("long"))
    rows = stored(read_table(spark, folder, "embeddings").where(is_whole(F.col("embedding"))).select(
        "vec_id", steps.alias("x")), "embedding-steps")
    distinct = stored(rows.select("x").distinct(), "distinct-embeddings")
    model = fit_whitening(distinct, "x")
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    error = identity_error(distinct, "x", model, components)
    squares = F.zip_with("x", F.lit(model.sums), lambda x, s: (x * model.count - s) * (x * model.count - s))
    explained = [float(v / model.variances.sum()) for v in model.variances[:components]]
    return whitened(rows, "x", model, components).select(
        "vec_id", F.aggregate(squares, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"),
        F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained)[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by their words, to
    see where a benchmark may have leaked into the corpus."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
