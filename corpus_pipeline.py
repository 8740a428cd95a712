"""Prepare a table of documents for training, stage by stage.

Each stage takes the session, the documents that the stage before it kept,
and the folder of the tables. All but the last return rows with the columns
of the documents. Empty tables, nulls and repeated rows pass through as the
operators' docstrings say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arachne.llm.exact_duplicates import without_exact_duplicates
from arachne.llm.near_duplicates import without_near_duplicates
from arachne.llm.packing import pack
from arachne.llm.quality_rules import without_rejected
from arachne.llm.surrogates import pseudonymised
from arachne.llm.tables import stored
from arachne.sources.tables import read_table

#: The session setting with the secret key of the surrogates. Without one, the
#: default gives repeatable texts that anyone who knows it can link to guesses.
KEY_SETTING, DEFAULT_KEY = "arachne.surrogate.key", "corpus"


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break a quality rule go."""
    return without_rejected(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, the document with the smallest doc_id stays."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate texts, the document with the smallest doc_id stays."""
    return without_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data and secrets become surrogates; n_chars is counted anew."""
    replaced = pseudonymised(docs, spark.conf.get(KEY_SETTING, DEFAULT_KEY))
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return replaced.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return pack(docs)


STAGES = [
    ("quality_rules", keep_prose),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents under ``sf_dir``. What a stage
    returns is stored as Parquet and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
