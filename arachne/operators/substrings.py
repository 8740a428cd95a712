"""An index of page text that finds any part of a word.

For each page it lists every sequence of one to three characters in its
text. A keyword can only stand in pages that have all of its sequences; those
candidates' texts are then read and tested. Both tables of the index are
stored in folders by a hash, so that a look-up opens only the folders of the
keyword's sequences and of the candidates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from arachne.functions import columns as C
from arachne.plans import storage

#: Longest indexed sequence, and bits that hold one character of it.
LONGEST, CHARACTER_BITS = 3, 21

_TEXTS = "page long, url string, status_code int, text string, folder int"
_SEQUENCES = "page long, sequence long, folder int"

#: Tasks that share the pages of one folder of sequences while it is written.
_WRITERS = 4


#: Lower case as pages and keywords are compared; null stays null.
lower_cased = C.by_row(lambda text: None if text is None else text.lower(), StringType())


def sequences(text: str, size: int) -> np.ndarray:
    """A number for each distinct sequence of ``size`` characters in ``text``.
    Numbers of different sizes never meet."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
    count = len(points) - size + 1
    found = np.zeros(max(count, 0), np.int64)
    for i in range(size):
        found = (found << CHARACTER_BITS) | points[i:i + len(found)]
    return np.unique(found)


_all_sequences = C.by_row(lambda text: np.concatenate([sequences(text, n + 1) for n in range(LONGEST)]), ArrayType(LongType()))


@F.pandas_udf(ArrayType(LongType()))
def _longest_sequences(keywords: pd.Series) -> pd.Series:
    return pd.Series([sequences(k, min(len(k), LONGEST)) if k else [] for k in keywords], dtype=object)


def _folder(number: Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(number), F.lit(folders)).cast("int").alias("folder")


def _root(spark: SparkSession, path: str) -> str | None:
    """The stored index at ``path``; its folder's name tells into how many
    folders each table is divided."""
    found = [f"{path}/{d}" for d in storage.list_dirs(spark, path) if d.startswith("folders=")]
    return next((root for root in found if storage.is_committed(spark, f"{root}/sequences")), None)


def is_index(spark: SparkSession, path: str) -> bool:
    return _root(spark, path) is not None


def write_index(pages: DataFrame, path: str, folders: int = 64) -> None:
    """Store the index of ``pages`` (url, status_code, _text) at ``path``.
    Choose ``folders`` so that one holds a few files' worth of text."""
    page, root = F.xxhash64("url"), f"{path}/folders={folders}"
    texts = pages.select(page.alias("page"), "url", "status_code", lower_cased(F.col("_text")).alias("text"), _folder(page, folders))
    texts.repartition("folder").write.partitionBy("folder").parquet(f"{root}/texts")
    stored = pages.sparkSession.read.schema(_TEXTS).parquet(f"{root}/texts")
    found = stored.select("page", F.explode(_all_sequences("text")).alias("sequence"))
    found.withColumn("folder", _folder(F.col("sequence"), folders)).repartition("folder", F.pmod("page", F.lit(_WRITERS))) \
        .sortWithinPartitions("folder", "sequence").write.partitionBy("folder").parquet(f"{root}/sequences")


def _opened(table: DataFrame, wanted: DataFrame) -> DataFrame:
    """A stored table without the folders that ``wanted`` has no row for."""
    return table.where(F.col("folder").isin([r["folder"] for r in wanted.select("folder").distinct().collect()]))


def pages_containing(spark: SparkSession, path: str, keywords: DataFrame) -> DataFrame:
    """Pages of the index at ``path`` whose lower-cased text contains each
    keyword: (kw, url, status_code). ``keywords`` has distinct, lower-cased
    strings ``kw``; an empty one is in every page.

    Two URLs may share a page number. They are then candidates together, and
    the text of each decides."""
    root, work = _root(spark, path), storage.new_work_dir(spark, "keyword-look-up")
    folders = int(root.rpartition("=")[2])
    texts = spark.read.schema(_TEXTS).parquet(f"{root}/texts")
    asked = keywords.select("kw", _longest_sequences("kw").alias("all")).select(
        "kw", F.size("all").alias("needed"), F.explode("all").alias("sequence")).withColumn("folder", _folder(F.col("sequence"), folders))
    asked = spark.read.parquet(storage.write_attempt(asked, f"{work}/asked"))
    found = _opened(spark.read.schema(_SEQUENCES).parquet(f"{root}/sequences"), asked).join(asked, ["folder", "sequence"])
    pages = found.groupBy("kw", "needed", "page").agg(F.count(F.lit(1)).alias("found")).where("found >= needed").select(
        "kw", "page", _folder(F.col("page"), folders))
    pages = spark.read.parquet(storage.write_attempt(pages, f"{work}/candidates"))
    hits = _opened(texts, pages).join(pages, ["folder", "page"]).where(F.col("text").contains(F.col("kw"))).select("kw", "url", "status_code")
    if keywords.where("kw = ''").isEmpty():
        return hits
    return hits.union(texts.select(F.lit("").alias("kw"), "url", "status_code"))
