"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arachne.plans import storage

#: White space between words: the ASCII space and the controls from tab to
#: carriage return. Other Unicode spaces are parts of words.
SPACE = r"[\x20\x09-\x0D]"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and
    read back. Later steps read the files, so a lost executor costs no
    recomputation, and several steps may use the rows."""
    spark = df.sparkSession
    path = storage.new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns that an operator is about to add. Names match
    as Spark resolves them, ignoring case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def set_aside(df: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``df`` with only the ``used`` columns and all others in one, out of the
    way of what an operator adds; and the columns that restore ``df``."""
    others = [c for c in df.columns if c not in used]
    put_by = [F.struct(*[F.col(f"`{c}`") for c in others]).alias("__others")] if others else []
    back = [F.col("__others")[c].alias(c) if c in others else F.col(c) for c in df.columns]
    return df.select(*[c for c in df.columns if c in used], *put_by), back


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row. Spark evaluates
    an expression again for every element when it stands inside a
    higher-order function; a lambda's own variable is evaluated once."""
    return F.transform(F.array(value), body)[0]
