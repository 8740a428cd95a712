"""Readers for the crawler's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arachne.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``folder``.

    The crawler's own tables are read with their declared schema, so a file
    with drifted types fails here instead of deep inside a job.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
