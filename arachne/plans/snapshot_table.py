"""The latest-response-per-URL snapshot table, kept current by upserts.

The table is a folder to which each upsert adds its batch's latest fetch per
URL, so an upsert costs what its batch does, however large the table is.
Reading chooses per URL the fetch with the latest ``fetched_ts`` and then the
larger ``fetch_id`` over all that was added. So the order of batches does not
matter, re-ingesting a batch changes nothing, and an older fetch never
replaces a newer one.

Superseded responses stay in the folder. To leave them behind, upsert what
:func:`read_snapshot` returns into a new table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from arachne.operators.snapshot import latest_fetches, split_malformed
from arachne.plans import storage

SNAPSHOT_SCHEMA = ("url string, fetch_id bigint, fetched_ts timestamp, status_code int, "
                   "error string, content_type string, html string")
SNAPSHOT_COLUMNS = tuple(column.split()[0] for column in SNAPSHOT_SCHEMA.split(", "))


def upsert_snapshot(spark: SparkSession, batch: DataFrame, table_path: str,
                    quarantine_path: str | None = None, batch_id: str | None = None) -> None:
    """Validate a batch of fetch rows, quarantine malformed rows with a
    reason, drop repeated deliveries and merge the rest into the snapshot
    table at ``table_path``."""
    valid, bad = split_malformed(batch)
    if quarantine_path is not None:
        name = batch_id if batch_id is not None else uuid.uuid4().hex
        storage.write_attempt(bad.distinct(), f"{quarantine_path}/batch={name}")
    storage.write_attempt(latest_fetches(valid.select(*SNAPSHOT_COLUMNS)), table_path)


def read_snapshot(spark: SparkSession, table_path: str) -> DataFrame:
    """The snapshot table: one row per URL."""
    added = [f"{table_path}/{name}" for name in storage.list_dirs(spark, table_path)]
    added = [path for path in added if storage.is_committed(spark, path)]
    if not added:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return latest_fetches(spark.read.schema(SNAPSHOT_SCHEMA).parquet(*added)).select(*SNAPSHOT_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Quarantined rows with their reason, each batch counted once."""
    paths = [a for a in (
        storage.committed_attempt(spark, f"{quarantine_path}/{name}")
        for name in storage.list_dirs(spark, quarantine_path)) if a]
    return spark.read.parquet(*paths)
