"""Durable working folders for multi-step jobs.

Jobs that must survive executor loss or a restart keep their intermediate
tables as Parquet under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder every "
            "executor can reach (for example on HDFS or object storage)."
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/arachne/{name}-{uuid.uuid4().hex}"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True once a Spark write to ``path`` has committed (``_SUCCESS``)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def committed_attempt(spark: SparkSession, path: str) -> str | None:
    """The committed attempt of a step stored under ``path``, if any.

    A step writes each try to a fresh ``attempt=<id>`` folder and never
    replaces an earlier one; an attempt counts once Spark has committed it.
    Committed attempts of a deterministic step hold the same rows, so the
    first in name order is taken."""
    for name in list_dirs(spark, path):
        if name.startswith("attempt=") and is_committed(spark, f"{path}/{name}"):
            return f"{path}/{name}"
    return None


def write_attempt(df, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new attempt of the step at ``path``; returns the
    attempt folder. Nothing that exists is touched."""
    target = f"{path}/attempt={uuid.uuid4().hex}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def step(spark: SparkSession, path: str, compute) -> str:
    """The committed attempt at ``path``, writing one from ``compute()``
    (a DataFrame) when there is none yet."""
    done = committed_attempt(spark, path)
    return done if done is not None else write_attempt(compute(), path)


def reliable_checkpoint(df):
    """``df`` checkpointed to the shared checkpoint folder, cutting its
    lineage. A folder named in the session's ``spark.checkpoint.dir`` after
    the context started is applied to the context first; without one this
    fails rather than fall back to a local folder."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
