"""Where jobs keep intermediate and output data.

Jobs that write (sinks, history, streaming checkpoints) use folders under the
shared location the cluster names in ``spark.checkpoint.dir``. Only a local-mode
session without that setting gets a private scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local-mode session without
    that setting gets a fresh scratch folder of its own."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tillroll-")
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and writes it under the shared folder; returns a DataFrame
    that reads those files.

    The result survives the loss of executors (unlike a cache) and cuts the lineage.
    The cache used to write it is dropped afterwards, so nothing stays in memory.
    """
    shared_dir(df.sparkSession)
    cached = df.persist()
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under the shared folder and reads it back.

    Unlike ``materialize`` nothing is cached, and each reader takes only the columns it needs,
    which suits large tables that are read several times.
    """
    path = f"{run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
