"""Table folders and shared scratch space.

A table folder holds one Parquet file or folder per table, named
``<table>.parquet``. Jobs that must write before they can answer (sinks,
reruns, streams) write under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root


def shared_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
