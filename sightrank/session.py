"""Spark session profiles for running the jobs.

``local`` runs on all cores of this machine, without the web UI. ``cluster`` takes the master
from ``spark-submit`` and adds settings that matter at scale: adaptive
execution (runtime broadcast decisions, partition coalescing, skew-join
splitting) and the RocksDB state store for the streaming jobs, whose
per-id state grows with the number of distinct ids.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

COMMON_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
}

CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(profile: str = "local", app_name: str = "sightrank") -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if profile == "local":
        builder = builder.master("local[*]")
    elif profile != "cluster":
        raise ValueError(f"unknown profile {profile!r}; use 'local' or 'cluster'")
    settings = dict(COMMON_SETTINGS)
    settings.update(CLUSTER_SETTINGS if profile == "cluster" else LOCAL_SETTINGS)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
