"""Running a new stream to completion with settings suited to its state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
SHUFFLE_KEY = "spark.sql.shuffle.partitions"
# Counting the rows of a store costs a lookup for each write.
ROW_COUNT_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
ROWS_PER_STORE = 500_000


def state_partitions(spark: SparkSession, rows: int) -> int:
    """One state partition per core, or more, so that none has to take much more than ``ROWS_PER_STORE`` rows."""
    return max(1, spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_STORE))


def run_with_rocksdb(spark: SparkSession, start: Callable[[], StreamingQuery], rows: int = 0) -> None:
    """Start a new stream under the RocksDB state store and wait for it; restore the settings.

    A new checkpoint fixes its number of state partitions at the first start;
    it is set for this start only, to suit the ``rows`` that wait in the feed.
    """
    keys = {PROVIDER_KEY: ROCKSDB_PROVIDER, SHUFFLE_KEY: str(state_partitions(spark, rows)), ROW_COUNT_KEY: "false"}
    before = {key: spark.conf.get(key, None) for key in keys}
    for key, value in keys.items():
        spark.conf.set(key, value)
    try:
        start().awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
