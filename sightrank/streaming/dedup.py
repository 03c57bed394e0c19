"""Append each detection id to a clean Parquet table once.

``dropDuplicates`` on the id keeps every id seen so far in the state store
(partitioned by id over the shuffle partitions; use the RocksDB provider at
scale), so a copy arriving days later is dropped. When copies are known to
arrive within a horizon, ``copy_horizon`` bounds that state with an
event-time watermark. The first copy to arrive
is the one kept. The Parquet file sink and the checkpoint together make
each micro-batch land exactly once, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightrank.functions.columns import ref
from sightrank.roles import DETECTION_ROLES, ColumnRoles
from sightrank.sources.tables import shared_scratch_path, table_path
from sightrank.streaming.runner import run_with_rocksdb
from sightrank.streaming.sources import REQUIRED, parquet_stream


def deduplicated(
    stream: DataFrame, roles: ColumnRoles = DETECTION_ROLES, *, copy_horizon: str | None = None
) -> DataFrame:
    """First copy of every id. With ``copy_horizon`` (e.g. ``"30 days"``) an id's state
    is dropped once the event-time watermark passes its first copy by that much, which
    bounds the state; copies must then never arrive further apart than the horizon.
    """
    if copy_horizon is None:
        return stream.dropDuplicates([roles.id])
    event_time = "__sightrank_event_time"
    timed = stream.withColumn(event_time, F.timestamp_millis(ref(roles.prefer[0])))
    kept = timed.withWatermark(event_time, copy_horizon).dropDuplicatesWithinWatermark([roles.id])
    return kept.drop(event_time)


def start_dedup_stream(
    stream: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    roles: ColumnRoles = DETECTION_ROLES,
    *,
    available_now: bool = True,
    copy_horizon: str | None = None,
) -> StreamingQuery:
    """Start appending first copies to ``sink_path``; ``available_now`` stops when the input is drained."""
    writer = (
        deduplicated(stream, roles, copy_horizon=copy_horizon)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink_path)


def dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the dedup stream over the detections table until drained; return the clean table."""
    sink = shared_scratch_path(spark, "dedup_stream_sink")
    ckpt = shared_scratch_path(spark, "dedup_stream_checkpoint")
    feed = table_path(tables_dir, "detections")
    stream = parquet_stream(spark, feed, required=REQUIRED)
    run_with_rocksdb(spark, lambda: start_dedup_stream(stream, sink, ckpt), spark.read.parquet(feed).count())
    return spark.read.parquet(sink).select(*[ref(c) for c in stream.columns])
