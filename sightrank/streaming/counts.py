"""Unique-detection counts and the top X pairs, kept current over a detection stream.

Copies of an id may arrive in any order, days apart, and the survivor is
the *best* copy (earliest time, then item, location, camera), not the first
to arrive. A streaming aggregation therefore keeps the smallest copy of every
id in its state. After each trigger the survivors are counted per pair, so no
copy ever counts twice and a replaced survivor moves its count.

Each trigger reads the survivors of all ids, without Python. Its cost grows
with the ids seen, so triggers should be few and large: hold as many files in
one as the feed's freshness allows.

Each trigger publishes the current result (all pairs, or the top X with
names) by replacing a Parquet table from ``foreachBatch``; the checkpoint
holds the state, so a restart neither loses nor double-counts a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightrank.functions.columns import ref
from sightrank.roles import DETECTION_ROLES, ColumnRoles
from sightrank.sources.sinks import write_overwrite
from sightrank.sources.tables import shared_scratch_path, table_path
from sightrank.streaming.runner import run_with_rocksdb
from sightrank.streaming.sources import REQUIRED, parquet_stream

COUNT = "detection_count"


def surviving_pairs(stream: DataFrame, roles: ColumnRoles = DETECTION_ROLES) -> DataFrame:
    """The item and location of every id's best copy so far; one row per id."""
    order = roles.survivor_order()
    copy = F.struct(*[F.struct(ref(c).isNull().alias("missing"), ref(c).alias("value")).alias(f"c{i}") for i, c in enumerate(order)])
    best = stream.groupBy(ref(roles.id)).agg(F.min(copy).alias("best"))
    return best.select(*[F.col(f"best.c{order.index(c)}.value").alias(c) for c in (roles.item, roles.location)])


def start_counts_stream(
    stream: DataFrame,
    publish: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    roles: ColumnRoles = DETECTION_ROLES,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``publish(counts_df, batch_id)`` on the full current counts after every trigger."""

    def count_and_publish(survivors: DataFrame, batch_id: int) -> None:
        # Kept for the whole publish, which may read the counts more than once.
        counts = survivors.groupBy(ref(roles.item), ref(roles.location)).agg(F.count(F.lit(1)).alias(COUNT)).persist()
        try:
            publish(counts, batch_id)
        finally:
            counts.unpersist()

    writer = (
        surviving_pairs(stream, roles)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(count_and_publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def publish_counts(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function replacing ``path`` with the current counts."""

    def publish(counts: DataFrame, batch_id: int) -> None:
        write_overwrite(counts, path)

    return publish


def publish_top_pairs(
    path: str, locations: DataFrame, x: int, roles: ColumnRoles = DETECTION_ROLES
) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function replacing ``path`` with the named top X of the current counts."""

    from sightrank.operators.ranking import SINGLE_TASK_TOP_X, clamp_top_x
    from sightrank.plans.top_pairs import name_ranked, output_columns, ranked_pairs, write_result

    def publish(counts: DataFrame, batch_id: int) -> None:
        ranked = ranked_pairs(counts, x, roles)
        named = name_ranked(ranked, locations, roles, bounded=clamp_top_x(x) <= SINGLE_TASK_TOP_X)
        write_result(output_columns(named, roles), path, x, roles)

    return publish


def unique_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the counting stream over the detections table until drained; return the published counts."""
    published = shared_scratch_path(spark, "unique_counts_stream")
    ckpt = shared_scratch_path(spark, "unique_counts_stream_checkpoint")
    feed = table_path(tables_dir, "detections")
    stream = parquet_stream(spark, feed, required=REQUIRED)
    run_with_rocksdb(spark, lambda: start_counts_stream(stream, publish_counts(published), ckpt), spark.read.parquet(feed).count())
    return spark.read.parquet(published)


def top_pairs_stream(spark: SparkSession, tables_dir: str, x: int = 5) -> DataFrame:
    """Run the top-X stream over the detections table until drained; return the published top X."""
    from sightrank.sources.parquet import read_locations

    roles = DETECTION_ROLES
    published = shared_scratch_path(spark, "top_pairs_stream")
    ckpt = shared_scratch_path(spark, "top_pairs_stream_checkpoint")
    locations = read_locations(spark, table_path(tables_dir, "locations"), roles)
    feed = table_path(tables_dir, "detections")
    stream = parquet_stream(spark, feed, required=REQUIRED)
    publish = publish_top_pairs(published, locations, x, roles)
    run_with_rocksdb(spark, lambda: start_counts_stream(stream, publish, ckpt), spark.read.parquet(feed).count())
    return spark.read.parquet(published)
