"""Time-ordered Parquet snapshots of the feed.

The output folder is created or replaced; rows are ordered by detection
time across the whole output (file after file, row after row). The returned
DataFrame reads back what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightrank.functions.columns import ref
from sightrank.operators.dedup import survivors
from sightrank.plans.counts import DEDUP_DETECTIONS_SQL, detections_of
from sightrank.roles import DETECTION_ROLES
from sightrank.sources.parquet import DETECTIONS_SCHEMA, project
from sightrank.sources.sinks import write_time_ordered
from sightrank.sources.tables import shared_scratch_path

R = DETECTION_ROLES


def write_detections_time_ordered(df: DataFrame, output_path: str) -> None:
    """Write detection rows ordered by detection time, replacing ``output_path``."""
    write_time_ordered(project(df, DETECTIONS_SCHEMA), output_path, [ref(R.prefer[0]).asc_nulls_last()])


def write_time_ordered_feed(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Every delivered row, copies included, rewritten in detection-time order."""
    out = output_path or shared_scratch_path(spark, "time_ordered")
    write_detections_time_ordered(detections_of(spark, tables_dir), out)
    return spark.read.parquet(out)


# The same multiset of rows as the feed.
WRITE_TIME_ORDERED_SQL = """
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
FROM detections
"""


def clean_detections_snapshot(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """One surviving row per detection id, written in detection-time order."""
    out = output_path or shared_scratch_path(spark, "clean_snapshot")
    write_detections_time_ordered(survivors(detections_of(spark, tables_dir), R), out)
    return spark.read.parquet(out)


# The survivors, one per id.
CLEAN_DETECTIONS_SNAPSHOT_SQL = DEDUP_DETECTIONS_SQL
