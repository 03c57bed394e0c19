"""Small builders for test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

DET_DDL = (
    "geographical_location_oid bigint, video_camera_oid bigint, detection_oid bigint, "
    "item_name string, timestamp_detected bigint"
)
STUB_DDL = "geographical_location_oid bigint, detection_oid bigint, item_name string"
LOC_DDL = "geographical_location_oid bigint, geographical_location string, pos bigint"


def detections(spark, rows):
    """Rows as (id, item, location) or (id, item, location, camera, time)."""
    full = []
    for i, r in enumerate(rows):
        if len(r) == 3:
            full.append((r[2], 10 + i, r[0], r[1], 1000 + i))
        else:
            full.append((r[2], r[3], r[0], r[1], r[4]))
    return spark.createDataFrame(full, DET_DDL)


def locations(spark, rows):
    """Rows as (id, name); file order is the list order."""
    return spark.createDataFrame([(k, n, i) for i, (k, n) in enumerate(rows)], LOC_DDL)


def pos():
    """The file-order column of ``locations``."""
    return F.col("pos")


def counts_of(df, item="item_name", loc="geographical_location_oid", n="detection_count"):
    return {(r[item], r[loc]): r[n] for r in df.collect()}
