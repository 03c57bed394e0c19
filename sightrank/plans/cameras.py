"""How cameras relate: which deliver the same detections, which move between locations, and where moved ones really are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightrank.functions.columns import ref
from sightrank.functions.timebuckets import MS_PER_HOUR, utc_date
from sightrank.operators.asof import latest_events
from sightrank.operators.dedup import survivors
from sightrank.plans.common_sql import SURVIVORS_CTE
from sightrank.plans.counts import detections_of
from sightrank.roles import DETECTION_ROLES
from sightrank.sources.parquet import DETECTIONS_SCHEMA, project, read_detections
from sightrank.sources.sinks import write_overwrite
from sightrank.sources.tables import shared_scratch_path, table_path

R = DETECTION_ROLES
CAMERA = "video_camera_oid"
SETTLE_MS = 6 * MS_PER_HOUR


def camera_overlaps(feed: DataFrame) -> DataFrame:
    """Pairs of cameras that deliver a common id, with their shared and own numbers of distinct ids.

    Ids that the same cameras deliver are counted together first, so the pairs
    of a set of cameras are formed once for all of its ids, not once for each.
    A set holds each camera once, however many copies an id has. Rows without a
    camera take no part; a null id is an id of its own.
    """
    seen = feed.where(ref(CAMERA).isNotNull()).groupBy(ref(R.id), ref(CAMERA).alias("camera")).agg(F.lit(1).alias("one"))
    sets = seen.groupBy(ref(R.id)).agg(F.array_sort(F.collect_list("camera")).alias("cameras"))
    sets = sets.groupBy("cameras").agg(F.count(F.lit(1)).alias("ids"))
    totals = sets.select(F.explode("cameras").alias("camera"), "ids").groupBy("camera").agg(F.sum("ids").alias("ids"))
    firsts = sets.where(F.size("cameras") > 1).select("cameras", "ids", F.posexplode("cameras").alias("place", "camera_a"))
    later = F.slice("cameras", F.col("place") + 2, F.size("cameras"))
    pairs = firsts.select("camera_a", F.explode(later).alias("camera_b"), "ids").groupBy("camera_a", "camera_b").agg(F.sum("ids").alias("shared_ids"))
    for side in ("camera_a", "camera_b"):
        pairs = pairs.join(totals.select(F.col("camera").alias(side), F.col("ids").alias(f"{side}_ids")), side)
    return pairs.select("camera_a", "camera_b", "shared_ids", "camera_a_ids", "camera_b_ids")


def overlapping_cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which cameras cause repeated detections: those that deliver the same ids."""
    feed = read_detections(spark, table_path(tables_dir, "detections"), R, extra=[CAMERA])
    return camera_overlaps(feed)


# Pairs of cameras with common ids, by joining the distinct (id, camera) rows with themselves.
OVERLAPPING_CAMERAS_SQL = """
WITH seen AS (SELECT DISTINCT detection_oid, video_camera_oid AS camera FROM detections),
totals AS (SELECT camera, count(*) AS ids FROM seen GROUP BY camera)
SELECT a.camera AS camera_a, b.camera AS camera_b, count(*) AS shared_ids,
       any_value(x.ids) AS camera_a_ids, any_value(y.ids) AS camera_b_ids
FROM seen a JOIN seen b ON a.detection_oid = b.detection_oid AND a.camera < b.camera
JOIN totals x ON x.camera = a.camera JOIN totals y ON y.camera = b.camera
GROUP BY a.camera, b.camera
"""


def location_moves(kept: DataFrame) -> DataFrame:
    """Days on which a camera's detections changed location: how often, from where and to where.

    Moves within a day are found day by day. One row for each camera and day is
    left to compare the day's first location with the last one before it.
    """
    camera, location, ts = ref(CAMERA), ref(R.location), ref(R.prefer[0])
    at = F.struct(ts.alias("time"), ref(R.id).alias("id"))
    rows = kept.select(camera, location.alias("place"), at.alias("at"), utc_date(ts).alias("detection_date"))
    before = F.lag(F.struct("place")).over(Window.partitionBy(camera, "detection_date").orderBy("at"))
    moved = before.isNotNull() & ~before["place"].eqNullSafe(F.col("place"))
    days = rows.withColumn("moved", moved).groupBy(camera, "detection_date").agg(
        F.count_if("moved").alias("moves"), F.min_by("place", "at").alias("first"), F.max_by("place", "at").alias("last")
    )
    earlier = F.lag(F.struct("last")).over(Window.partitionBy(camera).orderBy("detection_date"))
    days = days.withColumn("earlier", earlier)
    arrived = F.col("earlier").isNotNull() & ~F.col("earlier.last").eqNullSafe(F.col("first"))
    days = days.withColumn("move_count", F.col("moves") + arrived.cast("bigint")).where("move_count > 0")
    start = F.when(arrived, F.col("earlier.last")).otherwise(F.col("first"))
    return days.select(camera, "detection_date", "move_count", start.alias("from_location_oid"), F.col("last").alias("to_location_oid"))


def camera_location_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cameras of both feeds whose detections move between locations, with the days on which they move."""
    mobile = read_detections(spark, table_path(tables_dir, "mobile_detections"), R, extra=[CAMERA])
    feeds = project(detections_of(spark, tables_dir), DETECTIONS_SCHEMA).union(project(mobile, DETECTIONS_SCHEMA))
    return location_moves(survivors(feeds, R))


# Changes of location in each camera's unique detections, summed up for each day.
CAMERA_LOCATION_DRIFT_SQL = """
WITH feeds AS (
  SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected FROM detections
  UNION ALL
  SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected FROM mobile_detections
), kept AS (
  SELECT * FROM feeds QUALIFY row_number() OVER (PARTITION BY detection_oid
    ORDER BY timestamp_detected, item_name NULLS LAST, geographical_location_oid, video_camera_oid) = 1
), ordered AS (
  SELECT *, lag(geographical_location_oid) OVER (
    PARTITION BY video_camera_oid ORDER BY timestamp_detected, detection_oid) AS previous
  FROM kept
)
SELECT video_camera_oid, CAST(epoch_ms(timestamp_detected) AS DATE) AS detection_date, count(*) AS move_count,
       arg_min(previous, (timestamp_detected, detection_oid)) AS from_location_oid,
       arg_max(geographical_location_oid, (timestamp_detected, detection_oid)) AS to_location_oid
FROM ordered WHERE previous <> geographical_location_oid GROUP BY ALL
"""


def settled_locations(kept: DataFrame, settle_ms: int = SETTLE_MS) -> DataFrame:
    """Unique detections with ``corrected_location_oid``, the location at which the camera was.

    A moved camera may still name its old location for a while. What it names
    last within ``settle_ms`` after a detection is where it was, if it had also
    named that within ``settle_ms`` before. Otherwise, and without a time, the
    delivered location stands.
    """
    kept = project(kept, DETECTIONS_SCHEMA)
    camera, location, ts = ref(CAMERA), ref(R.location), ref(R.prefer[0])
    named = kept.select(camera, ts.alias("at"), ref(R.id).alias("tie"), location.alias("value"))
    later = latest_events(kept.withColumn("at", ts + settle_ms), named, [CAMERA])
    later = later.select(*DETECTIONS_SCHEMA.names, ts.alias("at"), F.col("latest.value").alias("place"))
    before = latest_events(later, named.withColumn("place", F.col("value")), [CAMERA, "place"])
    corrected = F.when(F.col("latest.at") >= ts - settle_ms, F.col("place")).otherwise(location)
    return before.select(*DETECTIONS_SCHEMA.names, corrected.alias("corrected_location_oid"))


def repair_mobile_locations(spark: SparkSession, tables_dir: str, output_path: str | None = None, settle_ms: int = SETTLE_MS) -> DataFrame:
    """The unique detections of relocatable cameras, counted where they were made, as written."""
    output_path = output_path or shared_scratch_path(spark, "settled")
    feed = read_detections(spark, table_path(tables_dir, "mobile_detections"), R, extra=[CAMERA])
    write_overwrite(settled_locations(survivors(feed, R), settle_ms), output_path)
    return spark.read.parquet(output_path)


# The last location named within six hours after each detection, where it was also named within six hours before.
REPAIR_MOBILE_LOCATIONS_SQL = f"""
WITH {SURVIVORS_CTE.replace("FROM detections", "FROM mobile_detections")}, later AS (
  SELECT a.detection_oid, arg_max(b.geographical_location_oid, (b.timestamp_detected, b.detection_oid)) AS place
  FROM survivors a JOIN survivors b ON a.video_camera_oid = b.video_camera_oid
   AND b.timestamp_detected BETWEEN a.timestamp_detected AND a.timestamp_detected + {SETTLE_MS}
  GROUP BY a.detection_oid
), settled AS (
  SELECT DISTINCT a.detection_oid, l.place
  FROM survivors a JOIN later l USING (detection_oid) JOIN survivors b
    ON a.video_camera_oid = b.video_camera_oid AND b.geographical_location_oid = l.place
   AND b.timestamp_detected BETWEEN a.timestamp_detected - {SETTLE_MS} AND a.timestamp_detected
)
SELECT k.geographical_location_oid, k.video_camera_oid, k.detection_oid, k.item_name, k.timestamp_detected,
       coalesce(s.place, k.geographical_location_oid) AS corrected_location_oid
FROM survivors k LEFT JOIN settled s USING (detection_oid)
"""
