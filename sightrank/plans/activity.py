"""Feed health: camera activity per day and late arrival per location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightrank.functions.columns import ref
from sightrank.functions.timebuckets import utc_date
from sightrank.operators.dedup import survivors
from sightrank.operators.joins import broadcast_if_small
from sightrank.operators.lookup import file_position
from sightrank.plans.common_sql import SURVIVORS_CTE
from sightrank.plans.counts import detections_of
from sightrank.roles import DETECTION_ROLES

R = DETECTION_ROLES
CAMERA = "video_camera_oid"
DAY = "detection_date"
#: Rows of a file that one window runs over.
RANGE_ROWS = 200_000


def camera_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique detections per camera and UTC day, with how many locations and the first and last time.

    A camera that goes quiet, floods, or reports from several locations in a
    day stands out here.
    """
    ts = ref(R.prefer[0])
    kept = survivors(detections_of(spark, tables_dir), R).withColumn(DAY, utc_date(ts))
    return kept.groupBy(ref(CAMERA), F.col(DAY)).agg(
        F.count(F.lit(1)).alias("detection_count"),
        F.count_distinct(ref(R.location)).alias("location_count"),
        F.min(ts).alias("first_seen_ms"),
        F.max(ts).alias("last_seen_ms"),
    )


# Unique detections per camera and UTC day.
CAMERA_ACTIVITY_SQL = f"""
WITH {SURVIVORS_CTE}
SELECT video_camera_oid, CAST(epoch_ms(timestamp_detected) AS DATE) AS detection_date,
       count(*) AS detection_count, count(DISTINCT geographical_location_oid) AS location_count,
       min(timestamp_detected) AS first_seen_ms, max(timestamp_detected) AS last_seen_ms
FROM survivors GROUP BY ALL
"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: rows delivered after a row with a later detection time, and how late.

    Arrival order is file order (files by path, then rows). A row is late when
    its time is below the largest time of every row delivered before it;
    its lateness is that gap. The feed already lies in that order, so it isn't
    sorted: each range of rows of a file gets the maximum of all ranges before
    it, and a window compares the rows inside the range.
    """
    ts = ref(R.prefer[0])
    feed = detections_of(spark, tables_dir).select(ref(R.location), ts.alias("__ts"), file_position().alias("__at"))
    feed = feed.withColumn("__range", F.struct(F.col("__at.file"), F.floor(F.col("__at.row") / RANGE_ROWS).alias("n")))
    ranges = feed.groupBy("__range").agg(F.max("__ts").alias("__max"))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    reached = ranges.select("__range", F.max("__max").over(earlier).alias("__reached"))
    inside = Window.partitionBy("__range").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    prior = feed.withColumn("__before", F.max("__ts").over(inside)).join(broadcast_if_small(reached)[0], "__range")
    prior = prior.withColumn("__prior", F.greatest("__before", "__reached"))
    late = F.col("__ts") < F.col("__prior")
    return prior.groupBy(ref(R.location)).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        (F.count(F.when(late, F.lit(1))) / F.count(F.lit(1))).cast("double").alias("late_share"),
        F.max(F.when(late, F.col("__prior") - F.col("__ts"))).alias("max_lateness_ms"),
    )


# Per location: rows, rows delivered after a later detection, and the largest such gap.
LATE_ARRIVAL_REPORT_SQL = """
WITH arrived AS (
  SELECT *, row_number() OVER () AS arrival FROM detections
), ordered AS (
  SELECT *, max(timestamp_detected) OVER (
      ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM arrived
)
SELECT geographical_location_oid, count(*) AS row_count,
       count(*) FILTER (WHERE timestamp_detected < prior_max) AS late_rows,
       count(*) FILTER (WHERE timestamp_detected < prior_max) / count(*) AS late_share,
       max(prior_max - timestamp_detected) FILTER (WHERE timestamp_detected < prior_max) AS max_lateness_ms
FROM ordered GROUP BY geographical_location_oid
"""
