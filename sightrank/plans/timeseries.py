"""Time series of unique detections: per UTC day and per UTC clock hour.

Survivors are chosen over the whole feed first; a late-arriving row counts
in the bucket of its own timestamp. Buckets come from integer arithmetic on
epoch milliseconds, independent of the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightrank.functions.columns import ref
from sightrank.functions.ordering import by_count_then
from sightrank.functions.timebuckets import utc_date, utc_hour_start, utc_week_start
from sightrank.operators.counting import count_rows
from sightrank.operators.dedup import survivors
from sightrank.operators.ranking import top_x_per_group
from sightrank.plans.common_sql import LOCATION_NAMES_CTE, SURVIVORS_CTE
from sightrank.plans.counts import detections_of, locations_of, with_location_names
from sightrank.plans.top_pairs import COUNT
from sightrank.roles import DETECTION_ROLES

R = DETECTION_ROLES
DAY = "detection_date"
HOUR = "window_start"
WEEK = "week_start"


def survivors_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = survivors(detections_of(spark, tables_dir), R)
    return kept.withColumn(DAY, utc_date(ref(R.prefer[0])))


def top_pairs_per_day(spark: SparkSession, tables_dir: str, x: int = 5) -> DataFrame:
    """For each UTC day, its X most frequent (item, location) pairs, with names."""
    counts = count_rows(survivors_by_day(spark, tables_dir), [DAY, R.item, R.location], COUNT)
    best = top_x_per_group(counts, [DAY], by_count_then(COUNT, [R.item, R.location]), x, R.out_rank)
    named = with_location_names(best, locations_of(spark, tables_dir))
    return named.select(
        ref(DAY),
        ref(R.out_rank).cast("int").alias(R.out_rank),
        ref(R.item),
        ref(R.location),
        ref(R.out_location),
        ref(COUNT),
    )


# Top 5 pairs of every UTC day, with names.
TOP_PAIRS_PER_DAY_SQL = f"""
WITH {SURVIVORS_CTE}, {LOCATION_NAMES_CTE},
counts AS (
  SELECT CAST(epoch_ms(timestamp_detected) AS DATE) AS detection_date, item_name,
         geographical_location_oid, count(*) AS detection_count
  FROM survivors GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (
      PARTITION BY detection_date
      ORDER BY detection_count DESC, item_name ASC NULLS LAST,
               geographical_location_oid ASC NULLS LAST) AS INTEGER) AS item_rank
  FROM counts
)
SELECT r.detection_date, r.item_rank, r.item_name, r.geographical_location_oid,
       n.geographical_location, r.detection_count
FROM ranked r LEFT JOIN location_names n USING (geographical_location_oid)
WHERE r.item_rank <= 5
"""


def hourly_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique detections per (item, location) in each UTC clock hour."""
    kept = survivors(detections_of(spark, tables_dir), R)
    hourly = kept.withColumn(HOUR, utc_hour_start(ref(R.prefer[0])))
    return count_rows(hourly, [HOUR, R.item, R.location], COUNT)


# Unique detections per pair and UTC hour.
HOURLY_PAIR_COUNTS_SQL = f"""
WITH {SURVIVORS_CTE}
SELECT epoch_ms((timestamp_detected // 3600000) * 3600000) AS window_start,
       item_name, geographical_location_oid, count(*) AS detection_count
FROM survivors GROUP BY ALL
"""


def daily_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique detections per location and UTC day, with the location name."""
    counts = count_rows(survivors_by_day(spark, tables_dir), [DAY, R.location], COUNT)
    named = with_location_names(counts, locations_of(spark, tables_dir))
    return named.select(ref(DAY), ref(R.location), ref(R.out_location), ref(COUNT))


# Unique detections per location and UTC day, with names.
DAILY_LOCATION_COUNTS_SQL = f"""
WITH {SURVIVORS_CTE}, {LOCATION_NAMES_CTE},
counts AS (
  SELECT CAST(epoch_ms(timestamp_detected) AS DATE) AS detection_date,
         geographical_location_oid, count(*) AS detection_count
  FROM survivors GROUP BY ALL
)
SELECT c.detection_date, c.geographical_location_oid, n.geographical_location, c.detection_count
FROM counts c LEFT JOIN location_names n USING (geographical_location_oid)
"""



def weekly_changes(kept: DataFrame, last_week: date | None) -> DataFrame:
    """Unique detections per (item, location) and UTC week, against the week before.

    ``previous_count`` is the pair's count in the calendar week just before
    (0 when it had none), ``change`` the difference. A pair that falls silent
    has one row with count 0 for the week after, up to ``last_week``.
    Weeks start on Monday.
    """
    weekly = count_rows(kept.withColumn(WEEK, utc_week_start(ref(R.prefer[0]))), [WEEK, R.item, R.location], COUNT)
    w = Window.partitionBy(ref(R.item), ref(R.location)).orderBy(F.col(WEEK))
    after = F.date_add(F.col(WEEK), 7)
    silent = ~F.coalesce(F.lead(F.col(WEEK)).over(w) == after, F.lit(False)) & (after <= F.lit(last_week))
    previous = F.when(F.lag(F.col(WEEK)).over(w) == F.date_sub(F.col(WEEK), 7), F.lag(ref(COUNT)).over(w)).otherwise(F.lit(0))
    own = F.struct(F.col(WEEK).alias("week"), ref(COUNT).alias("now"), previous.cast("bigint").alias("before"))
    gone = F.struct(after.alias("week"), F.lit(0).cast("bigint").alias("now"), ref(COUNT).alias("before"))
    rows = weekly.select(ref(R.item), ref(R.location), own.alias("own"), F.when(silent, gone).alias("gone"))
    rows = rows.select(ref(R.item), ref(R.location), F.explode(F.array_compact(F.array("own", "gone"))).alias("row"))
    return rows.select(
        F.col("row.week").alias(WEEK), ref(R.item), ref(R.location), F.col("row.now").alias(COUNT),
        F.col("row.before").alias("previous_count"), (F.col("row.now") - F.col("row.before")).alias("change"),
    )


def pair_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly counts of every pair and their change, up to the last week of the feed, to spot rising and fading items."""
    feed = detections_of(spark, tables_dir)
    last_week = feed.agg(utc_week_start(F.max(ref(R.prefer[0])))).first()[0]
    return weekly_changes(survivors(feed, R), last_week)


# Weekly unique detections per pair, with the previous calendar week's count and a 0 for the week after a pair falls silent.
PAIR_TREND_SQL = f"""
WITH {SURVIVORS_CTE},
weekly AS (
  SELECT DATE '1970-01-01' + CAST(timestamp_detected // 86400000
           - ((timestamp_detected // 86400000 + 3) % 7) AS INTEGER) AS week_start,
         item_name, geographical_location_oid, count(*) AS detection_count
  FROM survivors GROUP BY ALL
),
weeks AS (
  SELECT * FROM weekly
  UNION ALL
  SELECT week_start + 7, item_name, geographical_location_oid, 0 FROM weekly w
  WHERE week_start + 7 <= (SELECT max(DATE '1970-01-01' + CAST(timestamp_detected // 86400000
           - ((timestamp_detected // 86400000 + 3) % 7) AS INTEGER)) FROM detections)
    AND NOT EXISTS (SELECT 1 FROM weekly n WHERE n.week_start = w.week_start + 7
      AND n.item_name IS NOT DISTINCT FROM w.item_name
      AND n.geographical_location_oid IS NOT DISTINCT FROM w.geographical_location_oid)
)
SELECT week_start, item_name, geographical_location_oid, detection_count,
       CASE WHEN lag(week_start) OVER w = week_start - 7 THEN lag(detection_count) OVER w ELSE 0 END AS previous_count,
       detection_count - CASE WHEN lag(week_start) OVER w = week_start - 7 THEN lag(detection_count) OVER w ELSE 0 END AS change
FROM weeks
WINDOW w AS (PARTITION BY item_name, geographical_location_oid ORDER BY week_start)
"""
