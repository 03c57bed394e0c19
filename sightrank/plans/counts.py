"""Deduplication and counting queries over the detection feed.

Every "unique" count starts from the same survivors: one delivered row per
detection id, the earliest (then smallest item, location, camera; NULLs
last). Names come from the registry, the last row of an id winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightrank.functions.columns import ref
from sightrank.functions.ordering import by_count_then
from sightrank.operators.counting import count_distinct_per, count_rows, count_unique
from sightrank.operators.dedup import survivors
from sightrank.operators.lookup import attach_names, latest_names
from sightrank.operators.ranking import SINGLE_TASK_TOP_X, clamp_top_x, top_x, top_x_per_group
from sightrank.plans.common_sql import LOCATION_NAMES_CTE, PAIR_COUNTS_CTE, SURVIVORS_CTE
from sightrank.plans.top_pairs import COUNT, name_ranked
from sightrank.roles import DETECTION_ROLES
from sightrank.sources.parquet import DETECTIONS_SCHEMA, project, read_detections, read_locations
from sightrank.sources.tables import table_path

R = DETECTION_ROLES
_NAME = "__sightrank_name"


def detections_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_detections(spark, table_path(tables_dir, "detections"), R)


def locations_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_locations(spark, table_path(tables_dir, "locations"), R)


def with_location_names(facts: DataFrame, locations: DataFrame, out_name: str = R.out_location) -> DataFrame:
    """Every fact row once, plus the registry name of its location (NULL when unknown)."""
    names = latest_names(locations, R.dim_key, R.dim_name)
    return attach_names(facts, names, R.location, R.dim_key, R.dim_name, out_name)


def dedup_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole delivered row per detection id."""
    return project(survivors(detections_of(spark, tables_dir), R), DETECTIONS_SCHEMA)


# The surviving row of every detection id.
DEDUP_DETECTIONS_SQL = f"""
WITH {SURVIVORS_CTE}
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
FROM survivors
"""


def count_raw_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows per (item, location), copies included."""
    return count_rows(detections_of(spark, tables_dir), [R.item, R.location], "row_count")


# Rows per (item, location) pair, copies included.
COUNT_RAW_PER_PAIR_SQL = """
SELECT item_name, geographical_location_oid, count(*) AS row_count
FROM detections GROUP BY item_name, geographical_location_oid
"""


def count_unique_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id counted once under its survivor's (item, location) pair."""
    return count_unique(detections_of(spark, tables_dir), R, name=COUNT)


# Unique detections per (item, location) pair.
COUNT_UNIQUE_DETECTIONS_SQL = f"""
WITH {SURVIVORS_CTE}, {PAIR_COUNTS_CTE}
SELECT * FROM pair_counts
"""


def count_unique_salted(spark: SparkSession, tables_dir: str, salts: int = 10) -> DataFrame:
    """The unique counts with each pair spread over ``salts`` sub-keys; identical result."""
    return count_unique(detections_of(spark, tables_dir), R, name=COUNT, salts=salts)


# Salting never changes the counts.
COUNT_UNIQUE_SALTED_SQL = COUNT_UNIQUE_DETECTIONS_SQL


def count_distinct_ids_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids per (item, location) without global deduplication."""
    return count_distinct_per(detections_of(spark, tables_dir), [R.item, R.location], R.id, "id_count")


# Distinct ids per pair; an id seen under two pairs counts in both.
COUNT_DISTINCT_IDS_PER_PAIR_SQL = """
SELECT item_name, geographical_location_oid, count(DISTINCT detection_oid) AS id_count
FROM detections GROUP BY item_name, geographical_location_oid
"""


def unique_detections_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survivors per item label; labels are never merged."""
    return count_rows(survivors(detections_of(spark, tables_dir), R), [R.item], COUNT)


# Unique detections per item label.
UNIQUE_DETECTIONS_PER_ITEM_SQL = f"""
WITH {SURVIVORS_CTE}
SELECT item_name, count(*) AS detection_count FROM survivors GROUP BY item_name
"""


def unique_detections_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survivors per location id, with the location's name."""
    counts = count_rows(survivors(detections_of(spark, tables_dir), R), [R.location], COUNT)
    named = with_location_names(counts, locations_of(spark, tables_dir))
    return named.select(ref(R.location), ref(R.out_location), ref(COUNT))


# Unique detections per location with its registry name.
UNIQUE_DETECTIONS_PER_LOCATION_SQL = f"""
WITH {SURVIVORS_CTE}, {LOCATION_NAMES_CTE},
counts AS (
  SELECT geographical_location_oid, count(*) AS detection_count
  FROM survivors GROUP BY geographical_location_oid
)
SELECT c.geographical_location_oid, n.geographical_location, c.detection_count
FROM counts c LEFT JOIN location_names n USING (geographical_location_oid)
"""


def item_share_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's share of its location's unique detections.

    Location totals come from a partially aggregated sum over the pair
    counts (one row per location) joined back on the location id, so a
    location with very many pairs never gathers them in one task; the
    small totals side is broadcast by adaptive execution when it fits.
    """
    pairs = count_unique(detections_of(spark, tables_dir), R, name=COUNT)
    totals = pairs.groupBy(ref(R.location).alias("__loc")).agg(F.sum(ref(COUNT)).cast("bigint").alias("location_total"))
    joined = pairs.join(totals, ref(R.location).eqNullSafe(F.col("__loc")), "inner")
    return joined.select(
        ref(R.location),
        ref(R.item),
        ref(COUNT),
        F.col("location_total"),
        (ref(COUNT) / F.col("location_total")).cast("double").alias("share"),
    )


# Each item's share of a location's unique detections.
ITEM_SHARE_PER_LOCATION_SQL = f"""
WITH {SURVIVORS_CTE}, {PAIR_COUNTS_CTE}
SELECT geographical_location_oid, item_name, detection_count,
       CAST(sum(detection_count) OVER (PARTITION BY geographical_location_oid) AS BIGINT) AS location_total,
       detection_count / sum(detection_count) OVER (PARTITION BY geographical_location_oid) AS share
FROM pair_counts
"""


def pair_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last detection time and unique count of each (item, location) pair."""
    ts = ref(R.prefer[0])
    kept = survivors(detections_of(spark, tables_dir), R)
    return kept.groupBy(ref(R.item), ref(R.location)).agg(
        F.min(ts).alias("first_seen_ms"),
        F.max(ts).alias("last_seen_ms"),
        F.count(F.lit(1)).alias(COUNT),
    )


# First and last survivor time per pair, with the unique count.
PAIR_FIRST_LAST_SEEN_SQL = f"""
WITH {SURVIVORS_CTE}
SELECT item_name, geographical_location_oid,
       min(timestamp_detected) AS first_seen_ms, max(timestamp_detected) AS last_seen_ms,
       count(*) AS detection_count
FROM survivors GROUP BY item_name, geographical_location_oid
"""


def top_items(spark: SparkSession, tables_dir: str, x: int = 5) -> DataFrame:
    """The X item labels with the most unique detections."""
    counts = count_rows(survivors(detections_of(spark, tables_dir), R), [R.item], COUNT)
    ranked = top_x(counts, by_count_then(COUNT, [R.item]), x, R.out_rank)
    return ranked.select(ref(R.out_rank).cast("int").alias(R.out_rank), ref(R.item), ref(COUNT))


# Top 5 item labels by unique detections.
TOP_ITEMS_SQL = f"""
WITH {SURVIVORS_CTE},
counts AS (SELECT item_name, count(*) AS detection_count FROM survivors GROUP BY item_name),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY detection_count DESC, item_name ASC NULLS LAST) AS INTEGER) AS item_rank
  FROM counts
)
SELECT item_rank, item_name, detection_count FROM ranked WHERE item_rank <= 5 ORDER BY item_rank
"""


def top_locations(spark: SparkSession, tables_dir: str, x: int = 5) -> DataFrame:
    """The X locations with the most unique detections, with their names."""
    rank = "location_rank"
    counts = count_rows(survivors(detections_of(spark, tables_dir), R), [R.location], COUNT)
    ranked = top_x(counts, by_count_then(COUNT, [R.location]), x, rank)
    named = name_ranked(
        ranked, locations_of(spark, tables_dir), R, bounded=clamp_top_x(x) <= SINGLE_TASK_TOP_X
    )
    return named.select(
        ref(rank).cast("int").alias(rank),
        ref(R.location),
        F.col(_NAME).alias(R.out_location),
        ref(COUNT),
    ).orderBy(ref(rank))


# Top 5 locations by unique detections, with names.
TOP_LOCATIONS_SQL = f"""
WITH {SURVIVORS_CTE}, {LOCATION_NAMES_CTE},
counts AS (
  SELECT geographical_location_oid, count(*) AS detection_count
  FROM survivors GROUP BY geographical_location_oid
),
ranked AS (
  SELECT *, CAST(row_number() OVER (
      ORDER BY detection_count DESC, geographical_location_oid ASC NULLS LAST) AS INTEGER) AS location_rank
  FROM counts
)
SELECT r.location_rank, r.geographical_location_oid, n.geographical_location, r.detection_count
FROM ranked r LEFT JOIN location_names n USING (geographical_location_oid)
WHERE r.location_rank <= 5 ORDER BY r.location_rank
"""


def top_locations_per_item(spark: SparkSession, tables_dir: str, x: int = 5) -> DataFrame:
    """For each item, its X locations with the most unique detections, with names."""
    rank = "location_rank"
    counts = count_unique(detections_of(spark, tables_dir), R, name=COUNT)
    best = top_x_per_group(counts, [R.item], by_count_then(COUNT, [R.location]), x, rank)
    named = with_location_names(best, locations_of(spark, tables_dir))
    return named.select(
        ref(R.item), ref(rank).cast("int").alias(rank), ref(R.location), ref(R.out_location), ref(COUNT)
    )


# Top 5 locations of every item, with names.
TOP_LOCATIONS_PER_ITEM_SQL = f"""
WITH {SURVIVORS_CTE}, {LOCATION_NAMES_CTE}, {PAIR_COUNTS_CTE},
ranked AS (
  SELECT *, CAST(row_number() OVER (
      PARTITION BY item_name
      ORDER BY detection_count DESC, geographical_location_oid ASC NULLS LAST) AS INTEGER) AS location_rank
  FROM pair_counts
)
SELECT r.item_name, r.location_rank, r.geographical_location_oid, n.geographical_location, r.detection_count
FROM ranked r LEFT JOIN location_names n USING (geographical_location_oid)
WHERE r.location_rank <= 5
"""


def location_item_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: unique detections, distinct item labels, and the dominant label with its share.

    A location whose detections are nearly all one label, or that suddenly
    shows very many labels, points at a camera problem. The dominant label
    is the one with the most survivors (ties: smallest label, NULL last),
    picked by ``min_by`` in a partial aggregation, so a location with very
    many labels never gathers them in one task.
    """
    pairs = count_unique(detections_of(spark, tables_dir), R, name=COUNT)
    item, n = ref(R.item), ref(COUNT)
    per_location = pairs.groupBy(ref(R.location)).agg(
        F.sum(n).cast("bigint").alias(COUNT),
        F.count(F.lit(1)).alias("item_count"),
        F.min_by(item, F.struct((-n).alias("n"), item.isNull().alias("missing"), item.alias("item"))).alias("top_item"),
        F.max(n).alias("__top"),
    )
    return per_location.select(
        ref(R.location),
        ref(COUNT),
        F.col("item_count"),
        F.col("top_item"),
        (F.col("__top") / ref(COUNT)).cast("double").alias("top_item_share"),
    )


# Per location: unique detections, distinct labels, dominant label and its share.
LOCATION_ITEM_MIX_SQL = f"""
WITH {SURVIVORS_CTE}, {PAIR_COUNTS_CTE},
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY geographical_location_oid
      ORDER BY detection_count DESC, item_name ASC NULLS LAST) AS rn
  FROM pair_counts
)
SELECT geographical_location_oid, CAST(sum(detection_count) AS BIGINT) AS detection_count,
       count(*) AS item_count, max(CASE WHEN rn = 1 THEN item_name END) AS top_item,
       max(detection_count) / sum(detection_count) AS top_item_share
FROM ranked GROUP BY geographical_location_oid
"""
