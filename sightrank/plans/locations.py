"""Loading, naming and auditing: the two inputs and how they fit together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightrank.functions.columns import ref
from sightrank.operators.joins import broadcast_if_small
from sightrank.operators.lookup import attach_names, file_position, latest_names
from sightrank.plans.common_sql import LOCATION_NAMES_CTE
from sightrank.plans.counts import detections_of, locations_of
from sightrank.roles import DETECTION_ROLES
from sightrank.sources.parquet import (
    DETECTIONS_SCHEMA,
    INTEGER,
    LOCATIONS_SCHEMA,
    STRING,
    project,
    read_table,
)
from sightrank.sources.tables import table_path

R = DETECTION_ROLES


def load_detections_from(spark: SparkSession, path: str) -> DataFrame:
    """Every stored detection row, checked: id, item and location must exist with usable types.

    Camera and time columns are passed through when stored, NULL otherwise.
    """
    optional = ("video_camera_oid", "timestamp_detected")
    spec = {R.id: INTEGER, R.item: STRING, R.location: INTEGER} | dict.fromkeys(optional, INTEGER)
    return project(read_table(spark, path, spec, f"detections at {path}", optional), DETECTIONS_SCHEMA)


def load_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detection feed as stored, validated."""
    return load_detections_from(spark, table_path(tables_dir, "detections"))


# Every stored detection row.
LOAD_DETECTIONS_SQL = """
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
FROM detections
"""


def load_locations_from(spark: SparkSession, path: str) -> DataFrame:
    """Every stored registry row, repeated keys and NULL names included, validated.

    Rows come back in file order (files by path, then rows), the order that
    decides which name of a repeated key wins. Spark packs the files of a
    folder into read partitions by size, so the order is restored by a sort
    on each row's file position.
    """
    spec = {R.dim_key: INTEGER, R.dim_name: STRING}
    stored = read_table(spark, path, spec, what=f"locations at {path}")
    return project(stored.orderBy(file_position()), LOCATIONS_SCHEMA)


def load_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location registry as stored, validated."""
    return load_locations_from(spark, table_path(tables_dir, "locations"))


# Every stored registry row.
LOAD_LOCATIONS_SQL = "SELECT geographical_location_oid, geographical_location FROM locations"


def location_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name per location id: the name on its last registry row, even if NULL."""
    return latest_names(locations_of(spark, tables_dir), R.dim_key, R.dim_name)


# One name per id, last row in file order winning.
LOCATION_LOOKUP_SQL = f"""
WITH {LOCATION_NAMES_CTE}
SELECT geographical_location_oid, geographical_location FROM location_names
"""


def name_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detection row, copies included, with its location's name (NULL when unknown).

    The registry is reduced to one name per id and counted first. A small one
    is broadcast, so the feed isn't shuffled; a large one meets the feed in a
    sort-merge join, which splits the hot location's partition.
    """
    names, _ = broadcast_if_small(location_lookup(spark, tables_dir))
    named = attach_names(detections_of(spark, tables_dir), names, R.location, R.dim_key, R.dim_name, R.out_location)
    return named.select(*[f.name for f in DETECTIONS_SCHEMA.fields], R.out_location)


# Every detection row with its location name.
NAME_DETECTIONS_SQL = f"""
WITH {LOCATION_NAMES_CTE}
SELECT d.geographical_location_oid, d.video_camera_oid, d.detection_oid, d.item_name,
       d.timestamp_detected, n.geographical_location
FROM detections d LEFT JOIN location_names n USING (geographical_location_oid)
"""


def unmatched_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location ids used by detections but absent from the registry, with their volume.

    The feed is first reduced to its distinct location ids (partial
    aggregation, no large shuffle) and anti-joined with the registry keys.
    The unknown ids, fixed and counted, are broadcast when few, so only
    detections at unknown locations are shuffled for the distinct-id count.
    """
    detections = detections_of(spark, tables_dir)
    registry_keys = locations_of(spark, tables_dir).select(ref(R.dim_key).alias(R.location))
    used = detections.select(ref(R.location)).where(ref(R.location).isNotNull()).distinct()
    unknown, _ = broadcast_if_small(used.join(registry_keys, R.location, "left_anti"))
    rows = detections.join(unknown, R.location, "left_semi")
    return rows.groupBy(ref(R.location)).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(ref(R.id)).alias("id_count")
    )


# Location ids absent from the registry, with rows and distinct ids.
UNMATCHED_LOCATIONS_SQL = """
SELECT geographical_location_oid, count(*) AS row_count, count(DISTINCT detection_oid) AS id_count
FROM detections d
WHERE geographical_location_oid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM locations l WHERE l.geographical_location_oid = d.geographical_location_oid)
GROUP BY geographical_location_oid
"""


def location_dimension_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry ids that repeat, end with a NULL name, or share their final name with another id."""
    registry = locations_of(spark, tables_dir)
    key, name = ref(R.dim_key), ref(R.dim_name)
    per_id = registry.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(name).alias("name_count"),
        F.max_by(name, file_position()).alias("final_name"),
    )
    sharing = (
        per_id.where(F.col("final_name").isNotNull())
        .groupBy("final_name")
        .agg(F.count(F.lit(1)).alias("__ids"))
        .where(F.col("__ids") > 1)
        .select("final_name", F.lit(True).alias("shared_name"))
    )
    # Ids without a name stay out of the join, which would gather them all in one task.
    named = per_id.where(F.col("final_name").isNotNull()).join(sharing, "final_name", "left")
    nameless = per_id.where(F.col("final_name").isNull()).withColumn("shared_name", F.lit(False))
    audited = named.unionByName(nameless).select(
        key,
        F.col("row_count"),
        F.col("name_count"),
        F.col("final_name"),
        F.col("final_name").isNull().alias("null_name"),
        F.coalesce(F.col("shared_name"), F.lit(False)).alias("shared_name"),
    )
    return audited.where((F.col("row_count") > 1) | F.col("null_name") | F.col("shared_name"))


# Registry ids with repeats, a NULL final name, or a final name shared with another id.
LOCATION_DIMENSION_AUDIT_SQL = """
WITH location_rows AS (
  SELECT geographical_location_oid, geographical_location, row_number() OVER () AS file_pos
  FROM locations
), per_id AS (
  SELECT geographical_location_oid, count(*) AS row_count,
         count(DISTINCT geographical_location) AS name_count, max(file_pos) AS last_pos
  FROM location_rows GROUP BY geographical_location_oid
), finals AS (
  SELECT p.geographical_location_oid, p.row_count, p.name_count, r.geographical_location AS final_name
  FROM per_id p JOIN location_rows r ON r.file_pos = p.last_pos
), shared AS (
  SELECT final_name FROM finals WHERE final_name IS NOT NULL GROUP BY final_name HAVING count(*) > 1
)
SELECT f.geographical_location_oid, f.row_count, f.name_count, f.final_name,
       f.final_name IS NULL AS null_name, s.final_name IS NOT NULL AS shared_name
FROM finals f LEFT JOIN shared s ON f.final_name = s.final_name
WHERE f.row_count > 1 OR f.final_name IS NULL OR s.final_name IS NOT NULL
"""
