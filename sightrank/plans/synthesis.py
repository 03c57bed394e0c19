"""Stand-in feeds derived from real tables by seeded, repeatable steps.

These build test and demo inputs at any scale from existing tables: a
sample of registry ids, detections re-keyed onto that sample, a feed with a
chosen share of repeated ids, and a synthetic timeline. ``H(tag, v)`` is the
seeded MD5 hash of ``functions.hashing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightrank.functions.columns import ref
from sightrank.operators.dedup import survivors
from sightrank.operators.sampling import assign_from_pool, inject_duplicates, sample_distinct_keys
from sightrank.operators.timeline import hashed_gap, running_timeline as timeline_of
from sightrank.plans.common_sql import SURVIVORS_CTE
from sightrank.plans.counts import detections_of, locations_of
from sightrank.roles import DETECTION_ROLES
from sightrank.sources.parquet import DETECTIONS_SCHEMA, project

R = DETECTION_ROLES

# H(tag, v) in DuckDB: the first 15 hex digits of md5('42:<tag>:<v>') as an integer.
_H_POOL = "CAST('0x' || substr(md5('42:pool:' || CAST(geographical_location_oid AS VARCHAR)), 1, 15) AS BIGINT)"


def sample_distinct_locations(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Exactly k registry ids with the smallest ``H('pool', id)``, ties by id."""
    return sample_distinct_keys(locations_of(spark, tables_dir), R.dim_key, k, tag="pool")


# The 100 registry ids with the smallest seeded hash.
SAMPLE_DISTINCT_LOCATIONS_SQL = f"""
WITH ids AS (SELECT DISTINCT geographical_location_oid FROM locations WHERE geographical_location_oid IS NOT NULL)
SELECT geographical_location_oid FROM ids
ORDER BY {_H_POOL}, geographical_location_oid LIMIT 100
"""


def assign_locations_from_pool(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Every detection re-keyed to the pool id at ``H('pick', detection_oid) mod k``."""
    pool = sample_distinct_keys(locations_of(spark, tables_dir), R.dim_key, k, tag="pool")
    detections = project(detections_of(spark, tables_dir), DETECTIONS_SCHEMA)
    return assign_from_pool(detections, pool, R.id, R.location, tag="pick")


# Detections re-keyed onto the 100-id pool.
ASSIGN_LOCATIONS_FROM_POOL_SQL = f"""
WITH ids AS (SELECT DISTINCT geographical_location_oid FROM locations WHERE geographical_location_oid IS NOT NULL),
pool AS (
  SELECT geographical_location_oid AS pool_id,
         row_number() OVER (ORDER BY geographical_location_oid) - 1 AS idx
  FROM (SELECT geographical_location_oid FROM ids ORDER BY {_H_POOL}, geographical_location_oid LIMIT 100)
)
SELECT p.pool_id AS geographical_location_oid, d.video_camera_oid, d.detection_oid, d.item_name, d.timestamp_detected
FROM detections d
JOIN pool p ON p.idx = CAST('0x' || substr(md5('42:pick:' || CAST(d.detection_oid AS VARCHAR)), 1, 15) AS BIGINT) % 100
"""


def inject_duplicate_ids(spark: SparkSession, tables_dir: str, ratio: float = 0.2) -> DataFrame:
    """The deduplicated feed with ``ratio`` of its rows re-keyed to another row's id."""
    clean = project(survivors(detections_of(spark, tables_dir), R), DETECTIONS_SCHEMA)
    return inject_duplicates(clean, R.id, ratio, tag="dup")


# The deduplicated feed with 20% of rows taking a donor's id.
INJECT_DUPLICATE_IDS_SQL = f"""
WITH {SURVIVORS_CTE},
numbered AS (
  SELECT *, row_number() OVER (
      ORDER BY CAST('0x' || substr(md5('42:dup:' || CAST(detection_oid AS VARCHAR)), 1, 15) AS BIGINT), detection_oid) - 1 AS p,
    GREATEST(1, CAST(floor(count(*) OVER () * 0.8) AS BIGINT)) AS u
  FROM survivors
)
SELECT n.geographical_location_oid, n.video_camera_oid,
       CASE WHEN n.p < n.u THEN n.detection_oid ELSE d.detection_oid END AS detection_oid,
       n.item_name, n.timestamp_detected
FROM numbered n
JOIN numbered d ON d.p = CASE WHEN n.p < n.u THEN n.p
                              ELSE CAST('0x' || substr(md5('42:dup:' || CAST(n.p AS VARCHAR)), 1, 15) AS BIGINT) % n.u END
"""


def running_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the deduplicated feed in id order: start plus the running sum of hashed gaps."""
    clean = detections_of(spark, tables_dir).select(ref(R.id)).distinct()
    return timeline_of(clean, R.id, hashed_gap(R.id, tag="gap")).select(ref(R.id), "timeline_ms")


# 2024-01-01T00:00:00Z plus the running sum of 1000 + H('gap', id) % 4000, in id order.
RUNNING_TIMELINE_SQL = f"""
WITH {SURVIVORS_CTE}
SELECT detection_oid,
       1704067200000 + sum(1000 + CAST('0x' || substr(md5('42:gap:' || CAST(detection_oid AS VARCHAR)), 1, 15) AS BIGINT) % 4000)
         OVER (ORDER BY detection_oid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS timeline_ms
FROM survivors
"""
