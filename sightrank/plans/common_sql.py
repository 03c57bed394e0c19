"""SQL building blocks (DuckDB dialect) that restate the jobs' rules as plain SQL.

Tests run these statements with DuckDB over the same Parquet tables,
registered as views under their table names, and compare the results with
the Spark jobs.
"""

# One delivered row per detection id: earliest time, then item, location, camera; NULLs last.
SURVIVORS_CTE = """
survivors AS (
  SELECT * FROM detections
  QUALIFY row_number() OVER (
    PARTITION BY detection_oid
    ORDER BY timestamp_detected ASC NULLS LAST, item_name ASC NULLS LAST,
             geographical_location_oid ASC NULLS LAST, video_camera_oid ASC NULLS LAST) = 1
)"""

# One name per location id: the name on the id's last row in file order, even if NULL.
LOCATION_NAMES_CTE = """
location_rows AS (
  SELECT geographical_location_oid, geographical_location,
         row_number() OVER () AS file_pos
  FROM locations
),
location_names AS (
  SELECT geographical_location_oid, geographical_location FROM location_rows
  QUALIFY row_number() OVER (PARTITION BY geographical_location_oid ORDER BY file_pos DESC) = 1
)"""

# Unique detections per (item, location) pair.
PAIR_COUNTS_CTE = """
pair_counts AS (
  SELECT item_name, geographical_location_oid, count(*) AS detection_count
  FROM survivors GROUP BY item_name, geographical_location_oid
)"""

# Global pair ranking: count descending, then item, then location; NULLs last.
RANKED_PAIRS_CTE = """
ranked_pairs AS (
  SELECT *, CAST(row_number() OVER (
      ORDER BY detection_count DESC, item_name ASC NULLS LAST,
               geographical_location_oid ASC NULLS LAST) AS INTEGER) AS item_rank
  FROM pair_counts
)"""
