"""Data-quality views of the detection feed: repeated ids, what they leave open, and location load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightrank.functions.columns import ref
from sightrank.operators.counting import count_rows
from sightrank.operators.dedup import survivors
from sightrank.operators.joins import broadcast_if_small
from sightrank.operators.ranking import rank_all
from sightrank.plans.common_sql import SURVIVORS_CTE
from sightrank.plans.counts import detections_of
from sightrank.roles import DETECTION_ROLES
from sightrank.sources.parquet import DETECTIONS_SCHEMA
from sightrank.sources.tables import checkpoint_root

R = DETECTION_ROLES


def duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered more than once: copies, distinct whole rows, distinct pairs, conflict flag.

    Three hash aggregations of shrinking size, with no distinct-aggregate
    expansion: rows per distinct whole row, then per (id, item, location),
    then per id. Grouping by the whole row first spreads an id with very many
    copies over many reducers; exact copies collapse map-side. NULL equals
    NULL in every grouping.
    """
    detections = detections_of(spark, tables_dir)
    whole = [ref(f.name) for f in DETECTIONS_SCHEMA.fields]
    per_row = detections.groupBy(*whole).agg(F.count(F.lit(1)).alias("__copies"))
    per_pair = per_row.groupBy(ref(R.id), ref(R.item), ref(R.location)).agg(
        F.sum("__copies").alias("__copies"), F.count(F.lit(1)).alias("__rows")
    )
    per_id = per_pair.groupBy(ref(R.id)).agg(
        F.sum("__copies").cast("bigint").alias("row_count"),
        F.sum("__rows").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_pairs"),
    )
    return per_id.where(F.col("row_count") >= 2).withColumn("conflicting", F.col("distinct_pairs") > 1)


# Repeated ids with copy, distinct-row and distinct-pair counts.
DUPLICATE_ID_REPORT_SQL = """
SELECT detection_oid, count(*) AS row_count,
       count(DISTINCT (geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected)) AS distinct_rows,
       count(DISTINCT (item_name, geographical_location_oid)) AS distinct_pairs,
       count(DISTINCT (item_name, geographical_location_oid)) > 1 AS conflicting
FROM detections GROUP BY detection_oid HAVING count(*) >= 2
"""


def location_skew_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How rows spread over locations: rows, share, unique detections and load rank.

    The load rank is numbered over all locations with the distributed
    numbering, so the number of locations is not limited by one task.
    """
    detections = detections_of(spark, tables_dir)
    raw = count_rows(detections, [R.location], "row_count")
    unique = count_rows(survivors(detections, R), [R.location], "__unique")
    profile = raw.join(unique, R.location, "left").select(
        ref(R.location),
        F.col("row_count"),
        F.coalesce(F.col("__unique"), F.lit(0)).alias("detection_count"),
    )
    ranked = rank_all(profile, [F.col("row_count").desc(), ref(R.location).asc_nulls_last()], "load_rank")
    total = ranked.agg(F.sum("row_count")).first()[0] or 0
    return ranked.select(
        ref(R.location),
        F.col("row_count"),
        (F.col("row_count") / F.lit(max(total, 1))).cast("double").alias("row_share"),
        F.col("detection_count"),
        F.col("load_rank").cast("int").alias("load_rank"),
    )


# Rows, share, unique detections and load rank per location.
LOCATION_SKEW_PROFILE_SQL = f"""
WITH {SURVIVORS_CTE},
raw AS (SELECT geographical_location_oid, count(*) AS row_count FROM detections GROUP BY 1),
uniq AS (SELECT geographical_location_oid, count(*) AS n FROM survivors GROUP BY 1)
SELECT r.geographical_location_oid, r.row_count,
       r.row_count / sum(r.row_count) OVER () AS row_share,
       coalesce(u.n, 0) AS detection_count,
       CAST(row_number() OVER (ORDER BY r.row_count DESC, r.geographical_location_oid ASC NULLS LAST) AS INTEGER) AS load_rank
FROM raw r LEFT JOIN uniq u USING (geographical_location_oid)
"""


def rank_bounds(feed: DataFrame) -> DataFrame:
    """The least and most that each (item, location) can count, and its best and worst rank, over all choices of copies.

    An id counts for sure where all its rows name one pair, and may count for
    every pair that any row names. A null id is one id. Ranks come from how
    many pairs have each count. The number of different counts grows with the
    square root of the rows only, so one task can add them up.
    """
    pair = F.struct(ref(R.item), ref(R.location))
    sure = feed.groupBy(ref(R.id)).agg(F.min(pair).alias("pair"), F.max(pair).alias("other")).where(F.col("pair").eqNullSafe(F.col("other")))
    named = feed.select(ref(R.id), pair.alias("pair")).distinct()
    ids = sure.select("pair", F.lit(1).alias("sure"), F.lit(0).alias("named")).union(named.select("pair", F.lit(0), F.lit(1)))
    pairs = ids.groupBy("pair").agg(F.sum("sure").alias("least_count"), F.sum("named").alias("most_count"))
    checkpoint_root(feed.sparkSession)
    pairs = pairs.checkpoint()
    ways = F.array(*[
        F.struct(F.col(name).alias("count"), F.lit(least).alias("least"), F.lit(1 - least).alias("most"))
        for name, least in (("least_count", 1), ("most_count", 0))
    ])
    falling = Window.orderBy(F.desc("count"))
    counts = pairs.select(F.inline(ways)).groupBy("count").agg(F.sum("least").alias("least"), F.sum("most").alias("most"))
    above = F.coalesce(F.sum("least").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("count", (above + 1).alias("best_rank"), F.sum("most").over(falling.rowsBetween(Window.unboundedPreceding, 0)).alias("worst_rank"))
    counts, _ = broadcast_if_small(counts)
    found = pairs.join(counts.select(F.col("count").alias("most_count"), "best_rank"), "most_count")
    found = found.join(counts.select(F.col("count").alias("least_count"), "worst_rank"), "least_count")
    return found.select("pair.*", "least_count", "most_count", "best_rank", "worst_rank")


def pair_rank_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each pair's count and rank depend on which copy of a repeated id is kept."""
    return rank_bounds(detections_of(spark, tables_dir))


# Counts of ids that name only one pair, and of ids that name it at all, with the ranks they allow.
PAIR_RANK_BOUNDS_SQL = """
WITH named AS (
  SELECT DISTINCT detection_oid, item_name, geographical_location_oid FROM detections
), open AS (
  SELECT *, count(*) OVER (PARTITION BY detection_oid) AS ways FROM named
), pairs AS (
  SELECT item_name, geographical_location_oid, count(*) FILTER (WHERE ways = 1) AS least_count, count(*) AS most_count
  FROM open GROUP BY item_name, geographical_location_oid
)
SELECT *, 1 + (SELECT count(*) FROM pairs o WHERE o.least_count > p.most_count) AS best_rank,
       (SELECT count(*) FROM pairs o WHERE o.most_count >= p.least_count) AS worst_rank
FROM pairs p
"""
