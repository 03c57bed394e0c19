"""The top pairs job and its variants.

Counting each detection id once, which X (item, location) pairs were
detected most often, and what are those locations called?

    detections -> one survivor per id -> count per (item, location)
               -> global rank, cut at X -> name from the registry -> Parquet

Plan shape for X up to ``ranking.SINGLE_TASK_TOP_X``:

* scan (only the role columns) -> partial WindowGroupLimit -> shuffle by id
  -> final WindowGroupLimit keeps one survivor per id;
* partial count per pair -> shuffle by pair -> final count;
* TakeOrderedAndProject keeps the X best pairs (no global sort);
* the registry is streamed once through a broadcast join against those X
  rows (no shuffle of the registry), and only the matching registry rows
  are aggregated to pick each id's last name.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightrank.functions.columns import ref
from sightrank.functions.ordering import by_count_then
from sightrank.operators.counting import count_rows, count_salted, count_unique
from sightrank.operators.dedup import survivors
from sightrank.operators.lookup import attach_names, check_join_keys, latest_names
from sightrank.operators.ranking import SINGLE_TASK_TOP_X, clamp_top_x, rank_all, top_x, top_x_per_group
from sightrank.plans.common_sql import (
    LOCATION_NAMES_CTE,
    PAIR_COUNTS_CTE,
    RANKED_PAIRS_CTE,
    SURVIVORS_CTE,
)
from sightrank.roles import DETECTION_ROLES, STUB_ROLES, ColumnRoles
from sightrank.sources.parquet import (
    INTEGER,
    STRING,
    STUBS_SCHEMA,
    read_detections,
    read_locations,
    read_table,
)
from sightrank.sources.sinks import write_overwrite
from sightrank.sources.tables import shared_scratch_path, table_path

COUNT = "detection_count"
_NAME = "__sightrank_name"


def pair_order(roles: ColumnRoles = DETECTION_ROLES) -> list[Column]:
    """Count descending, then item, then location ascending, NULLs last."""
    return by_count_then(COUNT, [roles.item, roles.location])


def ranked_pairs(counts: DataFrame, x: int, roles: ColumnRoles = DETECTION_ROLES) -> DataFrame:
    """The ``x`` best pairs of a pair-count table, with ``roles.out_rank``."""
    return top_x(counts, pair_order(roles), x, roles.out_rank)


def name_ranked(
    ranked: DataFrame,
    locations: DataFrame,
    roles: ColumnRoles = DETECTION_ROLES,
    *,
    bounded: bool,
    position: Column | None = None,
) -> DataFrame:
    """Attach each ranked pair's location name (last registry row wins) as ``_NAME``.

    When ``ranked`` is bounded by a cut, its location keys are broadcast and
    the registry is streamed past them in a semi join, so only the matching
    registry rows are shuffled to pick each id's last name; the named rows
    (at most X) are then broadcast back onto the ranked rows. Otherwise the
    whole registry is reduced to one name per id and Spark picks the join.
    """
    check_join_keys(ranked.schema[roles.location].dataType, locations.schema[roles.dim_key].dataType)
    keys = ranked.select(ref(roles.location)) if bounded else None
    names = latest_names(
        locations, roles.dim_key, roles.dim_name, position=position, only_keys=keys, broadcast_keys=bounded
    )
    return attach_names(
        ranked, names, roles.location, roles.dim_key, roles.dim_name, _NAME, broadcast_lookup=bounded
    )


def output_columns(named: DataFrame, roles: ColumnRoles = DETECTION_ROLES) -> DataFrame:
    """Location name, rank and item under the configured output names, in rank order."""
    return named.select(
        F.col(_NAME).cast("string").alias(roles.out_location),
        ref(roles.out_rank).cast("int").alias(roles.out_rank),
        ref(roles.item).cast("string").alias(roles.out_item),
    ).orderBy(ref(roles.out_rank))


def top_pairs(
    detections: DataFrame,
    locations: DataFrame,
    x: int = 5,
    roles: ColumnRoles = DETECTION_ROLES,
    *,
    salts: int | None = None,
    location_position: Column | None = None,
    survivor_filter: Column | None = None,
) -> DataFrame:
    """The top pairs result as a lazy DataFrame: (location name, rank, item).

    ``salts`` spreads each pair's count over that many sub-keys (same result).
    ``survivor_filter`` keeps only survivors matching it, applied after
    deduplication so it never changes which copy of an id survives.
    ``location_position`` orders registry rows when ``locations`` is not a
    direct Parquet scan.
    """
    kept = survivors(detections, roles)
    if survivor_filter is not None:
        kept = kept.where(survivor_filter)
    ranked = ranked_pairs(_count_pairs(kept, roles, salts), x, roles)
    bounded = clamp_top_x(x) <= SINGLE_TASK_TOP_X
    named = name_ranked(ranked, locations, roles, bounded=bounded, position=location_position)
    return output_columns(named, roles)


def _count_pairs(kept: DataFrame, roles: ColumnRoles, salts: int | None) -> DataFrame:
    by = [roles.item, roles.location]
    if salts is None:
        return count_rows(kept, by, COUNT)
    return count_salted(kept, by, roles.id, salts=salts, name=COUNT)


def write_result(result: DataFrame, output_path: str, x: int, roles: ColumnRoles = DETECTION_ROLES) -> None:
    """Write a top pairs result in rank order, replacing ``output_path``.

    A bounded result is written as one file; the rank column is declared
    non-NULL in the file.
    """
    rank = ref(roles.out_rank)
    final = result.select(
        ref(roles.out_location),
        F.coalesce(rank, F.lit(0)).cast("int").alias(roles.out_rank),
        ref(roles.out_item),
    )
    if clamp_top_x(x) <= SINGLE_TASK_TOP_X:
        final = final.coalesce(1).sortWithinPartitions(rank)
    else:
        final = final.orderBy(rank)
    write_overwrite(final, output_path)


def run_top_pairs_job(
    spark: SparkSession,
    detections_path: str,
    locations_path: str,
    output_path: str,
    x: int = 5,
    roles: ColumnRoles = DETECTION_ROLES,
    *,
    salts: int | None = None,
    survivor_filter: Column | None = None,
) -> None:
    """Read both inputs (file or folder), run the job and replace ``output_path``."""
    if salts is not None and (isinstance(salts, bool) or not isinstance(salts, int) or salts < 1):
        raise ValueError(f"salts must be an integer of at least 1, not {salts!r}")
    detections = read_detections(spark, detections_path, roles)
    locations = read_locations(spark, locations_path, roles)
    result = top_pairs(detections, locations, x, roles, salts=salts, survivor_filter=survivor_filter)
    write_result(result, output_path, x, roles)


# ---------------------------------------------------------------- table-folder queries


def _det(tables_dir: str) -> str:
    return table_path(tables_dir, "detections")


def _loc(tables_dir: str) -> str:
    return table_path(tables_dir, "locations")


def top_pairs_job(spark: SparkSession, tables_dir: str, x: int = 5) -> DataFrame:
    """Run the job on a table folder into a fresh shared folder; return what was written."""
    out = shared_scratch_path(spark, "top_pairs")
    run_top_pairs_job(spark, _det(tables_dir), _loc(tables_dir), out, x)
    return spark.read.parquet(out)


def _top_pairs_sql(x: int, survivors_where: str = "") -> str:
    where = f"WHERE {survivors_where}" if survivors_where else ""
    return f"""
WITH {SURVIVORS_CTE}, {LOCATION_NAMES_CTE},
kept AS (SELECT * FROM survivors {where}),
pair_counts AS (
  SELECT item_name, geographical_location_oid, count(*) AS detection_count
  FROM kept GROUP BY item_name, geographical_location_oid
), {RANKED_PAIRS_CTE}
SELECT n.geographical_location, r.item_rank, r.item_name
FROM ranked_pairs r
LEFT JOIN location_names n ON r.geographical_location_oid = n.geographical_location_oid
WHERE r.item_rank <= {x}
ORDER BY r.item_rank
"""


# Top 5 pairs by unique detections with their location names.
TOP_PAIRS_SQL = _top_pairs_sql(5)


def top_pairs_rerun(spark: SparkSession, tables_dir: str, first_x: int = 10, x: int = 3) -> DataFrame:
    """Run the job twice into one folder (X=10, then X=3); only the second result remains."""
    out = shared_scratch_path(spark, "top_pairs_rerun")
    run_top_pairs_job(spark, _det(tables_dir), _loc(tables_dir), out, first_x)
    run_top_pairs_job(spark, _det(tables_dir), _loc(tables_dir), out, x)
    return spark.read.parquet(out)


# Top 3 pairs: what remains after a rerun with X = 3.
TOP_PAIRS_RERUN_SQL = _top_pairs_sql(3)


def top_pairs_salted_job(spark: SparkSession, tables_dir: str, x: int = 5, salts: int = 10) -> DataFrame:
    """The job with each pair's count spread over ``salts`` sub-keys; same result."""
    out = shared_scratch_path(spark, "top_pairs_salted")
    run_top_pairs_job(spark, _det(tables_dir), _loc(tables_dir), out, x, salts=salts)
    return spark.read.parquet(out)


# Salting never changes the result: the top 5 pairs.
TOP_PAIRS_SALTED_SQL = TOP_PAIRS_SQL

RANGE_START_MS = 1_709_856_000_000  # 2024-03-08T00:00:00Z
RANGE_END_MS = 1_710_460_800_000  # 2024-03-15T00:00:00Z


def top_pairs_in_time_range(
    spark: SparkSession,
    tables_dir: str,
    x: int = 5,
    start_ms: int = RANGE_START_MS,
    end_ms: int = RANGE_END_MS,
) -> DataFrame:
    """The job counting only survivors detected in [start_ms, end_ms).

    Deduplication runs over the whole feed first: an id whose surviving copy
    lies outside the range is not counted, even if another copy lies inside.
    """
    roles = DETECTION_ROLES
    ts = ref(roles.prefer[0])
    keep = (ts >= F.lit(start_ms)) & (ts < F.lit(end_ms))
    out = shared_scratch_path(spark, "top_pairs_range")
    run_top_pairs_job(spark, _det(tables_dir), _loc(tables_dir), out, x, survivor_filter=keep)
    return spark.read.parquet(out)


# Top 5 pairs among survivors detected from 2024-03-08 to 2024-03-15 (UTC, end excluded).
TOP_PAIRS_IN_TIME_RANGE_SQL = _top_pairs_sql(
    5, f"timestamp_detected >= {RANGE_START_MS} AND timestamp_detected < {RANGE_END_MS}"
)


def read_stubs(spark: SparkSession, path: str, roles: ColumnRoles = STUB_ROLES) -> DataFrame:
    """Read the three-column feed, checking its id, item and location columns."""
    spec = {roles.id: INTEGER, roles.item: STRING, roles.location: INTEGER}
    return read_table(spark, path, spec, what=f"detection stubs at {path}")


def top_pairs_minimal_feed(spark: SparkSession, tables_dir: str, x: int = 10) -> DataFrame:
    """The job on the three-column feed: item then location pick the survivor."""
    roles = STUB_ROLES
    stubs = read_stubs(spark, table_path(tables_dir, "detection_stubs"), roles)
    locations = read_locations(spark, _loc(tables_dir), roles)
    out = shared_scratch_path(spark, "top_pairs_minimal")
    write_result(top_pairs(stubs, locations, x, roles), out, x, roles)
    return spark.read.parquet(out)


# Top 10 pairs of the three-column feed; all NULL ids form one id.
TOP_PAIRS_MINIMAL_FEED_SQL = f"""
WITH survivors AS (
  SELECT * FROM detection_stubs
  QUALIFY row_number() OVER (
    PARTITION BY detection_oid
    ORDER BY item_name ASC NULLS LAST, geographical_location_oid ASC NULLS LAST) = 1
), {LOCATION_NAMES_CTE}, {PAIR_COUNTS_CTE}, {RANKED_PAIRS_CTE}
SELECT n.geographical_location, r.item_rank, r.item_name
FROM ranked_pairs r
LEFT JOIN location_names n ON r.geographical_location_oid = n.geographical_location_oid
WHERE r.item_rank <= 10
ORDER BY r.item_rank
"""


def both_feeds(detections: DataFrame, stubs: DataFrame, roles: ColumnRoles = DETECTION_ROLES) -> DataFrame:
    """The full feed and the three-column feed as one table; stub rows lack time and camera."""
    cols = detections.columns
    padded = stubs.select(
        *[
            ref(c).cast(detections.schema[c].dataType).alias(c)
            if c in stubs.columns
            else F.lit(None).cast(detections.schema[c].dataType).alias(c)
            for c in cols
        ]
    )
    return detections.select(*[ref(c) for c in cols]).unionByName(padded)


def top_pairs_all_feeds(spark: SparkSession, tables_dir: str, x: int = 5) -> DataFrame:
    """The job over both detection feeds together."""
    roles = DETECTION_ROLES
    detections = read_detections(spark, _det(tables_dir), roles)
    stubs = read_stubs(spark, table_path(tables_dir, "detection_stubs"), roles)
    locations = read_locations(spark, _loc(tables_dir), roles)
    full = both_feeds(detections.select(*roles.fact_columns()), stubs.select(*[f.name for f in STUBS_SCHEMA.fields]), roles)
    out = shared_scratch_path(spark, "top_pairs_all_feeds")
    write_result(top_pairs(full, locations, x, roles), out, x, roles)
    return spark.read.parquet(out)


# Top 5 pairs over both feeds; stub rows have NULL time and camera.
TOP_PAIRS_ALL_FEEDS_SQL = f"""
WITH feed AS (
  SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
  FROM detections
  UNION ALL
  SELECT geographical_location_oid, NULL, detection_oid, item_name, NULL
  FROM detection_stubs
), survivors AS (
  SELECT * FROM feed
  QUALIFY row_number() OVER (
    PARTITION BY detection_oid
    ORDER BY timestamp_detected ASC NULLS LAST, item_name ASC NULLS LAST,
             geographical_location_oid ASC NULLS LAST, video_camera_oid ASC NULLS LAST) = 1
), {LOCATION_NAMES_CTE}, {PAIR_COUNTS_CTE}, {RANKED_PAIRS_CTE}
SELECT n.geographical_location, r.item_rank, r.item_name
FROM ranked_pairs r
LEFT JOIN location_names n ON r.geographical_location_oid = n.geographical_location_oid
WHERE r.item_rank <= 5
ORDER BY r.item_rank
"""

# Order lines as detections: order key as id, return flag as item, supplier as location.
LINEITEM_ROLES = ColumnRoles(
    id="l_orderkey",
    item="l_returnflag",
    location="l_suppkey",
    dim_key="s_suppkey",
    dim_name="s_name",
    out_location="supplier_name",
    out_rank="flag_rank",
    out_item="return_flag",
    prefer=("l_shipdate",),
    tie_break=("l_linenumber",),
)


def top_pairs_custom_columns(spark: SparkSession, tables_dir: str, x: int = 10) -> DataFrame:
    """The job bound to order lines and suppliers by role names."""
    roles = LINEITEM_ROLES
    out = shared_scratch_path(spark, "top_pairs_lineitem")
    run_top_pairs_job(
        spark, table_path(tables_dir, "lineitem"), table_path(tables_dir, "supplier"), out, x, roles
    )
    return spark.read.parquet(out)


# Top 10 (return flag, supplier) pairs of order lines, one line per order.
TOP_PAIRS_CUSTOM_COLUMNS_SQL = """
WITH survivors AS (
  SELECT * FROM lineitem
  QUALIFY row_number() OVER (
    PARTITION BY l_orderkey
    ORDER BY l_shipdate ASC NULLS LAST, l_returnflag ASC NULLS LAST,
             l_suppkey ASC NULLS LAST, l_linenumber ASC NULLS LAST) = 1
), counts AS (
  SELECT l_returnflag, l_suppkey, count(*) AS n FROM survivors GROUP BY l_returnflag, l_suppkey
), ranked AS (
  SELECT *, CAST(row_number() OVER (
      ORDER BY n DESC, l_returnflag ASC NULLS LAST, l_suppkey ASC NULLS LAST) AS INTEGER) AS flag_rank
  FROM counts
), supplier_rows AS (
  SELECT s_suppkey, s_name, row_number() OVER () AS file_pos FROM supplier
), supplier_names AS (
  SELECT s_suppkey, s_name FROM supplier_rows
  QUALIFY row_number() OVER (PARTITION BY s_suppkey ORDER BY file_pos DESC) = 1
)
SELECT s.s_name AS supplier_name, r.flag_rank, r.l_returnflag AS return_flag
FROM ranked r LEFT JOIN supplier_names s ON r.l_suppkey = s.s_suppkey
WHERE r.flag_rank <= 10
ORDER BY r.flag_rank
"""


def top_x_pairs(spark: SparkSession, tables_dir: str, x: int = 5) -> DataFrame:
    """The X best pairs with rank and count, before any name lookup."""
    roles = DETECTION_ROLES
    detections = read_detections(spark, _det(tables_dir), roles)
    counts = count_unique(detections, roles, name=COUNT)
    return ranked_pairs(counts, x, roles).select(
        ref(roles.location), ref(roles.item), ref(roles.out_rank).cast("int").alias(roles.out_rank), ref(COUNT)
    )


# Top 5 pairs with rank and count.
TOP_X_PAIRS_SQL = f"""
WITH {SURVIVORS_CTE}, {PAIR_COUNTS_CTE}, {RANKED_PAIRS_CTE}
SELECT geographical_location_oid, item_name, item_rank, detection_count
FROM ranked_pairs WHERE item_rank <= 5 ORDER BY item_rank
"""


def rank_all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair ranked in one global order, rows returned in rank order.

    The ranking is distributed (see ``operators.numbering``), so the number
    of pairs is not limited by what one task can sort.
    """
    roles = DETECTION_ROLES
    detections = read_detections(spark, _det(tables_dir), roles)
    counts = count_unique(detections, roles, name=COUNT)
    ranked = rank_all(counts, pair_order(roles), roles.out_rank)
    return ranked.select(ref(roles.out_rank), ref(roles.item), ref(roles.location), ref(COUNT))


# All pairs ranked by unique detections.
RANK_ALL_PAIRS_SQL = f"""
WITH {SURVIVORS_CTE}, {PAIR_COUNTS_CTE}, {RANKED_PAIRS_CTE}
SELECT item_rank, item_name, geographical_location_oid, detection_count
FROM ranked_pairs ORDER BY item_rank
"""


# ---------------------------------------------------------------- command line


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="sightrank",
        description="Rank (item, location) pairs by unique detections and write the top X as Parquet.",
    )
    parser.add_argument("--detections", required=True, help="detections Parquet file or folder")
    parser.add_argument("--locations", required=True, help="location registry Parquet file or folder")
    parser.add_argument("--output", required=True, help="output folder, replaced on every run")
    parser.add_argument("--top-x", type=int, required=True, help="number of top pairs to keep")
    parser.add_argument("--salts", type=int, default=None, help="spread each pair's count over this many sub-keys")
    parser.add_argument("--profile", choices=["local", "cluster"], default="local", help="Spark settings profile")
    names = parser.add_argument_group("column roles (defaults: the detection feed)")
    d = DETECTION_ROLES
    names.add_argument("--id-col", default=d.id, help="fact id; repeated ids count once")
    names.add_argument("--item-col", default=d.item, help="fact item label")
    names.add_argument("--location-col", default=d.location, help="fact location key")
    names.add_argument("--prefer-cols", default=",".join(d.prefer), help="comma list: survivor order before item and location")
    names.add_argument("--tie-break-cols", default=",".join(d.tie_break), help="comma list: survivor order after them")
    names.add_argument("--key-col", default=d.dim_key, help="registry key")
    names.add_argument("--name-col", default=d.dim_name, help="registry name")
    names.add_argument("--out-location-col", default=d.out_location, help="output name column")
    names.add_argument("--out-rank-col", default=d.out_rank, help="output rank column")
    names.add_argument("--out-item-col", default=d.out_item, help="output item column")
    return parser.parse_args(argv)


def roles_from(args: argparse.Namespace) -> ColumnRoles:
    """Column roles from parsed command-line flags."""

    def listed(text: str) -> tuple[str, ...]:
        return tuple(c for c in (part.strip() for part in text.split(",")) if c)

    return ColumnRoles(
        id=args.id_col,
        item=args.item_col,
        location=args.location_col,
        dim_key=args.key_col,
        dim_name=args.name_col,
        out_location=args.out_location_col,
        out_rank=args.out_rank_col,
        out_item=args.out_item_col,
        prefer=listed(args.prefer_cols),
        tie_break=listed(args.tie_break_cols),
    )


def main(argv: Sequence[str] | None = None) -> None:
    from sightrank.session import build_session

    args = parse_args(argv)
    spark = build_session(args.profile)
    try:
        run_top_pairs_job(
            spark, args.detections, args.locations, args.output, args.top_x, roles_from(args), salts=args.salts
        )
    finally:
        spark.stop()


# ---------------------------------------------------------------- per-location ranking


def top_pairs_per_location(
    detections: DataFrame, locations: DataFrame, x: int = 5, roles: ColumnRoles = DETECTION_ROLES
) -> DataFrame:
    """Within each location id, its X items with the most unique detections, with the name.

    Ranks restart per location (count descending, then item, NULLs last). The
    partial WindowGroupLimit keeps at most X rows per location per task
    before the shuffle, so a hot location costs no more than any other.
    """
    counts = count_unique(detections, roles, name=COUNT)
    best = top_x_per_group(counts, [roles.location], by_count_then(COUNT, [roles.item]), x, roles.out_rank)
    names = latest_names(locations, roles.dim_key, roles.dim_name)
    named = attach_names(best, names, roles.location, roles.dim_key, roles.dim_name, _NAME)
    return named.select(
        ref(roles.location),
        F.col(_NAME).cast("string").alias(roles.out_location),
        ref(roles.out_rank).cast("int").alias(roles.out_rank),
        ref(roles.item),
        ref(COUNT),
    )


def run_top_pairs_per_location_job(
    spark: SparkSession,
    detections_path: str,
    locations_path: str,
    output_path: str,
    x: int = 5,
    roles: ColumnRoles = DETECTION_ROLES,
) -> None:
    """Read both inputs, rank items per location, and replace ``output_path``."""
    detections = read_detections(spark, detections_path, roles)
    locations = read_locations(spark, locations_path, roles)
    result = top_pairs_per_location(detections, locations, x, roles)
    write_overwrite(result.orderBy(ref(roles.location).asc_nulls_last(), ref(roles.out_rank)), output_path)


def top_pairs_per_location_job(spark: SparkSession, tables_dir: str, x: int = 5) -> DataFrame:
    """Per-location top X items written to a fresh shared folder; returns what was written."""
    out = shared_scratch_path(spark, "top_pairs_per_location")
    run_top_pairs_per_location_job(spark, _det(tables_dir), _loc(tables_dir), out, x)
    return spark.read.parquet(out)


# Top 5 items of every location, with its name.
TOP_PAIRS_PER_LOCATION_SQL = f"""
WITH {SURVIVORS_CTE}, {LOCATION_NAMES_CTE}, {PAIR_COUNTS_CTE},
ranked AS (
  SELECT *, CAST(row_number() OVER (
      PARTITION BY geographical_location_oid
      ORDER BY detection_count DESC, item_name ASC NULLS LAST) AS INTEGER) AS item_rank
  FROM pair_counts
)
SELECT r.geographical_location_oid, n.geographical_location, r.item_rank, r.item_name, r.detection_count
FROM ranked r LEFT JOIN location_names n USING (geographical_location_oid)
WHERE r.item_rank <= 5
"""
