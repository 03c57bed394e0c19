"""Every table-folder query by name, and a command line that runs one into Parquet.

    python -m sightrank.plans.catalog --list
    python -m sightrank.plans.catalog --query top_items --tables /data/feed --output /data/top_items

Each query reads ``<tables>/<table>.parquet`` inputs and its result is
written to ``--output``, replacing it.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sightrank.plans import (
    activity,
    cameras,
    counts,
    estimates,
    incremental,
    labels,
    locations,
    presence,
    quality,
    snapshots,
    synthesis,
    timeseries,
    top_pairs,
)
from sightrank.sources.sinks import write_overwrite
from sightrank.streaming import counts as stream_counts
from sightrank.streaming import dedup as stream_dedup

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    "top_pairs_job": top_pairs.top_pairs_job,
    "top_pairs_rerun": top_pairs.top_pairs_rerun,
    "top_pairs_salted_job": top_pairs.top_pairs_salted_job,
    "top_pairs_per_location_job": top_pairs.top_pairs_per_location_job,
    "top_pairs_custom_columns": top_pairs.top_pairs_custom_columns,
    "top_pairs_minimal_feed": top_pairs.top_pairs_minimal_feed,
    "top_pairs_all_feeds": top_pairs.top_pairs_all_feeds,
    "top_pairs_in_time_range": top_pairs.top_pairs_in_time_range,
    "top_x_pairs": top_pairs.top_x_pairs,
    "rank_all_pairs": top_pairs.rank_all_pairs,
    "dedup_detections": counts.dedup_detections,
    "count_raw_per_pair": counts.count_raw_per_pair,
    "count_unique_detections": counts.count_unique_detections,
    "count_unique_salted": counts.count_unique_salted,
    "count_distinct_ids_per_pair": counts.count_distinct_ids_per_pair,
    "unique_detections_per_item": counts.unique_detections_per_item,
    "unique_detections_per_location": counts.unique_detections_per_location,
    "item_share_per_location": counts.item_share_per_location,
    "pair_first_last_seen": counts.pair_first_last_seen,
    "top_items": counts.top_items,
    "top_locations": counts.top_locations,
    "top_locations_per_item": counts.top_locations_per_item,
    "location_item_mix": counts.location_item_mix,
    "item_visits": presence.item_visits,
    "peak_presence_per_location": presence.peak_presence_per_location,
    "distinctive_items_per_location": presence.distinctive_items_per_location,
    "overlapping_cameras": cameras.overlapping_cameras,
    "camera_location_drift": cameras.camera_location_drift,
    "standardize_item_labels": labels.standardize_item_labels,
    "items_seen_together": presence.items_seen_together,
    "unusual_hours": presence.unusual_hours,
    "repair_mobile_locations": cameras.repair_mobile_locations,
    "pair_rank_bounds": quality.pair_rank_bounds,
    "incremental_top_pairs": incremental.incremental_top_pairs,
    "top_pairs_per_day": timeseries.top_pairs_per_day,
    "hourly_pair_counts": timeseries.hourly_pair_counts,
    "daily_location_counts": timeseries.daily_location_counts,
    "pair_trend": timeseries.pair_trend,
    "load_detections": locations.load_detections,
    "load_locations": locations.load_locations,
    "location_lookup": locations.location_lookup,
    "name_detections": locations.name_detections,
    "unmatched_locations": locations.unmatched_locations,
    "location_dimension_audit": locations.location_dimension_audit,
    "duplicate_id_report": quality.duplicate_id_report,
    "location_skew_profile": quality.location_skew_profile,
    "camera_activity": activity.camera_activity,
    "late_arrival_report": activity.late_arrival_report,
    "write_time_ordered": snapshots.write_time_ordered_feed,
    "clean_detections_snapshot": snapshots.clean_detections_snapshot,
    "sample_distinct_locations": synthesis.sample_distinct_locations,
    "assign_locations_from_pool": synthesis.assign_locations_from_pool,
    "inject_duplicate_ids": synthesis.inject_duplicate_ids,
    "running_timeline": synthesis.running_timeline,
    "approx_distinct_ids_per_pair": estimates.approx_distinct_ids_per_pair,
    "approx_distinct_ids_per_location": estimates.approx_distinct_ids_per_location,
    "approx_top_pairs": estimates.approx_top_pairs,
    "dedup_stream": stream_dedup.dedup_stream,
    "unique_counts_stream": stream_counts.unique_counts_stream,
    "top_pairs_stream": stream_counts.top_pairs_stream,
}


def run_query(spark: SparkSession, name: str, tables_dir: str, output_path: str) -> None:
    """Run the named query over a table folder and write its rows to ``output_path``."""
    if name not in QUERIES:
        raise KeyError(f"unknown query {name!r}; known: {', '.join(sorted(QUERIES))}")
    write_overwrite(QUERIES[name](spark, tables_dir), output_path)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sightrank.plans.catalog", description=__doc__.splitlines()[0])
    parser.add_argument("--list", action="store_true", help="print the query names and stop")
    parser.add_argument("--query", help="query name")
    parser.add_argument("--tables", help="table folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="output folder, replaced")
    parser.add_argument("--profile", choices=["local", "cluster"], default="local")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in QUERIES.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if not (args.query and args.tables and args.output):
        parser.error("--query, --tables and --output are required")
    from sightrank.session import build_session

    spark = build_session(args.profile, f"sightrank {args.query}")
    try:
        run_query(spark, args.query, args.tables, args.output)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
