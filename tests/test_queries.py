"""Every query with a fixed answer against its SQL statement, on the shared test tables."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from sightrank.plans import activity, cameras, counts, estimates, incremental, labels, locations, presence, quality, snapshots, synthesis, timeseries, top_pairs

from oracle import assert_same, duck

CASES = [
    (top_pairs.top_pairs_job, top_pairs.TOP_PAIRS_SQL),
    (top_pairs.top_pairs_rerun, top_pairs.TOP_PAIRS_RERUN_SQL),
    (top_pairs.top_pairs_salted_job, top_pairs.TOP_PAIRS_SALTED_SQL),
    (top_pairs.top_pairs_per_location_job, top_pairs.TOP_PAIRS_PER_LOCATION_SQL),
    (top_pairs.top_pairs_custom_columns, top_pairs.TOP_PAIRS_CUSTOM_COLUMNS_SQL),
    (top_pairs.top_pairs_minimal_feed, top_pairs.TOP_PAIRS_MINIMAL_FEED_SQL),
    (top_pairs.top_pairs_all_feeds, top_pairs.TOP_PAIRS_ALL_FEEDS_SQL),
    (top_pairs.top_pairs_in_time_range, top_pairs.TOP_PAIRS_IN_TIME_RANGE_SQL),
    (top_pairs.top_x_pairs, top_pairs.TOP_X_PAIRS_SQL),
    (top_pairs.rank_all_pairs, top_pairs.RANK_ALL_PAIRS_SQL),
    (counts.dedup_detections, counts.DEDUP_DETECTIONS_SQL),
    (counts.count_raw_per_pair, counts.COUNT_RAW_PER_PAIR_SQL),
    (counts.count_unique_detections, counts.COUNT_UNIQUE_DETECTIONS_SQL),
    (counts.count_unique_salted, counts.COUNT_UNIQUE_SALTED_SQL),
    (counts.count_distinct_ids_per_pair, counts.COUNT_DISTINCT_IDS_PER_PAIR_SQL),
    (counts.unique_detections_per_item, counts.UNIQUE_DETECTIONS_PER_ITEM_SQL),
    (counts.unique_detections_per_location, counts.UNIQUE_DETECTIONS_PER_LOCATION_SQL),
    (counts.item_share_per_location, counts.ITEM_SHARE_PER_LOCATION_SQL),
    (counts.pair_first_last_seen, counts.PAIR_FIRST_LAST_SEEN_SQL),
    (counts.top_items, counts.TOP_ITEMS_SQL),
    (counts.top_locations, counts.TOP_LOCATIONS_SQL),
    (counts.top_locations_per_item, counts.TOP_LOCATIONS_PER_ITEM_SQL),
    (timeseries.top_pairs_per_day, timeseries.TOP_PAIRS_PER_DAY_SQL),
    (timeseries.hourly_pair_counts, timeseries.HOURLY_PAIR_COUNTS_SQL),
    (timeseries.daily_location_counts, timeseries.DAILY_LOCATION_COUNTS_SQL),
    (locations.load_detections, locations.LOAD_DETECTIONS_SQL),
    (locations.load_locations, locations.LOAD_LOCATIONS_SQL),
    (locations.location_lookup, locations.LOCATION_LOOKUP_SQL),
    (locations.name_detections, locations.NAME_DETECTIONS_SQL),
    (locations.unmatched_locations, locations.UNMATCHED_LOCATIONS_SQL),
    (locations.location_dimension_audit, locations.LOCATION_DIMENSION_AUDIT_SQL),
    (quality.duplicate_id_report, quality.DUPLICATE_ID_REPORT_SQL),
    (quality.location_skew_profile, quality.LOCATION_SKEW_PROFILE_SQL),
    (snapshots.write_time_ordered_feed, snapshots.WRITE_TIME_ORDERED_SQL),
    (snapshots.clean_detections_snapshot, snapshots.CLEAN_DETECTIONS_SNAPSHOT_SQL),
    (synthesis.sample_distinct_locations, synthesis.SAMPLE_DISTINCT_LOCATIONS_SQL),
    (synthesis.assign_locations_from_pool, synthesis.ASSIGN_LOCATIONS_FROM_POOL_SQL),
    (synthesis.inject_duplicate_ids, synthesis.INJECT_DUPLICATE_IDS_SQL),
    (synthesis.running_timeline, synthesis.RUNNING_TIMELINE_SQL),
    (activity.camera_activity, activity.CAMERA_ACTIVITY_SQL),
    (activity.late_arrival_report, activity.LATE_ARRIVAL_REPORT_SQL),
    (timeseries.pair_trend, timeseries.PAIR_TREND_SQL),
    (counts.location_item_mix, counts.LOCATION_ITEM_MIX_SQL),
    (presence.item_visits, presence.ITEM_VISITS_SQL),
    (presence.peak_presence_per_location, presence.PEAK_PRESENCE_SQL),
    (presence.distinctive_items_per_location, presence.DISTINCTIVE_ITEMS_SQL),
    (cameras.overlapping_cameras, cameras.OVERLAPPING_CAMERAS_SQL),
    (cameras.camera_location_drift, cameras.CAMERA_LOCATION_DRIFT_SQL),
    (presence.items_seen_together, presence.ITEMS_SEEN_TOGETHER_SQL),
    (presence.unusual_hours, presence.UNUSUAL_HOURS_SQL),
    (cameras.repair_mobile_locations, cameras.REPAIR_MOBILE_LOCATIONS_SQL),
    (quality.pair_rank_bounds, quality.PAIR_RANK_BOUNDS_SQL),
    (incremental.incremental_top_pairs, incremental.INCREMENTAL_TOP_PAIRS_SQL),
]

ODD = {
    "top_pairs_job", "top_pairs_minimal_feed", "top_pairs_all_feeds", "location_lookup",
    "location_dimension_audit", "duplicate_id_report", "name_detections", "top_locations_per_item",
    "late_arrival_report", "location_item_mix", "pair_trend", "item_visits", "peak_presence_per_location",
    "distinctive_items_per_location", "overlapping_cameras", "camera_location_drift",
    "items_seen_together", "unusual_hours", "repair_mobile_locations", "pair_rank_bounds", "incremental_top_pairs",
}


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql_small(spark, data_dir, fn, sql):
    tables = f"{data_dir}/sf0.001"
    assert_same(fn(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("fn,sql", [c for c in CASES if c[0].__name__ in ODD], ids=lambda v: getattr(v, "__name__", "sql"))
def test_query_matches_sql_odd_rows(spark, data_dir, fn, sql):
    tables = f"{data_dir}/odd"
    if not os.path.isdir(tables):
        pytest.skip("no odd-row tables beside the scale folders")
    assert_same(fn(spark, tables), duck(tables), sql)


def test_flagship_at_sf001(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    assert_same(top_pairs.top_pairs_job(spark, tables), duck(tables), top_pairs.TOP_PAIRS_SQL)


def _files_in_order(path):
    return sorted(glob.glob(os.path.join(path, "part-*.parquet")))


def test_time_ordered_write_is_ordered_across_files(spark, data_dir, scratch):
    out = os.path.join(scratch, "ordered")
    snapshots.write_time_ordered_feed(spark, f"{data_dir}/sf0.01", out)
    files = _files_in_order(out)
    assert len(files) > 1
    times = []
    for f in files:
        times += [r[0] for r in spark.read.parquet(f).select("timestamp_detected").collect()]
    assert times == sorted(times)
    assert len(times) == spark.read.parquet(f"{data_dir}/sf0.01/detections.parquet").count()


def test_job_file_is_in_rank_order_with_non_null_rank(spark, data_dir, scratch):
    out = os.path.join(scratch, "job")
    tables = f"{data_dir}/sf0.001"
    top_pairs.run_top_pairs_job(spark, f"{tables}/detections.parquet", f"{tables}/locations.parquet", out, 7)
    back = spark.read.parquet(out)
    assert back.columns == ["geographical_location", "item_rank", "item_name"]
    assert [r.item_rank for r in back.collect()] == list(range(1, 8))
    import pyarrow.parquet as pq

    schema = pq.read_schema(_files_in_order(out)[0])
    assert not schema.field("item_rank").nullable


def test_rerun_leaves_only_the_new_result(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    out = os.path.join(scratch, "rerun")
    det, loc = f"{tables}/detections.parquet", f"{tables}/locations.parquet"
    top_pairs.run_top_pairs_job(spark, det, loc, out, 10)
    # A stopped run may leave a stray part file behind; the next run must replace it.
    with open(os.path.join(out, "part-99999-left-by-a-stopped-run.parquet"), "wb") as fh:
        fh.write(b"not parquet")
    top_pairs.run_top_pairs_job(spark, det, loc, out, 3)
    assert sorted(r.item_rank for r in spark.read.parquet(out).collect()) == [1, 2, 3]


def test_salted_job_rejects_bad_salts(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    with pytest.raises(ValueError):
        top_pairs.top_pairs_salted_job(spark, tables, salts=0)


def test_rank_all_pairs_rows_in_rank_order(spark, data_dir):
    ranks = [r.item_rank for r in top_pairs.rank_all_pairs(spark, f"{data_dir}/sf0.001").collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_approx_distinct_within_five_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    est = estimates.approx_distinct_ids_per_location(spark, tables)
    exact = spark.read.parquet(f"{tables}/detections.parquet").groupBy("geographical_location_oid").agg(
        F.count_distinct("detection_oid").alias("n"))
    joined = exact.join(est, "geographical_location_oid", "full").collect()
    assert all(r.n is not None and r.id_estimate is not None for r in joined)
    assert all(abs(r.id_estimate - r.n) <= 0.05 * r.n for r in joined)
    pairs = estimates.approx_distinct_ids_per_pair(spark, tables)
    exact_pairs = counts.count_distinct_ids_per_pair(spark, tables)
    e = exact_pairs.alias("e")
    cond = F.col("p.item_name").eqNullSafe(F.col("e.item_name")) & (
        F.col("p.geographical_location_oid") == F.col("e.geographical_location_oid"))
    on = pairs.alias("p").join(e, cond, "full")
    bad = on.where(F.col("id_count").isNull() | F.col("id_estimate").isNull()
                   | (F.abs(F.col("id_estimate") - F.col("id_count")) > 0.05 * F.col("id_count")))
    assert bad.count() == 0


def test_approx_top_pairs_bounds(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    x = 5
    got = estimates.approx_top_pairs(spark, tables, x).collect()
    exact = {(r.item_name, r.geographical_location_oid): r.detection_count
             for r in counts.count_unique_detections(spark, tables).collect()}
    n = sum(exact.values())
    ordered = sorted(exact.values(), reverse=True)
    c_x = ordered[x - 1]
    assert [r.item_rank for r in got] == list(range(1, x + 1))
    returned = {(r.item_name, r.geographical_location_oid) for r in got}
    for r in got:
        c = exact[(r.item_name, r.geographical_location_oid)]
        assert abs(r.count_estimate - c) <= 0.001 * n
        assert c >= c_x - 0.002 * n
    c_min = min(exact[p] for p in returned)
    assert all(p in returned for p, c in exact.items() if c > c_min + 0.002 * n)


def test_sample_needs_enough_keys(spark, data_dir):
    with pytest.raises(ValueError):
        synthesis.sample_distinct_locations(spark, f"{data_dir}/sf0.001", k=10**6)


def test_inject_duplicates_laws(spark):
    from sightrank.operators.sampling import inject_duplicates

    base = spark.range(100).select(F.col("id").alias("detection_oid"), (F.col("id") % 7).alias("other"))
    for ratio, distinct in [(0.0, 100), (0.2, 80), (1.0, 1)]:
        out = inject_duplicates(base, "detection_oid", ratio)
        assert out.count() == 100
        assert out.select("detection_oid").distinct().count() == distinct
        assert sorted(r.other for r in out.collect()) == sorted(r.other for r in base.collect())
    with pytest.raises(ValueError):
        inject_duplicates(base, "detection_oid", 1.5)


def test_timeline_strictly_increases(spark, data_dir):
    rows = synthesis.running_timeline(spark, f"{data_dir}/sf0.001").orderBy("detection_oid").collect()
    times = [r.timeline_ms for r in rows]
    assert all(b > a for a, b in zip(times, times[1:]))
    assert 1_704_067_200_000 + 1000 <= times[0] < 1_704_067_200_000 + 5000


def test_large_x_job_writes_all_ranks_in_file_order(spark, data_dir, scratch):
    from sightrank.operators.ranking import SINGLE_TASK_TOP_X

    tables = f"{data_dir}/sf0.001"
    out = os.path.join(scratch, "large_x")
    x = SINGLE_TASK_TOP_X + 1
    top_pairs.run_top_pairs_job(spark, f"{tables}/detections.parquet", f"{tables}/locations.parquet", out, x)
    ranks = []
    for f in _files_in_order(out):
        ranks += [r.item_rank for r in spark.read.parquet(f).collect()]
    assert ranks == list(range(1, len(ranks) + 1))
    pairs = counts.count_unique_detections(spark, tables).count()
    assert len(ranks) == min(x, pairs)


def test_location_item_mix_ties_and_null_labels(spark, scratch):
    tables = os.path.join(scratch, "tables")
    # Made-up feed: at location 1 a NULL label ties with "b" (NULL sorts last); location 2 has only NULL.
    rows = [(1, 1, 10, None, 1), (1, 1, 11, None, 2), (1, 1, 12, "b", 3), (1, 1, 13, "b", 4), (1, 1, 14, "a", 5),
            (2, 1, 20, None, 6)]
    ddl = "geographical_location_oid bigint, video_camera_oid bigint, detection_oid bigint, item_name string, timestamp_detected bigint"
    spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(os.path.join(tables, "detections.parquet"))
    got = {r.geographical_location_oid: tuple(r)[1:] for r in counts.location_item_mix(spark, tables).collect()}
    assert got == {1: (5, 3, "b", 0.4), 2: (1, 1, None, 1.0)}
