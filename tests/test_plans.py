"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from sightrank.plans import counts, locations, top_pairs
from sightrank.sources.parquet import read_detections, read_locations


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def job_frame(spark, tables, x=5, **kw):
    det = read_detections(spark, f"{tables}/detections.parquet")
    loc = read_locations(spark, f"{tables}/locations.parquet")
    return top_pairs.top_pairs(det, loc, x, **kw)


def test_top_pairs_plan(spark, data_dir):
    plan = plan_of(job_frame(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan
    assert "WindowGroupLimit" in plan
    assert "BroadcastHashJoin" in plan
    assert "LeftSemi" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    # The registry is streamed past the broadcast top-X keys, never broadcast itself.
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_role_columns(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    plan = plan_of(counts.unique_detections_per_item(spark, tables))
    assert "ReadSchema: struct<geographical_location_oid:bigint,video_camera_oid:bigint,detection_oid:bigint,item_name:string,timestamp_detected:bigint>" in plan
    raw = plan_of(counts.count_raw_per_pair(spark, tables))
    assert "ReadSchema: struct<geographical_location_oid:bigint,item_name:string>" in raw


def test_counting_is_partially_aggregated(spark, data_dir):
    plan = plan_of(counts.count_unique_detections(spark, f"{data_dir}/sf0.001"))
    assert "partial_count" in plan


def test_large_x_uses_distributed_numbering(spark, data_dir):
    from sightrank.operators import ranking

    df = job_frame(spark, f"{data_dir}/sf0.001", x=ranking.SINGLE_TASK_TOP_X + 1)
    assert "TakeOrderedAndProject" not in plan_of(df)
    assert df.count() > 0


def test_salted_plan_adds_one_aggregation(spark, data_dir):
    plan = plan_of(job_frame(spark, f"{data_dir}/sf0.001", salts=8))
    assert "xxhash64" in plan and "pmod" in plan


def test_unmatched_locations_filters_the_feed_by_broadcast(spark, data_dir):
    # The unknown ids were found and counted before; the feed only meets them in a broadcast semi join.
    plan = plan_of(locations.unmatched_locations(spark, f"{data_dir}/sf0.001"))
    assert "LeftSemi" in plan and "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


STREAMS = {"dedup_stream", "unique_counts_stream", "top_pairs_stream"}


def test_no_query_pairs_rows_or_runs_python_unexpectedly(spark, data_dir):
    from sightrank.plans.catalog import QUERIES

    tables = f"{data_dir}/sf0.001"
    for name, fn in QUERIES.items():
        if name in STREAMS:
            continue
        plan = plan_of(fn(spark, tables))
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, name
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
            assert node not in plan, name
