"""Reading and validating inputs (files, folders, odd schemas) and the command line."""

from __future__ import annotations

import os

import pytest

from sightrank.plans import locations as location_queries
from sightrank.plans.top_pairs import main, parse_args, run_top_pairs_job
from sightrank.roles import DETECTION_ROLES
from sightrank.sources.parquet import SchemaError, read_detections, read_locations

from helpers import DET_DDL


def write(spark, rows, ddl, path):
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(path)


def test_folder_with_mixed_integer_widths(spark, scratch):
    folder = os.path.join(scratch, "mixed")
    narrow = "geographical_location_oid int, video_camera_oid int, detection_oid int, item_name string, timestamp_detected bigint"
    write(spark, [(1, 2, 3, "cat", 10)], narrow, os.path.join(folder, "a"))
    write(spark, [(1, 2, 4, "dog", 11)], DET_DDL, os.path.join(folder, "b"))
    os.replace(os.path.join(folder, "a"), os.path.join(folder, "part=a"))
    os.replace(os.path.join(folder, "b"), os.path.join(folder, "part=b"))
    df = location_queries.load_detections_from(spark, folder)
    assert df.schema["detection_oid"].dataType.simpleString() == "bigint"
    assert sorted(r.detection_oid for r in df.collect()) == [3, 4]


def test_missing_column_fails(spark, scratch):
    path = os.path.join(scratch, "nodet")
    write(spark, [(1, "cat")], "geographical_location_oid bigint, item_name string", path)
    with pytest.raises(SchemaError):
        read_detections(spark, path)
    with pytest.raises(SchemaError):
        location_queries.load_detections_from(spark, path)


def folder_of(spark, scratch, *parts):
    """One folder with a file for each (rows, ddl)."""
    folder = os.path.join(scratch, "parts")
    os.makedirs(folder)
    for i, (rows, ddl) in enumerate(parts):
        write(spark, rows, ddl, os.path.join(scratch, f"part-{i}"))
        name = [f for f in os.listdir(os.path.join(scratch, f"part-{i}")) if f.endswith(".parquet")][0]
        os.replace(os.path.join(scratch, f"part-{i}", name), os.path.join(folder, f"{i}.parquet"))
    return folder


@pytest.mark.parametrize("ddl, row", [
    ("geographical_location_oid bigint, video_camera_oid bigint, detection_oid bigint, timestamp_detected bigint", (7, 8, 9, 10)),
    ("geographical_location_oid bigint, video_camera_oid bigint, detection_oid bigint, item_name int, timestamp_detected bigint", (7, 8, 9, 3, 10)),
])
@pytest.mark.parametrize("odd_first", [False, True])
def test_one_odd_file_fails_the_folder(spark, scratch, ddl, row, odd_first):
    parts = [([(7, 8, 5, "van", 10)], DET_DDL), ([row], ddl)]
    folder = folder_of(spark, scratch, *(reversed(parts) if odd_first else parts))
    for read in (read_detections, location_queries.load_detections_from):
        with pytest.raises(SchemaError, match="item_name"):
            read(spark, folder)


@pytest.mark.parametrize("absent", [None, "item_name", "detection_oid"])
def test_store_that_only_spark_can_open(spark, scratch, absent):
    whole = spark.createDataFrame([(7, 8, 5, "van", 10), (7, 8, 6, None, 11)], DET_DDL)
    odd = whole.drop(absent) if absent else whole
    whole.coalesce(1).write.parquet(os.path.join(scratch, "feed"))
    odd.coalesce(1).write.mode("append").parquet(os.path.join(scratch, "feed"))
    store = f"store{len(absent or '')}"  # Hadoop keeps a store's mounts for the whole session
    link = f"fs.viewfs.mounttable.{store}.link./mounted"
    spark.conf.set(link, f"file://{scratch}")
    try:
        if absent is None:
            assert read_detections(spark, f"viewfs://{store}/mounted/feed").count() == 4
        else:
            with pytest.raises(Exception, match=absent):
                read_detections(spark, f"viewfs://{store}/mounted/feed").collect()
    finally:
        spark.conf.unset(link)


def test_one_odd_registry_file_fails_the_folder(spark, scratch):
    folder = folder_of(spark, scratch, ([(7, "Quay")], "geographical_location_oid bigint, geographical_location string"),
                       ([(8,)], "geographical_location_oid bigint"))
    with pytest.raises(SchemaError, match="geographical_location"):
        location_queries.load_locations_from(spark, folder)


def test_files_may_lack_camera_and_time(spark, scratch):
    bare = ([(7, 6, "van")], "geographical_location_oid int, detection_oid bigint, item_name string")
    folder = folder_of(spark, scratch, bare, ([(7, 8, 5, "van", 10)], DET_DDL))
    read = location_queries.load_detections_from(spark, folder)
    assert sorted(map(tuple, read.collect()), key=lambda r: r[2]) == [(7, 8, 5, "van", 10), (7, None, 6, "van", None)]


def test_text_id_fails(spark, scratch):
    path = os.path.join(scratch, "textid")
    write(spark, [(1, 2, "x", "cat", 10)], "geographical_location_oid bigint, video_camera_oid bigint, "
          "detection_oid string, item_name string, timestamp_detected bigint", path)
    with pytest.raises(SchemaError):
        read_detections(spark, path)


def test_registry_checks(spark, scratch):
    path = os.path.join(scratch, "textkey")
    write(spark, [("1", "Paris")], "geographical_location_oid string, geographical_location string", path)
    with pytest.raises(SchemaError):
        read_locations(spark, path)
    nameless = os.path.join(scratch, "nameless")
    write(spark, [(1, 5)], "geographical_location_oid bigint, geographical_location bigint", nameless)
    with pytest.raises(SchemaError):
        location_queries.load_locations_from(spark, nameless)


def test_extra_columns_and_order_accepted(spark, scratch):
    det = os.path.join(scratch, "det")
    write(spark, [("x", 10, "cat", 1, 5, 100), ("y", 11, "cat", 1, 6, 101)],
          "extra string, detection_oid bigint, item_name string, geographical_location_oid bigint, "
          "video_camera_oid bigint, timestamp_detected bigint", det)
    loc = os.path.join(scratch, "loc")
    write(spark, [("Paris", 1)], "geographical_location string, geographical_location_oid bigint", loc)
    out = os.path.join(scratch, "out")
    run_top_pairs_job(spark, det, loc, out, 5)
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("Paris", 1, "cat")]


def test_registry_last_row_in_file_wins_through_the_job(spark, scratch):
    det = os.path.join(scratch, "det")
    write(spark, [(1, 5, 10, "cat", 100), (2, 5, 11, "dog", 100)], DET_DDL, det)
    loc = os.path.join(scratch, "loc")
    write(spark, [(1, "Zurich"), (2, "Oslo"), (1, "Athens"), (2, None)],
          "geographical_location_oid bigint, geographical_location string", loc)
    out = os.path.join(scratch, "out")
    run_top_pairs_job(spark, det, loc, out, 5)
    assert sorted((r.item_name, r.geographical_location) for r in spark.read.parquet(out).collect()) == [
        ("cat", "Athens"), ("dog", None)]


def test_empty_write_keeps_schema(spark, scratch):
    det = os.path.join(scratch, "det")
    write(spark, [], DET_DDL, det)
    loc = os.path.join(scratch, "loc")
    write(spark, [], "geographical_location_oid bigint, geographical_location string", loc)
    out = os.path.join(scratch, "out")
    run_top_pairs_job(spark, det, loc, out, 5)
    back = spark.read.parquet(out)
    assert back.count() == 0 and back.columns == ["geographical_location", "item_rank", "item_name"]


def test_command_line_roles():
    from sightrank.plans.top_pairs import LINEITEM_ROLES, roles_from

    args = parse_args([
        "--detections", "d", "--locations", "l", "--output", "o", "--top-x", "10",
        "--id-col", "l_orderkey", "--item-col", "l_returnflag", "--location-col", "l_suppkey",
        "--prefer-cols", "l_shipdate", "--tie-break-cols", "l_linenumber", "--key-col", "s_suppkey",
        "--name-col", "s_name", "--out-location-col", "supplier_name", "--out-rank-col", "flag_rank",
        "--out-item-col", "return_flag",
    ])
    assert roles_from(args) == LINEITEM_ROLES
    assert roles_from(parse_args(["--detections", "d", "--locations", "l", "--output", "o", "--top-x", "1"])) == \
        DETECTION_ROLES


def test_command_line_arguments():
    args = parse_args(["--detections", "d", "--locations", "l", "--output", "o", "--top-x", "3", "--profile", "cluster"])
    assert (args.detections, args.locations, args.output, args.top_x, args.profile) == ("d", "l", "o", 3, "cluster")
    with pytest.raises(SystemExit):
        parse_args(["--detections", "d"])
    assert callable(main)


def test_command_line_job_end_to_end(spark, data_dir, scratch):
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    tables = f"{data_dir}/sf0.001"
    out = os.path.join(scratch, "cli")
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run(
        [sys.executable, "-m", "sightrank", "--detections", f"{tables}/detections.parquet",
         "--locations", f"{tables}/locations.parquet", "--output", out, "--top-x", "3"],
        cwd=scratch, env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    from sightrank.plans.top_pairs import top_pairs_job

    want = [tuple(r) for r in top_pairs_job(spark, tables, 3).orderBy("item_rank").collect()]
    assert [tuple(r) for r in spark.read.parquet(out).orderBy("item_rank").collect()] == want


def test_catalog_runs_a_query_into_parquet(spark, data_dir, scratch):
    from sightrank.plans import catalog, counts

    tables = f"{data_dir}/sf0.001"
    out = os.path.join(scratch, "top_items")
    catalog.run_query(spark, "top_items", tables, out)
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == \
        sorted(tuple(r) for r in counts.top_items(spark, tables).collect())
    with pytest.raises(KeyError):
        catalog.run_query(spark, "no_such_query", tables, out)
    assert all((fn.__doc__ or "").strip() for fn in catalog.QUERIES.values())
