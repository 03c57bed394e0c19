"""Operator behaviour on small tables built in the tests (all rows are made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sightrank.functions.ordering import by_count_then
from sightrank.operators.counting import count_salted, count_unique
from sightrank.operators.dedup import keep_first, survivors
from sightrank.operators.lookup import attach_names, latest_names
from sightrank.operators.numbering import number_rows, running_total
from sightrank.operators.ranking import clamp_top_x, rank_all, top_x, top_x_per_group
from sightrank.plans.top_pairs import COUNT, pair_order, top_pairs
from sightrank.roles import DETECTION_ROLES, STUB_ROLES, ColumnRoles
from sightrank.sources.parquet import SchemaError

from helpers import STUB_DDL, pos, counts_of, detections, locations

PAIR_DDL = "item_name string, geographical_location_oid bigint, detection_count bigint"


def test_repeated_id_counts_once(spark):
    df = detections(spark, [(71, "tram", 4), (72, "tram", 4), (71, "tram", 4), (73, "tram", 4), (80, "kite", 6), (80, "kite", 6)])
    assert counts_of(count_unique(df)) == {("tram", 4): 3, ("kite", 6): 1}


def test_minimal_schema_counts(spark):
    df = spark.createDataFrame([(8, 41, "kite"), (5, 42, "tram"), (8, 41, "kite"), (5, 43, "tram"), (8, 44, "tram")], STUB_DDL)
    assert counts_of(count_unique(df, STUB_ROLES)) == {("kite", 8): 1, ("tram", 5): 2, ("tram", 8): 1}


def test_single_row(spark):
    assert counts_of(count_unique(detections(spark, [(903, "crane", 17)]))) == {("crane", 17): 1}


def test_dedup_on_id_alone(spark):
    # Three ids, one of them under three different pairs.
    df = detections(spark, [(5, "tram", 4), (5, "kite", 6), (5, "crane", 9), (6, "kite", 6), (7, "kite", 4)])
    got = counts_of(count_unique(df))
    assert sum(got.values()) == 3 and got[("tram", 4)] == 1


def test_survivor_is_one_whole_row_by_fixed_order(spark):
    # Same time: the smaller item wins; the location comes from that same row.
    rows = [(2, 7, 1, "bee", 5), (9, 8, 1, "ant", 5)]
    df = spark.createDataFrame(rows, "geographical_location_oid bigint, video_camera_oid bigint, "
                               "detection_oid bigint, item_name string, timestamp_detected bigint")
    kept = survivors(df).collect()
    assert [(r.item_name, r.geographical_location_oid, r.video_camera_oid) for r in kept] == [("ant", 9, 8)]


def test_survivor_earliest_time_wins_and_null_item_last(spark):
    rows = [(1, 1, 5, None, 100), (2, 2, 5, "zebra", 100), (3, 3, 5, "ant", 200)]
    df = spark.createDataFrame(rows, "geographical_location_oid bigint, video_camera_oid bigint, "
                               "detection_oid bigint, item_name string, timestamp_detected bigint")
    [row] = survivors(df).collect()
    assert (row.item_name, row.geographical_location_oid) == ("zebra", 2)


def test_null_ids_form_one_id(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, None, "b"), (2, None, "c")], STUB_DDL)
    assert sum(counts_of(count_unique(df, STUB_ROLES)).values()) == 1


def test_null_item_is_a_group(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 2, None)], STUB_DDL)
    assert counts_of(count_unique(df, STUB_ROLES)) == {(None, 1): 2}


def test_labels_are_exact(spark):
    df = detections(spark, [(1, "car", 1), (2, "Car", 1), (3, "car ", 1), (4, "café", 1), (5, "café", 1)])
    assert len(counts_of(count_unique(df))) == 5


def pair_counts(spark, rows):
    return spark.createDataFrame(rows, PAIR_DDL)


def test_top_x_returns_exactly_x(spark):
    c = pair_counts(spark, [("oak", 3, 70), ("elm", 8, 64), ("fir", 3, 12), ("yew", 5, 11)])
    assert [r.item_name for r in top_x(c, pair_order(), 3, "item_rank").collect()] == ["oak", "elm", "fir"]


def test_top_x_tie_at_cut_still_x(spark):
    c = pair_counts(spark, [("yew", 2, 30), ("oak", 2, 30), ("fir", 9, 30), ("elm", 1, 31)])
    got = top_x(c, pair_order(), 3, "item_rank").collect()
    assert [(r.item_name, r.item_rank) for r in got] == [("elm", 1), ("fir", 2), ("oak", 3)]


def test_rank_is_global_across_locations(spark):
    c = pair_counts(spark, [("oak", 6, 18), ("elm", 7, 2), ("fir", 8, 44), ("oak", 9, 20)])
    got = [(r.item_name, r.geographical_location_oid) for r in top_x(c, pair_order(), 4, "item_rank").collect()]
    assert got == [("fir", 8), ("oak", 9), ("oak", 6), ("elm", 7)]


def test_tie_order_item_then_location(spark):
    c = pair_counts(spark, [("b", 1, 4), ("a", 2, 4), ("a", 1, 4)])
    got = [(r.item_name, r.geographical_location_oid) for r in top_x(c, pair_order(), 2, "item_rank").collect()]
    assert got == [("a", 1), ("a", 2)]


@pytest.mark.parametrize("x,expected", [(0, 0), (-1, 0), (2**31, 3), (100, 3), (2, 2)])
def test_top_x_range(spark, x, expected):
    c = pair_counts(spark, [("a", 1, 3), ("b", 1, 2), ("c", 1, 1)])
    assert top_x(c, pair_order(), x, "item_rank").count() == expected


def test_clamp_rejects_non_integers():
    with pytest.raises(TypeError):
        clamp_top_x(2.5)
    assert clamp_top_x(2**40) == 2**31 - 1


def test_top_x_prefix_property(spark):
    rows = [(chr(97 + i % 7), i % 5, (i * 7919) % 13) for i in range(60)]
    c = pair_counts(spark, list({(a, b): (a, b, n) for a, b, n in rows}.values()))
    five = [tuple(r) for r in top_x(c, pair_order(), 5, "item_rank").collect()]
    six = [tuple(r) for r in top_x(c, pair_order(), 6, "item_rank").collect()]
    assert six[:5] == five


def test_rank_all_matches_single_window(spark):
    rows = [(f"i{i % 17}", i % 11, (i * 31) % 9 + 1) for i in range(400)]
    c = pair_counts(spark, list({(a, b): (a, b, n) for a, b, n in rows}.values())).repartition(5)
    got = [(r.item_rank, r.item_name, r.geographical_location_oid) for r in rank_all(c, pair_order(), "item_rank").collect()]
    w = Window.orderBy(*pair_order())
    want = [(r.rk, r.item_name, r.geographical_location_oid)
            for r in c.withColumn("rk", F.row_number().over(w)).orderBy("rk").collect()]
    assert got == want


def test_number_rows_on_empty_input(spark):
    c = pair_counts(spark, [])
    assert number_rows(c, pair_order(), "n").count() == 0


def test_running_total_matches_window(spark):
    df = spark.range(0, 5000, 1, 7).withColumn("v", (F.col("id") * 13) % 7 + 1)
    got = running_total(df, [F.col("id").asc()], F.col("v"), "run").orderBy("id").collect()
    acc, want = 0, []
    for i in range(5000):
        acc += (i * 13) % 7 + 1
        want.append(acc)
    assert [r.run for r in got] == want


def test_top_x_per_group(spark):
    c = pair_counts(spark, [("a", 1, 5), ("b", 1, 4), ("c", 1, 3), ("a", 2, 1), ("b", 2, 1)])
    got = top_x_per_group(c, ["geographical_location_oid"], by_count_then(COUNT, ["item_name"]), 2, "r")
    assert sorted((r.geographical_location_oid, r.r, r.item_name) for r in got.collect()) == [
        (1, 1, "a"), (1, 2, "b"), (2, 1, "a"), (2, 2, "b")]
    assert top_x_per_group(c, ["geographical_location_oid"], by_count_then(COUNT, ["item_name"]), 0, "r").count() == 0


def test_lookup_resolves_names(spark):
    names = latest_names(locations(spark, [(31, "Mill Lane"), (12, "East Quay"), (25, "Old Ford")]),
                         "geographical_location_oid", "geographical_location", position=pos())
    assert {r[0]: r[1] for r in names.collect()} == {12: "East Quay", 25: "Old Ford", 31: "Mill Lane"}


def test_lookup_last_row_wins_even_null(spark):
    dim = locations(spark, [(31, "Mill Lane"), (12, "East Quay"), (31, "Mill Road"), (12, None), (31, "Mill Street")])
    names = latest_names(dim, "geographical_location_oid", "geographical_location", position=pos())
    assert {r[0]: r[1] for r in names.collect()} == {31: "Mill Street", 12: None}


def test_enrich_hit_and_miss(spark):
    names = latest_names(locations(spark, [(31, "Mill Lane"), (12, "East Quay")]), "geographical_location_oid", "geographical_location", position=pos())
    facts = spark.createDataFrame([(77, "tram", 4), (12, "kite", 5), (12, "tram", 6)], "geographical_location_oid bigint, item_name string, item_rank int")
    got = attach_names(facts, names, "geographical_location_oid", "geographical_location_oid",
                       "geographical_location", "name").collect()
    assert sorted((r.item_rank, r.name) for r in got) == [(4, None), (5, "East Quay"), (6, "East Quay")]


def test_key_width_and_type_checks(spark):
    names = latest_names(locations(spark, [(1, "East Quay")]), "geographical_location_oid", "geographical_location", position=pos())
    narrow = spark.createDataFrame([(1,)], "geographical_location_oid int")
    assert attach_names(narrow, names, "geographical_location_oid", "geographical_location_oid",
                        "geographical_location", "n").first().n == "East Quay"
    text = spark.createDataFrame([("1",)], "geographical_location_oid string")
    with pytest.raises(SchemaError):
        attach_names(text, names, "geographical_location_oid", "geographical_location_oid", "geographical_location", "n")


def test_job_chain_top1(spark):
    det = detections(spark, [(50, "kite", 12), (51, "tram", 31), (52, "tram", 31), (52, "kite", 12), (53, "tram", 31), (54, "kite", 12)])
    dim = locations(spark, [(12, "East Quay"), (31, "Mill Lane")])
    got = top_pairs(det, dim, 1, location_position=pos()).collect()
    assert [tuple(r) for r in got] == [("Mill Lane", 1, "tram")]


def test_job_chain_ranks_and_columns(spark):
    det = detections(spark, [(60 + i, *pair) for i, pair in enumerate([("kite", 12)] * 2 + [("tram", 31)] * 5 + [("tram", 12)] * 4)])
    dim = locations(spark, [(12, "East Quay"), (31, "Mill Lane")])
    res = top_pairs(det, dim, 3, location_position=pos())
    assert res.columns == ["geographical_location", "item_rank", "item_name"]
    assert [tuple(r) for r in res.collect()] == [("Mill Lane", 1, "tram"), ("East Quay", 2, "tram"), ("East Quay", 3, "kite")]


def test_shared_names_stay_apart(spark):
    det = detections(spark, [(81, "kite", 12), (82, "kite", 31), (83, "kite", 31)])
    dim = locations(spark, [(12, "High Street"), (31, "High Street")])
    assert [r.item_rank for r in top_pairs(det, dim, 10, location_position=pos()).collect()] == [1, 2]


def test_unknown_location_kept(spark):
    det = detections(spark, [(81, "kite", 404), (82, "kite", 404), (83, "tram", 12)])
    dim = locations(spark, [(12, "East Quay")])
    got = [tuple(r) for r in top_pairs(det, dim, 5, location_position=pos()).collect()]
    assert got == [(None, 1, "kite"), ("East Quay", 2, "tram")]


def test_empty_inputs_keep_schema(spark):
    det = detections(spark, [])
    dim = locations(spark, [])
    res = top_pairs(det, dim, 5, location_position=pos())
    assert res.count() == 0
    assert [f.dataType.simpleString() for f in res.schema.fields] == ["string", "int", "string"]


def test_odd_column_names(spark):
    rows = [(1, "cat", 7), (1, "dog", 8), (2, "cat", 7)]
    df = spark.createDataFrame(rows, "`count` bigint, `a.b` string, `index` bigint")
    roles = ColumnRoles(id="count", item="a.b", location="index", prefer=(), tie_break=())
    got = {(r["a.b"], r["index"]): r["detection_count"] for r in count_unique(df, roles).collect()}
    assert got == {("cat", 7): 2}


@pytest.mark.parametrize("salts", [1, 10, 64])
def test_salted_equals_plain_under_skew(spark, salts):
    rows = [(i, f"item{i % 3}", 1 if i % 10 < 8 else i % 7) for i in range(500)] + [(i, "x", 2) for i in range(0, 500, 5)]
    df = detections(spark, rows)
    assert counts_of(count_unique(df, salts=salts)) == counts_of(count_unique(df))


def test_salts_must_be_positive(spark):
    df = detections(spark, [(1, "cat", 1)])
    for bad in (0, -3, 2.0):
        with pytest.raises(ValueError):
            count_salted(df, ["item_name"], "detection_oid", salts=bad)


def test_keep_first_generic(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "b"), (2, 2, "a")], "k long, o long, v string")
    assert sorted(tuple(r) for r in keep_first(df, "k", ["o"]).collect()) == [(1, 1, "b"), (2, 2, "a")]


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(i % 97, f"i{i % 5}", i % 13, i % 3, 1000 + (i * 7) % 50) for i in range(600)]
    df = detections(spark, rows)
    base = counts_of(count_unique(df))
    for n in (1, 3, 16):
        assert counts_of(count_unique(df.repartition(n))) == base
    assert sum(base.values()) == 97
    assert DETECTION_ROLES.survivor_order() == [
        "timestamp_detected", "item_name", "geographical_location_oid", "video_camera_oid"]


def test_large_per_group_cut_is_exact(spark):
    from sightrank.operators import ranking

    n = ranking.PARTIAL_GROUP_LIMIT + 200
    df = spark.range(0, 3 * n, 1, 6).select(
        (F.col("id") % 2).alias("g"), F.col("id").alias("v"), ((F.col("id") * 7919) % 1013).alias("w"))
    order = [F.col("w").desc(), F.col("v").asc()]
    got = top_x_per_group(df, ["g"], order, n, "r")
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("r", F.row_number().over(w)).where(F.col("r") <= n)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_running_max_before_matches_brute_force(spark):
    from sightrank.operators.numbering import running_max_before

    vals = [((i * 7919) % 101) - (50 if i % 9 == 0 else 0) for i in range(3000)]
    df = spark.createDataFrame([(i, v if i % 13 else None) for i, v in enumerate(vals)], "i long, v long")
    got = [r.prior for r in running_max_before(df.repartition(5), [F.col("i").asc()], F.col("v"), "prior").orderBy("i").collect()]
    want, best = [], None
    for i, v in enumerate(vals):
        want.append(best)
        value = v if i % 13 else None
        if value is not None:
            best = value if best is None else max(best, value)
    assert got == want


def test_hot_id_with_a_third_of_rows(spark):
    hot = [(7, f"item{i % 5}", i % 4, i % 11, 5000 - i) for i in range(1000)]
    rest = [(100 + i, f"item{i % 3}", i % 6, 1, 10 + i) for i in range(2000)]
    df = detections(spark, hot + rest).repartition(8)
    kept = survivors(df).where(F.col("detection_oid") == 7).collect()
    # The hot id's earliest copy (time 4001) is its survivor.
    assert [(r.timestamp_detected, r.item_name) for r in kept] == [(4001, "item4")]
    assert sum(counts_of(count_unique(df)).values()) == 2001


@pytest.mark.parametrize("repeats", [1, 3])
def test_frequent_pairs_of_a_flat_feed(spark, repeats):
    from sightrank.plans.estimates import frequent_pairs

    df = spark.range(6000 * repeats).selectExpr("concat('i', id % 6000) AS item_name", "id % 50 AS geographical_location_oid")
    got = frequent_pairs(df, 5).collect()
    assert [r.item_rank for r in got] == [1, 2, 3, 4, 5]
    assert len({(r.item_name, r.geographical_location_oid) for r in got}) == 5
    assert all(abs(r.count_estimate - repeats) <= 0.001 * 6000 * repeats for r in got)


def test_frequent_pairs_keep_nulls_apart(spark):
    from sightrank.plans.estimates import frequent_pairs

    rows = [(None, 3)] * 9 + [("", 3)] * 7 + [("a:b", None)] * 5
    df = spark.createDataFrame(rows, "item_name string, geographical_location_oid bigint")
    assert [tuple(r) for r in frequent_pairs(df, 9).collect()] == [(1, None, 3, 9), (2, "", 3, 7), (3, "a:b", None, 5)]


def test_running_total_does_not_depend_on_later_partitioning(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        total = running_total(spark.range(0, 900, 1, 5), [F.col("id").asc()], F.lit(1), "run")
        assert total.rdd.getNumPartitions() > 1
        for rows in (total, total.coalesce(1), total.limit(0).union(total)):
            assert all(r.run == r.id + 1 for r in rows.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_pair_that_falls_silent_shows_zero(spark):
    from datetime import date

    from sightrank.plans.timeseries import weekly_changes

    week = 7 * 86_400_000
    start = 1_709_510_400_000  # Monday 2024-03-04, UTC
    rows = [(1, "tram", 4, 1, start), (2, "tram", 4, 1, start), (3, None, 4, 1, start + week), (4, "kite", 4, 1, start + week)]
    got = {(r[0].day, r[1]): tuple(r)[3:] for r in weekly_changes(detections(spark, rows), date(2024, 3, 11)).collect()}
    assert got == {(4, "tram"): (2, 0, 2), (11, "tram"): (0, 2, -2), (11, None): (1, 0, 1), (11, "kite"): (1, 0, 1)}


def test_per_location_cut_of_zero(spark, data_dir):
    from sightrank.plans.top_pairs import top_pairs_per_location
    from sightrank.sources.parquet import read_detections, read_locations

    tables = f"{data_dir}/sf0.001"
    det = read_detections(spark, f"{tables}/detections.parquet")
    loc = read_locations(spark, f"{tables}/locations.parquet")
    assert top_pairs_per_location(det, loc, 0).count() == 0
    assert top_pairs_per_location(det, loc, -2).count() == 0


def test_lookup_needs_a_row_order(spark):
    dim = spark.createDataFrame([(1, "East Quay")], "geographical_location_oid bigint, geographical_location string")
    with pytest.raises(ValueError, match="row order"):
        latest_names(dim, "geographical_location_oid", "geographical_location")
