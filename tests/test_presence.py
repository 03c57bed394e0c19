"""Visits, busiest spans, camera overlaps, moves and labels on small feeds with hot pairs and ids."""

from __future__ import annotations

import os
import random
import time
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sightrank.operators.asof import latest_events
from sightrank.plans import cameras, estimates, incremental, labels, presence, quality

from helpers import detections, locations


def feed(spark, seed, n=900):
    """Unique ids; most rows are one item at one location."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        hot = draw.random() < 0.7
        rows.append((i, "car" if hot else draw.choice(["bus", None]), 1 if hot else draw.randrange(1, 4), draw.randrange(5), draw.randrange(60_000)))
    return detections(spark, rows).repartition(4), rows


@pytest.mark.parametrize("gap,cut", [(100, 1_000), (100, 50), (0, 7), (5_000, 1_000)])
def test_visits_go_on_over_cuts(spark, gap, cut):
    df, rows = feed(spark, gap + cut)
    times = {}
    for _, item, location, _, ts in rows:
        times.setdefault((item, location), []).append(ts)
    want = set()
    for pair, seen in times.items():
        seen.sort()
        start, count = seen[0], 0
        for k, ts in enumerate(seen):
            count += 1
            if k + 1 == len(seen) or seen[k + 1] - ts > gap:
                want.add((*pair, start, ts, count))
                start, count = seen[k + 1] if k + 1 < len(seen) else None, 0
    assert {tuple(r) for r in presence.visits(df, gap, cut).collect()} == want


def test_visits_need_no_table_of_stretches(spark):
    df, _ = feed(spark, 3)
    assert "Aggregate" not in presence.visits(df)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("span,cut", [(500, 1_000), (1, 100), (1_000, 1_000), (3_000, 100)])
def test_peaks_reach_over_cuts(spark, span, cut):
    df, rows = feed(spark, span + cut)
    times = {}
    for _, _, location, _, ts in rows:
        times.setdefault(location, []).append(ts)
    want = {}
    for location, seen in times.items():
        held = {s: sum(s <= ts < s + span for ts in seen) for s in seen}
        want[location] = max((n, -s) for s, n in held.items())
    assert {r[0]: (r[1], -r[2]) for r in presence.peak_presence(df, span, cut).collect()} == want


def test_peak_of_a_crowded_hour_takes_no_longer_than_its_rows(spark):
    n, began = 300_000, time.monotonic()
    df = spark.range(n).selectExpr("1L AS geographical_location_oid", "1L AS video_camera_oid", "id AS detection_oid", "'car' AS item_name", "id AS timestamp_detected")
    assert [tuple(r) for r in presence.peak_presence(df, n).collect()] == [(1, n, 0)]
    assert time.monotonic() - began < 30


def test_camera_pairs_of_a_hot_id(spark):
    draw = random.Random(5)
    rows = [(7, "car", 1, draw.randrange(40), k) for k in range(800)]  # one id from all cameras, again and again
    rows += [(draw.randrange(8, 60), "car", 1, draw.randrange(40), k) for k in range(200)]
    owners = {}
    for i, _, _, camera, _ in rows:
        owners.setdefault(i, set()).add(camera)
    shared = Counter(pair for own in owners.values() for pair in combinations(sorted(own), 2))
    total = Counter(c for own in owners.values() for c in own)
    got = {(r.camera_a, r.camera_b): (r.shared_ids, r.camera_a_ids, r.camera_b_ids) for r in cameras.camera_overlaps(detections(spark, rows)).collect()}
    assert got == {(a, b): (n, total[a], total[b]) for (a, b), n in shared.items()}


def test_moves_within_and_between_days(spark):
    day = 86_400_000
    path = [(0, 1), (5, 1), (day, 2), (day + 1, 1), (day + 2, 3), (9 * day, 3), (9 * day + 5, 4), (9 * day + 6, 3)]
    rows = [(k, "car", location, 8, ts) for k, (ts, location) in enumerate(path)] + [(100, "car", 5, 9, 3)]
    got = sorted(tuple(r)[2:] for r in cameras.location_moves(detections(spark, rows)).collect())
    assert got == [(2, 3, 3), (3, 1, 3)]


def test_spellings_share_the_most_frequent_label(spark, scratch):
    spelled = {"Straße": 2, "STRASSE ": 3, " strasse": 1, "caf\u00e9": 2, "cafe\u0301": 1, "Cafe": 1, " ": 1, "": 1, None: 2, "b": 1, "B": 1}
    rows = [(k, name, 1) for k, name in enumerate(n for n, count in spelled.items() for _ in range(count))]
    out = os.path.join(scratch, "feed")
    for _ in range(2):  # a second run replaces both outputs
        labels.standardize_labels(detections(spark, rows), out, os.path.join(scratch, "spellings"))
    got = {r.item_name: r.item_label for r in spark.read.parquet(out).collect()}
    road, coffee = dict.fromkeys(["Straße", "STRASSE ", " strasse"], "STRASSE"), dict.fromkeys(["caf\u00e9", "cafe\u0301"], "caf\u00e9")
    assert got == road | coffee | {"Cafe": "Cafe", " ": "", "": "", None: None, "b": "B", "B": "B"}
    assert spark.read.parquet(out).count() == len(rows)
    assert {r.item_name: r.row_count for r in spark.read.parquet(os.path.join(scratch, "spellings")).collect()} == spelled


def test_more_pairs_than_the_sketch_tracks(spark):
    pairs = spark.range(9_000).select(F.col("id").alias("geographical_location_oid"), F.lit("car").alias("item_name"))
    assert estimates.frequent_pairs(pairs, 8_500).count() == 8_500


@pytest.mark.parametrize("near", [0, 1, 30, 400])
def test_items_near_each_other_over_cells(spark, near):
    df, rows = feed(spark, near, 500)
    rows = [r for r in rows if r[1]]
    close = [(a, other) for a in rows for other in {b[1] for b in rows if b[2] == a[2] and abs(a[4] - b[4]) <= near} - {a[1]}]
    want = Counter((a[1], other) for a, other in close)
    got = {(r.item_name, r.other_item_name): r for r in presence.items_near_each_other(df, near).collect()}
    assert {pair: r.together_count for pair, r in got.items()} == want
    for (item, other), r in got.items():
        expected = 0
        for a in (x for x in rows if x[1] == item):
            rest = [x for x in rows if x[2] == a[2] and x[1] != other]
            expected += sum((x, other) in close for x in rest) / len(rest)
        assert r.expected_count == pytest.approx(expected) and r.lift == pytest.approx(r.together_count / expected)


def test_nearness_keeps_item_pairs_on_disk_not_detections(spark):
    df = spark.range(40_000).selectExpr("1L AS geographical_location_oid", "1L AS video_camera_oid", "id AS detection_oid", "if(id % 2 = 0, 'car', 'bus') AS item_name", "id * 7 AS timestamp_detected")
    kept = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    size = lambda: sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(kept) for name in names)
    before = size()
    assert {r.together_count for r in presence.items_near_each_other(df, 7).collect()} == {20_000}
    assert size() - before < 40_000


def test_quiet_and_busy_hours_stand_out(spark):
    hour, usual = 3_600_000, [20, 21, 20, 19, 20, 0, 60]  # the sixth day is silent, the seventh crowded
    times = [day * 24 * hour + 5 * hour + k for day, n in enumerate(usual) for k in range(n)]
    got = {r.window_start.day: tuple(r)[2:] for r in presence.hours_off_the_usual(detections(spark, [(k, "car", 1, 1, ts) for k, ts in enumerate(times)])).collect()}
    assert got == {6: (0, 20.0, 1.0, -20.0), 7: (60, 20.0, 1.0, 40.0)}


@pytest.mark.parametrize("cut", [1, 50, 10_000])
def test_latest_event_of_a_busy_key(spark, cut):
    draw = random.Random(cut)
    events = [(draw.choice(["a", "a", "b", None]), draw.choice([None, *range(600)]), k, draw.choice([None, 1, 2])) for k in range(300)]
    asked = [(draw.choice(["a", "b", "c", None]), draw.choice([None, *range(-9, 700)]), k) for k in range(300)]
    found = latest_events(spark.createDataFrame(asked, "k string, at bigint, n int"), spark.createDataFrame(events, "k string, at bigint, tie int, value int"), ["k"], cut)
    want = {n: max(((t, tie, v) for key, t, tie, v in events if key == k and None not in (t, at) and t <= at), default=None, key=lambda e: e[:2]) for k, at, n in asked}
    assert {r.n: r.latest and tuple(r.latest) for r in found.collect()} == want


def test_moved_camera_that_still_names_its_old_location(spark):
    named = [(0, 1), (50, 1), (100, 2), (110, 1), (120, 2), (300, 2), (310, 3)]
    got = cameras.settled_locations(detections(spark, [(k, "car", place, 9, ts) for k, (ts, place) in enumerate(named)]), 100)
    assert [r.corrected_location_oid for r in got.orderBy("detection_oid").collect()] == [1, 1, 2, 2, 2, 2, 3]


def test_rank_bounds_hold_for_every_choice_of_copies(spark):
    draw = random.Random(4)
    rows = [(draw.choice([1, 1, *range(40)]), draw.choice(["car", None]), draw.randrange(3)) for _ in range(90)]
    bounds = {(r.item_name, r.geographical_location_oid): tuple(r)[2:] for r in quality.rank_bounds(detections(spark, rows)).collect()}
    assert set(bounds) == {r[1:] for r in rows}
    for _ in range(200):
        draw.shuffle(rows)
        count = Counter({i: (item, place) for i, item, place in rows}.values())
        ranked = sorted(count, key=lambda pair: (-count[pair], draw.random()))
        for pair, (least, most, best, worst) in bounds.items():
            assert least <= count[pair] <= most
            assert pair not in count or best <= ranked.index(pair) + 1 <= worst


def test_deliveries_add_up_in_any_order_and_count_once(spark, scratch):
    draw = random.Random(8)
    rows = [(draw.randrange(60), draw.choice(["car", "bus", None]), draw.randrange(3), draw.randrange(4), draw.randrange(90)) for _ in range(240)]
    parts = [detections(spark, rows[k : k + 80]) for k in (0, 80, 160)]
    ledger, top = os.path.join(scratch, "ledger"), os.path.join(scratch, "top")
    names = locations(spark, [(0, "north"), (1, None)]).coalesce(1)
    names.write.parquet(os.path.join(scratch, "names"))
    names = spark.read.parquet(os.path.join(scratch, "names"))
    first = lambda rows: {i: min((r for r in rows if r[0] == i), key=lambda r: (r[4], r[1] is None, r[1] or "", r[2], r[3])) for i in {r[0] for r in rows}}
    count = lambda rows: Counter(r[1:3] for r in first(rows).values())
    incremental.start_ledger(parts[0], ledger)
    for known, part in ((80, 1), (160, 2), (240, 1), (240, 0)):
        changes = incremental.add_delivery(parts[part], names, ledger, top, 4).collect()
        before, after = count(rows[:known]), count(rows[: min(known + 80, 240)])
        assert {tuple(r)[:2]: (r.count_before, r.count_after) for r in changes} == {p: (before[p], after[p]) for p in before | after if before[p] != after[p]}
    place = {0: "north"}
    best = sorted(after, key=lambda p: (-after[p], p[0] is None, p[0] or "", p[1]))[:4]
    assert [tuple(r) for r in spark.read.parquet(top).orderBy("item_rank").collect()] == [(place.get(p[1]), k + 1, p[0]) for k, p in enumerate(best)]
