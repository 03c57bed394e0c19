"""Random small feeds (made up by Hypothesis) against a plain-Python restatement of the job."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sightrank.operators.counting import count_unique
from sightrank.plans.top_pairs import top_pairs

from helpers import DET_DDL, counts_of, locations, pos

ITEMS = st.sampled_from(["car", "Car", "car ", "caf\u00e9", "cafe\u0301", "bus", None])
ROW = st.tuples(
    st.integers(1, 4),  # location
    st.integers(1, 3),  # camera
    st.integers(1, 12),  # detection id
    ITEMS,
    st.integers(0, 5),  # time
)
REGISTRY = st.lists(st.tuples(st.integers(1, 5), st.sampled_from(["Oslo", "Rome", " Rome", None])), max_size=8)


def null_last(v):
    return (v is None, "" if v is None else v)


def brute_force(rows, registry, x):
    best = {}
    for loc, cam, i, item, ts in rows:
        key = (ts, null_last(item), loc, cam)
        if i not in best or key < best[i][0]:
            best[i] = (key, item, loc)
    counts = {}
    for _, item, loc in best.values():
        counts[(item, loc)] = counts.get((item, loc), 0) + 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], null_last(kv[0][0]), kv[0][1]))
    names = {}
    for k, name in registry:
        names[k] = name
    return [(names.get(loc), rank, item) for rank, ((item, loc), _) in enumerate(ranked[:max(x, 0)], start=1)]


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, max_size=25), registry=REGISTRY, x=st.integers(-1, 8))
def test_top_pairs_equals_brute_force(spark, rows, registry, x):
    det = spark.createDataFrame(rows, DET_DDL).repartition(3)
    got = [tuple(r) for r in top_pairs(det, locations(spark, registry), x, location_position=pos()).collect()]
    assert got == brute_force(rows, registry, x)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=1, max_size=30), salts=st.integers(1, 9))
def test_count_laws(spark, rows, salts):
    det = spark.createDataFrame(rows, DET_DDL)
    plain = counts_of(count_unique(det))
    assert sum(plain.values()) == len({r[2] for r in rows})
    assert all(n >= 1 for n in plain.values())
    assert counts_of(count_unique(det.repartition(4), salts=salts)) == plain
