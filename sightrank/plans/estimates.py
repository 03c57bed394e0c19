"""Cheap estimates: distinct ids by HLL sketches, frequent pairs by a frequent-items sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightrank.functions.columns import ref
from sightrank.functions.ordering import by_count_then
from sightrank.operators.counting import approx_distinct_per, count_rows
from sightrank.operators.dedup import survivors
from sightrank.operators.ranking import clamp_top_x, top_x
from sightrank.plans.counts import detections_of
from sightrank.roles import DETECTION_ROLES

R = DETECTION_ROLES

# HLL sketch size (log2 of registers): relative standard error about 0.8%, so a 5%
# error is more than six standard errors away.
DISTINCT_LG_K = 14

# Pairs that the frequent-items sketch tracks; its error is a few times N divided by this.
TRACKED_PAIRS = 8_192


def approx_distinct_ids_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ids per (item, location), without global deduplication."""
    return approx_distinct_per(
        detections_of(spark, tables_dir), [R.item, R.location], R.id, "id_estimate", lg_config_k=DISTINCT_LG_K
    )


def approx_distinct_ids_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ids per location."""
    return approx_distinct_per(
        detections_of(spark, tables_dir), [R.location], R.id, "id_estimate", lg_config_k=DISTINCT_LG_K
    )


def frequent_pairs(kept: DataFrame, x: int) -> DataFrame:
    """``min(x, pairs)`` ranked pairs of ``kept`` with the largest estimated row counts.

    Where no pair stands out, the sketch names fewer than ``x``. The remaining
    ranks then go to other pairs, in code-point order, with an estimate of 1:
    any pair that the sketch leaves out is rare. More pairs than the sketch
    tracks are counted exactly.
    """
    x = clamp_top_x(x)
    if x > TRACKED_PAIRS:
        counted = count_rows(kept, [R.item, R.location], "count_estimate")
        ranked = top_x(counted, by_count_then("count_estimate", [R.item, R.location]), x, R.out_rank)
        return ranked.select(ref(R.out_rank), ref(R.item), ref(R.location), "count_estimate")
    name = F.concat(F.coalesce(ref(R.location).cast("string"), F.lit("")), F.lit(":"), F.coalesce(F.concat(F.lit("="), ref(R.item)), F.lit("")))
    names = kept.select(name.alias("name"))
    found = names.agg(F.expr(f"approx_top_k(name, {max(x, 1)}, {TRACKED_PAIRS})")).first()[0] or []
    pairs = [(r["item"], r["count"]) for r in found][:x]
    if len(pairs) < x:
        others = names.where(~F.col("name").isin([p for p, _ in pairs])) if pairs else names
        pairs += [(r["name"], 1) for r in others.distinct().orderBy("name").limit(x - len(pairs)).collect()]
    rows = []
    for rank, (pair, count) in enumerate(sorted(pairs, key=lambda p: (-p[1], p[0])), 1):
        location, _, item = pair.partition(":")
        rows.append((rank, item[1:] if item else None, int(location) if location else None, count))
    columns = f"`{R.out_rank}` int, `{R.item}` string, `{R.location}` bigint, count_estimate bigint"
    return kept.sparkSession.createDataFrame(rows, columns)


def approx_top_pairs(spark: SparkSession, tables_dir: str, x: int = 5) -> DataFrame:
    """The X pairs with the largest estimated unique counts. Survivors are exact; only the counting per pair is estimated."""
    return frequent_pairs(survivors(detections_of(spark, tables_dir), R), x)
