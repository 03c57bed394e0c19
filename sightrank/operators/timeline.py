"""Running timelines: per-row gaps turned into strictly increasing times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightrank.functions.columns import ref
from sightrank.functions.hashing import DEFAULT_SEED, seeded_hash
from sightrank.operators.numbering import running_total

TIMELINE_START_MS = 1_704_067_200_000  # 2024-01-01T00:00:00Z
GAP_MIN_MS = 1_000
GAP_SPAN_MS = 4_000


def hashed_gap(id_col: str, *, tag: str = "gap", seed: int = DEFAULT_SEED) -> Column:
    """A repeatable gap in [1000, 5000) ms drawn from ``H(tag, id)``."""
    return F.lit(GAP_MIN_MS) + F.pmod(seeded_hash(tag, ref(id_col), seed), F.lit(GAP_SPAN_MS))


def running_timeline(
    df: DataFrame,
    order_col: str,
    gap: Column,
    *,
    start_ms: int = TIMELINE_START_MS,
    name: str = "timeline_ms",
) -> DataFrame:
    """``start_ms`` plus the inclusive running sum of ``gap`` in ascending ``order_col``.

    Strictly increasing when every gap is positive and ``order_col`` is unique.
    """
    summed = running_total(df, [ref(order_col).asc_nulls_last()], gap, "__sightrank_run")
    return summed.withColumn(name, F.lit(start_ms) + F.col("__sightrank_run")).drop("__sightrank_run")
