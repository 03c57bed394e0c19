"""Counting per group: raw rows, unique detections, salted, distinct ids, estimates.

All counts use ``count(1)``, so NULL items and locations count like any other
value. Spark aggregates partially inside each map task, so a hot location
sends about one row per pair per task across the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightrank.functions.columns import ref
from sightrank.operators.dedup import survivors
from sightrank.roles import DETECTION_ROLES, ColumnRoles

_SALT = "__sightrank_salt"
_PART = "__sightrank_part"


def count_rows(df: DataFrame, by: Sequence[str], name: str = "row_count") -> DataFrame:
    """Rows per distinct value of ``by``, copies included."""
    return df.groupBy(*[ref(c) for c in by]).agg(F.count(F.lit(1)).alias(name))


def count_salted(
    df: DataFrame,
    by: Sequence[str],
    salt_from: str,
    *,
    salts: int = 10,
    name: str = "detection_count",
) -> DataFrame:
    """Rows per ``by`` group, counted first per (group, salt) and then summed.

    The salt is ``pmod(xxhash64(salt_from), salts)``, a function of the row,
    so retried tasks agree. Each group's rows spread over ``salts`` reducers
    in the first aggregation; the second one adds at most ``salts`` partial
    counts per group.
    """
    if not isinstance(salts, int) or isinstance(salts, bool) or salts < 1:
        raise ValueError(f"salts must be an integer of at least 1, not {salts!r}")
    keys = [ref(c) for c in by]
    salted = df.withColumn(_SALT, F.pmod(F.xxhash64(ref(salt_from)), F.lit(salts)))
    partial = salted.groupBy(*keys, F.col(_SALT)).agg(F.count(F.lit(1)).alias(_PART))
    return partial.groupBy(*keys).agg(F.sum(_PART).cast("bigint").alias(name))


def count_unique(
    df: DataFrame,
    roles: ColumnRoles = DETECTION_ROLES,
    *,
    name: str = "detection_count",
    salts: int | None = None,
) -> DataFrame:
    """Each id counted once, under the (item, location) pair of its survivor.

    With ``salts`` the per-pair count is spread over that many sub-keys; the
    result is identical for every value.
    """
    kept = survivors(df, roles)
    by = [roles.item, roles.location]
    if salts is None:
        return count_rows(kept, by, name)
    return count_salted(kept, by, roles.id, salts=salts, name=name)


def count_distinct_per(df: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """Distinct non-NULL ``value`` per ``by`` group, without global deduplication.

    Spark expands this into an aggregation on (group, value) first, so a hot
    group's values spread over many reducers before the final count.
    """
    return df.groupBy(*[ref(c) for c in by]).agg(F.count_distinct(ref(value)).alias(name))


def approx_distinct_per(
    df: DataFrame, by: Sequence[str], value: str, name: str, *, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per group, from a DataSketches HLL sketch.

    Small groups stay in the sketch's list and set modes, which are exact up
    to rare 26-bit collisions; large ones use ``2**lg_config_k`` registers
    (relative standard error about ``1.04 / sqrt(2**lg_config_k)``, 0.8% at
    the default). Sketches merge map-side, so each task ships one bounded
    sketch per group instead of its distinct values.
    """
    return df.groupBy(*[ref(c) for c in by]).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(ref(value), lg_config_k)).cast("bigint").alias(name)
    )
