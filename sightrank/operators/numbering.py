"""Exact global row numbers and running totals without a single-task window.

A window with no partition key runs in one task. For unbounded inputs the
numbering is split instead:

1. Sort globally. Spark range-partitions on sampled bounds, so partitions are
   balanced when the sort key is unique, and partition ``i`` precedes ``i+1``.
2. Checkpoint the sorted rows to the shared checkpoint folder. That fixes the
   partition contents, so every later read sees the same partitions in the
   same order, and it cuts the lineage, so a lost executor re-reads files
   rather than re-sorting.
3. Total each partition (one row per partition) and take the exclusive
   running sum over that small table; it is broadcast back. Its size is
   bounded by the partition count, not by the data.
4. Inside a partition, the position comes from ``monotonically_increasing_id``
   (partition number in the high bits, row position in the low 33 bits).
   Running totals are summed by a window inside each partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightrank.functions.columns import ref
from sightrank.sources.tables import checkpoint_root

_PART = "__sightrank_part"
_POS = "__sightrank_pos"
_SIZE = "__sightrank_size"
_SUM = "__sightrank_sum"
_OFF_ROWS = "__sightrank_off_rows"
_OFF_SUM = "__sightrank_off_sum"
_LOW_BITS = (1 << 33) - 1


def _sorted_and_fixed(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.orderBy(*order).checkpoint(eager=True)


def _offsets(partitioned: DataFrame) -> DataFrame:
    """Rows before each partition: one row per partition, so a single-task window is fine."""
    sizes = partitioned.groupBy(_PART).agg(F.count(F.lit(1)).alias(_SIZE))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(F.col(_PART), F.coalesce(F.sum(_SIZE).over(before), F.lit(0)).alias(_OFF_ROWS))


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, as a bigint.

    Rows come back in that order: partition after partition, row after row.
    Ties in ``order`` are numbered in an arbitrary but fixed way; pass a total
    order for repeatable numbers.
    """
    fixed = _sorted_and_fixed(df, order)
    parted = fixed.withColumn(_PART, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))
    )
    offsets = _offsets(parted)
    numbered = parted.join(F.broadcast(offsets), _PART).withColumn(
        name, F.col(_OFF_ROWS) + F.col(_POS) + F.lit(1)
    )
    return numbered.drop(_PART, _POS, _OFF_ROWS)


def running_total(df: DataFrame, order: Sequence[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the inclusive running sum of the integer ``value`` over ``order``.

    ``value`` must not depend on row position. Ties in ``order`` are summed in
    an arbitrary but fixed order; pass a total order. NULL values add nothing.
    """
    fixed = _sorted_and_fixed(df.withColumn(_SUM, F.coalesce(value.cast("bigint"), F.lit(0))), order)
    parted = fixed.withColumn(_PART, F.spark_partition_id()).withColumn(_POS, F.monotonically_increasing_id())
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = parted.groupBy(_PART).agg(F.sum(_SUM).alias(_OFF_SUM)).select(_PART, F.coalesce(F.sum(_OFF_SUM).over(before), F.lit(0)).alias(_OFF_SUM))
    inside = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    summed = parted.withColumn(name, F.sum(_SUM).over(inside)).join(F.broadcast(offsets), _PART)
    return summed.withColumn(name, ref(name) + F.col(_OFF_SUM)).drop(_PART, _POS, _SUM, _OFF_SUM)


def running_max_before(df: DataFrame, order: Sequence[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the largest integer ``value`` among all rows before each row in ``order``.

    NULL for the first row and while only NULL values came before.
    """
    fixed = _sorted_and_fixed(df.withColumn(_SUM, value.cast("bigint")), order)
    parted = fixed.withColumn(_PART, F.spark_partition_id()).withColumn(_POS, F.monotonically_increasing_id())
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = parted.groupBy(_PART).agg(F.max(_SUM).alias(_OFF_SUM)).select(_PART, F.max(_OFF_SUM).over(before).alias(_OFF_SUM))
    inside = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    found = parted.withColumn(name, F.max(_SUM).over(inside)).join(F.broadcast(offsets), _PART)
    return found.withColumn(name, F.greatest(ref(name), F.col(_OFF_SUM))).drop(_PART, _POS, _SUM, _OFF_SUM)
