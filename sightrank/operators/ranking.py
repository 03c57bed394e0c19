"""Ordering, ranking and top-X cuts.

Ranks are 1-based positions in a total order: no gaps and no shared ranks,
so a cut at X returns exactly ``min(X, rows)`` rows even when counts tie.

* ``top_x``: for X up to ``SINGLE_TASK_TOP_X`` rows, ``orderBy().limit()``
  plans as ``TakeOrderedAndProject``: each task keeps its own best X and one
  task merges them, so nothing else is sorted. Above that, the exact
  distributed numbering of ``numbering.number_rows`` is cut instead.
* ``top_x_per_group``: ``row_number`` over a partitioned window, filtered to
  X; Spark adds a partial ``WindowGroupLimit`` before the shuffle (for X up to
  ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default), so a
  hot group ships at most X rows per map task. Above that, the cut runs in
  two stages: first per (group, salt), so a hot group spreads over
  ``GROUP_SALTS`` tasks, then per group over at most ``GROUP_SALTS * X``
  survivors. The top X of a union is the top X of the parts' top X, so the
  result is exact.
* ``rank_all``: every row numbered, with the distributed numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightrank.functions.columns import ref
from sightrank.operators.numbering import number_rows

# Largest cut merged in one task. Each partition sends its best X rows to that
# task, so the fan-in is partitions * X rows; beyond it the cut uses the
# distributed numbering.
SINGLE_TASK_TOP_X = 1_000

# Largest per-group cut that Spark limits before the shuffle by itself.
PARTIAL_GROUP_LIMIT = 1000

# Sub-groups of the first stage of a larger per-group cut.
GROUP_SALTS = 64

_INT_MAX = 2**31 - 1


def clamp_top_x(x: int) -> int:
    """X as a row count: 0 for X of 0 or less, at most the largest int."""
    if isinstance(x, bool) or not isinstance(x, int):
        raise TypeError(f"X must be an integer, not {x!r}")
    return max(0, min(int(x), _INT_MAX))


def _no_rows(df: DataFrame, rank_col: str) -> DataFrame:
    return df.limit(0).withColumn(rank_col, F.lit(1).cast("int"))


def top_x(df: DataFrame, order: Sequence[Column], x: int, rank_col: str) -> DataFrame:
    """The first ``x`` rows of ``df`` in ``order``, with their 1-based rank."""
    n = clamp_top_x(x)
    if n == 0:
        return _no_rows(df, rank_col)
    if n <= SINGLE_TASK_TOP_X:
        cut = df.orderBy(*order).limit(n)
        return cut.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    cut = number_rows(df, order, rank_col).where(ref(rank_col) <= F.lit(n))
    return cut.withColumn(rank_col, ref(rank_col).cast("int"))


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str) -> DataFrame:
    """Every row with its 1-based position in ``order``, rows returned in that order."""
    return number_rows(df, order, rank_col).withColumn(rank_col, ref(rank_col).cast("int"))


def top_x_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], x: int, rank_col: str
) -> DataFrame:
    """Within each ``group``, the first ``x`` rows in ``order``, ranked from 1."""
    n = clamp_top_x(x)
    if n == 0:
        return _no_rows(df, rank_col)
    keys = [ref(c) for c in group]
    if n > PARTIAL_GROUP_LIMIT:
        salt = F.pmod(F.xxhash64(*[ref(c) for c in df.columns]), F.lit(GROUP_SALTS))
        first = Window.partitionBy(*keys, salt).orderBy(*order)
        df = df.withColumn(rank_col, F.row_number().over(first)).where(ref(rank_col) <= F.lit(n)).drop(rank_col)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(ref(rank_col) <= F.lit(n))
