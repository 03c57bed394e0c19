"""Parquet sinks.

Writes replace the whole output folder: Spark's overwrite mode removes what
an earlier or interrupted run left there and its commit protocol publishes
only complete task output, so a reader never sees rows of two runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def write_overwrite(df: DataFrame, path: str) -> None:
    """Write ``df`` as unpartitioned Parquet at ``path``, replacing what is there."""
    df.write.mode("overwrite").parquet(path)


def write_time_ordered(df: DataFrame, path: str, order: Sequence[Column]) -> None:
    """Write ``df`` ordered across the whole output, replacing the folder.

    The global sort range-partitions the rows, so partition ``i`` holds only
    keys at or below those of partition ``i + 1``; the writer names files by
    partition number, so reading the files in name order, row after row,
    gives the rows in order. Equal keys may land in any order.
    """
    df.orderBy(*order).write.mode("overwrite").parquet(path)
