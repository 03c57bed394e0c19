"""Broadcast only behind a size check.

``broadcast_if_small`` fixes a (usually aggregated, small) DataFrame in the
shared checkpoint folder, counts its rows, and hints a broadcast only when
the count is within a limit. Beyond the limit the DataFrame is returned
unhinted and Spark plans a shuffle join. The checkpoint makes the count and
the later join read the same rows without recomputing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightrank.sources.tables import checkpoint_root

# Rows a side may hold and still be broadcast after a count.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """``(df, hinted)``: the fixed rows, hinted for broadcast when at most ``max_rows``."""
    checkpoint_root(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    if fixed.count() <= max_rows:
        return F.broadcast(fixed), True
    return fixed, False
