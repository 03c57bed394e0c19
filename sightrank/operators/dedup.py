"""Keep one whole row per key.

The survivor of a repeated key is the first row in a fixed total order
(ascending, NULLs last), so the result is one real delivered row, never a
mix of columns from several copies, and it does not depend on partitioning.

Plan: ``row_number() = 1`` over a window partitioned by the key. Spark plans
this as a partial ``WindowGroupLimit`` before the shuffle and a final one
after it, so every map task sends at most one row per key. A key with a huge
number of copies therefore costs at most one row per task on the wire.
Rows whose key is NULL form one group of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightrank.functions.columns import ref
from sightrank.functions.ordering import ascending
from sightrank.roles import DETECTION_ROLES, ColumnRoles

_RN = "__sightrank_rn"


def keep_first(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per distinct ``key``: the first by ``order`` (ascending, NULLs last)."""
    w = Window.partitionBy(ref(key)).orderBy(*ascending(order))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def survivors(df: DataFrame, roles: ColumnRoles = DETECTION_ROLES) -> DataFrame:
    """One delivered row per id, chosen by the roles' survivor order."""
    return keep_first(df, roles.id, roles.survivor_order())
