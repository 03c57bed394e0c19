"""The latest event at or before a time, for many times at once.

Events and lookups of a key are read in time order in one pass, so a lookup
costs the same however many events lie before it. Keys are cut at fixed times,
so that a busy key isn't one task; each piece starts with the last event of
the pieces before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightrank.functions.columns import ref
from sightrank.functions.timebuckets import MS_PER_DAY


def latest_events(lookups: DataFrame, events: DataFrame, keys: Sequence[str], cut_ms: int = MS_PER_DAY) -> DataFrame:
    """``lookups`` with ``latest``: the last of ``events`` with the same ``keys`` until ``at``, that time included.

    Both inputs have the columns ``keys`` and ``at``. ``events`` also has
    ``tie``, which orders events of one time, and ``value``. ``latest`` is a
    struct of ``at``, ``tie`` and ``value``, and null where no event came before
    or ``at`` is null. Null keys equal each other.
    """
    by, event = [ref(k) for k in keys], F.struct("at", "tie", "value")
    happened = events.where("at IS NOT NULL").select(*by, "at", F.lit(1).alias("kind"), event.alias("event"), F.lit(None).cast(lookups.schema).alias("row"))
    asked = lookups.select(*by, "at", F.lit(2).alias("kind"), F.lit(None).cast(happened.schema["event"].dataType).alias("event"), F.struct(*[ref(c) for c in lookups.columns]).alias("row"))
    rows = happened.union(asked).withColumn("piece", F.col("at") - F.pmod("at", F.lit(cut_ms)))
    earlier = Window.partitionBy(*by).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy(*by, "piece").agg(F.max("event").alias("event")).withColumn("event", F.max("event").over(earlier))
    carried = pieces.where("event IS NOT NULL").select(*by, F.col("piece").alias("at"), F.lit(0).alias("kind"), "event", F.lit(None).cast(lookups.schema).alias("row"), "piece")
    order = Window.partitionBy(*by, "piece").orderBy("at", "kind", "event.tie").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.union(carried).withColumn("latest", F.last("event", ignorenulls=True).over(order))
    return found.where("kind = 2").select("row.*", "latest")
