"""A pair ranking that takes new deliveries without reading the old feed again.

The ranking rests on a ledger, one row for each time that an id got a new
survivor: the row that now counts, and the pair that lost the id by it.
Counts per pair are sums over the ledger. A delivery adds all its rows in one
write, so a stopped run leaves the ledger as it was, and a delivery that comes
twice adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightrank.functions.columns import ref
from sightrank.functions.ordering import ascending
from sightrank.operators.dedup import survivors
from sightrank.operators.joins import broadcast_if_small
from sightrank.operators.numbering import number_rows
from sightrank.plans.common_sql import SURVIVORS_CTE
from sightrank.plans.counts import detections_of, locations_of
from sightrank.plans.top_pairs import COUNT, name_ranked, output_columns, pair_order, ranked_pairs, write_result
from sightrank.roles import DETECTION_ROLES
from sightrank.sources.parquet import DETECTIONS_SCHEMA, project, read_detections
from sightrank.sources.sinks import write_overwrite
from sightrank.sources.tables import checkpoint_root, shared_scratch_path, table_path

R = DETECTION_ROLES
_PAIR = f"struct<{R.item}: string, {R.location}: bigint>"


def start_ledger(feed: DataFrame, ledger_path: str) -> None:
    """Write the ledger of a first feed, replacing ``ledger_path``."""
    first = project(survivors(feed, R), DETECTIONS_SCHEMA)
    write_overwrite(first.withColumn("loser", F.lit(None).cast(_PAIR)), ledger_path)


def _new_survivors(delivery: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger rows that ``delivery`` adds: its survivors that come before the one held for their id."""
    new = project(survivors(delivery, R), DETECTIONS_SCHEMA)
    ids, _ = broadcast_if_small(new.select(ref(R.id).alias("__id")))
    held = ledger.join(ids, ref(R.id).eqNullSafe(F.col("__id")), "left_semi").select(*DETECTIONS_SCHEMA.names)
    rows = new.withColumn("held", F.lit(0)).union(held.withColumn("held", F.lit(1)))
    order = Window.partitionBy(ref(R.id)).orderBy(*ascending(R.survivor_order()), F.desc("held"))
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("loser", F.lead(F.struct(ref(R.item), ref(R.location))).over(order))
    return rows.where("place = 1 AND held = 0").select(*DETECTIONS_SCHEMA.names, "loser")


def _pair_counts(ledger: DataFrame) -> DataFrame:
    """What the rows of a ledger add to each pair's count; losses are negative."""
    won = F.struct(ref(R.item), ref(R.location), F.lit(1).alias("n"))
    lost = F.when(F.col("loser").isNotNull(), F.struct(F.col("loser")[R.item], F.col("loser")[R.location], F.lit(-1).alias("n")))
    changes = ledger.select(F.inline(F.filter(F.array(won, lost), lambda x: x.isNotNull())))
    return changes.groupBy(ref(R.item), ref(R.location)).agg(F.sum("n").alias(COUNT)).where(f"{COUNT} <> 0")


def add_delivery(delivery: DataFrame, locations: DataFrame, ledger_path: str, output_path: str, x: int = 5) -> DataFrame:
    """Add a delivery to the ledger, replace the published top ``x``, and return the pairs whose counts changed.

    Of the ledger only rows of delivered ids are compared. Counts and ranks
    are given before and after; a pair without survivors has the count 0 and no
    rank. A run after a stop publishes the ranking again, and returns only
    what the stopped run hadn't added.
    """
    spark = delivery.sparkSession
    checkpoint_root(spark)
    ledger = spark.read.parquet(ledger_path)
    before = _pair_counts(ledger).checkpoint()
    added = _new_survivors(delivery, ledger).checkpoint()
    added.write.mode("append").parquet(ledger_path)
    after = before.union(_pair_counts(added)).groupBy(ref(R.item), ref(R.location)).agg(F.sum(COUNT).alias(COUNT)).where(f"{COUNT} > 0").checkpoint()
    named = name_ranked(ranked_pairs(after, x, R), locations, R, bounded=False)
    write_result(output_columns(named, R), output_path, x, R)

    pair, none = [ref(R.item), ref(R.location)], F.lit(None).cast("bigint")
    old, new = (number_rows(counted, pair_order(R), "rank") for counted in (before, after))
    both = old.select(*pair, F.col(COUNT).alias("count_before"), none.alias("count_after"), F.col("rank").alias("rank_before"), none.alias("rank_after"))
    both = both.union(new.select(*pair, none, COUNT, none, "rank")).groupBy(*pair)
    columns = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("count_before", "count_after")] + [F.max(c).alias(c) for c in ("rank_before", "rank_after")]
    return both.agg(*columns).where("count_before <> count_after")


def incremental_top_pairs(spark: SparkSession, tables_dir: str, output_path: str | None = None, x: int = 5) -> DataFrame:
    """Rank the pairs of the fixed cameras, add the feed of the relocatable ones, and show which pairs that changed."""
    ledger_path = shared_scratch_path(spark, "pair-ledger")
    start_ledger(detections_of(spark, tables_dir), ledger_path)
    mobile = read_detections(spark, table_path(tables_dir, "mobile_detections"), R)
    return add_delivery(mobile, locations_of(spark, tables_dir), ledger_path, output_path or shared_scratch_path(spark, "top-pairs"), x)


# Counts and ranks of all pairs from the first feed alone and from both feeds together, where they differ.
INCREMENTAL_TOP_PAIRS_SQL = f"""
WITH both_feeds AS (
  SELECT * FROM detections UNION ALL BY NAME SELECT * FROM mobile_detections
), {SURVIVORS_CTE}, {SURVIVORS_CTE.replace("survivors AS", "all_survivors AS").replace("FROM detections", "FROM both_feeds")}, old AS (
  SELECT item_name, geographical_location_oid, count(*) AS n,
         row_number() OVER (ORDER BY count(*) DESC, item_name NULLS LAST, geographical_location_oid NULLS LAST) AS rank
  FROM survivors GROUP BY item_name, geographical_location_oid
), new AS (
  SELECT item_name, geographical_location_oid, count(*) AS n,
         row_number() OVER (ORDER BY count(*) DESC, item_name NULLS LAST, geographical_location_oid NULLS LAST) AS rank
  FROM all_survivors GROUP BY item_name, geographical_location_oid
)
SELECT coalesce(o.item_name, w.item_name) AS item_name,
       coalesce(o.geographical_location_oid, w.geographical_location_oid) AS geographical_location_oid,
       coalesce(o.n, 0) AS count_before, coalesce(w.n, 0) AS count_after, o.rank AS rank_before, w.rank AS rank_after
FROM old o FULL JOIN new w
  ON o.item_name IS NOT DISTINCT FROM w.item_name AND o.geographical_location_oid = w.geographical_location_oid
WHERE coalesce(o.n, 0) <> coalesce(w.n, 0)
"""
