"""Mixing sources to target weights by a budget that runs down a tree.

The tree's levels are columns, such as domain, language and source. A token
budget enters at the root and is shared by weight at every level. A node can
take no more than its texts give in the allowed epochs; what it can't take
goes to its siblings by their weights, and leaves the parent only when all of
them are full. Each leaf then takes whole epochs of its texts and a prefix of
one more, in an order that the seed and the epoch decide.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightrank.operators.joins import broadcast_if_small
from sightrank.sources import table_path
from sightrank.sources.tables import checkpoint_root

LEVELS = ("domain", "lang", "source")
#: Weights among siblings; a value that isn't listed has weight 1.
WEIGHTS = {"domain": {"long": 1.0, "short": 2.0}, "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}}
#: Texts of at least so many characters are the domain "long".
LONG_CHARS = 8_000
EPOCHS = 4
#: Texts in a stretch of an epoch's order within which tokens are summed one by one.
STRETCH = 5_000


def text_tokens(text: Column) -> Column:
    """A count that needs no tokenizer: one token for every four UTF-8 bytes, rounded up."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("bigint")


def text_domain(text: Column) -> Column:
    """Long or short form, by the length of the text."""
    return F.when(F.char_length(text) >= LONG_CHARS, "long").otherwise("short")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    out = F.lit(1.0)
    for value, weight in weights.get(level, {}).items():
        out = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(out)
    return out


def share(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split ``budget`` among the rows of each parent by ``weight``, none above its ``capacity``, into ``share``.

    Rows fill up in the order of capacity to weight; the rest of the budget
    goes to the others by weight. Rows of weight 0 get nothing.
    """
    ratio = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight"))
    siblings = Window.partitionBy(*parent)
    order = siblings.orderBy(F.col("ratio").asc_nulls_last(), "node")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))
    placed = nodes.withColumn("ratio", ratio).withColumns({"left": left, "weights": F.sum("weight").over(onward)})
    placed = placed.withColumn("full", F.coalesce(F.col("ratio") * F.col("weights") <= F.col("left"), F.lit(False)))
    taken = F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(siblings), F.lit(0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
    part = F.when(F.col("weight") > 0, (F.col("budget") - taken) * F.col("weight") / open_weight).otherwise(0.0)
    return placed.withColumn("share", F.when(F.col("full"), F.col("capacity")).otherwise(part).cast("double")).drop("ratio", "left", "weights", "full")


def leaf_budgets(rows: DataFrame, budget: float, weights: Mapping[str, Mapping[str, float]], levels: Sequence[str], epochs: int) -> DataFrame:
    """One row for each leaf: its levels, ``texts``, ``total`` tokens and token ``budget``.

    Leaves below a weight of 0 take nothing, so no branch counts on them: what
    is meant for it goes to branches that can use it.
    """
    leaves = rows.groupBy(*levels).agg(F.count(F.lit(1)).alias("texts"), F.sum("tokens").alias("total"))
    wanted = F.least(F.lit(1.0), *[_weight(level, weights) for level in levels]) > 0
    leaves = leaves.withColumn("capacity", F.when(wanted, F.col("total") * epochs).otherwise(0).cast("double")).checkpoint()
    above = None
    for depth, level in enumerate(levels):
        path = list(levels[: depth + 1])
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumns({"weight": _weight(level, weights), "node": F.col(level)})
        nodes = nodes.withColumn("budget", F.lit(float(budget))) if above is None else nodes.join(above, path[:-1])
        above = share(nodes, path[:-1]).select(*path, F.col("share").alias("budget"))
    return leaves.join(above, list(levels)).select(*levels, "texts", "total", "budget")


def mix(docs: DataFrame, budget_share: float = 0.8, weights: Mapping[str, Mapping[str, float]] = WEIGHTS, levels: Sequence[str] = LEVELS, epochs: int = EPOCHS, seed: int = 17, id_col: str = "doc_id") -> DataFrame:
    """Choose texts until every leaf has its budget.

    ``docs`` has the id, the ``levels`` and ``tokens``. The whole budget is
    ``budget_share`` of all tokens. Returns ``(id, *levels, tokens, epoch)``,
    a row for every time a text is used, epochs counted from 0. A leaf's last
    text is left out if it would pass the budget. A null level counts as an
    empty string, null tokens as none; texts without tokens come with the
    epochs that are taken whole. Rows that repeat an id are texts of their
    own, side by side in the order. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    names = [F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in levels]
    rows = docs.select(docs[id_col].alias("id"), *names, F.coalesce(docs["tokens"], F.lit(0)).cast("bigint").alias("tokens")).checkpoint()
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    leaves = leaf_budgets(rows, total * budget_share, weights, levels, epochs)
    whole = F.when(F.col("total") > 0, F.floor(F.col("budget") / F.col("total") + 1e-9)).otherwise(0)
    leaves = leaves.withColumn("whole", whole.cast("int")).withColumn("rest", F.col("budget") - F.col("whole") * F.col("total"))
    leaves, _ = broadcast_if_small(leaves.withColumn("stretches", F.ceil(F.col("texts") / STRETCH)))

    order = F.xxhash64(F.lit(seed), F.col("whole"), F.col("id"))
    placed = rows.join(leaves, list(levels)).withColumn("order", F.shiftrightunsigned(order, 1))
    placed = placed.withColumn("stretch", F.floor(F.col("order") / F.lit(2.0**63) * F.col("stretches")))
    stretch = [*levels, "stretch"]
    sums = placed.groupBy(*stretch).agg(F.sum("tokens").alias("own"))
    sums = sums.select(*stretch, "own", F.sum("own").over(Window.partitionBy(*levels).orderBy("stretch")).alias("through"))
    sums, _ = broadcast_if_small(sums)
    placed = placed.join(sums, stretch)

    columns = ["id", *levels, "tokens"]
    inside = Window.partitionBy(*stretch).orderBy("order", "id", "tokens").rowsBetween(Window.unboundedPreceding, 0)
    cut = placed.where("through > rest AND through - own < rest").withColumn("so_far", F.col("through") - F.col("own") + F.sum("tokens").over(inside))
    prefix = placed.where("through <= rest AND rest > 0").select(*columns, F.col("whole").alias("epoch"))
    prefix = prefix.union(cut.where("so_far <= rest").select(*columns, F.col("whole").alias("epoch")))
    again = placed.where("whole > 0").select(*columns, F.explode(F.sequence(F.lit(0), F.col("whole") - 1)).alias("epoch"))
    return again.union(prefix).withColumnRenamed("id", id_col)


def with_mixing_columns(docs: DataFrame) -> DataFrame:
    """The columns that ``mix`` needs, from documents with a text, language and source."""
    return docs.select("doc_id", text_domain(docs["text"]).alias("domain"), "lang", "source", text_tokens(docs["text"]).alias("tokens"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to train on, and how often, for the default weights."""
    return mix(with_mixing_columns(spark.read.parquet(table_path(tables_dir, "documents"))))
