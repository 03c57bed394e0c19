"""The prefixes that conversations share, as a tree with totals for every subtree.

Each distinct beginning of a conversation is a node; its parent is the same
beginning without the last turn. Totals over subtrees of any depth and width
come from an Euler tour: every node has an arc that enters it and one that
leaves it, and the tour walks through all of them. Once each arc knows the
sums of all arcs before it, a subtree's total is the difference between the
sums at its two arcs.

The tour is a linked list over the whole cluster. Each task ranks the pieces
that it holds, pieces become the links of a shorter list, and so on until one
task can hold the rest; then the sums go back the same way. The first tasks
hold neighbouring conversations, so most links meet at once. After that a coin
for each link brings it to its successor or predecessor, which joins a quarter
of them at least, whatever the tree looks like.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightrank.operators.joins import broadcast_if_small
from sightrank.operators.numbering import number_rows
from sightrank.sources.tables import checkpoint_root

#: Arcs that one task ranks.
PIECE_ARCS = 500_000
#: Conversations with more turns, and nodes with more children, are spread over tasks.
LARGE_GROUP = 100_000

_RANKED = "id bigint, head bigint, leaves bigint, saved bigint, next bigint, all_leaves bigint, all_saved bigint"


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``: one row for each distinct prefix; ``ends``: ``(conv_id, node)``, where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _in_order(turns: DataFrame, large: int) -> DataFrame:
    """``turns`` with ``depth`` from 1 and ``node``, a 128-bit hash of all turns of the conversation up to here."""
    order = [F.asc_nulls_first("turn"), F.col("low"), F.col("high")]
    step = [F.xxhash64("depth", c) for c in ("low", "high")]
    counts = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > large).select("conv_id")
    long_ones, _ = broadcast_if_small(counts)
    own = Window.partitionBy("conv_id").orderBy(*order)
    so_far = own.rowsBetween(Window.unboundedPreceding, 0)
    usual = turns.join(long_ones, "conv_id", "left_anti").withColumn("depth", F.row_number().over(own).cast("bigint"))
    usual = usual.withColumn("node", F.struct(*[F.bit_xor(x).over(so_far).alias(c) for x, c in zip(step, "ab")]))
    if long_ones.isEmpty():
        return usual

    numbered = number_rows(turns.join(long_ones, "conv_id", "left_semi"), [F.col("conv_id"), *order], "place")
    first = numbered.groupBy("conv_id").agg(F.min("place").alias("first"))
    numbered = numbered.join(F.broadcast(first), "conv_id").withColumn("depth", F.col("place") - F.col("first") + 1).drop("place", "first")
    numbered = numbered.withColumn("stretch", F.floor(F.col("depth") / large))
    inside = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    whole = numbered.groupBy("conv_id", "stretch").agg(*[F.bit_xor(x).alias(c) for x, c in zip(step, "ab")])
    before = whole.select("conv_id", "stretch", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in "ab"])
    node = F.struct(*[F.bit_xor(x).over(inside).bitwiseXOR(F.col(c)).alias(c) for x, c in zip(step, "ab")])
    spread = numbered.join(broadcast_if_small(before)[0], ["conv_id", "stretch"]).withColumn("node", node)
    return usual.unionByName(spread.select(usual.columns))


def _rank_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each of a task's arcs the first of its piece and the sums before it there; the last arc of a piece also has the next piece and all sums."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    ids, after, leaves, saved = (np.concatenate([b.column(c).to_numpy() for b in batches]) for c in ("id", "next", "leaves", "saved"))
    n, order = len(ids), np.argsort(ids)
    at = order[np.minimum(np.searchsorted(ids, after, sorter=order), n - 1)]
    inside = ids[at] == after
    head, own = np.arange(n), np.stack((leaves, saved))
    head[at[inside]] = np.flatnonzero(inside)
    before = np.where(head != np.arange(n), own[:, head], 0)
    while True:
        further = head[head]
        if (further == head).all():
            break
        before += before[:, head]
        head = further
    total = before + own
    columns = [ids, ids[head], *before, pa.array(after, mask=inside), *total]
    names = [x.split()[0] for x in _RANKED.split(", ")]
    yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names)


def sums_along(arcs: DataFrame, near: list[str], piece: int = PIECE_ARCS) -> DataFrame:
    """``(id, leaves, saved)``: the sums of all arcs before each one in the list that ``next`` makes.

    ``arcs`` has ``id``, ``next`` (-1 at the end), ``leaves`` and ``saved``.
    Arcs that are close in the order of the columns ``near`` should often
    follow each other; this decides the speed only.
    """
    tasks = 1 + arcs.count() // piece
    spread = arcs.repartitionByRange(tasks, *near)
    rounds: list[DataFrame] = []
    while True:
        ranked = spread.select("id", "next", "leaves", "saved").mapInArrow(_rank_pieces, _RANKED).checkpoint()
        rounds.append(ranked)
        if tasks == 1:
            break
        rest = ranked.where("next IS NOT NULL").selectExpr("head AS id", "next", "all_leaves AS leaves", "all_saved AS saved")
        tasks = 1 + rest.count() // piece
        coin = F.xxhash64(F.lit(len(rounds)), "id") > 0
        spread = rest.repartition(tasks, F.when(coin, F.col("next")).otherwise(F.col("id")))
    known = rounds.pop().select("id", "leaves", "saved")
    for ranked in reversed(rounds):
        heads = known.selectExpr("id AS head", "leaves AS earlier_leaves", "saved AS earlier_saved")
        known = ranked.join(heads, "head").selectExpr("id", "leaves + earlier_leaves AS leaves", "saved + earlier_saved AS saved")
    return known


def _with_parents(nodes: DataFrame, large: int) -> DataFrame:
    """``nodes`` with ``up``, ``last`` and ``parent_conv_id`` of their parents. Parents of many nodes are few, and broadcast."""
    parents = nodes.where("n_children > 0").selectExpr("node AS parent", "place AS up", "last_child AS last", "conv_id AS parent_conv_id", "n_children AS n")
    wide, _ = broadcast_if_small(parents.where(F.col("n") > large).drop("n"))
    usual = nodes.join(parents.where(F.col("n") <= large).drop("n"), "parent", "left")
    if wide.isEmpty():
        return usual
    found = usual.where("up IS NULL").drop("up", "last", "parent_conv_id").join(wide, "parent", "left")
    return usual.where("up IS NOT NULL").unionByName(found)


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    large: int = LARGE_GROUP,
    piece: int = PIECE_ARCS,
) -> PrefixTrie:
    """The prefix trie of ``turns(conv_id, turn, role, text)``.

    A conversation's turns are taken by ``turn``, null first; turns with equal
    numbers by a hash of their contents. A null role or text is empty.
    ``conversations(conv_id)`` adds conversations without any turns, which end
    at the root. Null ids form one conversation. Other columns are ignored, and
    without conversations there are no nodes.

    ``nodes`` has ``node`` (a hash), ``depth`` (0 for the root), ``conv_id``
    (smallest member), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in the subtree) and ``saved_chars``:
    characters of turns in the subtree that a shared prefix stores once
    instead of once for each conversation.
    """
    checkpoint_root(turns.sparkSession)
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    hashes = [F.xxhash64(F.lit(k), role, text).alias(c) for k, c in enumerate(("low", "high"))]
    thin = turns.select("conv_id", "turn", *hashes, F.char_length(text).alias("chars")).checkpoint()
    placed = _in_order(thin, large)
    step = [F.xxhash64("depth", c) for c in ("low", "high")]
    parent = F.struct(*[F.col(f"node.{c}").bitwiseXOR(x).alias(c) for x, c in zip(step, "ab")])

    ids = thin.select("conv_id", F.lit(True).alias("speaks"))
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id", F.lit(False)))
    members = ids.groupBy("conv_id").agg(F.max("speaks").alias("speaks"))
    start = F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    nodes = placed.groupBy("node").agg(
        F.first(parent).alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("chars").cast("bigint").alias("chars")
    )
    top = root.select(start.alias("node"), F.lit(None).cast("struct<a: bigint, b: bigint>").alias("parent"), F.lit(0).cast("bigint").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("bigint").alias("chars"))
    nodes = number_rows(nodes.unionByName(top), [F.asc_nulls_first("parent"), F.asc_nulls_first("conv_id")], "place")

    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
    children = children.agg(F.min("place").alias("first_child"), F.max("place").alias("last_child"), F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = _with_parents(nodes, large).checkpoint()

    enter, leave = 2 * F.col("place"), 2 * F.col("place") + 1
    leaf, saved = (F.col("n_children") == 0).cast("bigint"), (F.col("n_convs") - 1) * F.col("chars")
    onward = F.when(F.col("up").isNull(), -1).when(F.col("place") == F.col("last"), 2 * F.col("up") + 1).otherwise(enter + 2)
    none = F.lit(0).cast("bigint")
    arc = lambda i, after, leaves, chars: F.struct(i.alias("id"), after.cast("bigint").alias("next"), leaves.alias("leaves"), chars.alias("saved"))
    arcs = nodes.select("conv_id", "depth", F.inline(F.array(arc(enter, F.coalesce(2 * F.col("first_child"), leave), leaf, saved), arc(leave, onward, none, none))))
    sums = sums_along(arcs, ["conv_id", "depth"], piece)
    sign = F.when(F.col("id") % 2 == 1, 1).otherwise(-1)
    totals = sums.groupBy(F.floor(F.col("id") / 2).alias("place")).agg(F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_chars"))
    nodes = nodes.join(totals, "place").select("node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")

    ends = placed.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    silent = members.where("NOT speaks").select("conv_id", start.alias("node"))
    return PrefixTrie(nodes, ends.union(silent))
