"""Exact duplicates between an immutable snapshot of texts and a new batch.

A snapshot keeps one row for each distinct text and a static binary-fuse
filter for each bucket of digests. Copies inside a batch are grouped among
themselves first. One digest of each group is then screened by the filters;
only those that pass are looked up in the snapshot's exact buckets, and only
those found there have their bytes compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightrank.llm.fuse_filter import build_filter, may_contain
from sightrank.operators.joins import broadcast_if_small
from sightrank.sources import table_path
from sightrank.sources.tables import checkpoint_root

#: Distinct digests for each filter, and of a new batch for each task that screens it.
BUCKET_KEYS = 200_000


def one_spaced(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\t-\\r][ \\t-\\r]*| [ \\t-\\r]+", " ")


def digests(docs: DataFrame) -> DataFrame:
    """``(id, text_sha256)`` of every row's one-spaced text."""
    return docs.select("id", F.sha2(one_spaced(docs["text"]), 256).alias("text_sha256"))


def group_copies(rows: DataFrame) -> DataFrame:
    """One row for each digest: ``text_sha256``, the smallest id as ``keep_id``, ``copies`` and a 64-bit ``key``."""
    groups = rows.groupBy("text_sha256").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
    return groups.withColumn("key", F.xxhash64("text_sha256"))


def _build(table: pa.Table) -> pa.Table:
    keys = table.column("key").to_numpy().view(np.uint64)
    return pa.table({"bucket": table.column("bucket").slice(0, 1), "filter": pa.array([build_filter(keys)], pa.binary())})


def snapshot_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """``(bucket, filter)`` over the keys of a snapshot's groups."""
    keyed = groups.select(F.pmod("key", F.lit(buckets)).alias("bucket"), "key")
    return keyed.groupBy("bucket").applyInArrow(_build, "bucket bigint, filter binary")


def _screen(fresh: pa.Table, filters: pa.Table) -> pa.Table:
    if not fresh.num_rows or not filters.num_rows:
        return fresh.slice(0, 0).select(["text_sha256", "keep_id"])
    keys = fresh.column("key").to_numpy().view(np.uint64)
    passed = may_contain(filters.column("filter")[0].as_py(), keys)
    return fresh.select(["text_sha256", "keep_id"]).filter(pa.array(passed))


def screen(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The groups of a new batch whose digest the snapshot may hold."""
    keyed = groups.select(F.pmod("key", F.lit(buckets)).alias("bucket"), "text_sha256", "keep_id", "key")
    return keyed.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(_screen, "text_sha256 string, keep_id bigint")


def match_batch(docs: DataFrame, cut: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Match the rows with an id of ``cut`` or more, as a new batch, with the snapshot that the earlier rows make.

    Returns one row per row of ``docs``: the id, ``keep_id`` (smallest id with
    the same one-spaced text), ``group_size``, ``kept`` and ``text_sha256``.
    A null text is an empty one. Null ids belong to the snapshot and are never
    kept while a copy has an id. Rows that repeat a kept id are all kept.
    Other columns are dropped.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    rows = digests(docs).withColumn("new", F.coalesce(F.col("id") >= cut, F.lit(False)))
    rows = rows.checkpoint()
    old, new = (group_copies(rows.where(F.col("new") == side)).checkpoint() for side in (False, True))
    buckets = 1 + max(old.count(), new.count()) // BUCKET_KEYS
    passed = screen(new, snapshot_filters(old, buckets), buckets)
    pairs = passed.withColumnRenamed("keep_id", "new_id").join(old.select("text_sha256", F.col("keep_id").alias("old_id")), "text_sha256").checkpoint()

    wanted, _ = broadcast_if_small(pairs.select(F.explode(F.array("new_id", "old_id")).alias("id")).distinct())
    texts = docs.join(wanted, "id", "left_semi").select("id", one_spaced(F.col("text")).alias("text"), F.sha2(one_spaced(F.col("text")), 256).alias("text_sha256"))
    for side in ("new", "old"):
        own = texts.select("text_sha256", F.col("id").alias(f"{side}_id"), F.col("text").alias(f"{side}_text"))
        pairs = pairs.join(own, ["text_sha256", f"{side}_id"])
    equal = pairs.where("new_text = old_text").select("text_sha256", "old_id").distinct().checkpoint()

    sizes = old.select("text_sha256", F.col("copies").alias("old_copies")).join(new.select("text_sha256", F.col("copies").alias("new_copies")), "text_sha256").join(equal, "text_sha256")
    both = sizes.select("text_sha256", F.col("old_id").alias("shared_id"), (F.col("old_copies") + F.col("new_copies")).alias("shared_size"))
    groups = old.withColumn("new", F.lit(False)).union(new.withColumn("new", F.lit(True))).join(both, "text_sha256", "left")
    groups = groups.select("text_sha256", "new", F.coalesce("shared_id", "keep_id").alias("keep_id"), F.coalesce("shared_size", "copies").alias("group_size"))
    return rows.join(groups, ["text_sha256", "new"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents: the later half, by id, arrives as a batch on the earlier half."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    return match_batch(docs, middle or 0)
