"""From raw documents to training tokens: language, repeated passages, near duplicates, source mix, encoding."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightrank.llm import language, line_chunks, mixing, ngram_join, pieces
from sightrank.operators.joins import broadcast_if_small
from sightrank.sources import shared_scratch_path, table_path

#: The mix takes this share of all tokens, each text once at most.
MIX_SHARE = 0.9


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without words of any language that the corpus is made of."""
    found = language.identify_languages(docs, docs["text"], docs["lang"], docs["source"])
    return found.where(F.col("language") != language.UNKNOWN).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out passages that an earlier document has, and documents that were nothing else."""
    cut = line_chunks.drop_repeated_chunks(docs).where("removed_chunks = 0 OR text <> ''")
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    groups = ngram_join.near_duplicate_groups(docs)
    others, _ = broadcast_if_small(groups.where("doc_id <> component_id").select("doc_id"))
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring text lengths, languages and sources closer to their target weights by leaving out what is over them."""
    chosen = mixing.mix(mixing.with_mixing_columns(docs), budget_share=MIX_SHARE, epochs=1)
    chosen, _ = broadcast_if_small(chosen.select("doc_id").distinct())
    return docs.join(chosen, "doc_id", "left_semi").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids to train on, with the text that they decode to."""
    return pieces.round_trip(docs, pieces.read_model(pieces.MODEL))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known languages", keep_known_languages),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; each result is written to shared storage and read again."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = shared_scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
