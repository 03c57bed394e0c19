"""One label for all spellings of an item."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightrank.functions.columns import ref
from sightrank.operators.counting import count_rows
from sightrank.operators.joins import broadcast_if_small
from sightrank.plans.counts import detections_of
from sightrank.roles import DETECTION_ROLES
from sightrank.sources.parquet import DETECTIONS_SCHEMA, project
from sightrank.sources.sinks import write_overwrite
from sightrank.sources.tables import shared_scratch_path

R = DETECTION_ROLES
LABEL = "item_label"


@F.pandas_udf(T.StructType([T.StructField("clean", T.StringType()), T.StructField("folded", T.StringType())]))
def _spelling(names: pd.Series) -> pd.DataFrame:
    """A name composed and trimmed, and its full case folding."""
    clean = names.map(lambda x: unicodedata.normalize("NFC", x).strip())
    return pd.DataFrame({"clean": clean, "folded": clean.map(str.casefold)})


def label_spellings(feed: DataFrame) -> DataFrame:
    """``(item_name, item_label, row_count)`` for every spelling in ``feed``.

    Spellings that differ in case, outer white space or the composition of
    accents share a label: the cleaned spelling of most rows, the smallest on
    a tie. Python sees each spelling once. A null name has a null label.
    """
    names = count_rows(feed, [R.item]).where(ref(R.item).isNotNull())
    names = names.withColumn("spelling", _spelling(ref(R.item))).select(ref(R.item), "row_count", "spelling.*")
    cleaned = names.groupBy("folded", "clean").agg(F.sum("row_count").alias("rows"))
    labels = cleaned.groupBy("folded").agg(F.min_by("clean", F.struct(-F.col("rows"), F.col("clean"))).alias(LABEL))
    nameless = count_rows(feed, [R.item]).where(ref(R.item).isNull()).select(ref(R.item), F.lit(None).cast("string").alias(LABEL), "row_count")
    return names.join(labels, "folded").select(ref(R.item), LABEL, "row_count").union(nameless)


def standardize_labels(feed: DataFrame, output_path: str, spellings_path: str) -> None:
    """Write ``feed`` with its labels, and the table of spellings they came from. Both outputs are replaced."""
    write_overwrite(label_spellings(feed), spellings_path)
    found = feed.sparkSession.read.parquet(spellings_path).where(ref(R.item).isNotNull())
    found, _ = broadcast_if_small(found.select(ref(R.item), LABEL))
    write_overwrite(project(feed, DETECTIONS_SCHEMA).join(found, R.item, "left").select(*DETECTIONS_SCHEMA.names, LABEL), output_path)


def standardize_item_labels(spark: SparkSession, tables_dir: str, output_path: str | None = None, spellings_path: str | None = None) -> DataFrame:
    """The feed with one label for all spellings of an item, as written."""
    output_path = output_path or shared_scratch_path(spark, "labelled")
    standardize_labels(detections_of(spark, tables_dir), output_path, spellings_path or shared_scratch_path(spark, "spellings"))
    return spark.read.parquet(output_path)
