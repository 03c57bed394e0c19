"""Streaming reads of a Parquet feed with a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightrank.functions.columns import ref

from sightrank.sources.parquet import DETECTIONS_SCHEMA, fail_on_absent, mark_absent

# Detection rows always carry these; a row without them comes from a file of another shape.
REQUIRED = ("detection_oid", "geographical_location_oid", "video_camera_oid", "timestamp_detected")
# Labels may be NULL, but every file has their column.
PRESENT = ("item_name",)


def is_single_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType = DETECTIONS_SCHEMA,
    *,
    max_files_per_trigger: int | None = None,
    required: Sequence[str] = (),
    present: Sequence[str] = PRESENT,
) -> DataFrame:
    """Stream a Parquet folder (every file added to it) or a single Parquet file.

    The schema is declared, never inferred: a file whose columns cannot be
    read as ``schema`` fails the micro-batch instead of changing the types.
    A file that lacks a column reads it as NULL; naming the column in
    ``required`` makes such rows fail the micro-batch too, so the file is
    rejected and the checkpoint does not move past it. A column in ``present``
    may hold NULLs, but a file without it is rejected in the same way.
    """
    reader = spark.readStream.schema(mark_absent(schema, present))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_single_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        stream = reader.option("pathGlobFilter", name).parquet(parent or "/")
    else:
        stream = reader.parquet(path)
    stream = fail_on_absent(stream, present, "stream row")
    for column in required:
        message = F.concat(F.lit(f"stream row without {column} in "), F.input_file_name())
        stream = stream.where(F.when(ref(column).isNotNull(), F.lit(True)).otherwise(F.raise_error(message)))
    return stream
