"""Validated Parquet reads.

Inputs are read with the schema stored in their files. Before any work starts,
the columns a job binds by role are checked in every file: they must exist, ids
and location keys must be integers of any width, and labels and names must be
strings.
Integer role columns are widened to ``bigint`` on read, so a folder whose files
store the same column as 32-bit and 64-bit integers reads as one table.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightrank.functions.columns import ref
from sightrank.roles import DETECTION_ROLES, ColumnRoles

INTEGER = "integer"
STRING = "string"
ANY = "any"

# What a row reads for a column that its file lacks; no label and no id looks like these.
ABSENT_TEXT = "column absent from file 6f1d2c"
ABSENT_NUMBER = -(2**63) + 1

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

DETECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("geographical_location_oid", T.LongType(), True),
        T.StructField("video_camera_oid", T.LongType(), True),
        T.StructField("detection_oid", T.LongType(), True),
        T.StructField("item_name", T.StringType(), True),
        T.StructField("timestamp_detected", T.LongType(), True),
    ]
)

LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("geographical_location_oid", T.LongType(), True),
        T.StructField("geographical_location", T.StringType(), True),
    ]
)

STUBS_SCHEMA = T.StructType(
    [
        T.StructField("geographical_location_oid", T.LongType(), True),
        T.StructField("detection_oid", T.LongType(), True),
        T.StructField("item_name", T.StringType(), True),
    ]
)


class SchemaError(ValueError):
    """An input lacks a column a job needs, or holds it with the wrong type."""


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, _INTEGRAL)


def require_columns(schema: T.StructType, spec: Mapping[str, str], what: str = "input") -> None:
    """Raise SchemaError unless every column in ``spec`` exists with the kind asked for."""
    fields = {f.name: f.dataType for f in schema.fields}
    missing = [name for name in spec if name not in fields]
    if missing:
        raise SchemaError(f"{what} lacks column(s) {missing}; it has {sorted(fields)}")
    for name, kind in spec.items():
        dtype = fields[name]
        if kind == INTEGER and not is_integral(dtype):
            raise SchemaError(f"{what} column {name!r} must be an integer type, not {dtype.simpleString()}")
        if kind == STRING and not isinstance(dtype, T.StringType):
            raise SchemaError(f"{what} column {name!r} must be a string, not {dtype.simpleString()}")


def _arrow_kind(dtype: pa.DataType) -> str:
    if pa.types.is_integer(dtype):
        return INTEGER
    return STRING if pa.types.is_string(dtype) or pa.types.is_large_string(dtype) else str(dtype)


def mark_absent(schema: T.StructType, names: Collection[str]) -> T.StructType:
    """``schema`` with a default for ``names``, which rows of a file without such a column read instead of NULL.

    Only text and whole numbers can be told apart this way; other columns stay as they are.
    """
    marks = {f.name: f"'{ABSENT_TEXT}'" if isinstance(f.dataType, T.StringType) else f"{ABSENT_NUMBER}L" for f in schema if f.name in names and isinstance(f.dataType, (T.StringType, T.LongType))}
    return T.StructType([T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": marks[f.name]}) if f.name in marks else f for f in schema])


def fail_on_absent(df: DataFrame, names: Collection[str], what: str) -> DataFrame:
    """``df``, read with the schema of ``mark_absent``, failing at the first row of a file that lacks a column of ``names``."""
    for f in [f for f in df.schema if f.name in names and "EXISTS_DEFAULT" in f.metadata]:
        mark = ABSENT_TEXT if isinstance(f.dataType, T.StringType) else ABSENT_NUMBER
        message = F.concat(F.lit(f"{what} without {f.name} in "), F.input_file_name())
        df = df.where(F.when(~ref(f.name).eqNullSafe(F.lit(mark)), F.lit(True)).otherwise(F.raise_error(message)))
    return df.select(*[ref(f.name).alias(f.name, metadata={}) if "EXISTS_DEFAULT" in f.metadata else ref(f.name) for f in df.schema])


def _footer_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(file, name, kind)`` of every column; a file in a store that Arrow can't open gives its path alone."""
    for batch in batches:
        for file in batch.column("file").to_pylist():
            try:
                store, path = FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
                schema = pq.read_schema(path, filesystem=store)
                names, kinds = schema.names, [_arrow_kind(t) for t in schema.types]
            except (OSError, pa.ArrowException):
                names, kinds = [None], [None]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.string()) for x in ([file] * len(names), names, kinds)], ["file", "name", "kind"]
            )


def require_columns_in_every_file(df: DataFrame, spec: Mapping[str, str], optional: Collection[str], what: str) -> bool:
    """Raise SchemaError if a file of ``df`` lacks a column of ``spec`` that others have, or holds it with another kind.

    A scan takes its schema from one file and would read such a column as
    NULL. Tasks read only the footers, 200 files each, and one row per column
    and kind comes back: 100,000 files take 500 short tasks. False if some
    files can be opened by Spark only, so that the scan has to check them.
    """
    files = df.inputFiles()
    if len(files) < 2:
        return True
    spark = df.sparkSession
    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(1 + len(files) // 200)
    columns = listed.mapInArrow(_footer_columns, "file string, name string, kind string")
    wanted = columns.where(F.col("name").isNull() | F.col("name").isin(*spec))
    found = wanted.groupBy("name", "kind").agg(
        F.count(F.lit(1)).alias("files"), F.min("file").alias("example")).collect()
    seen = [(r["name"], r["kind"], r["files"], r["example"]) for r in found if r["name"] is not None]
    unread = sum(r["files"] for r in found if r["name"] is None)
    for name, kind in spec.items():
        holders = [x for x in seen if x[0] == name]
        lacking = len(files) - unread - sum(x[2] for x in holders)
        if holders and lacking and name not in optional:  # a column in no file comes from the folder names
            raise SchemaError(f"{lacking} of {len(files)} files of {what} lack column {name!r}")
        for _, other, _, example in holders:
            if kind not in (ANY, other):
                raise SchemaError(f"{what} column {name!r} must be of type {kind}, not {other} as in {example}")
    return not unread


def read_table(
    spark: SparkSession,
    path: str,
    spec: Mapping[str, str] | None = None,
    what: str = "input",
    optional: Collection[str] = (),
) -> DataFrame:
    """Read a Parquet file or folder with its stored schema, checking ``spec`` in every file first.

    Integer columns named in ``spec`` that are stored narrower than ``bigint``
    are declared ``bigint`` for a second read, which widens them in the
    reader. ``optional`` names integer columns of ``spec`` that files may lack;
    they read as NULL there. When nothing needs declaring, the first read is
    returned as it is, so a large folder is listed once. Files in a store that
    only Spark can open are checked while they are read.
    """
    first = spark.read.parquet(path)
    if not spec:
        return first
    stored = first.schema
    absent = [name for name in optional if name not in stored.fieldNames()]
    require_columns(stored, {name: kind for name, kind in spec.items() if name not in absent}, what)
    checked = require_columns_in_every_file(first, spec, optional, what)
    widen = {
        name
        for name, kind in spec.items()
        if kind == INTEGER and name not in absent and not isinstance(stored[name].dataType, T.LongType)
    }
    if checked and not widen and not absent:
        return first
    declared = [T.StructField(f.name, T.LongType(), f.nullable) if f.name in widen else f for f in stored.fields]
    declared += [T.StructField(name, T.LongType()) for name in absent]
    if checked:
        return spark.read.schema(T.StructType(declared)).parquet(path)
    needed = [name for name in spec if name not in optional]
    return fail_on_absent(spark.read.schema(mark_absent(T.StructType(declared), needed)).parquet(path), needed, what)


def detection_spec(roles: ColumnRoles = DETECTION_ROLES, extra: Iterable[str] = ()) -> dict[str, str]:
    spec = {roles.id: INTEGER, roles.item: STRING, roles.location: INTEGER}
    for name in (*roles.prefer, *roles.tie_break, *extra):
        spec.setdefault(name, ANY)
    return spec


def read_detections(
    spark: SparkSession,
    path: str,
    roles: ColumnRoles = DETECTION_ROLES,
    extra: Iterable[str] = (),
) -> DataFrame:
    """Read a detection feed (file or folder) and check its role columns.

    Every stored row is returned as stored: repeated, conflicting and late rows
    stay. Extra columns and any column order are accepted.
    """
    return read_table(spark, path, detection_spec(roles, extra), what=f"detections at {path}")


def read_locations(spark: SparkSession, path: str, roles: ColumnRoles = DETECTION_ROLES) -> DataFrame:
    """Read a location registry (file or folder) and check its key and name columns.

    Rows keep their stored order within each file; the position of a row is
    available from ``sightrank.operators.lookup.file_position`` for choosing the
    last name of a repeated key.
    """
    spec = {roles.dim_key: INTEGER, roles.dim_name: STRING}
    return read_table(spark, path, spec, what=f"locations at {path}")


def project(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the columns of ``schema`` in its order, cast to its types."""
    return df.select(*[ref(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
