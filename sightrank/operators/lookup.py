"""Dimension lookup: one name per key, attached to facts by a left join.

A registry may deliver a key several times, renamed or with a NULL name. The
name on the key's last row wins, even when it is NULL, so rows never multiply
in a join. "Last" is file order: (file path, row index in the file), taken
from the scan's ``_metadata``; callers with other inputs pass an ordering
column instead.

Joins never use a name as a key, so two ids sharing a name stay apart. A NULL
fact key matches nothing and gets a NULL name, like any unknown key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightrank.functions.columns import ref
from sightrank.sources.parquet import SchemaError, is_integral

_POS = "__sightrank_pos"
_KEY = "__sightrank_key"


def file_position() -> Column:
    """Position of a row in its input: (file path, row index). Needs a direct Parquet scan."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def check_join_keys(left: T.DataType, right: T.DataType, what: str = "join key") -> None:
    """Integer keys of any width join; any other mismatch is an error, never a silent cast."""
    if is_integral(left) and is_integral(right):
        return
    if left != right:
        raise SchemaError(
            f"{what} types differ: {left.simpleString()} against {right.simpleString()}; "
            "convert one side explicitly"
        )


def latest_names(
    dim: DataFrame,
    key: str,
    name: str,
    *,
    position: Column | None = None,
    only_keys: DataFrame | None = None,
    broadcast_keys: bool = False,
) -> DataFrame:
    """One row per distinct ``key`` with the name on its last row.

    ``only_keys`` (one column of keys) restricts the registry to the keys a
    result needs before aggregating; set ``broadcast_keys`` when its size is
    bounded, for example by a top-X cut.
    """
    pos = position if position is not None else file_position()
    try:
        rows = dim.select(ref(key).alias(key), ref(name).alias(name), pos.alias(_POS))
    except AnalysisException as err:
        raise ValueError(
            "the registry's row order is unknown: read it straight from Parquet, "
            "or pass position= with a column that orders its rows"
        ) from err
    if only_keys is not None:
        wanted = only_keys.select(only_keys.columns[0]).withColumnRenamed(only_keys.columns[0], _KEY)
        check_join_keys(dim.schema[key].dataType, wanted.schema[_KEY].dataType)
        if broadcast_keys:
            wanted = F.broadcast(wanted)
        rows = rows.join(wanted, ref(key) == F.col(_KEY), "left_semi")
    return rows.groupBy(ref(key)).agg(F.max_by(ref(name), F.col(_POS)).alias(name))


def attach_names(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    name: str,
    out_name: str,
    *,
    broadcast_lookup: bool = False,
) -> DataFrame:
    """Left join: every fact row once, plus ``out_name`` from a key-unique ``lookup``.

    ``broadcast_lookup`` is for lookups whose size is bounded by the caller;
    otherwise Spark picks the join, and adaptive execution turns it into a
    broadcast at run time when the lookup turns out small.
    """
    check_join_keys(facts.schema[fact_key].dataType, lookup.schema[lookup_key].dataType)
    side = lookup.select(ref(lookup_key).cast("bigint").alias(_KEY), ref(name).alias(out_name))
    if broadcast_lookup:
        side = F.broadcast(side)
    return facts.join(side, ref(fact_key).cast("bigint") == F.col(_KEY), "left").drop(_KEY)
