"""Parquet sources and sinks: validated reads, overwriting writes, time-ordered writes."""

from sightrank.sources.parquet import (
    DETECTIONS_SCHEMA,
    LOCATIONS_SCHEMA,
    STUBS_SCHEMA,
    SchemaError,
    read_detections,
    read_locations,
    read_table,
    require_columns,
)
from sightrank.sources.sinks import write_overwrite, write_time_ordered
from sightrank.sources.tables import shared_scratch_path, table_path

__all__ = [
    "DETECTIONS_SCHEMA",
    "LOCATIONS_SCHEMA",
    "STUBS_SCHEMA",
    "SchemaError",
    "read_detections",
    "read_locations",
    "read_table",
    "require_columns",
    "shared_scratch_path",
    "table_path",
    "write_overwrite",
    "write_time_ordered",
]
