"""sightrank: find the most frequent detected items, per location and overall.

A set of DataFrame operators and jobs for a feed of object detections made by
fixed cameras. Detection ids repeat and their copies conflict, so every job
first keeps one well-defined survivor per id, then counts, ranks, and attaches
location names from a registry whose keys may repeat. Everything is expressed
with the DataFrame API so Catalyst plans the scans, shuffles and joins.
"""

from sightrank.roles import DETECTION_ROLES, STUB_ROLES, ColumnRoles

__version__ = "0.1.0"

__all__ = ["ColumnRoles", "DETECTION_ROLES", "STUB_ROLES", "__version__"]
