"""Column roles: which input column plays which part in a job (id, item, location, ...).

Binding columns by role lets every operator and job run on any fact table and
dimension table pair, for example order lines ranked by return flag and
supplier instead of detections ranked by item and location.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ColumnRoles:
    """Names of the columns a job reads and writes.

    ``prefer`` lists the columns that decide which copy of a repeated id
    survives, before item and location; ``tie_break`` lists the columns used
    after them. All of them sort ascending with NULLs last.
    """

    id: str = "detection_oid"
    item: str = "item_name"
    location: str = "geographical_location_oid"
    dim_key: str = "geographical_location_oid"
    dim_name: str = "geographical_location"
    out_location: str = "geographical_location"
    out_rank: str = "item_rank"
    out_item: str = "item_name"
    prefer: tuple[str, ...] = ("timestamp_detected",)
    tie_break: tuple[str, ...] = ("video_camera_oid",)

    def survivor_order(self) -> list[str]:
        """Columns that order the copies of one id; the first copy survives."""
        order: list[str] = []
        for name in (*self.prefer, self.item, self.location, *self.tie_break):
            if name not in order:
                order.append(name)
        return order

    def fact_columns(self) -> list[str]:
        """Every fact column a job needs: the id, the pair and the survivor order."""
        cols = [self.id]
        for name in self.survivor_order():
            if name not in cols:
                cols.append(name)
        return cols

    def with_names(self, **changes: object) -> "ColumnRoles":
        return replace(self, **changes)


# The full detection feed: the earliest delivery of an id survives.
DETECTION_ROLES = ColumnRoles()

# The three-column feed: no timestamp and no camera, so item then location decide.
STUB_ROLES = ColumnRoles(prefer=(), tie_break=())
