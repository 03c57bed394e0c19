"""Safe column references for arbitrary column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ref(name: str) -> Column:
    """A column by its literal name, even one holding dots or backticks (``a.b``)."""
    return F.col("`" + name.replace("`", "``") + "`")
