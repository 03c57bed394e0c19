"""Total orders used for survivor choice and ranking.

Spark sorts ascending with NULLs first by default; every order here spells
out NULLs last so that a NULL item or location never wins a tie. Strings
compare by their UTF-8 bytes, which is code-point order: case, spaces and
Unicode normal form all matter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column

from sightrank.functions.columns import ref


def ascending(names: Iterable[str]) -> list[Column]:
    return [ref(n).asc_nulls_last() for n in names]


def by_count_then(count_col: str, names: Iterable[str]) -> list[Column]:
    """Count descending, then the given columns ascending, NULLs last."""
    return [ref(count_col).desc_nulls_last(), *ascending(names)]
