"""A seeded, partition-independent hash for repeatable draws.

``H(tag, v)`` is the integer whose hexadecimal digits are the first 15 of the
lower-case MD5 digest of ``'<seed>:<tag>:<v>'``, with ``v`` written in decimal.
It is a non-negative 60-bit value, the same on every retry and every
partitioning, and easy to restate in SQL engines that have ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(tag: str, value: Column, seed: int = DEFAULT_SEED) -> Column:
    text = F.concat(F.lit(f"{seed}:{tag}:"), value.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
