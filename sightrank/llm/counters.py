"""Counter arrays of a fixed size, filled by every task and added up by Spark."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Counters that travel in one row.
CHUNK = 1 << 16
MOST = np.iinfo(np.uint32).max


def packed(counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The numbers and contents of a task's chunks."""
    rows = [zlib.compress(counts[i : i + CHUNK].astype("<u4").tobytes(), 1) for i in range(0, len(counts), CHUNK)]
    return pa.array(np.arange(len(rows), dtype=np.int32)), pa.array(rows, pa.binary())


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        keys = [batch.column(c).slice(0, 1) for c in ("chunk", "salt")]
        for row in batch.column("counts"):
            more = np.frombuffer(zlib.decompress(row.as_py()), "<u4")
            total = np.minimum(total + more.astype(np.uint64), MOST)
    yield pa.RecordBatch.from_arrays([*keys, pa.array([zlib.compress(total.astype("<u4").tobytes(), 1)], pa.binary())], ["chunk", "salt", "counts"])


def total_counts(chunks: DataFrame, size: int) -> np.ndarray:
    """The sum of all tasks' counters, from ``(chunk, counts)``. Its size doesn't depend on the input's."""
    for salts in (64, 1):  # the chunks of many tasks meet in two steps
        salted = chunks.select("chunk", F.pmod(F.xxhash64("counts"), F.lit(salts)).cast("int").alias("salt"), "counts")
        chunks = salted.groupBy("chunk", "salt").applyInArrow(_add, "chunk int, salt int, counts binary")
    total = np.zeros(size)
    for chunk, counts in chunks.select("chunk", "counts").collect():
        total[chunk * CHUNK : (chunk + 1) * CHUNK] = np.frombuffer(zlib.decompress(counts), "<u4")
    return total
