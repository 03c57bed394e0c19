"""Seeded, repeatable table transformations: key samples, pool draws, duplicate injection.

Every draw is a seeded MD5 hash of a value (``functions.hashing``), never
``rand()``, so results are the same on every retry and every partitioning.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightrank.functions.columns import ref
from sightrank.functions.hashing import DEFAULT_SEED, seeded_hash
from sightrank.functions.ordering import ascending
from sightrank.operators.numbering import number_rows
from sightrank.operators.ranking import SINGLE_TASK_TOP_X, top_x
from sightrank.sources.tables import checkpoint_root

_H = "__sightrank_h"
_IDX = "__sightrank_idx"
_P = "__sightrank_p"
_DP = "__sightrank_donor_p"
_DID = "__sightrank_donor_id"


def sample_distinct_keys(
    df: DataFrame, key: str, k: int, *, tag: str = "pool", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Exactly ``k`` distinct non-NULL keys: those with the smallest ``H(tag, key)``, ties by key.

    Raises ValueError when fewer than ``k`` distinct keys exist.
    """
    if isinstance(k, bool) or not isinstance(k, int) or k < 0:
        raise ValueError(f"k must be a non-negative integer, not {k!r}")
    keys = df.select(ref(key).cast("bigint").alias(key)).where(ref(key).isNotNull()).distinct()
    hashed = keys.withColumn(_H, seeded_hash(tag, ref(key), seed))
    chosen = top_x(hashed, [F.col(_H).asc(), ref(key).asc()], k, _IDX).select(ref(key))
    # Fixed in the checkpoint folder: the check and every later use read the same k rows.
    checkpoint_root(df.sparkSession)
    chosen = chosen.checkpoint(eager=True)
    found = chosen.count()
    if found < k:
        raise ValueError(f"asked for {k} distinct {key} values, but the input holds only {found}")
    return chosen


def assign_from_pool(
    facts: DataFrame,
    pool: DataFrame,
    fact_id: str,
    target: str,
    *,
    tag: str = "pick",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replace ``target`` in every fact row by a pool member, drawn by ``H(tag, fact_id)``.

    The pool (one key column) is indexed 0..k-1 in ascending key order; a row
    takes the member at ``H(tag, id) mod k``, so copies of one id agree and
    every new value is a pool member. Row count and other columns are kept.
    """
    key = pool.columns[0]
    k = pool.count()
    if k == 0:
        raise ValueError("the pool is empty")
    if k <= SINGLE_TASK_TOP_X:
        indexed = pool.select(
            (F.row_number().over(Window.orderBy(ref(key).asc())) - 1).alias(_IDX),
            ref(key).alias(_DID),
        )
        indexed = F.broadcast(indexed)
    else:
        indexed = number_rows(pool, [ref(key).asc()], _IDX).select(
            (F.col(_IDX) - 1).alias(_IDX), ref(key).alias(_DID)
        )
    drawn = facts.withColumn(_IDX, F.pmod(seeded_hash(tag, ref(fact_id), seed), F.lit(k)))
    joined = drawn.join(indexed, _IDX)
    target_type = facts.schema[target].dataType
    return joined.select(
        *[F.col(_DID).cast(target_type).alias(c) if c == target else ref(c) for c in facts.columns]
    )


def keep_count(n: int, ratio: float) -> int:
    """How many of ``n`` rows keep their own id: ``max(1, floor(n * (1 - ratio)))``, exactly."""
    r = Fraction(str(ratio))
    if r < 0 or r > 1:
        raise ValueError(f"duplicate ratio must lie in [0, 1], not {ratio!r}")
    return max(1, int(n * (1 - r)))


def inject_duplicates(
    df: DataFrame, id_col: str, ratio: float, *, tag: str = "dup", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Make ``ratio`` of the rows reuse the id of another row; other columns stay.

    Rows are numbered ``p`` = 0..N-1 by ascending ``H(tag, id)``, ties by id.
    The first ``u = keep_count(N, ratio)`` keep their id; any other row takes
    the id of row ``H(tag, p) mod u``. The result has N rows and exactly u
    distinct ids when the input ids are distinct. Only the re-keyed rows
    join with the donors; both sides of that join spread evenly by position.
    """
    keep_count(0, ratio)
    hashed = df.withColumn(_H, seeded_hash(tag, ref(id_col), seed))
    numbered = number_rows(hashed, [*ascending([_H]), *ascending([id_col])], _P).withColumn(
        _P, F.col(_P) - 1
    )
    # The numbered rows sit in the checkpoint folder: counting them re-reads no input.
    u = keep_count(numbered.count(), ratio)
    keepers = numbered.where(F.col(_P) < u)
    donors = keepers.select(F.col(_P).alias(_DP), ref(id_col).alias(_DID))
    movers = numbered.where(F.col(_P) >= u).withColumn(
        _DP, F.pmod(seeded_hash(tag, F.col(_P), seed), F.lit(u))
    )
    moved = movers.join(donors, _DP).withColumn(id_col, F.col(_DID).cast(df.schema[id_col].dataType))
    cols = [ref(c) for c in df.columns]
    return keepers.select(*cols).unionByName(moved.select(*cols))
