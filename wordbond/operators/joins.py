"""An equi-join that spreads very frequent keys over several tasks.

A plain shuffle join sends every row of one key to one task, so a key that
holds a third of the rows of the large side makes one task do a third of the
work. Here each such key is split: its rows on the large side go to one of
``splits`` sub-keys chosen by a hash of another column, and its row on the
small side is copied once per sub-key. Keys below the threshold join as usual
with sub-key 0. The sub-key is a pure function of the row, so a recomputed
task gets the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent keys up to this number are sent to every task; more are joined by shuffle.
BROADCAST_KEYS = 1_000_000

# A key with more rows than this on the large side is split.
ROWS_PER_JOIN_TASK = 2_000_000


def hot_keys(
    big: DataFrame, keys: list[str], rows_per_task: int = ROWS_PER_JOIN_TASK, rows_col: str | None = None
) -> DataFrame:
    """``keys, splits`` for keys holding more than ``rows_per_task`` rows of ``big``.

    A partial aggregate; the result has at most rows(big) / rows_per_task rows.
    When ``big`` has been counted before, ``rows_col`` says how many rows each of its rows stands for.
    """
    rows = F.count(F.lit(1)) if rows_col is None else F.sum(rows_col)
    counted = big.groupBy(*keys).agg(rows.alias("_rows"))
    return splits_for(counted, keys, "_rows", rows_per_task)


def splits_for(counts: DataFrame, keys: list[str], rows_col: str, rows_per_task: int = ROWS_PER_JOIN_TASK) -> DataFrame:
    """``keys, splits`` from a table of per-key row counts."""
    return counts.where(F.col(rows_col) > rows_per_task).select(
        *keys, F.ceil(F.col(rows_col) / F.lit(rows_per_task)).cast("int").alias("splits")
    )


def spread_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    spread_by: str,
    hot: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join ``big`` to ``small`` on ``keys``, splitting the keys listed in ``hot``.

    ``hot`` (``keys, splits``) is small by construction. It is counted first:
    without frequent keys this is a plain join, and otherwise the table is
    broadcast, so that the large side is shuffled once, on the split keys.
    ``small`` must hold at most one row per key.
    """
    if how not in ("inner", "left"):
        raise ValueError("spread_join supports inner and left joins")
    frequent = hot.count()
    if not frequent:
        return big.join(small, keys, how)
    tag = hot.select(*keys, F.col("splits").alias("_splits"))
    if frequent <= BROADCAST_KEYS:
        tag = F.broadcast(tag)
    salt = F.when(F.col("_splits").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(spread_by), F.col("_splits")))
    left = big.join(tag, keys, "left").withColumn("_salt", salt.cast("int")).drop("_splits")
    copies = F.sequence(F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - 1)
    right = small.join(tag, keys, "left").withColumn("_salt", F.explode(copies)).drop("_splits")
    return left.join(right, [*keys, "_salt"], how).drop("_salt")
