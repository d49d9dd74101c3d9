"""A reproducible shuffle of a table into shards, computed from row numbers.

Rows are numbered along a sort by their own values. A Feistel network over
the two coordinates of a grid just large enough for all numbers permutes the
grid; a number that lands outside the table is walked on along its cycle until
it lands inside, which leaves a permutation of exactly the row numbers. Shard
and slot of a row are the remainder and quotient of its permuted number, so
they can be computed, and undone, for any row without looking at another.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordbond.llm.columns import free_name
from wordbond.session import materialize

ROUNDS = 6
_POSITION_BITS = 33  # monotonically_increasing_id() holds the row's place in its task in the low 33 bits


def numbered(df: DataFrame, order_by: list[str], name: str = "row_number") -> DataFrame:
    """``df`` with gapless global row numbers from 0 along ``order_by``, saved as a table.

    Rows that tie on ``order_by`` are numbered in the order in which they are
    read; they spread over tasks like any others. A column called ``name`` is
    replaced.
    """
    columns = [c for c in df.columns if c != name]
    tie = free_name(df, "_tie")
    place = free_name(df, "_place")
    ordered = df.withColumn(tie, F.monotonically_increasing_id()).orderBy(*order_by, tie)
    saved = materialize(ordered.select(*columns, F.monotonically_increasing_id().alias(place)), "numbered-rows")
    task = F.shiftright(place, _POSITION_BITS)
    # One row for each task of the sort, so small enough to sum in order and to broadcast.
    sizes = saved.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("_task").alias("_at"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    number = F.col("_start") + F.col(place).bitwiseAND((1 << _POSITION_BITS) - 1)
    return saved.join(F.broadcast(starts), task == F.col("_at")).select(*columns, number.alias(name))


def _grid(total: int) -> tuple[int, int, int]:
    """Sides of the smallest near-square grid for ``total`` numbers, and the steps a walk may take.

    Fewer cells than one side lie outside the table, so a walk almost never
    leaves it twice; 24 steps are beyond reach for any table.
    """
    a = max(1, isqrt(max(0, total - 1)) + 1)
    b = max(1, -(-total // a))
    return a, b, min(a * b - total, 24)


def _walk(number: Column, total: int, once) -> Column:
    _, _, steps = _grid(total)
    inside = lambda x: x < F.lit(total)
    moved = F.aggregate(
        F.sequence(F.lit(0), F.lit(steps)),
        once(number),
        lambda x, _: F.when(inside(x), x).otherwise(once(x)),
    )
    return F.when(number.isNull() | inside(moved), moved).otherwise(F.raise_error(F.lit("walk did not return")).cast("long"))


def _mix(value: Column, seed: int, i: Column, side: int) -> Column:
    return F.pmod(F.xxhash64(value, F.lit(seed), i), F.lit(side).cast("long"))


def permuted(number: Column, total: int, seed: int) -> Column:
    """Where the shuffle puts row ``number`` of ``total``: a permutation of 0 to ``total`` - 1."""
    a, b, _ = _grid(total)

    def once(x: Column) -> Column:
        start = F.struct(F.floor(x / F.lit(b)).cast("long").alias("l"), F.pmod(x, F.lit(b).cast("long")).alias("r"))

        def turn(s: Column, i: Column) -> Column:
            left = F.when(i % 2 == 0, F.pmod(s.l + _mix(s.r, seed, i, a), F.lit(a).cast("long"))).otherwise(s.l)
            right = F.when(i % 2 == 1, F.pmod(s.r + _mix(s.l, seed, i, b), F.lit(b).cast("long"))).otherwise(s.r)
            return F.struct(left.alias("l"), right.alias("r"))

        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s.l * F.lit(b).cast("long") + s.r)

    return _walk(number.cast("long"), total, once)


def unpermuted(place: Column, total: int, seed: int) -> Column:
    """The row number that :func:`permuted` puts at ``place``."""
    a, b, _ = _grid(total)

    def once(x: Column) -> Column:
        start = F.struct(F.floor(x / F.lit(b)).cast("long").alias("l"), F.pmod(x, F.lit(b).cast("long")).alias("r"))

        def turn(s: Column, i: Column) -> Column:
            left = F.when(i % 2 == 0, F.pmod(s.l - _mix(s.r, seed, i, a), F.lit(a).cast("long"))).otherwise(s.l)
            right = F.when(i % 2 == 1, F.pmod(s.r - _mix(s.l, seed, i, b), F.lit(b).cast("long"))).otherwise(s.r)
            return F.struct(left.alias("l"), right.alias("r"))

        back = F.sequence(F.lit(ROUNDS - 1), F.lit(0), F.lit(-1))
        return F.aggregate(back, start, turn, lambda s: s.l * F.lit(b).cast("long") + s.r)

    return _walk(place.cast("long"), total, once)


def shuffled_shards(df: DataFrame, order_by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``row_number``, ``shard`` and ``slot``; shard sizes differ by one row at most.

    The result depends only on the rows, ``shards`` and ``seed``, not on files
    or partitions, if ``order_by`` tells all different rows apart. Columns of
    those three names are replaced. An empty table gives an empty result.
    """
    rows = numbered(df, order_by)
    total = rows.count()
    place = free_name(df, "_shuffled")
    placed = rows.withColumn(place, permuted(F.col("row_number"), total, seed))
    return (
        placed.withColumn("shard", F.pmod(place, F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col(place) / F.lit(shards)).cast("long"))
        .drop(place)
    )
