"""Helpers for column names, texts and arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element of an array combined with all before it, as in running sums.

    Every pass combines over twice the distance, so n elements take about log2(n) passes.
    ``combine`` must give the same result however its steps are grouped.
    """
    distances = F.array(*[F.lit(2**i) for i in range(31)])

    def wider(done: Column, distance: Column) -> Column:
        return F.transform(done, lambda x, i: F.when(i >= distance, combine(F.get(done, i - distance), x)).otherwise(x))

    return let(values, lambda v: F.aggregate(F.filter(distances, lambda d: d < F.size(v)), v, wider))
