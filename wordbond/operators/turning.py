"""Decades in which a word's share of all words changed lastingly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DECADES = 4
SHORTEST = 2  # decades between two turning points
_TIE = 1e-9

_CUTS = "array<struct<decade: int, share_before: double, share_after: double>>"


def best_cuts(x: np.ndarray) -> list[int]:
    """Where to cut a series so that squared deviations from the means of its parts, plus a price for each cut, are least.

    The price is twice the noise, as differences between neighbours show it, times
    the logarithm of the length. Of equal results fewest cuts win, then the earliest.
    """
    size = len(x)
    price = np.square(np.diff(x)).sum() / (size - 1) * np.log(size)
    x = x - x.mean()  # keeps the squares small
    sums, squares = np.concatenate([[0.0], np.cumsum(x)]), np.concatenate([[0.0], np.cumsum(x * x)])
    # Cost, cuts and end of the first part of the best division of what begins at each place.
    cost, cuts, first = np.full(size + 1, np.inf), np.full(size + 1, size), np.full(size + 1, size)
    cost[size], cuts[size] = -price, -1
    for i in range(size - SHORTEST, -1, -1):
        ends = np.arange(i + SHORTEST, size + 1)
        spread = squares[ends] - squares[i] - np.square(sums[ends] - sums[i]) / (ends - i)
        total = spread + price + cost[ends]
        tied = ends[total <= total.min() + _TIE]
        end = tied[np.argmin(cuts[tied])]
        cost[i], cuts[i], first[i] = total[end - i - SHORTEST], cuts[end] + 1, end
    found, at = [], first[0]
    while at < size:
        found.append(int(at))
        at = first[at]
    return found


def turning_points(totals: DataFrame, decades: DataFrame) -> DataFrame:
    """``word, decade, share_before, share_after`` from ``decade, word, c`` and ``decade, n``.

    ``decade`` is the first after a lasting change, and the shares are the geometric
    means of c/n in the stretches on both sides. Decades without the word are skipped,
    and words in fewer than four decades have no row. A word's series has one entry for
    each decade, so it is small however large the corpus.
    """
    used = totals.where(F.col("c") > 0).join(decades.where(F.col("n") > 0), "decade")
    entry = F.struct("decade", F.ln(F.col("c") / F.col("n")).alias("x"))
    series = used.groupBy("word").agg(F.array_sort(F.collect_list(entry)).alias("s")).where(F.size("s") >= MIN_DECADES)

    @F.pandas_udf(_CUTS)
    def cut(when: pd.Series, values: pd.Series) -> pd.Series:
        rows = []
        for decade, x in zip(when, values, strict=True):
            places = best_cuts(np.asarray(x))
            bounds = [0, *places, len(x)]
            shares = [float(np.exp(np.mean(x[a:b]))) for a, b in zip(bounds, bounds[1:], strict=False)]
            rows.append(
                [
                    {"decade": int(decade[p]), "share_before": before, "share_after": after}
                    for p, before, after in zip(places, shares, shares[1:], strict=False)
                ]
            )
        return pd.Series(rows, dtype=object)

    return series.select("word", F.inline(cut(F.col("s.decade"), F.col("s.x"))))
