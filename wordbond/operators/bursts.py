"""Periods in which a 2-gram was suddenly in fashion.

A 2-gram is either in its normal state, where its share of all 2-grams is its
average share p, or in a burst, where the share is q = 2p/(1 + p). The cheapest
course of states through its years holds; starting a burst costs ln T more, with T
the number of years. Against a normal year, a burst year gains r ln 2 - d ln(1 + p),
with r the year's count of the 2-gram and d that of all. So only years with r > 0
can open or close a burst, and years without records just cost d ln(1 + p) each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RUNS = "array<struct<start_year: int, end_year: int, match_count: bigint, weight: double>>"


def cheapest_bursts(counts: list, totals: list, before: list, place: list, corpus: float, years: int) -> list[list[tuple[int, int]]]:
    """For each series the first and last position of each burst, all series side by side.

    ``counts`` and ``totals`` are r and d of a series' years, ``before`` is the sum of d
    over all earlier years, and ``place`` is the number of the year.
    """
    width = max(map(len, counts), default=0)
    table = np.zeros((4, len(counts), width))
    for i, rows in enumerate(zip(counts, totals, before, place, strict=True)):
        table[:, i, : len(rows[0])] = rows
    r, d, earlier, number = table
    used = np.arange(width) < np.array([len(c) for c in counts])[:, None]
    price = np.log1p(r.sum(axis=1) / corpus)
    start = np.log(years)
    # Value and burst years of the best course that is normal, or in a burst, at the year before.
    normal, normal_years = np.zeros(len(counts)), np.zeros(len(counts))
    burst, burst_years = np.full(len(counts), -np.inf), np.zeros(len(counts))
    goes_on, ended = np.zeros((2, len(counts), width), bool)
    for i in range(width):
        gap = price * (earlier[:, i] - earlier[:, i - 1] - d[:, i - 1]) if i else 0.0
        skipped = number[:, i] - number[:, i - 1] - 1 if i else 0.0
        on, on_years = burst - gap, burst_years + skipped
        new = normal - start
        goes_on[:, i] = (on > new) | ((on == new) & (on_years < normal_years))
        value = np.where(goes_on[:, i], on, new) + r[:, i] * np.log(2) - d[:, i] * price
        length = np.where(goes_on[:, i], on_years, normal_years) + 1
        better = (value > normal) | ((value == normal) & (length < normal_years))
        ended[:, i] = better & used[:, i]
        normal, normal_years = np.where(ended[:, i], value, normal), np.where(ended[:, i], length, normal_years)
        burst, burst_years = value, length
    results = []
    for row_on, row_ended, size in zip(goes_on, ended, map(len, counts), strict=True):
        runs, i = [], size - 1
        while i >= 0:
            if row_ended[i]:
                last = i
                while row_on[i]:
                    i -= 1
                runs.append((i, last))
            i -= 1
        results.append(runs[::-1])
    return results


def pair_bursts(series: DataFrame) -> DataFrame:
    """``ngram, start_year, end_year, match_count, weight`` for every burst of ``ngram, year, match_count``.

    ``weight`` is what the burst gains against the normal state. Negative counts are 0.
    ``series`` is read twice, so it should be a saved table. A series is one row of at
    most one entry for each year.
    """
    used = series.where(F.col("match_count") > 0)
    by_year = used.groupBy("year").agg(F.sum("match_count").alias("d"))
    # One row for each year, so the windows over all of them are small.
    order = Window.orderBy("year")
    calendar = by_year.select(
        "year", "d", (F.sum("d").over(order) - F.col("d")).alias("before"), F.row_number().over(order).alias("place"),
        F.sum("d").over(Window.partitionBy()).alias("corpus"), F.count(F.lit(1)).over(Window.partitionBy()).alias("years"),
    )
    entry = F.struct("year", "match_count", "d", "before", "place")
    grouped = used.join(F.broadcast(calendar), "year").groupBy("ngram").agg(
        F.array_sort(F.collect_list(entry)).alias("s"), F.first("corpus").alias("corpus"), F.first("years").alias("years")
    )

    @F.pandas_udf(_RUNS)
    def runs(year: pd.Series, r: pd.Series, d: pd.Series, before: pd.Series, place: pd.Series, corpus: pd.Series, years: pd.Series) -> pd.Series:
        if not len(r):
            return pd.Series([], dtype=object)
        found = cheapest_bursts(list(r), list(d), list(before), list(place), float(corpus.iloc[0]), int(years.iloc[0]))
        rows = []
        for i, spans in enumerate(found):
            price = np.log1p(r.iloc[i].sum() / corpus.iloc[0])
            rows.append([])
            for a, b in spans:
                count = int(r.iloc[i][a : b + 1].sum())
                spent = price * float(before.iloc[i][b] + d.iloc[i][b] - before.iloc[i][a])
                rows[-1].append({"start_year": int(year.iloc[i][a]), "end_year": int(year.iloc[i][b]), "match_count": count, "weight": count * np.log(2) - spent})
        return pd.Series(rows)

    columns = [F.col(f"s.{c}") for c in ("year", "match_count", "d", "before", "place")]
    return grouped.select("ngram", F.inline(runs(*columns, "corpus", "years")))
