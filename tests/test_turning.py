"""Turning points against a trial of every division of a series."""

import math
from itertools import combinations

import numpy as np

from wordbond.operators import turning


def every_division(x):
    """The cheapest cuts by the stated rule, trying all of them."""
    k = len(x)
    price = 2 * sum((b - a) ** 2 for a, b in zip(x, x[1:], strict=False)) / (2 * (k - 1)) * math.log(k)
    found = []
    for n in range(k // 2):
        for cuts in combinations(range(2, k - 1), n):
            bounds = [0, *cuts, k]
            parts = [x[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
            if all(len(p) >= 2 for p in parts):
                cost = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + price * n
                found.append((round(cost, 8), n, list(cuts)))
    return min(found)[2]


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(3)
    series = [rng.normal(0, 0.3, k) + rng.choice([0, 2, 4], 3)[np.arange(k) * 3 // k] for k in range(4, 11) for _ in range(12)]
    series += [np.zeros(6), np.array([1.0, 1, 1, 1, 5, 5, 5, 5])]
    cuts = [turning.best_cuts(x) for x in series]
    assert cuts == [every_division(x.tolist()) for x in series]
    assert any(len(c) > 1 for c in cuts) and [] in cuts


def test_turning_points(spark):
    shares = [10, 11, 10, 11, 10, 80, 81, 80, 82, 80]
    rows = [(1900 + 10 * i, "radio", c) for i, c in enumerate(shares)] + [(1900 + 10 * i, "rare", 5) for i in range(3)]
    totals = spark.createDataFrame([*rows, (2000, "radio", 0)], "decade int, word string, c long")
    for factor in (1, 7):  # a larger corpus in one decade changes nothing
        grown = totals.selectExpr("decade", "word", f"if(decade = 1930, c * {factor}, c) AS c")
        decades = spark.createDataFrame([(1900 + 10 * i, 1000 * (factor if i == 3 else 1)) for i in range(11)], "decade int, n long")
        (row,) = turning.turning_points(grown, decades).collect()
        assert (row.word, row.decade) == ("radio", 1950)
        assert math.isclose(row.share_before, math.prod(shares[:5]) ** 0.2 / 1000)
        assert math.isclose(row.share_after, math.prod(shares[5:]) ** 0.2 / 1000)
    assert turning.turning_points(totals.limit(0), decades).count() == 0
