"""Collocation scores of a word pair as column expressions.

Both scores take, within one decade, the pair count ``c12``, the pooled totals
of its two words ``c1`` and ``c2`` and the decade total ``n``.

``dunning`` is the log-likelihood ratio of Dunning (1993), -2 log lambda,
computed in log space with 0 ln 0 = 0. It is symmetric in the two words and
non-negative.

``as_coded`` is an older variant of the score, kept so that results can be
compared with top lists published with it. It takes ``a`` as the
total of whichever word sorts first by UTF-8 bytes and ``b`` as the other's,
uses ``c12 / n`` where the published formula has ``c12 / c1``, and forms each
binomial likelihood in linear space before its logarithm, so likelihoods can
underflow to 0 (and then count as 0). It is not simplified algebraically:
where it underflows depends on the exact operations.

Counts may be negative. Where a score then divides by zero, it is infinite or
NaN, or NULL where it takes the logarithm of a negative number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METHODS = ("dunning", "as_coded")


def _d(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _xlogy(k: Column, x: Column) -> Column:
    """k * ln(x), taking 0 * ln(0) as 0."""
    return F.when(k == 0, F.lit(0.0)).otherwise(k * F.ln(x))


def _ratio(x: Column, y: Column) -> Column:
    """x / y; dividing by zero gives an infinity, or NaN for 0 / 0, instead of an error."""
    by_zero = F.when(x > 0, F.lit(float("inf"))).when(x < 0, F.lit(float("-inf"))).otherwise(F.lit(float("nan")))
    return F.when(y != 0, x / y).otherwise(by_zero)


def dunning(c1="c1", c2="c2", c12="c12", n="n") -> Column:
    """-2 log lambda for the pair, in double precision.

    With p = c2/n, p1 = c12/c1 and p2 = (c2 - c12)/(n - c1), -2 log lambda is
    -2 [l(c12, c1, p) + l(c2 - c12, n - c1, p) - l(c12, c1, p1) - l(c2 - c12, n - c1, p2)]
    for l(k, m, x) = k ln x + (m - k) ln(1 - x). Expanded, this is exactly the
    G statistic of the 2x2 table of the pair, 2 sum k ln(k / E), which is what
    is evaluated here: each term is small, so nothing cancels between
    log-likelihoods of the size of n, and the result keeps full precision.
    """
    c1, c2, c12, n = _d(c1), _d(c2), _d(c12), _d(n)
    cells = [
        (c12, c1, c2),
        (c1 - c12, c1, n - c2),
        (c2 - c12, n - c1, c2),
        (n - c1 - c2 + c12, n - c1, n - c2),
    ]
    total = None
    for k, row, col in cells:
        term = _xlogy(k, _ratio(k * n, row * col))
        total = term if total is None else total + term
    return F.lit(2.0) * total


def _as_coded_terms(w1, w2, c1, c2, c12, n) -> list[Column]:
    w1 = F.col(w1) if isinstance(w1, str) else w1
    w2 = F.col(w2) if isinstance(w2, str) else w2
    first_sorts_first = w1 <= w2
    a = F.when(first_sorts_first, _d(c1)).otherwise(_d(c2))
    b = F.when(first_sorts_first, _d(c2)).otherwise(_d(c1))
    c12, n = _d(c12), _d(n)
    p = _ratio(b, n)
    p1 = _ratio(c12, n)
    p2 = _ratio(b - c12, n - a)

    def likelihood(k: Column, m: Column, x: Column) -> Column:
        return F.pow(x, k) * F.pow(F.lit(1.0) - x, m - k)

    return [
        likelihood(c12, a, p),
        likelihood(b - c12, n - a, p),
        likelihood(c12, a, p1),
        likelihood(b - c12, n - a, p2),
    ]


def as_coded(w1="w1", w2="w2", c1="c1", c2="c2", c12="c12", n="n") -> Column:
    """The ``as_coded`` score, underflow included."""

    def g(lik: Column) -> Column:
        return F.when(lik == 0.0, F.lit(0.0)).otherwise(F.ln(lik))

    l1, l2, l3, l4 = _as_coded_terms(w1, w2, c1, c2, c12, n)
    return g(l1) + g(l2) - g(l3) - g(l4)


def as_coded_underflows(w1="w1", w2="w2", c1="c1", c2="c2", c12="c12", n="n") -> Column:
    """True when at least one of the four likelihoods of ``as_coded`` is exactly 0."""
    terms = _as_coded_terms(w1, w2, c1, c2, c12, n)
    out = terms[0] == 0.0
    for t in terms[1:]:
        out = out | (t == 0.0)
    return out


def score(method: str, w1="w1", w2="w2", c1="c1", c2="c2", c12="c12", n="n") -> Column:
    if method == "dunning":
        return dunning(c1, c2, c12, n)
    if method == "as_coded":
        return as_coded(w1, w2, c1, c2, c12, n)
    raise ValueError(f"unknown score method {method!r}; use one of {METHODS}")


def defined(value: Column | str) -> Column:
    """The value, or NULL where it is infinite or NaN."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < float("inf"), value)


def association_measures() -> dict[str, Column]:
    """Six measures of how strongly the two words of a pair belong together, by name."""
    c1, c2, c12, n = _d("c1"), _d("c2"), _d("c12"), _d("n")
    return {
        "frequency": c12,
        "pmi": F.log2(c12 * n / (c1 * c2)),
        "t_score": (c12 - _ratio(c1 * c2, n)) / F.sqrt(c12),
        "dice": 2 * c12 / (c1 + c2),
        "dunning": dunning(),
        "as_coded": as_coded(),
    }
