"""Approximate answers in bounded memory: distinct counts, quantiles, heavy hitters.

Each uses a mergeable summary: HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles, and partial sums for frequent tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.operators.text import word_count
from wordbond.session import materialize


def approx_distinct_per_group(df: DataFrame, group: str, key_col: str, rsd: float = 0.03, name: str = "approx") -> DataFrame:
    """Estimated number of distinct ``key_col`` values per group (HyperLogLog++)."""
    return df.groupBy(group).agg(F.approx_count_distinct(key_col, rsd).cast("double").alias(name))


def score_quantiles(scores: DataFrame, group: str = "decade", accuracy: int = 10_000) -> DataFrame:
    """``decade, pairs, q50, q90, q99`` of the scores of each group.

    ``percentile_approx`` returns values present in the data whose rank is
    within ``1 / accuracy`` of the target rank.
    """
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return scores.groupBy(group).agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q")).select(
        group, "pairs", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99")
    )


def frequent_tokens(lines: DataFrame, text_col: str = "value", support: float = 0.00075) -> DataFrame:
    """``word, approx_total``: tokens that hold at least the share ``support`` of all tokens.

    The totals are exact. Each task adds up its own tokens before the shuffle, in
    memory that Spark bounds by spilling, so a very frequent token is one row of a task.
    """
    totals = materialize(word_count(lines, text_col), "token-totals")
    every = totals.agg(F.sum("total")).first()[0] or 0
    return totals.where(F.col("total") >= every * support).select("word", F.col("total").cast("double").alias("approx_total"))
