"""Scoring pairs and comparing the two scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.functions import scores as S


def score_pairs(pairs: DataFrame, method: str = "dunning", keep_words: bool = False) -> DataFrame:
    """``decade, ngram, score`` for every pair whose two word totals are positive."""
    scored = pairs.where((F.col("c1") > 0) & (F.col("c2") > 0)).withColumn("score", S.score(method))
    cols = ["decade", "ngram", "w1", "w2", "score"] if keep_words else ["decade", "ngram", "score"]
    return scored.select(*cols)


def underflow_share(pairs: DataFrame) -> DataFrame:
    """Per decade, how many ``as_coded`` scores have a likelihood that underflowed to 0."""
    flagged = pairs.where((F.col("c1") > 0) & (F.col("c2") > 0)).select(
        "decade", S.as_coded_underflows().alias("_u")
    )
    return (
        flagged.groupBy("decade")
        .agg(F.count(F.lit(1)).alias("pairs"), F.sum(F.col("_u").cast("bigint")).alias("underflowed"))
        .select("decade", "pairs", "underflowed", (F.col("underflowed") / F.col("pairs")).alias("share"))
    )


def method_agreement(top_a: DataFrame, top_b: DataFrame, name_a: str = "dunning", name_b: str = "as_coded") -> DataFrame:
    """Per decade, the rows of two top lists, the n-grams they share and their Jaccard index."""
    a = top_a.select("decade", "ngram", F.lit(1).alias("_a"), F.lit(0).alias("_b"))
    b = top_b.select("decade", "ngram", F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    per_ngram = a.unionByName(b).groupBy("decade", "ngram").agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"))
    ra, rb = f"{name_a}_rows", f"{name_b}_rows"
    return (
        per_ngram.groupBy("decade")
        .agg(
            F.sum("_a").cast("bigint").alias(ra),
            F.sum("_b").cast("bigint").alias(rb),
            F.sum(F.col("_a") * F.col("_b")).cast("bigint").alias("shared"),
        )
        .select("decade", ra, rb, "shared", (F.col("shared") / (F.col(ra) + F.col(rb) - F.col("shared"))).alias("jaccard"))
    )
