"""How word pairs and the company of words change from one decade to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordbond.functions.scores import defined
from wordbond.operators.counts import scorable_bigrams
from wordbond.operators.ranking import score_order, top_per_group


def rising_pairs(bigrams: DataFrame, decades: DataFrame, lang: str, k: int = 100) -> DataFrame:
    """The ``k`` pairs of each decade whose share of all words grew most clearly since the decade before.

    Returns ``decade, ngram, previous_decade, before, now, growth, rank``.
    ``growth`` is the log-likelihood ratio of the pair's counts ``before`` and
    ``now`` against equal shares of the two decades' totals. A decade is
    compared with the latest earlier one that has words; the first has no rows.

    Each count is sent to its own decade and to the following one, so the two
    meet in one aggregate of at most two rows per key.
    """
    # One row per decade, so the window over all of them is small.
    by_decade = Window.orderBy("decade")
    spans = decades.where(F.col("n") > 0).select(
        "decade",
        F.lag("decade").over(by_decade).alias("previous_decade"),
        F.col("n").cast("double").alias("n1"),
        F.lag("n").over(by_decade).cast("double").alias("n0"),
    ).where(F.col("previous_decade").isNotNull())
    following = spans.select(F.col("previous_decade").alias("decade"), F.col("decade").alias("following"))

    counts = scorable_bigrams(bigrams, lang).where(F.col("c12") > 0).select("decade", "ngram", "c12")
    zero = F.lit(0).cast("bigint")
    now = counts.select("decade", "ngram", F.col("c12").alias("now"), zero.alias("before"))
    before = counts.join(following, "decade").select(F.col("following").alias("decade"), "ngram", zero, "c12")
    both = now.union(before).groupBy("decade", "ngram").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))

    compared = both.where(F.col("now") > 0).join(spans, "decade")
    risen = compared.where(F.col("now") / F.col("n1") > F.col("before") / F.col("n0"))
    share = (F.col("now") + F.col("before")).cast("double") / (F.col("n1") + F.col("n0"))
    growth = F.col("now") * F.ln(F.col("now") / (F.col("n1") * share)) + F.when(
        F.col("before") > 0, F.col("before") * F.ln(F.col("before") / (F.col("n0") * share))
    ).otherwise(0.0)
    scored = risen.select("decade", "ngram", "previous_decade", "before", "now", (2 * growth).alias("growth"))
    return top_per_group(scored, ["decade"], score_order("growth"), k)


def usage_shift(scored_pairs: DataFrame) -> DataFrame:
    """How alike a word's partners are to those of the last decade in which it had any.

    Takes ``decade, w1, w2, score`` and returns ``decade, word,
    previous_decade, shared_partners, similarity``. A word's profile in a decade
    holds, for each partner in either position, the scores of the pair (rounded
    to 6 decimals, 0 where undefined). ``similarity`` is the cosine of the two
    profiles, null if either is all zeros. A word's first decade has no row.

    Profiles are never gathered: each partner is matched with its own earlier
    score, and only sums per word and decade go on.
    """
    sides = F.array(
        F.struct(F.col("w1").alias("word"), F.col("w2").alias("partner")),
        F.struct(F.col("w2").alias("word"), F.col("w1").alias("partner")),
    )
    value = F.coalesce(F.round(defined("score"), 6), F.lit(0.0))
    # A partner has at most two rows per decade, so nothing is lost by sending them before they are summed,
    # and the window below needs no further shuffle.
    rows = scored_pairs.select("decade", value.alias("value"), F.inline(sides)).repartition("word", "partner")
    profile = rows.groupBy("word", "partner", "decade").agg(F.sum("value").alias("value"))
    earlier = Window.partitionBy("word", "partner").orderBy("decade")
    matched = profile.select(
        "word", "decade", "value",
        F.lag("decade").over(earlier).alias("since"), F.lag("value").over(earlier).alias("old_value"),
    )
    links = matched.groupBy("word", "decade", "since").agg(
        F.sum(F.col("value") * F.col("value")).alias("square"),
        F.sum(F.col("value") * F.col("old_value")).alias("product"),
        F.count(F.lit(1)).alias("partners"),
    )
    # At most one link for each earlier decade.
    decades = links.groupBy("word", "decade").agg(
        F.sum("square").alias("square"), F.collect_list(F.struct("since", "product", "partners")).alias("links")
    )
    by_word = Window.partitionBy("word").orderBy("decade")
    spans = decades.select(
        "*", F.lag("decade").over(by_word).alias("previous_decade"), F.lag("square").over(by_word).alias("old_square")
    ).where(F.col("previous_decade").isNotNull())
    link = F.get(F.filter("links", lambda x: x["since"] == F.col("previous_decade")), F.lit(0))
    lengths = F.sqrt("square") * F.sqrt("old_square")
    return spans.withColumn("link", link).select(
        "decade", "word", "previous_decade",
        F.coalesce("link.partners", F.lit(0)).cast("bigint").alias("shared_partners"),
        F.when(lengths > 0, F.coalesce("link.product", F.lit(0.0)) / lengths).alias("similarity"),
    )
