"""How words stand in lines: pairs at a fixed distance, and how expected each line is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.functions.lines import tokens
from wordbond.functions.stopwords import is_content_word
from wordbond.operators.joins import hot_keys, spread_join
from wordbond.operators.text import neighbours

MAX_DISTANCE = 5
MIN_SPREAD = 10
DISCOUNT = 0.75


def separated_pairs(lines: DataFrame, lang: str) -> DataFrame:
    """``first, second, distance, occurrences, total, spread``: word pairs that keep a distance of two or more.

    ``total`` counts the pair at distances 1 to 5 within a line and ``spread`` is the
    variance of the five counts. A distance is reported if its count exceeds their mean
    by the standard deviation. Everything is compared in whole numbers.
    """
    at = lambda j: F.transform(
        F.sequence(F.lit(1), F.size("_t") - j),
        lambda i: F.struct(F.element_at("_t", i).alias("first"), F.element_at("_t", i + j).alias("second"), F.lit(j).alias("distance")),
    )
    found = F.flatten(F.array(*[F.when(F.size("_t") > j, at(j)).otherwise(F.array()) for j in range(1, MAX_DISTANCE + 1)]))
    places = lines.select(tokens("value").alias("_t")).select(F.inline(found))
    content = places.where((F.col("first") != F.col("second")) & is_content_word("first", lang) & is_content_word("second", lang))
    counts = [F.count(F.when(F.col("distance") == j, 1)) for j in range(1, MAX_DISTANCE + 1)]
    pairs = content.groupBy("first", "second").agg(F.count(F.lit(1)).alias("total"), F.array(*counts).alias("counts"))
    squares = F.aggregate("counts", F.lit(0).cast("bigint"), lambda s, n: s + n * n)
    # 25 times the spread, and 5 times what a count exceeds the mean by.
    varied = pairs.withColumn("varied", MAX_DISTANCE * squares - F.col("total") * F.col("total"))
    kept = varied.where(F.col("varied") >= MIN_SPREAD * MAX_DISTANCE**2)
    over = MAX_DISTANCE * F.col("occurrences") - F.col("total")
    by_distance = kept.select("*", F.posexplode("counts").alias("_at", "occurrences"))
    return by_distance.where((F.col("_at") > 0) & (over >= 0) & (over * over >= F.col("varied"))).select(
        "first", "second", (F.col("_at") + 1).alias("distance"), "occurrences", "total",
        (F.col("varied") / MAX_DISTANCE**2).alias("spread"),
    )


def pair_model(bigrams: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """A language model of 2-grams with absolute discounting: pairs, first words and second words.

    The first table is ``w1, w2, k``, the second ``w1, k1, followers``, and the third
    ``w2, base``, the chance of a second word by the number of words it follows, with a
    row without a word for all unknown ones.
    """
    pairs = bigrams.groupBy("w1", "w2").agg(F.sum("c12").alias("k")).where(F.col("k") > 0)
    firsts = pairs.groupBy("w1").agg(F.sum("k").alias("k1"), F.count(F.lit(1)).alias("followers"))
    seconds = pairs.groupBy("w2").agg(F.count(F.lit(1)).alias("b"))
    words = firsts.select("w1").union(seconds.select("w2")).distinct().agg(F.count(F.lit(1)).alias("words"))
    sizes = seconds.agg(F.sum("b").alias("n"), F.count(F.lit(1)).alias("last_words")).crossJoin(words)  # one row
    spare = DISCOUNT * F.col("last_words") / (F.col("words") + 1)
    unknown = sizes.where("n > 0").select(F.lit(None).cast("string").alias("w2"), F.lit(0).alias("b"))
    base = (F.greatest(F.col("b") - DISCOUNT, F.lit(0.0)) + spare) / F.col("n")
    return pairs, firsts, seconds.union(unknown).crossJoin(F.broadcast(sizes)).select("w2", base.alias("base"))


def line_surprise(lines: DataFrame, bigrams: DataFrame, rows_per_task: int = 2_000_000) -> DataFrame:
    """``line_id, pairs, surprise``: the mean information, in bits, of each line's words given the word before.

    ``bigrams`` is the table of counts per decade; it is read several times, so it
    should be a saved one. Each different pair of the lines is rated once, and very
    frequent pairs and words are spread over several tasks.
    """
    counted, firsts, seconds = pair_model(bigrams)
    unknown = seconds.where(F.col("w2").isNull()).select(F.col("base").alias("unknown"))
    places = neighbours(lines.select("line_id", tokens("value").alias("_t")))
    distinct = places.select("w1", "w2").distinct()
    rated = distinct.join(counted, ["w1", "w2"], "left")
    rated = spread_join(rated, firsts, ["w1"], "w2", hot_keys(distinct, ["w1"], rows_per_task), "left")
    rated = spread_join(rated, seconds.where(F.col("w2").isNotNull()), ["w2"], "w1", hot_keys(distinct, ["w2"], rows_per_task), "left")
    base = F.coalesce("base", "unknown")
    known = F.greatest(F.coalesce("k", F.lit(0)) - DISCOUNT, F.lit(0.0))
    chance = F.when(F.col("k1").isNull(), base).otherwise((known + DISCOUNT * F.col("followers") * base) / F.col("k1"))
    bits = rated.crossJoin(F.broadcast(unknown)).select("w1", "w2", (-F.log2(chance)).alias("bits"))
    found = spread_join(places, bits, ["w1", "w2"], "line_id", hot_keys(places, ["w1", "w2"], rows_per_task), "left")
    means = found.groupBy("line_id").agg(F.count(F.lit(1)).cast("int").alias("pairs"), F.avg("bits").alias("surprise"))
    return lines.select("line_id").join(means, "line_id", "left").select(
        "line_id", F.coalesce("pairs", F.lit(0)).alias("pairs"), "surprise"
    )
