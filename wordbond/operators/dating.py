"""Estimate when a text was written from the words it uses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordbond.functions.lines import decade_of, tokens
from wordbond.operators.joins import ROWS_PER_JOIN_TASK, hot_keys, spread_join
from wordbond.session import materialize


# Decades summed side by side in one row of a book. A row for each decade would take many times the memory.
LANES = 16


def _period(decade: Column) -> Column:
    """The group of decades that share a row."""
    return F.floor(decade / (10 * LANES)).cast("int")


def _lane(decade: Column) -> Column:
    """The place of a decade in its row."""
    return F.pmod(F.floor(decade / 10), F.lit(LANES)).cast("int")


def date_books(
    lines: DataFrame, totals: DataFrame, decades: DataFrame, rows_per_task: int = ROWS_PER_JOIN_TASK
) -> DataFrame:
    """``book_id, pub_decade, words, estimated_decade``: the decade whose word totals fit each book best.

    The fit of a decade is the log-likelihood of the book's words under the
    decade's word frequencies, with one added to every count. Only words with
    totals in some decade are used; ``words`` is their number, and a book
    without any has no estimate. Fits are compared after rounding to 6
    decimals, and the earliest of the best decades wins.
    """
    used = lines.select("book_id", F.explode(tokens("value")).alias("word"))
    used = materialize(used.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("times")), "book-words")
    gain = F.ln(F.greatest(F.col("c"), F.lit(0)) + 1)
    lanes = [f"gain{i}" for i in range(LANES)]
    period = _period(F.col("decade")).alias("period")
    in_lane = [F.sum(F.when(_lane(F.col("decade")) == i, gain).otherwise(0.0)).alias(c) for i, c in enumerate(lanes)]
    by_word = totals.groupBy("word", period).agg(*in_lane)
    by_word = by_word.groupBy("word").agg(F.collect_list(F.struct("period", *lanes)).alias("gains"))
    # An entry without a period counts the word itself.
    itself = F.struct(F.lit(None).cast("int").alias("period"), *[F.lit(1.0).alias(c) for c in lanes])
    by_word = by_word.select("word", F.concat(F.array(itself), "gains").alias("gains"))

    frequent = materialize(hot_keys(used, ["word"], rows_per_task), "frequent-words")
    known = spread_join(used, by_word, ["word"], "book_id", frequent).select("book_id", "times", F.inline("gains"))
    sums = known.groupBy("book_id", "period").agg(*[F.sum(F.col("times") * F.col(c)).alias(c) for c in lanes])
    in_period = F.when(F.col("period").isNotNull(), F.struct("period", F.array(*lanes)))
    per_book = sums.groupBy("book_id").agg(
        F.max(F.when(F.col("period").isNull(), F.col(lanes[0]))).cast("bigint").alias("words"),
        F.map_from_entries(F.collect_list(in_period)).alias("gains"),
    )

    vocabulary = totals.select(F.count_distinct("word")).scalar()
    cost = F.ln(F.greatest(F.col("n"), F.lit(0)) + vocabulary).alias("cost")
    costs = decades.select("decade", cost).select(F.collect_list(F.struct("decade", "cost"))).scalar()
    books = lines.groupBy("book_id").agg(decade_of(F.min("pub_year")).cast("int").alias("pub_decade"))
    books = books.join(per_book, "book_id", "left").withColumn("costs", costs)

    def fit(d):
        gained = F.coalesce(F.get(F.try_element_at("gains", _period(d["decade"])), _lane(d["decade"])), F.lit(0.0))
        return F.struct(F.round(gained - F.col("words") * d["cost"], 6).alias("fit"), (-d["decade"]).alias("earliest"))

    best = F.array_max(F.transform("costs", fit))
    return books.select(
        "book_id", "pub_decade", F.coalesce("words", F.lit(0)).alias("words"),
        F.when(F.col("words") > 0, -best["earliest"]).alias("estimated_decade"),
    )
