"""A dictionary of fixed expressions, with the judges' verdict and a quotation for each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.functions.lines import tokens
from wordbond.operators.text import neighbours


def dictionary_entries(top: DataFrame) -> DataFrame:
    """``ngram, top_decades, first_decade, last_decade, best_rank, best_decade`` of every pair in the top lists."""
    best = F.min(F.struct("rank", "decade"))
    return top.groupBy("ngram").agg(
        F.count(F.lit(1)).alias("top_decades"),
        F.min("decade").alias("first_decade"),
        F.max("decade").alias("last_decade"),
        best["rank"].alias("best_rank"),
        best["decade"].alias("best_decade"),
    )


def quotations(lines: DataFrame, ngrams: DataFrame) -> DataFrame:
    """``ngram, quotations, quote_line_id, quote_year, quote``: how often the books have each pair, and where first.

    Undated lines come last. Each place carries only the id and year of its line,
    and the text is fetched for the one line that is quoted.
    """
    placed = neighbours(lines.select("line_id", "pub_year", tokens("value").alias("_t")))
    places = placed.select(F.concat_ws(" ", "w1", "w2").alias("ngram"), "line_id", "pub_year").join(ngrams.select("ngram"), "ngram")
    earliest = F.min(F.struct(F.col("pub_year").isNull().alias("undated"), "pub_year", "line_id"))
    found = places.groupBy("ngram").agg(F.count(F.lit(1)).alias("quotations"), earliest.alias("at"))
    found = found.select("ngram", "quotations", F.col("at.line_id").alias("quote_line_id"), F.col("at.pub_year").alias("quote_year"))
    return found.join(lines.select(F.col("line_id").alias("quote_line_id"), F.col("value").alias("quote")), "quote_line_id")


def collocation_dictionary(top: DataFrame, consensus: DataFrame, lines: DataFrame, lang: str) -> DataFrame:
    """One row for each pair of the top lists: its decades, the judges' ``majority`` and its earliest quotation.

    ``top`` is read twice, so it should be a saved table. Pairs never judged or quoted keep their row.
    """
    entries = dictionary_entries(top)
    verdicts = consensus.where(F.col("lang") == lang).select("ngram", "majority")
    joined = entries.join(verdicts, "ngram", "left").join(quotations(lines, entries), "ngram", "left")
    return joined.select(
        *entries.columns, "majority", F.coalesce("quotations", F.lit(0)).alias("quotations"), "quote_line_id", "quote_year", "quote"
    )
