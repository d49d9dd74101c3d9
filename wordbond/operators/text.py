"""Free text: tokens, word counts and 2-gram records from dated book lines.

Tokens are maximal runs of characters other than space, tab, LF, CR and form
feed; case, punctuation and Unicode are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.functions.lines import decade_of, tokens


def tokenize(lines: DataFrame, text_col: str = "value", id_col: str = "line_id") -> DataFrame:
    """``line_id, position, token``: one row per token occurrence, 1-based within the line."""
    return lines.select(
        F.col(id_col).alias("line_id"), F.posexplode(tokens(text_col)).alias("_pos", "token")
    ).select("line_id", (F.col("_pos") + 1).cast("int").alias("position"), "token")


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``word, total``: occurrences of every token over all lines.

    Counted with a partial aggregate on each task before the shuffle, so a
    very common token costs one counter per task, not one row per occurrence.
    """
    words = lines.select(F.explode(tokens(text_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("total"))


def bigram_records_from_text(lines: DataFrame, year_col: str = "pub_year", text_col: str = "value") -> DataFrame:
    """``ngram, year, match_count``: neighbouring tokens within a line, counted per year.

    Lines without a year are left out; pairs never span lines.
    """
    dated = lines.where(F.col(year_col).isNotNull())
    pairs = neighbours(dated.select(F.col(year_col).cast("int").alias("year"), tokens(text_col).alias("_t")))
    return (
        pairs.select(F.concat_ws(" ", "w1", "w2").alias("ngram"), "year")
        .groupBy("ngram", "year")
        .agg(F.count(F.lit(1)).alias("match_count"))
    )


def neighbours(rows: DataFrame) -> DataFrame:
    """``w1, w2`` for each two neighbours in the array ``_t``, beside the other columns of ``rows``."""
    firsts = F.slice("_t", 1, F.size("_t") - 1)
    seconds = F.slice("_t", 2, F.size("_t") - 1)
    pairs = rows.where(F.size("_t") >= 2).select(
        *[c for c in rows.columns if c != "_t"], F.explode(F.arrays_zip(firsts.alias("a"), seconds.alias("b"))).alias("_p")
    )
    return pairs.select(*pairs.columns[:-1], F.col("_p.a").alias("w1"), F.col("_p.b").alias("w2"))


def concordance(lines: DataFrame, top: DataFrame, width: int = 5) -> DataFrame:
    """Every place where a top pair of the line's own decade occurs, with up to ``width`` tokens on both sides.

    ``lines`` has ``line_id, book_id, pub_year, value`` and ``top`` has ``decade,
    ngram, rank``. Returns ``line_id, position, book_id, decade, ngram, rank,
    left_context, right_context``; ``position`` is that of the pair's first
    token. Lines without a year have no rows.

    A place carries its few neighbouring tokens, not its line, so long lines
    cost no more than short ones; contexts are put together for matches only.
    """
    dated = lines.where(F.col("pub_year").isNotNull()).select(
        "line_id", "book_id", decade_of(F.col("pub_year")).cast("int").alias("decade"), tokens("value").alias("_t")
    )

    def place(i):
        before = F.least(i - 1, F.lit(width))
        near = F.slice("_t", i - before, before + 2 + width)
        return F.struct(i.alias("position"), before.alias("before"), near.alias("near"))

    positions = F.sequence(F.lit(1), F.size("_t") - 1)
    places = dated.where(F.size("_t") >= 2).select(
        "line_id", "book_id", "decade", F.inline(F.transform(positions, place))
    )
    pair = F.concat_ws(" ", F.get("near", F.col("before")), F.get("near", F.col("before") + 1))
    found = places.withColumn("ngram", pair).join(top.select("decade", "ngram", "rank"), ["decade", "ngram"])
    return found.select(
        "line_id", "position", "book_id", "decade", "ngram", "rank",
        F.array_join(F.slice("near", F.lit(1), F.col("before")), " ").alias("left_context"),
        F.array_join(F.slice("near", F.col("before") + 3, F.lit(width)), " ").alias("right_context"),
    )
