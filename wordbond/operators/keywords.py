"""Words that set one book apart from all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.functions.lines import tokens
from wordbond.functions.stopwords import is_content_word
from wordbond.operators.joins import ROWS_PER_JOIN_TASK, hot_keys, spread_join
from wordbond.operators.ranking import score_order, top_per_group
from wordbond.session import materialize


def book_keywords(lines: DataFrame, lang: str, k: int = 20, rows_per_task: int = ROWS_PER_JOIN_TASK) -> DataFrame:
    """``book_id, word, occurrences, elsewhere, keyness, rank``: the ``k`` words most typical of each book.

    Only words that are more frequent in the book than in all other books count.
    ``keyness`` is the log-likelihood ratio of that difference. The text is read
    once and counted for each book and word; all else works on these counts.
    """
    words = lines.select("book_id", F.explode(tokens("value")).alias("word")).where(is_content_word("word", lang))
    counts = materialize(words.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("occurrences")), "book-words")
    totals = counts.groupBy("word").agg(F.sum("occurrences").alias("total"))
    books = counts.groupBy("book_id").agg(F.sum("occurrences").alias("m"))
    size = counts.agg(F.sum("occurrences").alias("size"))  # one row
    # A common word has a row for every book.
    rows = spread_join(counts, totals, ["word"], "book_id", hot_keys(counts, ["word"], rows_per_task))
    rows = rows.join(books, "book_id").crossJoin(F.broadcast(size))
    rows = rows.select(
        "book_id", "word", "occurrences", (F.col("total") - F.col("occurrences")).alias("elsewhere"), "m",
        (F.col("size") - F.col("m")).alias("o"),
    )
    exact = lambda c: F.col(c).cast("decimal(18,0)")  # products of two counts may not fit in 64 bits
    typical = rows.where(exact("occurrences") * exact("o") > exact("elsewhere") * exact("m"))
    both = F.col("occurrences") + F.col("elsewhere")
    share = lambda size: F.col(size).cast("double") * both / (F.col("m") + F.col("o"))
    part = lambda n, size: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / share(size))).otherwise(0.0)
    rated = typical.withColumn("keyness", 2 * (part("occurrences", "m") + part("elsewhere", "o")))
    columns = ["book_id", "word", "occurrences", "elsewhere", "keyness"]
    return top_per_group(rated.select(columns), ["book_id"], score_order("keyness", "word"), k)
