"""Pair, word and decade totals, and the joins that bring them together.

Within one decade and with stop list S:

* ``c12`` of a bigram is the sum of its yearly counts;
* ``c`` of a word not in S pools both positions: the counts of bigrams where
  it is first plus those where it is second (``w w`` adds twice), including
  bigrams whose other word is in S;
* ``n`` is the sum of ``c`` over the decade's words.

Totals are computed from all bigrams before the bigrams holding a stop word
are set aside, so they match the corpus, not the scored subset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.functions.stopwords import is_content_word
from wordbond.operators.joins import ROWS_PER_JOIN_TASK, hot_keys, splits_for, spread_join
from wordbond.session import materialize

# Row levels of the combined totals table.
LEVEL_PAIR = 0
LEVEL_WORD = 1
LEVEL_DECADE = 3


def bigram_counts(records: DataFrame, with_records: bool = False) -> DataFrame:
    """``decade, ngram, w1, w2, c12``: yearly counts summed per decade and bigram.

    Aggregated on the records, before anything is exploded, so the shuffle
    carries one partially summed row per bigram and map task. With
    ``with_records``, a ``records`` column counts the input records of each
    bigram, so record counts can later be read from this table instead of
    parsing the corpus again.
    """
    aggs = [F.sum("match_count").alias("c12")]
    cols = ["decade", F.concat_ws(" ", "w1", "w2").alias("ngram"), "w1", "w2", "c12"]
    if with_records:
        aggs.append(F.count(F.lit(1)).alias("records"))
        cols.append("records")
    return records.groupBy("decade", "w1", "w2").agg(*aggs).select(*cols)


def _positions(df: DataFrame, count_col: str, keep: list[str]) -> DataFrame:
    """One row per word position of each bigram: ``position, word`` plus ``keep``."""
    both = F.array(
        F.struct(F.lit(1).alias("position"), F.col("w1").alias("word")),
        F.struct(F.lit(2).alias("position"), F.col("w2").alias("word")),
    )
    return df.select(*keep, count_col, F.inline(both))


def non_stop_word_rows(records: DataFrame, lang: str) -> DataFrame:
    """One row per non-stop word of each record, carrying the record's whole count.

    Returns ``line_id, position, decade, word, ngram, match_count``.
    """
    rows = _positions(records, "match_count", ["line_id", "decade", "ngram"])
    return rows.where(is_content_word("word", lang)).select(
        "line_id", "position", "decade", "word", "ngram", "match_count"
    )


def word_totals(bigrams: DataFrame, lang: str) -> DataFrame:
    """``decade, word, c``: pooled total of each non-stop word per decade."""
    rows = _positions(bigrams, "c12", ["decade"]).where(is_content_word("word", lang))
    return rows.groupBy("decade", "word").agg(F.sum("c12").alias("c"))


def decade_totals(totals: DataFrame) -> DataFrame:
    """``decade, n``: the sum of the word totals of each decade."""
    return totals.groupBy("decade").agg(F.sum("c").alias("n"))


def scorable_bigrams(bigrams: DataFrame, lang: str) -> DataFrame:
    """Bigrams of two different words, neither on the stop list."""
    return bigrams.where(
        (F.col("w1") != F.col("w2")) & is_content_word("w1", lang) & is_content_word("w2", lang)
    )


def word_fanout(bigrams: DataFrame, lang: str) -> DataFrame:
    """``decade, word, c, rows``: word totals with the number of bigram rows holding the word."""
    rows = _positions(bigrams, "c12", ["decade"]).where(is_content_word("word", lang))
    return rows.groupBy("decade", "word").agg(F.sum("c12").alias("c"), F.count(F.lit(1)).alias("rows"))


def hot_words(fanout: DataFrame, rows_per_task: int = ROWS_PER_JOIN_TASK) -> DataFrame:
    """``decade, word, splits`` for words in more bigram rows than one join task should take."""
    return splits_for(fanout, ["decade", "word"], "rows", rows_per_task)


def pair_counts(
    bigrams: DataFrame,
    totals: DataFrame,
    decades: DataFrame,
    lang: str,
    fanout: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_JOIN_TASK,
) -> DataFrame:
    """``decade, ngram, w1, w2, c1, c2, c12, n``: one row per scorable bigram.

    Each bigram is joined to its own words' totals by key. A very frequent
    word could hold a third of all bigrams; when ``fanout`` (from
    :func:`word_fanout`) is given, the joins spread each such word's bigrams
    over several tasks by a hash of the other word
    (:func:`wordbond.operators.joins.spread_join`). Small sides are broadcast
    by adaptive execution once measured.
    """
    pairs = scorable_bigrams(bigrams, lang)
    if fanout is None:
        t1 = totals.select("decade", F.col("word").alias("w1"), F.col("c").alias("c1"))
        t2 = totals.select("decade", F.col("word").alias("w2"), F.col("c").alias("c2"))
        joined = pairs.join(t1, ["decade", "w1"]).join(t2, ["decade", "w2"])
    else:
        hot = materialize(hot_words(fanout, rows_per_task), "frequent-words")
        base = fanout.select("decade", "word", "c")
        t1 = base.select("decade", F.col("word").alias("w1"), F.col("c").alias("c1"))
        t2 = base.select("decade", F.col("word").alias("w2"), F.col("c").alias("c2"))
        hot1 = hot.withColumnRenamed("word", "w1")
        hot2 = hot.withColumnRenamed("word", "w2")
        joined = spread_join(pairs, t1, ["decade", "w1"], "w2", hot1)
        joined = spread_join(joined, t2, ["decade", "w2"], "w1", hot2)
    return joined.join(decades, "decade").select("decade", "ngram", "w1", "w2", "c1", "c2", "c12", "n")


def pair_word_rows(bigrams: DataFrame, lang: str) -> DataFrame:
    """Level-0 rows of the totals table: ``decade, word, ngram, total``.

    One row per non-stop word of each bigram; ``w w`` gives a single row
    holding twice the count. Bigrams are unique per decade, so this is a
    narrow transformation with no shuffle.
    """
    one = F.struct(F.col("w1").alias("word"), F.col("c12").alias("total"))
    two = F.struct(F.col("w2").alias("word"), F.col("c12").alias("total"))
    doubled = F.struct(F.col("w1").alias("word"), (F.col("c12") * 2).alias("total"))
    words = F.when(F.col("w1") == F.col("w2"), F.array(doubled)).otherwise(F.array(one, two))
    rows = bigrams.select("decade", "ngram", F.inline(words))
    return rows.where(is_content_word("word", lang)).select("decade", "word", "ngram", "total")


def count_rollup(bigrams: DataFrame, lang: str) -> DataFrame:
    """Pair, word and decade totals in one table, ``decade, word, ngram, total, level``.

    Level 0 holds pair-word rows, level 1 word totals (``ngram`` NULL) and
    level 3 decade totals (``word`` and ``ngram`` NULL); there is no grand total.
    Built from three aggregates of decreasing size rather than one grouping-sets
    pass, which would triple the rows before the first shuffle.
    """
    level0 = pair_word_rows(bigrams, lang)
    totals = word_totals(bigrams, lang)
    decades = decade_totals(totals)
    return (
        level0.select("decade", "word", "ngram", "total", F.lit(LEVEL_PAIR).alias("level"))
        .unionByName(
            totals.select(
                "decade", "word", F.lit(None).cast("string").alias("ngram"),
                F.col("c").alias("total"), F.lit(LEVEL_WORD).alias("level"),
            )
        )
        .unionByName(
            decades.select(
                "decade", F.lit(None).cast("string").alias("word"), F.lit(None).cast("string").alias("ngram"),
                F.col("n").alias("total"), F.lit(LEVEL_DECADE).alias("level"),
            )
        )
    )


def drop_stop_words(df: DataFrame, lang: str, col: str = "word") -> DataFrame:
    """Rows whose ``col`` is not on the language's stop list (exact, case-sensitive)."""
    return df.where(is_content_word(col, lang))


def attach_word_totals(
    rows: DataFrame, totals: DataFrame, rows_per_task: int = ROWS_PER_JOIN_TASK, hot: DataFrame | None = None
) -> DataFrame:
    """Add ``c``, the word's decade total, to rows keyed by ``decade, word`` (spreading frequent words).

    Without ``hot`` (from :func:`wordbond.operators.joins.hot_keys`), the rows are read once more to find those words.
    """
    if hot is None:
        hot = materialize(hot_keys(rows, ["decade", "word"], rows_per_task), "frequent-words")
    spread_by = "ngram" if "ngram" in rows.columns else "word"
    return spread_join(rows, totals.select("decade", "word", "c"), ["decade", "word"], spread_by, hot)


def attach_decade_totals(rows: DataFrame, decades: DataFrame) -> DataFrame:
    """Add ``n``, the decade total; the decade table has one row per decade, so it is sent to every task."""
    return rows.join(F.broadcast(decades.select("decade", "n")), "decade")


def rollup_totals(rollup: DataFrame, rows_per_task: int = ROWS_PER_JOIN_TASK) -> DataFrame:
    """``decade, word, total, level, rows``: all that joining the rollup's pairs to its totals needs, in one pass.

    Word and decade totals stay as they are, with ``rows`` saying how often each is there.
    Pair rows are only counted by word, and those of words in more than ``rows_per_task`` kept.
    """
    total = F.when(F.col("level") != LEVEL_PAIR, F.col("total")).alias("total")
    counted = rollup.groupBy("decade", "word", total, "level").agg(F.count(F.lit(1)).alias("rows"))
    return counted.where((F.col("level") != LEVEL_PAIR) | (F.col("rows") > rows_per_task))


def enriched_from_rollup(
    rollup: DataFrame, rows_per_task: int = ROWS_PER_JOIN_TASK, totals: DataFrame | None = None
) -> DataFrame:
    """``decade, ngram, word, c12, c, n``: each level-0 row with its word and decade totals.

    The join to the word totals spreads a very frequent word's rows over
    several tasks (by a hash of the n-gram), so no task takes all its pairs.

    The rollup is read once for the pairs and three times for its totals and frequent
    words. When ``totals`` (a saved :func:`rollup_totals`) is given, only the pairs are
    read from it, which pays when the rollup is saved text.
    """
    pairs = rollup.where(F.col("level") == LEVEL_PAIR).select("decade", "ngram", "word", F.col("total").alias("c12"))
    hot = None
    if totals is None:
        totals = rollup
    else:
        frequent = totals.where(F.col("level") == LEVEL_PAIR)
        hot = hot_keys(frequent, ["decade", "word"], rows_per_task, rows_col="rows")
        # A total that is there twice joins twice, as it does when read from the rollup.
        copies = F.explode(F.array_repeat("total", F.col("rows").cast("int"))).alias("total")
        totals = totals.where(F.col("level") != LEVEL_PAIR).select("decade", "word", "level", copies)
    words = totals.where(F.col("level") == LEVEL_WORD).select("decade", "word", F.col("total").alias("c"))
    decades = totals.where(F.col("level") == LEVEL_DECADE).select("decade", F.col("total").alias("n"))
    with_c = attach_word_totals(pairs, words, rows_per_task, hot)
    return attach_decade_totals(with_c, decades).select("decade", "ngram", "word", "c12", "c", "n")


def pairs_from_enriched(enriched: DataFrame) -> DataFrame:
    """Rebuild ``pairs`` from the saved enriched stage.

    A bigram is scorable when it has two rows, one per word; its two words are
    recovered from the n-gram text, so each bigram is paired only with its own
    rows. Single-row bigrams (a stop word or ``w w``) feed the totals only.
    """
    # Only the n-gram is shuffled, and its words are read from it on both sides.
    w1, w2 = (F.get(F.split("ngram", " ", -1), i) for i in (0, 1))
    return (
        enriched.groupBy("decade", "ngram")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.max(F.when(F.col("word") == w1, F.col("c"))).alias("c1"),
            F.max(F.when(F.col("word") == w2, F.col("c"))).alias("c2"),
            F.max("c12").alias("c12"),
            F.max("n").alias("n"),
        )
        .withColumns({"w1": w1, "w2": w2})
        .where((F.col("_rows") == 2) & (F.col("w1") != F.col("w2")) & F.col("c1").isNotNull() & F.col("c2").isNotNull())
        .select("decade", "ngram", "w1", "w2", "c1", "c2", "c12", "n")
    )


def overflow_totals(rollup: DataFrame, limit: int = 2**31 - 1) -> DataFrame:
    """Rows of the totals table above ``limit``, where 32-bit counting would wrap."""
    return rollup.where(F.col("total") > limit).select("decade", "word", "ngram", "level", "total")


def year_series(records: DataFrame) -> DataFrame:
    """``ngram, year, match_count``: yearly occurrence series of every bigram."""
    return records.groupBy("ngram", "year").agg(F.sum("match_count").alias("match_count"))

