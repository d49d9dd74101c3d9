"""Near-identical spellings, and when one took over from the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 4


def one_edit_apart(words: DataFrame) -> DataFrame:
    """``a, b``: each two of the distinct ``word`` one edit apart, once.

    An edit adds, drops or replaces a character or swaps two neighbours. Words are
    joined by what they look like without one character, never compared all with all:
    two words differ in one place if they are equal without it, and a word of which
    another is the rest, or the swapped form, is found by that form. The words that
    share such a form differ in one character, so their number is bounded by the
    alphabet.
    """
    length = F.char_length("word")
    places = F.sequence(F.lit(1), length)
    rest = lambda i: F.concat(F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, length))
    without = words.select("word", F.posexplode(F.transform(places, rest)).alias("place", "form"))
    swap = lambda i: F.concat(
        F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.lit(1)), F.substring("word", i, F.lit(1)),
        F.substring("word", i + 2, length),
    )
    swapped = words.where(length > 1).select("word", F.explode(F.transform(F.sequence(F.lit(1), length - 1), swap)).alias("form"))

    left, right = without.withColumnRenamed("word", "a"), without.withColumnRenamed("word", "b")
    replaced = left.join(right, ["place", "form"]).where("a < b").select("a", "b")
    shown = without.select("word", "form").union(swapped).where("word <> form")
    found = shown.join(words.select(F.col("word").alias("form")), "form")
    ordered = found.select(F.least("word", "form").alias("a"), F.greatest("word", "form").alias("b"))
    return replaced.union(ordered).distinct()


def spelling_takeovers(totals: DataFrame) -> DataFrame:
    """``old_word, new_word, takeover_decade, old_total, new_total`` from ``decade, word, c``.

    Words of at least four lower-case letters that are one edit apart compete: in each
    decade the one with more occurrences leads. A row says that one led in the earliest
    decades and the other in all later ones, both in at least two.
    """
    lower = totals.where(F.col("word").rlike(rf"^\p{{Ll}}{{{MIN_LENGTH},}}\z"))
    # A word's series has one entry for each decade.
    series = lower.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("decade", "c"))).alias("counts"), F.sum("c").alias("total")
    )
    pairs = one_edit_apart(lower.select("word").distinct())
    both = pairs.join(series.toDF("a", "x", "a_total"), "a").join(series.toDF("b", "y", "b_total"), "b")
    count = lambda counts, decade: F.coalesce(F.try_element_at(counts, decade), F.lit(0))
    decades = F.array_sort(F.array_union(F.map_keys("x"), F.map_keys("y")))
    lead = lambda d: F.struct(d.alias("decade"), F.signum(count(F.col("x"), d) - count(F.col("y"), d)).alias("lead"))
    leads = both.withColumn("leads", F.filter(F.transform(decades, lead), lambda s: s["lead"] != 0))
    first = F.get("leads", F.lit(0))["lead"]
    split = leads.select(
        "*", first.alias("first"),
        F.filter("leads", lambda s: s["lead"] == first)["decade"].alias("early"),
        F.filter("leads", lambda s: s["lead"] != first)["decade"].alias("late"),
    )
    taken = split.where((F.size("early") >= 2) & (F.size("late") >= 2) & (F.array_max("early") < F.array_min("late")))
    a_first = F.col("first") > 0
    return taken.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("old_word"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("new_word"),
        F.array_min("late").alias("takeover_decade"),
        F.when(a_first, F.col("a_total")).otherwise(F.col("b_total")).alias("old_total"),
        F.when(a_first, F.col("b_total")).otherwise(F.col("a_total")).alias("new_total"),
    )
