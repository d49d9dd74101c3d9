"""Fixed phrases of several words, found by joining strongly bound neighbours."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordbond.functions.lines import tokens
from wordbond.operators import scoring as M
from wordbond.operators.ranking import score_order
from wordbond.operators.text import neighbours
from wordbond.plans.pair_run import CollocationRun

# Units of a line stand between line feeds, which no token holds.
_BREAK = "\n"


def join_pairs(units: Column, pairs: list[tuple[str, str]]) -> Column:
    """Join each of ``pairs`` into one unit wherever it occurs, from left to right.

    A match takes both units whole, so a unit is joined once at most.
    """
    either = "|".join(re.escape(a) + _BREAK + re.escape(b) for a, b in pairs)
    pattern = rf"(?<![^\n])(?=(?:{either})(?![^\n]))([^\n]*)\n([^\n]*)"
    return F.regexp_replace(units, F.lit(pattern), F.lit("$1 $2"))


def fixed_phrases(lines: DataFrame, lang: str = "en", rounds: int = 3, k: int = 100) -> DataFrame:
    """``phrase, words, occurrences``: phrases of up to ``2 ** rounds`` words in the column ``value``.

    Each round scores all neighbouring units of all lines as word pairs and
    joins the ``k`` best; those, and nothing else, pass through the driver.
    """
    units = lines.select(F.array_join(tokens("value"), _BREAK).alias("units"))
    for _ in range(rounds):
        pairs = neighbours(units.select(F.split("units", _BREAK).alias("_t")))
        counted = pairs.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("match_count"))
        run = CollocationRun(records=counted.withColumn("decade", F.lit(0)), lang=lang)
        scored = M.score_pairs(run.pairs, keep_words=True)
        best = scored.orderBy(*score_order(), F.col("w1").asc()).limit(k).select("w1", "w2").collect()
        if not best:
            break
        units = units.select(join_pairs(F.col("units"), [(r.w1, r.w2) for r in best]).alias("units"))
    phrases = units.select(F.explode(F.split("units", _BREAK)).alias("phrase")).where(F.col("phrase").contains(" "))
    counts = phrases.groupBy("phrase").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.select("phrase", F.size(F.split("phrase", " ")).alias("words"), "occurrences")
