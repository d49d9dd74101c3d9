"""Words that keep similar company: a similarity join of the words' partner profiles.

Two words are compared by the cosine of their profiles, which hold how strongly
each partner is bound to them. Couples that share a partner are many times more than
the profiles have rows, so none of them is written or shuffled before its similarity
is known. The words are dealt into blocks, and every two blocks meet in one task. It
multiplies their profiles partner by partner and keeps the similar couples only. What
is shuffled are the profiles, once for each block they meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.operators.joins import ROWS_PER_JOIN_TASK, hot_keys, spread_join
from wordbond.session import materialize

MIN_SIMILARITY = 0.2
MIN_SHARED = 3

# Words are dealt into this many blocks at least, so that there is work for many tasks.
MIN_BLOCKS = 8

# Rows of profiles in a block. A task holds two blocks in memory.
ROWS_PER_BLOCK = 2_000_000

# Couples and products of two weights that a task works on at once.
CELLS_AT_ONCE = 1_000_000


def partner_profiles(
    pairs: DataFrame, totals: DataFrame, decades: DataFrame, rows_per_task: int = ROWS_PER_JOIN_TASK
) -> DataFrame:
    """``word, partner, strength``: how much more often than by chance two words stand side by side, in bits.

    All decades count as one period, and both orders of a pair add up. Partners
    that are no more frequent than by chance are left out.
    """
    summed = materialize(pairs.groupBy("w1", "w2").agg(F.sum("c12").cast("double").alias("c12")), "pair-sums")
    counted = summed.where("c12 > 0")
    words = totals.groupBy("word").agg(F.sum("c").cast("double").alias("c")).where("c > 0")
    for w, c in (("w1", "c1"), ("w2", "c2")):
        other = "w2" if w == "w1" else "w1"
        counted = spread_join(counted, words.toDF(w, c), [w], other, hot_keys(summed, [w], rows_per_task))
    size = decades.agg(F.sum("n").cast("double").alias("n"))  # one row
    bits = F.round(F.log2(F.col("c12") * F.col("n") / (F.col("c1") * F.col("c2"))), 6)
    bound = counted.crossJoin(F.broadcast(size)).withColumn("strength", bits).where("strength > 0")
    sides = F.array(
        F.struct(F.col("w1").alias("word"), F.col("w2").alias("partner")),
        F.struct(F.col("w2").alias("word"), F.col("w1").alias("partner")),
    )
    return bound.select(F.inline(sides), "strength").groupBy("word", "partner").agg(F.sum("strength").alias("strength"))


def word_blocks(profiles: DataFrame, min_shared: int, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``block1, block2, block, word, partners, strengths``: each word's profile, once for each block that its own meets.

    Partners are numbered. Words with fewer than ``min_shared`` partners are left out.
    """
    numbers = profiles.select("partner").distinct().withColumn("number", F.monotonically_increasing_id())
    numbers = materialize(numbers, "partner-numbers")
    numbered = spread_join(profiles, numbers, ["partner"], "word", hot_keys(profiles, ["partner"]))
    words = numbered.groupBy("word").agg(F.collect_list(F.struct("number", "strength")).alias("profile"))
    blocks = max(MIN_BLOCKS, -(-profiles.count() // rows_per_block))
    words = words.where(F.size("profile") >= min_shared).select(
        F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int").alias("block"), "word",
        F.col("profile.number").alias("partners"), F.col("profile.strength").alias("strengths"),
    )
    met = words.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return met.select(F.least("block", "other").alias("block1"), F.greatest("block", "other").alias("block2"), *words.columns)


class _Profiles:
    """The profiles of one block, scaled to length one; ``owner`` is the word of each row."""

    def __init__(self, rows: pa.Table):
        self.words = rows.column("word").combine_chunks()
        lists = rows.column("partners").combine_chunks()
        self.owner = np.repeat(np.arange(len(rows)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        self.partner = lists.flatten().to_numpy()
        strength = rows.column("strengths").combine_chunks().flatten().to_numpy()
        self.weight = strength / np.sqrt(np.bincount(self.owner, strength * strength))[self.owner]


def _products(a: _Profiles, b: _Profiles) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first, shared, similarity``: for some words of ``a`` from the first on, a row each with a cell for every word of ``b``."""
    by_partner = np.argsort(b.partner, kind="stable")
    partner, owner, weight = b.partner[by_partner], b.owner[by_partner], b.weight[by_partner]
    start = np.searchsorted(partner, a.partner, "left")
    count = np.searchsorted(partner, a.partner, "right") - start
    before = np.append(0, np.cumsum(count))
    width = len(b.words)
    height = max(1, CELLS_AT_ONCE // width)
    for first in range(0, len(a.words), height):
        cells = min(height, len(a.words) - first) * width
        shared, similarity = np.zeros(cells, np.int64), np.zeros(cells)
        row, end = np.searchsorted(a.owner, [first, first + height])
        while row < end:
            stop = min(end, max(row + 1, np.searchsorted(before, before[row] + CELLS_AT_ONCE, "right") - 1))
            n = count[row:stop]
            other = np.arange(before[stop] - before[row]) + np.repeat(start[row:stop] - before[row:stop] + before[row], n)
            cell = np.repeat((a.owner[row:stop] - first) * width, n) + owner[other]
            shared += np.bincount(cell, minlength=cells)
            similarity += np.bincount(cell, np.repeat(a.weight[row:stop], n) * weight[other], cells)
            row = stop
        yield first, shared, similarity


def similar_words(
    profiles: DataFrame, min_similarity: float = MIN_SIMILARITY, min_shared: int = MIN_SHARED, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """``word1, word2, shared_partners, similarity``: couples of words with similar ``word, partner, strength`` profiles.

    ``min_similarity`` is compared after rounding to 6 decimals and must be above 0.
    """
    least = min_similarity - 1e-6  # leaves room for rounding

    def compare(rows: pa.Table) -> pa.Table:
        one, two = (rows.filter(pc.equal(rows["block"], rows[side][0])) for side in ("block1", "block2"))
        a, b = _Profiles(one), _Profiles(two)
        found = [(np.array([], np.int64),) * 3 + (np.array([], float),)]
        for first, shared, similarity in _products(a, b) if len(one) and len(two) else ():
            cell = np.flatnonzero((similarity >= least) & (shared >= min_shared))
            x, y = first + cell // len(two), cell % len(two)
            if rows["block1"][0] == rows["block2"][0]:  # each couple has two cells there
                cell, x, y = cell[x < y], x[x < y], y[x < y]
            found.append((x, y, shared[cell], similarity[cell]))
        x, y, shared, similarity = map(np.concatenate, zip(*found, strict=True))
        return pa.table({"a": a.words.take(pa.array(x)), "b": b.words.take(pa.array(y)), "shared_partners": shared, "similarity": similarity})

    blocks = word_blocks(materialize(profiles, "partner-strengths"), min_shared, rows_per_block)
    compared = blocks.groupBy("block1", "block2").applyInArrow(compare, "a string, b string, shared_partners long, similarity double")
    kept = compared.where(F.round("similarity", 6) >= min_similarity)
    return kept.select(F.least("a", "b").alias("word1"), F.greatest("a", "b").alias("word2"), "shared_partners", "similarity")
