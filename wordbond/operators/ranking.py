"""Ordering, top-k per group and exact positions within a group.

Top-k uses ``row_number() <= k`` over a window, which Spark plans as a
``WindowGroupLimit`` on both sides of the shuffle: each map task keeps at most
k rows per group, so a hot group never reaches one task whole.

Positions over a whole group (every score of a decade, not just its top) are
computed without a window per group, since one decade may hold a third of
all rows: a range-partitioned sort spreads the groups over many tasks, each
task's rows get a sequence id, and a small table of per-task segment sizes
turns those ids into positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordbond.session import checkpoint_dir

# Largest number of (task, group) segments joined by broadcast; beyond this
# the segment table is joined by shuffle.
SEGMENT_BROADCAST_LIMIT = 200_000

# Top lists of at most this many rows per decade are put in order by one task.
ONE_TASK_TOP = 1_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_order(score: str = "score", key: str = "ngram") -> list[Column]:
    """Best first: score rounded to 6 decimals descending, then key ascending by UTF-8 bytes."""
    return [F.round(F.col(score), 6).desc(), F.col(key).asc()]


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """At most ``k`` rows per group, even on ties, numbered 1..k in ``order``.

    Up to Spark's group-limit threshold the window is trimmed to k rows per
    group on each task before the shuffle. Beyond it, a single-column group
    gets exact positions from the distributed sort instead, so a large k
    never sorts a whole group in one task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = df.sparkSession
    threshold = int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if k > threshold and len(group) == 1:
        placed = add_positions(df, group[0], order, name)
        return placed.where(F.col(name) <= k)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def add_positions(
    df: DataFrame,
    group: str,
    order: list[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based place of each row within its group in ``order``.

    The result is range-partitioned and sorted by ``group, name``, so reading
    it partition by partition returns rows in order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group).asc(), *order]
    tagged = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    # Sequence ids depend on how rows fell into tasks; freezing them in the
    # shared checkpoint folder keeps them stable if a task is recomputed.
    frozen = tagged.checkpoint(eager=True)
    seg = frozen.groupBy("_pid", group).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_rid").alias("_first")
    )
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).select(
        "_pid", group, "_first", "_offset"
    )
    # Each task holds a contiguous key range, so the segment table has at most
    # (tasks + groups) rows; it is broadcast only when that count is small.
    small = seg.count() <= SEGMENT_BROADCAST_LIMIT
    joined = frozen.join(F.broadcast(seg) if small else seg, ["_pid", group])
    pos = (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("int")
    placed = joined.select(*df.columns, pos.alias(name))
    # A broadcast join keeps the range partitioning, so a local sort restores
    # the order; after a shuffle join the rows are sorted again by range.
    return placed.sortWithinPartitions(group, name) if small else placed.orderBy(group, name)


def add_running_counts(
    df: DataFrame,
    order: list[Column],
    value_cols: list[str],
    group: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_below_<v>`` (sum of ``v`` over earlier rows of the group) and ``_total_<v>``.

    Distributed like :func:`add_positions`: a range-partitioned sort, per-task
    sums, prefix offsets over the small table of task segments, and a running
    sum inside each task's segment.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    g = group or "_group"
    data = df if group else df.withColumn(g, F.lit(0))
    keys = [F.col(g).asc(), *order]
    frozen = (
        data.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    seg = frozen.groupBy("_pid", g).agg(*[F.sum(v).alias(f"_seg_{v}") for v in value_cols])
    before = Window.partitionBy(g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(g)
    seg = seg.select(
        "_pid", g,
        *[F.coalesce(F.sum(f"_seg_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
        *[F.sum(f"_seg_{v}").over(whole).alias(f"_total_{v}") for v in value_cols],
    )
    if seg.count() <= SEGMENT_BROADCAST_LIMIT:
        seg = F.broadcast(seg)
    inside = Window.partitionBy("_pid", g).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = frozen.join(seg, ["_pid", g])
    out = out.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.coalesce(F.sum(v).over(inside), F.lit(0))).alias(f"_below_{v}") for v in value_cols],
        *[F.col(f"_total_{v}") for v in value_cols],
    )
    return out


def sort_scores(scores: DataFrame) -> DataFrame:
    """``decade, ngram, score, position``: all scores by decade, best first."""
    out = add_positions(scores.select("decade", "ngram", "score"), "decade", score_order())
    return out.select("decade", "ngram", "score", "position")


def sort_by_frequency(bigrams: DataFrame) -> DataFrame:
    """``decade, ngram, c12, position``: bigrams by decade, most frequent first."""
    out = add_positions(
        bigrams.select("decade", "ngram", "c12"), "decade", [F.col("c12").desc(), F.col("ngram").asc()]
    )
    return out.select("decade", "ngram", "c12", "position")


def top_per_decade(scores: DataFrame, k: int = 100) -> DataFrame:
    """``decade, ngram, score, rank``: the ``k`` best pairs of each decade."""
    return top_per_group(scores.select("decade", "ngram", "score"), ["decade"], score_order(), k)


def top_in_order(scores: DataFrame, k: int = 100) -> DataFrame:
    """The rows of :func:`top_per_decade`, sorted by decade and rank.

    A sort over several tasks first samples its input, which ranks all decades
    twice. One task sorts a short list, whose size depends on ``k`` and not on the corpus.
    """
    top = top_per_decade(scores, k)
    if k > ONE_TASK_TOP:
        return top.orderBy("decade", "rank")
    return top.repartition(1).sortWithinPartitions("decade", "rank")


def top_words(totals: DataFrame, k: int = 20) -> DataFrame:
    """``decade, word, c, rank``: the most frequent non-stop words of each decade."""
    order = [F.col("c").desc(), F.col("word").asc()]
    return top_per_group(totals.select("decade", "word", "c"), ["decade"], order, k)


def word_collocates(scored_pairs: DataFrame, k: int = 5) -> DataFrame:
    """``decade, word, partner, ngram, score, rank``: each word's strongest partners.

    A pair belongs to both its words, so it is emitted twice (once per word)
    before the per-word top-k, which keeps at most k rows per word and task.
    """
    sides = F.array(
        F.struct(F.col("w1").alias("word"), F.col("w2").alias("partner")),
        F.struct(F.col("w2").alias("word"), F.col("w1").alias("partner")),
    )
    rows = scored_pairs.select("decade", "ngram", "score", F.inline(sides))
    top = top_per_group(rows, ["decade", "word"], score_order(), k)
    return top.select("decade", "word", "partner", "ngram", "score", "rank")
