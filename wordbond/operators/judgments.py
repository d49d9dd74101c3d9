"""Human judgments of word pairs: consensus, and evaluation of the scores against it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordbond.functions.scores import association_measures, defined
from wordbond.operators.ranking import add_running_counts


def normalise_ngram(col: Column | str) -> Column:
    """Strip leading and trailing spaces and collapse runs of spaces; case is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.trim(c), " +", " ")


def consensus(judgments: DataFrame) -> DataFrame:
    """``lang, ngram, judges, yes, no, unsure, majority`` per judged pair.

    Only each judge's latest verdict counts (greatest ``judged_at``, then
    greatest ``judgment_id``). The latest verdict is a ``max`` over a struct,
    an aggregate that combines partially on each task, rather than a window
    that would sort every judgment of a pair in one task.
    """
    latest = (
        judgments.select(
            "lang", normalise_ngram("ngram").alias("ngram"), "judge",
            F.struct("judged_at", "judgment_id", "is_collocation").alias("_v"),
        )
        .groupBy("lang", "ngram", "judge")
        .agg(F.max("_v").alias("_v"))
        .select("lang", "ngram", F.col("_v.is_collocation").alias("verdict"))
    )
    return (
        latest.groupBy("lang", "ngram")
        .agg(
            F.count(F.lit(1)).alias("judges"),
            F.count(F.when(F.col("verdict"), 1)).alias("yes"),
            F.count(F.when(~F.col("verdict"), 1)).alias("no"),
            F.count(F.when(F.col("verdict").isNull(), 1)).alias("unsure"),
        )
        .withColumn(
            "majority",
            F.when(F.col("yes") > F.col("no"), F.lit(True)).when(F.col("no") > F.col("yes"), F.lit(False)),
        )
    )


def labels(consensus_df: DataFrame, lang: str) -> DataFrame:
    """``ngram, label``: pairs of one language with a settled majority."""
    return consensus_df.where((F.col("lang") == lang) & F.col("majority").isNotNull()).select(
        "ngram", F.col("majority").alias("label")
    )


def top_precision(top: DataFrame, labeled: DataFrame) -> DataFrame:
    """Per decade of the top list: rows, labeled rows, positives and precision."""
    joined = top.select("decade", "ngram").join(labeled, "ngram", "left")
    return (
        joined.groupBy("decade")
        .agg(
            F.count(F.lit(1)).alias("top_rows"),
            F.count("label").alias("labeled"),
            F.count(F.when(F.col("label"), 1)).alias("positives"),
        )
        .withColumn(
            "precision",
            F.when(F.col("labeled") > 0, F.col("positives") / F.col("labeled")),
        )
    )


def best_score_per_ngram(scores: DataFrame) -> DataFrame:
    """``ngram, s``: the largest score of each n-gram over decades."""
    return scores.groupBy("ngram").agg(F.max("score").alias("s"))


def threshold_fit(scores: DataFrame, labeled: DataFrame) -> DataFrame:
    """The cut-off t on an n-gram's best score that best separates the labels.

    Predicting "collocation" when s >= t, accuracy(t) = (positives with s >= t
    + negatives with s < t) / labeled. Candidates are the distinct s values;
    running counts over them come from a distributed sort (no single-task
    window), and the smallest t of highest accuracy wins.
    """
    data = best_score_per_ngram(scores).join(labeled, "ngram")
    per_value = data.groupBy("s").agg(
        F.count(F.when(F.col("label"), 1)).alias("pos"),
        F.count(F.when(~F.col("label"), 1)).alias("neg"),
    )
    # Counts of positives and negatives strictly below each candidate value,
    # and their totals over all candidates.
    running = add_running_counts(per_value, [F.col("s").asc()], ["pos", "neg"])
    scored = running.select(
        F.col("s").alias("threshold"),
        ((F.col("_total_pos") - F.col("_below_pos") + F.col("_below_neg"))
         / (F.col("_total_pos") + F.col("_total_neg"))).alias("accuracy"),
        (F.col("_total_pos") + F.col("_total_neg")).alias("labeled"),
        F.col("_total_pos").alias("positives"),
    )
    return scored.orderBy(F.col("accuracy").desc(), F.col("threshold").asc()).limit(1)


def measure_quality(pairs: DataFrame, labeled: DataFrame) -> DataFrame:
    """How well each association measure ranks the pairs that judges accept above the others.

    One row per measure: ``measure, labeled, positives, auc``. An n-gram's value
    is its largest over all decades. ``auc`` is the share of (accepted,
    rejected) couples in which the accepted one has the larger value, equal
    values (to 10 significant digits) counting one half; null without such couples. Couples
    are counted from running totals over the sorted values, never formed.
    """
    measures = association_measures()
    known = pairs.where((F.col("c1") > 0) & (F.col("c2") > 0) & (F.col("c12") > 0)).join(labeled, "ngram")
    values = F.array(*[
        F.struct(F.lit(name).alias("measure"), F.format_string("%.9e", defined(value)).try_cast("double").alias("value"))
        for name, value in measures.items()
    ])
    rows = known.select("ngram", "label", F.inline(values)).where(F.col("value").isNotNull())
    best = rows.groupBy("measure", "ngram", "label").agg(F.max("value").alias("value"))
    per_value = best.groupBy("measure", "value").agg(
        F.count(F.when(F.col("label"), 1)).alias("pos"), F.count(F.when(~F.col("label"), 1)).alias("neg")
    )
    running = add_running_counts(per_value, [F.col("value").asc()], ["pos", "neg"], group="measure")
    sums = running.groupBy("measure").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
        F.sum(F.col("pos") * (F.col("_below_neg") + F.col("neg") / 2)).alias("won"),
    )
    names = pairs.sparkSession.createDataFrame([(name,) for name in measures], "measure string")
    pos, neg = F.coalesce("pos", F.lit(0)), F.coalesce("neg", F.lit(0))
    return names.join(sums, "measure", "left").select(
        "measure", (pos + neg).alias("labeled"), pos.alias("positives"),
        F.when((pos > 0) & (neg > 0), F.col("won") / (pos.cast("double") * neg)).alias("auc"),
    )
