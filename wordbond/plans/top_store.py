"""A published top list that is brought up to date as new count lines land.

The folder holds each version of the list in a folder of its own and a small
table ``published`` that names them. A version counts once it is named there,
so readers see the old list until the new one is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.functions.scores import defined
from wordbond.operators.ranking import top_per_decade
from wordbond.plans.pair_run import CollocationRun
from wordbond.sources.tables import folder_exists


def _latest(spark: SparkSession, path: str):
    if not folder_exists(spark, f"{path}/published"):
        return None
    return spark.read.parquet(f"{path}/published").orderBy(F.col("version").desc()).first()


def publish_top(top: DataFrame, path: str) -> None:
    """Save ``top`` in place of the list that ``path`` shows now, if any."""
    spark = top.sparkSession
    latest = _latest(spark, path)
    folder = f"list-{uuid.uuid4()}"
    top.write.mode("errorifexists").parquet(f"{path}/{folder}")
    row = (latest.version + 1 if latest else 1, folder)
    spark.createDataFrame([row], "version long, folder string").write.mode("append").parquet(f"{path}/published")


def read_top(spark: SparkSession, path: str) -> DataFrame:
    """The list published last."""
    latest = _latest(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no list has been published in {path}")
    return spark.read.parquet(f"{path}/{latest.folder}")


def defined_scores(run: CollocationRun) -> DataFrame:
    """``decade, ngram, score`` without the pairs whose score is undefined."""
    return run.scores().withColumn("score", defined("score")).where(F.col("score").isNotNull())


def refresh_top(path: str, run: CollocationRun) -> DataFrame:
    """Publish the top list of ``run`` in ``path`` and report what changed.

    One row for each pair in the old or the new list: ``decade, ngram,
    old_rank, new_rank, new_score, change``, where ``change`` is ``entered``,
    ``left``, ``up``, ``down`` or ``same``. A pair that left keeps its new score.
    """
    spark = run.bigrams.sparkSession
    scores = defined_scores(run.with_saved_pairs())
    old = read_top(spark, path)
    publish_top(top_per_decade(scores, run.k), path)
    new = read_top(spark, path)

    listed = old.select("decade", "ngram", F.col("rank").alias("old_rank")).join(
        new.select("decade", "ngram", F.col("rank").alias("new_rank")), ["decade", "ngram"], "full"
    )
    change = (
        F.when(F.col("old_rank").isNull(), "entered")
        .when(F.col("new_rank").isNull(), "left")
        .when(F.col("new_rank") < F.col("old_rank"), "up")
        .when(F.col("new_rank") > F.col("old_rank"), "down")
        .otherwise("same")
    )
    return listed.join(scores.withColumnRenamed("score", "new_score"), ["decade", "ngram"], "left").select(
        "decade", "ngram", "old_rank", "new_rank", "new_score", change.alias("change")
    )
