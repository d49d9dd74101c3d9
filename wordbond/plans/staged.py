"""The chained run: each step saves its output as text, and a run can start from any saved step.

Steps and their saved folders under ``out_dir``:

* ``counts``   pair, word and decade totals (``decade, word, ngram, total``)
* ``enriched`` pair-word rows with their word and decade totals
* ``scores``   ``decade, ngram, score`` of every scorable pair
* ``top``      the best ``k`` pairs of each decade

Starting from a saved step reads that folder by its tab layout, skips the
steps before it, and rewrites the folders of the steps after it. The result
does not depend on where the run starts. Files are compressed with gzip, since
the text is many times as large as the corpus tables; plain text is read too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wordbond.operators import counts as C
from wordbond.operators import ranking as R
from wordbond.operators import scoring as M
from wordbond.plans.pair_run import DEFAULT_TOP, CollocationRun
from wordbond.session import materialize
from wordbond.sources import files as IO

STEPS = ("counts", "enriched", "scores", "top")


def _path(out_dir: str, step: str) -> str:
    return f"{out_dir.rstrip('/')}/{step}"


def _rollup_from_stage(counts: DataFrame) -> DataFrame:
    level = (
        F.when(F.col("word").isNull() & F.col("ngram").isNull(), F.lit(C.LEVEL_DECADE))
        .when(F.col("ngram").isNull(), F.lit(C.LEVEL_WORD))
        .otherwise(F.lit(C.LEVEL_PAIR))
    )
    return counts.withColumn("level", level)


def _save(df: DataFrame, spark: SparkSession, out_dir: str, step: str, counters: dict | None = None) -> DataFrame:
    """Write a step's rows, counting them during the write itself, and read the step back."""
    path = _path(out_dir, step)
    seen = Observation(f"rows_{step}")
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    IO.write_tsv(observed, path, [name for name, _ in IO.STAGE_LAYOUTS[step]], mode="overwrite", compression="gzip")
    if counters is not None:
        counters[step] = seen.get["rows"]
    return IO.read_stage(spark, path, step)


def run_stages(
    spark: SparkSession,
    out_dir: str,
    lines: DataFrame | None = None,
    lang: str = "en",
    k: int = DEFAULT_TOP,
    method: str = "dunning",
    start: str = "lines",
    counters: dict | None = None,
) -> DataFrame:
    """Run from ``start`` (``lines`` or a saved step) to the end; return ``decade, ngram, score, rank``.

    Each step's output is written, replacing earlier output, and the next step
    reads it back from the files, as a restarted run would. When ``counters``
    is given, it receives the number of rows written by each step, observed
    during the write (like the counters a batch run reports).
    """
    if start != "lines" and start not in STEPS:
        raise ValueError(f"start must be 'lines' or one of {STEPS}")
    order = ("lines",) + STEPS
    begin = order.index(start)

    if begin == 0:
        if lines is None:
            raise ValueError("a run from the lines needs the lines")
        rollup = CollocationRun(lines, lang=lang, k=k, method=method, materialize=False).rollup
        counts = _save(rollup, spark, out_dir, "counts", counters)
    elif begin == 1:
        counts = IO.read_stage(spark, _path(out_dir, "counts"), "counts")

    if begin <= 1:
        rollup = _rollup_from_stage(counts)
        totals = materialize(C.rollup_totals(rollup), "rollup-totals")
        enriched = _save(C.enriched_from_rollup(rollup, totals=totals), spark, out_dir, "enriched", counters)
    elif begin == 2:
        enriched = IO.read_stage(spark, _path(out_dir, "enriched"), "enriched")

    if begin <= 2:
        scores = _save(M.score_pairs(C.pairs_from_enriched(enriched), method), spark, out_dir, "scores", counters)
    else:
        scores = IO.read_stage(spark, _path(out_dir, "scores"), "scores")

    top = _save(R.top_in_order(scores, k).drop("rank"), spark, out_dir, "top", counters)
    # The saved top holds at most k rows per decade; number them again.
    return R.top_per_decade(top, k)
