"""The physical plans have the shape the design relies on."""

from wordbond.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf0001):
    top = jobs.english_top_pairs(spark, sf0001)
    top.collect()
    plan = _plan(top)
    assert "WindowGroupLimit" in plan
    assert "partial_sum" in _plan(jobs.english_bigram_counts(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_the_line_column(spark, sf0001):
    df = jobs.english_bigram_counts(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan or "struct<line:string>" in plan


def test_hot_word_join_is_split_and_exact(spark):
    """One word sits in a third of all bigrams; its join is spread over splits and stays exact."""
    from count_lines import lines_df

    from wordbond.operators import counts as C
    from wordbond.plans.pair_run import CollocationRun

    hot = [f"hot w{i}\t1990\t{1 + i % 5}\t1" for i in range(6000)]
    rest = [f"a{i % 400} b{i % 397}\t1990\t{1 + i % 3}\t1" for i in range(12000)]
    lines = lines_df(spark, hot + rest).repartition(8)
    split = CollocationRun(lines, "en", materialize=False, rows_per_task=500)
    plain = CollocationRun(lines, "en", materialize=False)
    hot_table = {(r.word, r.splits) for r in C.hot_words(split.fanout, 500).collect()}
    assert hot_table == {("hot", 12)}
    got = sorted(tuple(r) for r in split.pairs.collect())
    want = sorted(tuple(r) for r in C.pair_counts(plain.bigrams, plain.word_totals, plain.decade_totals, "en").collect())
    assert got == want
    hot_total = sum(1 + i % 5 for i in range(6000))
    assert len([g for g in got if g[1].startswith("hot ")]) == 6000
    assert all(g[4] == hot_total for g in got if g[1].startswith("hot "))


def test_hot_word_enrichment_is_split_and_exact(spark):
    from count_lines import lines_df

    from wordbond.operators import counts as C
    from wordbond.operators.joins import hot_keys
    from wordbond.plans.pair_run import CollocationRun

    hot = [f"hot w{i}\t1990\t{1 + i % 5}\t1" for i in range(3000)]
    rest = [f"a{i % 300} b{i % 297}\t1990\t{1 + i % 3}\t1" for i in range(6000)]
    run = CollocationRun(lines_df(spark, hot + rest).repartition(8), "en", materialize=False)
    rollup = run.rollup
    level0 = rollup.where("level = 0")
    assert {(r.word, r.splits) for r in hot_keys(level0, ["decade", "word"], 400).collect()} == {("hot", 8)}
    split = sorted(tuple(r) for r in C.enriched_from_rollup(rollup, rows_per_task=400).collect())
    plain = sorted(tuple(r) for r in C.enriched_from_rollup(rollup, rows_per_task=10**9).collect())
    assert split == plain and len(split) == level0.count()


def test_per_group_top_k_is_trimmed_before_the_shuffle(spark, sf0001):
    for job in (jobs.english_word_collocates, jobs.english_top_words):
        df = job(spark, sf0001)
        df.collect()
        assert "WindowGroupLimit" in _plan(df), job.__name__


def test_sorted_positions_use_a_range_sort_not_a_decade_window(spark, sf0001):
    df = jobs.english_scores_sorted(spark, sf0001)
    df.collect()
    plan = _plan(df)
    # The sorted rows come from the frozen range-partitioned sort, joined to the
    # small broadcast table of per-task segment offsets.
    assert "ExistingRDD" in plan
    assert "BroadcastHashJoin" in plan


def test_bigrams_are_shuffled_only_on_split_keys(spark):
    """With a frequent word, no exchange carries the bigrams on the word alone."""
    from pyspark.sql import functions as F

    from wordbond.operators.joins import splits_for, spread_join

    big = spark.range(5000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
    small = spark.range(5000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("double"))
    hot = splits_for(big.groupBy("k").agg(F.count(F.lit(1)).alias("rows")), ["k"], "rows", 100)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = spread_join(big, small, ["k"], "v", hot)
        plan = _plan(joined)
        assert joined.count() == 5000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line and "_salt" in line]
    assert len(exchanges) == 2 and "BroadcastExchange" in plan


def test_jobs_with_several_branches_join_pairs_once(spark, sf0001):
    """The saved pair table is read by every branch, so none joins the word totals again."""
    df = jobs.english_stage_row_counts(spark, sf0001)
    df.collect()
    plan = _plan(df).split("== Initial Plan ==")[0]
    assert plan.count("SortMergeJoin") + plan.count("BroadcastHashJoin") == 0
