"""Text and SequenceFile round trips, the staged run, the corpus store, and the streaming jobs."""

import datetime as dt
import os

from count_lines import lines_df
from pyspark.sql import functions as F

from wordbond.operators import records as P
from wordbond.plans import corpus_store as CS
from wordbond.plans import jobs
from wordbond.plans import staged as ST
from wordbond.sources import files as IO
from wordbond.streaming import feed as S


def test_tsv_round_trip_keeps_quotes_and_hebrew(spark, tmp_out):
    df = spark.createDataFrame(
        [(1990, '" ספר', 1.2345678901234567e-05), (1990, 'a"b c', 3.0), (2000, "x y", None)],
        "decade int, ngram string, score double",
    )
    path = os.path.join(tmp_out, "top")
    IO.write_tsv(df, path)
    back = sorted(IO.read_stage(spark, path, "top").collect(), key=lambda r: (r.decade, r.ngram))
    assert [tuple(r) for r in back] == sorted([tuple(r) for r in df.collect()], key=lambda r: (r[0], r[1]))


def test_tsv_refuses_to_overwrite_when_asked(spark, tmp_out):
    df = spark.createDataFrame([("a", 1)], "word string, total bigint")
    path = os.path.join(tmp_out, "wc")
    IO.write_tsv(df, path, mode="errorifexists")
    try:
        IO.write_tsv(df, path, mode="errorifexists")
    except Exception as e:
        assert "already exists" in str(e).lower() or "path_already_exists" in str(e).lower()
    else:
        raise AssertionError("second write should fail")


def test_sequence_file_round_trip(spark, tmp_out):
    lines = ['x y\t1999\t5\t1\r', '" y\t1999\t5\t1', "בית ספר\t1985\t8\t1", "bad"]
    path = os.path.join(tmp_out, "seq")
    spark.sparkContext.parallelize(list(enumerate(lines)), 2).saveAsSequenceFile(path)
    back = IO.read_sequence_lines(spark, path)
    assert sorted((r.key, r.value) for r in back.collect()) == list(enumerate(lines))
    assert "Python" not in back._jdf.queryExecution().executedPlan().toString()
    recs = P.bigram_records(back.select(F.col("key").alias("line_id"), F.col("value").alias("line")))
    assert recs.count() == 3


def test_staged_run_is_the_same_from_every_step(spark, sf0001, tmp_out):
    lines = jobs.corpus_lines(spark, sf0001, "en")
    whole = sorted(tuple(r) for r in jobs.english_top_pairs(spark, sf0001).collect())
    counters = {}
    first = sorted(tuple(r) for r in ST.run_stages(spark, tmp_out, lines, counters=counters).collect())
    assert counters["top"] == len(whole) and counters["scores"] >= counters["top"]
    assert counters["counts"] > counters["enriched"] > 0
    assert [r[:2] + (round(r[2], 9), r[3]) for r in first] == [r[:2] + (round(r[2], 9), r[3]) for r in whole]
    for step in ST.STEPS:
        again = sorted(tuple(r) for r in ST.run_stages(spark, tmp_out, start=step).collect())
        assert [r[:2] + (round(r[2], 9), r[3]) for r in again] == [r[:2] + (round(r[2], 9), r[3]) for r in whole]


def test_scores_by_decade_layout_keeps_order(spark, sf0001, tmp_out):
    ranked = jobs.R.sort_scores(jobs.english_dunning_scores(spark, sf0001))
    path = os.path.join(tmp_out, "by-decade")
    IO.write_by_decade(ranked.select("decade", "ngram", "score"), path)
    assert all(d.startswith("decade=") for d in os.listdir(path) if not d.startswith(("_", ".")))
    stored = IO.read_by_decade(spark, path)
    placed = jobs.R.add_positions(stored, "decade", [F.col("_file").asc(), F.col("_row").asc()])
    want = {(r.decade, r.ngram): r.position for r in ranked.collect()}
    got = {(r.decade, r.ngram): r.position for r in placed.collect()}
    assert got == want


def test_corpus_store_merge_is_idempotent(spark, tmp_out):
    path = os.path.join(tmp_out, "store")
    CS.create_store(lines_df(spark, ["a b\t1990\t1\t1", "bad"]), path)
    t = dt.datetime(2026, 2, 1, 12, 0, 0)
    feed = spark.createDataFrame(
        [(7, t, t, "c d\t1990\t2\t1"), (7, t, t + dt.timedelta(hours=2), "c d\t1990\t2\t1"), (8, t, t, "x")],
        S.FEED_SCHEMA,
    )
    assert CS.merge_feed(spark, path, feed) == 2
    assert CS.merge_feed(spark, path, feed) == 0
    rows = sorted(tuple(r) for r in CS.read_store(spark, path).collect())
    assert rows == [("corpus", 0, "a b\t1990\t1\t1"), ("corpus", 1, "bad"), ("feed", 7, "c d\t1990\t2\t1"), ("feed", 8, "x")]


def _land_feed(spark, folder, batches, first=0):
    """Write each batch of feed rows as its own file, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    import time

    base = time.time() - 1000
    for i, rows in enumerate(batches, start=first):
        part = os.path.join(folder, f"batch-{i:03d}")
        spark.createDataFrame(rows, S.FEED_SCHEMA).coalesce(1).write.parquet(part)
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.utime(os.path.join(part, f), (base + i, base + i))
    return [os.path.join(folder, f"batch-{i:03d}") for i in range(first, first + len(batches))]


def _feed_batches():
    # Made-up feed rows: event 1 is redelivered in a later batch, event 2 is
    # an exact duplicate row, event 3 lands late, event 4 does not parse.
    t0 = dt.datetime(2026, 2, 3, 10, 15, 0)
    sec = dt.timedelta(seconds=1)
    return [
        [(1, t0, t0 + sec, "new york\t1991\t4\t1"), (2, t0, t0 + 2 * sec, "new york\t1999\t6\t1"),
         (2, t0, t0 + 2 * sec, "new york\t1999\t6\t1")],
        [(1, t0, t0 + dt.timedelta(hours=5), "new york\t1991\t4\t1"), (4, t0 + sec, t0 + 3 * sec, "new york\t19x1\t4\t1")],
        [(3, t0 + 10 * sec, t0 + dt.timedelta(hours=30), "york city\t1993\t2\t1")],
    ]


def test_streaming_feed_jobs(spark, tmp_out):
    landing = os.path.join(tmp_out, "landing")
    parts = _land_feed(spark, landing, _feed_batches())
    glob = os.path.join(landing, "*")
    events = S.run_event_table(spark, glob, os.path.join(tmp_out, "events"))
    got = {r.event_id: r.deliveries for r in events.collect()}
    assert got == {1: 2, 2: 2, 3: 1, 4: 1}
    hourly = S.hourly_events(events).collect()
    assert [(r.events, r.deliveries, r.late_events) for r in hourly] == [(4, 6, 1)]
    out = os.path.join(tmp_out, "counts")
    S.run_bigram_counts(spark, glob, out).awaitTermination()
    counts = {(r.decade, r.ngram): r.c12 for r in S.read_bigram_counts(spark, out).collect()}
    assert counts == {(1990, "new york"): 10, (1990, "york city"): 2}
    bad = S.run_quarantine(spark, glob, os.path.join(tmp_out, "q")).collect()
    assert [(r.event_id, r.reason) for r in bad] == [(4, "bad_year")]
    assert len(parts) == 3


def test_streaming_restart_counts_each_event_once(spark, tmp_out):
    batches = _feed_batches()
    landing = os.path.join(tmp_out, "landing")
    _land_feed(spark, landing, batches[:2])
    out = os.path.join(tmp_out, "counts")
    glob = os.path.join(landing, "*")
    S.run_bigram_counts(spark, glob, out).awaitTermination()
    # More files land after the first run stopped; the second run resumes from the checkpoint.
    _land_feed(spark, landing, batches[2:], first=2)
    S.run_bigram_counts(spark, glob, out).awaitTermination()
    counts = {(r.decade, r.ngram): r.c12 for r in S.read_bigram_counts(spark, out).collect()}
    assert counts == {(1990, "new york"): 10, (1990, "york city"): 2}


def test_streaming_word_count(spark, tmp_out):
    folder = os.path.join(tmp_out, "books")
    spark.createDataFrame(
        [(1, 1, 1, 1900, "the cat"), (2, 1, 2, 1900, "The cat.")], S.BOOK_SCHEMA
    ).write.parquet(os.path.join(folder, "a"))
    spark.createDataFrame([(3, 2, 1, None, "the  end")], S.BOOK_SCHEMA).write.parquet(os.path.join(folder, "b"))
    got = {r.word: r.total for r in S.run_word_count(spark, os.path.join(folder, "*"), os.path.join(tmp_out, "wc")).collect()}
    assert got == {"the": 2, "cat": 1, "The": 1, "cat.": 1, "end": 1}


def test_streaming_counts_of_a_feed_without_good_lines_are_empty(spark, tmp_out):
    # Made-up feed rows whose lines all fail to parse.
    t = dt.datetime(2026, 2, 3, 10, 0, 0)
    landing = os.path.join(tmp_out, "landing")
    _land_feed(spark, landing, [[(1, t, t, "bad"), (2, t, t, "x y\t19x9\t1\t1")]])
    out = os.path.join(tmp_out, "counts")
    S.run_bigram_counts(spark, os.path.join(landing, "*"), out).awaitTermination()
    assert S.read_bigram_counts(spark, out).count() == 0


def test_streaming_counts_events_however_late(spark, tmp_out):
    # Made-up feed rows: event 2 lands 20 days late, and event 1 again after 21 days.
    t, day = dt.datetime(2026, 2, 3, 10, 0, 0), dt.timedelta(days=1)
    batches = [
        [(1, t, t, "new york\t1991\t4\t1")],
        [(9, t + 19 * day, t + 19 * day, "x")],
        [(2, t, t + 20 * day, "new york\t1991\t5\t1"), (3, t, t + 20 * day, "bad")],
        [(1, t, t + 21 * day, "new york\t1991\t4\t1"), (3, t, t + 21 * day, "bad")],
    ]
    landing, out = os.path.join(tmp_out, "landing"), os.path.join(tmp_out, "late")
    glob = os.path.join(landing, "*")
    _land_feed(spark, landing, batches[:3])
    S.run_bigram_counts(spark, glob, out).awaitTermination()
    _land_feed(spark, landing, batches[3:], first=3)
    S.run_bigram_counts(spark, glob, out).awaitTermination()
    assert [(r.ngram, r.c12) for r in S.read_bigram_counts(spark, out).collect()] == [("new york", 9)]
    events = S.read_events(spark, out)
    assert {r.event_id: r.deliveries for r in events.collect()} == {1: 2, 2: 1, 3: 2, 9: 1}
    hourly = {r.window_start.day: (r.events, r.deliveries, r.late_events) for r in S.hourly_events(events).collect()}
    assert hourly == {3: (3, 5, 2), 22: (1, 1, 0)}
    rejected = S.run_quarantine(spark, glob, os.path.join(tmp_out, "q")).collect()
    assert sorted(r.event_id for r in rejected) == [3, 9]


def test_saved_stages_keep_carriage_returns(spark, tmp_out):
    from wordbond.plans.pair_run import top_pairs
    from wordbond.plans.staged import run_stages

    lines = lines_df(spark, ["a\rb cd\t1990\t5\t1", "ef gh\t1990\t3\t1", "ef cd\t1990\t2\t1"])
    direct = sorted(r.ngram for r in top_pairs(lines).collect())
    out = os.path.join(tmp_out, "stages")
    assert sorted(r.ngram for r in run_stages(spark, out, lines, lang="en").collect()) == direct
    assert "a\rb cd" in direct
    for step in ("counts", "enriched", "scores"):
        assert sorted(r.ngram for r in run_stages(spark, out, lang="en", start=step).collect()) == direct


def test_streaming_outages(spark, tmp_out):
    start = dt.datetime(2024, 5, 1, 11, 58)
    event = lambda i, minutes: (i, start + dt.timedelta(minutes=minutes), start + dt.timedelta(days=1, minutes=i), "x")
    # Made-up feed rows. Ten minutes between events 1 and 2 are no outage; the last batch brings a late event and a redelivery.
    batches = [[event(1, 0), event(2, 10), event(3, 50)], [event(4, 50), event(5, 90.5)], [event(6, 25), event(3, 50)]]
    for i, expected in ((2, [(10, 50, 2), (50, 90.5, 2)]), (3, [(10, 25, 2), (25, 50, 1), (50, 90.5, 2)])):
        folder = f"{tmp_out}/landing{i}"
        _land_feed(spark, folder, batches[:i])
        found = S.run_outages(spark, f"{folder}/*", f"{tmp_out}/outages{i}").orderBy("outage_start").collect()
        minutes = lambda t: (t - start).total_seconds() / 60
        assert [(minutes(r.outage_start), minutes(r.outage_end), r.events_before) for r in found] == expected
        assert all(r.seconds == (r.outage_end - r.outage_start).total_seconds() for r in found)


def test_saved_steps_are_small_and_plain_text_restarts_too(spark, tmp_out):
    from wordbond.operators import counts as C

    first = sorted(map(tuple, ST.run_stages(spark, tmp_out, lines_df(spark, ["x y\t1992\t5\t1", "x z\t1996\t6\t1", "y x\t2003\t4\t1"])).collect()))
    names = [n for step in ("counts", "enriched", "scores", "top") for n in os.listdir(f"{tmp_out}/{step}") if n.startswith("part-")]
    assert first and names and all(n.endswith(".gz") for n in names)
    for step in ("counts", "enriched"):
        plain = f"{tmp_out}/plain-{step}"
        saved = IO.read_stage(spark, f"{tmp_out}/{step}", step)
        IO.write_tsv(saved, f"{plain}/{step}")
        assert sorted(map(tuple, ST.run_stages(spark, plain, start=step).collect())) == first
    # The words of an n-gram are not shuffled beside it, nor all rows by decade.
    enriched = C.enriched_from_rollup(C.count_rollup(spark.createDataFrame([(1990, "x y", "x", "y", 5)], "decade int, ngram string, w1 string, w2 string, c12 long"), "en"))
    plan = C.pairs_from_enriched(enriched)._jdf.queryExecution().optimizedPlan().toString()
    assert "first(" not in plan and "strategy=broadcast" in plan


def test_saved_counts_are_read_once_for_all_totals(spark, tmp_out):
    from wordbond.operators import counts as C

    # Made-up rows: a frequent word, a repeated word total, a word without a total, a total without a number, and missing decades.
    rows = [(1990, "hot", f"hot w{i}", i) for i in range(30)] + [(1990, f"w{i}", f"hot w{i}", i) for i in range(30)]
    rows += [(1990, "hot", None, 435), *[(1990, f"w{i}", None, i) for i in range(29)], (1990, "w3", None, 3), (1990, "w4", None, 5)]
    rows += [(None, "hot", "hot w1", 1), (None, "hot", None, 1), (1990, "w5", None, None), (2000, "hot", "hot w1", 7), (1990, None, None, 870)]
    IO.write_tsv(spark.createDataFrame(rows, "decade int, word string, ngram string, total long"), f"{tmp_out}/counts")
    rollup = ST._rollup_from_stage(IO.read_stage(spark, f"{tmp_out}/counts", "counts"))
    expected = sorted(map(repr, C.enriched_from_rollup(rollup).collect()))
    assert len(expected) == 30 + 29 + 3
    for rows_per_task in (7, 10**6):
        C.rollup_totals(rollup, rows_per_task).write.parquet(path := f"{tmp_out}/totals-{rows_per_task}")
        enriched = C.enriched_from_rollup(rollup, rows_per_task, totals=spark.read.parquet(path))
        assert sorted(map(repr, enriched.collect())) == expected
        assert enriched._jdf.queryExecution().optimizedPlan().toString().count("Relation [value") == 1
    nothing = rollup.where("false")
    assert C.enriched_from_rollup(nothing, totals=C.rollup_totals(nothing)).count() == 0


def test_saved_lines_are_split_once(spark):
    from wordbond.operators import counts as C

    # Made-up lines of a damaged file: too few and too many fields, an empty line, a missing line and a word for a number.
    texts = ['1990\ta "b\ta\t3\t5\t9', '1990\ta "b\t"b\t3\t4\t9\tmore', "1990\tc c\tc\t2\t2\t9", "1990\ta b\ta\t1\t1", "", None, " \t \t\tx\t1\t "]
    rows = IO.parse_tsv(spark.createDataFrame([(t,) for t in texts], "value string"), IO.STAGE_LAYOUTS["enriched"])
    assert [tuple(r) for r in rows.collect()] == [
        (1990, 'a "b', "a", 3, 5, 9), (1990, 'a "b', '"b', 3, 4, 9), (1990, "c c", "c", 2, 2, 9), (None, None, "", None, 1, None),
    ]
    pairs = C.pairs_from_enriched(rows)
    assert [tuple(r) for r in pairs.collect()] == [(1990, 'a "b', "a", '"b', 5, 4, 3, 9)]
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("split(value") == 1


def test_saved_top_is_in_order_and_ranked_once(spark, tmp_out):
    from wordbond.operators import ranking as R

    # Made-up scores with ties, a repeated row, and a missing decade, n-gram and score.
    rows = [(d, f"a {i % 7}", float(i % 5)) for d in (2000, 1990, None, 1800) for i in range(20)] + [(1990, None, 9.0), (1990, "b c", None)]
    IO.write_tsv(spark.createDataFrame(rows, "decade int, ngram string, score double").repartition(5), f"{tmp_out}/scores")
    scores = IO.read_stage(spark, f"{tmp_out}/scores", "scores")
    expected = [tuple(r) for r in R.top_per_decade(scores, 3).orderBy("decade", "rank").collect()]
    assert [r[3] for r in expected] == [1, 2, 3] * 4
    ranked = R.top_in_order(scores, 3)
    assert [tuple(r) for r in ranked.collect()] == expected
    assert "rangepartitioning" not in ranked._jdf.queryExecution().executedPlan().toString()
    long = R.ONE_TASK_TOP + 1
    assert R.top_in_order(scores, long).collect() == R.top_per_decade(scores, long).orderBy("decade", "rank").collect()
    ST.run_stages(spark, tmp_out, k=3, start="scores")
    files = sorted(n for n in os.listdir(f"{tmp_out}/top") if n.startswith("part-"))
    saved = [tuple(r) for n in files for r in IO.read_stage(spark, f"{tmp_out}/top/{n}", "top").collect()]
    assert saved == [r[:3] for r in expected]
    assert R.top_in_order(scores.where("false")).count() == 0
