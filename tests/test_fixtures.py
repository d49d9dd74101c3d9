"""Hand-worked examples: parsing, stop words, totals, scores, ranking and word count."""

import math

import pytest
from count_lines import lines_df
from pyspark.sql import functions as F

from wordbond.functions import scores as S
from wordbond.operators import counts as C
from wordbond.operators import ranking as R
from wordbond.operators import records as P
from wordbond.operators import text as T
from wordbond.plans.pair_run import CollocationRun


def records(spark, rows):
    """Lines from (ngram, year, count) with the unread fourth field."""
    return lines_df(spark, [f"{n}\t{y}\t{c}\t1" for n, y, c in rows])


def test_worked_example(spark):
    run = CollocationRun(records(spark, [("x y", 1992, 5), ("x z", 1996, 6)]), "en", materialize=False)
    totals = {r.word: r.c for r in run.word_totals.collect()}
    assert totals == {"x": 11, "y": 5, "z": 6}
    assert run.decade_totals.collect()[0].n == 22
    assert run.rollup.count() == 8
    assert run.enriched.count() == 4
    dun = {r.ngram: r.score for r in run.scores("dunning").collect()}
    coded = {r.ngram: r.score for r in run.scores("as_coded").collect()}
    assert dun["x y"] == pytest.approx(8.424032, abs=1e-6)
    assert dun["x z"] == pytest.approx(10.623712, abs=1e-6)
    assert coded["x y"] == pytest.approx(-2.836120, abs=1e-6)
    assert coded["x z"] == pytest.approx(-3.502991, abs=1e-6)


def test_parsing_rules(spark):
    lines = [
        "x y\t1999\t5\t1\t1",
        "x y\t2000\t5\t1",
        '" y\t1999\t5\t1',
        "x y\t1999\t5",
        "x y\t1999\t5\t",
        "x\t1999\t5\t1",
        "x y z\t1999\t5\t1",
        "x  y\t1999\t5\t1",
        "x y \t1999\t5\t1",
        " y\t1999\t5\t1",
        "x y\t2015\t5\t1",
        "x y\t987\t5\t1",
        "x y\t1999\tfive\t1",
        "x y\t1999\t5\t1\r",
        "x y\t1999\t-3\t1",
        "x y\t1999\t99999999999999999999\t1",
        "x y\t19a9\t5\t1",
    ]
    got = {r.line_id: (r.decade, r.w1, r.w2, r.match_count) for r in P.bigram_records(lines_df(spark, lines)).collect()}
    assert got == {
        0: (1990, "x", "y", 5),
        1: (2000, "x", "y", 5),
        2: (1990, '"', "y", 5),
        8: (1990, "x", "y", 5),
        10: (2010, "x", "y", 5),
        11: (980, "x", "y", 5),
        13: (1990, "x", "y", 5),
        14: (1990, "x", "y", -3),
    }
    reasons = {r.line_id: r.reason for r in P.rejected_lines(lines_df(spark, lines)).collect()}
    assert reasons == {
        3: "too_few_fields", 4: "too_few_fields", 5: "not_bigram", 6: "not_bigram", 7: "not_bigram",
        9: "not_bigram", 12: "bad_count", 15: "bad_count", 16: "bad_year",
    }
    # The loose parser keeps n-grams of any shape.
    loose = {r.line_id: r.ngram for r in P.parse_records(lines_df(spark, lines)).collect()}
    assert loose[5] == "x" and loose[7] == "x  y" and loose[8] == "x y " and 3 not in loose


def test_stop_words_case_and_repeats(spark):
    rows = [
        ("new york", 1991, 4), ("new york", 1999, 6), ("york city", 1993, 2), ("the city", 1995, 3),
        ("The city", 1990, 5), ("of the", 1995, 9), ("ha ha", 1994, 1), ("new york", 2001, 7),
    ]
    run = CollocationRun(records(spark, rows), "en", materialize=False)
    totals = {(r.decade, r.word): r.c for r in run.word_totals.collect()}
    assert totals == {
        (1990, "The"): 5, (1990, "city"): 10, (1990, "ha"): 2, (1990, "new"): 10, (1990, "york"): 12,
        (2000, "new"): 7, (2000, "york"): 7,
    }
    assert run.rollup.count() == 19
    assert run.enriched.count() == 10
    pairs = sorted(tuple(r) for r in run.pairs.select("decade", "ngram", "c1", "c2", "c12", "n").collect())
    assert pairs == [
        (1990, "The city", 5, 10, 5, 39), (1990, "new york", 10, 12, 10, 39),
        (1990, "york city", 12, 10, 2, 39), (2000, "new york", 7, 7, 7, 14),
    ]
    # The saved enriched stage pairs each bigram with its own rows only.
    again = sorted(tuple(r) for r in C.pairs_from_enriched(run.enriched).select("decade", "ngram", "c1", "c2", "c12", "n").collect())
    assert again == pairs


def test_hebrew(spark):
    rows = [("בית ספר", 1985, 8), ("של בית", 1985, 3), ('" ספר', 1986, 2), ("תל אביב", 1987, 5)]
    he = CollocationRun(records(spark, rows), "he", materialize=False)
    pairs = sorted(tuple(r) for r in he.pairs.select("decade", "ngram", "c1", "c2", "c12", "n").collect())
    assert pairs == [(1980, "בית ספר", 11, 10, 8, 31), (1980, "תל אביב", 5, 5, 5, 31)]
    en = CollocationRun(records(spark, rows), "en", materialize=False)
    assert en.pairs.count() == 4
    assert en.decade_totals.collect()[0].n == 36


@pytest.mark.parametrize(
    "c1,c2,c12,n,as_coded,dunning",
    [
        (1, 284, 1, 2658, 5.648974, 4.475859),
        (5, 11, 5, 22, 3.196007, 8.424032),
        (50, 200, 10, 100000, 29.881243, 74.911658),
        (42, 20, 20, 14307668, -19.999955, 521.093839),
        (2000, 3000, 500, 1000000, 0.0, 3655.463389),
    ],
)
def test_score_values(spark, c1, c2, c12, n, as_coded, dunning):
    df = spark.createDataFrame([("a", "b", c1, c2, c12, n)], "w1 string, w2 string, c1 bigint, c2 bigint, c12 bigint, n bigint")
    row = df.select(S.as_coded().alias("a"), S.dunning().alias("d"), S.dunning("c2", "c1").alias("swapped")).first()
    assert row.a == pytest.approx(as_coded, abs=1e-6)
    assert row.d == pytest.approx(dunning, abs=1e-6)
    assert row.swapped == pytest.approx(row.d, rel=1e-9)


def test_dunning_is_non_negative(spark):
    rows = [(c1, c2, c12, n) for c1 in (1, 7, 300) for c2 in (1, 9, 250) for c12 in (0, 1, 5) for n in (2000, 10**7)
            if c12 <= min(c1, c2)]
    df = spark.createDataFrame(rows, "c1 bigint, c2 bigint, c12 bigint, n bigint")
    assert all(r.d >= -1e-9 and not math.isnan(r.d) for r in df.select(S.dunning().alias("d")).collect())


def test_top_per_decade_keeps_k_on_ties(spark):
    scores = spark.createDataFrame(
        [(1990, "p q", 9.0), (1990, "m n", 7.0), (1990, "k l", 7.0), (1990, "r s", -1.0), (2000, "p q", 2.0)],
        "decade int, ngram string, score double",
    )
    got = sorted(tuple(r) for r in R.top_per_decade(scores, 2).select("decade", "ngram", "rank").collect())
    assert got == [(1990, "k l", 2), (1990, "p q", 1), (2000, "p q", 1)]


def test_positions_match_a_window(spark):
    rows = [(d, f"w{i:03d} x", float((i * 37) % 11)) for d in (1900, 1910, 1920) for i in range(120)]
    scores = spark.createDataFrame(rows, "decade int, ngram string, score double")
    ranked = R.sort_scores(scores)
    got = [tuple(r) for r in ranked.collect()]
    expected = sorted(rows, key=lambda r: (r[0], -round(r[2], 6), r[1]))
    pos = {}
    want = []
    for d, ng, s in expected:
        pos[d] = pos.get(d, 0) + 1
        want.append((d, ng, s, pos[d]))
    assert got == want


def test_word_count_tokens(spark):
    lines = spark.createDataFrame(
        [(1, "the cat  The\tcat."), (2, ""), (3, " the cat"), (4, "a\u000bb c\fd\r")],
        "line_id bigint, value string",
    )
    counts = {r.word: r.total for r in T.word_count(lines).collect()}
    assert counts == {"the": 2, "cat": 2, "The": 1, "cat.": 1, "a\u000bb c": 1, "d": 1}
    toks = [(r.line_id, r.position, r.token) for r in T.tokenize(lines).orderBy("line_id", "position").collect()]
    assert toks[:4] == [(1, 1, "the"), (1, 2, "cat"), (1, 3, "The"), (1, 4, "cat.")]


def test_large_counts_do_not_wrap(spark):
    rows = [("x y", 1601, 2_000_000_000), ("x y", 1602, 2_000_000_000), ("y z", 1611, 3)]
    run = CollocationRun(records(spark, rows), "en", materialize=False)
    pairs = sorted(tuple(r) for r in run.pairs.select("decade", "ngram", "c1", "c2", "c12", "n").collect())
    assert pairs == [(1600, "x y", 4_000_000_000, 4_000_000_000, 4_000_000_000, 8_000_000_000), (1610, "y z", 3, 3, 3, 6)]
    over = C.overflow_totals(run.rollup).collect()
    assert {(r.level, r.total) for r in over} == {(0, 4_000_000_000), (1, 4_000_000_000), (3, 8_000_000_000)}


def test_records_from_text_pairs_stay_within_lines(spark):
    lines = spark.createDataFrame(
        [(1, 1950, "a b c"), (2, 1950, "c a"), (3, None, "a b"), (4, 1951, "a b a b")],
        "line_id bigint, pub_year int, value string",
    )
    got = {(r.ngram, r.year): r.match_count for r in T.bigram_records_from_text(lines).collect()}
    assert got == {("a b", 1950): 1, ("b c", 1950): 1, ("c a", 1950): 1, ("a b", 1951): 2, ("b a", 1951): 1}


def test_repeated_lines(spark):
    df = lines_df(spark, ["a b\t1\t1\t1", "a b\t1\t1\t1", "a b\t1\t1\t1 ", "c d\t1\t1\t1", "c d\t1\t1\t1"])
    got = {r.line: (r.copies, r.first_line_id) for r in P.repeated_lines(df).collect()}
    assert got == {"a b\t1\t1\t1": (2, 0), "c d\t1\t1\t1": (2, 3)}


def test_stop_list_sizes():
    from wordbond.functions.stopwords import stop_words

    assert len(stop_words("en")) == 319 and len(set(stop_words("en"))) == 319
    assert len(stop_words("he")) == 150
    assert {'"', "״", "׳", "1"} <= set(stop_words("he"))
    assert "the" in stop_words("en") and "The" not in stop_words("en")
    with pytest.raises(ValueError):
        stop_words("fr")


def test_top_k_beyond_the_group_limit_uses_positions(spark):
    rows = [(d, f"w{i:03d} x", float((i * 13) % 17)) for d in (1900, 1910) for i in range(60)]
    scores = spark.createDataFrame(rows, "decade int, ngram string, score double")
    small = sorted(tuple(r) for r in R.top_per_decade(scores, 25).collect())
    old = spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    try:
        big = sorted(tuple(r) for r in R.top_per_decade(scores, 25).select("decade", "ngram", "score", "rank").collect())
    finally:
        spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", old)
    assert big == small and len(big) == 50


def test_strict_parsing_fails_on_a_bad_count(spark):
    good = lines_df(spark, ["x y\t1999\t5\t1", "x\t1999\t5"])
    assert P.bigram_records(good, strict=True).count() == 1
    bad = lines_df(spark, ["x y\t1999\t5\t1", "x y\t1999\tfive\t1"])
    assert P.bigram_records(bad).count() == 1
    with pytest.raises(Exception, match="unparsable"):
        P.bigram_records(bad, strict=True).collect()


def test_drop_stop_words_and_attach_totals(spark):
    rows = spark.createDataFrame(
        [(1990, "the", "the x", 3), (1990, "x", "the x", 3), (1990, "The", "The x", 2)],
        "decade int, word string, ngram string, c12 bigint",
    )
    kept = C.drop_stop_words(rows, "en")
    assert sorted(r.word for r in kept.collect()) == ["The", "x"]
    totals = spark.createDataFrame([(1990, "x", 5), (1990, "The", 2)], "decade int, word string, c bigint")
    decades = spark.createDataFrame([(1990, 7)], "decade int, n bigint")
    out = C.attach_decade_totals(C.attach_word_totals(kept, totals, rows_per_task=1), decades)
    assert sorted((r.word, r.c, r.n) for r in out.collect()) == [("The", 2, 7), ("x", 5, 7)]


def test_positions_without_a_broadcast_segment_table(spark, monkeypatch):
    monkeypatch.setattr(R, "SEGMENT_BROADCAST_LIMIT", 0)
    rows = [(d, f"w{i:03d} x", float((i * 7) % 5)) for d in (1900, 1910) for i in range(50)]
    scores = spark.createDataFrame(rows, "decade int, ngram string, score double")
    got = [(r.decade, r.ngram, r.position) for r in R.sort_scores(scores).collect()]
    want = []
    for d in (1900, 1910):
        ranked = sorted((r for r in rows if r[0] == d), key=lambda r: (-r[2], r[1]))
        want += [(d, ng, i + 1) for i, (_, ng, _) in enumerate(ranked)]
    assert got == want


def test_shuffle_partitions_follow_input_size():
    from wordbond.session import shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(256 * 1024**2 * 100) == 100
    assert shuffle_partitions_for(100 * 1024**4) == 409600
    assert shuffle_partitions_for(256 * 1024**2 * 100 + 1) == 101


@pytest.mark.parametrize("counts", [(5, 3, 5, 5), (5, -5, 2, 0), (0, 0, 0, 0), (4, 4, 4, 4)])
def test_scores_survive_divisions_by_zero(spark, counts):
    from wordbond.functions.scores import as_coded, as_coded_underflows, dunning

    row = spark.createDataFrame([("a", "b", *counts)], "w1 string, w2 string, c1 long, c2 long, c12 long, n long")
    assert len(row.select(as_coded(), as_coded_underflows(), dunning()).collect()) == 1
