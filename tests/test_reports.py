"""Hand-worked examples of the reports built on pairs, totals and judgments."""

import datetime as dt
import math
import os
import re

import pytest
from count_lines import lines_df
from pyspark.sql import functions as F

from wordbond.operators import judgments as J
from wordbond.operators import scoring as M
from wordbond.operators.dating import date_books
from wordbond.operators.text import concordance
from wordbond.operators.trends import usage_shift
from wordbond.plans import jobs, top_store
from wordbond.plans.pair_run import CollocationRun

LINES = [
    "x y\t1992\t2\t1",
    "x y\t1992\t3\t1",
    "x z\t1996\t6\t1",
    "x y\t2003\t4\t1",
    "the x\t1985\t3\t1",
    "bad",
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    lines_df(spark, LINES).write.parquet(os.path.join(folder, "eng_bigram_lines.parquet"))
    books = spark.createDataFrame(
        [(1, 1, 1, 1950, "x y z"), (2, 1, 2, None, "x z")],
        "line_id bigint, book_id bigint, line_no int, pub_year int, value string",
    )
    books.write.parquet(os.path.join(folder, "book_lines.parquet"))
    return folder


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_partners_of_each_word(spark, tables):
    # In the 1990s "x z" scores 10.62 and "x y" 8.42.
    assert _rows(jobs.english_word_collocates(spark, tables), "decade", "word", "rank", "partner", "ngram") == [
        (1990, "x", 1, "z", "x z"), (1990, "x", 2, "y", "x y"), (1990, "y", 1, "x", "x y"), (1990, "z", 1, "x", "x z"),
        (2000, "x", 1, "y", "x y"), (2000, "y", 1, "x", "x y"),
    ]


def test_pairs_through_the_decades(spark, tables):
    rows = jobs.english_collocation_trajectory(spark, tables)
    assert _rows(rows, "ngram", "decade", "position", "in_top") == [
        ("x y", 1990, 2, True), ("x y", 2000, 1, True), ("x z", 1990, 1, True),
    ]
    # Two words that never occur apart, in half of all positions each: 16 ln 2.
    assert rows.where("decade = 2000").first().score == pytest.approx(16 * math.log(2))


def test_pairs_that_rose_since_the_decade_before(spark, tables):
    got = {(r.decade, r.ngram): r for r in jobs.english_rising_pairs(spark, tables).collect()}
    assert {k: (r.previous_decade, r.before, r.now, r["rank"]) for k, r in got.items()} == {
        (1990, "x z"): (1980, 0, 6, 1), (1990, "x y"): (1980, 0, 5, 2), (2000, "x y"): (1990, 5, 4, 1),
    }
    # Totals are 3, 22 and 8 words.
    assert got[1990, "x z"].growth == pytest.approx(12 * math.log(25 / 22))
    assert got[2000, "x y"].growth == pytest.approx(2 * (4 * math.log(4 / 2.4) + 5 * math.log(5 / 6.6)))


def test_company_of_words_changes(spark):
    rows = [
        (1970, "x", "y", 3.0), (1970, "y", "x", 1.0), (1970, "x", "z", 3.0), (1990, "x", "y", 2.0), (1990, "x", "v", float("nan")),
        (2000, "v", "x", 5.0),
    ]
    pairs = spark.createDataFrame(rows, "decade int, w1 string, w2 string, score double")
    got = {(r.word, r.decade): tuple(r)[2:] for r in usage_shift(pairs).collect()}
    # In 1970, x has the profile y 4, z 3; the undefined score of x and v counts as 0.
    assert got == {
        ("x", 1990): (1970, 1, pytest.approx(0.8)), ("x", 2000): (1990, 1, 0.0),
        ("y", 1990): (1970, 1, pytest.approx(1.0)), ("v", 2000): (1990, 1, None),
    }


def test_books_are_dated_by_their_words(spark):
    totals = spark.createDataFrame(
        [(1900, "x", 9), (1900, "y", 1), (1950, "x", 1), (1950, "y", 9), (1960, "y", -4)], "decade int, word string, c long"
    )
    decades = spark.createDataFrame([(1900, 10), (1950, 10), (1960, -4)], "decade int, n long")
    books = [(1, 1957, "y y x"), (2, None, "x q"), (2, None, "x"), (3, 1901, "q"), (4, None, ""), (5, 1999, "x y"), (5, 1903, "")]
    lines = spark.createDataFrame(books, "book_id long, pub_year int, value string")
    # Two words and no text in the 1960s: each word has the share 1/2, more than the mixed book finds elsewhere.
    assert _rows(date_books(lines, totals, decades), "book_id", "pub_decade", "words", "estimated_decade") == [
        (1, 1950, 3, 1960), (2, None, 2, 1900), (3, 1900, 0, None), (4, None, 0, None), (5, 1900, 2, 1960),
    ]


def test_books_are_dated_over_many_decades(spark):
    spans = [1490, 1500, 1590, 1600, 1750, 1760, 1990]
    totals = spark.createDataFrame([(d, f"w{d}", 50) for d in spans] + [(d, "all", 50) for d in spans], "decade int, word string, c long")
    lines = spark.createDataFrame([(d, None, f"w{d} all") for d in spans], "book_id long, pub_year int, value string")
    dated = date_books(lines, totals, totals.groupBy("decade").agg(F.sum("c").alias("n")))
    assert [(r.words, r.estimated_decade) for r in dated.orderBy("book_id").collect()] == [(2, d) for d in spans]
    # A task would hold a row for each decade of each book.
    plan = dated._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[book_id#\d+L?, period#", plan) and not re.search(r"Aggregate \[book_id#\d+L?, decade#", plan)


def test_places_of_top_pairs(spark):
    lines = spark.createDataFrame(
        [(1, 7, 1957, "a b a b"), (2, 7, None, "a b"), (3, 8, 1960, "a b"), (4, 7, 1950, "1 2 3 4 5 6 a b 7 8 9 10 11 12"), (5, 7, 1950, "a")],
        "line_id long, book_id long, pub_year int, value string",
    )
    top = spark.createDataFrame([(1950, "a b", 3), (1950, "b a", 4)], "decade int, ngram string, rank int")
    assert [tuple(r) for r in concordance(lines, top).orderBy("line_id", "position").collect()] == [
        (1, 1, 7, 1950, "a b", 3, "", "a b"), (1, 2, 7, 1950, "b a", 4, "a", "b"), (1, 3, 7, 1950, "a b", 3, "a b", ""),
        (4, 7, 7, 1950, "a b", 3, "2 3 4 5 6", "7 8 9 10 11"),
    ]


def test_measures_are_judged_by_couples(spark):
    # By frequency, "a b" stands above one rejected pair and level with the other.
    rows = [(1990, "a b", 5, 9, 4, 99), (2000, "a b", 9, 9, 2, 99), (1990, "c d", 9, 9, 4, 99), (1990, "e f", 9, 9, 1, 99), (1990, "g h", 9, 9, 0, 99)]
    pairs = spark.createDataFrame(rows, "decade int, ngram string, c1 long, c2 long, c12 long, n long")
    words = F.split("ngram", " ")
    pairs = pairs.withColumn("w1", words[0]).withColumn("w2", words[1])
    labeled = spark.createDataFrame([("a b", True), ("c d", False), ("e f", False), ("g h", True)], "ngram string, label boolean")
    got = {r.measure: tuple(r)[1:] for r in J.measure_quality(pairs, labeled).collect()}
    assert len(got) == 6
    assert got["frequency"] == (3, 1, 0.75) and got["pmi"] == (3, 1, 1.0)
    assert set(J.measure_quality(pairs, labeled.where("label")).select("auc").toPandas()["auc"].isna()) == {True}


def test_top_list_is_replaced_and_changes_reported(spark, tmp_path):
    path = str(tmp_path / "list")
    first = CollocationRun(lines_df(spark, LINES), k=1)
    top_store.publish_top(top_store.defined_scores(first).where("ngram <> 'x y'").selectExpr("*", "1 as rank"), path)
    report = top_store.refresh_top(path, CollocationRun(lines_df(spark, [*LINES, "x y\t1993\t90\t1"]), k=1))
    assert _rows(report, "decade", "ngram", "change") == [
        (1990, "x y", "entered"), (1990, "x z", "left"), (2000, "x y", "entered"),
    ]
    assert report.where("new_score is null").count() == 0
    assert _rows(top_store.read_top(spark, path), "decade", "ngram") == [(1990, "x y"), (2000, "x y")]
    again = top_store.refresh_top(path, first)
    assert {r.change for r in again.where("decade = 2000").collect()} == {"same"}


def test_most_frequent_words(spark, tables):
    assert _rows(jobs.english_top_words(spark, tables), "decade", "rank", "word", "c") == [
        (1980, 1, "x", 3), (1990, 1, "x", 11), (1990, 2, "z", 6), (1990, 3, "y", 5), (2000, 1, "x", 4), (2000, 2, "y", 4),
    ]


def test_profile_of_a_decade_without_pairs(spark, tables):
    columns = ("decade", "records", "match_sum", "bigrams", "words", "n", "pairs")
    assert _rows(jobs.english_decade_profile(spark, tables), *columns) == [
        (1980, 1, 3, 1, 1, 3, 0), (1990, 3, 11, 2, 3, 22, 2), (2000, 1, 4, 1, 2, 8, 1),
    ]


def test_yearly_series(spark, tables):
    assert _rows(jobs.english_year_series(spark, tables), "ngram", "year", "match_count") == [
        ("the x", 1985, 3), ("x y", 1992, 5), ("x y", 2003, 4), ("x z", 1996, 6),
    ]


def test_pairs_of_dated_book_lines(spark, tables):
    rows = jobs.book_top_pairs(spark, tables)
    assert _rows(rows, "decade", "rank", "ngram") == [(1950, 1, "x y"), (1950, 2, "y z")]
    score = 2 * (math.log(2) + math.log(2 / 3) + 2 * math.log(4 / 3))
    assert [r.score for r in rows.collect()] == pytest.approx([score, score])


def test_agreement_of_two_top_lists(spark):
    top = lambda ngrams: spark.createDataFrame([(1990, g) for g in ngrams], "decade int, ngram string")
    rows = M.method_agreement(top(["p", "q", "r"]), top(["q", "s"]))
    assert [tuple(r) for r in rows.collect()] == [(1990, 3, 2, 1, 0.25)]


def test_share_of_underflows(spark):
    pairs = [(1990, "a", "b", 5, 11, 5, 22), (1990, "a", "c", 2000, 3000, 500, 1_000_000), (1990, "a", "d", 0, 3, 0, 22)]
    df = spark.createDataFrame(pairs, "decade int, w1 string, w2 string, c1 long, c2 long, c12 long, n long")
    assert [tuple(r) for r in M.underflow_share(df).collect()] == [(1990, 2, 1, 0.5)]


def test_consensus_takes_each_judges_latest_verdict(spark):
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [
        (1, "en", " x  y ", "a", early, False), (2, "en", "x y", "a", late, True),
        (3, "en", "x y", "b", early, True), (4, "en", "x y", "c", early, False),
        (5, "en", "x z", "a", early, True), (6, "en", "x z", "a", early, False), (7, "en", "x z", "b", early, None),
        (8, "he", "x y", "a", early, True), (9, "he", "x y", "b", early, False),
    ]
    judged = spark.createDataFrame(
        rows, "judgment_id long, lang string, ngram string, judge string, judged_at timestamp, is_collocation boolean"
    )
    got = J.consensus(judged)
    assert {tuple(r) for r in got.select("lang", "ngram", "judges", "yes", "no", "unsure", "majority").collect()} == {
        ("en", "x y", 3, 2, 1, 0, True), ("en", "x z", 2, 0, 1, 1, False), ("he", "x y", 2, 1, 1, 0, None),
    }
    assert _rows(J.labels(got, "en"), "ngram", "label") == [("x y", True), ("x z", False)]


def test_precision_counts_labeled_pairs_only(spark):
    top = spark.createDataFrame([(1990, "a"), (1990, "b"), (1990, "c"), (2000, "c")], "decade int, ngram string")
    labeled = spark.createDataFrame([("a", True), ("b", False), ("z", True)], "ngram string, label boolean")
    assert _rows(J.top_precision(top, labeled), "decade", "top_rows", "labeled", "positives", "precision") == [
        (1990, 3, 2, 1, 0.5), (2000, 1, 0, 0, None),
    ]


def test_smallest_of_the_best_thresholds(spark):
    # Cut-offs 2 and 4 are right for four of the five pairs.
    scores = [(1990, "a", 1.0), (1990, "b", 2.0), (1990, "c", 3.0), (1990, "d", 4.0), (1990, "e", 5.0), (2000, "e", 0.5)]
    labeled = [("a", False), ("b", True), ("c", False), ("d", True), ("e", True)]
    best = J.threshold_fit(
        spark.createDataFrame(scores, "decade int, ngram string, score double"),
        spark.createDataFrame(labeled, "ngram string, label boolean"),
    )
    assert _rows(best, "threshold", "accuracy", "labeled", "positives") == [(2.0, 0.8, 5, 3)]
