"""Ready-made jobs over a folder of corpus tables.

Each function takes a session and the folder holding the Parquet tables
(``eng_bigram_lines``, ``heb_bigram_lines``, ``book_lines``, ``bigram_feed``,
``pair_judgments``) and returns a DataFrame. Jobs that read a table
from several branches save it first, so they start work when called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.operators import approx as A
from wordbond.operators import bursts as B
from wordbond.operators import counts as C
from wordbond.operators import dating as D
from wordbond.operators import dictionary
from wordbond.operators import graph as G
from wordbond.operators import judgments as J
from wordbond.operators import keywords
from wordbond.operators import ranking as R
from wordbond.operators import records as P
from wordbond.operators import scoring as M
from wordbond.operators import similarity
from wordbond.operators import text as T
from wordbond.operators import trends as W
from wordbond.operators import turning as TP
from wordbond.operators import variants as V
from wordbond.operators import wording as L
from wordbond.plans import phrases
from wordbond.plans import staged as S
from wordbond.plans import top_store
from wordbond.plans.pair_run import CollocationRun
from wordbond.session import materialize, scratch_dir
from wordbond.sources import files as IO
from wordbond.sources.tables import BIGRAM_FEED, BOOK_LINES, LINE_TABLES, PAIR_JUDGMENTS, read_table, spread


def corpus_lines(spark: SparkSession, tables_dir: str, lang: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, LINE_TABLES[lang]).select("line_id", "line"))


def corpus_run(spark: SparkSession, tables_dir: str, lang: str = "en", method: str = "dunning") -> CollocationRun:
    """A run whose bigram table is saved once, for jobs that read it from several branches."""
    return CollocationRun(corpus_lines(spark, tables_dir, lang), lang=lang, method=method)


def single_pass_run(spark: SparkSession, tables_dir: str, lang: str = "en") -> CollocationRun:
    """A run kept as one lazy plan, for jobs that read the bigram table once."""
    return CollocationRun(corpus_lines(spark, tables_dir, lang), lang=lang, materialize=False)


# Records and validation -----------------------------------------------------

def english_records(spark, tables_dir):
    return single_pass_run(spark, tables_dir, "en").records


def hebrew_records(spark, tables_dir):
    return single_pass_run(spark, tables_dir, "he").records


def english_parsed_lines(spark, tables_dir):
    return P.parse_records(corpus_lines(spark, tables_dir, "en"))


def english_rejected_lines(spark, tables_dir):
    return P.rejected_lines(corpus_lines(spark, tables_dir, "en"))


def english_repeated_lines(spark, tables_dir):
    return P.repeated_lines(corpus_lines(spark, tables_dir, "en"))


def english_word_rows(spark, tables_dir):
    return C.non_stop_word_rows(english_records(spark, tables_dir), "en")


def hebrew_word_rows(spark, tables_dir):
    return C.non_stop_word_rows(hebrew_records(spark, tables_dir), "he")


# Counts and totals ----------------------------------------------------------

def english_bigram_counts(spark, tables_dir):
    return single_pass_run(spark, tables_dir, "en").bigrams


def hebrew_bigram_counts(spark, tables_dir):
    return single_pass_run(spark, tables_dir, "he").bigrams


def english_word_totals(spark, tables_dir):
    return single_pass_run(spark, tables_dir, "en").word_totals


def hebrew_word_totals(spark, tables_dir):
    return single_pass_run(spark, tables_dir, "he").word_totals


def english_decade_totals(spark, tables_dir):
    return single_pass_run(spark, tables_dir, "en").decade_totals


def hebrew_decade_totals(spark, tables_dir):
    return single_pass_run(spark, tables_dir, "he").decade_totals


def english_count_rollup(spark, tables_dir):
    return corpus_run(spark, tables_dir, "en").rollup


def english_enriched_counts(spark, tables_dir):
    return corpus_run(spark, tables_dir, "en").enriched


def english_pair_counts(spark, tables_dir):
    return corpus_run(spark, tables_dir, "en").pairs


def hebrew_pair_counts(spark, tables_dir):
    return corpus_run(spark, tables_dir, "he").pairs


def english_overflow_totals(spark, tables_dir):
    return C.overflow_totals(corpus_run(spark, tables_dir, "en").rollup)


def english_year_series(spark, tables_dir):
    return C.year_series(english_records(spark, tables_dir))


# Scores and rankings --------------------------------------------------------

def english_dunning_scores(spark, tables_dir):
    return corpus_run(spark, tables_dir, "en").scores("dunning")


def hebrew_dunning_scores(spark, tables_dir):
    return corpus_run(spark, tables_dir, "he").scores("dunning")


def english_as_coded_scores(spark, tables_dir):
    return corpus_run(spark, tables_dir, "en").scores("as_coded")


def english_top_pairs(spark, tables_dir):
    return corpus_run(spark, tables_dir, "en").top("dunning")


def english_top_pairs_as_coded(spark, tables_dir):
    return corpus_run(spark, tables_dir, "en").top("as_coded")


def hebrew_top_pairs(spark, tables_dir):
    return corpus_run(spark, tables_dir, "he").top("dunning")


def english_scores_sorted(spark, tables_dir):
    return R.sort_scores(english_dunning_scores(spark, tables_dir))


def english_bigrams_by_frequency(spark, tables_dir):
    return R.sort_by_frequency(english_bigram_counts(spark, tables_dir))


def english_top_words(spark, tables_dir):
    return R.top_words(english_word_totals(spark, tables_dir), 20)


def english_word_collocates(spark, tables_dir):
    run = corpus_run(spark, tables_dir, "en")
    return R.word_collocates(M.score_pairs(run.pairs, "dunning", keep_words=True), 5)


def english_underflow_share(spark, tables_dir):
    return M.underflow_share(corpus_run(spark, tables_dir, "en").pairs)


def english_method_agreement(spark, tables_dir):
    run = corpus_run(spark, tables_dir, "en").with_saved_pairs()
    return M.method_agreement(run.top("dunning"), run.top("as_coded"))


def english_stage_row_counts(spark, tables_dir):
    return corpus_run(spark, tables_dir, "en").with_saved_pairs().stage_row_counts()


def english_decade_profile(spark, tables_dir):
    """Per decade: records, their count sum, bigrams, words, n and scorable pairs."""
    run = corpus_run(spark, tables_dir, "en")

    def per(df, name):
        return df.groupBy("decade").agg(F.count(F.lit(1)).alias(name))

    rec = run.records_per_decade()
    return (
        rec.join(per(run.bigrams, "bigrams"), "decade")
        .join(per(run.word_totals, "words"), "decade", "left")
        .join(run.decade_totals, "decade", "left")
        .join(per(run.pairs, "pairs"), "decade", "left")
        .select(
            "decade", "records", "match_sum", "bigrams",
            F.coalesce("words", F.lit(0)).alias("words"), "n", F.coalesce("pairs", F.lit(0)).alias("pairs"),
        )
    )


def english_collocation_trajectory(spark, tables_dir):
    """Every English pair that reached a top list, through all decades where it is scored."""
    return collocation_trajectory(spark, tables_dir, "en")


def hebrew_collocation_trajectory(spark, tables_dir):
    """Every Hebrew pair that reached a top list, through all decades where it is scored."""
    return collocation_trajectory(spark, tables_dir, "he")


def collocation_trajectory(spark, tables_dir, lang):
    run = corpus_run(spark, tables_dir, lang).with_saved_pairs()
    tracked = run.top().select("ngram").distinct()
    ranked = R.sort_scores(run.scores())
    # The tracked set holds at most k rows per decade; adaptive execution
    # broadcasts it once it has measured it.
    return ranked.join(tracked, "ngram", "left_semi").select(
        "ngram", "decade", "score", "position", (F.col("position") <= run.k).alias("in_top")
    )


def english_word_clusters(spark, tables_dir):
    run = corpus_run(spark, tables_dir, "en").with_saved_pairs()
    top = run.top().join(run.pairs.select("decade", "ngram", "w1", "w2"), ["decade", "ngram"])
    # A decade's top list has at most k pairs, so each decade's graph is small.
    return G.small_graph_clusters(top)


def english_rising_pairs(spark, tables_dir):
    run = corpus_run(spark, tables_dir, "en")
    return W.rising_pairs(run.bigrams, run.decade_totals, "en")


def english_usage_shift(spark, tables_dir):
    run = corpus_run(spark, tables_dir, "en")
    return W.usage_shift(M.score_pairs(run.pairs, "dunning", keep_words=True))


def english_pair_bursts(spark, tables_dir):
    """The periods in which English 2-grams were suddenly in fashion."""
    return B.pair_bursts(materialize(english_year_series(spark, tables_dir), "year-series"))


def english_spelling_takeovers(spark, tables_dir):
    """English spellings that a near-identical one replaced, and since when."""
    return V.spelling_takeovers(corpus_run(spark, tables_dir, "en").word_totals)


def english_turning_points(spark, tables_dir):
    """The decades in which an English word's share of all words changed lastingly."""
    run = corpus_run(spark, tables_dir, "en")
    return TP.turning_points(run.word_totals, run.decade_totals)


def english_similar_words(spark, tables_dir):
    """English words that keep similar company, whether or not they ever occur together."""
    run = corpus_run(spark, tables_dir, "en")
    return similarity.similar_words(similarity.partner_profiles(C.scorable_bigrams(run.bigrams, "en"), run.word_totals, run.decade_totals))


def english_approx_distinct_bigrams(spark, tables_dir):
    records = english_records(spark, tables_dir)
    return A.approx_distinct_per_group(records, "decade", "ngram", name="approx_bigrams")


def english_approx_score_quantiles(spark, tables_dir):
    return A.score_quantiles(english_dunning_scores(spark, tables_dir))


# Book text ------------------------------------------------------------------

def book_lines(spark, tables_dir):
    return spread(read_table(spark, tables_dir, BOOK_LINES))


def book_tokens(spark, tables_dir):
    return T.tokenize(book_lines(spark, tables_dir))


def book_word_counts(spark, tables_dir):
    return T.word_count(book_lines(spark, tables_dir))


def book_word_count_files(spark, tables_dir):
    """Write the book word count as tab-separated text to a new folder, refusing to overwrite; read it back."""
    path = scratch_dir(spark, "word-count")
    IO.write_tsv(T.word_count(book_lines(spark, tables_dir)), path, ["word", "total"], mode="errorifexists")
    return IO.read_tsv(spark, path, IO.STAGE_LAYOUTS["word_counts"])


def book_bigram_records(spark, tables_dir):
    return T.bigram_records_from_text(book_lines(spark, tables_dir))


def book_top_pairs(spark, tables_dir):
    """The strongest English pairs of each decade of publication in the book text."""
    records = P.typed_records(book_bigram_records(spark, tables_dir))
    return CollocationRun(records=records, lang="en").top()


def book_fixed_phrases(spark, tables_dir):
    return phrases.fixed_phrases(book_lines(spark, tables_dir))


def book_concordance(spark, tables_dir):
    """Where the English top pairs of a book's own decade occur in it."""
    return T.concordance(book_lines(spark, tables_dir), english_top_pairs(spark, tables_dir))


def book_dates(spark, tables_dir):
    """The decade of the English corpus whose words fit each book best."""
    run = corpus_run(spark, tables_dir, "en")
    return D.date_books(book_lines(spark, tables_dir), run.word_totals, run.decade_totals)


def book_separated_pairs(spark, tables_dir):
    """Word pairs of the books that keep a fixed distance with other words between them."""
    return L.separated_pairs(book_lines(spark, tables_dir), "en")


def book_keywords(spark, tables_dir):
    """The 20 words that set each book apart from all others."""
    return keywords.book_keywords(book_lines(spark, tables_dir), "en")


def book_line_surprise(spark, tables_dir):
    """How unexpected the wording of each book line is to the English corpus."""
    return L.line_surprise(book_lines(spark, tables_dir), corpus_run(spark, tables_dir, "en").bigrams)


def book_heavy_hitters(spark, tables_dir):
    return A.frequent_tokens(book_lines(spark, tables_dir))


# Human judgments ------------------------------------------------------------

def judgments(spark, tables_dir):
    return read_table(spark, tables_dir, PAIR_JUDGMENTS)


def judgment_consensus(spark, tables_dir):
    return J.consensus(judgments(spark, tables_dir))


def english_top_precision(spark, tables_dir):
    labeled = J.labels(judgment_consensus(spark, tables_dir), "en")
    return J.top_precision(english_top_pairs(spark, tables_dir), labeled)


def english_collocation_dictionary(spark, tables_dir):
    """Every English pair that reached a top list, with the judges' verdict and its earliest quotation."""
    run = corpus_run(spark, tables_dir, "en")
    top = materialize(R.top_per_decade(top_store.defined_scores(run), run.k), "top-pairs")
    consensus = judgment_consensus(spark, tables_dir)
    return dictionary.collocation_dictionary(top, consensus, book_lines(spark, tables_dir), "en")


def english_threshold_fit(spark, tables_dir):
    labeled = J.labels(judgment_consensus(spark, tables_dir), "en")
    return J.threshold_fit(english_dunning_scores(spark, tables_dir), labeled)


def english_measure_comparison(spark, tables_dir):
    labeled = J.labels(judgment_consensus(spark, tables_dir), "en")
    return J.measure_quality(corpus_run(spark, tables_dir, "en").pairs, labeled)


def english_collocation_classifier(spark, tables_dir):
    from wordbond.operators.classifier import train_and_predict

    run = corpus_run(spark, tables_dir, "en")
    labeled = J.labels(judgment_consensus(spark, tables_dir), "en")
    return train_and_predict(run.pairs, labeled)


# Files ----------------------------------------------------------------------

def english_top_tsv_round_trip(spark, tables_dir):
    """Export the top list as tab-separated text, best first per decade, and read it back."""
    path = scratch_dir(spark, "top-tsv")
    top = english_top_pairs(spark, tables_dir).orderBy("decade", "rank")
    IO.write_tsv(top, path, ["decade", "ngram", "score"], mode="overwrite")
    return IO.read_stage(spark, path, "top")


def english_scores_by_decade_layout(spark, tables_dir):
    """Write all scores one folder per decade, best first; read back with stored positions."""
    path = scratch_dir(spark, "scores-by-decade")
    ranked = R.sort_scores(english_dunning_scores(spark, tables_dir))
    IO.write_by_decade(ranked.select("decade", "ngram", "score"), path)
    stored = IO.read_by_decade(spark, path)
    placed = R.add_positions(stored, "decade", [F.col("_file").asc(), F.col("_row").asc()])
    return placed.select("decade", "ngram", "score", "position")


def english_staged_run(spark, tables_dir):
    """The chained run from the lines, saving every step as text under a new folder."""
    out = scratch_dir(spark, "staged")
    return S.run_stages(spark, out, corpus_lines(spark, tables_dir, "en"), lang="en")


# The feed as a table ---------------------------------------------------------

def feed_events(spark, tables_dir):
    """Distinct events of the landing feed: ``event_id, sent_at, first_arrived_at, line, deliveries``."""
    feed = read_table(spark, tables_dir, BIGRAM_FEED)
    return feed.groupBy("event_id").agg(
        F.min("sent_at").alias("sent_at"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.min("line").alias("line"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def english_refresh_after_feed(spark, tables_dir):
    """Publish the English top list, bring it up to date with the feed, and report the changes.

    The corpus is parsed once: the feed's records are added to its saved counts.
    """
    path = scratch_dir(spark, "top-list")
    run = corpus_run(spark, tables_dir, "en")
    top_store.publish_top(R.top_per_decade(top_store.defined_scores(run), run.k), path)
    columns = ["decade", "w1", "w2", "match_count"]
    counted = run.bigrams.withColumnRenamed("c12", "match_count").select(columns)
    landed = P.bigram_records(feed_events(spark, tables_dir), id_col=None).select(columns)
    return top_store.refresh_top(path, CollocationRun(records=counted.union(landed), lang="en"))


def feed_lag_quantiles(spark, tables_dir):
    from wordbond.streaming.feed import lag_quantiles

    return lag_quantiles(feed_events(spark, tables_dir))


def english_quarantine_table(spark, tables_dir):
    """Write every rejected English line with its reason to a quarantine table; return the table."""
    path = scratch_dir(spark, "quarantine")
    english_rejected_lines(spark, tables_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Hebrew rankings and evaluation ---------------------------------------------

def hebrew_as_coded_scores(spark, tables_dir):
    return corpus_run(spark, tables_dir, "he").scores("as_coded")


def hebrew_word_collocates(spark, tables_dir):
    run = corpus_run(spark, tables_dir, "he")
    return R.word_collocates(M.score_pairs(run.pairs, "dunning", keep_words=True), 5)


def hebrew_top_words(spark, tables_dir):
    return R.top_words(hebrew_word_totals(spark, tables_dir), 20)


def hebrew_top_precision(spark, tables_dir):
    labeled = J.labels(judgment_consensus(spark, tables_dir), "he")
    return J.top_precision(hebrew_top_pairs(spark, tables_dir), labeled)
