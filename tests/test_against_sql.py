"""Every batch job against its reference SQL in DuckDB, at scale 0.01."""

import oracle
import pytest

from wordbond.plans import collocation_sql as Q
from wordbond.plans import jobs
from wordbond.plans import text_sql as TQ
from wordbond.plans import wording_sql as WQ

CASES = [
    (jobs.english_records, Q.BIGRAM_RECORDS_EN_SQL),
    (jobs.hebrew_records, Q.BIGRAM_RECORDS_HE_SQL),
    (jobs.english_parsed_lines, Q.PARSED_RECORDS_EN_SQL),
    (jobs.english_quarantine_table, Q.REJECTED_LINES_EN_SQL),
    (jobs.english_repeated_lines, Q.REPEATED_LINES_EN_SQL),
    (jobs.english_word_rows, Q.NON_STOP_WORD_ROWS_EN_SQL),
    (jobs.hebrew_word_rows, Q.NON_STOP_WORD_ROWS_HE_SQL),
    (jobs.english_bigram_counts, Q.BIGRAM_COUNTS_EN_SQL),
    (jobs.hebrew_bigram_counts, Q.BIGRAM_COUNTS_HE_SQL),
    (jobs.english_word_totals, Q.WORD_TOTALS_EN_SQL),
    (jobs.hebrew_word_totals, Q.WORD_TOTALS_HE_SQL),
    (jobs.english_decade_totals, Q.DECADE_TOTALS_EN_SQL),
    (jobs.hebrew_decade_totals, Q.DECADE_TOTALS_HE_SQL),
    (jobs.english_count_rollup, Q.COUNT_ROLLUP_EN_SQL),
    (jobs.english_enriched_counts, Q.ENRICHED_COUNTS_EN_SQL),
    (jobs.english_pair_counts, Q.PAIR_COUNTS_EN_SQL),
    (jobs.hebrew_pair_counts, Q.PAIR_COUNTS_HE_SQL),
    (jobs.english_overflow_totals, Q.OVERFLOW_TOTALS_EN_SQL),
    (jobs.english_year_series, Q.YEAR_SERIES_EN_SQL),
    (jobs.english_dunning_scores, Q.DUNNING_SCORES_EN_SQL),
    (jobs.hebrew_dunning_scores, Q.DUNNING_SCORES_HE_SQL),
    (jobs.english_as_coded_scores, Q.AS_CODED_SCORES_EN_SQL),
    (jobs.english_top_pairs, Q.TOP_PAIRS_EN_SQL),
    (jobs.english_top_pairs_as_coded, Q.TOP_PAIRS_AS_CODED_EN_SQL),
    (jobs.hebrew_top_pairs, Q.TOP_PAIRS_HE_SQL),
    (jobs.english_scores_sorted, Q.SCORES_SORTED_EN_SQL),
    (jobs.english_bigrams_by_frequency, Q.BIGRAMS_BY_FREQUENCY_EN_SQL),
    (jobs.english_top_words, Q.TOP_WORDS_EN_SQL),
    (jobs.english_word_collocates, Q.WORD_COLLOCATES_EN_SQL),
    (jobs.english_underflow_share, Q.UNDERFLOW_SHARE_EN_SQL),
    (jobs.english_method_agreement, Q.METHOD_AGREEMENT_EN_SQL),
    (jobs.english_decade_profile, Q.DECADE_PROFILE_EN_SQL),
    (jobs.english_stage_row_counts, Q.STAGE_ROW_COUNTS_EN_SQL),
    (jobs.english_collocation_trajectory, Q.TRAJECTORY_EN_SQL),
    (jobs.english_scores_by_decade_layout, Q.SCORES_SORTED_EN_SQL),
    (jobs.english_top_tsv_round_trip, Q.TOP_EXPORT_EN_SQL),
    (jobs.english_staged_run, Q.TOP_PAIRS_EN_SQL),
    (jobs.book_word_counts, TQ.WORD_COUNT_BOOKS_SQL),
    (jobs.book_word_count_files, TQ.WORD_COUNT_BOOKS_SQL),
    (jobs.book_tokens, TQ.BOOK_TOKENS_SQL),
    (jobs.book_bigram_records, TQ.BOOK_BIGRAM_RECORDS_SQL),
    (jobs.judgment_consensus, TQ.JUDGMENT_CONSENSUS_SQL),
    (jobs.english_top_precision, TQ.TOP_PRECISION_EN_SQL),
    (jobs.english_threshold_fit, TQ.THRESHOLD_FIT_EN_SQL),
    (jobs.feed_events, TQ.FEED_EVENTS_SQL),
    (jobs.hebrew_as_coded_scores, Q.AS_CODED_SCORES_HE_SQL),
    (jobs.hebrew_word_collocates, Q.WORD_COLLOCATES_HE_SQL),
    (jobs.hebrew_top_words, Q.TOP_WORDS_HE_SQL),
    (jobs.hebrew_top_precision, TQ.TOP_PRECISION_HE_SQL),
    (jobs.book_top_pairs, TQ.TOP_PAIRS_BOOKS_SQL),
    (jobs.hebrew_collocation_trajectory, Q.TRAJECTORY_HE_SQL),
    (jobs.english_word_clusters, Q.WORD_CLUSTERS_EN_SQL),
    (jobs.english_rising_pairs, Q.RISING_PAIRS_EN_SQL),
    (jobs.english_usage_shift, Q.USAGE_SHIFT_EN_SQL),
    (jobs.english_measure_comparison, TQ.MEASURE_COMPARISON_EN_SQL),
    (jobs.english_refresh_after_feed, TQ.REFRESH_AFTER_FEED_SQL),
    (jobs.book_concordance, TQ.CONCORDANCE_BOOKS_SQL),
    (jobs.book_dates, TQ.BOOK_DATES_SQL),
    (jobs.english_spelling_takeovers, WQ.SPELLING_TAKEOVERS_EN_SQL),
    (jobs.book_separated_pairs, WQ.SEPARATED_PAIRS_BOOKS_SQL),
    (jobs.book_line_surprise, WQ.BOOK_LINE_SURPRISE_SQL),
    (jobs.english_similar_words, WQ.SIMILAR_WORDS_EN_SQL),
    (jobs.book_keywords, WQ.BOOK_KEYWORDS_SQL),
    (jobs.english_collocation_dictionary, WQ.COLLOCATION_DICTIONARY_EN_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return oracle.duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, con, job, sql):
    df = job(spark, sf001)
    cols = df.columns
    oracle.assert_same_rows(oracle.rows_of_spark(df, cols), oracle.rows_of_duck(con, sql, cols))


def test_sorted_scores_come_back_in_order(spark, sf001):
    rows = jobs.english_scores_sorted(spark, sf001).collect()
    keys = [(r.decade, r.position) for r in rows]
    assert keys == sorted(keys)
    assert all(r.position >= 1 for r in rows)


def test_stage_laws(spark, sf001):
    counts = {r.stage: r.row_count for r in jobs.english_stage_row_counts(spark, sf001).collect()}
    assert counts["records"] <= counts["lines"]
    assert counts["pairs"] <= counts["bigrams"]
    assert counts["top"] <= 100 * counts["decades"]


def test_rejected_and_records_cover_every_line(spark, sf001):
    recs = {r.line_id for r in jobs.english_records(spark, sf001).select("line_id").collect()}
    bad = {r.line_id for r in jobs.english_rejected_lines(spark, sf001).select("line_id").collect()}
    lines = {r.line_id for r in jobs.corpus_lines(spark, sf001, "en").select("line_id").collect()}
    assert recs.isdisjoint(bad) and recs | bad == lines
