"""Reference SQL (DuckDB) for the book-text, judgment and feed jobs."""

from __future__ import annotations

from wordbond.plans.collocation_sql import as_coded_sql, corpus_ctes, dunning_sql, parsed_cte, run_ctes

TOKENS = r"regexp_extract_all(value, '[^ \t\n\r\f]+')"

WORD_COUNT_BOOKS_SQL = (
    f"SELECT word, count(*) AS total FROM (SELECT unnest({TOKENS}) AS word FROM book_lines) t GROUP BY word"
)
BOOK_TOKENS_SQL = f"""SELECT line_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS token
FROM (SELECT line_id, {TOKENS} AS t FROM book_lines) s"""
BOOK_BIGRAM_RECORDS_SQL = f"""SELECT ngram, year, count(*) AS match_count FROM (
  SELECT pub_year AS year, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS ngram
  FROM (SELECT pub_year, {TOKENS} AS t FROM book_lines WHERE pub_year IS NOT NULL) s
) p GROUP BY ngram, year"""

_CONSENSUS_CTE = """consensus AS (
  SELECT lang, ngram, count(*) AS judges,
         count(*) FILTER (WHERE is_collocation) AS yes,
         count(*) FILTER (WHERE NOT is_collocation) AS no,
         count(*) FILTER (WHERE is_collocation IS NULL) AS unsure,
         CASE WHEN count(*) FILTER (WHERE is_collocation) > count(*) FILTER (WHERE NOT is_collocation) THEN true
              WHEN count(*) FILTER (WHERE is_collocation) < count(*) FILTER (WHERE NOT is_collocation) THEN false
         END AS majority
  FROM (
    SELECT *, row_number() OVER (PARTITION BY lang, ngram, judge ORDER BY judged_at DESC, judgment_id DESC) AS rn
    FROM (SELECT lang, regexp_replace(trim(ngram, ' '), ' +', ' ', 'g') AS ngram, judge, judged_at,
                 judgment_id, is_collocation FROM pair_judgments) j
  ) l WHERE rn = 1 GROUP BY lang, ngram
),
labels AS (SELECT ngram, majority AS label FROM consensus WHERE lang = '{lang}' AND majority IS NOT NULL)"""

JUDGMENT_CONSENSUS_SQL = "WITH " + _CONSENSUS_CTE.format(lang="en") + "\nSELECT * FROM consensus"

_PRECISION = """
SELECT decade, count(*) AS top_rows, count(l.label) AS labeled, count(*) FILTER (WHERE l.label) AS positives,
       CASE WHEN count(l.label) > 0 THEN CAST(count(*) FILTER (WHERE l.label) AS DOUBLE) / count(l.label) END AS precision
FROM top LEFT JOIN labels l USING (ngram) GROUP BY decade"""
TOP_PRECISION_EN_SQL = corpus_ctes("en") + ",\n" + _CONSENSUS_CTE.format(lang="en") + _PRECISION
TOP_PRECISION_HE_SQL = corpus_ctes("he") + ",\n" + _CONSENSUS_CTE.format(lang="he") + _PRECISION

THRESHOLD_FIT_EN_SQL = corpus_ctes("en") + ",\n" + _CONSENSUS_CTE.format(lang="en") + """,
best AS (SELECT ngram, max(score) AS s FROM scores GROUP BY ngram),
d AS (SELECT b.s, l.label FROM best b JOIN labels l USING (ngram)),
cand AS (SELECT DISTINCT s AS t FROM d)
SELECT t AS threshold,
       CAST(count(*) FILTER (WHERE d.s >= t AND label) + count(*) FILTER (WHERE d.s < t AND NOT label) AS DOUBLE)
         / count(*) AS accuracy,
       count(*) AS labeled, count(*) FILTER (WHERE label) AS positives
FROM cand, d GROUP BY t ORDER BY accuracy DESC, threshold LIMIT 1"""

FEED_EVENTS_SQL = """SELECT event_id, min(sent_at) AS sent_at, min(arrived_at) AS first_arrived_at,
       min(line) AS line, count(*) AS deliveries FROM bigram_feed GROUP BY event_id"""

FEED_HOURLY_SQL = f"""SELECT date_trunc('hour', sent_at) AS window_start, count(*) AS events,
       CAST(sum(deliveries) AS BIGINT) AS deliveries,
       count(*) FILTER (WHERE epoch_us(first_arrived_at) - epoch_us(sent_at) > 3600000000) AS late_events
FROM ({FEED_EVENTS_SQL}) e GROUP BY 1"""

_FEED_LINES = "(SELECT event_id AS line_id, min(line) AS line FROM bigram_feed GROUP BY event_id)"

FEED_BIGRAM_COUNTS_SQL = "WITH " + parsed_cte(_FEED_LINES) + """
SELECT year - (year % 10) AS decade, w[1] || ' ' || w[2] AS ngram, w[1] AS w1, w[2] AS w2,
       CAST(sum(match_count) AS BIGINT) AS c12
FROM checked WHERE reason IS NULL GROUP BY 1, 3, 4"""

FEED_QUARANTINE_SQL = "WITH " + parsed_cte(_FEED_LINES) + """
SELECT line_id AS event_id, line, reason FROM checked WHERE reason IS NOT NULL"""

APPEND_FEED_SQL = """SELECT 'corpus' AS source, line_id AS id, line FROM eng_bigram_lines
UNION ALL SELECT 'feed', event_id, min(line) FROM bigram_feed GROUP BY event_id"""

_BOOK_RECORDS = f"""book_records AS ({BOOK_BIGRAM_RECORDS_SQL}),
records AS (
  SELECT year - (year % 10) AS decade, year, string_split(ngram, ' ')[1] AS w1, string_split(ngram, ' ')[2] AS w2,
         ngram, match_count
  FROM book_records
)"""
TOP_PAIRS_BOOKS_SQL = run_ctes("en", _BOOK_RECORDS) + "\nSELECT * FROM top"

CONCORDANCE_BOOKS_SQL = corpus_ctes("en") + f""",
texts AS (SELECT line_id, book_id, pub_year - (pub_year % 10) AS decade, {TOKENS} AS t FROM book_lines WHERE pub_year IS NOT NULL),
places AS (SELECT *, unnest(range(1, len(t))) AS i FROM texts)
SELECT line_id, CAST(i AS INTEGER) AS position, book_id, decade, ngram, rank,
       coalesce(array_to_string(t[greatest(i - 5, 1):i - 1], ' '), '') AS left_context,
       coalesce(array_to_string(t[i + 2:i + 6], ' '), '') AS right_context
FROM (SELECT *, t[i] || ' ' || t[i + 1] AS ngram FROM places) p JOIN top USING (decade, ngram)"""

BOOK_DATES_SQL = corpus_ctes("en") + f""",
vocabulary AS (SELECT DISTINCT word FROM word_totals),
used AS MATERIALIZED (
  SELECT book_id, word, count(*) AS k FROM (SELECT book_id, unnest({TOKENS}) AS word FROM book_lines) t
  WHERE word IN (SELECT word FROM vocabulary) GROUP BY book_id, word
),
fits AS (
  SELECT u.book_id, d.decade,
         sum(u.k * ln((greatest(coalesce(t.c, 0), 0) + 1.0) / (greatest(d.n, 0) + (SELECT count(*) FROM vocabulary)))) AS fit
  FROM used u CROSS JOIN decade_totals d LEFT JOIN word_totals t ON t.decade = d.decade AND t.word = u.word
  GROUP BY u.book_id, d.decade
),
best AS (
  SELECT book_id, decade FROM (
    SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY round(fit, 6) DESC, decade) AS r FROM fits) f WHERE r = 1
)
SELECT b.book_id, b.y - (b.y % 10) AS pub_decade, CAST(coalesce(w.words, 0) AS BIGINT) AS words, best.decade AS estimated_decade
FROM (SELECT book_id, min(pub_year) AS y FROM book_lines GROUP BY book_id) b
LEFT JOIN (SELECT book_id, sum(k) AS words FROM used GROUP BY book_id) w USING (book_id) LEFT JOIN best USING (book_id)"""

MEASURE_COMPARISON_EN_SQL = corpus_ctes("en") + ",\n" + _CONSENSUS_CTE.format(lang="en") + f""",
known AS (
  SELECT p.*, l.label, CAST(c1 AS DOUBLE) AS a, CAST(c2 AS DOUBLE) AS b, CAST(c12 AS DOUBLE) AS k
  FROM pairs p JOIN labels l USING (ngram) WHERE c1 > 0 AND c2 > 0 AND c12 > 0
),
valued AS (
  SELECT 'frequency' AS measure, ngram, label, k AS v FROM known
  UNION ALL SELECT 'pmi', ngram, label, log2(k * n / (a * b)) FROM known
  UNION ALL SELECT 't_score', ngram, label, (k - a * b / n) / sqrt(k) FROM known
  UNION ALL SELECT 'dice', ngram, label, 2 * k / (a + b) FROM known
  UNION ALL SELECT 'dunning', ngram, label, {dunning_sql()} FROM known
  UNION ALL SELECT 'as_coded', ngram, label, {as_coded_sql()} FROM known
),
best AS MATERIALIZED (
  SELECT measure, ngram, label, max(CAST(printf('%.9e', v) AS DOUBLE)) AS v FROM valued WHERE isfinite(v) GROUP BY measure, ngram, label
),
couples AS (
  SELECT p.measure, avg(CASE WHEN p.v > q.v THEN 1.0 WHEN p.v = q.v THEN 0.5 ELSE 0.0 END) AS auc
  FROM best p JOIN best q ON p.measure = q.measure AND p.label AND NOT q.label GROUP BY p.measure
)
SELECT m.measure, count(b.ngram) AS labeled, count(*) FILTER (WHERE b.label) AS positives, any_value(c.auc) AS auc
FROM (SELECT unnest(['frequency', 'pmi', 't_score', 'dice', 'dunning', 'as_coded']) AS measure) m
LEFT JOIN best b USING (measure) LEFT JOIN couples c USING (measure) GROUP BY m.measure"""

_MERGED_LINES = f"(SELECT line_id, line FROM eng_bigram_lines UNION ALL SELECT * FROM {_FEED_LINES} e)"
_MERGED_RECORDS = parsed_cte(_MERGED_LINES) + """,
records AS (
  SELECT year - (year % 10) AS decade, w[1] AS w1, w[2] AS w2, w[1] || ' ' || w[2] AS ngram, match_count
  FROM checked WHERE reason IS NULL
)"""
REFRESH_AFTER_FEED_SQL = f"""WITH old_top AS ({corpus_ctes("en")} SELECT decade, ngram, rank FROM top),
fresh AS MATERIALIZED ({run_ctes("en", _MERGED_RECORDS)}
  SELECT s.decade, s.ngram, s.score, t.rank FROM scores s LEFT JOIN top t USING (decade, ngram))
SELECT decade, ngram, o.rank AS old_rank, f.rank AS new_rank, f.score AS new_score,
       CASE WHEN o.rank IS NULL THEN 'entered' WHEN f.rank IS NULL THEN 'left'
            WHEN f.rank < o.rank THEN 'up' WHEN f.rank > o.rank THEN 'down' ELSE 'same' END AS change
FROM old_top o FULL OUTER JOIN fresh f USING (decade, ngram) WHERE o.rank IS NOT NULL OR f.rank IS NOT NULL"""
