"""Reference SQL for the collocation jobs, written for DuckDB.

Each constant states in plain SQL what one job of :mod:`wordbond.plans.jobs`
returns, over views named after the corpus tables. The tests run both and
compare; the SQL is the specification, the Spark plans are the
implementation. Scores use the same operation order as the Spark
expressions, so doubles agree to the last bits.
"""

from __future__ import annotations

from wordbond.functions.stopwords import stop_words
from wordbond.sources.tables import LINE_TABLES


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _stop_list(lang: str) -> str:
    return "[" + ", ".join(_quote(w) for w in stop_words(lang)) + "]"


def _xlogy(k: str, x: str) -> str:
    return f"(CASE WHEN ({k}) = 0 THEN 0.0 ELSE ({k}) * ln({x}) END)"


def dunning_sql(c1="c1", c2="c2", c12="c12", n="n") -> str:
    """The G statistic of the pair's 2x2 table, equal to -2 log lambda."""
    c1, c2, c12, n = (f"CAST({c} AS DOUBLE)" for c in (c1, c2, c12, n))
    cells = [
        (c12, c1, c2),
        (f"({c1} - {c12})", c1, f"({n} - {c2})"),
        (f"({c2} - {c12})", f"({n} - {c1})", c2),
        (f"({n} - {c1} - {c2} + {c12})", f"({n} - {c1})", f"({n} - {c2})"),
    ]
    terms = [_xlogy(k, f"{k} * {n} / ({r} * {c})") for k, r, c in cells]
    return "(2.0 * (" + " + ".join(terms) + "))"


def _as_coded_likelihoods(w1="w1", w2="w2", c1="c1", c2="c2", c12="c12", n="n") -> list[str]:
    a = f"(CASE WHEN {w1} <= {w2} THEN CAST({c1} AS DOUBLE) ELSE CAST({c2} AS DOUBLE) END)"
    b = f"(CASE WHEN {w1} <= {w2} THEN CAST({c2} AS DOUBLE) ELSE CAST({c1} AS DOUBLE) END)"
    c12, n = f"CAST({c12} AS DOUBLE)", f"CAST({n} AS DOUBLE)"
    p = f"({b} / {n})"
    p1 = f"({c12} / {n})"
    p2 = f"(({b} - {c12}) / ({n} - {a}))"

    def lik(k, m, x):
        return f"(pow({x}, {k}) * pow(1.0 - {x}, ({m}) - ({k})))"

    return [lik(c12, a, p), lik(f"{b} - {c12}", f"{n} - {a}", p), lik(c12, a, p1), lik(f"{b} - {c12}", f"{n} - {a}", p2)]


def as_coded_sql(**kw) -> str:
    l1, l2, l3, l4 = _as_coded_likelihoods(**kw)

    def g(x):
        return f"(CASE WHEN {x} = 0.0 THEN 0.0 ELSE ln({x}) END)"

    return f"({g(l1)} + {g(l2)} - {g(l3)} - {g(l4)})"


def as_coded_underflow_sql(**kw) -> str:
    return "(" + " OR ".join(f"{x} = 0.0" for x in _as_coded_likelihoods(**kw)) + ")"


def parsed_cte(table: str) -> str:
    """Lines with fields, typed year and count, n-gram words and first failing check."""
    return f"""parsed AS (
  SELECT line_id, line, f, len(f) AS nf,
         CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS match_count,
         string_split(rtrim(f[1], ' '), ' ') AS w
  FROM (SELECT line_id, line, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f FROM {table}) s
),
checked AS (
  SELECT *, CASE WHEN nf < 4 THEN 'too_few_fields'
                 WHEN year IS NULL THEN 'bad_year'
                 WHEN match_count IS NULL THEN 'bad_count'
                 WHEN NOT (len(w) = 2 AND w[1] <> '' AND w[2] <> '') THEN 'not_bigram' END AS reason
  FROM parsed
)"""


def corpus_ctes(lang: str) -> str:
    """The stages of a collocation run as CTEs: records to scores and top 100."""
    table = LINE_TABLES[lang]
    records = f"""{parsed_cte(table)},
records AS (
  SELECT line_id, year - (year % 10) AS decade, year, w[1] AS w1, w[2] AS w2,
         w[1] || ' ' || w[2] AS ngram, match_count
  FROM checked WHERE reason IS NULL
)"""
    return run_ctes(lang, records)


def run_ctes(lang: str, records: str) -> str:
    """CTEs from a ``records`` CTE (decade, w1, w2, ngram, match_count) to scores and top 100."""
    return f"""WITH stop AS (SELECT unnest({_stop_list(lang)}) AS word),
{records},
bigrams AS (
  SELECT decade, w1 || ' ' || w2 AS ngram, w1, w2, CAST(sum(match_count) AS BIGINT) AS c12
  FROM records GROUP BY decade, w1, w2
),
word_totals AS (
  SELECT decade, word, CAST(sum(c12) AS BIGINT) AS c FROM (
    SELECT decade, w1 AS word, c12 FROM bigrams UNION ALL SELECT decade, w2 AS word, c12 FROM bigrams
  ) r WHERE word NOT IN (SELECT word FROM stop) GROUP BY decade, word
),
decade_totals AS (SELECT decade, CAST(sum(c) AS BIGINT) AS n FROM word_totals GROUP BY decade),
pairs_w1 AS MATERIALIZED (
  SELECT b.decade, b.ngram, b.w1, b.w2, t1.c AS c1, b.c12
  FROM bigrams b JOIN word_totals t1 ON t1.decade = b.decade AND t1.word = b.w1
  WHERE b.w1 <> b.w2
),
pairs_w2 AS MATERIALIZED (
  SELECT p.decade, p.ngram, p.w1, p.w2, p.c1, t2.c AS c2, p.c12
  FROM pairs_w1 p JOIN word_totals t2 ON t2.decade = p.decade AND t2.word = p.w2
),
pairs AS (
  SELECT p.decade, p.ngram, p.w1, p.w2, p.c1, p.c2, p.c12, d.n
  FROM pairs_w2 p JOIN decade_totals d ON d.decade = p.decade
),
scores AS (
  SELECT decade, ngram, w1, w2, {dunning_sql()} AS score FROM pairs WHERE c1 > 0 AND c2 > 0
),
scores_as_coded AS (
  SELECT decade, ngram, w1, w2, {as_coded_sql()} AS score FROM pairs WHERE c1 > 0 AND c2 > 0
),
top AS (
  SELECT * FROM (
    SELECT decade, ngram, score,
           CAST(row_number() OVER (PARTITION BY decade ORDER BY round(score, 6) DESC, ngram) AS INTEGER) AS rank
    FROM scores) t WHERE rank <= 100
),
top_as_coded AS (
  SELECT * FROM (
    SELECT decade, ngram, score,
           CAST(row_number() OVER (PARTITION BY decade ORDER BY round(score, 6) DESC, ngram) AS INTEGER) AS rank
    FROM scores_as_coded) t WHERE rank <= 100
),
level0 AS (
  SELECT decade, word, ngram, total FROM (
    SELECT decade, w1 AS word, ngram, CASE WHEN w1 = w2 THEN 2 * c12 ELSE c12 END AS total FROM bigrams
    UNION ALL
    SELECT decade, w2 AS word, ngram, c12 AS total FROM bigrams WHERE w1 <> w2
  ) r WHERE word NOT IN (SELECT word FROM stop)
),
rollup AS (
  SELECT decade, word, ngram, CAST(total AS BIGINT) AS total, 0 AS level FROM level0
  UNION ALL SELECT decade, word, NULL, c, 1 FROM word_totals
  UNION ALL SELECT decade, NULL, NULL, n, 3 FROM decade_totals
)"""


def _q(lang: str, body: str) -> str:
    return corpus_ctes(lang) + "\n" + body


BIGRAM_RECORDS_EN_SQL = _q("en", "SELECT * FROM records")
BIGRAM_RECORDS_HE_SQL = _q("he", "SELECT * FROM records")
PARSED_RECORDS_EN_SQL = _q(
    "en",
    "SELECT line_id, f[1] AS ngram, year, match_count FROM checked "
    "WHERE nf >= 4 AND year IS NOT NULL AND match_count IS NOT NULL",
)
REJECTED_LINES_EN_SQL = _q("en", "SELECT line_id, line, reason FROM checked WHERE reason IS NOT NULL")
REPEATED_LINES_EN_SQL = (
    "SELECT line, count(*) AS copies, min(line_id) AS first_line_id FROM eng_bigram_lines "
    "GROUP BY line HAVING count(*) >= 2"
)
_WORD_ROWS = """SELECT line_id, position, decade, word, ngram, match_count FROM (
  SELECT line_id, 1 AS position, decade, w1 AS word, ngram, match_count FROM records
  UNION ALL SELECT line_id, 2 AS position, decade, w2 AS word, ngram, match_count FROM records
) r WHERE word NOT IN (SELECT word FROM stop)"""
NON_STOP_WORD_ROWS_EN_SQL = _q("en", _WORD_ROWS)
NON_STOP_WORD_ROWS_HE_SQL = _q("he", _WORD_ROWS)
BIGRAM_COUNTS_EN_SQL = _q("en", "SELECT * FROM bigrams")
BIGRAM_COUNTS_HE_SQL = _q("he", "SELECT * FROM bigrams")
WORD_TOTALS_EN_SQL = _q("en", "SELECT * FROM word_totals")
WORD_TOTALS_HE_SQL = _q("he", "SELECT * FROM word_totals")
DECADE_TOTALS_EN_SQL = _q("en", "SELECT * FROM decade_totals")
DECADE_TOTALS_HE_SQL = _q("he", "SELECT * FROM decade_totals")
COUNT_ROLLUP_EN_SQL = _q("en", "SELECT * FROM rollup")
ENRICHED_COUNTS_EN_SQL = _q(
    "en",
    "SELECT l.decade, l.ngram, l.word, CAST(l.total AS BIGINT) AS c12, t.c, d.n FROM level0 l "
    "JOIN word_totals t ON t.decade = l.decade AND t.word = l.word JOIN decade_totals d ON d.decade = l.decade",
)
PAIR_COUNTS_EN_SQL = _q("en", "SELECT * FROM pairs")
PAIR_COUNTS_HE_SQL = _q("he", "SELECT * FROM pairs")
OVERFLOW_TOTALS_EN_SQL = _q(
    "en", "SELECT decade, word, ngram, level, total FROM rollup WHERE total > 2147483647"
)
YEAR_SERIES_EN_SQL = _q(
    "en", "SELECT ngram, year, CAST(sum(match_count) AS BIGINT) AS match_count FROM records GROUP BY ngram, year"
)
DUNNING_SCORES_EN_SQL = _q("en", "SELECT decade, ngram, score FROM scores")
DUNNING_SCORES_HE_SQL = _q("he", "SELECT decade, ngram, score FROM scores")
AS_CODED_SCORES_EN_SQL = _q("en", "SELECT decade, ngram, score FROM scores_as_coded")
TOP_PAIRS_EN_SQL = _q("en", "SELECT * FROM top")
TOP_PAIRS_AS_CODED_EN_SQL = _q("en", "SELECT * FROM top_as_coded")
TOP_PAIRS_HE_SQL = _q("he", "SELECT * FROM top")
SCORES_SORTED_EN_SQL = _q(
    "en",
    "SELECT decade, ngram, score, CAST(row_number() OVER (PARTITION BY decade "
    "ORDER BY round(score, 6) DESC, ngram) AS INTEGER) AS position FROM scores",
)
BIGRAMS_BY_FREQUENCY_EN_SQL = _q(
    "en",
    "SELECT decade, ngram, c12, CAST(row_number() OVER (PARTITION BY decade "
    "ORDER BY c12 DESC, ngram) AS INTEGER) AS position FROM bigrams",
)
TOP_WORDS_EN_SQL = _q(
    "en",
    "SELECT * FROM (SELECT decade, word, c, CAST(row_number() OVER (PARTITION BY decade "
    "ORDER BY c DESC, word) AS INTEGER) AS rank FROM word_totals) t WHERE rank <= 20",
)
WORD_COLLOCATES_EN_SQL = _q(
    "en",
    """SELECT decade, word, partner, ngram, score, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY decade, word ORDER BY round(score, 6) DESC, ngram) AS INTEGER) AS rank
  FROM (SELECT decade, w1 AS word, w2 AS partner, ngram, score FROM scores
        UNION ALL SELECT decade, w2 AS word, w1 AS partner, ngram, score FROM scores) s
) t WHERE rank <= 5""",
)
UNDERFLOW_SHARE_EN_SQL = _q(
    "en",
    f"""SELECT decade, count(*) AS pairs, CAST(sum(CASE WHEN {as_coded_underflow_sql()} THEN 1 ELSE 0 END) AS BIGINT) AS underflowed,
  CAST(sum(CASE WHEN {as_coded_underflow_sql()} THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS share
FROM pairs WHERE c1 > 0 AND c2 > 0 GROUP BY decade""",
)
METHOD_AGREEMENT_EN_SQL = _q(
    "en",
    """SELECT decade, CAST(count(d.ngram) AS BIGINT) AS dunning_rows, CAST(count(a.ngram) AS BIGINT) AS as_coded_rows,
  CAST(count(d.ngram) FILTER (WHERE a.ngram IS NOT NULL) AS BIGINT) AS shared,
  CAST(count(d.ngram) FILTER (WHERE a.ngram IS NOT NULL) AS DOUBLE)
    / (count(d.ngram) + count(a.ngram) - count(d.ngram) FILTER (WHERE a.ngram IS NOT NULL)) AS jaccard
FROM top d FULL OUTER JOIN top_as_coded a USING (decade, ngram) GROUP BY decade""",
)
DECADE_PROFILE_EN_SQL = _q(
    "en",
    """SELECT r.decade, r.records, r.match_sum, b.bigrams, coalesce(w.words, 0) AS words, d.n, coalesce(p.pairs, 0) AS pairs
FROM (SELECT decade, count(*) AS records, CAST(sum(match_count) AS BIGINT) AS match_sum FROM records GROUP BY decade) r
JOIN (SELECT decade, count(*) AS bigrams FROM bigrams GROUP BY decade) b USING (decade)
LEFT JOIN (SELECT decade, count(*) AS words FROM word_totals GROUP BY decade) w USING (decade)
LEFT JOIN decade_totals d USING (decade)
LEFT JOIN (SELECT decade, count(*) AS pairs FROM pairs GROUP BY decade) p USING (decade)""",
)
STAGE_ROW_COUNTS_EN_SQL = _q(
    "en",
    """SELECT 'lines' AS stage, count(*) AS row_count FROM eng_bigram_lines
UNION ALL SELECT 'records', count(*) FROM records
UNION ALL SELECT 'bigrams', count(*) FROM bigrams
UNION ALL SELECT 'word_totals', count(*) FROM word_totals
UNION ALL SELECT 'decades', count(*) FROM decade_totals
UNION ALL SELECT 'pairs', count(*) FROM pairs
UNION ALL SELECT 'scores', count(*) FROM scores
UNION ALL SELECT 'top', count(*) FROM top""",
)
TRAJECTORY_EN_SQL = _q(
    "en",
    """SELECT s.ngram, s.decade, s.score, s.position, s.position <= 100 AS in_top FROM (
  SELECT decade, ngram, score, CAST(row_number() OVER (PARTITION BY decade ORDER BY round(score, 6) DESC, ngram) AS INTEGER) AS position
  FROM scores) s
WHERE s.ngram IN (SELECT ngram FROM top)""",
)
TEXT_RECORDS_HE_SQL = _q("he", "SELECT decade, year, w1, w2, ngram, match_count FROM records")
TOP_EXPORT_EN_SQL = _q("en", "SELECT decade, ngram, score FROM top")
AS_CODED_SCORES_HE_SQL = _q("he", "SELECT decade, ngram, score FROM scores_as_coded")
TOP_WORDS_HE_SQL = _q(
    "he",
    "SELECT * FROM (SELECT decade, word, c, CAST(row_number() OVER (PARTITION BY decade "
    "ORDER BY c DESC, word) AS INTEGER) AS rank FROM word_totals) t WHERE rank <= 20",
)
WORD_COLLOCATES_HE_SQL = WORD_COLLOCATES_EN_SQL.replace(corpus_ctes("en"), corpus_ctes("he"))
TRAJECTORY_HE_SQL = TRAJECTORY_EN_SQL.replace(corpus_ctes("en"), corpus_ctes("he"))
WORD_CLUSTERS_EN_SQL = corpus_ctes("en").replace("WITH stop AS", "WITH RECURSIVE stop AS", 1) + """,
top_edges AS (
  SELECT t.decade, p.w1 AS a, p.w2 AS b FROM top t JOIN pairs p USING (decade, ngram)
  UNION SELECT t.decade, p.w2, p.w1 FROM top t JOIN pairs p USING (decade, ngram)
  UNION SELECT t.decade, p.w1, p.w1 FROM top t JOIN pairs p USING (decade, ngram)
  UNION SELECT t.decade, p.w2, p.w2 FROM top t JOIN pairs p USING (decade, ngram)
),
reach(decade, a, b) AS (
  SELECT decade, a, b FROM top_edges
  UNION
  SELECT r.decade, r.a, e.b FROM reach r JOIN top_edges e ON e.decade = r.decade AND e.a = r.b
)
SELECT decade, a AS word, min(b) AS cluster, CAST(count(DISTINCT b) AS INTEGER) AS size
FROM reach GROUP BY decade, a"""

RISING_PAIRS_EN_SQL = _q(
    "en",
    """SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY decade ORDER BY round(growth, 6) DESC, ngram) AS INTEGER) AS rank
  FROM (
    SELECT decade, ngram, previous_decade, before, now,
           2 * (now * ln(now / (n1 * (now + before) / (n1 + n0)))
             + CASE WHEN before = 0 THEN 0 ELSE before * ln(before / (n0 * (now + before) / (n1 + n0))) END) AS growth
    FROM (
      SELECT p.decade, p.ngram, d.previous_decade, greatest(coalesce(q.c12, 0), 0) AS before, p.c12 AS now,
             CAST(d.n AS DOUBLE) AS n1, CAST(d.n0 AS DOUBLE) AS n0
      FROM pairs p
      JOIN (SELECT decade, n, lag(decade) OVER (ORDER BY decade) AS previous_decade, lag(n) OVER (ORDER BY decade) AS n0
            FROM decade_totals WHERE n > 0) d ON d.decade = p.decade
      LEFT JOIN pairs q ON q.decade = d.previous_decade AND q.ngram = p.ngram
      WHERE p.c12 > 0 AND d.previous_decade IS NOT NULL
    ) c WHERE now / n1 > before / n0
  ) g
) r WHERE rank <= 100""",
)
USAGE_SHIFT_EN_SQL = _q(
    "en",
    """, profile AS MATERIALIZED (
  SELECT decade, word, partner, sum(s) AS s FROM (
    SELECT decade, w1 AS word, w2 AS partner, round(score, 6) AS s FROM scores
    UNION ALL SELECT decade, w2, w1, round(score, 6) FROM scores
  ) b GROUP BY decade, word, partner
),
spans AS (
  SELECT *, lag(decade) OVER w AS previous_decade, lag(norm) OVER w AS old_norm
  FROM (SELECT word, decade, sqrt(sum(s * s)) AS norm FROM profile GROUP BY word, decade) n
  WINDOW w AS (PARTITION BY word ORDER BY decade)
)
SELECT c.decade, c.word, c.previous_decade, count(q.partner) AS shared_partners,
       CASE WHEN c.norm > 0 AND c.old_norm > 0 THEN coalesce(sum(p.s * q.s), 0) / (c.norm * c.old_norm) END AS similarity
FROM spans c
JOIN profile p ON p.word = c.word AND p.decade = c.decade
LEFT JOIN profile q ON q.word = c.word AND q.decade = c.previous_decade AND q.partner = p.partner
WHERE c.previous_decade IS NOT NULL
GROUP BY c.decade, c.word, c.previous_decade, c.norm, c.old_norm""",
)
