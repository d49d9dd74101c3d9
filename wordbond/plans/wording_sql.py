"""Reference SQL (DuckDB) for jobs on spellings and wording."""

from __future__ import annotations

from wordbond.plans.collocation_sql import corpus_ctes
from wordbond.plans.text_sql import FEED_EVENTS_SQL, JUDGMENT_CONSENSUS_SQL, TOKENS

SPELLING_TAKEOVERS_EN_SQL = corpus_ctes("en") + """,
spelled AS (SELECT * FROM word_totals WHERE regexp_full_match(word, '\\p{Ll}{4,}')),
words AS (SELECT word, sum(c) AS total FROM spelled GROUP BY word),
couples AS (
  SELECT a.word AS a, b.word AS b, a.total AS a_total, b.total AS b_total
  FROM words a JOIN words b ON a.word < b.word AND abs(length(a.word) - length(b.word)) <= 1
  -- The function counts bytes, so it only narrows the choice; the list compares characters.
  WHERE damerau_levenshtein(a.word, b.word) <= 4 AND len(list_filter(range(1, length(a.word) + 2), lambda i:
    left(a.word, i - 1) || substr(a.word, i + 1) = left(b.word, i - 1) || substr(b.word, i + 1) AND length(a.word) = length(b.word)
    OR left(a.word, i - 1) || substr(a.word, i + 1) = b.word OR left(b.word, i - 1) || substr(b.word, i + 1) = a.word
    OR left(a.word, i - 1) || substr(a.word, i + 1, 1) || substr(a.word, i, 1) || substr(a.word, i + 2) = b.word)) > 0
),
leads AS (
  SELECT c.a, c.b, d.decade, sign(coalesce(x.c, 0) - coalesce(y.c, 0)) AS lead
  FROM couples c CROSS JOIN decade_totals d
  LEFT JOIN spelled x ON x.word = c.a AND x.decade = d.decade LEFT JOIN spelled y ON y.word = c.b AND y.decade = d.decade
),
sides AS (
  SELECT a, b, lead, min(decade) AS first_decade, max(decade) AS last_decade, count(*) AS decades
  FROM leads WHERE lead <> 0 GROUP BY a, b, lead
)
SELECT CASE WHEN o.lead > 0 THEN c.a ELSE c.b END AS old_word, CASE WHEN o.lead > 0 THEN c.b ELSE c.a END AS new_word,
       n.first_decade AS takeover_decade, CASE WHEN o.lead > 0 THEN c.a_total ELSE c.b_total END AS old_total,
       CASE WHEN o.lead > 0 THEN c.b_total ELSE c.a_total END AS new_total
FROM sides o JOIN sides n ON n.a = o.a AND n.b = o.b AND n.lead <> o.lead AND n.first_decade > o.last_decade
JOIN couples c ON c.a = o.a AND c.b = o.b WHERE o.decades >= 2 AND n.decades >= 2"""

SEPARATED_PAIRS_BOOKS_SQL = corpus_ctes("en").split(",\n", 1)[0] + f""",
lines AS (SELECT {TOKENS} AS t FROM book_lines),
distances AS (SELECT unnest(range(1, 6)) AS j),
places AS (SELECT j, unnest(list_transform(range(1, len(t) - j + 1), lambda i: [t[i], t[i + j]])) AS p FROM lines, distances),
counted AS (
  SELECT p[1] AS first, p[2] AS second, j, count(*) AS n FROM places
  WHERE p[1] <> p[2] AND p[1] NOT IN (SELECT word FROM stop) AND p[2] NOT IN (SELECT word FROM stop) GROUP BY ALL
),
pairs AS (SELECT first, second, sum(n) AS total, sum(n * n) AS squares FROM counted GROUP BY ALL)
SELECT first, second, CAST(j AS INTEGER) AS distance, n AS occurrences, CAST(total AS BIGINT) AS total,
       CAST(5 * squares - total * total AS DOUBLE) / 25 AS spread
FROM counted JOIN pairs USING (first, second)
WHERE j >= 2 AND 5 * squares - total * total >= 250 AND 5 * n >= total
  AND (5 * n - total) * (5 * n - total) >= 5 * squares - total * total"""

BOOK_LINE_SURPRISE_SQL = corpus_ctes("en") + f""",
counted AS MATERIALIZED (SELECT w1, w2, sum(c12) AS k FROM bigrams GROUP BY w1, w2 HAVING sum(c12) > 0),
firsts AS (SELECT w1, CAST(sum(k) AS DOUBLE) AS k1, count(*) AS f FROM counted GROUP BY w1),
seconds AS (SELECT w2, count(*) AS b FROM counted GROUP BY w2),
sizes AS (
  SELECT (SELECT count(*) FROM counted) AS n, (SELECT count(*) FROM seconds) AS l,
         (SELECT count(*) FROM (SELECT w1 FROM counted UNION SELECT w2 FROM counted)) AS v
),
places AS (
  SELECT line_id, t[i] AS w1, t[i + 1] AS w2
  FROM (SELECT line_id, t, unnest(range(1, len(t))) AS i FROM (SELECT line_id, {TOKENS} AS t FROM book_lines))
),
based AS (
  SELECT line_id, c.k, k1, f, (greatest(coalesce(b, 0) - 0.75, 0) + CAST(0.75 AS DOUBLE) * l / (v + 1)) / n AS base
  FROM places p CROSS JOIN sizes LEFT JOIN counted c USING (w1, w2) LEFT JOIN firsts USING (w1) LEFT JOIN seconds USING (w2)
  WHERE n > 0
),
rated AS (
  SELECT line_id, avg(-log2(CASE WHEN k1 IS NULL THEN base
                                 ELSE (greatest(coalesce(k, 0) - 0.75, 0) + 0.75 * f * base) / k1 END)) AS surprise
  FROM based GROUP BY line_id
)
SELECT line_id, CAST(greatest(len({TOKENS}) - 1, 0) AS INTEGER) AS pairs, surprise FROM book_lines LEFT JOIN rated USING (line_id)"""

SIMILAR_WORDS_EN_SQL = corpus_ctes("en") + """,
words AS (SELECT word, CAST(sum(c) AS DOUBLE) AS c FROM word_totals GROUP BY word HAVING sum(c) > 0),
bound AS (
  SELECT w1, w2, round(log2(k * (SELECT CAST(sum(n) AS DOUBLE) FROM decade_totals) / (a.c * b.c)), 6) AS s
  FROM (SELECT w1, w2, CAST(sum(c12) AS DOUBLE) AS k FROM pairs GROUP BY w1, w2 HAVING sum(c12) > 0) p
  JOIN words a ON a.word = w1 JOIN words b ON b.word = w2
),
profiles AS MATERIALIZED (
  SELECT word, partner, sum(s) AS s
  FROM (SELECT w1 AS word, w2 AS partner, s FROM bound UNION ALL SELECT w2, w1, s FROM bound) WHERE s > 0 GROUP BY ALL
),
lengths AS (SELECT word, sqrt(sum(s * s)) AS l FROM profiles GROUP BY word),
shared AS (
  SELECT a.word AS word1, b.word AS word2, count(*) AS shared_partners, sum(a.s * b.s) AS s
  FROM profiles a JOIN profiles b ON a.partner = b.partner AND a.word < b.word GROUP BY ALL HAVING count(*) >= 3
)
SELECT word1, word2, shared_partners, s / (a.l * b.l) AS similarity
FROM shared JOIN lengths a ON a.word = word1 JOIN lengths b ON b.word = word2 WHERE round(s / (a.l * b.l), 6) >= 0.2"""

BOOK_KEYWORDS_SQL = corpus_ctes("en").split(",\n", 1)[0] + f""",
counts AS (
  SELECT book_id, word, count(*) AS occurrences FROM (SELECT book_id, unnest({TOKENS}) AS word FROM book_lines)
  WHERE word NOT IN (SELECT word FROM stop) GROUP BY ALL
),
rows AS (
  SELECT book_id, word, occurrences, CAST(sum(occurrences) OVER (PARTITION BY word) AS BIGINT) - occurrences AS elsewhere,
         sum(occurrences) OVER (PARTITION BY book_id) AS m, sum(occurrences) OVER () AS s
  FROM counts
),
rated AS (
  SELECT book_id, word, occurrences, elsewhere,
         2 * (occurrences * ln(occurrences / (CAST(m AS DOUBLE) * (occurrences + elsewhere) / s)) + CASE WHEN elsewhere > 0
           THEN elsewhere * ln(elsewhere / (CAST(s - m AS DOUBLE) * (occurrences + elsewhere) / s)) ELSE 0 END) AS keyness
  FROM rows WHERE occurrences * (s - m) > elsewhere * m
)
SELECT *, CAST(row_number() OVER (PARTITION BY book_id ORDER BY round(keyness, 6) DESC, word) AS INTEGER) AS rank
FROM rated QUALIFY rank <= 20"""

COLLOCATION_DICTIONARY_EN_SQL = corpus_ctes("en") + f""",
consensus AS MATERIALIZED ({JUDGMENT_CONSENSUS_SQL}),
entries AS (
  SELECT ngram, count(*) AS top_decades, min(decade) AS first_decade, max(decade) AS last_decade,
         min(rank) AS best_rank, arg_min(decade, rank * 10000 + decade) AS best_decade
  FROM top GROUP BY ngram
),
places AS (
  SELECT line_id, pub_year, value, t[i] || ' ' || t[i + 1] AS ngram
  FROM (SELECT *, unnest(range(1, len(t))) AS i FROM (SELECT *, {TOKENS} AS t FROM book_lines))
),
quoted AS (
  SELECT *, count(*) OVER (PARTITION BY ngram) AS quotations FROM places
  QUALIFY row_number() OVER (PARTITION BY ngram ORDER BY pub_year NULLS LAST, line_id) = 1
)
SELECT e.*, majority, coalesce(quotations, 0) AS quotations, line_id AS quote_line_id, pub_year AS quote_year, value AS quote
FROM entries e LEFT JOIN (SELECT * FROM consensus WHERE lang = 'en') c USING (ngram) LEFT JOIN quoted USING (ngram)"""

FEED_OUTAGES_SQL = f"""WITH silences AS (
  SELECT sent_at, lag(sent_at) OVER (ORDER BY sent_at) AS before, row_number() OVER (ORDER BY sent_at) - 1 AS events
  FROM ({FEED_EVENTS_SQL}) WHERE sent_at IS NOT NULL
)
SELECT before AS outage_start, sent_at AS outage_end, (epoch_us(sent_at) - epoch_us(before)) / 1000000 AS seconds,
       events - coalesce(lag(events) OVER (ORDER BY sent_at), 0) AS events_before
FROM silences WHERE epoch_us(sent_at) - epoch_us(before) > 600000000"""
