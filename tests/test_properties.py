"""Laws of the totals, scores and rankings on random small corpora."""

from count_lines import lines_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wordbond.operators import ranking as R
from wordbond.plans.pair_run import CollocationRun

# A few content words, a stop word and a capitalised form, so that stop
# words, case and repeated words all occur.
WORDS = ["ka", "lo", "mi", "nu", "the", "The", "ka,"]

record = st.tuples(
    st.sampled_from(WORDS), st.sampled_from(WORDS), st.integers(1700, 1729), st.integers(1, 3_000_000_000)
)


def _lines(records):
    return [f"{a} {b}\t{y}\t{c}\t1" for a, b, y, c in records]


def _pairs(spark, lines, parts=1):
    run = CollocationRun(lines_df(spark, lines).repartition(parts), "en", materialize=False)
    return run, sorted(tuple(r) for r in run.pairs.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=25))
def test_totals_laws_and_invariance(spark, records):
    run, pairs = _pairs(spark, _lines(records))
    totals = {(r.decade, r.word): r.c for r in run.word_totals.collect()}
    for r in run.decade_totals.collect():
        assert r.n == sum(c for (d, _), c in totals.items() if d == r.decade)
    for decade, ngram, w1, w2, c1, c2, c12, n in pairs:
        assert c12 <= min(c1, c2) and c1 + c2 <= n
    scores = [(r.ngram, r.score) for r in run.scores("dunning").collect()]
    assert all(s >= -1e-6 for _, s in scores)
    # Splitting each record's count over two records, and more partitions, change nothing.
    split = []
    for a, b, y, c in records:
        if c > 1:
            split += [(a, b, y, c // 2), (a, b, y, c - c // 2)]
        else:
            split.append((a, b, y, c))
    _, again = _pairs(spark, _lines(split), parts=4)
    assert again == pairs


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=2, max_size=25), st.integers(1, 4))
def test_top_k_is_a_prefix_of_top_k_plus_one(spark, records, k):
    run = CollocationRun(lines_df(spark, _lines(records)), "en", materialize=False)
    scores = run.scores("dunning")
    small = {(r.decade, r.rank): r.ngram for r in R.top_per_decade(scores, k).collect()}
    large = {(r.decade, r.rank): r.ngram for r in R.top_per_decade(scores, k + 1).collect()}
    assert all(large[key] == ngram for key, ngram in small.items())


def test_dunning_is_symmetric(spark):
    from wordbond.functions import scores as S

    df = spark.createDataFrame([(7, 31, 3, 1000), (31, 7, 3, 1000)], "c1 bigint, c2 bigint, c12 bigint, n bigint")
    a, b = [r.s for r in df.select(S.dunning().alias("s")).collect()]
    assert abs(a - b) <= 1e-9 * max(1.0, abs(a))
