"""Approximate queries within their error bounds, the clusters against a brute force, the classifier's ranking."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from wordbond.plans import jobs


def test_distinct_bigram_estimate(spark, sf001):
    exact = {r.decade: r.n for r in jobs.english_bigram_counts(spark, sf001).groupBy("decade").agg(F.count("*").alias("n")).collect()}
    approx = {r.decade: r.approx_bigrams for r in jobs.english_approx_distinct_bigrams(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.15 * exact[d] for d in exact)


def _rank_ok(values, v, q):
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_score_quantiles(spark, sf001):
    by_decade = defaultdict(list)
    for r in jobs.english_dunning_scores(spark, sf001).collect():
        by_decade[r.decade].append(r.score)
    for r in jobs.english_approx_score_quantiles(spark, sf001).collect():
        vals = sorted(by_decade[r.decade])
        assert r.pairs == len(vals)
        assert r.q50 <= r.q90 <= r.q99
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert _rank_ok(vals, v, q)


def test_feed_lag_quantiles(spark, sf001):
    by_day = defaultdict(list)
    for e in jobs.feed_events(spark, sf001).collect():
        by_day[e.sent_at.date()].append((e.first_arrived_at - e.sent_at).total_seconds())
    for r in jobs.feed_lag_quantiles(spark, sf001).collect():
        vals = sorted(by_day[r.day])
        assert r.events == len(vals)
        assert _rank_ok(vals, r.lag_p50, 0.5)
        assert _rank_ok(vals, r.lag_p99, 0.99)


def test_heavy_hitters(spark, sf001):
    exact = {r.word: r.total for r in jobs.book_word_counts(spark, sf001).collect()}
    total = sum(exact.values())
    got = {r.word: r.approx_total for r in jobs.book_heavy_hitters(spark, sf001).collect()}
    assert all(w in got for w, c in exact.items() if c >= 0.001 * total)
    assert all(exact[w] >= 0.0005 * total for w in got)
    assert all(exact[w] <= e <= exact[w] + 0.0005 * total for w, e in got.items())


def test_word_clusters_match_union_find(spark, sf001):
    run = jobs.corpus_run(spark, sf001, "en")
    top = run.top().join(run.pairs.select("decade", "ngram", "w1", "w2"), ["decade", "ngram"]).collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in top:
        for w in ((r.decade, r.w1), (r.decade, r.w2)):
            parent.setdefault(w, w)
        a, b = find((r.decade, r.w1)), find((r.decade, r.w2))
        if a != b:
            parent[max(a, b, key=lambda t: t[1].encode())] = min(a, b, key=lambda t: t[1].encode())
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    want = {}
    for root, nodes in members.items():
        smallest = min((w for _, w in nodes), key=lambda s: s.encode())
        for d, w in nodes:
            want[(d, w)] = (smallest, len(nodes))
    got = {(r.decade, r.word): (r.cluster, r.size) for r in jobs.english_word_clusters(spark, sf001).collect()}
    assert got == want
    from wordbond.operators.graph import word_clusters

    top_df = run.top().join(run.pairs.select("decade", "ngram", "w1", "w2"), ["decade", "ngram"])
    iterative = {(r.decade, r.word): (r.cluster, r.size) for r in word_clusters(top_df).collect()}
    assert iterative == want


def _auc(pairs):
    """Area under the ROC curve of (score, label) pairs, ties counted half."""
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_classifier_ranks_as_well_as_the_score(spark, sf001):
    from wordbond.operators import judgments as J

    labels = {r.ngram: r.label for r in J.labels(jobs.judgment_consensus(spark, sf001), "en").collect()}
    probs = jobs.english_collocation_classifier(spark, sf001)
    best_p = {r.ngram: r.p for r in probs.groupBy("ngram").agg(F.max("probability").alias("p")).collect()}
    scores = jobs.english_dunning_scores(spark, sf001)
    best_s = {r.ngram: r.s for r in scores.groupBy("ngram").agg(F.max("score").alias("s")).collect()}
    assert probs.count() == scores.count()
    judged = [n for n in labels if n in best_s]
    assert len(Counter(labels[n] for n in judged)) == 2
    auc_p = _auc([(best_p[n], labels[n]) for n in judged])
    auc_s = _auc([(best_s[n], labels[n]) for n in judged])
    assert auc_p >= auc_s - 0.05


def test_classifier_joins_all_pairs_only_once(spark):
    from wordbond.operators.classifier import train_and_predict, training_pairs

    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    counted = [(1900, f"a{i} b{i}", f"a{i}", 40 + i, 50, 1 + i % 7, 900) for i in range(20)] + [(1900, "c d", "c", 5, 5, -1, 900)]
    counts = spark.createDataFrame(counted, "decade int, ngram string, w1 string, c1 long, c2 long, c12 long, n long")
    pairs = counts.drop("c1").join(counts.select("w1", "c1"), "w1")
    labeled = spark.createDataFrame([(f"a{i} b{i}", i % 2 == 0) for i in range(6)], "ngram string, label boolean")
    picked = plan(training_pairs(pairs, labeled))
    assert picked.rindex("LeftSemi") > picked.rindex("Join Inner")  # labeled pairs are picked before they are joined
    predicted = train_and_predict(pairs, labeled)
    assert plan(predicted).count("Join") == 1
    found = {r.ngram: r.probability for r in predicted.collect()}
    assert len(found) == 21 and found.pop("c d") == 0 and all(0 < p < 1 for p in found.values())


def test_frequent_tokens_are_exact(spark, sf001):
    from wordbond.operators.approx import frequent_tokens

    exact = {r.word: r.total for r in jobs.book_word_counts(spark, sf001).collect()}
    got = {r.word: r.approx_total for r in frequent_tokens(jobs.book_lines(spark, sf001), support=0.01).collect()}
    assert got and got == {w: c for w, c in exact.items() if c >= 0.01 * sum(exact.values())}
