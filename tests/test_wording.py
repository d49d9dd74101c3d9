"""Bursts, spelling takeovers and separated pairs against exhaustive or hand-worked results."""

import math
import random
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wordbond.operators import bursts, judgments, similarity, variants, wording
from wordbond.operators.keywords import book_keywords
from wordbond.operators.similarity import similar_words


def cheapest_course(counts, totals):
    """Runs of burst years of the cheapest of all courses; of equal ones that with fewest burst years."""
    p = sum(counts) / sum(totals)
    q = 2 * p / (1 + p)
    term = lambda n, x: 0.0 if n == 0 else -n * math.log(x)
    cost = [[term(r, x) + term(d - r, 1 - x) for x in (p, q)] for r, d in zip(counts, totals, strict=True)]
    best = None
    for states in product((0, 1), repeat=len(counts)):
        starts = sum(b > a for a, b in zip((0, *states), states, strict=False))
        total = sum(c[s] for c, s in zip(cost, states, strict=True)) + starts * math.log(len(counts))
        if best is None or (round(total, 9), sum(states)) < best[:2]:
            best = (round(total, 9), sum(states), states)
    runs = []
    for state, years in groupby(range(len(counts)), key=lambda i: best[2][i]):
        years = list(years)
        if state:
            runs.append((years[0], years[-1], sum(counts[i] for i in years), round(sum(cost[i][0] - cost[i][1] for i in years), 6)))
    return runs


def test_pair_bursts(spark):
    rng = np.random.default_rng(5)
    years = 9
    table = {f"p {i}": rng.poisson(rng.choice([0, 0, 1, 6, 30], years)) for i in range(60)} | {"of the": rng.integers(50, 90, years)}
    table["down under"] = np.array([-5, 0, 3, 0, 0, 0, 0, 0, 40])
    rows = [(g, 1900 + 3 * i, int(n)) for g, series in table.items() for i, n in enumerate(series) if n]
    totals = sum(np.maximum(s, 0) for s in table.values())
    found = {}
    for r in bursts.pair_bursts(spark.createDataFrame(rows, "ngram string, year int, match_count long")).collect():
        run = ((r.start_year - 1900) // 3, (r.end_year - 1900) // 3, r.match_count, round(r.weight, 6))
        found.setdefault(r.ngram, []).append(run)
    for ngram, series in table.items():
        if series.max() > 0:
            assert sorted(found.pop(ngram, [])) == cheapest_course(np.maximum(series, 0).tolist(), totals.tolist()), ngram
    assert not found
    assert bursts.pair_bursts(spark.createDataFrame([], "ngram string, year int, match_count long")).count() == 0


def test_one_edit_apart(spark):
    words = ["wagon", "waggon", "wagno", "wagons", "magon", "aabb", "abab", "abba", "aab", "éabb", "baab", "bcad", "abcd", "form", "from"]
    pairs = {tuple(r) for r in variants.one_edit_apart(spark.createDataFrame([(w,) for w in words], "word string")).collect()}

    def near(a, b):
        edits = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in set(b)}
        edits |= {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in set(b)}
        return b in edits | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}

    assert pairs == {(a, b) for a in words for b in words if a < b and near(a, b)}


def test_spelling_takeover(spark):
    rows = [(1800, "waggon", 5), (1820, "waggon", 7), (1820, "wagon", 3), (1840, "wagon", 2), (1840, "waggon", 2)]
    rows += [(1850, "wagon", 9), (1860, "wagon", 4), (1860, "waggon", 1), (1800, "colour", 3), (1810, "colour", 3), (1820, "color", 9)]
    found = variants.spelling_takeovers(spark.createDataFrame(rows, "decade int, word string, c long")).collect()
    assert [tuple(r) for r in found] == [("waggon", "wagon", 1850, 15, 18)]


def test_separated_pair_at_one_distance(spark):
    gaps = {1: 2, 2: 1, 3: 20, 4: 1, 5: 1}
    lines = [(" ".join(["fox", *["the"] * (j - 1), "den"]),) for j, n in gaps.items() for _ in range(n)]
    found = wording.separated_pairs(spark.createDataFrame([*lines, ("",), ("fox",)], "value string"), "en").collect()
    assert [tuple(r) for r in found] == [("fox", "den", 3, 20, 25, 56.4)]


def test_next_words_add_up(spark):
    rows = [(1900, "a", "b", 3), (1910, "a", "b", 2), (1900, "a", "c", 1), (1900, "b", "a", 4), (1900, "c", "c", 2), (1900, "d", "a", -1)]
    bigrams = spark.createDataFrame(rows, "decade int, w1 string, w2 string, c12 long")
    lines = spark.createDataFrame([(i, f"{v} {w}") for i, (v, w) in enumerate(product("abcx", "abcx"))] + [(99, "alone")], "line_id long, value string")
    found = {r.line_id: r for r in wording.line_surprise(lines, bigrams, rows_per_task=2).collect()}
    for i in range(4):
        assert math.isclose(sum(2 ** -found[4 * i + j].surprise for j in range(4)), 1)
    assert (found[99].pairs, found[99].surprise) == (0, None)
    nothing = wording.line_surprise(lines, bigrams.limit(0)).agg(F.count("surprise"), F.sum("pairs")).first()
    assert tuple(nothing) == (0, 16)


def test_small_measures_are_told_apart(spark):
    rows = [(1900, "rare fox", "rare", "fox", 6_000_000_000, 60_606_060_606 - 6_000_000_000, 10, 10**13)]
    rows += [(1900, "dull ox", "dull", "ox", 50_000_000_000, 50_000_000_000, 10, 10**13)]
    pairs = spark.createDataFrame(rows, "decade int, ngram string, w1 string, w2 string, c1 long, c2 long, c12 long, n long")
    labeled = spark.createDataFrame([("rare fox", True), ("dull ox", False)], "ngram string, label boolean")
    quality = {r.measure: r.auc for r in judgments.measure_quality(pairs, labeled).collect()}
    assert quality["dice"] == 1.0 and quality["frequency"] == 0.5


def test_similar_words_against_all_couples(spark):
    rng = random.Random(4)
    strengths = {(f"w{i}", p): rng.choice([0.5, 1.0, 4.0]) for i in range(60) for p in {"hub", *rng.choices("abcdefghijklmnopqrst", k=i % 9)}}
    profiles = {}
    for (word, partner), s in strengths.items():
        profiles.setdefault(word, {})[partner] = s
    length = {w: math.sqrt(sum(s * s for s in p.values())) for w, p in profiles.items()}
    rows = spark.createDataFrame([(*k, s) for k, s in strengths.items()], "word string, partner string, strength double")
    for least, shared in ((0.2, 3), (0.8, 1), (0.5, 5)):
        expected = {}
        for a in profiles:
            for b in profiles:
                both = profiles[a].keys() & profiles[b].keys()
                cosine = sum(profiles[a][p] * profiles[b][p] for p in both) / length[a] / length[b]
                if a < b and len(both) >= shared and round(cosine, 6) >= least:
                    expected[a, b] = (len(both), round(cosine, 9))
        found = similar_words(rows, least, shared).collect()
        assert expected and {(r[0], r[1]): (r[2], round(r[3], 9)) for r in found} == expected
        assert len(found) == len(expected)
    assert similar_words(rows.limit(0)).count() == 0


def test_products_of_profiles_in_small_parts(monkeypatch):
    rng = np.random.default_rng(6)
    dense = np.where(rng.random((9, 12)) < 0.5, rng.random((9, 12)) + 1, 0) + np.eye(9, 12)
    lists = [np.flatnonzero(row) for row in dense]
    rows = pa.table({"word": [*"abcdefghi"], "partners": lists, "strengths": [row[p] for row, p in zip(dense, lists, strict=True)]})
    monkeypatch.setattr(similarity, "CELLS_AT_ONCE", 20)  # two words at once, and a part of their products
    parts = [*similarity._products(similarity._Profiles(rows), similarity._Profiles(rows[:8]))]
    assert [first for first, _, _ in parts] == [0, 2, 4, 6, 8]
    unit = dense / np.linalg.norm(dense, axis=1)[:, None]
    assert np.array_equal(np.concatenate([p[1] for p in parts]).reshape(9, 8), ((dense > 0) * 1) @ (dense > 0).T[:, :8])
    assert np.allclose(np.concatenate([p[2] for p in parts]).reshape(9, 8), unit @ unit.T[:, :8])


def test_similar_words_move_profiles_not_couples(spark):
    rng = random.Random(5)
    strengths = [(f"w{i}", p, rng.choice([0.5, 1.0, 4.0])) for i in range(80) for p in ["hub", *rng.sample("abcdefgh", 3)]]
    rows = spark.createDataFrame(strengths, "word string, partner string, strength double")
    rounded = lambda df: sorted((r[0], r[1], r[2], round(r[3], 9)) for r in df.collect())
    found = similar_words(rows)
    # Partners are numbered by a join. Couples of words come from no other.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    assert len(rounded(found)) > 100 and rounded(similar_words(rows, rows_per_block=20)) == rounded(found)
    assert similarity.word_blocks(rows, 1, 20).count() == 80 * 16


def test_keywords_do_not_depend_on_task_limits(spark):
    texts = [(1, "whale sea whale ship the"), (1, "sea whale"), (2, "ship sea sea the field"), (3, "field plough field")]
    lines = spark.createDataFrame(texts, "book_id long, value string")
    rows = lambda **k: sorted(map(tuple, book_keywords(lines, "en", **k).drop("keyness").collect()))
    assert (1, "whale", 3, 0, 1) in rows() and not [r for r in rows() if r[1] == "the"]
    assert rows(rows_per_task=1) == rows()
    assert {r[-1] for r in rows(k=1)} == {1}
    assert book_keywords(lines.where("book_id = 1"), "en").count() == 0
