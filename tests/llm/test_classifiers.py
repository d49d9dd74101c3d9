"""Quality and toxicity on made-up texts with known answers, by held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordbond.llm import gru, quality, toxicity

WORDS = "river stone morning letter garden window quiet summer paper village market bridge winter music story".split()


def documents(n, seed=0):
    """Texts of plain words; every fifth is toxic (an invented insult), every fourth junk."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        words = list(rng.choice(WORDS, rng.integers(20, 200)))
        if i % 5 == 0:
            words[int(rng.integers(len(words)))] = ("grobble", "snurkface")[i % 2]
        if i % 4 == 0:
            words = [w.upper() + "###" for w in words]
        rows.append((i, " ".join(words) + ".", int(i % 4 != 0), int(i % 5 == 0)))
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(documents(400), "doc_id long, text string, quality int, toxic int")


def odd(spark):
    texts = [None, "", " ", "x" * 100_000, "word " * 30_000, "\n\n", "é"]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit("clash"))


def accuracy(rows, label):
    return sum((r["score"] >= 0.5) == bool(r[label]) for r in rows) / len(rows)


def test_quality(spark, labelled):
    docs = labelled.select("doc_id", "text")
    model = quality.fit_quality(docs, labelled.where("doc_id < 300").select("doc_id", "quality"))
    rows = labelled.where("doc_id >= 300").withColumn("score", quality.quality_score(model)).collect()
    assert accuracy(rows, "quality") > 0.97
    scores = [r["score"] for r in odd(spark).withColumn("score", quality.quality_score(model)).collect()]
    assert len(scores) == 7 and all(0 <= s <= 1 for s in scores)


def test_quality_without_examples_of_both_classes(labelled):
    labels = labelled.select("doc_id", "quality")
    for some, expected in ((labels.limit(0), 1.0), (labels.where("quality = 0"), 0.0), (labels.where("quality = 1"), 1.0)):
        assert quality.fit_quality(labelled, some).constant == expected


def test_discriminant_equals_normal_densities():
    rng = np.random.default_rng(2)
    classes = [rng.normal(size=(200, 3)) @ rng.normal(size=(3, 3)) + c for c in (0, 2)]
    model = quality._discriminant({c: (len(x), x.sum(0), x.T @ x) for c, x in enumerate(classes)}, 0.0, 0.0)
    x = rng.normal(size=(20, 3))
    density = []
    for rows in classes:
        away, covariance = x - rows.mean(0), np.cov(rows.T, bias=True)
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away)
        density.append(-0.5 * (distance + np.log(np.linalg.det(covariance))))
    assert np.allclose(model.scores(x), 1 / (1 + np.exp(density[0] - density[1])))


def test_toxicity(spark, labelled):
    docs = labelled.select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, labelled.where("doc_id < 300").select("doc_id", "toxic"))
    rows = labelled.where("doc_id >= 300").withColumn("score", toxicity.toxicity_score(model, docs)).collect()
    assert accuracy(rows, "toxic") > 0.97
    late = "river stone " * 20_000 + "grobble"
    assert model.score([late])[0] > 0.5 > model.score([late[:-7]])[0]
    joined = "_".join(WORDS * 3)
    assert model.score([f"{joined}_grobble_{joined}"])[0] > model.score([f"{joined}_{joined}"])[0] + 0.1
    scores = [r["score"] for r in odd(spark).withColumn("score", toxicity.toxicity_score(model, docs)).collect()]
    assert len(scores) == 7 and all(0 <= s <= 1 for s in scores)


def test_toxicity_learned_from_long_documents(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(120):  # invented texts; "grobble" stands for an insult
        words = rng.choice(WORDS, 7000).tolist()
        words[int(rng.integers(7000))] = "grobble" if i % 2 else "river"
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert min(len(r[1]) for r in rows) > 30_000
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 100").select("doc_id", "toxic"))
    scores = model.score([r[1] for r in rows[100:]])
    assert scores[1::2].min() > 0.5 > scores[::2].max()


def test_examples_within_a_budget():
    examples = [(0, 50, "a"), (0, 10, "b"), (0, 20, "c"), (1, 500, "d"), (1, 600, "e")]
    assert sorted(toxicity._within_budget(examples, 30)) == [("b", 0), ("c", 0), ("d", 1)]


def test_long_words_are_read_whole():
    for length in (1, 39, 40, 41, 45, 46, 75, 76, 500):
        word = "".join(chr(0x4E00 + i) for i in range(length))
        pieces = toxicity.words_of(f"a {word} b")[1:-1]
        assert max(map(len, pieces)) <= 40
        assert all(any(word[i : i + 6] in p for p in pieces) for i in range(max(1, length - 5)))


def test_toxicity_without_labels(labelled):
    labels = labelled.select("doc_id", "toxic")
    assert toxicity.fit_toxicity(labelled, labels.limit(0)).score(["any"])[0] == 0
    assert toxicity.fit_toxicity(labelled, labels.where("toxic = 1")).score(["any"])[0] == 1


def test_windows_cover_every_word():
    for length in (0, 1, 31, 32, 33, 48, 49, 500):
        words, present, first = toxicity.window_words(np.array([3, length]))
        covered = set(words[:, first[1] :][present[:, first[1] :]].tolist())
        assert covered == set(range(3, 3 + length))


def test_gradients():
    rng = np.random.default_rng(0)
    weights = {k: v.astype(float) for k, v in gru.new_weights(3, 2).items()}
    weights["pool"] = rng.normal(size=4)
    x, target = rng.normal(size=(4, 5, 3)), np.array([0, 1, 1, 0, 1.0])
    present = np.arange(4)[:, None] < np.array([4, 1, 3, 4, 2])
    _, grads = gru.gradients(x, present, target, weights)
    for name, value in weights.items():
        place = tuple(int(rng.integers(n)) for n in value.shape)
        losses = []
        for step in (0.01, -0.01):
            moved = value.copy()
            moved[place] += step
            losses.append(gru.gradients(x, present, target, weights | {name: moved})[0])
        assert abs((losses[0] - losses[1]) / 0.02 - grads[name][place]) < 1e-3, name
