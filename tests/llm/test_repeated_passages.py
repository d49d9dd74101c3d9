"""Removal of repeated passages against a search of every window."""

from collections import Counter

import numpy as np
import pytest

from wordbond.llm import repeated_passages as R


def without_repeats(texts, window):
    """Words left of each text after removing every window that starts in two places."""
    documents = [(t or "").encode().split() for t in texts]
    windows = Counter(tuple(d[i : i + window]) for d in documents for i in range(len(d) - window + 1))
    kept = []
    for d in documents:
        gone = {j for i in range(len(d) - window + 1) if windows[tuple(d[i : i + window])] > 1 for j in range(i, i + window)}
        kept.append(b" ".join(w for j, w in enumerate(d) if j not in gone).decode())
    return kept


def test_covers_join_all_remainders():
    for period, cover in R.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 2, 5, 12, 35])
def test_equal_windows_share_an_anchor(window):
    rng = np.random.default_rng(window)
    passage = rng.integers(0, 2**63, window).astype(np.uint64)
    for one, other in rng.integers(0, 60, (40, 2)):
        found = []
        for lead in (one, other):
            at, hashes = R.anchors(np.concatenate([rng.integers(0, 2**63, lead).astype(np.uint64), passage]), window)
            found.append({h: p for h, p in zip(hashes, at - lead, strict=True) if p >= 0})
        shared = found[0].keys() & found[1].keys()
        assert any(found[0][h] == found[1][h] < R.cover_period(window) for h in shared)


@pytest.mark.parametrize("window", [4, 35])
def test_removed_words(spark, monkeypatch, window):
    monkeypatch.setattr(R, "ROWS_AT_ONCE", 90)
    rng = np.random.default_rng(1)
    words = lambda n: [f"w{i}é" for i in rng.integers(0, 10**6, n)]
    shared = [words(n) for n in (window - 1, window, window + 1, 3 * window)]
    texts = [" ".join([*words(rng.integers(0, 40)), *shared[i % 4], *words(rng.integers(0, 40))]) for i in range(60)]
    texts += [None, "", " \n", "one", "a " * 200, " x\x1cy  z", *texts[:3], "b c " * (window // 2), "x\ty\n" * 90]
    rows = [(i if i % 9 else None, t, "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, *rows[:5]], "doc_id long, text string, n_removed string").repartition(6)
    kept = dict(zip(texts, without_repeats([r[1] for r in rows] + texts[:5], window)[: len(texts)], strict=True))
    found = R.without_repeated_passages(docs, window).collect()
    assert len(found) == len(rows) + 5
    for r in found:
        assert r["kept_text"] == kept[r["text"]]
        assert r["n_words"] == len((r["text"] or "").encode().split())
        assert r["n_removed"] == r["n_words"] - len(r["kept_text"].encode().split())
    assert R.without_repeated_passages(docs.limit(0)).count() == 0
