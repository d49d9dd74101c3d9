"""Spelling variants against a comparison of all words; the misspelt words are made up for the test."""

import random
from collections import Counter

from wordbond.llm import spelling as S


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) and len(b) == len(a) + 1


def expected(counts, min_count, ratio):
    words = {w: n for w, n in counts.items() if w is not None and n >= min_count}
    near = {w: [v for v in words if v != w and one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= ratio * words[w] else None for w, v in best.items()}
    rows = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return rows


def test_spelling_forms(spark, monkeypatch):
    monkeypatch.setattr(S, "_BLOCK_CHARS", 90)
    monkeypatch.setattr(S, "_TASK_CHARS", 5000)
    random.seed(2)
    words = ["aaaaaa", "aaaaaaa", "aaaaaaaa", "éèêëàâ", "ab", "a", "b", "x" * 3000, "x" * 3001]
    words += [f"inter{a}{b}" for a in "abcdefghij" for b in "abcdef"] + [f"{a}{b}ational" for a in "mnopq" for b in "mnopq"]
    words += [w[:i] + random.choice(["", "z", "zz", w[i]]) + w[i + 1 :] for w in words[9:60] for i in (0, 3, len(w) - 1)]
    counts = Counter({w: random.choice([1, 2, 3, 4, 10, 12, 60, 300]) for w in words} | {None: 9})
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    random.shuffle(rows)
    found = S.spelling_forms(spark.createDataFrame(rows, "word string"), min_count=2).collect()
    assert {tuple(r) for r in found} == expected(counts, 2, 5) and len(found) == len({tuple(r) for r in found})
    assert S.spelling_forms(spark.createDataFrame([], "word string")).count() == 0


def test_text_words(spark):
    docs = spark.createDataFrame([(1, "The WEATHER, weather2 Ünder café-ÀÉÎõüs short"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in S.text_words(docs).collect()] == [(1, "weather"), (1, "weather"), (1, "ÀÉÎõüs")]
