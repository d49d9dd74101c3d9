"""Fixed phrases against a plain restatement over the book text, and hand-worked joins."""

import math
from collections import Counter

from pyspark.sql import functions as F

from wordbond.functions.stopwords import stop_words
from wordbond.plans import jobs
from wordbond.plans.phrases import fixed_phrases, join_pairs


def _score(c1, c2, c12, n):
    cells = [(c12, c1, c2), (c1 - c12, c1, n - c2), (c2 - c12, n - c1, c2), (n - c1 - c2 + c12, n - c1, n - c2)]
    return 2 * sum(k * math.log(k * n / (r * c)) for k, r, c in cells if k)


def _joined(units, pairs):
    out, i = [], 0
    while i < len(units):
        if tuple(units[i : i + 2]) in pairs:
            out.append(" ".join(units[i : i + 2]))
            i += 2
        else:
            out.append(units[i])
            i += 1
    return out


def _expected(texts, rounds=3, k=100):
    stop = set(stop_words("en"))
    lines = [[t for t in _tokens(text) if t] for text in texts]
    for _ in range(rounds):
        pairs = Counter(p for units in lines for p in zip(units, units[1:]))
        words = Counter()
        for pair, count in pairs.items():
            for unit in pair:
                if unit not in stop:
                    words[unit] += count
        n = sum(words.values())
        scored = [
            (-round(_score(words[a], words[b], c, n), 6), f"{a} {b}".encode(), a.encode(), (a, b))
            for (a, b), c in pairs.items() if a != b and a not in stop and b not in stop
        ]
        best = {s[-1] for s in sorted(scored)[:k]}
        lines = [_joined(units, best) for units in lines]
    found = Counter(u for units in lines for u in units if " " in u)
    return {(phrase, phrase.count(" ") + 1, count) for phrase, count in found.items()}


def _tokens(text):
    for mark in "\t\n\r\f":
        text = text.replace(mark, " ")
    return text.split(" ")


def test_phrases_of_the_books(spark, sf001):
    texts = [r.value for r in jobs.book_lines(spark, sf001).select("value").collect()]
    found = {tuple(r) for r in jobs.book_fixed_phrases(spark, sf001).collect()}
    assert found == _expected(texts)


def test_units_join_from_left_to_right_and_once(spark):
    pairs = [("a", "b"), ("b", "c"), ("a.", "$x"), ("a", "a")]
    texts = {"a b c": "a b|c", "b c a b": "b c|a b", "a a a": "a a|a", "xa b": "xa|b", "a bc": "a|bc", "a. $x": "a. $x", "ab $x": "ab|$x"}
    rows = spark.createDataFrame([(t, t.replace(" ", "\n")) for t in texts], "text string, units string")
    got = rows.select("text", F.translate(join_pairs(F.col("units"), pairs), "\n", "|").alias("units")).collect()
    assert {r.text: r.units for r in got} == texts


def test_no_text_no_phrases(spark):
    lines = spark.createDataFrame([("",), (None,), ("alone",)], "value string")
    assert fixed_phrases(lines).collect() == []
