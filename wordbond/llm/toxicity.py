"""Toxicity of documents by a bidirectional recurrent network over overlapping windows.

Each word is described by how much more often labelled toxic documents hold it,
and the character sequences in it, than others do. A gated recurrent network
reads windows of words in both directions and pools them by attention. Every
text is covered by windows that overlap by half; its score is the calibrated
probability of the window that looks most toxic, so one insult in a long
text counts as much as in a short one. A long run of letters, as in text without
blanks between words, is read in overlapping pieces that each count as a word.

The labels are for whole documents. Training starts from the window of each
document that holds the strongest words, then chooses again by the network. Word
statistics leave out the document that they describe.

A null or empty text is scored like a text without any known word. If the
labels hold one class only, every score is 1 or 0 by that class, and without
labels it is 0. Repeated rows are scored alike.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordbond.llm import gru

MAX_EXAMPLES = 2500  # labelled documents of each class that the network is trained on
MAX_EXAMPLE_CHARS = 16_000_000  # characters of these documents in each class
WINDOW = 32
STEP = WINDOW // 2
HIDDEN = 8
_PRIOR = 4.0  # word counts that a log-odds value is drawn towards the average with
_KEPT_WORDS = 300_000
_WORD = re.compile(r"\w+")
_PIECE = 40  # characters of a word; a longer one is read in pieces
_SHARED = 5  # characters that a piece shares with the next, so that no run of six is cut


def words_of(text: str | None) -> list[str]:
    words = _WORD.findall((text or "").lower())
    if max(map(len, words), default=0) <= _PIECE:
        return words
    return [w[i : i + _PIECE] for w in words for i in range(0, max(1, len(w) - _SHARED), _PIECE - _SHARED)]


def character_runs(word: str) -> set[str]:
    """Runs of four and six characters of the word with its ends marked; a short word whole."""
    marked = f"^{word}$"
    runs = {marked[i : i + n] for n in (4, 6) for i in range(len(marked) - n + 1)}
    return runs or {marked}


@dataclass
class WordStatistics:
    """In how many toxic and other documents words and character runs occur."""

    toxic_share: float = 0.5
    words: dict[str, tuple[int, int]] = field(default_factory=dict)
    runs: dict[str, tuple[int, int]] = field(default_factory=dict)

    def _odds(self, counts: tuple[int, int], toxic_less: int, other_less: int) -> float:
        toxic, other = max(0, counts[1] - toxic_less), max(0, counts[0] - other_less)
        share = self.toxic_share
        return math.log((toxic + _PRIOR * share) / (other + _PRIOR * (1 - share))) - math.log(share / (1 - share))

    def describe(self, word: str, own_label: int) -> list[float]:
        """The inputs of a word of an example, without what one document of its class adds to them."""
        less = (int(own_label == 1), int(own_label == 0))
        runs = [self._odds(self.runs.get(r, (0, 0)), *less) for r in character_runs(word)]
        return [self._odds(self.words.get(word, (0, 0)), *less), max(runs), min(runs), sum(runs) / len(runs)]

    def log_odds(self) -> tuple[dict[str, float], dict[str, float]]:
        """The log-odds of words and of character runs; what is missing has 0."""
        return tuple({k: self._odds(c, 0, 0) for k, c in counts.items()} for counts in (self.words, self.runs))


N_INPUTS = 4


def word_statistics(documents: list[list[str]], labels: np.ndarray) -> WordStatistics:
    words: tuple[Counter, Counter] = (Counter(), Counter())
    for document, label in zip(documents, labels, strict=True):
        words[int(label)].update(set(document))
    runs: tuple[Counter, Counter] = (Counter(), Counter())
    for label in (0, 1):
        for word, n in words[label].items():
            for run in character_runs(word):
                runs[label][run] += n
    share = words[1].total() / max(1, words[0].total() + words[1].total())
    # What occurs once says next to nothing, and most words do.
    common = lambda counts: {k: (counts[0][k], counts[1][k]) for k in {*counts[0], *counts[1]} if counts[0][k] + counts[1][k] > 1}
    return WordStatistics(min(max(share, 0.01), 0.99), common(words), common(runs))


def window_places(length: int) -> np.ndarray:
    """First words of the windows that cover ``length`` words, each overlapping the next by half."""
    return np.arange(0, max(1, length - STEP), STEP)


def window_words(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For documents laid end to end: their word numbers by window (0 beyond the end), a mask, and each one's first window."""
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    places = [window_places(n) for n in lengths]
    counts = np.array([len(p) for p in places])
    within = np.concatenate(places)[None, :] + np.arange(WINDOW)[:, None]
    present = within < np.repeat(lengths, counts)
    return np.where(present, within + np.repeat(starts, counts), 0), present, np.concatenate([[0], np.cumsum(counts)[:-1]])


class _Inputs(dict):
    """Numbers of words in a growing table of their projected inputs."""

    def __init__(self, model: ToxicityModel):
        self._model, self._new, self.table = model, [], np.zeros((0, 6 * HIDDEN), np.float32)

    def __missing__(self, word: str) -> int:
        known = self._model.runs.get
        runs = [known(r, 0.0) for r in character_runs(word)]
        self._new.append([self._model.words.get(word, 0.0), max(runs), min(runs), sum(runs) / len(runs)])
        self[word] = number = len(self.table) + len(self._new) - 1
        return number

    def projected(self) -> np.ndarray:
        if self._new:
            added = gru.project(np.array(self._new, np.float32), self._model.weights)
            self.table, self._new = np.concatenate([self.table, added]), []
        return self.table


@dataclass
class ToxicityModel:
    """The log-odds of words and character runs, and the network that reads them.

    ``slope`` and ``shift`` turn the largest logit of a document's windows into a probability.
    """

    words: dict[str, float] = field(default_factory=dict)
    runs: dict[str, float] = field(default_factory=dict)
    weights: gru.Weights | None = None
    slope: float = 1.0
    shift: float = 0.0
    constant: float = 0.0

    def score(self, texts: list[str | None], inputs: dict | None = None) -> np.ndarray:
        if self.weights is None:
            return np.full(len(texts), self.constant)
        inputs = _Inputs(self) if inputs is None else inputs
        numbers = [np.fromiter(map(inputs.__getitem__, words_of(t)), np.int64) for t in texts]
        largest = _largest_logits(inputs.projected(), numbers, self.weights)
        return 1 / (1 + np.exp(-np.clip(self.slope * largest + self.shift, -500, 500)))


def _window_logits(table: np.ndarray, numbers: list[np.ndarray], weights: gru.Weights) -> tuple[np.ndarray, np.ndarray]:
    """The logit of every window of the documents, and each document's first window."""
    words, present, first = window_words(np.array([len(n) for n in numbers]))
    flat = np.concatenate([*numbers, [len(table)]])  # the last row stands for no word
    padded = np.concatenate([table, np.zeros((1, table.shape[1]), np.float32)])
    rows = np.where(present, flat[words], len(table))
    present = present | (~present.any(axis=0) & (np.arange(WINDOW) == 0)[:, None])  # a text without words has one blank
    parts = range(0, rows.shape[1], 2048)
    found = [gru.logits(padded[rows[:, i : i + 2048]], present[:, i : i + 2048], weights) for i in parts]
    return np.concatenate(found), first


def _largest_logits(table: np.ndarray, numbers: list[np.ndarray], weights: gru.Weights) -> np.ndarray:
    found, first = _window_logits(table, numbers, weights)
    return np.maximum.reduceat(found, first)


def _calibrated(logit: np.ndarray, target: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a weighted logistic fit with a slight pull towards small slopes."""
    x, b = np.stack([logit, np.ones_like(logit)], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        pull = np.diag([1.0, 1e-3])
        b += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + pull, x.T @ (weight * (target - p)) - pull @ b)
    return float(max(b[0], 1e-3)), float(b[1])


def train_toxicity(texts: list[str | None], labels: np.ndarray, toxic_share: float, epochs: int = 12) -> ToxicityModel:
    """Train on labelled texts; ``toxic_share`` is the share of toxic documents to calibrate for."""
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(constant=float(labels[0]) if len(labels) else 0.0)
    documents = [words_of(t) for t in texts]
    statistics = word_statistics(documents, labels)
    # A word has one set of inputs in toxic and one in other examples, as each leaves itself out.
    seen: dict[tuple[str, int], int] = {}
    numbers = [
        np.array([seen.setdefault((w, int(y)), len(seen)) for w in words], np.int64)
        for words, y in zip(documents, labels, strict=True)
    ]
    inputs = np.array([statistics.describe(w, y) for w, y in seen] + [[0.0] * N_INPUTS], np.float32)
    words, present, first = window_words(np.array([len(n) for n in numbers]))
    rows = np.where(present, np.concatenate([*numbers, [0]])[words], len(inputs) - 1)
    present[0] = True
    ends = np.append(first[1:], rows.shape[1])
    strength = np.maximum(inputs[rows][:, :, :2], 1).sum(axis=(0, 2))
    weights = gru.new_weights(N_INPUTS, HIDDEN)
    for _ in range(2):
        chosen = np.array([i + int(np.argmax(strength[i:j])) for i, j in zip(first, ends, strict=True)])
        weights = gru.train(inputs[rows[:, chosen]], present[:, chosen], labels.astype(np.float32), weights, epochs)
        table = gru.project(inputs, weights)
        parts = range(0, rows.shape[1], 2048)
        strength = np.concatenate([gru.logits(table[rows[:, i : i + 2048]], present[:, i : i + 2048], weights) for i in parts])
    largest = np.maximum.reduceat(strength, first).astype(float)
    weight = np.where(labels == 1, toxic_share / labels.mean(), (1 - toxic_share) / (1 - labels.mean()))
    return ToxicityModel(*statistics.log_odds(), weights, *_calibrated(largest, labels, weight))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Train on documents that ``labels`` (``doc_id`` and a 0/1 column) marks.

    At most ``max_examples`` of each class, chosen by a hash of their id, reach
    the driver, each with its whole text. If these are too long for ``MAX_EXAMPLE_CHARS``,
    the longest stay away, but never all. A document labelled more than once takes its highest label.
    """
    marks = labels.where(F.col(label_col).isin(0, 1)).groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label"))
    sizes = dict(marks.groupBy("label").count().collect())
    toxic_share = min(max(sizes.get(1, 0) / max(1, sum(sizes.values())), 0.01), 0.99)
    picked = [marks.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples) for c in (0, 1)]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The picked ids are few by the limit above, so they go to the documents.
    found = texts.join(F.broadcast(picked[0].union(picked[1])), "doc_id").groupBy("doc_id", "label").agg(F.max(F.length("text")).alias("size"))
    ids = _within_budget(found.select("label", "size", "doc_id").collect(), MAX_EXAMPLE_CHARS)
    chosen = docs.sparkSession.createDataFrame(ids, T.StructType([marks.schema["doc_id"], marks.schema["label"]]))
    rows = sorted(texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "label").collect())
    return train_toxicity([r["text"] for r in rows], np.array([r["label"] for r in rows], np.int64), toxic_share)


def _within_budget(examples: list[tuple[int, int, object]], most: int) -> list[tuple[object, int]]:
    """``id, label`` of the shortest of the ``label, size, id`` in each class until they reach ``most`` characters."""
    used, chosen = Counter(), []
    for label, size, doc_id in sorted(examples):
        if used[label] < most:
            chosen.append((doc_id, label))
        used[label] += size
    return chosen


_inputs: dict[str, _Inputs] = {}


def toxicity_score(model: ToxicityModel, docs: DataFrame, text_col: str = "text") -> Column:
    """The probability, 0 to 1, that a text of ``docs`` is toxic."""
    shared, name = docs.sparkSession.sparkContext.broadcast(model), str(uuid4())

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = []
        for i in range(0, len(texts), 256):  # keeps the windows of one step small
            if len(_inputs.get(name, range(_KEPT_WORDS))) >= _KEPT_WORDS:
                _inputs.clear()
                _inputs[name] = _Inputs(shared.value)
            found.append(shared.value.score(list(texts[i : i + 256]), _inputs[name]))
        return pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return score.asNondeterministic()(F.col(text_col))  # else a filter on the score would compute it again
