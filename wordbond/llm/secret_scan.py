"""Find credentials in texts: three fixed formats, and strings that look random.

The formats are assignments to password-like names, cloud access keys and long
hexadecimal runs. For anything else, two first-order Markov models of
characters are compared: one trained on labelled random strings, one on ordinary
identifiers and numbers. A run of 16 or more key characters is reported if its
log-likelihood ratio clears ``MIN_RATIO`` and no format has found it already; its
kind is the format it resembles most. Runs of digits only are as random as
ordinary numbers are, so the ratio leaves them out.

Null texts count as empty. Repeated rows give repeated results. Spans are in
code points, end exclusive, so several may overlap if their kinds differ.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
MIN_RATIO = 12.0

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_ASSIGN_HINTS = ("passw", "secret", "token", "api")

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_SIZE = len(ALPHABET) + 1  # one more for the start of a string and for any other character
_CODES = np.full(256, len(ALPHABET), np.uint8)
_CODES[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(len(ALPHABET))


def formatted_secrets(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of the fixed formats, leftmost first and without overlap inside a kind."""
    found = []
    low = text.lower()
    if any(hint in low for hint in _ASSIGN_HINTS):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return found


def transitions(values: list[str]) -> np.ndarray:
    """How often each character follows each other one, strings joined by their start mark."""
    codes = _CODES[np.frombuffer(("\n" + "\n".join(values)).encode("utf-8", "replace"), np.uint8)].astype(np.int64)
    return np.bincount(codes[:-1] * _SIZE + codes[1:], minlength=_SIZE * _SIZE)


def random_strings(count: int = 5000, length: int = 32, seed: int = 11) -> list[str]:
    """Labelled examples of random strings: hexadecimal, base-36, letters with digits, and base-64."""
    rng = np.random.default_rng(seed)
    alphabets = [string.hexdigits[:16], string.ascii_lowercase + string.digits, string.ascii_letters + string.digits]
    alphabets += [ALPHABET[:64], string.ascii_uppercase + string.digits]
    return ["".join(rng.choice(list(a), length)) for a in alphabets for _ in range(count // len(alphabets))]


_NAME_PARTS = (
    "user name file path data index count http response request server client value list table local share config default "
    "system message error handler service manager test build version number string object type key group state time date "
    "page image event process job queue worker filter output input source target public private update create delete"
).split()


def ordinary_strings(count: int = 2000, seed: int = 12) -> list[str]:
    """Labelled examples of ordinary runs: numbers, names joined in the usual ways, and drawn lines."""
    rng = np.random.default_rng(seed)
    strings = ["".join(map(str, n)) for n in rng.integers(0, 10, (count, 16))]
    for parts in rng.choice(_NAME_PARTS, (count, 4)).tolist():
        strings += ["_".join(parts), "-".join(parts), "/".join(parts), "_".join(parts).upper(), "".join(p.capitalize() for p in parts)]
        strings.append(f"{'_'.join(parts[:2])}_{rng.integers(3000)}-{rng.integers(100)}")
    return strings + [c * 100 for c in "-=_+/"] * (count // 100)


def _mixed(word: str) -> bool:
    return any(c.isalpha() for c in word) and any(c.isdigit() for c in word)


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratio (random over ordinary) of each character after another."""

    ratio: np.ndarray

    def score(self, value: str) -> float:
        codes = _CODES[np.frombuffer(("\n" + value).encode(), np.uint8)].astype(np.int64)
        return float(self.ratio[codes[:-1], codes[1:]].sum())


def _log_model(counts: np.ndarray) -> np.ndarray:
    table = counts.reshape(_SIZE, _SIZE) + 0.5
    return np.log(table / table.sum(axis=1, keepdims=True))


def fit_secret_model(docs: DataFrame, random_examples: list[str] | None = None) -> SecretModel:
    """Train on labelled random strings against the ordinary words of all of ``docs``.

    A long word that mixes letters and digits is no example of an ordinary one. At most one count for each pair
    of characters reaches the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_SIZE * _SIZE, np.int64)
        for batch in batches:
            for text in batch["text"]:
                words = (text or "").split()
                total += transitions([w for w in words if len(w) < 16 or not _mixed(w)])
        pairs = np.flatnonzero(total)
        yield pd.DataFrame({"pair": pairs, "n": total[pairs]})

    counted = docs.select(F.col("text").cast("string")).mapInPandas(count, "pair long, n long")
    ordinary = transitions(ordinary_strings())
    for pair, n in counted.groupBy("pair").agg(F.sum("n")).collect():
        ordinary[pair] += n
    return SecretModel(_log_model(transitions(random_examples or random_strings())) - _log_model(ordinary))


def _resembles(value: str) -> str:
    if HEX.fullmatch(value.lower()):
        return "hex"
    return "access" if value == value.upper() and value.isalnum() else "assign"


def random_secrets(text: str, model: SecretModel, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Spans of random-looking strings that none of the ``known`` spans touches."""
    found, ahead, reach = [], sorted(known), 0
    ahead.reverse()
    for m in CANDIDATE.finditer(text):
        while ahead and ahead[-1][0] < m.end():
            reach = max(reach, ahead.pop()[1])
        if reach <= m.start() and model.score(m[0]) >= MIN_RATIO:
            found.append((m.start(), m.end(), _resembles(m[0])))
    return found


def span_text(spans: list[tuple[int, int, str]]) -> str:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def secrets_in(model: SecretModel, text_col: str = "text") -> Column:
    """A struct of each text: ``n_assign, n_access, n_hex`` and ``base_sha256`` of the formatted
    secrets (a digest of their :func:`span_text`), and ``spans``, the text of all secrets."""

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base = formatted_secrets(text or "")
            kinds = [kind for _, _, kind in base]
            digest = hashlib.sha256(span_text(base).encode()).hexdigest()
            spans = span_text(base + random_secrets(text or "", model, base))
            rows.append((*map(kinds.count, KINDS), digest, spans))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return scan.asNondeterministic()(F.col(text_col))
