"""Find passages of test items inside documents with one Aho-Corasick automaton.

Texts are lower-cased (A to Z) and reduced to words of digits, Latin letters and
anything beyond ASCII. Every run of ``window`` words of a test item, or a whole
shorter item, is a pattern of one automaton. A document's normalised text is
read once; the ends of the matches are mapped back to its word numbers.

Null and empty texts have no words and no matches. Items that share a passage
are all reported. Items without an id mark words but are not listed. Patterns
beyond ``MAX_PATTERN_CHARS`` are dealt to further automata that read every
document as well, so a large set of items costs time, not memory or matches.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
MAX_PATTERN_CHARS = 4_000_000
DOCUMENTS_AT_ONCE = 200

# Byte for byte: capitals to small letters, ASCII that is neither letter nor digit to a blank.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def _normalised(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8."""
    return (text or "").encode("utf-8").translate(_NORMAL).split()


def _pattern(words: list[bytes]) -> str:
    """Words between blanks, one character for each UTF-8 byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _blocks(items: DataFrame, window: int, max_chars: int) -> Iterator[dict[str, set[str]]]:
    """Patterns with their items' ids, in blocks of about ``max_chars`` characters."""
    block: dict[str, set[str]] = defaultdict(set)
    size = 0
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = _normalised(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            pattern = _pattern(words[i : i + window])
            size += len(pattern) * (pattern not in block)
            block[pattern] |= {item_id} - {None}
            if size >= max_chars:
                yield dict(block)
                block, size = defaultdict(set), 0
    if block:
        yield dict(block)


_built: dict[str, object] = {}


def _automaton(name: str, patterns):
    """The automaton of a broadcast block; a worker process keeps the latest."""
    import ahocorasick

    if name not in _built:
        _built.clear()
        automaton = ahocorasick.Automaton()
        for pattern, ids in patterns.value.items():
            automaton.add_word(pattern, (len(pattern), ids))
        automaton.make_automaton()
        _built[name] = automaton
    return _built[name]


def _matches(text: str, words: list[bytes], automaton, hit: np.ndarray, items: set[str]) -> None:
    """Mark in ``hit`` the words inside matches and add the matched items."""
    starts = None
    for end, (length, ids) in automaton.iter(text):
        if starts is None:  # the blank before each word
            starts = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])])
        first, last = np.searchsorted(starts, (end - length + 1, end))
        hit[first:last] = True
        items |= ids


def passage_hits(benchmark: DataFrame, text_col: str = "text", window: int = WINDOW, max_chars: int = MAX_PATTERN_CHARS) -> Column:
    """A struct ``n_words, n_hit, n_items, items_sha256`` of each document against ``benchmark``.

    ``n_hit`` words lie inside a passage of ``window`` words that a test item
    has as well; ``items_sha256`` digests the sorted ids of the ``n_items``
    matched items, joined by commas. ``benchmark`` holds ``item_id`` and ``text``.
    """
    context = benchmark.sparkSession.sparkContext
    blocks = [(str(uuid4()), context.broadcast(b)) for b in _blocks(benchmark, window, max_chars)]

    def scan_some(texts: pd.Series) -> pd.DataFrame:
        documents = [_normalised(t) for t in texts]
        hits = [np.zeros(len(words), bool) for words in documents]
        items: list[set[str]] = [set() for _ in documents]
        for name, patterns in blocks:
            automaton = _automaton(name, patterns)
            for words, hit, found in zip(documents, hits, items, strict=True):
                _matches(_pattern(words), words, automaton, hit, found)
        return pd.DataFrame(
            {
                "n_words": [len(w) for w in documents],
                "n_hit": [int(h.sum()) for h in hits],
                "n_items": [len(i) for i in items],
                "items_sha256": [hashlib.sha256(",".join(sorted(i)).encode()).hexdigest() for i in items],
            }
        )

    @F.pandas_udf("n_words long, n_hit long, n_items long, items_sha256 string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        # The words of a few documents at a time are in memory.
        parts = range(0, max(1, len(texts)), DOCUMENTS_AT_ONCE)
        return pd.concat([scan_some(texts[i : i + DOCUMENTS_AT_ONCE]) for i in parts], ignore_index=True)

    return scan.asNondeterministic()(F.col(text_col))  # else a filter on the result would scan again
