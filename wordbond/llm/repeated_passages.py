"""Remove passages of ``window`` words or more that occur more than once.

Every word inside a repeated passage goes, in all its places, also where a
passage repeats within one document. Passages are judged on the input, so what
one removal leaves never decides about another.

Two equal passages are found by the anchors they share. An anchor is a shorter
run of words that starts at a cover position: one whose number, modulo a period,
is in a difference cover. Whatever the places of two equal passages, somewhere
within a period of their starts both have an anchor at the same distance. So
only anchors are compared over the whole corpus, a quarter of all positions for
long windows. Around each shared anchor the match is then extended to whole
passages, which are compared by 96-bit hashes.

A task puts the hashes of many documents together, up to a million rows. Of equal
ones only the first goes into the shuffle by its hash, so a passage that a third of
all documents hold has hardly more rows there than there are tasks. Texts are
shuffled once, each compressed by itself.

Null texts have no words. Words are runs of anything but ASCII white space, and
kept words are joined by one blank. Rows that repeat a whole text lose all its
passages, texts shorter than a passage stay whole, and an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from wordbond.llm.columns import free_name

WINDOW_WORDS = 35
ROWS_AT_ONCE = 1_000_000

# Perfect difference covers by period: any two remainders meet in the cover after one common shift.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, so they have inverses modulo 2^64


def cover_period(window: int) -> int:
    """The longest period that leaves anchors of at least two fifths of a window."""
    return max(v for v in COVERS if window - v + 1 >= 0.4 * window)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(max(count, 1), base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


@F.pandas_udf(BinaryType())
def packed(texts: pd.Series) -> pd.Series:
    """Compressed texts; nulls stay null."""
    from zstandard import ZstdCompressor

    compress = ZstdCompressor().compress
    return pd.Series([None if t is None else compress(t.encode("utf-8")) for t in texts], dtype=object)


def unpacked(text: bytes | None) -> bytes:
    from zstandard import decompress

    return decompress(text) if text else b""


def word_hashes(text: bytes) -> np.ndarray:
    from xxhash import xxh64_intdigest

    words = text.split()
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int, base: int = _BASES[0]) -> np.ndarray:
    """A hash of each run of ``length`` words: their hashes as the digits of a number."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.array([], np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(base, len(hashes)), dtype=np.uint64)])
    return (sums[length:] - sums[:count]) * _powers(pow(base, -1, 2**64), count)


def _second_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of a document that has a whole window."""
    period = cover_period(window)
    if len(hashes) < window:
        return np.array([], np.int64), np.array([], np.uint64)
    runs = run_hashes(hashes, window - period + 1)
    covered = np.zeros(period, bool)
    covered[list(COVERS[period])] = True
    at = np.flatnonzero(np.resize(covered, len(runs)))
    return at, runs[at]


def windows_near(hits: np.ndarray, words: int, window: int) -> np.ndarray:
    """Starts of the windows that hold one of the anchors ``hits`` within a period of their start."""
    steps = np.zeros(words + 2, np.int64)
    np.add.at(steps, np.maximum(hits - cover_period(window) + 1, 0), 1)
    np.add.at(steps, hits + 1, -1)
    return np.flatnonzero(np.cumsum(steps)[: max(0, words - window + 1)])


def _rows(parts: list[dict[str, np.ndarray]], names: list[str]) -> pa.RecordBatch:
    """One batch of all parts, in which equal hashes are marked ``known`` and only the first keeps its hash.

    The others get a place of their own (document and position) to be shuffled by.
    """
    table = {n: np.concatenate([p[n] for p in parts]) if parts else np.array([], np.int64) for n in names}
    hashes = [table[n] for n in names if n.startswith("hash")]
    order = np.lexsort(hashes)
    same = np.ones(max(0, len(order) - 1), bool)
    for h in hashes:
        same &= h[order][1:] == h[order][:-1]
    known, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    known[order[1:][same]] = known[order[:-1][same]] = later[order[1:][same]] = True
    for h, own in zip(hashes, (table["key"], table["at"]), strict=False):
        h[later] = own[later]
    columns = [pa.array(table[n], pa.int64() if n in ("hash", "key") else pa.int32()) for n in names]
    return pa.RecordBatch.from_arrays([*columns, pa.array(known)], names=[*names, "known"])


def _schema(names: list[str]) -> str:
    return ", ".join(f"{n} {'long' if n in ('hash', 'key') else 'int'}" for n in names) + ", known boolean"


def _in_groups(names: list[str], rows_of: Callable[..., dict[str, np.ndarray] | None]):
    """A ``mapInArrow`` function: ``rows_of`` each document, put together up to about ``ROWS_AT_ONCE`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0
        for batch in batches:
            for document in zip(*batch.columns, strict=True):
                if part := rows_of(*document):
                    parts.append(part)
                    rows += len(part["at"])
                if rows >= ROWS_AT_ONCE:
                    yield _rows(parts, names)
                    parts, rows = [], 0
        yield _rows(parts, names)

    return run


def _repeated(rows: DataFrame, hashes: list[str]) -> DataFrame:
    met = F.count(F.lit(1)).over(Window.partitionBy(*hashes))
    return rows.withColumn("met", met).where(F.col("known") | (F.col("met") > 1))


def shared_anchors(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``key, check, hits``: for each ``key, check, text`` the positions of the anchors that occur elsewhere as well."""

    def rows_of(key, check, text):
        at, found = anchors(word_hashes((text.as_py() or "").encode("utf-8")), window)
        if len(at):
            return {"hash": found.view(np.int64), "at": at} | _owner(key, check, len(at))

    names = ["key", "check", "hash", "at"]  # what rows of one document share comes first, which compresses best
    found = _repeated(texts.mapInArrow(_in_groups(names, rows_of), _schema(names)), ["hash"])
    return found.groupBy("key", "check").agg(F.collect_list("at").alias("hits"))


def repeated_windows(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``key, check, starts``: the repeated windows of each ``key, check, text, hits``, its text packed (further columns are ignored)."""

    def rows_of(key, check, text, hits, *_):
        hashes = word_hashes(unpacked(text.as_py()))
        starts = windows_near(hits.values.to_numpy(zero_copy_only=False), len(hashes), window)
        if len(starts):
            one = run_hashes(hashes, window)[starts]
            two = run_hashes(_second_hashes(hashes), window, _BASES[1])[starts] >> np.uint64(32)
            hashed = {"hash": one.view(np.int64), "hash2": two.astype(np.uint32).view(np.int32), "at": starts}
            return hashed | _owner(key, check, len(starts))

    names = ["key", "check", "hash", "hash2", "at"]
    found = _repeated(texts.mapInArrow(_in_groups(names, rows_of), _schema(names)), ["hash", "hash2"])
    return found.groupBy("key", "check").agg(F.collect_list("at").alias("starts"))


def _owner(key: pa.Scalar, check: pa.Scalar, rows: int) -> dict[str, np.ndarray]:
    return {"key": np.full(rows, key.as_py()), "check": np.full(rows, check.as_py())}


def _without(window: int):
    @F.pandas_udf("text string, n_words long, n_removed long, kept_text string")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, starts, strict=True):
            whole = unpacked(text)
            words, removed = whole.split(), 0
            if found is not None and len(found):
                steps = np.zeros(len(words) + 1, np.int64)
                steps[found] += 1  # a window starts once
                steps[np.asarray(found) + window] -= 1
                kept = np.cumsum(steps[:-1]) == 0
                removed = len(words) - int(kept.sum())
                words = [words[i] for i in np.flatnonzero(kept)]
            own = None if text is None else whole.decode("utf-8")
            rows.append((own, len(words) + removed, removed, b" ".join(words).decode("utf-8")))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed", "kept_text"])

    return cut


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words, n_removed, kept_text``; columns of these names are replaced.

    ``kept_text`` holds the words that no repeated passage of ``window`` words covers.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    key, check, hits = (free_name(docs, n) for n in ("_key", "_check", "_hits"))
    text = F.col(text_col).cast("string")
    # The id and a hash of the text tell documents apart; ids shuffle in fewer bytes than hashes.
    digest = F.xxhash64(text)
    keyed = docs.withColumns({key: F.coalesce(F.col("doc_id").cast("long"), digest), check: F.hash(text, digest)})
    found = shared_anchors(keyed.select(key, check, text).toDF("key", "check", "text"), window).toDF(key, check, hits)
    keyed = keyed.withColumn(text_col, packed(text))
    # All columns go along, so that both joins read the same shuffled copy of the texts.
    others = [c for c in docs.columns if c != text_col]
    near = keyed.join(found, [key, check]).select(key, check, text_col, hits, *others)
    starts = repeated_windows(near.toDF(*[f"c{i}" for i in range(len(near.columns))]), window).toDF(key, check, hits)
    joined = keyed.join(starts, [key, check], "left").withColumn(hits, _without(window)(F.col(text_col), F.col(hits)))
    added = [F.col(hits)[c].alias(c) for c in ("n_words", "n_removed", "kept_text")]
    return joined.select(*[F.col(hits)["text"].alias(c) if c == text_col else c for c in docs.columns], *added)
