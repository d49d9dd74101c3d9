"""Group spelling variants: words one edit away from a much more frequent word.

Two words are near if one code point was inserted, deleted or replaced. Then their
common prefix and common suffix together reach the length of the longer word minus
one, and one of the two covers half of it. So words are grouped by their first and
by their last half, and only groups are searched: their code points fill a padded
matrix, block by block, and a block is compared with another row against row.

A large group is dealt to blocks, and each pair of blocks is a task's work of its
own. A block returns one row for each word, with the number of near words and the
most frequent of them, never the pairs.

Null words are ignored. Words are compared code point by code point, without case
folding or normalisation, and an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.session import materialize

MIN_LENGTH = 6
MIN_COUNT = 5
FREQUENCY_RATIO = 5

_BLOCK_CHARS = 20_000  # code points of a group that one block takes
_TASK_CHARS = 400_000  # code points that are searched together


def text_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id, word``: every run of at least ``min_length`` Latin letters, with A to Z in lower case."""
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(small, F.lit(f"[a-z\\u00C0-\\u00FF]{{{min_length},}}"), 0)
    return docs.select("doc_id", F.explode(runs).alias("word"))


def word_matrix(words: list[str], width: int) -> np.ndarray:
    """One row of code points for each word, padded with zeros."""
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def common_start(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many columns two matrices of different words share from the left, row by row."""
    return np.argmin(one == other, axis=1)


def _tiles(vocabulary: DataFrame) -> DataFrame:
    """``longer, side, part, first, second, own, word, n``: words with those that may be near.

    Every word meets words of its own length and longer ones by one, under the first
    and the last half of the longer length.
    """
    length = F.char_length("word")
    roles = vocabulary.select("word", "n", F.explode(F.array(length, length + 1)).alias("longer"))
    half = F.floor(F.col("longer") / 2).cast("int")
    halves = F.array(
        F.struct(F.lit(0).alias("side"), F.substring("word", F.lit(1), half).alias("part")),
        F.struct(F.lit(1).alias("side"), F.substring("word", -half, half).alias("part")),
    )
    keyed = roles.select("longer", F.inline(halves), "word", "n")
    keys = ["longer", "side", "part"]
    sizes = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("members"))
    blocks = F.ceil(F.col("members") * F.col("longer") / _BLOCK_CHARS).cast("int").alias("blocks")
    sized = keyed.join(sizes.where("members > 1").select(*keys, blocks), keys)
    dealt = sized.withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = [F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")]
    return dealt.select(*keys, *pair, "own", "word", "n")


def near_words(tile: pd.DataFrame) -> pd.DataFrame:
    """``word, n_near, form_n, form`` for words of whole groups with one ``longer``: near words, and the best of them.

    Rows of a group lie side by side; the matrix is compared with itself moved down by
    one row, by two rows and so on, as long as any group is that large.
    """
    tile = tile.sort_values(["longer", "side", "part", "first", "second", "word"], ignore_index=True)
    group = tile.groupby(["longer", "side", "part", "first", "second"], sort=False).ngroup().to_numpy()
    own, crossed = tile["own"].to_numpy(), (tile["first"] != tile["second"]).to_numpy()
    length, longer = tile["word"].str.len().to_numpy(), tile["longer"].to_numpy()
    side, n = tile["side"].to_numpy(), tile["n"].to_numpy()
    words = tile["word"].tolist()
    width = int(longer.max())
    forward, backward = word_matrix(words, width + 1), word_matrix([w[::-1] for w in words], width + 1)
    pairs = []
    for shift in range(1, int(np.bincount(group).max())):
        a = np.flatnonzero(group[:-shift] == group[shift:])
        b = a + shift
        # Blocks of one group meet themselves in a tile of their own, and shorter words in that of their length.
        fits = (~crossed[a] | (own[a] != own[b])) & (np.maximum(length[a], length[b]) == longer[a])
        a, b = a[fits], b[fits]
        prefix = common_start(forward[a], forward[b])
        near = prefix + common_start(backward[a], backward[b]) >= longer[a] - 1
        near &= (side[a] == 0) | (prefix < longer[a] // 2)  # found by the first half already
        pairs.append(np.stack([a[near], b[near]]))
    a, b = np.concatenate([np.zeros((2, 0), np.int64), *pairs], axis=1)
    found = pd.DataFrame({"at": np.concatenate([a, b]), "to": np.concatenate([b, a])})
    word = tile["word"].to_numpy()
    found = pd.DataFrame({"word": word[found["at"]], "form": word[found["to"]], "form_n": n[found["to"]]})
    found = found.sort_values(["word", "form_n", "form"], ascending=[True, False, True])
    best = found.drop_duplicates("word").set_index("word")
    best["n_near"] = found.groupby("word").size()
    return best.reset_index()[["word", "n_near", "form_n", "form"]]


def spelling_forms(words: DataFrame, min_count: int = MIN_COUNT, ratio: int = FREQUENCY_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word with at least ``min_count`` rows in ``words``.

    ``form`` is the most frequent near word (of equal ones the first by code points) if it
    occurs at least ``ratio`` times as often, else null; ``root`` is where following forms ends.
    """
    counts = words.where(F.col("word").isNotNull()).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = materialize(counts.where(F.col("n") >= min_count), "words")
    keys = ["longer", "side", "part", "first", "second"]
    tiles = materialize(_tiles(vocabulary), "word-tiles")
    tasks = 1 + (tiles.agg(F.sum("longer")).first()[0] or 0) // _TASK_CHARS
    dealt = tiles.withColumn("task", F.pmod(F.xxhash64(*keys), F.lit(tasks)))

    def search(task: pd.DataFrame) -> pd.DataFrame:
        # One matrix for each length, so a very long word widens no other row.
        return pd.concat([near_words(tile) for _, tile in task.groupby("longer")])

    near = dealt.groupBy("task").applyInPandas(search, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    common = -F.col("best.order") >= ratio * F.col("n")
    forms = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.order")).alias("form_n"),
    )
    forms = materialize(forms, "word-forms")
    roots = _roots(forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(links: DataFrame) -> DataFrame:
    """``word, root``: the end of each chain of links; every round follows twice as many links."""
    while True:
        links = materialize(links, "word-roots")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
