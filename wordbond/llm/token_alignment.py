"""Align the tokens of a byte-level BPE with those of a sentencepiece model.

Both tokenise the text with one blank in front. A group is the shortest run of
tokens of both sides that ends at the same byte, and its last two tokens are
linked. Corpus-wide counts of linked ids tell which tokens stand for each other.

A token ends where its decoded bytes end. If the decoded bytes of either side differ
from the text, which happens with the mark U+2581 that sentencepiece writes for a
blank, the document has no tokens.

Neither tokenizer joins a visible character to a blank after it, so long texts are cut
there and a worker only ever holds the tokens of a few parts. It remembers nothing
between them: its memory and its time for each text don't depend on how many words
the corpus has.

Null and empty texts have no tokens. Special tokens written in a text are text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordbond.llm.packing import SPLIT_PATTERN

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
DOCUMENTS_AT_ONCE = 100
PART_LENGTH = 1_000  # characters after which a text is cut at the next chance
PARTS_AT_ONCE = 200
LONGEST_RANKED = 100_000  # characters of a part without a place to cut

# A blank after a visible character, for scripts in which blanks are common. The last blank of a text stays with its word.
_WORD_END = re.compile(r"(?<=[!-~¡-ɏͰ-ۿ]) (?!\Z)")

_SCHEMA = "doc_id long, alignment string, n_a long, n_b long, links array<int>"


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the entries of a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _is_ranked(rules: dict) -> bool:
    """Whether the ids of a byte-level BPE follow the order of its merges, as training numbers them, with no rules beside."""
    model, cut = rules["model"], rules["pre_tokenizer"] or {}
    merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        merged == sorted(set(merged))
        and len(merged) + 256 == len(model["vocab"])
        and (cut.get("type"), cut.get("add_prefix_space"), cut.get("use_regex", True)) == ("ByteLevel", False, True)
        and not rules["normalizer"]
        and not any(model.get(option) for option in options)
        and all(token["special"] for token in rules["added_tokens"])
    )


def _byte_level(file: str) -> tuple[Callable[[str], np.ndarray], list[bytes]]:
    """A function from text to ids for a vocabulary of the tokenizers library, and the bytes of each id."""
    with open(file, encoding="utf-8") as lines:
        rules = json.load(lines)
    vocabulary, alphabet = rules["model"]["vocab"], _byte_alphabet()
    entries = vocabulary | {token["content"]: token["id"] for token in rules["added_tokens"]}
    tokens = [b""] * (max(entries.values()) + 1)
    for entry, i in entries.items():
        tokens[i] = bytes(alphabet.get(c, 0) for c in entry)

    @cache
    def library():
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(file)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(text: str) -> np.ndarray:
        return np.array(library().encode(text, add_special_tokens=False).ids, np.int32)

    if not _is_ranked(rules):
        return encode, tokens

    import tiktoken  # finds the same tokens in a fraction of the time, but fails on a million blanks in a row

    ranks = {tokens[i]: i for i in vocabulary.values()}
    ranked = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: np.array(ranked(text), np.int32) if len(text) <= LONGEST_RANKED else encode(text), tokens


def _parts(text: str | None) -> Iterator[str]:
    """The text in parts that can be tokenised alone, each with the blank before it."""
    if not text:
        return
    text, start = f" {text}", 0
    while end := _WORD_END.search(text, start + PART_LENGTH):
        yield text[start : end.start()]
        start = end.start()
    yield text[start:]


class Aligner:
    """Aligns texts for one pair of vocabularies."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece

        self._a_ids, a = _byte_level(byte_file)
        model = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self._b_ids = model.encode_as_numpy
        piece = model.id_to_piece
        b = [
            bytes([int(piece(i)[3:5], 16)]) if model.is_byte(i) else piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ]
        if len(a) * len(b) >= 2**31:
            raise ValueError("pairs of ids of these vocabularies do not fit in 32 bits")
        self._tokens = [np.array(side, object) for side in (a, b)]
        self._lengths = [np.array([len(t) for t in side], np.int32) for side in (a, b)]
        # Each id as printed inside its side of a group and at the end of it, first those of a, then those of b.
        self._printed = np.array([f"{i}{mark}" for side, end in ((a, "|"), (b, ";")) for mark in (",", end) for i in range(len(side))], "S")
        self._widths = np.char.str_len(self._printed).astype(np.int32)

    def _ids(self, part: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both sides, or None if the bytes of either differ from the text."""
        # The model puts the blank in front by itself.
        found, whole = (self._a_ids(part), self._b_ids(part[1:])), part.encode()
        return found if all(b"".join(tokens[ids]) == whole for tokens, ids in zip(self._tokens, found, strict=True)) else None

    def _align(self, found: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[bytes, np.ndarray]]:
        """Printed groups and links of parts, from their ids."""
        a, b = (np.concatenate(side).astype(np.int32) for side in zip(*found, strict=True))
        a_ends, b_ends = (np.cumsum(lengths[ids]) for lengths, ids in zip(self._lengths, (a, b), strict=True))
        ends = np.zeros((2, a_ends[-1] + 1), bool)
        ends[0, a_ends] = ends[1, b_ends] = True
        closes_a, closes_b = ends[1, a_ends], ends[0, b_ends]
        last_a, last_b = np.flatnonzero(closes_a), np.flatnonzero(closes_b)
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        links = a[last_a] * np.int32(len(self._tokens[1])) + b[last_b]

        # Tokens by group, those of a before those of b.
        order = np.empty(len(a) + len(b), np.int32)
        order[np.arange(len(a)) + (last_b + 1 - size_b).repeat(size_a)] = a + closes_a * len(self._tokens[0])
        order[np.arange(len(b)) + (last_a + 1).repeat(size_b)] = b + closes_b * len(self._tokens[1]) + 2 * len(self._tokens[0])
        text = self._printed[order].tobytes().translate(None, b"\0")
        tokens = np.cumsum([len(one) + len(other) for one, other in found])
        text_ends = np.cumsum(self._widths[order])[tokens - 1].tolist()
        link_ends = np.searchsorted(last_a, np.cumsum([len(one) for one, _ in found])).tolist()
        return [
            (text[start:end], links[first:last])
            for start, end, first, last in zip([0, *text_ends], text_ends, [0, *link_ends], link_ends, strict=False)
        ]

    def align(self, texts: list[str | None]) -> list[tuple[str, int, int, np.ndarray]]:
        """``alignment, n_a, n_b, links`` of each text."""
        parts = [(i, part) for i, text in enumerate(texts) for part in _parts(text)]
        printed, links = [[] for _ in texts], [[np.array([], np.int32)] for _ in texts]
        counts, wrong = np.zeros((len(texts), 2), np.int64), set()
        for at in range(0, len(parts), PARTS_AT_ONCE):
            found = [(i, self._ids(part)) for i, part in parts[at : at + PARTS_AT_ONCE]]
            wrong.update(i for i, ids in found if ids is None)
            found = [(i, ids) for i, ids in found if i not in wrong]
            for (i, ids), (text, own) in zip(found, self._align([ids for _, ids in found]) if found else [], strict=True):
                printed[i].append(text)
                links[i].append(own)
                counts[i] += [len(side) for side in ids]
        return [
            ("", 0, 0, links[i][0]) if i in wrong else (b"".join(printed[i])[:-1].decode(), *counts[i].tolist(), np.concatenate(links[i]))
            for i in range(len(texts))
        ]


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(*files: str) -> Aligner:
    """One aligner for each worker process."""
    if files not in _aligners:
        _aligners[files] = Aligner(*files)
    return _aligners[files]


def aligned_tokens(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """``doc_id, alignment, n_a, n_b, links`` of each document; only ``doc_id`` and ``text`` are read.

    ``alignment`` lists the groups in order, as ``a1,a2|b1;a3|b2,b3`` with the ids of
    the byte-level vocabulary first. ``links`` has one number for each group: the id of
    its last token on the first side, times the size of the second vocabulary, plus the
    id of its last token there. The files are by default those in the folder that
    TOKENIZER_DIR names.
    """
    byte_file = byte_file or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    piece_file = piece_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_file, piece_file)
        for batch in batches:
            for i in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                some = batch.slice(i, DOCUMENTS_AT_ONCE)
                text, n_a, n_b, links = zip(*aligner.align(some.column(1).to_pylist()), strict=True)
                ends = np.cumsum([0, *map(len, links)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0),
                        pa.array(text, pa.string()),
                        pa.array(n_a, pa.int64()),
                        pa.array(n_b, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(links))),
                    ],
                    names=["doc_id", "alignment", "n_a", "n_b", "links"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, _SCHEMA)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link, count``: how often each pair of ids is linked in all documents.

    Of two linked tokens one ends with the other, so the result has no more rows than
    all tokens of both vocabularies have bytes, however large the corpus.
    """
    return aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("count"))


def link_strength(counts: DataFrame, pieces: int, links: str = "links") -> Column:
    """A struct ``n_best, count_sum`` of each document's links against the ``counts`` of the corpus.

    ``n_best`` links are the most frequent of their second token, ties included;
    ``count_sum`` adds up the counts of all. ``pieces`` is the size of the second vocabulary.
    """
    table = counts.orderBy("link").toPandas()  # bounded by the vocabularies, see link_counts
    highest = table.groupby(table["link"] % pieces)["count"].transform("max") if len(table) else table["count"]
    known = counts.sparkSession.sparkContext.broadcast(
        (table["link"].to_numpy(), table["count"].to_numpy(), (table["count"] == highest).to_numpy())
    )

    @F.pandas_udf("n_best long, count_sum long")
    def strength(documents: pd.Series) -> pd.DataFrame:
        link, count, best = known.value
        rows = []
        for found in documents:
            at = np.searchsorted(link, found)
            rows.append((int(best[at].sum()), int(count[at].sum())) if len(found) else (0, 0))
        return pd.DataFrame(rows, columns=["n_best", "count_sum"])

    return strength(links)


def piece_count(piece_file: str | None = None) -> int:
    """The size of a sentencepiece vocabulary."""
    import sentencepiece

    piece_file = piece_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER)
    return sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()
