"""Pack tokenised documents into fixed windows by concatenating and cutting.

All documents, each closed by an end token, form one long run of token ids
that is cut every ``length`` ids, so only the last sequence can hold padding.
A first pass tokenises every text once and saves the ids with their place in
the task's own run; prefix sums over the task totals (one number for each task)
then give every document its place in the whole run, and a second pass cuts it
at the window borders. Pieces on both sides of a border are records of their
own, so no window's content has to meet in one task.

A null or empty text is its end token alone. Documents are never reordered or
merged, and repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordbond.session import materialize

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 0
DOCUMENTS_AT_ONCE = 500


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that only a few documents' ids are in memory."""
    for batch in batches:
        for i in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
            yield batch.slice(i, DOCUMENTS_AT_ONCE)


class RankTokenizer:
    """Byte-level BPE from a file of ranks."""

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._encode = encoding.encode_ordinary

    def ids(self, text: str) -> np.ndarray:
        return np.array(self._encode(text), np.int32)


_tokenizers: dict[str, RankTokenizer] = {}


def _tokenizer(rank_file: str) -> RankTokenizer:
    """One tokenizer for each worker process."""
    if rank_file not in _tokenizers:
        _tokenizers[rank_file] = RankTokenizer(rank_file)
    return _tokenizers[rank_file]


def token_runs(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, task, start, ids``: every document's ids and their place in its task's own run."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(rank_file), np.array([END_ID], np.int32)
        task, at = TaskContext.get().partitionId(), 0
        for batch in _small(batches):
            ids = [np.concatenate([tokenizer.ids(t.as_py() or ""), end]) for t in batch.column(1)]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)])
            values = np.concatenate(ids) if ids else np.array([], np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.full(len(ids), task, np.int64)),
                    pa.array(at + bounds[:-1]),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values)),
                ],
                names=["doc_id", "task", "start", "ids"],
            )
            at += int(bounds[-1])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(tokenise, "doc_id long, task long, start long, ids array<int>")


def _cut(length: int, with_ids: bool):
    """The pieces of each document, whose ids begin at ``at`` in the whole run."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            doc_ids, places, lists = batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)
            out = []
            for doc_id, at, ids in zip(doc_ids, places, lists, strict=True):
                tokens = ids.values.to_numpy(zero_copy_only=False).astype("<u4")
                start = 0
                while start < len(tokens):
                    sequence, offset = divmod(at + start, length)
                    piece = tokens[start : start + length - offset]
                    row = (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(tokens), sequence, offset)
                    out.append((*row, piece.astype(np.int32)) if with_ids else row)
                    start += len(piece)
            columns = list(zip(*out, strict=True)) or [()] * (7 + with_ids)
            arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
            arrays += [pa.array(c, pa.list_(pa.int32())) for c in columns[7:]]
            yield pa.RecordBatch.from_arrays(arrays, names=[*PIECE_COLUMNS, "ids"][: len(arrays)])

    return cut


PIECE_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def packed_pieces(docs: DataFrame, rank_file: str | None = None, length: int = 1024, with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document in a sequence of ``length`` ids.

    ``start`` and ``length`` place the piece among its document's ids,
    ``sequence_id`` and ``offset`` in the packed corpus; ``ids_crc32`` is a
    checksum of its ids as little-endian unsigned 32-bit numbers. ``with_ids``
    adds the ids themselves. ``rank_file`` holds the vocabulary as ranks; by
    default it is taken from the folder that TOKENIZER_DIR names. Only the
    columns ``doc_id`` and ``text`` are read. An empty table has no pieces.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    runs = materialize(token_runs(docs, rank_file), "token-runs")
    totals = runs.groupBy("task").agg(F.max(F.col("start") + F.size("ids")).alias("tokens"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task of the first pass, so small enough to sum in order and to broadcast.
    starts = totals.select("task", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    placed = runs.join(F.broadcast(starts), "task").select("doc_id", (F.col("before") + F.col("start")).alias("at"), "ids")
    schema = ", ".join(f"{c} long" for c in PIECE_COLUMNS) + ", ids array<int>" * with_ids
    return placed.mapInArrow(_cut(length, with_ids), schema)
