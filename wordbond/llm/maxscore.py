"""Exact top-k search by inner product with MaxScore pruning.

Vectors are documents and their dimensions terms, each with a posting for every
vector. A shard is taken in chunks, longest vectors first. A term's bound is the most it can
add to a score inside a chunk; the lengths of query and vectors bound what several add
together. Terms are taken from the largest bound down: once the rest can't reach the k-th
best score so far, it is non-essential. Only the postings of essential terms are
traversed for the whole chunk. The other terms are probed in small groups, and after each
group only for vectors that can still reach the k-th best score.

Queries and vectors meet in blocks of bounded size. Each pair of blocks yields
at most k rows for a query, and the shards' results are merged by rank.

Ties go to the smaller id. A query never finds its own row; a repeated row is a
row of its own. Vectors of different lengths are compared as if the shorter
one ended in zeros. Rows with a null vector, or a null or non-finite component,
take no part; neither do rows without an id. Scores are exact up to 2**53 and
rounded beyond.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordbond.session import materialize

QUERIES_PER_BLOCK = 4096
VECTORS_PER_BLOCK = 32_768
_MIN_BLOCK = 2048
_FIRST_CHUNK, _CHUNK = 128, 8192  # chunks double in size; the first is scored on all terms
_PROBED_TOGETHER = 8  # terms


def scaled_components(vector: str, factor: int = 64) -> Column:
    """Each component times ``factor``, rounded down; null if the vector is unusable."""
    number = lambda x: x.cast("double")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(number(x)) < F.lit(float("inf"))))
    return F.when(F.coalesce(usable, F.lit(False)), F.transform(vector, lambda x: F.floor(number(x) * F.lit(factor))))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row for each vector."""
    table = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        table[i, : len(v)] = v
    return table


@dataclass(frozen=True)
class Chunk:
    """Postings of some vectors, a row for each term, with the bounds that they set."""

    first: int
    postings: np.ndarray
    longest: float

    @cached_property
    def most(self) -> np.ndarray:
        return self.postings.max(axis=1)

    @cached_property
    def least(self) -> np.ndarray:
        return self.postings.min(axis=1)

    def candidates(self, query: np.ndarray, floor: float) -> tuple[np.ndarray, np.ndarray, int]:
        """``position, score`` of all vectors that score at least ``floor``, and how many products that took."""
        bounds = np.maximum(query * self.most, query * self.least).astype(float)
        falling = np.argsort(-bounds, kind="stable")
        from_here = lambda x: np.append(np.cumsum(x[falling][::-1])[::-1], 0)
        together = np.sqrt(from_here(query.astype(float) ** 2)) * self.longest * (1 + 1e-9)
        rest = np.minimum(from_here(bounds), together)  # what the terms from each place on can add
        low = np.flatnonzero(rest[:-1] < floor)
        done = int(low[0]) if len(low) else len(query)
        score = query[falling[:done]] @ self.postings[falling[:done]]
        products, position = done * len(score), np.arange(len(score))
        while True:
            competitive = score + rest[done] >= floor
            position, score = position[competitive], score[competitive]
            terms = falling[done : done + _PROBED_TOGETHER]
            if not len(terms) or not len(position):
                return position + self.first, score, products
            score = score + query[terms] @ self.postings[np.ix_(terms, position)]
            products, done = products + len(terms) * len(position), done + len(terms)


def chunks_of(shard: np.ndarray) -> tuple[np.ndarray, list[Chunk]]:
    """The order of the vectors of ``shard`` by falling length, and their chunks in that order."""
    lengths = np.sqrt((shard.astype(float) ** 2).sum(axis=1))
    order, chunks, start, size = np.argsort(-lengths, kind="stable"), [], 0, min(_FIRST_CHUNK, _CHUNK)
    while start < len(order):
        part = order[start : start + size]
        chunks.append(Chunk(start, np.ascontiguousarray(shard[part].T), float(lengths[part[0]])))
        start, size = start + size, min(2 * size, _CHUNK)
    return order, chunks


def search_shard(queries: np.ndarray, own: np.ndarray, shard: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """``query, position, score`` of the ``k`` best vectors of ``shard`` for each query.

    ``own`` holds the row numbers of the queries, ``rows`` those of the vectors.
    """
    order, chunks = chunks_of(shard)
    found = [(np.array([], np.int64), np.array([], np.int64), np.array([], shard.dtype))]
    for number, query in enumerate(queries):
        best, scores, floor = np.array([], np.int64), np.array([], shard.dtype), -np.inf
        for chunk in chunks:
            position, score, _ = chunk.candidates(query, floor)
            position = order[position]
            other = rows[position] != own[number]
            best, scores = np.append(best, position[other]), np.append(scores, score[other])
            first = np.lexsort((ids[best], -scores))[:k]
            best, scores = best[first], scores[first]
            floor = float(scores[-1]) if len(scores) == k else -np.inf
        found.append((np.full(len(best), number), best, scores))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other rows for each row that ``is_query`` marks.

    ``vectors`` holds ``vec_id`` and ``components``, an array of whole numbers.
    """
    usable = vectors.where(F.col("components").isNotNull() & F.col("vec_id").isNotNull())
    columns = [F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), "components"]
    rows = materialize(usable.select(*columns, is_query.alias("asks")), "vectors")
    asking = rows.where("asks")
    query_blocks = -(-asking.count() // QUERIES_PER_BLOCK)
    if not query_blocks:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    total = rows.count()
    # Enough pairs of blocks for every core, unless blocks would become tiny.
    wanted = min(-(-2 * rows.sparkSession.sparkContext.defaultParallelism // query_blocks), total // _MIN_BLOCK)
    vector_blocks = max(-(-total // VECTORS_PER_BLOCK), wanted)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Rows dealt evenly to their blocks, and a copy of each for every block of the other side."""
        # Both sides need block numbers of one type: equal numbers of other types go to other tasks.
        block = F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias(own)
        return df.select("row", "vec_id", "components", block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        width = max([1, *map(len, asked["components"]), *map(len, shard["components"])])
        queries, table = _matrix(asked["components"], width), _matrix(shard["components"], width)
        if width * np.abs(queries).max(initial=0) * np.abs(table).max(initial=0) < 2**24:  # exact in half the space
            queries, table = queries.astype(np.float32), table.astype(np.float32)
        ids, rows, own = (x.to_numpy() for x in (shard["vec_id"], shard["row"], asked["row"]))
        if not len(queries) or not len(table):
            return pd.DataFrame({"row": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")
        query, position, score = search_shard(queries, own, table, rows, ids, k)
        score = np.clip(score.astype(float), -(2.0**63), 2.0**63 - 1024).astype("int64")
        return pd.DataFrame({"row": own[query], "query_id": asked["vec_id"].to_numpy()[query], "vec_id": ids[position], "score": score})

    by_block = ["query_block", "vector_block"]
    asked = dealt(asking, "query_block", query_blocks, "vector_block", vector_blocks).groupBy(*by_block)
    shards = dealt(rows, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(*by_block)
    found = asked.cogroup(shards).applyInPandas(search, "row long, query_id long, vec_id long, score long")
    best_first = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")
