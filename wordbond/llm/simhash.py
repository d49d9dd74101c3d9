"""Near-duplicate documents by SimHash, with Golay-code keys for the search.

A fingerprint has a 64-bit majority vote over the hashes of a text's word
shingles. Documents are linked if their fingerprints differ in at most four
bits, and a group is everything that links connect.

To find the links, a fingerprint is cut into three segments, each no longer
than a word of the binary Golay code, which decodes any 23 bits to the one
codeword within three bits of them. At most four differing bits leave two
segments with at most two between them. For such a pair of segments a
fingerprint's keys join the codeword of one segment to the codewords met by
flipping at most one bit of the other. Two fingerprints that differ in at most
two bits of the pair always share a key:

* two bits in one segment: both reach the codeword half-way between them;
* one bit in each: each side reaches the other's codeword where it flips.

Equal fingerprints are one row of the search. Keys of a few fingerprints are
joined and checked pair by pair. Larger keys are split into blocks, and each
pair of blocks returns no more links than it takes to connect what is linked.

A null or empty text has the fingerprint zero and is linked like any other;
a text shorter than a shingle counts as one shingle. Repeated rows share a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.llm.columns import free_name
from wordbond.llm.components import component_roots
from wordbond.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
_SMALL_KEY = 32  # fingerprints of a key that are compared by a plain join
_BLOCK = 2048

_CAPITALS = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a whole text as an unsigned number."""
    import xxhash

    words = (text or "").encode("utf-8").translate(_CAPITALS).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    count = max(1, len(words) - shingle_words + 1)
    stops = ends[len(words) - count :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[i:j], SEED) for i, j in zip(starts[:count].tolist(), stops.tolist(), strict=True)]
    votes = np.zeros(64, np.int64)
    table = np.array(hashes, "<u8")
    for i in range(0, count, 65_536):
        bits = np.unpackbits(table[i : i + 65_536].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The other columns of ``docs`` and ``fingerprint``, as a signed long of the same bits, in place of ``text``."""

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    return docs.withColumn("fingerprint", signed("text")).drop("text")


# The binary Golay code of length 23: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates it.
_GENERATOR = 0b101011100011


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words, as polynomials, by the generator."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, _GENERATOR << (bit - 11), 0)
    return rest


def _error_patterns() -> np.ndarray:
    """For each syndrome the one pattern of at most three bits that has it."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(2048, np.int64)
    table[_syndromes(patterns)] = patterns
    return table


_ERRORS = _error_patterns()


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword nearest to each 23-bit word."""
    return (words ^ _ERRORS[_syndromes(words)]) >> 11


def search_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint positions and keys; any two within four bits share a key."""
    segments, nearest, reached = [], [], []
    for first, length in SEGMENTS:
        segment = (prints.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << length) - 1)
        flips = np.concatenate([[0], 1 << np.arange(length)])
        segments.append(segment)
        nearest.append(codeword_index(segment))
        reached.append(np.sort(codeword_index(segment[:, None] ^ flips), axis=1))
    rows, keys = [], []
    for pair, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        one = nearest[i][:, None] << 12 | reached[j]
        other = reached[i] << 12 | nearest[j][:, None]
        found = np.sort(np.concatenate([one, other], axis=1), axis=1)
        new = np.concatenate([np.ones((len(found), 1), bool), found[:, 1:] != found[:, :-1]], axis=1)
        row, column = np.nonzero(new)
        rows.append(row)
        keys.append(found[row, column] | pair << 24)
    return np.concatenate(rows), np.concatenate(keys)


def connecting_links(prints: np.ndarray, limit: int = MAX_DISTANCE) -> list[tuple[int, int]]:
    """The fewest links that connect all fingerprints within ``limit`` bits of each other."""
    rest, links = np.unique(prints), []
    while len(rest):
        open_, rest = [rest[0]], rest[1:]
        while open_ and len(rest):
            one = open_.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= limit
            links += [(int(one), int(x)) for x in rest[near]]
            open_ += list(rest[near])
            rest = rest[~near]
    return links


def near_links(prints: DataFrame, limit: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect the distinct fingerprints of ``prints`` within ``limit`` (0 to 4) bits."""

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for i in range(0, len(values), 4096):
                rows, keys = search_keys(values[i : i + 4096])
                yield pd.DataFrame({"fingerprint": values[i : i + 4096][rows], "key": keys})

    if not 0 <= limit <= MAX_DISTANCE:
        raise ValueError(f"the keys find fingerprints up to {MAX_DISTANCE} bits apart")
    keys = materialize(prints.select("fingerprint").mapInPandas(keyed, "fingerprint long, key long"), "simhash-keys")
    large = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > _SMALL_KEY)
    large = materialize(large, "large-keys")

    small = keys.join(large, "key", "left_anti")
    left, right = small.select("key", F.col("fingerprint").alias("a")), small.select("key", F.col("fingerprint").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= limit
    pairs = left.join(right, (left["key"] == right["key"]) & (F.col("a") < F.col("b")) & close).select("a", "b")

    blocks = F.ceil(F.col("members") / _BLOCK).cast("int")
    dealt = keys.join(large, "key").withColumn("own", F.pmod(F.xxhash64("fingerprint"), blocks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    block = [F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")]

    def connect(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(connecting_links(group["fingerprint"].to_numpy(), limit), columns=["a", "b"], dtype="int64")

    connected = dealt.select("key", *block, "fingerprint").groupBy("key", "first", "second").applyInPandas(connect, "a long, b long")
    return pairs.union(connected)


def _grouped(docs: DataFrame, shingle_words: int, limit: int) -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``fingerprint``, ``group`` (one of its fingerprints) and ``component_id``."""
    marked = materialize(fingerprints(docs.drop("component_id", "group"), shingle_words), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    distinct = materialize(distinct, "distinct-fingerprints")
    roots = component_roots(near_links(distinct, limit)).toDF("fingerprint", "root")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("group", F.coalesce("root", "fingerprint"))
    least = grouped.groupBy("group").agg(F.min("least_id").alias("component_id"))
    return marked.join(grouped.join(least, "group").select("fingerprint", "group", "component_id"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, limit: int = MAX_DISTANCE) -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` of the group, null if no row of
    it has one. Columns of those names, or called ``group``, are dropped.
    """
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return _grouped(docs, shingle_words, limit).withColumn("fingerprint", digits).drop("group")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, limit: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without near-duplicates: of each group the row with the smallest ``doc_id`` stays.

    Rows that share that id are told apart by their text, and of rows that
    share both one stays.
    """
    digest = free_name(docs, "_digest")
    hashed = docs.withColumn(digest, F.xxhash64("text"))
    rows = _grouped(hashed.select("doc_id", "text", F.col(digest).alias("digest")), shingle_words, limit)
    copies = rows.groupBy("group", "doc_id", "digest").agg(F.count(F.lit(1)).alias("copies"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "digest", "copies")
    kept = copies.groupBy("group").agg(F.min(order).alias("first")).select("first.*")
    kept = materialize(kept.withColumnRenamed("doc_id", "kept_id"), "kept-documents")

    def of(some: DataFrame) -> DataFrame:
        return hashed.join(some, (hashed[digest] == some["digest"]) & hashed["doc_id"].eqNullSafe(some["kept_id"]), "left_semi")

    repeated = kept.where("copies > 1")
    result = of(kept.where("copies = 1"))
    if not repeated.isEmpty():
        result = result.union(of(repeated).dropDuplicates(["doc_id", digest]))
    return result.drop(digest)
