"""Turn raw documents into packed training sequences.

Stages, in order: drop documents of poor quality, keep one document of each
group of near-duplicates, drop documents with passages of the benchmark, redact
personal data, and pack what is left into sequences of tokens. Each stage takes
the documents that the one before it kept, and its result is saved as Parquet.
Further columns stay until packing; null texts count as empty, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm import decontamination, packing, personal_data, quality, simhash
from wordbond.llm.queries import QUALITY_THRESHOLD, training_labels
from wordbond.session import materialize
from wordbond.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, training_labels(spark, sf_dir))
    return docs.where(quality.quality_score(model) >= QUALITY_THRESHOLD)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark.

    Items shorter than a passage are left aside: a document is no leak for holding a common word.
    """
    items = read_table(spark, sf_dir, "benchmark").where(F.regexp_count("text", F.lit(WORD)) >= decontamination.WINDOW)
    return docs.where(decontamination.passage_hits(items)["n_hit"] == 0)


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    # The row travels apart, so that its columns may have the names of those that the search adds.
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    found = personal_data.with_personal_data(rows, personal_data.fit_personal_data(docs))
    found = found.select("row", personal_data.redacted(F.col("text"), F.col("spans")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of sequences of 1024 tokens, with their token ids."""
    return packing.packed_pieces(docs, with_ids=True)


WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # as the search for passages reads them

STAGES = [
    ("quality", good_documents),
    ("near-duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("personal-data", redacted_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
