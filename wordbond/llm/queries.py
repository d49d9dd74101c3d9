"""Ready-made runs of the operators over the tables of a folder.

The tables are ``documents``, ``labels``, ``benchmark``, ``embeddings`` and
``conversations``. Every run covers its whole table. Models that learn from
labels never see a quarter of the documents, so their scores there are a fair
measure of accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm import decontamination, maxscore, packing, personal_data, quality, secret_scan, sharding, simhash, toxicity
from wordbond.llm import token_alignment as alignment
from wordbond.llm.chat import repaired_turns
from wordbond.llm.repeated_passages import without_repeated_passages
from wordbond.session import materialize
from wordbond.sources.tables import read_table

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
SHARDS = 8
QUERY_STRIDE = 20


def held_out() -> Column:
    """Whether a document's label is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "labels").where(~held_out())


def _scored(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    predicted = F.when(F.col("score") >= threshold, 1).otherwise(0).alias("predicted")
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).select("*", predicted)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``: how likely each document is of good quality."""
    docs = read_table(spark, tables, "documents")
    model = quality.fit_quality(docs, training_labels(spark, tables))
    return _scored(docs, quality.quality_score(model), QUALITY_THRESHOLD)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``: how likely each document is toxic."""
    docs = read_table(spark, tables, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, tables))
    return _scored(docs, toxicity.toxicity_score(model, docs), TOXICITY_THRESHOLD)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle, with its size and checksum.

    ``law`` says what the shards share evenly: their numbers of rows.
    """
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long").alias("size")
    rows = read_table(spark, tables, "documents").select("doc_id", size, F.crc32(text).alias("text_crc32"))
    placed = sharding.shuffled_shards(rows, ["doc_id", "text_crc32", "size"], SHARDS)
    grown = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", grown)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document: counts and a digest of the certain formats, and all spans."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(docs, personal_data.fit_personal_data(docs))
    count = lambda i: F.size(F.filter("certain", lambda s: s["kind"] == i)).cast("long")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)],
        F.sha2(personal_data.span_text(F.col("certain")), 256).alias("base_sha256"),
        personal_data.span_text(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches by inner product for every 20th vector, among all vectors."""
    vectors = read_table(spark, tables, "embeddings")
    components = maxscore.scaled_components("embedding").alias("components")
    return maxscore.top_inner_products(vectors.select("vec_id", components), F.col("vec_id") % QUERY_STRIDE == 0)


def repaired_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Every turn of the conversations with the repair of its role and its rendered part."""
    return repaired_turns(read_table(spark, tables, "conversations"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in each document: counts and a digest of the fixed formats, and all spans."""
    docs = read_table(spark, tables, "documents")
    found = docs.select("doc_id", secret_scan.secrets_in(secret_scan.fit_secret_model(docs)).alias("found"))
    return found.select("doc_id", "found.*")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near-duplicates."""
    return simhash.near_duplicate_groups(read_table(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id", "fingerprint", "component_id"
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens."""
    return packing.packed_pieces(read_table(spark, tables, "documents"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is in passages of the benchmark, and whether any is."""
    hits = decontamination.passage_hits(read_table(spark, tables, "benchmark"))
    found = read_table(spark, tables, "documents").select("doc_id", hits.alias("hits")).select("doc_id", "hits.*")
    return found.withColumn("contaminated", F.col("n_hit") > 0)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in passages that occur elsewhere, and a digest of the others."""
    found = without_repeated_passages(read_table(spark, tables, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how common its pairs of tokens are."""
    digest = F.when(F.col("alignment") == "", "").otherwise(F.sha2("alignment", 256)).alias("groups_sha256")
    aligned = alignment.aligned_tokens(read_table(spark, tables, "documents")).select("doc_id", "n_a", "n_b", "links", digest)
    aligned = materialize(aligned, "aligned-tokens")
    strength = alignment.link_strength(alignment.link_counts(aligned), alignment.piece_count())
    groups = F.size("links").cast("long")
    rated = aligned.select("doc_id", "n_a", "n_b", groups.alias("n_groups"), groups.alias("n_links"), strength.alias("s"), "groups_sha256")
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "s.n_best", "s.count_sum", "groups_sha256")
