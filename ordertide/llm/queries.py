"""The operators applied to the tables of a corpus folder, with the settings meant for production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.benchmark_overlap import benchmark_overlap, overlap_digest
from ordertide.llm.centroids import cluster_vectors, first_by_hash, grid_vectors
from ordertide.llm.language_id import detect_languages, fit_languages, held_out
from ordertide.llm.licenses import license_digest, scan_licenses
from ordertide.llm.near_duplicates import near_duplicates
from ordertide.llm.nearest_vectors import quantized, top_products
from ordertide.llm.packing import pack_documents, token_lengths
from ordertide.llm.repeated_passages import remove_repeated_passages
from ordertide.llm.secrets import scan_secrets, secret_digest
from ordertide.llm.site_lines import drop_boilerplate
from ordertide.llm.storage import stored
from ordertide.llm.token_alignment import Vocabularies, align_tokens
from ordertide.llm.token_counts import count_tokens, default_model, piece_scores
from ordertide.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity
from ordertide.sources.tables import read_table

#: Documents scored at least this high are toxic.
TOXIC = 0.7


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    found = detect_languages(docs, fit_languages(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document, by place."""
    return secret_digest(scan_secrets(read_table(spark, tables_dir, "documents")))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", quantized("embedding").alias("vector"))
    return top_products(vectors, F.col("vec_id") % 100 == 0)


def boilerplate_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that much of their source repeats."""
    return drop_boilerplate(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word sequences agree to nine tenths."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Learned from two thirds of the labelled documents."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return learn_toxicity(read_table(spark, tables_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, and the sentence most to blame."""
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"),
        "worst_sentence", "worst_score",
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in a benchmark, and in which items."""
    return overlap_digest(benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")))


def in_sequences(docs: DataFrame) -> DataFrame:
    """``docs`` packed into training sequences of five lengths, by their tokens."""
    return pack_documents(token_lengths(docs, Vocabularies.read().byte_level), F.col("n_tokens"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return in_sequences(read_table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that documents name or quote."""
    return license_digest(scan_licenses(read_table(spark, tables_dir, "documents")))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subword tokens of every document."""
    return count_tokens(read_table(spark, tables_dir, "documents"), piece_scores(default_model()))


def passage_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document an earlier one has word for word, and a hash of the rest."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    return align_tokens(read_table(spark, tables_dir, "documents"), Vocabularies.read())


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of the embeddings, after five rounds on a grid of 1/256."""
    vectors = stored(grid_vectors(read_table(spark, tables_dir, "embeddings"), components=64, scale=256))
    return cluster_vectors(vectors, first_by_hash(vectors, count=40, seed=2), rounds=5)
