"""The operators of this package applied to a folder of tables: functions of ``(spark, root)``.

``root`` holds ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortqc.llm import bpe, centroids, decontamination, licences, lines, personal, ranking, secrets, sharding, similarity, toxicity, vectors

#: Shards that documents are placed on.
SHARDS = [f"shard-{i:03d}" for i in range(256)]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The English byte-level rank table in a tokenizer folder, by default the one TOKENIZER_DIR names."""
    return bpe.load_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Known licences and licence notices in each document."""
    return licences.scan_licences(_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has already, and how much was cut."""
    return lines.remove_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages that documents hold, exactly or with small changes."""
    return decontamination.benchmark_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document."""
    return sharding.place_on_shards(_table(spark, root, "documents"), SHARDS).select("doc_id", "slot", "shard")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 in a hundred."""
    return similarity.similar_documents(_table(spark, root, "documents"), size=3, percent=90)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    return toxicity.score_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of each document, and digests of its token ids and of the text they decode to."""
    return _table(spark, root, "documents").select(
        "doc_id", bpe.token_digests(spark, "text", tokenizer_ranks()).alias("t")).select("doc_id", "t.*")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label that point the same way, and the one to keep."""
    return vectors.near_duplicate_vectors(_table(spark, root, "embeddings"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document, by kind and position."""
    return secrets.secret_digests(_table(spark, root, "documents"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best, by their common words."""
    return ranking.rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document, by kind and position."""
    return personal.personal_data_digests(_table(spark, root, "documents"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of embeddings, each vector with its distance to its cluster's centroid."""
    return centroids.cluster_vectors(_table(spark, root, "embeddings"))
