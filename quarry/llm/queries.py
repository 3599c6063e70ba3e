"""The corpus operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import (archives, balltree, bpe, clusters, curriculum, frames, jaccard, packing,
                        pitmanyor, private, ratio, vectors, weaklabels)
from quarry.llm.tokens import tokenizer_file


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def token_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token ids to seekable files and report what the files hold."""
    return frames.token_archive(documents(spark, base_dir), tokenizer_file("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, base_dir), tokenizer_file("byte_bpe_50k.json"))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode all documents and report digests of ids and texts."""
    return bpe.token_digests(documents(spark, base_dir), tokenizer_file("word_bpe_49k.json"))


def jaccard_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents whose 4-word shingle sets have a similarity of 0.85 or more."""
    return jaccard.jaccard_groups(documents(spark, base_dir), size=4, percent=85)


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all embeddings of one label whose cosine similarity is 0.93 or more."""
    return vectors.vector_groups(spark.read.parquet(f"{base_dir}/embeddings.parquet"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives and read them back through the merged index."""
    return archives.archived_pages(spark.read.parquet(f"{base_dir}/pages.parquet"))


def labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/labels.parquet")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base figures, likelihood-ratio score and verdict for all documents."""
    trusted = ratio.trusted_ids(labels(spark, base_dir))
    return ratio.quality_rules(documents(spark, base_dir).select("doc_id", "text"),
                               trusted).drop("text")


def quality_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Junk and toxicity probabilities and verdict for all documents."""
    return weaklabels.classify(documents(spark, base_dir).select("doc_id", "text"),
                               labels(spark, base_dir)).drop("text")


def private_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return private.span_report(documents(spark, base_dir))


def text_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return pitmanyor.score(documents(spark, base_dir))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assign all embeddings to 16 centroids."""
    return clusters.cluster_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents by source and tell when training uses each of them."""
    return curriculum.mix_sources(documents(spark, base_dir))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item by their words."""
    return balltree.ranked_documents(documents(spark, base_dir),
                                     spark.read.parquet(f"{base_dir}/benchmark.parquet"))
