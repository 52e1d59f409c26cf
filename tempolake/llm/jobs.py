"""The operators as jobs over a folder of tables; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempolake.llm import (
    language,
    mixing,
    nearest,
    passages,
    pieces,
    quality,
    resampling,
    secrets,
    simhash,
    sketches,
    toxicity,
    tree_model,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from preference pairs outside one fold in five."""
    return quality.quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by word frequencies and by a byte model."""
    return tree_model.model_scores(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, exactly."""
    return nearest.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fingerprint of every document and of an edited version, and their likeness."""
    return sketches.text_fingerprints(_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where credentials stand in every document."""
    return secrets.secret_spans(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from toxic examples outside one fold in four."""
    return toxicity.toxicity_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def mixed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document stands when sources are interleaved to tempered weights."""
    return mixing.mixed_order(_table(spark, data_dir, "documents"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encoded(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of twenty words that stand earlier."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by dictionaries from outside one fold in four."""
    return language.languages(_table(spark, data_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return resampling.resampled(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
