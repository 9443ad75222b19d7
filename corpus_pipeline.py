"""Turns a table of documents into a deduplicated, decontaminated, mixed and
sharded training corpus, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, mixing, near_duplicates, quality, sharding
from marketlens.llm.tables import read, unused_name, written

# Documents that share so many in 100 of their shingles are near duplicates.
ALIKE = 80


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    score = unused_name(docs, "quality_score")
    model = quality.fit_quality(docs, read(spark, source_dir, "labels"))
    return quality.with_quality(docs, model, score).where(F.col(score) >= quality.THRESHOLD).drop(score)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.one_per_group(docs, ALIKE)


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops the documents that hold benchmark items."""
    return decontamination.without_leaks(docs, read(spark, source_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes documents as often as their source's weight asks."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Adds each document's shard."""
    return sharding.with_shard(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus made from the documents table; each stage is written before
    the next one reads it."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
