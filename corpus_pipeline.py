"""Prepare documents for training: language, near copies, benchmark passages, source mix and shards.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents it
keeps, with the columns of ``documents``; the last adds their shard.  Every
stage's result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.llm import jobs, language
from demandlake.llm.decontaminate import without_contaminated
from demandlake.llm.mixing import mixed
from demandlake.llm.near_copies import one_of_each
from demandlake.llm.sharding import shard_documents
from demandlake.session import scratch_folder

LANGUAGES = ("en",)
"""The languages to train on; documents in others go."""


def in_wanted_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents in ``LANGUAGES``, whatever their labels say; without a labelled text to learn from all stay."""
    net = language.learn(docs, F.lit(True))
    if net is None:
        return docs
    found = language.identified(docs.select(F.struct("*").alias("row"), "text"), net).where(
        F.col("lang_pred").isin(*LANGUAGES))
    return found.select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return one_of_each(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return without_contaminated(docs, jobs.table(spark, source_dir, "benchmark"))


def in_target_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its target."""
    return mixed(docs)


def in_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put the documents into shards of near-equal bytes."""
    return shard_documents(docs, jobs.SHARDS)


STAGES = [
    ("language", in_wanted_languages),
    ("near_copies", without_near_copies),
    ("decontamination", without_benchmark_passages),
    ("mix", in_target_mix),
    ("shards", in_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``; intermediate results go to a new folder under the shared checkpoint folder."""
    folder, docs = scratch_folder(spark, "corpus"), jobs.table(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
