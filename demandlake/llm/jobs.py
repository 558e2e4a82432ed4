"""Corpus jobs of ``(spark, source_dir)``; ``source_dir`` holds one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.llm import language, quality
from demandlake.llm.decontaminate import contamination
from demandlake.llm.lexical_search import lexical_search
from demandlake.llm.licenses import license_scan
from demandlake.llm.mixing import mix_plan
from demandlake.llm.near_copies import near_copies
from demandlake.llm.sharding import shard_positions
from demandlake.llm.similar_vectors import similar_vectors
from demandlake.llm.top_vectors import top_vectors
from demandlake.llm.warc import page_records, write_archives
from demandlake.session import scratch_folder

SHARDS = 40
QUERY_EVERY = 100
GOOD = 0.3
"""Least quality score that counts as good."""


def _part(parts: int) -> Column:
    """Which of ``parts`` a document's id falls into; a null id falls into none."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words lie in one."""
    found = contamination(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def license_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence mentions and labels of every document."""
    return license_scan(table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of every document, next to its source's size and target."""
    return mix_plan(table(spark, source_dir, "documents")).drop("copies")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and place of every document, with shards of near-equal bytes."""
    placed = shard_positions(table(spark, source_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector id with all other vectors."""
    return top_vectors(table(spark, source_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning."""
    documents = table(spark, source_dir, "documents")
    model = quality.learn(documents, table(spark, source_dir, "labels"), _part(5) != 0)
    scored = quality.scored(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(_part(5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near copies of every document, and its number of links."""
    return near_copies(table(spark, source_dir, "documents")).select("doc_id", "class_id", "n_links")


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives in a new folder under the shared checkpoint folder, and read them back."""
    folder = scratch_folder(spark, "archives")
    write_archives(table(spark, source_dir, "pages"), folder)
    return page_records(spark, folder)


def document_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from learning."""
    documents = table(spark, source_dir, "documents")
    net = language.learn(documents, _part(4) != 2)
    found = language.identified(documents.select("doc_id", "text"), net)
    return found.select("doc_id", F.coalesce(_part(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector with its number of near duplicates and the smallest id of its group."""
    return similar_vectors(table(spark, source_dir, "embeddings"))


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
