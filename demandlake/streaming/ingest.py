"""Continuous landing of order extracts as files arrive.

A file stream reads each new CSV file of a landing folder with the declared
text schema (bound by header name: a file whose header does not match fails
instead of being misread), stamps lineage and appends to a bronze folder.  The
checkpoint records which files were processed and the Parquet sink commits
each micro-batch exactly once, so a stopped job restarted from its checkpoint
neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandlake.contracts import INGESTED_AT, SOURCE_FILE, TableContract
from demandlake.operators.projection import file_name_of


def extract_stream(spark: SparkSession, landing_dir: str, contract: TableContract,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New extract files of ``landing_dir`` as a stream of declared text columns plus lineage.

    Several tasks share a large file, unless the table's values may hold line breaks.
    """
    reader = (
        spark.readStream.schema(contract.schema)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("escape", '"')
        .option("multiLine", "true" if contract.line_breaks else "false")
        .option("mode", "PERMISSIVE")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.csv(landing_dir)
    ingested_at = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss")
    return rows.select(
        *[F.col(c) for c in contract.columns],
        ingested_at.alias(INGESTED_AT),
        file_name_of(F.col("_metadata.file_path")).alias(SOURCE_FILE),
    )


def start_extract_ingest(spark: SparkSession, landing_dir: str, bronze_dir: str, checkpoint_dir: str,
                         contract: TableContract, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start appending new files of ``landing_dir`` to ``bronze_dir`` (Parquet).

    ``available_now`` processes every file present and stops; otherwise the
    query keeps running with ``processing_time`` triggers.
    """
    writer = (
        extract_stream(spark, landing_dir, contract)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .queryName(f"ingest_{contract.name}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start(bronze_dir)


def landed_file_counts(spark: SparkSession, bronze_dirs: dict[str, str]) -> DataFrame:
    """``(table, row_count, files)`` of the streamed bronze folders."""
    frames = []
    for table, path in bronze_dirs.items():
        frames.append(
            spark.read.parquet(path).agg(
                F.count(F.lit(1)).alias("row_count"), F.count_distinct(SOURCE_FILE).alias("files")
            ).select(F.lit(table).alias("table"), "row_count", "files")
        )
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result
