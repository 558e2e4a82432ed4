"""Header CSV extracts: permissive text reads and exact round-trip writes.

Every column is read as text; nothing is inferred.  A quote inside a quoted
value is written twice, values keep their spaces, and texts such as
``NA`` or ``null`` stay text.  Quoted values may span lines; on request large
files are split over tasks all the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandlake.sources.split_csv import split_csv_scan

OPTIONS = {"mode": "PERMISSIVE", "escape": '"'}


def csv_reader(spark: SparkSession, schema: StructType | None = None, multi_line: bool = True):
    reader = (
        spark.read.option("header", "true")
        .options(**OPTIONS)
        .option("multiLine", "true" if multi_line else "false")
        .option("inferSchema", "false")
    )
    if schema is not None:
        # Bind by header name, never by position: a reordered extract must fail loudly.
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader


def csv_scan(spark: SparkSession, path: str, multi_line: bool = True, file_column: str | None = None, split: bool = False) -> DataFrame:
    """A header CSV file or folder, every column text, named by the header.

    Empty fields, quoted or not, are NULL; a short record gets NULL for its
    missing fields and surplus fields are dropped.  A leading byte-order mark
    is not part of the first column's name.  All parts of a folder need the
    same header; reading fails at a part whose columns differ or are reordered.
    ``file_column`` adds each row's file path under that name.

    Values may hold line breaks, unless ``multi_line`` is off.  One task then
    reads a whole file; with ``split`` many do, which takes a shuffle and
    fails at a quote inside an unquoted value.
    """
    header = csv_reader(spark, multi_line=multi_line).csv(path).schema
    if multi_line and split:
        return split_csv_scan(spark, path, header.names, OPTIONS | {"multiLine": "true"}, file_column)
    rows = csv_reader(spark, header, multi_line).csv(path)
    return rows.withColumn(file_column, F.col("_metadata.file_path")) if file_column else rows


def blanks_for_nulls(df: DataFrame) -> DataFrame:
    """Every NULL text value as ''."""
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


def raw_export_scan(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A raw export read as text where every missing or empty value is ''."""
    return blanks_for_nulls(csv_scan(spark, path, multi_line))


def csv_export(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write ``df`` as header CSV that reads back to the same text.

    NULL is written as an empty field and '' as ``""``; quotes are doubled,
    fields with separators or line breaks are quoted, and spaces are kept.
    ``path`` becomes a folder of part files (``single_file`` writes one part,
    for small tables handed to other tools).
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode(mode)
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
