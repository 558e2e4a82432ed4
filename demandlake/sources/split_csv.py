"""Large CSV files whose quoted values span lines, read by many tasks.

A line break ends a record only outside quotes, and whether a line starts inside quotes depends on everything before
it.  As quotes inside a value are doubled, the number of quotes so far tells: it is odd inside a quoted value.  Each
block of a file counts its quotes, the blocks' counts are added up, and the few lines that belong together are joined
before Spark's own CSV function parses the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PLACE = "file", "block"


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Each record's ``text`` with its ``file``, and whether it is the file's ``header``."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), "value", (quotes % 2).alias("odd"))
    # One row per block: the lines with an odd number of quotes in all earlier blocks of the file.
    blocks = lines.groupBy(*PLACE).agg(F.sum("odd").alias("sum"))
    earlier = blocks.select(*PLACE, (F.sum("sum").over(Window.partitionBy("file").orderBy("block")) - F.col("sum")).alias("earlier"))
    order = Window.partitionBy(*PLACE).orderBy("row")
    so_far = F.sum("odd").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = lines.join(earlier, [*PLACE]).select(
        *PLACE, "row", "value", "odd", (F.col("earlier") + so_far - F.col("odd")).alias("before"),
        ((F.col("block") == 0) & (F.row_number().over(order) == 1)).alias("header"))
    # Odd lines open and close the values that span lines, in turns.
    spans = (F.col("before") % 2 == 1) | (F.col("odd") == 1)
    whole = counted.where(~spans).select("file", "header", F.col("value").alias("text"))
    parts = F.array_sort(F.collect_list(F.struct("block", "row", "value")))
    joined = counted.where(spans).groupBy("file", F.expr("before div 2").alias("record")).agg(
        F.max("header").alias("header"), F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("text"),
        (F.sum("odd") == 2).alias("closed"))
    closed = F.when(F.col("closed"), F.col("text")).otherwise(F.raise_error(F.concat(F.lit("a quoted value has no end in "), "file")))
    return whole.union(joined.select("file", "header", closed.alias("text")))


def opens_inside_a_value(text: Column) -> Column:
    """Whether a quote that opens a quoted value stands elsewhere than at the start of a field."""
    pieces = F.split(F.replace(text, F.lit('""'), F.lit("")), '"')
    outside = F.filter(F.slice(pieces, 1, F.size(pieces) - 1), lambda _, i: i % 2 == 0)
    return F.contains(text, F.lit('"')) & F.exists(outside, lambda piece: (piece != "") & ~piece.endswith(","))


def split_csv_scan(spark: SparkSession, path: str, names: list[str], options: dict[str, str], file_column: str | None = None) -> DataFrame:
    """The records of header CSV files as text columns ``names``, and the file's path as ``file_column``.

    Lines end with LF or CRLF.  Values with quotes, commas or line breaks are quoted, and quotes in them doubled.  A
    value that is never closed fails the read, as do a quote inside an unquoted value and a file with another header.
    """
    text = F.regexp_replace(F.when(F.col("header"), F.ltrim("text", F.lit("\ufeff"))).otherwise(F.col("text")), "\r\\z", "")
    stray = F.raise_error(F.concat(F.lit("a quote inside an unquoted value in "), "file"))
    checked = F.when(opens_inside_a_value(F.col("text")), stray).otherwise(F.col("text"))
    # Unpacked as a table, each record is parsed once, not once per column. Positions can't clash with other names.
    row = F.from_csv(checked, ", ".join(f"_{i} string" for i in range(len(names))), options)
    # Headers are compared before that: from a filter on all columns, the optimizer would derive one for each set of renamed columns.
    same = row.eqNullSafe(F.struct(*[F.lit(c).alias(f"_{i}") for i, c in enumerate(names)]))
    other = F.raise_error(F.concat(F.lit("the CSV header differs from the first file's in "), "file")).cast("boolean")
    records = csv_records(spark, path).select("file", "header", text.alias("text")).where("text <> ''")
    rows = records.where(F.when(~F.col("header"), True).when(same, False).otherwise(other)).select("file", F.inline(F.array(row)))
    return rows.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(names)], *([F.col("file").alias(file_column)] if file_column else []))
