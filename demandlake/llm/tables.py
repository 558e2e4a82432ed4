"""Shared handling of intermediate tables: cut lineage, and join tables whose size is known only at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.session import checkpoint_root

BROADCAST_ROWS = 200_000
"""Tables of narrow rows up to this count are broadcast; larger ones are shuffled."""


def others(documents: DataFrame, *new: str) -> list:
    """The fields of a column ``row`` that holds whole documents, without those that new columns replace."""
    return [F.col("row").getField(c).alias(c) for c in documents.columns if c not in new]


def settled(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so later steps neither recompute nor change it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def sized(settled_table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A settled table marked for broadcast if it has at most ``rows`` rows, else as it is (adaptive shuffle join)."""
    return F.broadcast(settled_table) if settled_table.count() <= rows else settled_table


def in_block_pairs(entries: DataFrame, keys: list[str], size: int) -> DataFrame:
    """The rows with pairs of blocks ``i <= j`` of their group and the block ``part`` that they belong to.

    A group of up to ``size`` rows is one block.  A larger one is dealt into several, and each row is copied to
    every pair that holds its block.  So two rows of one block meet in ``i = j`` and two rows of different blocks
    in one pair ``i < j``, and no task needs more than two blocks.  ``entries`` need a column ``node``; if they have
    none with the size ``n`` of each row's group, groups are counted.
    """
    if "n" not in entries.columns:
        large = settled(entries.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > size))
        entries = entries.join(sized(large), keys, "left")
    blocks = F.coalesce(F.ceil(F.col("n") / size), F.lit(1)).cast("int")
    placed = entries.withColumn("blocks", blocks).withColumn("part", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return placed.select("*", other).withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")}).drop(
        "n", "blocks", "other")
