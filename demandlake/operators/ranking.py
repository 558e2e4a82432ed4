"""Positions in a global sort order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned and sorted, the sorted frame is checkpointed
(range bounds are sampled, so re-running the sort could cut partitions
differently), each row takes its index within its partition, and a running
total of the partition sizes (one row per partition) turns that into a global
position.  Work and memory stay spread over all partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.session import checkpoint_root

_ID = "__row_id"
_PART = "__part"
_LOCAL = "__local"
_OFFSET = "__offset"
_LOW_BITS = (1 << 33) - 1


def global_positions(df: DataFrame, order_by: Sequence[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based ``name`` column numbering rows in ``order_by`` order.

    Rows tied on every ``order_by`` column get distinct positions in an
    unspecified order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    # monotonically_increasing_id puts the partition index in the upper bits and the
    # row index within the partition in the lower 33 bits.
    indexed = sorted_rows.withColumn(_ID, F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col(_ID), 33).alias(_PART),
        F.col(_ID).bitwiseAND(F.lit(_LOW_BITS)).alias(_LOCAL),
    )
    sizes = indexed.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        _PART, (F.sum("__n").over(Window.orderBy(_PART)) - F.col("__n")).alias(_OFFSET)
    )
    # One row per partition: a bounded broadcast.
    positioned = indexed.join(F.broadcast(offsets), _PART, "inner")
    return positioned.withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL) + 1).cast("bigint")).drop(
        _ID, _PART, _LOCAL, _OFFSET
    )
