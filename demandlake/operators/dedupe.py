"""One row per key under a total, repeatable order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__dedupe_rank"


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key when ordered by ``order_by``.

    ``row_number() == 1`` over a key window is planned as a group limit that
    runs before the shuffle as well as after it, so even a key holding a large
    share of the rows reaches the shuffle as one row per map partition.  The
    survivor depends only on the order, not on input order or partitioning, as
    long as ``order_by`` covers every output column.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key; ties are broken by ``order_columns`` (default: all other columns) ascending, NULL last."""
    if order_columns is None:
        order_columns = [c for c in df.columns if c not in keys]
    return first_per_key(df, keys, ascending_nulls_last(order_columns))
