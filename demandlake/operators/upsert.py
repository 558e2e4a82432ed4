"""Current orders out of re-extracted versions, and when each item version was the current one.

The kept version of an item has the latest change date (``AEDAT`` parsed;
unparsable is older than any date), then the first by the other columns in
declared order (NULL last).  That is a total order, so merging batches gives the
same table whatever the split of the input into batches and whatever their
order, and an exact repeat collapses into one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.contracts import VBAK, VBAP, VBEP
from demandlake.functions.parsing import parse_erp_date
from demandlake.operators.dedupe import ascending_nulls_last, first_per_key

ITEM_KEY = list(VBAP.keys)
ITEM_COLUMNS = list(VBAP.columns) + ["AEDAT"]


def version_order() -> list[Column]:
    others = [c for c in ITEM_COLUMNS if c not in ITEM_KEY and c != "AEDAT"]
    return [parse_erp_date("AEDAT").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in others + ["AEDAT"]]


def latest_versions(items: DataFrame, block: Sequence[str] = ()) -> DataFrame:
    """One row per item: its latest version.

    ``block`` names columns that follow from the order number.  Rows dealt out by them are not shuffled again.
    """
    columns = [*ITEM_COLUMNS, *block]
    return first_per_key(items.select(*columns), [*block, *ITEM_KEY], version_order()).select(*columns)


def latest_headers(vbak: DataFrame, block: Sequence[str] = ()) -> DataFrame:
    """One header per order: the one changed last, then the first by its columns (NULL last)."""
    order = [parse_erp_date("AEDAT").desc_nulls_last()] if "AEDAT" in vbak.columns else []
    return first_per_key(vbak, [*block, *VBAK.keys], order + ascending_nulls_last([c for c in vbak.columns if c not in VBAK.keys]))


def single_lines(vbep: DataFrame, block: Sequence[str] = ()) -> DataFrame:
    """One row per schedule line: the first by its columns (NULL last)."""
    return first_per_key(vbep, [*block, *VBEP.keys], ascending_nulls_last([c for c in vbep.columns if c not in VBEP.keys]))


def version_periods(vbap: DataFrame) -> DataFrame:
    """Every item version that was the current one at some time, with its first day and the day that ended it.

    A version counts from its change date (``known_from``; NULL without a date: always) until the next one's
    (``known_until``, itself excluded; NULL: still current).  Of versions with one date the first by ``version_order``
    counts.
    """
    dated = vbap.select(*ITEM_COLUMNS, parse_erp_date("AEDAT").alias("known_from"))
    best = first_per_key(dated, [*ITEM_KEY, "known_from"], version_order())
    following = Window.partitionBy(*ITEM_KEY).orderBy(F.col("known_from").asc_nulls_first())
    return best.withColumn("known_until", F.lead("known_from").over(following))


def merge_item_versions(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of item versions into the current table by key.

    Items the batch does not touch are kept as they are; for touched items
    the best of the current row and the batch's versions wins, so a row is
    only ever replaced by a later version.
    """
    incoming = batch.select(*ITEM_COLUMNS)
    if current is None:
        return latest_versions(incoming)
    current = current.select(*ITEM_COLUMNS)
    touched = incoming.select(*ITEM_KEY).distinct()
    untouched = current.join(touched, ITEM_KEY, "left_anti")
    contenders = current.join(touched, ITEM_KEY, "left_semi").unionByName(incoming)
    return untouched.unionByName(latest_versions(contenders)).select(*ITEM_COLUMNS)
