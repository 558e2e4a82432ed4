"""Demand as it was known on past days, and what changed between two of them."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlake.operators.gold import SERVED_COLUMNS, converted_orders, served_columns
from demandlake.operators.silver import SilverTables, silver_orders
from demandlake.operators.upsert import latest_headers, single_lines, version_periods

PERIOD = ("known_from", "known_until")
ITEM = ["order_number", "order_item"]


def orders_with_versions(vbak: DataFrame, vbep: DataFrame, versions: DataFrame) -> DataFrame:
    """Order rows of all item versions, each with its period; repeated headers and schedule lines count once."""
    return silver_orders(latest_headers(vbak), single_lines(vbep), versions, keep=PERIOD)


def demand_as_known(vbak: DataFrame, vbep: DataFrame, vbap: DataFrame, masters: SilverTables, first: dt.date, last: dt.date,
                    plants=None, order_types=None) -> DataFrame:
    """Monthly demand per plant as known at each month end from ``first`` to ``last`` (both month ends).

    The report is computed once over all item versions.  A version adds its demand at the first month end of its
    period and takes it away at the first one after it; running totals of these changes give every month end, so no
    order is repeated per day.
    """
    orders = orders_with_versions(vbak, vbep, version_periods(vbap))
    rows = converted_orders(replace(masters, orders=orders), plants, order_types)
    # An item's conversion ratios multiply its rows, but it counts once.
    items = rows.groupBy("plant", F.trunc("delivery_date", "month").alias("month"), *ITEM, *PERIOD).agg(F.sum("quantity_base_uom").alias("quantity"))
    start = F.greatest(F.last_day("known_from"), F.lit(first))
    changes = items.select("plant", "month", "quantity", F.explode(F.array(
        F.struct(start.alias("day"), F.lit(1).alias("sign")),
        F.struct(F.greatest(F.last_day("known_until"), F.lit(first)).alias("day"), F.when(F.col("known_until").isNotNull(), -1).alias("sign"))
    )).alias("change")).where("change.sign is not null")
    sign = F.col("change.sign")
    daily = changes.where(F.col("change.day") <= F.lit(last)).groupBy("plant", "month", F.col("change.day").alias("day")).agg(
        F.sum(sign).alias("items"), F.sum(F.coalesce("quantity", F.lit(0)) * sign).alias("quantity"),
        F.sum(F.when(F.col("quantity").isNotNull(), sign).otherwise(0)).alias("known"))
    by_day = Window.partitionBy("plant", "month").orderBy("day")
    totals = daily.select("plant", "month", "day", F.lead("day").over(by_day).alias("next"), *[F.sum(c).over(by_day).alias(c) for c in ("items", "quantity", "known")])
    # The first days of the months whose ends have these totals.
    until = F.coalesce(F.add_months(F.trunc("next", "month"), -1), F.trunc(F.lit(last), "month"))
    days = F.explode(F.sequence(F.trunc("day", "month"), until, F.expr("interval 1 month"))).alias("of")
    return totals.where("items > 0").select("*", days).select(
        F.last_day("of").alias("known_on"), "plant", "month", "items", F.when(F.col("known") > 0, F.col("quantity")).alias("quantity_base_uom"))


def report_changes(vbak: DataFrame, vbep: DataFrame, vbap: DataFrame, masters: SilverTables, old: dt.date, new: dt.date,
                   plants=None, order_types=None) -> DataFrame:
    """The order items whose report rows, as known on the days ``old`` and ``new``, differ.

    Items with the same version on both days can't differ, so only the others are brought into the report at all.
    """
    def known(day: dt.date):
        begun = F.col("known_from").isNull() | (F.col("known_from") <= F.lit(day))
        return begun & (F.col("known_until").isNull() | (F.col("known_until") > F.lit(day)))

    versions = version_periods(vbap).where(known(old) != known(new))
    orders = orders_with_versions(vbak, vbep, versions)
    rows = served_columns(converted_orders(replace(masters, orders=orders), plants, order_types), known(new).alias("is_new"))
    sides = {"old": ~F.col("is_new"), "new": F.col("is_new")}
    fields = F.struct(*SERVED_COLUMNS)
    compared = rows.groupBy(*ITEM).agg(
        *[F.count_if(on).alias(f"{side}_rows") for side, on in sides.items()],
        *[F.max(F.when(on, F.col("KEY"))).alias(f"{side}_key") for side, on in sides.items()],
        *[F.sum(F.when(on, F.col("quantity_base_uom"))).alias(f"{side}_quantity") for side, on in sides.items()],
        # An item has a row per matching unit ratio: a few.
        *[F.sort_array(F.collect_list(F.when(on, fields))).alias(f"{side}_fields") for side, on in sides.items()])
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return compared.where(~F.col("old_fields").eqNullSafe(F.col("new_fields"))).select(
        *ITEM, change.alias("change"), "old_key", "new_key", "old_rows", "new_rows", "old_quantity", "new_quantity")
