"""Silver entity joins: orders and materials, plus the bundle of the five silver tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.operators.conform import (
    conform_order_headers,
    conform_order_items,
    conform_schedule_lines,
    material_descriptions,
    silver_profit_centers,
    silver_uom_conversion,
    silver_valuation,
)

ORDER_COLUMNS = (
    "order_number", "order_item", "order_date", "order_type", "sales_org", "distribution_channel", "division",
    "header_net_value", "currency", "customer_number", "customer_po", "schedule_line", "delivery_date",
    "confirmed_qty", "sales_uom", "material_number", "plant", "item_category", "order_qty", "sales_uom_vbap",
    "net_price", "net_value", "item_currency", "profit_center", "item_description", "purchasing_group", "base_uom",
)

MATERIAL_COLUMNS = (
    "material_number", "plant", "mrp_controller", "profit_center", "purchasing_group", "mrp_type", "base_uom",
    "material_group", "material_type", "material_description",
)


def merged(df: DataFrame) -> DataFrame:
    """``df``, to be joined by sorting and merging.

    For tables that grow with the business.  Spark would judge them by their
    compressed files, of which a few MB can hold millions of rows, and gather
    them on the driver to broadcast them.
    """
    return df.hint("merge")


def join_orders(headers: DataFrame, lines: DataFrame, items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Inner-join first schedule lines to active items, then to headers, by exact text.

    All three are dealt out by order number, which serves both joins: within
    ``session.shared_clustering`` every row is shuffled once.  Repeated source rows multiply, as the source
    system would show them; the uniqueness checks expose such repeats.
    The item's sales unit stays in ``sales_uom_vbap`` and the line's in
    ``sales_uom``; ``base_uom`` is the item's unless NULL, else the line's.
    """
    lines, items, headers = (merged(df.repartition("order_number")) for df in (lines, items, headers))
    line_items = lines.join(items, ["order_number", "order_item"], "inner")
    joined = line_items.join(headers, ["order_number"], "inner")
    base_uom = F.coalesce(F.col("item_base_uom"), lines["base_uom"]).alias("base_uom")
    return joined.select(*[base_uom if c == "base_uom" else F.col(c) for c in ORDER_COLUMNS], *keep)


def silver_orders(vbak: DataFrame, vbep: DataFrame, vbap: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed order rows, one per header, first schedule line and active item that match.

    ``keep`` names further columns of ``vbap`` to carry along.
    """
    return join_orders(conform_order_headers(vbak), conform_schedule_lines(vbep), conform_order_items(vbap, keep=keep), keep)


def silver_materials(marc: DataFrame, mara: DataFrame, makt: DataFrame, language: str = "E") -> DataFrame:
    """Material-plant rows left-joined to the material master and the description in ``language``.

    Every matching combination is kept, so repeated or conflicting master rows
    multiply a material-plant row; the uniqueness check on the pair reports it.
    """
    plant_rows = marc.select(
        F.col("MATNR").alias("material_number"),
        F.col("WERKS").alias("plant"),
        F.col("DISPO").alias("mrp_controller"),
        F.col("PRCTR").alias("profit_center"),
        F.col("EKGRP").alias("purchasing_group"),
        F.col("DISMM").alias("mrp_type"),
    )
    master = mara.select(
        F.col("MATNR").alias("material_number"),
        F.col("MEINS").alias("base_uom"),
        F.col("MATKL").alias("material_group"),
        F.col("MTART").alias("material_type"),
    )
    texts = material_descriptions(makt, language)
    return (
        plant_rows.join(merged(master), ["material_number"], "left")
        .join(merged(texts), ["material_number"], "left")
        .select(*MATERIAL_COLUMNS)
    )


@dataclass(frozen=True)
class SilverTables:
    """The five silver tables as DataFrames (lazy plans or stored tables)."""

    orders: DataFrame
    materials: DataFrame
    valuation: DataFrame
    uom_conversion: DataFrame
    profit_centers: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [
            ("orders", self.orders),
            ("materials", self.materials),
            ("valuation", self.valuation),
            ("uom_conversion", self.uom_conversion),
            ("profit_centers", self.profit_centers),
        ]


def build_silver(raw, as_of: dt.date | str) -> SilverTables:
    """The five silver tables from raw tables (anything indexable by table name)."""
    return SilverTables(
        orders=silver_orders(raw["vbak"], raw["vbep"], raw["vbap"]),
        materials=silver_materials(raw["marc"], raw["mara"], raw["makt"]),
        valuation=silver_valuation(raw["mbew"]),
        uom_conversion=silver_uom_conversion(raw["marm"]),
        profit_centers=silver_profit_centers(raw["cepc"], as_of),
    )
