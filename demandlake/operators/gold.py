"""Gold layer: the forecast-ready demand report and its building blocks.

The report keeps scoped order rows, attaches master data by material and plant
(one chosen row per pair, so these lookups never multiply rows), attaches the
organisation through the master's profit centre, drops rows without a segment
or department, and only then joins the unit ratios, which may match several
rows (every match is reported).  All lookups are left joins written as one lazy
plan: tables that grow with the business are merged, never broadcast by the size
of their compressed files, and Spark splits skewed join partitions (a single hot material can carry a large share of
all items) when adaptive execution is on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.contracts import PROCESSED_AT
from demandlake.functions.keys import business_key, surrogate_key
from demandlake.functions.units import to_base_uom as base_uom_quantity
from demandlake.operators.dedupe import ascending_nulls_last, first_per_key
from demandlake.operators.silver import SilverTables, merged

# Report scope used by the daily job: six plants and three order types.
DEFAULT_PLANTS = ("PLNT-01", "PLNT-02", "PLNT-03", "PLNT-04", "PLNT-05", "PLNT-06")
DEFAULT_ORDER_TYPES = ("ORD-TYPE-A", "ORD-TYPE-B", "ORD-TYPE-C")

PAIR = ["material_number", "plant"]
# Tie order when the material master holds several rows for one material and plant.
MATERIAL_TIE_ORDER = (
    "mrp_controller", "profit_center", "purchasing_group", "mrp_type", "base_uom", "material_group",
    "material_type", "material_description",
)
# Tie order when valuation holds several rows for one material and plant.
VALUATION_TIE_ORDER = ("moving_avg_price", "standard_price", "valuation_class", "price_control")

SERVED_COLUMNS = (
    "sk_demand", "order_number", "order_item", "schedule_line", "delivery_date", "material_number", "plant",
    "item_category", "mrp_controller", "profit_center", "segment_profit_center", "department", "purchasing_group",
    "base_uom", "sales_uom", "quantity_base_uom", "order_qty", "material_description", "unit_price",
    "valuation_class", "order_type", "sales_org", "distribution_channel", "customer_number", "KEY",
)
REPORT_COLUMNS = SERVED_COLUMNS + (PROCESSED_AT,)
LINE_KEY = ["order_number", "order_item", "schedule_line"]


def parse_list(values: str | Iterable[str] | None, default: Iterable[str]) -> list[str]:
    """A comma-separated text or a sequence of values, each trimmed; NULL or empty gives ``default``."""
    if values is None:
        return list(default)
    items = values.split(",") if isinstance(values, str) else list(values)
    items = [v.strip() for v in items if v is not None and v.strip() != ""]
    return items or list(default)


def iso_text(run_ts: dt.datetime | str) -> str:
    """Run time as ISO-8601 text in UTC without offset (``2025-06-30T06:00:00``)."""
    if isinstance(run_ts, str):
        run_ts = dt.datetime.fromisoformat(run_ts.replace("Z", "+00:00"))
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc)
    return run_ts.replace(tzinfo=None).isoformat(timespec="seconds")


def scope_orders(
    orders: DataFrame,
    plants: str | Iterable[str] | None = DEFAULT_PLANTS,
    order_types: str | Iterable[str] | None = DEFAULT_ORDER_TYPES,
) -> DataFrame:
    """Orders of the listed plants and order types (exact text) with a known delivery date."""
    return orders.where(
        F.col("plant").isin(*parse_list(plants, DEFAULT_PLANTS))
        & F.col("order_type").isin(*parse_list(order_types, DEFAULT_ORDER_TYPES))
        & F.col("delivery_date").isNotNull()
    )


def material_per_pair(materials: DataFrame) -> DataFrame:
    """The chosen material-master row for each material and plant."""
    return first_per_key(materials, PAIR, ascending_nulls_last(MATERIAL_TIE_ORDER))


def valuation_per_pair(valuation: DataFrame) -> DataFrame:
    """The chosen valuation row for each material and plant."""
    return first_per_key(valuation, PAIR, ascending_nulls_last(VALUATION_TIE_ORDER))


def master_data_at(silver: SilverTables, plants: str | Iterable[str] | None = DEFAULT_PLANTS) -> SilverTables:
    """``silver`` with the materials and valuation of the listed plants only, as no scoped order needs others.

    Filtered before one row per pair is chosen, so the plants reach the scans.
    """
    listed = F.col("plant").isin(*parse_list(plants, DEFAULT_PLANTS))
    return replace(silver, materials=silver.materials.where(listed), valuation=silver.valuation.where(listed))


def pair_attributes(silver: SilverTables) -> DataFrame:
    """One row per material and plant with the chosen master row and the chosen valuation row.

    Both sides hold at most one row per pair, so the full outer join does not
    multiply rows, and a pair known to only one side keeps that side's values.
    """
    material = material_per_pair(silver.materials).select(
        *PAIR, "mrp_controller", "profit_center", "purchasing_group", "base_uom", "material_description"
    )
    valuation = valuation_per_pair(silver.valuation).select(
        *PAIR, F.col("moving_avg_price").alias("unit_price"), "valuation_class"
    )
    return material.join(merged(valuation), PAIR, "full_outer")


def attach_master_data(scoped: DataFrame, silver: SilverTables) -> DataFrame:
    """Scoped rows with material attributes, valuation and organisation; one row per scoped row.

    The item's own base unit is kept as ``item_base_uom``; its profit centre
    and purchasing group are replaced by the material master's, which decide
    the organisation.  Columns from a lookup that finds nothing are NULL.
    The organisation is attached to the pairs first.  The large order side then
    meets them in a single join that sits directly on two shuffles, so adaptive
    execution can split a hot material-plant pair across tasks.
    """
    organisation = silver.profit_centers.select("profit_center", "segment_profit_center", "department")
    orders = scoped.withColumnRenamed("base_uom", "item_base_uom").drop("profit_center", "purchasing_group")
    return orders.join(merged(pair_attributes(silver).join(organisation, ["profit_center"], "left")), PAIR, "left")


def require_org_structure(df: DataFrame) -> DataFrame:
    """Rows whose profit centre resolved to a segment and a department ('' passes, NULL fails)."""
    return df.where(F.col("segment_profit_center").isNotNull() & F.col("department").isNotNull())


def attach_uom_ratios(df: DataFrame, uom_conversion: DataFrame) -> DataFrame:
    """Left-join the unit ratios on material and the item's sales unit; every match is a row.

    A NULL sales unit never matches; an unmatched row keeps NULL ratio terms.
    """
    ratios = uom_conversion.select(
        "material_number", F.col("alt_uom").alias("sales_uom_vbap"), "numerator", "denominator"
    )
    return df.join(merged(ratios), ["material_number", "sales_uom_vbap"], "left")


def with_base_quantity(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "quantity_base_uom",
        base_uom_quantity("order_qty", "sales_uom_vbap", "base_uom", "numerator", "denominator"),
    )


def converted_orders(
    silver: SilverTables,
    plants: str | Iterable[str] | None = DEFAULT_PLANTS,
    order_types: str | Iterable[str] | None = DEFAULT_ORDER_TYPES,
    require_organisation: bool = True,
) -> DataFrame:
    """Scoped orders with their master data and the quantity in base units; all columns of ``silver.orders`` stay."""
    attached = attach_master_data(scope_orders(silver.orders, plants, order_types), master_data_at(silver, plants))
    attached = require_org_structure(attached) if require_organisation else attached
    return with_base_quantity(attach_uom_ratios(attached, silver.uom_conversion))


def served_columns(converted: DataFrame, *more: str | Column) -> DataFrame:
    """The served fields of converted orders, and more of their columns."""
    derived = {
        "sk_demand": surrogate_key(*LINE_KEY),
        "sales_uom": F.col("sales_uom_vbap"),
        "KEY": business_key("segment_profit_center", "plant", "material_number"),
    }
    return converted.select(*[derived.get(c, F.col(c)).alias(c) for c in SERVED_COLUMNS], *more)


def demand_report(
    silver: SilverTables,
    plants: str | Iterable[str] | None = DEFAULT_PLANTS,
    order_types: str | Iterable[str] | None = DEFAULT_ORDER_TYPES,
    run_ts: dt.datetime | str | None = None,
    keep_ratios: bool = False,
) -> DataFrame:
    """The demand report: one row per scoped active order item and unit-ratio match.

    Quantities are in whole base units, prices are the moving average,
    organisation comes from the material master's profit centre, ``KEY`` names
    the forecast series and ``sk_demand`` identifies the order line.  With
    ``keep_ratios`` the matched ``numerator`` and ``denominator`` follow, for
    audits of the conversion.
    """
    processed_at = iso_text(run_ts or dt.datetime.now(dt.timezone.utc))
    ratios = ("numerator", "denominator") if keep_ratios else ()
    return served_columns(converted_orders(silver, plants, order_types), F.lit(processed_at).alias(PROCESSED_AT), *ratios)
