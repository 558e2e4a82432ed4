"""Account for every ordered item: in the demand report, or the first reason why it is missing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.functions.parsing import parse_decimal
from demandlake.operators.conform import EXCLUDED_ITEM_CATEGORIES, conform_order_headers, conform_schedule_lines
from demandlake.operators.gold import PAIR, master_data_at, pair_attributes, parse_list, require_org_structure
from demandlake.operators.silver import SilverTables

ORDER_LINE = ["order_number", "order_item"]


def report_reconciliation(vbak: DataFrame, vbep: DataFrame, vbap: DataFrame, masters: SilverTables,
                          plants: Iterable[str], order_types: Iterable[str]) -> DataFrame:
    """Items, ordered quantity and report rows per plant and outcome.

    Every item row meets one row per order, line, material-plant pair and unit, which says how many rows stand
    behind it there.  So the item rows stay as many as they are, their outcome is the first count that is zero, and
    the product of the counts is the number of their report rows.
    """
    plants, order_types = parse_list(plants, ()), parse_list(order_types, ())
    count = F.count("*")
    headers = conform_order_headers(vbak).groupBy("order_number").agg(
        count.alias("headers"), F.count_if(F.col("order_type").isin(*order_types)).alias("scoped_headers"))
    lines = conform_schedule_lines(vbep).groupBy(*ORDER_LINE).agg(count.alias("lines"), F.count("delivery_date").alias("dated_lines"))
    organised = require_org_structure(pair_attributes(master_data_at(masters, plants)).join(masters.profit_centers, "profit_center")).select(
        *PAIR, F.lit(True).alias("organised"))
    ratios = masters.uom_conversion.groupBy("material_number", F.col("alt_uom").alias("sales_uom")).agg(count.alias("ratios"))

    items = vbap.select(
        F.col("VBELN").alias("order_number"), F.col("POSNR").alias("order_item"), F.col("MATNR").alias("material_number"),
        F.col("WERKS").alias("plant"), F.col("VRKME").alias("sales_uom"), F.col("ABGRU").alias("rejection"),
        F.col("PSTYV").alias("category"), parse_decimal("KWMENG", 3).alias("order_qty"))
    joined = items.join(headers, "order_number", "left").join(lines, ORDER_LINE, "left").join(organised, PAIR, "left").join(
        ratios, ["material_number", "sales_uom"], "left")
    outcome = (
        F.when(F.col("rejection") != "", "rejected")
        .when(F.col("category").isNull() | F.col("category").isin(*EXCLUDED_ITEM_CATEGORIES), "excluded_category")
        .when(F.col("headers").isNull(), "no_header")
        .when(F.col("lines").isNull(), "no_schedule_line")
        .when(F.col("plant").isNull() | ~F.col("plant").isin(*plants), "plant_out_of_scope")
        .when(F.col("scoped_headers") == 0, "order_type_out_of_scope")
        .when(F.col("dated_lines") == 0, "no_delivery_date")
        .when(F.col("organised").isNull(), "no_org_structure")
        .otherwise("reported"))
    rows = F.col("scoped_headers") * F.col("dated_lines") * F.coalesce("ratios", F.lit(1))
    return joined.groupBy("plant", outcome.alias("outcome")).agg(
        count.alias("items"), F.sum("order_qty").cast("decimal(28,3)").alias("order_qty"),
        F.sum(F.when(outcome == "reported", rows).otherwise(0)).alias("report_rows"))
