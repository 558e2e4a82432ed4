"""Aggregates over the demand report and silver orders for forecasting and dashboards.

All are grouped aggregations with partial (map-side) aggregation, so a hot
plant or material is reduced before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlake.functions.units import converted_quantity, same_unit
from demandlake.operators.quality import DELIVERY_DATE_FLOOR


def demand_by_key_month(report: DataFrame) -> DataFrame:
    """Monthly demand per series ``KEY``: rows, base units, ordered quantity and distinct orders."""
    return report.groupBy("KEY", F.trunc("delivery_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("quantity_base_uom").alias("quantity_base_uom"),
        F.sum("order_qty").alias("order_qty"),
        F.count_distinct("order_number").alias("orders"),
    )


def demand_by_plant_order_type(report: DataFrame) -> DataFrame:
    """Demand and moving-average value per plant and order type, in exact decimals."""
    value = F.when(
        F.col("unit_price").isNotNull() & F.col("quantity_base_uom").isNotNull(),
        F.col("unit_price") * F.col("quantity_base_uom").cast("decimal(20,0)"),
    )
    return report.groupBy("plant", "order_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_number").alias("orders"),
        F.sum("quantity_base_uom").alias("quantity_base_uom"),
        F.sum(value).cast("decimal(38,4)").alias("value"),
        F.count("unit_price").alias("priced_rows"),
    )


def top_materials_per_plant(report: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` materials with the most base-unit demand per plant; ties to the smaller material number.

    Totals are aggregated first, so each plant's window holds one row per
    material, and the per-plant limit is applied before the shuffle as well.
    """
    totals = report.groupBy("plant", "material_number").agg(F.sum("quantity_base_uom").alias("total"))
    window = Window.partitionBy("plant").orderBy(F.col("total").desc_nulls_last(), F.col("material_number").asc())
    ranked = totals.withColumn("rank", F.row_number().over(window))
    return ranked.where(F.col("rank") <= n).select("plant", "rank", "material_number", "total")


def approx_distinct_keys_per_plant(report: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL ``KEY`` values per plant (HyperLogLog++) and the exact row count."""
    return report.groupBy("plant").agg(
        F.approx_count_distinct("KEY", relative_sd).alias("approx_keys"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_order_qty_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of ordered quantity per plant (rank error about n/accuracy)."""
    quantiles = F.percentile_approx("order_qty", [0.5, 0.9], accuracy)
    return orders.groupBy("plant").agg(
        F.count("order_qty").alias("n"), quantiles.alias("q")
    ).select(
        "plant", "n", F.col("q")[0].cast("decimal(18,3)").alias("p50"), F.col("q")[1].cast("decimal(18,3)").alias("p90")
    )


def conversion_outcome(report: DataFrame) -> DataFrame:
    """Each report row's unit-conversion outcome: ``same_unit``, ``ratio_found`` or ``no_ratio``.

    Needs the ratio terms, so it takes report rows that still carry
    ``numerator`` and ``denominator``.
    """
    converted = converted_quantity("order_qty", "numerator", "denominator")
    outcome = (
        F.when(same_unit("sales_uom", "base_uom"), F.lit("same_unit"))
        .when(converted.isNotNull(), F.lit("ratio_found"))
        .otherwise(F.lit("no_ratio"))
    )
    return report.withColumn("outcome", outcome)


def conversion_outcome_counts(report_with_ratios: DataFrame) -> DataFrame:
    """Report rows per conversion outcome, plus rows without a price; absent outcomes count 0."""
    flagged = conversion_outcome(report_with_ratios)
    counts = flagged.agg(
        F.count_if(F.col("outcome") == "same_unit").alias("same_unit"),
        F.count_if(F.col("outcome") == "ratio_found").alias("ratio_found"),
        F.count_if(F.col("outcome") == "no_ratio").alias("no_ratio"),
        F.count_if(F.col("unit_price").isNull()).alias("no_price"),
    )
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("outcome"), F.col(name).cast("bigint").alias("row_count"))
        for name in ("same_unit", "ratio_found", "no_ratio", "no_price")
    ])))


def unit_conversion_gaps(report_with_ratios: DataFrame) -> DataFrame:
    """Material and unit combinations whose rows fell back to the unconverted quantity."""
    gaps = conversion_outcome(report_with_ratios).where(F.col("outcome") == "no_ratio")
    return gaps.groupBy("material_number", "sales_uom", "base_uom").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("order_qty").alias("order_qty")
    )


def key_collision_report(report: DataFrame) -> DataFrame:
    """Series keys produced by two or more distinct (segment, plant, material) triples."""
    triple = F.struct(F.coalesce(F.col("segment_profit_center"), F.lit("")).alias("s"), "plant", "material_number")
    per_key = report.groupBy("KEY").agg(
        F.count_distinct(triple).alias("triples"), F.count(F.lit(1)).alias("rows")
    )
    return per_key.where(F.col("triples") >= 2)


def demand_by_key_week(report: DataFrame) -> DataFrame:
    """Weekly demand per series ``KEY`` (weeks start on Monday), the finer forecasting grain."""
    week = F.date_trunc("week", F.col("delivery_date")).cast("date")
    return report.groupBy("KEY", week.alias("week")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("quantity_base_uom").alias("quantity_base_uom"),
        F.sum("order_qty").alias("order_qty"),
        F.count_distinct("order_number").alias("orders"),
    )


def order_lead_times(orders: DataFrame, floor: dt.date = DELIVERY_DATE_FLOOR) -> DataFrame:
    """Days from order to requested delivery per plant and order type.

    Lines with a missing date, a delivery before ``floor`` or a delivery before
    the order are dirty: they are counted in ``left_out`` and in nothing else.
    """
    days = F.datediff("delivery_date", "order_date")
    usable = F.coalesce((F.col("delivery_date") >= F.lit(floor)) & (days >= 0), F.lit(False))
    days = F.when(usable, days)
    return orders.groupBy("plant", "order_type").agg(
        F.count(days).alias("lines"),
        F.min(days).alias("min_days"),
        F.round(F.avg(days), 2).alias("avg_days"),
        F.max(days).alias("max_days"),
        F.count_if(~usable).alias("left_out"),
    )


def customer_demand_concentration(report: DataFrame, n: int = 5) -> DataFrame:
    """Per plant, the ``n`` customers with the most base-unit demand and their share of the plant's demand.

    Demand without a customer counts for the plant but is no customer.  Plant
    totals are summed from the customer totals, so the report is read once, and
    the per-plant limit runs before the shuffle.
    """
    customer = F.when(F.trim("customer_number") != "", F.col("customer_number"))
    per_customer = report.groupBy("plant", customer.alias("customer_number")).agg(F.sum("quantity_base_uom").alias("quantity_base_uom"))
    window = Window.partitionBy("plant").orderBy(F.col("quantity_base_uom").desc_nulls_last(), "customer_number")
    top = per_customer.where("customer_number is not null").withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= n)
    plant_totals = per_customer.groupBy("plant").agg(F.sum("quantity_base_uom").alias("plant_quantity"))
    share = F.when(F.col("plant_quantity") != 0, F.round(F.col("quantity_base_uom") / F.col("plant_quantity"), 6))
    return top.join(plant_totals, ["plant"], "inner").select(
        "plant", "rank", "customer_number", "quantity_base_uom", share.alias("share")
    )
