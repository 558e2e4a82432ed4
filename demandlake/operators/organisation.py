"""Profit-centre organisation over time: which segment and department a centre belonged to on any day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlake.functions.parsing import parse_erp_date
from demandlake.operators.conform import PROFIT_CENTER_LANGUAGE
from demandlake.operators.dedupe import first_per_key


def organisation_periods(cepc: DataFrame, language: str = PROFIT_CENTER_LANGUAGE) -> DataFrame:
    """Periods without overlap, each with the row that wins on all its days (both bounds inclusive).

    The winner is the one that ``silver_profit_centers`` picks for a day.  It can only change where some row's
    validity starts or has just ended, so a centre's time is cut there.
    """
    rows = cepc.where(F.col("SPRAS") == language).select(
        F.col("PRCTR").alias("profit_center"), F.col("NPRCTR").alias("segment"), F.col("ABTEI").alias("department"),
        parse_erp_date("DATAB").alias("valid_from"), parse_erp_date("DATBI").alias("valid_to")
    ).where("valid_from <= valid_to").distinct()
    cuts = rows.select("profit_center", F.explode(F.array("valid_from", F.date_add("valid_to", 1))).alias("starts")).distinct()
    following = Window.partitionBy("profit_center").orderBy("starts")
    spans = cuts.withColumn("ends", F.date_sub(F.lead("starts").over(following), 1))
    valid = spans.join(rows, "profit_center").where("starts between valid_from and valid_to")
    return first_per_key(valid, ["profit_center", "starts"], [
        F.col("valid_from").desc_nulls_last(), F.col("valid_to").desc_nulls_last(),
        F.col("segment").asc_nulls_last(), F.col("department").asc_nulls_last(),
    ]).select("profit_center", "starts", "ends", "segment", "department")


def segment_demand_restated(converted: DataFrame, profit_centers: DataFrame, periods: DataFrame) -> DataFrame:
    """Monthly demand per segment under today's organisation and under the one valid on each order's date.

    ``converted`` holds scoped orders in base units, with or without an organisation.  They are summed per centre,
    order date and month before they meet the periods, so each period lookup serves many orders.
    """
    demand = converted.groupBy("profit_center", "order_date", F.trunc("delivery_date", "month").alias("month")).agg(
        F.count("*").alias("rows"), F.coalesce(F.sum("quantity_base_uom"), F.lit(0)).alias("quantity"))
    today = profit_centers.select("profit_center", F.col("segment_profit_center").alias("segment"), "department")
    current = demand.join(today, "profit_center").select("segment", "department", "month", F.lit(True).alias("now"), "rows", "quantity")
    historic = demand.join(periods, "profit_center").where("order_date between starts and ends").select(
        "segment", "department", "month", F.lit(False), "rows", "quantity")
    both = current.union(historic).where("segment is not null and department is not null")
    total = lambda now, c: F.coalesce(F.sum(F.when(F.col("now") == now, F.col(c))), F.lit(0))
    return both.groupBy("segment", "month").agg(
        total(True, "rows").alias("current_rows"), total(True, "quantity").alias("current_quantity"),
        total(False, "rows").alias("historic_rows"), total(False, "quantity").alias("historic_quantity"))
