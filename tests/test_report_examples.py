"""The demand report on a handful of hand-built order lines."""

import datetime as dt

from builders import D, example_silver, order, ORDER_SCHEMA
from demandlake.operators.gold import REPORT_COLUMNS, SERVED_COLUMNS, demand_report
from demandlake.operators.silver import SilverTables

RUN = "2025-06-30T06:00:00"


def test_scope_converts_units_and_takes_master_data(spark):
    rows = demand_report(example_silver(spark), ["PLNT-03"], ["ORD-TYPE-B"], RUN).collect()
    boxes, broken = sorted(rows, key=lambda r: r["order_item"])
    assert boxes["KEY"] == "SEG-014PLNT-03MAT-000410"
    assert boxes["quantity_base_uom"] == 72 and broken["quantity_base_uom"] == 7
    assert boxes["unit_price"] == D("3.2000") and boxes["valuation_class"] == "7920"
    assert boxes["profit_center"] == "PC-0112"  # the material master's, not the item's
    assert boxes["_processed_at"] == RUN


def test_missing_price_stays_and_missing_department_goes(spark):
    rows = demand_report(example_silver(spark), ["PLNT-05"], None, RUN).collect()
    assert [(r["material_number"], r["unit_price"]) for r in rows] == [("MAT-000410", None)]


def test_unknown_plant_and_missing_profit_centres_give_empty_reports(spark):
    assert demand_report(example_silver(spark), ["PLNT-99"], None, RUN).count() == 0
    assert demand_report(example_silver(spark, profit_centers=False), None, None, RUN).count() == 0


def test_report_columns_and_comma_separated_scope(spark):
    report = demand_report(example_silver(spark), " PLNT-03 , PLNT-05", "ORD-TYPE-B,ORD-TYPE-C", RUN)
    assert tuple(report.columns) == REPORT_COLUMNS and len(SERVED_COLUMNS) == 25
    assert report.count() == 3


def test_scope_is_exact_text(spark):
    silver = example_silver(spark)
    padded = spark.createDataFrame(
        [order("ORD-9", "000010", dt.date(2025, 1, 1), "MAT-000410", "PLNT-03 ", "1", "ST", "ORD-TYPE-B", "C")],
        ORDER_SCHEMA,
    )
    silver = SilverTables(padded, silver.materials, silver.valuation, silver.uom_conversion, silver.profit_centers)
    assert demand_report(silver, None, None, RUN).count() == 0


def test_duplicate_ratio_rows_multiply_and_missing_ratio_keeps_quantity(spark):
    uom = [("MAT-000555", "KG", D("1"), D("4")), ("MAT-000555", "KG", D("1"), D("4"))]
    silver = example_silver(spark, uom_rows=uom)
    base = spark.createDataFrame(
        [order("ORD-7", "000010", dt.date(2025, 1, 1), "MAT-000555", "PLNT-03", "10", "KG", "ORD-TYPE-B", "C",
               base_uom="KG"),
         order("ORD-8", "000010", dt.date(2025, 1, 1), "MAT-000410", "PLNT-03", "9.9", "BOX", "ORD-TYPE-B", "C")],
        ORDER_SCHEMA,
    )
    # MAT-000555's master base unit is KG, so KG orders stay unconverted; make the master ST to convert.
    materials = silver.materials.replace("KG", "ST", subset=["base_uom"])
    silver = SilverTables(base, materials, silver.valuation, silver.uom_conversion, silver.profit_centers)
    rows = demand_report(silver, None, None, RUN).collect()
    converted = [r["quantity_base_uom"] for r in rows if r["order_number"] == "ORD-7"]
    assert converted == [2, 2]  # 10 x 1/4 = 2.5 truncates to 2, once per matching ratio row
    assert [r["quantity_base_uom"] for r in rows if r["order_number"] == "ORD-8"] == [9]
