"""Small silver tables built in tests, shaped like the stored silver layer."""

from __future__ import annotations

import datetime as dt
import decimal

from demandlake.operators.silver import ORDER_COLUMNS, SilverTables

D = decimal.Decimal

ORDER_SCHEMA = (
    "order_number string, order_item string, order_date date, order_type string, sales_org string, "
    "distribution_channel string, division string, header_net_value decimal(18,2), currency string, "
    "customer_number string, customer_po string, schedule_line string, delivery_date date, "
    "confirmed_qty decimal(18,3), sales_uom string, material_number string, plant string, item_category string, "
    "order_qty decimal(18,3), sales_uom_vbap string, net_price decimal(18,2), net_value decimal(18,2), "
    "item_currency string, profit_center string, item_description string, purchasing_group string, base_uom string"
)
MATERIAL_SCHEMA = (
    "material_number string, plant string, mrp_controller string, profit_center string, purchasing_group string, "
    "mrp_type string, base_uom string, material_group string, material_type string, material_description string"
)
VALUATION_SCHEMA = (
    "material_number string, plant string, moving_avg_price decimal(18,4), standard_price decimal(18,4), "
    "valuation_class string, price_control string"
)
UOM_SCHEMA = "material_number string, alt_uom string, numerator decimal(18,6), denominator decimal(18,6)"
PC_SCHEMA = "profit_center string, segment_profit_center string, department string, valid_from date, valid_to date"


def order(order_number, item, delivery, material, plant, qty, sales_uom, order_type, customer, **extra):
    row = dict.fromkeys(ORDER_COLUMNS)
    row.update(
        order_number=order_number, order_item=item, schedule_line="0001", delivery_date=delivery,
        material_number=material, plant=plant, order_qty=D(qty), sales_uom_vbap=sales_uom, sales_uom=sales_uom,
        order_type=order_type, customer_number=customer, item_category="NORM", sales_org="SORG-01",
        distribution_channel="O1", base_uom=sales_uom, profit_center="PC-ITEM",
    )
    row.update(extra)
    return tuple(row[c] for c in ORDER_COLUMNS)


def example_silver(spark, profit_centers=True, uom_rows=(("MAT-000410", "BOX", D("6"), D("1")),)) -> SilverTables:
    """A line in boxes, one in a broken quantity, one without a price, and one whose centre has no department."""
    first, second, third = "ORD-000050010", "ORD-000050011", "ORD-000050012"
    orders = [
        order(first, "000010", dt.date(2025, 3, 14), "MAT-000410", "PLNT-03", "12", "BOX", "ORD-TYPE-B", "CUST-000077",
              base_uom="ST"),
        order(first, "000020", dt.date(2025, 4, 2), "MAT-000555", "PLNT-03", "7.9", "KG", "ORD-TYPE-B", "CUST-000077"),
        order(second, "000010", dt.date(2025, 5, 20), "MAT-000410", "PLNT-05", "30", "ST", "ORD-TYPE-C", "CUST-000081"),
        order(third, "000010", dt.date(2025, 5, 21), "MAT-000777", "PLNT-05", "4", "ST", "ORD-TYPE-C", "CUST-000081"),
    ]
    materials = [
        ("MAT-000410", "PLNT-03", "MRP-031", "PC-0112", "EK7", "PD", "ST", "G4", "HAWA", "Valve"),
        ("MAT-000555", "PLNT-03", "MRP-032", "PC-0112", "EK7", "VB", "KG", "G5", "ROH", "Resin"),
        ("MAT-000410", "PLNT-05", "MRP-051", "PC-0240", "EK9", "PD", "ST", "G4", "HAWA", "Valve"),
        ("MAT-000777", "PLNT-05", "MRP-051", "PC-0300", "EK9", "PD", "ST", "G4", "HAWA", "Gasket"),
    ]
    valuation = [
        ("MAT-000410", "PLNT-03", D("3.20"), D("3.00"), "7920", "V"),
        ("MAT-000555", "PLNT-03", D("0.75"), D("0.80"), "3000", "S"),
        ("MAT-000777", "PLNT-05", D("1.10"), D("1.10"), "7920", "V"),
    ]
    since, open_end = dt.date(2018, 7, 1), dt.date(9999, 12, 31)
    centers = [
        ("PC-0112", "SEG-014", "SALES-SOUTH", since, open_end),
        ("PC-0240", "SEG-022", "SALES-NORTH", since, open_end),
        ("PC-0300", "SEG-022", None, since, open_end),
    ] if profit_centers else []
    return SilverTables(
        orders=spark.createDataFrame(orders, ORDER_SCHEMA),
        materials=spark.createDataFrame(materials, MATERIAL_SCHEMA),
        valuation=spark.createDataFrame(valuation, VALUATION_SCHEMA),
        uom_conversion=spark.createDataFrame(list(uom_rows), UOM_SCHEMA),
        profit_centers=spark.createDataFrame(centers, PC_SCHEMA),
    )
