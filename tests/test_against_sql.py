"""Each silver and gold query against its SQL statement, on the small and the odd tables."""

import pytest

from demandlake.operators import sql_equivalents as sql
from demandlake.plans import layers, reports
from frames import assert_same_rows

CASES = {
    "conform_order_headers": (layers.conform_order_headers, sql.CONFORM_ORDER_HEADERS_SQL),
    "conform_schedule_lines": (layers.conform_schedule_lines, sql.CONFORM_SCHEDULE_LINES_SQL),
    "conform_order_items": (layers.conform_order_items, sql.CONFORM_ORDER_ITEMS_SQL),
    "silver_orders": (layers.silver_orders, sql.SILVER_ORDERS_SQL),
    "material_descriptions": (layers.material_descriptions, sql.MATERIAL_DESCRIPTIONS_SQL),
    "silver_materials": (layers.silver_materials, sql.SILVER_MATERIALS_SQL),
    "silver_valuation": (layers.silver_valuation, sql.SILVER_VALUATION_SQL),
    "silver_uom_conversion": (layers.silver_uom_conversion, sql.SILVER_UOM_CONVERSION_SQL),
    "valid_as_of": (layers.valid_as_of, sql.VALID_AS_OF_SQL),
    "silver_profit_centers": (layers.silver_profit_centers, sql.SILVER_PROFIT_CENTERS_SQL),
    "scope_orders": (layers.scope_orders, sql.SCOPE_ORDERS_SQL),
    "attach_base_uom": (layers.attach_base_uom, sql.ATTACH_BASE_UOM_SQL),
    "attach_uom_factor": (layers.attach_uom_factor, sql.ATTACH_UOM_FACTOR_SQL),
    "attach_material_attrs": (layers.attach_material_attrs, sql.ATTACH_MATERIAL_ATTRS_SQL),
    "attach_valuation": (layers.attach_valuation, sql.ATTACH_VALUATION_SQL),
    "attach_profit_center": (layers.attach_profit_center, sql.ATTACH_PROFIT_CENTER_SQL),
    "require_org_structure": (layers.require_org_structure, sql.REQUIRE_ORG_STRUCTURE_SQL),
    "to_base_uom": (layers.to_base_uom, sql.TO_BASE_UOM_SQL),
    "business_key": (layers.business_key, sql.BUSINESS_KEY_SQL),
    "surrogate_key": (layers.surrogate_key, sql.SURROGATE_KEY_SQL),
    "demand_report": (layers.demand_report, sql.DEMAND_REPORT_SQL),
    "report_contract": (reports.report_contract, sql.REPORT_CONTRACT_SQL),
    "report_summary": (reports.report_summary, sql.REPORT_SUMMARY_SQL),
    "report_count": (reports.report_count, sql.REPORT_COUNT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_query_matches_sql(spark, request, name, tables):
    source_dir = request.getfixturevalue(tables)
    job, statement = CASES[name]
    assert_same_rows(job(spark, source_dir), source_dir, statement) >= 0
