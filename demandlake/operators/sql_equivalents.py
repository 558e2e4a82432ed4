"""Plain SQL statements of what the silver and gold queries return.

They restate each query's meaning in ANSI-style SQL over the raw tables,
registered as views under their table names (``vbak``, ``vbap`` ...), with
the report parameters pinned (plants PLNT-01..06, order types A..C, as-of day
2025-06-30, run time 2025-06-30T06:00:00).  Tests run them in an embedded SQL
engine and compare results with the DataFrame plans, so a regression in either
shows up as a difference.  Unit conversion is written in exact integer
arithmetic so that no engine-specific decimal typing is involved.
"""

from __future__ import annotations

AS_OF = "DATE '2025-06-30'"
RUN_TS = "'2025-06-30T06:00:00'"
PLANTS = "('PLNT-01','PLNT-02','PLNT-03','PLNT-04','PLNT-05','PLNT-06')"
ORDER_TYPES = "('ORD-TYPE-A','ORD-TYPE-B','ORD-TYPE-C')"


def erp_date(c: str) -> str:
    """yyyyMMdd text of exactly eight digits forming a real day, else NULL."""
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN try_strptime({c}, '%Y%m%d')::DATE END)"


def plain_decimal(c: str, scale: int, precision: int = 18) -> str:
    """Plain numeral (optional sign, digits, optional dot and fraction) rounded half-up, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST({c} AS DECIMAL({precision},{scale})) END)"
    )


HEADERS = f"""headers AS (
  SELECT VBELN AS order_number, {erp_date('ERDAT')} AS order_date, AUART AS order_type, VKORG AS sales_org,
         VTWEG AS distribution_channel, SPART AS division, {plain_decimal('NETWR', 2)} AS header_net_value,
         WAERK AS currency, KUNNR AS customer_number, BSTNK AS customer_po
  FROM vbak)"""

LINES = f"""lines AS (
  SELECT VBELN AS order_number, POSNR AS order_item, ETENR AS schedule_line, {erp_date('EDATU')} AS delivery_date,
         {plain_decimal('BMENG', 3)} AS confirmed_qty, VRKME AS sales_uom, MEINS AS base_uom
  FROM vbep WHERE ETENR = '0001')"""

ITEMS = f"""items AS (
  SELECT VBELN AS order_number, POSNR AS order_item, MATNR AS material_number, WERKS AS plant,
         PSTYV AS item_category, {plain_decimal('KWMENG', 3)} AS order_qty, VRKME AS sales_uom_vbap,
         MEINS AS item_base_uom, {plain_decimal('NETPR', 2)} AS net_price, {plain_decimal('NETWR', 2)} AS net_value,
         WAERK AS item_currency, PRCTR AS profit_center, ARKTX AS item_description, EKGRP AS purchasing_group
  FROM vbap
  WHERE (ABGRU IS NULL OR ABGRU = '') AND PSTYV IS NOT NULL AND PSTYV <> 'YOPR')"""

ORDERS = """orders AS (
  SELECT h.order_number, i.order_item, h.order_date, h.order_type, h.sales_org, h.distribution_channel, h.division,
         h.header_net_value, h.currency, h.customer_number, h.customer_po, l.schedule_line, l.delivery_date,
         l.confirmed_qty, l.sales_uom, i.material_number, i.plant, i.item_category, i.order_qty, i.sales_uom_vbap,
         i.net_price, i.net_value, i.item_currency, i.profit_center, i.item_description, i.purchasing_group,
         coalesce(i.item_base_uom, l.base_uom) AS base_uom
  FROM headers h
  JOIN lines l ON l.order_number = h.order_number
  JOIN items i ON i.order_number = l.order_number AND i.order_item = l.order_item)"""

DESCRIPTIONS = """descriptions AS (
  SELECT MATNR AS material_number, MAKTX AS material_description FROM makt WHERE SPRAS = 'E')"""

MATERIALS = """materials AS (
  SELECT c.MATNR AS material_number, c.WERKS AS plant, c.DISPO AS mrp_controller, c.PRCTR AS profit_center,
         c.EKGRP AS purchasing_group, c.DISMM AS mrp_type, a.MEINS AS base_uom, a.MATKL AS material_group,
         a.MTART AS material_type, d.material_description
  FROM marc c
  LEFT JOIN mara a ON a.MATNR = c.MATNR
  LEFT JOIN descriptions d ON d.material_number = c.MATNR)"""

VALUATION = f"""valuation AS (
  SELECT MATNR AS material_number, BWKEY AS plant, {plain_decimal('VERPR', 4)} AS moving_avg_price,
         {plain_decimal('STPRS', 4)} AS standard_price, BKLAS AS valuation_class, VPRSV AS price_control
  FROM mbew)"""

UOM = f"""uom AS (
  SELECT * FROM (
    SELECT MATNR AS material_number, MEINH AS alt_uom, {plain_decimal('UMREZ', 6)} AS numerator,
           {plain_decimal('UMREN', 6)} AS denominator
    FROM marm) WHERE denominator > 0)"""

VALID_CEPC = f"""valid_cepc AS (
  SELECT MANDT, PRCTR, DATBI, KOKRS, DATAB, ABTEI, NPRCTR, SPRAS FROM cepc
  WHERE {erp_date('DATAB')} <= {AS_OF} AND {AS_OF} <= {erp_date('DATBI')})"""

PROFIT_CENTERS = f"""profit_centers AS (
  SELECT profit_center, segment_profit_center, department, valid_from, valid_to FROM (
    SELECT PRCTR AS profit_center, NPRCTR AS segment_profit_center, ABTEI AS department,
           {erp_date('DATAB')} AS valid_from, {erp_date('DATBI')} AS valid_to,
           row_number() OVER (PARTITION BY PRCTR ORDER BY {erp_date('DATAB')} DESC NULLS LAST,
                              {erp_date('DATBI')} DESC NULLS LAST, NPRCTR ASC NULLS LAST, ABTEI ASC NULLS LAST) AS rn
    FROM valid_cepc WHERE SPRAS = 'P') WHERE rn = 1)"""

SCOPED = f"""scoped AS (
  SELECT * FROM orders WHERE plant IN {PLANTS} AND order_type IN {ORDER_TYPES} AND delivery_date IS NOT NULL)"""

MATERIAL_PICK = """material_pick AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY material_number, plant ORDER BY mrp_controller ASC NULLS LAST,
           profit_center ASC NULLS LAST, purchasing_group ASC NULLS LAST, mrp_type ASC NULLS LAST,
           base_uom ASC NULLS LAST, material_group ASC NULLS LAST, material_type ASC NULLS LAST,
           material_description ASC NULLS LAST) AS rn
    FROM materials) WHERE rn = 1)"""

VALUATION_PICK = """valuation_pick AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY material_number, plant ORDER BY moving_avg_price ASC NULLS LAST,
           standard_price ASC NULLS LAST, valuation_class ASC NULLS LAST, price_control ASC NULLS LAST) AS rn
    FROM valuation) WHERE rn = 1)"""

ENRICHED = """enriched AS (
  SELECT s.order_number, s.order_item, s.schedule_line, s.delivery_date, s.material_number, s.plant,
         s.item_category, s.order_qty, s.sales_uom_vbap, s.order_type, s.sales_org, s.distribution_channel,
         s.customer_number, s.base_uom AS item_base_uom,
         m.mrp_controller, m.profit_center, m.purchasing_group, m.base_uom, m.material_description,
         v.moving_avg_price AS unit_price, v.valuation_class, p.segment_profit_center, p.department
  FROM scoped s
  LEFT JOIN material_pick m ON m.material_number = s.material_number AND m.plant = s.plant
  LEFT JOIN valuation_pick v ON v.material_number = s.material_number AND v.plant = s.plant
  LEFT JOIN profit_centers p ON p.profit_center = m.profit_center)"""

# Exact rational conversion: q = qty*10^3, n = num*10^6, d = den*10^6 (d > 0).  For |x| = |q*n/d|/10^3,
# floor(|x|*10^6 + 1/2) rounds half-up to six places; adding 500 and dividing by 10^6 rounds half-up to
# three places and truncates; the sign is restored afterwards.
_QN = "((e.order_qty * 1000)::HUGEINT * (u.numerator * 1000000)::HUGEINT)"
_D = "((u.denominator * 1000000)::HUGEINT)"
CONVERTED_QTY = (
    f"(CASE WHEN e.order_qty IS NOT NULL AND u.numerator IS NOT NULL AND u.denominator IS NOT NULL THEN "
    f"(CASE WHEN {_QN} < 0 THEN -1 ELSE 1 END) * (((2000 * abs({_QN}) + {_D}) // (2 * {_D}) + 500) // 1000000) END)"
)
BASE_QTY = (
    "(CASE WHEN e.sales_uom_vbap = e.base_uom THEN trunc(e.order_qty)::BIGINT "
    f"ELSE coalesce({CONVERTED_QTY}, trunc(e.order_qty))::BIGINT END)"
)

CONVERTED = f"""converted AS (
  SELECT e.*, u.numerator, u.denominator, {BASE_QTY} AS quantity_base_uom
  FROM enriched e
  LEFT JOIN uom u ON u.material_number = e.material_number AND u.alt_uom = e.sales_uom_vbap)"""

REPORT = f"""report AS (
  SELECT md5(concat_ws('|', order_number, order_item, schedule_line)) AS sk_demand, order_number, order_item,
         schedule_line, delivery_date, material_number, plant, item_category, mrp_controller, profit_center,
         segment_profit_center, department, purchasing_group, base_uom, sales_uom_vbap AS sales_uom,
         quantity_base_uom, order_qty, material_description, unit_price, valuation_class, order_type, sales_org,
         distribution_channel, customer_number,
         coalesce(segment_profit_center, '') || plant || material_number AS "KEY", {RUN_TS} AS _processed_at
  FROM converted
  WHERE segment_profit_center IS NOT NULL AND department IS NOT NULL)"""

SILVER_CTES = [HEADERS, LINES, ITEMS, ORDERS, DESCRIPTIONS, MATERIALS, VALUATION, UOM, VALID_CEPC, PROFIT_CENTERS]
GOLD_CTES = SILVER_CTES + [SCOPED, MATERIAL_PICK, VALUATION_PICK, ENRICHED, CONVERTED, REPORT]


def with_ctes(ctes: list[str], body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body


SERVED = (
    "sk_demand, order_number, order_item, schedule_line, delivery_date, material_number, plant, item_category, "
    "mrp_controller, profit_center, segment_profit_center, department, purchasing_group, base_uom, sales_uom, "
    "quantity_base_uom, order_qty, material_description, unit_price, valuation_class, order_type, sales_org, "
    'distribution_channel, customer_number, "KEY"'
)

CONFORM_ORDER_HEADERS_SQL = with_ctes([HEADERS], "SELECT * FROM headers")
CONFORM_SCHEDULE_LINES_SQL = with_ctes([LINES], "SELECT * FROM lines")
CONFORM_ORDER_ITEMS_SQL = with_ctes([ITEMS], "SELECT * FROM items")
SILVER_ORDERS_SQL = with_ctes(SILVER_CTES, "SELECT * FROM orders")
MATERIAL_DESCRIPTIONS_SQL = with_ctes([DESCRIPTIONS], "SELECT * FROM descriptions")
SILVER_MATERIALS_SQL = with_ctes(SILVER_CTES, "SELECT * FROM materials")
SILVER_VALUATION_SQL = with_ctes([VALUATION], "SELECT * FROM valuation")
SILVER_UOM_CONVERSION_SQL = with_ctes([UOM], "SELECT * FROM uom")
VALID_AS_OF_SQL = with_ctes([VALID_CEPC], "SELECT * FROM valid_cepc")
SILVER_PROFIT_CENTERS_SQL = with_ctes(SILVER_CTES, "SELECT * FROM profit_centers")
SCOPE_ORDERS_SQL = with_ctes(GOLD_CTES, "SELECT * FROM scoped")
ATTACH_BASE_UOM_SQL = with_ctes(
    GOLD_CTES,
    "SELECT order_number, order_item, schedule_line, material_number, plant, item_base_uom, base_uom FROM enriched",
)
ATTACH_MATERIAL_ATTRS_SQL = with_ctes(
    GOLD_CTES,
    "SELECT order_number, order_item, schedule_line, material_number, plant, mrp_controller, profit_center, "
    "purchasing_group, base_uom, material_description FROM enriched",
)
ATTACH_VALUATION_SQL = with_ctes(
    GOLD_CTES,
    "SELECT order_number, order_item, schedule_line, material_number, plant, unit_price, valuation_class "
    "FROM enriched",
)
ATTACH_PROFIT_CENTER_SQL = with_ctes(
    GOLD_CTES,
    "SELECT order_number, order_item, schedule_line, profit_center, segment_profit_center, department FROM enriched",
)
REQUIRE_ORG_STRUCTURE_SQL = with_ctes(
    GOLD_CTES,
    "SELECT order_number, order_item, schedule_line, profit_center, segment_profit_center, department FROM enriched "
    "WHERE segment_profit_center IS NOT NULL AND department IS NOT NULL",
)
ATTACH_UOM_FACTOR_SQL = with_ctes(
    GOLD_CTES,
    "SELECT order_number, order_item, schedule_line, material_number, sales_uom_vbap, numerator, denominator "
    "FROM converted",
)
TO_BASE_UOM_SQL = with_ctes(
    GOLD_CTES,
    "SELECT order_number, order_item, schedule_line, material_number, order_qty, sales_uom_vbap, base_uom, "
    "numerator, denominator, quantity_base_uom FROM converted",
)
BUSINESS_KEY_SQL = with_ctes(
    GOLD_CTES,
    "SELECT order_number, order_item, schedule_line, segment_profit_center, plant, material_number, "
    "coalesce(segment_profit_center, '') || plant || material_number AS \"KEY\" FROM enriched",
)
SURROGATE_KEY_SQL = with_ctes(
    SILVER_CTES,
    "SELECT order_number, order_item, schedule_line, "
    "md5(concat_ws('|', order_number, order_item, schedule_line)) AS sk_demand FROM orders",
)
DEMAND_REPORT_SQL = with_ctes(GOLD_CTES, "SELECT * FROM report")
REPORT_CONTRACT_SQL = with_ctes(GOLD_CTES, f"SELECT {SERVED} FROM report")
REPORT_SUMMARY_SQL = with_ctes(
    GOLD_CTES,
    "SELECT count(*)::BIGINT AS row_count, count(DISTINCT coalesce(\"KEY\", chr(0)))::BIGINT AS distinct_keys, "
    "min(delivery_date) AS min_delivery_date, max(delivery_date) AS max_delivery_date FROM report",
)
REPORT_COUNT_SQL = with_ctes(
    GOLD_CTES, "SELECT count(*)::BIGINT AS total FROM report WHERE plant = 'PLNT-01' AND order_type = 'ORD-TYPE-A'"
)


# Parsing, formatting and storage ---------------------------------------------------------------------

PARSE_ERP_DATE_SQL = f"SELECT EDATU AS raw, {erp_date('EDATU')} AS parsed, count(*)::BIGINT AS rows FROM vbep GROUP BY EDATU"
PARSE_DECIMAL_SQL = (
    f"SELECT KWMENG AS raw, {plain_decimal('KWMENG', 3)} AS parsed, count(*)::BIGINT AS rows FROM vbap GROUP BY KWMENG"
)
FORMAT_ERP_VALUES_SQL = f"""
SELECT VBELN AS order_number, POSNR AS order_item, strftime(d, '%Y%m%d') AS edatu,
       CASE WHEN regexp_full_match(POSNR, '[0-9]+') THEN printf('%06d', TRY_CAST(POSNR AS BIGINT)) END AS posnr
FROM (SELECT *, {erp_date('EDATU')} AS d FROM vbep WHERE ETENR = '0001') WHERE d IS NOT NULL"""
DEDUPE_BY_KEY_SQL = """
SELECT MANDT, MATNR, MEINS, MATKL, MTART, SPART FROM (
  SELECT *, row_number() OVER (PARTITION BY MATNR ORDER BY MANDT NULLS LAST, MEINS NULLS LAST, MATKL NULLS LAST,
                               MTART NULLS LAST, SPART NULLS LAST) AS rn
  FROM mara) WHERE rn = 1"""
VBAK_DECLARED = "MANDT, VBELN, ERDAT, AUART, VKORG, VTWEG, SPART, NETWR, WAERK, KUNNR, BSTNK"
CONTRACT_PROJECTION_SQL = f"SELECT {VBAK_DECLARED} FROM vbak"
OVERWRITE_TABLE_SQL = CONTRACT_PROJECTION_SQL
APPEND_TABLE_SQL = (
    f"SELECT {VBAK_DECLARED}, CASE WHEN coalesce(starts_with(ERDAT, '2023'), false) THEN NULL ELSE AEDAT END AS AEDAT "
    "FROM vbak"
)
CSV_EXPORT_SQL = (
    "SELECT coalesce(MANDT, '') AS MANDT, coalesce(MATNR, '') AS MATNR, coalesce(SPRAS, '') AS SPRAS, "
    "coalesce(MAKTX, '') AS MAKTX, coalesce(MAKTG, '') AS MAKTG FROM makt"
)
STAMP_LINEAGE_SQL = (
    "SELECT MANDT, VBELN, POSNR, MATNR, WERKS, PSTYV, ABGRU, KWMENG, VRKME, MEINS, NETPR, NETWR, WAERK, PRCTR, ARKTX, "
    f"EKGRP, {RUN_TS} AS _ingested_at, 'vbap.parquet' AS _source_file FROM vbap"
)


# Quality checks ----------------------------------------------------------------------------------------

# Declared keys of the raw tables, for the key checks.
RAW_KEYS = {
    "vbak": ("VBELN",), "vbep": ("VBELN", "POSNR", "ETENR"), "vbap": ("VBELN", "POSNR"), "marc": ("MATNR", "WERKS"),
    "mara": ("MATNR",), "makt": ("MATNR", "SPRAS"), "mbew": ("MATNR", "BWKEY"), "mvke": ("MATNR", "VKORG", "VTWEG"),
    "marm": ("MATNR", "MEINH"), "cepc": ("PRCTR", "DATBI", "KOKRS"),
}


def check_row(table: str, check: str, count_sql: str, source: str) -> str:
    return (
        f"SELECT '{table}' AS \"table\", '{check}' AS \"check\", CASE WHEN n = 0 THEN 'PASS' ELSE 'WARN' END AS status, "
        f"n AS fail_count FROM (SELECT ({count_sql})::BIGINT AS n FROM {source})"
    )


def missing(c: str, allow_empty: bool = False) -> str:
    return f"count(*) FILTER (WHERE {c} IS NULL)" if allow_empty else f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '')"


def surplus(*keys: str) -> str:
    return f"count(*) - count(DISTINCT row({', '.join(keys)}))"


def failing(predicate: str) -> str:
    return f"count(*) FILTER (WHERE NOT ({predicate}))"


def union(rows: list[str]) -> str:
    return "\nUNION ALL\n".join(rows)


BRONZE_ROWS = [
    check_row(f"bronze.{t}", f"not_null:{k}", missing(k), t) for t, keys in RAW_KEYS.items() for k in keys
] + [check_row(f"bronze.{t}", f"unique:{','.join(keys)}", surplus(*keys), t) for t, keys in RAW_KEYS.items()]
ORDER_RULES = [
    check_row("silver.orders", "positive:order_qty", failing("order_qty > 0"), "orders"),
    check_row("silver.orders", "positive:net_price", failing("net_price >= 0"), "orders"),
    check_row("silver.orders", "valid_delivery_date", failing("delivery_date >= DATE '2015-01-01'"), "orders"),
]
SILVER_ROWS = [
    check_row("silver.orders", f"not_null:{c}", missing(c), "orders") for c in ("order_number", "material_number", "plant")
] + ORDER_RULES + [
    check_row("silver.materials", "not_null:material_number", missing("material_number"), "materials"),
    check_row("silver.materials", "not_null:plant", missing("plant"), "materials"),
    check_row("silver.materials", "unique:material_number,plant", surplus("material_number", "plant"), "materials"),
    check_row("silver.valuation", "not_null:material_number", missing("material_number"), "valuation"),
    check_row("silver.valuation", "not_null:plant", missing("plant"), "valuation"),
    check_row("silver.profit_centers", "not_null:profit_center", missing("profit_center"), "profit_centers"),
    check_row("silver.profit_centers", "not_null:segment_profit_center", missing("segment_profit_center"),
              "profit_centers"),
]
GOLD_ROWS = [
    check_row("gold.demand_rpt", "not_null:sk_demand", missing("sk_demand", allow_empty=True), "report"),
    check_row("gold.demand_rpt", "unique:sk_demand", surplus("sk_demand"), "report"),
    check_row("gold.demand_rpt", "not_null:KEY", missing('"KEY"'), "report"),
    check_row("gold.demand_rpt", "not_null:material_number", missing("material_number"), "report"),
    check_row("gold.demand_rpt", "not_null:plant", missing("plant"), "report"),
    check_row("gold.demand_rpt", "not_null:segment_profit_center", missing("segment_profit_center", allow_empty=True),
              "report"),
    check_row("gold.demand_rpt", "positive:quantity_base_uom", failing("quantity_base_uom > 0"), "report"),
    check_row("gold.demand_rpt", "valid_delivery_date", failing("delivery_date >= DATE '2015-01-01'"), "report"),
]

DQ_NOT_NULL_SQL = union([check_row("bronze.vbap", f"not_null:{c}", missing(c), "vbap")
                         for c in ("VBELN", "POSNR", "MATNR", "WERKS")])
DQ_UNIQUE_SQL = union([check_row(f"bronze.{t}", f"unique:{','.join(k)}", surplus(*k), t) for t, k in RAW_KEYS.items()])
DQ_CHECK_SQL = with_ctes(SILVER_CTES, union(ORDER_RULES))
DQ_POSITIVE_SQL = with_ctes(GOLD_CTES, union(ORDER_RULES[:2] + [GOLD_ROWS[6]]))
DQ_DATE_FLOOR_SQL = with_ctes(GOLD_CTES, union([ORDER_RULES[2], GOLD_ROWS[7]]))
DQ_BRONZE_SUITE_SQL = union(BRONZE_ROWS)
DQ_SILVER_SUITE_SQL = with_ctes(SILVER_CTES, union(SILVER_ROWS))
DQ_GOLD_SUITE_SQL = with_ctes(GOLD_CTES, union(GOLD_ROWS))
ALL_SUITES = f"suites AS ({union(BRONZE_ROWS + SILVER_ROWS + GOLD_ROWS)})"
DQ_SUMMARY_SQL = with_ctes(
    GOLD_CTES + [ALL_SUITES],
    "SELECT r.run_id, count(*)::BIGINT AS checks, count(*) FILTER (WHERE status = 'PASS')::BIGINT AS pass_count, "
    "count(*) FILTER (WHERE status = 'WARN')::BIGINT AS warn_count "
    "FROM (VALUES ('20250630T060000Z'), ('20250701T060000Z')) r(run_id), suites GROUP BY r.run_id",
)
DQ_TREND_ACROSS_RUNS_SQL = with_ctes(
    GOLD_CTES + [ALL_SUITES],
    'SELECT "table", "check", fail_count AS previous, fail_count AS latest, 0::BIGINT AS change, status FROM suites',
)


def _count(label: str, source: str) -> str:
    return f"SELECT '{label}' AS \"table\", count(*)::BIGINT AS row_count FROM {source}"


TABLE_ROW_COUNTS_SQL = with_ctes(GOLD_CTES, union(
    [_count(t, t) for t in RAW_KEYS]
    + [_count(f"silver.{t}", s) for t, s in (("orders", "orders"), ("materials", "materials"),
                                              ("valuation", "valuation"), ("uom_conversion", "uom"),
                                              ("profit_centers", "profit_centers"))]
    + [_count("gold.scoped_orders", "scoped"), _count("gold.demand_rpt", "report")]
))
SILVER_REFRESH_SQL = with_ctes(SILVER_CTES, union(
    [_count(f"silver.{t}", s) for t, s in (("orders", "orders"), ("materials", "materials"),
                                           ("valuation", "valuation"), ("uom_conversion", "uom"),
                                           ("profit_centers", "profit_centers"))]
))
GOLD_REFRESH_SQL = REPORT_SUMMARY_SQL


# Report aggregates and audits ------------------------------------------------------------------------

OUTCOMES = f"""outcomes AS (
  SELECT *, CASE WHEN sales_uom_vbap = base_uom THEN 'same_unit'
                 WHEN {CONVERTED_QTY.replace('e.', '').replace('u.', '')} IS NOT NULL THEN 'ratio_found'
                 ELSE 'no_ratio' END AS outcome
  FROM converted WHERE segment_profit_center IS NOT NULL AND department IS NOT NULL)"""
DEMAND_BY_KEY_MONTH_SQL = with_ctes(GOLD_CTES, """
SELECT "KEY", date_trunc('month', delivery_date)::DATE AS month, count(*)::BIGINT AS rows,
       sum(quantity_base_uom)::BIGINT AS quantity_base_uom, sum(order_qty)::DECIMAL(28,3) AS order_qty,
       count(DISTINCT order_number)::BIGINT AS orders
FROM report GROUP BY "KEY", date_trunc('month', delivery_date)::DATE""")
DEMAND_BY_PLANT_ORDER_TYPE_SQL = with_ctes(GOLD_CTES, """
SELECT plant, order_type, count(*)::BIGINT AS rows, count(DISTINCT order_number)::BIGINT AS orders,
       sum(quantity_base_uom)::BIGINT AS quantity_base_uom,
       sum(unit_price * quantity_base_uom) FILTER (WHERE unit_price IS NOT NULL AND quantity_base_uom IS NOT NULL)
         ::DECIMAL(38,4) AS value,
       count(unit_price)::BIGINT AS priced_rows
FROM report GROUP BY plant, order_type""")
TOP_MATERIALS_PER_PLANT_SQL = with_ctes(GOLD_CTES, """
SELECT plant, rank::INTEGER AS rank, material_number, total FROM (
  SELECT plant, material_number, total,
         row_number() OVER (PARTITION BY plant ORDER BY total DESC NULLS LAST, material_number ASC NULLS LAST) AS rank
  FROM (SELECT plant, material_number, sum(quantity_base_uom)::BIGINT AS total FROM report GROUP BY plant, material_number))
WHERE rank <= 10""")
CONVERSION_OUTCOME_COUNTS_SQL = with_ctes(GOLD_CTES + [OUTCOMES], """
SELECT o.outcome, (SELECT count(*) FROM outcomes WHERE outcome = o.outcome)::BIGINT AS row_count
FROM (VALUES ('same_unit'), ('ratio_found'), ('no_ratio')) o(outcome)
UNION ALL SELECT 'no_price', count(*) FILTER (WHERE unit_price IS NULL)::BIGINT FROM outcomes""")
UNIT_CONVERSION_GAPS_SQL = with_ctes(GOLD_CTES + [OUTCOMES], """
SELECT material_number, sales_uom_vbap AS sales_uom, base_uom, count(*)::BIGINT AS rows,
       sum(order_qty)::DECIMAL(28,3) AS order_qty
FROM outcomes WHERE outcome = 'no_ratio' GROUP BY material_number, sales_uom_vbap, base_uom""")
KEY_COLLISION_REPORT_SQL = with_ctes(GOLD_CTES, """
SELECT "KEY", count(DISTINCT row(coalesce(segment_profit_center, ''), plant, material_number))::BIGINT AS triples,
       count(*)::BIGINT AS rows
FROM report GROUP BY "KEY" HAVING count(DISTINCT row(coalesce(segment_profit_center, ''), plant, material_number)) >= 2""")

# Declared columns of the raw tables, for the duplicate audit.
RAW_DECLARED = {
    "vbak": VBAK_DECLARED, "vbep": "MANDT, VBELN, POSNR, ETENR, EDATU, WMENG, BMENG, VRKME, MEINS",
    "vbap": "MANDT, VBELN, POSNR, MATNR, WERKS, PSTYV, ABGRU, KWMENG, VRKME, MEINS, NETPR, NETWR, WAERK, PRCTR, ARKTX, "
            "EKGRP",
    "marc": "MANDT, MATNR, WERKS, DISPO, PRCTR, EKGRP, DISMM", "mara": "MANDT, MATNR, MEINS, MATKL, MTART, SPART",
    "makt": "MANDT, MATNR, SPRAS, MAKTX", "mbew": "MANDT, MATNR, BWKEY, VERPR, STPRS, BKLAS, VPRSV",
    "mvke": "MANDT, MATNR, VKORG, VTWEG, DWERK, VRKME, MVGR2", "marm": "MANDT, MATNR, MEINH, UMREZ, UMREN",
    "cepc": "MANDT, PRCTR, DATBI, KOKRS, DATAB, ABTEI, NPRCTR, SPRAS",
}
DUPLICATE_KEYS_REPORT_SQL = union([
    f"SELECT '{t}' AS \"table\", concat_ws('|', {', '.join(f'coalesce({k}, {chr(39)}{chr(39)})' for k in keys)}) "
    f"AS key_value, count(*)::BIGINT AS copies, count(DISTINCT row({RAW_DECLARED[t]}))::BIGINT AS versions "
    f"FROM {t} GROUP BY {', '.join(keys)} HAVING count(*) > 1"
    for t, keys in RAW_KEYS.items()
])
ORPHAN_ORDER_ITEMS_SQL = """
WITH items AS (
  SELECT DISTINCT VBELN, POSNR, MATNR, WERKS FROM vbap
  WHERE (ABGRU IS NULL OR ABGRU = '') AND PSTYV IS NOT NULL AND PSTYV <> 'YOPR')
SELECT VBELN AS order_number, POSNR AS order_item, 'no_header' AS reason FROM items i
  WHERE NOT EXISTS (SELECT 1 FROM vbak h WHERE h.VBELN = i.VBELN)
UNION
SELECT VBELN, POSNR, 'no_schedule_line' FROM items i
  WHERE NOT EXISTS (SELECT 1 FROM vbep l WHERE l.VBELN = i.VBELN AND l.POSNR = i.POSNR AND l.ETENR = '0001')
UNION
SELECT VBELN, POSNR, 'no_material_plant' FROM items i
  WHERE NOT EXISTS (SELECT 1 FROM marc m WHERE m.MATNR = i.MATNR AND m.WERKS = i.WERKS)"""
PROFIT_CENTER_VALIDITY_CONFLICTS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY PRCTR ORDER BY f, t, NPRCTR NULLS FIRST, KOKRS NULLS FIRST,
                               ABTEI NULLS FIRST, SPRAS NULLS FIRST, MANDT NULLS FIRST, DATAB NULLS FIRST,
                               DATBI NULLS FIRST) AS seq
  FROM (SELECT DISTINCT PRCTR, {erp_date('DATAB')} AS f, {erp_date('DATBI')} AS t, NPRCTR, KOKRS, ABTEI, SPRAS, MANDT,
               DATAB, DATBI
        FROM cepc WHERE SPRAS = 'P') WHERE f IS NOT NULL AND t IS NOT NULL)
SELECT a.PRCTR AS profit_center, a.f AS from_a, a.t AS to_a, a.NPRCTR AS segment_a, b.f AS from_b, b.t AS to_b,
       b.NPRCTR AS segment_b
FROM r a JOIN r b ON a.PRCTR = b.PRCTR AND a.seq < b.seq AND a.f <= b.t AND b.f <= a.t"""


# Pseudonymisation and generation -------------------------------------------------------------------------

MATERIAL_VALUES = (
    "SELECT DISTINCT value FROM (SELECT MATNR AS value FROM mara UNION ALL SELECT MATNR FROM marc "
    "UNION ALL SELECT MATNR FROM makt UNION ALL SELECT MATNR FROM mbew UNION ALL SELECT MATNR FROM mvke "
    "UNION ALL SELECT MATNR FROM marm) WHERE value IS NOT NULL AND value <> ''"
)
KEY_DOMAIN_SQL = MATERIAL_VALUES
MATERIAL_MAP = f"material_map AS (SELECT value, 'MAT-' || printf('%06d', row_number() OVER (ORDER BY value)) AS label FROM ({MATERIAL_VALUES}))"
PLANT_MAP = (
    "plant_map AS (SELECT value, 'PLNT-' || printf('%02d', row_number() OVER (ORDER BY value)) AS label FROM ("
    "SELECT DISTINCT value FROM (SELECT WERKS AS value FROM marc UNION ALL SELECT BWKEY FROM mbew "
    "UNION ALL SELECT DWERK FROM mvke) WHERE value IS NOT NULL AND value <> ''))"
)
PC_MAP = (
    "pc_map AS (SELECT value, 'PC-' || printf('%04d', row_number() OVER (ORDER BY value)) AS label FROM ("
    "SELECT DISTINCT PRCTR AS value FROM cepc WHERE PRCTR IS NOT NULL AND PRCTR <> ''))"
)
BUILD_PSEUDONYM_MAP_SQL = with_ctes([MATERIAL_MAP], "SELECT value, label FROM material_map")
HASH_COLUMN_SQL = (
    "SELECT DISTINCT coalesce(DISPO, '') AS value, CASE WHEN coalesce(DISPO, '') = '' THEN '' "
    "ELSE substr(sha256(coalesce(DISPO, '')), 1, 12) END AS hashed FROM marc"
)
BLANK_COLUMNS_SQL = (
    "SELECT MANDT, PRCTR, DATBI, KOKRS, DATAB, ABTEI, NPRCTR, SPRAS, '' AS VERAK, '' AS VERAK_USER, '' AS NAME1, "
    "'' AS NAME2, '' AS NAME3, '' AS NAME4, '' AS USNAM FROM cepc"
)
GENERIC_DESCRIPTIONS_SQL = with_ctes([MATERIAL_MAP], """
SELECT coalesce(k.MANDT, '') AS MANDT, coalesce(m.label, coalesce(k.MATNR, '')) AS MATNR, coalesce(k.SPRAS, '') AS SPRAS,
       'Product ' || coalesce(m.label, coalesce(k.MATNR, '')) AS MAKTX,
       'Product ' || coalesce(m.label, coalesce(k.MATNR, '')) AS MAKTG
FROM makt k LEFT JOIN material_map m ON m.value = coalesce(k.MATNR, '')""")
APPLY_PSEUDONYM_MAP_SQL = with_ctes([MATERIAL_MAP, PLANT_MAP, PC_MAP], """
SELECT coalesce(c.MANDT, '') AS MANDT, coalesce(mm.label, coalesce(c.MATNR, '')) AS MATNR,
       coalesce(pm.label, coalesce(c.WERKS, '')) AS WERKS,
       CASE WHEN coalesce(c.DISPO, '') = '' THEN '' ELSE substr(sha256(c.DISPO), 1, 12) END AS DISPO,
       coalesce(cm.label, coalesce(c.PRCTR, '')) AS PRCTR, coalesce(c.EKGRP, '') AS EKGRP,
       coalesce(c.DISMM, '') AS DISMM
FROM marc c
LEFT JOIN material_map mm ON mm.value = coalesce(c.MATNR, '')
LEFT JOIN plant_map pm ON pm.value = coalesce(c.WERKS, '')
LEFT JOIN pc_map cm ON cm.value = coalesce(c.PRCTR, '')""")


def _join_count(left: str, right: str, pairs) -> str:
    on = " AND ".join(f"l.{a} = r.{b}" for a, b in pairs)
    usable = " AND ".join(f"l.{a} <> '' AND r.{b} <> ''" for a, b in pairs)
    return f"(SELECT count(*) FROM {left} l JOIN {right} r ON {on} WHERE {usable})"


PSEUDONYM_JOIN_PRESERVATION_SQL = union([
    f"SELECT '{name}' AS \"join\", {_join_count(l, r, p)}::BIGINT AS before, {_join_count(l, r, p)}::BIGINT AS after"
    for name, l, r, p in (
        ("marc_mara", "marc", "mara", (("MATNR", "MATNR"),)),
        ("marc_makt", "marc", "makt", (("MATNR", "MATNR"),)),
        ("marc_mbew", "marc", "mbew", (("MATNR", "MATNR"), ("WERKS", "BWKEY"))),
        ("mvke_marc", "mvke", "marc", (("MATNR", "MATNR"), ("DWERK", "WERKS"))),
        ("marm_mara", "marm", "mara", (("MATNR", "MATNR"),)),
    )
])
VALUED_PAIRS = """pairs AS (
  SELECT DISTINCT MATNR AS material_number, WERKS AS plant FROM marc WHERE MATNR IS NOT NULL AND MATNR <> ''),
valued AS (
  SELECT * FROM pairs p WHERE EXISTS (SELECT 1 FROM mbew b WHERE b.MATNR = p.material_number AND b.BWKEY = p.plant)),
chosen AS (SELECT * FROM valued UNION ALL SELECT * FROM pairs WHERE NOT EXISTS (SELECT 1 FROM valued))"""
VALUED_MATERIAL_PLANTS_SQL = with_ctes([VALUED_PAIRS], "SELECT material_number, plant FROM chosen")


def _first(table: str, keys: tuple[str, ...], columns: tuple[str, ...]) -> str:
    blanked = ", ".join(f"coalesce({c}, '') AS {c}" for c in columns)
    others = ", ".join(c for c in columns if c not in keys)
    return (
        f"{table}_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} "
        f"ORDER BY {others}) AS rn FROM (SELECT {blanked} FROM {table})) WHERE rn = 1)"
    )


ITEM_DEFAULTS_SQL = with_ctes([
    VALUED_PAIRS,
    _first("marc", ("MATNR", "WERKS"), ("MANDT", "MATNR", "WERKS", "DISPO", "PRCTR", "EKGRP", "DISMM")),
    _first("mara", ("MATNR",), ("MANDT", "MATNR", "MEINS", "MATKL", "MTART", "SPART", "ERNAM", "AENAM")),
    _first("mvke", ("MATNR", "DWERK"), ("MANDT", "MATNR", "VKORG", "VTWEG", "DWERK", "VRKME", "MVGR2")),
    _first("mbew", ("MATNR", "BWKEY"), ("MANDT", "MATNR", "BWKEY", "VERPR", "STPRS", "BKLAS", "VPRSV")),
    _first("makt", ("MATNR",), ("MANDT", "MATNR", "SPRAS", "MAKTX", "MAKTG")),
], f"""
SELECT p.material_number, p.plant, coalesce(c.PRCTR, '') AS profit_center, coalesce(c.EKGRP, '') AS purchasing_group,
       coalesce(nullif(a.MEINS, ''), 'ST') AS base_uom,
       coalesce(nullif(v.VRKME, ''), coalesce(nullif(a.MEINS, ''), 'ST')) AS sales_uom,
       coalesce({plain_decimal('b.VERPR', 2)}, 1.00::DECIMAL(18,2)) AS unit_price,
       coalesce(t.MAKTX, 'Product ' || p.material_number) AS description
FROM chosen p
LEFT JOIN marc_first c ON c.MATNR = p.material_number AND c.WERKS = p.plant
LEFT JOIN mara_first a ON a.MATNR = p.material_number
LEFT JOIN mvke_first v ON v.MATNR = p.material_number AND v.DWERK = p.plant
LEFT JOIN mbew_first b ON b.MATNR = p.material_number AND b.BWKEY = p.plant
LEFT JOIN makt_first t ON t.MATNR = p.material_number""")

DEMAND_BY_KEY_WEEK_SQL = with_ctes(GOLD_CTES, """
SELECT "KEY", date_trunc('week', delivery_date)::DATE AS week, count(*)::BIGINT AS rows,
       sum(quantity_base_uom)::BIGINT AS quantity_base_uom, sum(order_qty)::DECIMAL(28,3) AS order_qty,
       count(DISTINCT order_number)::BIGINT AS orders
FROM report GROUP BY "KEY", date_trunc('week', delivery_date)::DATE""")
ORDER_LEAD_TIMES_SQL = with_ctes(GOLD_CTES, """
SELECT plant, order_type, count(days)::BIGINT AS lines, min(days)::INTEGER AS min_days,
       round(avg(days), 2)::DOUBLE AS avg_days, max(days)::INTEGER AS max_days, (count(*) - count(days))::BIGINT AS left_out
FROM (SELECT *, CASE WHEN delivery_date >= DATE '2015-01-01' AND delivery_date >= order_date
                     THEN delivery_date - order_date END AS days FROM scoped)
GROUP BY plant, order_type""")
CUSTOMER_DEMAND_CONCENTRATION_SQL = with_ctes(GOLD_CTES, """
SELECT c.plant, c.rank::INTEGER AS rank, c.customer_number, c.quantity_base_uom,
       CASE WHEN t.plant_quantity <> 0 THEN round(c.quantity_base_uom::DOUBLE / t.plant_quantity, 6) END AS share
FROM (SELECT plant, customer_number, quantity_base_uom,
             row_number() OVER (PARTITION BY plant ORDER BY quantity_base_uom DESC NULLS LAST,
                                customer_number ASC NULLS LAST) AS rank
      FROM (SELECT plant, customer_number, sum(quantity_base_uom)::BIGINT AS quantity_base_uom
            FROM report WHERE trim(customer_number) <> '' GROUP BY plant, customer_number)) c
JOIN (SELECT plant, sum(quantity_base_uom)::BIGINT AS plant_quantity FROM report GROUP BY plant) t
  ON t.plant = c.plant
WHERE c.rank <= 5""")
