"""SQL statements of what the planning jobs return, in the style of ``sql_equivalents``; tests compare both."""

from __future__ import annotations

from demandlake.operators.sql_equivalents import GOLD_CTES, ORDER_TYPES, PLANTS, SERVED, erp_date, plain_decimal, with_ctes

_OTHERS = ["MANDT", "MATNR", "WERKS", "PSTYV", "ABGRU", "KWMENG", "VRKME", "MEINS", "NETPR", "NETWR", "WAERK", "PRCTR", "ARKTX", "EKGRP"]
VERSION_ORDER = f"{erp_date('AEDAT')} DESC NULLS LAST, " + ", ".join(f"{c} ASC NULLS LAST" for c in [*_OTHERS, "AEDAT"])


def current_orders(day: str | None = None) -> list[str]:
    """The order tables with each header, line and item once, items as known on ``day``."""
    known = f"WHERE {erp_date('AEDAT')} IS NULL OR {erp_date('AEDAT')} <= {day}" if day else ""
    return ["vbak AS (SELECT DISTINCT * FROM main.vbak)", "vbep AS (SELECT DISTINCT * FROM main.vbep)", f"""vbap AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY VBELN, POSNR ORDER BY {VERSION_ORDER}) AS rn
                              FROM main.vbap {known}) WHERE rn = 1)"""]


INCREMENTAL_DEMAND_REFRESH_SQL = with_ctes(current_orders() + GOLD_CTES, f"SELECT {SERVED} FROM report")


def demand_known_on(day: str) -> str:
    return with_ctes(current_orders(f"DATE '{day}'") + GOLD_CTES, f"""
SELECT DATE '{day}' AS known_on, plant, date_trunc('month', delivery_date)::DATE AS month,
       count(DISTINCT (order_number, order_item))::BIGINT AS items, sum(quantity_base_uom)::BIGINT AS quantity_base_uom
FROM report GROUP BY ALL""")


MONTHLY = """monthly AS (
  SELECT "KEY", date_trunc('month', delivery_date)::DATE AS month, coalesce(sum(quantity_base_uom), 0)::BIGINT AS q
  FROM report WHERE "KEY" IS NOT NULL GROUP BY ALL)"""
GRID = """grid AS (
  SELECT k."KEY", m.month::DATE AS month, coalesce(d.q, 0) AS q
  FROM (SELECT DISTINCT "KEY" FROM monthly) k
  CROSS JOIN generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) m(month)
  LEFT JOIN monthly d ON d."KEY" = k."KEY" AND d.month = m.month::DATE)"""

BASELINE_FORECAST_SQL = with_ctes(GOLD_CTES + [MONTHLY, GRID, """means AS (
  SELECT "KEY", sum(q) FILTER (month BETWEEN DATE '2024-01-01' AND DATE '2024-12-01') AS trial,
         sum(q) FILTER (month BETWEEN DATE '2024-07-01' AND DATE '2025-06-01') AS final
  FROM grid GROUP BY "KEY")""", """pairs AS (
  SELECT g."KEY", g.month, g.q, y.q AS last_year, trial, final
  FROM grid g JOIN grid y ON y."KEY" = g."KEY" AND y.month = (g.month - INTERVAL 1 YEAR)::DATE
  JOIN means ON means."KEY" = g."KEY" WHERE g.month >= DATE '2025-01-01')""", """methods AS (
  SELECT "KEY", CASE WHEN sum(abs(12 * q - trial)) < sum(abs(12 * q - 12 * last_year)) THEN 'mean_12' ELSE 'last_year' END AS method
  FROM pairs WHERE month < DATE '2025-07-01' GROUP BY "KEY")"""], """
SELECT p."KEY", month, method,
       (CASE method WHEN 'mean_12' THEN (final * 1000 + 6)::HUGEINT // 12 ELSE last_year * 1000 END / 1000)::DECIMAL(28,3) AS forecast,
       q::BIGINT AS actual
FROM pairs p JOIN methods ON methods."KEY" = p."KEY" WHERE month >= DATE '2025-07-01'""")

SERIES_DEMAND_CLASSES_SQL = with_ctes(GOLD_CTES + [MONTHLY, GRID, """active AS (
  SELECT "KEY", count(*) FILTER (q > 0) AS n, sum(q) FILTER (q > 0) AS s, sum(q::HUGEINT * q) FILTER (q > 0) AS s2
  FROM grid WHERE month BETWEEN DATE '2023-07-01' AND DATE '2025-06-01' GROUP BY "KEY")""", """worth AS (
  SELECT "KEY", coalesce(sum(quantity_base_uom::DECIMAL(19,0) * unit_price) FILTER (delivery_date BETWEEN DATE '2023-07-01' AND DATE '2025-06-30'), 0)::DECIMAL(38,4) AS value
  FROM report WHERE "KEY" IS NOT NULL GROUP BY "KEY")""", """ranked AS (
  SELECT *, sum(value) OVER (ORDER BY value DESC, "KEY") - value AS before, sum(value) OVER () AS total FROM worth)"""], """
SELECT r."KEY", n::BIGINT AS active_months, (n * s2 - s * s)::DOUBLE / (s * s)::DOUBLE AS variation,
       CASE WHEN n = 0 THEN 'none' WHEN 2400 < 132 * n AND 100 * n * s2 < 149 * s * s THEN 'smooth' WHEN 2400 < 132 * n THEN 'erratic'
            WHEN 100 * n * s2 < 149 * s * s THEN 'intermittent' ELSE 'lumpy' END AS pattern, value,
       CASE WHEN before * 100 < total * 80 THEN 'A' WHEN before * 100 < total * 95 THEN 'B' ELSE 'C' END AS value_class
FROM ranked r JOIN active a USING ("KEY")""")

# The organisation valid on an order's date is looked up row by row here.
SEGMENT_DEMAND_RESTATED_SQL = with_ctes([c.replace("SELECT s.order_number,", "SELECT s.order_date, s.order_number,") for c in GOLD_CTES] + [f"""centres AS (
  SELECT DISTINCT PRCTR, NPRCTR, ABTEI, {erp_date('DATAB')} AS f, {erp_date('DATBI')} AS t FROM cepc WHERE SPRAS = 'P')""", """past AS (
  SELECT profit_center, order_date, NPRCTR AS segment, ABTEI AS department FROM (
    SELECT *, row_number() OVER (PARTITION BY profit_center, order_date ORDER BY f DESC, t DESC, NPRCTR ASC NULLS LAST, ABTEI ASC NULLS LAST) AS rn
    FROM (SELECT DISTINCT profit_center, order_date FROM converted) d JOIN centres c ON c.PRCTR = d.profit_center AND d.order_date BETWEEN f AND t)
  WHERE rn = 1)""", """counted AS (
  SELECT segment_profit_center AS segment, delivery_date, 1 AS c, quantity_base_uom AS cq, 0 AS h, 0 AS hq
  FROM converted WHERE segment_profit_center IS NOT NULL AND department IS NOT NULL
  UNION ALL
  SELECT segment, delivery_date, 0, 0, 1, quantity_base_uom
  FROM converted x JOIN past p ON p.profit_center = x.profit_center AND p.order_date = x.order_date
  WHERE p.segment IS NOT NULL AND p.department IS NOT NULL)"""], """
SELECT segment, date_trunc('month', delivery_date)::DATE AS month, sum(c)::BIGINT AS current_rows, coalesce(sum(cq), 0)::BIGINT AS current_quantity,
       sum(h)::BIGINT AS historic_rows, coalesce(sum(hq), 0)::BIGINT AS historic_quantity
FROM counted GROUP BY ALL""")

# Report rows are counted from the report itself, by order and item; equal items share them.
REPORT_RECONCILIATION_SQL = with_ctes(GOLD_CTES + [f"""judged AS (
  SELECT WERKS AS plant, VBELN, POSNR, {plain_decimal('KWMENG', 3)} AS qty, CASE
    WHEN ABGRU <> '' THEN 'rejected'
    WHEN PSTYV IS NULL OR PSTYV = 'YOPR' THEN 'excluded_category'
    WHEN VBELN NOT IN (SELECT order_number FROM headers) THEN 'no_header'
    WHEN (VBELN, POSNR) NOT IN (SELECT (order_number, order_item) FROM lines) THEN 'no_schedule_line'
    WHEN WERKS IS NULL OR WERKS NOT IN {PLANTS} THEN 'plant_out_of_scope'
    WHEN VBELN NOT IN (SELECT order_number FROM headers WHERE order_type IN {ORDER_TYPES}) THEN 'order_type_out_of_scope'
    WHEN (VBELN, POSNR) NOT IN (SELECT (order_number, order_item) FROM lines WHERE delivery_date IS NOT NULL) THEN 'no_delivery_date'
    WHEN NOT EXISTS (SELECT 1 FROM material_pick m JOIN profit_centers p ON p.profit_center = m.profit_center
                     WHERE m.material_number = v.MATNR AND m.plant = v.WERKS AND segment_profit_center IS NOT NULL AND department IS NOT NULL) THEN 'no_org_structure'
    ELSE 'reported' END AS outcome
  FROM vbap v)""", """per_plant AS (SELECT plant, count(*) AS n FROM report GROUP BY plant)"""], """
SELECT j.plant, outcome, count(*)::BIGINT AS items, sum(qty)::DECIMAL(28,3) AS order_qty,
       CASE outcome WHEN 'reported' THEN any_value(n) ELSE 0 END::BIGINT AS report_rows
FROM judged j LEFT JOIN per_plant r ON r.plant = j.plant GROUP BY j.plant, outcome""")


def _labels(name: str, prefix: str, width: int, *columns: tuple[str, str]) -> str:
    values = " UNION ".join(f"SELECT {c} AS value FROM {t}" for t, c in columns)
    return f"{name} AS (SELECT value, '{prefix}' || printf('%0{width}d', row_number() OVER (ORDER BY value)) AS label FROM (SELECT DISTINCT value FROM ({values}) WHERE value <> ''))"


_MATERIALS = [(t, "MATNR") for t in ("mara", "marc", "makt", "mbew", "mvke", "marm")]
ANONYMIZE_ORDER_EXTRACTS_SQL = with_ctes([
    _labels("o", "ORD-", 9, ("vbak", "VBELN"), ("vbap", "VBELN"), ("vbep", "VBELN")), _labels("c", "CUST-", 4, ("vbak", "KUNNR")),
    _labels("m", "MAT-", 6, *_MATERIALS), _labels("w", "PLNT-", 2, ("marc", "WERKS"), ("mbew", "BWKEY"), ("mvke", "DWERK")),
    _labels("p", "PC-", 4, ("cepc", "PRCTR")), _labels("s", "SORG-", 2, ("mvke", "VKORG")),
    "h AS (SELECT DISTINCT VBELN, KUNNR, VKORG FROM vbak)"], """
SELECT o.label AS VBELN, v.POSNR, c.label AS KUNNR, s.label AS VKORG, m.label AS MATNR, w.label AS WERKS, p.label AS PRCTR,
       'Product ' || m.label AS ARKTX, v.KWMENG
FROM vbap v LEFT JOIN h ON h.VBELN = v.VBELN LEFT JOIN o ON o.value = v.VBELN LEFT JOIN c ON c.value = h.KUNNR LEFT JOIN s ON s.value = h.VKORG
LEFT JOIN m ON m.value = v.MATNR LEFT JOIN w ON w.value = v.WERKS LEFT JOIN p ON p.value = v.PRCTR""")
