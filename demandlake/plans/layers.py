"""Jobs for the silver and gold building blocks, one per operator.

Each reads the raw tables of ``source_dir`` and returns one DataFrame.  Jobs
whose result is a stored layer table write it to the session's warehouse
(replacing the earlier version), log their quality checks, and return the
stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.contracts import INGESTED_AT, SOURCE_FILE, VBAK, VBAP
from demandlake.functions.formatting import digits_as_integer, erp_date_text, zero_pad
from demandlake.functions.keys import business_key as business_key_expr
from demandlake.functions.parsing import parse_decimal as parse_decimal_expr
from demandlake.functions.parsing import parse_erp_date as parse_erp_date_expr
from demandlake.operators import conform, gold, quality
from demandlake.operators.dedupe import dedupe_by_key as dedupe_rows
from demandlake.operators.projection import contract_projection as project_contract
from demandlake.operators.projection import stamp_lineage as stamp_rows
from demandlake.plans.context import raw_tables, report, scoped_orders, silver_tables, warehouse
from demandlake.plans.params import RunParameters, resolve
from demandlake.session import shared_clustering
from demandlake.sources.raw import read_raw

LINE_KEY = ["order_number", "order_item", "schedule_line"]


def store_and_check(spark: SparkSession, df: DataFrame, layer: str, table: str, checks, params: RunParameters,
                    cluster_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the table's next version, log ``checks`` on the stored rows, return the stored table."""
    store = warehouse(spark)
    store.overwrite(df, layer, table, cluster_by)
    stored = store.read(layer, table)
    if checks:
        results = quality.run_checks(stored, f"{layer}.{table}", checks)
        store.append(quality.stamp_results(results, quality.run_id_of(params.run_ts)), "silver", "_dq_log")
    return stored


# Conformance ---------------------------------------------------------------------------------------


def conform_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform.conform_order_headers(raw_tables(spark, source_dir)["vbak"])


def conform_schedule_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform.conform_schedule_lines(raw_tables(spark, source_dir)["vbep"])


def conform_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform.conform_order_items(raw_tables(spark, source_dir)["vbap"])


def material_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform.material_descriptions(raw_tables(spark, source_dir)["makt"])


def valid_as_of(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    p = resolve(spark, params)
    return conform.valid_as_of(raw_tables(spark, source_dir)["cepc"], p.as_of)


def contract_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order headers reduced to their declared columns, by name and in declared order."""
    return project_contract(read_raw(spark, source_dir, "vbak", declared_layout=False), VBAK)


def stamp_lineage(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """Order items with their declared columns, the run's ingest time and each row's source file name."""
    p = resolve(spark, params)
    stamped = stamp_rows(read_raw(spark, source_dir, "vbap", declared_layout=False),
                         p.run_ts.isoformat(timespec="seconds"))
    return project_contract(stamped, VBAP, keep=(INGESTED_AT, SOURCE_FILE))


def dedupe_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One material-master row per material, by a total order of the declared columns."""
    mara = raw_tables(spark, source_dir)["mara"]
    declared = ["MANDT", "MATNR", "MEINS", "MATKL", "MTART", "SPART"]
    return dedupe_rows(mara.select(*declared), ["MATNR"], ["MANDT", "MEINS", "MATKL", "MTART", "SPART"])


# Silver tables (stored) ----------------------------------------------------------------------------


def silver_orders(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    p = resolve(spark, params)
    with shared_clustering(spark):
        return store_and_check(spark, silver_tables(spark, source_dir, p).orders, "silver", "orders", [], p)


def silver_materials(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    p = resolve(spark, params)
    checks = [quality.not_null("material_number"), quality.not_null("plant"),
              quality.unique("material_number", "plant")]
    return store_and_check(spark, silver_tables(spark, source_dir, p).materials, "silver", "materials", checks, p)


def silver_valuation(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    p = resolve(spark, params)
    checks = [quality.not_null("material_number"), quality.not_null("plant")]
    return store_and_check(spark, silver_tables(spark, source_dir, p).valuation, "silver", "valuation", checks, p)


def silver_uom_conversion(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    p = resolve(spark, params)
    return store_and_check(spark, silver_tables(spark, source_dir, p).uom_conversion, "silver", "uom_conversion",
                           [], p)


def silver_profit_centers(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    p = resolve(spark, params)
    checks = [quality.not_null("profit_center"), quality.not_null("segment_profit_center")]
    return store_and_check(spark, silver_tables(spark, source_dir, p).profit_centers, "silver", "profit_centers",
                           checks, p)


# Gold building blocks -------------------------------------------------------------------------------


def scope_orders(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    return scoped_orders(spark, source_dir, params)


def _attached(spark: SparkSession, source_dir: str, params: RunParameters | None, tables=None) -> DataFrame:
    p = resolve(spark, params)
    tables = tables or silver_tables(spark, source_dir, p)
    return gold.attach_master_data(gold.scope_orders(tables.orders, p.plants, p.order_types),
                                   gold.master_data_at(tables, p.plants))


def attach_base_uom(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    return _attached(spark, source_dir, params).select(*LINE_KEY, "material_number", "plant", "item_base_uom",
                                                       "base_uom")


def attach_material_attrs(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    return _attached(spark, source_dir, params).select(
        *LINE_KEY, "material_number", "plant", "mrp_controller", "profit_center", "purchasing_group", "base_uom",
        "material_description",
    )


def attach_valuation(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    return _attached(spark, source_dir, params).select(*LINE_KEY, "material_number", "plant", "unit_price",
                                                       "valuation_class")


def attach_profit_center(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    return _attached(spark, source_dir, params).select(*LINE_KEY, "profit_center", "segment_profit_center",
                                                       "department")


def require_org_structure(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    return gold.require_org_structure(_attached(spark, source_dir, params)).select(
        *LINE_KEY, "profit_center", "segment_profit_center", "department"
    )


def _converted(spark: SparkSession, source_dir: str, params: RunParameters | None) -> DataFrame:
    p = resolve(spark, params)
    tables = silver_tables(spark, source_dir, p)
    attached = _attached(spark, source_dir, p, tables)
    return gold.with_base_quantity(gold.attach_uom_ratios(attached, tables.uom_conversion))


def attach_uom_factor(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    p = resolve(spark, params)
    tables = silver_tables(spark, source_dir, p)
    scoped = gold.scope_orders(tables.orders, p.plants, p.order_types)
    return gold.attach_uom_ratios(scoped, tables.uom_conversion).select(
        *LINE_KEY, "material_number", "sales_uom_vbap", "numerator", "denominator"
    )


def to_base_uom(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    return _converted(spark, source_dir, params).select(
        *LINE_KEY, "material_number", "order_qty", "sales_uom_vbap", "base_uom", "numerator", "denominator",
        "quantity_base_uom",
    )


def business_key(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    return _attached(spark, source_dir, params).select(
        *LINE_KEY, "segment_profit_center", "plant", "material_number",
        business_key_expr("segment_profit_center", "plant", "material_number").alias("KEY"),
    )


def surrogate_key(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    orders = silver_tables(spark, source_dir, params).orders
    return orders.select(*LINE_KEY, gold.surrogate_key(*LINE_KEY).alias("sk_demand"))


def demand_report(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """The flagship report, written as ``gold.demand_rpt`` with its eight checks logged."""
    p = resolve(spark, params)
    rows = report(spark, source_dir, p)
    return store_and_check(spark, rows, "gold", "demand_rpt", quality.gold_checks(), p, cluster_by=("plant", "KEY"))


# Parsing and formatting audits ------------------------------------------------------------------------


def parse_erp_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw delivery-date text, its parsed date and how many schedule lines carry it."""
    vbep = raw_tables(spark, source_dir)["vbep"]
    return vbep.groupBy(F.col("EDATU").alias("raw")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw", parse_erp_date_expr("raw").alias("parsed"), "rows"
    )


def parse_decimal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw ordered-quantity text, its ``decimal(18,3)`` value and how many items carry it."""
    vbap = raw_tables(spark, source_dir)["vbap"]
    return vbap.groupBy(F.col("KWMENG").alias("raw")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw", parse_decimal_expr("raw", 3).alias("parsed"), "rows"
    )


def format_erp_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """First schedule lines rendered back to ERP text: ``yyyyMMdd`` dates and six-digit item numbers."""
    vbep = raw_tables(spark, source_dir)["vbep"]
    lines = vbep.where(F.col("ETENR") == "0001").withColumn("__date", parse_erp_date_expr("EDATU"))
    return lines.where(F.col("__date").isNotNull()).select(
        F.col("VBELN").alias("order_number"),
        F.col("POSNR").alias("order_item"),
        erp_date_text("__date").alias("edatu"),
        zero_pad(digits_as_integer("POSNR"), 6).alias("posnr"),
    )

