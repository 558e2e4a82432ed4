"""Jobs that serve, aggregate and audit the demand report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.operators import analytics, audits, serving
from demandlake.operators.gold import SERVED_COLUMNS
from demandlake.plans.context import raw_tables, report, scoped_orders, silver_tables
from demandlake.plans.params import RunParameters
from demandlake.session import checkpoint_root, scratch_folder
from demandlake.sources.store import TableStore

log = logging.getLogger(__name__)


def report_contract(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """The 25 served fields of every report row; rows with a NULL required field are counted and logged."""
    checkpoint_root(spark)
    served, observation = serving.report_contract(report(spark, source_dir, params))
    # One pass computes the rows, keeps them for the caller and counts the violations.
    rows = served.checkpoint(eager=True)
    violations = observation.get["required_field_violations"]
    if violations:
        log.warning("demand report: %d rows with a NULL required field", violations)
    else:
        log.info("demand report: all required fields present")
    return rows


def report_summary(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    return serving.report_summary(report(spark, source_dir, params))


def report_count(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """Report rows of plant PLNT-01 and order type ORD-TYPE-A."""
    return serving.report_count(report(spark, source_dir, params), plant="PLNT-01", order_type="ORD-TYPE-A")


def report_page(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """Page 3 (50 rows a page) of plant PLNT-02's report rows, with positions and the total.

    The filtered rows are computed once and checkpointed, so the page and its
    total read the same rows without building the report twice.
    """
    checkpoint_root(spark)
    rows = serving.filter_report(report(spark, source_dir, params), plant="PLNT-02").checkpoint(eager=True)
    return serving.report_page(rows, plant="PLNT-02", page=3, page_size=50)


def report_by_key(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """All rows of the busiest series ``KEY`` (most rows, ties to the smallest), newest delivery first."""
    rows = report(spark, source_dir, params)
    # The first pass computes the KEY column alone; only the series' own rows are written for numbering.
    key = serving.most_frequent_key(rows)
    if key is None:
        raise LookupError("the demand report has no series key")
    return serving.report_by_key(rows, key, required=False)


def stored_report_reads(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """Store the report once, then answer a page, a count and a series lookup from that version.

    ``request`` is ``page`` (the last page of PLNT-01, 500 rows a page),
    ``count`` (PLNT-01 and ORD-TYPE-A: one row at position 0 without served
    fields) or ``by_key`` (the busiest series).  ``total`` counts all rows that
    match the request.
    """
    store = TableStore(spark, scratch_folder(spark, "report-reads"))
    version = store.overwrite(report(spark, source_dir, params), "gold", "demand_rpt", cluster_by=("plant", "KEY"))
    _, stored = serving.read_snapshot(store, version)
    last = serving.last_page(stored, serving.MAX_PAGE_SIZE, plant="PLNT-01")
    _, page = serving.snapshot_page(store, plant="PLNT-01", page=last, page_size=serving.MAX_PAGE_SIZE, version=version)
    _, count = serving.snapshot_count(store, plant="PLNT-01", order_type="ORD-TYPE-A", version=version)
    answers = page.withColumn("request", F.lit("page")).unionByName(
        count.select(F.lit("count").alias("request"), F.lit(0).cast("bigint").alias("position"), "total"),
        allowMissingColumns=True)
    key = serving.most_frequent_key(stored)
    if key is not None:
        _, series = serving.snapshot_by_key(store, key, version)
        _, total = serving.snapshot_count(store, key=key, version=version)
        answers = answers.unionByName(series.select(F.lit("by_key").alias("request"), total.scalar().alias("total"), "*"))
    return answers.select("request", "position", "total", *SERVED_COLUMNS)


def demand_by_key_month(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    return analytics.demand_by_key_month(report(spark, source_dir, params))


def demand_by_plant_order_type(spark: SparkSession, source_dir: str, params: RunParameters | None = None
                               ) -> DataFrame:
    return analytics.demand_by_plant_order_type(report(spark, source_dir, params))


def top_materials_per_plant(spark: SparkSession, source_dir: str, params: RunParameters | None = None
                            ) -> DataFrame:
    return analytics.top_materials_per_plant(report(spark, source_dir, params))


def approx_distinct_keys_per_plant(spark: SparkSession, source_dir: str, params: RunParameters | None = None
                                   ) -> DataFrame:
    return analytics.approx_distinct_keys_per_plant(report(spark, source_dir, params))


def approx_order_qty_quantiles(spark: SparkSession, source_dir: str, params: RunParameters | None = None
                               ) -> DataFrame:
    return analytics.approx_order_qty_quantiles(silver_tables(spark, source_dir, params).orders)


def conversion_outcome_counts(spark: SparkSession, source_dir: str, params: RunParameters | None = None
                              ) -> DataFrame:
    return analytics.conversion_outcome_counts(report(spark, source_dir, params, keep_ratios=True))


def unit_conversion_gaps(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    return analytics.unit_conversion_gaps(report(spark, source_dir, params, keep_ratios=True))


def key_collision_report(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    return analytics.key_collision_report(report(spark, source_dir, params))


def duplicate_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_keys_report(raw_tables(spark, source_dir))


def orphan_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = raw_tables(spark, source_dir)
    return audits.orphan_order_items(raw["vbak"], raw["vbep"], raw["vbap"], raw["marc"])


def profit_center_validity_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.profit_center_validity_conflicts(raw_tables(spark, source_dir)["cepc"])



def demand_by_key_week(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    return analytics.demand_by_key_week(report(spark, source_dir, params))


def order_lead_times(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """Lead times of the scoped order lines."""
    return analytics.order_lead_times(scoped_orders(spark, source_dir, params))


def customer_demand_concentration(spark: SparkSession, source_dir: str, params: RunParameters | None = None
                                  ) -> DataFrame:
    return analytics.customer_demand_concentration(report(spark, source_dir, params))
