"""Jobs that run the data-quality checks and maintain the quality log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from demandlake.contracts import RAW_CONTRACTS, VBAP
from demandlake.operators import quality
from demandlake.operators.gold import demand_report as build_report
from demandlake.operators.silver import build_silver
from demandlake.plans.context import raw_tables, report, silver_tables, warehouse
from demandlake.plans.params import RunParameters, resolve
from demandlake.session import checkpoint_root, scratch_folder
from demandlake.sources.store import TableStore

LOG_LAYER, LOG_TABLE = "silver", "_dq_log"


def log_results(store: TableStore, results: DataFrame, run_id: str, checked_at: str | None = None) -> None:
    """Append all check results of one call to the quality log."""
    store.append(quality.stamp_results(results, run_id, checked_at).select(*quality.LOG_COLUMNS), LOG_LAYER, LOG_TABLE)


def _settled(results: DataFrame) -> DataFrame:
    """Results computed once, for the log and the caller."""
    checkpoint_root(results.sparkSession)
    return results.checkpoint(eager=True)


def settled_union(frames: Iterable[DataFrame]) -> DataFrame:
    """The small results of several tables put together, each computed by a job of its own.

    In one job over all tables, Spark would plan every table's steps again whenever one step ends; that takes the
    driver much time and memory.
    """
    return quality.union_all([_settled(f) for f in frames])


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing order, item, material and plant values in raw order items."""
    vbap = raw_tables(spark, source_dir)[VBAP.name]
    checks = [quality.not_null(c) for c in ("VBELN", "POSNR", "MATNR", "WERKS")]
    return quality.run_checks(vbap, "bronze.vbap", checks)


def dq_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus rows over the declared key of every raw table."""
    raw = raw_tables(spark, source_dir)
    return quality.union_all(
        quality.run_checks(raw[c.name], f"bronze.{c.name}", [quality.unique(*c.keys)]) for c in RAW_CONTRACTS
    )


def dq_check(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """The three predicate rules of silver orders."""
    orders = silver_tables(spark, source_dir, params).orders
    return quality.run_checks(orders, "silver.orders", quality.silver_order_rules())


def dq_positive(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    p = resolve(spark, params)
    orders = silver_tables(spark, source_dir, p).orders
    return quality.union_all([
        quality.run_checks(orders, "silver.orders",
                           [quality.positive("order_qty"), quality.positive("net_price", allow_zero=True)]),
        quality.run_checks(report(spark, source_dir, p), "gold.demand_rpt", [quality.positive("quantity_base_uom")]),
    ])


def dq_date_floor(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    p = resolve(spark, params)
    return quality.union_all([
        quality.run_checks(silver_tables(spark, source_dir, p).orders, "silver.orders", [quality.date_floor()]),
        quality.run_checks(report(spark, source_dir, p), "gold.demand_rpt", [quality.date_floor()]),
    ])


def dq_bronze_suite(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """The 31 raw-layer checks, logged under the run id and returned."""
    p = resolve(spark, params)
    results = _settled(quality.dq_bronze_suite(raw_tables(spark, source_dir)))
    log_results(warehouse(spark), results, quality.run_id_of(p.run_ts))
    return results


def dq_silver_suite(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """The 13 silver checks, logged under the run id and returned."""
    p = resolve(spark, params)
    results = _settled(quality.dq_silver_suite(silver_tables(spark, source_dir, p)))
    log_results(warehouse(spark), results, quality.run_id_of(p.run_ts))
    return results


def dq_gold_suite(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """The eight report checks, logged under the run id and returned."""
    p = resolve(spark, params)
    results = _settled(quality.dq_gold_suite(report(spark, source_dir, p)))
    log_results(warehouse(spark), results, quality.run_id_of(p.run_ts))
    return results


def all_suites(raw, as_of: dt.date, run_ts: dt.datetime, params: RunParameters,
               union: quality.Union = quality.union_all) -> DataFrame:
    """The 52 checks of the three layers over one set of raw tables."""
    silver = build_silver(raw, as_of)
    rpt = build_report(silver, params.plants, params.order_types, run_ts)
    suites = [quality.dq_bronze_suite(raw, union=union), quality.dq_silver_suite(silver, union=union)]
    return quality.union_all([*suites, union([quality.dq_gold_suite(rpt)])])


# Run times of the two logged runs of the quality-log job.
LOG_RUN_TIMES = (dt.datetime(2025, 6, 30, 6, 0, 0), dt.datetime(2025, 7, 1, 6, 0, 0))


def build_quality_log(spark: SparkSession, source_dir: str, params: RunParameters | None = None,
                      run_times=LOG_RUN_TIMES) -> DataFrame:
    """Run all 52 checks once per run time into a new, empty log and return the log."""
    p = resolve(spark, params)
    store = TableStore(spark, scratch_folder(spark, "dq-log"))
    raw = raw_tables(spark, source_dir)
    for run_ts in run_times:
        results = all_suites(raw, p.as_of, run_ts, p, settled_union)
        log_results(store, results, quality.run_id_of(run_ts))
    return store.read_appended(LOG_LAYER, LOG_TABLE)


def dq_log(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    return build_quality_log(spark, source_dir, params)


def dq_summary(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    return quality.dq_summary(build_quality_log(spark, source_dir, params))


def dq_trend_across_runs(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    return quality.dq_trend(build_quality_log(spark, source_dir, params))
