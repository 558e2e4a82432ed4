"""Shared inputs of the jobs: raw tables, silver tables and the report, as lazy plans."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from demandlake.operators.gold import demand_report, scope_orders
from demandlake.operators.silver import SilverTables, build_silver
from demandlake.plans.params import RunParameters, resolve
from demandlake.session import checkpoint_root
from demandlake.sources.raw import RawTables
from demandlake.sources.store import TableStore


def raw_tables(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


def silver_tables(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> SilverTables:
    p = resolve(spark, params)
    return build_silver(RawTables(spark, source_dir), p.as_of)


def scoped_orders(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    p = resolve(spark, params)
    return scope_orders(silver_tables(spark, source_dir, p).orders, p.plants, p.order_types)


def report(spark: SparkSession, source_dir: str, params: RunParameters | None = None,
           keep_ratios: bool = False) -> DataFrame:
    p = resolve(spark, params)
    silver = silver_tables(spark, source_dir, p)
    return demand_report(silver, p.plants, p.order_types, p.run_ts, keep_ratios=keep_ratios)


def warehouse(spark: SparkSession) -> TableStore:
    """The session's table store: ``demandlake.warehouse`` or a folder under the shared checkpoint root."""
    root = spark.conf.get("demandlake.warehouse", None) or os.path.join(checkpoint_root(spark), "demandlake-warehouse")
    return TableStore(spark, root)
