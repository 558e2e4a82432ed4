"""Jobs for planners: forecasts, series classes, restated and past demand, and what the report leaves out."""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.operators import activity, forecast, history, learned_forecast, organisation, reconciliation
from demandlake.operators.gold import converted_orders
from demandlake.plans.context import raw_tables, report, silver_tables
from demandlake.plans.params import RunParameters, resolve
from demandlake.session import scratch_folder

log = logging.getLogger(__name__)

FORECAST_START = dt.date(2025, 7, 1)
FORECAST_MONTHS = 6
LEARNED_FROM = 30
"""Months of history that the learned forecast reads."""
CLASSES_FROM = dt.date(2023, 7, 1)
HISTORY = dt.date(2023, 1, 31), dt.date(2025, 12, 31)
COMPARED = dt.date(2024, 12, 31), dt.date(2025, 6, 30)


def baseline_forecast(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """Demand per series and month from July to December 2025, by the better of two simple methods."""
    return forecast.baseline_forecast(report(spark, source_dir, params), FORECAST_START)


def _both_forecasts(spark: SparkSession, source_dir: str, params: RunParameters | None) -> dict[str, DataFrame]:
    """The learned and the baseline forecast, from monthly series that are stored once."""
    first, folder = forecast.months_earlier(FORECAST_START, LEARNED_FROM), scratch_folder(spark, "forecast")
    forecast.monthly_series(report(spark, source_dir, params), first, LEARNED_FROM + FORECAST_MONTHS).write.parquet(folder)
    series, recent = spark.read.parquet(folder), 12 + FORECAST_MONTHS
    later = series.select("KEY", F.slice("demand", LEARNED_FROM - recent + 1, recent + FORECAST_MONTHS).alias("demand"))
    return {
        "learned": learned_forecast.learned_forecast(series, first, LEARNED_FROM, FORECAST_MONTHS),
        "baseline": forecast.simple_forecast(later, forecast.months_earlier(FORECAST_START, recent), FORECAST_MONTHS),
    }


def demand_forecast(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """Demand per series and month from July to December 2025, by a model learned from all series; logs its error and the baseline's."""
    forecasts = _both_forecasts(spark, source_dir, params)
    for row in learned_forecast.forecast_errors(forecasts).orderBy("model", "month").collect():
        log.info("%s forecast, %s: squared log error %.3f, of forecasting nothing %.3f", row["model"], row["month"], row["error"], row["zero_error"])
    return forecasts["learned"]


def forecast_errors(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """How far the learned and the baseline forecast were off in each month."""
    return learned_forecast.forecast_errors(_both_forecasts(spark, source_dir, params))


def series_demand_classes(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """Regularity and value class of every series over the two years to June 2025."""
    return forecast.series_demand_classes(report(spark, source_dir, params), CLASSES_FROM)


def active_series_any_period(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """Series with demand in every run of months from 2023 to 2025, answered from stored monthly summaries."""
    first, months, folder = dt.date(2023, 1, 1), 36, os.path.join(scratch_folder(spark, "activity"), "monthly_activity")
    activity.monthly_activity(report(spark, source_dir, params), first, months).write.parquet(folder)
    return activity.active_series(spark.read.parquet(folder), first, months)


def demand_as_known(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """Monthly demand per plant as it was known at each month end from 2023 to 2025."""
    p, raw = resolve(spark, params), raw_tables(spark, source_dir)
    return history.demand_as_known(raw["vbak"], raw["vbep"], raw["vbap"], silver_tables(spark, source_dir, p), *HISTORY, p.plants, p.order_types)


def report_changes(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """Order items whose report rows changed between the end of 2024 and June 2025."""
    p, raw = resolve(spark, params), raw_tables(spark, source_dir)
    return history.report_changes(raw["vbak"], raw["vbep"], raw["vbap"], silver_tables(spark, source_dir, p), *COMPARED, p.plants, p.order_types)


def segment_demand_restated(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """Monthly demand per segment under today's organisation and under that of each order's date."""
    p = resolve(spark, params)
    silver = silver_tables(spark, source_dir, p)
    converted = converted_orders(silver, p.plants, p.order_types, require_organisation=False)
    periods = organisation.organisation_periods(raw_tables(spark, source_dir)["cepc"])
    return organisation.segment_demand_restated(converted, silver.profit_centers, periods)


def report_reconciliation(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """Every ordered item's outcome: in the report, or the first reason why not."""
    p, raw = resolve(spark, params), raw_tables(spark, source_dir)
    return reconciliation.report_reconciliation(raw["vbak"], raw["vbep"], raw["vbap"], silver_tables(spark, source_dir, p), p.plants, p.order_types)
