"""Monthly series of the demand report: a baseline forecast and classes for choosing methods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlake.operators.ranking import global_positions

ROWS_PER_STEP = 100_000
"""Series whose running total is added up in one task."""


def month_number(day: Column | dt.date) -> Column:
    """Months since year 0, so that months can be subtracted."""
    day = F.lit(day) if isinstance(day, dt.date) else day
    return F.year(day) * 12 + F.month(day)


def monthly_series(report: DataFrame, first: dt.date, months: int) -> DataFrame:
    """Per non-NULL ``KEY``, the demand of ``months`` successive months as an array, 0 where there is none."""
    number = (month_number(F.col("delivery_date")) - month_number(first)).alias("number")
    monthly = report.where("KEY is not null").groupBy("KEY", number).agg(F.coalesce(F.sum("quantity_base_uom"), F.lit(0)).alias("quantity"))
    inside = F.when(F.col("number").between(0, months - 1), F.struct("number", "quantity"))
    by_number = monthly.groupBy("KEY").agg(F.map_from_entries(F.collect_list(inside)).alias("by_number"))
    filled = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.coalesce(F.try_element_at("by_number", i), F.lit(0)))
    return by_number.select("KEY", filled.alias("demand"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: a + b)


def baseline_forecast(report: DataFrame, start: dt.date, horizon: int = 6) -> DataFrame:
    """Forecast ``horizon`` months from ``start`` per series, by the simple method that did better just before.

    ``last_year`` repeats the same month of the year before, ``mean_12`` the mean of the twelve months before the
    forecast.  Both are tried on the ``horizon`` months before ``start``; the smaller sum of absolute errors wins,
    ties go to ``last_year``.  Errors are compared in twelfths, so nothing is rounded.  Demand from ``start`` on only
    shows up as ``actual``.
    """
    before = 12 + horizon
    first = months_earlier(start, before)
    return simple_forecast(monthly_series(report, first, before + horizon), first, horizon)


def months_earlier(month: dt.date, months: int) -> dt.date:
    """The first day of the month that lies ``months`` before ``month``."""
    number = month.year * 12 + month.month - 1 - months
    return dt.date(number // 12, number % 12 + 1, 1)


def simple_forecast(series: DataFrame, first: dt.date, horizon: int) -> DataFrame:
    """``baseline_forecast`` of ``demand`` arrays that start in month ``first``, 12 months and the horizon before the forecast."""
    before = 12 + horizon
    demand = lambda i: F.element_at("demand", (i + 1).cast("int"))
    error = lambda guess: _total(F.transform(F.sequence(F.lit(12), F.lit(before - 1)), lambda i: F.abs(12 * demand(i) - guess(i))))
    trial_mean, mean = _total(F.slice("demand", 1, 12)), _total(F.slice("demand", horizon + 1, 12))
    method = F.when(error(lambda i: trial_mean) < error(lambda i: 12 * demand(i - 12)), "mean_12").otherwise("last_year")
    months = F.explode(F.sequence(F.lit(before), F.lit(before + horizon - 1))).alias("at")
    rows = series.select("KEY", "demand", method.alias("method"), mean.alias("mean"), months)
    twelfths = F.when(F.col("method") == "mean_12", F.col("mean")).otherwise(12 * demand(F.col("at") - 12))
    return rows.select(
        "KEY", F.add_months(F.lit(first), F.col("at")).alias("month"), "method",
        F.round(twelfths.cast("decimal(24,0)") / 12, 3).cast("decimal(28,3)").alias("forecast"), demand(F.col("at")).alias("actual"))


def series_demand_classes(report: DataFrame, first: dt.date, months: int = 24) -> DataFrame:
    """Classify every series by the regularity of its monthly demand and by its share of the demand value.

    Demand is frequent if it comes more often than every 1.32 months, and even if the squared coefficient of
    variation of the months with demand is below 0.49.  ``value_class`` is A for the series that come before 80% of
    the total value is reached, B before 95%, else C.
    """
    series = monthly_series(report, first, months)
    active = F.filter("demand", lambda q: q > 0)
    total, squares = _total(active), F.aggregate(active, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b.cast("decimal(18,0)") * b).cast("decimal(38,0)"))
    wide = lambda c: c.cast("decimal(19,0)")
    stats = series.select("KEY", F.size(active).cast("bigint").alias("active_months"), total.alias("total"), squares.alias("squares"))
    frequent = months * 100 < 132 * F.col("active_months")
    # variance / mean^2 = n * squares / total^2 - 1, compared without rounding.
    square = (wide(F.col("total")) * wide(F.col("total"))).cast("decimal(38,0)")
    even = F.col("squares") * F.col("active_months") * 100 < square * 149
    pattern = (F.when(F.col("active_months") == 0, "none").when(frequent & even, "smooth").when(frequent, "erratic")
               .when(even, "intermittent").otherwise("lumpy"))
    variation = F.when(F.col("active_months") > 0, (F.col("squares") * F.col("active_months") - square).cast("double") / square.cast("double"))

    inside = F.col("delivery_date").between(F.lit(first), F.date_sub(F.add_months(F.lit(first), months), 1))
    worth = F.when(inside, F.col("quantity_base_uom").cast("decimal(19,0)") * F.col("unit_price"))
    values = report.where("KEY is not null").groupBy("KEY").agg(F.coalesce(F.sum(worth), F.lit(0)).cast("decimal(38,4)").alias("value"))
    before = value_before(values)
    grand = values.agg(F.sum("value").cast("decimal(38,4)")).scalar()
    share = F.when(F.col("before") * 100 < grand * 80, "A").when(F.col("before") * 100 < grand * 95, "B").otherwise("C")
    return stats.join(before, "KEY").select("KEY", "active_months", variation.alias("variation"), pattern.alias("pattern"), "value", share.alias("value_class"))


def value_before(values: DataFrame) -> DataFrame:
    """``before``: the summed ``value`` of all series with a higher one (ties by ``KEY``).

    Series are ranked by a distributed sort.  Running totals are taken over steps of ranks, and within each step.
    """
    ranked = global_positions(values, [F.col("value").desc(), F.col("KEY").asc()], "position").withColumn(
        "step", F.expr(f"position div {ROWS_PER_STEP}"))
    steps = ranked.groupBy("step").agg(F.sum("value").alias("sum"))
    earlier = steps.select("step", (F.sum("sum").over(Window.orderBy("step")) - F.col("sum")).alias("earlier"))
    within = F.sum("value").over(Window.partitionBy("step").orderBy("position")) - F.col("value")
    return ranked.withColumn("within", within).join(earlier, "step").select(
        "KEY", "value", (F.col("earlier") + F.col("within")).cast("decimal(38,4)").alias("before"))
