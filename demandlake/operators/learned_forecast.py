"""A monthly forecast learned from all series at once.

Most series have demand in few months, so a series alone says little about its next ones.  One linear model, fitted
by ridge regression on past months of every series, weighs what each series did lately against what all of them do.
It works on ``ln(1 + demand)``, which keeps large orders from drowning the rest.

Logarithms are rounded to thousandths and summed as whole numbers, so neither the order nor the partitioning of the
rows changes the model.  Fitting is one aggregation; only its sums of products reach the driver.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1000
WINDOWS = 3, 12, 18
"""Months before the forecast whose mean levels are inputs."""
INPUTS = len(WINDOWS) + 3
RIDGE = 10
"""Weight of the penalty, as so many made-up months that ask for no effect."""


def _levels(series: DataFrame) -> DataFrame:
    level = lambda q: F.round(F.log1p(F.greatest(q, F.lit(0)).cast("double")) * SCALE).cast("bigint")
    return series.withColumn("levels", F.transform("demand", level))


def _inputs(start: int, at: Column) -> Column:
    """What is known in month ``start`` about month ``at``: a constant, mean levels, the level a year before, and whether there was no demand yet."""
    total = lambda values: F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: a + b)
    means = [F.floor(total(F.slice("levels", start - n + 1, n)) / n) for n in WINDOWS]
    unknown = F.when(total(F.slice("levels", 1, start)) == 0, SCALE).otherwise(0)
    return F.array(*[c.cast("bigint") for c in (F.lit(SCALE), *means, F.element_at("levels", (at - 11).cast("int")), unknown)])


def _months(series: DataFrame, start: int, horizon: int) -> DataFrame:
    """One row per series and month of the period, numbered ``at``, with its inputs."""
    rows = series.withColumn("at", F.explode(F.sequence(F.lit(start), F.lit(start + horizon - 1))))
    return rows.withColumn("inputs", _inputs(start, F.col("at")))


def fitted_weights(series: DataFrame, start: int, horizon: int) -> list[float]:
    """Weights of the inputs, learned from the two periods of ``horizon`` months before month ``start``.

    A series counts from the period of its first demand on, as the forecast also covers series that only start then.
    """
    periods = []
    for first in (start - horizon, start - 2 * horizon):
        seen = F.exists(F.slice("levels", 1, first + horizon), lambda level: level > 0)
        periods.append(_months(series.where(seen), first, horizon))
    known = F.concat("inputs", F.array(F.element_at("levels", (F.col("at") + 1).cast("int"))))
    rows = periods[0].union(periods[1]).select(known.alias("x"))
    pairs = list(combinations_with_replacement(range(INPUTS + 1), 2))
    sums = rows.agg(*[F.sum((F.col("x")[i] * F.col("x")[j]).cast("decimal(19,0)")) for i, j in pairs]).first()
    products = np.zeros((INPUTS + 1, INPUTS + 1))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = float(value or 0) / SCALE**2
    return np.linalg.solve(products[:-1, :-1] + RIDGE * np.eye(INPUTS), products[:-1, -1]).tolist()


def learned_forecast(series: DataFrame, first: dt.date, start: int, horizon: int = 6) -> DataFrame:
    """Forecast ``horizon`` months from month ``start`` of the ``demand`` arrays, whose month 0 is ``first``.

    ``start`` needs 18 months and twice the horizon before it.  Demand from ``start`` on only shows up as ``actual``.
    Series without earlier demand are forecast too; without any demand to learn from every forecast is 0.
    """
    if start < max(WINDOWS) + 2 * horizon or horizon > 12:
        raise ValueError(f"{start} months of history are too few to learn a forecast of {horizon} months")
    levels = _levels(series)
    weights = fitted_weights(levels, start, horizon)
    level = sum((F.col("inputs")[i] * F.lit(w) for i, w in enumerate(weights)), F.lit(0.0)) / SCALE
    return _months(levels, start, horizon).select(
        "KEY", F.add_months(F.lit(first), F.col("at")).alias("month"),
        F.round(F.expm1(F.greatest(level, F.lit(0.0))), 3).cast("decimal(28,3)").alias("forecast"),
        F.element_at("demand", (F.col("at") + 1).cast("int")).alias("actual"))


def forecast_errors(forecasts: dict[str, DataFrame]) -> DataFrame:
    """Per forecast and month, the mean squared difference of ``ln(1 + forecast)`` and ``ln(1 + actual)``.

    Negative values count as 0.  ``zero_error`` is what forecasting 0 everywhere would give.
    """
    log = lambda name: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
    rows = None
    for name, df in forecasts.items():
        part = df.select(F.lit(name).alias("model"), "month", "forecast", "actual")
        rows = part if rows is None else rows.union(part)
    return rows.groupBy("model", "month").agg(
        F.count("*").alias("series"), F.avg(F.pow(log("forecast") - log("actual"), 2)).alias("error"), F.avg(F.pow(log("actual"), 2)).alias("zero_error"))
