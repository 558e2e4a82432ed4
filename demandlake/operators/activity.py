"""How many series had demand in any range of months, from small stored summaries.

Distinct counts of single months can't be added, as a series with demand in several months would count each time.
A HyperLogLog sketch per plant and month can be united instead, in any combination.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.operators.forecast import month_number

SKETCH_BITS = 14
"""2^14 registers give a standard error of 0.8%."""


def monthly_activity(report: DataFrame, first: dt.date, months: int) -> DataFrame:
    """One sketch of the distinct non-NULL ``KEY`` values per plant and month (numbered from 0 at ``first``)."""
    number = month_number(F.col("delivery_date")) - month_number(first)
    return report.select("plant", number.alias("number"), "KEY").where(F.col("number").between(0, months - 1)).groupBy("plant", "number").agg(
        F.hll_sketch_agg("KEY", SKETCH_BITS).alias("series"))


def active_series(activity: DataFrame, first: dt.date, months: int) -> DataFrame:
    """The number of series with demand, per plant and over all plants (``all``), for every run of whole months."""
    everywhere = activity.groupBy(F.lit("all").alias("plant"), "number").agg(F.hll_union_agg("series").alias("series"))
    starts = activity.union(everywhere).withColumn("from", F.explode(F.sequence(F.lit(0), F.col("number"))))
    periods = starts.withColumn("to", F.explode(F.sequence(F.col("number"), F.lit(months - 1))))
    counts = periods.groupBy("from", "to", "plant").agg(F.hll_sketch_estimate(F.hll_union_agg("series")).alias("approx_keys"))
    return counts.select(F.add_months(F.lit(first), F.col("from")).alias("from_month"), F.add_months(F.lit(first), F.col("to")).alias("to_month"), "plant", "approx_keys")
