"""Run parameters of the jobs.

Jobs are reproducible: the as-of day, the run time and the report scope are
parameters, never read from the wall clock inside a plan.  A job called without
explicit parameters takes them from the session settings ``demandlake.as_of``
(``yyyy-MM-dd``), ``demandlake.run_ts`` (ISO-8601), ``demandlake.plants`` and
``demandlake.order_types`` (comma-separated); the day and the run time may also
come from the environment (``DEMANDLAKE_AS_OF``, ``DEMANDLAKE_RUN_TS``).  By
default a run takes today and now (UTC) over the standard scope.  To resume a
run that stopped, give its run time again.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from demandlake.operators.gold import DEFAULT_ORDER_TYPES, DEFAULT_PLANTS, parse_list


def now() -> dt.datetime:
    """The current time in UTC, to the second and without a zone."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass(frozen=True)
class RunParameters:
    as_of: dt.date = field(default_factory=lambda: now().date())
    run_ts: dt.datetime = field(default_factory=now)
    plants: tuple[str, ...] = DEFAULT_PLANTS
    order_types: tuple[str, ...] = DEFAULT_ORDER_TYPES
    extra: dict = field(default_factory=dict)

    @classmethod
    def from_session(cls, spark: SparkSession) -> RunParameters:
        conf = spark.conf
        as_of = conf.get("demandlake.as_of", None) or os.environ.get("DEMANDLAKE_AS_OF")
        run_ts = conf.get("demandlake.run_ts", None) or os.environ.get("DEMANDLAKE_RUN_TS")
        return cls(
            as_of=dt.date.fromisoformat(as_of) if as_of else now().date(),
            run_ts=dt.datetime.fromisoformat(run_ts) if run_ts else now(),
            plants=tuple(parse_list(conf.get("demandlake.plants", None), DEFAULT_PLANTS)),
            order_types=tuple(parse_list(conf.get("demandlake.order_types", None), DEFAULT_ORDER_TYPES)),
        )


def resolve(spark: SparkSession, params: RunParameters | None) -> RunParameters:
    return params if params is not None else RunParameters.from_session(spark)
