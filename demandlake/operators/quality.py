"""Warn-only data-quality checks.

A check counts failing rows; it never stops a job or drops a row.  All checks
of one table are computed in a single aggregation pass (partial aggregation
before the shuffle), then unpivoted to one row per check with the shared
result layout ``(table, check, status, fail_count)``: status ``PASS`` for zero
failures, else ``WARN``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlake.contracts import RAW_CONTRACTS, TableContract
from demandlake.operators.silver import SilverTables

RESULT_COLUMNS = ("table", "check", "status", "fail_count")
LOG_COLUMNS = ("run_id", "table", "check", "status", "fail_count", "checked_at")
DELIVERY_DATE_FLOOR = dt.date(2015, 1, 1)


@dataclass(frozen=True)
class Check:
    """A named count of failing rows."""

    name: str
    fail_count: Column


def not_null(column: str, allow_empty: bool = False) -> Check:
    """NULL fails; so does exactly '' unless ``allow_empty`` (no trimming: ' ' passes)."""
    c = F.col(column)
    failing = c.isNull() if allow_empty else (c.isNull() | (c == ""))
    return Check(f"not_null:{column}", F.count_if(failing))


def unique(*keys: str) -> Check:
    """Surplus rows over the key: rows minus distinct key tuples, NULL counted as an ordinary value."""
    return Check(f"unique:{','.join(keys)}", F.count(F.lit(1)) - F.count_distinct(F.struct(*keys)))


def rule(name: str, predicate: Column) -> Check:
    """Rows where ``predicate`` is FALSE; an unknown (NULL) result passes."""
    return Check(name, F.count_if(~predicate))


def positive(column: str, allow_zero: bool = False) -> Check:
    c = F.col(column)
    return rule(f"positive:{column}", c >= 0 if allow_zero else c > 0)


def date_floor(column: str = "delivery_date", floor: dt.date | str = DELIVERY_DATE_FLOOR,
               name: str = "valid_delivery_date") -> Check:
    if isinstance(floor, str):
        floor = dt.date.fromisoformat(floor)
    return rule(name, F.col(column) >= F.lit(floor))


def run_checks(df: DataFrame, table: str, checks: Iterable[Check]) -> DataFrame:
    """All checks of one table in one aggregation, one result row per check."""
    checks = list(checks)
    counts = df.agg(*[c.fail_count.cast("bigint").alias(f"c{i}") for i, c in enumerate(checks)])
    rows = F.array(*[
        F.struct(F.lit(c.name).alias("check"), F.col(f"c{i}").alias("fail_count")) for i, c in enumerate(checks)
    ])
    return counts.select(F.inline(rows)).select(
        F.lit(table).alias("table"),
        "check",
        F.when(F.col("fail_count") == 0, F.lit("PASS")).otherwise(F.lit("WARN")).alias("status"),
        "fail_count",
    )


def dq_check(df: DataFrame, table: str, check_name: str, predicate: Column) -> DataFrame:
    """One custom rule over ``df``: rows where ``predicate`` is FALSE fail, unknown passes.

    Returns the single result row ``(table, check, status, fail_count)``; it
    never stops the job or drops rows.
    """
    return run_checks(df, table, [rule(check_name, predicate)])


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


Union = Callable[[Iterable[DataFrame]], DataFrame]
"""How the results of several tables are put together."""


def bronze_checks(contract: TableContract) -> list[Check]:
    """Not-null on each key column and uniqueness of the key."""
    return [not_null(k) for k in contract.keys] + [unique(*contract.keys)]


def dq_bronze_suite(bronze: Mapping[str, DataFrame] | object, contracts: Iterable[TableContract] = RAW_CONTRACTS,
                    union: Union = union_all) -> DataFrame:
    """31 checks over the ten landed tables: 21 key not-null checks and 10 uniqueness checks."""
    return union(run_checks(bronze[c.name], f"bronze.{c.name}", bronze_checks(c)) for c in contracts)


def silver_order_rules(floor: dt.date | str = DELIVERY_DATE_FLOOR) -> list[Check]:
    """Quantity > 0, price >= 0 (zero allowed) and delivery on or after the floor."""
    return [positive("order_qty"), positive("net_price", allow_zero=True), date_floor("delivery_date", floor)]


def dq_silver_suite(silver: SilverTables, floor: dt.date | str = DELIVERY_DATE_FLOOR, union: Union = union_all
                    ) -> DataFrame:
    """The 13 silver checks, the materials uniqueness check included."""
    return union([
        run_checks(silver.orders, "silver.orders",
                   [not_null("order_number"), not_null("material_number"), not_null("plant")]
                   + silver_order_rules(floor)),
        run_checks(silver.materials, "silver.materials",
                   [not_null("material_number"), not_null("plant"), unique("material_number", "plant")]),
        run_checks(silver.valuation, "silver.valuation", [not_null("material_number"), not_null("plant")]),
        run_checks(silver.profit_centers, "silver.profit_centers",
                   [not_null("profit_center"), not_null("segment_profit_center")]),
    ])


def gold_checks(floor: dt.date | str = DELIVERY_DATE_FLOOR) -> list[Check]:
    return [
        not_null("sk_demand", allow_empty=True),
        unique("sk_demand"),
        not_null("KEY"),
        not_null("material_number"),
        not_null("plant"),
        not_null("segment_profit_center", allow_empty=True),
        positive("quantity_base_uom"),
        date_floor("delivery_date", floor),
    ]


def dq_gold_suite(report: DataFrame, floor: dt.date | str = DELIVERY_DATE_FLOOR) -> DataFrame:
    """The eight checks on the demand report."""
    return run_checks(report, "gold.demand_rpt", gold_checks(floor))


def run_id_of(run_ts: dt.datetime | str) -> str:
    """Run identifier ``yyyyMMdd'T'HHmmss'Z'`` of a UTC run time."""
    if isinstance(run_ts, str):
        run_ts = dt.datetime.fromisoformat(run_ts.replace("Z", "+00:00"))
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc)
    return run_ts.strftime("%Y%m%dT%H%M%SZ")


def stamp_results(results: DataFrame, run_id: str, checked_at: str | None = None) -> DataFrame:
    """Check results in the log layout, with the run id and the ISO-8601 time they were logged."""
    if checked_at is None:
        checked_at = dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds").replace("+00:00", "Z")
    return results.select(
        F.lit(run_id).alias("run_id"), "table", "check", "status", "fail_count", F.lit(checked_at).alias("checked_at")
    )


def dq_summary(log: DataFrame) -> DataFrame:
    """Per run: number of results, passes and warnings."""
    return log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == "PASS").cast("bigint").alias("pass_count"),
        F.count_if(F.col("status") == "WARN").cast("bigint").alias("warn_count"),
    )


def dq_trend(log: DataFrame) -> DataFrame:
    """Failure counts of each check in the two latest runs of the log, and their change.

    The two latest run ids are scalar subqueries of the same plan, so the
    comparison is one grouped aggregate and no check result passes through
    the driver.  A check missing from one of the runs shows NULL there.
    """
    run_id = F.col("run_id")
    latest = log.select(F.max("run_id")).scalar()
    previous = log.where(run_id < latest).select(F.max("run_id")).scalar()
    per_check = log.where((run_id == latest) | (run_id == previous)).groupBy("table", "check").agg(
        F.max(F.when(run_id == previous, F.col("fail_count"))).alias("previous"),
        F.max(F.when(run_id == latest, F.col("fail_count"))).alias("latest"),
        F.max(F.when(run_id == latest, F.col("status"))).alias("status"),
    )
    return per_check.select(
        "table", "check", "previous", "latest", (F.col("latest") - F.col("previous")).alias("change"), "status"
    )
