"""Reads that serve the demand report: count, page, by-key lookup and summary.

Filter values are bound as literals in column expressions, never pasted into
SQL text, so a value like ``x' OR '1'='1`` simply matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from demandlake.operators.gold import LINE_KEY, SERVED_COLUMNS
from demandlake.operators.ranking import global_positions

REQUIRED_FIELDS = ("sk_demand", "order_number", "order_item", "schedule_line", "material_number", "plant")
MAX_PAGE_SIZE = 500
DEFAULT_PAGE_SIZE = 50
EARLY_ROWS = 10_000
"""Pages that end by this position are numbered in one task; later ones by a distributed sort."""


def report_sort_order() -> list[Column]:
    """Newest delivery first (unknown dates last), then the line key, then every other served field.

    A line that matched several unit ratios has several rows with one line key;
    the other fields give them a fixed order, so pages are stable.
    """
    others = [c for c in SERVED_COLUMNS if c not in ("delivery_date", *LINE_KEY)]
    return [F.col("delivery_date").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in (*LINE_KEY, *others)]]


def served_fields(report: DataFrame) -> DataFrame:
    """The 25 served fields in order (everything but ``_processed_at``)."""
    return report.select(*SERVED_COLUMNS)


def report_contract(report: DataFrame) -> tuple[DataFrame, Observation]:
    """Served rows plus an observation counting rows with a NULL required field.

    Violating rows are still returned; the count is gathered during the same
    pass that produces the rows and is available from the observation once an
    action has run.
    """
    observation = Observation("report_contract")
    violation = F.greatest(*[F.col(c).isNull() for c in REQUIRED_FIELDS])
    observed = served_fields(report).observe(
        observation, F.count_if(violation).alias("required_field_violations"), F.count(F.lit(1)).alias("rows")
    )
    return observed, observation


def filter_report(report: DataFrame, plant: str | None = None, order_type: str | None = None,
                  key: str | None = None) -> DataFrame:
    """Rows matching every given filter by exact text; NULL or '' means no filter on that column."""
    condition = F.lit(True)
    for column, value in (("plant", plant), ("order_type", order_type), ("KEY", key)):
        if value is not None and value != "":
            condition = condition & (F.col(column) == F.lit(value))
    return report.where(condition)


def report_count(report: DataFrame, plant: str | None = None, order_type: str | None = None,
                 key: str | None = None) -> DataFrame:
    """One row: the number of report rows matching the filters."""
    return filter_report(report, plant, order_type, key).agg(F.count(F.lit(1)).alias("total"))


def validate_page(page: int, page_size: int) -> None:
    if not isinstance(page, int) or page < 1:
        raise ValueError(f"page must be an integer >= 1, got {page!r}")
    if not isinstance(page_size, int) or not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be an integer from 1 to {MAX_PAGE_SIZE}, got {page_size!r}")


def report_page(report: DataFrame, plant: str | None = None, order_type: str | None = None,
                key: str | None = None, page: int = 1, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of the filtered report with each row's position and the filtered total.

    An early page is a distributed top-(page x size): every partition keeps
    only its best rows before they meet.  A page beyond ``EARLY_ROWS`` is found
    by a distributed sort instead, so no task holds all rows before it.  The
    total is a scalar subquery of the same query, so page and total are
    computed over the same input; read from a stored report version
    (``snapshot_page``), they describe one snapshot.
    """
    validate_page(page, page_size)
    filtered = filter_report(report, plant, order_type, key)
    first = (page - 1) * page_size
    if first + page_size <= EARLY_ROWS:
        top = filtered.orderBy(*report_sort_order()).limit(first + page_size)
        numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*report_sort_order())).cast("bigint"))
    else:
        positioned = global_positions(served_fields(filtered), report_sort_order(), "position")
        numbered = positioned.where(F.col("position") <= first + page_size)
    total = filtered.select(F.count(F.lit(1))).scalar()
    return numbered.where(F.col("position") > first).select(
        "position", total.alias("total"), *SERVED_COLUMNS
    )


def most_frequent_key(report: DataFrame) -> str | None:
    """The non-NULL ``KEY`` with the most rows, ties to the smallest text; None for an empty report."""
    row = (
        report.where(F.col("KEY").isNotNull())
        .groupBy("KEY")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("KEY").asc())
        .first()
    )
    return None if row is None else row["KEY"]


def report_by_key(report: DataFrame, key: str, required: bool = True) -> DataFrame:
    """Every row of one series ``KEY``, unpaged, numbered newest delivery first.

    A series can hold a large share of the report (one material on many
    orders), so positions are assigned by a distributed sort rather than a
    window over the whole series.  With ``required``, a key without rows
    raises ``LookupError``.
    """
    rows = served_fields(report).where(F.col("KEY") == F.lit(key))
    if required and rows.isEmpty():
        raise LookupError(f"no demand report rows for KEY {key!r}")
    positioned = global_positions(rows, report_sort_order(), "position")
    return positioned.select("position", *SERVED_COLUMNS)


def report_summary(report: DataFrame) -> DataFrame:
    """Rows, distinct series keys (NULL counted as one value), earliest and latest delivery date."""
    return report.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct("KEY")).alias("distinct_keys"),
        F.min("delivery_date").alias("min_delivery_date"),
        F.max("delivery_date").alias("max_delivery_date"),
    )


def read_snapshot(store, version: str | None = None) -> tuple[str, DataFrame]:
    """One committed version of ``gold.demand_rpt`` (the latest by default) and its rows."""
    version = version or store.current_version("gold", "demand_rpt")
    if version is None:
        raise LookupError("no committed demand report")
    return version, store.read("gold", "demand_rpt", version)


def snapshot_page(store, plant: str | None = None, order_type: str | None = None, key: str | None = None,
                  page: int = 1, page_size: int = DEFAULT_PAGE_SIZE, version: str | None = None
                  ) -> tuple[str, DataFrame]:
    """A page and its total from one committed version of ``gold.demand_rpt`` in a table store.

    The version is resolved once; a refresh that commits a newer version
    meanwhile does not change what this page and total read.  Returns the
    version and the page.
    """
    version, rows = read_snapshot(store, version)
    return version, report_page(rows, plant, order_type, key, page, page_size)


def snapshot_count(store, plant: str | None = None, order_type: str | None = None, key: str | None = None,
                   version: str | None = None) -> tuple[str, DataFrame]:
    """The filtered row count of one committed report version."""
    version, rows = read_snapshot(store, version)
    return version, report_count(rows, plant, order_type, key)


def snapshot_by_key(store, key: str, version: str | None = None) -> tuple[str, DataFrame]:
    """Every row of one series ``KEY`` in one committed report version; no rows raises ``LookupError``."""
    version, rows = read_snapshot(store, version)
    return version, report_by_key(rows, key)


def last_page(report: DataFrame, page_size: int = DEFAULT_PAGE_SIZE, **filters: str | None) -> int:
    """The number of the last page that has rows, or 1 if no row matches the filters."""
    return max(1, -(-report_count(report, **filters).first()["total"] // page_size))
