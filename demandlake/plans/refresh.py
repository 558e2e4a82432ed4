"""The daily refresh: CSV extracts to bronze, silver and gold, with checks at every layer.

Stages run in order and each one records its progress in the store, so a
refresh that stopped part-way resumes at the stage that did not finish:

1. write the stage's tables (new versions; an unfinished write is never committed),
2. record the stage as *written* together with the time its checks are logged under,
3. append the stage's check results to the quality log, skipping rows that an
   earlier attempt already appended under that time,
4. record the stage as *done*.

A refresh of a run id whose stages are all done starts a new attempt and
replaces every layer table again (the log grows by another 52 results).  A job
only resumes its own attempts, so a daily refresh always lands the extracts
itself.  One job at a time may write a store; a second one is refused.
"""

from __future__ import annotations

import datetime as dt
import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.contracts import INGESTED_AT, RAW_CONTRACTS, SOURCE_FILE, TableContract
from demandlake.operators import quality
from demandlake.operators.gold import demand_report, scope_orders
from demandlake.operators.projection import contract_projection, file_name_of, stamp_lineage
from demandlake.operators.serving import report_summary
from demandlake.operators.silver import SilverTables, build_silver
from demandlake.plans.checks import LOG_LAYER, LOG_TABLE, settled_union
from demandlake.plans.params import RunParameters, resolve
from demandlake.sources.csv_files import csv_scan
from demandlake.sources.raw import RawTables
from demandlake.session import scratch_folder, shared_clustering
from demandlake.sources.store import TableStore

STAGES = ("bronze", "silver", "gold")
# Layout of the stored report: reads filter by plant and look series up by KEY.
SERVING_ORDER = ("plant", "KEY")
RUNS_LAYER, STAGE_TABLE = "_runs", "stages"
SILVER_TABLES = ("orders", "materials", "valuation", "uom_conversion", "profit_centers")


def now_text() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds").replace("+00:00", "Z")


# Bronze ------------------------------------------------------------------------------------------------


def land_extract(spark: SparkSession, source_dir: str, contract: TableContract, run_ts: str) -> DataFrame:
    """One extract read from ``<source_dir>/<TABLE>.csv``, declared columns as text plus lineage stamps."""
    scan = csv_scan(spark, os.path.join(source_dir, contract.file_name), contract.line_breaks, SOURCE_FILE)
    return contract_projection(stamp_lineage(scan, run_ts, file_name_of(F.col(SOURCE_FILE))), contract, keep=(INGESTED_AT, SOURCE_FILE))


def land_extracts(spark: SparkSession, source_dir: str, run_ts: str,
                  contracts=RAW_CONTRACTS) -> dict[str, DataFrame]:
    """All extracts, validated against their contracts before anything is written."""
    return {c.name: land_extract(spark, source_dir, c, run_ts) for c in contracts}


def bronze_results(bronze) -> DataFrame:
    return quality.dq_bronze_suite(bronze)


def silver_results(silver_layer) -> DataFrame:
    return quality.dq_silver_suite(SilverTables(*[silver_layer[t] for t in SILVER_TABLES]))


def gold_results(gold_layer) -> DataFrame:
    return quality.dq_gold_suite(gold_layer["demand_rpt"])


# Stage bookkeeping -------------------------------------------------------------------------------------


class RefreshRun:
    """Progress of one run id's attempts, recorded in the store.

    The latest attempt is resumed if it was made for the same stages and has
    not finished them.  Otherwise a new attempt runs every stage again: what
    another job built may stem from older extracts.
    """

    def __init__(self, store: TableStore, run_id: str, requested=STAGES):
        self.store = store
        self.run_id = run_id
        records = store.read_appended(RUNS_LAYER, STAGE_TABLE)
        rows = [] if records is None else records.where(F.col("run_id") == run_id).collect()
        attempts = sorted({r["attempt"] for r in rows})
        latest = attempts[-1] if attempts else 0
        latest_rows = [r for r in rows if r["attempt"] == latest]
        done = {r["stage"] for r in latest_rows if r["state"] == "done"}
        self.requested = ",".join(requested)
        same_job = all(r.asDict().get("requested") == self.requested for r in latest_rows)
        if latest == 0 or done >= set(requested) or not same_job:
            self.attempt, self.records = latest + 1, []
        else:
            self.attempt, self.records = latest, latest_rows

    def state(self, stage: str) -> tuple[str | None, str | None]:
        """(state, checked_at) of the stage in this attempt: done, written or None."""
        states = [r for r in self.records if r["stage"] == stage]
        for wanted in ("done", "written"):
            for r in states:
                if r["state"] == wanted:
                    return wanted, r["checked_at"]
        return None, None

    def record(self, stage: str, state: str, checked_at: str) -> None:
        row = self.store.spark.createDataFrame(
            [(self.run_id, self.attempt, self.requested, stage, state, checked_at, now_text())],
            "run_id string, attempt int, requested string, stage string, state string, checked_at string, recorded_at string",
        )
        self.store.append(row.coalesce(1), RUNS_LAYER, STAGE_TABLE)


def append_log_once(store: TableStore, results: DataFrame, run_id: str, checked_at: str, resuming: bool = True
                    ) -> None:
    """Append results stamped ``(run_id, checked_at)`` unless that exact append already happened.

    Only a resumed stage can find its own earlier append; a fresh stage's
    ``checked_at`` is new, so it skips reading the log.
    """
    stamped = quality.stamp_results(results, run_id, checked_at)
    existing = store.read_appended(LOG_LAYER, LOG_TABLE) if resuming else None
    if existing is not None:
        already = existing.where((F.col("run_id") == run_id) & (F.col("checked_at") == checked_at))
        stamped = stamped.join(already.select("run_id", "table", "check", "checked_at"),
                               ["run_id", "table", "check", "checked_at"], "left_anti")
    store.append(stamped.select(*quality.LOG_COLUMNS), LOG_LAYER, LOG_TABLE)


def run_stage(run: RefreshRun, stage: str, write, results) -> bool:
    """Run one stage unless done; returns True when the stage did work."""
    state, checked_at = run.state(stage)
    if state == "done":
        return False
    resuming = state == "written"
    if not resuming:
        write()
        checked_at = now_text()
        run.record(stage, "written", checked_at)
    append_log_once(run.store, results(), run.run_id, checked_at, resuming)
    run.record(stage, "done", checked_at)
    return True


class RefreshRunning(RuntimeError):
    """Another job is writing the store."""


@contextmanager
def one_at_a_time(store: TableStore, take_over: bool = False):
    """Hold the store's marker file while a job writes its layers.

    The marker of a job that was killed stays.  Once it is certain that the job
    is gone, ``take_over`` goes on in its place.
    """
    jvm = store.spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(os.path.join(store.root, RUNS_LAYER, "running"))
    files = marker.getFileSystem(store.spark.sparkContext._jsc.hadoopConfiguration())
    if take_over:
        files.create(marker, True).close()
    elif not files.createNewFile(marker):
        raise RefreshRunning(f"another refresh is writing {store.root}; if it was killed, run again with take_over=True")
    try:
        yield
    finally:
        files.delete(marker, False)


# Stages --------------------------------------------------------------------------------------------------


def write_bronze(store: TableStore, landed: dict[str, DataFrame]) -> None:
    store.overwrite_all(landed, "bronze")


def write_silver(store: TableStore, bronze, as_of: dt.date) -> None:
    with shared_clustering(store.spark):
        store.overwrite_all(dict(build_silver(bronze, as_of).items()), "silver")


def write_gold(store: TableStore, silver_layer, params: RunParameters) -> None:
    silver = SilverTables(*[silver_layer[t] for t in SILVER_TABLES])
    report = demand_report(silver, params.plants, params.order_types, params.run_ts)
    store.overwrite(report, "gold", "demand_rpt", cluster_by=SERVING_ORDER)


def bronze_ingest(spark: SparkSession, source_dir: str, store: TableStore, params: RunParameters | None = None
                  ) -> DataFrame:
    """Land the ten extracts of ``source_dir`` as bronze tables, check and log their keys.

    Returns ``(table, row_count, column_count)`` of the written tables.
    """
    p = resolve(spark, params)
    landed = land_extracts(spark, source_dir, p.run_ts.isoformat(timespec="seconds"))
    with one_at_a_time(store):
        run = RefreshRun(store, quality.run_id_of(p.run_ts), ("bronze",))
        run_stage(run, "bronze", lambda: write_bronze(store, landed), lambda: bronze_results(store.layer("bronze")))
    return layer_counts(store, "bronze", [c.name for c in RAW_CONTRACTS], with_columns=True)


def silver_refresh(spark: SparkSession, bronze, store: TableStore, params: RunParameters | None = None
                   ) -> DataFrame:
    """Conform ``bronze`` (tables by name) into the five silver tables; check, log and count them."""
    p = resolve(spark, params)
    with one_at_a_time(store):
        run = RefreshRun(store, quality.run_id_of(p.run_ts), ("silver",))
        run_stage(run, "silver", lambda: write_silver(store, bronze, p.as_of),
                  lambda: silver_results(store.layer("silver")))
    return layer_counts(store, "silver", SILVER_TABLES)


def gold_refresh(spark: SparkSession, store: TableStore, params: RunParameters | None = None) -> DataFrame:
    """Build and store the demand report from the stored silver tables; check, log and summarise it."""
    p = resolve(spark, params)
    with one_at_a_time(store):
        run = RefreshRun(store, quality.run_id_of(p.run_ts), ("gold",))
        run_stage(run, "gold", lambda: write_gold(store, store.layer("silver"), p),
                  lambda: gold_results(store.layer("gold")))
    return report_summary(store.read("gold", "demand_rpt"))


def layer_counts(store: TableStore, layer: str, tables, with_columns: bool = False) -> DataFrame:
    """Row counts (and column counts) of stored tables, one union of aggregates."""
    frames = []
    for t in tables:
        df = store.read(layer, t)
        agg = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(f"{layer}.{t}" if layer != "bronze" else t).alias("table"), "row_count"
        )
        if with_columns:
            agg = agg.withColumn("column_count", F.lit(len(df.columns)).cast("bigint"))
        frames.append(agg)
    return quality.union_all(frames)


def table_row_counts(raw, silver: SilverTables, scoped: DataFrame, report: DataFrame,
                     raw_names=tuple(c.name for c in RAW_CONTRACTS), union: quality.Union = quality.union_all) -> DataFrame:
    """Rows of every raw, silver and gold table and of the scoped orders (17 rows)."""
    def count_of(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table"), "row_count")

    frames = [count_of(n, raw[n]) for n in raw_names]
    frames += [count_of(f"silver.{n}", df) for n, df in silver.items()]
    frames += [count_of("gold.scoped_orders", scoped), count_of("gold.demand_rpt", report)]
    return union(frames)


def stored_row_counts(store: TableStore, params: RunParameters) -> DataFrame:
    """``table_row_counts`` over the tables a refresh wrote."""
    silver_layer = store.layer("silver")
    silver = SilverTables(*[silver_layer[t] for t in SILVER_TABLES])
    scoped = scope_orders(silver.orders, params.plants, params.order_types)
    return table_row_counts(store.layer("bronze"), silver, scoped, store.read("gold", "demand_rpt"))


def daily_refresh(spark: SparkSession, source_dir: str, store: TableStore, params: RunParameters | None = None,
                  stages=STAGES, take_over: bool = False) -> DataFrame:
    """CSV extracts to bronze, silver and gold in order, resuming an unfinished attempt of the same run.

    ``stages`` limits which stages this invocation may run (in order); the
    returned table counts need all three layers written.  Only one refresh at a
    time writes a store; ``take_over`` goes on after one that was killed.
    """
    p = resolve(spark, params)
    steps = {
        "bronze": (lambda: write_bronze(store, land_extracts(spark, source_dir, p.run_ts.isoformat(timespec="seconds"))),
                   lambda: bronze_results(store.layer("bronze"))),
        "silver": (lambda: write_silver(store, store.layer("bronze"), p.as_of),
                   lambda: silver_results(store.layer("silver"))),
        "gold": (lambda: write_gold(store, store.layer("silver"), p), lambda: gold_results(store.layer("gold"))),
    }
    with one_at_a_time(store, take_over):
        run = RefreshRun(store, quality.run_id_of(p.run_ts), tuple(stages))
        for stage in STAGES:
            if stage in stages:
                run_stage(run, stage, *steps[stage])
    return stored_row_counts(store, p)


def quality_log(store: TableStore) -> DataFrame | None:
    return store.read_appended(LOG_LAYER, LOG_TABLE)


# Jobs over a source folder of raw tables ----------------------------------------------------------------


def silver_refresh_job(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """Silver refresh reading the raw tables of ``source_dir`` as bronze, into a new store of its own."""
    store = TableStore(spark, scratch_folder(spark, "silver-refresh"))
    return silver_refresh(spark, RawTables(spark, source_dir), store, params)


def gold_refresh_job(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    """Silver then gold refresh from the raw tables of ``source_dir``; returns the stored report's summary."""
    store = TableStore(spark, scratch_folder(spark, "gold-refresh"))
    silver_refresh(spark, RawTables(spark, source_dir), store, params)
    return gold_refresh(spark, store, params)


def table_row_counts_job(spark: SparkSession, source_dir: str, params: RunParameters | None = None) -> DataFrame:
    p = resolve(spark, params)
    raw = RawTables(spark, source_dir)
    silver = build_silver(raw, p.as_of)
    scoped = scope_orders(silver.orders, p.plants, p.order_types)
    report = demand_report(silver, p.plants, p.order_types, p.run_ts)
    return table_row_counts(raw, silver, scoped, report, union=settled_union)
