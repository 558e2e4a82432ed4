"""The daily refresh over CSV extracts built from the small tables: reruns and restarts."""

import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlake.contracts import RAW_CONTRACTS
from demandlake.plans import refresh
from demandlake.session import scratch_folder
from demandlake.sources.csv_files import csv_export
from demandlake.sources.raw import read_raw
from demandlake.sources.store import TableStore, new_version


class Stopped(RuntimeError):
    pass


class StopsInGold(TableStore):
    """Simulates the refresh process dying while the report files are being written."""

    def overwrite(self, df: DataFrame, layer: str, table: str, cluster_by: tuple[str, ...] = ()) -> str:
        if layer == "gold":
            df.limit(10).write.parquet(os.path.join(self.table_path(layer, table), f"version={new_version()}"))
            raise Stopped()
        return super().overwrite(df, layer, table, cluster_by)


@pytest.fixture(scope="module")
def extracts(spark, small_dir):
    target = scratch_folder(spark, "test-extracts")
    for c in RAW_CONTRACTS:
        csv_export(read_raw(spark, small_dir, c.name), os.path.join(target, c.file_name))
    return target


def counts(df):
    return {r["table"]: r["row_count"] for r in df.collect()}


def test_rerun_gives_same_tables_and_twice_the_log(spark, extracts):
    store = TableStore(spark, scratch_folder(spark, "test-warehouse"))
    first = counts(refresh.daily_refresh(spark, extracts, store))
    second = counts(refresh.daily_refresh(spark, extracts, store))
    assert first == second and len(first) == 17
    assert refresh.quality_log(store).count() == 104


def test_restart_after_stop_in_gold(spark, extracts):
    root = scratch_folder(spark, "test-warehouse")
    with pytest.raises(Stopped):
        refresh.daily_refresh(spark, extracts, StopsInGold(spark, root))
    store = TableStore(spark, root)
    assert not store.exists("gold", "demand_rpt")  # the partial files were never committed
    assert refresh.quality_log(store).count() == 44  # bronze and silver checks only
    resumed = counts(refresh.daily_refresh(spark, extracts, store))
    clean = counts(refresh.daily_refresh(spark, extracts, TableStore(spark, scratch_folder(spark, "test-warehouse"))))
    assert resumed == clean
    log = refresh.quality_log(store)
    assert log.count() == 52
    assert log.groupBy("table", "check").count().where(F.col("count") > 1).count() == 0


def test_bronze_ingest_counts_and_lineage(spark, extracts, small_dir):
    store = TableStore(spark, scratch_folder(spark, "test-warehouse"))
    out = {r["table"]: (r["row_count"], r["column_count"]) for r in refresh.bronze_ingest(spark, extracts, store).collect()}
    for c in RAW_CONTRACTS:
        assert out[c.name] == (read_raw(spark, small_dir, c.name).count(), len(c.columns) + 2)
    vbak = store.read("bronze", "vbak")
    assert {r[0] for r in vbak.select("_source_file").distinct().collect()} <= {
        f for f in os.listdir(os.path.join(extracts, "VBAK.csv")) if f.endswith(".csv")
    }
    assert vbak.select("_ingested_at").distinct().count() == 1


def test_restart_after_logging_but_before_done(spark, extracts, monkeypatch):
    root = scratch_folder(spark, "test-warehouse")
    original = refresh.RefreshRun.record

    def record(self, stage, state, checked_at):
        if (stage, state) == ("gold", "done"):
            raise Stopped()
        return original(self, stage, state, checked_at)

    monkeypatch.setattr(refresh.RefreshRun, "record", record)
    with pytest.raises(Stopped):
        refresh.daily_refresh(spark, extracts, TableStore(spark, root))
    monkeypatch.setattr(refresh.RefreshRun, "record", original)
    store = TableStore(spark, root)
    assert refresh.quality_log(store).count() == 52  # gold results were appended before the stop
    refresh.daily_refresh(spark, extracts, store)
    log = refresh.quality_log(store)
    assert log.count() == 52
    assert log.groupBy("table", "check").count().where(F.col("count") > 1).count() == 0


def test_changed_extracts_reach_the_report_after_a_job_of_its_own(spark, extracts, small_dir):
    """Bronze is landed alone, then half of the headers go: the daily refresh must not build on the old landing."""
    changed = scratch_folder(spark, "test-extracts")
    for c in RAW_CONTRACTS:
        rows = read_raw(spark, small_dir, c.name)
        csv_export(rows.where("VBELN like '%1'") if c.name == "vbak" else rows, os.path.join(changed, c.file_name))
    store = TableStore(spark, scratch_folder(spark, "test-warehouse"))
    refresh.bronze_ingest(spark, extracts, store)
    got = counts(refresh.daily_refresh(spark, changed, store))
    clean = counts(refresh.daily_refresh(spark, changed, TableStore(spark, scratch_folder(spark, "test-warehouse"))))
    assert got == clean and 0 < got["vbak"] < read_raw(spark, small_dir, "vbak").count()


def test_a_second_refresh_is_refused_until_the_first_ends(spark, extracts):
    store = TableStore(spark, scratch_folder(spark, "test-warehouse"))
    with refresh.one_at_a_time(store):
        with pytest.raises(refresh.RefreshRunning):
            refresh.daily_refresh(spark, extracts, store)
        with refresh.one_at_a_time(store, take_over=True):
            pass
    with refresh.one_at_a_time(store):
        pass
