"""The incrementally maintained report against a full rebuild."""

import random

import pytest
from pyspark.sql import functions as F

from demandlake.operators.gold import REPORT_COLUMNS, demand_report
from demandlake.operators.silver import build_silver
from demandlake.operators.upsert import latest_versions
from demandlake.plans.incremental import BLOCK, IncrementalReport
from demandlake.plans.params import RunParameters
from demandlake.session import scratch_folder
from demandlake.sources.raw import RawTables
from frames import multiset


def rebuilt(raw, params):
    """The report from all order rows at once."""
    tables = {t: raw[t] for t in ("marc", "mara", "makt", "mbew", "marm", "cepc")}
    tables |= {"vbak": raw["vbak"].dropDuplicates(["VBELN"]), "vbep": raw["vbep"].dropDuplicates(["VBELN", "POSNR", "ETENR"]),
               "vbap": latest_versions(raw["vbap"])}
    return demand_report(build_silver(tables, params.as_of), params.plants, params.order_types, params.run_ts)


def split(raw, parts, seed):
    """Every order row in one of several batches, independently of the other rows of its order."""
    draws = {t: raw[t].withColumn("__part", F.pmod(F.xxhash64(F.lit(seed), *raw[t].columns), F.lit(parts))) for t in ("vbak", "vbep", "vbap")}
    return [{t: df.where(F.col("__part") == i).drop("__part") for t, df in draws.items()} for i in range(parts)]


@pytest.mark.parametrize("seed", [1])
def test_any_split_equals_a_full_rebuild(spark, odd_dir, seed):
    params, raw = RunParameters.from_session(spark), RawTables(spark, odd_dir)
    expected = multiset(rebuilt(raw, params).collect())
    current = IncrementalReport(spark, scratch_folder(spark, "incremental"), raw, params, block_digits=3)
    batches = split(raw, 3, seed)
    random.Random(seed).shuffle(batches)
    for i, batch in enumerate(batches):
        assert current.apply(str(i), **batch)
    assert not current.apply("1", **batches[1])
    assert multiset(current.report.select(*REPORT_COLUMNS).collect()) == expected and expected
    assert current.apply("again", **batches[0])  # the same rows under a new name
    assert multiset(current.report.select(*REPORT_COLUMNS).collect()) == expected


class Stopped(RuntimeError):
    pass


def test_a_stopped_batch_is_finished_and_rejected_items_leave(spark, small_dir, monkeypatch):
    params, raw = RunParameters.from_session(spark), RawTables(spark, small_dir)
    root = scratch_folder(spark, "incremental")
    current = IncrementalReport(spark, root, raw, params, block_digits=2)
    current.apply("first", vbak=raw["vbak"], vbep=raw["vbep"], vbap=raw["vbap"])
    before = current.report.toPandas()
    block = current._blocks(root, "report").where("order_number is not null").groupBy(BLOCK).count().first()[BLOCK]
    gone = {r[0] for r in current._blocks(root, "report").where(F.col(BLOCK) == block).select("order_number").collect()} - {None}
    rejected = latest_versions(raw["vbap"].where(F.col("VBELN").isin(*gone))).withColumns({"ABGRU": F.lit("99"), "AEDAT": F.lit("20991231")})

    write, done = IncrementalReport._write, []
    def stops(self, rows, folder, table):
        if folder == root and table == "report":
            raise Stopped
        done.append(table)
        write(self, rows, folder, table)
    monkeypatch.setattr(IncrementalReport, "_write", stops)
    with pytest.raises(Stopped):
        current.apply("second", vbap=rejected)
    monkeypatch.setattr(IncrementalReport, "_write", write)
    assert len(current.report.toPandas()) == len(before)
    restarted = IncrementalReport(spark, root, raw, params, block_digits=2)
    assert restarted.apply("second", vbap=rejected)
    after = {r["order_number"] for r in restarted.report.collect()}
    assert after == set(before["order_number"]) - gone and gone
    assert restarted.states()["second"][0] == "applied" and not restarted.apply("second", vbap=rejected)


def test_rows_are_stored_once(spark, small_dir):
    """A batch writes its rows once; preparing and applying it only writes the names of versions."""
    root, vbap = scratch_folder(spark, "incremental"), RawTables(spark, small_dir)["vbap"]
    current = IncrementalReport(spark, root)
    current.apply("first", vbap=vbap)
    files = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(root)
    assert files.where("VBELN is not null").count() == current.table("vbap").count() == latest_versions(vbap).count()
