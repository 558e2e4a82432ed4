import os

from pyspark.sql import functions as F

from demandlake.contracts import VBAK, VBAP, VBEP
from demandlake.operators.projection import contract_projection
from demandlake.operators.upsert import ITEM_COLUMNS, latest_versions, merge_item_versions
from demandlake.session import scratch_folder
from demandlake.sources.csv_files import csv_export
from demandlake.sources.raw import read_raw
from demandlake.streaming.ingest import landed_file_counts, start_extract_ingest
from demandlake.streaming.totals import current_totals, demand_totals, start_demand_totals


def split(df, parts):
    return [df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i) for i in range(parts)]


def test_incremental_ingest_survives_restart(spark, small_dir):
    root = scratch_folder(spark, "test-stream")
    landing, bronze, checkpoint = (os.path.join(root, d) for d in ("landing", "bronze", "checkpoint"))
    headers = contract_projection(read_raw(spark, small_dir, "vbak"), VBAK)
    parts = split(headers, 6)
    for i, part in enumerate(parts):
        csv_export(part, landing, mode="append", single_file=True)
        if i in (2, 5):  # stop after the first half, restart after the rest arrived
            start_extract_ingest(spark, landing, bronze, checkpoint, VBAK).awaitTermination()
    row = landed_file_counts(spark, {"vbak": bronze}).first()
    assert row["row_count"] == headers.count() and row["files"] == 6
    landed = spark.read.parquet(bronze).select(*VBAK.columns)
    # CSV carries no difference between '' and NULL: both arrive as NULL.
    expected = headers.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in headers.columns])
    assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0


def test_many_tasks_land_one_large_file(spark):
    root = scratch_folder(spark, "test-large-file")
    landing, bronze, checkpoint = (os.path.join(root, d) for d in ("landing", "bronze", "checkpoint"))
    lines = spark.range(3000).select(*[F.concat(F.lit(c), F.col("id")).alias(c) for c in VBEP.columns])
    csv_export(lines, landing, single_file=True)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "64k")
    try:
        start_extract_ingest(spark, landing, bronze, checkpoint, VBEP).awaitTermination()
    finally:
        spark.conf.set(setting, before)
    landed = spark.read.parquet(bronze)
    assert landed.select("_metadata.file_name").distinct().count() > 1  # each task writes a file
    assert [r[0] for r in landed.select("_source_file").distinct().collect()] == [f for f in os.listdir(landing) if f.endswith(".csv")]
    assert landed.count() == 3000 and lines.exceptAll(landed.select(*VBEP.columns)).isEmpty()


def test_streaming_totals_equal_batch_totals(spark, small_dir):
    root = scratch_folder(spark, "test-totals")
    items = read_raw(spark, small_dir, "vbap").select(*ITEM_COLUMNS)
    landing, changes, checkpoint = (os.path.join(root, d) for d in ("landing", "changes", "checkpoint"))
    for i, part in enumerate(split(items, 4)):
        part.coalesce(1).write.mode("append").parquet(landing)
        if i in (1, 3):
            start_demand_totals(spark, landing, items.schema, changes, checkpoint).awaitTermination()
    streamed = current_totals(spark, changes)
    batch = demand_totals(items)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_merge_is_independent_of_batching(spark, odd_dir):
    items = read_raw(spark, odd_dir, "vbap").select(*ITEM_COLUMNS)
    expected = latest_versions(items)
    for parts, order in ((3, [0, 1, 2]), (4, [3, 1, 0, 2])):
        batches = split(items, parts)
        current = None
        for i in order:
            current = merge_item_versions(current, batches[i]).checkpoint()
        assert current.exceptAll(expected).count() == 0 and expected.exceptAll(current).count() == 0
    assert expected.count() == items.select(*VBAP.keys).distinct().count()


def test_later_version_wins(spark):
    cols = ", ".join(f"{c} string" for c in ITEM_COLUMNS)
    base = dict.fromkeys(ITEM_COLUMNS, "x")
    old = dict(base, VBELN="O1", POSNR="10", KWMENG="1", AEDAT="20240101")
    new = dict(base, VBELN="O1", POSNR="10", KWMENG="2", AEDAT="20240301")
    bad = dict(base, VBELN="O1", POSNR="10", KWMENG="3", AEDAT="bad")
    rows = lambda *rs: spark.createDataFrame([tuple(r[c] for c in ITEM_COLUMNS) for r in rs], cols)
    merged = merge_item_versions(merge_item_versions(None, rows(new)), rows(old, bad))
    assert [r["KWMENG"] for r in merged.collect()] == ["2"]


def test_latest_versions_match_python(spark, odd_dir):
    import re
    import datetime as dt

    items = read_raw(spark, odd_dir, "vbap").select(*ITEM_COLUMNS)

    def changed(text):
        if text is None or not re.fullmatch(r"[0-9]{8}", text):
            return None
        try:
            return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
        except ValueError:
            return None

    def rank(row):
        date = changed(row["AEDAT"])
        others = [c for c in ITEM_COLUMNS if c not in ("VBELN", "POSNR", "AEDAT")] + ["AEDAT"]
        # Latest date first (no date last), then the other columns ascending with NULL last.
        key = [(date is None, -(date.toordinal()) if date else 0)]
        key += [(row[c] is None, (row[c] or "").encode()) for c in others]
        return key

    best = {}
    for row in items.collect():
        k = (row["VBELN"], row["POSNR"])
        if k not in best or rank(row) < rank(best[k]):
            best[k] = row
    got = {(r["VBELN"], r["POSNR"]): tuple(r) for r in latest_versions(items).collect()}
    assert got == {k: tuple(v) for k, v in best.items()}
