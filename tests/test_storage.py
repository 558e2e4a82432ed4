import os

import pytest
from pyspark.sql import functions as F

from demandlake.contracts import VBAK
from demandlake.operators.projection import MissingKeyColumnError, contract_projection
from demandlake.session import scratch_folder
from demandlake.sources.csv_files import csv_export, csv_scan, raw_export_scan
from demandlake.sources.store import TableStore


def test_overwrite_replaces_rows_and_schema(spark):
    store = TableStore(spark, scratch_folder(spark, "test-store"))
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    store.overwrite(df, "bronze", "t")
    store.overwrite(df, "bronze", "t")
    assert sorted(store.read("bronze", "t").collect()) == sorted(df.collect())
    store.overwrite(df.select("id"), "bronze", "t")
    assert store.read("bronze", "t").columns == ["id"]
    # A second store instance sees the latest commit.
    assert TableStore(spark, store.root).read("bronze", "t").columns == ["id"]


def test_reader_keeps_its_version_while_a_new_one_is_committed(spark):
    store = TableStore(spark, scratch_folder(spark, "test-store"))
    store.overwrite(spark.range(5), "gold", "r")
    pinned = store.read("gold", "r")
    store.overwrite(spark.range(50), "gold", "r")
    assert pinned.count() == 5 and store.read("gold", "r").count() == 50


def test_append_accepts_new_columns(spark):
    store = TableStore(spark, scratch_folder(spark, "test-store"))
    store.append(spark.createDataFrame([(1,)], "a int"), "silver", "log")
    store.append(spark.createDataFrame([(2, "x")], "a int, b string"), "silver", "log")
    rows = sorted(tuple(r) for r in store.read_appended("silver", "log").select("a", "b").collect())
    assert rows == [(1, None), (2, "x")]


def test_contract_projection_matches_by_name(spark):
    df = spark.createDataFrame([("x", "ORD-1", "500", "extra")], "AUART string, VBELN string, MANDT string, Z string")
    projected = contract_projection(df, VBAK)
    assert projected.columns == ["MANDT", "VBELN", "AUART"]
    with pytest.raises(MissingKeyColumnError):
        contract_projection(df.drop("VBELN"), VBAK)


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up text values with the awkward cases of real extracts.
    rows = [
        ("001", '  pad  ', 'say "hi"', "a,b;c"),
        ("NA", "line1\nline2", "Ação ñ ü", None),
        ("null", "", "x", "y"),
    ]
    df = spark.createDataFrame(rows, "A string, B string, C string, D string")
    target = os.path.join(scratch_folder(spark, "test-csv"), "T.csv")
    csv_export(df, target)
    back = raw_export_scan(spark, target)
    expected = {tuple("" if v is None else v for v in r) for r in rows}
    assert {tuple(r) for r in back.collect()} == expected
    scanned = {tuple(r) for r in csv_scan(spark, target).collect()}
    assert ("null", None, "x", "y") in scanned  # '' and NULL both arrive as NULL in a plain scan


def test_csv_scan_bom_short_and_long_records(spark):
    folder = scratch_folder(spark, "test-csv")
    os.makedirs(folder)
    path = os.path.join(folder, "X.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\ufeffA,B,C\n1,2\n3,4,5,6\n")
    df = csv_scan(spark, path)
    assert df.columns == ["A", "B", "C"]
    assert [tuple(r) for r in df.orderBy("A").collect()] == [("1", "2", None), ("3", "4", "5")]
    assert raw_export_scan(spark, path).where(F.col("A") == "1").first()["C"] == ""


def test_table_scan_reads_a_chosen_version(spark):
    from demandlake.sources.store import table_scan

    root = scratch_folder(spark, "test-store")
    store = TableStore(spark, root)
    first = store.overwrite(spark.range(3), "silver", "t")
    store.overwrite(spark.range(7), "silver", "t")
    assert table_scan(spark, root, "silver", "t").count() == 7
    assert table_scan(spark, root, "silver", "t", first).count() == 3


def test_missing_key_column_in_a_parquet_extract_fails(spark):
    from demandlake.sources.raw import read_raw

    folder = scratch_folder(spark, "test-raw")
    spark.createDataFrame([("500", "20250101")], "MANDT string, ERDAT string").write.parquet(
        os.path.join(folder, "vbak.parquet"))
    with pytest.raises(MissingKeyColumnError):
        contract_projection(read_raw(spark, folder, "vbak", declared_layout=False), VBAK)
    # The declared layout binds by name; a column the file lacks reads as NULL.
    assert read_raw(spark, folder, "vbak").first()["VBELN"] is None


def test_csv_parts_with_another_header_fail(spark, tmp_path):
    import pytest

    from demandlake.sources.csv_files import csv_scan

    for name, text in (("1.csv", "A,B\na1,b1\n"), ("2.csv", "B,A\nb2,a2\n")):
        (tmp_path / name).write_text(text)
    with pytest.raises(Exception, match="header"):
        csv_scan(spark, str(tmp_path)).collect()
