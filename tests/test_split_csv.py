"""Large CSV files with line breaks in values: rows as from one task, read by many."""

import pytest
from pyspark.sql import functions as F

from demandlake.plans.context import raw_tables
from demandlake.session import scratch_folder
from demandlake.sources.csv_files import csv_export, csv_scan
from frames import multiset


@pytest.fixture
def small_splits(spark):
    """Tasks read at most 2,000 bytes of a file."""
    names = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = [spark.conf.get(n) for n in names]
    for name, value in zip(names, ("2000", "0")):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


# Made-up values: breaks at the start, the end and alone, quotes beside them, and more lines than a split holds.
AWKWARD = ["plain", "a\nb", "\n", "\n\n", '"\n"', 'x"\n', '\n"y', 'say "hi"', ",\n,", "c\r\nd", " pad ", "é\nñ", None, "NA", "z" * 3000, "line\n" * 900]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_awkward_values_at_every_split(spark, small_splits, tmp_path, end):
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    rows = [(str(i), AWKWARD[i % 16], AWKWARD[i * 7 % 16 if i % 3 else 0]) for i in range(200)]
    for part in (0, 1):
        text = end.join(["\ufeffid,left,right"] + [f"{i},{quoted(a)},{quoted(b)}" for i, a, b in rows[part::2]])
        (tmp_path / f"{part}.csv").write_bytes((text + end * (1 + part)).encode())
    got = csv_scan(spark, str(tmp_path), file_column="path", split=True)
    assert got.columns == ["id", "left", "right", "path"]
    assert multiset(got.drop("path").collect()) == multiset(rows)
    assert {(int(r["id"]) % 2, r["path"][-5:]) for r in got.collect()} == {(0, "0.csv"), (1, "1.csv")}


def test_short_and_long_records(spark, small_splits, tmp_path):
    lines = ["a,b,c"] + ['1', '2,"x\ny"', "3,4,5,6", ",,", '"",,7', ""] * 200
    (tmp_path / "t.csv").write_text("\n".join(lines))
    got = multiset(csv_scan(spark, str(tmp_path), split=True).collect())
    assert got == multiset(csv_scan(spark, str(tmp_path), split=False).collect()) and sum(got.values()) == 1000


def test_item_extract_is_read_by_many_tasks(spark, small_splits, odd_dir):
    items = raw_tables(spark, odd_dir)["vbap"].withColumn("ARKTX", F.concat("ARKTX", F.lit('\n"note"')))
    path = scratch_folder(spark, "split-csv")
    csv_export(items, path, single_file=True)
    got = csv_scan(spark, path, split=True)
    assert multiset(got.collect()) == multiset(csv_scan(spark, path, split=False).collect()) and got.count() == items.count()
    assert spark.read.text(path).rdd.getNumPartitions() > 10


def test_wide_tables_are_compared_at_once(spark, odd_dir):
    """Comparing used to keep the optimizer busy without end, as it took twice as long with each further column."""
    path = scratch_folder(spark, "split-csv")
    csv_export(raw_tables(spark, odd_dir)["vbap"], path)
    got, want = csv_scan(spark, path, split=True), csv_scan(spark, path)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_broken_files_fail(spark, small_splits, tmp_path):
    good, bad = "a,b\n" + "1,2\n" * 1000, {"header": "b,a\n1,2\n", "no end": 'a,b\n1,"2\n', "unquoted": 'a,b\n5",2\n7",2\n'}
    for message, text in bad.items():
        folder = tmp_path / message
        folder.mkdir()
        (folder / "1.csv").write_text(good)
        (folder / "2.csv").write_text(text)
        with pytest.raises(Exception, match=message):
            csv_scan(spark, str(folder), split=True).collect()
    assert csv_scan(spark, str(tmp_path / "unquoted"), split=False).where("a = '5\"'").count() == 1
