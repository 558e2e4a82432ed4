import pytest
from pyspark.sql import functions as F

from demandlake.operators import pseudonymize as ps
from demandlake.plans import masking
from demandlake.plans.context import raw_tables


@pytest.fixture(scope="module")
def rewritten(spark, small_dir):
    return ps.anonymize_master_data(raw_tables(spark, small_dir))


def test_labels_follow_text_order(spark):
    values = spark.createDataFrame([("b",), ("a",), ("B",), ("a ",), ("é",)], "value string")
    got = [tuple(r) for r in ps.label_values(values, "X-", 2).orderBy("label").collect()]
    assert got == [("B", "X-01"), ("a", "X-02"), ("a ", "X-03"), ("b", "X-04"), ("é", "X-05")]


def test_wide_ranks_are_never_cut(spark):
    values = spark.range(1, 124).select(F.format_string("v%04d", "id").alias("value"))
    labels = [r["label"] for r in ps.label_values(values, "PLNT-", 2).orderBy("value").collect()]
    assert labels[8] == "PLNT-09" and labels[-1] == "PLNT-123" and len(set(labels)) == 123


def test_maps_are_ranked_per_domain(spark, rewritten):
    _, maps = rewritten
    for domain in ps.DOMAINS:
        rows = maps.where(F.col("domain") == domain.name).orderBy("value").collect()
        expected = [f"{domain.prefix}{i:0{domain.width}d}" for i in range(1, len(rows) + 1)]
        assert [r["label"] for r in rows] == expected


def test_joins_survive_pseudonymisation(spark, small_dir):
    rows = masking.pseudonym_join_preservation(spark, small_dir).collect()
    assert len(rows) == 5 and all(r["before"] == r["after"] for r in rows)
    assert any(r["before"] > 0 for r in rows)


def test_join_row_count_matches_a_real_join(spark, small_dir):
    raw = raw_tables(spark, small_dir)
    fast = masking.join_row_count(raw["marc"], raw["mbew"], (("MATNR", "MATNR"), ("WERKS", "BWKEY"))).first()[0]
    marc = raw["marc"].where("MATNR <> '' AND WERKS <> ''")
    mbew = raw["mbew"].where("MATNR <> '' AND BWKEY <> ''")
    slow = marc.join(mbew, (marc.MATNR == mbew.MATNR) & (marc.WERKS == mbew.BWKEY)).count()
    assert fast == slow


def test_rewritten_tables(spark, rewritten):
    tables, maps = rewritten
    marc = tables["marc"]
    assert marc.where(F.col("DISPO").rlike("^[0-9a-f]{12}$") | (F.col("DISPO") == "")).count() == marc.count()
    assert tables["makt"].where(F.col("MAKTX") != F.concat(F.lit("Product "), F.col("MATNR"))).count() == 0
    assert tables["mara"].where((F.col("ERNAM") != "") | (F.col("AENAM") != "")).count() == 0
    personal = ["VERAK", "VERAK_USER", "NAME1", "NAME2", "NAME3", "NAME4", "USNAM"]
    assert tables["cepc"].where(F.greatest(*[F.col(c) != "" for c in personal])).count() == 0
    # A profit centre that the profit-centre table does not list stays in clear.
    centers = maps.where(F.col("domain") == "profit_center").select("value")
    unmapped = marc.join(centers, marc.PRCTR == centers.value, "left_anti").where(F.col("PRCTR") != "")
    assert unmapped.where(F.col("PRCTR").startswith("PC-")).count() == unmapped.count()


def test_unmapped_values_are_kept(spark):
    df = spark.createDataFrame([("a",), ("z",), ("",)], "c string")
    mapping = spark.createDataFrame([("a", "L-1")], "value string, label string")
    assert sorted(r[0] for r in ps.apply_pseudonym_map(df, "c", mapping).collect()) == ["", "L-1", "z"]
    assert ps.apply_pseudonym_map(df, "missing", mapping).collect() == df.collect()


def test_filter_domains(spark, rewritten):
    _, maps = rewritten
    rows = {r["domain"]: r for r in ps.filter_domains(maps, ["ORD-TYPE-B", "ORD-TYPE-A", "ORD-TYPE-C"]).collect()}
    assert set(rows) == {"plant", "order_type", "material", "profit_center", "segment"}
    assert rows["order_type"]["labels"] == ["ORD-TYPE-A", "ORD-TYPE-B", "ORD-TYPE-C"]
    assert rows["plant"]["labels"] == sorted(rows["plant"]["labels"]) and rows["material"]["labels"] is None
    assert rows["plant"]["size"] == len(rows["plant"]["labels"])


def test_empty_domains_and_unmapped_values(spark):
    maps = spark.createDataFrame([("plant", "x", "PLNT-01")], "domain string, value string, label string")
    rows = {r["domain"]: r for r in ps.filter_domains(maps, []).collect()}
    assert len(rows) == 5 and rows["segment"]["size"] == 0 and rows["plant"]["labels"] == ["PLNT-01"]
    df = spark.createDataFrame([("x",), ("y",)], "c string")
    assert {r[0] for r in ps.apply_pseudonym_map(df, "c", maps.select("value", "label"), unmapped="null").collect()} == {"PLNT-01", None}
