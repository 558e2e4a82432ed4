"""Edge decisions of the silver and gold layers, on tiny raw extracts built in the tests."""

import datetime as dt

from pyspark.sql import functions as F

from demandlake.contracts import CEPC, MAKT, MARA, MARC, MARM, MBEW, VBAK, VBAP, VBEP
from demandlake.operators import conform
from demandlake.operators.dedupe import dedupe_by_key
from demandlake.operators.gold import demand_report
from demandlake.operators.silver import build_silver, silver_materials, silver_orders

RUN = "2025-06-30T06:00:00"


def table(spark, contract, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in contract.columns) for r in rows],
                                 ", ".join(f"{c} string" for c in contract.columns))


def raw_tables(spark, items=None, lines=None, marc=None, makt=None, marm=None, cepc=None):
    header = {"MANDT": "500", "VBELN": "ORD-1", "ERDAT": "20250101", "AUART": "ORD-TYPE-A", "WAERK": "EUR",
              "NETWR": "10.00", "KUNNR": "CUST-1"}
    item = {"MANDT": "500", "VBELN": "ORD-1", "POSNR": "000010", "MATNR": "MAT-1", "WERKS": "PLNT-01",
            "PSTYV": "NORM", "KWMENG": "10", "VRKME": "ST", "MEINS": "ST", "NETPR": "1.00", "WAERK": "USD",
            "PRCTR": "PC-ITEM", "EKGRP": "ITEM"}
    line = {"MANDT": "500", "VBELN": "ORD-1", "POSNR": "000010", "ETENR": "0001", "EDATU": "20250801",
            "VRKME": "ST", "MEINS": "ST"}
    plant = {"MANDT": "500", "MATNR": "MAT-1", "WERKS": "PLNT-01", "DISPO": "D1", "PRCTR": "PC-1", "EKGRP": "E1"}
    text = {"MANDT": "500", "MATNR": "MAT-1", "SPRAS": "E", "MAKTX": "Pump"}
    center = {"MANDT": "500", "PRCTR": "PC-1", "DATAB": "20100101", "DATBI": "99991231", "KOKRS": "C001",
              "SPRAS": "P", "NPRCTR": "SEG-1", "ABTEI": "DEPT"}
    return {
        "vbak": table(spark, VBAK, [header]),
        "vbap": table(spark, VBAP, items or [item]),
        "vbep": table(spark, VBEP, lines or [line]),
        "marc": table(spark, MARC, marc or [plant]),
        "mara": table(spark, MARA, [{"MANDT": "500", "MATNR": "MAT-1", "MEINS": "ST"}]),
        "makt": table(spark, MAKT, makt if makt is not None else [text]),
        "mbew": table(spark, MBEW, [{"MANDT": "500", "MATNR": "MAT-1", "BWKEY": "PLNT-01", "VERPR": "2.5"}]),
        "marm": table(spark, MARM, marm or []),
        "cepc": table(spark, CEPC, cepc or [center]),
    }, item, line, plant


def test_header_and_item_currency_are_both_kept(spark):
    raw, *_ = raw_tables(spark)
    row = silver_orders(raw["vbak"], raw["vbep"], raw["vbap"]).first()
    assert (row["currency"], row["item_currency"]) == ("EUR", "USD")


def test_master_data_decides_organisation_and_missing_pair_drops_the_row(spark):
    raw, item, *_ = raw_tables(spark)
    other = dict(item, POSNR="000020", WERKS="PLNT-02")
    raw2, *_ = raw_tables(spark, items=[item, other],
                          lines=[{"MANDT": "500", "VBELN": "ORD-1", "POSNR": p, "ETENR": "0001", "EDATU": "20250801"}
                                 for p in ("000010", "000020")])
    rows = demand_report(build_silver(raw2, "2025-06-30"), None, None, RUN).collect()
    assert [r["order_item"] for r in rows] == ["000010"]
    assert (rows[0]["profit_center"], rows[0]["purchasing_group"]) == ("PC-1", "E1")


def test_item_with_only_a_second_schedule_line_is_dropped(spark):
    raw, _, line, _ = raw_tables(spark, lines=[{"MANDT": "500", "VBELN": "ORD-1", "POSNR": "000010",
                                                 "ETENR": "0002", "EDATU": "20250801"}])
    assert silver_orders(raw["vbak"], raw["vbep"], raw["vbap"]).count() == 0


def test_material_without_english_text_keeps_its_row(spark):
    raw, *_ = raw_tables(spark, makt=[{"MANDT": "500", "MATNR": "MAT-1", "SPRAS": "P", "MAKTX": "Bomba"}])
    rows = silver_materials(raw["marc"], raw["mara"], raw["makt"]).collect()
    assert len(rows) == 1 and rows[0]["material_description"] is None


def test_zero_denominator_is_not_a_ratio(spark):
    ratios = [{"MANDT": "500", "MATNR": "MAT-1", "MEINH": "PAL", "UMREZ": "100", "UMREN": "0"},
              {"MANDT": "500", "MATNR": "MAT-1", "MEINH": "BOX", "UMREZ": None, "UMREN": "1"}]
    raw, *_ = raw_tables(spark, marm=ratios)
    got = conform.silver_uom_conversion(raw["marm"]).collect()
    assert [(r["alt_uom"], r["numerator"]) for r in got] == [("BOX", None)]


def test_validity_bounds_are_inclusive_and_null_bounds_drop(spark):
    base = {"MANDT": "500", "KOKRS": "C001", "SPRAS": "P", "NPRCTR": "SEG", "ABTEI": "D"}
    rows = [dict(base, PRCTR="A", DATAB="20250630", DATBI="20250701"),
            dict(base, PRCTR="B", DATAB="20240101", DATBI="20250630"),
            dict(base, PRCTR="C", DATAB=None, DATBI="99991231"),
            dict(base, PRCTR="D", DATAB="", DATBI="00000000")]
    cepc = table(spark, CEPC, rows)
    assert sorted(r["PRCTR"] for r in conform.valid_as_of(cepc, dt.date(2025, 6, 30)).collect()) == ["A", "B"]


def test_profit_centre_tie_rule(spark):
    base = {"MANDT": "500", "PRCTR": "PC-1", "KOKRS": "C001", "SPRAS": "P", "ABTEI": "D"}
    rows = [dict(base, DATAB="20100101", DATBI="99991231", NPRCTR="SEG-B"),
            dict(base, DATAB="20100101", DATBI="99991231", NPRCTR="SEG-A"),
            dict(base, DATAB="20050101", DATBI="20991231", NPRCTR="SEG-DUP"),
            dict(base, DATAB="20100101", DATBI="99991231", NPRCTR=None)]
    for order in (rows, list(reversed(rows))):
        got = conform.silver_profit_centers(table(spark, CEPC, order), "2025-06-30").collect()
        assert [r["segment_profit_center"] for r in got] == ["SEG-A"]


def test_dedup_survivor_does_not_depend_on_input_order(spark):
    rows = [("M1", "KG", "B"), ("M1", "ST", "A"), ("M1", None, "A"), ("M2", "ST", None)]
    df = spark.createDataFrame(rows, "MATNR string, MEINS string, MATKL string")
    expected = sorted(tuple(r) for r in dedupe_by_key(df, ["MATNR"]).collect())
    assert expected == [("M1", "KG", "B"), ("M2", "ST", None)]
    shuffled = spark.createDataFrame(list(reversed(rows)), df.schema).repartition(3)
    assert sorted(tuple(r) for r in dedupe_by_key(shuffled, ["MATNR"]).collect()) == expected


def test_rejected_and_excluded_items(spark):
    raw, item, *_ = raw_tables(spark)
    variants = [dict(item, POSNR="1", ABGRU=""), dict(item, POSNR="2", ABGRU=" "), dict(item, POSNR="3", PSTYV="YOPR"),
                dict(item, POSNR="4", PSTYV="yopr"), dict(item, POSNR="5", PSTYV=None), dict(item, POSNR="6", PSTYV="")]
    kept = conform.conform_order_items(table(spark, VBAP, variants)).select("order_item").collect()
    assert sorted(r[0] for r in kept) == ["1", "4", "6"]
    assert conform.conform_order_items(table(spark, VBAP, variants)).where(F.col("order_item") == "1").count() == 1
