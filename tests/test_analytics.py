"""Aggregates of the report checked against plain Python over the collected rows."""

import collections
import decimal
import math

import pytest
from pyspark.sql import functions as F
from demandlake.functions.parsing import parse_erp_date
from demandlake.operators import analytics
from demandlake.plans.context import report, silver_tables


@pytest.fixture(scope="module")
def rows_with_ratios(spark, odd_dir):
    return report(spark, odd_dir, keep_ratios=True).checkpoint()


def test_monthly_series(spark, rows_with_ratios):
    got = {(r["KEY"], r["month"]): r for r in analytics.demand_by_key_month(rows_with_ratios).collect()}
    groups = collections.defaultdict(list)
    for r in rows_with_ratios.collect():
        groups[(r["KEY"], r["delivery_date"].replace(day=1))].append(r)
    assert set(got) == set(groups)
    for k, rs in groups.items():
        q = [r["quantity_base_uom"] for r in rs if r["quantity_base_uom"] is not None]
        assert got[k]["rows"] == len(rs) and got[k]["quantity_base_uom"] == (sum(q) if q else None)
        assert got[k]["orders"] == len({r["order_number"] for r in rs})


def test_plant_order_type_value(spark, rows_with_ratios):
    got = {(r["plant"], r["order_type"]): r for r in analytics.demand_by_plant_order_type(rows_with_ratios).collect()}
    groups = collections.defaultdict(list)
    for r in rows_with_ratios.collect():
        groups[(r["plant"], r["order_type"])].append(r)
    for k, rs in groups.items():
        value = sum((r["unit_price"] * r["quantity_base_uom"] for r in rs
                     if r["unit_price"] is not None and r["quantity_base_uom"] is not None), decimal.Decimal(0))
        assert got[k]["value"] == value and got[k]["priced_rows"] == sum(r["unit_price"] is not None for r in rs)


def test_top_materials(spark, rows_with_ratios):
    got = analytics.top_materials_per_plant(rows_with_ratios).collect()
    totals = collections.defaultdict(lambda: collections.defaultdict(int))
    seen = collections.defaultdict(set)
    for r in rows_with_ratios.collect():
        seen[r["plant"]].add(r["material_number"])
        if r["quantity_base_uom"] is not None:
            totals[r["plant"]][r["material_number"]] += r["quantity_base_uom"]
    for plant, materials in seen.items():
        ranked = sorted(materials, key=lambda m: (-(totals[plant].get(m) or -math.inf)
                                                  if m in totals[plant] else math.inf, m))
        expected = ranked[:10]
        mine = [r["material_number"] for r in sorted((r for r in got if r["plant"] == plant), key=lambda r: r["rank"])]
        assert mine == expected


def test_approximate_aggregates_within_bounds(spark, rows_with_ratios, odd_dir):
    exact = collections.defaultdict(set)
    for r in rows_with_ratios.collect():
        if r["KEY"] is not None:
            exact[r["plant"]].add(r["KEY"])
    for r in analytics.approx_distinct_keys_per_plant(rows_with_ratios).collect():
        n = len(exact[r["plant"]])
        assert abs(r["approx_keys"] - n) <= math.ceil(0.05 * n)
    orders = silver_tables(spark, odd_dir).orders
    values = collections.defaultdict(list)
    for r in orders.select("plant", "order_qty").collect():
        if r["order_qty"] is not None:
            values[r["plant"]].append(r["order_qty"])
    for r in analytics.approx_order_qty_quantiles(orders).collect():
        vs = sorted(values[r["plant"]])
        assert r["n"] == len(vs)
        if vs:
            for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
                ranks = [i + 1 for i, v in enumerate(vs) if v == got]
                assert ranks and min(abs(k - q * len(vs)) for k in ranks) <= 0.01 * len(vs) + 1


def test_conversion_outcomes_partition_the_report(spark, rows_with_ratios):
    counts = {r["outcome"]: r["row_count"] for r in analytics.conversion_outcome_counts(rows_with_ratios).collect()}
    assert counts["same_unit"] + counts["ratio_found"] + counts["no_ratio"] == rows_with_ratios.count()
    gaps = analytics.unit_conversion_gaps(rows_with_ratios)
    assert gaps.agg(F.sum("rows")).first()[0] == counts["no_ratio"]


def test_key_collisions(spark):
    rows = [("A", "BC", "D"), ("AB", "C", "D"), ("S", "P", "M"), ("S", "P", "M")]
    df = spark.createDataFrame(rows, "segment_profit_center string, plant string, material_number string")
    df = df.withColumn("KEY", F.concat(F.coalesce("segment_profit_center", F.lit("")), "plant", "material_number"))
    got = [tuple(r) for r in analytics.key_collision_report(df).collect()]
    assert got == [("ABCD", 2, 2)]
