"""Shape of the physical plans: no Python in the hot path, no cartesian products, filters at the scan."""

import re

import pytest

from demandlake.operators import serving
from demandlake.operators.gold import scope_orders
from demandlake.plans import checks, refresh
from demandlake.plans.context import report, silver_tables
from demandlake.plans.params import RunParameters
from demandlake.session import shared_clustering
from demandlake.sources.raw import RawTables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan(spark, small_dir):
    text = plan_text(report(spark, small_dir))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text
    # The plants reach the scans of order items, materials at plants and valuation.
    assert text.count("In(WERKS") >= 2 and "In(BWKEY" in text


def all_checks(spark, source_dir):
    params = RunParameters.from_session(spark)
    return checks.all_suites(RawTables(spark, source_dir), params.as_of, params.run_ts, params)


def all_counts(spark, source_dir):
    """The counts of all tables as one plan."""
    params, silver, rows = RunParameters.from_session(spark), silver_tables(spark, source_dir), report(spark, source_dir)
    scoped = scope_orders(silver.orders, params.plants, params.order_types)
    return refresh.table_row_counts(RawTables(spark, source_dir), silver, scoped, rows)


@pytest.mark.parametrize("job", [checks.dq_positive, all_checks, all_counts, refresh.table_row_counts_job])
def test_growing_tables_are_not_broadcast(spark, small_dir, job):
    """Only profit centres may be gathered on the driver, however small the other tables' files are."""
    joins = re.findall(r"BroadcastHashJoin \[(\w+)#", plan_text(job(spark, small_dir)))
    assert set(joins) <= {"profit_center"}


def test_each_table_is_checked_and_counted_by_its_own_job(spark, small_dir, monkeypatch):
    """What is logged or returned only puts finished results together, so no plan spans all tables."""
    results = []
    monkeypatch.setattr(checks, "log_results", lambda store, df, *stamps: results.append(df))
    checks.build_quality_log(spark, small_dir)
    results.append(refresh.table_row_counts_job(spark, small_dir))
    assert [df.count() for df in results] == [52, 52, 17]
    for df in results:
        assert not re.search("FileScan|Exchange|Join", plan_text(df))


def test_orders_are_shuffled_once(spark, small_dir):
    orders = silver_tables(spark, small_dir).orders
    with shared_clustering(spark):
        assert plan_text(orders).count("Exchange hashpartitioning") == 3


def test_page_plan_is_a_top_k(spark, small_dir):
    page = serving.report_page(report(spark, small_dir), plant="PLNT-02", page=3, page_size=50)
    text = plan_text(page)
    assert "TakeOrderedAndProject" in text or "Limit" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_hot_material_plant_pair_is_split(spark):
    """One material-plant pair holding a third of all order lines is spread over several join tasks."""
    import datetime as dt

    from pyspark.sql import functions as F

    from builders import ORDER_SCHEMA, PC_SCHEMA
    from demandlake.operators.gold import demand_report
    from demandlake.operators.silver import SilverTables

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.shuffle.partitions": "16",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        ids = spark.range(300_000)
        hot = F.col("id") % 3 == 0
        template = spark.createDataFrame([], ORDER_SCHEMA)
        values = {
            "order_number": F.format_string("ORD-%09d", "id"), "order_item": F.lit("000010"),
            "schedule_line": F.lit("0001"), "delivery_date": F.lit(dt.date(2025, 7, 1)),
            "material_number": F.when(hot, F.lit("MAT-HOT")).otherwise(F.format_string("MAT-%05d", F.col("id") % 5000)),
            "plant": F.when(hot, F.lit("PLNT-01")).otherwise(F.format_string("PLNT-%02d", F.col("id") % 6 + 1)),
            "order_qty": F.lit(5), "sales_uom_vbap": F.lit("ST"), "order_type": F.lit("ORD-TYPE-A"),
            "item_category": F.lit("NORM"),
        }
        orders = ids.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in template.schema])
        pairs = orders.select("material_number", "plant").distinct()
        materials = pairs.select(
            "material_number", "plant", F.lit("MRP").alias("mrp_controller"), F.lit("PC-1").alias("profit_center"),
            F.lit("E1").alias("purchasing_group"), F.lit("PD").alias("mrp_type"), F.lit("ST").alias("base_uom"),
            F.lit("G").alias("material_group"), F.lit("T").alias("material_type"), F.lit("d").alias("material_description"))
        valuation = pairs.select(
            "material_number", "plant", F.lit(1).cast("decimal(18,4)").alias("moving_avg_price"),
            F.lit(1).cast("decimal(18,4)").alias("standard_price"), F.lit("3000").alias("valuation_class"),
            F.lit("V").alias("price_control"))
        uom = pairs.select("material_number", F.lit("BOX").alias("alt_uom"),
                           F.lit(6).cast("decimal(18,6)").alias("numerator"),
                           F.lit(1).cast("decimal(18,6)").alias("denominator")).distinct()
        centers = spark.createDataFrame([("PC-1", "SEG-1", "D", dt.date(2010, 1, 1), dt.date(9999, 12, 31))], PC_SCHEMA)
        report = demand_report(SilverTables(orders, materials, valuation, uom, centers), ["PLNT-01", "PLNT-02",
                               "PLNT-03", "PLNT-04", "PLNT-05", "PLNT-06"], None, "2025-06-30T06:00:00")
        assert len(report.collect()) == 300_000
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"SortMergeJoin\(skew=true\) \[material_number#\d+, plant#", plan)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
