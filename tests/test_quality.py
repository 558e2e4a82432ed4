import datetime as dt

from pyspark.sql import functions as F

from demandlake.operators import quality
from demandlake.plans import checks


def results(df):
    return {(r["table"], r["check"]): (r["status"], r["fail_count"]) for r in df.collect()}


def test_unique_counts_null_as_a_value(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a int, b int")
    assert results(quality.run_checks(df, "t", [quality.unique("a", "b")])) == {("t", "unique:a,b"): ("WARN", 1)}


def test_rule_lets_unknown_pass(spark):
    df = spark.createDataFrame([(1,), (None,), (-1,)], "v int")
    assert results(quality.run_checks(df, "t", [quality.positive("v")])) == {("t", "positive:v"): ("WARN", 1)}
    zero = spark.createDataFrame([(0,), (None,)], "v int")
    assert results(quality.run_checks(zero, "t", [quality.positive("v")]))[("t", "positive:v")] == ("WARN", 1)
    assert results(quality.run_checks(zero, "t", [quality.positive("v", allow_zero=True)]))[("t", "positive:v")] == (
        "PASS", 0)


def test_not_null_counts_empty_text_unless_allowed(spark):
    df = spark.createDataFrame([("",), (" ",), (None,), ("x",)], "c string")
    assert results(quality.run_checks(df, "t", [quality.not_null("c")]))[("t", "not_null:c")] == ("WARN", 2)
    assert results(quality.run_checks(df, "t", [quality.not_null("c", allow_empty=True)]))[("t", "not_null:c")] == (
        "WARN", 1)


def test_date_floor(spark):
    df = spark.createDataFrame([(dt.date(2014, 12, 31),), (dt.date(2015, 1, 1),), (None,)], "d date")
    assert results(quality.run_checks(df, "t", [quality.date_floor("d")]))[("t", "valid_delivery_date")][1] == 1


def test_suites_have_52_checks(spark, small_dir):
    assert checks.dq_bronze_suite(spark, small_dir).count() == 31
    assert checks.dq_silver_suite(spark, small_dir).count() == 13
    assert checks.dq_gold_suite(spark, small_dir).count() == 8


def test_log_summary_and_trend(spark, small_dir):
    log = checks.build_quality_log(spark, small_dir)
    assert log.count() == 104
    assert sorted(r[0] for r in log.select("run_id").distinct().collect()) == ["20250630T060000Z", "20250701T060000Z"]
    summary = quality.dq_summary(log).collect()
    assert {r["checks"] for r in summary} == {52}
    assert len({(r["pass_count"], r["warn_count"]) for r in summary}) == 1
    trend = quality.dq_trend(log)
    assert trend.count() == 52 and trend.where(F.col("change") != 0).count() == 0


def test_run_id_format():
    assert quality.run_id_of("2025-06-30T06:00:00Z") == "20250630T060000Z"
    assert quality.run_id_of(dt.datetime(2025, 7, 1, 6)) == "20250701T060000Z"


def test_custom_rule(spark):
    df = spark.createDataFrame([(1, "A"), (2, None), (3, "B")], "n int, c string")
    row = quality.dq_check(df, "silver.custom", "known_code", F.col("c").isin("A")).first()
    assert (row["table"], row["check"], row["status"], row["fail_count"]) == ("silver.custom", "known_code", "WARN", 1)
