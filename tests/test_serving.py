import pytest
from pyspark.sql import functions as F

from builders import example_silver
from demandlake.operators import serving
from demandlake.operators.gold import demand_report
from demandlake.plans.context import report
from demandlake.plans.reports import stored_report_reads


@pytest.fixture(scope="module")
def small_report(spark, small_dir):
    return report(spark, small_dir).checkpoint()


def test_page_bounds_are_validated(spark, small_report):
    for page, size in [(0, 50), (1, 0), (1, 501), (-1, 10)]:
        with pytest.raises(ValueError):
            serving.report_page(small_report, page=page, page_size=size)


def test_pages_cover_the_filtered_report_exactly_once(spark, small_report):
    total = serving.report_count(small_report, plant="PLNT-01").first()["total"]
    seen = []
    page = 1
    while True:
        rows = serving.report_page(small_report, plant="PLNT-01", page=page, page_size=37).collect()
        if not rows:
            break
        assert {r["total"] for r in rows} == {total}
        seen += rows
        page += 1
    assert [r["position"] for r in seen] == list(range(1, total + 1))
    expected = sorted(small_report.where(F.col("plant") == "PLNT-01").select("sk_demand").collect())
    assert sorted(r["sk_demand"] for r in seen) == sorted(r[0] for r in expected)
    dates = [r["delivery_date"] for r in seen]
    assert dates == sorted(dates, reverse=True)


def test_late_pages_equal_early_ones(spark, small_report, monkeypatch):
    early = serving.report_page(small_report, page=3, page_size=40).orderBy("position").collect()
    monkeypatch.setattr(serving, "EARLY_ROWS", 10)
    late = serving.report_page(small_report, page=3, page_size=40).orderBy("position").collect()
    assert len(early) == 40 and late == early


def test_stored_reads_answer_from_the_whole_report(spark, small_dir, small_report):
    rows = stored_report_reads(spark, small_dir).collect()
    of = lambda request: sorted((r for r in rows if r["request"] == request), key=lambda r: r["position"])
    plant = small_report.where(F.col("plant") == "PLNT-01")
    matching, key = plant.count(), serving.most_frequent_key(small_report)
    first = (matching - 1) // 500 * 500
    assert [r["position"] for r in of("page")] == list(range(first + 1, matching + 1))
    assert {r["total"] for r in of("page")} == {matching}
    count, = of("count")
    assert (count["position"], count["total"], count["KEY"]) == (0, plant.where("order_type = 'ORD-TYPE-A'").count(), None)
    series = small_report.where(F.col("KEY") == key).count()
    assert [(r["position"], r["total"], r["KEY"]) for r in of("by_key")] == [(i + 1, series, key) for i in range(series)]


def test_page_past_the_end_is_empty(spark, small_report):
    assert serving.report_page(small_report, page=10_000, page_size=500).count() == 0


def test_filters_are_data_not_code(spark, small_report):
    assert serving.report_count(small_report, plant="x' OR '1'='1").first()["total"] == 0
    everything = small_report.count()
    assert serving.report_count(small_report, plant="", order_type=None, key="").first()["total"] == everything


def test_by_key_lookup(spark, small_report):
    key = serving.most_frequent_key(small_report)
    rows = serving.report_by_key(small_report, key).orderBy("position").collect()
    assert len(rows) == small_report.where(F.col("KEY") == key).count()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    with pytest.raises(LookupError):
        serving.report_by_key(small_report, "no such key")


def test_contract_observation_counts_violations(spark):
    rows = demand_report(example_silver(spark), None, None, "2025-06-30T06:00:00")
    served, observation = serving.report_contract(rows)
    assert len(served.columns) == 25 and served.count() == 3
    assert observation.get["required_field_violations"] == 0


def test_contract_observation_sees_a_missing_field(spark):
    rows = demand_report(example_silver(spark), None, None, "2025-06-30T06:00:00")
    broken = rows.withColumn("order_number", F.when(F.col("plant") == "PLNT-03", F.col("order_number")))
    served, observation = serving.report_contract(broken)
    assert served.count() == 3 and observation.get["required_field_violations"] == 1


def test_summary_of_empty_report(spark):
    empty = demand_report(example_silver(spark), ["PLNT-99"], None, "2025-06-30T06:00:00")
    row = serving.report_summary(empty).first()
    assert (row["row_count"], row["distinct_keys"], row["min_delivery_date"], row["max_delivery_date"]) == (
        0, 0, None, None)


def test_snapshot_reads_stay_on_their_version(spark):
    from demandlake.session import scratch_folder
    from demandlake.sources.store import TableStore

    store = TableStore(spark, scratch_folder(spark, "test-snapshots"))
    first_rows = demand_report(example_silver(spark), None, None, "2025-06-30T06:00:00")
    first = store.overwrite(first_rows, "gold", "demand_rpt")
    store.overwrite(first_rows.where(F.col("plant") == "PLNT-05"), "gold", "demand_rpt")
    version, count = serving.snapshot_count(store, plant="PLNT-03", version=first)
    assert version == first and count.first()["total"] == 2
    assert serving.snapshot_count(store, plant="PLNT-03")[1].first()["total"] == 0
    _, rows = serving.snapshot_by_key(store, "SEG-014PLNT-03MAT-000410", version=first)
    assert [r["position"] for r in rows.collect()] == [1]
    with pytest.raises(LookupError):
        serving.snapshot_by_key(store, "SEG-014PLNT-03MAT-000410")
