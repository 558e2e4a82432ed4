"""Planning jobs against SQL over the odd and the small tables, and against what they promise."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from demandlake.operators import planning_sql as sql
from demandlake.operators import pseudonymize as ps
from demandlake.operators.forecast import monthly_series
from demandlake.operators.learned_forecast import _levels, fitted_weights, learned_forecast
from demandlake.plans import masking, planning
from demandlake.plans.context import raw_tables, report
from demandlake.sources.csv_files import csv_scan
from frames import assert_same_rows, multiset, sql_rows

CASES = {
    "baseline_forecast": (planning.baseline_forecast, sql.BASELINE_FORECAST_SQL),
    "series_demand_classes": (planning.series_demand_classes, sql.SERIES_DEMAND_CLASSES_SQL),
    "segment_demand_restated": (planning.segment_demand_restated, sql.SEGMENT_DEMAND_RESTATED_SQL),
    "anonymize_order_extracts": (masking.anonymize_order_extracts, sql.ANONYMIZE_ORDER_EXTRACTS_SQL),
    "report_reconciliation": (planning.report_reconciliation, sql.REPORT_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("name", CASES)
def test_against_sql(spark, odd_dir, name):
    job, statement = CASES[name]
    assert assert_same_rows(job(spark, odd_dir), odd_dir, statement) > 0


def test_restated_and_reconciled_rows_add_up(spark, odd_dir):
    rows = report(spark, odd_dir).count()
    restated = planning.segment_demand_restated(spark, odd_dir).agg(F.sum("current_rows")).first()[0]
    items, reported = planning.report_reconciliation(spark, odd_dir).agg(F.sum("items"), F.sum("report_rows")).first()
    assert restated == reported == rows and items == raw_tables(spark, odd_dir)["vbap"].count()


def test_demand_as_known_on_single_days(spark, odd_dir):
    got = planning.demand_as_known(spark, odd_dir).collect()
    assert len({r["known_on"] for r in got}) == 36
    for day in ("2023-01-31", "2024-02-29", "2025-06-30", "2025-12-31"):
        assert multiset(r for r in got if str(r["known_on"]) == day) == multiset(sql_rows(odd_dir, sql.demand_known_on(day))[1])


def report_known_on(day, source_dir):
    """The served rows by item, from SQL."""
    from demandlake.operators.sql_equivalents import GOLD_CTES, SERVED, with_ctes

    names, rows = sql_rows(source_dir, with_ctes(sql.current_orders(f"DATE '{day}'") + GOLD_CTES, f"SELECT {SERVED} FROM report"))
    items = {}
    for row in rows:
        items.setdefault(row[1:3], []).append(dict(zip(names, row)))
    return items


def test_report_changes_turn_the_old_report_into_the_new(spark, odd_dir):
    old, new = (report_known_on(day, odd_dir) for day in ("2024-12-31", "2025-06-30"))
    quantity = lambda rows: sum(q) if (q := [r["quantity_base_uom"] for r in rows if r["quantity_base_uom"] is not None]) else None
    expected = {}
    for item in {*old, *new}:
        a, b = old.get(item, []), new.get(item, [])
        if sorted(map(repr, a)) != sorted(map(repr, b)):
            kind = "changed" if a and b else "added" if b else "removed"
            expected[item] = (kind, a[0]["KEY"] if a else None, b[0]["KEY"] if b else None, len(a), len(b), quantity(a), quantity(b))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in planning.report_changes(spark, odd_dir).collect()}
    assert got == expected and {v[0] for v in got.values()} >= {"added", "changed"}


def test_active_series_stay_near_the_exact_counts(spark, odd_dir):
    rows = [(r["plant"], r["KEY"], r["delivery_date"].year * 12 + r["delivery_date"].month) for r in report(spark, odd_dir).collect()]
    got = planning.active_series_any_period(spark, odd_dir).collect()
    month = lambda d: d.year * 12 + d.month
    for r in got[::37]:
        exact = {k for p, k, m in rows if month(r["from_month"]) <= m <= month(r["to_month"]) and r["plant"] in (p, "all") and k is not None}
        assert abs(r["approx_keys"] - len(exact)) <= -(-len(exact) * 5 // 100)
    assert len({(r["from_month"], r["to_month"]) for r in got if r["plant"] == "all"}) == 666


def test_later_demand_never_changes_a_forecast(spark, odd_dir):
    from demandlake.operators.forecast import baseline_forecast

    rows = report(spark, odd_dir)
    changed = rows.withColumn("quantity_base_uom", F.when(F.col("delivery_date") < "2025-07-01", F.col("quantity_base_uom")).otherwise(7))
    columns = ["KEY", "month", "method", "forecast"]
    a, b = (multiset(baseline_forecast(df, planning.FORECAST_START).select(columns).collect()) for df in (rows, changed))
    assert a == b


def test_learned_forecast_beats_the_baseline(spark):
    """On the middle table: enough series to tell."""
    errors = planning.forecast_errors(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()
    mean = lambda model, name: sum(r[name] for r in errors if r["model"] == model) / 6
    assert len(errors) == 12
    assert mean("learned", "error") <= 0.7 * mean("baseline", "error")
    assert mean("learned", "error") <= 0.95 * mean("learned", "zero_error")


def test_learned_forecast_covers_the_baselines_rows_and_ignores_later_demand(spark, odd_dir):
    got, baseline = planning.demand_forecast(spark, odd_dir), planning.baseline_forecast(spark, odd_dir)
    same = ["KEY", "month", "actual"]
    assert multiset(got.select(same).collect()) == multiset(baseline.select(same).collect())
    assert got.where("forecast is null or forecast < 0").count() == 0

    series = monthly_series(report(spark, odd_dir), dt.date(2023, 1, 1), 36)
    blind = series.repartition(5, "demand").select("KEY", F.concat(F.slice("demand", 1, 30), F.array_repeat(F.lit(9).cast("bigint"), 6)).alias("demand"))
    forecasts = lambda df: multiset(learned_forecast(df, dt.date(2023, 1, 1), 30).select("KEY", "month", "forecast").collect())
    assert forecasts(blind) == forecasts(series) == multiset(got.select("KEY", "month", "forecast").collect())


def test_learned_forecast_weights_equal_a_plain_regression(spark):
    import numpy as np

    # Made-up series: some regular, some rare, one empty.
    demand = [[(7 * k + m * m) % 50 if (k + m) % (1 + k % 5) == 0 else 0 for m in range(36)] for k in range(40)] + [[0] * 36]
    df = _levels(spark.createDataFrame([(str(k), d) for k, d in enumerate(demand)], "KEY string, demand array<bigint>"))
    x, y = [], []
    for d in demand:
        level = [round(1000 * np.log1p(q)) for q in d]
        for start in (24, 18):
            for at in range(start, start + 6) if any(level[:start + 6]) else ():
                x.append([1000, *(sum(level[start - n:start]) // n for n in (3, 12, 18)), level[at - 12], 0 if any(level[:start]) else 1000])
                y.append(level[at])
    x, y = np.array(x) / 1000, np.array(y) / 1000
    expected = np.linalg.solve(x.T @ x + 10 * np.eye(6), x.T @ y)
    assert np.allclose(fitted_weights(df, 30, 6), expected)


def test_learned_forecast_of_no_series(spark):
    empty = spark.createDataFrame([], "KEY string, demand array<bigint>")
    assert learned_forecast(empty, dt.date(2023, 1, 1), 30).collect() == []


def test_shared_extracts_hold_no_original_identifier(spark, odd_dir, monkeypatch):
    """Every written file is searched for the identifiers, and the extracts join as before."""
    folder = masking.scratch_folder(spark, "shared")
    monkeypatch.setattr(masking, "scratch_folder", lambda *_: folder)
    masking.anonymize_order_extracts(spark, odd_dir)
    raw = raw_tables(spark, odd_dir)
    written = {t: csv_scan(spark, f"{folder}/{t.upper()}.csv") for t in (*ps.MASTER_TABLES, *ps.ORDER_TABLES)}
    for d in ps.DOMAINS + ps.ORDER_DOMAINS:
        # A label may look like another original value, so shapes that only originals have are searched for.
        originals = ps.key_domain([(raw[t], c) for t, c in d.sources]).where(~F.col("value").rlike(rf"^{d.prefix}[0-9]+\z"))
        for t, c in d.targets:
            assert written[t].join(originals, written[t][c] == originals["value"]).count() == 0
    assert written["vbak"].where(" or ".join(f"{c} is not null" for c in ps.BLANKED_ORDERS)).count() == 0
    for left, right, pairs in (("vbap", "vbak", [("VBELN", "VBELN")]), ("vbap", "vbep", [("VBELN", "VBELN"), ("POSNR", "POSNR")]),
                               ("vbap", "marc", [("MATNR", "MATNR"), ("WERKS", "WERKS")])):
        before, after = (masking.join_row_count(t[left], t[right], pairs).first()[0] for t in (raw, written))
        assert before == after > 0
