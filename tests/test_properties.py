"""Generated inputs checked against plain-Python versions of the same rules.

Each example is a whole batch of values evaluated in one Spark job.
"""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandlake.functions import parse_decimal, parse_erp_date, to_base_uom
from demandlake.operators.dedupe import first_per_key
from demandlake.operators.ranking import global_positions

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
NUMERAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def expected_decimal(text, scale):
    if text is None or not NUMERAL.fullmatch(text):
        return None
    with localcontext() as ctx:
        ctx.prec = 100
        value = Decimal(text).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** (18 - scale) else None


def expected_date(text):
    if text is None or not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


texts = st.one_of(
    st.none(),
    st.from_regex(r"[+-]?[0-9]{1,20}(\.[0-9]{0,6})?", fullmatch=True),
    st.text(alphabet="0123456789.,- +e", max_size=12),
)
dates = st.one_of(st.none(), st.from_regex(r"[0-9]{8}", fullmatch=True),
                  st.dates(dt.date(1, 1, 1), dt.date(9999, 12, 31)).map(lambda d: d.strftime("%Y%m%d").zfill(8)),
                  st.text(alphabet="0123456789-", max_size=10))


@SETTINGS
@given(st.lists(texts, min_size=50, max_size=200))
def test_decimal_parsing_matches_python(spark, values):
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "s string").select(parse_decimal("s", 3)).collect()]
    assert got == [expected_decimal(v, 3) for v in values]


@SETTINGS
@given(st.lists(dates, min_size=50, max_size=200))
def test_date_parsing_matches_python(spark, values):
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "s string").select(parse_erp_date("s")).collect()]
    assert got == [expected_date(v) for v in values]


def expected_base_quantity(qty, same, num, den):
    if qty is None:
        return None
    if same:
        return int(qty)
    with localcontext() as ctx:
        ctx.prec = 120
        converted = None
        if num is not None and den is not None and den != 0:
            quotient = (num / den).quantize(Decimal("1e-20"), rounding=ROUND_HALF_UP)
            product = (qty * quotient).quantize(Decimal("1e-6"), rounding=ROUND_HALF_UP)
            if abs(product) < Decimal(10) ** 32:
                converted = product.quantize(Decimal("1e-3"), rounding=ROUND_HALF_UP)
        value = int(converted if converted is not None else qty)
    return value if -(2 ** 63) <= value < 2 ** 63 else None


quantities = st.one_of(st.none(), st.decimals(Decimal("-99999"), Decimal("99999"), places=3))
terms = st.one_of(st.none(), st.decimals(Decimal("0.000001"), Decimal("5000"), places=6))


@SETTINGS
@given(st.lists(st.tuples(quantities, st.booleans(), terms, terms), min_size=50, max_size=200))
def test_base_quantity_matches_exact_arithmetic(spark, cases):
    rows = [(q, "ST" if same else "BOX", "ST", n, d) for q, same, n, d in cases]
    df = spark.createDataFrame(rows, "q decimal(18,3), su string, bu string, n decimal(18,6), d decimal(18,6)")
    got = [r[0] for r in df.select(to_base_uom("q", "su", "bu", "n", "d")).collect()]
    assert got == [expected_base_quantity(q, same, n, d) for q, same, n, d in cases]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 20), st.one_of(st.none(), st.text(alphabet="abc", max_size=3))),
                min_size=1, max_size=300))
def test_positions_follow_the_sort_order(spark, rows):
    df = spark.createDataFrame(rows, "k int, v string")
    got = global_positions(df, [F.col("k").asc(), F.col("v").asc_nulls_last()], "pos").collect()
    assert sorted(r["pos"] for r in got) == list(range(1, len(rows) + 1))
    ordered = sorted(got, key=lambda r: r["pos"])
    keys = [(r["k"], r["v"] is None, r["v"] or "") for r in ordered]
    assert keys == sorted(keys)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 3)),
                min_size=1, max_size=200))
def test_first_per_key_is_the_minimum(spark, rows):
    df = spark.createDataFrame(rows, "k int, a int, b int").repartition(4)
    got = {r["k"]: (r["a"], r["b"]) for r in first_per_key(df, ["k"], [F.col("a").asc_nulls_last(),
                                                                         F.col("b").asc_nulls_last()]).collect()}
    expected = {}
    for k, a, b in rows:
        rank = (a is None, a or 0, b)
        if k not in expected or rank < expected[k][0]:
            expected[k] = (rank, (a, b))
    assert got == {k: v for k, (_, v) in expected.items()}
