import datetime as dt
import decimal

from pyspark.sql import functions as F

from demandlake.functions import (
    business_key,
    hash_column,
    parse_decimal,
    parse_erp_date,
    surrogate_key,
    to_base_uom,
    zero_padded_label,
)
from demandlake.functions.formatting import digits_as_integer, erp_date_text, zero_pad


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_parse_erp_date_accepts_only_real_eight_digit_days(spark):
    texts = ["20240101", "00000000", "20240230", "2024011", "2024-02-10", "", None, "99991231", " 20240101"]
    got = values(spark, [(t,) for t in texts], "s string", parse_erp_date("s"))
    assert got == [dt.date(2024, 1, 1), None, None, None, None, None, None, dt.date(9999, 12, 31), None]


def test_parse_decimal_plain_numerals_rounded_half_up(spark):
    texts = ["1.0005", "1,5", "12.5-", "", "bad", " 12", "1e3", "-1.00", "+5", None, "1" * 30]
    got = values(spark, [(t,) for t in texts], "s string", parse_decimal("s", 3))
    D = decimal.Decimal
    assert got == [D("1.001"), None, None, None, None, None, None, D("-1.000"), D("5.000"), None, None]
    assert values(spark, [("1.005",)], "s string", parse_decimal("s", 2)) == [D("1.01")]


def test_to_base_uom_rule(spark):
    rows = [
        ("3", "BOX", "ST", "1", "3"),
        ("5", "BOX", "ST", "1", "3"),
        ("1999", "BOX", "ST", "1", "2000"),
        ("1", "BOX", "ST", "1", "12"),
        ("-10", "BOX", "ST", "1", "4"),
        ("10", "BOX", "ST", "1", "4"),
        ("7.9", "ST", "ST", "100", "1"),   # same unit: ratio ignored, truncated
        ("7.9", "KG", "ST", None, None),   # no ratio: unconverted, truncated
        ("2", None, "ST", "3", "1"),       # NULL sales unit takes the conversion branch
        (None, "KG", "ST", "1", "1"),
    ]
    df = spark.createDataFrame(rows, "q string, su string, bu string, n string, d string").select(
        parse_decimal("q", 3).alias("q"), "su", "bu", parse_decimal("n", 6).alias("n"), parse_decimal("d", 6).alias("d")
    )
    got = [r[0] for r in df.select(to_base_uom("q", "su", "bu", "n", "d")).collect()]
    assert got == [1, 1, 1, 0, -2, 2, 7, 7, 6, None]


def test_business_key_has_no_separator(spark):
    rows = [("A", "BC", "D"), ("AB", "C", "D"), (None, "P", "M"), ("S", None, "M")]
    got = values(spark, rows, "s string, p string, m string", business_key("s", "p", "m"))
    assert got == ["ABCD", "ABCD", "PM", None]


def test_surrogate_key_matches_known_digest(spark):
    got = values(spark, [("ORD-000001001", "000010", "0001")], "a string, b string, c string",
                 surrogate_key("a", "b", "c"))
    assert got == ["1550ba5c98a6dcb9c88477aad3e4c23e"]
    skip_null = values(spark, [("a", None, "b")], "a string, b string, c string", surrogate_key("a", "b", "c"))
    same = values(spark, [("a", "b")], "a string, b string", surrogate_key("a", "b"))
    assert skip_null == same


def test_hash_column(spark):
    got = values(spark, [("abc",), ("",), (None,), (" abc",)], "s string", hash_column("s"))
    assert got[:3] == ["ba7816bf8f01", "", ""]
    assert got[3] != "ba7816bf8f01" and len(got[3]) == 12


def test_labels_and_padding_never_cut(spark):
    got = values(spark, [(7,), (123,), (None,)], "n bigint", zero_padded_label("PLNT-", F.col("n"), 2))
    assert got == ["PLNT-07", "PLNT-123", None]
    assert values(spark, [(10,), (1234567,)], "n bigint", zero_pad("n", 6)) == ["000010", "1234567"]


def test_erp_text_round_trip(spark):
    df = spark.createDataFrame([("20250714",), ("000010",)], "s string")
    assert [r[0] for r in df.select(erp_date_text(parse_erp_date("s"))).collect()] == ["20250714", None]
    assert [r[0] for r in df.select(digits_as_integer("s")).collect()] == [20250714, 10]


def test_trailing_line_breaks_are_not_numerals(spark):
    from demandlake.functions.formatting import digits_as_integer
    from demandlake.functions.parsing import parse_decimal, parse_erp_date

    row = spark.createDataFrame([("12.5\n", "10\n", "20240131\n")], "a string, b string, c string").select(
        parse_decimal("a", 3), digits_as_integer("b"), parse_erp_date("c")).first()
    assert tuple(row) == (None, None, None)
