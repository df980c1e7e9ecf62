"""Column functions on hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import amounts, dates, text
from strata.plans.silver import (
    COUNTRY_ALIASES,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
)

# (sales, quantity, price) -> (repaired sales, derived price)
REPAIRS = [
    ((60, 3, 20), (60, 20)),        # clean
    ((None, 3, 20), (60, 20)),      # missing amount
    ((-60, 3, 20), (60, 20)),       # negative amount
    ((0, 3, 20), (60, 20)),         # zero amount
    ((75, 3, 20), (60, 20)),        # the price wins a disagreement
    ((60, 3, -20), (60, 20)),       # negative price
    ((60, 3, None), (60, 20)),      # null price keeps a positive amount
    ((62, 3, None), (62, 20)),      # division truncates
    ((60, 3, 0), (0, 20)),          # a zero price zeroes the amount
    ((90, 3, -20), (60, 30)),       # price from the original amount
    ((None, 3, -20), (60, None)),   # ... which may be null
    ((-7, 2, None), (None, -3)),    # truncation toward zero
    ((60, 0, None), (60, None)),    # no division by zero
    ((60, 0, 20), (0, 20)),         # zero quantity
    ((60, None, 20), (60, 20)),     # quantity is never repaired
    ((None, 3, None), (None, None)),
]


def test_amount_and_price_repair(spark):
    df = spark.createDataFrame([r for r, _ in REPAIRS], "s int, q int, p int")
    out = df.select(amounts.repaired_amount("s", "q", "p").alias("s2"),
                    amounts.derived_unit_price("s", "q", "p").alias("p2"),
                    "s", "q", "p").collect()
    got = {(r.s, r.q, r.p): (r.s2, r.p2) for r in out}
    for inp, expected in REPAIRS:
        assert got[inp] == expected, inp


@pytest.mark.parametrize("mapping,cases", [
    (MARITAL_STATUS, [(" m", "Married"), ("S ", "Single"), ("X", "n/a"), (None, "n/a"),
                      ("", "n/a"), ("Married", "n/a")]),
    (CRM_GENDER, [("f", "Female"), ("M", "Male"), ("Male", "n/a"), (" ", "n/a")]),
    (PRODUCT_LINE, [("R ", "Road"), ("s", "Other Sales"), ("M", "Mountain"), ("T", "Touring"),
                    (None, "n/a"), ("Z", "n/a")]),
    (ERP_GENDER, [(" female ", "Female"), ("m", "Male"), (" ", "n/a"), ("MALE", "Male"),
                  ("x", "n/a")]),
])
def test_decode(spark, mapping, cases):
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    got = [r[0] for r in df.select(text.decode("c", mapping)).collect()]
    assert got == [label for _, label in cases]


def test_standardize_country(spark):
    cases = [(" DE ", "Germany"), ("USA", "United States"), ("us", "United States"),
             ("  ", "n/a"), (None, "n/a"), (" Peru", " Peru"), ("germany", "germany"),
             ("USA ", "United States"), ("", "n/a")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    got = [r[0] for r in df.select(text.standardize("c", COUNTRY_ALIASES)).collect()]
    assert got == [v for _, v in cases]


def test_prefix_and_separators(spark):
    cases = [("NASCU01", "CU01"), ("NASNAS1", "NAS1"), ("nasCU01", "CU01"),
             (" NASCU01", " NASCU01"), ("NAS", ""), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    assert [r[0] for r in df.select(text.strip_prefix("c", "NAS")).collect()] == \
        [v for _, v in cases]
    df2 = spark.createDataFrame([(" CU-0-1 ",), (None,)], "c string")
    assert [r[0] for r in df2.select(text.remove_chars("c", "-")).collect()] == ["CU01", None]


def test_trim_is_spaces_only_and_padding(spark):
    df = spark.createDataFrame([(" a ",), ("b\r",), ("\tc",), (None,), ("d",)], "c string")
    rows = df.select(text.strip_spaces("c").alias("t"), text.is_padded("c").alias("p")).collect()
    assert [r.t for r in rows] == ["a", "b\r", "\tc", None, "d"]
    assert [r.p for r in rows] == [True, False, False, False, False]


def test_match_key_ignores_case_and_trailing_spaces(spark):
    df = spark.createDataFrame([("ab ", "AB"), (" ab", "AB"), (None, None)], "a string, b string")
    rows = df.select((text.match_key("a") == text.match_key("b")).alias("m")).collect()
    assert [r.m for r in rows] == [True, False, None]


def test_int_dates(spark):
    cases = [(20240229, dt.date(2024, 2, 29)), (20600101, dt.date(2060, 1, 1)), (0, None),
             (2024011, None), (202401011, None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "d int")
    assert [r[0] for r in df.select(dates.int_to_date("d")).collect()] == [v for _, v in cases]


@pytest.mark.parametrize("bad", [20240231, -1234567])
def test_invalid_eight_digit_date_fails_or_nulls(spark, bad):
    df = spark.createDataFrame([(bad,)], "d int")
    with pytest.raises(Exception):
        df.select(dates.int_to_date("d")).collect()
    assert df.select(dates.int_to_date("d", "null")).collect()[0][0] is None
    assert df.select(dates.int_date_is_invalid("d")).collect()[0][0] is True


def test_raw_date_range(spark):
    vals = [20240105, 0, -5, 2024011, 20600101, 18991231, None, 19000101, 20500101]
    df = spark.createDataFrame([(v,) for v in vals], "d int")
    got = [r[0] for r in df.select(dates.int_date_out_of_range("d")).collect()]
    assert got == [False, True, True, True, True, True, False, False, False]


def test_prefer_first(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None),
                                ("n/a", "n/a")], "a string, b string")
    assert [r[0] for r in df.select(text.prefer_first(["a", "b"])).collect()] == \
        ["Male", "Female", "n/a", "n/a"]


def test_no_python_in_expressions(spark):
    df = spark.createDataFrame([(1, 2, 3, "x")], "s int, q int, p int, c string")
    plan = df.select(amounts.repaired_amount("s", "q", "p"), text.decode("c", CRM_GENDER),
                     dates.int_to_date(F.col("s")))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_invalid_date_fails_without_ansi_mode(spark):
    df = spark.createDataFrame([(20240231,)], "d int")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            df.select(dates.int_to_date("d")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def _python_repair(s, q, p):
    """The repair rules in plain Python, as a second statement of them."""
    e = None if q is None or p is None else q * abs(p)
    if s is None or s <= 0 or (e is not None and s != e):
        sales = e
    else:
        sales = s
    if p is None or p <= 0:
        price = None if s is None or q is None or q == 0 else int(s / q)
    else:
        price = p
    return sales, price


def _python_date(v):
    if v is None or v == 0 or len(str(v)) != 8:
        return None
    try:
        return dt.date(int(str(v)[:4]), int(str(v)[4:6]), int(str(v)[6:]))
    except ValueError:
        return "invalid"


def test_repair_and_dates_match_python_statement(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    small = st.one_of(st.none(), st.integers(-1000, 1000))
    triples = st.lists(st.tuples(small, st.one_of(st.none(), st.integers(-5, 9)), small),
                       min_size=1, max_size=60)

    @settings(max_examples=15, deadline=None)
    @given(triples)
    def check(rows):
        df = spark.createDataFrame(rows, "s int, q int, p int")
        got = df.select(amounts.repaired_amount("s", "q", "p"),
                        amounts.derived_unit_price("s", "q", "p")).collect()
        assert [tuple(r) for r in got] == [_python_repair(*r) for r in rows]

    check()

    values = [20240229, 20230229, 19991231, 20241301, 10000101, 99999999, 0, None, 1234567,
              123456789, -1234567, 20240100, 30000101, 20250431]
    df = spark.createDataFrame([(v,) for v in values], "d int")
    got = [r[0] for r in df.select(dates.int_to_date("d", "null")).collect()]
    flags = [r[0] for r in df.select(dates.int_date_is_invalid("d")).collect()]
    for v, g, bad in zip(values, got, flags):
        expected = _python_date(v)
        assert bad == (expected == "invalid"), v
        assert g == (None if expected == "invalid" else expected), v


def test_strict_dates_match_python_statement_on_valid_values(spark):
    values = [20240229, 19991231, 10000101, 0, None, 1234567, 123456789, 20250430, 20000229,
              -999999, 21001231]
    valid = [v for v in values if _python_date(v) != "invalid"]
    df = spark.createDataFrame([(v,) for v in valid], "d int")
    got = [r[0] for r in df.select(dates.int_to_date("d")).collect()]
    assert got == [_python_date(v) for v in valid]
