"""Column expressions: tokenising, parsing, exact scaling, canonical text."""

from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coordmill.functions import (
    canonical_text,
    exact_product,
    is_pair,
    label_sentence,
    micro,
    micro_unwrapped,
    number_value,
    tab_field,
    x_token,
    y_token,
)


def _eval(spark, values, expr, schema="v double"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def exact_micro(v: float) -> int:
    """Brute force: exact decimal of the shortest text, times 1e6, truncated."""
    m = int(Decimal(repr(v)) * 1000000)
    return (m + 2 ** 31) % 2 ** 32 - 2 ** 31


def canonical_brute_force(v: float) -> str:
    """Shortest round-trip digits; plain in [1e-3, 1e7), else d.dddE<exp>."""
    if v == 0:
        return "0.0"
    d = Decimal(repr(v))
    if 1e-3 <= abs(v) < 1e7:
        s = format(d, "f")
        return s if "." in s else s + ".0"
    sign, digits, exp = d.as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    e = len(digits) + exp - 1
    return ("-" if sign else "") + ds[0] + "." + (ds[1:] or "0") + "E" + str(e)


@pytest.mark.parametrize("value,expected", [
    (8.2, 8200000), (-1.005, -1005000), (-1.2345679, -1234567),
    (9.999999999999997e-7, 0), (2147.483647, 2147483647), (-2147.483648, -2147483648),
    (3000.0, -1294967296), (0.0, 0), (-0.0, 0), (1e-7, 0), (-159.245029993981, -159245029),
    (74.8969000001929, 74896900), (16365020.32, exact_micro(16365020.32)),
])
def test_micro_examples(spark, value, expected):
    assert _eval(spark, [value], micro) == [expected]


def test_micro_null_stays_null(spark):
    assert _eval(spark, [None], micro) == [None]


def test_micro_fails_from_1e9(spark):
    with pytest.raises(Exception, match="1e9"):
        _eval(spark, [1e9], micro)
    with pytest.raises(Exception, match="1e9"):
        _eval(spark, [-2.5e12], micro)


def test_micro_symmetry_before_wrapping(spark):
    values = [8.2, 1.005, 1.2345679, 123.456789123, 2147.483648, 0.000001]
    pos = _eval(spark, values, micro_unwrapped)
    neg = _eval(spark, [-v for v in values], micro_unwrapped)
    assert neg == [-p for p in pos]


grid_values = st.builds(lambda n, d: n / 10 ** d, st.integers(-10 ** 15, 10 ** 15),
                        st.integers(0, 12))
near_values = st.builds(lambda g, e: g + e, grid_values, st.sampled_from(
    [0.0, 1e-12, -1e-12, 5e-9, -5e-9, 1e-15]))
any_values = st.floats(min_value=-999_999_999.0, max_value=999_999_999.0,
                       allow_nan=False, allow_infinity=False)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(grid_values, near_values, any_values), min_size=1, max_size=200))
def test_micro_equals_exact_decimal_truncation(spark, values):
    values = [v for v in values if abs(v) < 1e9]
    if not values:
        return
    assert _eval(spark, values, micro) == [exact_micro(v) for v in values]


@pytest.mark.parametrize("value", [
    5.0, -0.0, 1e7, 1e-4, 0.001, 9999999.999999998, 2e-3, 1e23, 8e23, -1.08e23, 2e23,
    2.82879384806159e17, 2.1963448115463e18, 123456.789, -159.245029993981, 0.1 + 0.2,
    1234567.0, 1e-3 - 1e-19, 100.0, 3.0e-5, 16365020.32, -4.4e-4, 74.8969000001929,
])
def test_canonical_text(spark, value):
    assert _eval(spark, [value], canonical_text) == [canonical_brute_force(value)]


mantissas = st.integers(1, 10 ** 15 - 1)
short_values = st.builds(lambda m, e, s: s * float(f"{m}e{e}"), mantissas,
                         st.integers(-30, 30), st.sampled_from([1, -1]))


@settings(max_examples=30, deadline=None)
@given(st.lists(short_values, min_size=1, max_size=300))
def test_canonical_text_is_shortest_up_to_15_digits(spark, values):
    assert _eval(spark, values, canonical_text) == [canonical_brute_force(v) for v in values]


def test_canonical_text_of_every_magnitude(spark):
    """All exponents, and whole numbers around the limit of 64 bits."""
    draw = np.random.default_rng(4)
    values = draw.integers(0, 1 << 64, 100_000, np.uint64).view(np.float64)
    values = values[np.isfinite(values) & (np.abs(values) >= np.finfo(float).tiny)]
    values = [*values.tolist(), *draw.integers(10**17, 9 * 10**18, 20_000).astype(float).tolist(), 1e23, 2e23]
    assert _eval(spark, values, canonical_text) == [canonical_brute_force(v) for v in values]


def test_canonical_text_examples(spark):
    assert _eval(spark, [5.0, -0.0, 1e7, 1e-4], canonical_text) == ["5.0", "0.0", "1.0E7", "1.0E-4"]


@pytest.mark.parametrize("token,expected", [
    ("1", 1.0), ("-1.5", -1.5), ("2\t", 2.0), (" 3 ", 3.0), ("+4", 4.0), (".5", 0.5),
    ("6.", 6.0), ("-1.59245029993981E+02", -159.245029993981), ("7.5e-3", 0.0075),
    ("", None), ("NaN", None), ("Infinity", None), ("1e400", None), ("**********", None),
    ("−4.07", None), ("-1,59E+02", None), ("1.5d", None), ("2f", None), ("0x1p3", None),
    ("1_0", None), ("abc", None), ("1e", None), ("-", None), (".", None), ("1 2", None),
])
def test_number_value(spark, token, expected):
    got = _eval(spark, [token], number_value, "v string")[0]
    assert got == expected


@pytest.mark.parametrize("line,pair,x,y", [
    ("1 2", True, "1", "2"), ("1 2  ", True, "1", "2"), ("1 2\t", True, "1", "2\t"),
    (" 1 2", False, None, None), ("1  2", False, None, None), ("1\t2", False, None, None),
    ("1 2 3", False, None, None), ("", False, None, None), ("   ", False, None, None),
    ("ARC  2", False, None, None), (" 1", True, "", "1"), ("abc def", True, "abc", "def"),
    ("EXP  0 /ARCHIVE/X.E00", False, None, None), ("1 ", False, None, None),
])
def test_pair_rule(spark, line, pair, x, y):
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(is_pair("line").alias("p"), x_token("line").alias("x"),
                    y_token("line").alias("y")).first()
    assert row.p is pair
    if pair:
        assert (row.x, row.y) == (x, y)


def test_tab_fields(spark):
    df = spark.createDataFrame([("3\t4\t5",), ("6",), ("\t7",), ("",)], "line string")
    rows = df.select(tab_field("line", 0), tab_field("line", 1)).collect()
    assert [tuple(r) for r in rows] == [("3", "4"), ("6", None), (None, "7"), (None, None)]


def test_exact_product(spark):
    df = spark.createDataFrame([(-2147483648, -2), (159245029, 74896900)], "k int, v int")
    got = [r[0] for r in df.select(exact_product("k", "v")).collect()]
    assert got == [-4294967296, 11926959012510100]


def test_label_sentence(spark):
    df = spark.createDataFrame([("-159245029", "74896900"), (None, "1"), ("1", None)],
                               "x string, y string")
    got = [r[0] for r in df.select(label_sentence(F.col("x"), F.col("y"))).collect()]
    assert got == ["pig processed output: key: -159245029  value: 74896900",
                   "found null", "found null"]


def test_wrap_threshold(spark):
    from coordmill.functions import wraps

    got = _eval(spark, [2147.483648, -2147.483648, 2147.483647999, 16365020.32], wraps)
    assert got == [True, True, False, True]
