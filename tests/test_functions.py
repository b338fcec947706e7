from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starhouse.functions import (
    category_labels,
    half_up_quotient,
    lenient_flag,
    letters_only,
    surrogate_key,
    units,
    unquote_wifi,
)
from starhouse.functions.keys import surrogate_key_value


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_half_up_quotient_matches_decimal_rounding(spark):
    cases = [(n, d, k) for n in (0, 1, 5, 15, 25, 325, 1005, 99999, -325) for d in (1, 2, 3, 7, 100, 1000) for k in (0, 1, 2)]
    df = spark.createDataFrame(cases, "n long, d long, k int")
    got = {}
    for k in (0, 1, 2):
        for r in df.where(F.col("k") == k).select("n", "d", half_up_quotient(F.col("n"), F.col("d"), k).alias("q")).collect():
            got[(r.n, r.d, k)] = r.q
    for n, d, k in cases:
        exact = (Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-k), rounding=ROUND_HALF_UP)
        assert got[(n, d, k)] == float(exact)


def test_half_up_quotient_null_and_zero(spark):
    assert one(spark, half_up_quotient(F.lit(3), F.lit(0), 1)) is None
    assert one(spark, half_up_quotient(F.lit(None).cast("long"), F.lit(3), 1)) is None


def test_units_round_shortest_form_half_up(spark):
    assert one(spark, units(F.lit(31.17875), 4)) == 311788
    assert one(spark, units(F.lit(-75.67045), 4)) == -756705
    assert one(spark, units(F.lit(1.005), 2)) == 101


def test_lenient_flag(spark):
    values = [" True", "true", "T", "yes", "Y", "1", "False", "f", "NO", "n", "0", "None", "n/a", "", None, "2", "\tfalse\n"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(lenient_flag(F.col("s"))).collect()]
    assert got == [True] * 6 + [False] * 5 + [None] * 5 + [False]


def test_unquote_wifi(spark):
    values = ["u'free'", "'free'", "free", "u'no'", "'paid'", "None", None, "can't", ""]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(unquote_wifi(F.col("s"))).collect()]
    assert got == ["free", "free", "free", "no", "paid", "None", "undefined", "", ""]


def test_labels_keep_spaces_and_empty_pieces(spark):
    df = spark.createDataFrame([("A, ",), ("",), (None,), ("Food, Bars, Food",)], "s string")
    raw = [r[0] for r in df.select(category_labels(F.col("s"))).collect()]
    assert raw == [["A", " "], [""], None, ["Food", " Bars", " Food"]]
    trimmed = [r[0] for r in df.select(category_labels(F.col("s"), trim=True)).collect()]
    assert trimmed == [["A", ""], [""], None, ["Food", "Bars", "Food"]]


def test_letters_only_keeps_length(spark):
    text = "Très bon! 😀 日本 x"
    cleaned = one(spark, letters_only(F.lit(text)))
    assert len(cleaned) == len(text)
    assert cleaned.replace(" ", "") == "Trsbonx"


@settings(max_examples=25, deadline=None)
@given(st.text(min_size=0, max_size=30))
def test_surrogate_key_python_matches_spark(spark, text):
    assert one(spark, surrogate_key(F.lit(text), "category")) == surrogate_key_value(text, "category")


def test_wifi_followed_by_a_line_break_is_not_a_level(spark):
    from starhouse.functions import unquote_wifi

    rows = spark.createDataFrame([("'free'",), ("'free'\n",)], "wifi string")
    assert [r[0] for r in rows.select(unquote_wifi(F.col("wifi"))).collect()] == ["free", ""]
