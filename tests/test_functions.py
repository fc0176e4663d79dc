"""Column functions on single values, odd input included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caseload import functions as C


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "text, want",
    [("34", 34), (" 07 ", 7), ("-1", -1), ("+5", 5), ("0", 0), ("X", None), ("24.5", None), ("", None),
     (None, None), ("99999999999", None)],
)
def test_whole_number(spark, text, want):
    assert one(spark, C.whole_number("v"), text) == want


@pytest.mark.parametrize(
    "text, want",
    [("$52,312", 52312.0), ("$40,000 ", 40000.0), ("---", None), ("$0", 0.0), (None, None), ("1,2,3", 123.0)],
)
def test_money(spark, text, want):
    assert one(spark, C.money("v"), text) == want


@pytest.mark.parametrize(
    "text, strict, lenient",
    [
        ("01/05/2015 12:00:00 AM", 2015, 2015),
        (" 12/31/2019 11:59:59 PM ", 2019, 2019),
        ("03/04/2016", None, 2016),
        ("3/4/2016 garbage", None, 2016),
        ("02/30/2016 12:00:00 AM", None, None),
        ("not a date", None, None),
        (None, None, None),
    ],
)
def test_event_year(spark, text, strict, lenient):
    assert one(spark, C.event_year("v"), text) == strict
    assert one(spark, C.event_year("v", lenient=True), text) == lenient


def test_event_timestamp_reads_the_clock(spark):
    got = one(spark, C.event_timestamp("v"), "07/04/2020 01:30:15 PM")
    assert got == dt.datetime(2020, 7, 4, 13, 30, 15)
    assert one(spark, C.event_timestamp("v", lenient=True), "07/04/2020") == dt.datetime(2020, 7, 4)


@pytest.mark.parametrize(
    "age, missing, want",
    [(-1, "Unknown", "Kids"), (0, "Unknown", "Kids"), (17, "Unknown", "Kids"), (18, "Unknown", "Young Adults"),
     (24, "Unknown", "Young Adults"), (25, "Unknown", "Adults"), (64, "Unknown", "Adults"), (65, "Unknown", "Elders"),
     (None, "Unknown", "Unknown"), (None, "Elders", "Elders"), (None, None, None)],
)
def test_age_group(spark, age, missing, want):
    assert one(spark, C.age_group("v", missing), age, "v int") == want


@pytest.mark.parametrize(
    "status, closed, closed_when_empty_is_open",
    [("Adult Arrest", True, True), ("UNK", False, False), (" Invest Cont ", False, False),
     ("invest cont", True, True), ("", True, False), (None, False, False)],
)
def test_is_closed(spark, status, closed, closed_when_empty_is_open):
    assert one(spark, C.is_closed("v"), status) is closed
    assert one(spark, C.is_closed("v", empty_is_open=True), status) is closed_when_empty_is_open


@pytest.mark.parametrize(
    "text, want",
    [("displayed a GUN", True), ("gun-like object", True), ("used weapon: knife", True), ("handgun", False),
     ("weapons", False), ("gunpoint", False), ("gun_shot", False), ("a gun2", False), (None, None)],
)
def test_has_word(spark, text, want):
    assert one(spark, C.has_word("v", ["gun", "weapon"]), text) == want


def test_has_word_with_no_words_matches_nothing(spark):
    assert one(spark, C.has_word("v", []), "gun") is False


def test_has_phrase(spark):
    assert one(spark, C.has_phrase("v", "aggravated assault"), "Aggravated Assault on X") is True
    assert one(spark, C.has_phrase("v", "aggravated assault"), "AGGRAVATED  ASSAULT") is False
    assert one(spark, C.has_phrase("v", "aggravated assault"), None) is None


@pytest.mark.parametrize(
    "text, want",
    [("0416 1822", ["0416", "1822"]), ("  0416  1822 ", ["0416", "1822"]), ("", []), (None, None)],
)
def test_tokens(spark, text, want):
    assert one(spark, C.tokens("v"), text) == want


@pytest.mark.parametrize(
    "line, code, description",
    [("0416 Hit-Hit w/ weapon", "0416", "Hit-Hit w/ weapon"), ("6000", "6000", None), (" 5000 x", "", "5000 x"),
     ("", "", None), ("7000   used weapon ", "7000", "used weapon")],
)
def test_code_and_description(spark, line, code, description):
    assert one(spark, C.code_part("v"), line) == code
    assert one(spark, C.description_part("v"), line) == description


def test_haversine_known_distance(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    got = df.select(C.haversine_km("a", "b", "c", "d")).first()[0]
    assert got == pytest.approx(6371.0 * 3.141592653589793 / 180, rel=1e-12)
    anti = spark.createDataFrame([(0.0, 0.0, 0.0, 180.0)], "a double, b double, c double, d double")
    assert anti.select(C.haversine_km("a", "b", "c", "d")).first()[0] == pytest.approx(6371.0 * 3.141592653589793)


@pytest.mark.parametrize(
    "lat, lon, want",
    [(34.0, -118.0, True), (34.1, 0.0, True), (0.0, -118.0, True), (0.0, 0.0, False), (None, -118.0, False)],
)
def test_is_located(spark, lat, lon, want):
    df = spark.createDataFrame([(lat, lon)], "a double, b double")
    assert bool(df.select(F.coalesce(C.is_located("a", "b"), F.lit(False))).first()[0]) is want


def test_percent_guards_an_empty_total(spark):
    df = spark.createDataFrame([(1, 3), (0, 0)], "p long, t long")
    assert [r[0] for r in df.select(C.percent("p", "t")).collect()] == [pytest.approx(100 / 3), 0.0]


def test_normalize_blanks_keeps_non_ascii(spark):
    assert one(spark, C.normalize_blanks("v"), "  AGGRAVATED  ASSAULT – X ") == "aggravated assault – x"


def test_map_column_applies_a_python_function_with_fallback(spark):
    df = spark.createDataFrame([("3",), (None,), ("x",)], "v string")

    def double(v):
        return None if v is None else str(int(v) * 2)

    got = [r[0] for r in df.select(C.map_column("v", double, "string", fallback="bad")).collect()]
    assert got == ["6", None, "bad"]


def test_cast_columns_reads_text_null_safely(spark):
    df = spark.createDataFrame([(" 12 ", "24.5", "1.5", "keep")], "a string, b string, c string, d string")
    got = C.cast_columns(df, {"a": "int", "b": "int", "c": "double"})
    assert got.dtypes == [("a", "int"), ("b", "int"), ("c", "double"), ("d", "string")]
    assert tuple(got.first()) == (12, None, 1.5, "keep")
