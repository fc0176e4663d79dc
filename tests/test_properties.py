"""Property tests: column functions against plain Python versions of the same rules.

Each example is a list of generated strings sent through Spark in one job.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from caseload import functions as C

SETTINGS = settings(max_examples=25, deadline=None)

digits_text = st.text(alphabet=" +-0123456789.xX", max_size=12)
money_text = st.text(alphabet=" $,.-0123456789", max_size=12)
code_text = st.text(alphabet=" 0123456789", max_size=20)
line_text = st.text(alphabet=" abAB019-:", max_size=16)
word_text = st.text(alphabet=[" ", "-", "_", "g", "u", "n", "s", "w", "e", "a", "p", "o", "1", "é", ":"], max_size=16)


def column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", expr.alias("out")).orderBy("i").collect()]


def py_whole_number(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    return n if -(2**31) <= n < 2**31 else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), digits_text), max_size=40))
def test_whole_number_matches_python(spark, values):
    assert column(spark, values, C.whole_number("v")) == [py_whole_number(v) for v in values]


def py_money(text):
    if text is None:
        return None
    t = text.replace("$", "").replace(",", "").strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    return float(t)


@SETTINGS
@given(st.lists(st.one_of(st.none(), money_text), max_size=40))
def test_money_matches_python(spark, values):
    assert column(spark, values, C.money("v")) == [py_money(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), code_text), max_size=40))
def test_tokens_match_python_split(spark, values):
    want = [None if v is None else [t for t in v.split(" ") if t] for v in values]
    assert column(spark, values, C.tokens("v")) == want


@SETTINGS
@given(st.lists(line_text, max_size=40))
def test_code_split_matches_python(spark, values):
    codes = column(spark, values, C.code_part("v"))
    descriptions = column(spark, values, C.description_part("v"))
    for line, code, description in zip(values, codes, descriptions):
        head, space, rest = line.partition(" ")
        assert code == head.strip(" ")
        assert description == (rest.strip(" ") if space else None)


def py_has_word(text, words=("gun", "weapon")):
    if text is None:
        return None
    low = text.lower()
    return any(
        re.search(rf"(?<![^\W_]|_){re.escape(w)}(?![^\W_]|_)", low) is not None for w in words
    )


@SETTINGS
@given(st.lists(st.one_of(st.none(), word_text), max_size=40))
def test_has_word_matches_python(spark, values):
    assert column(spark, values, C.has_word("v", ["gun", "weapon"])) == [py_has_word(v) for v in values]
