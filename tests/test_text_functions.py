"""Column expressions for padding, float and list rendering, checked against Python itself."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from amity.functions.text import ljust, python_float_text, python_str_list, strip_ws


@settings(max_examples=1, deadline=None)
@given(st.lists(st.floats(min_value=0.001, max_value=1e15, allow_nan=False), min_size=200, max_size=200))
def test_float_text_matches_python_repr(spark, values):
    extra = [0.001, 1.0, 5.0, 13 / 3, 10_000_000.0, 123456789.25, 1e15, 2.5e12, 37.5, 0.1 + 0.2]
    values = values + extra
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.s for r in df.select(python_float_text("v").alias("s")).collect()]
    assert got == [repr(v) for v in values]


def test_float_text_small_values_read_back(spark):
    values = [0.0006794632240529981, 1e-5, 9.99e-4]
    got = [r.s for r in spark.createDataFrame([(v,) for v in values], "v double")
           .select(python_float_text("v").alias("s")).collect()]
    assert [float(s) for s in got] == values


def test_list_text_matches_python_repr(spark):
    # Made-up category names covering quotes, apostrophes, backslashes and non-Latin text.
    cases = [["Food", "Coffee & Tea"], ["Men's Clothing"], [""], [], ['Say "hi"'],
             ["It's \"both\""], ["back\\slash"], ["Café", "寿司"]]
    df = spark.createDataFrame([(c,) for c in cases], "c array<string>")
    got = [r.s for r in df.select(python_str_list("c").alias("s")).collect()]
    assert got == ["List" + repr(c) for c in cases]
    assert spark.range(1).select(python_str_list(F.lit(None).cast("array<string>"))).first()[0] == "List[]"


def test_ljust_counts_code_points_and_never_cuts(spark):
    names = ["Ann A.", "Zoë Featherstonehaugh Q.", "😀 Emoji", None, ""]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.s for r in df.select(ljust("n", 20).alias("s")).collect()]
    assert got == [(n or "").ljust(20) for n in names]


def test_strip_matches_python_strip(spark):
    texts = ["  a b  ", "\ta\t", " x　", "", "   ", " y"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(strip_ws("t").alias("s")).collect()]
    assert got == [t.strip() for t in texts]
