"""Random delivery lines and category texts: Spark parsing against the rules in Python."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from amity.functions.categories import category_items, category_list
from amity.sources import landing
from amity.sources.tables import LANDING_LINES_SCHEMA

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
# Made-up line fragments: separators, spaces, tabs, carriage returns, digits and words.
piece = st.sampled_from(["::", ":", " ", "\t", "\r", "4", "4.5", ".5", "x", "u1", "b2", "r3",
                         "List(", ")", ",", ", ", "A", "Bars", "-1", "five", ""])
line = st.lists(piece, min_size=0, max_size=9).map("".join)


def python_review(value: str):
    text = value[:-1] if value.endswith("\r") else value
    f = text.split("::")
    if len(f) < 4 or not f[0] or not f[1] or not f[2]:
        return None
    stars = f[3].strip()
    if not DECIMAL.fullmatch(stars):
        return None
    return (f[0], f[1], f[2], float(stars))


def python_business(value: str):
    text = value[:-1] if value.endswith("\r") else value
    f = text.split("::")
    if len(f) < 3 or not f[0] or not (f[2].startswith("List(") and f[2].endswith(")")):
        return None
    inner = f[2][5:-1]
    return (f[0], f[1], f[2], [] if inner == "" else [p.strip() for p in inner.split(",")])


@settings(max_examples=3, deadline=None)
@given(st.lists(line, min_size=1, max_size=40))
def test_review_and_business_lines(spark, values):
    rows = [(name, i + 1, v) for name in ("review.csv", "business.csv") for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, LANDING_LINES_SCHEMA)
    reviews = landing.parse_review_lines(df)
    got = {r.line_no: (r.review_id, r.user_id, r.business_id, r.stars) for r in reviews.valid.collect()}
    expected = {i + 1: p for i, v in enumerate(values) if (p := python_review(v)) is not None}
    assert got == expected
    assert reviews.quarantine.count() == len(values) - len(expected)
    businesses = landing.parse_business_lines(df)
    got = {r.line_no: (r.business_id, r.full_address, r.categories_raw, r.categories)
           for r in businesses.valid.collect()}
    expected = {i + 1: p for i, v in enumerate(values) if (p := python_business(v)) is not None}
    assert got == expected


@settings(max_examples=3, deadline=None)
@given(st.lists(line, min_size=1, max_size=40))
def test_category_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [(r.items, r.pieces) for r in
           df.select(category_items("raw").alias("items"), category_list("raw").alias("pieces")).collect()]
    assert got == [([p.strip() for p in v[5:-1].split(",")], v[5:-1].split(", ")) for v in values]
