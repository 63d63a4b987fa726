"""Parsing of delivered text lines: typed rows, quarantine reasons, and nothing lost."""

from __future__ import annotations

from amity.sources import landing
from amity.sources.tables import LANDING_LINES_SCHEMA


def delivery(spark, file_name, lines):
    return spark.createDataFrame([(file_name, i + 1, v) for i, v in enumerate(lines)],
                                 LANDING_LINES_SCHEMA)


def test_review_lines(spark):
    lines = ["r1::u1::b1::5.0", "r2::u1::b1::4", "r3::u1::b1", "r4::u1::b1::five", "",
             "r5::u1::b1::4::extra", "r6::u1::b1:: 3 \r", "r7::::b1::2", "r8::u1::b1::", "r9::u1::b1::2.5\r\r"]
    parsed = landing.parse_review_lines(delivery(spark, "review.csv", lines))
    valid = {r.line_no: (r.review_id, r.user_id, r.business_id, r.stars) for r in parsed.valid.collect()}
    assert valid == {1: ("r1", "u1", "b1", 5.0), 2: ("r2", "u1", "b1", 4.0),
                     6: ("r5", "u1", "b1", 4.0), 7: ("r6", "u1", "b1", 3.0),
                     10: ("r9", "u1", "b1", 2.5)}
    reasons = {r.line_no: r.reason for r in parsed.quarantine.collect()}
    assert reasons == {3: "missing_fields", 4: "bad_stars", 5: "blank", 8: "empty_field",
                       9: "bad_stars"}
    assert len(valid) + len(reasons) == len(lines)


def test_business_lines(spark):
    lines = ["b1::1 Main St::List(Food, Bars)", "b2::::List()", "b3::x::List(Food", "::x::List(A)",
             "b4::x", "b5::y::List( A ,B)::extra"]
    parsed = landing.parse_business_lines(delivery(spark, "business.csv", lines))
    valid = {r.line_no: (r.business_id, r.full_address, r.categories_raw, r.categories)
             for r in parsed.valid.collect()}
    assert valid == {1: ("b1", "1 Main St", "List(Food, Bars)", ["Food", "Bars"]),
                     2: ("b2", "", "List()", []),
                     6: ("b5", "y", "List( A ,B)", ["A", "B"])}
    assert {r.line_no for r in parsed.quarantine.collect()} == {3, 4, 5}


def test_reviewer_lines_keep_text(spark):
    # Made-up reviewer rows with quoted and padded names.
    lines = ['u1::"Ann"::', "u2:: Bo ::https://example.com/u/2", "u3::x", "::n::u"]
    parsed = landing.parse_reviewer_lines(delivery(spark, "user.csv", lines))
    valid = {r.line_no: (r.user_id, r.name, r.url) for r in parsed.valid.collect()}
    assert valid == {1: ("u1", '"Ann"', ""), 2: ("u2", " Bo ", "https://example.com/u/2")}
    assert {r.line_no for r in parsed.quarantine.collect()} == {3, 4}


def test_adjacency_lines(spark):
    lines = ["1\t2,3,", "Alice\tBob", "7", "", "8\t", " 9 \t 1,2", "10\t1,x", "11\t1.5"]
    parsed = landing.parse_adjacency_lines(delivery(spark, "mutual.txt", lines))
    valid = {r.line_no: (r.user_id, r.friends) for r in parsed.valid.collect()}
    assert valid == {1: (1, ["2", "3", ""]), 5: (8, [""]), 6: (9, [" 1", "2"])}
    reasons = {r.line_no: r.reason for r in parsed.quarantine.collect()}
    assert reasons == {2: "bad_owner", 3: "no_tab", 4: "blank", 7: "bad_token", 8: "bad_token"}
