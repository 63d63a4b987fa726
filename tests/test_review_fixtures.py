"""Hand-built review tables with known answers for ratings, rankings, shares and categories."""

from __future__ import annotations

import datetime as dt

import pytest
from amity.operators import reviews as rv
from amity.sources.tables import BUSINESSES_SCHEMA, REVIEWERS_SCHEMA, REVIEWS_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up businesses, reviews and reviewers: a repeated business row, a street named
# Pittsburgh, a lower-case city, an empty category list, an unknown reviewer and
# business, a shared display name and a name wider than its report column.

BUSINESSES = [
    ("b1", "1 Main St Pittsburgh, PA", "List(Food, Coffee & Tea)"),
    ("b2", "2 Oak Ave Pittsburgh, PA", "List(Food, Men's Clothing)"),
    ("b2", "2 Oak Ave Pittsburgh, PA", "List(Food, Men's Clothing)"),
    ("b3", "3 Pittsburgh Rd Erie, PA", "List(Books, Mags, Music and Video)"),
    ("b4", "4 Elm St pittsburgh, PA", "List()"),
    ("b5", "5 Pine St Austin, TX", "List(Zoos)"),
]
REVIEWS = [
    ("r1", "u1", "b1", 5.0), ("r2", "u1", "b2", 2.0), ("r3", "u2", "b1", 4.0),
    ("r4", "u2", "b1", 4.0), ("r5", "u3", "b3", 3.0), ("r6", "u3", "b4", 1.0),
    ("r7", "u9", "b3", 5.0), ("r8", "u1", "b9", 1.0),
]
REVIEWERS = [
    ("u1", "Ann A.", "https://example.com/u/1"),
    ("u2", "Ann A.", "https://example.com/u/2"),
    ("u3", "Zoë Featherstonehaugh Q.", "https://example.com/u/3"),
    ("u4", "Dan D.", "https://example.com/u/4"),
]


@pytest.fixture(scope="module")
def tables(spark):
    b = spark.createDataFrame(BUSINESSES, BUSINESSES_SCHEMA)
    r = spark.createDataFrame([(*row, T0, T0) for row in REVIEWS], REVIEWS_SCHEMA)
    u = spark.createDataFrame(REVIEWERS, REVIEWERS_SCHEMA)
    return b, r, u


def test_place_ratings(tables):
    b, r, u = tables
    got = {(x.user_id, x.name, x.avg_rating) for x in rv.place_user_ratings(b, r, u).collect()}
    assert got == {("u1", "Ann A.", 3.0), ("u2", "Ann A.", 4.0),
                   ("u3", "Zoë Featherstonehaugh Q.", 3.0)}


def test_place_filter_is_case_sensitive_substring(tables):
    b, _, _ = tables
    ids = sorted(x.business_id for x in rv.businesses_in_place(b).collect())
    assert ids == ["b1", "b2", "b2", "b3"]


def test_top_businesses(tables):
    b, r, _ = tables
    got = [(x.business_id, x.categories, x.avg_rating)
           for x in rv.top_businesses_by_rating(b, r, 10).collect()]
    assert got == [("b1", ["Food", "Coffee & Tea"], 13 / 3), ("b3", ["Books", "Mags", "Music and Video"], 4.0),
                   ("b2", ["Food", "Men's Clothing"], 2.0), ("b4", [""], 1.0)]


def test_top_contributors_and_tie_order(tables):
    _, r, u = tables
    got = [(x.user_id, x.contribution_pct) for x in rv.top_review_contributors(r, u, 10).collect()]
    assert got == [("u1", 37.5), ("u2", 25.0), ("u3", 25.0)]
    assert [x.user_id for x in rv.top_review_contributors(r, u, 2).collect()] == ["u1", "u2"]


def test_category_stats(tables):
    b, r, _ = tables
    got = {x.category: (x.distinct_user_ratings, x.unique_reviewers, x.lowest_rating)
           for x in rv.category_reviewer_stats(b, r).collect()}
    assert got == {"Food": (3, 2, 2.0), "Coffee & Tea": (2, 2, 4.0), "Men's Clothing": (1, 1, 2.0),
                   "Books": (2, 2, 3.0), "Mags": (2, 2, 3.0), "Music and Video": (2, 2, 3.0),
                   "": (1, 1, 1.0)}


def test_repeated_reviewer_rows_repeat_output(spark, tables):
    b, r, u = tables
    u2 = u.unionByName(spark.createDataFrame([("u2", "Ann B.", "")], REVIEWERS_SCHEMA))
    place = [x.user_id for x in rv.place_user_ratings(b, r, u2).collect()]
    assert sorted(place) == ["u1", "u2", "u2", "u3"]
    shares = [x.user_id for x in rv.top_review_contributors(r, u2, 10).collect()]
    assert sorted(shares) == ["u1", "u2", "u2", "u3"]


def test_split_rules_differ(spark):
    b = spark.createDataFrame([("x", "", "List(A,B)"), ("y", "", "List(A,  B)"), ("z", "", "Lis")],
                              BUSINESSES_SCHEMA)
    lists = {x.business_id: x.categories for x in rv.business_category_lists(b).collect()}
    assert lists == {"x": ["A,B"], "y": ["A", " B"], "z": [""]}
    items = sorted((x.business_id, x.category) for x in rv.business_categories(b).collect())
    assert items == [("x", "A"), ("x", "B"), ("y", "A"), ("y", "B"), ("z", "")]


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from amity.sources.tables import Tables
    t = Tables(spark, str(data_root / "sf0.001"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append((sorted(tuple(r) for r in rv.category_reviewer_stats(t.businesses, t.reviews).collect()),
                            sorted(tuple(r) for r in rv.place_user_ratings(t.businesses, t.reviews, t.reviewers).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_shares_sum_to_one_hundred(spark, data_root):
    from amity.sources.tables import Tables
    t = Tables(spark, str(data_root / "sf0.01"))
    total = sum(r.contribution_pct for r in rv.review_shares(t.reviews).collect())
    assert abs(total - 100.0) < 1e-9
