"""Approximate and learned jobs, checked against exact answers or a simple baseline."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from amity.operators import activity as ac
from amity.operators import approx as ap
from amity.operators import friendships as fr
from amity.operators import reviews as rv
from amity.operators.versions import current_reviews
from amity.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, data_root):
    return Tables(spark, str(data_root / "sf0.01"))


def test_heavy_hitters_bounds(spark, t):
    reviews = t.reviews
    n = reviews.count()
    exact = {r.user_id: r["count"] for r in reviews.groupBy("user_id").count().collect()}
    got = {r.user_id: r.est_count for r in ap.heavy_hitters(reviews, "user_id", 0.01).collect()}
    assert {u for u, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[u] >= 0.005 * n and abs(exact[u] - c) <= 0.001 * n for u, c in got.items())


def test_heavy_hitters_with_few_counters(spark):
    # Skewed made-up keys with a summary far smaller than the key count.
    keys = [("hot",)] * 3000 + [("warm",)] * 600 + [(f"k{i}",) for i in range(4000)]
    df = spark.createDataFrame(keys, "key string").repartition(4)
    got = {r.key: r.est_count for r in ap.heavy_hitters(df, "key", 0.05, counters=50).collect()}
    n = len(keys)
    assert set(got) >= {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= n / 51 and abs(got["warm"] - 600) <= n / 51


def test_approx_median_rank(spark, t):
    counts = fr.literal_mutual_counts(t.friend_lists)
    values = sorted(r.mutual_count for r in counts.collect())
    row = ap.approx_median_mutual_count(counts).first()
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == row.approx_median]
    assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1
    assert row.pairs_below == sum(v < row.approx_median for v in values)
    assert row.pair_count == n


def test_approx_distinct_reviewers(spark, t):
    exact = {r.category: r.unique_reviewers
             for r in rv.category_reviewer_stats(t.businesses, t.reviews).collect()}
    got = {r.category: r.approx_reviewers
           for r in rv.approx_category_reviewers(t.businesses, t.reviews).collect()}
    assert set(got) == set(exact)
    for c, e in exact.items():
        assert abs(got[c] - e) <= (2 if e < 40 else 0.05 * e)


def test_rating_quantiles(spark, t):
    q = {r.category: r for r in ap.approx_business_rating_quantiles(t.businesses, t.reviews).collect()}
    applied = (rv.business_mean_ratings(t.businesses, t.reviews)
               .join(rv.business_categories(t.businesses), "business_id"))
    values = {}
    for r in applied.collect():
        values.setdefault(r.category, []).append(r.avg_rating)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[cat].business_count == n
        for frac, got in ((0.25, q[cat].q25), (0.5, q[cat].q50), (0.75, q[cat].q75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - frac * n) for r in ranks) <= max(0.01 * n, 1) + 1


def test_sampled_means(spark, t):
    got = {r.category: r for r in ap.sampled_category_means(t.businesses, t.reviews).collect()}
    exact = {r.category: r for r in rv.category_rating_stats(t.businesses, t.reviews).collect()}
    assert set(got) == set(exact)
    assert all(1 <= got[c].sampled_count <= exact[c].review_count for c in got)
    total = sum(r.sampled_count for r in got.values())
    applied = sum(r.review_count for r in exact.values())
    assert 0.07 * applied <= total <= 0.13 * applied


def test_top_k_per_group_matches_single_window(spark, t):
    from pyspark.sql import Window
    applied = (rv.business_mean_ratings(t.businesses, t.reviews)
               .join(rv.business_categories(t.businesses), "business_id"))
    order = [F.desc("avg_rating"), F.desc("review_count"), F.asc("business_id")]
    got = {(r.category, r.rank, r.business_id)
           for r in ac.top_k_per_group(applied, "category", order, 3, "business_id", buckets=4).collect()}
    w = Window.partitionBy("category").orderBy(*order)
    exact = {(r.category, r.rank, r.business_id)
             for r in applied.withColumn("rank", F.row_number().over(w)).where("rank <= 3").collect()}
    assert got == exact
