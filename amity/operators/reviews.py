"""Review-site analyses: place ratings, rankings, contributor shares, category stats.

Conventions shared by every function here:

* Inputs are the stored tables (or any DataFrame with the same columns); the
  functions build plans only and never trigger a job, except to fold a scalar
  (a total or a median) in as a scalar subquery.
* Aggregation happens before joins wherever the result allows, so the
  fact table is reduced map-side (one partial row per key per task) before
  anything is shuffled, and a hot business or reviewer never lands whole in
  one task.
* Fact-to-dimension joins on ``business_id`` go through ``salted_join``.
* Ids are compared as exact text; dimension rows are never de-duplicated unless
  the analysis says so, so a repeated business row weighs its reviews again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions.categories import category_items, category_list
from amity.operators.skew import hot_keys, salted_join

DEFAULT_PLACE = "Pittsburgh"


def rated(reviews: DataFrame) -> DataFrame:
    """Reviews with a star value."""
    return reviews.where(F.col("stars").isNotNull())


def hot_businesses(reviews: DataFrame) -> DataFrame:
    """Business ids holding more than 0.2% of the review rows (a bounded, broadcastable set)."""
    return hot_keys(reviews.select("business_id"), ["business_id"])


def businesses_in_place(businesses: DataFrame, place: str = DEFAULT_PLACE) -> DataFrame:
    """Business rows whose address contains ``place`` (case-sensitive; null never matches)."""
    return businesses.where(F.col("full_address").contains(place))


def business_category_lists(businesses: DataFrame) -> DataFrame:
    """Per business row, categories split on ``', '`` without trimming."""
    return (businesses.where(F.col("categories_raw").isNotNull())
            .select("business_id", category_list("categories_raw").alias("categories")))


def business_categories(businesses: DataFrame) -> DataFrame:
    """Distinct ``(business_id, category)``: split on ``','``, trimmed, over all rows of an id."""
    return (businesses.where(F.col("categories_raw").isNotNull())
            .select("business_id", F.explode(category_items("categories_raw")).alias("category"))
            .distinct())


def business_rating_sums(reviews: DataFrame) -> DataFrame:
    """Per business: ``n``, ``stars_sum`` over rated reviews (map-side combined)."""
    return rated(reviews).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars_sum"))


def business_mean_ratings(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean stars and count per business known to ``businesses`` (all rated rows count)."""
    known = businesses.select("business_id").distinct()
    return (business_rating_sums(reviews).join(known, "business_id", "left_semi")
            .select("business_id", F.col("n").alias("review_count"),
                    (F.col("stars_sum") / F.col("n")).alias("avg_rating")))


def top_businesses_by_rating(businesses: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the highest mean stars, ties by ``business_id``.

    Means are taken first and then joined to one category list per business (the
    least non-null category text among its rows, split on ``', '``), so repeated
    business rows do not reweight the mean. No minimum review count applies.
    """
    one_list = businesses.groupBy("business_id").agg(
        F.min("categories_raw").alias("categories_raw"))
    means = business_rating_sums(reviews).select(
        "business_id", (F.col("stars_sum") / F.col("n")).alias("avg_rating"))
    return (means.join(one_list, "business_id")
            .select("business_id",
                    F.when(F.col("categories_raw").isNotNull(), category_list("categories_raw"))
                    .alias("categories"),
                    "avg_rating")
            .orderBy(F.desc("avg_rating"), F.asc("business_id"))
            .limit(k))


def place_user_ratings(businesses: DataFrame, reviews: DataFrame, reviewers: DataFrame,
                       place: str = DEFAULT_PLACE) -> DataFrame:
    """Mean stars each reviewer gave to businesses in ``place``, with the reviewer's name.

    Every rated review counts once per matching business row, so repeated
    business rows weigh a review again. Means are per ``user_id``; names are
    attached afterwards, one output row per matching reviewer row.
    """
    weight = (businesses_in_place(businesses, place).groupBy("business_id")
              .agg(F.count(F.lit(1)).alias("w")))
    # The place keeps few reviews, so they are joined to it before anything is grouped.
    weighted = salted_join(rated(reviews).select("business_id", "user_id", "stars"), weight,
                           "business_id", hot=hot_businesses(reviews))
    means = weighted.groupBy("user_id").agg(
        (F.sum(F.col("stars") * F.col("w")) / F.sum("w")).alias("avg_rating"))
    return means.join(reviewers.select("user_id", "name"), "user_id").select(
        "user_id", "name", "avg_rating")


def review_shares(reviews: DataFrame) -> DataFrame:
    """Rows per reviewer id and their percentage of all review rows."""
    total = reviews.select(F.count(F.lit(1))).scalar()
    counts = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("review_count"))
    return counts.select("user_id", "review_count",
                         ((F.col("review_count") / total) * 100).alias("contribution_pct"))


def top_review_contributors(reviews: DataFrame, reviewers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` named reviewer rows with the largest share of all review rows.

    The total counts every row; unknown reviewers drop out only at the name
    lookup, which happens before the cut. Ties: ``user_id`` then name, nulls first.
    """
    shares = review_shares(reviews)
    return (shares.join(reviewers.select("user_id", "name"), "user_id")
            .select("user_id", "name", "contribution_pct")
            .orderBy(F.desc("contribution_pct"), F.asc("user_id"), F.asc_nulls_first("name"))
            .limit(k))


def user_mean_ratings(reviews: DataFrame) -> DataFrame:
    """Rated reviews and mean stars per reviewer id."""
    return rated(reviews).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("stars").alias("avg_rating"))


def category_reviewer_stats(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category: distinct (reviewer, stars) pairs, distinct reviewers, lowest stars.

    The join of the three needed review columns to categories is salted; the
    two distinct counts are then computed in two grouping steps keyed by
    ``(category, user)`` and ``category``, so the largest category is spread over
    many tasks instead of one distinct-set per category. Repeated reviews are
    dropped by the map-side half of the first de-duplication, so no separate
    de-duplication of the reviews is paid for up front.
    """
    rows = rated(reviews).select("business_id", "user_id", "stars")
    applied = salted_join(rows, business_categories(businesses), "business_id",
                          hot=hot_businesses(reviews))
    per_user = (applied.select("category", "user_id", "stars").distinct()
                .groupBy("category", "user_id")
                .agg(F.count(F.lit(1)).alias("ratings"), F.min("stars").alias("lowest")))
    return per_user.groupBy("category").agg(
        F.sum("ratings").cast("long").alias("distinct_user_ratings"),
        F.count(F.lit(1)).alias("unique_reviewers"),
        F.min("lowest").alias("lowest_rating"))


def approx_category_reviewers(businesses: DataFrame, reviews: DataFrame,
                              rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewers per category.

    Each category keeps one fixed-size sketch, whatever its number of reviews;
    sketches combine map-side, so only sketches cross the network.
    """
    pairs = rated(reviews).select("business_id", "user_id")
    applied = salted_join(pairs, business_categories(businesses), "business_id",
                          hot=hot_businesses(reviews))
    return applied.groupBy("category").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_reviewers"))


# ---------------------------------------------------------------------------
# Per-category statistics over business-level partial aggregates.
# ---------------------------------------------------------------------------

def _business_moments(reviews: DataFrame) -> DataFrame:
    return rated(reviews).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("stars").alias("s"),
        (F.var_pop("stars") * F.count(F.lit(1))).alias("m2"),
        F.min("stars").alias("lo"),
        F.max("stars").alias("hi"))


def category_rating_stats(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category: businesses, reviews, mean, sample std-dev, min and max stars.

    Each business is summarised once (count, sum, centred sum of squares), and
    categories combine those summaries with the exact pooled-variance identity,
    so the review rows are never repeated per category.
    """
    bm = _business_moments(reviews)
    applied = bm.join(business_categories(businesses), "business_id")
    cat = applied.groupBy("category").agg(
        F.count(F.lit(1)).alias("business_count"),
        F.sum("n").cast("long").alias("review_count"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
        F.min("lo").alias("min_rating"),
        F.max("hi").alias("max_rating"))
    spread = (applied.join(cat.select("category", "avg_rating"), "category")
              .groupBy("category").agg(
                  (F.sum("m2") + F.sum(F.col("n") * F.pow(F.col("s") / F.col("n")
                                                           - F.col("avg_rating"), 2)))
                  .alias("m2")))
    return (cat.join(spread, "category")
            .select("category", "business_count", "review_count", "avg_rating",
                    F.when(F.col("review_count") > 1,
                           F.sqrt(F.col("m2") / (F.col("review_count") - 1))).alias("stddev_rating"),
                    "min_rating", "max_rating"))
