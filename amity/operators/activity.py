"""Analyses over the current review versions: trends, rankings and breakdowns.

Unless stated otherwise each function takes the *current* reviews (one row per
``review_id``, see ``versions.current_reviews``). Per-category results are built
from per-business partial aggregates joined to the (business, category) table,
so the review rows are reduced before anything is repeated per category, and
rankings inside a category are computed in two stages (inside hash buckets of
the category, then across the bucket winners) so a category holding half of all
businesses is still ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.functions.text import strip_ws
from amity.functions.timeparts import utc_date, utc_month
from amity.operators.reviews import (business_categories, business_mean_ratings, hot_businesses,
                                     rated)
from amity.operators.skew import salted_join

RANK_BUCKETS = 16


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, tiebreak: str,
                    buckets: int = RANK_BUCKETS) -> DataFrame:
    """Rows ranked ``1..k`` inside each ``group`` by ``order`` (``rank`` column, no gaps).

    Stage one ranks inside ``(group, hash(tiebreak) % buckets)`` and keeps each
    bucket's best ``k``; stage two ranks those ``buckets * k`` candidates per group.
    The result equals a single ``row_number`` over the group.
    """
    bucket = F.pmod(F.xxhash64(tiebreak), F.lit(buckets))
    local = Window.partitionBy(group, "_bucket").orderBy(*order)
    stage1 = (df.withColumn("_bucket", bucket)
              .withColumn("_r", F.row_number().over(local))
              .where(F.col("_r") <= k).drop("_r", "_bucket"))
    final = Window.partitionBy(group).orderBy(*order)
    return (stage1.withColumn("rank", F.row_number().over(final))
            .where(F.col("rank") <= k))


def place_user_ratings_current(businesses: DataFrame, current: DataFrame, reviewers: DataFrame,
                               place: str = "Pittsburgh") -> DataFrame:
    """Per known reviewer id: count and mean stars of its current reviews of ``place`` businesses.

    A business is in the place when any of its rows' addresses contains the text;
    each review counts once; the name is the reviewer's least non-null name.
    """
    place_ids = (businesses.where(F.col("full_address").contains(place))
                 .select("business_id").distinct())
    in_place = salted_join(rated(current).select("business_id", "user_id", "stars"),
                           place_ids, "business_id", hot=hot_businesses(current))
    per_user = in_place.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("stars").alias("avg_rating"))
    names = reviewers.groupBy("user_id").agg(F.min("name").alias("name"))
    return per_user.join(names, "user_id").select("user_id", "name", "review_count", "avg_rating")


def top_rated_with_min_reviews(businesses: DataFrame, current: DataFrame, k: int = 10,
                               min_reviews: int = 20) -> DataFrame:
    """Top ``k`` known businesses by mean stars among those with ``min_reviews`` or more."""
    known = businesses.select("business_id").distinct()
    per_biz = rated(current).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("stars").alias("avg_rating"))
    return (per_biz.where(F.col("review_count") >= min_reviews)
            .join(known, "business_id", "left_semi")
            .orderBy(F.desc("avg_rating"), F.desc("review_count"), F.asc("business_id"))
            .limit(k))


def top_businesses_per_category(businesses: DataFrame, reviews: DataFrame, k: int = 3,
                                min_reviews: int = 1) -> DataFrame:
    """The ``k`` best-rated businesses of every category (rated review rows all count)."""
    ratings = business_mean_ratings(businesses, reviews).where(
        F.col("review_count") >= min_reviews)
    applied = ratings.join(business_categories(businesses), "business_id")
    ranked = top_k_per_group(applied, "category",
                             [F.desc("avg_rating"), F.desc("review_count"), F.asc("business_id")],
                             k, "business_id")
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "business_id",
                         "avg_rating", "review_count")


def business_rating_stats(current: DataFrame) -> DataFrame:
    """Per business id: counts, distinct reviewers, mean, population spread, extremes, time span."""
    return current.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count("stars").alias("rated_count"),
        F.countDistinct("user_id").alias("reviewer_count"),
        F.avg("stars").alias("avg_rating"),
        F.stddev_pop("stars").alias("stddev_rating"),
        F.min("stars").alias("min_rating"),
        F.max("stars").alias("max_rating"),
        F.min("created_at").alias("first_review_at"),
        F.max("created_at").alias("last_review_at"))


def category_star_histogram(businesses: DataFrame, current: DataFrame) -> DataFrame:
    """Per category: current reviews per whole star value 1-5, other values and nulls."""
    s = F.col("stars")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    per_biz = current.groupBy("business_id").agg(
        *[n(s == float(v)).alias(f"stars_{v}") for v in range(1, 6)],
        n(s.isNotNull() & ~s.isin(1.0, 2.0, 3.0, 4.0, 5.0)).alias("other_stars"),
        n(s.isNull()).alias("null_stars"))
    cols = [f"stars_{v}" for v in range(1, 6)] + ["other_stars", "null_stars"]
    return (per_biz.join(business_categories(businesses), "business_id")
            .groupBy("category").agg(*[F.sum(c).cast("long").alias(c) for c in cols]))


def address_state(address) -> F.Column:
    """State or province code: the word after the last ``', '`` of an address (null if none)."""
    after = F.substring_index(address, ", ", -1)
    return F.when(F.instr(address, ", ") > 0,
                  strip_ws(F.substring_index(F.ltrim(after), " ", 1)))


def business_states(businesses: DataFrame) -> DataFrame:
    """``business_id, state`` per business, from its least address in binary order."""
    addr = (businesses.where(F.col("full_address").isNotNull() & (F.col("full_address") != ""))
            .groupBy("business_id").agg(F.min("full_address").alias("addr")))
    return (businesses.select("business_id").distinct()
            .join(addr, "business_id", "left")
            .select("business_id", address_state(F.col("addr")).alias("state")))


def state_rating_summary(businesses: DataFrame, current: DataFrame) -> DataFrame:
    """Reviews and mean stars per state code of the business address."""
    known = business_states(businesses)
    per_biz = rated(current).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    return (per_biz.join(known, "business_id")
            .groupBy("state").agg(F.count(F.lit(1)).alias("business_count"),
                                  F.sum("n").cast("long").alias("review_count"),
                                  (F.sum("s") / F.sum("n")).alias("avg_rating")))


def monthly_business_reviews(current: DataFrame) -> DataFrame:
    """Per business and UTC month written: review count and mean of non-null stars."""
    return (current.withColumn("month", utc_month("created_at"))
            .groupBy("business_id", "month")
            .agg(F.count(F.lit(1)).alias("review_count"), F.avg("stars").alias("avg_rating")))


def business_rating_trend(current: DataFrame) -> DataFrame:
    """Per business and month: the month's mean and the mean over it and the two months before."""
    monthly = (rated(current).withColumn("month", utc_month("created_at"))
               .groupBy("business_id", "month")
               .agg(F.count(F.lit(1)).alias("month_count"), F.sum("stars").alias("month_sum")))
    month_index = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("business_id").orderBy("_mi").rangeBetween(-2, 0)
    return (monthly.withColumn("_mi", month_index)
            .select("business_id", "month", "month_count",
                    (F.col("month_sum") / F.col("month_count")).alias("month_avg"),
                    F.sum("month_count").over(w).cast("long").alias("rolling_count"),
                    (F.sum("month_sum").over(w) / F.sum("month_count").over(w)).alias("rolling_avg")))


def user_category_affinity(businesses: DataFrame, current: DataFrame) -> DataFrame:
    """Per reviewer and category: current rated reviews, mean stars, share of the reviewer's reviews."""
    per_pair = rated(current).groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    cats = business_categories(businesses)
    hot = hot_businesses(current)
    applied = salted_join(per_pair, cats, "business_id", hot=hot)
    per_cat = applied.groupBy("user_id", "category").agg(
        F.sum("n").cast("long").alias("review_count"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"))
    with_cats = cats.select("business_id").distinct()
    per_user = (salted_join(per_pair, with_cats, "business_id", hot=hot)
                .groupBy("user_id").agg(F.sum("n").alias("user_total")))
    return (per_cat.join(per_user, "user_id")
            .select("user_id", "category", "review_count", "avg_rating",
                    (F.col("review_count") / F.col("user_total")).alias("share_of_user")))


def category_cooccurrence(businesses: DataFrame) -> DataFrame:
    """Businesses carrying each unordered pair of distinct categories.

    Pairs are formed inside one business's own category set, whose size is
    bounded by that business's category text.
    """
    cats = business_categories(businesses)
    a = cats.select("business_id", F.col("category").alias("category_a"))
    b = cats.select("business_id", F.col("category").alias("category_b"))
    return (a.join(b, "business_id").where(F.col("category_a") < F.col("category_b"))
            .groupBy("category_a", "category_b")
            .agg(F.count(F.lit(1)).alias("business_count")))


def user_rating_bias(current: DataFrame) -> DataFrame:
    """Per reviewer: mean stars and mean residual against each reviewed business's mean."""
    r = rated(current).select("user_id", "business_id", "stars")
    biz_mean = r.groupBy("business_id").agg(F.avg("stars").alias("biz_avg"))
    joined = salted_join(r, biz_mean, "business_id", hot=hot_businesses(current))
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("stars").alias("avg_rating"),
        F.avg(F.col("stars") - F.col("biz_avg")).alias("avg_residual"))


def business_rank_in_category(businesses: DataFrame, reviews: DataFrame,
                              resolution: float = 1e-3) -> DataFrame:
    """Percentile position of each rated business's mean within each of its categories.

    ``pct_rank`` = businesses of the category with a strictly lower mean over
    (businesses in the category - 1), and 0 for a category of one; ties share a
    value. The count of lower means is a prefix sum over the category's value
    histogram, taken in two bounded steps so a category holding half of all
    businesses is never sorted by one task: means are grouped into buckets of
    width ``resolution``, a running sum over each category's buckets (their number
    is bounded by the rating range) gives each bucket's offset, and a running sum
    inside each bucket (over the few distinct means it holds) adds the rest.
    """
    applied = (business_mean_ratings(businesses, reviews).select("business_id", "avg_rating")
               .join(business_categories(businesses), "business_id"))
    hist = (applied.groupBy("category", "avg_rating").agg(F.count(F.lit(1)).alias("c"))
            .withColumn("bucket", F.floor(F.col("avg_rating") / resolution)))
    per_bucket = hist.groupBy("category", "bucket").agg(F.sum("c").alias("bc"))
    before_bucket = Window.partitionBy("category").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "category", "bucket",
        F.coalesce(F.sum("bc").over(before_bucket), F.lit(0)).alias("offset"),
        F.sum("bc").over(Window.partitionBy("category")).alias("n"))
    inside = Window.partitionBy("category", "bucket").orderBy("avg_rating").rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (hist.join(offsets, ["category", "bucket"])
              .select("category", "avg_rating", "n",
                      (F.col("offset") + F.coalesce(F.sum("c").over(inside), F.lit(0))).alias("lower")))
    pct = F.when(F.col("n") > 1, F.col("lower") / (F.col("n") - 1)).otherwise(F.lit(0.0))
    return (applied.join(ranked, ["category", "avg_rating"])
            .select("category", "business_id", "avg_rating", pct.alias("pct_rank")))


def reviewer_activity_span(current: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct businesses, first and last review time, active UTC days."""
    return current.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.countDistinct("business_id").alias("business_count"),
        F.min("created_at").alias("first_review_at"),
        F.max("created_at").alias("last_review_at"),
        F.countDistinct(utc_date("created_at")).alias("active_days"))


def daily_review_counts(current: DataFrame) -> DataFrame:
    """Reviews per UTC day with mean stars and the seven-day rolling count.

    The rolling sum runs over the per-day table, one row per calendar day with
    reviews, which is bounded by the span of dates rather than by the data.
    """
    daily = (current.withColumn("day", utc_date("created_at"))
             .groupBy("day").agg(F.count(F.lit(1)).alias("review_count"),
                                 F.avg("stars").alias("avg_rating")))
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select("day", "review_count", "avg_rating",
                        F.sum("review_count").over(w).cast("long").alias("rolling_7d_count"))
