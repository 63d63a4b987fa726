"""Runnable review-site jobs: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amity.operators import reports
from amity.operators import reviews as rv
from amity.sources.tables import Tables


def businesses_in_place(spark: SparkSession, tables_dir: str,
                        place: str = rv.DEFAULT_PLACE) -> DataFrame:
    """Business rows whose address mentions ``place`` (case-sensitive)."""
    return rv.businesses_in_place(Tables(spark, tables_dir).businesses, place)


def place_user_ratings(spark: SparkSession, tables_dir: str,
                       place: str = rv.DEFAULT_PLACE) -> DataFrame:
    """Each reviewer's mean stars for businesses in ``place``, with the name."""
    t = Tables(spark, tables_dir)
    return rv.place_user_ratings(t.businesses, t.reviews, t.reviewers, place)


def place_ratings_report(spark: SparkSession, tables_dir: str,
                         place: str = rv.DEFAULT_PLACE) -> DataFrame:
    """Place ratings as numbered fixed-width report lines."""
    return reports.place_ratings_report(place_user_ratings(spark, tables_dir, place))


def top_businesses_by_rating(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the highest mean stars."""
    t = Tables(spark, tables_dir)
    return rv.top_businesses_by_rating(t.businesses, t.reviews, k)


def top_businesses_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top businesses as numbered fixed-width report lines."""
    return reports.top_businesses_report(top_businesses_by_rating(spark, tables_dir, k), k)


def review_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and percentage of all review rows per reviewer id."""
    return rv.review_shares(Tables(spark, tables_dir).reviews)


def top_review_contributors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` named reviewers with the largest share of review rows."""
    t = Tables(spark, tables_dir)
    return rv.top_review_contributors(t.reviews, t.reviewers, k)


def top_contributors_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top contributors as numbered fixed-width report lines."""
    return reports.top_contributors_report(top_review_contributors(spark, tables_dir, k), k)


def category_reviewer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: distinct (reviewer, stars) pairs, distinct reviewers, lowest stars."""
    t = Tables(spark, tables_dir)
    return rv.category_reviewer_stats(t.businesses, t.reviews)


def category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category statistics as numbered fixed-width report lines."""
    return reports.category_report(category_reviewer_stats(spark, tables_dir))


def business_category_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business row, its categories split on comma-space, untrimmed."""
    return rv.business_category_lists(Tables(spark, tables_dir).businesses)


def business_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (business, category) pairs, split on comma and trimmed."""
    return rv.business_categories(Tables(spark, tables_dir).businesses)


def business_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stars and count per known business."""
    t = Tables(spark, tables_dir)
    return rv.business_mean_ratings(t.businesses, t.reviews)


def user_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stars and count per reviewer id."""
    return rv.user_mean_ratings(Tables(spark, tables_dir).reviews)


def category_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: businesses, reviews, mean, spread and extremes of stars."""
    t = Tables(spark, tables_dir)
    return rv.category_rating_stats(t.businesses, t.reviews)


def approx_category_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reviewers per category (HyperLogLog++)."""
    t = Tables(spark, tables_dir)
    return rv.approx_category_reviewers(t.businesses, t.reviews)
