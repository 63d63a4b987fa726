"""Runnable analyses over current reviews, estimates and learned models."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from amity.operators import activity as ac
from amity.operators import approx as ap
from amity.operators import history as hs
from amity.operators import learning as ml
from amity.operators.versions import current_reviews
from amity.session import checkpoint_dir, stored
from amity.sources.tables import Tables


def _current(t: Tables) -> DataFrame:
    return current_reviews(t.reviews)


def _stored_current(t: Tables) -> DataFrame:
    """The current reviews, stored because models and rounds read them many times."""
    return stored(_current(t))


def place_user_ratings_current(spark: SparkSession, tables_dir: str,
                               place: str = "Pittsburgh") -> DataFrame:
    """Place ratings over current reviews, one row per known reviewer."""
    t = Tables(spark, tables_dir)
    return ac.place_user_ratings_current(t.businesses, _current(t), t.reviewers, place)


def top_rated_with_min_reviews(spark: SparkSession, tables_dir: str, k: int = 10,
                               min_reviews: int = 20) -> DataFrame:
    """Top businesses by mean stars among those with enough current reviews."""
    t = Tables(spark, tables_dir)
    return ac.top_rated_with_min_reviews(t.businesses, _current(t), k, min_reviews)


def top_businesses_per_category(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The best-rated businesses of every category."""
    t = Tables(spark, tables_dir)
    return ac.top_businesses_per_category(t.businesses, t.reviews, k)


def business_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business id: counts, reviewers, mean, spread, extremes and time span."""
    return ac.business_rating_stats(_current(Tables(spark, tables_dir)))


def category_star_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: current reviews per star value."""
    t = Tables(spark, tables_dir)
    return ac.category_star_histogram(t.businesses, _current(t))


def state_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and mean stars per state code of the business address."""
    t = Tables(spark, tables_dir)
    return ac.state_rating_summary(t.businesses, _current(t))


def monthly_business_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business and month: current reviews and mean stars."""
    return ac.monthly_business_reviews(_current(Tables(spark, tables_dir)))


def business_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business and month: monthly and three-month rolling mean stars."""
    return ac.business_rating_trend(_current(Tables(spark, tables_dir)))


def user_category_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer and category: reviews, mean stars and share of the reviewer's reviews."""
    t = Tables(spark, tables_dir)
    return ac.user_category_affinity(t.businesses, _current(t))


def category_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses per pair of categories carried together."""
    return ac.category_cooccurrence(Tables(spark, tables_dir).businesses)


def user_rating_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: mean stars and mean offset from the reviewed businesses' means."""
    return ac.user_rating_bias(_current(Tables(spark, tables_dir)))


def business_rank_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentile position of each business's mean within each of its categories."""
    t = Tables(spark, tables_dir)
    return ac.business_rank_in_category(t.businesses, t.reviews)


def reviewer_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: reviews, businesses, first and last review, active days."""
    return ac.reviewer_activity_span(_current(Tables(spark, tables_dir)))


def daily_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per UTC day with mean stars and a rolling seven-day count."""
    return ac.daily_review_counts(_current(Tables(spark, tables_dir)))


def approx_heavy_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer ids with at least one percent of all review rows (one bounded pass)."""
    return ap.heavy_hitters(Tables(spark, tables_dir).reviews, "user_id", threshold=0.01)


def approx_business_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: approximate quartiles of business mean ratings."""
    t = Tables(spark, tables_dir)
    return ap.approx_business_rating_quantiles(t.businesses, t.reviews)


def sampled_category_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: mean stars estimated from a ten percent sample."""
    t = Tables(spark, tables_dir)
    return ap.sampled_category_means(t.businesses, t.reviews)


def predicted_ratings(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted stars of later reviews from a model fitted on earlier ones.

    The fitted model is stored at ``model_path``, by default a new folder under the session's checkpoint folder.
    """
    model_path = model_path or f"{checkpoint_dir(spark)}/models/predicted_ratings-{uuid4().hex}"
    return ml.predicted_ratings(_stored_current(Tables(spark, tables_dir)), model_path)


def business_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unreviewed businesses recommended to every reviewer."""
    return ml.business_recommendations(_stored_current(Tables(spark, tables_dir)))


def reviewer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KMeans segments of reviewers by category mix and stars given."""
    t = Tables(spark, tables_dir)
    return ml.reviewer_segments(t.businesses, _stored_current(t))


def export_reviews_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write current reviews partitioned by month written; return the per-month summary.

    The table goes to a fresh folder of this run under the session's
    checkpoint folder; ``amity.plans.outputs.export_reviews_by_month`` writes
    to a chosen location.
    """
    from amity.plans.outputs import export_reviews_by_month as export
    target = f"{checkpoint_dir(spark)}/exports/reviews_by_month-{uuid4().hex}"
    return export(_current(Tables(spark, tables_dir)), target)


def co_reviewer_pairs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each reviewer, the ``k`` reviewers sharing the most reviewed businesses (at least 2)."""
    from amity.operators.neighbors import co_reviewer_pairs as co_reviewers
    return co_reviewers(_current(Tables(spark, tables_dir)), k)


def similar_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business pairs whose reviewer sets overlap (at least 2 shared, Jaccard at least 0.1)."""
    from amity.operators.neighbors import similar_businesses as similar
    return similar(_current(Tables(spark, tables_dir)))


def similar_businesses_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each business, the ``k`` others whose reviewers overlap most with its own."""
    from amity.operators.neighbors import similar_businesses_top_k as similar
    return similar(_current(Tables(spark, tables_dir)), k)


def reviewer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first review: how many reviewers still write in each later month."""
    return hs.reviewer_retention(_current(Tables(spark, tables_dir)))


def review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a business drew far more reviews than usual, with their stars and the earlier ones."""
    return hs.review_bursts(_current(Tables(spark, tables_dir)))


def ratings_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly ratings per business as known at month end, beside today's."""
    return hs.ratings_as_reported(Tables(spark, tables_dir).reviews)


def reviewer_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of reviewers who keep giving the same businesses the same stars within a week."""
    from amity.operators.rings import reviewer_rings as rings
    return rings(_stored_current(Tables(spark, tables_dir)))


def returning_reviewers(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """How likely each reviewer is to write again within 90 days of the cutoff, and whether it did.

    The fitted model is stored at ``model_path``, by default a new folder under the session's checkpoint folder.
    """
    model_path = model_path or f"{checkpoint_dir(spark)}/models/returning_reviewers-{uuid4().hex}"
    return ml.returning_reviewers(_current(Tables(spark, tables_dir)), model_path)


def adjusted_business_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stars per business, and the rating corrected for its reviewers' habits and for few reviews."""
    from amity.operators.fair_ratings import adjusted_business_ratings as adjusted
    return adjusted(_stored_current(Tables(spark, tables_dir)))


def business_review_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast reviews per business and month of the last quarter of 2025, beside the actual ones."""
    from amity.operators.forecast import business_review_forecast as forecast
    return forecast(Tables(spark, tables_dir).reviews)


def categories_visited_together(spark: SparkSession, tables_dir: str, min_percent: int = 5) -> DataFrame:
    """Sets of categories that at least ``min_percent`` of the reviewers visit, and how far that exceeds chance."""
    from amity.operators.visits import categories_visited_together as together
    t = Tables(spark, tables_dir)
    return together(t.businesses, _current(t), min_percent)


def local_and_visitor_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business, how reviewers from its state and from elsewhere rate it."""
    from amity.operators.visits import local_and_visitor_ratings as ratings
    t = Tables(spark, tables_dir)
    return ratings(t.businesses, _current(t))
