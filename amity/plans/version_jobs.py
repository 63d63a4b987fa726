"""Runnable record-version and data-quality jobs over the stored review tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amity.operators import versions as vs
from amity.sources.tables import Tables


def current_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every review."""
    return vs.current_reviews(Tables(spark, tables_dir).reviews)


def business_version_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business ids stored with more than one distinct version."""
    return vs.business_version_conflicts(Tables(spark, tables_dir).businesses)


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows whose reviewer or business is unknown."""
    t = Tables(spark, tables_dir)
    return vs.orphan_reviews(t.reviews, t.reviewers, t.businesses)


def review_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and shares of each data-quality problem in the reviews."""
    t = Tables(spark, tables_dir)
    return vs.review_quality_report(t.reviews, t.reviewers, t.businesses)


def late_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows loaded more than a day after they were written."""
    return vs.late_reviews(Tables(spark, tables_dir).reviews)


def reviewers_without_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer ids that never wrote a review."""
    t = Tables(spark, tables_dir)
    return vs.reviewers_without_reviews(t.reviewers, t.reviews)


def unreviewed_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business ids that no review names."""
    t = Tables(spark, tables_dir)
    return vs.unreviewed_businesses(t.businesses, t.reviews)


def shared_reviewer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display names used by more than one reviewer id."""
    return vs.shared_reviewer_names(Tables(spark, tables_dir).reviewers)
