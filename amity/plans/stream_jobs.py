"""Runnable streaming jobs: drain the stored tables as streams and return the result.

Each job starts its streaming query over the table files, processes everything
available (``availableNow``), and returns the maintained output as a batch
DataFrame. Checkpoints and outputs go to a fresh folder of this run under the
session's ``spark.checkpoint.dir``; the ``amity.streaming`` functions take
explicit paths for long-running deployments that stop and resume.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from amity.session import checkpoint_dir
from amity.sources.tables import Tables, table_path
from amity.streaming import reviews as st


def _run_folder(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_dir(spark)}/streams/{job}-{uuid.uuid4().hex}"


def _file_glob(tables_dir: str, name: str) -> str:
    # A one-character class turns the table path into a glob, which the file
    # stream source accepts whether the table is one file or a folder of parts.
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def stream_current_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current review versions maintained from the review stream."""
    run = _run_folder(spark, "current_reviews")
    st.run_current_reviews(st.review_stream(spark, _file_glob(tables_dir, "reviews")),
                           f"{run}/table", f"{run}/checkpoint")
    return st.read_current_reviews(spark, f"{run}/table")


def stream_review_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running review counts and shares per reviewer id over the review stream."""
    run = _run_folder(spark, "review_shares")
    st.run_review_counts(st.review_stream(spark, _file_glob(tables_dir, "reviews")),
                         f"{run}/table", f"{run}/checkpoint")
    return st.read_review_shares(spark, f"{run}/table")


def stream_category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category reviewer statistics kept current over the review stream."""
    run = _run_folder(spark, "category_stats")
    st.run_category_pairs(st.review_stream(spark, _file_glob(tables_dir, "reviews")),
                          Tables(spark, tables_dir).businesses, f"{run}/table", f"{run}/checkpoint")
    return st.read_category_stats(spark, f"{run}/table")


def stream_daily_business_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per business per day written, in event time with 48 hours of lateness."""
    run = _run_folder(spark, "daily_business_counts")
    st.run_daily_business_counts(st.review_stream(spark, _file_glob(tables_dir, "reviews")),
                                 f"{run}/table", f"{run}/checkpoint")
    return st.read_daily_business_counts(spark, f"{run}/table", f"{run}/checkpoint")


def stream_late_review_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for review rows loaded more than a day after being written."""
    run = _run_folder(spark, "late_review_alerts")
    st.run_late_review_alerts(st.review_stream(spark, _file_glob(tables_dir, "reviews")),
                              f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table")


def stream_landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed review rows parsed from the landing-line stream."""
    run = _run_folder(spark, "landing_ingest")
    st.run_landing_ingest(st.landing_stream(spark, _file_glob(tables_dir, "landing_lines")),
                          f"{run}/valid", f"{run}/quarantine", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/valid")


def stream_dedupe_review_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review rows passed on once per (review_id, loaded_at)."""
    run = _run_folder(spark, "dedupe_review_rows")
    st.run_dedupe_review_rows(st.review_stream(spark, _file_glob(tables_dir, "reviews")),
                              f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table")


def stream_rating_drop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for businesses with a decent record that start to get mostly bad ratings."""
    from amity.streaming.alerts import run_rating_drop_alerts
    run = _run_folder(spark, "rating_drop_alerts")
    run_rating_drop_alerts(st.review_stream(spark, _file_glob(tables_dir, "reviews")),
                           f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table")
