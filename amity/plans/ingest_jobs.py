"""Runnable delivery jobs: parse, classify and merge the raw text deliveries."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from amity.operators import graph as g
from amity.operators import versions as vs
from amity.session import checkpoint_dir, stored
from amity.sources import landing
from amity.sources.delimited import read_delimited_files
from amity.sources.tables import Tables


def ingest_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid typed rows of the delivered review lines."""
    return landing.parse_review_lines(Tables(spark, tables_dir).landing_lines).valid


def ingest_business_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid typed rows of the delivered business lines."""
    return landing.parse_business_lines(Tables(spark, tables_dir).landing_lines).valid


def ingest_reviewer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid typed rows of the delivered reviewer lines."""
    return landing.parse_reviewer_lines(Tables(spark, tables_dir).landing_lines).valid


def ingest_adjacency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid adjacency rows of the delivered friend-list lines."""
    return landing.parse_adjacency_lines(Tables(spark, tables_dir).landing_lines).valid


def delivery_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid delivered review line: new, changed or unchanged against current reviews."""
    t = Tables(spark, tables_dir)
    lines = landing.parse_review_lines(t.landing_lines).valid
    return vs.delivery_change_summary(t.reviews, lines)


def upsert_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews merged with the delivered review lines."""
    t = Tables(spark, tables_dir)
    return vs.upsert_reviews(t.reviews, landing.parse_review_lines(t.landing_lines).valid)


def upsert_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per business id after merging the delivered business lines."""
    t = Tables(spark, tables_dir)
    return vs.upsert_businesses(t.businesses, landing.parse_business_lines(t.landing_lines).valid)


def upsert_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reviewer id after merging the delivered reviewer lines."""
    t = Tables(spark, tables_dir)
    return vs.upsert_reviewers(t.reviewers, landing.parse_reviewer_lines(t.landing_lines).valid)


def updated_friend_lists(friend_lists: DataFrame, adjacency_lines: DataFrame) -> DataFrame:
    """Friend lists after a delivery: delivered owners' rows replace all their stored rows."""
    delivered = adjacency_lines.select("user_id", "friends")
    kept = friend_lists.join(delivered.select("user_id").distinct(), "user_id", "left_anti")
    return kept.unionByName(delivered)


def mutual_counts_after_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undirected mutual-friend counts after applying the delivered adjacency lines."""
    t = Tables(spark, tables_dir)
    lines = landing.parse_adjacency_lines(t.landing_lines).valid
    lists = updated_friend_lists(t.friend_lists, lines)
    return g.symmetric_mutual_counts(stored(g.friendship_edges(lists)))


def read_delimited_with_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, records and nulls of every column of the delivered ``::``-separated files.

    The typed tables are stored in a new folder under the session's checkpoint folder.
    """
    output = f"{checkpoint_dir(spark)}/exports/delimited-{uuid4().hex}"
    return read_delimited_files(Tables(spark, tables_dir).landing_lines, output)


def reports_after_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six reports, printed anew after a delivery has updated the stored tables.

    Tables and report files go to a new folder under the session's checkpoint folder;
    ``amity.plans.outputs.deliver_and_report`` writes to chosen locations.
    """
    from amity.plans.outputs import deliver_and_report
    folder = f"{checkpoint_dir(spark)}/exports/delivery-{uuid4().hex}"
    return deliver_and_report(spark, tables_dir, f"{folder}/reports", store=f"{folder}/tables")
