"""Record versions, deliveries and data quality of the review tables.

Reviews arrive as an append-only log: exact repeats happen, and an edit is a
new row with the same ``review_id`` and a later ``loaded_at``. The current
version of a review is its row with the greatest ``loaded_at``; it is picked
with a ``max`` over a struct, an aggregate that combines map-side, so no
review's history is ever gathered into one list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.functions.timeparts import hours_between
from amity.operators.skew import hot_keys, salted_join

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "created_at", "loaded_at"]
LATE_AFTER_HOURS = 24.0


def current_reviews(reviews: DataFrame) -> DataFrame:
    """One row per ``review_id``: the row with the greatest ``loaded_at``."""
    # Partitioned first, the rows are sorted once instead of before and after the shuffle.
    latest = reviews.repartition("review_id").groupBy("review_id").agg(
        F.max(F.struct("loaded_at", "user_id", "business_id", "stars", "created_at")).alias("v"))
    return latest.select("review_id", "v.user_id", "v.business_id", "v.stars",
                         "v.created_at", "v.loaded_at")


def latest_by_key(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the values of the row with the greatest ``order``."""
    latest = df.groupBy(key).agg(F.max(F.struct(order, *columns)).alias("v"))
    return latest.select(key, *[F.col(f"v.{c}").alias(c) for c in columns])


def least_by_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the least ``columns`` tuple in binary order, nulls last."""
    parts = []
    for c in columns:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    least = df.groupBy(key).agg(F.min(F.struct(*parts)).alias("v"))
    return least.select(key, *[F.col(f"v.{c}").alias(c) for c in columns])


def merge_delivery(target: DataFrame, source: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Upsert: one row per key of either side; delivered values win, flagged ``from_delivery``.

    ``target`` and ``source`` hold one row per key. Source rows never delete.
    """
    src = source.select(key, *[F.col(c).alias(f"_s_{c}") for c in columns],
                        F.lit(True).alias("_in_source"))
    merged = target.join(src, key, "full_outer")
    delivered = F.coalesce(F.col("_in_source"), F.lit(False))
    return merged.select(key, *[F.when(delivered, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c)
                                for c in columns],
                         delivered.alias("from_delivery"))


def upsert_reviews(reviews: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Current reviews merged with the delivered review lines (latest line per id wins)."""
    cols = ["user_id", "business_id", "stars"]
    target = current_reviews(reviews).select("review_id", *cols)
    source = latest_by_key(review_lines, "review_id", "line_no", cols)
    return merge_delivery(target, source, "review_id", cols)


def upsert_businesses(businesses: DataFrame, business_lines: DataFrame) -> DataFrame:
    """One row per business id, delivered lines replacing stored versions."""
    cols = ["full_address", "categories_raw"]
    target = least_by_key(businesses, "business_id", cols)
    source = latest_by_key(business_lines, "business_id", "line_no", cols)
    return merge_delivery(target, source, "business_id", cols)


def upsert_reviewers(reviewers: DataFrame, reviewer_lines: DataFrame) -> DataFrame:
    """One row per reviewer id, delivered lines replacing stored versions."""
    cols = ["name", "url"]
    target = least_by_key(reviewers, "user_id", cols)
    source = latest_by_key(reviewer_lines, "user_id", "line_no", cols)
    return merge_delivery(target, source, "user_id", cols)


def delivery_change_summary(reviews: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Each valid delivered review line classified as new, changed or unchanged."""
    stored = current_reviews(reviews).select(
        "review_id", F.col("stars").alias("stored_stars"), F.lit(True).alias("_known"))
    joined = review_lines.join(stored, "review_id", "left")
    change = (F.when(F.col("_known").isNull(), "new")
              .when(~F.col("stars").eqNullSafe(F.col("stored_stars")), "changed")
              .otherwise("unchanged"))
    return joined.select("line_no", "review_id", change.alias("change"), "stars", "stored_stars")


def business_version_conflicts(businesses: DataFrame) -> DataFrame:
    """Business ids stored with at least two distinct (address, categories) versions."""
    per_version = businesses.groupBy("business_id", "full_address", "categories_raw").agg(
        F.count(F.lit(1)).alias("n"))
    per_id = per_version.groupBy("business_id").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("version_count"))
    return per_id.where(F.col("version_count") >= 2)


def orphan_reviews(reviews: DataFrame, reviewers: DataFrame, businesses: DataFrame) -> DataFrame:
    """Review rows whose reviewer or business id is missing from its dimension."""
    users = reviewers.select("user_id").distinct().withColumn("_user_known", F.lit(True))
    biz = businesses.select("business_id").distinct().withColumn("_biz_known", F.lit(True))
    rows = reviews.select("review_id", "user_id", "business_id", "loaded_at")
    flagged = salted_join(
        salted_join(rows, users, "user_id", how="left",
                    hot=hot_keys(reviews.select("user_id"), ["user_id"])),
        biz, "business_id", how="left", hot=hot_keys(reviews.select("business_id"), ["business_id"]))
    missing_user = F.col("_user_known").isNull()
    missing_biz = F.col("_biz_known").isNull()
    return (flagged.where(missing_user | missing_biz)
            .select("review_id", "user_id", "business_id", "loaded_at",
                    missing_user.alias("missing_user"), missing_biz.alias("missing_business")))


def late_reviews(reviews: DataFrame, max_delay_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Review rows loaded more than ``max_delay_hours`` after they were written."""
    delay = hours_between("loaded_at", "created_at")
    late = (F.unix_micros("loaded_at") - F.unix_micros("created_at")) > int(max_delay_hours * 3_600_000_000)
    return reviews.where(late).select("review_id", "business_id", "created_at", "loaded_at",
                                      delay.alias("delay_hours"))


def review_quality_report(reviews: DataFrame, reviewers: DataFrame,
                          businesses: DataFrame) -> DataFrame:
    """One row per data-quality check: how many review rows fail it, and their share."""
    def rows_without(known: DataFrame, key: str) -> Column:
        # Rows are counted per id before the join, which so moves one row per id.
        counts = reviews.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return F.coalesce(counts.join(known, key, "left_anti").select(F.sum("n")).scalar(), F.lit(0))

    delay = F.unix_micros("loaded_at") - F.unix_micros("created_at")
    whole = F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0)

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    row_checks = reviews.agg(
        F.count(F.lit(1)).alias("rows"),
        n(F.col("stars").isNull()).alias("null_stars"),
        n(F.col("stars").isNotNull() & ~whole).alias("stars_out_of_range"),
        n(delay > 24 * 3_600_000_000).alias("late_rows"),
        n(delay < 0).alias("loaded_before_created"))
    distinct_rows = reviews.distinct().select(F.count(F.lit(1))).scalar()
    edited = (reviews.select("review_id", "loaded_at").distinct()
              .groupBy("review_id").agg(F.count(F.lit(1)).alias("versions"))
              .where(F.col("versions") > 1).select(F.count(F.lit(1)))).scalar()
    checks = ["rows", "null_stars", "stars_out_of_range", "exact_repeat_rows", "edited_ids",
              "unknown_user", "unknown_business", "late_rows", "loaded_before_created"]
    values = {c: F.col(c) for c in checks if c in row_checks.columns}
    values["exact_repeat_rows"] = F.col("rows") - distinct_rows
    values["edited_ids"] = edited
    values["unknown_user"] = rows_without(reviewers, "user_id")
    values["unknown_business"] = rows_without(businesses, "business_id")
    entries = F.array(*[F.struct(F.lit(c).alias("check"), values[c].cast("long").alias("bad_rows"))
                        for c in checks])
    return (row_checks.select("rows", F.explode(entries).alias("e"))
            .select("e.check", "e.bad_rows",
                    (F.col("e.bad_rows") / F.col("rows")).alias("share")))


def reviewers_without_reviews(reviewers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewer ids that never wrote a review row, with their reviewer-row count."""
    return (reviewers.groupBy("user_id").agg(F.count(F.lit(1)).alias("row_count"))
            .join(reviews.select("user_id").distinct(), "user_id", "left_anti"))


def unreviewed_businesses(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Business ids that no review names, with their business-row count."""
    return (businesses.groupBy("business_id").agg(F.count(F.lit(1)).alias("row_count"))
            .join(reviews.select("business_id").distinct(), "business_id", "left_anti"))


def shared_reviewer_names(reviewers: DataFrame) -> DataFrame:
    """Display names carried by at least two reviewer ids."""
    per_id = (reviewers.where(F.col("name").isNotNull())
              .groupBy("name", "user_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_id.groupBy("name").agg(F.count(F.lit(1)).alias("id_count"),
                                       F.sum("n").cast("long").alias("row_count"))
            .where(F.col("id_count") >= 2))
