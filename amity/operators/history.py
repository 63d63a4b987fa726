"""How reviewing changes over time: cohorts that stay, sudden bursts, and ratings as first reported.

Reviews are reduced to one row per business and day, or per reviewer and month, before
anything is compared over time, so what a window holds is bounded by the calendar and not by
how busy a business or a reviewer is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.functions.timeparts import utc_date, utc_month


def reviewer_retention(current: DataFrame) -> DataFrame:
    """Per month of first review and months since: how many of its reviewers wrote again.

    ``cohort_month, months_later, cohort_size, active_reviewers, retention``.
    """
    months = current.groupBy("user_id").agg(F.collect_set(utc_month("created_at")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"))
    counted = (active.groupBy("cohort_month", later.cast("int").alias("months_later"))
               .agg(F.count(F.lit(1)).alias("active_reviewers")))
    # Everyone is active in the cohort's own month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_reviewers"))).over(
        Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).select(
        "cohort_month", "months_later", "cohort_size", "active_reviewers",
        (F.col("active_reviewers") / F.col("cohort_size")).alias("retention"))


def review_bursts(current: DataFrame, min_week: int = 5, factor: float = 3.0) -> DataFrame:
    """Periods in which a business drew far more reviews than usual, with the stars of and before them.

    A day is a burst day if the seven days ending with it hold at least ``min_week`` reviews and more
    than ``factor`` times the weekly mean of the twelve weeks before. Burst days at most a week apart
    form one burst. ``business_id, first_day, last_day, review_count, avg_rating, earlier_avg``.
    """
    daily = (current.groupBy("business_id", utc_date("created_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.count("stars").alias("rated"),
                  F.coalesce(F.sum("stars"), F.lit(0.0)).alias("stars"))
             .withColumn("d", F.unix_date("day")))
    by_day = Window.partitionBy("business_id").orderBy("d")

    def total(column: str, first: int, last: int) -> Column:
        return F.coalesce(F.sum(column).over(by_day.rangeBetween(first, last)), F.lit(0))

    start = Window.unboundedPreceding
    known = daily.select(
        "business_id", "day", "d", total("n", -6, 0).alias("week"), (total("n", -90, -7) / 12).alias("usual"),
        *[total(c, start, 0).alias(f"{c}_until") for c in ("n", "rated", "stars")],
        *[total(c, start, -7).alias(f"{c}_before") for c in ("n", "rated", "stars")])
    burst_days = known.where((F.col("week") >= min_week) & (F.col("week") > factor * F.col("usual")))
    opens = F.coalesce(F.col("d") - F.lag("d").over(by_day) > 7, F.lit(True)).cast("int")
    bursts = (burst_days.withColumn("opens", opens)
              .withColumn("burst", F.sum("opens").over(by_day.rowsBetween(start, 0)))
              .groupBy("business_id", "burst")
              .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                   *[F.max_by(f"{c}_until", "d").alias(f"{c}_until") for c in ("n", "rated", "stars")],
                   *[F.min_by(f"{c}_before", "d").alias(f"{c}_before") for c in ("n", "rated", "stars")]))
    rated = F.col("rated_until") - F.col("rated_before")
    return bursts.select(
        "business_id", "first_day", "last_day", (F.col("n_until") - F.col("n_before")).alias("review_count"),
        F.when(rated > 0, (F.col("stars_until") - F.col("stars_before")) / rated).alias("avg_rating"),
        F.when(F.col("rated_before") > 0, F.col("stars_before") / F.col("rated_before")).alias("earlier_avg"))


def ratings_as_reported(reviews: DataFrame) -> DataFrame:
    """Each business's monthly rating as known at month end beside today's.

    ``reviews`` holds all versions. A version was reported if it was the latest one loaded before its
    month ended. ``late_count`` counts final reviews that had no version by then, ``changed_count`` those
    whose version of that time had other stars.
    """
    versions = (reviews.repartition("review_id").groupBy("review_id", "loaded_at")
                .agg(F.max(F.struct("user_id", "business_id", "stars", "created_at")).alias("v"))
                .select("review_id", F.unix_micros("loaded_at").alias("loaded"), "v.business_id", "v.stars",
                        utc_month("v.created_at").alias("month")))
    newest_first = Window.partitionBy("review_id").orderBy(F.desc("loaded"))
    versions = (versions.withColumn("replaced", F.lag("loaded").over(newest_first))
                .withColumn("final", F.first(F.struct("business_id", "month", "stars")).over(newest_first)))

    def known_at_end_of(month: str) -> Column:
        end = F.unix_date(F.add_months(month, 1)) * F.lit(86_400_000_000)
        return (F.col("loaded") < end) & (F.col("replaced").isNull() | (F.col("replaced") >= end))

    def entry(applies: Column, business: str, month: str, role: str, stars: str) -> Column:
        return F.when(applies, F.struct(F.col(business).alias("business_id"), F.col(month).alias("month"),
                                        F.lit(role).alias("role"), F.col(stars).alias("stars")))

    at_end = known_at_end_of("final.month")
    changed = at_end & ~F.col("stars").eqNullSafe(F.col("final.stars"))
    entries = F.array_compact(F.array(
        entry(known_at_end_of("month"), "business_id", "month", "reported", "stars"),
        entry(F.col("replaced").isNull(), "business_id", "month", "final", "stars"),
        entry(at_end, "final.business_id", "final.month", "on time", "stars"),
        entry(changed, "final.business_id", "final.month", "changed", "stars")))
    rows = versions.select(F.explode(entries).alias("e")).select("e.*")
    count = lambda role: F.count(F.when(F.col("role") == role, 1))
    mean = lambda role: F.avg(F.when(F.col("role") == role, F.col("stars")))
    return rows.groupBy("business_id", "month").agg(
        count("reported").alias("reported_count"), mean("reported").alias("reported_avg"),
        count("final").alias("final_count"), mean("final").alias("final_avg"),
        (count("final") - count("on time")).alias("late_count"), count("changed").alias("changed_count"))
