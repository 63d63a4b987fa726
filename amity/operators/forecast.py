"""How many reviews each business will get in the months to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.functions.timeparts import utc_month
from amity.operators.versions import current_reviews
from amity.session import stored

CUTOFF = dt.date(2025, 10, 1)
MONTHS_AHEAD = 3
TREND_MONTHS = 12
"""Recent months whose totals the trend is fitted to."""
HALF_LIFE = 12
"""Months after which a review says half as much about a business's share."""


def _months(month: Column | str, since: dt.date) -> Column:
    """Whole months from ``since`` to ``month``; both are first days of a month."""
    return (F.year(month) * 12 + F.month(month) - (since.year * 12 + since.month)).cast("int")


def _monthly(current: DataFrame, cutoff: dt.date) -> DataFrame:
    """``business_id, at, n``: reviews per business and month, counted from ``cutoff``'s month."""
    return (current.groupBy("business_id", _months(utc_month("created_at"), cutoff).alias("at"))
            .agg(F.count(F.lit(1)).alias("n")))


def business_review_forecast(reviews: DataFrame, cutoff: dt.date = CUTOFF, months: int = MONTHS_AHEAD) -> DataFrame:
    """``business_id, month, predicted_reviews, actual_reviews`` for ``months`` months from ``cutoff`` on.

    ``cutoff`` is the first day of a month (UTC). Every business with a row written and loaded before it gets a
    forecast from such rows alone: its share of all reviews, in which recent months weigh more, times what the linear trend
    of the monthly totals expects of the month.
    """
    start = F.lit(dt.datetime(cutoff.year, cutoff.month, cutoff.day, tzinfo=dt.timezone.utc))
    known = stored(_monthly(current_reviews(
        reviews.where((F.col("created_at") < start) & (F.col("loaded_at") < start))), cutoff))
    weights = known.groupBy("business_id").agg(F.sum(F.col("n") * F.pow(F.lit(0.5), -F.col("at") / HALF_LIFE)).alias("weight"))
    whole = weights.select(F.sum("weight")).scalar()
    totals = known.where(F.col("at") >= -TREND_MONTHS).groupBy("at").agg(F.sum("n").alias("n"))
    slope, level, mean = totals.agg(F.regr_slope("n", "at"), F.regr_intercept("n", "at"), F.avg("n")).first()
    expected = [(ahead, max(mean or 0.0 if slope is None else level + slope * ahead, 0.0)) for ahead in range(months)]
    ahead = F.explode(F.array(*[F.struct(F.lit(at).alias("at"), F.lit(total).alias("total")) for at, total in expected]))
    actual = _monthly(current_reviews(reviews), cutoff).where(F.col("at").between(0, months - 1))
    return (weights.select("*", ahead.alias("ahead")).select("business_id", "weight", "ahead.*").join(actual, ["business_id", "at"], "left")
            .select("business_id", F.add_months(F.lit(cutoff), F.col("at")).alias("month"),
                    (F.col("weight") / whole * F.col("total")).alias("predicted_reviews"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("actual_reviews")))
