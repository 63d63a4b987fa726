"""Business ratings corrected for strict and generous reviewers, and for having few reviews.

Every review is read as the overall mean plus what the business adds plus what the reviewer adds. Both
additions are held small by a penalty, so a business with few reviews stays near the mean. The best additions solve one
sparse linear system. The businesses are eliminated from it, and conjugate gradients find the reviewers' part: each
step is two joins with the table of who reviewed what, and only sums reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.session import stored

PENALTY = 5.0
PRECISION = 1e-9
"""How small the remaining error gets, compared with the first one."""


def _spread(visits: DataFrame, of_users: DataFrame, businesses: DataFrame) -> DataFrame:
    """``user_id, back``: a value per reviewer, averaged over its businesses and summed back per reviewer."""
    per_business = (visits.join(of_users, "user_id").groupBy("business_id")
                    .agg(F.sum(F.col("n") * F.col("value")).alias("sum")))
    shrunk = per_business.join(businesses, "business_id").select(
        "business_id", (F.col("sum") / (F.col("review_count") + PENALTY)).alias("share"))
    return (visits.join(shrunk, "business_id").groupBy("user_id")
            .agg(F.sum(F.col("n") * F.col("share")).alias("back")))


def adjusted_business_ratings(current: DataFrame) -> DataFrame:
    """``business_id, review_count, avg_rating, adjusted_rating`` per business with stars from 1 to 5.

    ``adjusted_rating`` is the mean plus the business's addition ``b``, where all ``b`` and the reviewers' ``u`` make
    the sum of ``(stars - mean - b - u)^2`` plus ``PENALTY`` times all ``b^2`` and ``u^2`` as small as possible.
    """
    rated = current.where(F.col("stars").between(1, 5))
    mean = rated.agg(F.avg("stars")).first()[0] or 0.0
    visits = stored(rated.groupBy("business_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("stars") - mean).alias("above")))
    businesses = stored(visits.groupBy("business_id").agg(
        F.sum("n").alias("review_count"), F.sum("above").alias("above")))
    own = visits.join(businesses.select("business_id", (F.col("above") / (F.col("review_count") + PENALTY)).alias("b")),
                      "business_id")
    r, d, p, q = (F.col(c) for c in "rdpq")
    users = own.groupBy("user_id").agg(
        (F.sum("n") + PENALTY).alias("d"), F.sum(F.col("above") - F.col("n") * F.col("b")).alias("r"))
    state = stored(users.select("user_id", "d", "r", (r / d).alias("p"), F.lit(0.0).alias("u")))
    size = first = state.agg(F.sum(r * r / d)).first()[0] or 0.0
    while size > first * PRECISION ** 2:
        back = _spread(visits, state.select("user_id", p.alias("value")), businesses)
        state = stored(state.join(back, "user_id").withColumn("q", d * p - F.col("back")).drop("back"))
        step = size / state.agg(F.sum(p * q)).first()[0]
        rest = r - step * q
        left = state.agg(F.sum(rest * rest / d)).first()[0]
        if left >= size:  # only rounding is left
            break
        state = state.select("user_id", "d", rest.alias("r"), (rest / d + left / size * p).alias("p"),
                             (F.col("u") + step * p).alias("u"))
        size = left
    by_reviewers = (visits.join(state.select("user_id", "u"), "user_id").groupBy("business_id")
                    .agg(F.sum(F.col("n") * F.col("u")).alias("expected")))
    n, above = F.col("review_count"), F.col("above")
    return businesses.join(by_reviewers, "business_id").select(
        "business_id", "review_count", (above / n + mean).alias("avg_rating"),
        (mean + (above - F.col("expected")) / (n + PENALTY)).alias("adjusted_rating"))
