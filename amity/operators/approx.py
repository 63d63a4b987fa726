"""Bounded-memory estimates for the hottest, largest groups.

* Heavy reviewers: a Misra-Gries summary per partition (at most ``counters``
  keys held at once), merged across partitions by summing and trimming, which
  keeps the classic guarantee: every estimate undercounts by at most
  ``N / (counters + 1)`` (Misra & Gries 1982; Agarwal et al., "Mergeable
  Summaries", PODS 2012).
* Medians and quantiles: Spark's ``percentile_approx`` (a mergeable
  Greenwald-Khanna sketch with rank error ``N / accuracy``).
* Distinct reviewers: ``approx_count_distinct`` (HyperLogLog++).
* Category means: an independent Bernoulli sample of the applied reviews.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.reviews import (business_categories, business_mean_ratings, hot_businesses,
                                     rated)
from amity.operators.skew import salted_join
from amity.session import stored

MG_COUNTERS = 2000
QUANTILE_ACCURACY = 10_000


def heavy_hitters(df: DataFrame, key: str, threshold: float = 0.01,
                  counters: int = MG_COUNTERS) -> DataFrame:
    """Keys holding at least ``threshold`` of the rows, with a count estimate.

    One pass over the data; each task keeps at most ``counters`` keys. The
    result contains every key at or above the threshold and no key below
    ``threshold - 1/(counters+1)``; estimates are low by at most N/(counters+1).
    """
    def misra_gries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Defined inside the job so that it ships to the Python workers by value.
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            seen += len(batch)
            merged = summary.add(batch["key"].value_counts(), fill_value=0).astype("int64")
            if len(merged) > counters:
                cut = merged.nlargest(counters + 1).iloc[-1]
                merged = merged[merged > cut] - cut
            summary = merged
        yield pd.DataFrame({"key": summary.index.astype(object),
                            "count": summary.values.astype("int64"), "n": [0] * len(summary)})
        yield pd.DataFrame({"key": [None], "count": [0], "n": [seen]})

    summaries = df.select(F.col(key).cast("string").alias("key")).mapInPandas(
        misra_gries, "key string, count long, n long")
    summaries = stored(summaries)
    total = summaries.select(F.sum("n")).scalar()
    merged = (summaries.where(F.col("key").isNotNull())
              .groupBy("key").agg(F.sum("count").alias("count")))
    # Trim the merged summary back to `counters` keys: subtract the (counters+1)-th value.
    cut = (merged.select("count").orderBy(F.desc("count")).limit(counters + 1)
           .select(F.when(F.count(F.lit(1)) > counters, F.min("count")).otherwise(F.lit(0)))
           .scalar())
    est = F.col("count") - cut
    return (merged.where(est >= total * threshold - total / (counters + 1))
            .select(F.col("key").alias(key), est.cast("long").alias("est_count")))


def approx_median_mutual_count(pair_counts: DataFrame,
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median of pair counts, pairs strictly below it, and the number of pairs."""
    median = pair_counts.select(
        F.percentile_approx("mutual_count", 0.5, accuracy)).scalar()
    return pair_counts.agg(
        F.first(median).cast("long").alias("approx_median"),
        F.count(F.when(F.col("mutual_count") < median, F.lit(1))).alias("pairs_below"),
        F.count(F.lit(1)).alias("pair_count"))


def approx_business_rating_quantiles(businesses: DataFrame, reviews: DataFrame,
                                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: business count and approximate quartiles of business mean ratings."""
    applied = (business_mean_ratings(businesses, reviews).select("business_id", "avg_rating")
               .join(business_categories(businesses), "business_id"))
    q = F.percentile_approx("avg_rating", [0.25, 0.5, 0.75], accuracy)
    return (applied.groupBy("category")
            .agg(F.count(F.lit(1)).alias("business_count"), q.alias("q"))
            .select("category", "business_count", F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")))


def sampled_category_means(businesses: DataFrame, reviews: DataFrame, fraction: float = 0.1,
                           seed: int = 17) -> DataFrame:
    """Per category, mean stars over a Bernoulli ``fraction`` sample of its applied reviews.

    Each (review row, category) is kept independently with probability
    ``fraction``; a category whose sample came out empty keeps its single review
    with the lowest draw, so every category reports at least one review.
    """
    applied = salted_join(rated(reviews).select("business_id", "stars"),
                          business_categories(businesses), "business_id", hot=hot_businesses(reviews))
    u = F.rand(seed)
    drawn = applied.withColumn("_u", u)
    keep = F.col("_u") < fraction
    per_cat = drawn.groupBy("category").agg(
        F.count(F.when(keep, F.lit(1))).alias("n"),
        F.sum(F.when(keep, F.col("stars"))).alias("s"),
        F.min_by("stars", "_u").alias("fallback"))
    return per_cat.select(
        "category",
        F.when(F.col("n") > 0, F.col("n")).otherwise(F.lit(1)).cast("long").alias("sampled_count"),
        F.when(F.col("n") > 0, F.col("s") / F.col("n")).otherwise(F.col("fallback"))
        .alias("est_avg_rating"))

