"""Who visits what: sets of categories with common reviewers, and ratings by locals and by visitors."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.activity import business_states
from amity.operators.reviews import business_categories, hot_businesses, rated
from amity.operators.skew import salted_join
from amity.session import stored

MIN_PERCENT = 5
MIN_REVIEWS_FOR_HOME = 3


def categories_visited_together(businesses: DataFrame, current: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``categories, set_size, reviewer_count, share, lift`` per set that ``min_percent`` of the reviewers visited.

    A set has two or more categories, and a reviewer counts if it reviewed each of them, at one business or at several.
    ``share`` is the part of all reviewers of any category; ``lift`` is that share over what it were if the categories
    were visited independently. FP-growth finds the sets without counting rare ones.
    """
    visits = salted_join(current.select("user_id", "business_id").distinct(), business_categories(businesses),
                         "business_id", hot=hot_businesses(current))
    baskets = stored(visits.groupBy("user_id").agg(F.collect_set("category").alias("items")))
    total = baskets.count()
    # The share passed on is a little lower, since the exact comparison follows.
    found = stored(FPGrowth(minSupport=min_percent / 100 * (1 - 1e-9)).fit(baskets).freqItemsets
                   .where(F.col("freq") * 100 >= min_percent * total)
                   .select(F.array_sort("items").alias("items"), "freq"))
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("alone"))
    share = F.col("freq") / total
    return (found.where(F.size("items") > 1).withColumn("item", F.explode("items")).join(F.broadcast(single), "item")
            .groupBy("items", "freq").agg(F.product("alone").alias("by_chance"))
            .select(F.array_join("items", ", ").alias("categories"), F.size("items").alias("set_size"),
                    F.col("freq").alias("reviewer_count"), share.alias("share"), (share / F.col("by_chance")).alias("lift")))


def local_and_visitor_ratings(businesses: DataFrame, current: DataFrame) -> DataFrame:
    """``business_id, state``, and number and mean stars of the reviews by locals and by visitors.

    A reviewer is at home in the state that holds more than half of its reviews, given at least
    ``MIN_REVIEWS_FOR_HOME``. Reviewers without a home are neither local nor visitors, and businesses without a
    state or without such reviews have no row.
    """
    states = business_states(businesses).where("state is not null")
    reviews = salted_join(rated(current).select("business_id", "user_id", "stars"), states, "business_id",
                          hot=hot_businesses(current))
    pairs = stored(reviews.groupBy("user_id", "business_id", "state").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars")))
    per_state = pairs.groupBy("user_id", "state").agg(F.sum("n").alias("n"))
    homes = (per_state.groupBy("user_id").agg(F.sum("n").alias("total"), F.max(F.struct("n", "state")).alias("most"))
             .where((F.col("total") >= MIN_REVIEWS_FOR_HOME) & (2 * F.col("most.n") > F.col("total")))
             .select("user_id", F.col("most.state").alias("home")))
    local = F.col("home") == F.col("state")

    def totals(column: str) -> list:
        return [F.sum(F.when(here, F.col(column))).alias(f"{column}_{name}")
                for name, here in (("local", local), ("visitor", ~local))]

    summed = pairs.join(homes, "user_id").groupBy("business_id", "state").agg(*totals("n"), *totals("stars"))
    return summed.select("business_id", "state", *(
        column for name in ("local", "visitor") for column in (
            F.coalesce(f"n_{name}", F.lit(0)).cast("long").alias(f"{name}_reviews"),
            (F.col(f"stars_{name}") / F.col(f"n_{name}")).alias(f"{name}_avg"))))
